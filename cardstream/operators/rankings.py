"""Leaders: busiest hour, top cities and merchants, top spenders per state.

Global top-k uses ``orderBy(...).limit(k)``, which Spark runs as a
per-partition top-k followed by one small merge.  Top-k per group uses a
``row_number`` filter that Spark turns into a partial window-group limit
before the shuffle, so each group ships at most k rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardstream.functions.measures import money_sum
from cardstream.session import work_root


def busiest_hour(txns: DataFrame) -> DataFrame:
    """The non-null hour with most rows; ties go to the smaller hour."""
    counts = (txns.where(F.col("hour").isNotNull())
              .groupBy("hour").agg(F.count(F.lit(1)).alias("transaction_count")))
    return counts.orderBy(F.col("transaction_count").desc(), F.col("hour").asc()).limit(1)


def _ranked_top(df: DataFrame, order: list, k: int, columns: list[str]) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    # The window sees at most k rows: the ones the limit kept.
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).alias("rank"), *columns)


def top_cities_by_amount(city_perf: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("total_amount").desc_nulls_last(), F.col("merchant_city").asc_nulls_last(),
             F.col("merchant_state").asc_nulls_last()]
    return _ranked_top(city_perf, order, k,
                       ["merchant_city", "merchant_state", "total_amount", "transaction_count"])


def _merchant_keys() -> list:
    return [F.col("merchant_name").asc_nulls_last(), F.col("merchant_city").asc_nulls_last(),
            F.col("mcc").asc_nulls_last()]


def top_merchants_by_amount(merchant_perf: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("total_amount").desc_nulls_last()] + _merchant_keys()
    return _ranked_top(merchant_perf, order, k,
                       ["merchant_name", "merchant_city", "mcc", "total_amount", "transaction_count"])


def top_merchants_by_count(merchant_perf: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("transaction_count").desc()] + _merchant_keys()
    return _ranked_top(merchant_perf, order, k,
                       ["merchant_name", "merchant_city", "mcc", "transaction_count", "total_amount"])


def state_top_spenders(txns: DataFrame, k: int = 3) -> DataFrame:
    """The k users with the highest spend in each merchant state."""
    spend = (txns.where(F.col("merchant_state").isNotNull() & (F.col("merchant_state") != "")
                        & F.col("user_id").isNotNull() & (F.col("user_id") != "")
                        & F.col("amount").isNotNull())
             .groupBy("merchant_state", "user_id").agg(money_sum("amount").alias("total_spent")))
    w = Window.partitionBy("merchant_state").orderBy(F.col("total_spent").desc(), F.col("user_id").asc())
    ranked = spend.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("merchant_state", F.col("rank").cast("int").alias("rank"), "user_id",
                         "total_spent")


def heavy_merchants(txns: DataFrame, share: float = 0.01) -> DataFrame:
    """Merchants (name, city, mcc) holding at least ``share`` of all rows.

    One pass over the rows: per-key counts are combined map-side and
    checkpointed (one row per key); the total and the filter then read that
    small table, so the topic is scanned and decoded once.
    """
    work_root(txns.sparkSession)
    counts = txns.groupBy("merchant_name", "merchant_city", "mcc").agg(
        F.count(F.lit(1)).alias("est_count")).checkpoint()
    total = counts.select(F.sum("est_count")).scalar()
    return counts.where(F.col("est_count") >= total * F.lit(share))
