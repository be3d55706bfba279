"""Active users per city and day, kept in a gold table that never reads old messages again.

Distinct counts can't be added up, but sketches of them can be merged.  Every
micro-batch of bronze leaves one small sketch per city and date it has rows of.
Merged over batches they give a day's users, merged over days those of any
period, also when messages arrive late.  A message that comes twice changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardstream.functions.enrich import real_date
from cardstream.operators.distinct_counts import HLL_LG_K, user_sketch
from cardstream.sources.batch_log import BatchLog
from cardstream.streaming.bronze import read_bronze_stream
from cardstream.streaming.gold import log_batches

KEYS = ["merchant_city", "merchant_state", "txn_date"]


def run_active_users(spark: SparkSession, bronze_path: str, gold_path: str, checkpoint: str, *,
                     max_files_per_trigger: int | None = None) -> None:
    """Take what is new in bronze into the table of sketches; rows without a real date have no day."""
    log = log_batches(BatchLog(spark, gold_path))

    def add(batch: DataFrame, batch_id: int) -> None:
        dated = batch.withColumn("txn_date", real_date()).where(F.col("txn_date").isNotNull())
        log(dated.groupBy(*KEYS).agg(user_sketch().alias("users")), batch_id)

    (read_bronze_stream(spark, bronze_path, max_files_per_trigger).writeStream.foreachBatch(add)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())


def active_users(spark: SparkSession, gold_path: str, days: int = 28) -> DataFrame:
    """Per city, state and date with messages, the users of that day and of the ``days`` that end with it."""
    sketches = BatchLog(spark, gold_path).read()
    if sketches is None:
        return spark.createDataFrame([], "merchant_city string, merchant_state string, txn_date date, "
                                         f"active_users_1d long, active_users_{days}d long")
    merged = F.hll_union_agg("users", F.lit(False))
    daily = sketches.groupBy(*KEYS).agg(merged.alias("users"))
    # A day's users also count for the days after it; of those only the ones with messages of their own stay.
    later = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("age")
    spread = daily.select(*KEYS, "users", later).select(
        "merchant_city", "merchant_state", F.date_add("txn_date", F.col("age")).alias("txn_date"), "users",
        F.when(F.col("age") == 0, F.hll_sketch_estimate("users")).alias("today"))
    return (spread.groupBy(*KEYS).agg(F.max("today").alias("active_users_1d"),
                                      F.hll_sketch_estimate(merged).alias(f"active_users_{days}d"))
            .where(F.col("active_users_1d").isNotNull()))
