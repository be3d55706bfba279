"""Grouped summaries over enriched transactions.

Every function takes enriched transactions (batch or stream where the
operator allows it) and returns one aggregate.  Group keys compare text
exactly and keep nulls as their own group, as ``groupBy`` does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardstream.functions.enrich import real_date
from cardstream.functions.measures import is_fraud, money_sum, rate, standard_measures


def by_key(txns: DataFrame, *keys: str) -> DataFrame:
    """Standard measures per distinct value of ``keys``."""
    return standard_measures(txns, list(keys))


def mcc_spend(txns: DataFrame) -> DataFrame:
    return by_key(txns, "mcc")


def state_fraud(txns: DataFrame) -> DataFrame:
    return by_key(txns, "merchant_state")


def entry_method(txns: DataFrame) -> DataFrame:
    return by_key(txns, "use_chip")


def amount_band(txns: DataFrame) -> DataFrame:
    return by_key(txns, "amount_category")


def daily_volume(txns: DataFrame) -> DataFrame:
    """Standard measures per real transaction date; rows without one are left out."""
    dated = txns.withColumn("txn_date", real_date()).where(F.col("txn_date").isNotNull())
    return by_key(dated, "txn_date")


def error_types(txns: DataFrame) -> DataFrame:
    """Each card error on its own, from comma-joined error values.

    Pieces are trimmed; empty pieces and 'No' are dropped; a piece repeated
    within one value counts once for that row.
    """
    pieces = F.array_distinct(F.filter(
        F.transform(F.split(F.col("errors"), ","), lambda p: F.trim(p)),
        lambda p: (p != F.lit("")) & (p != F.lit("No"))))
    exploded = txns.select(F.explode(pieces).alias("error_type"), "is_fraud", "amount")
    return exploded.groupBy("error_type").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.count_if(is_fraud()).alias("fraud_count"),
        money_sum("amount").alias("total_amount"),
    )


def hour_weekend_rollup(txns: DataFrame) -> DataFrame:
    """Counts by (is_weekend, hour) with weekend subtotals and a grand total.

    level 2 is a detail row, 1 a subtotal per is_weekend, 0 the grand total;
    a null hour at level 2 is a real group, told apart from subtotals by level.
    """
    agg = txns.rollup("is_weekend", "hour").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("transaction_count"),
        money_sum("amount").alias("total_amount"),
        F.count_if(is_fraud()).alias("fraud_count"),
    )
    level = (F.lit(2) - F.bit_count(F.col("_gid"))).cast("int")
    return agg.select(level.alias("level"), "is_weekend", "hour", "transaction_count",
                      "total_amount", "fraud_count")


def merchant_mcc_conflicts(txns: DataFrame) -> DataFrame:
    """Merchants (name, city) seen under two or more category codes.

    Pre-aggregates to one row per (merchant, city, mcc) so the list of codes
    per merchant is bounded by the number of distinct codes, not by rows.
    """
    per_code = txns.groupBy("merchant_name", "merchant_city", "mcc").agg(
        F.count(F.lit(1)).alias("n"))
    per_merchant = per_code.groupBy("merchant_name", "merchant_city").agg(
        F.array_sort(F.collect_list("mcc")).alias("mcc_values"),
        F.sum("n").alias("transaction_count"),
    )
    return per_merchant.where(F.size("mcc_values") >= 2).select(
        "merchant_name", "merchant_city", "mcc_values", "transaction_count")


def canonical_merchant(name: str = "merchant_name"):
    """Name trimmed of surrounding white space and lower-cased."""
    return F.lower(F.regexp_replace(F.col(name), r"(?U)^\s+|\s+$", ""))


def merchant_name_variants(txns: DataFrame) -> DataFrame:
    """Canonical merchant names written in two or more exact spellings."""
    spelled = (txns.where(F.col("merchant_name").isNotNull())
               .groupBy("merchant_name").agg(F.count(F.lit(1)).alias("n")))
    per_canon = spelled.groupBy(canonical_merchant().alias("canonical_name")).agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sum("n").alias("transaction_count"),
    )
    return per_canon.where(F.col("spellings") >= 2)


def card_activity(txns: DataFrame) -> DataFrame:
    """Per card: distinct users, spend, fraud, first and last use."""
    user = F.when(F.col("user_id") != F.lit(""), F.col("user_id"))
    return (txns.where(F.col("card_number").isNotNull())
            .groupBy("card_number").agg(
                F.count_distinct(user).alias("user_count"),
                F.count(F.lit(1)).alias("transaction_count"),
                money_sum("amount").alias("total_amount"),
                F.count_if(is_fraud()).alias("fraud_count"),
                F.min("kafka_timestamp").alias("first_seen"),
                F.max("kafka_timestamp").alias("last_seen"),
            ))


def merchant_refunds(txns: DataFrame) -> DataFrame:
    """Refund activity per merchant (name, city, code): negative amounts are refunds.

    refund_count and refunded_amount (the refunds' total, as a positive sum in
    cents) next to all rows and the share of rows that are refunds.
    """
    refund = F.col("amount") < F.lit(0)
    agg = txns.groupBy("merchant_name", "merchant_city", "mcc").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.count_if(refund).alias("refund_count"),
        (-money_sum(F.when(refund, F.col("amount")))).alias("refunded_amount"),
    )
    return agg.withColumn("refund_rate", rate("refund_count", "transaction_count"))
