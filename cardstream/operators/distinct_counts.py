"""Distinct counts, exact and estimated.

Exact distinct counts let Spark plan a two-phase distinct aggregate: rows
are first reduced to one per (group, value) on the map side, so repeated
rows of a hot user collapse before the shuffle.  Estimates use mergeable
sketches whose state is small and fixed per group, which also suits
streaming state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardstream.functions.measures import is_fraud

FRAUD_PATTERN_KEYS = ("hour", "merchant_city", "amount_category", "use_chip")


def unique_users(txns: DataFrame, *keys: str) -> DataFrame:
    """Distinct non-null user_id per group ('' counts as a user)."""
    return txns.groupBy(*keys).agg(F.count_distinct("user_id").alias("unique_users"))


def hourly_unique_users(txns: DataFrame) -> DataFrame:
    return unique_users(txns, "hour")


def weekend_unique_users(txns: DataFrame) -> DataFrame:
    return unique_users(txns, "is_weekend")


def merchant_unique_users(txns: DataFrame) -> DataFrame:
    return unique_users(txns, "merchant_name", "merchant_city", "mcc")


def city_unique_counts(txns: DataFrame) -> DataFrame:
    return txns.groupBy("merchant_city", "merchant_state").agg(
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("merchant_name").alias("unique_merchants"),
    )


def fraud_unique_users(txns: DataFrame) -> DataFrame:
    return txns.where(is_fraud()).groupBy(*FRAUD_PATTERN_KEYS).agg(
        F.count_distinct("user_id").alias("unique_fraud_users"))


def user_reach(txns: DataFrame) -> DataFrame:
    return txns.groupBy("user_id").agg(
        F.count_distinct("merchant_city").alias("cities_visited"),
        F.count_distinct("merchant_name").alias("merchants_used"),
    )


# log2 of the number of HLL buckets.  2^14 buckets give about 0.8% relative
# error; small groups stay in the sketch's exact list mode.
HLL_LG_K = 14


def user_sketch(lg_k: int = HLL_LG_K) -> Column:
    """A mergeable sketch of the distinct non-null users of a group."""
    # The sketch skips empty strings; a fixed prefix keeps '' countable and
    # values distinct.  Nulls stay null and are not counted.
    return F.hll_sketch_agg(F.concat(F.lit("u:"), F.col("user_id")), lg_k)


def approx_unique_users_by_city(txns: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct users per (merchant_city, merchant_state).

    An HLL sketch per group: fixed-size, mergeable state that works as
    streaming state and across partial aggregates.
    """
    return txns.groupBy("merchant_city", "merchant_state").agg(
        F.hll_sketch_estimate(user_sketch(lg_k)).alias("unique_users_estimate"))


# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 1000


def approx_amount_quantiles(txns: DataFrame, key: str = "mcc",
                            accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amount per group."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (txns.groupBy(key).agg(q.alias("_q"))
            .select(key, F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))
