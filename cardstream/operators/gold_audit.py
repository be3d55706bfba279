"""Checking a gold table against totals computed again from the topic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMPARED = ["transaction_count", "fraud_count", "total_amount"]


def audit_gold(gold: DataFrame, expected: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key with an issue, the first that applies.

    ``duplicate``: the gold table has several rows of the key; ``missing``: it
    has none; ``unknown``: no such key is expected; ``stale``: a count or the
    amount, in whole cents, differs.  Both tables are put under each other and
    grouped, so null keys meet like any others and no key is joined.
    """
    rows = gold.select(*keys, *COMPARED, F.lit(1).alias("_gold")).unionByName(
        expected.select(*keys, *COMPARED, F.lit(0).alias("_gold")))

    def only(column: str, side: int) -> Column:
        return F.max(F.when(F.col("_gold") == side, F.col(column)))

    both = rows.groupBy(*keys).agg(
        F.sum("_gold").alias("gold_rows"), F.count_if(F.col("_gold") == 0).alias("_expected_rows"),
        *[only(c, side).alias(f"_{c}_{side}") for c in COMPARED for side in (0, 1)])

    def same(column: str) -> Column:
        sides = [F.col(f"_{column}_{side}") for side in (0, 1)]
        if column == "total_amount":
            sides = [F.round(s * 100) for s in sides]
        return sides[0].eqNullSafe(sides[1])

    issue = (F.when(F.col("gold_rows") > 1, "duplicate").when(F.col("gold_rows") == 0, "missing")
             .when(F.col("_expected_rows") == 0, "unknown")
             .when(~(same("transaction_count") & same("fraud_count") & same("total_amount")), "stale"))
    single = F.col("gold_rows") == 1
    return both.withColumn("issue", issue).where(F.col("issue").isNotNull()).select(
        *keys, "issue", "gold_rows",
        F.when(single, F.col("_transaction_count_1")).alias("gold_count"),
        F.when(single, F.col("_total_amount_1")).alias("gold_amount"),
        F.col("_transaction_count_0").alias("expected_count"), F.col("_total_amount_0").alias("expected_amount"))
