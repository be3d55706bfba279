"""Aggregate measures shared by the summaries and gold tables.

Money is added as decimals: the sum is exact, does not depend on the order rows
arrive in, and is returned as a double rounded to cents.  Averages
divide that total by the number of non-null amounts.  Rates are percentages
rounded to two places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FRAUD_LABEL = "Yes"
NO_ERROR = "No"


def money_parts(amount: str | Column = "amount") -> list[Column]:
    """The sum of non-null amounts in a form that can be added up further: as a decimal and as a double.

    The decimal is null when an amount (from 1e20 on) or the sum has no place in it.
    """
    a = F.col(amount) if isinstance(amount, str) else amount
    return [_whole_sum(a.try_cast("decimal(28,8)"), a).alias("_exact"), F.sum(a).alias("_rough")]


def _whole_sum(decimals: Column, of: Column) -> Column:
    return F.when(F.count(decimals) == F.count(of), F.try_sum(decimals))


def added_money() -> Column:
    """Total of groups of ``money_parts``, rounded to cents once."""
    exact = _whole_sum(F.col("_exact"), F.col("_rough"))
    return F.coalesce(F.round(exact, 2).cast("double"), F.round(F.sum("_rough"), 2))


def money_sum(amount: str | Column = "amount") -> Column:
    """Sum of non-null amounts, rounded to cents once; null when there is none.

    Groups with amounts too large for a decimal are added as doubles.
    """
    exact, rough = money_parts(amount)
    return F.coalesce(F.round(exact, 2).cast("double"), F.round(rough, 2))


def is_fraud(col: str = "is_fraud") -> Column:
    """True only for the exact label 'Yes' (case and spaces matter)."""
    return F.col(col) == F.lit(FRAUD_LABEL)


def has_error(col: str = "errors") -> Column:
    """True when errors is not null and not exactly 'No'; '' counts as an error."""
    return F.col(col) != F.lit(NO_ERROR)


def rate(count: str | Column, total: str | Column) -> Column:
    """round(count / total * 100, 2)."""
    c = F.col(count) if isinstance(count, str) else count
    t = F.col(total) if isinstance(total, str) else total
    return F.round(F.try_divide(c, t) * F.lit(100.0), 2)


def standard_aggs() -> list[Column]:
    """transaction_count, total_amount, amount count, fraud_count (partial-aggregatable)."""
    return [
        F.count(F.lit(1)).alias("transaction_count"),
        money_sum("amount").alias("total_amount"),
        F.count("amount").alias("_amounts"),
        F.count_if(is_fraud()).alias("fraud_count"),
    ]


def finish_standard(df: DataFrame, keys: list[str]) -> DataFrame:
    """Turn the partial sums of ``standard_aggs`` into the standard measures."""
    return df.select(
        *keys,
        "transaction_count",
        "total_amount",
        F.try_divide(F.col("total_amount"), F.col("_amounts")).alias("avg_amount"),
        "fraud_count",
        rate("fraud_count", "transaction_count").alias("fraud_rate"),
    )


def standard_measures(df: DataFrame, keys: list[str]) -> DataFrame:
    """Group by ``keys`` (nulls form their own groups) and compute the standard measures."""
    return finish_standard(df.groupBy(*keys).agg(*standard_aggs()), keys)
