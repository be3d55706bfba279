"""The six all-history analyses kept as gold tables.

Each analysis is data: a name, its group keys, an optional row filter, the
partial aggregates and the projection that finishes them.  The same spec
drives the batch computation, the streaming aggregate and the keyed upsert,
so the merge keys are always the group keys.

All analyses are single hash aggregates: Spark combines rows map-side before
the shuffle, so a hot key (one user sending a large share of all messages)
costs one partial row per task, not a hot reducer.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardstream.functions.measures import (finish_standard, has_error, is_fraud,
                                           money_sum, rate, standard_aggs)


@dataclass(frozen=True)
class Analysis:
    name: str
    keys: tuple[str, ...]
    aggs: Callable[[], list[Column]]
    finish: Callable[[DataFrame, list[str]], DataFrame]
    row_filter: Callable[[], Column] | None = None

    def aggregate(self, rows: DataFrame, now: Column | None = None) -> DataFrame:
        """Group rows (batch or stream) and return the finished measures.

        ``now`` fixes analysis_timestamp (for reproducible runs); by default it
        is the time the batch is computed.
        """
        if self.row_filter is not None:
            rows = rows.where(self.row_filter())
        grouped = rows.groupBy(*self.keys).agg(*self.aggs())
        return tag(self.finish(grouped, list(self.keys)), self.name, now)


def tag(df: DataFrame, name: str, now: Column | None = None) -> DataFrame:
    """Append analysis_type and analysis_timestamp (when the row was computed)."""
    return df.withColumns({
        "analysis_type": F.lit(name),
        "analysis_timestamp": now if now is not None else F.current_timestamp(),
    })


def _fraud_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("fraud_count"),
        money_sum("amount").alias("fraud_amount"),
        F.count("amount").alias("_amounts"),
    ]


def _fraud_finish(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.select(
        *keys, "fraud_count", "fraud_amount",
        F.try_divide(F.col("fraud_amount"), F.col("_amounts")).alias("avg_fraud_amount"))


def _user_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("transaction_count"),
        money_sum("amount").alias("total_spent"),
        F.count("amount").alias("_amounts"),
        F.count_if(is_fraud()).alias("fraud_count"),
        F.count_if(has_error()).alias("error_count"),
    ]


def _user_finish(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.select(
        *keys, "transaction_count", "total_spent",
        F.try_divide(F.col("total_spent"), F.col("_amounts")).alias("avg_transaction"),
        "fraud_count", "error_count",
        rate("fraud_count", "transaction_count").alias("fraud_rate"),
        rate("error_count", "transaction_count").alias("error_rate"),
    )


HOURLY_PATTERNS = Analysis("hourly_patterns", ("hour",), standard_aggs, finish_standard)
CITY_PERFORMANCE = Analysis("city_performance", ("merchant_city", "merchant_state"),
                            standard_aggs, finish_standard)
MERCHANT_PERFORMANCE = Analysis("merchant_performance", ("merchant_name", "merchant_city", "mcc"),
                                standard_aggs, finish_standard)
FRAUD_PATTERNS = Analysis("fraud_patterns", ("hour", "merchant_city", "amount_category", "use_chip"),
                          _fraud_aggs, _fraud_finish, row_filter=is_fraud)
USER_BEHAVIOR = Analysis("user_behavior", ("user_id",), _user_aggs, _user_finish)
WEEKEND_ANALYSIS = Analysis("weekend_analysis", ("is_weekend",), standard_aggs, finish_standard)

ANALYSES: dict[str, Analysis] = {a.name: a for a in (
    HOURLY_PATTERNS, CITY_PERFORMANCE, MERCHANT_PERFORMANCE, FRAUD_PATTERNS,
    USER_BEHAVIOR, WEEKEND_ANALYSIS)}
