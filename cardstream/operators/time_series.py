"""Event-time views: hourly windows, daily trends, lateness, user activity span.

Transaction time is read from year, month, day and a clock time, as UTC.
Windows are fixed-size and epoch-aligned, so late rows land in their own
window however late they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardstream.functions.enrich import real_date, transaction_time, utc_date
from cardstream.functions.measures import finish_standard, is_fraud, rate, standard_aggs
from cardstream.operators.summaries import daily_volume


def with_transaction_time(df: DataFrame) -> DataFrame:
    """Rows that have a transaction time, with it as ``transaction_time``."""
    # Taken out of an array, the time is computed before the filter and not once more inside it, with the parsing
    # of the message that it needs.
    return (df.withColumn("transaction_time", F.explode(F.array(transaction_time())))
            .where(F.col("transaction_time").isNotNull()))


def late_arrivals(decoded: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Messages whose broker time is more than ``threshold_seconds`` after the transaction."""
    timed = with_transaction_time(decoded)
    lateness = F.expr(
        "(unix_micros(kafka_timestamp) - unix_micros(transaction_time)) div 1000000")
    return (timed.withColumn("lateness_seconds", lateness)
            .where(F.col("lateness_seconds") > F.lit(threshold_seconds))
            .select("log_partition", "log_offset", "message_key", "transaction_time",
                    F.col("kafka_timestamp").alias("broker_ts"), "lateness_seconds"))


def hourly_window_measures(txns: DataFrame) -> DataFrame:
    """Standard measures per one-hour event-time window."""
    timed = with_transaction_time(txns).withColumn(
        "window_start", F.window("transaction_time", "1 hour")["start"])
    return finish_standard(timed.groupBy("window_start").agg(*standard_aggs()), ["window_start"])


def daily_fraud_trend(txns: DataFrame, days: int = 7) -> DataFrame:
    """Daily fraud rate and the rate over the trailing ``days`` dates present.

    The window runs over the per-date aggregate, one row per calendar day,
    so its size is bounded by the calendar, not by the data.
    """
    daily = daily_volume(txns).select("txn_date", "transaction_count", "fraud_count", "fraud_rate")
    w = (Window.orderBy(F.unix_date("txn_date"))
         .rangeBetween(-(days - 1), Window.currentRow))
    return daily.select(
        "txn_date", "transaction_count", "fraud_count", "fraud_rate",
        rate(F.sum("fraud_count").over(w), F.sum("transaction_count").over(w)).alias(
            "trailing_7d_rate"))


def user_first_last_seen(txns: DataFrame) -> DataFrame:
    """Per user: first and last transaction time, active UTC days, row count."""
    timed = with_transaction_time(txns).where(
        F.col("user_id").isNotNull() & (F.col("user_id") != ""))
    return timed.groupBy("user_id").agg(
        F.min("transaction_time").alias("first_txn"),
        F.max("transaction_time").alias("last_txn"),
        F.count_distinct(utc_date("transaction_time")).alias("active_days"),
        F.count(F.lit(1)).alias("transaction_count"),
    )


def merchant_weekly_fraud_trend(txns: DataFrame, weeks: int = 4) -> DataFrame:
    """Weekly fraud rate per merchant (name, city) and the rate over its trailing weeks.

    Weeks start on Monday.  The trailing window runs over the merchant's own
    weekly rows (at most one per calendar week), so it stays small.
    """
    dated = txns.withColumn("_d", real_date()).where(F.col("_d").isNotNull())
    week = F.date_sub(F.col("_d"), F.pmod(F.dayofweek("_d") + F.lit(5), F.lit(7)))
    weekly = dated.groupBy("merchant_name", "merchant_city", week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.count_if(is_fraud()).alias("fraud_count"))
    w = (Window.partitionBy("merchant_name", "merchant_city")
         .orderBy(F.unix_date("week_start")).rangeBetween(-7 * (weeks - 1), Window.currentRow))
    return weekly.select(
        "merchant_name", "merchant_city", "week_start", "transaction_count", "fraud_count",
        rate("fraud_count", "transaction_count").alias("fraud_rate"),
        rate(F.sum("fraud_count").over(w), F.sum("transaction_count").over(w)).alias(
            "trailing_4w_rate"))
