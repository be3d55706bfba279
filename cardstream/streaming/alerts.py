"""Streams derived from the topic: fraud alerts and watermarked hourly totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardstream.functions.measures import finish_standard, is_fraud, standard_aggs
from cardstream.operators.time_series import with_transaction_time
from cardstream.sources.topic import bronze_rows
from cardstream.streaming.gold import start_with_state

ALERT_COLUMNS = ["log_partition", "log_offset", "user_id", "card_number", "amount", "merchant_name",
                 "merchant_city", "mcc", "use_chip", "transaction_datetime", "amount_category"]
#: The state has a row per open hour, however large the topic is; every partition costs files in each micro-batch.
HOURLY_STATE_PARTITIONS = 8


def fraud_alerts(messages: DataFrame) -> DataFrame:
    """Every message labelled exactly 'Yes' as fraud, as an alert row."""
    return bronze_rows(messages).where(is_fraud()).select(*ALERT_COLUMNS)


def start_alert_sink(messages: DataFrame, alert_path: str, checkpoint: str, *,
                     catch_up: bool = True, interval: str = "5 seconds") -> StreamingQuery:
    """Append alerts to a Parquet alert table, checkpointed."""
    writer = (fraud_alerts(messages).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if catch_up else writer.trigger(processingTime=interval)
    return writer.start(alert_path)


def watermarked_hourly_totals(messages: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Standard measures per one-hour event-time window, emitted once per window.

    A window is final once the watermark (latest transaction time seen minus
    ``lateness``) passes its end; rows arriving after that are dropped, which
    keeps state bounded.
    """
    timed = with_transaction_time(bronze_rows(messages)).withWatermark("transaction_time", lateness)
    agg = timed.groupBy(F.window("transaction_time", "1 hour").alias("w")).agg(*standard_aggs())
    agg = agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                     "transaction_count", "total_amount", "_amounts", "fraud_count")
    return finish_standard(agg, ["window_start", "window_end"])


def start_hourly_totals(messages: DataFrame, out_path: str, checkpoint: str, *,
                        lateness: str = "2 hours", catch_up: bool = True,
                        interval: str = "1 minute",
                        state_partitions: int | None = HOURLY_STATE_PARTITIONS) -> StreamingQuery:
    """Append the totals of closed windows to a Parquet table, checkpointed.

    ``state_partitions`` is as in ``gold.start_gold``.
    """
    writer = (watermarked_hourly_totals(messages, lateness).writeStream.format("parquet")
              .outputMode("append").option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if catch_up else writer.trigger(processingTime=interval)
    return start_with_state(messages.sparkSession, lambda: writer.start(out_path), state_partitions)
