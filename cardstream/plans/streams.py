"""Streaming jobs over a data folder, each ``(spark, data_dir)``.

The topic is the ``card_messages`` table of the folder, read as a file
stream.  Each job runs its queries with an ``availableNow`` trigger in a
fresh run folder under the session's checkpoint directory, waits until the
topic is drained, and returns the table its sinks produced, so a batch
reader can check it.  In production the same ``start_*`` functions run on a
processing-time trigger instead.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardstream.operators.analyses import ANALYSES
from cardstream.session import new_run_dir, read_table, table_path
from cardstream.sources.batch_log import BatchLog
from cardstream.sources.topic import read_messages, stream_messages
from cardstream.streaming import active_users, alerts, bronze, feed, gold, medallion

MESSAGES = "card_messages"
#: Rows of each micro-batch that the console preview prints.
PREVIEW_ROWS = 20
#: Micro-batches in which the running totals replay bronze, at most.
REPLAY_BATCHES = 4
LEDGER = "stream_checkpoint"


def topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_messages(spark, table_path(data_dir, MESSAGES))


def topic_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the topic into a new bronze table and return it."""
    run = new_run_dir(spark, "bronze")
    bronze.run_bronze(topic_stream(spark, data_dir), f"{run}/table", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/table")


def bronze_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart bronze after a stopped stream: write exactly what it had not committed."""
    run = new_run_dir(spark, "bronze_resume")
    ledger = read_table(spark, data_dir, LEDGER)
    remaining = bronze.skip_committed(topic_stream(spark, data_dir), ledger)
    bronze.run_bronze(remaining, f"{run}/table", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/table")


def _bronze_then_gold(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    run = new_run_dir(spark, f"gold_{name}")
    bronze.run_bronze(topic_stream(spark, data_dir), f"{run}/bronze", f"{run}/bronze_checkpoint")
    return gold.run_gold(spark, f"{run}/bronze", name, f"{run}/gold", f"{run}/gold_checkpoint")


def hourly_patterns(spark, data_dir):
    return _bronze_then_gold(spark, data_dir, "hourly_patterns")


def city_performance(spark, data_dir):
    return _bronze_then_gold(spark, data_dir, "city_performance")


def merchant_performance(spark, data_dir):
    return _bronze_then_gold(spark, data_dir, "merchant_performance")


def fraud_patterns(spark, data_dir):
    return _bronze_then_gold(spark, data_dir, "fraud_patterns")


def user_behavior(spark, data_dir):
    return _bronze_then_gold(spark, data_dir, "user_behavior")


def weekend_analysis(spark, data_dir):
    return _bronze_then_gold(spark, data_dir, "weekend_analysis")


def bronze_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """One bronze stream feeding all six gold analyses, each with its own checkpoint.

    Runs the whole pipeline to the end of the topic; any failure or an
    interrupt stops every query.  Returns, per analysis, the size of its
    gold table and the rows it covers.
    """
    run = medallion.start_medallion(spark, topic_stream(spark, data_dir),
                                    new_run_dir(spark, "bronze_to_gold"))
    medallion.await_medallion(spark, run)
    summaries = []
    for name in ANALYSES:
        table = run.gold_table(spark, name)
        counted = "fraud_count" if name == "fraud_patterns" else "transaction_count"
        summaries.append(table.agg(F.count(F.lit(1)).alias("gold_rows"),
                                   F.sum(counted).alias("rows_covered"))
                         .select(F.lit(name).alias("analysis_type"), "gold_rows", "rows_covered"))
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


def running_totals_update_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per micro-batch, the cumulative merchant totals of only the keys that batch changed.

    Bronze is replayed in a few micro-batches, so the update stream has
    several to show.  Each takes its share of the files, which grow in number
    with the topic, so no task has to take a fixed part of all rows.
    """
    run = new_run_dir(spark, "running_totals")
    messages = read_messages(spark, table_path(data_dir, MESSAGES)).count()
    bronze.run_bronze(topic_stream(spark, data_dir), f"{run}/bronze", f"{run}/bronze_checkpoint",
                      rows_per_file=ceil(messages / REPLAY_BATCHES))
    files = len(spark.read.parquet(f"{run}/bronze").inputFiles())
    spec = ANALYSES["merchant_performance"]
    stream = bronze.read_bronze_stream(spark, f"{run}/bronze", max_files_per_trigger=ceil(files / REPLAY_BATCHES))
    log = BatchLog(spark, f"{run}/updates")
    q = (spec.aggregate(stream).writeStream.outputMode("update")
         .foreachBatch(gold.log_batches(log)).option("checkpointLocation", f"{run}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return log.read()


def feed_csv_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream enriched rows into headered CSV parts (plus console preview); read them back."""
    run = new_run_dir(spark, "feed")
    feed.run_feed(spark, topic_stream(spark, data_dir), f"{run}/parts", f"{run}/checkpoint")
    return feed.read_parts(spark, f"{run}/parts")


def feed_console_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the first rows of each micro-batch, with whole values; return how many rows each batch had."""
    run = new_run_dir(spark, "console")
    rows = feed.enriched_feed(topic_stream(spark, data_dir))
    log = BatchLog(spark, f"{run}/batches")

    def show(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.show(PREVIEW_ROWS, truncate=False)
            log.append(batch_id, batch.agg(F.count(F.lit(1)).alias("rows")))
        finally:
            batch.unpersist()

    q = (rows.writeStream.foreachBatch(show).option("checkpointLocation", f"{run}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return log.read()


def fraud_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "alerts")
    alerts.start_alert_sink(topic_stream(spark, data_dir), f"{run}/alerts", f"{run}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{run}/alerts")


def watermarked_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly event-time totals emitted once their window closes under the watermark.

    Rows arriving after the watermark has passed their window are dropped.
    """
    run = new_run_dir(spark, "hourly_totals")
    alerts.start_hourly_totals(topic_stream(spark, data_dir), f"{run}/totals",
                               f"{run}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{run}/totals")


def city_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily and trailing 28-day active users per city, from sketches that bronze's stream leaves."""
    run = new_run_dir(spark, "city_active_users")
    bronze.run_bronze(topic_stream(spark, data_dir), f"{run}/bronze", f"{run}/bronze_checkpoint")
    active_users.run_active_users(spark, f"{run}/bronze", f"{run}/gold", f"{run}/gold_checkpoint")
    return active_users.active_users(spark, f"{run}/gold")
