"""Jobs over raw files and sink folders: CSV ingestion, topic publishing,
BI extract consolidation and the gold-table upsert.  Each is ``(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardstream.operators import analyses, extract, ingest, restore, upsert
from cardstream.plans.batch import MESSAGES, transactions
from cardstream.operators.star_schema import StarSchema
from cardstream.session import new_run_dir, read_table, work_root
from cardstream.sources.files import read_sink_folder
from cardstream.sources.topic import stream_messages
from cardstream.streaming import feed
from cardstream.streaming.medallion import catch_up

RAW_LINES = "txn_csv_lines"
PART_LINES = "feed_part_lines"
SINK_LOG = "feed_sink_log"
GOLD_MERCHANT_PRIOR = "gold_merchant_prior"


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted records; rejected lines are written to a quarantine table with their reason."""
    lines = read_table(spark, data_dir, RAW_LINES)
    ingest.rejects(lines).write.parquet(f"{new_run_dir(spark, 'csv_quarantine')}/rejects")
    return ingest.ingest(lines)


def csv_ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.rejects(read_table(spark, data_dir, RAW_LINES))


def csv_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish accepted records to a fresh topic folder; return the messages sent.

    Rejected lines go to a quarantine table next to the topic, with their reason.
    """
    lines = read_table(spark, data_dir, RAW_LINES)
    run = new_run_dir(spark, "topic")
    ingest.rejects(lines).write.parquet(f"{run}/rejects")
    ingest.encode_messages(ingest.ingest(lines)).write.parquet(f"{run}/outbox")
    messages = spark.read.parquet(f"{run}/outbox")
    ingest.publish_to_folder(messages, f"{run}/transactions")
    return messages


def extract_file(spark: SparkSession, name: str) -> str:
    """Where BI tools find an extract; the path never changes."""
    return f"{work_root(spark)}/cardstream/bi/{name}"


def _parts(spark, data_dir):
    return read_table(spark, data_dir, PART_LINES), read_table(spark, data_dir, SINK_LOG)


def bi_extract_consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the extract file of the feed parts and return the rows it holds.

    Without any valid row the file stays as it is.
    """
    lines, log = _parts(spark, data_dir)
    extract.refresh_extract(spark, lines, log, extract_file(spark, "feed_parts.csv"))
    return extract.extract_rows(lines, log)


def bi_extract_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, log = _parts(spark, data_dir)
    return extract.extract_rejects(lines, log)


def bi_extract_report(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, log = _parts(spark, data_dir)
    return extract.extract_report(lines, log)


def bi_extract_naive_count(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, log = _parts(spark, data_dir)
    return extract.extract_rows(lines, log, naive=True)


def bronze_restore_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the bronze table from the feed's committed parts and return it; rejected records are set aside."""
    run = new_run_dir(spark, "bronze_restore")
    restore.feed_records(*_parts(spark, data_dir)).write.parquet(f"{run}/records")
    records = spark.read.parquet(f"{run}/records")
    restore.rejected_records(records).write.parquet(f"{run}/rejects")
    restore.restored_transactions(records).write.parquet(f"{run}/bronze")
    return spark.read.parquet(f"{run}/bronze")


def _publish_records(spark: SparkSession, data_dir: str, topic: str) -> None:
    """Send the accepted records of the raw CSV files to a topic; rejected lines go beside it, with their reason."""
    lines = read_table(spark, data_dir, RAW_LINES)
    ingest.rejects(lines).write.parquet(f"{topic}_rejects")
    ingest.publish_to_folder(ingest.encode_messages(ingest.ingest(lines)), topic, name=RAW_LINES)


def csv_to_bi_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the raw CSV files through topic and feed to the extract file that BI tools open.

    The file has the same name every time.  A run without any accepted record leaves it as it is.
    """
    run = new_run_dir(spark, "csv_to_bi_extract")
    _publish_records(spark, data_dir, f"{run}/topic")
    feed.run_feed(spark, stream_messages(spark, f"{run}/topic"), f"{run}/parts", f"{run}/checkpoint", console=False)
    target = extract_file(spark, "transactions.csv")
    extract.refresh_extract(spark, *read_sink_folder(spark, f"{run}/parts"), target, standard=True)
    return feed.read_extract(spark, target)


def csv_backfill_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish further CSV files to a topic in use and bring bronze and the six gold tables up to date.

    Returns the gold table of users.  Users without new messages keep their rows.
    """
    run = new_run_dir(spark, "csv_backfill")
    topic = f"{run}/topic"
    read_table(spark, data_dir, MESSAGES).write.parquet(topic)
    catch_up(spark, topic, f"{run}/lake")
    _publish_records(spark, data_dir, topic)
    return catch_up(spark, topic, f"{run}/lake").gold_table(spark, "user_behavior")


def bi_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the transactions as facts and dimensions for BI tools; return the facts, which hold no card numbers."""
    run = new_run_dir(spark, "star_schema")
    transactions(spark, data_dir).write.parquet(f"{run}/bronze")
    star = StarSchema(spark, f"{run}/star")
    star.load(0, spark.read.parquet(f"{run}/bronze"))
    return star.table("facts")


def gold_keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge fresh merchant totals into the existing merchant gold table.

    The existing table is the first batch of a gold store, the fresh totals the second.
    """
    spec = analyses.MERCHANT_PERFORMANCE
    prior = read_table(spark, data_dir, GOLD_MERCHANT_PRIOR)
    updates = spec.aggregate(transactions(spark, data_dir)).select(*prior.columns)
    store = upsert.GoldStore(spark, new_run_dir(spark, "gold_merchant"), spec.keys)
    store.upsert(0, prior)
    store.upsert(1, updates)
    return store.read()
