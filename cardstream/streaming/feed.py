"""The enriched feed: headered CSV parts for BI, with a console preview alongside.

Both sinks read the same enriched stream.  The CSV sink appends one
headered part per task and micro-batch, records committed parts in the
sink's commit log (``_spark_metadata``) and checkpoints its progress; the
BI extract later reads only committed parts.  Files are standard CSV:
comma separated, double-quote quoting with a doubled quote inside, null as
an empty field and '' as an empty quoted field.  Timestamps keep
microseconds so values read back unchanged.

Card numbers are written unmasked unless the caller passes ``columns``
without them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardstream.schema import ENRICHED_COLUMNS, ENRICHED_SCHEMA
from cardstream.sources.files import read_records
from cardstream.sources.topic import bronze_rows

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "timestampFormat": TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Writing: null becomes an empty field, '' an empty quoted field.
CSV_WRITE_OPTIONS = {**CSV_OPTIONS, "nullValue": "", "emptyValue": '""'}
# Reading: an empty field is null and an empty quoted field is ''.  The
# null marker is a character that never occurs in text, so the reader keeps
# the two apart.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000", "emptyValue": ""}
DEFAULT_INTERVAL = "10 seconds"
POLL_SECONDS = 2


def enriched_feed(messages: DataFrame, columns: Sequence[str] = ENRICHED_COLUMNS) -> DataFrame:
    return bronze_rows(messages).select(*columns)


def start_csv_sink(feed: DataFrame, sink_path: str, checkpoint: str, *, catch_up: bool = True,
                   interval: str = DEFAULT_INTERVAL) -> StreamingQuery:
    writer = (feed.writeStream.format("csv").options(**CSV_WRITE_OPTIONS)
              .outputMode("append").option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if catch_up else writer.trigger(processingTime=interval)
    return writer.start(sink_path)


def start_console(feed: DataFrame, *, rows: int = 20, catch_up: bool = True,
                  checkpoint: str | None = None) -> StreamingQuery:
    """Print the first rows of each micro-batch, with whole values.

    Only the printed rows come to the driver; Spark's own console sink brings it the whole batch.
    """
    def show(batch: DataFrame, batch_id: int) -> None:
        print(f"Batch: {batch_id}")
        batch.show(rows, truncate=False)

    writer = feed.writeStream.foreachBatch(show).outputMode("append")
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if catch_up else writer
    return writer.start()


def run_feed(spark: SparkSession, messages: DataFrame, sink_path: str, checkpoint: str, *,
             console: bool = True, catch_up: bool = True) -> None:
    """Run the CSV sink and the console preview; return when either one stops.

    When one stops (finished or failed), the other is stopped too and a
    failure is raised.
    """
    feed = enriched_feed(messages)
    queries = [start_csv_sink(feed, sink_path, checkpoint, catch_up=catch_up)]
    if console:
        queries.append(start_console(feed, catch_up=catch_up))
    try:
        if catch_up:
            for q in queries:
                q.awaitTermination()
        else:
            # Poll these queries: the session may hold other, older ones.
            while all(q.isActive for q in queries):
                queries[0].awaitTermination(POLL_SECONDS)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
        spark.streams.resetTerminated()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def read_parts(spark: SparkSession, sink_path: str) -> DataFrame:
    """Committed parts of the sink read back with their header (honours the commit log).

    Text may hold line breaks, so each part, which one task wrote, is read by one task.
    """
    return spark.read.schema(ENRICHED_SCHEMA).options(**CSV_READ_OPTIONS, multiLine="true").csv(sink_path)


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """An extract file of any size read back in the columns of the feed."""
    row = F.from_csv("line_text", ENRICHED_SCHEMA.toDDL(), CSV_READ_OPTIONS)
    return read_records(spark, path).where(F.col("line_no") > 1).select(F.inline(F.array(row)))
