"""Raw transaction CSV files: parse, type, stamp, reject and publish.

Input is one row per line of each raw file (``file_name, line_no,
line_text, line_id``).  Line 1 of a file is its header; columns are found
by header name, so order is free and extra columns are ignored.  A data
line is accepted when its field count matches the header and its numbers
parse; every other non-blank line is returned as a reject with a reason,
so kept plus rejected always equals the lines read.

Each line is joined to its file's header.  The header table has one row per
file; adaptive execution broadcasts it when its measured size is small and
otherwise runs a shuffle join that splits a skewed (very large) file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardstream.functions.csv_text import (is_blank, split_fields, strip_bom,
                                           strip_line_end)
from cardstream.operators.running_totals import running_totals
from cardstream.schema import (CSV_COLUMN_FOR_FIELD, FIELD_NAMES, INTEGER_FIELDS, MESSAGE_SCHEMA)

SOURCE_NAME = "csv_producer"
INTEGER_TEXT = r"^-?[0-9]+$"
DECIMAL_TEXT = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
ISO_LOCAL = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
TOPIC_PARTITIONS = 12
#: Files that an error about missing columns names.
NAMED_FILES = 5


class MissingHeaderError(ValueError):
    """A raw file lacks one of the 15 required header names."""


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header names, as parsed from line 1."""
    first = lines.where(F.col("line_no") == 1)
    return first.select("file_name", split_fields(strip_bom(strip_line_end(F.col("line_text")))).alias(
        "header"))


def check_headers(headers: DataFrame) -> None:
    """Raise MissingHeaderError when a file lacks a required column name."""
    missing = F.filter(F.array(*[F.lit(n) for n in CSV_COLUMN_FOR_FIELD.values()]),
                       lambda n: ~F.array_contains(F.col("header"), n))
    bad = (headers.select("file_name", missing.alias("missing"))
           .where(F.size("missing") > 0).limit(NAMED_FILES + 1).collect())
    if bad:
        detail = "; ".join(f"{r.file_name}: {', '.join(r.missing)}" for r in bad[:NAMED_FILES])
        if len(bad) > NAMED_FILES:
            detail += "; and more files"
        raise MissingHeaderError(f"raw CSV files lack required columns: {detail}")


def parsed_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Non-blank data lines with their fields, the header, and an acceptance verdict."""
    data = (lines.where(F.col("line_no") > 1)
            .withColumn("_text", strip_line_end(F.col("line_text")))
            .where(~is_blank(F.col("_text"))))
    joined = data.join(headers, "file_name", "inner")
    fields = split_fields(F.col("_text"))
    joined = joined.withColumns({"_fields": fields, "_n": F.size(fields).cast("int"),
                                 "_width": F.size("header").cast("int")})

    def cell(field: str) -> Column:
        pos = F.array_position(F.col("header"), F.lit(CSV_COLUMN_FOR_FIELD[field]))
        return F.try_element_at(F.col("_fields"), pos.cast("int"))

    cells = {f"_c_{f}": cell(f) for f in FIELD_NAMES[:15]}
    joined = joined.withColumns(cells)
    numbers_ok = F.lit(True)
    for f in INTEGER_FIELDS:
        c = F.col(f"_c_{f}")
        numbers_ok = numbers_ok & c.rlike(INTEGER_TEXT) & c.try_cast("int").isNotNull()
    numbers_ok = numbers_ok & F.col("_c_amount").rlike(DECIMAL_TEXT)
    reason = (F.when(F.col("_n") != F.col("_width"), F.lit("field_count"))
              .when(~numbers_ok, F.lit("bad_number")))
    return joined.withColumn("_reason", reason)


def _records(parsed: DataFrame, ingested_at: Column | None) -> DataFrame:
    stamp = ingested_at if ingested_at is not None else F.date_format(F.current_timestamp(), ISO_LOCAL)
    cols = []
    for f in FIELD_NAMES[:15]:
        c = F.col(f"_c_{f}")
        if f in INTEGER_FIELDS:
            cols.append(c.try_cast("int").alias(f))
        elif f == "amount":
            cols.append(c.try_cast("double").alias(f))
        else:
            cols.append(c.alias(f))
    return parsed.select("line_id", *cols, stamp.alias("ingested_at"),
                         F.lit(SOURCE_NAME).alias("source"))


def ingest(lines: DataFrame, *, strict: bool = False, ingested_at: Column | None = None,
           validate_headers: bool = True) -> DataFrame:
    """Accepted records: line_id plus the 17 transaction fields.

    ``strict`` makes the job fail at the first rejected line instead of
    setting it aside.
    """
    headers = file_headers(lines)
    if validate_headers:
        check_headers(headers)
    parsed = parsed_lines(lines, headers)
    if strict:
        parsed = parsed.withColumn("_reason", F.when(
            F.col("_reason").isNotNull(),
            F.raise_error(F.concat(F.lit("rejected CSV line "), F.col("line_id").cast("string"),
                                   F.lit(": "), F.col("_reason")))))
    return _records(parsed.where(F.col("_reason").isNull()), ingested_at)


def rejects(lines: DataFrame, *, validate_headers: bool = True) -> DataFrame:
    """Non-blank data lines that ingestion refuses, with the reason."""
    headers = file_headers(lines)
    if validate_headers:
        check_headers(headers)
    parsed = parsed_lines(lines, headers)
    return parsed.where(F.col("_reason").isNotNull()).select(
        "line_id", "file_name", "line_no", F.col("_text").alias("line_text"),
        F.col("_n").alias("field_count"), F.col("_reason").alias("reason"))


def encode_messages(records: DataFrame, partitions: int = TOPIC_PARTITIONS) -> DataFrame:
    """Records as topic messages: key is user_id (null when ''), value the JSON record.

    Equal keys always map to one partition; keyless messages spread by line.
    """
    key = F.when(F.col("user_id") != F.lit(""), F.col("user_id"))
    value = F.to_json(F.struct(*[F.col(n) for n in FIELD_NAMES]), {"ignoreNullFields": "false"})
    part = F.when(key.isNotNull(), F.pmod(F.xxhash64(key), F.lit(partitions))).otherwise(
        F.pmod(F.col("line_id"), F.lit(partitions))).cast("int")
    return records.select("line_id", key.alias("msg_key"), value.alias("msg_value"),
                          part.alias("log_partition"))


def publish_to_folder(messages: DataFrame, topic_path: str, name: str | None = None) -> None:
    """Append encoded messages to a topic folder in the topic file layout.

    Each publish has a name, and one that is repeated after a failure sends
    nothing twice.  Its messages first go, with their offsets, to a folder that
    readers of the topic do not see; from there each file is moved into the
    topic, and the empty folder stays as a record.  What an earlier publish left
    behind is moved first.

    Offsets go on from the highest one of each partition without gaps, in the
    order of ``line_id`` where the messages have one.  One publisher may write
    at a time.
    """
    spark = messages.sparkSession
    outbox = f"{topic_path}/_outbox"
    Path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = Path(topic_path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def deliver() -> None:
        for complete in fs.globStatus(Path(f"{outbox}/*/_SUCCESS")) or []:
            folder = complete.getPath().getParent()
            for part in fs.globStatus(Path(f"{folder}/part-*")):
                fs.rename(part.getPath(), Path(f"{topic_path}/{part.getPath().getName()}"))

    deliver()
    name = name or uuid.uuid4().hex
    if fs.globStatus(Path(f"{outbox}/{name}@*/_SUCCESS")):
        return
    last = {}
    if fs.globStatus(Path(f"{topic_path}/*.parquet")):
        topic = spark.read.schema(MESSAGE_SCHEMA).parquet(topic_path)
        last = dict(topic.groupBy("log_partition").agg(F.max("log_offset")).collect())
    order = F.col("line_id") if "line_id" in messages.columns else F.xxhash64("msg_key", "msg_value")
    numbered = running_totals(messages.withColumn("_order", order), ["log_partition", "_order"], {"_place": F.lit(1)})
    # Places count all messages; each partition starts where the ones before it end.
    first, before = [], 0
    for partition, count in sorted(numbered.groupBy("log_partition").count().collect()):
        first += [F.lit(partition), F.lit(last.get(partition, -1) - before)]
        before += count
    if not first:
        return
    # An attempt that dies leaves a folder of its own without _SUCCESS, which is never delivered.
    numbered.select(
        (F.col("_place") + F.create_map(*first)[F.col("log_partition")]).cast("long").alias("log_offset"),
        F.col("log_partition"),
        F.encode(F.col("msg_key"), "UTF-8").alias("msg_key"),
        F.encode(F.col("msg_value"), "UTF-8").alias("msg_value"),
        F.current_timestamp().alias("broker_ts"),
    ).write.parquet(f"{outbox}/{name}@{uuid.uuid4().hex}")
    deliver()


def to_kafka_rows(messages: DataFrame) -> DataFrame:
    """Encoded messages as the Kafka sink expects them: UTF-8 ``key`` and ``value``."""
    return messages.select(F.encode(F.col("msg_key"), "UTF-8").alias("key"),
                           F.encode(F.col("msg_value"), "UTF-8").alias("value"))


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Write encoded messages to Kafka (needs the Spark Kafka connector).

    The producer's partitioner places equal keys in one partition.
    """
    (to_kafka_rows(messages)
     .write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic)
     .option("kafka.acks", "all")
     .save())
