"""The transactions topic: reading messages and decoding them.

A topic is read either from Kafka or from a folder of Parquet files holding
the same envelope (``log_offset, log_partition, msg_key, msg_value,
broker_ts``).  Everything after the source is shared, so batch jobs and
streams decode and enrich messages with the same expressions.

Decoding follows the wire format of the producer: ``msg_value`` is a UTF-8
JSON object with the 17 transaction fields.  A field that is missing, JSON
null or of the wrong type becomes null while the other fields keep their
values; a value that is not a JSON object gives 17 nulls, and the row is still
kept so that counts cover every message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardstream.functions.enrich import enrich_columns
from cardstream.schema import (BRONZE_COLUMNS, FIELD_NAMES, MESSAGE_SCHEMA, NUMBER_FIELDS,
                               TRANSACTION_SCHEMA)

#: Spark's parser also takes single quotes and NaN unless told otherwise.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a topic stored as Parquet (a file or a folder of files)."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def stream_messages(spark: SparkSession, path: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a topic stored as Parquet, from the earliest file on.

    ``path`` names the table, whether that is one file or a folder of parts.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A stream takes a path without wildcards for a folder; a pattern that only this name matches fits both.
    return reader.parquet(path if "*" in path else f"{path[:-1]}[{path[-1]}]")


def kafka_messages(spark: SparkSession, bootstrap_servers: str, topic: str, *,
                   starting_offsets: str = "earliest", streaming: bool = True) -> DataFrame:
    """Read the topic from Kafka and rename the envelope to the file layout.

    Needs the Spark Kafka connector on the classpath.  The default starts from
    the earliest offset so that a first run does not skip messages already in
    the topic.
    """
    reader = spark.readStream if streaming else spark.read
    raw = (reader.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .option("failOnDataLoss", "true")
           .load())
    return from_kafka_rows(raw)


def from_kafka_rows(raw: DataFrame) -> DataFrame:
    """Kafka source rows (key, value, partition, offset, timestamp, ...) in the topic file layout."""
    return raw.select(
        F.col("offset").alias("log_offset"),
        F.col("partition").alias("log_partition"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("broker_ts"),
    )


def is_json(text: Column) -> Column:
    """Whether the whole text is one JSON value; a repeated key is allowed.

    Spark's parser ignores what follows the first value.  So the text is read
    as the first of two list items, and the second must come out as well.
    """
    end = F.crc32(text.cast("binary")).cast("string")
    items = F.from_json(F.concat(F.lit("["), text, F.lit(","), end, F.lit("]")), "array<string>", STRICT_JSON)
    return F.coalesce(F.is_valid_utf8(text) & (F.size(items) == 2) & (F.try_element_at(items, F.lit(2)) == end),
                      F.lit(False))


def is_object(text: Column) -> Column:
    """Whether the whole text is one JSON object."""
    return text.rlike(r"^\s*\{") & is_json(text)


#: A number outside of strings, after what lies between it and the number before.
_NEXT_NUMBER = r'\G((?:[^"0-9-]|"(?:[^"\\]|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def _string_field(text: Column, parsed: Column, name: str) -> Column:
    """A field that holds a JSON string, or a number as written; other types are null.

    The parser returns any type as text, so a value that may come from
    another type is looked at again; few are.  It also writes numbers its own
    way (1e3 as 1000.0), so those are put in quotes and parsed again.
    """
    value = parsed[name]
    kind = F.schema_of_variant(F.from_json(text, f"{name} variant", STRICT_JSON)[name])
    number = F.from_json(F.regexp_replace(text, _NEXT_NUMBER, '$1"$2"'), f"{name} string", STRICT_JSON)[name]
    return (F.when(value.isNull() | ~value.rlike(r"^([\[{]|true$|false$|-?[0-9]+(\.|E))"), value)
            .when(kind == "STRING", value)
            .when(kind.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), number))


def _clean_amount(amount: Column) -> Column:
    # JSON has no NaN or infinity; Spark's parser accepts them from strings,
    # which the wire format treats as the wrong type.
    return F.when(~(F.isnan(amount) | (F.abs(amount) == F.lit(float("inf")))), amount)


def decode(messages: DataFrame) -> DataFrame:
    """Envelope plus the 17 typed transaction fields, one row per message."""
    text = F.col("msg_value").cast("string")
    # Without inner braces nothing but white space can follow the object, which saves a second look.
    alone = F.is_valid_utf8(text) & (text.rlike(r"^\s*\{[^{}]*+\}\s*$") | is_object(text))
    # Outside any condition, so that Spark parses a message once for all its fields.
    t = F.from_json(F.when(alone, text), TRANSACTION_SCHEMA, STRICT_JSON)
    fields = [(_clean_amount(t[n]) if n == "amount" else t[n] if n in NUMBER_FIELDS else _string_field(text, t, n))
              .alias(n) for n in FIELD_NAMES]
    return messages.select(
        F.col("log_partition"),
        F.col("log_offset"),
        F.col("msg_key").cast("string").alias("message_key"),
        F.col("broker_ts").alias("kafka_timestamp"),
        *fields,
    )


def enrich(decoded: DataFrame, processing_time: Column | None = None) -> DataFrame:
    """Add transaction_datetime, hour, is_weekend, amount_category, processing_time."""
    return decoded.withColumns(enrich_columns(processing_time))


def bronze_rows(messages: DataFrame, processing_time: Column | None = None) -> DataFrame:
    """Decode and enrich messages into bronze rows, in bronze column order."""
    return enrich(decode(messages), processing_time).select(*BRONZE_COLUMNS)


def transactions(spark: SparkSession, messages_path: str) -> DataFrame:
    """Batch view of the topic as enriched transactions (the bronze rows)."""
    return bronze_rows(read_messages(spark, messages_path))
