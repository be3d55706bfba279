"""Checks on the raw topic: bad values, schema drift, copies, partition balance.

These read the message envelope directly.  What counts as an object is the
same rule as in decoding; Spark's VARIANT type tells the types of fields apart
without a Python parser.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardstream.schema import FIELD_NAMES, INTEGER_FIELDS, NUMBER_FIELDS
from cardstream.sources.topic import STRICT_JSON, is_json, is_object

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _value_text() -> Column:
    return F.col("msg_value").cast("string")


def value_problem() -> Column:
    """Why a message value is not a transaction object, or null when it is one."""
    return (F.when(F.col("msg_value").isNull(), F.lit("null"))
            .when(F.octet_length("msg_value") == 0, F.lit("empty"))
            .when(~is_json(_value_text()), F.lit("not_json"))
            .when(~is_object(_value_text()), F.lit("not_object")))


def quarantine(messages: DataFrame) -> DataFrame:
    """Messages whose value cannot be decoded into a transaction, with the reason."""
    return (messages.withColumn("reason", value_problem())
            .where(F.col("reason").isNotNull())
            .select("log_partition", "log_offset",
                    F.col("msg_key").cast("string").alias("message_key"),
                    _value_text().alias("message_value"), "reason"))


def _field_issue(v: Column, keys: Column, name: str) -> Column:
    """'missing', 'null', 'wrong_type' or null (fine) for one field of an object."""
    fv = v[name]
    kind = F.schema_of_variant(fv)
    if name in INTEGER_FIELDS:
        ok = kind.isin(*_INTEGER_TYPES)
    elif name in NUMBER_FIELDS:
        ok = kind.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    else:
        ok = kind == F.lit("STRING")
    return (F.when(~F.array_contains(keys, name), F.lit("missing"))
            .when(fv.isNull() | F.is_variant_null(fv), F.lit("null"))
            .when(~ok, F.lit("wrong_type")))


def schema_drift(messages: DataFrame) -> DataFrame:
    """Per (field, issue): messages whose object misses a field, holds null, the wrong
    JSON type, or carries a field outside the 17 ('unknown' under its own name)."""
    variants = ", ".join(f"{n} variant" for n in FIELD_NAMES)
    objects = (messages.select(_value_text().alias("t")).where(is_object(F.col("t")))
               .select(F.from_json("t", variants, STRICT_JSON).alias("v"),
                       F.array_distinct(F.json_object_keys("t")).alias("keys")))
    known = F.array(*[F.lit(n) for n in FIELD_NAMES])
    issues = F.array(*[
        F.struct(F.lit(n).alias("field"), _field_issue(F.col("v"), F.col("keys"), n).alias("issue"))
        for n in FIELD_NAMES])
    unknown = F.transform(
        F.array_except("keys", known),
        lambda k: F.struct(k.alias("field"), F.lit("unknown").alias("issue")))
    found = objects.select(F.explode(F.filter(F.concat(issues, unknown),
                                              lambda s: s["issue"].isNotNull())).alias("x"))
    return found.groupBy(F.col("x.field").alias("field"), F.col("x.issue").alias("issue")).agg(
        F.count(F.lit(1)).alias("messages"))


def first_deliveries(messages: DataFrame) -> DataFrame:
    """One message per group of byte-equal (key, value), the earliest copy, with the number of copies.

    Earliest means smallest broker_ts, then log_offset, then log_partition.
    The grouping shuffles by the message bytes, so a hot key spreads over as
    many reducers as it has distinct values, and copies are combined map-side.
    """
    first = F.min(F.struct("broker_ts", "log_offset", "log_partition"))
    grouped = messages.groupBy("msg_key", "msg_value").agg(
        first.alias("f"), F.count(F.lit(1)).alias("copies"))
    return grouped.select("f.log_partition", "f.log_offset", "msg_key", "msg_value", "f.broker_ts", "copies")


def dedup_messages(messages: DataFrame) -> DataFrame:
    """The messages that ``first_deliveries`` keeps, by position and key."""
    return first_deliveries(messages).select(
        "log_partition", "log_offset", F.col("msg_key").cast("string").alias("message_key"), "broker_ts", "copies")


def partition_balance(messages: DataFrame) -> DataFrame:
    """Rows, keys and the dominant key of each topic partition.

    Counts per (partition, key) are combined map-side first; the per-partition
    pass then sees one row per distinct key.  The share needs the topic total,
    taken over the per-partition rows (one per topic partition).
    """
    per_key = messages.groupBy("log_partition", F.col("msg_key").cast("string").alias("k")).agg(
        F.count(F.lit(1)).alias("n"))
    top = F.min(F.when(F.col("k").isNotNull(), F.struct((-F.col("n")).alias("neg_n"), F.col("k"))))
    per_part = per_key.groupBy("log_partition").agg(
        F.sum("n").alias("messages"),
        F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).alias(
            "null_key_messages"),
        F.count("k").alias("distinct_keys"),
        top.alias("top"),
    )
    total = Window.partitionBy()
    return per_part.select(
        "log_partition", "messages", "null_key_messages", "distinct_keys",
        F.col("top.k").alias("top_key"),
        F.coalesce(-F.col("top.neg_n"), F.lit(0)).cast("long").alias("top_key_messages"),
        (F.col("messages") / F.sum("messages").over(total)).alias("share_of_topic"))
