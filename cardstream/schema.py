"""Schemas shared by every job.

A card transaction is a flat record of 17 nullable fields.  The enriched
form adds the message envelope in front and five derived columns behind.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 transaction fields in wire order, with their Spark types.
TRANSACTION_FIELDS: list[tuple[str, T.DataType]] = [
    ("user_id", T.StringType()),
    ("card_number", T.StringType()),
    ("year", T.IntegerType()),
    ("month", T.IntegerType()),
    ("day", T.IntegerType()),
    ("time", T.StringType()),
    ("amount", T.DoubleType()),
    ("use_chip", T.StringType()),
    ("merchant_name", T.StringType()),
    ("merchant_city", T.StringType()),
    ("merchant_state", T.StringType()),
    ("zip_code", T.StringType()),
    ("mcc", T.StringType()),
    ("errors", T.StringType()),
    ("is_fraud", T.StringType()),
    ("ingested_at", T.StringType()),
    ("source", T.StringType()),
]

FIELD_NAMES: list[str] = [name for name, _ in TRANSACTION_FIELDS]
INTEGER_FIELDS = ("year", "month", "day")
NUMBER_FIELDS = ("year", "month", "day", "amount")

TRANSACTION_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRANSACTION_FIELDS])

# Raw CSV header names, in the order of TRANSACTION_FIELDS' first 15 fields.
CSV_HEADER_NAMES: list[str] = [
    "User", "Card", "Year", "Month", "Day", "Time", "Amount", "Use Chip",
    "Merchant Name", "Merchant City", "Merchant State", "Zip", "MCC",
    "Errors?", "Is Fraud?",
]
CSV_COLUMN_FOR_FIELD: dict[str, str] = dict(zip(FIELD_NAMES[:15], CSV_HEADER_NAMES))

# The topic as stored on files: one row per message.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("log_offset", T.LongType(), True),
    T.StructField("log_partition", T.IntegerType(), True),
    T.StructField("msg_key", T.BinaryType(), True),
    T.StructField("msg_value", T.BinaryType(), True),
    T.StructField("broker_ts", T.TimestampType(), True),
])

DERIVED_FIELDS: list[tuple[str, T.DataType]] = [
    ("transaction_datetime", T.StringType()),
    ("hour", T.IntegerType()),
    ("is_weekend", T.StringType()),
    ("amount_category", T.StringType()),
    ("processing_time", T.TimestampType()),
]

# Envelope + 17 fields + 5 derived: the columns of CSV parts and BI extracts.
ENRICHED_COLUMNS: list[str] = (
    ["message_key", "kafka_timestamp"] + FIELD_NAMES + [n for n, _ in DERIVED_FIELDS]
)
ENRICHED_SCHEMA = T.StructType(
    [T.StructField("message_key", T.StringType(), True),
     T.StructField("kafka_timestamp", T.TimestampType(), True)]
    + [T.StructField(n, t, True) for n, t in TRANSACTION_FIELDS]
    + [T.StructField(n, t, True) for n, t in DERIVED_FIELDS]
)

# Bronze rows keep the topic position in front of the enriched columns.
BRONZE_COLUMNS: list[str] = ["log_partition", "log_offset"] + ENRICHED_COLUMNS
BRONZE_SCHEMA = T.StructType(
    [T.StructField("log_partition", T.IntegerType(), True),
     T.StructField("log_offset", T.LongType(), True)]
    + list(ENRICHED_SCHEMA.fields)
)
