"""Decoding and enrichment edge cases on made-up messages."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from cardstream.functions.measures import standard_measures
from cardstream.operators import topic_health
from cardstream.schema import FIELD_NAMES, MESSAGE_SCHEMA
from cardstream.sources.topic import bronze_rows, decode


def _messages(spark, values, key=b"u1"):
    ts = dt.datetime(2024, 3, 4, 12, 0, 0)
    rows = [(i, 0, key, None if v is None else v.encode("utf-8"), ts) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


EDGES = [
    # year, month, day, time, amount -> transaction_datetime, hour, is_weekend, amount_category
    ((2024, 3, 4, "09:05:00", 49.99), ("2024-3-4 09:05:00", 9, "No", "Small")),
    ((2024, 3, 9, "00:00:00", 50), ("2024-3-9 00:00:00", 0, "Yes", "Medium")),
    ((2024, 3, 10, "23:59", 499.99), ("2024-3-10 23:59", 23, "Yes", "Medium")),
    ((2024, 2, 29, "7:30:00", 500), ("2024-2-29 7:30:00", 7, "No", "Large")),
    ((2024, 2, 31, "12:00:00", 1999.99), ("2024-2-31 12:00:00", 12, "No", "Large")),
    ((2024, 3, 4, "noon", 2000), ("2024-3-4 noon", None, "No", "Very Large")),
    ((2024, 3, 4, "25:00:00", -20), ("2024-3-4 25:00:00", 25, "No", "Small")),
    ((24, 3, 9, "10:00:00", 1), ("24-3-9 10:00:00", 10, "Yes", "Small")),
    ((None, 3, 9, "10:00:00", None), ("3-9 10:00:00", 10, "No", "Very Large")),
    ((None, None, None, None, None), ("", None, "No", "Very Large")),
]


def test_enrichment_edges(spark):
    values = [json.dumps(dict(zip(["year", "month", "day", "time", "amount"], e))) for e, _ in EDGES]
    got = bronze_rows(_messages(spark, values)).orderBy("log_offset").collect()
    for row, (_, want) in zip(got, EDGES):
        assert (row.transaction_datetime, row.hour, row.is_weekend, row.amount_category) == want


def test_wrong_types_and_bad_values(spark):
    # Made-up message values, including deliberately broken JSON.
    values = ['{"year": "x", "mcc": 7, "amount": "$12.50", "user_id": "a\\u00f8"}', "{bad", "",
              None, "[1, 2, 3]", '{"year": 2024.0, "month": 3, "extra": 1}',
              '{"user_id": "u", "card_number": "4", "ama', '{"amount": "NaN"}']
    rows = decode(_messages(spark, values)).orderBy("log_offset").collect()
    assert rows[0].year is None and rows[0].mcc == "7" and rows[0].amount is None
    assert rows[0].user_id == "aø"
    for r in rows[1:5] + [rows[6]]:
        assert all(getattr(r, f) is None for f in FIELD_NAMES)
    assert rows[5].year is None and rows[5].month == 3
    assert rows[7].amount is None
    reasons = {r.log_offset: r.reason for r in topic_health.quarantine(_messages(spark, values)).collect()}
    assert reasons == {1: "not_json", 2: "empty", 3: "null", 4: "not_object", 6: "not_json"}
    drift = {(r.field, r.issue): r.messages
             for r in topic_health.schema_drift(_messages(spark, values)).collect()}
    assert drift[("year", "wrong_type")] == 2 and drift[("extra", "unknown")] == 1
    assert drift[("amount", "wrong_type")] == 2 and drift[("mcc", "wrong_type")] == 1


# Made-up message values: text, reason for quarantine (None: an object), and the merchant code decoded from it.
VALUES = [
    (b'{"mcc": "5411"}', None, "5411"),
    (b' {"mcc": "5411"}\n', None, "5411"),
    (b'{"mcc": "{5411}", "more": {"a": [1]}}', None, "{5411}"),
    (b'{"mcc": "1", "mcc": "2"}', None, "2"),
    (b'{"mcc": 7}', None, "7"),
    (b'{"mcc": 1e3}', None, "1e3"),
    (b'{"mcc": 12.50}', None, "12.50"),
    (b'{"mcc": "12.50"}', None, "12.50"),
    (b'{"mcc": true}', None, None),
    (b'{"mcc": "true"}', None, "true"),
    (b'{"mcc": []}', None, None),
    (b'{"mcc": {"a": 1}}', None, None),
    (b'{"mcc": null}', None, None),
    (b'{"mcc": "5411"} and more', "not_json", None),
    (b'{"mcc": "5411"} {"mcc": "5411"}', "not_json", None),
    (b'{"mcc": "5411"}, {"mcc": "5411"}', "not_json", None),
    (b'{"mcc": "5411"}] [{}', "not_json", None),
    (b"{'mcc': '5411'}", "not_json", None),
    (b'{"mcc": "54\xff"}', "not_json", None),
    (b'{"mcc": "5411"', "not_json", None),
    (b"  ", "not_json", None),
    (b'[{"mcc": "5411"}]', "not_object", None),
    (b'"text"', "not_object", None),
    (b"null", "not_object", None),
]


def test_decoding_quarantine_and_drift_agree_on_objects(spark):
    ts = dt.datetime(2024, 3, 4, 12, 0, 0)
    messages = spark.createDataFrame([(i, 0, b"k", v, ts) for i, (v, _, _) in enumerate(VALUES)], MESSAGE_SCHEMA)
    decoded = {r.log_offset: r.mcc for r in decode(messages).collect()}
    reasons = {r.log_offset: r.reason for r in topic_health.quarantine(messages).collect()}
    assert [(v, reasons.get(i), decoded[i]) for i, (v, _, _) in enumerate(VALUES)] == VALUES
    drift = {(r.field, r.issue): r.messages for r in topic_health.schema_drift(messages).collect()}
    assert drift["user_id", "missing"] == sum(reason is None for _, reason, _ in VALUES)
    assert drift["mcc", "wrong_type"] == 6 and drift["mcc", "null"] == 1 and drift["more", "unknown"] == 1


def test_measure_edges(spark):
    rows = [("g", 10.0, "Yes", "No"), ("g", 20.0, "yes", ""), ("g", None, None, "Bad PIN"),
            ("g", None, " Yes", None)]
    df = spark.createDataFrame(rows, "k string, amount double, is_fraud string, errors string")
    r = standard_measures(df, ["k"]).collect()[0]
    assert (r.transaction_count, r.total_amount, r.avg_amount, r.fraud_count, r.fraud_rate) == \
        (4, 30.0, 15.0, 1, 25.0)
    many = spark.createDataFrame([("g", 1.0, "Yes" if i < 23 else "No", "No") for i in range(160)],
                                 "k string, amount double, is_fraud string, errors string")
    assert standard_measures(many, ["k"]).collect()[0].fraud_rate == pytest.approx(14.37)
