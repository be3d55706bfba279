"""Card and merchant history against plain Python.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import random

from cardstream.operators.history import excess_refunds, fraud_features
from cardstream.schema import BRONZE_COLUMNS, BRONZE_SCHEMA

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def bronze(spark, rows):
    """Bronze rows from dictionaries; all other fields are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in BRONZE_COLUMNS) for r in rows], BRONZE_SCHEMA)


def arrivals(rng, count):
    return [{"log_partition": 0, "log_offset": i, "kafka_timestamp": START + dt.timedelta(hours=rng.randrange(100)),
             "card_number": rng.choice(["busy", "busy", "b", "", None]), "merchant_name": rng.choice(["K", "L", "", None]),
             "merchant_city": rng.choice(["x", None]), "amount": rng.choice([1.25, 0.004, -3.0, None]),
             "is_fraud": rng.choice(["Yes", "No", "yes", None])} for i in range(count)]


def test_features_equal_brute_force_and_never_change_later(spark):
    rows = arrivals(random.Random(4), 400)
    got = {r.log_offset: tuple(r)[2:] for r in fraud_features(bronze(spark, rows)).collect()}
    used = [r for r in rows if r["card_number"]]
    want = {}
    for r in used:
        before = [o for o in used if o["kafka_timestamp"] < r["kafka_timestamp"]]
        card = [o for o in before if o["card_number"] == r["card_number"]]
        shop = [o for o in before if all(o[c] == r[c] for c in ("merchant_name", "merchant_city"))]
        spent = [o["amount"] for o in card if o["amount"] is not None]
        want[r["log_offset"]] = (len(card), round(sum(spent) + 1e-9, 2) / len(spent) if spent else None,
                                 sum(o["is_fraud"] == "Yes" for o in card),
                                 all(o["merchant_name"] != r["merchant_name"] for o in card), len(shop),
                                 sum(o["is_fraud"] == "Yes" for o in shop), int(r["is_fraud"] == "Yes"))
    assert got.keys() == want.keys()
    for i, row in want.items():
        assert got[i][:1] + got[i][2:] == row[:1] + row[2:]
        assert (got[i][1] is None) == (row[1] is None) and abs((got[i][1] or 0) - (row[1] or 0)) < .011
    later = [{**r, "log_offset": r["log_offset"] + 1000, "kafka_timestamp": START + dt.timedelta(days=9)} for r in rows[:50]]
    again = {r.log_offset: tuple(r)[2:] for r in fraud_features(bronze(spark, rows + later)).collect()}
    assert {i: again[i] for i in got} == got
    assert fraud_features(bronze(spark, [])).collect() == []


def test_refunds_are_set_against_earlier_purchases_in_all_branches(spark):
    def row(i, day, amount, name="Shop", city="x", card="1"):
        return {"log_partition": 0, "log_offset": i, "card_number": card, "merchant_name": name, "merchant_city": city,
                "year": 2024, "month": 1, "day": day, "time": "10:00:00", "amount": amount}
    rows = [row(0, 1, 10.0), row(1, 2, -10.0, " SHOP ", "y"), row(2, 3, -0.01), row(3, 4, 5.0), row(4, 5, -4.0),
            row(5, 1, -7.0, card="2"), row(6, 1, 7.0, card="2"), row(7, 1, -1.0, card=""), row(8, 1, -2.5, "Other"),
            row(9, 1, 1e21, "Huge"), row(10, 2, -5.0, "Huge"), row(11, 31, -0.004, "Tiny"), row(12, 9, None)]
    got = excess_refunds(bronze(spark, rows)).orderBy("log_offset").collect()
    assert [(r.log_offset, r.canonical_name, r.refund_amount, r.purchased, r.refunded) for r in got] == [
        (2, "shop", .01, 10.0, 10.01), (8, "other", 2.5, 0.0, 2.5)]
