"""Fraud review reports, the gold audit and active users against plain Python.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from cardstream.operators.gold_audit import audit_gold
from cardstream.schema import BRONZE_COLUMNS, BRONZE_SCHEMA
from cardstream.streaming.active_users import active_users, run_active_users

CITIES = {("Alba", "IT"): (44.7, 8.0), ("Oslo", "NO"): (59.9, 10.7), ("Rome", "IT"): (41.9, 12.5), ("Alba", "TX"): (32.8, -95.6),
          ("Twin", "NO"): (59.9, 10.7)}


def bronze(spark, rows):
    """Bronze rows from dictionaries; all other fields are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in BRONZE_COLUMNS) for r in rows], BRONZE_SCHEMA)


def _km(a, b):
    (n1, e1), (n2, e2) = ([math.radians(x) for x in CITIES[p]] for p in (a, b))
    h = math.sin((n1 - n2) / 2) ** 2 + math.cos(n1) * math.cos(n2) * math.sin((e1 - e2) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


def test_audit_names_all_four_issues(spark):
    schema = "name string, city string, transaction_count long, fraud_count long, total_amount double"
    gold = [("twice", None, 1, 0, 1.0)] * 2 + [("old", "a", 1, 0, 5.0), ("gone", None, 1, 0, None), ("fine", None, 2, 1, .1 + .2),
                                               ("null", "a", 1, 0, None)]
    expected = [("twice", None, 1, 0, 1.0), ("old", "a", 1, 0, 5.01), ("new", None, 3, 0, 7.0), ("fine", None, 2, 1, .3),
                ("null", "a", 1, 0, 0.0)]
    got = audit_gold(spark.createDataFrame(gold, schema), spark.createDataFrame(expected, schema), ["name", "city"])
    assert sorted(map(tuple, got.collect()), key=str) == [
        ("gone", None, "unknown", 1, 1, None, None, None), ("new", None, "missing", 0, None, None, 3, 7.0),
        ("null", "a", "stale", 1, 1, None, 1, 0.0), ("old", "a", "stale", 1, 1, 5.0, 1, 5.01),
        ("twice", None, "duplicate", 2, None, None, 1, 1.0)]


def test_active_users_survive_a_restart_and_late_rows(spark, scratch):
    rng = random.Random(3)

    def day(city, date, users):
        return [{"merchant_city": city, "merchant_state": None, "year": date.year, "month": date.month, "day": date.day,
                 "user_id": u} for u in users]

    start = dt.date(2024, 2, 1)
    first = day("big", start, [f"u{rng.randrange(30_000)}" for _ in range(40_000)]) + day("small", start, ["", "a", "a", None])
    # The second delivery repeats rows, adds late ones, and lies a month later as well.
    second = first[:100] + day("big", start, [f"v{k}" for k in range(5_000)]) + day("small", start + dt.timedelta(27), ["b"]) \
        + day("small", start + dt.timedelta(28), ["c"]) + [{"merchant_city": "small", "year": 2024, "month": 2, "day": 30}]
    exact = defaultdict(set)
    for r in first + second:
        if r["day"] != 30:
            exact[r["merchant_city"], dt.date(r["year"], r["month"], r["day"])].add(r.get("user_id"))
    for rows in (first, second, []):
        if rows:
            bronze(spark, rows).write.mode("append").parquet(f"{scratch}/bronze")
        run_active_users(spark, f"{scratch}/bronze", f"{scratch}/gold", f"{scratch}/checkpoint")
    got = {(r.merchant_city, r.txn_date): r for r in active_users(spark, f"{scratch}/gold").collect()}
    assert set(got) == set(exact)
    for (city, date), row in got.items():
        month = set().union(*(u for (c, d), u in exact.items() if c == city and 0 <= (date - d).days < 28)) - {None}
        for estimate, users in ((row.active_users_1d, exact[city, date] - {None}), (row.active_users_28d, month)):
            assert abs(estimate - len(users)) <= (len(users) * .02 if len(users) > 20 else 0)
