"""Per-card results do not depend on the time-bucket width used to split hot cards."""

from __future__ import annotations

import datetime as dt

import pytest

from cardstream.operators import card_windows
from cardstream.plans import batch
from cardstream.schema import BRONZE_COLUMNS, BRONZE_SCHEMA

MINUTE = 60 * 1_000_000


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("width", [10 * MINUTE, 37 * MINUTE, 7 * 24 * 60 * MINUTE])
def test_bucket_width_does_not_change_results(spark, sf001, width):
    txns = batch.transactions(spark, sf001)
    assert _rows(card_windows.card_txn_gaps(txns, bucket_micros=width)) == \
        _rows(card_windows.card_txn_gaps(txns))
    assert _rows(card_windows.card_spend_sessions(txns, bucket_micros=width)) == \
        _rows(card_windows.card_spend_sessions(txns))
    assert _rows(card_windows.card_velocity_alerts(txns, bucket_micros=width)) == \
        _rows(card_windows.card_velocity_alerts(txns))


def test_hot_card_across_bucket_edges(spark):
    """One made-up card used every 3 minutes around an hour boundary, plus a repeat delivery."""
    base = {c: None for c in BRONZE_COLUMNS}
    rows = []
    start = dt.datetime(2024, 1, 1, 0, 48, 0)
    for i in range(12):
        t = start + dt.timedelta(minutes=3 * i)
        rows.append(dict(base, log_partition=0, log_offset=i, card_number="c1", year=t.year, month=t.month,
                         day=t.day, time=t.strftime("%H:%M:%S"), amount=1.0, is_fraud="No"))
    rows.append(dict(rows[5]))  # re-delivered copy: same partition and offset
    late = start + dt.timedelta(minutes=3 * 11 + 30)
    rows.append(dict(base, log_partition=0, log_offset=99, card_number="c1", year=late.year,
                     month=late.month, day=late.day, time=late.strftime("%H:%M:%S"), amount=2.0,
                     is_fraud="Yes"))
    df = spark.createDataFrame([tuple(r[c] for c in BRONZE_COLUMNS) for r in rows], BRONZE_SCHEMA)
    alerts = {r.log_offset: r.recent_count for r in card_windows.card_velocity_alerts(df).collect()}
    # Rows every 3 minutes: [t-10m, t] holds 4 rows once three earlier ones exist.
    assert alerts == {}
    dense = card_windows.card_velocity_alerts(df, span_minutes=12, min_count=5).collect()
    assert sorted(r.log_offset for r in dense) == list(range(4, 12))
    sessions = card_windows.card_spend_sessions(df).collect()
    assert sorted((r.txn_count, r.fraud_count) for r in sessions) == [(1, 1), (12, 0)]
    gaps = {r.log_offset: r.gap_seconds for r in card_windows.card_txn_gaps(df).collect()}
    assert gaps[0] is None and gaps[4] == 180 and gaps[99] == 30 * 60
