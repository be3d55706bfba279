"""Property tests: CSV field handling and the message round trip on random inputs."""

from __future__ import annotations

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardstream.functions.csv_text import count_fields_backslash_quotes, count_fields_naive, split_fields
from cardstream.operators import ingest
from cardstream.schema import FIELD_NAMES, TRANSACTION_SCHEMA

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
TEXT = st.text(alphabet=st.sampled_from(list('ab ,"\\\'é\t') + ["x"]), max_size=12)


def _state_machine_count(line: str) -> int:
    n, inside, skip = 1, False, False
    for ch in line:
        if skip:
            skip = False
        elif inside:
            if ch == "\\":
                skip = True
            elif ch == '"':
                inside = False
        elif ch == '"':
            inside = True
        elif ch == ",":
            n += 1
    return n


@SETTINGS
@given(st.lists(TEXT, min_size=50, max_size=50))
def test_field_counts_match_a_quote_state_machine(spark, lines):
    df = spark.createDataFrame([(t,) for t in lines], "t string")
    got = [r[0] for r in df.select(count_fields_backslash_quotes(F.col("t"))).collect()]
    naive = [r[0] for r in df.select(count_fields_naive(F.col("t"))).collect()]
    assert got == [_state_machine_count(t) for t in lines]
    assert naive == [t.count(",") + 1 for t in lines]


@SETTINGS
@given(st.lists(st.lists(TEXT.filter(lambda s: "\\" not in s), min_size=1, max_size=6),
                min_size=30, max_size=30))
def test_split_fields_reads_what_a_csv_writer_wrote(spark, rows):
    lines = []
    for fields in rows:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(fields)
        lines.append(buf.getvalue())
    df = spark.createDataFrame([(t,) for t in lines], "t string")
    got = [list(r[0]) for r in df.select(split_fields(F.col("t"))).collect()]
    assert got == rows


RECORD = st.fixed_dictionaries({
    n: (st.one_of(st.none(), st.integers(-3000, 3000)) if n in ("year", "month", "day")
        else st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False).map(lambda x: round(x, 2)))
        if n == "amount" else st.one_of(st.none(), st.text(max_size=8)))
    for n in FIELD_NAMES})


@SETTINGS
@given(st.lists(RECORD, min_size=40, max_size=40))
def test_encoded_records_decode_unchanged(spark, records):
    rows = [tuple([i] + [r[n] for n in FIELD_NAMES]) for i, r in enumerate(records)]
    schema = "line_id long, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in TRANSACTION_SCHEMA.fields)
    df = spark.createDataFrame(rows, schema).withColumn(
        "user_id", F.coalesce(F.col("user_id"), F.lit("")))
    msgs = ingest.encode_messages(df)
    back = msgs.select("line_id", F.from_json("msg_value", TRANSACTION_SCHEMA).alias("t")).select(
        "line_id", "t.*")
    assert back.exceptAll(df.select("line_id", *FIELD_NAMES)).count() == 0
    assert df.select("line_id", *FIELD_NAMES).exceptAll(back).count() == 0


def _timeline_rows(events):
    """Made-up card events as bronze rows: (card, seconds since 2024-01-01, amount)."""
    import datetime as dt

    from cardstream.schema import BRONZE_COLUMNS
    base = dt.datetime(2024, 1, 1)
    out = []
    for i, (card, secs, amount) in enumerate(events):
        t = base + dt.timedelta(seconds=secs)
        r = dict.fromkeys(BRONZE_COLUMNS)
        r.update(log_partition=i % 3, log_offset=i, card_number=card, year=t.year, month=t.month,
                 day=t.day, time=t.strftime("%H:%M:%S"), amount=amount,
                 is_fraud="Yes" if i % 7 == 0 else "No")
        out.append(tuple(r[c] for c in BRONZE_COLUMNS))
    return out


EVENTS = st.lists(st.tuples(st.sampled_from(["c1", "c2", "c3"]), st.integers(0, 3 * 86400),
                            st.integers(-5, 50).map(float)), min_size=1, max_size=60)


@SETTINGS
@given(EVENTS, st.sampled_from([600, 3600, 86400]))
def test_card_windows_match_brute_force(spark, events, width_s):
    from cardstream.operators import card_windows as cw
    from cardstream.schema import BRONZE_SCHEMA
    df = spark.createDataFrame(_timeline_rows(events), BRONZE_SCHEMA)
    width = width_s * 1_000_000
    order = sorted(((c, s, i % 3, i) for i, (c, s, _) in enumerate(events)))
    prev, want_gaps = {}, {}
    for c, s, p, o in order:
        want_gaps[o] = None if c not in prev else s - prev[c]
        prev[c] = s
    got_gaps = {r.log_offset: r.gap_seconds for r in cw.card_txn_gaps(df, bucket_micros=width).collect()}
    assert got_gaps == want_gaps
    want_sessions = {}
    start = {}
    for c, s, p, o in order:
        g = want_gaps[o]
        if g is None or g >= 1800:
            start[c] = s
        key = (c, start[c])
        want_sessions[key] = want_sessions.get(key, 0) + 1
    import datetime as dt
    got_sessions = {(r.card_number, int((r.session_start - dt.datetime(2024, 1, 1)).total_seconds())): r.txn_count
                    for r in cw.card_spend_sessions(df, bucket_micros=width).collect()}
    assert got_sessions == want_sessions
    want_alerts = {}
    for c, s, p, o in order:
        n = sum(1 for c2, s2, _, _ in order if c2 == c and s - 600 <= s2 <= s)
        if n >= 5:
            want_alerts[o] = n
    span_ok = max(width, 600 * 1_000_000)
    got_alerts = {r.log_offset: r.recent_count
                  for r in cw.card_velocity_alerts(df, bucket_micros=span_ok).collect()}
    assert got_alerts == want_alerts


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from(["x", None]),
                          st.integers(0, 9)), max_size=12),
       st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.sampled_from(["x", "y", None]),
                          st.integers(10, 19)), max_size=8,
                unique_by=lambda r: (r[0], r[1])))
def test_keyed_upsert_matches_python_merge(spark, target, updates):
    from cardstream.operators.upsert import keyed_upsert
    schema = "k1 string, k2 string, v int"
    t = spark.createDataFrame(target, schema)
    u = spark.createDataFrame(updates, schema)
    got = sorted(map(tuple, keyed_upsert(t, u, ["k1", "k2"]).collect()), key=repr)
    keys = {(a, b) for a, b, _ in updates}
    want = sorted([r for r in target if (r[0], r[1]) not in keys] + list(updates), key=repr)
    assert got == want
    again = sorted(map(tuple, keyed_upsert(keyed_upsert(t, u, ["k1", "k2"]), u, ["k1", "k2"]).collect()),
                   key=repr)
    assert again == want
