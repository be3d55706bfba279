"""CSV ingestion, BI extract and keyed upsert checked against plain-Python versions."""

from __future__ import annotations

import csv
import re
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cardstream.operators import extract, ingest, upsert
from cardstream.plans import files
from cardstream.schema import CSV_COLUMN_FOR_FIELD, FIELD_NAMES

INT_RE = re.compile(r"^-?[0-9]+$")
DEC_RE = re.compile(r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")


def _brute_ingest(lines: pd.DataFrame):
    accepted, rejected = [], []
    for name, grp in lines.sort_values("line_no").groupby("file_name"):
        rows = list(grp.itertuples(index=False))
        head = rows[0].line_text.lstrip("\ufeff").removesuffix("\r")
        header = next(csv.reader([head]))
        for r in rows[1:]:
            text = r.line_text.removesuffix("\r")
            if text.strip() == "":
                continue
            fields = next(csv.reader([text]))
            if len(fields) != len(header):
                rejected.append((r.line_id, name, r.line_no, text, len(fields), "field_count"))
                continue
            cell = {f: fields[header.index(c)] for f, c in CSV_COLUMN_FOR_FIELD.items()}
            ok = all(INT_RE.match(cell[f]) for f in ("year", "month", "day")) and DEC_RE.match(cell["amount"])
            if not ok:
                rejected.append((r.line_id, name, r.line_no, text, len(fields), "bad_number"))
                continue
            rec = [r.line_id] + [int(cell[f]) if f in ("year", "month", "day") else
                                 float(cell[f]) if f == "amount" else cell[f] for f in FIELD_NAMES[:15]]
            accepted.append(tuple(rec))
    return accepted, rejected


@pytest.fixture(scope="module")
def raw_lines(sf001):
    return pd.read_parquet(Path(sf001) / "txn_csv_lines.parquet")


def test_csv_ingest_matches_python_csv(spark, sf001, raw_lines):
    want, _ = _brute_ingest(raw_lines)
    got = files.csv_ingest(spark, sf001).select("line_id", *FIELD_NAMES[:15]).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_csv_rejects_match_python_csv(spark, sf001, raw_lines):
    _, want = _brute_ingest(raw_lines)
    got = files.csv_ingest_rejects(spark, sf001).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_kept_plus_rejected_is_every_data_line(spark, sf001, raw_lines):
    data = raw_lines[(raw_lines.line_no > 1)
                     & (raw_lines.line_text.str.removesuffix("\r").str.strip() != "")]
    n = files.csv_ingest(spark, sf001).count() + files.csv_ingest_rejects(spark, sf001).count()
    assert n == len(data)


def _lines_df(spark, rows):
    return spark.createDataFrame(
        [(i + 1, f, n, t) for i, (f, n, t) in enumerate(rows)],
        "line_id long, file_name string, line_no int, line_text string")


def test_reordered_columns_quotes_and_empty_cells(spark):
    # Made-up raw CSV lines: reordered header with an extra column, quoting, a bad amount.
    header = "MCC,Amount,Day,Notes,Merchant State,Zip,Card,Year,Errors?,User,Merchant Name,Is Fraud?,Time,Merchant City,Use Chip,Month"
    rows = [("a.csv", 1, "\ufeff" + header + "\r"),
            ("a.csv", 2, '5411,12.50,4,"x, y",,00501,4000,2024,,,"Joe\'s ""Deli"", Inc",No,09:05:00,Alba,Chip Transaction,3\r'),
            ("a.csv", 3, ""),
            ("a.csv", 4, "5411,$12.50,4,,ST,00501,4000,2024,No,u1,Deli,No,09:05:00,Alba,Chip,3"),
            ("a.csv", 5, "5411,1,4,,ST"),
            ("a.csv", 6, "5411,-.5,4,,ST,00501,4000,,No,u1,Deli,No,09:05:00,Alba,Chip,3")]
    lines = _lines_df(spark, rows)
    got = ingest.ingest(lines).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.user_id, r.zip_code, r.errors, r.merchant_state) == ("", "00501", "", "")
    assert r.merchant_name == 'Joe\'s "Deli", Inc'
    assert (r.year, r.month, r.day, r.amount, r.mcc) == (2024, 3, 4, 12.5, "5411")
    rej = {x.line_no: (x.reason, x.field_count) for x in ingest.rejects(lines).collect()}
    assert rej == {4: ("bad_number", 16), 5: ("field_count", 5), 6: ("bad_number", 16)}
    msg = ingest.encode_messages(ingest.ingest(lines)).collect()[0]
    assert msg.msg_key is None and 0 <= msg.log_partition < 12
    assert '"user_id":""' in msg.msg_value and '"year":2024' in msg.msg_value


def test_missing_header_fails(spark):
    # Made-up file whose header lacks most required columns.
    lines = _lines_df(spark, [("b.csv", 1, "User,Card,Year"), ("b.csv", 2, "u,c,2024")])
    with pytest.raises(ingest.MissingHeaderError):
        ingest.ingest(lines)


def test_strict_mode_fails_on_reject(spark):
    header = ",".join(CSV_COLUMN_FOR_FIELD.values())
    lines = _lines_df(spark, [("c.csv", 1, header), ("c.csv", 2, "u,c,2024,1")])
    with pytest.raises(Exception):
        ingest.ingest(lines, strict=True).collect()


def test_decoding_published_messages_returns_the_records(spark, sf001):
    records = files.csv_ingest(spark, sf001)
    msgs = ingest.encode_messages(records)
    from cardstream.schema import TRANSACTION_SCHEMA
    back = msgs.select("line_id", F.from_json("msg_value", TRANSACTION_SCHEMA).alias("t")).select(
        "line_id", "t.*")
    cols = ["line_id"] + FIELD_NAMES
    assert back.select(*cols).exceptAll(records.select(*cols)).count() == 0
    assert records.select(*cols).exceptAll(back.select(*cols)).count() == 0
    same_key = msgs.where(F.col("msg_key").isNotNull()).groupBy("msg_key").agg(
        F.count_distinct("log_partition").alias("p"))
    assert same_key.where("p > 1").count() == 0


def _count_fields(line: str) -> int:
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


def _brute_extract(lines: pd.DataFrame, log: pd.DataFrame, naive=False):
    count = (lambda s: s.count(",") + 1) if naive else _count_fields
    parts = log[log.file_name.str.match(r"^part-.*\.csv$")].sort_values(["batch_id", "file_name"])
    header_n = None
    for f in parts.file_name:
        first = lines[(lines.file_name == f) & (lines.line_no == 1)]
        if len(first) and first.line_text.iloc[0].strip():
            header_n = count(first.line_text.iloc[0].strip())
            break
    kept, rejected = [], []
    for f in parts.file_name:
        for r in lines[(lines.file_name == f) & (lines.line_no > 1)].itertuples():
            t = r.line_text.strip()
            if not t:
                continue
            (kept if count(t) == header_n else rejected).append((f, r.line_no, t))
    return kept, rejected


@pytest.fixture(scope="module")
def sink(sf001):
    return (pd.read_parquet(Path(sf001) / "feed_part_lines.parquet"),
            pd.read_parquet(Path(sf001) / "feed_sink_log.parquet"))


@pytest.mark.parametrize("naive", [False, True])
def test_extract_matches_python(spark, sf001, sink, naive):
    kept, rejected = _brute_extract(*sink, naive=naive)
    fn = files.bi_extract_naive_count if naive else files.bi_extract_consolidate
    got = fn(spark, sf001).collect()
    assert sorted(map(tuple, got)) == sorted(kept)
    if not naive:
        rej = files.bi_extract_rejects(spark, sf001).select("file_name", "line_no", "line_text").collect()
        assert sorted(map(tuple, rej)) == sorted(rejected)


def test_extract_report_adds_up(spark, sf001, sink):
    lines, log = sink
    rep = files.bi_extract_report(spark, sf001).toPandas()
    parts = log[log.file_name.str.match(r"^part-.*\.csv$")]
    assert sorted(rep.file_name) == sorted(parts.file_name)
    kept, rejected = _brute_extract(lines, log)
    assert rep.data_rows.sum() == len(kept) and rep.rejected_rows.sum() == len(rejected)
    counts = lines.groupby("file_name").size()
    for r in rep.itertuples():
        assert r.lines == counts.get(r.file_name, 0)


def test_extract_write_keeps_old_when_nothing_valid(spark, scratch):
    # Made-up sink parts and commit log.
    log = spark.createDataFrame([("part-1.csv", 0, 6, None, "add")],
                                "file_name string, batch_id long, file_size long, modified_ts timestamp, action string")
    only_header = spark.createDataFrame([(1, "part-1.csv", 1, "a,b,c")],
                                        "line_id long, file_name string, line_no int, line_text string")
    assert extract.write_extract(spark, only_header, log, scratch) is None
    lines = spark.createDataFrame(
        [(1, "part-1.csv", 1, "a,b,c"), (2, "part-1.csv", 2, "1,2,3"), (3, "part-1.csv", 3, ""),
         (4, "part-1.csv", 4, "4,5"), (5, "part-1.csv", 5, ' 6,"x,y",7 '),
         (6, "notes.txt", 1, "9,9,9")],
        "line_id long, file_name string, line_no int, line_text string")
    target = extract.write_extract(spark, lines, log, scratch)
    text = spark.read.text(f"{target}/data").collect()
    assert [r.value for r in text] == ["a,b,c", "1,2,3", '6,"x,y",7']
    assert spark.read.json(f"{target}/rejected_lines").count() == 1


def test_keyed_upsert_replaces_matched_keys_null_safe(spark):
    # Made-up merchant keys, including a null city repeated in the target.
    target = spark.createDataFrame(
        [("K", "Alba", "1", 1), ("K", None, "1", 1), ("K", None, "1", 1), ("Z", "B", "9", 4)],
        "merchant_name string, merchant_city string, mcc string, n int")
    updates = spark.createDataFrame([("K", None, "1", 2), ("K", "Alba", "2", 1)],
                                    "merchant_name string, merchant_city string, mcc string, n int")
    keys = ["merchant_name", "merchant_city", "mcc"]
    once = upsert.keyed_upsert(target, updates, keys)
    twice = upsert.keyed_upsert(once, updates, keys)
    want = sorted([("K", "Alba", "1", 1), ("Z", "B", "9", 4), ("K", None, "1", 2), ("K", "Alba", "2", 1)],
                  key=str)
    assert sorted(map(tuple, once.collect()), key=str) == want
    assert sorted(map(tuple, twice.collect()), key=str) == want


def test_gold_keyed_upsert_against_pandas(spark, sf001):
    got = files.gold_keyed_upsert(spark, sf001).toPandas()
    prior = pd.read_parquet(Path(sf001) / "gold_merchant_prior.parquet")
    keys = ["merchant_name", "merchant_city", "mcc"]
    fresh = got[got.analysis_timestamp > prior.analysis_timestamp.max().tz_localize(None)
                if prior.analysis_timestamp.dt.tz is not None else got.analysis_timestamp > prior.analysis_timestamp.max()]
    fresh_keys = {tuple(None if pd.isna(v) else v for v in r) for r in fresh[keys].itertuples(index=False)}
    kept_prior = [r for r in prior[keys].itertuples(index=False)
                  if tuple(None if pd.isna(v) else v for v in r) not in fresh_keys]
    assert len(got) == len(kept_prior) + len(fresh)


def test_kafka_row_mappings_round_trip(spark, sf0001):
    """Messages mapped to Kafka's sink layout and back through its source layout decode unchanged."""
    from cardstream.sources.topic import decode, from_kafka_rows
    records = files.csv_ingest(spark, sf0001)
    sink_rows = ingest.to_kafka_rows(ingest.encode_messages(records))
    as_source = sink_rows.select(
        "key", "value", F.lit("transactions").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"))
    back = decode(from_kafka_rows(as_source)).select(*FIELD_NAMES)
    assert back.exceptAll(records.select(*FIELD_NAMES)).count() == 0
    assert records.select(*FIELD_NAMES).exceptAll(back).count() == 0
