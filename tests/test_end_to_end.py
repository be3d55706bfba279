"""From raw CSV files to the BI extract and the gold tables; records that span lines.  All rows are made up."""

from __future__ import annotations

import csv
import io
from pathlib import Path

import pandas as pd
import pytest

from cardstream.operators import extract, ingest
from cardstream.plans import batch, files
from cardstream.schema import CSV_HEADER_NAMES, ENRICHED_COLUMNS, FIELD_NAMES
from cardstream.sources.files import read_records, read_sink_folder
from cardstream.sources.topic import decode, read_messages, stream_messages
from cardstream.streaming import feed

NAMES = ['Joe\'s "Deli", Inc', "two\nlines", 'a "quoted\n\n,break"', " outer ", "back\\", "", "crlf\r\nname", "Café"]


def raw_file(path: Path, repeats: int = 1) -> list[str]:
    """A made-up file of transactions at merchants with awkward names."""
    text = io.StringIO()
    out = csv.writer(text, lineterminator="\n")
    out.writerow(CSV_HEADER_NAMES)
    names = NAMES * repeats
    for i, name in enumerate(names):
        out.writerow([f"u{i % 3}" if i % 4 else "", "0123", 2024, 1, 2, "10:00:00", i + .5, "Chip", name, "Alba", "", "00501",
                      "5411", "", "No"])
    path.write_text(text.getvalue(), newline="")
    return names


@pytest.fixture()
def tiny_splits(spark):
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "150")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_records_may_span_lines_and_file_splits(spark, scratch, tiny_splits):
    folder = Path(scratch) / "raw"
    folder.mkdir()
    names = [raw_file(folder / f"t{k}.csv", repeats=5 + k) for k in range(2)]
    records = read_records(spark, str(folder))
    got = ingest.ingest(records).collect()
    assert sorted(r.merchant_name for r in got) == sorted(names[0] + names[1])
    assert ingest.rejects(records).count() == 0
    assert records.select("line_id").distinct().count() == records.count() == len(got) + 2


def test_names_with_line_breaks_pass_feed_and_extract(spark, scratch):
    raw_file(Path(scratch) / "t.csv")
    records = ingest.ingest(read_records(spark, f"{scratch}/t.csv"))
    ingest.publish_to_folder(ingest.encode_messages(records), f"{scratch}/topic")
    feed.run_feed(spark, stream_messages(spark, f"{scratch}/topic"), f"{scratch}/parts", f"{scratch}/cp", console=False)
    assert sorted(r.merchant_name for r in feed.read_parts(spark, f"{scratch}/parts").collect()) == sorted(NAMES)
    target = f"{scratch}/bi/out.csv"
    assert extract.refresh_extract(spark, *read_sink_folder(spark, f"{scratch}/parts"), target, standard=True)
    got = feed.read_extract(spark, target)
    assert got.columns == ENRICHED_COLUMNS
    same = [c for c in FIELD_NAMES if c != "ingested_at"]
    assert sorted(map(tuple, got.select(same).collect())) == sorted(map(tuple, records.select(same).collect()))
    with open(target, newline="") as file:
        assert [r["merchant_name"] for r in csv.DictReader(file)].count("two\nlines") == 1


def test_extract_is_replaced_in_one_step_or_left(spark, scratch):
    log = spark.createDataFrame([("part-1.csv", 0)], "file_name string, batch_id long")

    def parts(*lines):
        return spark.createDataFrame([(i, "part-1.csv", i + 1, t) for i, t in enumerate(lines)],
                                     "line_id long, file_name string, line_no int, line_text string")

    target = Path(scratch) / "bi" / "out.csv"
    assert extract.refresh_extract(spark, parts("a,b", "1,2"), log, str(target))
    assert target.read_text() == "a,b\n1,2\n"
    assert extract.refresh_extract(spark, parts("a,b", "3,4", "5,6"), log, str(target))
    assert target.read_text() == "a,b\n3,4\n5,6\n"
    assert not extract.refresh_extract(spark, parts("a,b", "3"), log, str(target))
    assert target.read_text() == "a,b\n3,4\n5,6\n"
    other = Path(scratch) / "bi" / "notes.txt"
    other.write_text("not an extract\n")
    with pytest.raises(FileExistsError):
        extract.refresh_extract(spark, parts("a,b", "3,4"), log, str(other))
    assert other.read_text() == "not an extract\n"


def test_csv_to_bi_extract_loses_no_record(spark, sf0001):
    got = files.csv_to_bi_extract(spark, sf0001)
    want = files.csv_ingest(spark, sf0001)
    same = [c for c in FIELD_NAMES if c != "ingested_at"]
    assert sorted(map(str, got.select(same).collect())) == sorted(map(str, want.select(same).collect()))
    again = files.csv_to_bi_extract(spark, sf0001)
    assert again.count() == want.count()


def test_repeated_publish_sends_nothing_twice(spark, scratch):
    topic = f"{scratch}/topic"
    messages = spark.createDataFrame([(i, f"u{i}", "{}", i % 3) for i in range(50)],
                                     "line_id long, msg_key string, msg_value string, log_partition int").repartition(4)
    ingest.publish_to_folder(messages, topic, name="monday")
    ingest.publish_to_folder(messages, topic, name="monday")
    assert read_messages(spark, topic).count() == 50
    # As if the publisher had died while its files were moved into the topic.
    moved = next(Path(topic).glob("part-*.parquet"))
    outbox = next(Path(topic).glob("_outbox/monday@*"))
    moved.rename(outbox / moved.name)
    assert read_messages(spark, topic).count() < 50
    ingest.publish_to_folder(messages, topic, name="tuesday")
    rows = read_messages(spark, topic).toPandas()
    assert len(rows) == 100
    for _, offsets in rows.groupby("log_partition").log_offset:
        assert sorted(offsets) == list(range(len(offsets)))


def test_backfill_updates_gold_and_leaves_other_users(spark, sf0001):
    got = files.csv_backfill_to_gold(spark, sf0001).toPandas()
    count = batch.messages(spark, sf0001).count() + files.csv_ingest(spark, sf0001).count()
    assert got.transaction_count.sum() == count and not got.user_id.duplicated().any()
    new = {r.user_id for r in files.csv_ingest(spark, sf0001).select("user_id").distinct().collect()}
    untouched = got[~got.user_id.isin(new)]
    assert len(untouched) and untouched.analysis_timestamp.max() < got[got.user_id.isin(new)].analysis_timestamp.min()
    old = batch.user_behavior_batch(spark, sf0001).toPandas().set_index("user_id")
    for r in untouched[untouched.user_id.notna()].itertuples():
        assert r.transaction_count == old.loc[r.user_id, "transaction_count"]


def test_numbers_in_text_fields_come_from_their_own_place(spark):
    values = ['{"x":{"mcc":5.5},"mcc":1e3}', '{"mcc":7.10,"y":{"mcc":9.5}}', '{"mcc":1.5,"mcc":2.50}',
              '{"errors":"\\"mcc\\": 8.5 {","mcc":-0.0}', '{"mcc":7}', '{"mcc":[1.5]}', '{"mcc":"1e3"}']
    rows = spark.createDataFrame([(i, 0, None, v.encode(), None) for i, v in enumerate(values)],
                                 "log_offset long, log_partition int, msg_key binary, msg_value binary, broker_ts timestamp")
    assert [r.mcc for r in decode(rows).orderBy("log_offset").collect()] == [
        "1e3", "7.10", "2.50", "-0.0", "7", None, "1e3"]


def test_sessions_round_money_once(spark):
    rows = pd.DataFrame({"log_partition": 0, "log_offset": range(1002), "card_number": ["a"] * 1000 + ["b", "c"],
                         "year": 2024, "month": 1, "day": 1, "time": "10:00:00",
                         "amount": [0.004] * 1000 + [1e17, 1e25], "is_fraud": "No"})
    from cardstream.operators.card_windows import card_spend_sessions
    got = card_spend_sessions(spark.createDataFrame(rows)).select("card_number", "total_amount").collect()
    assert dict(map(tuple, got)) == {"a": 4.0, "b": 1e17, "c": 1e25}
