"""Line tables from real files: exact line numbers across splits, sink folders end to end."""

from __future__ import annotations

from pathlib import Path

import pandas as pd
import pytest

from cardstream.operators import extract, ingest
from cardstream.plans import batch, files, streams
from cardstream.session import new_run_dir
from cardstream.sources.files import read_commit_log, read_lines, read_sink_folder


@pytest.fixture()
def small_splits(spark):
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_line_numbers_exact_across_splits(spark, scratch, small_splits):
    # Made-up text files, split into several reads by the small split size.
    folder = Path(scratch) / "raw"
    folder.mkdir()
    want = {}
    for f in range(3):
        lines = [f"file{f},line{i}," + "x" * (i % 37) for i in range(1, 200 + 50 * f)]
        lines[5] = ""
        (folder / f"t{f}.csv").write_text("\r\n".join(lines) + "\r\n")
        want.update({(f"t{f}.csv", i + 1): t for i, t in enumerate(lines)})
    got_df = read_lines(spark, str(folder))
    got = {(r.file_name, r.line_no): r.line_text for r in got_df.collect()}
    assert got == want
    assert got_df.select("line_id").distinct().count() == len(want)


def test_ingest_from_files_equals_ingest_from_lines(spark, sf0001, scratch, small_splits):
    table = pd.read_parquet(Path(sf0001) / "txn_csv_lines.parquet").sort_values(["file_name", "line_no"])
    folder = Path(scratch) / "csv"
    folder.mkdir()
    for name, grp in table.groupby("file_name"):
        (folder / name).write_bytes(("\n".join(grp.line_text) + "\n").encode("utf-8"))
    cols = ["user_id", "card_number", "year", "month", "day", "time", "amount", "use_chip",
            "merchant_name", "merchant_city", "merchant_state", "zip_code", "mcc", "errors", "is_fraud"]
    from_files = ingest.ingest(read_lines(spark, str(folder), glob="*.csv")).select(*cols)
    from_table = files.csv_ingest(spark, sf0001).select(*cols)
    assert sorted(map(tuple, from_files.collect())) == sorted(map(tuple, from_table.collect()))
    rej_files = ingest.rejects(read_lines(spark, str(folder))).select("file_name", "line_no", "reason")
    rej_table = files.csv_ingest_rejects(spark, sf0001).select("file_name", "line_no", "reason")
    assert sorted(map(tuple, rej_files.collect())) == sorted(map(tuple, rej_table.collect()))


def test_feed_sink_folder_to_extract(spark, sf0001):
    run = new_run_dir(spark, "feed_to_extract")
    from cardstream.streaming import feed
    feed.run_feed(spark, streams.topic_stream(spark, sf0001), f"{run}/parts", f"{run}/cp", console=False)
    lines, log = read_sink_folder(spark, f"{run}/parts")
    committed = {r.file_name for r in log.collect()}
    assert committed and all(n.startswith("part-") and n.endswith(".csv") for n in committed)
    rows = extract.extract_rows(lines, log)
    n = spark.read.parquet(f"{sf0001}/card_messages.parquet").count()
    assert rows.count() == n
    assert extract.extract_rejects(lines, log).count() == 0
    report = extract.extract_report(lines, log).collect()
    assert sum(r.data_rows for r in report) == n
    assert {r.batch_id for r in report} == {0}


def test_commit_log_skips_uncommitted_parts(spark, scratch):
    # Made-up sink folder with one committed and one uncommitted part.
    sink = Path(scratch) / "sink"
    (sink / "_spark_metadata").mkdir(parents=True)
    (sink / "part-0.csv").write_text("a,b\n1,2\n")
    (sink / "part-1.csv").write_text("a,b\n3,4\n")  # never committed
    (sink / "_spark_metadata" / "0").write_text(
        'v1\n{"path":"file://%s/part-0.csv","size":8,"isDir":false,"modificationTime":0,'
        '"blockReplication":1,"blockSize":1,"action":"add"}\n' % sink)
    log = read_commit_log(spark, str(sink))
    assert [(r.file_name, r.batch_id) for r in log.collect()] == [("part-0.csv", 0)]
    lines, log = read_sink_folder(spark, str(sink))
    assert [r.line_text for r in extract.extract_rows(lines, log).collect()] == ["1,2"]


def test_commit_log_compaction_and_deletes(spark, scratch):
    # Made-up commit log: a compacted file holding two batches' entries, then a later
    # batch that deletes one of those parts.
    sink = Path(scratch) / "sink2"
    meta = sink / "_spark_metadata"
    meta.mkdir(parents=True)
    entry = ('{"path":"file://%s/%s","size":8,"isDir":false,"modificationTime":0,'
             '"blockReplication":1,"blockSize":1,"action":"%s"}')
    (meta / "9.compact").write_text("v1\n" + entry % (sink, "part-a.csv", "add") + "\n"
                                    + entry % (sink, "part-b.csv", "add") + "\n")
    (meta / "10").write_text("v1\n" + entry % (sink, "part-b.csv", "delete") + "\n"
                             + entry % (sink, "part-c.csv", "add") + "\n")
    got = sorted((r.file_name, r.batch_id) for r in read_commit_log(spark, str(sink)).collect())
    assert got == [("part-a.csv", 9), ("part-c.csv", 10)]
