"""Streams end where the batch jobs end, survive restarts, and keep every message once."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cardstream.operators.analyses import ANALYSES, MERCHANT_PERFORMANCE
from cardstream.operators.upsert import GoldStore
from cardstream.plans import batch, streams
from cardstream.schema import BRONZE_COLUMNS, ENRICHED_COLUMNS
from cardstream.sources.topic import bronze_rows, read_messages
from compare import diff

MEASURES = {
    "hourly_patterns": ["hour", "transaction_count", "total_amount", "avg_amount", "fraud_count", "fraud_rate"],
    "user_behavior": ["user_id", "transaction_count", "total_spent", "avg_transaction", "fraud_count",
                      "error_count", "fraud_rate", "error_rate"],
    "fraud_patterns": ["hour", "merchant_city", "amount_category", "use_chip", "fraud_count", "fraud_amount",
                       "avg_fraud_amount"],
}


@pytest.mark.parametrize("name", sorted(MEASURES))
def test_stream_equals_batch(spark, sf001, name):
    got = getattr(streams, name)(spark, sf001).toPandas()
    want = getattr(batch, f"{name}_batch")(spark, sf001).toPandas()
    assert diff(got, want, MEASURES[name]) is None


def test_bronze_has_every_message_once(spark, sf001):
    got = streams.topic_to_bronze(spark, sf001)
    assert got.columns == BRONZE_COLUMNS
    want = batch.transactions(spark, sf001).drop("processing_time")
    assert got.drop("processing_time").exceptAll(want).count() == 0
    assert want.exceptAll(got.drop("processing_time")).count() == 0


def test_update_stream_emits_only_changed_keys(spark, sf001):
    log = streams.running_totals_update_stream(spark, sf001).toPandas()
    assert log.batch_id.nunique() > 1
    keys = ["merchant_name", "merchant_city", "mcc"]
    last = log.sort_values("batch_id").groupby(keys, dropna=False).tail(1)
    want = batch.merchant_performance_batch(spark, sf001).toPandas()
    assert diff(last, want, keys + ["transaction_count", "total_amount"]) is None
    assert len(log) < log.batch_id.nunique() * len(want)


def test_update_stream_spreads_a_large_topic_over_more_files(spark, sf001, scratch, monkeypatch):
    messages = read_messages(spark, f"{sf001}/card_messages.parquet")
    for _ in range(3):
        messages.repartition(8).write.mode("append").parquet(f"{scratch}/card_messages.parquet")
    monkeypatch.setattr(streams, "new_run_dir", lambda _, name: f"{scratch}/{name}")
    log = streams.running_totals_update_stream(spark, scratch).toPandas()
    files = spark.read.parquet(f"{scratch}/running_totals/bronze").inputFiles()
    assert 1 < log.batch_id.nunique() <= streams.REPLAY_BATCHES < len(files)
    last = log.sort_values("batch_id").groupby(["merchant_name", "merchant_city", "mcc"], dropna=False).tail(1)
    assert last.transaction_count.sum() == 3 * messages.count()


def test_feed_parts_read_back_unchanged(spark, sf001):
    got = streams.feed_csv_parts(spark, sf001)
    assert got.columns == ENRICHED_COLUMNS
    want = batch.transactions(spark, sf001).select(*ENRICHED_COLUMNS)
    a = got.drop("processing_time")
    b = want.drop("processing_time")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_preview_takes_only_the_rows_it_prints(spark, scratch, capsys):
    from cardstream.streaming import feed
    spark.range(0, 800, 1, 1).write.parquet(f"{scratch}/rows")
    # A row far behind the printed ones can't be computed, so a preview that takes whole batches fails.
    value = F.when(F.col("id") < 400, F.col("id")).otherwise(F.raise_error(F.lit("not to be taken")).cast("long"))
    rows = spark.readStream.schema("id long").parquet(f"{scratch}/rows").select(value.alias("value"))
    feed.start_console(rows, rows=5).awaitTermination()
    assert "only showing top 5 rows" in capsys.readouterr().out


def test_fraud_alerts_are_exactly_the_fraud_rows(spark, sf001):
    got = streams.fraud_alert_stream(spark, sf001)
    want = batch.transactions(spark, sf001).where(F.col("is_fraud") == "Yes").select(*got.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_watermarked_totals_never_exceed_final_totals(spark, sf001):
    got = streams.watermarked_hourly_totals(spark, sf001).toPandas()
    final = batch.hourly_window_fraud_rate(spark, sf001).toPandas().set_index("window_start")
    for r in got.itertuples():
        assert r.transaction_count <= final.loc[r.window_start, "transaction_count"]


def test_bronze_to_gold_covers_every_message(spark, sf001):
    out = {r.analysis_type: r for r in streams.bronze_to_gold(spark, sf001).collect()}
    n = spark.read.parquet(f"{sf001}/card_messages.parquet").count()
    assert set(out) == set(ANALYSES)
    for name in ("hourly_patterns", "city_performance", "merchant_performance", "user_behavior",
                 "weekend_analysis"):
        assert out[name].rows_covered == n


def test_fixed_clock_gives_reproducible_gold(spark, sf0001):
    fixed = F.lit("2024-04-01 00:00:00").cast("timestamp")
    rows = batch.transactions(spark, sf0001)
    a = ANALYSES["hourly_patterns"].aggregate(rows, now=fixed).collect()
    assert {r.analysis_timestamp for r in a} == {pd.Timestamp("2024-04-01").to_pydatetime()}


def test_feed_stops_when_either_sink_stops(spark, sf0001, scratch):
    """Continuous feed: stopping the console query ends the run and stops the CSV sink too."""
    import threading
    import time

    from cardstream.streaming import feed
    done = {}

    def run():
        try:
            feed.run_feed(spark, streams.topic_stream(spark, sf0001), f"{scratch}/parts",
                          f"{scratch}/cp", catch_up=False)
            done["ok"] = True
        except Exception as exc:  # recorded for the assertion below
            done["error"] = exc

    t = threading.Thread(target=run, daemon=True)
    t.start()
    deadline = time.time() + 120
    while time.time() < deadline and len(spark.streams.active) < 2:
        time.sleep(0.5)
    queries = list(spark.streams.active)
    assert len(queries) == 2
    for q in queries:
        q.processAllAvailable()
    console = [q for q in queries if q.lastProgress and q.lastProgress["sink"]["description"].startswith(
        "org.apache.spark.sql.execution.streaming.ConsoleTable")]
    (console[0] if console else queries[-1]).stop()
    t.join(60)
    assert not t.is_alive() and done.get("ok")
    assert not spark.streams.active
    assert feed.read_parts(spark, f"{scratch}/parts").count() == spark.read.parquet(
        f"{sf0001}/card_messages.parquet").count()


def test_hourly_totals_keep_few_state_partitions(spark, sf0001, scratch):
    """The open hours are few, so many shuffle partitions must not become as many state files in each batch."""
    import os

    from cardstream.streaming import alerts
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        alerts.start_hourly_totals(streams.topic_stream(spark, sf0001), f"{scratch}/totals",
                                   f"{scratch}/cp").awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    kept = [d for d in os.listdir(f"{scratch}/cp/state/0") if d.isdigit()]
    assert len(kept) == alerts.HOURLY_STATE_PARTITIONS
    assert spark.read.parquet(f"{scratch}/totals").count() > 0


def test_medallion_follows_and_stops_together(spark, sf0001, scratch):
    from cardstream.sources.topic import stream_messages
    from cardstream.streaming import medallion
    msgs = read_messages(spark, f"{sf0001}/card_messages.parquet")
    first, second = msgs.randomSplit([0.5, 0.5], seed=9)
    first.write.parquet(f"{scratch}/topic/a")
    run = medallion.start_medallion(spark, stream_messages(spark, f"{scratch}/topic/*"),
                                    f"{scratch}/lake", follow=True, bronze_interval="1 second",
                                    gold_interval="1 second")
    try:
        run.bronze.processAllAvailable()
        second.write.parquet(f"{scratch}/topic/b")
        run.bronze.processAllAvailable()
        for q in run.golds.values():
            q.processAllAvailable()
    finally:
        run.golds["weekend_analysis"].stop()
        medallion.await_medallion(spark, run)
    assert not any(q.isActive for q in run.queries)
    got = run.gold_table(spark, "hourly_patterns").toPandas()
    want = batch.hourly_patterns_batch(spark, sf0001).toPandas()
    assert diff(got, want, MEASURES["hourly_patterns"]) is None
