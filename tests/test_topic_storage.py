"""Topics stored as folders, repeated publishing, long CSV fields, odd amounts and gold batches.  All rows are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from cardstream.functions.csv_text import count_fields_backslash_quotes, split_fields
from cardstream.functions.measures import money_sum
from cardstream.operators.ingest import publish_to_folder
from cardstream.operators.upsert import GoldStore
from cardstream.plans import streams
from cardstream.sources.topic import read_messages


def test_topic_stored_as_a_folder_streams_every_row(spark, sf0001, scratch):
    messages = read_messages(spark, f"{sf0001}/card_messages.parquet")
    messages.repartition(3).write.parquet(f"{scratch}/card_messages.parquet")
    assert streams.topic_to_bronze(spark, scratch).count() == messages.count()
    hours = streams.hourly_patterns(spark, scratch)
    assert hours.agg(F.sum("transaction_count")).first()[0] == messages.count()


def test_second_publish_continues_the_offsets(spark, scratch):
    messages = spark.createDataFrame([("u1", "{}", 3), ("u2", "{}", 4)], "msg_key string, msg_value string, log_partition int")
    for _ in range(2):
        publish_to_folder(messages, f"{scratch}/topic")
    topic = read_messages(spark, f"{scratch}/topic")
    assert topic.select("log_partition", "log_offset").distinct().count() == 4


def test_long_fields_and_unusual_line_ends_stay_whole(spark):
    long, odd = "x, " * 20_000, "a b"
    line = f'1,"{long}","{odd}","say ""hi"""'
    row = spark.createDataFrame([(line,)], "line string").select(
        split_fields(F.col("line")).alias("f"), count_fields_backslash_quotes(F.col("line")).alias("n")).first()
    assert row.f == ["1", long, odd, 'say "hi"'] and row.n == 4


def test_money_is_rounded_once_and_survives_large_amounts(spark):
    amounts = spark.createDataFrame([("a", 0.004)] * 1000 + [("b", 1e17), ("c", 1e300), ("c", 2.0), ("d", None),
                                     ("e", 1e20), ("e", 10.0)],
                                    "k string, amount double")
    assert dict(map(tuple, amounts.groupBy("k").agg(money_sum("amount")).collect())) == \
        {"a": 4.0, "b": 1e17, "c": 1e300, "d": None, "e": 1e20 + 10}


def test_gold_batches_hold_only_their_own_keys(spark, scratch):
    def rows(*values):
        return spark.createDataFrame(values, "city string, total int")

    store = GoldStore(spark, f"{scratch}/gold", ["city"])
    store.upsert(0, rows(("Alba", 1), (None, 2), ("Cuneo", 3)))
    store.upsert(1, rows((None, 5)))
    store.upsert(1, rows(("Alba", 99)))
    assert store.log.read().where("batch_id = 1").count() == 1
    want = {("Alba", 1), (None, 5), ("Cuneo", 3)}
    assert set(map(tuple, store.read().collect())) == want
