"""Fraud scoring by held-out AUC, spend segments by coverage, user groups by union-find."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cardstream.operators import graph, models
from cardstream.plans import batch


def test_fraud_scores_rank_later_fraud_well(spark, sf001):
    scored = batch.fraud_scoring(spark, sf001).persist()
    later = models.split(batch.transactions(spark, sf001))[1]
    assert scored.count() == later.count()
    assert scored.where((F.col("fraud_score") < 0) | (F.col("fraud_score") > 1)).count() == 0
    assert models.roc_auc(scored) >= 0.75


def test_segments_cover_every_user_once(spark, sf001):
    seg = batch.user_spend_segments(spark, sf001).toPandas()
    users = (batch.transactions(spark, sf001).where("user_id is not null and user_id <> ''")
             .select("user_id").distinct().count())
    assert len(seg) == users and seg.user_id.is_unique
    assert set(seg.segment) == {0, 1, 2, 3}


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_card = {}
    for u, c in pairs:
        find(u)
        by_card.setdefault(c, []).append(u)
    for users in by_card.values():
        for u in users[1:]:
            a, b = find(users[0]), find(u)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for u in parent:
        groups.setdefault(find(u), set()).add(u)
    out = {}
    for members in groups.values():
        if len(members) < 2:
            continue
        cards = {c for u, c in pairs if u in members}
        for u in members:
            out[u] = (min(members), len(members), len(cards))
    return out


def test_groups_follow_chains(spark):
    # Made-up users and card numbers: u1-u2 share c1, u2-u3 share c2 (a chain), u4 alone,
    # u5-u6 share c9; blank and null ids are ignored.
    rows = [("u1", "c1"), ("u2", "c1"), ("u2", "c2"), ("u3", "c2"), ("u3", "c3"), ("u4", "c4"),
            ("u5", "c9"), ("u6", "c9"), ("u6", "c9"), ("", "c4"), (None, "c1"), ("u4", None)]
    df = spark.createDataFrame(rows, "user_id string, card_number string")
    got = {r.user_id: (r.group_id, r.group_size, r.cards) for r in graph.shared_card_groups(df).collect()}
    want = _union_find([(u, c) for u, c in set(rows) if u and c])
    assert got == want
    assert got["u3"] == ("u1", 3, 3)


def test_groups_match_union_find_on_topic(spark, data_root):
    d = str(data_root / "sf0.1")
    got = {r.user_id: (r.group_id, r.group_size, r.cards)
           for r in batch.shared_card_user_groups(spark, d).collect()}
    pairs = (batch.decoded(spark, d).where("user_id <> '' and card_number <> ''")
             .select("user_id", "card_number").distinct().collect())
    assert got == _union_find([(r.user_id, r.card_number) for r in pairs])


def test_saved_model_scores_the_stream_like_the_batch(spark, sf001, scratch):
    from cardstream.plans.streams import topic_stream
    from cardstream.sources.topic import bronze_rows
    txns = batch.transactions(spark, sf001)
    train, later = models.split(txns)
    models.train_fraud_model(train, f"{scratch}/model")
    stream = models.score_stream(f"{scratch}/model", bronze_rows(topic_stream(spark, sf001)))
    q = (stream.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/cp")
         .trigger(availableNow=True).start(f"{scratch}/scores"))
    q.awaitTermination()
    got = spark.read.parquet(f"{scratch}/scores")
    want = models.fraud_score(models.load_fraud_model(spark, f"{scratch}/model"), later).select(*got.columns)
    assert got.count() == later.count()
    a = {(r.log_partition, r.log_offset): round(r.fraud_score, 9) for r in got.collect()}
    b = {(r.log_partition, r.log_offset): round(r.fraud_score, 9) for r in want.collect()}
    assert a == b


def test_training_computes_only_the_columns_it_needs(spark, sf0001, scratch):
    train, _ = models.split(batch.transactions(spark, sf0001))
    unused = F.raise_error(F.lit("not needed")).cast("string")
    model = models.train_fraud_model(train.withColumns({"zip_code": unused, "card_number": unused}), f"{scratch}/model")
    assert models.fraud_score(model, train).count() == train.count()


def test_long_chain_becomes_one_group(spark):
    # Made-up chain: user i shares card i with user i+1, ids ordered so the smallest is last.
    n = 40
    users = [f"u{n - i:03d}" for i in range(n)]
    rows = [(users[i], f"c{i}") for i in range(n - 1)] + [(users[i + 1], f"c{i}") for i in range(n - 1)]
    df = spark.createDataFrame(rows, "user_id string, card_number string")
    got = {r.user_id: (r.group_id, r.group_size, r.cards) for r in graph.shared_card_groups(df).collect()}
    assert got == {u: ("u001", n, n - 1) for u in users}
