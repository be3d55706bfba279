"""Pipeline stages on repeated, shared and missing ids.  All texts are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

DOCS = "doc_id long, text string, source string"
STORY = "the old miller walks along the quiet river and counts {} white stones before the rain begins to fall on his hat"


def left(stage, spark, rows, data_dir=""):
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], DOCS)
    kept = stage(spark, docs, data_dir)
    assert kept.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)


def test_one_row_of_each_group_of_identical_texts_stays(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (3, "b"), (3, "c"), (4, "c"), (None, "d"), (None, "d"), (5, "a")]
    assert left(corpus_pipeline.drop_exact_duplicates, spark, rows) == [(3, "b"), (4, "c"), (5, "a"), (None, "d")]


def test_one_row_of_each_group_of_similar_texts_stays(spark):
    long = " ".join(f"w{i}" for i in range(100))
    rows = [(9, long), (9, long), (2, long + " end"), (None, long + " stop"), (9, STORY), (None, "x y z"), (None, "x y z")]
    assert left(corpus_pipeline.drop_near_duplicates, spark, rows) == [(2, long + " end"), (9, STORY), (None, "x y z")]


def test_toxic_and_leaked_texts_go_whatever_their_id(spark, scratch):
    rng = random.Random(1)
    clean = [" ".join(rng.choices(["tree", "house", "river", "cloud", "stone"], k=30)) for _ in range(100)]
    rows = [(i, t + ". you blorptard" * (i % 2)) for i, t in enumerate(clean)]
    spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, STORY.format(3))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    more = [(None, "you blorptard"), (1, "tree house"), (None, "river")]
    expected = sorted([r for r in rows if r[0] % 2 == 0] + more[1:], key=str)
    assert left(corpus_pipeline.drop_toxic, spark, rows + more, scratch) == expected
    rows = [(None, STORY.format(7)), (2, STORY.format(3)), (2, "a clean text"), (None, "another")]
    assert left(corpus_pipeline.drop_contaminated, spark, rows, scratch) == [(2, "a clean text"), (None, "another")]
