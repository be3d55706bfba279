"""Vector codes against plain k-means over all points."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from cardstream.llm import vector_codes


def brute_force(rows, parts, entries, rounds):
    kept = sorted((i, v, lab) for i, v, lab in rows
                  if v and len(v) == 32 and all(x is not None and math.isfinite(x) for x in v))
    points = np.array([[math.floor(256 * x) for x in v] for _, v, _ in kept]).reshape(len(kept), parts, -1)
    books = points[:entries].copy()

    def nearest():
        return ((points[:, None] - books[None]) ** 2).sum(axis=3).argmin(axis=1)

    for _ in range(rounds):
        codes = nearest()
        new = books.copy()
        for p in range(parts):
            for e in range(len(books)):
                own = points[codes[:, p] == e, p]
                if len(own):
                    new[e, p] = own.sum(axis=0) // len(own)
        books = new
    codes = nearest()
    error = ((points - books[codes, np.arange(parts)]) ** 2).sum(axis=(1, 2))
    return [(i, lab, "".join(f"{c:02x}" for c in row), int(e))
            for (i, _, lab), row, e in zip(kept, codes, error)], books.transpose(1, 0, 2)


def made_up_vectors(n):
    rng = random.Random(1)
    # Coarse components make many equal distances; every fifth vector is the same one.
    vectors = [[rng.choice([-1.5, -.5, .001, .25, .5]) + rng.choice([0, 0, rng.random()]) for _ in range(32)]
               for _ in range(n)]
    return [(i, vectors[0] if i % 5 == 0 else v, rng.choice([None, "1", "2"])) for i, v in enumerate(vectors)]


@pytest.mark.parametrize("entries", [7, 64])
def test_codes_equal_plain_k_means(spark, entries):
    rows = made_up_vectors(700)
    odd = [None, [], [1.0] * 31 + [None], [math.nan] * 32, [math.inf] + [0.0] * 31, [1.0] * 16]
    rows += [(-1 - i if i < 5 else 5000, v, "1") for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label string").repartition(3)
    rows = [(r.vec_id, r.embedding, r.label) for r in table.collect()]
    codes, books = vector_codes.compress(table, parts=8, entries=entries)
    want, want_books = brute_force(rows, 8, entries, 2)
    assert sorted((r.vec_id, r.label, r.code, r.error) for r in codes.collect()) == want
    assert (books == want_books).all()


def test_trees_hold_every_point_once():
    points = np.random.default_rng(1).integers(-9, 9, (2, 3000, 2))
    trees = vector_codes.grow(points)
    assert (np.sort(trees.place) == np.arange(3000)).all()
    for ball in range(len(trees.part)):
        own = points[trees.part[ball], trees.place[trees.part[ball], trees.first[ball]:trees.last[ball]]]
        assert (own.sum(axis=0) == trees.sums[ball]).all()
        if trees.left[ball] >= 0:
            halves = trees.left[ball], trees.right[ball]
            assert (trees.first[halves[0]], trees.last[halves[0]], trees.last[halves[1]]) == (
                trees.first[ball], trees.first[halves[1]], trees.last[ball])


def test_most_points_are_owned_by_balls():
    """A ball far from all entries but one is assigned without looking at its points."""
    rng = np.random.default_rng(2)
    points = (rng.integers(0, 4, (1, 2000, 1)) * 1000 + rng.integers(0, 50, (1, 2000, 2)))
    books = np.arange(4)[None, :, None] * 1000 + np.zeros((1, 4, 2), np.int64)
    steps = sum(len(part) for part, *_ in vector_codes.owned(points, vector_codes.grow(points), books))
    assert steps < 50


def test_no_vectors(spark):
    codes, books = vector_codes.compress(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"))
    assert codes.collect() == [] and books.size == 0
