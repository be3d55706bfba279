"""Running totals against plain Python."""

from __future__ import annotations

import random
from itertools import accumulate

from pyspark.sql import functions as F

from cardstream.operators.running_totals import running_totals


def test_totals_follow_the_order_across_partitions(spark):
    rng = random.Random(4)
    values = [(k, rng.choice([None, 0, 1, 5, 7])) for k in range(1000)]
    rng.shuffle(values)
    rows = spark.createDataFrame(values, "k long, v long").repartition(7)
    got = running_totals(rows, [F.desc("k")], {"rank": F.lit(1), "total": F.col("v")})
    by_rank = sorted(got.select("rank", "k", "total").collect())
    down = sorted(values, reverse=True)
    totals = accumulate(v or 0 for _, v in down)
    assert [tuple(r) for r in by_rank] == [(i + 1, k, t) for i, ((k, _), t) in enumerate(zip(down, totals))]


def test_no_rows_give_no_totals(spark):
    assert running_totals(spark.createDataFrame([], "k long"), ["k"], {"n": F.lit(1)}).collect() == []
