"""Estimates stay within their error bounds of the exact answers."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from cardstream.plans import batch

KEY_CITY = ["merchant_city", "merchant_state"]


def _key(row, cols):
    return tuple(None if pd.isna(row[c]) else row[c] for c in cols)


def test_unique_users_estimate(spark, sf001):
    est = batch.approx_unique_users_by_city(spark, sf001).toPandas()
    exact = batch.city_unique_counts(spark, sf001).toPandas()
    want = {_key(r, KEY_CITY): r["unique_users"] for _, r in exact.iterrows()}
    assert len(est) == len(want)
    for _, r in est.iterrows():
        n = want[_key(r, KEY_CITY)]
        e = r["unique_users_estimate"]
        if n <= 20:
            assert e == n
        else:
            assert abs(e - n) <= 0.06 * n


def test_quantiles_by_rank(spark, sf001):
    got = batch.approx_amount_quantiles_by_mcc(spark, sf001).toPandas()
    amounts = (batch.transactions(spark, sf001).select("mcc", "amount").toPandas())
    for _, r in got.iterrows():
        mcc = r["mcc"]
        vals = np.sort(amounts[(amounts.mcc == mcc) if mcc is not None else amounts.mcc.isna()]
                       .amount.dropna().to_numpy())
        n = len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            if n == 0:
                assert pd.isna(r[col])
                continue
            target = math.ceil(q * n)
            lo = np.searchsorted(vals, r[col], side="left") + 1
            hi = np.searchsorted(vals, r[col], side="right")
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_heavy_merchants(spark, sf001):
    got = batch.approx_heavy_merchants(spark, sf001).toPandas()
    counts = (batch.transactions(spark, sf001).groupBy("merchant_name", "merchant_city", "mcc")
              .agg(F.count(F.lit(1)).alias("n")).toPandas())
    total = counts.n.sum()
    keys = ["merchant_name", "merchant_city", "mcc"]
    exact = {_key(r, keys): r["n"] for _, r in counts.iterrows()}
    got_keys = {_key(r, keys): r["est_count"] for _, r in got.iterrows()}
    for k, n in exact.items():
        if n >= 0.01 * total:
            assert k in got_keys
    for k, e in got_keys.items():
        assert exact[k] >= 0.009 * total
        assert abs(e - exact[k]) <= 0.001 * total


def test_unique_users_sketch_runs_as_streaming_state(spark, sf001, scratch):
    """The HLL estimate works inside a streaming aggregate and ends equal to the batch one."""
    from cardstream.operators.distinct_counts import approx_unique_users_by_city
    from cardstream.plans.streams import topic_stream
    from cardstream.sources.topic import bronze_rows
    stream = approx_unique_users_by_city(bronze_rows(topic_stream(spark, sf001)))
    q = (stream.writeStream.outputMode("complete").format("memory").queryName("hll_by_city")
         .option("checkpointLocation", f"{scratch}/cp").trigger(availableNow=True).start())
    q.awaitTermination()
    got = spark.table("hll_by_city").toPandas()
    want = batch.approx_unique_users_by_city(spark, sf001).toPandas()
    g = {_key(r, KEY_CITY): r["unique_users_estimate"] for _, r in got.iterrows()}
    w = {_key(r, KEY_CITY): r["unique_users_estimate"] for _, r in want.iterrows()}
    assert g == w
