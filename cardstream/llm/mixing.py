"""How often to take each document so that sources reach given shares of a training mix.

Every source gets a target number of words.  It is met by taking all documents
of the source as often as fits, and some of them once more.  Which ones is a
subset-sum problem over document lengths: only the number of documents of each
length matters, so it is solved per source on a histogram.  A share of every
length goes first, which keeps the mix of short and long documents, and bounded
knapsack dynamic programming finds the documents for the rest.  The documents
of a length are then drawn in a seeded order.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cardstream.llm.tables import stored
from cardstream.operators.running_totals import running_totals
from cardstream.session import read_table

WORD = r"[^\x20\x09-\x0D]+"
#: Documents of one source and length are drawn in groups of about this size.
DRAWN_TOGETHER = 100_000
#: The dynamic programme takes over when fewer words than this are missing.
LAST_WORDS = 1 << 15


def fill(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take, of `counts`, so that their words come nearest to `budget`.

    Exact if the dynamic programme, which places the last LAST_WORDS words and
    no more than the longest document on top, can reach the budget.
    """
    total = int((lengths * counts).sum())
    if not total:
        return np.zeros(len(lengths), np.int64)
    taken = np.array([int(c) * budget // total for c in counts], np.int64)
    missing = budget - int((lengths * taken).sum())
    for k in np.argsort(-lengths):
        if missing <= LAST_WORDS:
            break
        if lengths[k]:
            more = min(1, int(counts[k] - taken[k]), (missing - LAST_WORDS) // int(lengths[k]))
            taken[k] += more
            missing -= more * int(lengths[k])
    return taken + _nearest_sum(lengths, counts - taken, missing)


def _nearest_sum(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Bounded knapsack: the numbers of each length whose sum is nearest to the budget, the smaller of two."""
    # Taking nothing misses by the budget, so sums over twice the budget are no better.
    reached = np.zeros(2 * budget + 1, bool)
    reached[0] = True
    step = np.zeros(len(reached), np.int32)
    steps = []
    for k, (length, left) in enumerate(zip(lengths.tolist(), counts.tolist())):
        copies = 1
        # Powers of two and a remainder add up to every number of documents.
        while length and left and not reached[budget] and length * copies < len(reached):
            copies = min(copies, left)
            new = reached[:-length * copies] & ~reached[length * copies:]
            steps.append((k, copies))
            step[length * copies:][new] = len(steps) - 1
            reached[length * copies:] |= new
            left -= copies
            copies *= 2
    sums = np.flatnonzero(reached)
    total = int(sums[np.argmin(np.abs(sums - budget))])
    taken = np.zeros(len(lengths), np.int64)
    while total:
        k, copies = steps[step[total]]
        taken[k] += copies
        total -= int(lengths[k]) * copies
    return taken


def _plan(histogram: pd.DataFrame) -> pd.DataFrame:
    """Copies of every document, and the number of documents to take once more, for one source's histogram."""
    histogram = histogram.sort_values("size", ascending=False)
    size, target = int(histogram["source_size"].iloc[0]), round(histogram["target"].iloc[0])
    copies, rest = divmod(target, size) if size else (0, 0)
    return histogram.assign(copies=copies,
                            extra=fill(histogram["size"].to_numpy(), histogram["docs"].to_numpy(), rest))


def targets(sources: DataFrame, weights: Sequence[int], repeats: int) -> DataFrame:
    """Sources (source, source_size) with the number of words that each should give, as `target`.

    Weights go round the sources in the order of their names.  The targets add
    up to the size of all sources.  None is above `repeats` times its source;
    what such a source can't give is shared by the others.
    """
    turn = ((F.col("position") - 1) % len(weights)).cast("int")
    rows = stored(running_totals(sources, ["source"], {"position": F.lit(1)})
                  .withColumn("weight", F.get(F.array(*[F.lit(w) for w in weights]), turn)), "source_weights")
    most = F.col("source_size") * repeats
    level = 0.0
    while True:
        full = F.col("weight") * level > most
        size, given, sharing = rows.agg(F.sum("source_size"), F.sum(F.when(full, most).otherwise(0)),
                                        F.sum(F.when(full, 0).otherwise(F.col("weight")))).first()
        risen = (size - given) / sharing if sharing else level
        if risen <= level:
            break
        level = risen
    return rows.select("source", "source_size", F.least(F.col("weight") * level, most.cast("double")).alias("target"))


def _drawn(docs: DataFrame) -> DataFrame:
    """Documents with `place`, from 1, in the draw among those of the same source and length.

    A frequent length is cut into parts by the draw, so that no task sorts all of it.
    """
    key = ["source", "size", "part"]
    docs = docs.withColumn("part", F.pmod("draw", F.floor(F.col("docs") / DRAWN_TOGETHER) + 1))
    parts = docs.groupBy(key).count()
    before = F.sum("count").over(W.partitionBy("source", "size").orderBy("part")) - F.col("count")
    place = F.row_number().over(W.partitionBy(key).orderBy("draw", "doc_id"))
    return (docs.withColumn("place", place).join(parts.select(*key, before.alias("before")), key)
            .withColumn("place", F.col("place") + F.col("before")))


def mix(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), repeats: int = 3, seed: int = 0) -> DataFrame:
    """One row per row of docs (doc_id, text, source), with the words that the mix takes from it.

    Returns doc_id, size (words), source_size, target (both of its source) and
    taken, which is the size times the number of copies, at most `repeats`.
    Documents without words, or with a null text, have size 0 and give nothing.
    A null source is a source like any other and comes last.  The same rows and
    seed give the same mix.  Other columns are not read.
    """
    # Names get a mark in front, so that the null source has one as well and sorts behind them.
    source = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("~"))
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
    docs = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), source.alias("source"),
                              words.cast("long").alias("size")), "document_sizes")
    lengths = docs.groupBy("source", "size").agg(F.count(F.lit(1)).alias("docs"))
    sources = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size"))
    plan = stored(lengths.join(targets(sources, weights, repeats), "source").groupBy("source").applyInPandas(
        _plan, "source string, size long, docs long, source_size long, target double, copies long, extra long"),
        "mixing_plan")
    drawn = _drawn(docs.join(plan, ["source", "size"]).withColumn("draw", F.xxhash64(F.lit(seed), "doc_id")))
    copies = F.col("copies") + (F.col("place") <= F.col("extra")).cast("int")
    return drawn.select("doc_id", "size", "source_size", "target", (F.col("size") * copies).alias("taken"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, mixed so that the sources' weights go round 5, 2 and 1."""
    return mix(read_table(spark, data_dir, "documents"))
