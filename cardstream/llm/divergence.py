"""How the words of each source differ from those of other sources in the same language.

Each task folds whole documents into stripes: per language and term, the number
of documents that have it and its count in every source.  Stripes leave the
task when its memory is full and are merged by key, so a frequent term costs
one row per task.  Merged stripes are all that the divergences need.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cardstream.llm.tables import stored
from cardstream.session import read_table

#: A term is a run of letters and non-ASCII characters, of which only A to Z are lower-cased.  In UTF-8 every byte of a
#: non-ASCII character is above 127, so this table makes all that lies between terms a space.
TERM_BYTES = bytes(b if chr(b).isalpha() else 32 for b in range(128)).lower() + bytes(range(128, 256))
#: Stripes leave a task when it holds this many counts.
HELD_COUNTS = 1_000_000
#: Terms of a language that are compared in one group.
BLOCK = 50_000
#: Counts of terms by sources that are compared at once.
COMPARED_COUNTS = 2_000_000

STRIPES = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.binary()), ("count", pa.int64())])
FINDINGS = "lang string, source string, part string, item binary, value long"


def _stripes(batches):
    """Stripes of one task's documents (lang, source, text), as one row per count.

    The source of a document frequency is null.  The empty term counts the
    documents of each source.
    """
    stripes: dict[tuple[str, str | None], Counter] = defaultdict(Counter)
    held = 0
    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
            terms = text.translate(TERM_BYTES).split()
            for key, found in (((lang, None), set(terms)), ((lang, source), terms)):
                counts = stripes[key]
                held -= len(counts)
                counts.update(found)
                held += len(counts)
            counts[b""] += 1
            if held > HELD_COUNTS:
                yield from _emptied(stripes)
                held = 0
    yield from _emptied(stripes)


def _emptied(stripes: dict[tuple[str, str | None], Counter]):
    while stripes:
        (lang, source), counts = stripes.popitem()
        yield pa.RecordBatch.from_arrays(
            [pa.repeat(pa.scalar(lang, pa.string()), len(counts)), pa.repeat(pa.scalar(source, pa.string()), len(counts)),
             pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())],
            schema=STRIPES)


def _merged(stripes: DataFrame) -> DataFrame:
    """One stripe per language and term: its documents, and its count in every source that has it."""
    counts = stripes.groupBy("lang", "term", "source").agg(F.sum("count").alias("count"))
    return counts.groupBy("lang", "term").agg(
        F.coalesce(F.sum(F.when(F.col("source").isNull(), F.col("count"))), F.lit(0)).alias("documents"),
        F.collect_list(F.when(F.col("source").isNotNull(), F.struct("source", "count"))).alias("counts"))


def proportion(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(1,000,000,000 * count / total), by long division, which stays exact up to 9e15 words."""
    quotient, rest = 0, count
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        quotient = quotient * 1000 + digits
    return quotient + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def _compare(stripes: pd.DataFrame, groups: pd.DataFrame, top: int) -> pd.DataFrame:
    """Findings among some terms of one language: pairs of sources, and the terms that stand out most in each."""
    groups = groups.sort_values("source")
    lang, sources = groups["lang"].iloc[0], groups["source"].tolist()
    place = {source: k for k, source in enumerate(sources)}
    smoothed = groups["total"].to_numpy() + 2 * groups["terms"].to_numpy()
    pairs = np.zeros((len(sources), len(sources)), np.int64)
    found = []
    step = max(1, COMPARED_COUNTS // len(sources))
    for start in range(0, len(stripes), step):
        some = stripes.iloc[start:start + step]
        terms = some["term"].tolist()
        counts = np.zeros((len(some), len(sources)), np.int64)
        for row, stripe in enumerate(some["counts"]):
            for entry in stripe:
                counts[row, place[entry["source"]]] = entry["count"]
        p = proportion(counts + 2, smoothed)
        q = proportion(counts.sum(axis=1) + 2, smoothed.sum() - 2 * groups["terms"].iloc[0] * (len(sources) - 1))
        for k, source in enumerate(sources):
            pairs[k] += distance(p[:, [k]], p).sum(axis=0)
            above = np.flatnonzero((counts[:, k] > 0) & (p[:, k] > q))
            best = sorted(zip((-distance(p[above, k], q[above])).tolist(), (terms[i] for i in above)))[:top]
            found += [(lang, source, "term", term, -value) for value, term in best]
    found += [(lang, a, "pair", b.encode(), int(pairs[place[a], place[b]])) for a in sources for b in sources if a != b]
    return pd.DataFrame(found, columns=["lang", "source", "part", "item", "value"])


def divergences(docs: DataFrame, min_documents: int = 10, top: int = 10) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that set each source off.

    Reads text, lang and source of docs; null counts as ''.  A language keeps
    the terms that at least `min_documents` of its documents have.  Returns lang,
    source, part, item, value and rank: under part `pair` every other source of
    the language, farthest first; under part `term` at most `top` terms that are
    more frequent in the source than in the language, most telling first.  Equal
    values are ranked by item.  Sources without terms have pairs, too, and the
    only source of a language has none.
    """
    columns = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    texts = docs.select(*columns).withColumn("text", F.col("text").cast("binary"))
    stripes = stored(_merged(texts.mapInArrow(_stripes, from_arrow_schema(STRIPES)))
                     .where((F.col("documents") >= min_documents) | (F.length("term") == 0)), "stripes")
    kept = stripes.where(F.length("term") > 0)
    totals = kept.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("count").alias("total"))
    terms = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    zero = F.lit(0).cast("long")
    groups = (stripes.where(F.length("term") == 0).select("lang", F.inline("counts")).drop("count")
              .join(totals, ["lang", "source"], "left").join(terms, "lang", "left")
              .withColumns({"total": F.coalesce("total", zero), "terms": F.coalesce("terms", zero)}))
    blocks = F.floor(F.col("terms") / BLOCK)
    kept = kept.join(terms, "lang").withColumn("block", F.pmod(F.xxhash64("term"), blocks + 1))
    groups = stored(groups, "source_totals").withColumn("block", F.explode(F.sequence(zero, blocks)))
    found = (kept.select("lang", "block", "term", "counts").groupBy("lang", "block")
             .cogroup(groups.groupBy("lang", "block"))
             .applyInPandas(lambda stripes, groups: _compare(stripes, groups, top), FINDINGS))
    summed = found.groupBy("lang", "source", "part", F.col("item").cast("string").alias("item")).agg(
        F.sum("value").alias("value"))
    rank = F.row_number().over(W.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return summed.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= top))


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sources of all documents against each other and against their language."""
    return divergences(read_table(spark, data_dir, "documents"))
