"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Every document gets a MinHash signature of 32 coordinates.  Documents are
posted under their (coordinate, value) pairs, and two documents are compared
when enough of these postings collide:

1. Documents with the same shingle set form one class; only its
   representative goes on, so copies cost one row per task.
2. A pair above the similarity threshold agrees on at least ``matches``
   coordinates (but for a chance below one in a million).  Ordered from rare
   to common, it must then share one of the first ``32 - matches + 1`` of
   them, so only this prefix is posted.  Values that no other document has
   are never posted, and passages that many documents quote sort last.
3. Posted documents are cut into blocks of bounded size, alike ones together.
   Two blocks are compared in one task, which counts collisions, skips pairs
   that are connected already, confirms the others on their full shingle sets,
   and returns only the links that join something new.  At first each block is
   compared with itself and, for each posting, with the first block that holds
   it, so a family of any size costs each of its blocks one comparison.  What
   these links connect needs no further look: afterwards two blocks meet only
   over postings whose documents are still in different components.
4. Links become components; a component is named by its smallest doc_id.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardstream.llm.components import components
from cardstream.llm.tables import among, id_texts, stored
from cardstream.llm.words import find_words, mix, sequence_hashes, slices
from cardstream.session import read_table

COORDINATES = 32
BLOCK_DOCUMENTS = 1024
BLOCK_SHINGLES = 1_500_000
_FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def least_matches(percent: int) -> int:
    """Coordinates on which a pair of this similarity agrees, but for a chance of 1e-6."""
    p, missed = percent / 100, 0.0
    for matches in range(COORDINATES + 1):
        missed += comb(COORDINATES, matches) * p ** matches * (1 - p) ** (COORDINATES - matches)
        if missed > 1e-6:
            return max(1, matches)
    return COORDINATES


def shingle_sets(texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, and where each text's begin.

    A text of fewer words than `size` has its whole word sequence as its only
    shingle; one without words has none.
    """
    words = find_words(texts, lower=True)
    count = len(texts.bounds) - 1
    first = np.searchsorted(words.text, np.arange(count + 1))
    runs = sequence_hashes(words.hash, size)
    inside = words.text[:len(runs)] == words.text[size - 1:] if len(runs) else np.zeros(0, bool)
    hashes, owner = runs[inside], words.text[:len(runs)][inside]
    lengths = np.diff(first)
    short = np.flatnonzero((lengths > 0) & (lengths < size))
    if len(short):
        whole = np.array([sequence_hashes(words.hash[first[i]:first[i + 1]], int(lengths[i]))[0] for i in short])
        hashes, owner = np.concatenate([hashes, whole]), np.concatenate([owner, short])
        order = np.argsort(owner, kind="stable")
        hashes, owner = hashes[order], owner[order]
    cuts = np.searchsorted(owner, np.arange(count + 1))
    for i in range(count):
        hashes[cuts[i]:cuts[i + 1]].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(count + 1))


def signatures(hashes: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """MinHash signature of each non-empty set, one row of 32 values each."""
    out = np.empty((len(cuts) - 1, COORDINATES), np.uint32)
    for k in range(COORDINATES):
        out[:, k] = np.minimum.reduceat((hashes * _FACTORS[k]) >> np.uint64(32), cuts[:-1])
    return out


def _list_column(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(values))


def _signed(size: int):
    def run(batches):
        for batch, texts in slices(batches):
            hashes, cuts = shingle_sets(texts, size)
            full = np.flatnonzero(np.diff(cuts))
            counts = np.zeros((3, len(cuts) - 1), np.int64)
            counts[0] = np.diff(cuts)
            signature = np.empty((0, COORDINATES), np.uint32)
            if len(full):
                starts = cuts[:-1][full]
                counts[1, full] = np.add.reduceat(hashes, starts).view(np.int64)
                counts[2, full] = np.add.reduceat(mix(hashes), starts).view(np.int64)
                signature = signatures(hashes, np.append(starts, cuts[-1]))
            ends = np.zeros(len(cuts), np.int64)
            ends[1:] = np.cumsum(counts[0] > 0) * COORDINATES
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, counts), _list_column(signature.ravel().view(np.int32), ends)],
                ["doc_id", "n_shingles", "set_a", "set_b", "signature"])
    return run


def _sets(size: int):
    def run(batches):
        for batch, texts in slices(batches):
            hashes, cuts = shingle_sets(texts, size)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), _list_column(hashes.view(np.int64), cuts)], ["doc_id", "shingles"])
    return run


def _weighed(least: int):
    """Number the partition and give each document a weight and the weight of those before it."""
    def run(frames):
        before = 0
        for frame in frames:
            weight = frame["n_shingles"].clip(lower=least)
            yield pd.DataFrame({"doc_id": frame["doc_id"], "part": TaskContext.get().partitionId(), "weight": weight,
                                "before": before + weight.cumsum() - weight, "tokens": frame["tokens"]})
            before += int(weight.sum())
    return run


def _blocks(ordered: DataFrame, documents: int) -> DataFrame:
    """Cut documents, in their order and across partitions, into blocks of bounded count and size."""
    weighed = stored(ordered.mapInPandas(
        _weighed(BLOCK_SHINGLES // documents),
        "doc_id long, part int, weight long, before long, tokens array<long>"), "order")
    # One row per partition.
    parts = weighed.groupBy("part").agg(F.sum("weight").alias("weight"))
    offsets = parts.select("part", (F.sum("weight").over(Window.orderBy("part")) - F.col("weight")).alias("offset"))
    return weighed.join(offsets, "part").select(
        "doc_id", F.floor((F.col("offset") + F.col("before")) / BLOCK_SHINGLES).alias("block"), "tokens")


def new_links(left: list, right: list | None, percent: int, matches: int, labels: list) -> list[tuple[int, int]]:
    """Links (i, j) that connect all similar pairs between two blocks, or within one.

    Documents of the same label count as connected.  Pairs with more
    collisions come first; a pair already connected through others is skipped.
    """
    within = right is None
    sets = left if within else left + right
    sizes = np.array([len(s) for s in sets])
    signature = signatures(np.concatenate(sets), np.append(0, np.cumsum(sizes)))
    split = 0 if within else len(left)
    a, b = signature[:len(left)], signature[split:]
    hits = np.zeros((len(a), len(b)), np.uint8)
    for k in range(COORDINATES):
        hits += a[:, k, None] == b[None, :, k]
    n, m = sizes[:len(left), None], sizes[None, split:]
    maybe = (hits >= matches) & (100 * np.minimum(n, m) >= percent * np.maximum(n, m))
    if within:
        maybe = np.triu(maybe, 1)
    i, j = np.nonzero(maybe)
    order = np.argsort(-hits[i, j].astype(int), kind="stable")
    first: dict[int, int] = {}
    parent = [first.setdefault(label, x) for x, label in enumerate(labels)]

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    links = []
    for x, y in zip(i[order].tolist(), (j[order] + split).tolist()):
        p, q = root(x), root(y)
        if p != q:
            common = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
            if 100 * common >= percent * (sizes[x] + sizes[y] - common):
                parent[p] = q
                links.append((x, y))
    return links


def _compare(percent: int, matches: int):
    def run(table: pa.Table) -> pa.Table:
        ids, labels = table.column("doc_id").to_numpy(), table.column("label").to_numpy()
        sets = [np.asarray(s.values).view(np.uint64) for s in table.column("shingles")]
        second = table.column("second").to_numpy()
        one, two = np.flatnonzero(~second), np.flatnonzero(second)
        order = np.concatenate([one, two])
        links = []
        if len(one) and (len(two) or table.column("left")[0] == table.column("right")[0]):
            links = new_links([sets[i] for i in one], [sets[i] for i in two] or None, percent, matches,
                              labels[order].tolist())
        ends = ids[order[np.array(links, np.int64).reshape(-1, 2)]]
        return pa.table({"a": ends[:, 0], "b": ends[:, 1]})
    return run


def _sent(to: str) -> list:
    """A document's place in the comparison of its own block with the block `to`."""
    return ["doc_id", "label", F.least("block", to).alias("left"), F.greatest("block", to).alias("right"),
            (F.col("block") > F.col(to)).alias("second")]


def similar_components(texts: DataFrame, classes: DataFrame, words: int, percent: int,
                       block_documents: int) -> DataFrame:
    """(id, component_id) of the class representatives that the threshold links with others."""
    matches = least_matches(percent)
    postings = classes.select("doc_id", "n_shingles", F.posexplode("signature").alias("place", "value")).select(
        "doc_id", "n_shingles",
        (F.shiftleft(F.col("place").cast("long"), 32) + F.col("value").cast("long")).alias("token"))
    shared = postings.groupBy("token").agg(F.count("*").alias("documents")).where("documents > 1")
    prefixes = (postings.join(shared, "token").groupBy("doc_id", "n_shingles")
                .agg(F.sort_array(F.collect_list(F.struct("documents", "token"))).alias("all"))
                .where(F.size("all") >= matches)
                .select("doc_id", "n_shingles", F.element_at("all", -1).alias("common"),
                        F.expr(f"slice(all.token, 1, size(all) - {matches - 1})").alias("tokens")))
    ordered = prefixes.repartitionByRange("common", "doc_id").sortWithinPartitions("common", "doc_id")
    blocks = stored(_blocks(ordered, block_documents), "blocks")
    sets = stored(among(texts, blocks).join(blocks.select("doc_id"), "doc_id", "left_semi")
                  .mapInArrow(_sets(words), "doc_id long, shingles array<long>"), "shingles")

    def compared(members: DataFrame) -> DataFrame:
        return (members.distinct().join(sets, "doc_id").groupBy("left", "right")
                .applyInArrow(_compare(percent, matches), "a long, b long"))

    posted = blocks.select("doc_id", F.col("doc_id").alias("label"), "block", F.explode("tokens").alias("token"))
    first = posted.groupBy("token").agg(F.min("block").alias("first"), F.max("block").alias("last")) \
        .where("first < last").select("token", "first")
    spread = stored(posted.join(first, "token"), "postings")
    others = spread.where("block > first").select("token", F.col("block").alias("other")).distinct()
    near = components(compared(
        blocks.select("doc_id", F.col("doc_id").alias("label"), F.col("block").alias("left"),
                      F.col("block").alias("right"), F.lit(False).alias("second"))
        .union(spread.where("block > first").select(*_sent("first")))
        .union(spread.where("block = first").join(others, "token").select(*_sent("other")))))

    open_postings = (spread.where("block > first").join(near, spread["doc_id"] == near["id"], "left")
                     .select("doc_id", "block", "token", F.coalesce("component_id", "doc_id").alias("label")))
    held = open_postings.groupBy("token", F.col("block").alias("other")).agg(
        F.min("label").alias("low"), F.max("label").alias("high"))
    rest = compared(open_postings.join(held, "token")
                    .where("block != other and (low != label or high != label)").select(*_sent("other")))
    return components(near.where("id != component_id").select(F.col("id").alias("a"), F.col("component_id").alias("b"))
                      .union(rest))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80,
                    block_documents: int = BLOCK_DOCUMENTS) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of docs (doc_id, text).

    Two documents are linked when the Jaccard similarity of their sets of
    `words`-word shingles is at least `percent` / 100; a component is all that
    links reach, named by its smallest doc_id, which is the one kept.
    Null texts and texts without words are linked with nothing.  Rows that
    repeat a doc_id each get the result of that id.  A row without a doc_id
    is kept and links nothing.  Other columns are not read.  At most
    `block_documents` documents are compared with as many in one task; the
    result does not depend on it.
    """
    texts = id_texts(docs)
    signed = stored(texts.mapInArrow(
        _signed(words), "doc_id long, n_shingles long, set_a long, set_b long, signature array<int>"), "signatures")
    named = signed.where("n_shingles > 0 and doc_id is not null")
    key = ["n_shingles", "set_a", "set_b"]
    classes = stored(named.groupBy(*key).agg(F.min("doc_id").alias("doc_id"),
                                             F.any_value("signature").alias("signature")), "classes")
    linked = similar_components(texts, classes, words, percent, block_documents)
    groups = (classes.join(linked, classes["doc_id"] == linked["id"], "left")
              .select(*key, F.coalesce("component_id", "doc_id").alias("component_id")))
    return (signed.select("doc_id", *key).join(groups, key, "left")
            .select("doc_id", "n_shingles", F.expr(
                "if(doc_id is null, null, coalesce(component_id, doc_id))").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles are 85 % alike."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=3, percent=85)
