"""Short codes for embeddings: each part of a vector is replaced by the number of its nearest codebook entry.

Codebooks are fitted by rounds of k-means over all vectors.  The vectors lie in
blocks, and each block keeps its parts in metric trees built middle-out: about
the square root of n anchors take the points near them, balls around the anchors
are merged upwards and split downwards.  A ball caches the number and sum of its
points.  In each round it inherits from its parent the entries that may be
nearest to any of its points, and drops those that are farther everywhere.  A
ball with one entry left is owned by it as a whole and is added in one step.

All sums and distances are of whole numbers, so results do not depend on how
the vectors are spread over blocks and tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardstream.llm.tables import stored
from cardstream.session import read_table

#: A component x counts as floor(SCALE * x), and as LARGEST if beyond it, which keeps squared distances exact.
SCALE = 256
LARGEST = 1 << 20
#: Vectors of a task that share trees.
BLOCK_VECTORS = 4096
#: Balls with no more points than this are not split.
LEAF_POINTS = 32

BLOCKS = ("vec_id array<long>, label array<string>, points array<int>, place array<int>, part array<int>, "
          "first array<int>, last array<int>, left array<int>, right array<int>, radius array<double>, sums array<long>")


class Trees(NamedTuple):
    """The balls of all parts of one block.  The first ball of each part, in order, is its root.

    Ball b holds the points place[part[b], first[b]:last[b]]; left and right are its halves, or -1.
    """

    place: np.ndarray
    part: np.ndarray
    first: np.ndarray
    last: np.ndarray
    left: np.ndarray
    right: np.ndarray
    radius: np.ndarray
    sums: np.ndarray


def _anchors(points: np.ndarray) -> np.ndarray:
    """The anchor, numbered from 0, of each point: each new one is the point farthest from its own anchor."""
    owner = np.zeros(len(points), np.int64)
    apart = np.linalg.norm(points - points[0], axis=1)
    anchors = [points[0]]
    while len(anchors) ** 2 < len(points) and apart.max() > 0:
        new = points[apart.argmax()]
        # A point nearer to its anchor than half the way to the new one stays where it is.
        near = np.flatnonzero(apart > np.linalg.norm(np.array(anchors) - new, axis=1)[owner] / 2)
        to_new = np.linalg.norm(points[near] - new, axis=1)
        won = to_new < apart[near]
        owner[near[won]], apart[near[won]] = len(anchors), to_new[won]
        anchors.append(new)
    return owner


def _merge_order(centres: np.ndarray, radii: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of balls to merge, each time those with the smallest common ball; a merged ball keeps the first number."""
    centres, radii = centres.copy(), radii.copy()

    def common(k):
        size = (np.linalg.norm(centres - centres[k], axis=1) + radii + radii[k]) / 2
        return np.maximum(size, np.maximum(radii, radii[k]))

    size = np.array([common(k) for k in range(len(radii))])
    np.fill_diagonal(size, np.inf)
    merges = []
    for _ in range(len(radii) - 1):
        a, b = sorted(divmod(int(size.argmin()), len(radii)))
        merges.append((a, b))
        way = centres[b] - centres[a]
        length = np.linalg.norm(way)
        radius = size[a, b]
        if length > 0:
            centres[a] = centres[a] + way * np.clip((radius - radii[a]) / length, 0, 1)
        radii[a] = radius
        gone = np.isinf(size[a]) & (np.arange(len(radii)) != a)
        row = common(a)
        row[gone], row[a], row[b] = np.inf, np.inf, np.inf
        size[a], size[:, a] = row, row
        size[b], size[:, b] = np.inf, np.inf
    return merges


def _tree(points: np.ndarray, rows: np.ndarray):
    """A ball over rows of points as nested pairs, whose leaves are arrays of rows."""
    own = points[rows]
    if len(rows) <= LEAF_POINTS or (own == own[0]).all():
        return rows
    owner = _anchors(own)
    groups = [np.flatnonzero(owner == k) for k in range(owner.max() + 1)]
    centres = np.array([own[g].mean(axis=0) for g in groups])
    radii = np.array([np.linalg.norm(own[g] - c, axis=1).max() for g, c in zip(groups, centres)])
    balls = [_tree(points, rows[g]) for g in groups]
    for a, b in _merge_order(centres, radii):
        balls[a] = (balls[a], balls[b])
    return balls[0]


def grow(points: np.ndarray) -> Trees:
    """Trees over points (parts, vectors, components)."""
    order = np.zeros(points.shape[:2], np.int32)
    balls: list[list[int]] = [[part, 0, points.shape[1], -1, -1] for part in range(len(points))]
    for part, own in enumerate(points.astype(float)):
        waiting = [(part, _tree(own, np.arange(own.shape[0])))]
        filled = 0
        # Depth first, left before right, so that every ball's points lie side by side.
        while waiting:
            ball, tree = waiting.pop()
            balls[ball][1] = filled
            if isinstance(tree, tuple):
                balls[ball][3:] = len(balls), len(balls) + 1
                waiting += [(len(balls) + 1, tree[1]), (len(balls), tree[0])]
                balls += [[part, 0, 0, -1, -1], [part, 0, 0, -1, -1]]
            else:
                order[part, filled:filled + len(tree)] = tree
                filled += len(tree)
                balls[ball][2] = filled
    part, first, last, left, right = np.array(balls, np.int32).T
    for ball in range(len(balls) - 1, -1, -1):
        if right[ball] >= 0:
            last[ball] = last[right[ball]]
    sums = np.zeros((len(balls), points.shape[2]), np.int64)
    radius = np.zeros(len(balls))
    for ball, (p, a, b) in enumerate(zip(part, first, last)):
        own = points[p, order[p, a:b]]
        sums[ball] = own.sum(axis=0)
        radius[ball] = np.sqrt(((own - sums[ball] / (b - a)) ** 2).sum(axis=1).max())
    return Trees(order, part, first, last, left, right, radius, sums)


def owned(points: np.ndarray, trees: Trees, books: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Which entry of books (parts, entries, components) is nearest, ball by ball.

    Yields arrays (part, first, last, entry, sums): the points of a part between
    two places of its order, their entry and their sum.  Equal distances go to
    the entry with the lower number.
    """
    balls = np.arange(len(points))
    open_entries = np.ones((len(balls), books.shape[1]), bool)
    squares = (books ** 2).sum(axis=2)
    while len(balls):
        part = trees.part[balls]
        book, square = books[part], squares[part]
        centre = trees.sums[balls] / (trees.last[balls] - trees.first[balls])[:, None]
        score = np.where(open_entries, square - 2 * np.einsum("bed,bd->be", book, centre), np.inf)
        best = score.argmin(axis=1)
        every = np.arange(len(balls))
        # How much farther each entry is than the best one at the point of the ball where it does best.
        way = np.linalg.norm(book - book[every, best][:, None], axis=2)
        farther = score - score[every, best][:, None] - 2 * trees.radius[balls][:, None] * way
        # Distances are whole numbers; a margin keeps rounding from deciding a tie.
        open_entries &= ~(farther > 1e-3 + 1e-12 * squares.max())
        one = open_entries.sum(axis=1) == 1
        done = balls[one]
        yield trees.part[done], trees.first[done], trees.last[done], best[one], trees.sums[done]

        leaf = ~one & (trees.left[balls] < 0)
        size = (trees.last - trees.first)[balls[leaf]]
        part = np.repeat(trees.part[balls[leaf]], size)
        place = _runs(trees.first[balls[leaf]], size)
        own = points[part, trees.place[part, place]]
        apart = np.where(np.repeat(open_entries[leaf], size, axis=0),
                         squares[part] - 2 * np.einsum("ped,pd->pe", books[part], own), np.iinfo(np.int64).max)
        yield part, place, place + 1, apart.argmin(axis=1), own

        inner = ~one & ~leaf
        open_entries = np.repeat(open_entries[inner], 2, axis=0)
        balls = np.stack([trees.left[balls[inner]], trees.right[balls[inner]]], axis=1).ravel()


def _runs(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers first, first + 1, ... of each run, one after the other."""
    return np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)


def _whole(vectors: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(vectors.astype(float) * SCALE), -LARGEST, LARGEST).astype(np.int64)


def _blocks(parts: int):
    schema = ["vec_id", "label", "points", *Trees._fields]

    def run(batches):
        for batch in batches:
            for start in range(0, len(batch), BLOCK_VECTORS):
                ids, labels, vectors = batch.slice(start, BLOCK_VECTORS).columns
                points = _whole(vectors.flatten().to_numpy()).reshape(len(ids), parts, -1)
                trees = grow(points.transpose(1, 0, 2))
                columns = [ids, labels, points.astype(np.int32), *trees]
                lists = [pa.array([c.ravel() if isinstance(c, np.ndarray) else c.to_pylist()],
                                  pa.list_(pa.string()) if c is labels else None) for c in columns]
                yield pa.RecordBatch.from_arrays(lists, schema)
    return run


def _read(batches, parts: int):
    """Blocks as (vec_ids, labels, points, trees)."""
    for batch in batches:
        for k in range(len(batch)):
            ids, labels, *numbers = (column[k].values for column in batch.columns)
            points, place, *balls, sums = (n.to_numpy() for n in numbers)
            points = points.astype(np.int64).reshape(len(ids), parts, -1).transpose(1, 0, 2)
            trees = Trees(place.reshape(parts, -1), *balls, sums.reshape(-1, points.shape[2]))
            yield ids, labels, points, trees


def _totals(books: np.ndarray):
    """Number and sum of the points nearest to each entry, over all blocks of a task."""
    def run(batches):
        counts, sums = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
        for _, _, points, trees in _read(batches, len(books)):
            for part, first, last, entry, total in owned(points, trees, books):
                np.add.at(counts, (part, entry), last - first)
                np.add.at(sums, (part, entry), total)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict({"part": part, "entry": entry, "points": counts[part, entry],
                                          "sums": list(sums[part, entry])})
    return run


def _codes(books: np.ndarray):
    """Code and error of each vector."""
    def run(batches):
        for ids, labels, points, trees in _read(batches, len(books)):
            codes = np.zeros(points.shape[:2], np.uint8)
            for part, first, last, entry, _ in owned(points, trees, books):
                size = last - first
                part = np.repeat(part, size)
                codes[part, trees.place[part, _runs(first, size)]] = np.repeat(entry, size)
            nearest = books[np.arange(len(books))[:, None], codes]
            error = ((points - nearest) ** 2).sum(axis=(0, 2))
            yield pa.RecordBatch.from_pydict({"vec_id": ids, "label": labels, "error": error,
                                              "code": [row.tobytes().hex() for row in codes.T]})
    return run


def _next_books(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry becomes the mean of its points, rounded down; one without points stays."""
    totals = (blocks.mapInArrow(_totals(books), "part long, entry long, points long, sums array<long>")
              .select("part", "entry", "points", F.posexplode("sums")).groupBy("part", "entry", "pos")
              .agg(F.expr("(sum(col) - pmod(sum(col), sum(points))) div sum(points)").alias("mean")))
    books = books.copy()
    for row in totals.collect():  # at most as many rows as the codebooks have components
        books[row["part"], row["entry"], row["pos"]] = row["mean"]
    return books


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Codes of vectors (vec_id, embedding, label), and the codebooks (parts, entries, components).

    Each row with a usable vector gives vec_id, label as text, code (two hex
    digits per part) and error, its squared distance to what the code stands
    for.  Vectors that are null, hold null or non-finite components, or differ
    in length from the one with the smallest vec_id are left out.  The parts of
    the vectors with the `entries` smallest vec_ids, at most 256, begin the
    codebooks; with fewer vectors they are smaller.  Repeated rows count each
    time.  Other columns are not read.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
                          F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = rows.where(finite & (F.size("embedding") > 0))
    order = [F.col("vec_id").asc_nulls_last(), "embedding"]
    first = rows.orderBy(order).select(F.size("embedding")).first()
    components = first[0] if first else parts
    if components % parts:
        raise ValueError(f"vectors of {components} components have no {parts} equal parts")
    rows = rows.where(F.size("embedding") == components)
    start = [row["embedding"] for row in rows.orderBy(order).limit(entries).collect()]
    books = _whole(np.array(start).reshape(len(start), parts, components // parts)).transpose(1, 0, 2)
    blocks = stored(rows.mapInArrow(_blocks(parts), BLOCKS), "vector_blocks")
    for _ in range(rounds):
        books = _next_books(blocks, books)
    return blocks.mapInArrow(_codes(books), "vec_id long, label string, error long, code string"), books


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings, the error of each and of its label, and a digest of the codebooks."""
    codes, books = compress(read_table(spark, data_dir, "embeddings"))
    codes = stored(codes, "vector_codes")
    by_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (codes.join(by_label, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
