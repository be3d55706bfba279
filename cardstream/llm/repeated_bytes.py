"""Removing byte strings that an earlier document already has.

The index sorts the segments around repeated anchors column by column, from
right to left.  Each round puts one more byte in front of every segment and
updates their order (the collection's Burrows-Wheeler transform for this
column) and the common prefixes of neighbours.  All segments are aligned at
their anchors, so equal windows begin in the same column and a round costs the
number of segments, not the size of the text.  The columns lie in a file that
is written once and read in sequence; only the order and the prefixes are in
memory.
"""

from __future__ import annotations

import hashlib
import tempfile

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardstream.llm.repeats import Segments, Unit, covered, digest_of, repeated_windows
from cardstream.llm.tables import id_texts, stored
from cardstream.session import read_table

REPEAT_BYTES = 50
GRAM_BYTES = 20
EMPTY_SHA256 = hashlib.sha256(b"").hexdigest()


def next_column(column: np.ndarray, order: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put the bytes of a column in front: the new order, and the prefix each shares with the one before.

    Zero stands for no byte and is equal to nothing.
    """
    front = column[order]
    step = np.argsort(front, kind="stable")
    front = front[step]
    # The least common prefix between two places of the old order, by minima over powers of two.
    tables = [common]
    while (width := 1 << len(tables)) <= len(common):
        tables.append(np.minimum(tables[-1][:-width // 2], tables[-1][width // 2:]))
    shared = np.zeros(len(order), np.uint8)
    same = np.flatnonzero((front[1:] == front[:-1]) & (front[1:] > 0)) + 1
    low, high = step[same - 1] + 1, step[same] + 1
    level = np.frexp((high - low).astype(float))[1] - 1
    for k in np.unique(level):
        of = level == k
        least = np.minimum(tables[k][low[of]], tables[k][high[of] - (1 << int(k))])
        shared[same[of]] = np.minimum(least, 254) + 1
    return order[step], shared


def column_index(segments: Segments, unit: Unit) -> tuple[np.ndarray, np.ndarray]:
    """Smallest document of each window, by the order of the windows in each column."""
    (data, bounds), ids, before = segments
    sizes = np.diff(bounds)
    cuts = np.append(0, np.cumsum(sizes - unit.length + 1))
    owners = np.empty(cuts[-1], np.int64)
    first = before.max() - before
    width = int((first + sizes).max())
    with tempfile.TemporaryFile() as columns:
        # Byte values move up by one within 16 bits, so that zero is free for the cells without a byte.
        grid = np.zeros((width, len(ids)), np.uint16)
        row = np.repeat(np.arange(len(ids)), sizes)
        grid[np.arange(len(data)) - np.repeat(bounds[:-1] - first, sizes), row] = data.astype(np.uint16) + 1
        grid.tofile(columns)
        del grid, row
        order, common = np.arange(len(ids)), np.zeros(len(ids), np.uint8)
        for at in range(width - 1, -1, -1):
            columns.seek(2 * at * len(ids))
            order, common = next_column(np.fromfile(columns, np.uint16, len(ids)), order, common)
            window = at - first[order]
            begins = (window >= 0) & (window + unit.length <= sizes[order])
            if begins.any():
                groups = np.flatnonzero(common < unit.length)
                least = np.repeat(np.minimum.reduceat(ids[order], groups), np.diff(groups, append=len(order)))
                owners[cuts[order[begins]] + window[begins]] = least[begins]
    return owners, cuts


def _kept(length: int):
    def run(frames):
        for frame in frames:
            rows = []
            for doc_id, body, repeats in zip(frame["doc_id"], frame["body"], frame["repeats"]):
                data = np.frombuffer(bytes(body), np.uint8)
                gone = covered(len(data), repeats, length)
                rows.append((doc_id, int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()),
                             data[~gone].tobytes()))
            out = pd.DataFrame(rows, columns=["doc_id", "n_removed", "n_spans", "kept"])
            yield out.assign(kept_sha256=[hashlib.sha256(k).hexdigest() for k in out["kept"]])
    return run


def without_repeated_bytes(docs: DataFrame, length: int = REPEAT_BYTES, gram: int = GRAM_BYTES) -> DataFrame:
    """(doc_id, kept, n_removed, n_spans, kept_sha256) of the rows of docs (doc_id, text) that lose something.

    Each byte goes that lies in a string of `length` bytes which also starts
    in a document with a smaller doc_id.  `kept` holds the remaining UTF-8
    bytes.  Null counts as empty, rows without a doc_id neither lose bytes
    nor cost others any, and repeated rows count once.  Other columns are not
    read.
    """
    bodies = id_texts(docs).where("doc_id is not null and text is not null").select(
        "doc_id", F.col("text").cast("binary").alias("body"))
    bodies = bodies.where(F.octet_length("body") >= length)
    copies, others = repeated_windows(bodies.withColumn("digest", digest_of(F.col("body"))),
                                      Unit(length, gram, words=False), column_index)
    sizes = bodies.select("doc_id", F.octet_length("body").cast("long").alias("n_removed")).distinct()
    whole = copies.join(sizes, "doc_id").select(
        "doc_id", "n_removed", F.lit(1).cast("long").alias("n_spans"), F.lit(b"").alias("kept"),
        F.lit(EMPTY_SHA256).alias("kept_sha256"))
    return others.mapInPandas(_kept(length), whole.schema).unionByName(whole)


def repeated_bytes_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses to earlier ones, in bytes."""
    docs = read_table(spark, data_dir, "documents")
    lost = stored(without_repeated_bytes(docs).drop("kept"), "repeated_bytes")
    text = F.coalesce("text", F.lit(""))
    return (docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("sha256"))
            .join(lost, "doc_id", "left")
            .select("doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
                    F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
                    F.coalesce("kept_sha256", "sha256").alias("kept_sha256")))
