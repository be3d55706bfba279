"""Packing documents into training sequences of fixed length.

Documents are tokenised and closed with an end token; only documents longer
than a sequence are cut.  The packing is planned on the histogram of piece
lengths, not on the pieces: best fit, longest first, places whole ranges of
equally long pieces into ranges of equally full sequences.  The plan's size
depends on the sequence length alone, never on the corpus.  Pieces then take
their places by a join on their rank among the pieces of the same length.
"""

from __future__ import annotations

import base64
import os
import zlib
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardstream.llm.tables import id_texts, stored
from cardstream.session import read_table

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
RANKED_TOGETHER = 500_000
#: How the vocabulary's own tokenizer splits text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class ByteTokenizer:
    """Token ids of byte_bpe_50k.json, from the same vocabulary stored as ranks.

    The ranks encode about four times as fast, but know nothing of added tokens
    such as an end-of-text mark.  Texts that contain one go to the slower
    encoder, as do those that the fast one cannot split (very long runs of one
    kind of character).
    """

    def __init__(self, folder: str):
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.fast = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.exact = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
        self.added = [token.content for token in self.exact.get_added_tokens_decoder().values()]

    def encode(self, text: str) -> list[int]:
        if any(token in text for token in self.added):
            return self._encode_exactly(text)
        try:
            return self.fast.encode_ordinary(text)
        except BaseException as error:  # the encoder's stack overflow is not an Exception
            if isinstance(error, (KeyboardInterrupt, SystemExit)):
                raise
            return self._encode_exactly(text)

    def _encode_exactly(self, text: str) -> list[int]:
        return self.exact.encode(text, add_special_tokens=False).ids


@lru_cache(maxsize=1)
def byte_tokenizer(folder: str) -> ByteTokenizer:
    """One tokenizer per Python worker."""
    return ByteTokenizer(folder)


def _pieces(folder: str, size: int):
    def run(frames):
        tokenizer = byte_tokenizer(folder)
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                ids = np.array([*tokenizer.encode(text or ""), END_TOKEN], "<u4")
                first = len(ids) % size or size
                cuts = [0, *range(first, len(ids) + 1, size)]
                rows += [(doc_id, k, a, b - a, zlib.crc32(ids[a:b].tobytes()))
                         for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.astype({"doc_id": "Int64"})
    return run


class Slots(NamedTuple):
    """Places for `count` pieces of one length, `each` side by side in every sequence from `sequence` on."""

    length: int
    first_rank: int
    count: int
    sequence: int
    offset: int
    each: int


def plan(histogram: dict[int, int], size: int) -> tuple[list[Slots], int]:
    """Best-fit packing of `histogram` (length: pieces); the slots and the number of sequences."""
    room: dict[int, list[tuple[int, int]]] = {}
    slots, sequences = [], 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        for free in range(length, size):
            while left and room.get(free):
                first, count = room[free].pop()
                each = free // length
                rank, left = _place(slots, room, size, length, rank, left, first, count, free, each)
        if left:
            count = -(-left // (size // length))
            rank, left = _place(slots, room, size, length, rank, left, sequences, count, size, size // length)
            sequences += count
    return slots, sequences


def _place(slots, room, size, length, rank, left, first, count, free, each) -> tuple[int, int]:
    """Fill sequences first..first+count, which have `free` tokens left, with pieces of one length."""
    full, rest = divmod(min(left, count * each), each)
    if full:
        slots.append(Slots(length, rank, full * each, first, size - free, each))
        room.setdefault(free - each * length, []).append((first, full))
    if rest:
        slots.append(Slots(length, rank + full * each, rest, first + full, size - free, rest))
        room.setdefault(free - rest * length, []).append((first + full, 1))
    if (used := full + bool(rest)) < count:
        room.setdefault(free, []).append((first + used, count - used))
    taken = full * each + rest
    return rank + taken, left - taken


def pack(docs: DataFrame, tokenizer_dir: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of each row of docs (doc_id, text), with its sequence and offset.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset.  A
    null or empty text is a single end token.  The first piece of a long
    document takes the remainder, all others fill a sequence.  Repeated rows
    are packed once each; other columns are not read.  The tokenizer's folder
    defaults to the environment variable TOKENIZER_DIR.
    """
    pieces = stored(id_texts(docs).mapInPandas(_pieces(tokenizer_dir or os.environ["TOKENIZER_DIR"], size), PIECES),
                    "pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots, _ = plan(histogram, size)
    by_length = {length: np.array(list(own), np.int64) for length, own in groupby(slots, key=lambda s: s.length)}

    parts = 1 + max(histogram.values(), default=0) // RANKED_TOGETHER
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    sizes = pieces.groupBy("length", "part").count()
    before = sizes.select("length", "part", (F.sum("count").over(W.partitionBy("length").orderBy("part"))
                                             - F.col("count")).alias("before"))
    ranked = (pieces.withColumn("rank", F.row_number().over(
        W.partitionBy("length", "part").orderBy("doc_id", "piece")) - 1)
        .join(before, ["length", "part"]).withColumn("rank", F.col("rank") + F.col("before")))
    return ranked.mapInPandas(_placed(by_length), PIECES + ", sequence_id long, offset long")


def _placed(by_length: dict[int, np.ndarray]):
    """Each piece takes the last slot of its length that begins at or before its rank."""
    def run(frames):
        for frame in frames:
            sequence, offset = np.zeros(len(frame), np.int64), np.zeros(len(frame), np.int64)
            for length, rows in frame.groupby("length").indices.items():
                rank = frame["rank"].to_numpy()[rows]
                _, first, _, start, begin, each = by_length[length].T
                slot = np.searchsorted(first, rank, "right") - 1
                inside = rank - first[slot]
                sequence[rows] = start[slot] + inside // each[slot]
                offset[rows] = begin[slot] + inside % each[slot] * length
            yield (frame[["doc_id", "piece", "start", "length", "ids_crc32"]]
                   .assign(sequence_id=sequence, offset=offset))
    return run


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack(read_table(spark, data_dir, "documents"))
