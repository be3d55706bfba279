"""Removing passages of words that an earlier document already has.

The index is a compressed FM-index over the segments around repeated anchors:
the Burrows-Wheeler transform of their words in a wavelet matrix of packed
bits.  The segments are then streamed against it.  Backward search extends a
match word by word to the left; from the matches that reach the full window
length, the smallest document in their suffix range is taken.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardstream.llm.repeats import Segments, Unit, covered, repeated_windows
from cardstream.llm.repeated_bytes import EMPTY_SHA256
from cardstream.llm.tables import id_texts, stored
from cardstream.llm.words import find_words
from cardstream.session import read_table

REPEAT_WORDS = 13
GRAM_WORDS = 6


class BitRank:
    """Packed bits that tell how many ones stand before a place."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(-(-(len(bits) + 1) // 64) * 64, np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64))[:-1]

    def ones(self, place: np.ndarray) -> np.ndarray:
        word, bit = place >> 6, (place & 63).astype(np.uint64)
        below = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
        return self.before[word] + np.bitwise_count(below)


class FMIndex:
    """Suffix ranges of word sequences in a text of words numbered from 1; 0 separates."""

    def __init__(self, text: np.ndarray, depth: int):
        rank, reach = text.astype(np.int64), 1
        order = np.argsort(rank)
        while reach < depth:
            ahead = np.append(rank[reach:], np.zeros(min(reach, len(rank)), np.int64))[:len(rank)]
            key = rank * (int(rank.max(initial=0)) + 1) + ahead
            order = np.argsort(key)
            key = key[order]
            rank[order] = np.cumsum(np.append(0, key[1:] != key[:-1]))
            reach *= 2
        #: Places of the text in the order of the `depth` words that follow.
        self.suffixes = order
        symbols = text[order - 1]
        self.begin = np.append(0, np.cumsum(np.bincount(text)))
        self.levels = []
        for bit in range(int(text.max(initial=1)).bit_length() - 1, -1, -1):
            bits = (symbols >> bit) & 1
            self.levels.append((bit, BitRank(bits), int(len(bits) - bits.sum())))
            symbols = np.concatenate([symbols[bits == 0], symbols[bits == 1]])
        #: What to add to a word's place on the lowest level for its place among the suffixes.
        self.shift = self.begin[:-1] - self._descend(np.arange(len(self.begin) - 1), np.zeros(len(self.begin) - 1, int))

    def _descend(self, word: np.ndarray, place: np.ndarray) -> np.ndarray:
        for bit, ranks, zeros in self.levels:
            ones = ranks.ones(place)
            place = np.where((word >> bit) & 1 == 1, zeros + ones, place - ones)
        return place

    def find(self, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of the sequences that begin with `word`."""
        return self.begin[word], self.begin[word + 1]

    def extend(self, word: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of the sequences that begin with `word` and go on as in low..high."""
        shift = self.shift[word]
        return shift + self._descend(word, low), shift + self._descend(word, high)


def word_index(segments: Segments, unit: Unit) -> tuple[np.ndarray, np.ndarray]:
    """Smallest document of each window, by backward search of every window.

    A search ends early when a single place is left: that is the window's own.
    """
    texts, ids, _ = segments
    words = find_words(texts)
    text = pa.array(words.hash).dictionary_encode().indices.to_numpy().astype(np.int64) + 1
    counts = np.bincount(words.text, minlength=len(ids))
    firsts = np.append(0, np.cumsum(counts + 1))
    joined = np.zeros(firsts[-1], np.int64)
    joined[np.arange(len(text)) + words.text] = text
    index = FMIndex(joined, unit.length)
    cuts = np.append(0, np.cumsum(counts - unit.length + 1))
    windows = np.diff(cuts)
    begin = np.arange(cuts[-1]) - np.repeat(cuts[:-1] - firsts[:-1], windows)
    low, high = index.find(joined[begin + unit.length - 1])
    several = np.arange(len(begin))
    for step in range(unit.length - 2, -1, -1):
        several = several[high[several] - low[several] > 1]
        low[several], high[several] = index.extend(joined[begin[several] + step], low[several], high[several])
    owner = ids[np.repeat(np.arange(len(ids)), counts + 1)[index.suffixes]]
    starts, which = np.unique(low, return_inverse=True)
    ends = np.zeros(len(starts), np.int64)
    ends[which] = high
    edges = np.stack([starts, ends], axis=1).ravel()
    least = np.minimum.reduceat(np.append(owner, owner[-1:]), edges)[::2]
    return least[which], cuts


def _kept(length: int):
    def run(frames):
        for frame in frames:
            rows = []
            for doc_id, body, repeats in zip(frame["doc_id"], frame["body"], frame["repeats"]):
                words = bytes(body).split(b" ")
                gone = covered(len(words), repeats, length)
                rows.append((doc_id, int(gone.sum()), b" ".join(w for w, g in zip(words, gone) if not g)))
            out = pd.DataFrame(rows, columns=["doc_id", "n_removed", "kept"])
            yield out.assign(kept_sha256=[hashlib.sha256(k).hexdigest() for k in out["kept"]])
    return run


def _plain(batches):
    for batch in batches:
        # bytes.split() cuts at the space and the five control characters from tab to carriage return.
        words = [t.split() for t in batch.column("text").cast(pa.large_binary()).to_pylist()]
        bodies = [b" ".join(w) for w in words]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(bodies, pa.binary()), pa.array([len(w) for w in words], pa.int64()),
             pa.array([hashlib.sha256(b).digest() for b in bodies], pa.binary())],
            ["doc_id", "body", "n_words", "digest"])


def plain_words(docs: DataFrame) -> DataFrame:
    """Stored (doc_id, body, n_words, digest): each text's words joined by one space, and their SHA-256; null has none."""
    texts = id_texts(docs).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return stored(texts.mapInArrow(_plain, "doc_id long, body binary, n_words long, digest binary"), "plain_words")


def _without_repeats(plain: DataFrame, length: int, gram: int) -> DataFrame:
    plain = plain.where(f"doc_id is not null and n_words >= {length}")
    copies, others = repeated_windows(plain.select("doc_id", "body", "digest"), Unit(length, gram, words=True),
                                      word_index)
    whole = copies.join(plain.select("doc_id", F.col("n_words").alias("n_removed")).distinct(), "doc_id").select(
        "doc_id", "n_removed", F.lit(b"").alias("kept"), F.lit(EMPTY_SHA256).alias("kept_sha256"))
    return others.mapInPandas(_kept(length), whole.schema).unionByName(whole)


def without_repeated_words(docs: DataFrame, length: int = REPEAT_WORDS, gram: int = GRAM_WORDS) -> DataFrame:
    """(doc_id, kept, n_removed, kept_sha256) of the rows of docs (doc_id, text) that lose something.

    Each word goes that lies in a run of `length` words which also starts in a
    document with a smaller doc_id.  `kept` holds the remaining words, joined
    by one space.  Null has no words, rows without a doc_id neither lose words
    nor cost others any, and repeated rows count once.  Other columns are not
    read.
    """
    return _without_repeats(plain_words(docs), length, gram)


def repeated_words_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses to earlier ones, in words."""
    plain = plain_words(read_table(spark, data_dir, "documents"))
    lost = stored(_without_repeats(plain, REPEAT_WORDS, GRAM_WORDS).drop("kept"), "repeated_words")
    return (plain.select("doc_id", "n_words", F.lower(F.hex("digest")).alias("sha256"))
            .join(lost, "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
                    F.coalesce("kept_sha256", "sha256").alias("kept_sha256")))
