"""Exact duplicate documents, found with a cuckoo filter over live text digests.

The index of live texts is a table of digests, cut into parts by digest.  A
task that updates one part keeps a cuckoo filter of short fingerprints in front
of its stored digests.  A digest whose fingerprint is absent is certainly new
and goes in without a lookup; a hit is verified against the full digests stored
in its bucket.  Removing a text frees its fingerprint.  When an insertion finds
no room, the filter doubles and is rebuilt from the stored digests.

Copies within one input partition are counted before anything is shuffled, so
a text that makes up a third of the corpus costs one row per partition.
"""

from __future__ import annotations

from array import array
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardstream.llm.tables import id_texts, stored
from cardstream.session import read_table

SLOTS = 4
MAX_MOVES = 200
INDEX_SCHEMA = "digest binary, keep_id long, group_size long"
_STORED, _REMOVED, _ADDED = 0, 1, 2


class CuckooFilter:
    """16-bit fingerprints in buckets of four; each has two possible buckets."""

    def __init__(self, buckets: int = 1024):
        self.buckets = buckets
        self.slots = array("H", bytes(2 * SLOTS * buckets))

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[:2], "little") or 1
        first = int.from_bytes(digest[2:10], "little") & (self.buckets - 1)
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return (bucket ^ (mark * 0x5BD1E995)) & (self.buckets - 1)

    def _put(self, bucket: int, mark: int) -> bool:
        for slot in range(SLOTS * bucket, SLOTS * bucket + SLOTS):
            if not self.slots[slot]:
                self.slots[slot] = mark
                return True
        return False

    def __contains__(self, digest: bytes) -> bool:
        mark, one, two = self._places(digest)
        return (mark in self.slots[SLOTS * one:SLOTS * one + SLOTS]
                or mark in self.slots[SLOTS * two:SLOTS * two + SLOTS])

    def insert(self, digest: bytes) -> bool:
        """False if no room was found; the filter must then be rebuilt larger."""
        mark, one, two = self._places(digest)
        if self._put(one, mark) or self._put(two, mark):
            return True
        bucket = two
        for move in range(MAX_MOVES):
            slot = SLOTS * bucket + move % SLOTS
            mark, self.slots[slot] = self.slots[slot], mark
            bucket = self._other(bucket, mark)
            if self._put(bucket, mark):
                return True
        return False

    def delete(self, digest: bytes) -> None:
        mark, one, two = self._places(digest)
        for bucket in (one, two):
            for slot in range(SLOTS * bucket, SLOTS * bucket + SLOTS):
                if self.slots[slot] == mark:
                    self.slots[slot] = 0
                    return


class LiveTexts:
    """One part of the index: a filter in front of the stored digests of live texts."""

    def __init__(self):
        self.filter = CuckooFilter()
        self.stored: dict[int, dict[bytes, list]] = defaultdict(dict)

    def _bucket(self, digest: bytes) -> dict[bytes, list]:
        return self.stored[int.from_bytes(digest[10:13], "little")]

    def add(self, digest: bytes, keep_id: int | None, copies: int) -> None:
        if digest in self.filter:
            entry = self._bucket(digest).get(digest)
            if entry:
                entry[0] = max((x for x in (entry[0], keep_id) if x is not None), default=None)
                entry[1] += copies
                return
        self._bucket(digest)[digest] = [keep_id, copies]
        if not self.filter.insert(digest):
            self._grow()

    def remove(self, digest: bytes) -> None:
        if digest in self.filter and self._bucket(digest).pop(digest, None):
            self.filter.delete(digest)

    def _grow(self) -> None:
        buckets = self.filter.buckets
        while True:
            buckets *= 2
            self.filter = CuckooFilter(buckets)
            if all(self.filter.insert(d) for part in self.stored.values() for d in part):
                return

    def rows(self):
        for part in self.stored.values():
            for digest, (keep_id, copies) in part.items():
                yield digest, keep_id, copies


def _updated(frames):
    live = LiveTexts()
    for frame in frames:
        ids = [None if pd.isna(x) else int(x) for x in frame["keep_id"]]
        for change, digest, keep_id, copies in zip(frame["change"], frame["digest"], ids, frame["group_size"]):
            if change == _REMOVED:
                live.remove(digest)
            else:
                live.add(digest, keep_id, int(copies))
    rows = []
    for row in live.rows():
        rows.append(row)
        if len(rows) == 50_000:
            yield _frame(rows)
            rows = []
    yield _frame(rows)


def _frame(rows: list) -> pd.DataFrame:
    digests, ids, copies = zip(*rows) if rows else ((), (), ())
    return pd.DataFrame({"digest": pd.Series(digests, dtype=object), "keep_id": pd.array(ids, "Int64"),
                         "group_size": pd.Series(copies, dtype="int64")})


def text_digests(docs: DataFrame) -> DataFrame:
    """(doc_id, digest): the SHA-256 of the text in UTF-8; a null text counts as empty."""
    return id_texts(docs).select("doc_id", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"))


def update_index(added: DataFrame, index: DataFrame | None = None, removed: DataFrame | None = None) -> DataFrame:
    """The index (digest, keep_id, group_size) after a batch of changes.

    `added` has doc_id and digest, `removed` has the digests of texts that
    leave the index with all their copies.  Removals apply before additions.
    The largest doc_id of equal texts is the one to keep.
    """
    arrivals = (added.withColumn("part", F.spark_partition_id()).groupBy("digest", "part")
                .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")).drop("part"))
    changes = arrivals.withColumn("change", F.lit(_ADDED))
    if index is not None:
        changes = changes.unionByName(index.withColumn("change", F.lit(_STORED)))
    if removed is not None:
        changes = changes.unionByName(removed.select(
            "digest", F.lit(None).cast("long").alias("keep_id"), F.lit(0).cast("long").alias("group_size"),
            F.lit(_REMOVED).alias("change")))
    return changes.repartition("digest").sortWithinPartitions("change").mapInPandas(_updated, INDEX_SCHEMA)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for each row of docs (doc_id, text).

    Texts are equal when they are identical, by their SHA-256; null counts as
    empty, so all null and empty texts are one group.  The row with the largest
    doc_id stays.  Rows that repeat a doc_id count in the size and share its
    result; a row without a doc_id stays only if no equal text has one.  Other
    columns are not read.
    """
    digests = stored(text_digests(docs), "digests")
    return (digests.join(update_index(digests), "digest")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of identical texts."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
