"""Keyed upsert, as an operator and as a gold table that takes batches.

``keyed_upsert`` is the merge itself, as DataFrame operators: target rows
whose key matches no update (null-safe) stay as they are, repeats
included, and every update row is added.  Matched keys are replaced whole,
never added to, so applying the same updates twice gives the same table.

``GoldStore`` gives the same result without rewriting the table: each batch
appends only the rows of its own keys, and a reader takes the newest rows of
each key.  A replayed batch is skipped, which is how a stream restarted from
its checkpoint stays exactly-once.  Tables in a format with a native MERGE are
updated in place by ``merge_batches``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardstream.sources.batch_log import BatchLog


def keyed_upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace matched keys with the update rows, insert new keys, keep the rest.

    The anti-join on null-safe keys is an equi-join Spark can hash or
    broadcast; adaptive execution picks by measured size and splits skewed
    keys.
    """
    u = updates.select(*[F.col(k) for k in keys]).distinct().alias("_u")
    t = target.alias("_t")
    cond = None
    for k in keys:
        c = F.col(f"_t.{k}").eqNullSafe(F.col(f"_u.{k}"))
        cond = c if cond is None else cond & c
    kept = t.join(u, cond, "left_anti").select(*[F.col(f"_t.{c}").alias(c) for c in target.columns])
    return kept.unionByName(updates.select(*target.columns))


def merge_into(table: str, updates_view: str, keys: Sequence[str]) -> str:
    """MERGE statement for table formats that support it (Delta, Iceberg)."""
    on = " AND ".join(f"t.`{k}` <=> u.`{k}`" for k in keys)
    return (f"MERGE INTO {table} t USING {updates_view} u ON {on} "
            "WHEN MATCHED THEN UPDATE SET * WHEN NOT MATCHED THEN INSERT *")


def merge_batches(table: str, keys: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """foreachBatch function that merges each batch of totals into a Delta or Iceberg table.

    Matched rows are replaced, so a replayed batch changes nothing.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        view = f"merge_batch_{batch_id}"
        batch.createOrReplaceTempView(view)
        batch.sparkSession.sql(merge_into(table, view, keys))
    return write


class CheckpointResetError(RuntimeError):
    """The gold store holds versions from after the batch being written."""


class GoldStore:
    """A gold table with one or more rows per key, kept as a log of batches under ``path``."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.log = BatchLog(spark, path)
        self.keys = list(keys)

    def read(self) -> DataFrame | None:
        """Every key with its newest rows; None before the first batch."""
        return self.log.latest(self.keys)

    def upsert(self, version: int, updates: DataFrame) -> None:
        """Write batch ``version``, which holds only the keys that it changes."""
        if self.log.has(version):
            return
        if any(v > version for v in self.log.batch_ids()):
            raise CheckpointResetError(
                f"{self.log.path} holds batches after {version}; the stream checkpoint was reset")
        self.log.append(version, updates)
