"""A table kept as a log of numbered batches.

Each batch is one Parquet folder and is written once: a batch that is already
complete is skipped when it is replayed, and an attempt that died leaves a
folder without ``_SUCCESS`` that readers ignore.  Nothing is overwritten.

For a table of rows with keys, ``latest`` gives the newest row of each key, so
a batch need only hold the keys that it changes.  Tables that take many batches
belong in a format with a MERGE statement, which also cleans up after itself.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

BATCH_ID = "batch_id"


class BatchLog:
    """Batches ``batch-<id>-<attempt>`` under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._Path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _complete(self, batch: str = "*") -> dict[int, str]:
        """Complete folders by batch number."""
        found = self._fs.globStatus(self._Path(f"{self.path}/batch-{batch}-*/_SUCCESS")) or []
        folders = [status.getPath().getParent() for status in found]
        return {int(f.getName().split("-")[1]): f.toString() for f in folders}

    def has(self, batch_id: int) -> bool:
        return bool(self._complete(str(batch_id)))

    def batch_ids(self) -> list[int]:
        return sorted(self._complete())

    def append(self, batch_id: int, rows: DataFrame) -> bool:
        """Write one batch; False if it was there already."""
        if self.has(batch_id):
            return False
        rows.withColumn(BATCH_ID, F.lit(batch_id).cast("long")).write.parquet(
            f"{self.path}/batch-{batch_id}-{uuid.uuid4().hex}")
        return True

    def read(self) -> DataFrame | None:
        """Every row with its batch_id; None before the first batch."""
        folders = self._complete().values()
        return self.spark.read.parquet(*folders) if folders else None

    def latest(self, keys: Sequence[str]) -> DataFrame | None:
        """The rows of each key from the last batch that has the key; null is a key like any other."""
        rows = self.read()
        if rows is None:
            return None
        newest = W.partitionBy(*keys)
        return (rows.withColumn("_newest", F.max(BATCH_ID).over(newest))
                .where(F.col(BATCH_ID) == F.col("_newest")).drop("_newest", BATCH_ID))
