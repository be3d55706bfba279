"""Reading the documents table and keeping intermediate tables."""

from __future__ import annotations

import weakref

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardstream.session import new_run_dir


#: Removes a query's shuffle files when it ends; otherwise they stay until the driver collects garbage.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_folders: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table into the shared work folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs only its running tasks, and no step computes the table twice.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, f"llm/{name}")
    before = spark.conf.get(_CLEAN_UP, "false")
    spark.conf.set(_CLEAN_UP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_CLEAN_UP, before)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Remove the files of a table that ``stored`` returned and that nothing reads any more."""
    spark, path = table.sparkSession, _folders.pop(table)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def id_texts(docs: DataFrame) -> DataFrame:
    """Only the two columns that text operators read, so that others may have any name."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def fold(doc_id: Column, folds: int) -> Column:
    """Number of the fold that a document falls into, by the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


#: Bits of the largest bitmap of ids.  With more ids than that it lets every row through, which costs time only.
BITMAP_BITS = 1 << 22


def _maybe_in(doc_id: Column, ids: DataFrame) -> Column:
    """True for every doc_id of ids, and for few others: a bitmap of hashes, small enough to go with the plan."""
    bits = min(BITMAP_BITS, 1 << max(15, (8 * ids.count()).bit_length()))
    place = F.xxhash64(F.col("doc_id").cast("long")).bitwiseAND(bits - 1)
    parts = ids.groupBy(F.shiftright(place, 15).alias("part")).agg(
        F.bitmap_construct_agg(place.bitwiseAND((1 << 15) - 1)).alias("bits")).collect()
    bitmap = bytearray(bits // 8)
    for row in parts:
        bitmap[row["part"] * 4096:(row["part"] + 1) * 4096] = row["bits"]
    place = F.xxhash64(doc_id.cast("long")).bitwiseAND(bits - 1)
    byte = F.conv(F.hex(F.substring(F.lit(bytes(bitmap)), (F.shiftright(place, 3) + 1).cast("int"), F.lit(1))), 16, 10)
    return F.getbit(byte.cast("long"), place.bitwiseAND(7)) == 1


def among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose doc_id may be in ids (doc_id): those that are, and few others.

    A join with ids then moves these rows only, not all texts.
    """
    return rows.where(F.col("doc_id").isNotNull() & _maybe_in(F.col("doc_id"), ids))


def without(rows: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows whose key is not in ids (doc_id); only those that may be in it are joined."""
    maybe = F.col(key).isNotNull() & _maybe_in(F.col(key), ids)
    ids = ids.select(F.col("doc_id").alias("_id"))
    return rows.where(~maybe).unionByName(rows.where(maybe).join(ids, F.col(key) == F.col("_id"), "left_anti"))
