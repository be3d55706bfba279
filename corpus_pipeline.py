"""From raw documents to packed training sequences.

Each stage reads what the one before it kept, as Parquet, and its decisions
take effect: toxic documents go, then identical and nearly identical ones
but for one of each group, then documents that hold benchmark questions; the
rest is packed.  All stages but the last return the columns of documents.

Decisions are made and applied row by row, under a key that is unique in each
stage, so documents without a doc_id or with a shared one are judged too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardstream.llm import tables
from cardstream.llm.contamination import contaminated
from cardstream.llm.exact_duplicates import exact_duplicates
from cardstream.llm.near_duplicates import near_duplicates
from cardstream.llm.packing import pack
from cardstream.llm.tables import stored
from cardstream.llm.toxicity import fit_toxicity, toxicity_scores
from cardstream.session import new_run_dir, read_table


ROW_KEY = "_row_key"


def keyed(docs: DataFrame) -> DataFrame:
    """The rows with a unique number each: the doc_id if no row lacks or shares it, else one that is stored with them."""
    doc_id = F.col("doc_id").cast("long")
    if docs.groupBy(doc_id.alias("id")).count().where("id is null or count > 1").isEmpty():
        return docs.withColumn(ROW_KEY, doc_id)
    return stored(docs.withColumn(ROW_KEY, F.monotonically_increasing_id()), "keyed_documents")


def by_key(rows: DataFrame) -> DataFrame:
    """Keyed rows as operators read them, with the key in place of the doc_id."""
    return rows.select(F.col(ROW_KEY).alias("doc_id"), "text")


def without(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The documents of keyed rows but for those whose key is a doc_id of keys."""
    return tables.without(rows, stored(keys.select("doc_id"), "dropped_documents"), ROW_KEY).drop(ROW_KEY)


def one_of_each(rows: DataFrame, members: DataFrame, largest: bool) -> DataFrame:
    """Keyed rows without all but one of each group in members (doc_id, group).

    The row with the largest or smallest doc_id stays; one without a doc_id
    stays only if the whole group has none.
    """
    members = stored(members.join(rows.select(F.col(ROW_KEY).alias("doc_id"), F.col("doc_id").cast("long").alias("id")),
                                 "doc_id"),
                     "duplicate_groups")
    choice = F.max if largest else F.min
    best = members.groupBy("group").agg(choice(F.struct(
        F.col("id").isNotNull() if largest else F.col("id").isNull(), "id", "doc_id")).alias("best"))
    return without(rows, members.join(best.select(F.col("best.doc_id").alias("doc_id")), "doc_id", "left_anti"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a toxic sentence; the model learns from the labelled ones."""
    rows = keyed(docs)
    scores = toxicity_scores(by_key(rows), fit_toxicity(docs, read_table(spark, data_dir, "labels")))
    return without(rows, scores.where("score >= 0.5"))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of identical texts, the one with the largest doc_id."""
    rows = keyed(docs)
    copies = exact_duplicates(by_key(rows)).where("group_size > 1")
    return one_of_each(rows, copies.select("doc_id", F.col("keep_id").alias("group")), largest=True)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of nearly identical texts, the one with the smallest doc_id."""
    rows = keyed(docs)
    groups = near_duplicates(by_key(rows))
    return one_of_each(rows, groups.select("doc_id", F.col("component_id").alias("group")), largest=False)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a benchmark question."""
    rows = keyed(docs)
    return without(rows, contaminated(by_key(rows), read_table(spark, data_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each document's tokens stand in the training sequences."""
    return pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_duplicates", drop_exact_duplicates),
    ("near_duplicates", drop_near_duplicates),
    ("contamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of data_dir; the packed pieces."""
    folder = new_run_dir(spark, "corpus_pipeline")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
