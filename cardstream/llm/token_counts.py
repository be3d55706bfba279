"""Token totals by source, language and tokenizer version, kept up to date by deltas.

Documents arrive in numbered batches of inserts, deletes and new texts.  Each
batch adds signed rows to a ledger: minus what the document counted before,
plus what it counts now.  Totals are sums over the ledger's per-group deltas,
so a batch costs in proportion to its own size.  A batch that is replayed
changes nothing.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardstream.llm.packing import byte_tokenizer
from cardstream.session import new_run_dir, read_table
from cardstream.sources.batch_log import BatchLog

GROUP = ["source", "lang", "tokenizer"]
SUMS = ["documents", "tokens"]


def _counted(folder: str):
    def run(frames):
        encode = byte_tokenizer(folder).encode
        for frame in frames:
            tokens = [len(encode(t)) if t else 0 for t in frame["text"]]
            yield frame.drop(columns="text").assign(tokens=tokens)
    return run


class TokenLedger:
    """Signed token counts under one folder of the shared file system."""

    def __init__(self, spark: SparkSession, path: str, tokenizer_dir: str | None = None,
                 tokenizer: str = "byte_bpe_50k"):
        self.entries = BatchLog(spark, f"{path}/entries")
        self.deltas = BatchLog(spark, f"{path}/deltas")
        self.tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
        self.tokenizer = tokenizer

    def commit(self, batch_id: int, changes: DataFrame) -> None:
        """Apply one batch of changes (doc_id, text, source, lang and, if any leave, deleted).

        A row replaces what the ledger holds for its doc_id under this
        tokenizer; a deleted row only takes it away.  Null and empty texts
        count as documents of no tokens.  Repeated rows all count, and later go
        together.  Rows without a doc_id count but can never be revised.
        Batches must come in order.
        """
        columns = [F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                   F.col("source").cast("string").alias("source"), F.col("lang").cast("string").alias("lang")]
        deleted = F.coalesce("deleted", F.lit(False)) if "deleted" in changes.columns else F.lit(False)
        rows = changes.select(*columns, deleted.alias("deleted"))
        if not self.entries.has(batch_id):
            new = (rows.where(~F.col("deleted")).drop("deleted")
                   .mapInPandas(_counted(self.tokenizer_dir), "doc_id long, source string, lang string, tokens long")
                   .withColumn("tokenizer", F.lit(self.tokenizer)).withColumn("documents", F.lit(1).cast("long")))
            known = self.entries.read()
            if known is not None:
                old = (known.where(F.col("tokenizer") == self.tokenizer)
                       .join(rows.select("doc_id"), "doc_id", "left_semi")
                       .groupBy("doc_id", *GROUP).agg(*[(-F.sum(c)).alias(c) for c in SUMS])
                       .where("documents <> 0 or tokens <> 0"))
                new = new.unionByName(old)
            self.entries.append(batch_id, new)
        batch = self.entries.read().where(F.col("batch_id") == batch_id)
        self.deltas.append(batch_id, batch.groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in SUMS]))

    def totals(self) -> DataFrame:
        """(source, lang, tokenizer, documents, tokens) of the documents that are in the corpus now."""
        return (self.deltas.read().groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in SUMS])
                .where("documents <> 0"))


def corpus_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals after all documents have been committed as one batch."""
    ledger = TokenLedger(spark, new_run_dir(spark, "token_counts"))
    ledger.commit(0, read_table(spark, data_dir, "documents"))
    return ledger.totals()
