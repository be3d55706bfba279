"""Gold: running all-history aggregates from bronze, upserted by key.

Each analysis is a streaming ``groupBy().agg()`` in update mode: its totals
live in checkpointed state and every micro-batch emits the cumulative
totals of the keys it changed.  ``foreachBatch`` merges them into a
``GoldStore`` on the analysis keys (null-safe), replacing rows rather than
adding to them, so a batch replayed after a restart leaves the table as it
was.  Empty batches write nothing.  A failed merge fails the batch; the
checkpoint then replays it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardstream.operators.analyses import ANALYSES, Analysis
from cardstream.operators.upsert import GoldStore
from cardstream.sources.batch_log import BatchLog
from cardstream.streaming.bronze import read_bronze_stream

DEFAULT_INTERVAL = "6 seconds"


def upsert_batches(store: GoldStore) -> Callable[[DataFrame, int], None]:
    """foreachBatch function: merge each non-empty batch of totals into ``store``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        # Persist first: the emptiness check and the merge then share one
        # computation of the micro-batch.
        batch.persist()
        try:
            if not batch.isEmpty():
                store.upsert(batch_id, batch)
        finally:
            batch.unpersist()

    return write


def start_with_state(spark: SparkSession, start: Callable[[], StreamingQuery],
                     state_partitions: int | None) -> StreamingQuery:
    """Start a query whose state, where its checkpoint is new, has ``state_partitions`` partitions."""
    if state_partitions is None:
        return start()
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return start()
    finally:
        spark.conf.set(key, old)


def start_gold(spark: SparkSession, bronze: DataFrame, analysis: Analysis, gold_path: str,
               checkpoint: str, *, catch_up: bool = True, interval: str = DEFAULT_INTERVAL,
               state_partitions: int | None = None) -> StreamingQuery:
    """Keep one analysis up to date in its gold store.

    ``state_partitions`` sizes the aggregate's state when the checkpoint is
    new (it is fixed by the checkpoint afterwards); by default the session's
    shuffle partitions are used.
    """
    store = GoldStore(spark, gold_path, analysis.keys)
    writer = (analysis.aggregate(bronze).writeStream
              .outputMode("update")
              .foreachBatch(upsert_batches(store))
              .option("checkpointLocation", checkpoint)
              .queryName(f"gold_{analysis.name}_{abs(hash(gold_path)) % 10**8}"))
    writer = writer.trigger(availableNow=True) if catch_up else writer.trigger(processingTime=interval)
    return start_with_state(spark, writer.start, state_partitions)


def run_gold(spark: SparkSession, bronze_path: str, name: str, gold_path: str, checkpoint: str, *,
             max_files_per_trigger: int | None = None) -> DataFrame:
    """Catch one analysis up with bronze and return its gold table."""
    bronze = read_bronze_stream(spark, bronze_path, max_files_per_trigger)
    start_gold(spark, bronze, ANALYSES[name], gold_path, checkpoint).awaitTermination()
    return GoldStore(spark, gold_path, ANALYSES[name].keys).read()


def log_batches(log: BatchLog) -> Callable[[DataFrame, int], None]:
    """foreachBatch function: keep what each non-empty micro-batch emitted, once."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if not batch.isEmpty():
                log.append(batch_id, batch)
        finally:
            batch.unpersist()
    return write
