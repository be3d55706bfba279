"""Bronze feeding all six gold analyses: one runner for the whole pipeline.

``start_medallion`` starts the bronze stream and one gold stream per analysis,
each with its own checkpoint under ``root``.  ``await_medallion`` waits; when
any query stops or fails, or the caller is interrupted, every query is
stopped, and a failure is raised rather than printed.

In catch-up mode bronze drains the topic first, then the gold streams drain
bronze, so a single call leaves every gold table current.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardstream.operators.analyses import ANALYSES
from cardstream.operators.upsert import GoldStore
from cardstream.sources.topic import stream_messages
from cardstream.streaming import bronze, gold

POLL_SECONDS = 2


@dataclass
class Medallion:
    root: str
    bronze: StreamingQuery
    golds: dict[str, StreamingQuery]
    follow: bool = False

    @property
    def queries(self) -> list[StreamingQuery]:
        return [self.bronze, *self.golds.values()]

    def gold_table(self, spark: SparkSession, name: str) -> DataFrame | None:
        return GoldStore(spark, f"{self.root}/gold/{name}", ANALYSES[name].keys).read()

    def stop(self) -> None:
        for q in self.queries:
            if q.isActive:
                q.stop()


def start_medallion(spark: SparkSession, messages: DataFrame, root: str, *, follow: bool = False,
                    bronze_interval: str = bronze.DEFAULT_INTERVAL,
                    gold_interval: str = gold.DEFAULT_INTERVAL,
                    state_partitions: int | None = None) -> Medallion:
    """Start bronze and the six gold streams under ``root``.

    With ``follow`` every query runs continuously on its trigger; otherwise
    bronze catches up first and the gold streams then catch up with bronze.
    """
    bronze_path = f"{root}/bronze"
    bq = bronze.start_bronze(messages, bronze_path, f"{root}/checkpoints/bronze",
                             catch_up=not follow, interval=bronze_interval)
    if not follow:
        bq.awaitTermination()
    else:
        _await_commit_log(spark, bq, bronze_path)
    golds = {}
    try:
        for name, spec in ANALYSES.items():
            golds[name] = gold.start_gold(
                spark, bronze.read_bronze_stream(spark, bronze_path), spec, f"{root}/gold/{name}",
                f"{root}/checkpoints/{name}", catch_up=not follow, interval=gold_interval,
                state_partitions=state_partitions)
    except Exception:
        Medallion(root, bq, golds, follow).stop()
        raise
    return Medallion(root, bq, golds, follow)


def _await_commit_log(spark: SparkSession, query: StreamingQuery, sink_path: str) -> None:
    """Wait until the sink's commit log exists, so readers follow only committed files."""
    jvm = spark.sparkContext._jvm
    log_dir = jvm.org.apache.hadoop.fs.Path(f"{sink_path}/_spark_metadata")
    fs = log_dir.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    while not fs.exists(log_dir):
        if not query.isActive:
            exc = query.exception()
            if exc is not None:
                raise exc
            break
        query.awaitTermination(POLL_SECONDS)


def await_medallion(spark: SparkSession, run: Medallion) -> None:
    """Wait for the pipeline; stop every query as soon as one ends, fails or we are interrupted."""
    try:
        if run.follow:
            # Poll this run's own queries: the session may hold other, older ones.
            while all(q.isActive for q in run.queries):
                run.bronze.awaitTermination(POLL_SECONDS)
        else:
            for q in run.golds.values():
                q.awaitTermination()
    finally:
        run.stop()
        spark.streams.resetTerminated()
    for q in run.queries:
        if q.exception() is not None:
            raise q.exception()


def catch_up(spark: SparkSession, topic_path: str, root: str) -> Medallion:
    """Take what is new in a topic folder into bronze and all gold tables under ``root``, and stop."""
    run = start_medallion(spark, stream_messages(spark, topic_path), root)
    await_medallion(spark, run)
    return run
