"""Per-card event-time operators: gaps, sessions, sliding and range counts.

A single card can carry a large share of all rows, so no operator here puts
all rows of one card into one task.  Rows are partitioned by (card, time
bucket) instead:

* ordered operators (gaps, sessions) work inside each bucket and take what
  they need from earlier buckets from a small per-bucket summary;
* range counts copy the few rows near a bucket's end into the next bucket
  (a halo), so every range lies inside one partition;
* sliding windows are plain grouped aggregates with map-side combining.

The bucket width only moves work between tasks; results do not depend on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardstream.functions.measures import added_money, is_fraud, money_parts, money_sum
from cardstream.operators.time_series import with_transaction_time
from cardstream.session import work_root

MICROS_PER_SECOND = 1_000_000
DAY_MICROS = 86_400 * MICROS_PER_SECOND
HOUR_MICROS = 3_600 * MICROS_PER_SECOND


def card_rows(txns: DataFrame) -> DataFrame:
    """Timed rows with a card number, one per topic position (re-deliveries count once)."""
    timed = with_transaction_time(txns).where(F.col("card_number").isNotNull())
    return timed.dropDuplicates(["log_partition", "log_offset"])


def _bucket(ts: str, width_micros: int) -> Column:
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(width_micros)).cast("long")


_ORDERED_COLUMNS = ["log_partition", "log_offset", "card_number", "transaction_time", "amount",
                    "is_fraud"]


def _bucketed_rows(txns: DataFrame, bucket_micros: int) -> DataFrame:
    """Timed card rows shuffled once by (card, bucket), re-deliveries dropped in place.

    Copies of a message are identical rows, so they share a (card, bucket)
    partition and are removed there without another shuffle.  The few columns
    the ordered operators need are checkpointed once, keeping their
    partitioning: every later branch (in-bucket windows, per-bucket
    summaries, the joins between them) reads them instead of decoding the
    topic again, and a lost executor does not send the job back to the scan.
    """
    work_root(txns.sparkSession)
    timed = with_transaction_time(txns).where(F.col("card_number").isNotNull())
    b = timed.select(*_ORDERED_COLUMNS).withColumn("_b", _bucket("transaction_time", bucket_micros))
    return (b.repartition("card_number", "_b")
            .dropDuplicates(["card_number", "_b", "log_partition", "log_offset"])
            .checkpoint())


def _with_previous_time(rows: DataFrame) -> DataFrame:
    """Add ``_prev_t``: transaction_time of the card's previous row.

    Order is (transaction_time, log_partition, log_offset).  Inside a bucket
    this is a lag; the first row of a bucket takes the last time of the
    card's previous non-empty bucket from a per-bucket summary (one row per
    card and bucket, so its window per card is small).
    """
    w = Window.partitionBy("card_number", "_b").orderBy("transaction_time", "log_partition",
                                                        "log_offset")
    b = rows.withColumn("_lag_t", F.lag("transaction_time").over(w))
    last_per_bucket = b.groupBy("card_number", "_b").agg(F.max("transaction_time").alias("_last_t"))
    wb = Window.partitionBy("card_number").orderBy("_b")
    carry = last_per_bucket.select(
        "card_number", "_b", F.lag("_last_t").over(wb).alias("_carry_t"))
    return (b.join(carry, ["card_number", "_b"], "left")
            .withColumn("_prev_t", F.coalesce("_lag_t", "_carry_t"))
            .drop("_lag_t", "_carry_t"))


def card_txn_gaps(txns: DataFrame, bucket_micros: int = DAY_MICROS) -> DataFrame:
    """Seconds since the same card's previous transaction, for every transaction."""
    rows = _with_previous_time(_bucketed_rows(txns, bucket_micros))
    gap = F.unix_seconds("transaction_time") - F.unix_seconds("_prev_t")
    return rows.select("log_partition", "log_offset", "card_number", "transaction_time",
                       gap.cast("long").alias("gap_seconds"))


def card_spend_sessions(txns: DataFrame, gap_minutes: int = 30,
                        bucket_micros: int = DAY_MICROS) -> DataFrame:
    """Sessions per card: a new one starts after ``gap_minutes`` or more of silence."""
    rows = _with_previous_time(_bucketed_rows(txns, bucket_micros))
    gap_us = gap_minutes * 60 * MICROS_PER_SECOND
    starts = (F.col("_prev_t").isNull()
              | ((F.unix_micros("transaction_time") - F.unix_micros("_prev_t")) >= F.lit(gap_us)))
    rows = rows.withColumn("_start_t", F.when(starts, F.col("transaction_time")))
    w = (Window.partitionBy("card_number", "_b")
         .orderBy("transaction_time", "log_partition", "log_offset")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("_local_start", F.max("_start_t").over(w))
    # Partial sessions per bucket; rows before the bucket's first start belong
    # to the session carried in from earlier buckets.
    pieces = rows.groupBy("card_number", "_b", "_local_start").agg(
        F.max("transaction_time").alias("_last"),
        F.count(F.lit(1)).alias("_n"),
        *money_parts("amount"),
        F.count_if(is_fraud()).alias("_fraud"),
    )
    bucket_starts = pieces.groupBy("card_number", "_b").agg(F.max("_local_start").alias("_max_start"))
    wb = (Window.partitionBy("card_number").orderBy("_b")
          .rowsBetween(Window.unboundedPreceding, -1))
    carry = bucket_starts.select("card_number", "_b",
                                 F.max("_max_start").over(wb).alias("_carry_start"))
    resolved = (pieces.join(carry, ["card_number", "_b"], "left")
                .withColumn("session_start", F.coalesce("_local_start", "_carry_start")))
    return resolved.groupBy("card_number", "session_start").agg(
        F.max("_last").alias("last_txn"),
        F.sum("_n").alias("txn_count"),
        added_money().alias("total_amount"),
        F.sum("_fraud").alias("fraud_count"),
    )


def card_sliding_velocity(txns: DataFrame, size: str = "1 hour", slide: str = "10 minutes") -> DataFrame:
    """Per card, count and spend in sliding event-time windows."""
    rows = card_rows(txns)
    win = F.window("transaction_time", size, slide)
    return (rows.groupBy("card_number", win.alias("w")).agg(
        F.count(F.lit(1)).alias("txn_count"),
        money_sum("amount").alias("total_amount"))
        .select("card_number", F.col("w.start").alias("window_start"),
                F.col("w.end").alias("window_end"), "txn_count", "total_amount"))


def card_velocity_alerts(txns: DataFrame, span_minutes: int = 10, min_count: int = 5,
                         bucket_micros: int = HOUR_MICROS) -> DataFrame:
    """Rows at which the card was used ``min_count`` or more times within ``span_minutes``.

    For each row the count covers the card's rows with time in [t - span, t].
    Buckets must be at least ``span`` wide; rows in the last ``span`` of a
    bucket are copied into the next bucket as context, so each range lies in
    one (card, bucket) partition.
    """
    span_us = span_minutes * 60 * MICROS_PER_SECOND
    if bucket_micros < span_us:
        raise ValueError("bucket width must be at least the span")
    timed = (with_transaction_time(txns).where(F.col("card_number").isNotNull())
             .withColumn("_us", F.unix_micros("transaction_time")))
    own = F.floor(F.col("_us") / F.lit(bucket_micros)).cast("long")
    near_end = F.col("_us") >= (own + 1) * F.lit(bucket_micros) - F.lit(span_us)
    shifts = F.when(near_end, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    spread = (timed.withColumn("_shift", F.explode(shifts))
              .withColumn("_b", own + F.col("_shift"))
              .repartition("card_number", "_b")
              .dropDuplicates(["card_number", "_b", "log_partition", "log_offset"]))
    w = Window.partitionBy("card_number", "_b").orderBy("_us").rangeBetween(-span_us, 0)
    counted = spread.withColumn("recent_count", F.count(F.lit(1)).over(w))
    return (counted.where((F.col("_shift") == 0) & (F.col("recent_count") >= min_count))
            .select("log_partition", "log_offset", "card_number", "transaction_time",
                    "recent_count"))


def card_idle_reactivation(txns: DataFrame, idle_days: int = 30,
                           bucket_micros: int = DAY_MICROS) -> DataFrame:
    """Transactions on a card whose previous transaction was ``idle_days`` or more earlier.

    A card used again after a long silence is a common sign of a takeover.
    """
    gaps = card_txn_gaps(txns, bucket_micros)
    return (gaps.where(F.col("gap_seconds") >= F.lit(idle_days * 86_400))
            .withColumnRenamed("gap_seconds", "idle_seconds"))
