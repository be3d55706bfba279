"""What was known about a card or merchant at the time of each transaction.

One card or merchant may hold a large share of all rows, so its rows are never
put in one task.  They are cut into spans of time; a span adds up its own rows
and starts from the totals of the spans before it, which take one row each.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardstream.functions.measures import is_fraud
from cardstream.operators.summaries import canonical_merchant
from cardstream.operators.time_series import with_transaction_time
from cardstream.session import work_root

DAY_MICROS = 86_400_000_000


def totals_until(rows: DataFrame, keys: Sequence[str], time: str, totals: Mapping[str, Column], *,
                 same_time: bool = False, span_micros: int = DAY_MICROS) -> DataFrame:
    """Rows with, per name in ``totals``, its sum over the rows of the same keys with an earlier ``time``.

    With ``same_time``, rows of the same instant count as well, the row itself
    included.  A null key equals a null key.  A sum over no values is null.
    The width of a span does not change the result.
    """
    work_root(rows.sparkSession)
    instant = F.unix_micros(time)
    placed = (rows.withColumns({**totals, "_key": F.struct(*keys), "_at": instant,
                                "_span": F.floor(instant / F.lit(span_micros)).cast("long")})
              .repartition("_key", "_span").checkpoint())
    earlier = Window.partitionBy("_key").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    carried = (placed.groupBy("_key", "_span").agg(*[F.sum(n).alias(n) for n in totals])
               .select("_key", "_span", *[F.sum(n).over(earlier).alias(f"_before_{n}") for n in totals]))
    inside = Window.partitionBy("_key", "_span").orderBy("_at").rangeBetween(
        Window.unboundedPreceding, 0 if same_time else -1)

    def added(name: str) -> Column:
        own, before = F.col(name), F.col(f"_before_{name}")
        return F.coalesce(own + before, own, before)

    return (placed.withColumns({n: F.sum(n).over(inside) for n in totals})
            .join(carried, ["_key", "_span"]).withColumns({n: added(n) for n in totals})
            .drop("_key", "_span", "_at", *[f"_before_{n}" for n in totals]))


def _money(name: str, amount: Column) -> dict[str, Column]:
    """Parts of a sum of amounts: exact as decimals, and as doubles for when an amount is too large for that."""
    exact = amount.try_cast("decimal(28,8)")
    return {f"{name}_exact": exact, f"{name}_rough": amount,
            f"{name}_large": F.when(amount.isNotNull() & exact.isNull(), 1).otherwise(0)}


def _added_money(name: str) -> Column:
    """The sum of ``_money`` rounded to cents; null without any amount."""
    exact = F.when(F.col(f"{name}_large") == 0, F.round(f"{name}_exact", 2).cast("double"))
    return F.coalesce(exact, F.round(f"{name}_rough", 2))


def _count(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0).cast("long")


def fraud_features(txns: DataFrame) -> DataFrame:
    """Each card transaction with the history of its card and merchant when it arrived.

    Only messages that arrived strictly earlier count, so a row stays the same
    whatever arrives later, and a model trained on it sees no future.  Expects
    every message once.
    """
    everything, fraud = F.lit(1).cast("long"), _count(is_fraud())
    rows = txns.where(F.col("card_number") != "").select(
        "log_partition", "log_offset", "kafka_timestamp", "card_number", "merchant_name", "merchant_city", "amount", "is_fraud")
    rows = totals_until(rows, ["card_number"], "kafka_timestamp", {
        "card_txns": everything, "card_frauds": fraud, "_amounts": _count(F.col("amount").isNotNull()),
        **_money("_spent", F.col("amount"))})
    rows = totals_until(rows, ["card_number", "merchant_name"], "kafka_timestamp", {"_visits": everything})
    rows = totals_until(rows, ["merchant_name", "merchant_city"], "kafka_timestamp",
                        {"merchant_txns": everything, "merchant_frauds": fraud})

    def known(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0).cast("long")).alias(name)

    return rows.select("log_partition", "log_offset", known("card_txns"),
                       F.try_divide(_added_money("_spent"), F.col("_amounts")).alias("card_avg_amount"),
                       known("card_frauds"), F.col("_visits").isNull().alias("new_merchant"),
                       known("merchant_txns"), known("merchant_frauds"), fraud.cast("int").alias("label"))


def excess_refunds(txns: DataFrame) -> DataFrame:
    """Refunds with which a card got back more from a merchant than it had spent there until then.

    All branches of a merchant count together, and so do spellings of its name
    that differ in case or outer spaces.  Expects every message once.
    """
    amount = F.col("amount")
    rows = with_transaction_time(txns).where(
        (F.col("card_number") != "") & (F.col("merchant_name") != "") & amount.isNotNull()).select(
        "log_partition", "log_offset", "card_number", canonical_merchant().alias("canonical_name"), "transaction_time", "amount")
    rows = totals_until(rows, ["card_number", "canonical_name"], "transaction_time", {
        **_money("_in", F.when(amount > 0, amount)), **_money("_out", F.when(amount < 0, -amount))}, same_time=True)
    return (rows.where(amount < 0)
            .select("log_partition", "log_offset", "card_number", "canonical_name", "transaction_time",
                    (-amount).alias("refund_amount"), F.coalesce(_added_money("_in"), F.lit(0.0)).alias("purchased"),
                    _added_money("_out").alias("refunded"))
            .where(F.col("refunded") > F.col("purchased")))
