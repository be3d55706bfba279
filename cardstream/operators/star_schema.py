"""Transactions as a fact table with dimensions, the model that BI tools slice.

Members of a dimension get numbers of their own, so card numbers stand in the
card dimension only and facts can be shared without them.  A number never
changes: later loads add the members and facts that are new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardstream.functions.enrich import real_date
from cardstream.operators.running_totals import running_totals
from cardstream.sources.batch_log import BATCH_ID, BatchLog

#: What makes a member of each dimension; null is a value like any other.
DIMENSIONS = {
    "user": ["user_id"],
    "card": ["card_number"],
    "merchant": ["merchant_name", "merchant_city", "merchant_state", "zip_code", "mcc"],
}
FACTS = ["time", "hour", "amount", "amount_category", "use_chip", "errors", "is_fraud"]


def _date_key():
    """A real date as a number such as 20240305; otherwise null."""
    return F.when(real_date().isNotNull(), F.col("year") * 10_000 + F.col("month") * 100 + F.col("day"))


class StarSchema:
    """Fact table ``facts`` and dimensions ``user``, ``card``, ``merchant`` and ``date`` under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.tables = {name: BatchLog(spark, f"{path}/{name}") for name in [*DIMENSIONS, "date", "facts"]}

    def table(self, name: str) -> DataFrame:
        """The rows of one of the five tables."""
        return self.tables[name].read().drop(BATCH_ID)

    def load(self, batch_id: int, txns: DataFrame) -> None:
        """Add a batch of bronze rows, repeats kept.

        A batch that was loaded before changes nothing, and one that stopped
        half-way goes on where it stopped.  One load may run at a time.
        ``txns`` is read once per table, so pass a stored table.
        """
        for name, columns in DIMENSIONS.items():
            if not self.tables[name].has(batch_id):
                self.tables[name].append(batch_id, self._numbered(name, self._new(name, txns.select(*columns), columns)))
        if not self.tables["date"].has(batch_id):
            dates = txns.select(_date_key().alias("date_key"), real_date().alias("date"), "year", "month", "day",
                                "is_weekend").where("date_key is not null")
            self.tables["date"].append(batch_id, self._new("date", dates, ["date_key"]))
        if not self.tables["facts"].has(batch_id):
            self.tables["facts"].append(batch_id, self._facts(txns))

    def _new(self, name: str, members: DataFrame, columns: list[str]) -> DataFrame:
        """Distinct members that the dimension does not hold yet."""
        members, known = members.distinct(), self.tables[name].read()
        if known is None:
            return members
        # Structs are equal where their nulls are.
        held = known.select(F.struct(*columns).alias("_held"))
        return members.join(held, F.struct(*[members[c] for c in columns]) == F.col("_held"), "left_anti")

    def _numbered(self, name: str, members: DataFrame) -> DataFrame:
        known = self.tables[name].read()
        last = 0 if known is None else known.agg(F.max(f"{name}_key")).first()[0] or 0
        numbered = running_totals(members, members.columns, {f"{name}_key": F.lit(1)})
        return numbered.withColumn(f"{name}_key", F.col(f"{name}_key") + F.lit(last).cast("long"))

    def _facts(self, txns: DataFrame) -> DataFrame:
        rows = txns.withColumn("date_key", _date_key().cast("int"))
        for name, columns in DIMENSIONS.items():
            members = self.table(name).select(F.struct(*columns).alias("_member"), f"{name}_key")
            rows = rows.join(members, F.struct(*[F.col(c) for c in columns]) == F.col("_member")).drop("_member", *columns)
        return rows.select("log_partition", "log_offset", *[f"{name}_key" for name in DIMENSIONS], "date_key", *FACTS)
