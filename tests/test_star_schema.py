"""Facts and dimensions give the transactions back, and later loads keep the numbers of known members."""

from __future__ import annotations

from pyspark.sql import functions as F

from cardstream.operators.star_schema import DIMENSIONS, FACTS, StarSchema
from cardstream.plans import batch, files

MEMBERS = [c for columns in DIMENSIONS.values() for c in columns]


def rejoined(star):
    rows = star.table("facts")
    for name in DIMENSIONS:
        rows = rows.join(star.table(name), f"{name}_key")
    return rows


def counted(rows):
    """Rows as a multiset."""
    return sorted(map(repr, rows.select("log_partition", "log_offset", *MEMBERS, *FACTS).collect()))


def test_loads_keep_every_row_and_every_number(spark, data_root, scratch):
    # This table has nulls, repeated rows and repeated keys.
    batch.transactions(spark, str(data_root / "odd")).write.parquet(f"{scratch}/bronze")
    txns = spark.read.parquet(f"{scratch}/bronze")
    star = StarSchema(spark, f"{scratch}/star")
    first = txns.where("log_offset % 3 > 0")
    star.load(0, first)
    assert counted(rejoined(star)) == counted(first)
    numbers = {name: set(star.table(name).collect()) for name in DIMENSIONS}
    for number, rows in ((0, first), (1, txns.where("log_offset % 3 = 0")), (1, first), (2, txns.limit(0))):
        star.load(number, rows)
    assert counted(rejoined(star)) == counted(txns)
    for name, columns in DIMENSIONS.items():
        table = star.table(name)
        assert numbers[name] <= set(table.collect())
        members = txns.select(*columns).distinct().count()
        assert table.count() == table.select(*columns).distinct().count() == members
        assert {r[0] for r in table.select(f"{name}_key").collect()} == set(range(1, members + 1))
    dates = star.table("date")
    assert dates.count() == dates.select("date").distinct().count() > 1
    lost = star.table("facts").where("date_key is not null").join(dates, "date_key", "left_anti")
    assert lost.isEmpty()


def test_facts_hold_no_card_numbers(spark, sf0001):
    facts = files.bi_star_schema(spark, sf0001)
    assert facts.count() == batch.messages(spark, sf0001).count()
    assert not {"card_number", "user_id"} & set(facts.columns)
    assert facts.where(F.col("card_key").isNull() | F.col("user_key").isNull() | F.col("merchant_key").isNull()).isEmpty()
