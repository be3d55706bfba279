"""Running totals over one order of all rows, without gathering them in one task.

The rows are cut into ranges of the order, one per partition.  Each range adds
up its own rows and starts from the total of the ranges before it, of which the
driver sees one row per partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardstream.session import work_root


def running_totals(rows: DataFrame, order: Sequence[str | Column], totals: Mapping[str, Column]) -> DataFrame:
    """Rows with, per name in ``totals``, the sum of its whole-number values up to and including the row.

    ``order`` holds columns or sort expressions.  Rows that are equal in all of
    them come in any order, so aggregate first where that matters; this also
    keeps a frequent value from filling one range.  Null values count as 0.
    """
    spark = rows.sparkSession
    work_root(spark)
    names = list(totals)
    # The range of a row is stored with it, so that a lost executor cannot move it to another one.
    placed = (rows.withColumns({n: F.coalesce(c.cast("long"), F.lit(0)) for n, c in totals.items()})
              .repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint())
    ranges = sorted(placed.groupBy("_range").agg(*[F.sum(n).alias(n) for n in names]).collect())
    before = zip(*[accumulate((r[n] for r in ranges), initial=0) for n in names])
    starts = spark.createDataFrame(
        [(r["_range"], *b) for r, b in zip(ranges, before)],
        T.StructType([T.StructField("_range", T.IntegerType())]
                     + [T.StructField(f"_before_{n}", T.LongType()) for n in names]))
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (placed.withColumns({n: F.sum(n).over(inside) for n in names})
            .join(starts, "_range")
            .withColumns({n: F.col(n) + F.col(f"_before_{n}") for n in names})
            .drop("_range", *[f"_before_{n}" for n in names]))
