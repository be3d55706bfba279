"""Connected components of links between integer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardstream.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """(id, component_id) for every id in links (a, b); the component is its smallest id.

    Each round an id takes the smallest label among its neighbours and then
    the label of that label, so long chains halve with every round.  Labels
    only ever fall, and the loop ends when none changes.
    """
    edges = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "edges")
    labels = edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("near")) \
        .select("id", F.least("id", "near").alias("component_id"))
    labels = stored(labels, "labels")
    while True:
        near = (edges.join(labels, edges["b"] == labels["id"])
                .groupBy("a").agg(F.min("component_id").alias("near")))
        stepped = (labels.join(near, labels["id"] == near["a"])
                   .select("id", "component_id", F.least("component_id", "near").alias("step")))
        above = labels.select(F.col("id").alias("step"), F.col("component_id").alias("above"))
        new = stored(stepped.join(above, "step", "left")
                     .select("id", F.least("step", "above").alias("next"), "component_id"), "labels")
        labels = new.select("id", F.col("next").alias("component_id"))
        if new.where("next < component_id").isEmpty():
            return labels
