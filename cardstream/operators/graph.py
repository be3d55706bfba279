"""Groups of users linked through shared cards (connected components).

Users and cards form a bipartite graph with one edge per distinct
(user, card) pair.  Labels start as the user id; each round every card takes
the smallest label among its users, every user the smallest label among its
cards, and then the label of its label (pointer jumping, which halves long
chains each round).  Labels are always user ids of the same component, so
the fixpoint labels each component by its smallest user id.  Every round is
grouped aggregates and joins, so no component is ever gathered in one task;
lineage is cut with ``checkpoint()`` into the session's checkpoint directory
each round, so long chains neither grow the plan nor lose work when an
executor dies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardstream.session import work_root


def user_card_edges(txns: DataFrame) -> DataFrame:
    return (txns.where(F.col("user_id").isNotNull() & (F.col("user_id") != "")
                       & F.col("card_number").isNotNull() & (F.col("card_number") != ""))
            .select("user_id", "card_number").distinct())


def component_labels(edges: DataFrame) -> DataFrame:
    """(user_id, group_id) for every user: the smallest user id of its component."""
    work_root(edges.sparkSession)
    edges = edges.checkpoint()
    labels = edges.select("user_id").distinct().withColumn("group_id", F.col("user_id")).checkpoint()
    while True:
        card_label = (edges.join(labels, "user_id")
                      .groupBy("card_number").agg(F.min("group_id").alias("card_group")))
        new = (edges.join(card_label, "card_number")
               .groupBy("user_id").agg(F.min("card_group").alias("new_group")))
        merged = (labels.join(new, "user_id")
                  .select("user_id", "group_id",
                          F.least("group_id", "new_group").alias("_step")))
        parent = merged.select(F.col("user_id").alias("_p"), F.col("_step").alias("_p_group"))
        jumped = (merged.join(parent, merged["_step"] == parent["_p"], "left")
                  .select("user_id",
                          F.least("_step", F.coalesce("_p_group", "_step")).alias("_next"),
                          "group_id")
                  .select("user_id", F.col("_next").alias("group_id"),
                          (F.col("_next") < F.col("group_id")).alias("_changed"))
                  .checkpoint())
        changed = jumped.where("_changed").limit(1).count()
        labels = jumped.drop("_changed")
        if changed == 0:
            return labels


def shared_card_groups(txns: DataFrame) -> DataFrame:
    """Users in groups of two or more, with the group's size and distinct cards."""
    edges = user_card_edges(txns)
    labels = component_labels(edges)
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    cards = (edges.join(labels, "user_id").groupBy("group_id")
             .agg(F.count_distinct("card_number").alias("cards")))
    return (labels.join(sizes, "group_id").where(F.col("group_size") >= 2)
            .join(cards, "group_id")
            .select("user_id", "group_id", "group_size", "cards"))
