"""Linked-request families: connected components of the ticket link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.session import materialize
from deskpulse.settings import STANDARD_SETTINGS, Settings
from deskpulse.sources.tables import load_tables


def link_edges(states: DataFrame, workorder: DataFrame) -> DataFrame:
    """Undirected links between existing tickets, both directions, no self-links."""
    ids = workorder.select("workorderid")
    e = states.where(F.col("linkedworkorderid").isNotNull() &
                     (F.col("linkedworkorderid") != F.col("workorderid"))).select(
        F.col("workorderid").alias("a"), F.col("linkedworkorderid").alias("b"))
    e = e.join(ids.withColumnRenamed("workorderid", "a"), "a", "left_semi").join(
        ids.withColumnRenamed("workorderid", "b"), "b", "left_semi")
    return e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest member id of each node's component, by min-label propagation
    with pointer jumping (label := label of label), which shortens long
    chains geometrically.  Runs until no label changes, however long the
    chains; each round's labels are checkpointed to the shared checkpoint
    folder, so lineage stays short and a lost executor recomputes one round.

    `edges` has columns a and b and holds each link in both directions; every
    round reads it.  Returns node, label.
    """
    edges = materialize(edges)
    labels = materialize(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("label")))
    while True:
        nb = edges.join(labels.select(F.col("node").alias("b"), F.col("label").alias("lb")), "b") \
                  .groupBy("a").agg(F.min("lb").alias("lb"))
        step = labels.join(nb.withColumnRenamed("a", "node"), "node", "left").select(
            "node", F.col("label").alias("old"), F.least("label", F.coalesce("lb", "label")).alias("label"))
        parent = step.select(F.col("node").alias("label"), F.col("label").alias("pl"))
        jumped = materialize(step.join(parent, "label", "left").select(
            "node", "old", F.least("label", F.coalesce("pl", "label")).alias("label")))
        labels = jumped.select("node", "label")
        if jumped.where(F.col("label") != F.col("old")).isEmpty():
            return labels


def linked_ticket_groups(spark: SparkSession, path: str,
                         s: Settings = STANDARD_SETTINGS) -> DataFrame:
    """Tickets connected through chains of links, with family id and size."""
    t = load_tables(spark, path)
    labels = connected_components(link_edges(t.states, t.workorder))
    sizes = labels.groupBy("label").agg(F.count("*").alias("group_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("workorderid"), F.col("label").alias("group_id"), "group_size")
