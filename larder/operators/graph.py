"""Connected components of nodes linked through shared hubs.

Nodes are linked when they share a hub (for products: a barcode).  Rather
than pairing every two nodes of a hub, which is quadratic in the hub's size,
labels flow through the hubs.  A label points to a smaller node of the same
component, so the labels form trees.  Each round a hub finds the least
grandparent among its nodes, and every node passes that on both to itself and
to its parent; hanging whole trees below each other at once lets long chains
settle in a logarithmic number of rounds.  Each round is grouped aggregation,
so a hub holding a large share of the rows is combined map-side, and the
labels are written out every round to keep the plan short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.session import materialize


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, component``: the least node (by value) of each node's component.

    ``nodes`` has a ``node`` column; ``edges`` has ``node`` and ``hub``.  Nodes
    without edges form components of their own.
    """
    edges = materialize(edges.select("node", "hub").distinct(), "component-edges")
    labels = materialize(nodes.select("node").distinct()
                         .select("node", F.col("node").alias("label"), F.col("node").alias("above"),
                                 F.lit(True).alias("changed")), "component-labels")
    while True:
        labels = _hook(labels, edges)
        # labels only decrease, so a round without any change is the last one
        if not labels.where("changed").limit(1).count():
            return labels.select("node", F.col("label").alias("component"))


def _hook(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """One round; ``above`` is the label of a node's label."""
    least = (edges.join(labels.select("node", "above"), "node")
             .groupBy("hub").agg(F.min("above").alias("least")))
    offered = edges.join(least, "hub").groupBy("node").agg(F.min("least").alias("least"))
    news = (labels.join(offered, "node", "left")
            .select("node", "label", F.least("above", F.coalesce("least", "above")).alias("least"))
            .select(F.explode(F.array("node", "label")).alias("node"), "least")
            .groupBy("node").agg(F.min("least").alias("least")))
    hooked = materialize(
        labels.join(news, "node").select("node", "label", "above", F.least("label", "least").alias("next")),
        "component-hooks")
    parents = hooked.select(F.col("node").alias("next"), F.col("next").alias("next_above"))
    return materialize(
        hooked.join(parents, "next").select(
            "node", F.col("next").alias("label"), F.col("next_above").alias("above"),
            ((F.col("next") != F.col("label")) | (F.col("next_above") != F.col("above"))).alias("changed")),
        "component-labels")


def with_component_sizes(components: DataFrame) -> DataFrame:
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, "component")
