"""Connected components of a bipartite node-hub graph, by hooking labels and shortening their paths.

Nodes sharing a hub (an e-mail, a set of partners) are connected. Every node has a label, itself a node. A round
takes the least label of a label over each hub, gives it to the hub's nodes and to their labels, and replaces
labels by the labels of these. Paths halve each time, so the rounds grow with the logarithm of the longest chain;
the loop ends when no label changes. Links are never expanded to all pairs within a hub, and minima are partially
aggregated before the shuffle. Lineage is cut every round with a reliable ``checkpoint()``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node", hub: str = "hub") -> DataFrame:
    """``nodes(node)``, ``edges(node, hub)`` -> ``(node, component)`` where component is the least node id
    (code-point order) of its component. Null nodes and hubs are left out; nodes without edges stand alone."""
    edges = edges.select(F.col(node).alias("n"), F.col(hub).alias("h")).filter(
        F.col("n").isNotNull() & F.col("h").isNotNull()).distinct().checkpoint()
    labels = nodes.select(F.col(node).alias("n")).unionByName(edges.select("n")).filter(F.col("n").isNotNull()).distinct() \
        .withColumn("label", F.col("n")).checkpoint()
    while True:
        above = labels.select(F.col("n").alias("label"), F.col("label").alias("top"))
        tops = labels.join(above, "label").select("n", "label", "top")
        hub_least = edges.join(tops, "n").groupBy("h").agg(F.min("top").alias("least"))
        node_least = edges.join(hub_least, "h").groupBy("n").agg(F.min("least").alias("least"))
        offered = tops.join(node_least, "n", "left").select(
            "n", F.least("top", F.coalesce("least", "top")).alias("new"), "label")
        offers = offered.select(F.explode(F.array(F.struct("n", "new"), F.struct(F.col("label").alias("n"), "new"))).alias("o"))
        least = offers.groupBy("o.n").agg(F.min("o.new").alias("new"))
        new = labels.join(least, "n").select("n", F.least("label", "new").alias("label"), (F.col("new") < F.col("label")).alias("moved")).checkpoint()
        labels = new.drop("moved")
        if new.filter("moved").isEmpty():
            return labels.select(F.col("n").alias(node), F.col("label").alias("component"))
