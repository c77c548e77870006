"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoresh.llm.tables import brief_shuffles
from shoresh.session import checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b), both long; a component is its smallest node.

    Each pass gives a node the smallest label among its neighbours and then that label's own
    label, so long chains shrink by a factor each time. A node with many edges costs one row a
    task, since minima are taken before the shuffle.
    """
    checkpoint_dir(edges.sparkSession)
    with brief_shuffles(edges.sparkSession):
        both = edges.select("a", "b").union(edges.select("b", "a")).distinct().checkpoint()
        labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")).checkpoint()
        while True:
            near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
            lower = labels.join(near, labels["node"] == near["a"]).select(
                "node", F.col("component").alias("old"), F.least("component", "near").alias("component"))
            target = lower.select(F.col("node").alias("target"), F.col("component").alias("jump"))
            moved = lower.join(target, lower["component"] == target["target"]).select(
                "node", "old", F.least("component", "jump").alias("component")).checkpoint()
            labels = moved.select("node", "component")
            if moved.where("component < old").isEmpty():
                return labels
