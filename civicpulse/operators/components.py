"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.sources.staging import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for all nodes of ``edges`` (``a``, ``b``).

    Each round points every node at its smallest neighbour, follows those pointers
    twice and contracts the graph, until no edge is left. A star takes one round, a
    path a logarithmic number. Hub nodes are summed up before they are shuffled.
    """
    edges = edges.where("a != b").select("a", "b")
    labels = None
    while True:
        both = edges.union(edges.select("b", "a"))
        parents = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("parent")), "parents")
        for _ in range(2):
            above = parents.select(F.col("node").alias("middle"), F.col("parent").alias("top"))
            parents = parents.join(above, F.col("parent") == F.col("middle")).select("node", F.col("top").alias("parent"))
        parents = stored(parents, "parents")
        if labels is None:
            labels = parents.withColumnRenamed("parent", "component")
        else:
            moved = parents.select(F.col("node").alias("component"), "parent")
            labels = labels.join(moved, "component", "left").select("node", F.coalesce("parent", "component").alias("component"))
        of_a = parents.select(F.col("node").alias("a"), F.col("parent").alias("pa"))
        of_b = parents.select(F.col("node").alias("b"), F.col("parent").alias("pb"))
        rest = edges.join(of_a, "a").join(of_b, "b").where("pa != pb").select(F.col("pa").alias("a"), F.col("pb").alias("b"))
        edges = stored(rest.distinct(), "edges")
        if edges.isEmpty():
            return labels
