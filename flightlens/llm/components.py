"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, inline, least, struct, when

from flightlens.llm.frames import checkpoint_and_free_shuffles
from flightlens.operators.joins import measure


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edge list (``a``, ``b``) to its component's minimum node, ``root``.

    In each iteration, a node's parent is the minimum of itself and its neighbours. The edge to its
    parent is redirected to its grandparent, and all other edges are redirected to the parents of
    their endpoints (Liu and Tarjan, 2019). Path lengths halve each time, so every component
    converges to a star in a few iterations. Self-loops are ignored.
    """
    a, b, node, root = map(col, ("a", "b", "node", "root"))
    directed_edges = (
        struct(src.alias("node"), dst.alias("other")) for src, dst in ((a, b), (b, a))
    )
    symmetric_edges = inline(array(*directed_edges))
    while True:
        edges = edges.filter(a != b).select(
            greatest(a, b).alias("a"), least(a, b).alias("b")
        )
        parents = checkpoint_and_free_shuffles(
            edges.select(symmetric_edges)
            .groupBy("node")
            .agg(
                least(node, F.min("other")).alias("root"),
                F.max("other").alias("highest"),
            )
        )
        if parents.filter((root < node) & (root < col("highest"))).isEmpty():
            return parents.select("node", "root")
        parent_lookup = measure(parents.select("node", "root")).join_side
        for endpoint in "ab":
            edges = edges.join(
                parent_lookup.toDF(endpoint, f"over_{endpoint}"), endpoint
            )
        new_a = when(col("over_a") == b, a).otherwise(col("over_a"))
        edges = checkpoint_and_free_shuffles(
            edges.select(new_a.alias("a"), col("over_b").alias("b")).distinct()
        )
