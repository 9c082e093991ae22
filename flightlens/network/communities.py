"""Community detection on the route network by greedy modularity maximization.

Every airport starts as its own community. In each iteration, communities merge in parallel into the
larger neighbour with the highest modularity gain, and the graph is contracted. Merges are filtered
so that modularity always increases; the algorithm stops when no adjacent pair gains by merging.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, zeroifnull

from flightlens.network.routes import symmetrize_edges, count_flights_by_route
from flightlens.operators.joins import SizedTable, checkpoint_with_size
from flightlens.storage.workspace import (
    checkpoint,
    temporary_scratch_path,
    materialize_to_parquet,
)


def _find_community_merges(edges: DataFrame, total_volume: float) -> DataFrame:
    """Return one iteration's merges, as each ``community`` and the ``target`` it merges into."""
    volume = col("volume")
    target_volume = col("target_volume")
    scored_edges = edges.withColumns(
        {
            "target_volume": F.sum("flights").over(Window.partitionBy("target")),
            "volume": F.sum("flights").over(Window.partitionBy("community")),
        }
    ).withColumn("gain", col("flights") - volume / total_volume * target_volume)
    is_target_larger = (target_volume > volume) | (
        (target_volume == volume) & (col("target") > col("community"))
    )
    candidates = checkpoint(
        scored_edges.filter(is_target_larger & (col("gain") > 0))
        .groupBy("community")
        .agg(
            F.max(struct("gain", "target", "flights", volume, target_volume)).alias(
                "best"
            )
        )
        .select("community", "best.*")
    )

    # A community cannot be both source and target. It stays if others gain more by merging into it.
    signed_gains = candidates.select("community", "gain").union(
        candidates.select("target", -col("gain"))
    )
    sources = (
        signed_gains.groupBy("community")
        .agg(F.sum("gain").alias("net"))
        .filter(col("net") > 0)
    )
    non_conflicting = candidates.join(sources, "community", "left_semi").join(
        sources.withColumnRenamed("community", "target"), "target", "left_anti"
    )

    # Each merge increases the target's volume, so recheck the gain against the cumulative volume.
    preceding_window = (
        Window.partitionBy("target")
        .orderBy((col("flights") / volume).desc(), "community")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative = non_conflicting.withColumn(
        "grown", target_volume + zeroifnull(F.sum(volume).over(preceding_window))
    )
    accepted = cumulative.filter(col("flights") > volume / total_volume * col("grown"))
    return accepted.select("community", "target")


def _apply_merges(df: DataFrame, column: str, merges: SizedTable) -> DataFrame:
    joined = df.join(merges.join_side.toDF(column, "_into"), column, "left")
    return joined.withColumn(column, coalesce("_into", column)).drop("_into")


def airport_communities(flights: DataFrame) -> DataFrame:
    """Return each ``airport`` and its ``community``, labeled by the lowest airport code in it."""
    routes = count_flights_by_route(flights).toDF("community", "target", "flights")
    total_volume = 2.0 * (routes.agg(F.sum("flights")).first()[0] or 0)
    edges = symmetrize_edges(routes, "community", "target")
    assignments = edges.select(
        col("community").alias("airport"), "community"
    ).distinct()
    with temporary_scratch_path(flights.sparkSession, "community-links") as scratch_dir:
        for iteration in count():
            # Keep intra-community flights as self-loops to preserve each community's volume.
            contracted = edges.groupBy("community", "target").agg(
                F.sum("flights").alias("flights")
            )
            edges = materialize_to_parquet(contracted, f"{scratch_dir}/{iteration}")
            merges = checkpoint_with_size(_find_community_merges(edges, total_volume))
            if not merges.rows:
                break
            edges = _apply_merges(
                _apply_merges(edges, "community", merges), "target", merges
            )
            assignments = _apply_merges(assignments, "community", merges)
    lowest_code = F.min("airport").over(Window.partitionBy("community"))
    return assignments.select("airport", lowest_code.alias("community"))
