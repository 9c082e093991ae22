"""All-pairs breadth-first search (BFS) for fewest legs and betweenness centrality (Brandes, 2001).

The searches are independent, so they are partitioned by source airport. If the measured route table
fits within the broadcast threshold, it is broadcast and each task runs its searches on in-memory
arrays. Larger networks fall back to join-based BFS, with one checkpointed iteration per level.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from flightlens.analytics.traffic import explode_flight_endpoints
from flightlens.network.route_arrays import RouteArrays
from flightlens.network.routes import count_flights_by_route
from flightlens.operators.joins import SizedTable, join_lookup, measure
from flightlens.session import overridden, get_partition_count
from flightlens.storage.workspace import checkpoint

_VISIT_KEYS = ["start", "airport"]


def _run_search_per_partition(
    routes: SizedTable,
    search_fn: Callable[[RouteArrays, str], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    spark = routes.df.sparkSession
    broadcast_routes = spark.sparkContext.broadcast(routes.df.toArrow())

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph = RouteArrays(broadcast_routes.value)
        for batch in batches:
            yield from (
                search_fn(graph, source) for source in batch["origin"].to_pylist()
            )

    sources = (
        routes.df.select("origin")
        .repartition(get_partition_count(spark), "origin")
        .distinct()
    )
    return sources.mapInArrow(search_partition, schema)


def send_messages(frontier: DataFrame, routes: SizedTable, searches: int) -> DataFrame:
    """Send each row's ``amount`` along its airport's outgoing routes, separately per ``start``.

    All ``searches`` may reach a hub at once, so its rows are spread by ``start`` to mitigate skew.
    """
    edges = replace(routes, df=routes.df.toDF("airport", "next"))
    messages = join_lookup(
        frontier, edges, ["airport"], "inner", ["start"], edges.df, searches
    )
    return messages.select("start", col("next").alias("airport"), "amount")


def _aggregate_messages(
    frontier: DataFrame, routes: SizedTable, searches: int
) -> DataFrame:
    messages = send_messages(frontier, routes, searches)
    return messages.groupBy(*_VISIT_KEYS).agg(F.sum("amount").alias("amount"))


def _checkpoint_with_partitioning(df: DataFrame) -> DataFrame:
    """Checkpoint with AQE off, since adaptive plans lose the partitioning that later joins reuse."""
    with overridden(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return checkpoint(df)


def filter_unvisited(candidates: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Return the ``candidates`` not in any earlier level. Co-partitioned inputs avoid a shuffle."""
    return candidates.join(
        reduce(DataFrame.union, levels).hint("merge"), _VISIT_KEYS, "left_anti"
    )


def compute_bfs_levels(routes: SizedTable) -> list[DataFrame]:
    """Return start, airport and path count (``amount``) per BFS level from 0. The last is empty."""
    sources = routes.df.select("origin", "origin").toDF(*_VISIT_KEYS)
    levels = [
        _checkpoint_with_partitioning(
            checkpoint(sources).distinct().withColumn("amount", lit(1.0))
        )
    ]
    searches = levels[0].count()
    while len(levels) == 1 or not levels[-1].isEmpty():
        candidates = _aggregate_messages(levels[-1], routes, searches)
        levels.append(
            _checkpoint_with_partitioning(filter_unvisited(candidates, levels))
        )
    return levels


def _accumulate_path_shares(routes: SizedTable) -> Iterator[DataFrame]:
    """Yield each airport's Brandes dependency (``share``) per source, deepest BFS level first."""
    sources, *levels, dependencies = compute_bfs_levels(routes)
    reversed_routes = replace(routes, df=routes.df.select("dest", "origin"))
    searches = sources.count()
    path_count = col("paths")
    dependency_per_path = zeroifnull("amount")
    for level in reversed(levels):
        dependencies = checkpoint(
            level.withColumnRenamed("amount", "paths")
            .join(
                _aggregate_messages(dependencies, reversed_routes, searches).hint(
                    "merge"
                ),
                _VISIT_KEYS,
                "left",
            )
            .withColumns(
                {
                    "amount": 1 / path_count + dependency_per_path,
                    "share": path_count * dependency_per_path,
                }
            )
        )
        yield dependencies.select("airport", "share")


def fewest_legs(flights: DataFrame) -> DataFrame:
    """Return the minimum number of ``legs`` from each airport to every other reachable airport."""
    routes = measure(count_flights_by_route(flights).drop("flights"))
    if routes.is_small:
        return _run_search_per_partition(
            routes, RouteArrays.legs, "origin string, dest string, legs int"
        )
    levels = [
        level.select("start", "airport", lit(legs)).toDF("origin", "dest", "legs")
        for legs, level in enumerate(compute_bfs_levels(routes)[1:], start=1)
    ]
    return reduce(DataFrame.union, levels)


def airport_betweenness(flights: DataFrame) -> DataFrame:
    """Return each airport's unnormalized betweenness centrality over fewest-leg paths."""
    routes = measure(count_flights_by_route(flights).drop("flights"))
    if routes.is_small:
        shares = [
            _run_search_per_partition(
                routes, RouteArrays.shares, "airport string, share double"
            )
        ]
    else:
        shares = _accumulate_path_shares(routes)
    zero_shares = explode_flight_endpoints(routes.df).withColumn("share", lit(0.0))
    by_airport = reduce(DataFrame.union, shares, zero_shares).groupBy("airport")
    return by_airport.agg(F.sum("share").alias("betweenness"))
