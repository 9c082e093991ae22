"""Route graph helpers. Every graph algorithm first reduces flights to edges in one aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, inline, struct

from flightlens.functions.predicates import has_distinct_endpoints
from flightlens.storage.workspace import checkpoint


def count_flights_by_route(flights: DataFrame) -> DataFrame:
    """Count ``flights`` per directed route, excluding self-loops, and checkpoint the result."""
    by_route = flights.filter(has_distinct_endpoints()).groupBy("origin", "dest")
    return checkpoint(by_route.agg(count("*").alias("flights")))


def get_busiest_origin(route_counts: DataFrame) -> DataFrame:
    """Return the ``airport`` with the most departures as at most one row, breaking ties by code."""
    totals = route_counts.groupBy(col("origin").alias("airport")).agg(
        F.sum("flights").alias("flights")
    )
    return totals.orderBy(desc("flights"), "airport").limit(1).select("airport")


def symmetrize_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each edge twice: once unchanged and once with ``src_col`` and ``dst_col`` swapped."""
    both_directions = array(
        struct(src_col, dst_col),
        struct(col(dst_col).alias(src_col), col(src_col).alias(dst_col)),
    )
    return edges.select(*edges.drop(src_col, dst_col).columns, inline(both_directions))
