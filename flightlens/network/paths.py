"""Single-source shortest paths through the route network, ignoring the timetable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, lit, struct

from flightlens.functions.predicates import has_distinct_endpoints, all_not_null
from flightlens.network.routes import get_busiest_origin
from flightlens.operators.iteration import iterate_until_converged
from flightlens.operators.joins import SizedTable
from flightlens.storage.workspace import checkpoint


def least_delay_paths(flights: DataFrame) -> DataFrame:
    """Return the minimum expected ``total_delay`` from the busiest airport to each reachable one.

    A route's cost is its mean arrival delay, with early arrivals counted as zero.
    ``previous_airport`` is updated only for a strictly cheaper path, so zero-cost routes cannot
    create a cycle.
    """
    routes = checkpoint(
        flights.filter(has_distinct_endpoints() & all_not_null("arr_delay"))
        .groupBy("origin", "dest")
        .agg(
            count("*").alias("flights"),
            avg(greatest("arr_delay", lit(0.0))).alias("cost"),
        )
    )
    best_path = F.min(struct("total_delay", "changed", "previous_airport")).alias(
        "best"
    )

    def relax_edges(paths: DataFrame, changed: SizedTable) -> DataFrame:
        extended_paths = routes.join(
            changed.join_side, col("origin") == col("airport")
        ).select("dest", col("total_delay") + col("cost"), "changed", "origin")
        candidates = paths.withColumn("changed", lit(False)).union(extended_paths)
        return candidates.groupBy("airport").agg(best_path).select("airport", "best.*")

    source = get_busiest_origin(routes).withColumns(
        {
            "total_delay": lit(0.0),
            "changed": lit(True),
            "previous_airport": lit(None).cast("string"),
        }
    )
    return iterate_until_converged(source, relax_edges)
