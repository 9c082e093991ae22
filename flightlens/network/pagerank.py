"""PageRank of airports, measuring importance in the route network rather than traffic volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from flightlens.analytics.traffic import explode_flight_endpoints
from flightlens.network.routes import count_flights_by_route
from flightlens.operators.iteration import solve_fixed_point
from flightlens.storage.workspace import checkpoint


def airport_pagerank(
    flights: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Return each airport's ``departures`` and PageRank ``score``, weighting routes by flights.

    The random walk follows a departing flight with probability ``damping``. Otherwise, or at a
    dangling node, it teleports to a random airport. Teleports are always uniform, so the scores are
    proportional to the expected number of visits between two teleports.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    routes = count_flights_by_route(flights)
    outbound_flights = when(col("airport") == col("origin"), col("flights")).otherwise(
        0
    )
    airports = checkpoint(
        explode_flight_endpoints(routes, keep=["origin", "flights"])
        .groupBy(col("airport").alias("node"))
        .agg(F.sum(outbound_flights).alias("departures"))
    )
    transition_prob = col("flights") / F.sum("flights").over(
        Window.partitionBy("origin")
    )
    edges = routes.select("origin", "dest", damping * transition_prob).toDF(
        "source", "target", "weight"
    )
    visits = solve_fixed_point(airports, edges, tolerance)
    total_visits = visits.agg(F.sum("value")).first()[0]
    return airports.join(visits, "node").select(
        col("node").alias("airport"),
        "departures",
        (col("value") / total_visits).alias("score"),
    )
