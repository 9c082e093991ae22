"""Recommend new routes for each carrier based on the traffic of all carriers.

A carrier's share of a route tends to follow its share of the traffic at the two endpoints. Its
expected flights on a new route are therefore estimated as the route's current flight count times
the geometric mean of those two shares.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sqrt, struct, zeroifnull

from flightlens.functions.predicates import has_distinct_endpoints, all_not_null
from flightlens.network.routes import symmetrize_edges
from flightlens.operators.ranking import top_n_per_group
from flightlens.storage.workspace import checkpoint

# Smoothing pseudo-count: above this many movements, an airport's shares outweigh the network prior.
_PRIOR_MOVEMENTS = 10.0


def _smoothed_share(carrier_movements: Column, total_movements: Column) -> Column:
    pseudo_count = _PRIOR_MOVEMENTS * col("network_share")
    return (zeroifnull(carrier_movements) + pseudo_count) / (
        total_movements + _PRIOR_MOVEMENTS
    )


def recommend_routes(flights: DataFrame, n: int = 10) -> DataFrame:
    """Return each carrier's top ``n`` new routes, ranked by ``expected_flights`` in both directions.

    Candidates are routes flown only by other carriers, with at least one endpoint in the carrier's
    network. ``origin`` is the endpoint where the carrier already has more flights.
    """
    route_counts = (
        flights.filter(has_distinct_endpoints() & all_not_null("carrier"))
        .groupBy("carrier", "origin", "dest")
        .agg(count("*").alias("flights"))
    )
    carrier_routes = checkpoint(symmetrize_edges(route_counts, "origin", "dest"))
    total_movements = carrier_routes.agg(F.sum("flights")).first()[0]

    def sum_flights(output_col: str, *keys: str) -> DataFrame:
        return carrier_routes.groupBy(*keys).agg(F.sum("flights").alias(output_col))

    candidates = (
        sum_flights("route_flights", "origin", "dest")
        .join(sum_flights("at_origin", "origin"), "origin")
        .join(sum_flights("at_dest", "dest"), "dest")
        .join(sum_flights("own_at_origin", "carrier", "origin"), "origin")
        .join(
            sum_flights("own_at_dest", "carrier", "dest"), ["carrier", "dest"], "left"
        )
        .filter(
            struct("own_at_origin", "dest")
            > struct(zeroifnull("own_at_dest"), "origin")
        )
        .join(carrier_routes, ["carrier", "origin", "dest"], "left_anti")
        .join(sum_flights("own", "carrier"), "carrier")
        .withColumn("network_share", col("own") / total_movements)
    )
    expected_share = sqrt(
        _smoothed_share(col("own_at_origin"), col("at_origin"))
        * _smoothed_share(col("own_at_dest"), col("at_dest"))
    )
    scored = candidates.select(
        "carrier",
        "origin",
        "dest",
        "route_flights",
        (col("route_flights") * expected_share).alias("expected_flights"),
    )
    return top_n_per_group(
        scored, ["carrier"], "expected_flights", ["origin", "dest"], n
    )
