"""Connected components and k-core decomposition of the route network."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    row_number,
    when,
)

from flightlens.functions.predicates import has_distinct_endpoints, all_not_null
from flightlens.functions.schedule import flight_month
from flightlens.network.routes import symmetrize_edges
from flightlens.operators.iteration import iterate_until_converged
from flightlens.operators.joins import SizedTable
from flightlens.operators.partitioning import make_key_partitioner
from flightlens.storage.workspace import checkpoint

_CORE_STEPS_PER_PASS = 4


def _build_monthly_edges(
    flights: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct undirected edges per month, oriented so ``airport`` > ``neighbour``."""
    return checkpoint(
        flights.filter(
            has_distinct_endpoints() & all_not_null("flight_date", *group_cols)
        )
        .select(
            *group_cols,
            flight_month(),
            greatest("origin", "dest").alias("airport"),
            least("origin", "dest").alias("neighbour"),
        )
        .distinct()
    )


def carrier_network_components(flights: DataFrame) -> DataFrame:
    """Return the connected ``component`` and its size for each carrier, month and airport.

    Components are labeled by their lowest airport code. All networks are solved together by
    alternating large-star and small-star steps (Kiveris et al., 2014). These turn each component
    into a star around its lowest code in a number of iterations logarithmic in the longest path.
    """
    network_keys = ["carrier", "flight_month"]
    airport = col("airport")
    neighbour = col("neighbour")
    lowest = col("lowest")
    airport_window = Window.partitionBy("airport", *network_keys)
    monthly_edges = _build_monthly_edges(flights, ["carrier"])
    partition_by_network = make_key_partitioner(monthly_edges, network_keys)

    def apply_star_steps(edges: DataFrame, changed: SizedTable) -> DataFrame:
        neighbourhood_min = least(airport, F.min(neighbour).over(airport_window))
        # In a converged star, every airport but the centre has the centre as its only neighbour.
        not_converged = (neighbourhood_min < airport) & (
            count("*").over(airport_window) > 1
        )
        large_star = (
            symmetrize_edges(partition_by_network(edges), "airport", "neighbour")
            .withColumns({"lowest": neighbourhood_min, "changed": not_converged})
            .filter(neighbour > airport)
            .select(
                *network_keys,
                neighbour.alias("airport"),
                lowest.alias("neighbour"),
                "changed",
            )
        )
        small_star = large_star.withColumn(
            "lowest", F.min(neighbour).over(airport_window)
        ).select(
            *network_keys,
            when(neighbour == lowest, airport).otherwise(neighbour).alias("airport"),
            lowest.alias("neighbour"),
            (col("changed") | (neighbour != lowest)).alias("changed"),
        )
        return small_star.groupBy(*network_keys, "airport", "neighbour").agg(
            F.max("changed").alias("changed")
        )

    assignments = iterate_until_converged(
        monthly_edges.withColumn("changed", lit(True)), apply_star_steps
    ).select(
        *network_keys,
        explode(array(airport, neighbour)).alias("airport"),
        neighbour.alias("component"),
    )
    component_size = count("*").over(Window.partitionBy(*network_keys, "component"))
    return assignments.distinct().withColumn("component_size", component_size)


def airport_core_numbers(flights: DataFrame) -> DataFrame:
    """Return the degree (``neighbours``) and k-core number of each airport per month.

    An airport's core number is the largest h such that h of its neighbours have a core number of
    at least h. Repeatedly applying this h-index rule to upper bounds converges to the exact values
    (Montresor et al., 2013). Bounds are stored on the edges, so a step needs one window and no join.
    """
    monthly_edges = symmetrize_edges(
        _build_monthly_edges(flights), "airport", "neighbour"
    )
    partition_by_month = make_key_partitioner(monthly_edges, ["flight_month"])
    rank_window = Window.partitionBy("airport", "flight_month").orderBy(desc("theirs"))
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    support = least(row_number().over(rank_window), "theirs")
    h_index = F.max("support").over(full_window)
    message_cols = [
        "flight_month",
        col("neighbour").alias("airport"),
        col("airport").alias("neighbour"),
        col("theirs").alias("own"),
        col("bound").alias("theirs"),
        (col("bound") < col("own")).alias("changed"),
    ]

    def tighten_bounds(edges: DataFrame, changed: SizedTable) -> DataFrame:
        edges = partition_by_month(edges)
        for _ in range(_CORE_STEPS_PER_PASS):
            with_bounds = edges.withColumn("support", support).withColumn(
                "bound", h_index
            )
            edges = with_bounds.select(*message_cols)
        return edges

    initial_bound = lit(2**62)
    edges = monthly_edges.withColumns(
        {"own": initial_bound, "theirs": initial_bound, "changed": lit(True)}
    )
    return (
        iterate_until_converged(edges, tighten_bounds)
        .groupBy("flight_month", "airport")
        .agg(count("*").alias("neighbours"), F.max("own").alias("core_number"))
    )
