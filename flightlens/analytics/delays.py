"""Arrival delay analytics: route and carrier rankings, tail percentiles and delay propagation."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    struct,
    when,
)

from flightlens.functions import schedule
from flightlens.functions.predicates import all_not_null
from flightlens.operators.distributions import exact_percentiles, pareto_curve
from flightlens.operators.malformed import drop_malformed
from flightlens.operators.ranking import TiePolicy, bottom_n_per_group, top_n_per_group
from flightlens.operators.sequences import order_within_groups

ROUTE_KEYS = ("origin", "dest")
ROUTE_CARRIER_KEYS = (*ROUTE_KEYS, "carrier")
ROUTE_DELAY_FIELDS = (*ROUTE_CARRIER_KEYS, "arr_delay")

RankOrder = Literal["worst", "best"]
_RANKING_FUNCTIONS = {"worst": top_n_per_group, "best": bottom_n_per_group}


def route_carrier_totals(flights: DataFrame) -> DataFrame:
    """Aggregate ``flights`` and ``delay_minutes`` per route and carrier.

    Unlike means, these totals are additive.
    """
    return (
        drop_malformed(flights, ROUTE_DELAY_FIELDS)
        .groupBy(*ROUTE_CARRIER_KEYS)
        .agg(count("*").alias("flights"), F.sum("arr_delay").alias("delay_minutes"))
    )


def with_mean_delay(totals: DataFrame) -> DataFrame:
    """Add ``mean_arr_delay`` to the output of :func:`route_carrier_totals`."""
    return totals.withColumn("mean_arr_delay", col("delay_minutes") / col("flights"))


def route_carrier_mean_delay(flights: DataFrame) -> DataFrame:
    """Return the flight count and mean arrival delay per directed route and carrier.

    No minimum flight count is applied.
    """
    return with_mean_delay(route_carrier_totals(flights)).drop("delay_minutes")


def route_carriers_by_delay(
    flights: DataFrame,
    n: int = 10,
    order: RankOrder = "worst",
    ties: TiePolicy = "break",
) -> DataFrame:
    """Return the ``n`` carriers with the highest or lowest mean arrival delay on each route."""
    if order not in _RANKING_FUNCTIONS:
        raise ValueError(f"order must be one of {tuple(_RANKING_FUNCTIONS)}: {order!r}")
    mean_delays = route_carrier_mean_delay(flights)
    return _RANKING_FUNCTIONS[order](
        mean_delays, ROUTE_KEYS, "mean_arr_delay", ["carrier"], n, ties
    )


def route_adjusted_carrier_delay(flights: DataFrame) -> DataFrame:
    """Compare each carrier's mean delay with its competitors' on the same routes and months."""
    market_window = Window.partitionBy(*ROUTE_KEYS, "flight_month")
    shared_markets = (
        drop_malformed(flights, [*ROUTE_DELAY_FIELDS, "flight_date"])
        .groupBy(*ROUTE_CARRIER_KEYS, schedule.flight_month())
        .agg(count("*").alias("flown"), F.sum("arr_delay").alias("minutes"))
        .withColumns(
            {
                "rival_flown": F.sum("flown").over(market_window) - col("flown"),
                "rival_minutes": F.sum("minutes").over(market_window) - col("minutes"),
            }
        )
        .filter(col("rival_flown") > 0)
    )
    competitor_mean = col("rival_minutes") / col("rival_flown")
    return shared_markets.groupBy("carrier").agg(
        count("*").alias("markets"),
        F.sum("flown").alias("flights"),
        (F.sum("minutes") / F.sum("flown")).alias("mean_arr_delay"),
        (F.sum(col("flown") * competitor_mean) / F.sum("flown")).alias(
            "rival_mean_delay"
        ),
    )


def carrier_head_to_head(flights: DataFrame) -> DataFrame:
    """For each pair of carriers, count the shared routes on which each has the lower mean delay.

    The self-join runs on one row per route and carrier, so it does not grow with flight volume.
    """
    mean_delays = route_carrier_mean_delay(flights)

    def select_join_side(alias: str) -> DataFrame:
        return mean_delays.select(
            *ROUTE_KEYS,
            col("carrier").alias(f"carrier_{alias}"),
            col("mean_arr_delay").alias(alias),
        )

    return (
        select_join_side("a")
        .join(select_join_side("b").hint("merge"), list(ROUTE_KEYS))
        .filter(col("carrier_a") < col("carrier_b"))
        .groupBy("carrier_a", "carrier_b")
        .agg(
            count("*").alias("shared_routes"),
            count_if(col("a") < col("b")).alias("a_wins"),
            count_if(col("b") < col("a")).alias("b_wins"),
            count_if(col("a") == col("b")).alias("draws"),
        )
    )


def route_delay_percentiles(flights: DataFrame) -> DataFrame:
    """Compute the exact p50, p90, p99 and maximum arrival delay per route and carrier."""
    valid_flights = drop_malformed(flights, ROUTE_DELAY_FIELDS)
    percentiles = exact_percentiles(
        valid_flights, ROUTE_CARRIER_KEYS, "arr_delay", [50, 90, 99, 100]
    )
    return percentiles.withColumnsRenamed({"rows": "flights", "p100": "max_delay"})


def delay_minutes_pareto(flights: DataFrame) -> DataFrame:
    """Compute the share of total delay minutes caused by the worst 1%, 2%, ... of late flights."""
    curve = pareto_curve(flights.filter(col("arr_delay") > 0), "arr_delay")
    return curve.withColumnsRenamed(
        {
            "head_items": "head_flights",
            "head_total": "head_minutes",
            "lowest_score": "smallest_delay",
        }
    )


def trace_propagated_delays(flights: DataFrame) -> DataFrame:
    """Trace each inherited delay back to its root flight on the same aircraft and date.

    A flight inherits delay if it departed late from the airport where the aircraft's previous
    flight arrived late. A placeholder tail number can produce a heavily skewed aircraft-day group,
    which :func:`order_within_groups` then splits.
    """
    aircraft_day_keys = ["tail_number", "flight_date"]
    legs = flights.filter(all_not_null("tail_number") & schedule.is_scheduled()).select(
        *aircraft_day_keys,
        "dep_time",
        "flight_id",
        *ROUTE_KEYS,
        "dep_delay",
        "arr_delay",
    )
    inherits_delay = coalesce(
        (col("dep_delay") > 0)
        & (col("previous.arr_delay") > 0)
        & (col("previous.dest") == col("origin")),
        lit(False),
    )
    ordered_legs = (
        order_within_groups(
            legs.distinct(), aircraft_day_keys, ["dep_time", "flight_id"], census=legs
        )
        .look_back(
            totals={"step": lit(1)}, latest={"previous": struct("dest", "arr_delay")}
        )
        .look_back(latest={"root": when(~inherits_delay, struct("flight_id", "step"))})
    )
    return ordered_legs.rows.filter(inherits_delay).select(
        "flight_id",
        col("root.flight_id").alias("root_flight_id"),
        (col("step") - col("root.step")).alias("depth"),
        least("dep_delay", "previous.arr_delay").alias("inherited_minutes"),
    )
