"""Passenger impact of delays and cancellations: missed connections and rebookings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    desc,
    floor,
    inline,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from flightlens.functions import schedule
from flightlens.functions.predicates import is_cancelled, all_not_null
from flightlens.operators.ranges import (
    SumFrame,
    count_lower_in_range,
    add_range_window_columns,
)
from flightlens.operators.sequences import order_within_groups
from flightlens.storage.workspace import checkpoint, spool

_HUB_CARRIER = ("hub", "carrier")


def _count_hub_movements(flights: DataFrame) -> DataFrame:
    """Count flights by hub, carrier, direction, and scheduled ``minute`` and ``delay`` at the hub."""

    def build_movement(
        hub_column: str, inbound: bool, minute: Column, delay: Column
    ) -> Column:
        return struct(
            col(hub_column).alias("hub"),
            lit(inbound).alias("inbound"),
            minute.alias("minute"),
            delay.alias("delay"),
        )

    dep_minute = col("leaves")
    duration = col("block_minutes")
    arrival = build_movement(
        "dest", True, dep_minute + duration, when(duration > 0, col("leg_delay"))
    )
    departure = build_movement("origin", False, dep_minute, col("dep_delay"))
    return (
        flights.filter(
            all_not_null("carrier", "origin", "dest") & schedule.is_scheduled()
        )
        .withColumn("leaves", schedule.departure_minute())
        .select("carrier", inline(array(arrival, departure)))
        .filter(all_not_null("delay"))
        .groupBy(*_HUB_CARRIER, "inbound", "minute", "delay")
        .agg(count("*").alias("weight"))
    )


def missed_connections(
    flights: DataFrame,
    min_gap: int = 45,
    max_gap: int = 180,
    transfer_minutes: int = 30,
) -> DataFrame:
    """Count scheduled connections and those missed due to delays, per hub and carrier.

    A connection is an arrival and a departure on the same carrier, scheduled ``min_gap`` to
    ``max_gap`` minutes apart. It is missed if the actual gap is less than ``transfer_minutes``.
    Both counts are exact and are computed from running sums rather than a self-join of flights.
    """
    inbound = col("inbound")
    minute = col("minute")
    # For arrivals, the time passengers are ready to board; for departures, the actual departure time.
    effective_minute = (
        minute + col("delay") + when(inbound, transfer_minutes).otherwise(0)
    )
    movements = _count_hub_movements(flights).withColumns(
        {"value": effective_minute, "leaving": when(~inbound, col("weight"))}
    )

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        feeder_window = window.rangeBetween(Window.unboundedPreceding, -min_gap)
        return {
            "onward": SumFrame("leaving", min_gap, max_gap).total(window),
            "last_ready": F.max(when(inbound, col("value"))).over(feeder_window),
        }

    # Prune arrivals with no connection and departures that leave after all passengers are ready.
    is_candidate = when(inbound, col("onward") > 0).otherwise(
        col("value") < col("last_ready")
    )
    windowed = add_range_window_columns(
        movements, _HUB_CARRIER, "minute", (max_gap, max_gap), build_window_columns
    )
    with spool(
        windowed.filter(is_candidate).drop("leaving", "last_ready"), "hub-movements"
    ) as candidates:
        return checkpoint(_count_missed_connections(candidates, min_gap, max_gap))


def _count_missed_connections(
    movements: DataFrame, min_gap: int, max_gap: int
) -> DataFrame:
    inbound = col("inbound")
    minute = col("minute")
    arrivals = movements.filter(inbound)
    departures = movements.filter(~inbound)

    # Departures scheduled after this bound cannot be missed, so most arrivals get an empty range.
    last_at_risk_minute = floor(
        col("value") - (departures.agg(F.min("delay")).first()[0] or 0)
    )
    range_bounds = {
        "first": minute + min_gap,
        "last": least(minute + max_gap, last_at_risk_minute),
    }
    missed_counts = count_lower_in_range(
        departures.withColumn("position", minute),
        arrivals.withColumns(range_bounds),
        _HUB_CARRIER,
        longest_range=max_gap - min_gap + 1,
    )
    scheduled_counts = arrivals.groupBy(*_HUB_CARRIER).agg(
        F.sum(col("weight") * col("onward")).alias("connections")
    )
    missed = zeroifnull("pairs")
    return scheduled_counts.join(
        missed_counts.hint("merge"), list(_HUB_CARRIER), "left"
    ).select(
        *_HUB_CARRIER,
        "connections",
        missed.alias("missed"),
        (missed / col("connections")).alias("missed_share"),
    )


def rebook_cancelled_flights(flights: DataFrame) -> DataFrame:
    """Find the next operated flight on the same route, and the wait time, for each cancellation.

    This as-of join is implemented as a single reverse scan of each route's timeline. Operated
    flights are deduplicated to one per minute, which keeps even the busiest route's timeline small.
    """
    route_keys = ["origin", "dest"]
    timeline = (
        flights.filter(all_not_null(*route_keys) & schedule.is_scheduled())
        .filter(is_cancelled() | all_not_null("arr_delay"))
        .groupBy(
            *route_keys,
            schedule.departure_minute().alias("minute"),
            when(is_cancelled(), col("flight_id")).alias("cancelled_id"),
        )
        .agg(F.min("flight_id").alias("flight_id"))
    )
    operated_flight = when(col("cancelled_id").isNull(), struct("minute", "flight_id"))
    # Sort cancelled flights first within a minute so they only match strictly later departures.
    reverse_order = [desc("minute"), asc_nulls_last("cancelled_id")]
    with spool(timeline, "route-timelines") as materialized:
        scanned = order_within_groups(
            materialized, route_keys, reverse_order
        ).look_back(latest={"next": operated_flight})
        return checkpoint(
            scanned.rows.filter(all_not_null("cancelled_id")).select(
                "flight_id",
                col("next.flight_id").alias("next_flight_id"),
                (col("next.minute") - col("minute")).alias("wait_minutes"),
            )
        )
