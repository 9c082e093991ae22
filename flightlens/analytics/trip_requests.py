"""Match trip requests to flights. Legs are joined separately to avoid building all itineraries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from flightlens.analytics.itineraries import TRIP_KEYS
from flightlens.analytics.legs import (
    LAYOVER_DAYS,
    LEG_GROUP_KEYS,
    select_best_legs,
    prepare_legs,
)
from flightlens.operators.joins import join_lookup, checkpoint_with_size


def _explode_requested_legs(requests: DataFrame, layovers: Sequence[int]) -> DataFrame:
    """Explode each request into one first-leg row and one second-leg row per layover length."""

    def build_leg_struct(leg: int, airport_col: str, days: int) -> Column:
        return struct(
            lit(leg).alias("leg"),
            col(airport_col).alias("airport"),
            date_add("leg1_date", days).alias("leg1_date"),
            lit(days).alias("layover_days"),
        )

    legs = [
        build_leg_struct(1, "origin", 0),
        *(build_leg_struct(2, "dest", days) for days in layovers),
    ]
    return requests.select("request_id", "hub", inline(array(*legs)))


def _answers(
    requests: DataFrame, flights: DataFrame, layovers: Sequence[int]
) -> DataFrame:
    """Return each request's itinerary count (``choices``) and ``best`` itinerary, null if none."""
    # With a zero-day layover, every leg is keyed by its own flight date.
    best_legs = checkpoint_with_size(
        select_best_legs(prepare_legs(flights, layover_days=0))
    )
    requested_legs = _explode_requested_legs(
        requests.select("request_id", *TRIP_KEYS).distinct(), layovers
    )
    joined = join_lookup(
        requested_legs,
        best_legs,
        LEG_GROUP_KEYS,
        "left",
        ["request_id"],
        census=_explode_requested_legs(requests, layovers),
    )

    def when_leg_matched(leg: int, value: Column) -> Column:
        return when((col("leg") == leg) & col("flights").isNotNull(), value)

    choices = F.sum(when_leg_matched(1, col("flights"))) * F.sum(
        when_leg_matched(2, col("flights"))
    )
    best_second_leg = F.min(
        when_leg_matched(2, struct("delay", "layover_days", "dep_time"))
    )
    best_itinerary = struct(
        best_second_leg["layover_days"].alias("layover_days"),
        F.min(when_leg_matched(1, col("dep_time"))).alias("leg1_time"),
        best_second_leg["dep_time"].alias("leg2_time"),
        best_second_leg["delay"].alias("delay"),
    )
    # Drop unmatched second legs; the first-leg row keeps an unmatched request in the result.
    joined = joined.filter((col("leg") == 1) | col("flights").isNotNull())
    return joined.groupBy("request_id").agg(
        zeroifnull(choices).alias("choices"),
        when(choices > 0, best_itinerary).alias("best"),
    )


def match_trip_requests(
    requests: DataFrame, flights: DataFrame, layover_days: int = LAYOVER_DAYS
) -> DataFrame:
    """Return each request's number of ``choices`` and its best itinerary, or nulls if unmatched."""
    matches = _answers(requests, flights, [layover_days])
    return matches.select("request_id", "choices", "best.*").drop("layover_days")


def find_flexible_layover_trips(
    requests: DataFrame, flights: DataFrame, layovers: Sequence[int] = (1, 2, 3, 4)
) -> DataFrame:
    """Return the best itinerary for each matched request across the given layovers, in days.

    Itineraries are ranked by lowest second-leg delay, then by shortest layover.
    """
    matches = _answers(requests, flights, layovers)
    return matches.filter(col("choices") > 0).select("request_id", "best.*")
