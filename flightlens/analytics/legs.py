"""Classify and pre-aggregate the two legs of a one-stop trip.

A trip X -> Y -> Z consists of a morning flight into the hub Y and an afternoon flight out of it
some days later. Any first leg can pair with any second leg, so the number of flight pairs grows
quadratically with traffic. However, every query over the pairs can be evaluated on each leg
independently, so the legs are aggregated to one row per route and day before any join. Downstream
cost then depends on the size of the route network rather than the number of flights.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, lit, struct, when

from flightlens.functions import schedule
from flightlens.functions.keys import prepend_key_hash
from flightlens.operators.joins import JoinSide
from flightlens.operators.malformed import drop_malformed

LEG_FIELDS = ("flight_date", "origin", "dest", "dep_time", "leg_delay")
CONNECTION_KEYS = ("hub", "leg1_date")
# Identifies one direction of a route on one day; "airport" is the non-hub endpoint.
LEG_GROUP_KEYS = (*CONNECTION_KEYS, "leg", "airport")

LAYOVER_DAYS = 2
CUTOFF_HOUR = 12


def classify_legs(flights: DataFrame, cutoff_hour: int = CUTOFF_HOUR) -> DataFrame:
    """Keep valid scheduled flights and add ``leg``: 1 if departing before the cutoff, else 2."""
    valid_flights = drop_malformed(flights, LEG_FIELDS).filter(schedule.is_scheduled())
    return valid_flights.withColumn(
        "leg", when(col("dep_time") < f"{cutoff_hour:02d}00", 1).otherwise(2)
    )


def add_connection_keys(legs: DataFrame, layover_days: int = LAYOVER_DAYS) -> DataFrame:
    """Add ``hub`` and ``leg1_date``, the join keys between first and second legs."""
    return legs.withColumns(
        {
            "hub": value_by_leg(col("dest"), col("origin")),
            "leg1_date": value_by_leg(
                col("flight_date"), date_sub("flight_date", layover_days)
            ),
        }
    )


def value_by_leg(leg1_value: Column, leg2_value: Column) -> Column:
    """Return ``leg1_value`` for first legs and ``leg2_value`` for second legs."""
    return when(col("leg") == 1, leg1_value).otherwise(leg2_value)


def prepare_legs(
    flights: DataFrame, layover_days: int = LAYOVER_DAYS, cutoff_hour: int = CUTOFF_HOUR
) -> DataFrame:
    """Return the valid scheduled flights with all :data:`LEG_GROUP_KEYS` columns added."""
    legs = add_connection_keys(classify_legs(flights, cutoff_hour), layover_days)
    return legs.withColumn("airport", value_by_leg(col("origin"), col("dest")))


def select_best_legs(
    legs: DataFrame,
    by: Sequence[str] = (),
    tiebreak: Sequence[str] = (),
    score_first_leg: bool = False,
) -> DataFrame:
    """Return the best flight and the ``flights`` count per :data:`LEG_GROUP_KEYS` and ``by``.

    The best flight has the lowest ``delay``, then the earliest ``dep_time``, then the lowest
    ``tiebreak``. A first leg's delay is treated as zero unless ``score_first_leg`` is set.
    """
    delay = (
        col("leg_delay")
        if score_first_leg
        else value_by_leg(lit(0.0), col("leg_delay"))
    )
    sort_key = struct(delay.alias("delay"), "dep_time", *tiebreak, "leg")
    best_legs = legs.groupBy(*prepend_key_hash(*LEG_GROUP_KEYS, *by)).agg(
        count("*").alias("flights"), F.min(sort_key).alias("best")
    )
    # Taking "leg" from the aggregate prevents filters on it from being pushed below the shuffle.
    # Both sides of a join then reuse the same exchange, so the flights are scanned only once.
    return best_legs.select(*CONNECTION_KEYS, "airport", *by, "flights", "best.*")


def first_legs(legs: DataFrame, **columns: str) -> JoinSide:
    """Build the first-leg join side, identified by hub, leg1_date and origin.

    Pass additional columns as ``new_name="column"``.
    """
    return _build_join_side(legs, 1, origin="airport", **columns)


def second_legs(legs: DataFrame, **columns: str) -> JoinSide:
    """Build the second-leg join side, identified by hub, leg1_date and dest.

    Pass additional columns as ``new_name="column"``.
    """
    return _build_join_side(legs, 2, dest="airport", **columns)


def _build_join_side(legs: DataFrame, leg: int, /, **columns: str) -> JoinSide:
    aliased_columns = [col(column).alias(name) for name, column in columns.items()]
    return JoinSide(legs, col("leg") == leg, aliased_columns)
