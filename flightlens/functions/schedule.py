"""Column expressions for clock times and scheduled departures.

Instants are represented as epoch minutes: whole minutes since 1970-01-01 00:00 UTC. Integer
arithmetic keeps them independent of the session time zone and of daylight saving time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    substring,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_seconds,
)

from flightlens.functions.numbers import floor_div

MINUTES_PER_DAY = 1440

_CLOCK_TIME_PATTERN = r"\A(?:(?:[01]\d|2[0-3])[0-5]\d|2400)\z"


def is_clock_time(text: Column) -> Column:
    """Check whether a string is ``HHmm`` from 0000 to 2359, or 2400 for the end of the day."""
    return text.rlike(_CLOCK_TIME_PATTERN)


def is_scheduled() -> Column:
    """Check whether a flight has both a date and a valid departure time."""
    return col("flight_date").isNotNull() & is_clock_time(col("dep_time"))


def departure_hour() -> Column:
    """Extract the hour from a valid ``dep_time``, from 0 to 24."""
    return substring("dep_time", 1, 2).try_cast("int")


def departure_minute_of_day() -> Column:
    """Convert a valid ``dep_time`` to minutes since midnight, from 0 to 1440."""
    return departure_hour() * 60 + substring("dep_time", 3, 2).try_cast("long")


def departure_minute() -> Column:
    """Return the scheduled departure in epoch minutes; see :func:`is_scheduled`."""
    return (
        unix_date("flight_date").cast("long") * MINUTES_PER_DAY
        + departure_minute_of_day()
    )


def minute_to_timestamp(epoch_minute: Column) -> Column:
    """Convert epoch minutes to a timestamp."""
    return timestamp_seconds(epoch_minute * 60)


def minute_to_date(epoch_minute: Column) -> Column:
    """Convert epoch minutes to a UTC date."""
    return date_from_unix_date(floor_div(epoch_minute, MINUTES_PER_DAY).cast("int"))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return minute_to_date(floor_div(unix_seconds(timestamp), 60))


def flight_month() -> Column:
    """Truncate ``flight_date`` to the first day of its month."""
    return trunc("flight_date", "month").alias("flight_month")
