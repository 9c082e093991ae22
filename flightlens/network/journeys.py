"""Time-dependent path searches over the timetable, where each leg departs after the previous one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    collect_set,
    count,
    date_add,
    explode,
    lit,
    struct,
    trunc,
    when,
)

from flightlens.analytics.legs import LAYOVER_DAYS
from flightlens.functions import schedule
from flightlens.functions.keys import prepend_key_hash
from flightlens.functions.predicates import has_distinct_endpoints, all_not_null
from flightlens.functions.schedule import MINUTES_PER_DAY
from flightlens.network.routes import get_busiest_origin
from flightlens.operators.iteration import iterate_until_converged
from flightlens.operators.joins import SizedTable, measure
from flightlens.storage.workspace import checkpoint, temporary_scratch_path


def _departure_week() -> Column:
    return trunc("leaves_on", "week").alias("week")


def _build_timetable(flights: DataFrame, path: str) -> DataFrame:
    """Return the flight count and earliest arrival per route and departure time.

    ``leaves`` and ``lands`` are minutes since 00:00 on ``leaves_on``, which is the day after
    ``flight_date`` for 2400 departures. The table is written to ``path``, partitioned by the
    ``week`` of ``leaves_on``.
    """
    departure_date = schedule.minute_to_date(schedule.departure_minute()).alias(
        "leaves_on"
    )
    minute_of_day = schedule.departure_minute_of_day() % MINUTES_PER_DAY
    departures = (
        flights.filter(
            has_distinct_endpoints()
            & schedule.is_scheduled()
            & (col("block_minutes") > 0)
        )
        .groupBy(
            "origin",
            "dest",
            "flight_date",
            departure_date,
            minute_of_day.alias("leaves"),
        )
        .agg(
            F.min(minute_of_day + col("block_minutes")).alias("lands"),
            count("*").alias("flights"),
        )
        .select("*", _departure_week())
    )
    departures.hint("rebalance", "week").write.partitionBy("week").parquet(path)
    return flights.sparkSession.read.schema(departures.schema).parquet(path)


def _expand_arrivals(
    timetable: DataFrame, arrivals: SizedTable, days: int, connection_minutes: int
) -> DataFrame:
    """Return the arrivals reachable from ``arrivals`` with one more flight.

    Each arrival is joined to its airport's departures on the remaining days. Only the matching week
    partitions are read, so late iterations with a small frontier scan little of the timetable.
    """
    elapsed_minutes = col("day") * MINUTES_PER_DAY
    frontier = measure(
        arrivals.df.withColumn("day", explode(lit(list(range(days)))))
        .select(
            "start_date",
            col("airport").alias("origin"),
            date_add("start_date", "day").alias("leaves_on"),
            elapsed_minutes.alias("elapsed"),
            (col("arrival_minutes") + connection_minutes - elapsed_minutes).alias(
                "ready"
            ),
        )
        .filter(col("ready") < MINUTES_PER_DAY)
    )
    weeks = frontier.df.agg(collect_set(_departure_week())).first()[0]
    arrival_minutes = col("elapsed") + col("lands")
    return (
        timetable.filter(col("week").isin(weeks))
        .join(frontier.join_side, ["origin", "leaves_on"])
        .filter(
            (col("leaves") >= col("ready"))
            & (arrival_minutes <= days * MINUTES_PER_DAY)
        )
        .select("start_date", "dest", arrival_minutes, lit(True))
    )


def earliest_arrivals(
    flights: DataFrame, days: int = 3, connection_minutes: int = 45
) -> DataFrame:
    """Return the earliest arrival at other airports from the busiest one, per start date.

    Arrivals are in minutes since 00:00 on the start date. Journeys may have any number of
    connections but must arrive within ``days``. All start dates are searched together, and each
    iteration extends only the journeys that improved in the previous one.
    """
    with temporary_scratch_path(flights.sparkSession, "timetable") as path:
        return _search(_build_timetable(flights, path), days, connection_minutes)


def _search(timetable: DataFrame, days: int, connection_minutes: int) -> DataFrame:
    busiest_origin = get_busiest_origin(timetable).first()
    source = busiest_origin.airport if busiest_origin else None
    earliest = F.min("arrival_minutes")
    previous_earliest = F.min(when(~col("changed"), col("arrival_minutes")))

    def relax_arrivals(arrivals: DataFrame, changed: SizedTable) -> DataFrame:
        return (
            arrivals.withColumn("changed", lit(False))
            .union(_expand_arrivals(timetable, changed, days, connection_minutes))
            .groupBy("start_date", "airport")
            .agg(
                earliest.alias("arrival_minutes"),
                (~earliest.eqNullSafe(previous_earliest)).alias("changed"),
            )
        )

    # Offset the initial arrival by the connection time so that the first leg can depart at 00:00.
    initial_arrivals = timetable.filter(col("origin") == source).select(
        col("flight_date").alias("start_date"),
        col("origin").alias("airport"),
        lit(-connection_minutes).cast("long").alias("arrival_minutes"),
        lit(True).alias("changed"),
    )
    return iterate_until_converged(
        checkpoint(initial_arrivals.distinct()), relax_arrivals
    ).filter(col("airport") != source)


def multi_city_tours(
    flights: DataFrame, max_legs: int = 5, layover_days: int = LAYOVER_DAYS
) -> DataFrame:
    """Return the minimum-delay tour and its stops per origin, date and length (2 to ``max_legs``).

    The best tour is one flight followed by the best shorter tour from its destination. Tours are
    therefore built backwards by dynamic programming, keeping one per airport, date and length.
    """
    if max_legs < 2:
        raise ValueError(f"a tour has at least 2 legs, not {max_legs}")
    legs = checkpoint(
        flights.filter(
            has_distinct_endpoints() & all_not_null("flight_date", "leg_delay")
        )
        .groupBy("origin", col("flight_date").alias("start_date"), "dest")
        .agg(F.min("leg_delay").alias("delay"))
        .withColumn("onward_date", date_add("start_date", layover_days))
    )

    def select_best_tours(candidates: DataFrame) -> DataFrame:
        best = F.min(
            struct((col("delay") + col("onward_delay")).alias("delay"), "onward")
        )
        tours = candidates.groupBy(*prepend_key_hash("origin", "start_date")).agg(
            best["delay"].alias("total_delay"),
            array_prepend(best["onward"], col("origin")).alias("stops"),
        )
        return checkpoint(tours.select("origin", "start_date", "total_delay", "stops"))

    tours = select_best_tours(
        legs.withColumns({"onward_delay": lit(0.0), "onward": array("dest")})
    )
    tours_by_length = []
    for num_legs in range(2, max_legs + 1):
        onward_tours = tours.toDF("dest", "onward_date", "onward_delay", "onward")
        tours = select_best_tours(
            legs.join(onward_tours.hint("merge"), ["dest", "onward_date"])
        )
        tours_by_length.append(
            tours.select(
                "origin",
                "start_date",
                lit(num_legs).alias("legs"),
                "total_delay",
                "stops",
            )
        )
    return reduce(DataFrame.union, tours_by_length)
