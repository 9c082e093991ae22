"""On-time counts and rates by carrier and airport. On time means a delay of exactly zero."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    desc_nulls_last,
    grouping_id,
    sort_array,
    struct,
    try_divide,
    unix_date,
    weekday,
    zeroifnull,
)

from flightlens.analytics.traffic import explode_flight_endpoints
from flightlens.functions import schedule
from flightlens.functions.predicates import is_fully_on_time, left_on_time, all_not_null
from flightlens.operators.malformed import OnMalformed, count_matches
from flightlens.operators.ranges import SumFrame, sessionize_intervals, add_sliding_sums
from flightlens.operators.ranking import (
    TiePolicy,
    add_row_numbers,
    row_number_in_group,
    top_n,
    top_n_per_group,
)
from flightlens.storage.workspace import checkpoint


def filter_ontime(flights: DataFrame) -> DataFrame:
    """Return flights that both departed and arrived on time."""
    return flights.filter(is_fully_on_time())


def filter_ontime_departure(flights: DataFrame) -> DataFrame:
    """Return flights that departed on time, regardless of arrival delay."""
    return flights.filter(left_on_time())


def carrier_ontime_counts(
    flights: DataFrame, on_malformed: OnMalformed = "drop"
) -> DataFrame:
    """Count fully on-time flights per carrier."""
    required_cols = ["carrier", "dep_delay", "arr_delay"]
    return count_matches(
        flights,
        ["carrier"],
        is_fully_on_time(),
        required_cols,
        "ontime_flights",
        on_malformed,
    )


def _count_ontime_departures(
    flights: DataFrame, group_col: str, on_malformed: OnMalformed
) -> DataFrame:
    keys = ["origin", group_col]
    return count_matches(
        flights,
        keys,
        left_on_time(),
        [*keys, "dep_delay"],
        "ontime_departures",
        on_malformed,
    )


def origin_carrier_counts(
    flights: DataFrame, on_malformed: OnMalformed = "drop"
) -> DataFrame:
    """Count on-time departures per origin and carrier."""
    return _count_ontime_departures(flights, "carrier", on_malformed)


def origin_destination_counts(
    flights: DataFrame, on_malformed: OnMalformed = "drop"
) -> DataFrame:
    """Count on-time departures per directed route."""
    return _count_ontime_departures(flights, "dest", on_malformed)


def top_ontime_carriers(
    flights: DataFrame,
    n: int = 10,
    ties: TiePolicy = "break",
    on_malformed: OnMalformed = "drop",
) -> DataFrame:
    """Return the top ``n`` carriers by number of fully on-time flights, not by on-time rate."""
    counts = carrier_ontime_counts(flights, on_malformed)
    return top_n(counts, "ontime_flights", ["carrier"], n, ties)


def top_carriers_by_origin(
    flights: DataFrame,
    n: int = 10,
    ties: TiePolicy = "break",
    on_malformed: OnMalformed = "drop",
) -> DataFrame:
    """Return the top ``n`` carriers per origin by number of on-time departures."""
    counts = origin_carrier_counts(flights, on_malformed)
    return top_n_per_group(
        counts, ["origin"], "ontime_departures", ["carrier"], n, ties
    )


def top_destinations_by_origin(
    flights: DataFrame,
    n: int = 10,
    ties: TiePolicy = "break",
    on_malformed: OnMalformed = "drop",
) -> DataFrame:
    """Return the top ``n`` destinations per origin by number of on-time departures."""
    counts = origin_destination_counts(flights, on_malformed)
    return top_n_per_group(counts, ["origin"], "ontime_departures", ["dest"], n, ties)


def carrier_scorecard(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Rank all carriers by on-time count and by on-time rate; the count favours large carriers."""
    carrier_stats = (
        flights.filter(all_not_null("carrier"))
        .groupBy("carrier")
        .agg(
            count("*").alias("flights"),
            count_if(all_not_null("dep_delay", "arr_delay")).alias("measured_flights"),
            count_if(is_fully_on_time()).alias("ontime_flights"),
            avg("arr_delay").alias("mean_arr_delay"),
        )
    )
    enriched = carrier_stats.join(carriers, "carrier", "left").select(
        "carrier",
        "carrier_name",
        "flights",
        "measured_flights",
        "ontime_flights",
        try_divide("ontime_flights", "measured_flights").alias("ontime_rate"),
        "mean_arr_delay",
    )
    ranked_by_count = add_row_numbers(
        enriched, [desc("ontime_flights"), "carrier"], "count_rank"
    )
    return add_row_numbers(
        ranked_by_count, [desc_nulls_last("ontime_rate"), "carrier"], "rate_rank"
    )


def airport_profiles(flights: DataFrame, airports: DataFrame, n: int = 10) -> DataFrame:
    """Build a lookup table of each airport's top carriers and destinations by on-time departures.

    Includes every airport that appears in either ``flights`` or ``airports``.
    """
    route_carrier_counts = checkpoint(
        flights.groupBy("origin", "dest", "carrier").agg(
            count("*").alias("flights"), count_if(left_on_time()).alias("ontime")
        )
    )

    def collect_top_n(group_col: str, output_col: str) -> DataFrame:
        counts = (
            route_carrier_counts.filter(
                all_not_null("origin", group_col) & (col("ontime") > 0)
            )
            .groupBy(col("origin").alias("airport"), group_col)
            .agg(F.sum("ontime").alias("ontime"))
        )
        ranked = top_n_per_group(counts, ["airport"], "ontime", [group_col], n)
        sorted_by_rank = sort_array(collect_list(struct("rank", group_col)))
        return ranked.groupBy("airport").agg(
            sorted_by_rank[group_col].alias(output_col)
        )

    movements = explode_flight_endpoints(route_carrier_counts, ["flights"]).groupBy(
        "airport"
    )
    empty_array = array().cast("array<string>")
    return (
        movements.agg(F.sum("flights").alias("movements"))
        .join(collect_top_n("carrier", "top_carriers"), "airport", "left")
        .join(collect_top_n("dest", "top_destinations"), "airport", "left")
        .join(airports, "airport", "full")
        .select(
            "airport",
            "city",
            "region_code",
            zeroifnull("movements").alias("movements"),
            coalesce("top_carriers", empty_array).alias("top_carriers"),
            coalesce("top_destinations", empty_array).alias("top_destinations"),
        )
    )


def punctuality_cube(flights: DataFrame) -> DataFrame:
    """Aggregate punctuality by carrier, origin and month, including all subtotals.

    ``level`` is the grouping ID bitmask: 4 if carrier is rolled up, 2 for origin and 1 for month.
    Flights are pre-aggregated at the finest grain so the cube does not expand them eightfold.
    """
    pre_aggregated = (
        flights.filter(
            all_not_null("carrier", "origin", "flight_date", "dep_delay", "arr_delay")
        )
        .groupBy("carrier", "origin", schedule.flight_month())
        .agg(
            count("*").alias("flown"),
            count_if(is_fully_on_time()).alias("ontime"),
            F.sum("arr_delay").alias("minutes"),
        )
    )
    dimensions = ["carrier", "origin", "flight_month"]
    cube = pre_aggregated.cube(*dimensions).agg(
        grouping_id().cast("int").alias("level"),
        F.sum("flown").alias("flights"),
        F.sum("ontime").alias("ontime_flights"),
        (F.sum("minutes") / F.sum("flown")).alias("mean_arr_delay"),
    )
    return cube.select(
        "level", *dimensions, "flights", "ontime_flights", "mean_arr_delay"
    )


def punctuality_by_weekday_hour(flights: DataFrame) -> DataFrame:
    """Rank each origin's (weekday, hour) slots by on-time rate; weekday 1 is Monday."""
    dep_minute = schedule.departure_minute()
    slot_stats = (
        flights.filter(all_not_null("origin", "dep_delay") & schedule.is_scheduled())
        .groupBy(
            "origin",
            (weekday(schedule.minute_to_date(dep_minute)) + 1).alias("weekday"),
            (schedule.departure_hour() % 24).alias("dep_hour"),
        )
        .agg(
            count("*").alias("departures"),
            count_if(left_on_time()).alias("ontime_departures"),
            avg("dep_delay").alias("mean_dep_delay"),
        )
    )
    ontime_rate = col("ontime_departures") / col("departures")
    order_by = [ontime_rate.desc(), desc("departures"), "weekday", "dep_hour"]
    return slot_stats.withColumn("rank", row_number_in_group(["origin"], order_by))


def rolling_airport_punctuality(flights: DataFrame) -> DataFrame:
    """Compute the trailing and previous 7-day on-time rates per origin and day."""
    daily_counts = (
        flights.filter(all_not_null("origin", "flight_date", "dep_delay"))
        .groupBy("origin", "flight_date")
        .agg(count("*").alias("departures"), count_if(left_on_time()).alias("ontime"))
        .withColumn("day", unix_date("flight_date"))
    )
    frames = {
        "week_departures": SumFrame("departures", -6, 0),
        "week_ontime": SumFrame("ontime", -6, 0),
        "earlier_departures": SumFrame("departures", -13, -7),
        "earlier_ontime": SumFrame("ontime", -13, -7),
    }
    return add_sliding_sums(daily_counts, ["origin"], "day", frames).select(
        "origin",
        "flight_date",
        "departures",
        "week_departures",
        (col("week_ontime") / col("week_departures")).alias("week_ontime_rate"),
        try_divide("earlier_ontime", "earlier_departures").alias("previous_week_rate"),
    )


def find_disruption_streaks(flights: DataFrame, min_days: int = 2) -> DataFrame:
    """Find consecutive days on which most of an airport's departures were late or cancelled."""
    is_disrupted = col("dep_delay").isNull() | (col("dep_delay") > 0)
    disrupted_days = (
        flights.filter(all_not_null("origin", "flight_date"))
        .groupBy("origin", "flight_date")
        .agg(count("*").alias("departures"), count_if(is_disrupted).alias("disrupted"))
        .filter(2 * col("disrupted") > col("departures"))
        .withColumn("day", unix_date("flight_date"))
    )
    streaks = (
        sessionize_intervals(disrupted_days, ["origin"], "day", "day", max_gap=1)
        .groupBy("origin", "run")
        .agg(
            F.min("flight_date").alias("first_date"),
            F.max("flight_date").alias("last_date"),
            count("*").alias("days"),
            F.sum("departures").alias("departures"),
            F.sum("disrupted").alias("disrupted"),
        )
    )
    return streaks.filter(col("days") >= min_days).drop("run")
