"""Best one-stop itineraries per origin, hub, destination and start date.

Each join produces its output rows directly from pre-aggregated legs; see
:mod:`flightlens.analytics.legs`. Ranking never requires enumerating all flight pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    avg,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    desc,
    lit,
    lpad,
)

from flightlens.analytics.legs import (
    CONNECTION_KEYS,
    CUTOFF_HOUR,
    LAYOVER_DAYS,
    LEG_GROUP_KEYS,
    select_best_legs,
    first_legs,
    prepare_legs,
    value_by_leg,
    second_legs,
)
from flightlens.functions.keys import prepend_key_hash
from flightlens.operators.joins import join_expanding
from flightlens.operators.ranking import (
    TiePolicy,
    first_n_per_group,
    should_collapse_ties,
    row_number_in_group,
)

TRIP_KEYS = ("origin", "hub", "dest", "leg1_date")


def exclude_round_trips(trips: DataFrame) -> DataFrame:
    """Drop trips whose destination is the same as their origin."""
    return trips.filter(col("origin") != col("dest"))


def _with_unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _join_best_legs(legs: DataFrame) -> DataFrame:
    best_legs = select_best_legs(legs)
    return join_expanding(
        first_legs(best_legs, leg1_time="dep_time", leg1_flights="flights"),
        second_legs(
            best_legs, leg2_time="dep_time", delay="delay", leg2_flights="flights"
        ),
        CONNECTION_KEYS,
    )


def _top_n_legs(legs: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` best flights of each leg, partitioned by hub and trip start date."""
    delay = value_by_leg(lit(0.0), col("leg_delay")).alias("delay")
    projected = legs.select(
        *LEG_GROUP_KEYS, delay, col("dep_time").try_cast("int").alias("hhmm")
    )
    top_legs = first_n_per_group(projected, LEG_GROUP_KEYS, ["delay", "hhmm"], n).drop(
        "rank"
    )
    # Downstream tasks buffer each flight twice (to rank and to collect), so double the partitions.
    num_partitions = 2 * int(legs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return top_legs.repartition(num_partitions, *CONNECTION_KEYS)


def _top_n_pairs(legs: DataFrame, n: int) -> DataFrame:
    """Return each trip's top ``n`` pairs by second-leg delay, then first and second departure time.

    Only the ``n`` best flights of each leg can qualify. A pair's rank is derived by counting the
    pairs that sort before it, which only requires each flight's position within its own leg.
    Positions are computed on the join's partitioning, so they do not have to be shuffled.
    """
    score_window = Window.partitionBy(*LEG_GROUP_KEYS).orderBy("merit")
    num_better = F.rank().over(score_window) - 1
    position_columns = {
        "better": num_better,
        "equal": count("*").over(score_window.rangeBetween(0, 0)),
        "equal_ahead": col("rank") - 1 - num_better,
        "all": count("*").over(_with_unbounded_frame(score_window)),
    }
    ranked_legs = (
        _top_n_legs(legs, n)
        .withColumn("merit", value_by_leg(col("hhmm"), col("delay")))
        .withColumn("rank", row_number_in_group(LEG_GROUP_KEYS, ["merit", "hhmm"]))
        .withColumns(position_columns)
        .withColumn("dep_time", lpad(col("hhmm").cast("string"), 4, "0"))
    )
    first_leg_aliases = {f"first_{name}": name for name in position_columns}
    second_leg_aliases = {
        f"second_{name}": name for name in position_columns if name != "all"
    }
    pairs = join_expanding(
        first_legs(ranked_legs, leg1_time="dep_time", **first_leg_aliases),
        second_legs(
            ranked_legs, leg2_time="dep_time", delay="merit", **second_leg_aliases
        ),
        CONNECTION_KEYS,
        colocated=True,
    )
    num_lower_delay = col("second_better") * col("first_all")
    num_earlier_leg1 = col("first_better") * col("second_equal")
    num_earlier_leg2 = col("second_equal_ahead") * col("first_equal")
    rank = (
        num_lower_delay
        + num_earlier_leg1
        + num_earlier_leg2
        + col("first_equal_ahead")
        + 1
    )
    return pairs.withColumn("rank", rank).filter(col("rank") <= n)


def _top_n_pairs_by_distinct_delay(legs: DataFrame, n: int) -> DataFrame:
    """Return each trip's ``n`` lowest distinct delays, each with its latest first and second leg."""
    delay = value_by_leg(lit(0.0), col("leg_delay")).alias("delay")
    latest_legs = legs.groupBy(*LEG_GROUP_KEYS, delay).agg(
        F.max("dep_time").alias("dep_time")
    )
    top_legs = first_n_per_group(latest_legs, LEG_GROUP_KEYS, ["delay"], n)
    return join_expanding(
        first_legs(top_legs, leg1_time="dep_time"),
        second_legs(top_legs, leg2_time="dep_time", delay="delay", rank="rank"),
        CONNECTION_KEYS,
    )


def _select_itinerary_columns(
    pairs: DataFrame, layover_days: int, *extra_columns: str
) -> DataFrame:
    leg2_date = date_add("leg1_date", layover_days).alias("leg2_date")
    return pairs.select(
        *TRIP_KEYS, "leg1_time", leg2_date, "leg2_time", "delay", *extra_columns
    )


def connect_legs(
    flights: DataFrame, layover_days: int = LAYOVER_DAYS, cutoff_hour: int = CUTOFF_HOUR
) -> DataFrame:
    """Return every feasible trip with its best flight pair and its number of flight ``pairs``."""
    trips = _join_best_legs(prepare_legs(flights, layover_days, cutoff_hour))
    trips_with_counts = trips.withColumn(
        "pairs", col("leg1_flights") * col("leg2_flights")
    )
    return _select_itinerary_columns(trips_with_counts, layover_days, "pairs")


def best_two_leg_itineraries(
    flights: DataFrame,
    n: int = 1,
    layover_days: int = LAYOVER_DAYS,
    cutoff_hour: int = CUTOFF_HOUR,
    allow_round_trip: bool = True,
    ties: TiePolicy = "break",
) -> DataFrame:
    """Return each trip's ``n`` flight pairs with the lowest second-leg delay, and their rank.

    The first leg's delay is ignored because the stopover absorbs it. By default, ties are broken
    by the earliest first-leg departure, then the earliest second-leg departure.
    """
    legs = prepare_legs(flights, layover_days, cutoff_hour)
    if should_collapse_ties(ties):
        pairs = _top_n_pairs_by_distinct_delay(legs, n)
    elif n == 1:
        pairs = _join_best_legs(legs).withColumn("rank", lit(1).cast("long"))
    else:
        pairs = _top_n_pairs(legs, n)
    trips = _select_itinerary_columns(pairs, layover_days, "rank")
    return trips if allow_round_trip else exclude_round_trips(trips)


def lowest_total_delay_itineraries(flights: DataFrame) -> DataFrame:
    """Return each trip's flight pair with the lowest total delay across both legs."""
    best_legs = select_best_legs(
        prepare_legs(flights), tiebreak=["flight_id"], score_first_leg=True
    )
    trips = join_expanding(
        first_legs(best_legs, leg1_flight_id="flight_id", leg1_delay="delay"),
        second_legs(best_legs, leg2_flight_id="flight_id", leg2_delay="delay"),
        CONNECTION_KEYS,
    )
    total_delay = col("leg1_delay") + col("leg2_delay")
    return trips.select(
        *TRIP_KEYS, "leg1_flight_id", "leg2_flight_id", total_delay.alias("total_delay")
    )


def single_carrier_trips(flights: DataFrame) -> DataFrame:
    """Return each trip's best single-carrier pair and its ``extra_delay`` over the overall best."""
    leg_window = Window.partitionBy(*prepend_key_hash(*LEG_GROUP_KEYS)).orderBy(
        "delay", "carrier"
    )
    full_window = _with_unbounded_frame(leg_window)
    preceding_window = leg_window.rowsBetween(Window.unboundedPreceding, -1)
    # Each list contains a carrier at most once.
    carrier_legs = select_best_legs(prepare_legs(flights), by=["carrier"]).withColumns(
        {
            "carriers": collect_list("carrier").over(full_window),
            "better_carriers": collect_list("carrier").over(preceding_window),
            "extra_delay": col("delay") - F.min("delay").over(full_window),
        }
    )
    trips = join_expanding(
        first_legs(carrier_legs, leg1_time="dep_time", leg1_carriers="carriers"),
        second_legs(
            carrier_legs,
            leg2_time="dep_time",
            delay="delay",
            extra_delay="extra_delay",
            better_on_leg2="better_carriers",
        ),
        [*CONNECTION_KEYS, "carrier"],
    )
    best_trips = trips.filter(~arrays_overlap("leg1_carriers", "better_on_leg2"))
    return best_trips.select(
        *TRIP_KEYS, "carrier", "leg1_time", "leg2_time", "delay", "extra_delay"
    )


def best_stopover_hubs(flights: DataFrame, n: int = 3) -> DataFrame:
    """Return the ``n`` best hubs per origin and destination, by mean delay of daily best trips."""
    hub_stats = (
        _join_best_legs(prepare_legs(flights))
        .groupBy("origin", "dest", "hub")
        .agg(count("*").alias("days"), avg("delay").alias("mean_delay"))
    )
    return first_n_per_group(
        hub_stats, ["origin", "dest"], ["mean_delay", desc("days"), "hub"], n
    )


def hub_connection_counts(flights: DataFrame) -> DataFrame:
    """Count flight pairs and distinct trips per hub and date from leg counts, without a join."""
    inbound = col("inbound")
    outbound = col("outbound")
    spokes = (
        prepare_legs(flights)
        .groupBy(*CONNECTION_KEYS, "airport")
        .agg(
            count_if(col("leg") == 1).alias("inbound"),
            count_if(col("leg") == 2).alias("outbound"),
        )
    )
    counts = spokes.groupBy(*CONNECTION_KEYS).agg(
        F.sum(inbound).alias("first_legs"),
        F.sum(outbound).alias("second_legs"),
        (F.sum(inbound) * F.sum(outbound)).alias("pairs"),
        F.sum(inbound * outbound).alias("round_trip_pairs"),
        (count_if(inbound > 0) * count_if(outbound > 0)).alias("itineraries"),
    )
    return counts.filter(col("pairs") > 0)
