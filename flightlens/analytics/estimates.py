"""Approximate aggregations in bounded memory, using mergeable sketches and sampling."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_or,
    call_function,
    col,
    concat,
    count,
    count_if,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    left,
    length,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    split,
    sqrt,
    substr,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    trunc,
    try_divide,
    when,
    xxhash64,
)

from flightlens.analytics.legs import CONNECTION_KEYS, prepare_legs
from flightlens.functions import schedule
from flightlens.functions.keys import prepend_key_hash
from flightlens.functions.predicates import is_fully_on_time, all_not_null
from flightlens.operators.joins import checkpoint_with_size
from flightlens.operators.ranking import add_row_numbers
from flightlens.session import get_partition_count
from flightlens.storage.workspace import checkpoint

# 2**13 entries per sketch give a standard error of about one percent.
_HLL_LG_CONFIG_K = 13
# Per-task sketches are merged into at most this many, so no single task has to merge them all.
_MAX_SKETCHES = 1024


def _hll_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch, hashing first so empty strings count like any other value."""
    return hll_sketch_agg(xxhash64(column), _HLL_LG_CONFIG_K)


def build_monthly_aircraft_sketches(flights: DataFrame) -> DataFrame:
    """Return the flight count and an aircraft ``sketch`` per origin and ``period`` (``yyyy-MM``)."""
    monthly_sketches = (
        flights.filter(all_not_null("origin", "flight_date", "tail_number"))
        .select("origin", schedule.flight_month(), "tail_number")
        .groupBy(*prepend_key_hash("origin", "flight_month"))
        .agg(count("*").alias("flights"), _hll_sketch("tail_number").alias("sketch"))
    )
    period = date_format("flight_month", "yyyy-MM").alias("period")
    return monthly_sketches.select("origin", period, "flights", "sketch")


def estimate_distinct_aircraft(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ``aircraft`` per month and for the period ``all`` from saved sketches.

    Sketches for the same month from different runs are merged.
    """
    periods = explode(array("period", lit("all")))
    return (
        sketches.withColumn("period", periods)
        .groupBy("origin", "period")
        .agg(
            F.sum("flights").alias("flights"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("aircraft"),
        )
    )


def delay_quantiles(flights: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate the p50, p90 and p99 of signed arrival delay per carrier and month."""
    percents = (50, 90, 99)
    quantiles = percentile_approx(
        "leg_delay", [percent / 100 for percent in percents], math.ceil(1 / rank_error)
    )
    return (
        flights.filter(all_not_null("carrier", "flight_date", "leg_delay"))
        .groupBy("carrier", schedule.flight_month())
        .agg(
            count("*").alias("flights"),
            *[quantiles[i].alias(f"p{percent}") for i, percent in enumerate(percents)],
        )
    )


def find_frequent_routes(flights: DataFrame, share: float = 0.001) -> DataFrame:
    """Return every route with at least ``share`` of all flights, and none below ``share / 2``.

    Frequent-items sketches are built in a single pass and their counts are summed. With
    ``20 / share`` counters the error is below ``share / 4`` of all flights, so the threshold is
    set at ``0.75 * share``.
    """
    # The sketch takes one string per row; prefixing the origin's length prevents key collisions.
    route_key = concat(length("origin").cast("string"), lit(":"), "origin", "dest")
    num_counters = lit(math.ceil(20 / share))
    sketches = checkpoint(
        flights.filter(all_not_null("origin", "dest"))
        .select(
            route_key.alias("route"),
            (spark_partition_id() % _MAX_SKETCHES).alias("sketch"),
        )
        .groupBy("sketch")
        .agg(
            count("*").alias("flights"),
            call_function(
                "approx_top_k", col("route"), num_counters, num_counters
            ).alias("counts"),
        )
    )
    total_flights = sketches.agg(F.sum("flights")).first()[0] or 0
    key_parts = split("item", ":", 2)
    origin_length = key_parts[0].cast("int")
    airport_codes = key_parts[1]
    return (
        sketches.select(inline("counts"))
        .groupBy("item")
        .agg(F.sum("count").alias("estimated_flights"))
        .filter(col("estimated_flights") >= 0.75 * share * total_flights)
        .select(
            left(airport_codes, origin_length).alias("origin"),
            substr(airport_codes, origin_length + 1).alias("dest"),
            "estimated_flights",
            lit(total_flights).cast("long").alias("total_flights"),
        )
    )


def estimate_reachable_destinations(flights: DataFrame) -> DataFrame:
    """Count stopover ``hubs`` and estimate distinct final ``destinations`` per origin and month.

    Each first leg is joined to a single sketch of its hub's onward destinations, which avoids
    producing one row per trip.
    """
    spokes = (
        prepare_legs(flights)
        .groupBy(*CONNECTION_KEYS, "airport")
        .agg(bit_or("leg").alias("legs"))
    )
    has_first_leg, has_second_leg = (col("legs").bitwiseAND(leg) > 0 for leg in (1, 2))
    onward_sketches = (
        spokes.filter(has_second_leg)
        .groupBy(*CONNECTION_KEYS)
        .agg(_hll_sketch("airport").alias("sketch"))
    )
    hub_sketches = (
        spokes.filter(has_first_leg)
        .join(onward_sketches.hint("merge"), list(CONNECTION_KEYS))
        .groupBy(
            col("airport").alias("origin"),
            trunc("leg1_date", "month").alias("flight_month"),
            "hub",
        )
        .agg(hll_union_agg("sketch").alias("sketch"))
    )
    return hub_sketches.groupBy("origin", "flight_month").agg(
        count("*").alias("hubs"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("destinations"),
    )


def estimate_carrier_overlap(flights: DataFrame) -> DataFrame:
    """Estimate the Jaccard similarity of the route-months flown by each pair of carriers.

    Flights are first deduplicated by carrier and market (route-month), which spreads a skewed
    carrier across all tasks, then aggregated into one theta sketch per carrier. The carrier pairs,
    one per output row, are repartitioned as integer ids before the sketches are joined in.
    """
    market_hash = xxhash64("origin", "dest", schedule.flight_month())
    sketches = (
        flights.filter(all_not_null("carrier", "origin", "dest", "flight_date"))
        .select("carrier", market_hash.alias("market"))
        .distinct()
        .groupBy("carrier")
        .agg(theta_sketch_agg("market", _HLL_LG_CONFIG_K).alias("sketch"))
    )
    numbered = add_row_numbers(sketches, ["carrier"], "number")
    checkpointed = checkpoint_with_size(numbered.select("number", "carrier", "sketch"))
    preceding_numbers = explode(sequence(lit(1), col("number") - 1)).alias("number_a")
    carrier_pairs = (
        checkpointed.df.filter(col("number") > 1)
        .select(preceding_numbers, col("number").alias("number_b"))
        .repartition(get_partition_count(flights.sparkSession), "number_a", "number_b")
        .join(
            checkpointed.join_side.toDF("number_b", "carrier_b", "sketch_b"), "number_b"
        )
    )
    intersection_size = theta_sketch_estimate(theta_intersection("sketch", "sketch_b"))
    union_size = theta_sketch_estimate(
        theta_union("sketch", "sketch_b", _HLL_LG_CONFIG_K)
    )
    return carrier_pairs.join(
        checkpointed.join_side, col("number") == col("number_a")
    ).select(
        col("carrier").alias("carrier_a"),
        "carrier_b",
        least(intersection_size / union_size, lit(1.0)).alias("overlap"),
    )


def estimate_ontime_rates(
    flights: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate each carrier's on-time rate from a sample, with a 95% ``margin`` of error.

    Rows are sampled by a hash of ``flight_id``, so the sample is deterministic across reruns and
    task retries.
    """
    uniform_hash = xxhash64("flight_id", lit(seed)) / 2.0**64 + 0.5
    is_sampled = uniform_hash < fraction
    rates = (
        flights.filter(all_not_null("carrier", "dep_delay", "arr_delay"))
        .select("flight_id", "carrier", is_fully_on_time().cast("int").alias("ontime"))
        .distinct()
        .groupBy("carrier")
        .agg(
            count("*").alias("flights"),
            count_if(is_sampled).alias("sampled_flights"),
            avg(when(is_sampled, col("ontime"))).alias("ontime_rate"),
        )
    )
    rate = col("ontime_rate")
    variance = try_divide(rate * (1 - rate), "sampled_flights")
    return rates.withColumn("margin", 1.96 * sqrt(variance))
