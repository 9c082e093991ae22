"""Approximate queries based on sketches and samples. Tests verify their error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlens.analytics import estimates
from flightlens.sources.tables import read_flights
from flightlens.storage.workspace import new_scratch_path, materialize_to_parquet


def approx_airport_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct aircraft per origin, monthly and overall, from persisted sketches."""
    sketches = estimates.build_monthly_aircraft_sketches(read_flights(spark, data_dir))
    persisted = materialize_to_parquet(
        sketches, new_scratch_path(spark, "aircraft-sketches")
    )
    return estimates.estimate_distinct_aircraft(persisted)


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of signed arrival delay per carrier and month."""
    return estimates.delay_quantiles(read_flights(spark, data_dir))


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes with at least 0.1% of all flights, using bounded memory."""
    return estimates.find_frequent_routes(read_flights(spark, data_dir))


def approx_trip_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct destinations reachable with a two-day layover per origin and month."""
    return estimates.estimate_reachable_destinations(read_flights(spark, data_dir))


def approx_carrier_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the overlap in (route, month) combinations for each carrier pair."""
    return estimates.estimate_carrier_overlap(read_flights(spark, data_dir))


def sampled_ontime_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each carrier's on-time rate and margin of error from a deterministic 10% sample."""
    return estimates.estimate_ontime_rates(read_flights(spark, data_dir))
