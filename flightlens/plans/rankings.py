"""Queries that apply the generic ranking operators to flight data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlens.operators import ranking
from flightlens.plans.delays import (
    ROUTE_CARRIER_MEAN_DELAY_SQL,
    route_carrier_mean_delay,
)
from flightlens.plans.punctuality import (
    ORIGIN_CARRIER_COUNTS_SQL,
    ORIGIN_DESTINATION_COUNTS_SQL,
    origin_carrier_counts,
    origin_destination_counts,
)
from flightlens.plans.traffic import AIRPORT_TRAFFIC_SQL, airport_traffic

TOP_N_SQL = f"""
SELECT *, row_number() OVER (ORDER BY ontime_departures DESC, origin, dest) AS rank
FROM ({ORIGIN_DESTINATION_COUNTS_SQL}) QUALIFY rank <= 100
"""


def top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 routes with the most on-time departures."""
    counts = origin_destination_counts(spark, data_dir)
    return ranking.top_n(counts, "ontime_departures", ["origin", "dest"], n=100)


TOP_N_PER_GROUP_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY carrier ORDER BY ontime_departures DESC, origin) AS rank
FROM ({ORIGIN_CARRIER_COUNTS_SQL}) QUALIFY rank <= 10
"""


def top_n_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's 10 origins with the most on-time departures."""
    counts = origin_carrier_counts(spark, data_dir)
    return ranking.top_n_per_group(
        counts, ["carrier"], "ontime_departures", ["origin"], n=10
    )


BOTTOM_N_PER_GROUP_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY carrier ORDER BY mean_arr_delay, origin, dest) AS rank
FROM ({ROUTE_CARRIER_MEAN_DELAY_SQL}) QUALIFY rank <= 10
"""


def bottom_n_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's 10 routes with the lowest mean arrival delay."""
    mean_delays = route_carrier_mean_delay(spark, data_dir)
    return ranking.bottom_n_per_group(
        mean_delays, ["carrier"], "mean_arr_delay", ["origin", "dest"], 10
    )


DISTINCT_BY_SCORE_SQL = f"""
SELECT max(airport) AS airport, movements FROM ({AIRPORT_TRAFFIC_SQL}) GROUP BY movements
"""


def distinct_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one airport for each distinct movement count."""
    return ranking.deduplicate_by_score(
        airport_traffic(spark, data_dir), [], "movements", ["airport"]
    )


ORDERED_RESULTS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY movements, airport) AS position FROM ({AIRPORT_TRAFFIC_SQL})
"""


def ordered_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all airports by ascending movement count and add their output position."""
    traffic = airport_traffic(spark, data_dir)
    return ranking.sort_with_position(
        traffic, [], "movements", ["airport"], ascending=True
    )
