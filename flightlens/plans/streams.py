"""Plans that replay a full source table through each streaming job in batches, with restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlens.plans.delays import ROUTE_CARRIER_MEAN_DELAY_SQL
from flightlens.plans.itineraries import BEST_TWO_LEG_ITINERARIES_SQL
from flightlens.plans.punctuality import TOP_CARRIERS_BY_ORIGIN_SQL
from flightlens.plans.shared_sql import PARSED_LINES_SQL, SCHEDULED_FLIGHTS_SQL
from flightlens.plans.traffic import AIRPORT_TRAFFIC_CURVE_SQL
from flightlens.sources.tables import read_table
from flightlens.storage.workspace import new_scratch_path
from flightlens.streaming.bursts import DelayBursts
from flightlens.streaming.itineraries import Itineraries
from flightlens.streaming.leaderboards import (
    AirportLeaderboard,
    OriginCarrierRankings,
    WeeklyCarrierLeaders,
)
from flightlens.streaming.loading import FlightLoader
from flightlens.streaming.once import DistinctFlights, TripLookups
from flightlens.streaming.replay import replay
from flightlens.streaming.totals import HourlyDepartures, RouteCarrierMeans

STREAM_LOAD_FLIGHT_FILES_SQL = f"""
SELECT file_name, count(*) FILTER (fields > 0) AS loaded, count(*) FILTER (fields = 8) AS complete,
       count(*) FILTER (fields = 0) AS quarantined
FROM (SELECT file_name, list_count([flight_date::VARCHAR, carrier, origin, dest, dep_time])
                        + list_count([dep_delay, leg_delay, arr_delay]) AS fields
      FROM {PARSED_LINES_SQL})
GROUP BY file_name
"""


def stream_load_flight_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming loader and return the loaded and quarantined line counts per file."""
    return replay(
        FlightLoader(spark, new_scratch_path(spark, "flight-loader")), data_dir
    )


STREAM_TOP_AIRPORTS_SQL = f"""
SELECT airport, movements, rank FROM ({AIRPORT_TRAFFIC_CURVE_SQL}) WHERE rank <= 1000
"""


def stream_top_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the ranking of the 1000 busiest airports from a stream."""
    return replay(
        AirportLeaderboard(spark, new_scratch_path(spark, "top-airports")), data_dir
    )


STREAM_ORIGIN_CARRIER_RANKINGS_SQL = TOP_CARRIERS_BY_ORIGIN_SQL


def stream_origin_carrier_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the serving table of each origin's top 10 on-time carriers."""
    return replay(
        OriginCarrierRankings(spark, new_scratch_path(spark, "origin-carriers")),
        data_dir,
    )


STREAM_ROUTE_CARRIER_MEANS_SQL = f"""
SELECT airport, destination, carrier, coalesce(mean_arr_delay, avg_delay) AS avg_delay
FROM route_carrier_store
FULL JOIN (SELECT origin AS airport, dest AS destination, * FROM ({ROUTE_CARRIER_MEAN_DELAY_SQL}))
    USING (airport, destination, carrier)
"""


def stream_route_carrier_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert running mean delays from a stream into the route serving table."""
    job = RouteCarrierMeans(spark, new_scratch_path(spark, "route-means"))
    job.table.replace(read_table(spark, data_dir, "route_carrier_store"))
    return replay(job, data_dir)


STREAM_ITINERARIES_SQL = (
    f"SELECT * EXCLUDE (leg2_date) FROM ({BEST_TWO_LEG_ITINERARIES_SQL})"
)


def stream_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best two-day-stopover trip per key, joining legs that may arrive out of order."""
    return replay(Itineraries(spark, new_scratch_path(spark, "itineraries")), data_dir)


STREAM_TRIP_LOOKUPS_SQL = """
SELECT request_id, asked.comp, stored.comp IS NOT NULL AS found, otime, dtime, delay
FROM (SELECT DISTINCT request_id, origin || '/' || hub || '/' || dest || '/' || leg1_date AS comp
      FROM trip_requests) asked
LEFT JOIN itinerary_store stored ON stored.comp = asked.comp
"""


def stream_trip_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up streamed trip requests in the itinerary serving table, one result per request."""
    serving_table = read_table(spark, data_dir, "itinerary_store")
    return replay(
        TripLookups(spark, new_scratch_path(spark, "trip-lookups"), serving_table),
        data_dir,
    )


STREAM_DISTINCT_FLIGHTS_SQL = """
SELECT DISTINCT flight_id, flight_date, carrier, origin, dest, dep_time, dep_delay, arr_delay
FROM flights
"""


def stream_distinct_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream so each flight report appears exactly once, even if redelivered."""
    return replay(
        DistinctFlights(spark, new_scratch_path(spark, "distinct-flights")), data_dir
    )


STREAM_HOURLY_DEPARTURES_SQL = f"""
SELECT origin, to_timestamp(floor(leaves / 60) * 3600) AS hour_start,
       count(*) FILTER (NOT late) AS departures,
       count(*) FILTER (NOT late AND dep_delay = 0) AS ontime_departures,
       count(*) FILTER (late) AS late_reports
FROM (SELECT *, epoch_us(reported_at) > (leaves + 48 * 60) * 60000000 AS late
      FROM {SCHEDULED_FLIGHTS_SQL} WHERE origin IS NOT NULL)
GROUP BY ALL
"""


def stream_hourly_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures per airport and hour, with reports over 48 hours late counted separately."""
    return replay(
        HourlyDepartures(spark, new_scratch_path(spark, "hourly-departures")), data_dir
    )


STREAM_WEEKLY_CARRIER_LEADERS_SQL = """
SELECT window_start, carrier, count(*) AS ontime_flights,
       row_number() OVER (PARTITION BY window_start ORDER BY ontime_flights DESC, carrier) AS rank
FROM (SELECT carrier, flight_date - unnest(range(7))::INTEGER AS window_start FROM flights
      WHERE carrier IS NOT NULL AND flight_date IS NOT NULL AND dep_delay = 0 AND arr_delay = 0)
GROUP BY window_start, carrier QUALIFY rank <= 10
"""


def stream_weekly_carrier_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 10 carriers by on-time flights in each seven-day sliding window."""
    return replay(
        WeeklyCarrierLeaders(spark, new_scratch_path(spark, "weekly-leaders")), data_dir
    )


STREAM_DELAY_BURSTS_SQL = f"""
WITH gaps AS (
    SELECT origin, leaves, dep_delay,
           leaves - lag(leaves) OVER (PARTITION BY origin ORDER BY leaves) AS gap
    FROM {SCHEDULED_FLIGHTS_SQL} WHERE origin IS NOT NULL AND dep_delay > 0
), numbered AS (
    SELECT *, count(*) FILTER (gap > 60) OVER (PARTITION BY origin ORDER BY leaves) AS burst
    FROM gaps
)
SELECT origin, to_timestamp(60 * min(leaves)) AS burst_start,
       to_timestamp(60 * max(leaves)) AS burst_end, count(*) AS flights,
       sum(dep_delay) AS delay_minutes
FROM numbered GROUP BY origin, burst HAVING count(*) >= 2
"""


def stream_delay_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize delayed departures per airport, merging bursts bridged by late-arriving data."""
    return replay(DelayBursts(spark, new_scratch_path(spark, "delay-bursts")), data_dir)
