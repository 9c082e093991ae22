"""Queries on on-time counts and rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlens.analytics import punctuality
from flightlens.plans.shared_sql import FLIGHT_MONTH_SQL, SCHEDULED_FLIGHTS_SQL
from flightlens.plans.traffic import AIRPORT_TRAFFIC_SQL
from flightlens.sources.flight_files import FLIGHT_FIELDS
from flightlens.sources.tables import read_flights, read_table

FILTER_ONTIME_SQL = f"""
SELECT flight_id, {", ".join(FLIGHT_FIELDS)} FROM flights WHERE dep_delay = 0 AND arr_delay = 0
"""


def filter_ontime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flights that both departed and arrived on time."""
    flights = punctuality.filter_ontime(read_flights(spark, data_dir))
    return flights.select("flight_id", *FLIGHT_FIELDS)


FILTER_ONTIME_DEPARTURE_SQL = f"""
SELECT flight_id, {", ".join(FLIGHT_FIELDS)} FROM flights WHERE dep_delay = 0
"""


def filter_ontime_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flights that departed on time."""
    flights = punctuality.filter_ontime_departure(read_flights(spark, data_dir))
    return flights.select("flight_id", *FLIGHT_FIELDS)


CARRIER_ONTIME_COUNTS_SQL = """
SELECT carrier, count(*) AS ontime_flights FROM flights
WHERE carrier IS NOT NULL AND dep_delay = 0 AND arr_delay = 0 GROUP BY carrier
"""


def carrier_ontime_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights that both departed and arrived on time per carrier."""
    return punctuality.carrier_ontime_counts(read_flights(spark, data_dir))


ORIGIN_CARRIER_COUNTS_SQL = """
SELECT origin, carrier, count(*) AS ontime_departures FROM flights
WHERE origin IS NOT NULL AND carrier IS NOT NULL AND dep_delay = 0 GROUP BY origin, carrier
"""


def origin_carrier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time departures per origin and carrier."""
    return punctuality.origin_carrier_counts(read_flights(spark, data_dir))


ORIGIN_DESTINATION_COUNTS_SQL = """
SELECT origin, dest, count(*) AS ontime_departures FROM flights
WHERE origin IS NOT NULL AND dest IS NOT NULL AND dep_delay = 0 GROUP BY origin, dest
"""


def origin_destination_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time departures per directed route."""
    return punctuality.origin_destination_counts(read_flights(spark, data_dir))


TOP_CARRIERS_BY_ORIGIN_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY origin ORDER BY ontime_departures DESC, carrier) AS rank
FROM ({ORIGIN_CARRIER_COUNTS_SQL}) QUALIFY rank <= 10
"""


def top_carriers_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 carriers per origin by on-time departures."""
    return punctuality.top_carriers_by_origin(read_flights(spark, data_dir))


TOP_DESTINATIONS_BY_ORIGIN_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY origin ORDER BY ontime_departures DESC, dest) AS rank
FROM ({ORIGIN_DESTINATION_COUNTS_SQL}) QUALIFY rank <= 10
"""


def top_destinations_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 destinations per origin by on-time departures."""
    return punctuality.top_destinations_by_origin(read_flights(spark, data_dir))


DESTINATIONS_BY_DISTINCT_SCORE_SQL = f"""
SELECT origin, max(dest) AS dest, ontime_departures,
       row_number() OVER (PARTITION BY origin ORDER BY ontime_departures DESC) AS rank
FROM ({ORIGIN_DESTINATION_COUNTS_SQL}) GROUP BY origin, ontime_departures QUALIFY rank <= 10
"""


def destinations_by_distinct_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return top destinations per origin, collapsing ties into one row as in legacy rankings."""
    return punctuality.top_destinations_by_origin(
        read_flights(spark, data_dir), ties="collapse"
    )


CARRIER_SCORECARD_SQL = """
SELECT carrier, carrier_name, count(*) AS flights, count(dep_delay + arr_delay) AS measured_flights,
       count(*) FILTER (dep_delay = 0 AND arr_delay = 0) AS ontime_flights,
       ontime_flights / nullif(measured_flights, 0) AS ontime_rate,
       avg(arr_delay) AS mean_arr_delay,
       row_number() OVER (ORDER BY ontime_flights DESC, carrier) AS count_rank,
       row_number() OVER (ORDER BY ontime_rate DESC NULLS LAST, carrier) AS rate_rank
FROM flights LEFT JOIN carriers USING (carrier)
WHERE carrier IS NOT NULL GROUP BY carrier, carrier_name
"""


def carrier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare carriers by on-time count, on-time rate and mean delay."""
    carriers = read_table(spark, data_dir, "carriers")
    return punctuality.carrier_scorecard(read_flights(spark, data_dir), carriers)


AIRPORT_PROFILES_SQL = f"""
SELECT airport, city, region_code, coalesce(movements, 0) AS movements,
       coalesce(c.codes, []) AS top_carriers, coalesce(d.codes, []) AS top_destinations
FROM airports FULL JOIN ({AIRPORT_TRAFFIC_SQL}) USING (airport)
LEFT JOIN (SELECT origin AS airport, list(carrier ORDER BY rank) AS codes
           FROM ({TOP_CARRIERS_BY_ORIGIN_SQL}) GROUP BY origin) c USING (airport)
LEFT JOIN (SELECT origin AS airport, list(dest ORDER BY rank) AS codes
           FROM ({TOP_DESTINATIONS_BY_ORIGIN_SQL}) GROUP BY origin) d USING (airport)
"""


def airport_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an airport lookup table with traffic and top on-time carriers and destinations."""
    airports = read_table(spark, data_dir, "airports")
    return punctuality.airport_profiles(read_flights(spark, data_dir), airports)


PUNCTUALITY_CUBE_SQL = f"""
SELECT grouping(carrier, origin, flight_month)::INTEGER AS level, carrier, origin, flight_month,
       count(*) AS flights, count(*) FILTER (dep_delay = 0 AND arr_delay = 0) AS ontime_flights,
       avg(arr_delay) AS mean_arr_delay
FROM (SELECT *, {FLIGHT_MONTH_SQL} AS flight_month FROM flights)
WHERE carrier IS NOT NULL AND origin IS NOT NULL AND flight_month IS NOT NULL
  AND dep_delay IS NOT NULL AND arr_delay IS NOT NULL
GROUP BY CUBE (carrier, origin, flight_month) HAVING count(*) > 0
"""


def punctuality_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate on-time counts and mean delay in a cube over carrier, origin and month."""
    return punctuality.punctuality_cube(read_flights(spark, data_dir))


PUNCTUALITY_BY_WEEKDAY_HOUR_SQL = f"""
SELECT origin, isodow(departure)::INTEGER AS weekday, hour(departure)::INTEGER AS dep_hour,
       count(*) AS departures, count(*) FILTER (dep_delay = 0) AS ontime_departures,
       avg(dep_delay) AS mean_dep_delay,
       row_number() OVER (PARTITION BY origin ORDER BY ontime_departures / departures DESC,
                          departures DESC, weekday, dep_hour) AS rank
FROM (SELECT *, epoch_ms(leaves * 60000) AS departure FROM {SCHEDULED_FLIGHTS_SQL})
WHERE origin IS NOT NULL AND dep_delay IS NOT NULL GROUP BY 1, 2, 3
"""


def punctuality_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each airport's (weekday, hour) slots by on-time departure rate."""
    return punctuality.punctuality_by_weekday_hour(read_flights(spark, data_dir))


ROLLING_AIRPORT_PUNCTUALITY_SQL = """
SELECT DISTINCT origin, flight_date,
       count(*) OVER (PARTITION BY origin, flight_date) AS departures,
       count(*) OVER week AS week_departures,
       avg((dep_delay = 0)::INTEGER) OVER week AS week_ontime_rate,
       avg((dep_delay = 0)::INTEGER) OVER week_before AS previous_week_rate
FROM flights WHERE origin IS NOT NULL AND flight_date IS NOT NULL AND dep_delay IS NOT NULL
WINDOW week AS (PARTITION BY origin ORDER BY flight_date
                RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW),
       week_before AS (PARTITION BY origin ORDER BY flight_date
                       RANGE BETWEEN INTERVAL 13 DAYS PRECEDING AND INTERVAL 7 DAYS PRECEDING)
"""


def rolling_airport_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's on-time rate for the current and previous rolling 7-day windows."""
    return punctuality.rolling_airport_punctuality(read_flights(spark, data_dir))


AIRPORT_DISRUPTION_SPELLS_SQL = """
WITH bad_days AS (
    SELECT origin, flight_date, count(*) AS n,
           count(*) FILTER (dep_delay IS NULL OR dep_delay > 0) AS bad,
           flight_date - row_number() OVER (PARTITION BY origin ORDER BY flight_date)::INT AS spell
    FROM flights WHERE origin IS NOT NULL AND flight_date IS NOT NULL
    GROUP BY origin, flight_date HAVING 2 * bad > n
)
SELECT origin, min(flight_date) AS first_date, max(flight_date) AS last_date, count(*) AS days,
       sum(n)::BIGINT AS departures, sum(bad)::BIGINT AS disrupted
FROM bad_days GROUP BY origin, spell HAVING count(*) >= 2
"""


def airport_disruption_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of days on which most of an airport's departures were late or cancelled."""
    return punctuality.find_disruption_streaks(read_flights(spark, data_dir))
