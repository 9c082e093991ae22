"""Graph queries on the route network, all also tested against pure Python implementations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlens.network import (
    all_pairs,
    communities,
    journeys,
    pagerank,
    paths,
    structure,
)
from flightlens.plans.shared_sql import FLIGHT_MONTH_SQL, SCHEDULED_FLIGHTS_SQL
from flightlens.sources.tables import read_flights


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each airport in the route network."""
    return pagerank.airport_pagerank(read_flights(spark, data_dir))


CARRIER_NETWORK_COMPONENTS_SQL = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT carrier, {FLIGHT_MONTH_SQL} AS flight_month,
           unnest([origin, dest]) AS airport, unnest([dest, origin]) AS neighbour
    FROM flights WHERE origin <> dest AND carrier IS NOT NULL AND flight_date IS NOT NULL
), reached AS (
    SELECT carrier, flight_month, airport, airport AS lower_code FROM links
    UNION
    SELECT carrier, flight_month, neighbour, lower_code
    FROM reached JOIN links USING (carrier, flight_month, airport) WHERE lower_code < neighbour
)
SELECT carrier, flight_month, airport, min(lower_code) AS component,
       count(*) OVER (PARTITION BY carrier, flight_month, component) AS component_size
FROM reached GROUP BY carrier, flight_month, airport
"""


def carrier_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each carrier's monthly route network."""
    return structure.carrier_network_components(read_flights(spark, data_dir))


def airport_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's k-core number in each month's route network."""
    return structure.airport_core_numbers(read_flights(spark, data_dir))


FEWEST_LEGS_SQL = """
WITH RECURSIVE routes AS (SELECT DISTINCT origin, dest FROM flights WHERE origin <> dest),
reached(origin, dest, legs) USING KEY (origin, dest) AS (
    SELECT origin, dest, 1 FROM routes
    UNION ALL
    SELECT DISTINCT reached.origin, routes.dest, legs + 1
    FROM reached JOIN routes ON routes.origin = reached.dest
    WHERE NOT EXISTS (SELECT * FROM recurring.reached known
                      WHERE known.origin = reached.origin AND known.dest = routes.dest)
)
SELECT * FROM reached WHERE origin <> dest
"""


def fewest_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-pairs shortest path lengths between airports, measured in legs."""
    return all_pairs.fewest_legs(read_flights(spark, data_dir))


def airport_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the betweenness centrality of each airport."""
    return all_pairs.airport_betweenness(read_flights(spark, data_dir))


def least_delay_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shortest paths from the busiest airport to all others, weighted by expected delay."""
    return paths.least_delay_paths(read_flights(spark, data_dir))


EARLIEST_ARRIVALS_SQL = f"""
WITH RECURSIVE used AS (
    SELECT * FROM {SCHEDULED_FLIGHTS_SQL} WHERE origin <> dest AND block_minutes > 0
), source AS (
    SELECT origin FROM used GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1
), stops AS (
    SELECT flight_date AS start_date, (flight_date - DATE '1970-01-01') * 1440 AS started,
           origin AS airport, started AS ready
    FROM used JOIN source USING (origin)
    UNION
    SELECT start_date, started, dest, leaves + block_minutes + 45
    FROM (SELECT start_date, started, airport, min(ready) AS ready FROM stops GROUP BY ALL)
    JOIN used ON origin = airport AND leaves >= ready AND leaves + block_minutes <= started + 4320
)
SELECT start_date, airport, min(ready - 45 - started) AS arrival_minutes
FROM stops WHERE airport NOT IN (SELECT origin FROM source) GROUP BY ALL
"""


def earliest_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the earliest scheduled arrival from the busiest airport per destination and start date."""
    return journeys.earliest_arrivals(read_flights(spark, data_dir))


MULTI_CITY_TOURS_SQL = """
WITH RECURSIVE hops AS (
    SELECT * FROM flights WHERE origin <> dest AND flight_date IS NOT NULL AND leg_delay IS NOT NULL
), tours AS (
    SELECT origin, flight_date AS start_date, 1 AS legs,
           min({'total_delay': leg_delay, 'stops': [origin, dest]}) AS best
    FROM hops GROUP BY ALL
    UNION ALL
    SELECT hops.origin, flight_date, legs + 1,
           min({'total_delay': leg_delay + best.total_delay, 'stops': [hops.origin] || best.stops})
    FROM hops JOIN tours ON tours.origin = hops.dest AND start_date = flight_date + 2
    WHERE legs < 5 GROUP BY ALL
)
SELECT origin, start_date, legs, best.total_delay, best.stops FROM tours WHERE legs > 1
"""


def multi_city_tours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum-delay tours of two to five legs per origin and start date."""
    return journeys.multi_city_tours(read_flights(spark, data_dir))


def airport_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of airports densely connected by flights."""
    return communities.airport_communities(read_flights(spark, data_dir))
