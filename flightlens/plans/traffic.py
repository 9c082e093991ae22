"""Queries on airport traffic and its concentration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlens.analytics import traffic
from flightlens.operators import distributions
from flightlens.plans.shared_sql import (
    FLIGHT_MONTH_SQL,
    MOVEMENTS_SQL,
    SCHEDULED_FLIGHTS_SQL,
)
from flightlens.sources.tables import read_flights

FLIGHT_ENDPOINTS_SQL = f"SELECT airport FROM {MOVEMENTS_SQL}"


def flight_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each flight into one row for its origin and one for its destination."""
    return traffic.explode_flight_endpoints(read_flights(spark, data_dir))


AIRPORT_TRAFFIC_SQL = (
    f"SELECT airport, count(*) AS movements FROM {MOVEMENTS_SQL} GROUP BY airport"
)


def airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movements (departures plus arrivals) per airport."""
    return traffic.airport_traffic(read_flights(spark, data_dir))


AIRPORT_TRAFFIC_CURVE_SQL = f"""
SELECT airport, count(*) FILTER (is_departure) AS departures,
       count(*) FILTER (NOT is_departure) AS arrivals, count(*) AS movements,
       row_number() OVER busiest AS rank, rank <= count(*) OVER () // 5 AS is_head,
       sum(movements) OVER busiest / sum(movements) OVER () AS cumulative_share
FROM {MOVEMENTS_SQL} GROUP BY airport
WINDOW busiest AS (ORDER BY movements DESC, airport)
"""


def airport_traffic_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's traffic, rank, head/tail flag and cumulative share."""
    return traffic.traffic_curve(read_flights(spark, data_dir))


RANK_HEAD_TAIL_SQL = (
    f"SELECT airport, movements, rank, is_head FROM ({AIRPORT_TRAFFIC_CURVE_SQL})"
)


def rank_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airports by traffic and flag the busiest 20% as the head."""
    totals = airport_traffic(spark, data_dir)
    return distributions.rank_head_tail(totals, "movements", ["airport"]).drop(
        "cumulative_share"
    )


HEAD_TAIL_SHARES_SQL = f"""
SELECT count(*) AS airports, sum(departures)::BIGINT AS total,
       sum(if(is_head, departures, 0))::BIGINT AS head_total, total - head_total AS tail_total,
       head_total / total AS head_share, tail_total / total AS tail_share
FROM ({AIRPORT_TRAFFIC_CURVE_SQL}) HAVING airports > 0
"""


def head_tail_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of departures at the busiest 20% of airports versus the rest."""
    shares = distributions.head_tail_shares(
        airport_traffic_curve(spark, data_dir), "departures"
    )
    return shares.withColumnRenamed("items", "airports")


AIRPORT_PARETO_SQL = f"""
SELECT count(*) AS airports, sum(movements)::BIGINT AS total,
       sum(if(is_head, movements, 0))::BIGINT AS head_total, total - head_total AS tail_total,
       head_total / total AS head_share, tail_total / total AS tail_share
FROM ({AIRPORT_TRAFFIC_CURVE_SQL}) HAVING airports > 0
"""


def airport_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of the share of movements at the busiest 20% of airports."""
    return traffic.airport_pareto(read_flights(spark, data_dir))


PARETO_REPORT_SQL = f"""
SELECT unnest(range(1, 7)) AS line,
       unnest({[label for label, _ in traffic.PARETO_LINES]}) AS label,
       unnest([airports, total, head_total, tail_total, head_share, tail_share]) AS value
FROM ({AIRPORT_PARETO_SQL})
"""


def pareto_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the Pareto summary of the flight table as six labelled lines."""
    return traffic.format_pareto_report(airport_pareto(spark, data_dir))


MONTHLY_TOP_AIRPORTS_SQL = f"""
WITH ranked AS (
    SELECT {FLIGHT_MONTH_SQL} AS flight_month, airport, count(*) AS movements,
           row_number() OVER (PARTITION BY flight_month ORDER BY movements DESC, airport) AS rank,
           movements / sum(movements) OVER (PARTITION BY flight_month) AS share
    FROM {MOVEMENTS_SQL} WHERE flight_date IS NOT NULL GROUP BY 1, 2
)
SELECT a.*, b.rank AS previous_rank, b.movements AS previous_movements
FROM ranked a
LEFT JOIN ranked b ON b.airport = a.airport AND b.flight_month = a.flight_month - INTERVAL 1 MONTH
WHERE a.rank <= 10
"""


def monthly_top_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's 10 busiest airports with their previous month's rank and traffic."""
    return traffic.monthly_top_airports(read_flights(spark, data_dir))


CARRIER_NETWORK_PARETO_SQL = f"""
WITH ranked AS (
    SELECT carrier, {FLIGHT_MONTH_SQL} AS flight_month, airport, count(*) AS movements,
           row_number() OVER (PARTITION BY carrier, flight_month ORDER BY movements DESC)
               <= count(*) OVER (PARTITION BY carrier, flight_month) // 5 AS head
    FROM {MOVEMENTS_SQL} WHERE carrier IS NOT NULL AND flight_date IS NOT NULL GROUP BY 1, 2, 3
)
SELECT carrier, flight_month, count(*) AS airports, sum(movements)::BIGINT AS total,
       sum(if(head, movements, 0))::BIGINT AS head_total, total - head_total AS tail_total,
       head_total / total AS head_share
FROM ranked GROUP BY 1, 2
"""


def carrier_network_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly traffic share of each carrier's busiest 20% of airports."""
    return traffic.carrier_network_pareto(read_flights(spark, data_dir))


BUSIEST_AIRPORT_PAIRS_SQL = """
WITH shares AS (
    SELECT least(origin, dest) AS airport_a, greatest(origin, dest) AS airport_b, carrier,
           count(*) AS n, n / sum(n) OVER (PARTITION BY airport_a, airport_b) AS share
    FROM flights WHERE origin <> dest AND carrier IS NOT NULL GROUP BY 1, 2, 3
)
SELECT airport_a, airport_b, sum(n)::BIGINT AS flights,
       row_number() OVER (ORDER BY sum(n) DESC, airport_a, airport_b) AS rank, count(*) AS carriers,
       first(carrier ORDER BY n DESC, carrier) AS leading_carrier,
       sum(share * share) AS concentration
FROM shares GROUP BY 1, 2 QUALIFY rank <= 1000
"""


def busiest_airport_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1000 busiest airport pairs with their leading carrier and market concentration."""
    return traffic.busiest_airport_pairs(read_flights(spark, data_dir))


AIRPORT_PEAK_LOAD_SQL = f"""
WITH moments AS (
    SELECT origin AS airport, leaves AS minute FROM {SCHEDULED_FLIGHTS_SQL}
    UNION ALL
    SELECT dest, leaves + block_minutes FROM {SCHEDULED_FLIGHTS_SQL} WHERE block_minutes > 0
), loads AS (
    SELECT *, count(*) OVER (PARTITION BY airport ORDER BY minute
                             RANGE BETWEEN CURRENT ROW AND 59 FOLLOWING) AS n
    FROM moments WHERE airport IS NOT NULL
)
SELECT airport, count(*) AS movements, max(n) AS peak_movements,
       to_timestamp(60 * first(minute ORDER BY n DESC, minute)) AS peak_start
FROM loads GROUP BY airport
"""


def airport_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each airport's peak 60-minute window of scheduled departures plus arrivals."""
    return traffic.airport_peak_load(read_flights(spark, data_dir))
