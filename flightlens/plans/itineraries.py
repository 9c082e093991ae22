"""Queries on two-leg itineraries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlens.analytics import itineraries, legs, trip_requests
from flightlens.plans.shared_sql import FLIGHT_PAIRS_SQL, USABLE_LEGS_SQL
from flightlens.sources.tables import read_flights, read_table

CLASSIFY_LEGS_SQL = f"""
SELECT flight_id, flight_date, origin, dest, dep_time, leg_delay,
       if(dep_time[1:2]::INTEGER < 12, 1, 2) AS leg
FROM {USABLE_LEGS_SQL}
"""


def classify_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each valid flight as a morning first leg or an afternoon second leg."""
    return legs.classify_legs(
        read_flights(spark, data_dir).select("flight_id", *legs.LEG_FIELDS)
    )


CONNECTION_KEYS_SQL = f"""
SELECT *, if(leg = 1, dest, origin) AS hub, if(leg = 1, flight_date, flight_date - 2) AS leg1_date
FROM ({CLASSIFY_LEGS_SQL})
"""


def connection_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the connection join keys (hub and first-leg date) to each leg."""
    return legs.add_connection_keys(classify_legs(spark, data_dir))


RANKED_PAIRS_SQL = f"""(
    SELECT origin, hub, dest, leg1_date, leg1_time, leg2_date, leg2_time, delay,
           count(*) OVER (PARTITION BY origin, hub, dest, leg1_date) AS pairs,
           row_number() OVER (PARTITION BY origin, hub, dest, leg1_date
                              ORDER BY delay, leg1_time, leg2_time) AS rank
    FROM {FLIGHT_PAIRS_SQL}
)"""

CONNECT_LEGS_SQL = f"SELECT * EXCLUDE (rank) FROM {RANKED_PAIRS_SQL} WHERE rank = 1"


def connect_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join first legs to second legs, returning the best flight pair and pair count per trip."""
    return itineraries.connect_legs(read_flights(spark, data_dir))


EXCLUDE_ROUND_TRIPS_SQL = f"SELECT * FROM ({CONNECT_LEGS_SQL}) WHERE origin <> dest"


def exclude_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joined legs, excluding trips whose destination equals their origin."""
    return itineraries.exclude_round_trips(connect_legs(spark, data_dir))


BEST_TWO_LEG_ITINERARIES_SQL = f"SELECT * EXCLUDE (pairs) FROM ({CONNECT_LEGS_SQL})"


def best_two_leg_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best trip with a two-day layover per origin, hub, destination and start date."""
    return itineraries.best_two_leg_itineraries(read_flights(spark, data_dir)).drop(
        "rank"
    )


ITINERARIES_WITHOUT_ROUND_TRIPS_SQL = f"""
SELECT * FROM ({BEST_TWO_LEG_ITINERARIES_SQL}) WHERE origin <> dest
"""


def itineraries_without_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best trips with a two-day layover, excluding round trips."""
    flights = read_flights(spark, data_dir)
    return itineraries.best_two_leg_itineraries(flights, allow_round_trip=False).drop(
        "rank"
    )


TOP_ITINERARY_CHOICES_SQL = (
    f"SELECT * EXCLUDE (pairs) FROM {RANKED_PAIRS_SQL} WHERE rank <= 3"
)


def top_itinerary_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three flight pairs per trip and start date."""
    return itineraries.best_two_leg_itineraries(read_flights(spark, data_dir), n=3)


HUB_CONNECTION_COUNTS_SQL = f"""
SELECT hub, leg1_date, first_legs, second_legs, count(*) AS pairs,
       count(*) FILTER (origin = dest) AS round_trip_pairs,
       count(DISTINCT (origin, dest)) AS itineraries
FROM {FLIGHT_PAIRS_SQL}
JOIN (SELECT hub, leg1_date, count(*) FILTER (leg = 1) AS first_legs,
             count(*) FILTER (leg = 2) AS second_legs
      FROM ({CONNECTION_KEYS_SQL}) GROUP BY ALL) USING (hub, leg1_date)
GROUP BY ALL
"""


def hub_connection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count connections with a two-day layover per hub and start date."""
    return itineraries.hub_connection_counts(read_flights(spark, data_dir))


ANSWER_TRIP_REQUESTS_SQL = f"""
SELECT request_id, coalesce(pairs, 0) AS choices, leg1_time, leg2_time, delay
FROM (SELECT DISTINCT * FROM trip_requests)
LEFT JOIN ({CONNECT_LEGS_SQL}) USING (origin, hub, dest, leg1_date)
"""


def answer_trip_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each trip request to its best flight pair."""
    requests = read_table(spark, data_dir, "trip_requests")
    return trip_requests.match_trip_requests(requests, read_flights(spark, data_dir))


FLEXIBLE_LAYOVER_TRIPS_SQL = f"""
SELECT request_id, (b.flight_date - a.flight_date)::INTEGER AS layover_days,
       a.dep_time AS leg1_time, b.dep_time AS leg2_time, b.leg_delay AS delay
FROM trip_requests r
JOIN {USABLE_LEGS_SQL} a ON a.origin = r.origin AND a.dest = r.hub AND a.flight_date = r.leg1_date
JOIN {USABLE_LEGS_SQL} b ON b.origin = r.hub AND b.dest = r.dest
WHERE a.dep_time < '1200' AND b.dep_time >= '1200' AND layover_days BETWEEN 1 AND 4
QUALIFY row_number() OVER (PARTITION BY request_id
                           ORDER BY delay, layover_days, leg1_time, leg2_time) = 1
"""


def flexible_layover_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best flight pair per trip request, allowing a layover of one to four days."""
    requests = read_table(spark, data_dir, "trip_requests")
    return trip_requests.find_flexible_layover_trips(
        requests, read_flights(spark, data_dir)
    )


LOWEST_TOTAL_DELAY_ITINERARIES_SQL = f"""
SELECT origin, hub, dest, leg1_date, leg1_flight_id, leg2_flight_id,
       leg1_delay + delay AS total_delay
FROM {FLIGHT_PAIRS_SQL}
QUALIFY row_number() OVER (PARTITION BY origin, hub, dest, leg1_date ORDER BY total_delay,
                           leg1_time, leg2_time, leg1_flight_id, leg2_flight_id) = 1
"""


def lowest_total_delay_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flight pair with the lowest total delay across both legs for each trip."""
    return itineraries.lowest_total_delay_itineraries(read_flights(spark, data_dir))


SINGLE_CARRIER_TRIPS_SQL = f"""
SELECT origin, hub, dest, leg1_date, leg1_carrier AS carrier, leg1_time, leg2_time, delay,
       delay - lowest AS extra_delay
FROM (SELECT *, min(delay) OVER (PARTITION BY origin, hub, dest, leg1_date) AS lowest
      FROM {FLIGHT_PAIRS_SQL})
WHERE leg1_carrier = leg2_carrier
QUALIFY row_number() OVER (PARTITION BY origin, hub, dest, leg1_date
                           ORDER BY delay, carrier, leg1_time, leg2_time) = 1
"""


def single_carrier_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's best single-carrier pair and its extra delay over the overall best."""
    return itineraries.single_carrier_trips(read_flights(spark, data_dir))


BEST_STOPOVER_HUBS_SQL = f"""
SELECT origin, dest, hub, count(*) AS days, avg(delay) AS mean_delay,
       row_number() OVER (PARTITION BY origin, dest ORDER BY mean_delay, days DESC, hub) AS rank
FROM ({CONNECT_LEGS_SQL}) GROUP BY origin, dest, hub QUALIFY rank <= 3
"""


def best_stopover_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three hubs with the lowest mean delay per origin and final destination."""
    return itineraries.best_stopover_hubs(read_flights(spark, data_dir))
