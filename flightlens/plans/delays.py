"""Queries on arrival delays and their downstream impact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlens.analytics import connections, delays
from flightlens.jobs.route_rankings import RouteRankingStore, list_report_quarters
from flightlens.plans.shared_sql import (
    FLIGHT_MONTH_SQL,
    ROUTE_DELAYS_SQL,
    SCHEDULED_FLIGHTS_SQL,
)
from flightlens.sources.tables import read_flights
from flightlens.storage.workspace import new_scratch_path

ROUTE_CARRIER_MEAN_DELAY_SQL = f"""
SELECT origin, dest, carrier, avg(arr_delay) AS mean_arr_delay FROM {ROUTE_DELAYS_SQL} GROUP BY ALL
"""


def route_carrier_mean_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean arrival delay per directed route and carrier."""
    return delays.route_carrier_mean_delay(read_flights(spark, data_dir)).drop(
        "flights"
    )


ROUTE_CARRIERS_BY_DELAY_SQL = f"""
SELECT *,
       row_number() OVER (PARTITION BY origin, dest ORDER BY mean_arr_delay DESC, carrier) AS rank
FROM ({ROUTE_CARRIER_MEAN_DELAY_SQL}) QUALIFY rank <= 10
"""


def route_carriers_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 carriers with the highest mean arrival delay per route."""
    return delays.route_carriers_by_delay(read_flights(spark, data_dir)).drop("flights")


BEST_ROUTE_CARRIERS_SQL = f"""
SELECT origin, dest, carrier, count(*) AS flights, avg(arr_delay) AS mean_arr_delay,
       row_number() OVER (PARTITION BY origin, dest ORDER BY mean_arr_delay, carrier) AS rank
FROM {ROUTE_DELAYS_SQL} GROUP BY origin, dest, carrier QUALIFY rank <= 10
"""


def best_route_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 carriers with the lowest mean arrival delay per route."""
    return delays.route_carriers_by_delay(read_flights(spark, data_dir), order="best")


ROUTE_ADJUSTED_CARRIER_DELAY_SQL = f"""
WITH used AS (
    SELECT *, (origin, dest, {FLIGHT_MONTH_SQL}) AS market FROM {ROUTE_DELAYS_SQL}
    WHERE flight_date IS NOT NULL
), benchmarks AS (
    SELECT own.market, own.carrier, avg(rival.arr_delay) AS benchmark
    FROM (SELECT DISTINCT market, carrier FROM used) own
    JOIN used rival ON rival.market = own.market AND rival.carrier <> own.carrier
    GROUP BY ALL
)
SELECT carrier, count(DISTINCT market) AS markets, count(*) AS flights,
       avg(arr_delay) AS mean_arr_delay, avg(benchmark) AS rival_mean_delay
FROM used JOIN benchmarks USING (market, carrier) GROUP BY carrier
"""


def route_adjusted_carrier_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each carrier's mean delay with its competitors' on the same routes and months."""
    return delays.route_adjusted_carrier_delay(read_flights(spark, data_dir))


CARRIER_HEAD_TO_HEAD_SQL = f"""
WITH means AS ({ROUTE_CARRIER_MEAN_DELAY_SQL})
SELECT a.carrier AS carrier_a, b.carrier AS carrier_b, count(*) AS shared_routes,
       count(*) FILTER (a.mean_arr_delay < b.mean_arr_delay) AS a_wins,
       count(*) FILTER (a.mean_arr_delay > b.mean_arr_delay) AS b_wins,
       count(*) FILTER (a.mean_arr_delay = b.mean_arr_delay) AS draws
FROM means a JOIN means b USING (origin, dest) WHERE a.carrier < b.carrier GROUP BY ALL
"""


def carrier_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each carrier pair, count the shared routes where each has the lower mean delay."""
    return delays.carrier_head_to_head(read_flights(spark, data_dir))


ROUTE_DELAY_PERCENTILES_SQL = f"""
SELECT origin, dest, carrier, n AS flights, sorted[(50 * n + 99) // 100] AS p50,
       sorted[(90 * n + 99) // 100] AS p90, sorted[(99 * n + 99) // 100] AS p99,
       sorted[n] AS max_delay
FROM (SELECT origin, dest, carrier, count(*) AS n, list(arr_delay ORDER BY arr_delay) AS sorted
      FROM {ROUTE_DELAYS_SQL} GROUP BY ALL)
"""


def route_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact p50, p90, p99 and maximum arrival delay per route and carrier."""
    return delays.route_delay_percentiles(read_flights(spark, data_dir))


DELAY_MINUTES_PARETO_SQL = """
WITH late AS (
    SELECT arr_delay, row_number() OVER (ORDER BY arr_delay DESC) AS place
    FROM flights WHERE arr_delay > 0
), heads AS (
    SELECT *, sum(arr_delay) OVER (ORDER BY place) AS minutes FROM late
), cuts AS (
    SELECT unnest(range(1, 101)) AS p, count(*) AS n, sum(arr_delay) AS total FROM late HAVING n > 0
)
SELECT p::INTEGER AS "percent", p * n // 100 AS head_flights, coalesce(minutes, 0) AS head_minutes,
       head_minutes / total AS head_share, arr_delay AS smallest_delay
FROM cuts LEFT JOIN heads ON place = p * n // 100
"""


def delay_minutes_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of delay minutes from the worst 1% to 100% of late flights."""
    return delays.delay_minutes_pareto(read_flights(spark, data_dir))


KNOCK_ON_DELAYS_SQL = f"""
WITH steps AS (
    SELECT tail_number, flight_date, flight_id, row_number() OVER day AS step,
           least(dep_delay, lag(arr_delay) OVER day) AS inherited_minutes,
           coalesce(dep_delay > 0 AND lag(arr_delay) OVER day > 0 AND lag(dest) OVER day = origin,
                    false) AS is_heir
    FROM (SELECT DISTINCT * FROM {SCHEDULED_FLIGHTS_SQL} WHERE tail_number IS NOT NULL)
    WINDOW day AS (PARTITION BY tail_number, flight_date ORDER BY dep_time, flight_id)
)
SELECT heir.flight_id, root.flight_id AS root_flight_id, heir.step - root.step AS depth,
       heir.inherited_minutes
FROM (SELECT * FROM steps WHERE is_heir) heir
ASOF JOIN (SELECT * FROM steps WHERE NOT is_heir) root
  ON root.tail_number = heir.tail_number AND root.flight_date = heir.flight_date
 AND heir.step > root.step
"""


def knock_on_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace propagated departure delays to the root flight in the aircraft's daily rotation."""
    return delays.trace_propagated_delays(read_flights(spark, data_dir))


MISSED_CONNECTIONS_SQL = f"""
WITH used AS (SELECT * FROM {SCHEDULED_FLIGHTS_SQL} WHERE origin IS NOT NULL AND dest IS NOT NULL),
gaps AS (
    SELECT i.dest AS hub, i.carrier, o.leaves - i.leaves - i.block_minutes AS gap,
           o.dep_delay - i.leg_delay AS gained
    FROM used i JOIN used o ON o.origin = i.dest AND o.carrier = i.carrier
    WHERE i.block_minutes > 0 AND gained IS NOT NULL AND gap BETWEEN 45 AND 180
)
SELECT hub, carrier, count(*) AS connections, count(*) FILTER (gap + gained < 30) AS missed,
       missed / connections AS missed_share
FROM gaps GROUP BY hub, carrier
"""


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count short same-carrier connections per hub and those missed because of delays."""
    return connections.missed_connections(read_flights(spark, data_dir))


REBOOK_CANCELLED_FLIGHTS_SQL = f"""
WITH used AS (SELECT * FROM {SCHEDULED_FLIGHTS_SQL} WHERE origin IS NOT NULL AND dest IS NOT NULL)
SELECT c.flight_id, first(f.flight_id ORDER BY f.leaves, f.flight_id) AS next_flight_id,
       min(f.leaves - c.leaves) AS wait_minutes
FROM (SELECT * FROM used WHERE coalesce(dep_delay, leg_delay, arr_delay) IS NULL) c
LEFT JOIN (SELECT * FROM used WHERE arr_delay IS NOT NULL) f
  ON f.origin = c.origin AND f.dest = c.dest AND f.leaves > c.leaves
GROUP BY c.flight_id
"""


def rebook_cancelled_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cancelled flight to the next completed flight on the same route."""
    return connections.rebook_cancelled_flights(read_flights(spark, data_dir))


INCREMENTAL_ROUTE_RANKINGS_SQL = f"""
WITH used AS (
    SELECT *, date_trunc('quarter', make_timestamp(epoch_us(reported_at)))::DATE AS quarter
    FROM {ROUTE_DELAYS_SQL}
)
SELECT delivery, origin, dest, carrier, count(*) AS flights, avg(arr_delay) AS mean_arr_delay,
       row_number() OVER (PARTITION BY delivery, origin, dest
                          ORDER BY mean_arr_delay DESC, carrier) AS rank
FROM (SELECT DISTINCT quarter AS delivery, origin, dest FROM used) JOIN used USING (origin, dest)
WHERE quarter <= delivery GROUP BY delivery, origin, dest, carrier QUALIFY rank <= 10
"""


def incremental_route_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return route delay rankings after each quarterly batch, updated from persisted totals.

    The first run applies half of the quarters to simulate an interrupted refresh. The second
    run receives all quarters and applies only the missing ones.
    """
    flights = read_flights(spark, data_dir)
    path = new_scratch_path(spark, "route-rankings")
    quarters = list_report_quarters(flights)
    RouteRankingStore(spark, path).apply_quarters(
        flights, quarters[: len(quarters) // 2]
    )
    resumed_store = RouteRankingStore(spark, path)
    resumed_store.apply_quarters(flights, quarters)
    return resumed_store.history()
