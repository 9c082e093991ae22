"""Queries for data quality checks, cleaning and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlens.analytics import quality, revisions
from flightlens.jobs.flight_table import apply_corrections, create_flight_table
from flightlens.operators import malformed, upsert
from flightlens.plans.delays import ROUTE_CARRIERS_BY_DELAY_SQL
from flightlens.plans.shared_sql import PARSED_LINES_SQL
from flightlens.sources.flight_files import parse_flights
from flightlens.sources.tables import read_flights, read_table
from flightlens.storage.workspace import new_scratch_path, materialize_to_parquet

BUCKET_MALFORMED_SQL = f"""
SELECT if(bad, 'error', carrier) AS carrier, if(bad, 'error', origin) AS origin, dep_delay,
       bad AS is_malformed
FROM (SELECT *, carrier IS NULL OR origin IS NULL OR dep_delay IS NULL AS bad
      FROM {PARSED_LINES_SQL})
"""


def bucket_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse carrier, origin and departure delay, assigning malformed lines the key ``error``."""
    required_fields = quality.REQUIRED_FIELDS["origin_carriers"]
    flights = parse_flights(
        read_table(spark, data_dir, "flight_lines"), required_fields
    )
    return malformed.bucket_malformed(
        flights, required_fields, keys=["origin", "carrier"]
    )


DROP_MALFORMED_SQL = f"""
SELECT origin, dest, carrier, arr_delay FROM {PARSED_LINES_SQL}
WHERE origin IS NOT NULL AND dest IS NOT NULL AND carrier IS NOT NULL AND arr_delay IS NOT NULL
"""


def drop_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse route, carrier and arrival delay, dropping lines where any of them is null."""
    required_fields = quality.REQUIRED_FIELDS["route_carriers"]
    flights = parse_flights(
        read_table(spark, data_dir, "flight_lines"), required_fields
    )
    return malformed.drop_malformed(flights, required_fields)


MALFORMED_LINE_AUDIT_SQL = f"""
SELECT file_name, job, count(record) AS records, count(record) - count(needed) AS malformed
FROM (
    SELECT file_name, record,
           unnest(['traffic', 'carriers', 'origin_carriers', 'origin_destinations',
                   'route_carriers', 'itineraries']) AS job,
           unnest([origin || dest, carrier || dep_delay || arr_delay,
                   carrier || origin || dep_delay, origin || dest || dep_delay,
                   carrier || origin || dest || arr_delay,
                   origin || dest || flight_date || dep_time || leg_delay]) AS needed
    FROM (SELECT DISTINCT file_name FROM flight_lines)
    LEFT JOIN (SELECT *, 1 AS record FROM {PARSED_LINES_SQL}) USING (file_name)
)
GROUP BY file_name, job
"""


def malformed_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines missing a required field, per input file and job."""
    return quality.audit_malformed_lines(read_table(spark, data_dir, "flight_lines"))


UNLISTED_CODES_SQL = """
WITH used AS (
    SELECT unnest(['origin', 'dest', 'carrier']) AS field, unnest([origin, dest, carrier]) AS code,
           flight_date
    FROM flights
), listed AS (
    SELECT unnest(['origin', 'dest']) AS field, airport AS code FROM airports
    UNION ALL SELECT 'carrier', carrier FROM carriers
)
SELECT used.field, used.code, count(*) AS flights, min(flight_date) AS first_date,
       max(flight_date) AS last_date, likely.code AS suggestion
FROM used ANTI JOIN listed USING (field, code)
LEFT JOIN listed likely ON likely.field = used.field AND likely.code = upper(trim(used.code, ' '))
WHERE used.code IS NOT NULL GROUP BY ALL
"""


def unlisted_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airport and carrier codes missing from the lookup tables and suggest corrections."""
    airports, carriers = (
        read_table(spark, data_dir, name) for name in ("airports", "carriers")
    )
    return quality.find_unlisted_codes(
        read_flights(spark, data_dir), airports, carriers
    )


ROUTE_STORE_DRIFT_SQL = f"""
SELECT airport, destination, carrier, avg_delay AS stored_delay, mean_arr_delay AS fresh_delay,
       CASE WHEN stored.airport IS NULL THEN 'new' WHEN fresh.airport IS NULL THEN 'stale'
            WHEN abs(avg_delay - mean_arr_delay) < 0.000001 THEN 'same' ELSE 'changed' END AS status
FROM route_carrier_store stored
FULL JOIN (SELECT origin AS airport, dest AS destination, * FROM ({ROUTE_CARRIERS_BY_DELAY_SQL}))
    fresh USING (airport, destination, carrier)
"""


def route_store_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the route serving table against a recomputed ranking: new, stale, same or changed."""
    serving_table = read_table(spark, data_dir, "route_carrier_store")
    return quality.detect_route_store_drift(
        read_flights(spark, data_dir), serving_table
    )


LATEST_FLIGHT_REPORTS_SQL = """
SELECT flight_id, dep_delay, arr_delay, count(*) OVER same_flight AS reports
FROM flights
WINDOW same_flight AS (
    PARTITION BY flight_date, carrier, flight_number, origin, dest, dep_time,
                 if(carrier || flight_date || flight_number || origin || dest || dep_time IS NULL,
                    flight_id, NULL))
QUALIFY row_number() OVER (same_flight ORDER BY reported_at DESC, flight_id DESC) = 1
"""


def latest_flight_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to the latest report per flight and materialize the result to Parquet."""
    latest_reports = revisions.get_latest_flight_reports(read_flights(spark, data_dir))
    table = materialize_to_parquet(
        latest_reports, new_scratch_path(spark, "latest-reports")
    )
    return table.select("flight_id", "dep_delay", "arr_delay", "reports")


UPSERT_FLIGHT_CORRECTIONS_SQL = """
SELECT flight_id, flight_date, carrier, origin, dest,
       if(c.flight_id IS NULL, f.dep_delay, c.dep_delay) AS dep_delay,
       if(c.flight_id IS NULL, f.leg_delay, c.leg_delay) AS leg_delay,
       if(c.flight_id IS NULL, f.arr_delay, c.arr_delay) AS arr_delay,
       CASE WHEN c.flight_id IS NULL THEN 'kept' WHEN f.flight_id IS NULL THEN 'inserted'
            ELSE 'replaced' END AS action
FROM (SELECT DISTINCT * FROM flights) f
FULL JOIN (SELECT DISTINCT ON (flight_id) * FROM flight_corrections
           ORDER BY issued_at DESC, correction_id DESC) c USING (flight_id)
"""


def upsert_flight_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flight table, upsert the corrections feed (last write wins) and read it back."""
    table = create_flight_table(
        read_flights(spark, data_dir), new_scratch_path(spark, "flight-table")
    )
    apply_corrections(table, read_table(spark, data_dir, "flight_corrections"))
    return table.read().select(
        "flight_id",
        "flight_date",
        "carrier",
        "origin",
        "dest",
        *revisions.DELAY_COLUMNS,
        "action",
    )


UPSERT_BY_KEY_SQL = f"""
SELECT flight_id, dep_delay, leg_delay, arr_delay FROM ({UPSERT_FLIGHT_CORRECTIONS_SQL})
"""


def upsert_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's current delays by upserting corrections into the reported delays."""
    reported_delays = read_flights(spark, data_dir).select(
        "flight_id", *revisions.DELAY_COLUMNS
    )
    return upsert.upsert_by_key(
        reported_delays.dropDuplicates(["flight_id"]),
        read_table(spark, data_dir, "flight_corrections"),
        keys=["flight_id"],
        sequence=["issued_at", "correction_id"],
    )
