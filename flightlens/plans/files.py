"""Queries that read, ingest and write text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlens.analytics.traffic import airport_traffic
from flightlens.jobs.loading import load_flight_lines
from flightlens.jobs.saved_counts import merge_airport_counts
from flightlens.plans.shared_sql import MOVEMENTS_SQL, PARSED_LINES_SQL, SPLIT_LINES_SQL
from flightlens.sinks.text import write_key_value_text
from flightlens.sources import flight_files
from flightlens.sources.archive import restore_text_files, temporary_text_files
from flightlens.sources.key_value import read_key_value_text
from flightlens.sources.tables import read_flights, read_table
from flightlens.storage.workspace import new_scratch_path

SCAN_FLIGHTS_CSV_SQL = f"""
SELECT {", ".join(f"f[{i + 1}] AS c{i}" for i in range(14))} FROM {SPLIT_LINES_SQL}
"""


def scan_flights_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the first 14 fields of each line in a directory of flight files as strings."""
    input_dir = restore_text_files(spark, data_dir, "flight_lines")
    return flight_files.split_fields(flight_files.read_lines(spark, input_dir))


TYPED_FLIGHTS_SQL = f"SELECT * EXCLUDE (file_name) FROM {PARSED_LINES_SQL}"


def typed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each archived flight line into eight typed columns."""
    return flight_files.parse_flights(read_table(spark, data_dir, "flight_lines"))


LOAD_FLIGHT_FILES_SQL = f"""
SELECT * FROM ({TYPED_FLIGHTS_SQL})
WHERE concat(flight_date, carrier, origin, dest, dep_time, dep_delay, leg_delay, arr_delay) <> ''
"""


def load_flight_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load flight files into a typed table, quarantining lines with no parseable fields."""
    with temporary_text_files(spark, data_dir, "flight_lines") as input_dir:
        lines = flight_files.read_lines(spark, input_dir)
        table = load_flight_lines(lines, new_scratch_path(spark, "load"))
    return table.select(*flight_files.FLIGHT_FIELDS)


SCAN_KEY_VALUE_TEXT_SQL = r"""
SELECT regexp_extract(raw_line, '^[^\t]*') AS key, regexp_extract(raw_line, '\t(.*)', 1) AS value
FROM saved_count_lines
"""


def scan_key_value_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a directory of key<TAB>value text files into a DataFrame."""
    return read_key_value_text(
        spark, restore_text_files(spark, data_dir, "saved_count_lines")
    )


SINK_KEY_VALUE_TEXT_SQL = f"""
SELECT airport AS key, count(*)::VARCHAR AS value FROM {MOVEMENTS_SQL} GROUP BY airport
"""


def sink_key_value_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write movement counts per airport as key<TAB>value text and read them back."""
    path = new_scratch_path(spark, "airport-counts")
    traffic = airport_traffic(read_flights(spark, data_dir))
    write_key_value_text(traffic, "airport", "movements", path)
    return read_key_value_text(spark, path)


MERGE_SAVED_AIRPORT_COUNTS_SQL = f"""
SELECT airport, sum(saved)::BIGINT AS saved_movements, sum(fresh)::BIGINT AS new_movements,
       sum(saved + fresh)::BIGINT AS movements
FROM (
    SELECT key AS airport, try_cast(value AS BIGINT) AS saved, 0 AS fresh
    FROM ({SCAN_KEY_VALUE_TEXT_SQL}) WHERE key <> '' AND regexp_full_match(value, '[0-9]{{1,10}}')
    UNION ALL SELECT airport, 0, 1 FROM {MOVEMENTS_SQL}
)
GROUP BY airport
"""


def merge_saved_airport_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add airport counts from new flights to the counts saved by previous runs."""
    with temporary_text_files(spark, data_dir, "saved_count_lines") as input_dir:
        lines = flight_files.read_lines(spark, input_dir)
        flights = read_flights(spark, data_dir)
        return merge_airport_counts(
            lines, flights, new_scratch_path(spark, "airport-counts")
        )
