"""Schemas and readers for stored tables, each a Parquet file or directory ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_ARCHIVED_LINES_SCHEMA = "line_id bigint, file_name string, raw_line string"

SCHEMAS = {
    # Flight reports as ingested. Rows that share a flight_id are exact duplicates from redelivery.
    "flights": (
        "flight_id bigint, flight_date date, tail_number string, carrier string, "
        "flight_number string, origin string, dest string, dep_time string, dep_delay double, "
        "block_minutes int, leg_delay double, arr_delay double, remark string, "
        "reported_at timestamp"
    ),
    "flight_corrections": (
        "correction_id bigint, flight_id bigint, issued_at timestamp, "
        "dep_delay double, leg_delay double, arr_delay double"
    ),
    "trip_requests": (
        "request_id bigint, requested_at timestamp, "
        "origin string, hub string, dest string, leg1_date date"
    ),
    # Archives of text files, one row per line.
    "flight_lines": _ARCHIVED_LINES_SCHEMA,
    "saved_count_lines": _ARCHIVED_LINES_SCHEMA,
    # Serving tables.
    "origin_carrier_store": "airport string, carier string, fcount bigint",
    "origin_destination_store": "airport string, destination string, fcount bigint",
    "route_carrier_store": "airport string, destination string, carrier string, avg_delay double",
    "itinerary_store": (
        "comp string, origin string, odate date, otime string, connectionport string, "
        "ddate date, dtime string, destination string, delay double"
    ),
    # Lookup tables.
    "airports": "airport string, city string, region_code string",
    "carriers": "carrier string, carrier_name string",
}


def read_parquet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet with the table's declared schema, avoiding schema inference from footers."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def stream_parquet(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Like :func:`read_parquet`, but stream files as they arrive in a directory."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the stored tables in ``data_dir``."""
    return read_parquet(spark, f"{data_dir}/{table_name}.parquet", table_name)


def read_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flight reports, the source table for most analyses."""
    return read_table(spark, data_dir, "flights")
