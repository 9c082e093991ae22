"""A keyed table with one row per flight report, updated by upserting correction feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlens.analytics import revisions
from flightlens.sinks.keyed_table import KeyedTable
from flightlens.sources.tables import SCHEMAS

_SCHEMA = (
    f"{SCHEMAS['flights']}, issued_at timestamp, correction_id bigint, action string"
)


def open_flight_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table at ``path``. ``action`` marks each row as kept, replaced or inserted."""
    return KeyedTable(spark, path, _SCHEMA, ["flight_id"])


def create_flight_table(flights: DataFrame, path: str) -> KeyedTable:
    """Create or overwrite the table with the given flight reports, dropping exact duplicates."""
    table = open_flight_table(flights.sparkSession, path)
    table.replace(revisions.init_correction_columns(flights))
    return table


def apply_corrections(table: KeyedTable, corrections: DataFrame) -> None:
    """Idempotently upsert a corrections feed in one commit containing only the corrected rows."""
    table.upsert(revisions.build_correction_upserts(table.read(), corrections))
