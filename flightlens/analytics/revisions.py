"""Deduplicate redelivered or resubmitted flight reports and apply corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, max_by, struct, when

from flightlens.functions.keys import prepend_key_hash
from flightlens.functions.predicates import all_not_null
from flightlens.operators.joins import checkpoint_with_size
from flightlens.operators.upsert import get_latest_by_key

FLIGHT_NATURAL_KEY = (
    "flight_date",
    "carrier",
    "flight_number",
    "origin",
    "dest",
    "dep_time",
)
DELAY_COLUMNS = ("dep_delay", "leg_delay", "arr_delay")
_CORRECTION_ORDER = ("issued_at", "correction_id")


def get_latest_flight_reports(flights: DataFrame) -> DataFrame:
    """Return the latest report for each flight, with all its columns and a ``reports`` count.

    Reports are deduplicated on :data:`FLIGHT_NATURAL_KEY`. A report with a null key column is
    grouped only with redeliveries of the same ``flight_id``.
    """
    fallback_key = when(~all_not_null(*FLIGHT_NATURAL_KEY), col("flight_id"))
    payload = struct(
        *[name for name in flights.columns if name not in FLIGHT_NATURAL_KEY]
    )
    latest = flights.groupBy(*prepend_key_hash(*FLIGHT_NATURAL_KEY, fallback_key)).agg(
        max_by(payload, struct("reported_at", "flight_id")).alias("latest"),
        count("*").alias("reports"),
    )
    flattened = latest.select(*FLIGHT_NATURAL_KEY, "latest.*", "reports")
    return flattened.select(*flights.columns, "reports")


def init_correction_columns(flights: DataFrame) -> DataFrame:
    """Drop exact duplicates and add the correction tracking columns.

    The result has one row per ``flight_id``, in the schema that :func:`build_correction_upserts`
    takes and returns.
    """
    return flights.distinct().withColumns(
        {
            "issued_at": lit(None).cast("timestamp"),
            "correction_id": lit(None).cast("long"),
            "action": lit("kept"),
        }
    )


def build_correction_upserts(table: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the updated and inserted rows to upsert into ``table`` for a corrections feed.

    The latest correction per flight overwrites all three delay columns, even with nulls. Each row
    records the correction applied to it, so a replayed or superseded feed is a no-op.
    """
    latest_corrections = checkpoint_with_size(
        get_latest_by_key(corrections, ["flight_id"], _CORRECTION_ORDER)
    )
    if latest_corrections.is_small:
        # Semi-join a small feed during the scan so that only the affected flights are shuffled.
        table = table.join(latest_corrections.join_side, "flight_id", "left_semi")
    applied_version = struct(*_CORRECTION_ORDER).alias("applied")
    existing = table.select("*", applied_version).drop(
        *DELAY_COLUMNS, *_CORRECTION_ORDER
    )
    is_newer = col("applied").isNull() | (struct(*_CORRECTION_ORDER) > col("applied"))
    was_reported = col("action").isin("kept", "replaced")
    return (
        latest_corrections.df.join(existing.hint("merge"), "flight_id", "left")
        .filter(is_newer)
        .withColumn("action", when(was_reported, "replaced").otherwise("inserted"))
        .select(*table.columns)
    )
