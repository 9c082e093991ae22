"""Data quality checks for input data and serving tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, trim, upper, when

from flightlens.analytics.delays import ROUTE_DELAY_FIELDS, route_carriers_by_delay
from flightlens.analytics.legs import LEG_FIELDS
from flightlens.functions.predicates import all_not_null
from flightlens.sinks.serving import ROUTE_CARRIERS, to_route_carrier_rows
from flightlens.sources.flight_files import is_record, parse_lines

# Fields that must be non-null for each job type to use a record.
REQUIRED_FIELDS = {
    "traffic": ("origin", "dest"),
    "carriers": ("carrier", "dep_delay", "arr_delay"),
    "origin_carriers": ("carrier", "origin", "dep_delay"),
    "origin_destinations": ("origin", "dest", "dep_delay"),
    "route_carriers": ROUTE_DELAY_FIELDS,
    "itineraries": LEG_FIELDS,
}


def audit_malformed_lines(lines: DataFrame) -> DataFrame:
    """Count total ``records`` and ``malformed`` records per input file and job type."""
    malformed_counts = [
        count_if(col("is_record") & ~all_not_null(*required_cols)).alias(job)
        for job, required_cols in REQUIRED_FIELDS.items()
    ]
    file_counts = (
        parse_lines(
            lines.withColumn("is_record", is_record()), keep=["file_name", "is_record"]
        )
        .groupBy("file_name")
        .agg(count_if("is_record").alias("records"), *malformed_counts)
    )
    audit = file_counts.unpivot(
        ["file_name", "records"], list(REQUIRED_FIELDS), "job", "malformed"
    )
    return audit.select("file_name", "job", "records", "malformed")


def find_unlisted_codes(
    flights: DataFrame, airports: DataFrame, carriers: DataFrame
) -> DataFrame:
    """Find airport and carrier codes that are missing from the reference tables.

    ``suggestion`` holds the valid code when the only difference is case or padding.
    """
    observed_codes = (
        flights.unpivot("flight_date", ["origin", "dest", "carrier"], "field", "code")
        .filter(all_not_null("code"))
        .groupBy("field", "code")
        .agg(
            count("*").alias("flights"),
            F.min("flight_date").alias("first_date"),
            F.max("flight_date").alias("last_date"),
        )
    )
    reference_codes = airports.select(
        explode(lit(["origin", "dest"])).alias("list"),
        col("airport").alias("suggestion"),
    ).union(carriers.select(lit("carrier"), "carrier"))
    same_field = col("field") == col("list")
    return (
        observed_codes.join(
            reference_codes,
            same_field & (col("code") == col("suggestion")),
            "left_anti",
        )
        .join(
            reference_codes,
            same_field & (upper(trim("code")) == col("suggestion")),
            "left",
        )
        .drop("list")
    )


def detect_route_store_drift(
    flights: DataFrame, store: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Diff the stored route ranking against a recomputed one.

    ``status`` shows what an upsert would do to each row: insert it (``new``), update it
    (``changed``), match it within ``tolerance`` (``same``) or leave it orphaned (``stale``).
    """
    keys = list(ROUTE_CARRIERS.keys)

    def prepare_join_side(df: DataFrame, label: str) -> DataFrame:
        return df.select(
            *keys, col("avg_delay").alias(f"{label}_delay"), lit(True).alias(label)
        )

    recomputed = to_route_carrier_rows(route_carriers_by_delay(flights))
    status = (
        when(col("stored").isNull(), "new")
        .when(col("fresh").isNull(), "stale")
        .when(F.abs(col("stored_delay") - col("fresh_delay")) < tolerance, "same")
        .otherwise("changed")
    )
    joined = prepare_join_side(store, "stored").join(
        prepare_join_side(recomputed, "fresh"), keys, "full"
    )
    return joined.select(*keys, "stored_delay", "fresh_delay", status.alias("status"))
