"""Reproduce the legacy reports' metrics, including their quirks, to validate a migration.

The legacy reports split lines on every comma, kept one row per distinct score and swapped the head
and tail of the Pareto report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from flightlens.analytics.delays import ROUTE_KEYS
from flightlens.analytics.punctuality import top_carriers_by_origin
from flightlens.analytics.traffic import airport_pareto, explode_flight_endpoints
from flightlens.operators.upsert import get_latest_by_key
from flightlens.sinks.serving import to_origin_carrier_rows
from flightlens.sources.flight_files import parse_flights, parse_legacy_flights


def legacy_pareto_summary(lines: DataFrame) -> DataFrame:
    """Reproduce the legacy Pareto summary.

    Airports with equal traffic are counted once, and the head and tail are swapped.
    """
    routes = parse_legacy_flights(lines, ROUTE_KEYS)
    return airport_pareto(routes, ties="collapse", on_malformed="bucket").select(
        "airports",
        "total",
        col("tail_total").alias("sum_top20"),
        col("head_total").alias("sum_bott80"),
        col("tail_share").alias("top_share"),
        col("head_share").alias("bottom_share"),
    )


def legacy_origin_carriers(lines: DataFrame, n: int = 10) -> DataFrame:
    """Return the last of each origin's top ``n`` carriers.

    This is the row that remains after upserting the ranking into a table keyed only by airport.
    """
    flights = parse_legacy_flights(lines, ["origin", "carrier", "dep_delay"])
    ranking = top_carriers_by_origin(flights, n, ties="collapse", on_malformed="bucket")
    return to_origin_carrier_rows(get_latest_by_key(ranking, ["origin"], ["rank"]))


def compare_airport_counts(lines: DataFrame) -> DataFrame:
    """Return the airports whose movement counts differ between the legacy and current parsers."""
    legacy = parse_legacy_flights(lines, ROUTE_KEYS).withColumn("is_legacy", lit(True))
    current = parse_flights(lines, ROUTE_KEYS).withColumn("is_legacy", lit(False))
    return (
        explode_flight_endpoints(
            legacy.union(current), keep=["is_legacy"], on_malformed="bucket"
        )
        .groupBy("airport")
        .agg(
            count_if("is_legacy").alias("legacy_movements"),
            count_if(~col("is_legacy")).alias("movements"),
        )
        .filter(col("legacy_movements") != col("movements"))
    )
