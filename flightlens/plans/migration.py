"""Queries for reconciling current results with legacy reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlens.analytics import legacy
from flightlens.plans.shared_sql import (
    LEGACY_LINES_SQL,
    LEGACY_TRAFFIC_SQL,
    LINE_TRAFFIC_SQL,
)
from flightlens.sources.tables import read_table

LEGACY_PARETO_SUMMARY_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (ORDER BY movements DESC) <= count(*) OVER () // 5 AS head
    FROM (SELECT DISTINCT movements FROM {LEGACY_TRAFFIC_SQL})
)
SELECT count(*) AS airports, sum(movements)::BIGINT AS total,
       sum(if(head, 0, movements))::BIGINT AS sum_top20, total - sum_top20 AS sum_bott80,
       sum_top20 / total AS top_share, sum_bott80 / total AS bottom_share
FROM ranked HAVING airports > 0
"""


def legacy_pareto_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the legacy Pareto summary, including its known quirks."""
    return legacy.legacy_pareto_summary(read_table(spark, data_dir, "flight_lines"))


LEGACY_ORIGIN_CARRIERS_SQL = f"""
WITH counts AS (
    SELECT if(dep_delay IS NULL, 'error', origin) AS airport,
           if(dep_delay IS NULL, 'error', carrier) AS code, count(*) AS fcount
    FROM {LEGACY_LINES_SQL} WHERE dep_delay IS NULL OR dep_delay = 0 GROUP BY ALL
), ranked AS (
    SELECT airport, max(code) AS carier, fcount FROM counts GROUP BY airport, fcount
    QUALIFY row_number() OVER (PARTITION BY airport ORDER BY fcount DESC) <= 10
)
SELECT DISTINCT ON (airport) * FROM ranked ORDER BY fcount
"""


def legacy_origin_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single carrier per origin retained by a serving table keyed only by airport."""
    return legacy.legacy_origin_carriers(read_table(spark, data_dir, "flight_lines"))


AIRPORT_COUNT_DIFFERENCES_SQL = f"""
SELECT airport, coalesce(a.movements, 0) AS legacy_movements, coalesce(b.movements, 0) AS movements
FROM {LEGACY_TRAFFIC_SQL} a FULL JOIN {LINE_TRAFFIC_SQL} b USING (airport)
WHERE a.movements IS DISTINCT FROM b.movements
"""


def airport_count_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return airport codes whose counts differ because legacy reports ignored CSV quoting."""
    return legacy.compare_airport_counts(read_table(spark, data_dir, "flight_lines"))
