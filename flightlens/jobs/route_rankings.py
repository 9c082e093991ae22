"""Route delay rankings, updated incrementally from saved totals with each quarterly delivery."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, trunc, when

from flightlens.analytics.delays import (
    ROUTE_KEYS,
    ROUTE_CARRIER_KEYS,
    route_carrier_totals,
    with_mean_delay,
)
from flightlens.functions.schedule import utc_date
from flightlens.operators.ranking import row_number_in_group
from flightlens.storage import folders

_SCHEMA = (
    "delivery date, origin string, dest string, carrier string, flights bigint, "
    "delay_minutes double, mean_arr_delay double, rank bigint"
)


def list_report_quarters(flights: DataFrame) -> list[date]:
    """Return the sorted start dates of the UTC quarters in which reports were received."""
    quarters = flights.select(trunc(utc_date("reported_at"), "quarter")).distinct()
    return sorted(row[0] for row in quarters.collect())


def is_reported_in_quarter(quarter: date) -> Column:
    """Match reports in a quarter, using a range filter that allows Parquet predicate pushdown."""
    if quarter.day != 1 or quarter.month % 3 != 1:
        raise ValueError(f"{quarter} is not the first day of a quarter")
    next_quarter = (quarter + timedelta(days=92)).replace(day=1)
    start, end = (
        datetime.combine(day, time(), timezone.utc) for day in (quarter, next_quarter)
    )
    return (col("reported_at") >= start) & (col("reported_at") < end)


@dataclass(frozen=True)
class RouteRankingStore:
    """Ranking state stored under ``path``, with one snapshot directory per applied delivery.

    Each snapshot holds the running totals for every route and carrier, with ``rank`` set only for
    the routes updated by that delivery. Snapshots are committed with a single rename, so each
    delivery is applied atomically.
    """

    spark: SparkSession
    path: str

    def deliveries(self) -> list[date]:
        """Return the dates of the applied deliveries in ascending order."""
        names = folders.list_child_names(self.spark, self.path)
        return [
            date.fromisoformat(name)
            for name in names
            if re.fullmatch(r"[\d-]{10}", name)
        ]

    def apply(self, delivery: date, flights: DataFrame) -> bool:
        """Merge a delivery's flights into the totals. Return False if it was already applied."""
        applied = self.deliveries()
        if delivery in applied:
            return False
        if applied and delivery < applied[-1]:
            raise ValueError(
                f"delivery {delivery} is older than the last applied, {applied[-1]}"
            )

        new_totals = route_carrier_totals(flights).withColumn("touched", lit(True))
        saved_totals = self._read(applied[-1:]).withColumn("touched", lit(False))
        totals = (
            new_totals.union(saved_totals.select(*new_totals.columns))
            .repartition(*ROUTE_KEYS)
            .groupBy(*ROUTE_CARRIER_KEYS)
            .agg(
                F.sum("flights").alias("flights"),
                F.sum("delay_minutes").alias("delay_minutes"),
                F.max("touched").alias("touched"),
            )
        )
        rank = when(
            F.max("touched").over(Window.partitionBy(*ROUTE_KEYS)),
            row_number_in_group(ROUTE_KEYS, [desc("mean_arr_delay"), "carrier"]),
        )
        snapshot = with_mean_delay(totals).withColumns(
            {"delivery": lit(delivery), "rank": rank}
        )
        with folders.staged_folder(
            self.spark, f"{self.path}/{delivery}"
        ) as staging_path:
            snapshot.drop("touched").write.parquet(staging_path)
        return True

    def apply_quarters(self, flights: DataFrame, quarters: list[date]) -> None:
        """Apply the given closed ``quarters`` oldest first, skipping any already applied."""
        for quarter in sorted(quarters):
            self.apply(quarter, flights.filter(is_reported_in_quarter(quarter)))

    def history(self, n: int = 10) -> DataFrame:
        """Return the ``n`` most delayed carriers per updated route, as of each delivery."""
        return (
            self._read(self.deliveries()).filter(col("rank") <= n).drop("delay_minutes")
        )

    def _read(self, deliveries: list[date]) -> DataFrame:
        paths = [f"{self.path}/{delivery}" for delivery in deliveries]
        return self.spark.read.schema(_SCHEMA).parquet(*paths)
