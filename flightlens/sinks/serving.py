"""The four serving tables that applications query, and projections to their schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from flightlens.sinks.keyed_table import KeyedTable
from flightlens.sources.tables import SCHEMAS

TRIP_KEY_SEPARATOR = "/"


@dataclass(frozen=True)
class ServingTable:
    """A serving table definition, including its table and column names in the remote database."""

    name: str
    keys: tuple[str, ...]
    remote_name: str
    remote_columns: Mapping[str, str] = field(default_factory=dict)

    @property
    def remote_column_names(self) -> list[str]:
        """The names of all columns in the remote table."""
        names = [column_def.split()[0] for column_def in SCHEMAS[self.name].split(", ")]
        return [self.remote_columns.get(name, name) for name in names]

    def open(self, spark: SparkSession, base_dir: str) -> KeyedTable:
        """Return the Parquet-backed version of this table under ``base_dir``."""
        return KeyedTable(
            spark, f"{base_dir}/{self.name}", SCHEMAS[self.name], self.keys
        )


# Existing applications depend on these table and column names, including the misspelled "carier".
ORIGIN_CARRIERS = ServingTable("origin_carrier_store", ("airport", "carier"), "q2_1")
ORIGIN_DESTINATIONS = ServingTable(
    "origin_destination_store", ("airport", "destination"), "q2_2"
)
ROUTE_CARRIERS = ServingTable(
    "route_carrier_store",
    ("airport", "destination", "carrier"),
    "q2_3_new",
    {"avg_delay": "avg"},
)
ITINERARIES = ServingTable("itinerary_store", ("comp",), "q3_2")


def build_trip_key() -> Column:
    """Build the composite key ``origin/hub/dest/yyyy-MM-dd``, or null if any part is null."""
    separator = lit(TRIP_KEY_SEPARATOR)
    date = col("leg1_date").cast("string")
    return concat("origin", separator, "hub", separator, "dest", separator, date).alias(
        "comp"
    )


def to_origin_carrier_rows(ranking_df: DataFrame) -> DataFrame:
    """Map on-time departures per origin and carrier to the :data:`ORIGIN_CARRIERS` schema."""
    return ranking_df.select(
        col("origin").alias("airport"),
        col("carrier").alias("carier"),
        col("ontime_departures").alias("fcount"),
    )


def to_origin_destination_rows(ranking_df: DataFrame) -> DataFrame:
    """Map on-time departures per route to the :data:`ORIGIN_DESTINATIONS` schema."""
    return ranking_df.select(
        col("origin").alias("airport"),
        col("dest").alias("destination"),
        col("ontime_departures").alias("fcount"),
    )


def to_route_carrier_rows(mean_delays_df: DataFrame) -> DataFrame:
    """Map mean arrival delays per route and carrier to the :data:`ROUTE_CARRIERS` schema."""
    return mean_delays_df.select(
        col("origin").alias("airport"),
        col("dest").alias("destination"),
        "carrier",
        col("mean_arr_delay").alias("avg_delay"),
    )


def to_itinerary_rows(trips_df: DataFrame) -> DataFrame:
    """Map the best trips to the :data:`ITINERARIES` schema.

    ``ddate`` and ``dtime`` are the departure date and time of the second leg.
    """
    return trips_df.select(
        build_trip_key(),
        "origin",
        col("leg1_date").alias("odate"),
        col("leg1_time").alias("otime"),
        col("hub").alias("connectionport"),
        col("leg2_date").alias("ddate"),
        col("leg2_time").alias("dtime"),
        col("dest").alias("destination"),
        "delay",
    )
