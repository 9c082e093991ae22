"""Incrementally maintain the best trip per key as reports for its legs arrive in either order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from flightlens.analytics.itineraries import TRIP_KEYS
from flightlens.analytics.legs import (
    CONNECTION_KEYS,
    LEG_FIELDS,
    LEG_GROUP_KEYS,
    select_best_legs,
    first_legs,
    prepare_legs,
    second_legs,
)
from flightlens.functions.keys import prepend_key_hash
from flightlens.operators.joins import join_expanding, prefilter_by_keys
from flightlens.sinks.period_table import PeriodTable
from flightlens.storage.workspace import checkpoint
from flightlens.streaming.base import StreamJob

_LEG_SCHEMA = (
    "hub string, leg1_date date, leg int, airport string, delay double, dep_time string"
)
_TRIP_SCHEMA = (
    "origin string, hub string, dest string, leg1_date date, "
    "leg1_time string, leg2_time string, delay double"
)


def _trips(
    first_legs_df: DataFrame, second_legs_df: DataFrame, period: Column
) -> DataFrame:
    return join_expanding(
        first_legs(first_legs_df, leg1_time="dep_time", leg1_is_new="is_new"),
        second_legs(
            second_legs_df, leg2_time="dep_time", delay="delay", leg2_is_new="is_new"
        ),
        CONNECTION_KEYS,
        apart_by=period,
    )


class Itineraries(StreamJob):
    """Upserts the trips that each batch creates or improves.

    A stream-stream join would keep every flight in state and emit every matching pair. This job
    stores only the best leg per route and day, in a separate state table. Each batch reads back
    only the hubs and days that it contains.
    """

    columns = LEG_FIELDS

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.legs = PeriodTable(
            spark, f"{path}/legs", _LEG_SCHEMA, LEG_GROUP_KEYS, col("leg1_date")
        )
        self.trips = PeriodTable(
            spark, f"{path}/trips", _TRIP_SCHEMA, TRIP_KEYS, col("leg1_date")
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._match)

    def _match(self, flights_df: DataFrame, batch_id: int) -> None:
        batch_legs_df = checkpoint(
            select_best_legs(prepare_legs(flights_df)).drop("flights")
        )
        periods = self.legs.periods_of(batch_legs_df)
        if not periods:
            return
        existing_legs_df = prefilter_by_keys(
            self.legs.read(periods), batch_legs_df, CONNECTION_KEYS
        )
        # Ties keep the existing leg, so "improved" is true only for new or strictly better legs.
        best_leg = F.min(struct("delay", "dep_time", col("in_batch").alias("improved")))
        legs_df = checkpoint(
            existing_legs_df.withColumn("in_batch", lit(False))
            .unionByName(batch_legs_df.withColumn("in_batch", lit(True)))
            .groupBy(*prepend_key_hash(*LEG_GROUP_KEYS))
            .agg(best_leg.alias("best"), bool_and("in_batch").alias("is_new"))
            .select(*LEG_GROUP_KEYS, "best.*", "is_new")
        )
        improved_df = legs_df.filter("improved")
        unchanged_df = legs_df.filter(~col("improved"))
        # Trips far outnumber legs, so partition the legs by period instead of shuffling the trips.
        period = self.trips.period
        trips_df = _trips(improved_df, legs_df, period).union(
            _trips(unchanged_df, improved_df, period)
        )
        is_new = col("leg1_is_new") | col("leg2_is_new")
        # Write trips first: until the legs are committed, a retried batch computes the same trips.
        self.trips.upsert(batch_id, periods, trips_df, is_new=is_new, in_place=True)
        self.legs.upsert(batch_id, periods, improved_df, is_new=col("is_new"))

    def result(self) -> DataFrame:
        return self.trips.read()
