"""Streaming jobs that process each message exactly once from an at-least-once source."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from flightlens.analytics.itineraries import TRIP_KEYS
from flightlens.operators.joins import (
    join_lookup,
    measure,
    prefilter_by_keys,
    checkpoint_with_size,
)
from flightlens.sinks.serving import build_trip_key
from flightlens.storage import folders
from flightlens.storage.workspace import checkpoint
from flightlens.streaming.base import ROCKSDB_STATE_STORE_CONF, StreamJob


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on the integer column ``key``. The state store holds only the keys.

    Spark's streaming deduplication has no map-side step, so all duplicates of a hot key would be
    shuffled to one task. Deduplicating within each Arrow batch first prevents that skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[key].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


class DistinctFlights(StreamJob):
    """Appends each flight report to a table once, regardless of duplicates or late arrival."""

    columns = (
        "flight_id",
        "flight_date",
        "carrier",
        "origin",
        "dest",
        "dep_time",
        "dep_delay",
        "arr_delay",
    )
    settings = ROCKSDB_STATE_STORE_CONF

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        writer = deduplicate_stream(stream, "flight_id").writeStream.format("parquet")
        return writer.option("path", f"{self.path}/flights")

    def result(self) -> DataFrame:
        schema = (
            "flight_id bigint, flight_date date, carrier string, origin string, dest string, "
            "dep_time string, dep_delay double, arr_delay double"
        )
        return self.spark.read.schema(schema).parquet(f"{self.path}/flights")


class TripLookups(StreamJob):
    """Looks up each trip request exactly once in the serving table ``itineraries_df``."""

    source = "trip_requests"
    columns = ("request_id", *TRIP_KEYS)
    settings = ROCKSDB_STATE_STORE_CONF

    def __init__(
        self, spark: SparkSession, path: str, itineraries_df: DataFrame
    ) -> None:
        super().__init__(spark, path)
        found_col = lit(True).alias("found")
        self._trips = measure(
            itineraries_df.select("comp", found_col, "otime", "dtime", "delay")
        )
        self._answers = f"{path}/answers"

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        folders.make_directory(self.spark, self._answers)
        requests_df = deduplicate_stream(
            stream.select("request_id", build_trip_key()), "request_id"
        )
        return requests_df.writeStream.foreachBatch(self._answer)

    def _answer(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch even if it was already written, or its state is not committed.
        requests_df = checkpoint(batch_df)
        output_path = f"{self._answers}/batch-{batch_id}"
        if folders.exists(self.spark, output_path):
            return
        with folders.staged_folder(self.spark, output_path) as staging_path:
            self.look_up(requests_df).write.parquet(staging_path)

    def matching_trips(self, requests_df: DataFrame) -> DataFrame:
        """Prefilter the itinerary table by the batch's join keys without shuffling the table."""
        return prefilter_by_keys(self._trips.df, requests_df, ["comp"])

    def look_up(self, requests_df: DataFrame) -> DataFrame:
        """Left-join a materialized batch of ``request_id`` and ``comp`` to the itinerary table."""
        trips = (
            self._trips
            if self._trips.is_small
            else checkpoint_with_size(self.matching_trips(requests_df))
        )
        joined_df = join_lookup(
            requests_df, trips, ["comp"], "left", spread_by=["request_id"]
        )
        return joined_df.fillna(False, ["found"])

    def result(self) -> DataFrame:
        schema = "request_id long, comp string, found boolean, otime string, dtime string, delay double"
        return self.spark.read.schema(schema).parquet(
            self._answers, recursiveFileLookup=True
        )
