"""Base class for streaming jobs: output path, checkpointing and trigger modes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flightlens.session import overridden, get_partition_count

# For unbounded state: store it on disk with bounded memory usage, and disable row count tracking.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output under ``path``.

    Reports can arrive weeks late and must still be processed, so no job sets a watermark. Spark
    replays interrupted micro-batches and all writes are idempotent, so restarting a job on the same
    path resumes it with exactly-once semantics.
    """

    #: The source table and the columns that the job reads from it.
    source: ClassVar[str] = "flights"
    columns: ClassVar[Sequence[str]]
    #: Session config overrides that apply only to this query.
    settings: ClassVar[Mapping[str, str]] = {}

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer, leaving the trigger and checkpoint location unset."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has published so far."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. ``"1 minute"``).

        Without an interval, the query processes all available data and then stops.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        conf = {
            "spark.sql.shuffle.partitions": str(get_partition_count(self.spark)),
            **self.settings,
        }
        writer = self._writer(stream_df.select(*self.columns)).trigger(**trigger)
        with overridden(stream_df.sparkSession, conf):
            return writer.start(checkpointLocation=f"{self.path}/progress")

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream_df).awaitTermination()
