"""Streaming ingestion of raw flight lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, isnull
from pyspark.sql.streaming import DataStreamWriter

from flightlens.functions.predicates import all_not_null
from flightlens.jobs.loading import LOADED_SCHEMA, write_classified_lines
from flightlens.sources.flight_files import FLIGHT_FIELDS
from flightlens.storage import folders
from flightlens.streaming.base import StreamJob

_OUTPUT_TABLES = ("flights", "quarantine")


class FlightLoader(StreamJob):
    """Appends parsed flights to the ``flights/`` table and invalid lines to ``quarantine/``.

    Each micro-batch is parsed once and committed to each table as a ``batch=<id>`` partition with
    a single rename. Retries are idempotent: only missing partitions are added.
    """

    source = "flight_lines"
    columns = ("file_name", "raw_line")

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        for table_name in _OUTPUT_TABLES:
            folders.make_directory(self.spark, f"{self.path}/{table_name}")
        return stream.writeStream.foreachBatch(self._load)

    def _load(self, lines_df: DataFrame, batch_id: int) -> None:
        flights_path, quarantine_path = (
            f"{self.path}/{table_name}/batch={batch_id}"
            for table_name in _OUTPUT_TABLES
        )
        if folders.exists(self.spark, flights_path):
            return
        with folders.temporary_path(self.spark, self.path, "triage") as classified_path:
            loaded_path, invalid_df = write_classified_lines(lines_df, classified_path)
            if not folders.exists(self.spark, quarantine_path):
                with folders.staged_folder(self.spark, quarantine_path) as staging_path:
                    invalid_df.write.parquet(staging_path)
            folders.publish(self.spark, loaded_path, flights_path)

    def flights(self) -> DataFrame:
        """Return the parsed flights loaded so far, with their source file names."""
        return (
            self.spark.read.schema(LOADED_SCHEMA)
            .parquet(f"{self.path}/flights")
            .drop("batch")
        )

    def quarantine(self) -> DataFrame:
        """Return the quarantined raw lines, with their source file names."""
        reader = self.spark.read.schema("file_name string, raw_line string")
        return reader.parquet(f"{self.path}/quarantine").drop("batch")

    def result(self) -> DataFrame:
        """Return the ``loaded``, ``complete`` and ``quarantined`` line counts per input file."""
        return (
            self.flights()
            .select("file_name", all_not_null(*FLIGHT_FIELDS).alias("is_complete"))
            .unionByName(
                self.quarantine().select("file_name"), allowMissingColumns=True
            )
            .groupBy("file_name")
            .agg(
                count("is_complete").alias("loaded"),
                count_if("is_complete").alias("complete"),
                count_if(isnull("is_complete")).alias("quarantined"),
            )
        )
