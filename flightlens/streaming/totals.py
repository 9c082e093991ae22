"""Running aggregates whose changed rows are upserted after every micro-batch.

Updates contain full totals rather than deltas, so the upserts are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import DataStreamWriter

from flightlens.analytics.delays import ROUTE_DELAY_FIELDS, route_carrier_mean_delay
from flightlens.functions import schedule
from flightlens.functions.numbers import floor_div
from flightlens.functions.predicates import left_on_time, all_not_null
from flightlens.sinks.period_table import PeriodTable
from flightlens.sinks.serving import ROUTE_CARRIERS, to_route_carrier_rows
from flightlens.storage.workspace import checkpoint
from flightlens.streaming.base import ROCKSDB_STATE_STORE_CONF, StreamJob


class RouteCarrierMeans(StreamJob):
    """Upserts the running mean arrival delay per route and carrier into the serving table."""

    columns = ROUTE_DELAY_FIELDS

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.table = ROUTE_CARRIERS.open(spark, path)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        writer = to_route_carrier_rows(route_carrier_mean_delay(stream)).writeStream
        return writer.outputMode("update").foreachBatch(
            lambda batch_df, _: self.table.upsert(batch_df)
        )

    def result(self) -> DataFrame:
        return self.table.read()


class HourlyDepartures(StreamJob):
    """Counts departures per origin and scheduled hour, with late reports counted separately.

    Lateness is based on ``reported_at`` rather than processing time, so the counts do not depend
    on micro-batch boundaries.
    """

    columns = ("origin", "flight_date", "dep_time", "dep_delay", "reported_at")
    settings = ROCKSDB_STATE_STORE_CONF

    def __init__(
        self, spark: SparkSession, path: str, late_after_hours: int = 48
    ) -> None:
        super().__init__(spark, path)
        self.late_after_hours = late_after_hours
        schema = (
            "origin string, hour_start timestamp, departures bigint, ontime_departures bigint, "
            "late_reports bigint"
        )
        date_col = schedule.utc_date("hour_start")
        self.table = PeriodTable(
            spark, f"{path}/hours", schema, ["origin", "hour_start"], date_col
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        departure_minute = col("leaves")
        deadline = schedule.minute_to_timestamp(
            departure_minute + 60 * self.late_after_hours
        )
        is_late = col("reported_at") > deadline
        hour_start = schedule.minute_to_timestamp(floor_div(departure_minute, 60) * 60)
        hourly_df = (
            stream.filter(all_not_null("origin") & schedule.is_scheduled())
            .withColumn("leaves", schedule.departure_minute())
            .groupBy("origin", hour_start.alias("hour_start"))
            .agg(
                count_if(~is_late).alias("departures"),
                count_if(~is_late & left_on_time()).alias("ontime_departures"),
                count_if(is_late).alias("late_reports"),
            )
        )
        return hourly_df.writeStream.outputMode("update").foreachBatch(self._save)

    def _save(self, updates_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch even if it was already written, or its state is not committed.
        hourly_df = checkpoint(updates_df)
        self.table.upsert(batch_id, self.table.periods_of(hourly_df), hourly_df)

    def result(self) -> DataFrame:
        return self.table.read()
