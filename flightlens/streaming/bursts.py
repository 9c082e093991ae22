"""Sessionize delayed departures into bursts, which late data can extend or merge at any time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import DataStreamWriter

from flightlens.functions import schedule
from flightlens.functions.numbers import floor_div
from flightlens.functions.predicates import all_not_null
from flightlens.operators.joins import prefilter_by_keys
from flightlens.operators.ranges import sessionize_intervals
from flightlens.sinks.period_table import PeriodTable
from flightlens.storage.workspace import checkpoint
from flightlens.streaming.base import StreamJob

_PARTIAL_BURST_SCHEMA = (
    "origin string, day date, first long, last long, flights long, delay_minutes double"
)
_ORIGIN_DAY_KEYS = ["origin", "day"]


def _burst_merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge partial bursts into one."""
    agg_funcs = {
        "first": F.min,
        "last": F.max,
        "flights": F.sum,
        "delay_minutes": F.sum,
    }
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]


class DelayBursts(StreamJob):
    """Groups each origin's delayed departures into bursts with no gap over ``gap_minutes``.

    Spark's session windows can be updated only by dropping late rows or by rewriting all sessions
    in every batch. This job instead merges each batch into the stored bursts that it affects.
    Stored bursts are split at midnight, so a batch needs only the origins and days it contains.
    """

    columns = ("origin", "flight_date", "dep_time", "dep_delay")

    def __init__(self, spark: SparkSession, path: str, gap_minutes: int = 60) -> None:
        super().__init__(spark, path)
        self.gap_minutes = gap_minutes
        self.table = PeriodTable(
            spark,
            f"{path}/days",
            _PARTIAL_BURST_SCHEMA,
            ["origin", "first"],
            col("day"),
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        delayed_df = stream_df.filter(
            all_not_null("origin") & schedule.is_scheduled() & (col("dep_delay") > 0)
        )
        departures_df = delayed_df.select(
            "origin", schedule.departure_minute().alias("minute"), "dep_delay"
        )
        return departures_df.writeStream.foreachBatch(self._merge)

    def _fragments(self, departures_df: DataFrame) -> DataFrame:
        """Pre-aggregate departures into time buckets short enough that none spans two bursts."""
        bucket = floor_div(col("minute"), self.gap_minutes + 1).alias("slot")
        day = schedule.minute_to_date(col("minute")).alias("day")
        partial_bursts_df = departures_df.groupBy("origin", day, bucket).agg(
            F.min("minute").alias("first"),
            F.max("minute").alias("last"),
            count("*").alias("flights"),
            F.sum("dep_delay").alias("delay_minutes"),
        )
        return partial_bursts_df.drop("slot")

    def _merge(self, departures_df: DataFrame, batch_id: int) -> None:
        partial_bursts_df = checkpoint(self._fragments(departures_df))
        periods = self.table.periods_of(partial_bursts_df)
        if not periods:
            return
        existing_df = prefilter_by_keys(
            self.table.read(periods), partial_bursts_df, _ORIGIN_DAY_KEYS
        )
        combined_df = existing_df.withColumn("is_new", lit(False)).unionByName(
            partial_bursts_df.withColumn("is_new", lit(True))
        )
        burst_window = Window.partitionBy(*_ORIGIN_DAY_KEYS, "run")
        affected_df = (
            sessionize_intervals(
                combined_df, _ORIGIN_DAY_KEYS, "first", "last", self.gap_minutes
            )
            .withColumns(
                {
                    "start": F.min("first").over(burst_window),
                    "grew": F.max("is_new").over(burst_window),
                }
            )
            .filter("grew")
        )
        merged_df = affected_df.groupBy(*_ORIGIN_DAY_KEYS, "run").agg(
            *_burst_merge_aggregates()
        )
        superseded_df = affected_df.filter(
            ~col("is_new") & (col("first") != col("start"))
        )
        self.table.upsert(batch_id, periods, merged_df, removed=superseded_df)

    def result(self) -> DataFrame:
        """Return bursts of at least two flights.

        Single-flight bursts are also stored, because later data may extend them.
        """
        return (
            sessionize_intervals(
                self.table.read(), ["origin"], "first", "last", self.gap_minutes
            )
            .groupBy("origin", "run")
            .agg(*_burst_merge_aggregates())
            .filter(col("flights") >= 2)
            .select(
                "origin",
                schedule.minute_to_timestamp(col("first")).alias("burst_start"),
                schedule.minute_to_timestamp(col("last")).alias("burst_end"),
                "flights",
                "delay_minutes",
            )
        )
