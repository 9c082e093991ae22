"""Streaming top-N rankings over flight reports."""

from __future__ import annotations

from abc import abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, date_sub, explode, lit
from pyspark.sql.streaming import DataStreamWriter

from flightlens.analytics.punctuality import filter_ontime, origin_carrier_counts
from flightlens.analytics.traffic import airport_traffic
from flightlens.functions.predicates import all_not_null
from flightlens.operators.ranking import top_n, top_n_per_group
from flightlens.sinks.keyed_table import KeyedTable
from flightlens.streaming.base import StreamJob


class AirportLeaderboard(StreamJob):
    """Overwrites the ranking of the ``n`` busiest airports after every micro-batch."""

    columns = ("origin", "dest")

    def __init__(self, spark: SparkSession, path: str, n: int = 1000) -> None:
        super().__init__(spark, path)
        self.n = n
        schema = "airport string, movements bigint, rank bigint"
        self.table = KeyedTable(spark, f"{path}/ranking", schema, ["airport"])

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        totals_df = airport_traffic(stream)
        return totals_df.writeStream.outputMode("complete").foreachBatch(self._publish)

    def _publish(self, totals_df: DataFrame, batch_id: int) -> None:
        self.table.replace(top_n(totals_df, "movements", ["airport"], self.n))

    def result(self) -> DataFrame:
        return self.table.read()


class _CarrierLeaderboard(StreamJob):
    """Maintains the top ``n`` carriers per group by running count.

    Counts never decrease, so a group's new top ``n`` can be computed from its previous top ``n``
    and the carriers updated in the micro-batch. The table is keyed by group and rank, so the upsert
    overwrites carriers that drop out of the ranking.
    """

    _group: ClassVar[str]
    _group_type: ClassVar[str]
    _score: ClassVar[str]

    def __init__(self, spark: SparkSession, path: str, n: int = 10) -> None:
        super().__init__(spark, path)
        self.n = n
        schema = f"{self._group} {self._group_type}, carrier string, {self._score} long, rank long"
        self.table = KeyedTable(spark, f"{path}/ranking", schema, [self._group, "rank"])

    @abstractmethod
    def _counts(self, stream: DataFrame) -> DataFrame:
        """Return the running count per group and carrier."""

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self._counts(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._publish)
        )

    def _publish(self, updates_df: DataFrame, batch_id: int) -> None:
        existing_df = self.table.read().drop("rank").withColumn("updated", lit(False))
        candidates_df = (
            existing_df.unionByName(updates_df.withColumn("updated", lit(True)))
            .repartition(self._group)
            .groupBy(self._group, "carrier")
            .agg(
                F.max(self._score).alias(self._score), F.max("updated").alias("updated")
            )
            .withColumn(
                "updated", F.max("updated").over(Window.partitionBy(self._group))
            )
            .filter("updated")
        )
        self.table.upsert(
            top_n_per_group(
                candidates_df, [self._group], self._score, ["carrier"], self.n
            )
        )

    def result(self) -> DataFrame:
        return self.table.read()


class OriginCarrierRankings(_CarrierLeaderboard):
    """Ranks carriers by on-time departures for each origin."""

    columns = ("origin", "carrier", "dep_delay")
    _group, _group_type, _score = "origin", "string", "ontime_departures"

    def _counts(self, stream: DataFrame) -> DataFrame:
        return origin_carrier_counts(stream)


class WeeklyCarrierLeaders(_CarrierLeaderboard):
    """Ranks carriers by fully on-time flights in seven-day windows that slide by one day."""

    columns = ("flight_date", "carrier", "dep_delay", "arr_delay")
    _group, _group_type, _score = "window_start", "date", "ontime_flights"

    def _counts(self, stream: DataFrame) -> DataFrame:
        # Date arithmetic, unlike F.window, does not depend on the session time zone.
        window_starts = array(*[date_sub("flight_date", days) for days in range(7)])
        return (
            filter_ontime(stream)
            .filter(all_not_null("carrier", "flight_date"))
            .select(explode(window_starts).alias("window_start"), "carrier")
            .groupBy("window_start", "carrier")
            .agg(count("*").alias("ontime_flights"))
        )
