"""A keyed Parquet table for streaming upserts, partitioned by time to limit I/O per batch.

Each write is appended under ``period=<first day>/write=<name>`` and becomes visible once its commit
marker exists, which makes it atomic without renames or deletes. Reads merge a period's changes into
its latest snapshot (merge-on-read) and never scan other periods.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import date_sub, lit, pmod, unix_date, when
from pyspark.sql.types import StructType

from flightlens.operators.joins import drop_superseded
from flightlens.session import overridden
from flightlens.storage import folders

_CHANGES, _SNAPSHOT = "changes", "snapshot"
# Makes Spark's writer skip sorting by partition unless a task encounters a second partition.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "2"}


@dataclass(frozen=True, eq=False)
class PeriodTable:
    """A table stored at ``path``, with a DDL ``schema`` and one row per non-null key.

    ``day`` is a date determined by the key, and each period spans ``period_days`` days. A period
    with more than ``compact_after`` live writes is compacted by the batch that updates it.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    day: Column
    period_days: int = 7
    compact_after: int = 16

    @property
    def period(self) -> Column:
        """The start date of a row's period."""
        day_offset = pmod(unix_date(self.day), lit(self.period_days))
        return date_sub(self.day, day_offset)

    def periods_of(self, rows: DataFrame) -> list[str]:
        """Collect the distinct periods in ``rows``; the date range bounds the result size."""
        return [
            row[0]
            for row in rows.select(self.period.cast("string")).distinct().collect()
        ]

    def read(self, periods: Sequence[str] | None = None) -> DataFrame:
        """Return the current rows of the given periods, or of all periods by default."""
        live_writes = self._live_writes(periods).values()
        latest_df = self._scan([writes[-1] for writes in live_writes if writes])
        if older_paths := [path for writes in live_writes for path in writes[:-1]]:
            newer_df = self._scan(
                [path for writes in live_writes for path in writes[1:]]
            )
            superseding_df = newer_df.filter(F.col("change") != "insert")
            latest_df = latest_df.union(
                drop_superseded(
                    self._scan(older_paths), superseding_df, self.keys, "write"
                )
            )
        return self._conform(latest_df.filter(F.col("change") != "delete"))

    def upsert(
        self,
        batch_id: int,
        periods: Sequence[str],
        rows: DataFrame,
        removed: DataFrame | None = None,
        is_new: Column | bool = False,
        in_place: bool = False,
    ) -> None:
        """Upsert ``rows`` and delete the ``removed`` rows, all of which must be within ``periods``.

        Keys must be unique across both inputs. ``is_new`` flags rows whose key is guaranteed not
        to be in the table yet. A batch that is already committed is not written again.

        Set ``in_place`` if each task holds rows from a single period. The rows are then written
        without a shuffle or a sort.
        """
        if not self._committed(f"{batch_id:010d}-{_CHANGES}"):
            changes_df = self._conform(
                rows, when(lit(is_new), "insert").otherwise("upsert")
            )
            if removed is not None:
                changes_df = changes_df.union(self._conform(removed, lit("delete")))
            self._write(changes_df, f"{batch_id:010d}-{_CHANGES}", in_place)
        live_writes = self._live_writes(periods)
        if periods_to_compact := [
            period
            for period in periods
            if len(live_writes[period]) > self.compact_after
        ]:
            snapshot_df = self._conform(self.read(periods_to_compact), lit("insert"))
            self._write(snapshot_df, f"{batch_id:010d}-{_SNAPSHOT}")

    def _conform(self, rows: DataFrame, *change_cols: Column) -> DataFrame:
        columns = [
            F.col(f.name).cast(f.dataType) for f in StructType.fromDDL(self.schema)
        ]
        return rows.select(*columns, *(col.alias("change") for col in change_cols))

    def _write(self, rows: DataFrame, commit_id: str, in_place: bool = False) -> None:
        write_id = f"{commit_id}-{folders.generate_unique_token()}"
        output_df = rows.withColumns({"period": self.period, "write": lit(write_id)})
        if not in_place:
            output_df = output_df.hint("rebalance", "period")
        with overridden(rows.sparkSession, _CONCURRENT_WRITER_CONF if in_place else {}):
            output_df.write.partitionBy("period", "write").mode("append").parquet(
                self.path
            )
        folders.touch(self.spark, f"{self.path}/_committed/{commit_id}/{write_id}")

    def _committed(self, commit_id: str) -> list[str]:
        return folders.list_child_names(
            self.spark, f"{self.path}/_committed/{commit_id}"
        )

    def _partitions(self, directory: str) -> list[str]:
        names = folders.list_child_names(self.spark, directory)
        return [name.split("=")[1] for name in names if "=" in name]

    def _live_writes(self, periods: Sequence[str] | None) -> dict[str, list[str]]:
        """Map each period to the paths of its latest snapshot, if any, and subsequent changes."""
        get_committed = cache(self._committed)
        live_writes = {}
        for period in self._partitions(self.path) if periods is None else periods:
            period_dir, live_writes[period] = f"{self.path}/period={period}", []
            for write_id in reversed(self._partitions(period_dir)):
                if write_id in get_committed(write_id.rpartition("-")[0]):
                    live_writes[period].insert(0, f"{period_dir}/write={write_id}")
                    if _SNAPSHOT in write_id:
                        break
        return live_writes

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        schema = f"{self.schema}, change string, period string, write string"
        reader = self.spark.read.schema(schema)
        return (
            reader.option("basePath", self.path).parquet(*paths)
            if paths
            else reader.parquet()
        )
