"""Running totals and previous non-null values over ordered groups of any size.

A window function sorts each group in one task. That is the fastest plan while groups are small,
but becomes a bottleneck when a key is skewed or there is no partition key.
:func:`order_within_groups` measures the largest group first. If it exceeds the limit, the rows are
range-partitioned into slices; each slice is scanned independently and then combined with the
accumulated state of the preceding slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    last,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from flightlens.operators.partitioning import has_large_group
from flightlens.session import get_partition_count
from flightlens.storage.workspace import checkpoint

_GROUP = "_group"
_SLICE = "_slice"
_PLACE = "_place"
_CARRIED = "_carried"
# Slices are hash-partitioned across tasks, so several per task are needed to balance the load.
_SLICES_PER_TASK = 4


def _group(keys: Sequence[str]) -> Column:
    """Combine the keys into one null-safe join key, or a constant if there are no keys."""
    return struct(*keys) if keys else lit(0)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows that are ordered within groups. Create with :func:`order_within_groups`."""

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[Column | str]
    # One row per slice with its last group, or None if the rows are not sliced.
    _open_groups: DataFrame | None = None

    @property
    def is_sliced(self) -> bool:
        """Whether the rows were range-partitioned because a group was too large for one task."""
        return self._open_groups is not None

    @property
    def rows(self) -> DataFrame:
        """The rows with every column added so far."""
        return self._rows.drop(_SLICE, _PLACE)

    def look_back(
        self,
        totals: Mapping[str, Column] | None = None,
        latest: Mapping[str, Column] | None = None,
    ) -> OrderedGroups:
        """Add columns that aggregate the rows strictly before each row in its group.

        ``totals`` are running sums, and 0 on a group's first row. ``latest`` are the most recent
        preceding non-null values, or null if there are none.
        """
        totals, latest = totals or {}, latest or {}
        preceding_window = (
            Window.partitionBy(*self._keys, *([_SLICE] if self.is_sliced else []))
            .orderBy(*self._order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        window_cols = {
            name: zeroifnull(F.sum(value).over(preceding_window))
            for name, value in totals.items()
        }
        window_cols |= {
            name: last(value, True).over(preceding_window)
            for name, value in latest.items()
        }
        df = self._rows.withColumns(window_cols)
        if self.is_sliced:
            prior_state = col(_CARRIED)
            merged_cols = {
                name: col(name) + zeroifnull(prior_state[name]) for name in totals
            }
            merged_cols |= {name: coalesce(name, prior_state[name]) for name in latest}
            df = (
                df.withColumn(_GROUP, _group(self._keys))
                .join(
                    broadcast(self._carried_in(totals, latest)),
                    [_SLICE, _GROUP],
                    "left",
                )
                .withColumns(merged_cols)
                .drop(_GROUP, _CARRIED)
            )
        return replace(self, _rows=df)

    def _carried_in(
        self, totals: Mapping[str, Column], latest: Mapping[str, Column]
    ) -> DataFrame:
        """Return at most one row per slice: the running state of the previous slice's last group."""
        last_group_aggs = (
            self._rows.withColumn(_GROUP, _group(self._keys))
            .join(broadcast(self._open_groups), [_SLICE, _GROUP], "left_semi")
            .groupBy(_SLICE, _GROUP)
            .agg(
                *[F.sum(value).alias(name) for name, value in totals.items()],
                *[
                    max_by(value, when(value.isNotNull(), col(_PLACE))).alias(name)
                    for name, value in latest.items()
                ],
            )
        )
        running_window = Window.partitionBy(_GROUP).orderBy(_SLICE)
        state = struct(
            *[F.sum(name).over(running_window).alias(name) for name in totals],
            *[last(name, True).over(running_window).alias(name) for name in latest],
        )
        next_slice = lead(_SLICE).over(Window.orderBy(_SLICE))
        return last_group_aggs.withColumn(_CARRIED, state).select(
            next_slice.alias(_SLICE), _GROUP, _CARRIED
        )


def order_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    census: DataFrame | None = None,
) -> OrderedGroups:
    """Order ``df`` within each group of ``keys``; ``order`` must be a total order with no ties.

    Group sizes are measured on ``census``. It defaults to ``df``, and may be any table that is
    cheaper to count and has at least as many rows per key.
    """
    if not has_large_group(df if census is None else census, keys):
        return OrderedGroups(df, keys, order)
    sliced_df = (
        df.repartitionByRange(
            _SLICES_PER_TASK * get_partition_count(df.sparkSession), *keys, *order
        )
        .sortWithinPartitions(*keys, *order)
        .withColumns(
            {_SLICE: spark_partition_id(), _PLACE: monotonically_increasing_id()}
        )
    )
    # Range boundaries are sampled, so checkpoint to ensure every reader sees the same slices.
    sliced_df = checkpoint(sliced_df)
    last_groups = sliced_df.groupBy(_SLICE).agg(
        max_by(_group(keys), _PLACE).alias(_GROUP)
    )
    return OrderedGroups(sliced_df, keys, [_PLACE], checkpoint(last_groups))
