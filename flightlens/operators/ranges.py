"""Aggregates over ranges of an integer axis such as minutes or days, without range joins.

Inputs are expected to be pre-aggregated by key and position, so a key's row count depends on the
length of the axis and not on its number of events.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    lit,
    sequence,
    zeroifnull,
)

from flightlens.functions.keys import prepend_key_hash
from flightlens.functions.numbers import floor_div

_BLOCK_SIZE_MULTIPLIER = 20
_FAN_OUT = 6


class SumFrame(NamedTuple):
    """A window frame that sums an integer ``column`` from offset ``first`` to ``last``, inclusive."""

    column: str
    first: int
    last: int

    def total(self, window: WindowSpec) -> Column:
        """Compute the sum as a difference of running totals, so cost is independent of width."""
        sum_through_last, sum_before_first = (
            zeroifnull(
                F.sum(self.column).over(
                    window.rangeBetween(Window.unboundedPreceding, end)
                )
            )
            for end in (self.last, self.first - 1)
        )
        return sum_through_last - sum_before_first


def add_range_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    max_offsets: tuple[int, int],
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add window columns whose frames stay within ``max_offsets`` (lookback, lookahead) of a row.

    Each key's axis is split into blocks that can be processed in parallel. Rows near a boundary
    are replicated to the adjacent block, which adds about five percent to the shuffle.
    """
    lookback, lookahead = (max(0, offset) for offset in max_offsets)
    block_size = _BLOCK_SIZE_MULTIPLIER * (lookback + lookahead + 1)
    pos = col(position)
    block_ids = sequence(
        floor_div(pos - lookahead, block_size), floor_div(pos + lookback, block_size)
    )
    blocks = df.withColumn("_block", explode(block_ids))
    window = Window.partitionBy(*prepend_key_hash("_block", *keys)).orderBy(position)
    deduplicated = blocks.withColumns(build_columns(window)).filter(
        col("_block") == floor_div(pos, block_size)
    )
    return deduplicated.drop("_block")


def add_sliding_sums(
    df: DataFrame, keys: Sequence[str], position: str, frames: Mapping[str, SumFrame]
) -> DataFrame:
    """Add a sliding sum for each frame; an empty frame sums to 0."""
    max_offsets = max(-f.first for f in frames.values()), max(
        f.last for f in frames.values()
    )
    return add_range_window_columns(
        df,
        keys,
        position,
        max_offsets,
        lambda window: {name: f.total(window) for name, f in frames.items()},
    )


def count_lower_in_range(
    points: DataFrame, probes: DataFrame, keys: Sequence[str], longest_range: int
) -> DataFrame:
    """Per key, count the ``pairs`` of a probe and a lower-valued point within the probe's range.

    ``points`` has ``position``, ``value`` and ``weight``. ``probes`` has ``first`` and ``last``
    (an inclusive range of positions), ``value`` and ``weight``. Each pair contributes the product
    of its weights.

    Pairs are never materialized. As in a segment tree, the axis is split into aligned blocks of
    1, 6, 36, ... positions. A point is assigned to one block of each size, and a probe to the few
    blocks that exactly cover its range. One running sum per block, ordered by value, then counts
    the lower points for all probes at once.
    """
    block_sizes = [1]
    while block_sizes[-1] * _FAN_OUT <= longest_range:
        block_sizes.append(block_sizes[-1] * _FAN_OUT)
    size, block = col("_size"), col("_block")
    first, last = col("first"), col("last")

    point_blocks = points.withColumn("_size", explode(lit(block_sizes))).select(
        *keys,
        size,
        floor_div(col("position"), size).alias("_block"),
        "value",
        col("weight").alias("_points"),
        lit(0).alias("_probes"),
    )
    parent_start = floor_div(block, _FAN_OUT) * _FAN_OUT * size
    block_in_range = (block * size >= first) & ((block + 1) * size <= last + 1)
    parent_in_range = (parent_start >= first) & (
        parent_start + _FAN_OUT * size <= last + 1
    )
    probe_blocks = (
        probes.filter(first <= last)
        .withColumn("_size", explode(lit(block_sizes)))
        .withColumn(
            "_block", explode(sequence(floor_div(first, size), floor_div(last, size)))
        )
        .filter(block_in_range & ((size == block_sizes[-1]) | ~parent_in_range))
        .select(*keys, size, block, "value", lit(0), "weight")
    )
    # Probes have _points = 0, so they sort before points of equal value and ties are not counted.
    running_window = (
        Window.partitionBy(*prepend_key_hash("_block", "_size", *keys))
        .orderBy("value", "_points")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        point_blocks.union(probe_blocks)
        .withColumn("_lower", F.sum("_points").over(running_window))
        .filter(col("_probes") > 0)
        .groupBy(*keys)
        .agg(F.sum(col("_probes") * col("_lower")).alias("pairs"))
    )


def sessionize_intervals(
    df: DataFrame, keys: Sequence[str], start: str, end: str, max_gap: int
) -> DataFrame:
    """Assign the same ``run`` number to intervals that overlap or are at most ``max_gap`` apart."""
    window = Window.partitionBy(*keys).orderBy(start, end)
    max_previous_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = coalesce(col(start) - max_previous_end > max_gap, lit(True))
    flagged_df = df.withColumn("_opens", is_new_session)
    return flagged_df.withColumn("run", count_if("_opens").over(window)).drop("_opens")
