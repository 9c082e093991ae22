"""Skew-aware partitioning based on measured group sizes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from flightlens.session import get_max_group_rows, get_partition_count


def has_large_group(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key has more rows than the session's per-task limit."""
    group_sizes = df.groupBy(*keys).agg(count("*").alias("_rows"))
    max_group_size = group_sizes.agg(F.max("_rows")).first()[0] or 0
    return max_group_size > get_max_group_rows(df.sparkSession)


def make_key_partitioner(
    df: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that repartitions by ``keys``, or a no-op if ``df`` has a large group.

    After repartitioning, any chain of windows and aggregations within those groups runs without
    another shuffle. With the no-op, each operation shuffles on its own finer-grained keys as usual.
    """
    if has_large_group(df, keys):
        return lambda input_df: input_df
    return lambda input_df: input_df.repartition(
        get_partition_count(df.sparkSession), *keys
    )
