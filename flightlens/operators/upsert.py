"""Last-write-wins deduplication and upserts by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, struct

from flightlens.functions.keys import prepend_key_hash


def get_latest_by_key(
    df: DataFrame, keys: Sequence[str], sequence: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``sequence`` per key, breaking ties on the other columns.

    Uses an aggregation instead of a window, so hot keys are partially aggregated before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *sequence)]
    latest_row = F.max(struct(*sequence, *value_cols)).alias("_latest")
    latest_df = df.groupBy(*prepend_key_hash(*keys)).agg(latest_row)
    return latest_df.select(*keys, "_latest.*").select(*df.columns)


def upsert_by_key(
    existing: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    sequence: Sequence[str] = (),
) -> DataFrame:
    """Insert new keys, replace matching ones and keep every other row of ``existing``.

    If a key has several updates, the one with the greatest ``sequence`` is applied. Sequence
    columns that are not in ``existing`` are dropped from the result.
    """
    latest_updates = get_latest_by_key(updates, keys, sequence)
    value_cols = [name for name in existing.columns if name not in keys]
    joined_df = existing.select(*keys, struct(*value_cols).alias("_old")).join(
        latest_updates.select(*keys, struct(*value_cols).alias("_new")),
        list(keys),
        "full",
    )
    merged_df = joined_df.select(*keys, coalesce("_new", "_old").alias("_row"))
    return merged_df.select(*keys, "_row.*").select(*existing.columns)
