"""Handling of malformed rows, which are missing a field that a job requires."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, when

from flightlens.functions.predicates import all_not_null

OnMalformed = Literal["drop", "bucket"]

# The key value under which reports count malformed rows.
ERROR_CODE = "error"


def should_bucket_malformed(on_malformed: OnMalformed) -> bool:
    """Validate ``on_malformed`` and return whether malformed rows should be counted."""
    if on_malformed not in get_args(OnMalformed):
        raise ValueError(
            f"on_malformed must be one of {get_args(OnMalformed)}: {on_malformed!r}"
        )
    return on_malformed == "bucket"


def drop_malformed(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any required column."""
    return df.filter(all_not_null(*required_cols))


def bucket_malformed(
    df: DataFrame, required_cols: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Flag rows with a null required column as ``is_malformed`` and set their ``keys`` to the error code."""
    is_malformed = ~all_not_null(*required_cols)
    bucketed_keys = {
        key: when(is_malformed, ERROR_CODE).otherwise(col(key)) for key in keys
    }
    return df.withColumns({**bucketed_keys, "is_malformed": is_malformed})


def count_matches(
    df: DataFrame,
    keys: Sequence[str],
    condition: Column,
    required_cols: Sequence[str],
    output_col: str,
    on_malformed: OnMalformed = "drop",
) -> DataFrame:
    """Count the well-formed rows that meet ``condition`` per key, omitting keys with no matches.

    With ``"bucket"``, every malformed row is counted under the error code, regardless of
    ``condition``.
    """
    if should_bucket_malformed(on_malformed):
        matched_df = bucket_malformed(df, required_cols, keys).filter(
            col("is_malformed") | condition
        )
    else:
        matched_df = drop_malformed(df, required_cols).filter(condition)
    return matched_df.groupBy(*keys).agg(count("*").alias(output_col))
