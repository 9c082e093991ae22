"""Shared filter predicates for flight rows."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col, lit


def all_not_null(*columns: str) -> Column:
    """Check that no column is null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return reduce(and_, (col(name).isNotNull() for name in columns), lit(True))


def left_on_time() -> Column:
    """Check whether the departure delay is exactly zero; early departures do not count."""
    return col("dep_delay") == 0


def is_fully_on_time() -> Column:
    """Check whether the departure and arrival delays are both exactly zero."""
    return left_on_time() & (col("arr_delay") == 0)


def is_cancelled() -> Column:
    """Check for a cancellation: all delays are null. Diverted flights still have ``dep_delay``."""
    return (
        col("dep_delay").isNull()
        & col("leg_delay").isNull()
        & col("arr_delay").isNull()
    )


def has_distinct_endpoints() -> Column:
    """Check whether origin and destination are both non-null and different."""
    return col("origin") != col("dest")
