"""Readers for results saved as ``key<TAB>value`` text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    left,
    length,
    lit,
    posexplode,
    rtrim,
    split,
    substr,
    substring_index,
)


def split_key_value(line: Column) -> tuple[Column, Column]:
    """Split a line into key and value at the first tab. Without a tab, the value is empty."""
    key = substring_index(line, "\t", 1)
    return key, substr(line, length(key) + 2)


def read_key_value_text(spark: SparkSession, path: str) -> DataFrame:
    """Read every line under ``path`` as ``key`` and ``value``, untrimmed and never null."""
    key, value = split_key_value(col("value"))
    return spark.read.text(path).select(key.alias("key"), value.alias("value"))


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read an ordered report as ``position`` (the 1-based line number), ``key`` and ``value``.

    A report is a single small file. Its values are numeric, so lines are split at the last tab.
    """
    lines = split(rtrim("value", lit("\n")), "\n")
    indexed_df = (
        spark.read.text(path, wholetext=True)
        .select(posexplode(lines).alias("index", "line"))
        .filter(col("line") != "")
    )
    value = substring_index("line", "\t", -1)
    return indexed_df.select(
        (col("index") + 1).cast("long").alias("position"),
        left("line", length("line") - length(value) - 1).alias("key"),
        value.alias("value"),
    )
