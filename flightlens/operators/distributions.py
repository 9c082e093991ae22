"""Exact percentiles and Pareto splits, computed from histograms instead of sorted rows.

Counts and whole minutes have low cardinality: positive integers that sum to N have fewer than
``sqrt(2 * N)`` distinct values. The windows here run over those values, never over the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from flightlens.functions.numbers import floor_div, floor_fraction
from flightlens.operators.sequences import order_within_groups
from flightlens.storage.workspace import checkpoint


def _build_histogram(
    df: DataFrame, group: Sequence[str], value: str, descending: bool
) -> DataFrame:
    """Count ``rows`` per distinct value, with the preceding and group-wide row counts and sums."""
    counts = (
        df.filter(col(value).isNotNull())
        .groupBy(*group, value)
        .agg(count("*").alias("rows"))
    )
    window = Window.partitionBy(*group).orderBy(
        desc(value) if descending else asc(value)
    )
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    group_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bin_sum = col("rows") * col(value)
    return counts.withColumns(
        {
            "rows_before": zeroifnull(F.sum("rows").over(preceding_window)),
            "sum_before": zeroifnull(F.sum(bin_sum).over(preceding_window)),
            "group_rows": F.sum("rows").over(group_window),
            "group_sum": F.sum(bin_sum).over(group_window),
        }
    )


def exact_percentiles(
    df: DataFrame, group: Sequence[str], value: str, percents: Sequence[int]
) -> DataFrame:
    """Compute nearest-rank percentiles per group.

    Returns ``rows`` and, for each percent K, ``pK``: the value at rank ``ceil(K * rows / 100)``.
    """
    scaled_rank = (col("rows_before") + col("rows")) * 100
    percentiles = [
        F.min(when(scaled_rank >= col("group_rows") * percent, col(value))).alias(
            f"p{percent}"
        )
        for percent in percents
    ]
    histogram = _build_histogram(df, group, value, descending=False)
    return histogram.groupBy(*group).agg(F.sum("rows").alias("rows"), *percentiles)


def _add_head_tail_shares(
    df: DataFrame,
    group: Sequence[str],
    item_count: Column,
    total: Column,
    head_total: Column,
) -> DataFrame:
    sums = df.groupBy(*group).agg(
        F.sum(item_count).alias("items"),
        F.sum(total).alias("total"),
        F.sum(head_total).alias("head_total"),
    )
    tail_total = col("total") - col("head_total")
    return sums.filter(col("items") > 0).withColumns(
        {
            "tail_total": tail_total,
            "head_share": try_divide("head_total", "total"),
            "tail_share": try_divide(tail_total, "total"),
        }
    )


def pareto_split(
    df: DataFrame, group: Sequence[str], score: str, head_fraction: float = 0.2
) -> DataFrame:
    """Split each group's total between its top ``floor(head_fraction * items)`` rows and the rest.

    Returns ``items``, ``total``, ``head_total``, ``tail_total``, ``head_share`` and ``tail_share``.
    """
    remaining_head_rows = floor_fraction(col("group_rows"), head_fraction) - col(
        "rows_before"
    )
    head_rows = greatest(lit(0), least("rows", remaining_head_rows))
    histogram = _build_histogram(df, group, score, descending=True)
    rows = col("rows")
    return _add_head_tail_shares(
        histogram, group, rows, rows * col(score), head_rows * col(score)
    )


def pareto_curve(df: DataFrame, score: str) -> DataFrame:
    """Sum the scores of the top 1%, 2%, ... 100% of rows; a cutoff may split tied scores.

    Returns ``percent``, ``head_items``, ``head_total``, ``head_share`` and ``lowest_score``.
    """
    rows_before = col("rows_before")
    group_rows = col("group_rows")
    # Assign each percent to the bin containing its cutoff. Cutoffs of 0 rows go to the first bin.
    first_pct = when(rows_before == 0, 1).otherwise(
        floor_div(100 * rows_before + 99, group_rows) + 1
    )
    last_pct = least(
        lit(100), floor_div(100 * (rows_before + col("rows")) + 99, group_rows)
    )
    cutoffs = (
        _build_histogram(df, [], score, descending=True)
        .filter(first_pct <= last_pct)
        .withColumn("percent", explode(sequence(first_pct, last_pct)))
        .withColumn("head_items", floor_div(col("percent") * group_rows, 100))
    )
    head_total = col("sum_before") + (col("head_items") - rows_before) * col(score)
    return cutoffs.select(
        col("percent").cast("int"),
        "head_items",
        head_total.alias("head_total"),
        try_divide(head_total, "group_sum").alias("head_share"),
        when(col("head_items") > 0, col(score)).alias("lowest_score"),
    )


def rank_head_tail(
    df: DataFrame, score: str, tiebreak: Sequence[str], head_fraction: float = 0.2
) -> DataFrame:
    """Add each row's ``rank`` by descending score, ``is_head`` and ``cumulative_share``."""
    checkpointed_df = checkpoint(df)
    row_count, total_score = checkpointed_df.agg(count("*"), F.sum(score)).first()
    ranked = order_within_groups(
        checkpointed_df, [], [desc(score), *tiebreak]
    ).look_back(totals={"_rows_before": lit(1), "_sum_before": col(score)})
    rank = col("_rows_before") + 1
    return ranked.rows.select(
        *df.columns,
        rank.alias("rank"),
        (rank <= floor_fraction(lit(row_count), head_fraction)).alias("is_head"),
        try_divide(col("_sum_before") + col(score), lit(total_score)).alias(
            "cumulative_share"
        ),
    )


def head_tail_shares(flagged_df: DataFrame, measure: str) -> DataFrame:
    """Split ``measure`` like :func:`pareto_split`, using an existing ``is_head`` flag."""
    head_value = when(col("is_head"), col(measure)).otherwise(0)
    return _add_head_tail_shares(flagged_df, [], lit(1), col(measure), head_value)
