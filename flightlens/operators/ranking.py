"""Top-N selections and rankings, all with a total order so that results are deterministic.

``ties="break"`` keeps rows of equal score and orders them by the ``tiebreak`` columns, ascending.
``ties="collapse"`` keeps one row per distinct score, as earlier reports did.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, col, desc, lit

from flightlens.operators.sequences import order_within_groups
from flightlens.operators.upsert import get_latest_by_key
from flightlens.storage.workspace import checkpoint

TiePolicy = Literal["break", "collapse"]


def should_collapse_ties(ties: TiePolicy) -> bool:
    """Validate ``ties`` and return whether to keep only one row per distinct score."""
    if ties not in get_args(TiePolicy):
        raise ValueError(f"ties must be one of {get_args(TiePolicy)}: {ties!r}")
    return ties == "collapse"


def require_positive(n: int) -> int:
    """Return ``n``, raising ``ValueError`` if it is less than 1."""
    if n < 1:
        raise ValueError(f"n must be at least 1, not {n}")
    return n


def deduplicate_by_score(
    df: DataFrame, group: Sequence[str], score: str, tiebreak: Sequence[str]
) -> DataFrame:
    """Keep the row with the greatest ``tiebreak`` for each group and score."""
    return get_latest_by_key(df, [*group, score], tiebreak)


def apply_tie_policy(
    df: DataFrame,
    group: Sequence[str],
    score: str,
    tiebreak: Sequence[str],
    ties: TiePolicy,
) -> DataFrame:
    """Deduplicate by score if ``ties`` is ``"collapse"``; otherwise return ``df`` unchanged."""
    return (
        deduplicate_by_score(df, group, score, tiebreak)
        if should_collapse_ties(ties)
        else df
    )


def row_number_in_group(group: Sequence[str], order: Sequence[Column | str]) -> Column:
    """Return the 1-based row number per group. Intended for aggregated data with small groups."""
    return F.row_number().over(Window.partitionBy(*group).orderBy(*order)).cast("long")


def top_n(
    df: DataFrame,
    score: str,
    tiebreak: Sequence[str],
    n: int,
    ties: TiePolicy = "break",
) -> DataFrame:
    """Return the global top ``n`` rows with their ``rank``. Each task emits at most ``n`` rows."""
    order = [desc(score), *tiebreak]
    top_df = (
        apply_tie_policy(df, [], score, tiebreak, ties)
        .orderBy(*order)
        .limit(require_positive(n))
    )
    return top_df.withColumn("rank", row_number_in_group([], order))


def first_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their ``rank``.

    The filter is applied directly to the row number, so Spark limits each group before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    limited_df = df.withColumn("rank", row_number).filter(
        col("rank") <= require_positive(n)
    )
    return limited_df.withColumn("rank", col("rank").cast("long"))


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    score: str,
    tiebreak: Sequence[str],
    n: int,
    ties: TiePolicy = "break",
) -> DataFrame:
    """Return the ``n`` highest-scoring rows of each group, with their ``rank``."""
    candidates = apply_tie_policy(df, group, score, tiebreak, ties)
    return first_n_per_group(candidates, group, [desc(score), *tiebreak], n)


def bottom_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    score: str,
    tiebreak: Sequence[str],
    n: int,
    ties: TiePolicy = "break",
) -> DataFrame:
    """Return the ``n`` lowest-scoring rows of each group, with their ``rank``."""
    candidates = apply_tie_policy(df, group, score, tiebreak, ties)
    return first_n_per_group(candidates, group, [asc_nulls_last(score), *tiebreak], n)


def add_row_numbers(
    df: DataFrame,
    order: Sequence[Column | str],
    output_col: str,
    group: Sequence[str] = (),
) -> DataFrame:
    """Add 1-based row numbers, globally or per group. Scales to groups of any size."""
    numbered = order_within_groups(checkpoint(df), group, order).look_back(
        totals={output_col: lit(1)}
    )
    return numbered.rows.withColumn(output_col, col(output_col) + 1)


def sort_with_position(
    df: DataFrame,
    group: Sequence[str],
    score: str,
    tiebreak: Sequence[str],
    ascending: bool,
) -> DataFrame:
    """Sort rows for output by group and score, with each row's ``position`` in its group."""
    order = [asc(score) if ascending else desc(score), *tiebreak]
    return add_row_numbers(df, order, "position", group).orderBy(*group, "position")
