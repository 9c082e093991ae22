"""Writers for ``key<TAB>value`` text results. All fail if the output directory already exists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit

from flightlens.storage import folders


def _label_marker_path(path: str, label: str) -> str:
    return f"{path}/_LABEL-{label}"


def write_key_value_text(
    df: DataFrame, key_col: str, value_col: str, path: str, label: str | None = None
) -> None:
    """Atomically write one line per row, with nulls as empty strings.

    ``label`` records which run wrote the directory; see :func:`has_label`.
    """
    string_cols = [
        coalesce(col(name).cast("string"), lit("")) for name in (key_col, value_col)
    ]
    with folders.staged_folder(df.sparkSession, path) as staging_dir:
        df.select(concat_ws("\t", *string_cols)).write.text(staging_dir)
        if label:
            folders.touch(df.sparkSession, _label_marker_path(staging_dir, label))


def write_report(report_df: DataFrame, path: str, label: str | None = None) -> None:
    """Write a small report (``position``, ``key``, ``value``) as a single sorted file."""
    sorted_df = report_df.repartition(1).sortWithinPartitions("position")
    write_key_value_text(sorted_df, "key", "value", path, label)


def has_label(spark: SparkSession, path: str, label: str) -> bool:
    """Return whether the run with this label finished writing ``path``."""
    return folders.exists(spark, _label_marker_path(path, label))
