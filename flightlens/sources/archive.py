"""Restore archived lines to text files for jobs that take a directory as input."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from flightlens.sources.tables import read_table
from flightlens.storage.workspace import new_scratch_path, temporary_scratch_path


def restore_text_files(
    spark: SparkSession, data_dir: str, table: str, output_dir: str | None = None
) -> str:
    """Write every line of an archive table, unchanged, to a new directory and return its path.

    Each task writes the lines that it reads, so the original file boundaries are not preserved.
    """
    output_dir = output_dir or new_scratch_path(spark, table)
    read_table(spark, data_dir, table).select("raw_line").write.text(output_dir)
    return output_dir


@contextmanager
def temporary_text_files(
    spark: SparkSession, data_dir: str, table: str
) -> Iterator[str]:
    """Like :func:`restore_text_files`, but delete the files when the ``with`` block exits."""
    with temporary_scratch_path(spark, table) as temp_dir:
        yield restore_text_files(spark, data_dir, table, temp_dir)
