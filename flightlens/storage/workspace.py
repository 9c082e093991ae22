"""Scratch space and checkpoints in the cluster's shared directory."""

from __future__ import annotations

import posixpath
import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from flightlens.storage.folders import temporary_path, generate_unique_token

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    current_checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or current_checkpoint_dir
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="flightlens-")
    if (
        current_checkpoint_dir is None
        or posixpath.normpath(urlparse(shared_dir).path) not in current_checkpoint_dir
    ):
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique, unused path in the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{purpose}-{generate_unique_token()}"


def temporary_scratch_path(
    spark: SparkSession, purpose: str
) -> AbstractContextManager[str]:
    """Like :func:`new_scratch_path`, but delete the data when the ``with`` block exits."""
    return temporary_path(spark, get_shared_dir(spark), purpose)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new directory and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def spool(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize ``df`` as temporary Parquet, for large results that benefit from column pruning.

    The files are deleted when the ``with`` block exits, so derived results must be saved by then.
    """
    with temporary_scratch_path(df.sparkSession, purpose) as path:
        yield materialize_to_parquet(df, path)
