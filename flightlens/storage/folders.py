"""Directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return Hadoop's ``FileSystem`` and ``Path`` for ``path``; PySpark wraps neither."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def generate_unique_token() -> str:
    """Return a short random token to avoid name collisions across concurrent runs and retries."""
    return uuid.uuid4().hex[:12]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Fail fast with ``FileExistsError`` if an output path already exists."""
    if exists(spark, path):
        raise FileExistsError(f"output path already exists: {path}")


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files in a directory without opening them."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and any missing parent directories."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def make_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def publish(spark: SparkSession, staged: str, path: str) -> None:
    """Rename this run's staging directory to its final ``path``, which must not exist."""
    require_path_absent(spark, path)
    fs, target_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_resolve_hadoop_path(spark, staged)[1], target_path):
        raise OSError(f"could not rename {staged} to {path}")


@contextmanager
def temporary_path(spark: SparkSession, parent: str, purpose: str) -> Iterator[str]:
    """Yield an unused path inside a new temporary directory that is deleted on exit."""
    temp_dir = f"{parent.rstrip('/')}/temporary-{generate_unique_token()}"
    require_path_absent(spark, temp_dir)
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield f"{temp_dir}/{purpose}"
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def staged_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging directory and rename it to ``path`` once the block succeeds.

    ``path`` therefore either holds complete output or does not exist. The staging directory is
    dot-prefixed, so Spark's readers skip any partial output left by a failed attempt.
    """
    require_path_absent(spark, path)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    hadoop_path = fs.makeQualified(hadoop_path)
    staging_dir = f"{hadoop_path.getParent().toString()}/.{hadoop_path.getName()}-{generate_unique_token()}"
    yield staging_dir
    publish(spark, staging_dir, path)
