"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from contextlib import AbstractContextManager
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    log2,
    pmod,
    struct,
    xxhash64,
)

from flightlens.operators.joins import checkpoint_with_size
from flightlens.session import overridden
from flightlens.storage.workspace import checkpoint

MAX_RANK = 2**63 - 1


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to a fraction to avoid rounding errors at the boundary."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    return Fraction(threshold).limit_denominator(10_000)


def document_key(docs: DataFrame) -> Column:
    """Return a composite key that sorts by id and disambiguates null or duplicate ids by text."""
    return struct(
        coalesce(docs["doc_id"].cast("long"), lit(MAX_RANK)).alias("rank"),
        xxhash64(coalesce(docs["text"], lit(""))).alias("text_hash"),
    )


def drop_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose :func:`document_key` matches a ``key`` in ``excluded``."""
    keys = checkpoint_with_size(excluded.select("key").distinct()).join_side
    return docs.join(keys, document_key(docs) == keys["key"], "left_anti")


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which Spark deletes shuffle files as soon as each query ends."""
    return overridden(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def checkpoint_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and delete its upstream shuffle files, which are no longer needed."""
    with eager_shuffle_cleanup(df.sparkSession):
        return checkpoint(df)


def collect_most_frequent(
    counts: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the ``hash`` and ``count`` of a materialized table's top rows by descending count.

    Returns at most ``limit`` rows. Rows with equal counts are either all included or all excluded.
    The cutoff comes from a log-scale histogram with 32 buckets per doubling of the count.
    """
    bucket = floor(log2("count") * 32)
    cumulative_rows, min_bucket = 0, None
    for bucket_id, row_count in sorted(
        counts.groupBy(bucket).agg(count("*")).collect(), reverse=True
    ):
        if (cumulative_rows := cumulative_rows + row_count) <= limit:
            min_bucket = bucket_id
    top_rows = (
        counts.filter(bucket >= lit(min_bucket)).select("hash", "count").toArrow()
    )
    top_rows = top_rows.sort_by([("count", "descending"), ("hash", "ascending")])
    return top_rows["hash"].to_numpy().view(np.uint64), top_rows["count"].to_numpy()


def balanced_sample(examples: DataFrame, content: Column, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct examples, roughly balanced across non-null labels.

    The result has ``label``, ``content`` and a ``weight`` that restores the original label
    distribution. Rows are sampled by content hash, so the result is deterministic.
    """
    examples = examples.filter(col("label").isNotNull()).select(
        "label", content.alias("content")
    )
    label_counts = checkpoint_with_size(
        examples.groupBy("label").agg(count("*").alias("size"))
    )
    weight = greatest(col("size") * label_counts.rows / max_rows, lit(1.0))
    uniform_hash = pmod(xxhash64("content"), lit(2**40)) / 2**40
    return (
        examples.join(label_counts.join_side, "label")
        .select(
            "label",
            "content",
            weight.alias("weight"),
            (uniform_hash * weight).alias("priority"),
        )
        .filter(col("priority") < 1)
        .distinct()
        .orderBy("priority", "label")
        .limit(max_rows)
        .drop("priority")
    )
