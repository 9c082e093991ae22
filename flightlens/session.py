"""SparkSession setup and accessors for this library's configuration."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

MAX_GROUP_ROWS_KEY = "spark.flightlens.maxGroupRows"
MAX_BROADCAST_BYTES_KEY = "spark.flightlens.maxBroadcastBytes"
REMOTE_HOST_KEY = "spark.flightlens.remoteHost"

_SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Size estimates from compressed files can be far too low, so only allow automatic broadcast
    # joins based on runtime shuffle statistics (AQE).
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    # Recording a Python call site for every column expression slows iterative jobs noticeably.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with this library's defaults; ``master`` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("flightlens")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key in a single task before the key is split or salted."""
    return int(spark.conf.get(MAX_GROUP_ROWS_KEY, "500000"))


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size at which a table is broadcast rather than shuffled."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES_KEY, str(32 * 1024 * 1024)))


def get_partition_count(spark: SparkSession) -> int:
    """Return the partition count for stages that AQE cannot size from their input.

    This applies to high fan-out joins and streaming state. Uses ``spark.sql.shuffle.partitions``
    if it is set, with a minimum of one partition per core.
    """
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(int(shuffle_partitions or 0), spark.sparkContext.defaultParallelism)
