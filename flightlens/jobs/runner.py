"""Run multiple standard jobs on a shared input. Repeating a call resumes an interrupted run."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from flightlens.jobs.standard import JOBS, JobOptions, OutputTarget
from flightlens.session import overridden
from flightlens.sources.flight_files import FLIGHT_FIELDS, read_flight_files
from flightlens.storage.workspace import temporary_scratch_path, materialize_to_parquet

log = logging.getLogger(__name__)


def compute_run_label(
    spark: SparkSession, paths: list[str], target: OutputTarget, options: JobOptions
) -> str:
    """Fingerprint a run from its options, remote target and input file paths, sizes and mtimes."""
    files_df = spark.read.format("binaryFile").load(paths)
    # Only file metadata is read, so a single task can handle any number of files.
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "1p"}):
        files_hash = files_df.agg(
            bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()[0]
    remote_id = target.remote and (target.remote.host, target.remote.keyspace)
    return hashlib.sha256(repr((files_hash, remote_id, options)).encode()).hexdigest()[
        :16
    ]


@contextmanager
def _record_failure(name: str, failed: list[str]) -> Iterator[None]:
    try:
        yield
    except Exception:
        log.exception("%s failed", name)
        failed.append(name)


def run_jobs(
    spark: SparkSession,
    names: Sequence[str],
    paths: list[str],
    target: OutputTarget,
    options: JobOptions = JobOptions(),
) -> list[str]:
    """Run the named jobs on the flight files at ``paths`` and return the names of failed jobs.

    Outputs are tagged with the run label. Jobs already completed under the same label are skipped,
    and a report job fails if its directory belongs to a different run. Targets are validated before
    any input is parsed, and a failed job does not stop the others.
    """
    label = compute_run_label(spark, paths, target, options)
    jobs = [JOBS[name] for name in dict.fromkeys(names)]
    pending = [job for job in jobs if not job.is_done(spark, target, label)]
    log.info("run %s: %d of %d jobs to do", label, len(pending), len(jobs))
    failed = []
    for job in pending:
        with _record_failure(job.name, failed):
            job.check(spark, target)
    pending = [job for job in pending if job.name not in failed]
    if not pending:
        return failed

    fields = [
        name for name in FLIGHT_FIELDS if any(name in job.fields for job in pending)
    ]
    flights = read_flight_files(spark, paths, fields, options.header, options.legacy)
    with temporary_scratch_path(spark, "typed-flights") as scratch_path:
        if len(pending) > 1:
            # Parsing dominates each job's runtime, so parse once and share the typed columns.
            flights = materialize_to_parquet(flights, scratch_path)
        for job in pending:
            with _record_failure(job.name, failed):
                job.run(flights, target, options, label)
                log.info("%s finished", job.name)
    return failed
