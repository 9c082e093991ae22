"""A merge-on-read Parquet table that supports upserts by key.

Parquet cannot be updated in place, so every write goes to a new versioned subdirectory: either a
full ``snapshot`` or incremental ``changes``. A subdirectory is visible to readers only once it has
a commit marker, which makes each write atomic without renames or deletes. An upsert writes only
its own rows; readers merge the changes with the latest snapshot. Concurrent writers are not
supported.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from flightlens.operators.joins import drop_superseded
from flightlens.session import get_max_broadcast_bytes
from flightlens.storage import folders

_COMMIT_MARKER = "_COMMITTED"
_VERSION_COLUMN = "_version"
_COMMIT_DIR_PATTERN = re.compile(r"(\d{10})-(snapshot|changes)-(\w*)-\w+")


class _Commit(NamedTuple):
    path: str
    version: int
    kind: str
    label: str


@dataclass(frozen=True)
class KeyedTable:
    """A table stored at ``path``, with a DDL ``schema`` and one row per non-null key.

    An upsert triggers compaction when it leaves more than ``compact_after`` live commits.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    compact_after: int = 16

    def read(self) -> DataFrame:
        """Read the table as of the latest commit; later writes do not affect the DataFrame."""
        commits = self._live_commits()
        if not commits:
            return self.spark.read.schema(self.schema).parquet()
        commit_dfs = [self._read_commit(commit) for commit in commits]
        rows = commit_dfs[-1]
        if len(commit_dfs) > 1:
            older_rows = reduce(DataFrame.union, commit_dfs[:-1])
            updates = reduce(DataFrame.union, commit_dfs[1:])
            has_bulk_changes = self._has_bulk_changes(commits)
            retained_rows = drop_superseded(
                older_rows, updates, self.keys, _VERSION_COLUMN, has_bulk_changes
            )
            rows = rows.unionByName(retained_rows)
        return rows.drop(_VERSION_COLUMN)

    def replace(self, rows: DataFrame, label: str = "") -> None:
        """Overwrite the table with ``rows``."""
        self._commit(self._conform(rows), "snapshot", label)

    def upsert(self, rows: DataFrame, label: str = "") -> None:
        """Upsert ``rows``, which must have unique keys, in a single commit.

        Existing rows with other keys are unchanged. ``label`` identifies the write, so that a
        restarted job can check whether it was already committed.
        """
        self._commit(self._conform(rows), "changes", label)
        if len(self._live_commits()) > self.compact_after:
            self.compact()

    def compact(self) -> None:
        """Merge the changes into a new snapshot, so that reads do not need a join."""
        self.replace(self.read(), self.last_label() or "")

    def last_label(self) -> str | None:
        """Return the label of the latest commit, or None if there are no commits."""
        commits = self._live_commits()
        return commits[-1].label if commits else None

    def _conform(self, rows: DataFrame) -> DataFrame:
        fields = StructType.fromDDL(self.schema)
        return rows.select(*[col(field.name).cast(field.dataType) for field in fields])

    def _commit(self, rows: DataFrame, kind: str, label: str) -> None:
        if not re.fullmatch(r"\w*", label):
            raise ValueError(
                f"a label may hold only letters, digits and underscores: {label!r}"
            )
        commits = self._live_commits()
        version = commits[-1].version + 1 if commits else 0
        commit_dir = f"{self.path}/{version:010d}-{kind}-{label}-{folders.generate_unique_token()}"
        rows.write.parquet(commit_dir)
        folders.touch(self.spark, f"{commit_dir}/{_COMMIT_MARKER}")

    def _live_commits(self) -> list[_Commit]:
        """List the latest snapshot, if any, and all subsequent commits, oldest first."""
        commits = []
        for name in reversed(folders.list_child_names(self.spark, self.path)):
            match = _COMMIT_DIR_PATTERN.fullmatch(name)
            if match and folders.exists(
                self.spark, f"{self.path}/{name}/{_COMMIT_MARKER}"
            ):
                commits.append(
                    _Commit(f"{self.path}/{name}", int(match[1]), match[2], match[3])
                )
                if match[2] == "snapshot":
                    break
        return commits[::-1]

    def _has_bulk_changes(self, commits: Sequence[_Commit]) -> bool:
        """Check whether the change files exceed both the broadcast limit and the older files' size.

        Compressed file sizes can rule out a broadcast, but cannot show that one is safe.
        """
        sizes = [folders.size_bytes(self.spark, commit.path) for commit in commits]
        return sum(sizes[1:]) > max(
            sum(sizes[:-1]), get_max_broadcast_bytes(self.spark)
        )

    def _read_commit(self, commit: _Commit) -> DataFrame:
        rows = self.spark.read.schema(self.schema).parquet(commit.path)
        return rows.withColumn(_VERSION_COLUMN, lit(commit.version))
