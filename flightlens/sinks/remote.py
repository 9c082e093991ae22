"""Upserts into a remote CQL-compatible wide-column database, such as Apache Cassandra.

Each task opens its own connection and writes its rows using one prepared ``UPDATE`` with all values
bound as text. Updates are idempotent, and all updates in a publish share one write timestamp.
Retrying a chunk or a whole task is therefore safe, and a straggler task from an earlier publish
cannot overwrite newer data.
"""

from __future__ import annotations

import sys
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from typing import TYPE_CHECKING, NamedTuple, Protocol

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

if TYPE_CHECKING:
    from flightlens.sinks.serving import ServingTable

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The keyspace that existing applications read.
DEFAULT_KEYSPACE = "aviation"

TextRow = tuple[str | None, ...]


class RemoteColumn(NamedTuple):
    """Column metadata for a remote table."""

    name: str
    type: str
    is_key: bool


class Connection(Protocol):
    """The database client interface used by tasks."""

    def execute_many(self, statement: str, rows: Sequence[TextRow]) -> None:
        """Execute the statement once per row; raise ``ConnectionError`` on retryable failures."""

    def describe(self, keyspace: str, table: str) -> list[RemoteColumn] | None:
        """Return the columns (empty if the table is missing), or ``None`` without a database."""

    def close(self) -> None:
        """Close the connection."""


class CassandraConnection:
    """A lazily opened :class:`Connection` backed by the optional ``cassandra`` package."""

    def __init__(self, host: str, concurrency: int = 64) -> None:
        try:
            import cassandra.cluster
            import cassandra.concurrent
        except ImportError as error:
            raise RuntimeError("install flightlens[remote] on every machine") from error
        self._client = cassandra
        self._hosts = host.split(",")
        self._concurrency = concurrency
        self._cluster = None
        self._session = None
        self._prepared = {}

    def execute_many(self, statement: str, rows: Sequence[TextRow]) -> None:
        client = self._client
        transient_errors = (
            client.Unavailable,
            client.Timeout,
            client.OperationTimedOut,
            client.cluster.NoHostAvailable,
        )
        try:
            self._open()
            if statement not in self._prepared:
                self._prepared[statement] = self._session.prepare(statement)
            client.concurrent.execute_concurrent_with_args(
                self._session,
                self._prepared[statement],
                rows,
                concurrency=self._concurrency,
            )
        except transient_errors as error:
            self.close()
            raise ConnectionError(str(error)) from error

    def describe(self, keyspace: str, table: str) -> list[RemoteColumn]:
        self._open()
        rows = self._session.execute(
            "SELECT column_name, type, kind FROM system_schema.columns "
            "WHERE keyspace_name = %s AND table_name = %s",
            (keyspace, table),
        )
        key_kinds = ("partition_key", "clustering")
        return [
            RemoteColumn(name, cql_type, kind in key_kinds)
            for name, cql_type, kind in rows
        ]

    def _open(self) -> None:
        if self._session is None:
            self._cluster = self._client.cluster.Cluster(self._hosts)
            self._session = self._cluster.connect()

    def close(self) -> None:
        if self._cluster is not None:
            self._cluster.shutdown()
        self._cluster = self._session = None
        self._prepared.clear()


class DryRunConnection:
    """A dry-run :class:`Connection` that validates bind parameters without sending anything."""

    def __init__(self, host: str) -> None:
        self.host = host

    def execute_many(self, statement: str, rows: Sequence[TextRow]) -> None:
        num_values, num_keys = (
            clause.count("?") for clause in statement.split(" WHERE ")
        )
        for row in rows:
            if len(row) != num_values + num_keys or not all(row[num_values:]):
                raise ValueError(f"{self.host} would reject {row!r} for: {statement}")

    def describe(self, keyspace: str, table: str) -> None:
        return None

    def close(self) -> None:
        pass


def _quote_identifier(identifier: str) -> str:
    return '"' + identifier.replace('"', '""') + '"'


def build_create_table_cql(
    table: ServingTable, keyspace: str = DEFAULT_KEYSPACE
) -> str:
    """Build the ``CREATE TABLE`` statement; the first key column is the partition key."""
    column_defs = ", ".join(
        f"{_quote_identifier(name)} text" for name in table.remote_column_names
    )
    qualified_name = (
        f"{_quote_identifier(keyspace)}.{_quote_identifier(table.remote_name)}"
    )
    return f"CREATE TABLE {qualified_name} ({column_defs}, PRIMARY KEY ({', '.join(map(_quote_identifier, table.keys))}))"


@dataclass(frozen=True)
class RemoteStore:
    """A keyspace at ``host``, which may be a comma-separated list of contact points."""

    host: str
    keyspace: str = DEFAULT_KEYSPACE
    connect: Callable[[str], Connection] = CassandraConnection
    chunk_rows: int = 2000
    attempts: int = 5
    first_wait_seconds: float = 0.5

    def check(self, table: ServingTable) -> None:
        """Raise ``ValueError`` unless the remote table has the expected primary key and columns."""
        with closing(self.connect(self.host)) as connection:
            columns = connection.describe(self.keyspace, table.remote_name)
        if columns is None:
            return
        remote_keys = sorted(column.name for column in columns if column.is_key)
        missing_columns = set(table.remote_column_names) - {
            c.name for c in columns if c.type == "text"
        }
        if not columns:
            reason = "does not exist"
        elif remote_keys != sorted(table.keys):
            reason = f"is keyed by ({', '.join(remote_keys)}), not by ({', '.join(table.keys)})"
        elif missing_columns:
            reason = f"lacks the text columns {', '.join(sorted(missing_columns))}"
        else:
            return
        expected_ddl = build_create_table_cql(table, self.keyspace)
        raise ValueError(
            f"{self.keyspace}.{table.remote_name} {reason}; it must be: {expected_ddl}"
        )

    def publish(
        self, df: DataFrame, table: ServingTable, journal_path: str | None = None
    ) -> None:
        """Upsert ``df`` into the remote table.

        If ``journal_path`` is set to a new directory, acknowledged rows are saved there as Parquet.
        """
        df = df.withColumnsRenamed(dict(table.remote_columns))
        value_columns = [name for name in df.columns if name not in table.keys]
        statement = self.update_statement(table, value_columns, time.time_ns() // 1000)
        params_df = df.select(
            *[col(name).cast("string") for name in (*value_columns, *table.keys)]
        )
        sent_df = params_df.mapInArrow(
            lambda batches: self._send(statement, batches), params_df.schema
        )
        if journal_path:
            sent_df.write.parquet(journal_path)
        else:
            sent_df.write.format("noop").mode("append").save()

    def update_statement(
        self, table: ServingTable, value_columns: Sequence[str], timestamp_micros: int
    ) -> str:
        """Build the upsert statement, with placeholders for ``value_columns`` and then the keys."""
        assignments = ", ".join(
            f"{_quote_identifier(name)} = ?" for name in value_columns
        )
        conditions = " AND ".join(
            f"{_quote_identifier(name)} = ?" for name in table.keys
        )
        qualified_name = (
            f"{_quote_identifier(self.keyspace)}.{_quote_identifier(table.remote_name)}"
        )
        return f"UPDATE {qualified_name} USING TIMESTAMP {timestamp_micros} SET {assignments} WHERE {conditions}"

    def _send(
        self, statement: str, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        with closing(self.connect(self.host)) as connection:
            for batch in batches:
                for offset in range(0, batch.num_rows, self.chunk_rows):
                    columns = batch.slice(offset, self.chunk_rows).columns
                    rows = list(
                        zip(
                            *(
                                column.to_numpy(zero_copy_only=False)
                                for column in columns
                            )
                        )
                    )
                    self._execute_with_retries(connection, statement, rows)
                yield batch

    def _execute_with_retries(
        self, connection: Connection, statement: str, rows: Sequence[TextRow]
    ) -> None:
        for attempt in range(self.attempts - 1):
            try:
                return connection.execute_many(statement, rows)
            except ConnectionError:
                time.sleep(self.first_wait_seconds * 2**attempt)
        return connection.execute_many(statement, rows)
