"""Helpers for building small tables and for comparing results."""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timezone
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrame, Row, SparkSession

from flightlens.session import MAX_BROADCAST_BYTES_KEY, MAX_GROUP_ROWS_KEY
from flightlens.sources.tables import SCHEMAS

# These settings disable broadcast joins and treat nearly every key as a hot key.
LOW_LIMITS_CONF = {
    MAX_GROUP_ROWS_KEY: "5",
    MAX_BROADCAST_BYTES_KEY: "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}

# Each example runs a Spark job, so property tests use a small, deterministic set of examples.
fast_hypothesis_settings = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)

_FLIGHT_DEFAULTS = {
    "flight_date": date(2024, 3, 8),
    "tail_number": "T1",
    "carrier": "AA",
    "flight_number": "1",
    "origin": "JFK",
    "dest": "ORD",
    "dep_time": "0800",
    "dep_delay": 0,
    "block_minutes": 60,
    "leg_delay": 0,
    "arr_delay": 0,
    "remark": None,
    "reported_at": datetime(2024, 3, 9, tzinfo=timezone.utc),
}


def data_dir(scale: str) -> str:
    """Return the test data directory for a scale factor such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_flight_rows(rows: Iterable[Mapping]) -> list[dict]:
    """Build flight records from partial rows, filling missing columns with defaults."""
    records = [
        {"flight_id": flight_id, **_FLIGHT_DEFAULTS, **row}
        for flight_id, row in enumerate(rows, 1)
    ]
    for row in records:
        for name in ("dep_delay", "leg_delay", "arr_delay"):
            row[name] = None if row[name] is None else float(row[name])
    return records


def make_flights(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Create a flights DataFrame from partial rows using :func:`make_flight_rows`."""
    return spark.createDataFrame(make_flight_rows(rows), SCHEMAS["flights"])


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def connect(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``input_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM '{input_dir}/{name}.parquet'"
        )
    return connection


def _sort_arrow_table(
    connection: duckdb.DuckDBPyConnection, table: pa.Table
) -> pa.Table:
    exact_keys = [
        f'"{f.name}"' for f in table.schema if not pa.types.is_floating(f.type)
    ]
    rounded_keys = [
        f'round("{f.name}", 6)' for f in table.schema if pa.types.is_floating(f.type)
    ]
    return (
        connection.from_arrow(table)
        .order(", ".join(exact_keys + rounded_keys))
        .to_arrow_table()
    )


def assert_matches_sql(df: DataFrame, sql: str, input_dir: str) -> None:
    """Assert that the schema and rows match the DuckDB result, within floating-point tolerance."""
    connection = connect(input_dir)
    actual = _sort_arrow_table(connection, df.toArrow())
    expected = _sort_arrow_table(connection, connection.sql(sql).to_arrow_table())
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), name


def read_flight_rows(input_dir: str) -> list[Row]:
    """Read the flights table in ``input_dir`` for brute-force checks in plain Python."""
    return [
        Row(**row) for row in pq.read_table(f"{input_dir}/flights.parquet").to_pylist()
    ]


def read_text_lines(output_dir: Path) -> list[str]:
    """Read all lines from the text part files that Spark wrote to ``output_dir``."""
    part_files = sorted(Path(output_dir).glob("part-*"))
    return [
        line
        for part_file in part_files
        for line in part_file.read_text("utf-8").split("\n")[:-1]
    ]
