"""Readers for raw flight files: one flight per line, with positional comma-separated fields.

The files are read as text rather than with Spark's CSV reader, so that batch, streaming and
archived input share one parser, and so that rejected lines can be preserved verbatim.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, struct, substring

from flightlens.functions import fields


class FieldSpec(NamedTuple):
    """A field's zero-based position in a line and its type conversion function."""

    position: int
    convert: Callable[[Column], Column]


# The flight record layout. No job reads the other positions.
FIELD_SPECS = {
    "flight_date": FieldSpec(0, fields.as_date),
    "carrier": FieldSpec(2, fields.as_code),
    "origin": FieldSpec(4, fields.as_code),
    "dest": FieldSpec(6, fields.as_code),
    "dep_time": FieldSpec(8, fields.as_clock_time),
    "dep_delay": FieldSpec(10, fields.as_delay),
    "leg_delay": FieldSpec(12, fields.as_delay),
    "arr_delay": FieldSpec(13, fields.as_delay),
}
FLIGHT_FIELDS = tuple(FIELD_SPECS)
RECORD_WIDTH = 14

_LEGACY_CONVERSIONS = {
    fields.as_code: lambda col: col,
    fields.as_delay: lambda col: col.try_cast("float").cast("double"),
    fields.as_clock_time: lambda col: fields.as_clock_time(substring(col, 2, 4)),
}


def _select_raw_lines(text_df: DataFrame) -> DataFrame:
    return text_df.select("_metadata.file_name", F.col("value").alias("raw_line"))


def read_lines(
    spark: SparkSession, path: str | list[str], header: bool = False
) -> DataFrame:
    """Read plain or compressed text as ``file_name`` and ``raw_line`` columns.

    ``path`` accepts files, directories or globs. If ``header`` is set, the first line of each file
    is skipped.
    """
    if not header:
        return _select_raw_lines(spark.read.text(path))
    # Only the CSV reader can skip per-file headers. No line contains this separator, so none split.
    return _select_raw_lines(
        spark.read.csv(path, "value string", sep="\0\n", quote="", header=True)
    )


def stream_lines(spark: SparkSession, path: str, files_per_batch: int) -> DataFrame:
    """Like :func:`read_lines`, but stream files as they arrive in a directory."""
    return _select_raw_lines(
        spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(path)
    )


def is_record() -> Column:
    """Return a predicate that is true when ``raw_line`` is not blank."""
    return ~fields.is_blank(F.col("raw_line"))


def _split_lines(
    lines: DataFrame, positions: dict[str, int], keep: Sequence[str]
) -> DataFrame:
    record = fields.split_record(F.col("raw_line"), max(positions.values()) + 1)
    field_cols = [
        fields.extract_field(F.col("_record"), pos).alias(name)
        for name, pos in positions.items()
    ]
    return lines.select(*keep, record.alias("_record")).select(*keep, *field_cols)


def _select_with_pushdown_barrier(
    df: DataFrame, columns: Mapping[str, Column], keep: Sequence[str] = ()
) -> DataFrame:
    """Select expensive expressions so that each is evaluated only once per row.

    Catalyst inlines a projected expression into every downstream filter that references it, but it
    does not push filters through a generator.
    """
    struct_col = struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select(*keep, inline(array(struct_col)))


def split_fields(lines: DataFrame) -> DataFrame:
    """Split non-blank lines into string columns ``c0`` to ``c13``; empty fields become null."""
    positions = {f"c{position}": position for position in range(RECORD_WIDTH)}
    raw_fields_df = _split_lines(lines.filter(is_record()), positions, keep=())
    return raw_fields_df.select(
        *[fields.as_code(F.col(name)).alias(name) for name in positions]
    )


def parse_lines(
    lines: DataFrame, columns: Sequence[str] = FLIGHT_FIELDS, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each ``raw_line`` into typed ``columns`` and pass the ``keep`` columns through.

    An empty, missing or malformed field becomes null without affecting the other fields.
    """
    raw_fields_df = _split_lines(
        lines, {name: FIELD_SPECS[name].position for name in columns}, keep
    )
    return _select_with_pushdown_barrier(
        raw_fields_df,
        {name: FIELD_SPECS[name].convert(F.col(name)) for name in columns},
        keep,
    )


def parse_flights(
    lines: DataFrame, columns: Sequence[str] = FLIGHT_FIELDS, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each non-blank line into a typed flight record; see :func:`parse_lines`."""
    return parse_lines(lines.filter(is_record()), columns, keep)


def parse_legacy_flights(
    lines: DataFrame, columns: Sequence[str] = FLIGHT_FIELDS
) -> DataFrame:
    """Parse all lines, including blank ones, splitting on every comma as legacy reports did.

    Empty strings are valid codes, delays can be any 32-bit float, and times must be quoted.
    """
    num_fields = max(FIELD_SPECS[name].position for name in columns) + 1

    def parse_field(spec: FieldSpec) -> Column:
        raw_value = fields.extract_legacy_field(
            F.col("raw_line"), spec.position, num_fields
        )
        return _LEGACY_CONVERSIONS.get(spec.convert, spec.convert)(raw_value)

    return _select_with_pushdown_barrier(
        lines, {name: parse_field(FIELD_SPECS[name]) for name in columns}
    )


def read_flight_files(
    spark: SparkSession,
    path: str | list[str],
    columns: Sequence[str] = FLIGHT_FIELDS,
    header: bool = False,
    legacy: bool = False,
) -> DataFrame:
    """Read raw flight files as typed records, using the legacy parser if ``legacy`` is set."""
    parse = parse_legacy_flights if legacy else parse_flights
    return parse(read_lines(spark, path, header), columns)
