"""Split CSV lines and parse their fields into typed columns. Invalid values become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    get,
    lit,
    ltrim,
    regexp_extract_all,
    rtrim,
    split,
    when,
)

from flightlens.functions.schedule import is_clock_time

# Matches one field: optional padding, then a quoted string or everything up to the next comma.
_FIELD_PATTERN = r'[ \t]*+"?+((?<=")[^"]*+|[^,]*+)[^,]*+,?'
# Matches a possible opening quote followed by a comma before the closing quote.
_QUOTED_COMMA_PATTERN = r'"(?<![^, \t]")[^",]*+,'
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_CONTROL_AND_SPACE = "".join(map(chr, range(ord(" ") + 1)))


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    return ltrim(line, lit(" \t")) == ""


def split_record(line: Column, num_fields: int) -> Column:
    """Split a CSV line into an array that starts with its first ``num_fields`` fields.

    A field that starts with a double quote extends to its closing quote, or to the end of the
    line if unterminated. Quoted commas are rare, so lines without them take a fast path: a plain
    split that stops after the requested fields.
    """
    return when(
        line.rlike(_QUOTED_COMMA_PATTERN), regexp_extract_all(line, lit(_FIELD_PATTERN))
    ).otherwise(split(line, ",", num_fields + 1))


def extract_field(fields: Column, index: int) -> Column:
    """Return the field at a zero-based index without padding or quotes; null if out of range."""
    return btrim(get(fields, index), lit(' \t"'))


def extract_legacy_field(line: Column, index: int, num_fields: int) -> Column:
    """Extract one of the first ``num_fields`` fields, splitting on every comma like legacy reports.

    Quotes are preserved, and an empty field is null only if it is followed by nothing but commas.
    """
    text = get(split(rtrim(line, lit(",")), ",", num_fields + 1), index)
    return btrim(text, lit(_CONTROL_AND_SPACE))


def as_code(text: Column) -> Column:
    """Parse an airport or carrier code: any non-empty string, with its case preserved."""
    return when(text != "", text)


def as_date(text: Column) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def as_clock_time(text: Column) -> Column:
    """Validate an ``HHmm`` time. It stays a string because 2400 is a valid departure time."""
    return when(is_clock_time(text), text)


def as_delay(text: Column) -> Column:
    """Parse a delay in minutes as a finite double. Adding zero normalizes ``-0.00`` to ``0.0``."""
    minutes = text.try_cast("double")
    return when(
        text.rlike(_DECIMAL_PATTERN) & (F.abs(minutes) < float("inf")), minutes + 0.0
    )
