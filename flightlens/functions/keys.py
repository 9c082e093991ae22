"""Helpers for faster sorting on composite keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import xxhash64


def prepend_key_hash(*keys: Column | str) -> list[Column | str]:
    """Prepend a hash to a composite key to speed up high-cardinality windows and sort aggregates.

    Spark sorts on an 8-byte prefix of the first key and compares whole rows only when prefixes
    tie. Dates and airport codes tie often, while hashes rarely do. The grouping is unchanged.
    """
    return [xxhash64(*keys), *keys] if len(keys) > 1 else list(keys)
