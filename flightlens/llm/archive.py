"""A content-addressed archive of WARC records.

An archive is a directory with two Parquet tables. ``payloads`` stores deduplicated payloads keyed
by SHA-256 digest. ``headers`` stores each record's exact header bytes and payload digest. Joining
the two reconstructs the original records byte for byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when

from flightlens.llm.warc import RECORD_TERMINATOR, WarcRecords, payload_digest
from flightlens.operators.joins import checkpoint_with_size
from flightlens.storage.folders import staged_folder

_SCHEMAS = {
    "headers": "header binary, address binary, inline boolean",
    "payloads": "address binary, payload binary",
}


def _read(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    return spark.read.schema(_SCHEMAS[table_name]).parquet(f"{path}/{table_name}")


def _find_duplicate_addresses(df: DataFrame) -> DataFrame:
    return df.groupBy("address").count().filter(col("count") > 1).select("address")


def _deduplicate_payloads(payloads: DataFrame, headers: DataFrame) -> DataFrame:
    """Deduplicate payloads by content, shuffling only the duplicates when there are few of them."""
    duplicate_addresses = checkpoint_with_size(_find_duplicate_addresses(headers))
    if not duplicate_addresses.is_small:
        return payloads.distinct()
    deduplicated = payloads.join(
        duplicate_addresses.join_side, "address", "left_semi"
    ).distinct()
    return payloads.join(duplicate_addresses.join_side, "address", "left_anti").union(
        deduplicated
    )


def write_archive(records: WarcRecords, path: str) -> None:
    """Atomically write ``records`` to a new archive at ``path``.

    Payloads are deduplicated only if they are byte-identical. Raises ``ValueError`` if different
    payloads share an address (a hash collision). Duplicate records are preserved, and an archive
    may be empty.
    """
    spark = records.headers.sparkSession
    with staged_folder(spark, path) as staging_path:
        records.headers.write.parquet(f"{staging_path}/headers", compression="zstd")
        payloads = _deduplicate_payloads(
            records.payloads, _read(spark, staging_path, "headers")
        )
        payloads.write.parquet(f"{staging_path}/payloads", compression="zstd")
        if collision := _find_duplicate_addresses(
            _read(spark, staging_path, "payloads")
        ).first():
            raise ValueError(
                f"different payloads have the address {collision.address.hex()}"
            )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read each original ``record`` from an archive, with its ``header`` and full ``payload``.

    Revisit records generated from pages resolve to the payload they reference. Every payload is
    verified against its address, and a missing or corrupt payload fails the query. Adaptive query
    execution handles join skew from heavily referenced payloads.
    """
    digest_matches = payload_digest(col("payload")) == col("address")
    payloads = _read(spark, path, "payloads").filter(digest_matches)
    payload_error = raise_error(
        concat(lit("missing or damaged payload "), F.hex("address"))
    )
    joined = (
        _read(spark, path, "headers")
        .join(payloads.hint("merge"), "address", "left")
        .withColumn("payload", coalesce("payload", payload_error))
    )
    body = when(col("inline"), col("payload")).otherwise(lit(b""))
    record = concat("header", body, lit(RECORD_TERMINATOR.encode()))
    return joined.select(record.alias("record"), "header", "payload")
