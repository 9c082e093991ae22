"""Load raw flight lines into a typed table and quarantine unparseable lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, when

from flightlens.functions.predicates import all_not_null
from flightlens.sources.flight_files import FLIGHT_FIELDS, parse_flights
from flightlens.storage import folders

LOADED, QUARANTINED = "loaded", "quarantined"
LOADED_SCHEMA = (
    "file_name string, flight_date date, carrier string, origin string, dest string, "
    "dep_time string, dep_delay double, leg_delay double, arr_delay double, raw_line string"
)


def parse_and_classify_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-blank line and add a ``status``, which is quarantined if no field parses.

    ``raw_line`` is retained for rows with any null field, so they can be inspected or repaired.
    """
    has_any_field = greatest(*[col(name).isNotNull() for name in FLIGHT_FIELDS])
    return parse_flights(lines, keep=["file_name", "raw_line"]).select(
        "file_name",
        *FLIGHT_FIELDS,
        when(~all_not_null(*FLIGHT_FIELDS), col("raw_line")).alias("raw_line"),
        when(has_any_field, LOADED).otherwise(QUARANTINED).alias("status"),
    )


def write_classified_lines(lines: DataFrame, path: str) -> tuple[str, DataFrame]:
    """Parse lines in a single pass and write them to a new ``path``, partitioned by status.

    Returns the path of the loaded partition and a DataFrame of the quarantined lines.
    """
    spark = lines.sparkSession
    parse_and_classify_lines(lines).write.partitionBy("status").parquet(path)
    loaded_path, quarantined_path = (
        f"{path}/status={status}" for status in (LOADED, QUARANTINED)
    )
    for partition_path in (loaded_path, quarantined_path):
        folders.make_directory(spark, partition_path)
    quarantined_df = spark.read.schema(LOADED_SCHEMA).parquet(quarantined_path)
    return loaded_path, quarantined_df.select("file_name", "raw_line")


def load_flight_lines(lines: DataFrame, path: str) -> DataFrame:
    """Load lines into the new directory ``path`` in a single pass and return the written table.

    The typed table is written to ``flights/`` as Parquet, and quarantined lines are written to
    ``quarantine/`` as raw text. Both outputs are committed together atomically.
    """
    spark = lines.sparkSession
    with (
        folders.staged_folder(spark, path) as staging_path,
        folders.temporary_path(spark, staging_path, "triage") as classified_path,
    ):
        loaded_path, quarantined_df = write_classified_lines(lines, classified_path)
        quarantined_df.select("raw_line").write.text(f"{staging_path}/quarantine")
        folders.publish(spark, loaded_path, f"{staging_path}/flights")
    return spark.read.schema(LOADED_SCHEMA).parquet(f"{path}/flights")
