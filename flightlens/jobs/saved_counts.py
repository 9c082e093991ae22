"""Update airport counts incrementally across runs to avoid reprocessing old archives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, least, lit, sequence

from flightlens.analytics.traffic import airport_traffic
from flightlens.sinks.text import write_key_value_text
from flightlens.sources.key_value import split_key_value
from flightlens.storage import folders
from flightlens.storage.workspace import checkpoint

_KEY_PATTERN = r"[^\t\r\n]+"
_MAX_COUNT_DIGITS = 10
_COUNT_LINE_PATTERN = rf"\A{_KEY_PATTERN}\t\d{{1,{_MAX_COUNT_DIGITS}}}\z"
_MAX_COUNT = 10**_MAX_COUNT_DIGITS - 1


def _split_oversized_counts(totals: DataFrame) -> DataFrame:
    """Split totals above ``_MAX_COUNT`` into multiple rows so the next run can parse them."""
    movements = col("movements")
    chunk_offsets = sequence(lit(0), greatest(movements - 1, lit(0)), lit(_MAX_COUNT))
    return totals.withColumn("saved_before", explode(chunk_offsets)).select(
        "airport",
        least(movements - col("saved_before"), lit(_MAX_COUNT)).alias("movements"),
    )


def merge_airport_counts(
    saved_lines: DataFrame, flights: DataFrame, path: str
) -> DataFrame:
    """Merge movement counts from new ``flights`` into saved ``airport<TAB>movements`` lines.

    Under the new directory ``path``, merged counts are written to ``totals/`` in the same format,
    and malformed lines are written unchanged to ``rejected/``. Airport codes that are empty or
    contain a tab or line break are not valid keys, so their totals are written to ``set_aside/``
    as JSON. Returns all airports with saved_movements, new_movements and movements.
    """
    spark = flights.sparkSession
    raw_line = col("raw_line")
    folders.require_path_absent(spark, path)
    key, value = split_key_value(raw_line)
    saved_counts = saved_lines.filter(raw_line.rlike(_COUNT_LINE_PATTERN)).select(
        key.alias("airport"), value.cast("long").alias("saved"), lit(0).alias("new")
    )
    new_counts = airport_traffic(flights).select("airport", lit(0), "movements")
    totals = checkpoint(
        saved_counts.union(new_counts)
        .groupBy("airport")
        .agg(
            F.sum("saved").alias("saved_movements"), F.sum("new").alias("new_movements")
        )
        .withColumn("movements", col("saved_movements") + col("new_movements"))
    )
    with folders.staged_folder(spark, path) as staging_path:
        saved_lines.filter(~raw_line.rlike(_COUNT_LINE_PATTERN)).select(
            raw_line
        ).write.text(f"{staging_path}/rejected")
        is_valid_key = col("airport").rlike(rf"\A{_KEY_PATTERN}\z")
        totals.filter(~is_valid_key).select("airport", "movements").write.json(
            f"{staging_path}/set_aside"
        )
        output_df = _split_oversized_counts(totals.filter(is_valid_key))
        write_key_value_text(
            output_df, "airport", "movements", f"{staging_path}/totals"
        )
    return totals
