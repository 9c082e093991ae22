"""Corpus-wide removal of lines that are exact or near duplicates of an earlier line.

Lines are delimited by ``\\n`` and compared as sets of lowercased words, which are split on ASCII
whitespace and hashed to 64 bits. Lines are ordered by ``doc_id``, then by line
number.

Only built-in expressions are used, so no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    get,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    lower,
    ltrim,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from flightlens.llm.frames import (
    document_key,
    threshold_to_fraction,
    checkpoint_and_free_shuffles,
)
from flightlens.llm.set_join import find_near_duplicate_sets, summarize_sets
from flightlens.operators.joins import SizedTable, join_lookup, measure
from flightlens.session import overridden
from flightlens.storage.folders import generate_unique_token
from flightlens.storage.workspace import temporary_scratch_path

_DIGEST_COLUMNS = ["high_digest", "low_digest"]
# Hash values do not benefit from dictionary encoding, compression or column statistics.
_PLAIN_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}
# Parquet's legacy two-level list encoding avoids writing a nested group for every word.
_LEGACY_PARQUET_CONF = {"spark.sql.parquet.writeLegacyFormat": "true"}
# The materialized tables are scanned repeatedly for a few columns, which is slow with small splits.
_LARGE_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "256m"}


def _materialize_to_parquet(df: DataFrame, path: str) -> DataFrame:
    with overridden(df.sparkSession, _LEGACY_PARQUET_CONF):
        df.write.options(**_PLAIN_PARQUET_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _distinct_word_hashes(line: Column) -> Column:
    # Splitting on a literal space is much faster than splitting on a regex.
    delimiter = when(line.rlike(r"[\t-\r]"), r"[ \t-\r]").otherwise(" ")
    hashes = transform(split(lower(line), delimiter), lambda word: xxhash64(word))
    return array_remove(array_distinct(hashes), xxhash64(lit("")))


def _lines(texts: DataFrame) -> DataFrame:
    """Return the position (``place``) and ``text`` of each non-blank line."""
    lines = posexplode(split("text", "\n")).alias("number", "text")
    return (
        texts.select("key", lines)
        .filter(ltrim("text", lit(" \t\v\f\r")) != "")
        .select(struct("key.*", "number").alias("place"), "text")
    )


def _extract_line_word_sets(texts: DataFrame) -> DataFrame:
    """Return the ``place``, ``words`` and 96-bit digest of each non-blank line."""
    word_sets = _lines(texts).select(
        "place", _distinct_word_hashes(col("text")).alias("words")
    )
    return word_sets.withColumns(
        dict(zip(_DIGEST_COLUMNS, (xxhash64("words"), F.hash("words"))))
    )


def _document_key_from_position() -> Column:
    return struct("place.rank", "place.text_hash").alias("key")


def _reload_words(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Recompute ``words`` for the few candidate lines, which is cheaper than storing it for all."""
    candidates_by_doc = candidates.groupBy(_document_key_from_position()).agg(
        collect_list(struct("*")).alias("wanted")
    )
    return (
        texts.join(
            measure(checkpoint_and_free_shuffles(candidates_by_doc)).join_side, "key"
        )
        .select("wanted", split("text", "\n").alias("lines"))
        .select("lines", inline_outer("wanted"))
        .select("id", "place", get("lines", "place.number").alias("line"))
        .distinct()
        .select("id", "place", _distinct_word_hashes(col("line")).alias("words"))
    )


def _find_duplicate_digests(lines: DataFrame) -> SizedTable:
    """Return each digest shared by multiple lines, with its count and first occurrence."""
    lines = lines.withColumn("rank", col("place.rank"))
    counts = lines.groupBy(*_DIGEST_COLUMNS).agg(
        F.min("rank").alias("rank"), count("*").alias("copies")
    )
    duplicate_groups = (
        lines.join(
            measure(
                checkpoint_and_free_shuffles(counts.filter("copies > 1"))
            ).join_side,
            [*_DIGEST_COLUMNS, "rank"],
        )
        .groupBy(*_DIGEST_COLUMNS, "copies")
        .agg(F.min(struct("place", "row")).alias("first"))
    )
    first_occurrence_cols = col("first.row").alias("first_row"), xxhash64(
        "first.place"
    ).alias("first_place")
    return measure(
        checkpoint_and_free_shuffles(
            duplicate_groups.select(*_DIGEST_COLUMNS, *first_occurrence_cols, "copies")
        )
    )


def _split_exact_duplicates(
    lines: DataFrame, summarize: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Return the summary of each digest's first line and the ``place`` of every later duplicate."""
    duplicate_digests = _find_duplicate_digests(lines)

    def deduplicate(df: DataFrame) -> DataFrame:
        return (
            join_lookup(
                df,
                duplicate_digests,
                _DIGEST_COLUMNS,
                "left",
                spread_by=["row"],
                census=lines,
            )
            .filter(col("row") == coalesce("first_row", "row"))
            .drop(*_DIGEST_COLUMNS, "row", "first_row", "first_place")
            .fillna({"copies": 1})
        )

    # With a broadcast join, deduplicate first to avoid summarizing duplicates. With a shuffle
    # join, summarize first so that only the compact summaries are shuffled.
    summaries = (
        summarize(deduplicate(lines))
        if duplicate_digests.is_small
        else deduplicate(summarize(lines))
    )
    duplicates = join_lookup(
        lines, duplicate_digests, _DIGEST_COLUMNS, "inner", spread_by=["row"]
    )
    return summaries, duplicates.filter(xxhash64("place") != col("first_place")).select(
        "place"
    )


def _materialize_summaries(
    texts: DataFrame, threshold: Fraction, rarity_bits: int, path: str
) -> tuple[DataFrame, DataFrame]:
    """Materialize :func:`_split_exact_duplicates` for all lines, then delete their word sets."""
    lines_with_ids = _extract_line_word_sets(texts).withColumn(
        "row", monotonically_increasing_id()
    )
    with temporary_scratch_path(texts.sparkSession, "words") as scratch_path:
        lines = _materialize_to_parquet(lines_with_ids, scratch_path)

        def summarize(word_sets: DataFrame) -> DataFrame:
            occurrences = lines.select(explode("words").alias("word"))
            return summarize_sets(word_sets, occurrences, threshold, rarity_bits)

        with overridden(texts.sparkSession, _LARGE_SPLITS_CONF):
            summaries, exact_duplicates = _split_exact_duplicates(lines, summarize)
            return _materialize_to_parquet(
                summaries, path
            ), checkpoint_and_free_shuffles(exact_duplicates)


def find_duplicate_lines(
    docs: DataFrame, threshold: float = 0.8, rarity_bits: int = 20
) -> DataFrame:
    """Return the ``key`` of each document with duplicate lines and their zero-based ``numbers``.

    A line is a duplicate if its Jaccard similarity to any earlier line, retained or not, is at
    least ``threshold``. Blank lines are never duplicates. Rows with the same ID and text count as
    one document. Increasing ``rarity_bits`` yields fewer candidates on a large vocabulary without
    changing the result.
    """
    texts = docs.select(document_key(docs).alias("key"), "text")
    threshold_fraction = threshold_to_fraction(threshold)
    line_numbers = sort_array(collect_set("place.number")).alias("numbers")
    with temporary_scratch_path(docs.sparkSession, "lines") as path:
        summaries, exact_duplicates = _materialize_summaries(
            texts, threshold_fraction, rarity_bits, path
        )
        with overridden(docs.sparkSession, _LARGE_SPLITS_CONF):
            near_duplicates = find_near_duplicate_sets(
                summaries,
                lambda candidates: _reload_words(candidates, texts),
                threshold_fraction,
            )
        duplicate_positions = exact_duplicates.union(near_duplicates.select("place"))
        return checkpoint_and_free_shuffles(
            duplicate_positions.groupBy(_document_key_from_position()).agg(line_numbers)
        )


def remove_duplicate_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    rarity_bits: int = 20,
    report: str | None = "removed_lines",
) -> DataFrame:
    """Remove the lines found by :func:`find_duplicate_lines` from ``text``, keeping every row.

    If ``report`` is set, a column with that name lists the removed line numbers. A null text stays
    null, and a text with all its lines removed becomes empty. Other columns are unchanged.
    """
    temp_prefix = f"_{generate_unique_token()}"
    key_col = f"{temp_prefix}_key"
    numbers_col = f"{temp_prefix}_numbers"
    lines_col = f"{temp_prefix}_lines"
    duplicates = measure(
        find_duplicate_lines(docs, threshold, rarity_bits).toDF(key_col, numbers_col)
    )
    retained_indices = array_except(
        sequence(lit(0), size(lines_col) - 1), col(numbers_col)
    )
    deduplicated_text = array_join(
        transform(retained_indices, lambda index: col(lines_col)[index]), "\n"
    )
    return (
        docs.join(duplicates.join_side, document_key(docs) == col(key_col), "left")
        .withColumn(lines_col, when(isnotnull(numbers_col), split("text", "\n")))
        .withColumn(
            "text", when(isnull(numbers_col), col("text")).otherwise(deduplicated_text)
        )
        .withColumns({report: coalesce(numbers_col, array())} if report else {})
        .drop(key_col, numbers_col, lines_col)
    )
