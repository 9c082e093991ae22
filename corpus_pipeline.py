"""From raw documents to token ids: filter, deduplicate, decontaminate and encode a corpus.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Every
stage except the last preserves its input columns, including any extra ones. All stages accept null
ids, languages and sources, and return an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from flightlens.llm import (
    decontamination,
    jaccard_join,
    line_dedup,
    quality,
    segmentation,
)
from flightlens.llm.queries import (
    SENTENCEPIECE_MODEL,
    load_fertility_vocabularies,
    read_corpus_table,
)
from flightlens.llm.vocabularies import read_vocabulary
from flightlens.session import build_session
from flightlens.storage.folders import require_path_absent
from flightlens.storage.workspace import (
    new_scratch_path,
    temporary_scratch_path,
    materialize_to_parquet,
)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return quality.drop_low_quality(docs, load_fertility_vocabularies())


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, then drop documents whose text is blank.

    ``n_chars`` is recomputed from the cleaned text. Duplicate rows are cleaned identically and are
    not collapsed.
    """
    cleaned_df = line_dedup.remove_duplicate_lines(docs, report=None)
    return cleaned_df.filter(col("text").rlike(r"\S")).withColumn(
        "n_chars", length("text").cast("long")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the row with the lowest id in each cluster of exact or near duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of any item in the ``benchmark`` table."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the ``text`` column with sampled SentencePiece encodings.

    A null text yields a single encoding with no token ids.
    """
    passthrough_columns = [column for column in docs.columns if column != "text"]
    vocabulary = read_vocabulary(SENTENCEPIECE_MODEL)
    return segmentation.sample_segmentations(docs, vocabulary, keep=passthrough_columns)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("ngram_jaccard_join", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("sentencepiece_encoding", encode),
]


def write_corpus(spark: SparkSession, sf_dir: str, output_path: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result to Parquet.

    The final result is written to ``output_path``, which must not already exist. Intermediate
    results are deleted afterwards.
    """
    require_path_absent(spark, output_path)
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with temporary_scratch_path(spark, "corpus") as scratch_dir:
        for stage_name, stage in cleaning_stages:
            docs = materialize_to_parquet(
                stage(spark, docs, sf_dir), f"{scratch_dir}/{stage_name}"
            )
        return materialize_to_parquet(final_stage(spark, docs, sf_dir), output_path)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run :func:`write_corpus`, writing the result to a new path in the shared scratch directory."""
    return write_corpus(spark, sf_dir, new_scratch_path(spark, "encoded-corpus"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--tables", required=True, help="holds documents and benchmark.parquet"
    )
    parser.add_argument("--output", required=True, help="a new folder")
    arguments = parser.parse_args()
    write_corpus(build_session(), arguments.tables, arguments.output)
