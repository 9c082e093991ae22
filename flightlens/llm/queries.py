"""Queries that apply the corpus operators to stored tables, as functions of ``(spark, data_dir)``.

Where plain SQL can express all or part of a result, a DuckDB reference query follows the function.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, sha1, size

from flightlens.llm import (
    archive,
    decontamination,
    jaccard_join,
    language_id,
    language_model,
    line_dedup,
    quality,
    segmentation,
    toxicity,
    warc,
)
from flightlens.llm.vocabularies import Vocabulary, read_vocabulary
from flightlens.operators.joins import checkpoint_with_size
from flightlens.storage.workspace import checkpoint, temporary_scratch_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, toxic bigint",
    "pages": "page_id bigint, url string, html string",
}
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

# The pages table has no fetch timestamp.
_UNKNOWN_FETCH_DATE = "1970-01-01T00:00:00Z"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the corpus tables in ``data_dir``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def load_fertility_vocabularies() -> list[Vocabulary]:
    """Load the public vocabularies used to compute the quality metrics."""
    return [read_vocabulary(SENTENCEPIECE_MODEL), read_vocabulary(MULTILINGUAL_RANKS)]


def _is_held_out(folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold; a null id is never held out."""
    assigned_fold = crc32(col("doc_id").cast("string").cast("binary")) % folds
    return assigned_fold.eqNullSafe(fold).alias("held_out")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated by a benchmark item and report where the overlap occurs."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return decontamination.flag_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability using a model trained with a 10% holdout."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_held_out(folds=10, fold=0)
    model = language_model.train_language_model(docs.filter(~held_out))
    train_tokens = lit(model.tokens).cast("long").alias("train_tokens")
    return language_model.score_texts(docs, model).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line in the corpus from each document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    deduplicated_df = line_dedup.remove_duplicate_lines(docs)
    n_removed = size("removed_lines").cast("long").alias("n_removed")
    return deduplicated_df.select("doc_id", "text", n_removed, "removed_lines")


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample distinct SentencePiece encodings of each document, with a round-trip check."""
    docs = read_corpus_table(spark, data_dir, "documents")
    vocabulary = read_vocabulary(SENTENCEPIECE_MODEL)
    return segmentation.sample_segmentations(docs, vocabulary, keep=["doc_id"])


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return jaccard_join.jaccard_join(
        read_corpus_table(spark, data_dir, "documents")
    ).drop("key")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to an archive, read the records back and return their metadata."""
    pages = read_corpus_table(spark, data_dir, "pages")
    record = col("record")
    with temporary_scratch_path(spark, "archive") as path:
        archive.write_archive(warc.records_from_pages(pages, _UNKNOWN_FETCH_DATE), path)
        return checkpoint(
            archive.read_archive(spark, path).select(
                warc.get_header_field(record, warc.PAGE_ID_HEADER)
                .cast("long")
                .alias("page_id"),
                length("payload").cast("long").alias("payload_bytes"),
                sha1("payload").alias("payload_digest"),
                warc.get_header_field(record, "WARC-Type").alias("record_type"),
                warc.get_header_field(record, warc.REFERS_TO_PAGE_ID_HEADER)
                .cast("long")
                .alias("refers_to"),
            )
        )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_id
    FROM pages
), marked AS (
    SELECT *, strlen(payload) >= 1000 AND page_id IS DISTINCT FROM last_id AS revisits FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(revisits, 'revisit', 'response') AS record_type, if(revisits, last_id, NULL) AS refers_to
FROM marked
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, tokeniser fertility and quality filter result."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return quality.evaluate_quality(docs, load_fertility_vocabularies()).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *("base_failed", "kept", "rejected_by"),
        *("script", "chars_per_token", "fallback_share", "token_entropy"),
    )


QUALITY_BASE_RULES_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), starts AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
           unnest([words[start:start + 2] FOR start IN range(1, len(words) - 1)]) AS triple
    FROM split
), repeated AS (
    SELECT doc_id, start FROM starts QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT start + step) AS repeats
    FROM repeated, unnest([0, 1, 2]) AS steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeats, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a network trained with a 25% holdout."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_held_out(folds=4, fold=2)
    network = language_id.train_language_network(docs.filter(~held_out))
    predictions_df = language_id.identify_languages(docs, network, keep=["doc_id"])
    return predictions_df.select("doc_id", held_out, "lang_pred", "score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a classifier trained with 20% of labels held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_held_out(folds=5, fold=0)
    train_labels = checkpoint_with_size(
        read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    model = toxicity.train_toxicity_model(docs.join(train_labels.join_side, "doc_id"))
    scored_df = toxicity.score_toxicity(docs, model, keep=["doc_id"])
    return scored_df.select("doc_id", held_out, "score", "predicted")
