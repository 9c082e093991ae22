"""Text quality filters based on tokeniser fertility.

A pretrained public vocabulary encodes typical text efficiently. All-caps text, symbol noise and
encoding errors produce short or byte-fallback tokens, while lists and loops repeat the same tokens.
Typical values vary by language and script, so each combination has its own rejection thresholds.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    isnotnull,
    lit,
    median,
    struct,
    when,
)

from flightlens.llm.arrays import (
    HashIndex,
    lengths_to_offsets,
    combine_hashes,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
    sums,
    unique_counts,
)
from flightlens.llm.batches import BatchColumns, add_batch_columns, decode_strings
from flightlens.llm.frames import document_key, drop_documents
from flightlens.llm.vocabularies import Vocabulary, WordEncoder
from flightlens.operators.joins import join_lookup, checkpoint_with_size
from flightlens.storage.workspace import checkpoint

_WHITESPACE = " \t\n\v\f\r"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_REPEAT_WINDOW = 3
_ENTROPY_WINDOW = 128
_SLICE_BYTES = 1 << 21
# Scripts are identified by the first word of a letter's Unicode name; OTHER is the catch-all.
_SCRIPTS = (
    "LATIN GREEK CYRILLIC HEBREW ARABIC DEVANAGARI THAI HANGUL HIRAGANA KATAKANA CJK OTHER"
).split()
_FERTILITY_COLUMNS = ("chars_per_token", "fallback_share", "token_entropy")
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "script string, chars_per_token double, fallback_share double, token_entropy double"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Allowed deviation of a text's metrics from the medians for its language and script.

    If the language is missing or has fewer than ``min_documents`` texts in a script, the
    script-level medians are used instead.
    """

    min_chars_per_token_ratio: float = 0.8
    max_chars_per_token_ratio: float = 2.0
    min_entropy_ratio: float = 0.92
    max_extra_fallback_share: float = 0.15
    min_documents: int = 10


@dataclass(frozen=True)
class _WordTable:
    """Dictionary-encoded words: ``ids`` index ``distinct``, and ``bounds`` are per-text offsets."""

    distinct: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    def total(self, word_values: np.ndarray | pa.Array) -> np.ndarray:
        return sums(np.asarray(word_values).take(self.ids), self.bounds)


def _build_word_table(texts: list[str]) -> _WordTable:
    splits = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
    is_word = np.asarray(pc.binary_length(splits.values)) > 0
    words = splits.values.filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(sums(is_word, splits.offsets.to_numpy()))
    return _WordTable(
        words.dictionary, words.indices.to_numpy().astype(np.intp), offsets
    )


def _count_duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(_WHITESPACE)]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: _WordTable) -> np.ndarray:
    """Count the words in each text that belong to a trigram occurring more than once in it."""
    ngram_counts = np.maximum(np.diff(words.bounds) - _REPEAT_WINDOW + 1, 0)
    ngram_starts = concat_ranges(words.bounds[:-1], ngram_counts)
    ngram_hashes = offsets_to_parent_indices(lengths_to_offsets(ngram_counts))
    for offset in range(_REPEAT_WINDOW):
        ngram_hashes = combine_hashes(ngram_hashes, words.ids[ngram_starts + offset])
    unique_hashes, occurrences = unique_counts(ngram_hashes)
    repeated_starts = ngram_starts[
        HashIndex(unique_hashes[occurrences > 1]).find(ngram_hashes) >= 0
    ]
    is_repeated = np.zeros(len(words.ids), bool)
    is_repeated[repeated_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return sums(is_repeated, words.bounds)


def _get_script_index(letter: str) -> int:
    name = unicodedata.name(letter, "OTHER").split()[0]
    return _SCRIPTS.index(name if name in _SCRIPTS else "OTHER")


def _detect_dominant_scripts(words: _WordTable, word_lengths: np.ndarray) -> np.ndarray:
    """Return each text's top script by character count, classifying words by their first letter."""
    initials = pc.struct_field(
        pc.extract_regex(words.distinct, r"(?P<letter>\p{L})"), 0
    )
    weights = word_lengths * np.asarray(initials.is_valid())
    initials = initials.fill_null(" ").dictionary_encode()
    script_ids = np.array(
        [_get_script_index(letter) for letter in initials.dictionary.to_pylist()], int
    )
    totals = np.zeros((len(words.bounds) - 1, len(_SCRIPTS)), np.int64)
    flat_indices = (
        offsets_to_parent_indices(words.bounds) * len(_SCRIPTS)
        + script_ids[initials.indices.to_numpy()][words.ids]
    )
    np.add.at(totals.ravel(), flat_indices, weights[words.ids])
    return np.array(_SCRIPTS, object)[
        np.where(totals.any(axis=1), totals.argmax(axis=1), -1)
    ]


def _token_entropy(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each text's token entropy, normalised by the maximum possible entropy.

    Entropy is computed over windows of about 128 tokens to make it independent of text length.
    """
    lengths = np.diff(offsets)
    n_windows = np.maximum(np.rint(lengths / _ENTROPY_WINDOW).astype(int), 1)
    text_indices = offsets_to_parent_indices(lengths_to_offsets(n_windows))
    window_sizes = (
        lengths[text_indices] + concat_ranges(np.zeros_like(n_windows), n_windows)
    ) // n_windows[text_indices]
    window_token_keys = np.repeat(np.arange(len(window_sizes)) << 32, window_sizes)
    window_token_keys |= tokens
    window_token_keys.sort()
    run_offsets = find_run_offsets(window_token_keys)
    n_log_n = np.arange(2 * _ENTROPY_WINDOW) * np.log2(
        np.arange(2 * _ENTROPY_WINDOW).clip(1)
    )
    redundant_bits = sums(
        n_log_n.take(np.diff(run_offsets)), np.searchsorted(run_offsets, offsets)
    )
    return 1 - redundant_bits / np.maximum(
        sums(n_log_n[window_sizes], lengths_to_offsets(n_windows)), 1
    )


def _compute_fertility(
    words: _WordTable, distinct_words: list[str], encoder: WordEncoder
) -> list[np.ndarray]:
    """Return each text's token count, byte-fallback token count and token entropy."""
    encoded = encoder.encode(distinct_words)
    lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
    tokens = np.fromiter(chain.from_iterable(encoded), np.int32)
    offsets = lengths_to_offsets(lengths)
    token_counts = words.total(lengths)
    text_tokens = tokens.take(
        concat_ranges(offsets.take(words.ids), lengths.take(words.ids))
    )
    fallback_counts = words.total(sums(encoder.is_fallback[tokens], offsets))
    return [
        token_counts,
        fallback_counts,
        _token_entropy(text_tokens, lengths_to_offsets(token_counts)),
    ]


def _compute_batch_metrics(
    texts: list[str], encoders: Sequence[WordEncoder]
) -> BatchColumns:
    words = _build_word_table(texts)
    n_words = np.diff(words.bounds)
    word_lengths = pc.utf8_length(words.distinct).to_numpy()
    n_chars = words.total(word_lengths)
    distinct_words = words.distinct.to_numpy(zero_copy_only=False).tolist()
    n_tokens, n_fallbacks, entropy = np.mean(
        [_compute_fertility(words, distinct_words, e) for e in encoders], axis=0
    )
    n_tokens = np.maximum(n_tokens, 1)
    fertility = n_chars / n_tokens, n_fallbacks / n_tokens, entropy
    return [
        n_words,
        n_chars,
        words.total(pc.count_substring_regex(words.distinct, _SYMBOL_PATTERN)),
        [_count_duplicate_lines(text) for text in texts],
        _count_repeated_words(words),
        _detect_dominant_scripts(words, word_lengths),
        *(pa.array(values, mask=n_words == 0) for values in fertility),
    ]


def add_quality_metrics(
    docs: DataFrame,
    vocabularies: Sequence[Vocabulary],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add the metric columns used by the quality rules. Words are split on ASCII whitespace.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line of the text;
    - ``n_repeat_words``: words in trigrams that occur more than once in the text;
    - ``script``, such as ``LATIN``; ``OTHER`` for rare scripts and texts without letters;
    - ``chars_per_token``, ``fallback_share`` and ``token_entropy`` (0 to 1), pooled over the
      ``vocabularies``. For a text without words, these are null and all counts are zero.

    ``keep`` lists the input columns to retain (default: all). No shuffle is required.
    """
    encoders = []

    def compute_metrics(batch: pa.RecordBatch) -> BatchColumns:
        if not encoders:
            encoders.extend(vocabulary.word_encoder() for vocabulary in vocabularies)
        return _compute_batch_metrics(decode_strings(batch["text"]), encoders)

    return add_batch_columns(
        docs, compute_metrics, _METRICS_SCHEMA, keep, slice_bytes=_SLICE_BYTES
    )


def _compute_group_medians(metrics_df: DataFrame, min_documents: int) -> DataFrame:
    """Return the median metrics (``usual``) per ``group``, over texts that pass the base rules."""
    # Rounding bounds the size of the histograms used for exact medians, regardless of group size.
    medians = struct(
        *(median(F.round(name, 3)).alias(name) for name in _FERTILITY_COLUMNS)
    )
    valid_df = metrics_df.filter(~col("base_failed"))
    group_stats = valid_df.groupBy("group", "script").agg(
        medians.alias("own"), count("*").alias("size")
    )
    script_stats = valid_df.groupBy("script").agg(medians.alias("shared"))
    baseline = when(
        (col("size") >= min_documents) & isnotnull("group.lang"), col("own")
    )
    return group_stats.join(broadcast(script_stats), "script").select(
        "group", baseline.otherwise(col("shared")).alias("usual")
    )


def _first_violated_threshold(thresholds: QualityThresholds) -> Column:
    token_length, fallback, entropy = map(col, _FERTILITY_COLUMNS)
    median_length, median_fallback, median_entropy = (
        col(f"usual.{name}") for name in _FERTILITY_COLUMNS
    )
    return (
        when(
            fallback > median_fallback + thresholds.max_extra_fallback_share,
            "byte_fallback",
        )
        .when(
            token_length < median_length * thresholds.min_chars_per_token_ratio,
            "short_tokens",
        )
        .when(
            token_length > median_length * thresholds.max_chars_per_token_ratio,
            "long_tokens",
        )
        .when(entropy < median_entropy * thresholds.min_entropy_ratio, "low_entropy")
    )


def evaluate_quality(
    docs: DataFrame,
    vocabularies: Sequence[Vocabulary],
    thresholds: QualityThresholds = QualityThresholds(),
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Return each row's quality result, ``doc_id``, ``key`` and :func:`add_quality_metrics` output.

    ``base_failed`` flags texts that are too short or too repetitive, including null and empty
    ones. Other texts are ``kept`` if their metrics are within the ``thresholds`` (inclusive);
    otherwise ``rejected_by`` names the first violated rule. Rows are not deduplicated before
    computing the medians. The ``lang`` column is optional.
    """
    lang = col("lang") if "lang" in docs.columns else lit(None)
    keyed_df = docs.select(
        "doc_id",
        document_key(docs).alias("key"),
        lang.cast("string").alias("lang"),
        "text",
    )
    metrics_df = checkpoint(
        add_quality_metrics(keyed_df, vocabularies, keep=["doc_id", "key", "lang"])
    )
    too_short = col("n_words") < min_words
    repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    flagged_df = metrics_df.withColumns(
        {"base_failed": too_short | repetitive, "group": struct("lang", "script")}
    )
    medians = checkpoint_with_size(
        _compute_group_medians(flagged_df, thresholds.min_documents)
    )
    reason = when(too_short, "too_short").when(repetitive, "repetitive")
    reason = reason.otherwise(_first_violated_threshold(thresholds))
    return join_lookup(
        flagged_df, medians, ["group"], "left", spread_by=["key"]
    ).select(
        *metrics_df.drop("lang").columns,
        "base_failed",
        reason.isNull().alias("kept"),
        reason.alias("rejected_by"),
    )


def drop_low_quality(
    docs: DataFrame,
    vocabularies: Sequence[Vocabulary],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`evaluate_quality`, with the schema unchanged."""
    return drop_documents(
        docs, evaluate_quality(docs, vocabularies, thresholds).filter(~col("kept"))
    )
