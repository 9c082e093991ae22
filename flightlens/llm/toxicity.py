"""Toxicity scoring with a linear classifier over character n-grams.

Each feature is a log-scaled n-gram count multiplied by its naive Bayes log-count ratio (Wang and
Manning, 2012). This works well with little labelled data, because n-grams that are known to
separate the classes need only small weights. N-grams are extracted within lower-cased,
space-padded words, so they match a stem regardless of its suffix. Text length is an additional
feature, since long texts contain a few toxic-looking n-grams by chance.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    expr,
    log,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from flightlens.llm.arrays import (
    HashIndex,
    RollingHash,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    sums,
    unique_counts,
)
from flightlens.llm.batches import (
    BatchColumns,
    add_batch_columns,
    flatten_lists,
    unflatten_lists,
    map_batches,
    text_or_empty,
)
from flightlens.llm.frames import (
    balanced_sample,
    eager_shuffle_cleanup,
    checkpoint_and_free_shuffles,
)
from flightlens.llm.optimize import minimize
from flightlens.llm.words import SPACE_CODE_POINT, lower_alphanumeric, split_words

_SLICE_BYTES = 1 << 20
_SHORT_TEXT_WORDS = 100
_BITS_PER_NGRAM = 8
_MAX_BITMAP_BLOCKS = 1 << 22
_CLASSES = ("clean", "toxic")


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier with log-odds coefficients for each hashed n-gram and text length."""

    sizes: tuple[int, ...]
    grams: np.ndarray
    weights: np.ndarray
    length_weight: float
    bias: float


class _NgramBatch:
    """Character n-grams of a batch of texts. ``hashes`` is grouped by distinct word."""

    def __init__(self, texts: pa.Array, sizes: Sequence[int]) -> None:
        words = split_words(texts, lower_alphanumeric)
        encoded = pa.array(words.hashes).dictionary_encode()
        self._word_ids = encoded.indices.to_numpy()
        self._text_bounds = words.bounds
        occurrence = np.zeros(len(encoded.dictionary), np.intp)
        occurrence[self._word_ids] = np.arange(len(self._word_ids))
        padded_lengths = (words.ends - words.starts)[occurrence] + 2
        counts = np.maximum(padded_lengths[:, None] - np.array(sizes) + 1, 0)
        starts = concat_ranges(
            np.repeat(words.starts[occurrence], len(sizes)), counts.ravel()
        )
        ends = starts + np.repeat(np.tile(sizes, len(occurrence)), counts.ravel())
        self.hashes = RollingHash(
            np.append(np.uint32(SPACE_CODE_POINT), words.points)
        ).of(starts, ends)
        self._word_bounds = lengths_to_offsets(counts.sum(axis=1))
        self.damped_lengths = np.log1p(np.diff(words.bounds) / _SHORT_TEXT_WORDS)

    def per_text(self, feature_ids: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the distinct feature ids of each text, their log-scaled counts and text offsets.

        ``feature_ids`` has one entry per hash; -1 excludes that n-gram.
        """
        mask = feature_ids >= 0
        per_word = sums(mask, self._word_bounds)
        lengths = per_word[self._word_ids]
        ids = feature_ids[mask][
            concat_ranges(lengths_to_offsets(per_word)[self._word_ids], lengths)
        ]
        text_keys = np.arange(len(self._text_bounds)) << 32
        pairs, counts = unique_counts(
            np.repeat(text_keys[:-1], sums(lengths, self._text_bounds)) | ids
        )
        return pairs & 0xFFFFFFFF, np.log1p(counts), np.searchsorted(pairs, text_keys)


def _count_ngrams_per_batch(
    texts: DataFrame, sizes: Sequence[int], bitmap: np.ndarray | None = None
) -> DataFrame:
    """Return per-batch n-gram document frequencies, optionally filtered by ``bitmap``."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        for batch in batches:
            ngrams = _NgramBatch(batch["text"], sizes)
            encoded = pa.array(ngrams.hashes.view(np.int64)).dictionary_encode()
            hashes = encoded.dictionary.to_numpy()
            counts = np.bincount(ngrams.per_text(encoded.indices.to_numpy())[0])
            if bitmap is not None:
                counts *= (
                    bitmap.take((hashes >> 6) & (len(bitmap) - 1)) >> (hashes & 63) & 1
                )
            yield hashes[counts > 0], counts[counts > 0]

    return map_batches(texts, count_ngrams, "hash long, count long", _SLICE_BYTES)


def _build_bitmap(ngrams: DataFrame) -> np.ndarray:
    """Build a Bloom filter of at most 32 MiB, setting one bit per ``hash``.

    Saturating the filter only increases the false positive rate.
    """
    num_blocks = min(
        1 << (ngrams.count() * _BITS_PER_NGRAM // 64).bit_length(), _MAX_BITMAP_BLOCKS
    )
    nonzero_blocks = (
        ngrams.groupBy(shiftright("hash", 6).bitwiseAND(num_blocks - 1).alias("block"))
        .agg(bit_or(expr("shiftleft(1L, int(hash & 63))")).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(num_blocks, np.int64)
    bitmap[nonzero_blocks["block"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
    return bitmap


def _count_ngrams_by_class(examples: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Return ``clean`` and ``toxic`` document frequencies for each n-gram seen in a toxic text."""
    toxic_counts = _count_ngrams_per_batch(examples.filter("label = 1"), sizes)
    toxic_counts = checkpoint_and_free_shuffles(
        toxic_counts.groupBy("hash").agg(F.sum("count").alias("toxic"))
    )
    with eager_shuffle_cleanup(examples.sparkSession):
        clean_counts = _count_ngrams_per_batch(
            examples.filter("label = 0"), sizes, _build_bitmap(toxic_counts)
        )
    return checkpoint_and_free_shuffles(
        toxic_counts.unionByName(
            clean_counts.toDF("hash", "clean"), allowMissingColumns=True
        )
        .groupBy("hash")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in _CLASSES))
        .filter("toxic > 0")
    )


def _select_significant_ngrams(
    ngram_counts: DataFrame, min_g_statistic: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes and log-count ratios of n-grams overrepresented in toxic texts (G-test)."""
    totals = ngram_counts.agg(*(zeroifnull(F.sum(name)) for name in _CLASSES)).first()
    share = (col("clean") + col("toxic")) / max(sum(totals), 1)
    clean_term, toxic_term = (
        when(col(name) > 0, col(name) * log(col(name) / (share * total))).otherwise(0)
        for name, total in zip(_CLASSES, totals)
    )
    significant = ngram_counts.filter(
        (toxic_term > 0) & (2 * (clean_term + toxic_term) >= min_g_statistic)
    )
    significant = significant.toArrow().sort_by("hash")
    counts = np.stack([significant[name].to_numpy() for name in _CLASSES])
    with_remainder = np.column_stack([counts, np.array(totals) - counts.sum(axis=1)])
    return (
        significant["hash"].to_numpy().view(np.uint64),
        log_count_ratios(with_remainder)[:-1],
    )


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Return ``log((p / |p|) / (q / |q|))`` for counts ``[q, p]``, smoothed towards zero."""
    shares = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    clean, toxic = np.log((counts + shares) / shares)
    return toxic - clean


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _fit(
    sample: pa.Table, ratios: np.ndarray, penalty: float
) -> tuple[np.ndarray, float, float]:
    """Fit logistic regression on scaled features; return n-gram weights, length weight and bias."""
    features, offsets = flatten_lists(sample["features"].combine_chunks())
    values = flatten_lists(sample["counts"].combine_chunks())[0] * ratios[features]
    row_indices = offsets_to_parent_indices(offsets)
    # Two empty pseudo-examples (clean, weight 1; toxic, weight 0.5) keep the bias finite and
    # break ties.
    labels = np.append(sample["label"].to_numpy(), [0, 1])
    sample_weights = np.append(sample["weight"].to_numpy(), [1, 0.5])
    lengths = np.append(sample["length"].to_numpy(), [0, 0])
    offsets = np.append(offsets, [offsets[-1]] * 2)
    penalties = np.append(np.full(len(ratios), penalty), [0.1, 0])

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = (
            sums(weights[features] * values, offsets)
            + weights[-2] * lengths
            + weights[-1]
        )
        loss = sample_weights @ (np.logaddexp(0, margins) - labels * margins)
        errors = sample_weights * (_sigmoid(margins) - labels)
        ngram_gradient = np.bincount(
            features, values * errors[row_indices], len(ratios)
        )
        gradient = np.append(ngram_gradient, [errors @ lengths, errors.sum()])
        return loss + penalties @ weights**2 / 2, gradient + penalties * weights

    weights = minimize(objective, len(penalties), tolerance=1e-5)
    return weights[:-2] * ratios, float(weights[-2]), float(weights[-1])


def train_toxicity_model(
    labelled: DataFrame,
    sizes: Sequence[int] = (4, 5, 6, 7, 8),
    min_g_statistic: float = 7.0,
    penalty: float = 3.0,
    max_examples: int = 20_000,
) -> ToxicityModel:
    """Train a classifier on ``text`` and ``toxic`` (0 or 1), dropping rows with other labels.

    N-grams of the given ``sizes`` are counted on the cluster over all rows, including duplicates.
    Every n-gram that reaches ``min_g_statistic`` in a G-test becomes a feature, however rare.
    Weights are fitted on at most ``max_examples`` rows with an L2 ``penalty``. If there are no
    labelled rows, the model classifies every text as clean.
    """
    label = col("toxic").cast("int")
    examples = labelled.filter(label.isin(0, 1)).select(
        label.alias("label"), text_or_empty()
    )
    ngram_hashes, ratios = _select_significant_ngrams(
        _count_ngrams_by_class(examples, sizes), min_g_statistic
    )
    index = HashIndex(ngram_hashes)

    def extract_features(batch: pa.RecordBatch) -> BatchColumns:
        ngrams = _NgramBatch(batch["text"], sizes)
        features, log_counts, offsets = ngrams.per_text(index.find(ngrams.hashes))
        return (
            unflatten_lists(features, offsets),
            unflatten_lists(log_counts, offsets),
            ngrams.damped_lengths,
        )

    featurized = add_batch_columns(
        examples.withColumn("text_hash", xxhash64("text")),
        extract_features,
        "features array<int>, counts array<float>, length double",
        keep=["label", "text_hash"],
    )
    content = struct("text_hash", "features", "counts", "length")
    sample = balanced_sample(
        checkpoint_and_free_shuffles(featurized), content, max_examples
    )
    coefficients = _fit(
        sample.select("content.*", "label", "weight").toArrow(), ratios, penalty
    )
    return ToxicityModel(tuple(sizes), ngram_hashes, *coefficients)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add each text's toxicity probability as ``score``, and ``predicted`` (1 if score >= 0.5).

    Null and empty texts have no n-grams, so their score depends only on the bias. ``keep`` lists
    the input columns to retain (all by default). Does not shuffle.
    """
    index = HashIndex(model.grams)

    def score_batch(batch: pa.RecordBatch) -> BatchColumns:
        ngrams = _NgramBatch(batch["text"], model.sizes)
        features, log_counts, offsets = ngrams.per_text(index.find(ngrams.hashes))
        margins = sums(model.weights[features] * log_counts, offsets)
        scores = _sigmoid(
            margins + model.length_weight * ngrams.damped_lengths + model.bias
        )
        return scores, (scores >= 0.5).astype(np.int32)

    return add_batch_columns(
        docs, score_batch, "score double, predicted int", keep, slice_bytes=_SLICE_BYTES
    )
