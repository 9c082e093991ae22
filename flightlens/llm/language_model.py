"""Text scoring with a hashed maximum-entropy language model (Mikolov et al., 2011).

Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Tokens are
identified by 64-bit hashes. The most frequent tokens get a dedicated slot; the rest are hashed into
shared slots by their first two characters. Slots are binned into classes by frequency, so that

    P(token | context) = P(class | context) * P(slot | class, context) * P(token | slot).

The first two factors are softmaxes over hashed n-gram and skip-gram features. Each feature is
computed over both the preceding words and their slots, which act as a backoff for rare words.
The last factor comes from the full vocabulary counts, which stay distributed on the cluster.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
    zeroifnull,
)

from flightlens.llm.arrays import (
    HashIndex,
    lengths_to_offsets,
    combine_hashes,
    concat_ranges,
    sums,
)
from flightlens.llm.batches import (
    BatchColumns,
    add_batch_columns,
    unflatten_lists,
    map_batches,
    shared_with_tasks,
    sum_over_batches,
    text_or_empty,
)
from flightlens.llm.frames import (
    eager_shuffle_cleanup,
    collect_most_frequent,
    checkpoint_and_free_shuffles,
)
from flightlens.llm.words import ascii_lower, split_words

SMOOTHING = 0.1
# Each feature is a tuple of context token lags: two n-grams and two skip-grams.
FEATURES = ((1,), (1, 2), (2,), (3,))

_END_TOKEN = 0
_COUNTING_SLICE_BYTES = 1 << 20
_TOKENS_PER_FLUSH = 1 << 21
_TOKENS_PER_CHUNK = 2048
_LEARNING_RATE = 0.7
_PRIOR_CURVATURE = 3.0
_MIN_HASH_BITS = 13
_WEIGHTS_PER_TOKEN = 2
# Tasks accumulate counts in float32, which represents integers exactly up to this limit.
_MAX_TASK_TOKENS = 1 << 24
_FETCH_BYTES = 1 << 22


@dataclass(frozen=True)
class TokenSlotMap:
    """Token-to-slot mapping with cached counts for the most frequent tokens.

    ``numbers`` holds the slot IDs of tokens with a dedicated slot, then those of the shared prefix
    buckets. ``masses`` holds the smoothed slot counts; each shared slot includes one unknown token.
    """

    frequent: HashIndex
    counts: np.ndarray
    own_slots: int
    numbers: np.ndarray
    masses: np.ndarray

    def look_up(
        self, hashes: np.ndarray, prefix_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's slot ID and its index in the frequent-token cache (-1 if absent)."""
        cache_indices = self.frequent.find(hashes)
        shared_indices = self.own_slots + prefix_hashes % (
            len(self.numbers) - self.own_slots
        )
        has_dedicated_slot = (cache_indices >= 0) & (cache_indices < self.own_slots)
        return (
            self.numbers.take(
                np.where(has_dedicated_slot, cache_indices, shared_indices)
            ),
            cache_indices,
        )


@dataclass(frozen=True)
class FactoredSoftmax:
    """Class and slot softmaxes, stored as prior probabilities and per-feature multipliers.

    ``gains[factor, feature, row]`` holds exponentiated weights, which avoids a per-token ``exp``.
    Word features come first, followed by the same features computed over slots.
    """

    features: Sequence[Sequence[int]]
    class_prior: np.ndarray
    slot_prior: np.ndarray
    gains: np.ndarray

    @property
    def column_pairs(self) -> np.ndarray:
        """A view of the gains with axes (factor, feature, column pair, row, column within pair).

        Statistics are accumulated in this layout because one column pair fits in the CPU cache.
        """
        return self.gains.reshape(*self.gains.shape[:3], -1, 2).swapaxes(2, 3)

    def _contexts(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the context hash of every token, one array per feature."""

        def shift(values: np.ndarray, lag: int) -> np.ndarray:
            shifted = np.roll(values[:-1], lag)
            shifted[concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), lag))] = (
                values[-1]
            )
            return shifted

        # The appended sentinel pads positions before the start of a text.
        padded = np.append(tokens.view(np.int64), -1)
        empty_hash = np.zeros(1, np.uint64)
        unigram_hashes = combine_hashes(empty_hash, padded)
        for lags in self.features:
            context = (
                shift(unigram_hashes, lags[0])
                if lags
                else empty_hash.repeat(len(tokens))
            )
            for lag in lags[1:]:
                context = combine_hashes(context, shift(padded, lag))
            yield context

    def _choices(
        self, hashes: np.ndarray, slot_ids: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple]:
        """Yield the per-feature weight row indices, labels and predictions for each factor."""
        contexts = [
            *self._contexts(hashes, offsets),
            *self._contexts(slot_ids, offsets),
        ]
        classes, within_class_ids = np.divmod(slot_ids, len(self.class_prior))
        row_mask = self.gains.shape[2] - 1
        for factor, labels in enumerate((classes, within_class_ids)):
            keys = (
                combine_hashes(context, classes) if factor else context
                for context in contexts
            )
            feature_rows = [key.view(np.int64) & row_mask for key in keys]
            yield feature_rows, labels, self._predictions(factor, feature_rows, classes)

    def _predictions(
        self, factor: int, feature_rows: Sequence[np.ndarray], classes: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each token chunk's slice, unnormalized probabilities and normalization factors."""
        ones = np.ones(len(self.class_prior), np.float32)
        for start in range(0, len(classes), _TOKENS_PER_CHUNK):
            chunk = slice(start, start + _TOKENS_PER_CHUNK)
            scores = self.gains[factor, 0].take(feature_rows[0][chunk], axis=0)
            for table, row_indices in zip(self.gains[factor, 1:], feature_rows[1:]):
                scores *= table.take(row_indices[chunk], axis=0)
            scores *= (
                self.slot_prior.take(classes[chunk], axis=0)
                if factor
                else self.class_prior
            )
            yield chunk, scores, 1 / (scores @ ones)

    def log10_probabilities(
        self, hashes: np.ndarray, slot_ids: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the log10 probability of each slot, given the preceding tokens' ``hashes``."""
        probs = np.ones(len(slot_ids))
        for _, labels, predictions in self._choices(hashes, slot_ids, offsets):
            for chunk, scores, scale in predictions:
                probs[chunk] *= scores[np.arange(len(scores)), labels[chunk]] * scale
        return np.log10(probs)

    def add_statistics(
        self,
        hashes: np.ndarray,
        slot_ids: np.ndarray,
        offsets: np.ndarray,
        totals: np.ndarray,
    ) -> None:
        """Accumulate per-weight observed counts in ``totals[0]`` and expected in ``totals[1]``.

        Both use the :attr:`column_pairs` layout.
        """
        # Pack float pairs as complex numbers so that each scatter-add updates two values.
        prob_pairs = np.empty((len(self.class_prior) // 2, len(slot_ids)), np.complex64)
        for factor, (feature_rows, labels, predictions) in enumerate(
            self._choices(hashes, slot_ids, offsets)
        ):
            for chunk, scores, scale in predictions:
                scores *= scale[:, None]
                prob_pairs[:, chunk] = scores.view(np.complex64).T
            label_offsets = (labels >> 1) * (2 * self.gains.shape[2]) + (labels & 1)
            for observed, expected, row_indices in zip(
                *totals[:, factor], feature_rows
            ):
                np.add.at(
                    observed.ravel(), label_offsets + 2 * row_indices, np.float32(1)
                )
                for column, probs in zip(expected.view(np.complex64), prob_pairs):
                    np.add.at(column.ravel(), row_indices, probs)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``vocabulary`` holds the ``hash`` and ``count`` of every training token."""

    vocabulary: DataFrame
    tokens: int
    distinct_tokens: int
    slots: TokenSlotMap
    predictor: FactoredSoftmax


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the token hashes, two-character prefix hashes and per-text token offsets."""
    words = split_words(texts, ascii_lower)
    prefix_hashes = combine_hashes(
        words.points[words.starts], words.points[words.starts + 1]
    )
    arrays = words.hashes, (prefix_hashes >> np.uint64(49)).astype(np.int32)
    hashes, prefix_hashes = (
        np.insert(array, words.bounds[1:], _END_TOKEN) for array in arrays
    )
    return hashes, prefix_hashes, words.bounds + np.arange(len(words.bounds))


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
    def aggregate_counts(tables: list[pa.Table]) -> BatchColumns:
        groups = pa.concat_tables(tables).group_by(
            ["hash", "spelling"], use_threads=False
        )
        table = groups.aggregate([([], "count_all")])
        return [
            table[name].combine_chunks() for name in ("hash", "spelling", "count_all")
        ]

    pending = []
    for batch in batches:
        hashes, prefix_hashes, _ = _tokenize(batch["text"])
        pending.append(
            pa.table({"hash": hashes.view(np.int64), "spelling": prefix_hashes})
        )
        if sum(map(len, pending)) >= _TOKENS_PER_FLUSH:
            yield aggregate_counts(pending)
            pending = []
    if pending:
        yield aggregate_counts(pending)


def _assign_slots(
    vocabulary: DataFrame, num_slots: int, max_cached: int
) -> TokenSlotMap:
    hashes, counts = collect_most_frequent(vocabulary, max(max_cached, num_slots))
    dedicated_hashes = hashes[: num_slots // 2].view(np.int64).tolist()
    shared_slots = (
        vocabulary.filter(~col("hash").isin(dedicated_hashes))
        .groupBy((col("spelling") % (num_slots - len(dedicated_hashes))).alias("slot"))
        .agg((F.sum("count") + SMOOTHING * count("*")).alias("mass"))
        .toArrow()
    )
    masses = np.bincount(
        shared_slots["slot"].to_numpy(),
        shared_slots["mass"].to_numpy(),
        num_slots - len(dedicated_hashes),
    )
    masses = np.concatenate([counts[: len(dedicated_hashes)], masses]) + SMOOTHING
    order = np.argsort(-masses, kind="stable")
    return TokenSlotMap(
        HashIndex(hashes),
        counts,
        len(dedicated_hashes),
        np.argsort(order),
        masses[order],
    )


def _aggregate_gradient_stats(
    texts: DataFrame,
    get_slot_map: Callable[[], TokenSlotMap],
    get_predictor: Callable[[], FactoredSoftmax],
    shape: tuple[int, ...],
) -> DataFrame:
    """Sum the observed and expected counts of all weights; their difference is the gradient."""

    def accumulate(batch: pa.RecordBatch, totals: np.ndarray) -> None:
        hashes, prefix_hashes, offsets = _tokenize(batch["text"])
        slot_ids, _ = get_slot_map().look_up(hashes, prefix_hashes)
        get_predictor().add_statistics(hashes, slot_ids, offsets, totals)

    return sum_over_batches(texts, accumulate, (2, *shape))


def _compute_block_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
    """Yield each block's updated ``curvature`` and its gain multipliers (``change``), if any."""

    def update_block(block: int, sums: bytes | None, curvature: bytes | None) -> tuple:
        if sums is None:
            return block, curvature, None
        observed, expected = np.frombuffer(sums, np.float32).reshape(2, -1)
        old_curvature = (
            _PRIOR_CURVATURE
            if curvature is None
            else np.frombuffer(curvature, np.float32)
        )
        new_curvature = old_curvature + (observed + expected) / 2
        step = _LEARNING_RATE * (observed - expected) / new_curvature
        return block, new_curvature.tobytes(), np.exp(step).tobytes()

    for batch in batches:
        yield [
            list(column)
            for column in zip(*(update_block(**row) for row in batch.to_pylist()))
        ]


def _apply_gain_updates(gains: np.ndarray, block_updates: DataFrame) -> None:
    """Multiply ``gains`` in place by the stored updates, fetching one partition at a time."""
    changes = block_updates.select("block", "change").dropna()
    for block, change in changes.coalesce(
        math.ceil(gains.nbytes / _FETCH_BYTES)
    ).toLocalIterator():
        multipliers = np.frombuffer(change, np.float32)
        gains.flat[
            block * len(multipliers) : (block + 1) * len(multipliers)
        ] *= multipliers


def _num_gradient_tasks(num_tokens: int, num_weights: int) -> int:
    """Return the number of tasks for one gradient computation.

    Every task emits sums for all weights, so the tokens per task scale with the weight count.
    """
    return num_tokens // min(num_weights // _WEIGHTS_PER_TOKEN, _MAX_TASK_TOKENS) + 1


def _fit(
    texts: DataFrame,
    num_tokens: int,
    slot_map: TokenSlotMap,
    predictor: FactoredSoftmax,
    updates: int,
) -> None:
    """Train the predictor's gains in place. The gradient and curvature stay on the cluster."""
    spark = texts.sparkSession
    gains = predictor.column_pairs
    schema = "block int, curvature binary, change binary"
    block_updates = spark.createDataFrame([], schema).limit(0)
    with shared_with_tasks(spark, slot_map) as get_slot_map:
        for batch_index in range(updates):
            minibatch = texts.filter(
                pmod(xxhash64("text"), lit(updates)) == batch_index
            )
            minibatch = minibatch.coalesce(
                _num_gradient_tasks(num_tokens // updates, gains.size)
            )
            # The shuffle cleanup mode is captured when a DataFrame is built, not when it runs.
            with shared_with_tasks(
                spark, predictor
            ) as get_predictor, eager_shuffle_cleanup(spark):
                gradient_stats = _aggregate_gradient_stats(
                    minibatch, get_slot_map, get_predictor, gains.shape
                )
                blocks = gradient_stats.join(
                    block_updates.drop("change"), "block", "full"
                )
                block_updates = checkpoint_and_free_shuffles(
                    map_batches(blocks, _compute_block_updates, schema)
                )
            _apply_gain_updates(gains, block_updates)


def _choose_hash_bits(num_tokens: int) -> int:
    """Return enough bits for over ``sqrt(num_tokens)`` rows, as vocabularies grow by Heaps' law."""
    return max(math.isqrt(num_tokens).bit_length(), _MIN_HASH_BITS)


def train_language_model(
    docs: DataFrame,
    features: Sequence[Sequence[int]] = FEATURES,
    classes: int = 32,
    hash_bits: int | None = None,
    updates: int = 4,
    max_cached: int = 1 << 20,
) -> LanguageModel:
    """Train a model on every token in the ``text`` column, without deduplicating rows.

    The model has ``classes`` classes of ``classes`` slots each, and ``2 ** hash_bits`` weight rows
    per feature and softmax; by default the row count grows with the corpus. Texts are split by hash
    into ``updates`` mini-batches. For each one, the gradient is summed on the cluster and every
    weight is updated by its gradient divided by its accumulated curvature. Tasks cache the counts
    of at most ``max_cached`` tokens. With empty input, all tokens are equally likely.
    """
    if classes % 2:
        raise ValueError(f"the number of classes must be even, not {classes}")
    texts = docs.select(text_or_empty())
    partial_counts = map_batches(
        texts,
        _count_tokens,
        "hash long, spelling int, count long",
        _COUNTING_SLICE_BYTES,
    )
    vocabulary = checkpoint_and_free_shuffles(
        partial_counts.groupBy("hash", "spelling").agg(F.sum("count").alias("count"))
    )
    num_tokens, num_distinct_tokens = vocabulary.agg(
        zeroifnull(F.sum("count")), count("*")
    ).first()
    slot_map = _assign_slots(vocabulary, classes**2, max_cached)

    hash_bits = _choose_hash_bits(num_tokens) if hash_bits is None else hash_bits
    masses = slot_map.masses.reshape(classes, classes)
    predictor = FactoredSoftmax(
        features,
        (masses.sum(axis=1) / masses.sum()).astype(np.float32),
        (masses / masses.sum(axis=1, keepdims=True)).astype(np.float32),
        np.ones((2, 2 * len(features), 1 << hash_bits, classes), np.float32),
    )
    _fit(texts, num_tokens, slot_map, predictor, updates)
    return LanguageModel(
        vocabulary.drop("spelling"),
        num_tokens,
        num_distinct_tokens,
        slot_map,
        predictor,
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``n_known`` counts in-vocabulary tokens. ``score`` is the log10 probability of the whole text,
    and ``base_score`` is a unigram baseline with the same smoothing. A null or empty text consists
    of just the end token. Frequent tokens are looked up in each task's cache; the rest are joined
    with the vocabulary.
    """

    def score_batch(batch: pa.RecordBatch) -> BatchColumns:
        slot_map, predictor = get_model()
        hashes, prefix_hashes, offsets = _tokenize(batch["text"])
        slot_ids, cache_indices = slot_map.look_up(hashes, prefix_hashes)
        is_rare = cache_indices < 0
        log_counts = np.zeros(len(cache_indices))
        log_counts[~is_rare] = np.log10(
            slot_map.counts.take(cache_indices[~is_rare]) + SMOOTHING
        )
        slot_scores = predictor.log10_probabilities(hashes, slot_ids, offsets)
        slot_scores -= np.log10(slot_map.masses).take(slot_ids)
        rare_hashes = unflatten_lists(
            hashes[is_rare].view(np.int64), lengths_to_offsets(sums(is_rare, offsets))
        )
        return (
            np.diff(offsets),
            sums(log_counts, offsets),
            sums(slot_scores, offsets),
            rare_hashes,
        )

    schema = "n_tokens long, log_counts double, fit double, rare array<long>"
    with shared_with_tasks(
        docs.sparkSession, (model.slots, model.predictor)
    ) as get_model:
        scored = add_batch_columns(docs, score_batch, schema, keep=["doc_id"])
        scored = checkpoint_and_free_shuffles(
            scored.withColumn("row", monotonically_increasing_id())
        )
    rare_token_stats = (
        scored.select("row", explode("rare").alias("hash"))
        .join(model.vocabulary.hint("merge"), "hash")
        .groupBy("row")
        .agg(
            count("*").alias("found"),
            F.sum(log10(col("count") + SMOOTHING)).alias("logs"),
        )
    )
    n_tokens = col("n_tokens")
    n_unknown = col("n_rare") - zeroifnull("found")
    log_counts = (
        col("log_counts") + zeroifnull("logs") + n_unknown * math.log10(SMOOTHING)
    )
    total_mass = model.tokens + SMOOTHING * (model.distinct_tokens + 1)
    return (
        scored.withColumn("n_rare", size("rare"))
        .join(rare_token_stats, "row", "left")
        .select(
            "doc_id",
            n_tokens,
            (n_tokens - n_unknown).alias("n_known"),
            (log_counts - n_tokens * math.log10(total_mass)).alias("base_score"),
            (log_counts + col("fit")).alias("score"),
        )
    )
