"""Language identification with a small convolutional network over UTF-8 bytes.

Filters of several widths are convolved over a fixed-length byte window. Their activations are
max-pooled, and a softmax layer converts them to language probabilities (Kim, 2014, using bytes
instead of words). Each text is split into windows, and their predictions are averaged.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, length, lit, pmod, substring, xxhash64

from flightlens.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    softmax,
    sums,
)
from flightlens.llm.batches import (
    BatchColumns,
    add_batch_columns,
    flatten_bytes,
    decode_strings,
    text_or_empty,
)
from flightlens.llm.frames import balanced_sample

UNDETERMINED_LANG = "und"

_LETTER_PATTERN = r"\p{L}"
_NUM_BYTE_VALUES = 256
_INFERENCE_BATCH_SIZE = 512
_TRAINING_BATCH_SIZE = 64
_LEARNING_RATE = 0.02


@dataclass(frozen=True)
class LanguageNetwork:
    """A trained byte-level CNN for language identification.

    ``filters[tap, byte, f]`` is the weight of a byte at that tap of filter ``f``; taps beyond a
    filter's width are zero. ``output`` maps the pooled activations to logits over ``languages``.
    """

    languages: tuple[str, ...]
    window: int
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def responses(self, windows: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Convolve ``windows`` (one window per column) at positions ``start:stop``."""
        total = self.filters[0].take(windows[start:stop], axis=0)
        for tap in range(1, len(self.filters)):
            total += self.filters[tap].take(windows[start + tap : stop + tap], axis=0)
        return total

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the probability of each language for each window."""
        pooled = self.responses(windows, 0, 1)
        for position in range(1, self.window):
            np.maximum(
                pooled, self.responses(windows, position, position + 1), out=pooled
            )
        return softmax(
            np.maximum(pooled[0] + self.filter_bias, 0) @ self.output + self.output_bias
        )

    def cut(
        self, content: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Extract windows at ``starts``, extended for the widest filter and zeroed from ``ends``."""
        positions = starts + np.arange(self.window + len(self.filters) - 1)[:, None]
        return content.take(positions, mode="clip") * (positions < ends)


def _to_lowercase_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return flatten_bytes(
        pa.array([text.lower() for text in decode_strings(texts)], pa.large_string())
    )


def compute_loss_gradients(
    network: LanguageNetwork, windows: np.ndarray, targets: np.ndarray
) -> list[np.ndarray]:
    """Return mean cross-entropy gradients for the filters, filter bias, output and output bias."""
    responses = network.responses(windows, 0, network.window)
    max_positions = responses.argmax(axis=0)
    hidden = np.maximum(responses.max(axis=0) + network.filter_bias, 0)
    example_indices = np.arange(len(targets))
    logit_grad = softmax(hidden @ network.output + network.output_bias)
    logit_grad[example_indices, targets] -= 1
    logit_grad /= len(targets)
    hidden_grad = logit_grad @ network.output.T * (hidden > 0)
    filter_grad = np.zeros_like(network.filters)
    for tap, tap_grad in enumerate(filter_grad):
        bytes_at_max = windows[max_positions + tap, example_indices[:, None]]
        np.add.at(tap_grad, (bytes_at_max, np.arange(hidden.shape[1])), hidden_grad)
    return [
        filter_grad,
        hidden_grad.sum(axis=0),
        hidden.T @ logit_grad,
        logit_grad.sum(axis=0),
    ]


def _fit(
    texts: pa.Array,
    labels: list[str],
    filter_widths: np.ndarray,
    window: int,
    steps: int,
) -> LanguageNetwork:
    """Train with Adam on randomly sampled windows, some of them truncated and zero-padded."""
    rng = np.random.default_rng(0)
    languages, targets = np.unique(np.array(labels, object), return_inverse=True)
    num_filters = len(filter_widths)
    tap_mask = np.arange(filter_widths.max())[:, None, None] < filter_widths
    parameters = [
        (
            rng.normal(0, 0.2, (len(tap_mask), _NUM_BYTE_VALUES, num_filters))
            * tap_mask
        ).astype(np.float32),
        np.zeros(num_filters, np.float32),
        rng.normal(0, 0.1, (num_filters, len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    ]
    network = LanguageNetwork(tuple(languages), window, *parameters)
    if not labels:
        return network
    content, offsets = _to_lowercase_bytes(texts)
    moments = [np.zeros((2, *parameter.shape), np.float32) for parameter in parameters]
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(labels), size=_TRAINING_BATCH_SIZE)
        starts = rng.integers(offsets[batch_indices], offsets[batch_indices + 1])
        lengths = rng.integers(window // 4, 2 * window, _TRAINING_BATCH_SIZE)
        windows = network.cut(
            content, starts, np.minimum(starts + lengths, offsets[batch_indices + 1])
        )
        gradients = compute_loss_gradients(network, windows, targets[batch_indices])
        gradients[0] *= tap_mask
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for parameter, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def train_language_network(
    labelled: DataFrame,
    widths: Sequence[int] = (1, 2, 3, 4),
    filters_per_width: int = 16,
    window: int = 128,
    steps: int = 400,
    max_examples: int = 20_000,
    excerpt_chars: int = 512,
) -> LanguageNetwork:
    """Train a network on the ``text`` and ``lang`` columns of ``labelled``.

    Training uses at most ``max_examples`` rows, balanced across languages. Each row contributes an
    excerpt of ``excerpt_chars`` characters at a pseudorandom offset. Rows with a null language or
    no letters are skipped, and duplicate rows count once. If no rows remain, the network has no
    languages and classifies every text as undetermined.
    """
    text = text_or_empty()
    max_offset = greatest(length(text) - excerpt_chars, lit(0))
    start = pmod(xxhash64(text), max_offset + 1).cast("int") + 1
    excerpt = substring(text, start, excerpt_chars)
    examples = labelled.select(col("lang").cast("string").alias("label"), text)
    sample = balanced_sample(examples, excerpt, max_examples).toArrow()
    sample = sample.filter(pc.match_substring_regex(sample["content"], _LETTER_PATTERN))
    texts = sample["content"].combine_chunks()
    labels = sample["label"].to_pylist()
    return _fit(texts, labels, np.repeat(widths, filters_per_width), window, steps)


def _predict_probabilities(network: LanguageNetwork, texts: pa.Array) -> np.ndarray:
    """Average the window probabilities of each non-empty text, weighted by window byte count."""
    content, offsets = _to_lowercase_bytes(texts)
    window_counts = -(-np.diff(offsets) // network.window)
    text_indices = offsets_to_parent_indices(lengths_to_offsets(window_counts))
    starts = offsets[text_indices] + network.window * concat_ranges(
        np.zeros_like(window_counts), window_counts
    )
    ends = offsets[text_indices + 1]
    window_probs = np.empty((len(starts), len(network.languages)))
    for batch_start in range(0, len(starts), _INFERENCE_BATCH_SIZE):
        batch_slice = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
        window_probs[batch_slice] = network.probabilities(
            network.cut(content, starts[batch_slice], ends[batch_slice])
        )
    totals = sums(
        window_probs * np.minimum(ends - starts, network.window)[:, None],
        lengths_to_offsets(window_counts),
    )
    return totals / totals.sum(axis=1, keepdims=True)


def identify_languages(
    docs: DataFrame, network: LanguageNetwork, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add each full text's predicted language as ``lang_pred``, with a ``score`` from 0 to 1.

    Texts that are null or contain no letters get ``und`` with score 0. Ties are broken
    alphabetically by language. ``keep`` lists the input columns to retain (all by default). This
    does not trigger a shuffle.
    """
    language_names = np.array(network.languages, object)

    def predict(batch: pa.RecordBatch) -> BatchColumns:
        languages = np.full(batch.num_rows, UNDETERMINED_LANG, object)
        scores = np.zeros(batch.num_rows)
        valid_rows = np.flatnonzero(
            pc.match_substring_regex(batch["text"], _LETTER_PATTERN)
        )
        if len(valid_rows) and len(language_names):
            probs = _predict_probabilities(network, batch["text"].take(valid_rows))
            languages[valid_rows], scores[valid_rows] = language_names[
                probs.argmax(axis=1)
            ], probs.max(axis=1)
        return languages, scores

    return add_batch_columns(docs, predict, "lang_pred string, score double", keep)
