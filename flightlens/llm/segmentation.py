"""Sample distinct SentencePiece segmentations of each text, and decode piece ids back to text.

Adding Gumbel noise to the log-probability of every segmentation and taking the top ``k`` samples
them without replacement (Kool et al., 2019). A* search finds these without enumerating the rest.
Its agenda holds hypotheses (segmentation prefixes), ranked by the best perturbed score of any
completion. That score is itself Gumbel-distributed, located at the prefix's total log-probability,
which the lattice gives exactly, so the best hypothesis extends directly to the next sample.
Alternative edges along that path are added to the agenda, with their Gumbel scores truncated at
the sample's score (Maddison et al., 2014).

The search is vectorised across all texts in a batch and draws one sample per iteration.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, col, lit, xxhash64

from flightlens.llm.arrays import (
    lengths_to_offsets,
    combine_hashes,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
    sums,
)
from flightlens.llm.batches import (
    BatchColumns,
    add_batch_columns,
    flatten_lists,
    unflatten_lists,
    decode_strings,
    text_or_empty,
)
from flightlens.llm.lattice import COST_UNIT, Lattice, PieceVocabulary
from flightlens.llm.vocabularies import Vocabulary

# Gumbel noise from 53 random bits spans less than 41, so branches this much costlier can be pruned.
_PRUNING_COST_THRESHOLD = int(50 / COST_UNIT)
_SAMPLES_SCHEMA = "samples array<struct<ids: array<int>, log_probability: double, log_inclusion: double>>"
# A hypothesis is the path of sample ``parent`` up to byte offset ``place``, followed by ``edge``.
_HYPOTHESIS_DTYPE = np.dtype(
    [("gumbel", float), ("parent", int), ("place", int), ("edge", int)]
)


def _gumbel_noise(hashes: np.ndarray) -> np.ndarray:
    return -np.log(-np.log((hashes >> np.uint64(11) | np.uint64(1)) * 2.0**-53))


class _AStarSearch:
    """Batched A* search; ``agenda[i]`` holds the top hypotheses for text ``i``, best first."""

    def __init__(self, lattice: Lattice, seeds: np.ndarray, samples: int) -> None:
        self._lattice = lattice
        self._seeds = seeds
        self._paths = []
        self.agenda = np.zeros((len(seeds), samples), _HYPOTHESIS_DTYPE)
        self.agenda["gumbel"] = -np.inf
        self.agenda["gumbel"][:, 0] = _gumbel_noise(seeds)

    def next_samples(self) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        """Draw each text's next sample and return a validity mask, ids and log-probabilities."""
        lattice = self._lattice
        best = self.agenda[:, 0].copy()
        has_sample = best["gumbel"] > -np.inf
        seeds = combine_hashes(self._seeds, len(self._paths))
        path, prefix_ends, nodes = self._retrace(best, has_sample)
        lattice.complete(path, prefix_ends, nodes, seeds)
        positions = np.flatnonzero(path >= 0)
        edges = path.take(positions).astype(np.intp)
        cum_costs = lengths_to_offsets(lattice.costs.take(edges))
        offsets = np.searchsorted(positions, lattice.text_bounds)

        suffix_starts = np.searchsorted(positions, prefix_ends)
        prune_cutoffs = np.searchsorted(
            cum_costs, cum_costs[suffix_starts] + _PRUNING_COST_THRESHOLD
        )
        counts = np.minimum(prune_cutoffs, offsets[1:]) - suffix_starts
        text_indices = offsets_to_parent_indices(lengths_to_offsets(counts))
        branch_points = concat_ranges(suffix_starts, counts)
        branch_indices, alt_edges = self._other_edges(edges[branch_points])
        text_indices = text_indices[branch_indices]
        branch_points = branch_points[branch_indices]
        log_mass = (
            cum_costs[offsets[text_indices]]
            - cum_costs[branch_points]
            - lattice.costs[alt_edges]
        ) * COST_UNIT
        position_seeds = combine_hashes(
            seeds[text_indices],
            positions[branch_points] - lattice.text_bounds[text_indices],
        )
        untruncated = log_mass + _gumbel_noise(
            combine_hashes(position_seeds, lattice.ids[alt_edges])
        )
        hypotheses = np.zeros(len(alt_edges), _HYPOTHESIS_DTYPE)
        hypotheses["gumbel"] = -np.logaddexp(
            -best["gumbel"][text_indices], -untruncated
        )
        hypotheses["parent"], hypotheses["place"], hypotheses["edge"] = (
            len(self._paths),
            positions[branch_points],
            alt_edges,
        )
        self._replace_best(text_indices, hypotheses)
        self._paths.append(path)
        return (
            has_sample,
            unflatten_lists(lattice.ids.take(edges), offsets),
            -np.diff(cum_costs[offsets]) * COST_UNIT,
        )

    def _retrace(
        self, best: np.ndarray, has_sample: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the partial path of the ``best`` hypotheses, and their end positions and nodes."""
        lattice = self._lattice
        starts = lattice.text_bounds[:-1]
        ends = lattice.text_bounds[1:]
        path = np.full(ends[-1], -1, np.int32)
        nodes = np.zeros_like(starts)
        if not self._paths:
            return path, starts, nodes
        for parent, parent_path in enumerate(self._paths):
            is_child = has_sample & (best["parent"] == parent)
            prefix_positions = concat_ranges(
                starts[is_child], (best["place"] - starts)[is_child]
            )
            path[prefix_positions] = parent_path[prefix_positions]
        prefix_ends, best = ends.copy(), best[has_sample]
        path[best["place"]] = best["edge"]
        prefix_ends[has_sample] = best["place"] + lattice.lengths[best["edge"]]
        nodes[has_sample] = lattice.targets[best["edge"]]
        return path, prefix_ends, nodes

    def _other_edges(self, path_edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the other edges from the same source nodes, as (``path_edges`` indices, edges)."""
        offsets = self._lattice.edge_bounds
        nodes = self._lattice.sources[path_edges]
        counts = offsets[nodes + 1] - offsets[nodes] - 1
        path_indices = offsets_to_parent_indices(lengths_to_offsets(counts))
        edges = concat_ranges(offsets[nodes], counts)
        return path_indices, edges + (edges >= path_edges[path_indices])

    def _replace_best(self, text_indices: np.ndarray, hypotheses: np.ndarray) -> None:
        """Pop each text's best hypothesis, merge in the new ``hypotheses`` and keep the top k."""
        run_offsets = find_run_offsets(text_indices)
        run_indices = offsets_to_parent_indices(run_offsets)
        gumbels = hypotheses["gumbel"].copy()
        candidates = np.concatenate([self.agenda[:, 1:], self.agenda], axis=1)
        for column in candidates[:, -self.agenda.shape[1] :].T:
            column["gumbel"] = -np.inf
            is_top = (
                gumbels == np.maximum.reduceat(gumbels, run_offsets[:-1])[run_indices]
            )
            top = np.flatnonzero(is_top & (gumbels > -np.inf))
            top = top[find_run_offsets(run_indices[top])[:-1]]
            column[text_indices[top]], gumbels[top] = hypotheses[top], -np.inf
        order = np.argsort(-candidates["gumbel"], axis=1, kind="stable")[
            :, : self.agenda.shape[1]
        ]
        self.agenda = np.take_along_axis(candidates, order, axis=1)


def _log_inclusion_probability(margins: np.ndarray) -> np.ndarray:
    """Return the log-probability that a Gumbel variable with location ``margins`` is positive."""
    return np.where(
        margins < -30, margins, np.log(-np.expm1(-np.exp(margins.clip(-30, 30))))
    )


def sample_batch(
    piece_vocab: PieceVocabulary, texts: pa.Array, seeds: np.ndarray, samples: int
) -> BatchColumns:
    """Compute one batch's ``samples`` and ``round_trip`` for :func:`sample_segmentations`."""
    search = _AStarSearch(Lattice(piece_vocab, texts), seeds, samples)
    has_sample, ids, log_probabilities = zip(
        *(search.next_samples() for _ in range(samples))
    )
    round_trip = np.ones(len(texts), bool)
    for sampled, sample_ids in zip(has_sample, ids):
        decoded = piece_vocab.decode(*flatten_lists(sample_ids))
        round_trip &= ~sampled | np.asarray(
            pc.equal(decoded, texts.cast(pa.large_binary()))
        )
    text_indices, rank = np.nonzero(np.transpose(has_sample))
    log_probabilities = np.array(log_probabilities)[rank, text_indices]
    fields = {
        "ids": pa.concat_arrays(ids).take(rank * len(texts) + text_indices),
        "log_probability": log_probabilities,
        "log_inclusion": _log_inclusion_probability(
            log_probabilities - search.agenda["gumbel"][text_indices, 0]
        ),
    }
    sampled = pa.StructArray.from_arrays(fields.values(), list(fields))
    return (
        unflatten_lists(sampled, lengths_to_offsets(np.sum(has_sample, axis=0))),
        round_trip,
    )


def sample_segmentations(
    docs: DataFrame,
    vocabulary: Vocabulary,
    samples: int = 3,
    seed: int = 0,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add a ``samples`` column with distinct segmentations of each full text, in sampling order.

    Each sample has its piece ``ids``, its ``log_probability`` and ``log_inclusion``, its log
    inclusion probability. Weighting by probability divided by inclusion probability gives unbiased
    estimates. ``round_trip`` is true if every sample decodes back to the original text.

    Sampling depends only on ``seed``, ``doc_id`` and the text, so it is deterministic across
    retries and duplicate rows. If a text has fewer segmentations than requested, all are returned;
    a null or empty text has one, with no ids. Texts are not normalised, and unknown characters fall
    back to byte pieces. ``keep`` lists the input columns to retain (default: all). No shuffle is
    required.
    """
    piece_vocab = PieceVocabulary(vocabulary)

    def process_batch(batch: pa.RecordBatch) -> BatchColumns:
        seeds = batch["seed"].to_numpy().view(np.uint64)
        return sample_batch(piece_vocab, batch["text"], seeds, samples)

    row_seed = xxhash64(lit(seed), col("doc_id").cast("long")).alias("seed")
    schema = f"{_SAMPLES_SCHEMA}, round_trip boolean"
    return add_batch_columns(
        docs, process_batch, schema, keep, [text_or_empty(), row_seed]
    )


def decode_ids(
    df: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add a ``text`` column decoded from the ``ids`` column.

    Null, control and out-of-vocabulary ids are skipped, and a null array is treated as empty.
    Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    piece_vocab = PieceVocabulary(vocabulary)

    def decode_batch(batch: pa.RecordBatch) -> BatchColumns:
        ids, offsets = flatten_lists(batch["ids"])
        is_valid = (ids >= 0) & (ids < len(piece_vocab.lengths))
        return [
            decode_strings(
                piece_vocab.decode(
                    ids[is_valid], lengths_to_offsets(sums(is_valid, offsets))
                )
            )
        ]

    return add_batch_columns(
        df, decode_batch, "text string", keep, [array_compact("ids").alias("ids")]
    )
