"""Segmentation lattice for a batch of texts over a SentencePiece vocabulary."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flightlens.llm.arrays import (
    HashIndex,
    lengths_to_offsets,
    mix_hash,
    offsets_to_parent_indices,
    concat_ranges,
    sums,
)
from flightlens.llm.batches import unflatten_bytes, flatten_bytes
from flightlens.llm.vocabularies import Vocabulary

# Costs are negative log-probabilities in fixed point, so that their sums are exact.
COST_UNIT = 2.0**-32

_SPACE_MARKER = "▁"
_FINISHED = 0


class PieceVocabulary:
    """Array-backed vocabulary holding the pieces' bytes, log-probabilities and prefix trie.

    Unigram models score pieces by log-probability. BPE models only rank them, so their pieces are
    assigned probabilities following Zipf's law.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        model = vocabulary.processor()
        ids = list(range(len(model)))
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if model.unk_id() in self.byte_ids:
            raise ValueError(
                f"{vocabulary.name} has no byte fallback, so it would lose text"
            )
        special_predicates = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        is_special = np.any(
            [predicate(ids) for predicate in special_predicates], axis=0
        )
        pieces = np.where(is_special, "", np.array(model.id_to_piece(ids), object))
        encoded_pieces = [
            piece.replace(_SPACE_MARKER, " ").encode() for piece in pieces
        ]
        self.is_character = np.array([len(piece) == 1 for piece in pieces])
        self._index(encoded_pieces)
        for byte, piece_id in enumerate(self.byte_ids):
            encoded_pieces[piece_id] = bytes([byte])
        self.content, self.bounds = flatten_bytes(pa.array(encoded_pieces))
        self.lengths = np.diff(self.bounds)
        self.log_probabilities = np.array(model.get_score(ids))
        if (self.log_probabilities % 1 == 0).all():
            zipf = 1 / np.maximum(np.cumsum(~is_special), 1)
            zipf[is_special] = zipf.min()
            self.log_probabilities = np.log(zipf / zipf.sum())

    def _index(self, encoded_pieces: list[bytes]) -> None:
        states = {b"": 0}
        for piece in encoded_pieces:
            for end in range(1, len(piece) + 1):
                states.setdefault(piece[:end], len(states))
        prefixes = list(states)[1:]
        self._moves = HashIndex(
            mix_hash(np.array([states[p[:-1]] << 8 | p[-1] for p in prefixes]))
        )
        self.piece_at = np.full(len(states), -1, np.int32)
        self.piece_at[[states[piece] for piece in encoded_pieces]] = np.arange(
            len(encoded_pieces)
        )
        self.within_a_piece = np.zeros(1 << 16, bool)
        self.within_a_piece[[p[-2] << 8 | p[-1] for p in prefixes if len(p) > 1]] = True

    def advance(self, states: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return the trie states after consuming one byte; 0 is both the root and "no match"."""
        return self._moves.find(mix_hash(states.astype(np.int64) << 8 | next_bytes)) + 1

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each ID sequence to bytes, stripping the leading space added by encoding."""
        lengths = self.lengths.take(ids)
        content = self.content.take(concat_ranges(self.bounds.take(ids), lengths))
        decoded = unflatten_bytes(content, lengths_to_offsets(sums(lengths, offsets)))
        return pc.if_else(
            pc.starts_with(decoded, " "), pc.binary_slice(decoded, 1, 2**31), decoded
        )


def _find_piece_matches(
    vocabulary: PieceVocabulary,
    content: np.ndarray,
    positions: np.ndarray,
    remaining_bytes: np.ndarray,
) -> list:
    """Return the start nodes and piece IDs of all matches, grouped by piece length.

    Node ``i`` is at ``content[positions[i]]`` and has ``remaining_bytes[i]`` bytes left to match.
    Nodes with no single-character match fall back to the byte piece for their first byte.
    """
    nodes = np.arange(len(positions))
    states = np.zeros(len(positions), np.int32)
    has_char_match = np.zeros(len(positions), bool)
    matches = []
    while len(nodes):
        states = vocabulary.advance(
            states, content.take(positions.take(nodes) + len(matches))
        )
        active = np.flatnonzero(states)
        nodes = nodes.take(active)
        states = states.take(active)
        ids = vocabulary.piece_at.take(states)
        terminal = np.flatnonzero(ids >= 0)
        matches.append((nodes.take(terminal), ids.take(terminal)))
        has_char_match[matches[-1][0][vocabulary.is_character.take(matches[-1][1])]] = (
            True
        )
        extendable = np.flatnonzero(remaining_bytes.take(nodes) > len(matches))
        nodes = nodes.take(extendable)
        states = states.take(extendable)
    fallback_nodes = np.flatnonzero(~has_char_match)
    return [
        (fallback_nodes, vocabulary.byte_ids[content[positions[fallback_nodes]]]),
        *matches,
    ]


class Lattice:
    """All segmentations of a batch of texts, with a transition probability for each edge.

    Texts are split into segments wherever no piece can span two adjacent bytes. Segments are
    tokenized independently, so identical segments share their nodes. A node is a position in a
    distinct segment, and its edges, starting at ``edge_bounds[node]``, are the pieces that begin
    there. An edge's cost is the negative log-probability of taking it from its source node,
    marginalized over all continuations.
    """

    def __init__(self, vocabulary: PieceVocabulary, texts: pa.Array) -> None:
        content, offsets = flatten_bytes(texts)
        is_nonempty = np.diff(offsets) > 0
        content = np.insert(content, offsets[:-1][is_nonempty], ord(" "))
        self.text_bounds = offsets + lengths_to_offsets(is_nonempty)
        is_boundary = np.ones(len(content) + 1, bool)
        byte_pairs = content[:-1].astype(np.uint16) << 8 | content[1:]
        is_boundary[1:-1] = ~vocabulary.within_a_piece.take(byte_pairs)
        is_boundary[self.text_bounds] = True
        segment_offsets = np.flatnonzero(is_boundary)
        segments = unflatten_bytes(content, segment_offsets).dictionary_encode()
        self._segment_starts = segment_offsets[:-1]
        start_nodes = self._connect(vocabulary, *flatten_bytes(segments.dictionary))
        self._segment_nodes = start_nodes.take(segments.indices.to_numpy())

    def _connect(
        self, vocabulary: PieceVocabulary, content: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Build the edges of the distinct segments and return each segment's start node."""
        # Nodes are ordered by the bytes remaining in their segment, so edges point to lower IDs.
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths, kind="stable")
        level_sizes = np.bincount(lengths, minlength=1)[::-1].cumsum()[::-1][1:]
        level_offsets = lengths_to_offsets(level_sizes) + 1
        remaining_bytes = offsets_to_parent_indices(level_offsets) + 1
        ranks = concat_ranges(np.zeros_like(level_sizes), level_sizes)
        matches = _find_piece_matches(
            vocabulary,
            content,
            offsets[1:][longest_first][ranks] - remaining_bytes,
            remaining_bytes,
        )

        out_degrees = np.bincount(
            np.concatenate([nodes for nodes, _ in matches]),
            minlength=len(remaining_bytes),
        )
        self.edge_bounds = np.append(0, lengths_to_offsets(out_degrees))
        self.ids = np.empty(self.edge_bounds[-1], np.int32)
        write_offsets = self.edge_bounds[1:-1].copy()
        for nodes, ids in reversed(matches):
            self.ids[write_offsets.take(nodes)] = ids
            write_offsets[nodes] += 1
        self.sources, self.lengths = offsets_to_parent_indices(
            self.edge_bounds
        ), vocabulary.lengths.take(self.ids)
        target_levels = np.repeat(remaining_bytes, out_degrees) - self.lengths
        self.targets = np.where(
            target_levels,
            level_offsets.take(target_levels - 1) + np.repeat(ranks, out_degrees),
            _FINISHED,
        )
        self._weigh(vocabulary.log_probabilities.take(self.ids), level_offsets)
        return level_offsets[lengths - 1] + np.argsort(longest_first)

    def _weigh(self, scores: np.ndarray, level_offsets: np.ndarray) -> None:
        """Run the backward algorithm and normalize edge scores into transition probabilities."""
        backward_scores = np.zeros(level_offsets[-1])
        for level_start, level_end in zip(level_offsets, level_offsets[1:]):
            edge_offsets = self.edge_bounds[level_start : level_end + 1]
            edges = slice(edge_offsets[0], edge_offsets[-1])
            scores[edges] += backward_scores.take(self.targets[edges])
            backward_scores[level_start:level_end] = np.logaddexp.reduceat(
                scores[edges], edge_offsets[:-1] - edge_offsets[0]
            )
        scores -= backward_scores.take(self.sources)
        self.costs = np.rint(scores / -COST_UNIT).astype(np.int64)
        cumulative_probs = np.exp(scores)
        edge_ends = self.edge_bounds[2:]
        edges = self.edge_bounds[1:-1] + 1
        while len(active := np.flatnonzero(edges < edge_ends)):
            edges = edges.take(active)
            edge_ends = edge_ends.take(active)
            cumulative_probs[edges] += cumulative_probs.take(edges - 1)
            edges += 1
        self._limits = (np.minimum(cumulative_probs, 1) * (2**32 - 1)).astype(np.uint32)
        self._limits[self.edge_bounds[2:] - 1] = 2**32 - 1

    def complete(
        self,
        path: np.ndarray,
        positions: np.ndarray,
        nodes: np.ndarray,
        seeds: np.ndarray,
    ) -> None:
        """Sample the rest of each text's segmentation from the given position and node.

        Sampled edges are written to ``path``, which has one entry per byte of the batch. Each
        random draw depends only on the text's seed and the position within the text.
        """
        next_segments = np.searchsorted(self._segment_starts, positions)
        segment_counts = (
            np.searchsorted(self._segment_starts, self.text_bounds[1:]) - next_segments
        )
        remaining_segments = concat_ranges(next_segments, segment_counts)
        seeds = seeds.view(np.int64) - self.text_bounds[:-1]
        positions = np.concatenate(
            [positions, self._segment_starts.take(remaining_segments)]
        )
        nodes = np.concatenate([nodes, self._segment_nodes.take(remaining_segments)])
        seeds = np.concatenate([seeds, np.repeat(seeds, segment_counts)])
        while len(active := np.flatnonzero(nodes != _FINISHED)):
            positions = positions.take(active)
            seeds = seeds.take(active)
            draws = mix_hash(seeds + positions).astype(np.uint32)
            edges = self.edge_bounds.take(nodes.take(active))
            pending = np.flatnonzero(draws > self._limits.take(edges))
            while len(pending):
                edges[pending] = next_edges = edges.take(pending) + 1
                pending = pending[draws.take(pending) > self._limits.take(next_edges)]
            path[positions] = edges
            positions = positions + self.lengths.take(edges)
            nodes = self.targets.take(edges)
