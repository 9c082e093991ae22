"""NumPy helpers for the batches that tasks work on.

A batch of sequences is one flat array plus ``bounds``: sequence ``i`` is
``flat[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

import numpy as np

# The multipliers of the SplitMix64 generator (Steele et al., 2014).
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Scramble integers into evenly spread 64-bit hashes, one to one."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """A 64-bit hash of each ordered pair of integers."""
    scaled = (first.astype(np.uint64) + np.uint64(1)) * np.uint64(_GOLDEN_RATIO_64)
    return mix_hash(scaled + np.asarray(second).astype(np.uint64))


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """The bounds of sequences with the given lengths."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=bounds[1:])
    return bounds


def offsets_to_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For each element, the number of the sequence that it belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start, ..., start + length - 1``, one after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each sequence, as 64-bit numbers; zero for an empty one."""
    kind = np.float64 if values.dtype.kind == "f" else np.int64
    totals = np.zeros((len(bounds) - 1, *values.shape[1:]), kind)
    filled = np.diff(bounds) > 0
    totals[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=kind)
    return totals


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal neighbours."""
    is_edge = np.ones(len(values) + 1, bool)
    is_edge[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_edge)


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and how often each occurs."""
    ordered = np.sort(values)
    bounds = find_run_offsets(ordered)
    return ordered[bounds[:-1]], np.diff(bounds)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Each row of ``logits`` as probabilities."""
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


class HashIndex:
    """Finds many hashes at once among a set of distinct, evenly spread 64-bit hashes."""

    def __init__(self, hashes: np.ndarray) -> None:
        order = np.argsort(hashes)
        bits = (2 * len(hashes) + 1).bit_length()
        self._shift = np.uint64(64 - bits)
        self._hashes = np.append(hashes[order], ~np.uint64(0))
        self._places = np.append(order, -1).astype(np.int32)
        bucket_floors = np.arange(1 << bits, dtype=np.uint64) << self._shift
        self._bucket_starts = np.searchsorted(self._hashes, bucket_floors).astype(
            np.int32
        )

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The place of each wanted hash among those given at the start; -1 if it is absent."""
        at = self._bucket_starts.take((wanted >> self._shift).view(np.int64)).astype(
            np.intp
        )
        found = self._hashes.take(at)
        behind = np.flatnonzero(found < wanted)
        while len(behind):
            at[behind] += 1
            found[behind] = self._hashes[at[behind]]
            behind = behind[found[behind] < wanted[behind]]
        return np.where(found == wanted, self._places.take(at), -1)


def _hash_base_powers(count: int) -> np.ndarray:
    """The first powers of the hash base, as a table of products rather than one long chain."""
    low = np.cumprod(np.full(min(count, 1024), _GOLDEN_RATIO_64, np.uint64))
    high = np.cumprod(np.append(np.uint64(1), np.full(count // len(low), low[-1])))
    return np.outer(high, low).ravel()[:count]


class RollingHash:
    """Karp-Rabin hashes of any ranges of one array, in constant time each."""

    def __init__(self, values: np.ndarray) -> None:
        powers = _hash_base_powers(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[:-1], out=self._sums[1:])
        self._falling_powers = powers[::-1]
        self._scale = np.uint64(pow(_GOLDEN_RATIO_64, -len(values), 1 << 64))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of each ``values[start:end]``; it does not depend on where the range lies."""
        shifted = (self._sums[ends] - self._sums[starts]) * self._falling_powers[starts]
        return mix_hash(shifted * self._scale)
