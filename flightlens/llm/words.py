"""Vectorized tokenization of text batches into code point arrays and word hashes."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from flightlens.llm.arrays import (
    RollingHash,
    lengths_to_offsets,
    concat_ranges,
    unique_counts,
)
from flightlens.llm.batches import decode_strings

SPACE_CODE_POINT = ord(" ")
_ASCII_SIZE = 128


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and text offsets, with a space after each text."""
    decoded = decode_strings(texts)
    code_points = np.frombuffer(" ".join([*decoded, ""]).encode("utf-32-le"), np.uint32)
    return code_points, lengths_to_offsets([len(text) + 1 for text in decoded])


def _map_characters(
    code_points: np.ndarray, normalize: Callable[[str], int]
) -> np.ndarray:
    """Apply ``normalize`` through a lookup table, calling it only once per distinct character."""
    alphabet = np.concatenate(
        [
            np.arange(_ASCII_SIZE),
            unique_counts(code_points[code_points >= _ASCII_SIZE])[0],
        ]
    )
    lookup = np.zeros(alphabet[-1] + 1, np.uint32)
    lookup[alphabet] = [normalize(chr(code_point)) for code_point in alphabet]
    return lookup.take(code_points)


def ascii_lower(character: str) -> int:
    """Lower-case A-Z only and treat ASCII whitespace as a word separator."""
    if character in "\t\n\v\f\r":
        return SPACE_CODE_POINT
    return ord(character.lower() if character.isascii() else character)


def lower(character: str) -> int:
    """Lower-case any letter and treat all whitespace as a word separator."""
    return SPACE_CODE_POINT if character.isspace() else ord(character.lower()[0])


def lower_alphanumeric(character: str) -> int:
    """Lower-case any letter and treat all but letters, marks and digits as word separators."""
    return (
        lower(character)
        if unicodedata.category(character)[0] in "LMN"
        else SPACE_CODE_POINT
    )


@dataclass(frozen=True)
class WordBatch:
    """A batch of texts tokenized into words.

    Word ``i`` is ``points[starts[i]:ends[i]]``. ``bounds`` holds each text's word offsets, and
    ``point_bounds`` its code point offsets.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    points: np.ndarray
    point_bounds: np.ndarray

    def windows(
        self, width: int, whole_if_short: bool = False
    ) -> tuple[np.ndarray, ...]:
        """Return the hashes, start word indices and text offsets of all ``width``-word windows.

        Windows never span texts. With ``whole_if_short``, a non-empty text with fewer than
        ``width`` words yields a single window.
        """
        lengths = np.diff(self.bounds)
        counts = np.maximum(
            lengths - width + 1, np.minimum(lengths, int(whole_if_short))
        )
        starts = concat_ranges(self.bounds[:-1], counts)
        widths = np.repeat(np.minimum(lengths, width), counts)
        return (
            RollingHash(self.hashes).of(starts, starts + widths),
            starts,
            lengths_to_offsets(counts),
        )


def split_words(texts: pa.Array, normalize: Callable[[str], int]) -> WordBatch:
    """Apply ``normalize`` to each character, split on spaces and hash each word to 64 bits."""
    code_points, text_offsets = _to_code_points(texts)
    code_points = _map_characters(code_points, normalize)
    boundaries = np.flatnonzero(np.diff(code_points != SPACE_CODE_POINT, prepend=False))
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    hashes = RollingHash(code_points + np.uint32(1)).of(starts, ends)
    return WordBatch(
        hashes,
        np.searchsorted(starts, text_offsets),
        starts,
        ends,
        code_points,
        text_offsets,
    )
