"""Loaders for public tokenizer vocabularies: SentencePiece models and tiktoken rank files."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import sentencepiece
import tiktoken

# Pre-tokenization pattern that byte-level BPE applies before merging.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class WordEncoder:
    """Encodes words as token ids, treating each word as if it had a leading space.

    ``is_fallback`` marks the byte-fallback ids, which represent raw bytes rather than characters.
    """

    encode: Callable[[list[str]], list[list[int]]]
    is_fallback: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """Vocabulary file contents, serialized with each task so executors need no local copy."""

    name: str
    content: bytes

    def processor(self) -> sentencepiece.SentencePieceProcessor:
        """Load the vocabulary as a SentencePiece model."""
        return sentencepiece.SentencePieceProcessor(model_proto=self.content)

    def word_encoder(self) -> WordEncoder:
        """Build an encoder from a ``.tiktoken`` rank file or, otherwise, a SentencePiece model."""
        if self.name.endswith(".tiktoken"):
            entries = map(bytes.split, self.content.splitlines())
            return _build_rank_encoder(
                {base64.b64decode(token): int(rank) for token, rank in entries}
            )
        model = self.processor()
        is_byte = np.array(model.is_byte(list(range(len(model)))))
        return WordEncoder(lambda words: model.encode(words, num_threads=1), is_byte)


def _build_rank_encoder(ranks: dict[bytes, int]) -> WordEncoder:
    encoding = tiktoken.Encoding(
        "ranks", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    is_invalid_utf8 = np.zeros(encoding.n_vocab, bool)
    for token, rank in ranks.items():
        is_invalid_utf8[rank] = token.decode(errors="ignore").encode() != token
    encode = encoding.encode_ordinary
    return WordEncoder(
        lambda words: [encode(f" {word}") for word in words], is_invalid_utf8
    )


def read_vocabulary(name: str, directory: str | None = None) -> Vocabulary:
    """Read a vocabulary file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Vocabulary(
        name, Path(directory or os.environ["TOKENIZER_DIR"], name).read_bytes()
    )
