"""Detect benchmark contamination in documents using greedy string tiling (Wise, 1993).

Documents and benchmark items are joined on seeds, the Karp-Rabin hashes of short token n-grams.
Each pair that shares enough seeds is tiled: the longest common substrings are marked first, and no
token is marked twice. An item's coverage is the fraction of its tokens that are marked. Tiles can
appear in any order, so an item is detected even if its sentences were reordered or interleaved
with other text.

Tokens are lowercased alphanumeric sequences, hashed to 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    bit_or,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    flatten,
    inline,
    isnotnull,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from flightlens.llm.arrays import (
    HashIndex,
    RollingHash,
    lengths_to_offsets,
    mix_hash,
    concat_ranges,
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
    document_key,
    drop_documents,
    threshold_to_fraction,
    checkpoint_and_free_shuffles,
)
from flightlens.llm.words import lower_alphanumeric, split_words
from flightlens.operators.joins import join_lookup, measure

_BLOOM_BITS_PER_SEED = 128
_MAX_BLOOM_BLOCKS = 1 << 22
# Seeds that occur in more than this many items are treated as template text.
_TEMPLATE_ITEM_THRESHOLD = 8
_TILES_TYPE = "array<struct<start: int, end: int, item_token: int, tokens: int>>"


class Tile(NamedTuple):
    """A contiguous token span shared by a text and a benchmark item."""

    text_start: int
    item_start: int
    length: int


class _TokenSequence:
    """A token sequence that tracks which of its tokens are already covered by a tile."""

    def __init__(self, tokens: np.ndarray, positions: np.ndarray) -> None:
        self.tokens = tokens
        self.places = positions
        self.hashes = RollingHash(tokens)
        self.marked = np.zeros(len(tokens), bool)

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices and hashes of contiguous, unmarked ``length``-token spans."""
        starts = np.arange(max(len(self.tokens) - length + 1, 0))
        marked_cumsum = lengths_to_offsets(self.marked)
        is_contiguous = (
            self.places[starts + length - 1] - self.places[starts] == length - 1
        )
        starts = starts[
            is_contiguous & (marked_cumsum[starts + length] == marked_cumsum[starts])
        ]
        return starts, self.hashes.of(starts, starts + length)


def _longest_match_length(
    text: _TokenSequence, item: _TokenSequence, min_length: int, max_length: int
) -> int:
    """Binary search for the length of the longest unmarked match in range, or 0 if none exists."""
    best_length, length = 0, max_length
    while min_length <= max_length:
        if (HashIndex(item.runs(length)[1]).find(text.runs(length)[1]) >= 0).any():
            best_length, min_length = length, length + 1
        else:
            max_length = length - 1
        length = (min_length + max_length) // 2
    return best_length


def greedy_string_tiling(
    text_tokens: np.ndarray,
    positions: np.ndarray,
    item_tokens: np.ndarray,
    min_match: int,
) -> list[Tile]:
    """Return non-overlapping matches between a text and a benchmark item, longest first.

    ``positions`` gives the position of each of ``text_tokens`` in the full text, in ascending
    order. Ties in length are broken by earliest position in the item, then in the text.
    """
    text = _TokenSequence(text_tokens, positions)
    item = _TokenSequence(item_tokens, np.arange(len(item_tokens)))
    tiles, max_length = [], len(item_tokens)
    while length := _longest_match_length(text, item, min_match, max_length):
        starts, hashes = text.runs(length)
        for item_start, span_hash in zip(*item.runs(length)):
            # Earlier tiles are at least as long, so checking both endpoints detects any overlap.
            if item.marked[item_start] or item.marked[item_start + length - 1]:
                continue
            match_starts = starts[hashes == span_hash]
            for start in match_starts[
                ~text.marked[match_starts] & ~text.marked[match_starts + length - 1]
            ][:1]:
                text.marked[start : start + length] = True
                item.marked[item_start : item_start + length] = True
                tiles.append(Tile(int(start), int(item_start), length))
        max_length = min(length - 1, int(np.count_nonzero(~item.marked)))
    return tiles


def _bloom_bit_masks(seeds: np.ndarray) -> np.ndarray:
    """Return a mask of the four bits each seed sets in its 64-bit Bloom filter block."""
    hashes = mix_hash(seeds)
    masks = np.zeros(len(seeds), np.uint64)
    for shift in range(0, 24, 6):
        masks |= np.uint64(1) << (hashes >> np.uint64(shift) & np.uint64(63))
    return masks


def _tokenize_benchmark(benchmark: DataFrame, min_match: int) -> DataFrame:
    """Return each distinct ``item`` with its ``item_tokens``, ``seeds`` and Bloom ``bits``."""

    def tokenize(batch: pa.RecordBatch) -> BatchColumns:
        words = split_words(batch["text"], lower_alphanumeric)
        seeds, _, offsets = words.windows(min_match)
        columns = (
            (words.hashes, words.bounds),
            (seeds, offsets),
            (_bloom_bit_masks(seeds), offsets),
        )
        return [
            unflatten_lists(values.view(np.int64), offsets)
            for values, offsets in columns
        ]

    items = benchmark.select("item_id", text_or_empty()).distinct()
    items = items.withColumn("item", xxhash64("item_id", "text"))
    schema = "item_tokens array<long>, seeds array<long>, bits array<long>"
    return add_batch_columns(items, tokenize, schema, keep=["item", "item_id"])


def _meets_min_coverage(token_count: Column, min_coverage: Fraction) -> Column:
    """Check whether ``token_count`` is at least ``min_coverage`` of the item's ``size``."""
    size = col("size").cast("long")
    return (
        token_count.cast("long") * min_coverage.denominator
        >= size * min_coverage.numerator
    )


def _select_join_seeds(
    items: DataFrame, min_match: int, min_coverage: Fraction
) -> DataFrame:
    """Return the seeds to use as join keys, each with its item's ``template`` token count.

    Any leak contains at least one of these seeds. Benchmarks often reuse a template across many
    items, and joining on its seeds would pair every document containing it with all those items.
    Template seeds are therefore excluded unless the template alone reaches ``min_coverage``.
    """
    seeds = items.select("item", "size", posexplode("seeds").alias("at", "seed"))
    template_seeds = seeds.groupBy("seed").agg(count_distinct("item").alias("items"))
    template_seeds = measure(
        checkpoint_and_free_shuffles(
            template_seeds.filter(col("items") > _TEMPLATE_ITEM_THRESHOLD)
        )
    )
    is_template = isnotnull("items")
    position = col("at")
    template_positions = flatten(
        collect_list(when(is_template, sequence(position, position + min_match - 1)))
    )
    join_seeds = when(
        _meets_min_coverage(col("template"), min_coverage), col("all")
    ).otherwise(col("own"))
    return (
        seeds.join(template_seeds.join_side, "seed", "left")
        .groupBy("item", "size")
        .agg(
            F.size(array_distinct(template_positions)).alias("template"),
            collect_list("seed").alias("all"),
            collect_list(when(~is_template, col("seed"))).alias("own"),
        )
        .select("item", "size", "template", explode(join_seeds).alias("seed"))
    )


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    """Build a Bloom filter of item seeds, capped at 32 MiB. Saturation only adds false positives."""
    seed_count = items.agg(zeroifnull(F.sum(F.size("seeds")))).first()[0]
    num_blocks = min(
        1 << (seed_count * _BLOOM_BITS_PER_SEED // 64).bit_length(), _MAX_BLOOM_BLOCKS
    )
    block_masks = (
        items.select(inline(arrays_zip("seeds", "bits")))
        .groupBy(col("seeds").bitwiseAND(num_blocks - 1).alias("block"))
        .agg(bit_or("bits").alias("bits"))
        .toArrow()
    )
    bloom = np.zeros(num_blocks, np.uint64)
    bloom[block_masks["block"].to_numpy()] = (
        block_masks["bits"].to_numpy().view(np.uint64)
    )
    return bloom


def _extract_candidate_passages(
    docs: DataFrame, bloom: np.ndarray, min_match: int
) -> DataFrame:
    """Return each document's ``seeds`` that pass the Bloom filter and the ``tokens`` they cover.

    Documents with no such seeds are dropped. No other token can be part of a tile, so the full
    text never needs to be shuffled.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        for batch in batches:
            words = split_words(batch["text"], lower_alphanumeric)
            seeds, seed_starts, _ = words.windows(min_match)
            masks = _bloom_bit_masks(seeds)
            in_bloom = (
                bloom.take(seeds.view(np.int64) & (len(bloom) - 1)) & masks == masks
            )
            seeds = seeds[in_bloom]
            seed_starts = seed_starts[in_bloom]
            token_indices = np.unique(
                concat_ranges(seed_starts, np.full(len(seed_starts), min_match))
            )
            doc_indices = np.searchsorted(words.bounds, token_indices, "right") - 1
            candidate_rows = np.unique(doc_indices)
            doc_offsets = np.append(words.bounds[candidate_rows], words.bounds[-1])
            token_columns = (
                words.hashes[token_indices].view(np.int64),
                token_indices - words.bounds[doc_indices],
                words.starts[token_indices] - words.point_bounds[doc_indices],
                words.ends[token_indices] - words.point_bounds[doc_indices],
            )
            yield [
                batch["key"].take(candidate_rows),
                unflatten_lists(
                    seeds.view(np.int64), np.searchsorted(seed_starts, doc_offsets)
                ),
                *(
                    unflatten_lists(values, np.searchsorted(token_indices, doc_offsets))
                    for values in token_columns
                ),
            ]

    schema = (
        "key struct<rank: long, text_hash: long>, seeds array<long>, tokens array<long>, "
        "places array<int>, starts array<int>, ends array<int>"
    )
    keyed_docs = docs.select(document_key(docs).alias("key"), text_or_empty())
    return map_batches(keyed_docs, scan, schema).dropDuplicates(["key"])


def _tile_pairs(batch: pa.RecordBatch, min_match: int) -> BatchColumns:
    tokens, offsets = flatten_lists(batch["tokens"])
    item_tokens, item_offsets = flatten_lists(batch["item_tokens"])
    positions, char_starts, char_ends = (
        flatten_lists(batch[name])[0] for name in ("places", "starts", "ends")
    )
    covered_counts, spans = [], []
    for row, (start, end) in enumerate(zip(offsets, offsets[1:])):
        item = item_tokens[item_offsets[row] : item_offsets[row + 1]].view(np.uint64)
        text = tokens[start:end].view(np.uint64)
        tiles = greedy_string_tiling(text, positions[start:end], item, min_match)
        covered_counts.append(sum(tile.length for tile in tiles))
        batch_tiles = [
            (start + text_start, item_start, length)
            for text_start, item_start, length in sorted(tiles)
        ]
        spans.append(
            [
                (char_starts[i], char_ends[i + n - 1], item_start, n)
                for i, item_start, n in batch_tiles
            ]
        )
    return covered_counts, spans


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Return one row per document and leaked item of ``benchmark`` (``item_id``, ``text``).

    An item is leaked if tiles of at least ``min_match`` tokens give it a ``coverage`` of at least
    ``min_coverage``. Each row has the document ``key``, the ``item_id`` and the ``tiles``. A tile
    holds ``start`` and ``end`` (character offsets into the document), ``item_token`` (its first
    token's index in the item) and ``tokens`` (its length). Items with fewer than ``min_match``
    tokens, including null and empty ones, never match. Both inputs are deduplicated.
    """
    threshold = threshold_to_fraction(min_coverage)
    items = checkpoint_and_free_shuffles(
        _tokenize_benchmark(benchmark, min_match)
    ).withColumn("size", F.size("item_tokens"))
    item_seeds = measure(
        checkpoint_and_free_shuffles(_select_join_seeds(items, min_match, threshold))
    )
    passages = checkpoint_and_free_shuffles(
        _extract_candidate_passages(docs, _build_bloom_filter(items), min_match)
    )
    doc_seeds = passages.select("key", explode(array_distinct("seeds")).alias("seed"))
    candidates = (
        join_lookup(doc_seeds, item_seeds, ["seed"], "inner", spread_by=["key"])
        .groupBy("key", "item", "size", "template")
        .count()
        .filter(
            _meets_min_coverage(col("template") + col("count") * min_match, threshold)
        )
        .join(passages.drop("seeds").hint("merge"), "key")
    )
    item_lookup = measure(items.select("item", "item_id", "item_tokens"))
    pairs = join_lookup(candidates, item_lookup, ["item"], "inner", spread_by=["key"])
    tiled_pairs = add_batch_columns(
        pairs,
        lambda batch: _tile_pairs(batch, min_match),
        f"covered int, tiles {_TILES_TYPE}",
        keep=["key", "item_id", "size"],
        inputs=["tokens", "places", "starts", "ends", "item_tokens"],
    )
    coverage = (col("covered") / col("size")).alias("coverage")
    leaks = tiled_pairs.filter(_meets_min_coverage(col("covered"), threshold))
    return leaks.select("key", "item_id", coverage, "tiles")


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Return the ``doc_id`` and a ``contaminated`` flag for each row of ``docs``.

    Contaminated rows also report the number of ``leaked_items`` and the ``item_id``, ``coverage``
    and ``tiles`` (see :func:`find_leaks`) of the item with the highest coverage. Ties are broken
    by lowest ``item_id``.
    """
    best_match = F.min(
        struct((-col("coverage")).alias("rank"), "item_id", "coverage", "tiles")
    )
    leaks = find_leaks(docs, benchmark, min_match, min_coverage)
    leak_summary = measure(
        checkpoint_and_free_shuffles(
            leaks.groupBy("key").agg(best_match.alias("best"), count("*").alias("n"))
        )
    )
    doc_keys = docs.select("doc_id", document_key(docs).alias("key"))
    return doc_keys.join(leak_summary.join_side, "key", "left").select(
        "doc_id",
        isnotnull("n").alias("contaminated"),
        zeroifnull("best.coverage").alias("coverage"),
        zeroifnull("n").alias("leaked_items"),
        "best.item_id",
        "best.tiles",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by :func:`find_leaks`, preserving all columns."""
    return drop_documents(docs, find_leaks(docs, benchmark, min_match, min_coverage))
