"""Self-join documents on the Jaccard similarity of their word shingles.

Candidate pairs come from an LSH forest (Bawa et al., 2005). Each tree is a trie of MinHash
signatures stored as sorted integers, and two texts are candidates if they share a prefix in any
tree. The join starts with the longest prefix and verifies candidates against their full shingle
sets; a pair that meets the threshold is a link. It estimates the number of missed links from the
observed similarities and shortens the prefix until the estimated recall meets the target.

Text pairs are never materialized as rows. Texts that share a subtree are packed into cells
(buckets of bounded size), and tasks compare cells pairwise, emitting only link counts and spanning
edges. This spreads a very large group of near-duplicates across many tasks. Exact duplicates are
compared only once.

Words are lowercased and split on whitespace; shingles are hashed to 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    lit,
    md5,
    monotonically_increasing_id,
    nullif,
    pmod,
    shiftright,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)

from flightlens.llm.arrays import (
    lengths_to_offsets,
    combine_hashes,
    mix_hash,
    concat_ranges,
    sums,
    unique_counts,
)
from flightlens.llm.batches import (
    BatchColumns,
    add_batch_columns,
    unflatten_lists,
    map_batches,
    text_or_empty,
)
from flightlens.llm.components import connected_components
from flightlens.llm.frames import (
    MAX_RANK,
    document_key,
    drop_documents,
    threshold_to_fraction,
    checkpoint_and_free_shuffles,
)
from flightlens.llm.words import lower, split_words
from flightlens.operators.joins import join_lookup, measure
from flightlens.session import get_partition_count

_LEVELS = 3
_LEVEL_BITS = 4
# Fixed overhead added to each text's shingle count, which bounds the number of texts per cell.
_TEXT_WEIGHT = 256
_SIMILARITY_BINS = 200
_LINKS_SCHEMA = "node long, root long, texts long, documents long, weakest double"


@dataclass(frozen=True)
class LSHForest:
    """LSH forest parameters. A text's label in a tree encodes its path from the root as an integer.

    Searches never use a prefix shorter than ``shallowest``, so the path up to that depth is hashed
    with the tree index into the label's high bits. Each deeper level adds a few bits of one MinHash.
    """

    threshold: Fraction
    shingle_words: int
    trees: int
    target_recall: float

    def recall(self, similarity: np.ndarray | float, depth: int) -> np.ndarray | float:
        """Return the probability that two texts share a prefix of length ``depth`` in any tree."""
        return 1 - (1 - similarity**depth) ** self.trees

    @property
    def shallowest(self) -> int:
        """The longest prefix length that meets the target recall for a pair at the threshold."""
        min_similarity = float(self.threshold)
        depths = [
            d
            for d in range(1, 17)
            if self.recall(min_similarity, d) >= self.target_recall
        ]
        if not depths:
            raise ValueError(
                f"{self.trees} trees cannot reach a recall of {self.target_recall}"
            )
        return depths[-1]

    @property
    def deepest(self) -> int:
        """The maximum prefix length, equal to the length of a full label."""
        return self.shallowest + _LEVELS

    def shift(self, depth: int) -> int:
        """Return the right shift that truncates a label to its prefix of length ``depth``."""
        return _LEVEL_BITS * (self.deepest - depth)

    def labels(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute ``labels[text, tree]`` for non-empty texts whose shingles begin at ``starts``."""
        multipliers = (
            mix_hash(np.arange(1, self.deepest * self.trees + 1)).astype(np.uint32) | 1
        )
        shingles = shingles.astype(np.uint32)
        minhashes = np.array(
            [np.minimum.reduceat(shingles * m, starts) for m in multipliers]
        )
        minhashes = minhashes.reshape(self.deepest, self.trees, len(starts))
        labels = np.arange(self.trees)[:, None]
        for level in minhashes[: self.shallowest]:
            labels = combine_hashes(labels, level)
        for level in minhashes[self.shallowest :]:
            labels = labels << np.uint64(_LEVEL_BITS) | mix_hash(level) >> np.uint64(
                64 - _LEVEL_BITS
            )
        return labels.view(np.int64).T

    def matches(self, left: np.ndarray, right: np.ndarray, depth: int) -> np.ndarray:
        """Return a boolean matrix of text pairs whose labels share a prefix of length ``depth``."""
        matched = np.zeros((len(left), len(right)), bool)
        if depth <= self.deepest:
            sort_order = np.argsort(right, axis=None)
            trie, prefixes = (
                x >> self.shift(depth)
                for x in (right.ravel()[sort_order], left.ravel())
            )
            starts = np.searchsorted(trie, prefixes)
            counts = np.searchsorted(trie, prefixes, "right") - starts
            left_indices = np.repeat(np.arange(left.size) // self.trees, counts)
            matched[
                left_indices, (sort_order // self.trees)[concat_ranges(starts, counts)]
            ] = True
        return matched

    def depth_needed(self, histogram: dict[float, int], depth: int) -> int:
        """Return the longest prefix length whose estimated recall meets the target.

        ``histogram`` counts the links found at ``depth`` by similarity. A link with detection
        probability ``p`` is weighted by ``1 / p``. One pseudocount is added at the threshold so
        that finding few links is not mistaken for high recall.
        """
        similarities = np.array([*histogram, float(self.threshold)])
        estimated_links = np.array([*histogram.values(), 1]) / self.recall(
            similarities, depth
        )
        while (
            np.average(self.recall(similarities, depth), weights=estimated_links)
            < self.target_recall
        ):
            depth -= 1
        return max(depth, self.shallowest)


def _compute_signatures(docs: DataFrame, forest: LSHForest) -> DataFrame:
    """Compute each row's ``key``, text ``digest``, LSH ``labels`` and number of ``shingles``."""

    def compute_labels(batch: pa.RecordBatch) -> BatchColumns:
        words = split_words(batch["text"], lower)
        shingles, _, offsets = words.windows(forest.shingle_words, whole_if_short=True)
        counts = np.diff(offsets)
        labels = forest.labels(shingles, offsets[:-1][counts > 0])
        return counts, unflatten_lists(
            labels.ravel(), lengths_to_offsets((counts > 0) * forest.trees)
        )

    digest = unhex(md5("text")).alias("digest")
    keyed_docs = docs.select("doc_id", document_key(docs).alias("key"), digest, "text")
    return add_batch_columns(
        keyed_docs,
        compute_labels,
        "shingles long, labels array<long>",
        ["doc_id", "key", "digest"],
    )


def _assign_cells(texts: DataFrame, forest: LSHForest, cell_shingles: int) -> DataFrame:
    """Assign a ``cell`` to each text that shares a subtree, co-locating likely near-duplicates."""
    subtree = shiftright("label", forest.shift(forest.shallowest)).alias("subtree")
    node_subtrees = texts.select("node", explode("labels").alias("label")).select(
        "node", subtree
    )
    shared_subtrees = node_subtrees.groupBy("subtree").agg(
        F.min("node").alias("home"), count("*").alias("size")
    )
    shared_subtrees = measure(
        checkpoint_and_free_shuffles(shared_subtrees.filter("size > 1").drop("size"))
    )
    subtrees_by_node = node_subtrees.join(shared_subtrees.join_side, "subtree").groupBy(
        "node"
    )
    assigned_texts = checkpoint_and_free_shuffles(
        texts.join(subtrees_by_node.agg(F.min("home").alias("home")), "node")
    )
    num_cells = ceil(F.sum(col("shingles") + _TEXT_WEIGHT) / cell_shingles).alias(
        "parts"
    )
    cell_counts = measure(
        checkpoint_and_free_shuffles(assigned_texts.groupBy("home").agg(num_cells))
    )
    cell = xxhash64("home", pmod(xxhash64("node"), "parts"))
    return assigned_texts.join(cell_counts.join_side, "home").withColumn("cell", cell)


def _pack_cells(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Return one row per ``cell`` with its ``members`` and their texts."""
    member_lookup = measure(
        members.select("key", "cell", "node", "copies", "labels")
    ).join_side
    return (
        docs.select(document_key(docs).alias("key"), text_or_empty())
        .join(member_lookup, "key")
        .groupBy("cell")
        .agg(collect_set(struct("node", "copies", "labels", "text")).alias("members"))
    )


def _find_candidate_cell_pairs(members: DataFrame, shift: int) -> DataFrame:
    """Return (``cell``, ``other``) pairs that share a prefix; ``other`` is null for self-pairs."""
    cell_prefixes = checkpoint_and_free_shuffles(
        members.select("cell", explode("labels").alias("label"))
        .groupBy(shiftright("label", shift).alias("prefix"), "cell")
        .count()
    )
    other_prefixes = cell_prefixes.select("prefix", col("cell").alias("other"))
    cross_cell_pairs = (
        cell_prefixes.join(other_prefixes, "prefix")
        .filter("cell < other")
        .select("cell", "other")
    )
    return cross_cell_pairs.union(
        cell_prefixes.filter("count > 1").select("cell", lit(None))
    ).distinct()


def _count_shared_shingles(
    texts: pa.Array, candidates: np.ndarray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of candidate pairs' intersection sizes and each text's shingle set size."""
    shingles, _, offsets = split_words(texts, lower).windows(
        shingle_words, whole_if_short=True
    )
    encoded = pa.array(shingles).dictionary_encode()
    text_prefixes = np.arange(len(offsets)) << 32
    unique_keys, _ = unique_counts(
        np.repeat(text_prefixes[:-1], np.diff(offsets)) | encoded.indices.to_numpy()
    )
    shingle_ids = unique_keys & 0xFFFFFFFF
    offsets = np.searchsorted(unique_keys, text_prefixes)
    sizes = np.diff(offsets)
    intersection = np.zeros(candidates.shape, np.int64)
    for row in np.flatnonzero(candidates.any(axis=1)):
        has_shingle = np.zeros(len(encoded.dictionary), bool)
        has_shingle[shingle_ids[offsets[row] : offsets[row + 1]]] = True
        candidate_indices = np.flatnonzero(candidates[row])
        hits = has_shingle.take(
            shingle_ids.take(
                concat_ranges(offsets[candidate_indices], sizes[candidate_indices])
            )
        )
        intersection[row, candidate_indices] = sums(
            hits, lengths_to_offsets(sizes[candidate_indices])
        )
    return intersection, sizes


def _label_components(adjacency: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Label each node with the minimum node id in its connected component."""
    while not np.array_equal(
        nodes, min_nodes := np.where(adjacency, nodes, nodes[:, None]).min(1)
    ):
        nodes = min_nodes
    return nodes


def _compare_cells(
    cell: pa.Array,
    other: pa.Array | None,
    forest: LSHForest,
    depth: int,
    done_depth: int,
) -> BatchColumns | None:
    """Find links between two cells, or within one, matching at ``depth`` but not ``done_depth``."""
    members = cell if other is None else pa.concat_arrays([cell, other])
    labels = members.field("labels").flatten().to_numpy().reshape(-1, forest.trees)
    left = slice(len(cell))
    right = slice(0 if other is None else len(cell), None)
    candidates = np.zeros((len(members), len(members)), bool)
    candidates[left, right] = forest.matches(labels[left], labels[right], depth)
    candidates[left, right] &= ~forest.matches(labels[left], labels[right], done_depth)
    if not (candidates := np.triu(candidates, 1)).any():
        return None
    intersection, sizes = _count_shared_shingles(
        members.field("text"), candidates, forest.shingle_words
    )
    intersection = intersection + intersection.T
    union = sizes + sizes[:, None] - intersection
    adjacency = (
        intersection * forest.threshold.denominator
        >= union * forest.threshold.numerator
    )
    nodes, copies = (members.field(name).to_numpy() for name in ("node", "copies"))
    min_similarity = np.where(adjacency, intersection / union, 1).min(axis=1)
    columns = (
        nodes,
        _label_components(adjacency, nodes),
        adjacency.sum(axis=1),
        adjacency @ copies,
        min_similarity,
    )
    return [column[adjacency.any(axis=1)] for column in columns]


def _find_links_at_depth(
    cells: DataFrame, members: DataFrame, forest: LSHForest, depth: int, done_depth: int
) -> DataFrame:
    """Verify the candidates added by shortening the prefix from ``done_depth`` to ``depth``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        for batch in batches:
            results = (
                _compare_cells(cell.values, other.values, forest, depth, done_depth)
                for cell, other in zip(batch["members"], batch["others"])
            )
            if results := [links for links in results if links]:
                yield [np.concatenate(column) for column in zip(*results)]

    cell_pairs = (
        _find_candidate_cell_pairs(members, forest.shift(depth))
        .join(cells.toDF("other", "others").hint("merge"), "other", "left")
        .join(cells.hint("merge"), "cell")
        .repartition(get_partition_count(cells.sparkSession), "cell", "other")
    )
    return checkpoint_and_free_shuffles(
        map_batches(cell_pairs.select("members", "others"), compare, _LINKS_SCHEMA)
    )


def _find_links(
    cells: DataFrame, members: DataFrame, forest: LSHForest
) -> tuple[DataFrame, DataFrame]:
    """Return the links and each linked node's ``root``, shortening the prefix to meet the recall.

    The target recall must hold both over links and over duplicate classes, with each class counted
    once at its minimum link similarity. Otherwise one large class of near-duplicates could account
    for nearly all links and dominate the estimate.
    """
    depth = forest.deepest
    links = _find_links_at_depth(cells, members, forest, depth, done_depth=depth + 1)
    # Bin all of a row's links at its minimum similarity, which can only underestimate recall.
    similarity_bin = floor(col("weakest") * _SIMILARITY_BINS) / _SIMILARITY_BINS
    min_similarity = F.min("weakest").alias("weakest")
    while True:
        link_histogram = dict(
            links.groupBy(similarity_bin).agg(F.sum("texts") / 2).collect()
        )
        done_depth = depth
        depth = forest.depth_needed(link_histogram, depth)
        if depth == done_depth:
            roots = connected_components(links.select("node", "root").toDF("a", "b"))
            if depth > forest.shallowest:
                nodes = links.groupBy("node").agg(min_similarity).join(roots, "node")
                class_histogram = (
                    nodes.groupBy("root")
                    .agg(min_similarity)
                    .groupBy(similarity_bin)
                    .count()
                )
                depth = forest.depth_needed(dict(class_histogram.collect()), depth)
            if depth == done_depth:
                return links, roots
        links = links.union(
            _find_links_at_depth(cells, members, forest, depth, done_depth)
        )


def _build_duplicate_classes(
    texts: DataFrame, links: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return link counts and the class's ``first`` key per duplicated or linked ``digest``."""
    link_counts = links.groupBy("node").agg(
        *(F.sum(name).alias(name) for name in ("texts", "documents"))
    )
    duplicates = checkpoint_and_free_shuffles(
        texts.join(link_counts.join(roots, "node"), "node", "left")
        .filter("copies > 1 OR texts > 0")
        .select(
            "digest",
            "key",
            coalesce("root", "node").alias("root"),
            (zeroifnull("documents") + col("copies") - 1).alias("n_links"),
            col("texts").alias("n_linked_texts"),
        )
    )
    canonical_keys = duplicates.groupBy("root").agg(F.min("key").alias("first"))
    return duplicates.join(
        measure(checkpoint_and_free_shuffles(canonical_keys)).join_side, "root"
    ).drop("root", "key")


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    trees: int = 32,
    target_recall: float = 0.99999,
    cell_shingles: int = 1 << 17,
) -> DataFrame:
    """Return the link counts and duplicate class for each row of ``docs``.

    Two documents are linked if their Jaccard similarity is at least ``threshold``. The result has
    ``doc_id``, ``key``, ``n_links`` (other linked rows, including exact duplicates) and
    ``n_linked_texts`` (other distinct linked texts). A class is a connected component of the link
    graph: ``class_id`` is its lowest ``doc_id``, and ``is_first`` flags that document.

    A text with fewer than ``shingle_words`` words is treated as a single shingle. Null and empty
    texts have no links, and duplicate rows link to each other. ``cell_shingles`` bounds the work
    per cell comparison and does not affect the result.
    """
    forest = LSHForest(
        threshold_to_fraction(threshold), shingle_words, trees, target_recall
    )
    signatures = checkpoint_and_free_shuffles(_compute_signatures(docs, forest))
    first_copy = F.min(struct("key", "shingles", "labels"))
    distinct_texts = checkpoint_and_free_shuffles(
        signatures.filter("shingles > 0")
        .groupBy("digest")
        .agg(first_copy.alias("first"), count("*").alias("copies"))
        .select(
            monotonically_increasing_id().alias("node"), "digest", "copies", "first.*"
        )
    )
    members = checkpoint_and_free_shuffles(
        _assign_cells(distinct_texts, forest, cell_shingles)
    )
    links, roots = _find_links(
        checkpoint_and_free_shuffles(_pack_cells(docs, members)), members, forest
    )
    classes = measure(
        checkpoint_and_free_shuffles(
            _build_duplicate_classes(distinct_texts, links, roots)
        )
    )
    doc_keys = signatures.select("doc_id", "key", "digest")
    canonical_key = coalesce("first", "key")
    return join_lookup(doc_keys, classes, ["digest"], "left", spread_by=["key"]).select(
        "doc_id",
        "key",
        nullif(canonical_key["rank"], lit(MAX_RANK)).alias("class_id"),
        zeroifnull("n_links").alias("n_links"),
        zeroifnull("n_linked_texts").alias("n_linked_texts"),
        (canonical_key == col("key")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep only the first row of each :func:`jaccard_join` class, preserving all columns.

    Rows with the same id and text are deduplicated, unless the text contains no words.
    """
    linked_docs = jaccard_join(docs, threshold, shingle_words).filter("n_links > 0")
    duplicate_keys = checkpoint_and_free_shuffles(
        linked_docs.groupBy("key", "is_first")
        .count()
        .filter("count > 1 OR NOT is_first")
    )
    canonical_keys = measure(duplicate_keys.filter("is_first").select("key")).join_side
    canonical_copies = docs.join(
        canonical_keys, document_key(docs) == canonical_keys["key"], "left_semi"
    )
    return drop_documents(docs, duplicate_keys).union(
        canonical_copies.dropDuplicates(["doc_id", "text"])
    )
