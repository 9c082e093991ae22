from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from flightlens.llm import queries
from flightlens.llm.arrays import mix_hash
from flightlens.llm.jaccard_join import LSHForest, drop_near_duplicates, jaccard_join
from flightlens.llm.words import lower, split_words
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    replace_random_words,
    generate_random_text,
    stored,
    table,
    add_conflicting_columns,
)
from tests.support import data_dir, collect_sorted_tuples

FOREST = LSHForest(Fraction(4, 5), shingle_words=5, trees=32, target_recall=0.99999)


def brute_force_jaccard_clusters(rows):
    shingles = {}
    for doc_id, text in rows:
        words = text.lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        }
    degrees = dict.fromkeys(shingles, 0)
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for (a, shingles_a), (b, shingles_b) in combinations(shingles.items(), 2):
        if 9 * len(shingles_a & shingles_b) >= 4 * (len(shingles_a) + len(shingles_b)):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            if clusters[a] is not clusters[b]:
                clusters.update(
                    dict.fromkeys(merged := clusters[a] | clusters[b], merged)
                )
    return sorted(
        (doc_id, min(clusters[doc_id]), degrees[doc_id]) for doc_id in shingles
    )


@pytest.mark.parametrize(("cell_shingles", "huge"), [(1 << 17, False), (3000, True)])
def test_jaccard_join_matches_brute_force(spark, request, cell_shingles, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    near_duplicates = [
        replace_random_words(generate_random_text(1, 150), seed, seed % 5)
        for seed in range(120)
    ]
    words = generate_random_text(2, 400).split()
    chain = [" ".join(words[start : start + 100]) for start in range(0, 300, 8)]
    boundary_texts = [
        generate_random_text(3, 104),
        generate_random_text(3, 84),
        generate_random_text(4, 104),
        generate_random_text(4, 83),
    ]
    short_texts = ["one two", "ONE  two", "two one", "one two three"]
    rows = list(enumerate(near_duplicates + chain[::-1] + boundary_texts + short_texts))
    result_df = jaccard_join(table(spark, rows), cell_shingles=cell_shingles)
    assert collect_sorted_tuples(
        result_df.select("doc_id", "class_id", "n_links")
    ) == brute_force_jaccard_clusters(rows)


def test_stored_document_clusters_match_brute_force(spark):
    result_df = queries.near_duplicate_classes(spark, data_dir("sf0.01"))
    rows = [(doc["doc_id"], doc["text"]) for doc in stored("documents")]
    assert collect_sorted_tuples(
        result_df.select("doc_id", "class_id", "n_links")
    ) == brute_force_jaccard_clusters(rows)


def test_drop_near_duplicates_keeps_one_row_per_cluster_on_edge_cases(spark):
    duplicates = [
        (None, generate_random_text(906, 60)),
        (911, replace_random_words(generate_random_text(909, 100_000), 1, 50)),
    ]
    docs_df = add_conflicting_columns(table(spark, EDGE_CASE_ROWS + duplicates))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    actual = map(tuple, deduplicated_df.select("doc_id", "text").collect())
    assert sorted(actual, key=repr) == sorted(set(EDGE_CASE_ROWS), key=repr)


def test_empty_table(spark):
    assert jaccard_join(table(spark, [])).collect() == []


@pytest.mark.parametrize("depth", [5, 8])
def test_prefix_match_rate_meets_estimated_recall(depth):
    offsets = np.arange(500) * 90
    left, right = (
        FOREST.labels(
            mix_hash((np.arange(500)[:, None] * 100 + np.arange(90) + shift).ravel()),
            offsets,
        )
        for shift in (1, 11)
    )
    match_matrix = FOREST.matches(left, right, depth)
    assert match_matrix.sum() == match_matrix.trace()
    assert match_matrix.trace() / 500 >= FOREST.recall(0.8, depth) - 0.01
    per_tree_match_rate = np.mean(
        left >> FOREST.shift(depth) == right >> FOREST.shift(depth)
    )
    assert per_tree_match_rate == pytest.approx(0.8**depth, abs=0.02)


def test_prefix_depth_is_reduced_only_as_needed():
    assert (FOREST.shallowest, FOREST.deepest) == (5, 8)
    assert FOREST.depth_needed({0.99: 10_000}, 8) == 8
    assert FOREST.depth_needed({0.84: 10_000}, 8) == 6
    assert FOREST.depth_needed({0.8: 10_000}, 8) == FOREST.depth_needed({}, 8) == 5


def test_large_near_duplicate_cluster_does_not_stop_search_early(spark):
    def compute_labels(num_words):
        texts = pa.array(
            [generate_random_text(seed, num_words) for seed in range(4000)]
        )
        shingles, _, bounds = split_words(texts, lower).windows(5)
        return FOREST.labels(shingles, bounds[:-1])

    # Pairs exactly at the threshold that share no full LSH label, so only a shorter prefix matches.
    unmatched_seeds = np.flatnonzero(
        (compute_labels(14) != compute_labels(12)).all(axis=1)
    ).tolist()
    assert unmatched_seeds
    near_duplicates = [
        f"{generate_random_text(5000, 200)} ending{i}" for i in range(60)
    ]
    rows = list(
        enumerate(
            near_duplicates
            + [
                generate_random_text(seed, num_words)
                for seed in unmatched_seeds
                for num_words in (14, 12)
            ]
        )
    )
    result_df = jaccard_join(table(spark, rows))
    assert collect_sorted_tuples(
        result_df.select("doc_id", "class_id", "n_links")
    ) == brute_force_jaccard_clusters(rows)
