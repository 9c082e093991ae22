import math
import random
import re
import tracemalloc
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from flightlens.llm import queries
from flightlens.llm.language_model import (
    _choose_hash_bits,
    score_texts,
    train_language_model,
)
from tests.llm.corpora import EDGE_CASE_ROWS, stored, table, add_conflicting_columns
from tests.support import data_dir

SMALL_MODEL_PARAMS = {"classes": 8, "hash_bits": 12}


def tokens(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return [*re.findall(r"[^ \t-\r]+", lowered), None]


def build_unigram_scorer(training_texts):
    counts = Counter(token for text in training_texts for token in tokens(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)

    def score(text):
        token_counts = [counts[token] for token in tokens(text)]
        base_score = math.fsum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        return (
            len(token_counts),
            np.count_nonzero(token_counts),
            pytest.approx(base_score, rel=1e-10),
        )

    return score, counts.total()


def generate_bracket_text(seed, matching=True):
    """Generate text in which each closing bracket depends only on the token two positions back."""
    rng = random.Random(seed)
    bracket_types = [rng.randrange(4) for _ in range(20)]
    return " ".join(
        f"open{bracket_type} fill{rng.randrange(12)} close{(bracket_type + (not matching)) % 4}"
        for bracket_type in bracket_types
    )


@pytest.fixture(scope="module")
def bracket_texts(spark):
    return table(spark, [(seed, generate_bracket_text(seed)) for seed in range(300)])


def test_skip_grams_learn_dependencies_that_bigrams_miss(spark, bracket_texts):
    held_out_df = table(
        spark,
        [
            (0, generate_bracket_text(999)),
            (1, generate_bracket_text(999, matching=False)),
        ],
    )
    models = [
        train_language_model(bracket_texts, features, **SMALL_MODEL_PARAMS)
        for features in ([(1,)], [(1,), (2,)])
    ]
    bigram_rows, skip_gram_rows = (
        score_texts(held_out_df, model).orderBy("doc_id").collect() for model in models
    )
    assert (
        skip_gram_rows[0].score
        > bigram_rows[0].score + 8
        > bigram_rows[0].base_score + 25
    )
    assert skip_gram_rows[0].score > skip_gram_rows[1].score + 15
    assert bigram_rows[0].score == pytest.approx(bigram_rows[1].score, abs=2)

    slots = np.column_stack([np.tile([3, 20], (64, 1)), np.arange(64)]).ravel()
    log_probs = models[1].predictor.log10_probabilities(
        slots, slots, np.arange(0, 193, 3)
    )
    assert (10 ** log_probs[2::3]).sum() == pytest.approx(1, abs=1e-5)


def test_edge_case_rows_and_uncached_tokens(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *((seed, generate_bracket_text(seed).title()) for seed in range(20)),
    ]
    model = train_language_model(
        add_conflicting_columns(table(spark, rows)),
        max_cached=0,
        updates=2,
        **SMALL_MODEL_PARAMS,
    )
    reference_scorer, total_tokens = build_unigram_scorer(text for _, text in rows)
    rows.append((1000, "never seen OPEN1"))
    result = score_texts(add_conflicting_columns(table(spark, rows)), model).collect()
    assert (model.tokens, len(result)) == (total_tokens, len(rows))
    actual = [tuple(row)[:4] for row in result]
    assert all((doc_id, *reference_scorer(text)) in actual for doc_id, text in rows)
    assert all(-math.inf < row.score < 0 for row in result)


def test_empty_tables(spark):
    model = train_language_model(table(spark, []), updates=1, **SMALL_MODEL_PARAMS)
    assert score_texts(table(spark, []), model).collect() == []
    row = score_texts(table(spark, [(1, "word")]), model).first()
    assert (row.n_known, row.score) == (0, pytest.approx(2 * math.log10(1 / 64)))


def test_outperforms_unigram_baseline_on_held_out_documents(spark):
    texts = {doc["doc_id"]: doc["text"] for doc in stored("documents")}
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    reference_scorer, total_tokens = build_unigram_scorer(
        texts[doc_id] for doc_id in texts.keys() - held_out_ids
    )
    result = queries.language_model_scores(spark, data_dir("sf0.01")).collect()
    assert len(result) == len(texts)
    for row in result:
        assert (row.n_tokens, row.n_known, row.base_score) == reference_scorer(
            texts[row.doc_id]
        )
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out_ids,
            total_tokens,
        )
    assert (
        np.mean([(r.score - r.base_score) / r.n_tokens for r in result if r.held_out])
        > 0.2
    )


def test_words_sharing_a_slot_are_distinct_contexts(spark):
    common_prefix = " ".join(f"word{i}" for i in range(40))
    texts = [f"{common_prefix} {seed}" for seed in range(300)]
    texts += [f"rare{seed % 2} word{seed % 2} {seed}" for seed in range(200)]
    model = train_language_model(table(spark, enumerate(texts)), **SMALL_MODEL_PARAMS)
    held_out_df = table(
        spark, enumerate(["rare0 word0 rare1 word1", "rare1 word0 rare0 word1"])
    )
    original_row, swapped_row = (
        score_texts(held_out_df, model).orderBy("doc_id").collect()
    )
    assert original_row.base_score == pytest.approx(swapped_row.base_score)
    assert original_row.score > swapped_row.score + 1


def test_hash_bits_scale_with_corpus_size():
    assert [
        _choose_hash_bits(num_tokens) for num_tokens in (0, 10**6, 10**8, 10**10)
    ] == [13, 13, 14, 17]


def test_training_and_scoring_keep_one_copy_of_weights_in_memory(bracket_texts):
    tracemalloc.start()
    try:
        model = train_language_model(bracket_texts, hash_bits=14, updates=2)
        score_texts(bracket_texts, model)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.5 * model.predictor.gains.nbytes


def test_model_broadcasts_are_cleaned_up(spark, bracket_texts):
    broadcast_dir = Path(spark.sparkContext._temp_dir)
    files_before = set(broadcast_dir.iterdir())
    scored_df = score_texts(
        bracket_texts,
        train_language_model(bracket_texts, updates=2, **SMALL_MODEL_PARAMS),
    )
    assert set(broadcast_dir.iterdir()) <= files_before
    assert len(scored_df.collect()) == 300


def test_gradient_shuffle_files_do_not_accumulate(spark, bracket_texts):
    disk_block_manager = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir) for local_dir in disk_block_manager.localDirsString()]

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.rglob("shuffle_*.data")
        }

    files_before = list_shuffle_files()
    train_language_model(bracket_texts, updates=2)
    assert (
        sum(
            file.stat().st_size
            for file in list_shuffle_files() - files_before
            if file.exists()
        )
        < 50_000
    )
