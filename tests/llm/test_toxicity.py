import zlib

import numpy as np
import pytest

from flightlens.llm import queries
from flightlens.llm.toxicity import (
    log_count_ratios,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    replace_random_words,
    generate_random_text,
    stored,
    table,
    add_conflicting_columns,
)
from tests.support import data_dir

LABELLED_SCHEMA = "text string, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    # "Grobnix" is a synthetic toxic term; each occurrence gets a different suffix.
    rows = [(generate_random_text(seed, 20 + seed % 50), 0) for seed in range(200)]
    rows += [
        (
            f"{generate_random_text(seed, seed % 50)} grobnix{generate_random_text(seed, 20)}",
            1,
        )
        for seed in range(200, 250)
    ]
    rows += [(None, 0), ("", 0), ("grobnix", None), ("grobnix", 7)]
    return train_toxicity_model(
        add_conflicting_columns(table(spark, rows, LABELLED_SCHEMA))
    )


def test_log_count_ratios_approximate_relative_frequency_ratios():
    counts = np.array([[8000.0, 1000, 0], [500, 500, 0]])
    expected = np.log([0.5 / (8 / 9), 0.5 / (1 / 9), 1])
    np.testing.assert_allclose(log_count_ratios(counts), expected, atol=0.01)


def test_detects_stem_with_any_suffix_at_any_position(spark, model):
    texts = [
        f"{generate_random_text(300, 2000)}, GROBNIXES!",
        "grobnix",
        generate_random_text(301, 2000),
        "grob",
        "nix",
    ]
    rows = score_toxicity(table(spark, enumerate(texts)), model).collect()
    assert [row.predicted for row in rows] == [1, 1, 0, 0, 0]


def test_edge_case_rows_are_not_toxic(spark, model):
    rows = score_toxicity(
        add_conflicting_columns(table(spark, EDGE_CASE_ROWS)), model
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(0 <= row.score < 0.5 and row.predicted == 0 for row in rows)


def test_empty_tables(spark, model):
    assert score_toxicity(table(spark, []), model).collect() == []
    untrained_model = train_toxicity_model(table(spark, [], LABELLED_SCHEMA))
    assert (
        score_toxicity(table(spark, [(1, "grobnix")]), untrained_model)
        .first()
        .predicted
        == 0
    )


def test_precision_and_recall_on_held_out_documents(spark):
    labels = {row["doc_id"]: row["toxic"] for row in stored("labels", "sf0.1")}
    rows = (
        queries.toxicity_scores(spark, data_dir("sf0.1")).filter("held_out").collect()
    )
    predictions_and_labels = [
        (row.predicted, labels[row.doc_id]) for row in rows if row.doc_id in labels
    ]
    predicted, actual = np.transpose(predictions_and_labels)
    assert predicted @ actual / predicted.sum() > 0.95
    assert predicted @ actual / actual.sum() > 0.85


def test_training_is_robust_to_duplicates_of_one_toxic_document(spark):
    texts = {doc["doc_id"]: doc["text"] for doc in stored("documents", "sf0.1")}
    train_rows, test_rows = [], []
    for row in stored("labels", "sf0.1"):
        split = train_rows if zlib.crc32(str(row["doc_id"]).encode()) % 5 else test_rows
        split.append((texts[row["doc_id"]], row["toxic"]))
    # Synthetic exact and near duplicates make up a third of the training rows.
    duplicates = [
        (replace_random_words(texts[7678], seed, seed % 2 * 3), 1)
        for seed in range(len(train_rows) // 2)
    ]
    model = train_toxicity_model(table(spark, train_rows + duplicates, LABELLED_SCHEMA))
    scored = score_toxicity(table(spark, test_rows, LABELLED_SCHEMA), model)
    predicted, actual = np.transpose(scored.select("predicted", "toxic").collect())
    assert predicted @ actual / actual.sum() > 0.85
    assert predicted @ actual / predicted.sum() > 0.95


def test_learns_rare_toxic_term_among_frequent_ngrams(spark):
    # "Grobnix" is a synthetic toxic term; over 300,000 n-grams occur in more toxic documents than it does.
    rows = [
        (generate_random_text(seed, 1000), label)
        for seed in range(32)
        for label in [0] * 14 + [1] * 7
    ]
    rows += [("grobnix", 1)] * 6 + [
        (generate_random_text(seed, 1), 0) for seed in range(100, 130)
    ]
    model = train_toxicity_model(table(spark, rows, LABELLED_SCHEMA))
    scored = score_toxicity(
        table(spark, enumerate(["grobnix", "harmless"])), model
    ).collect()
    assert [row.predicted for row in scored] == [1, 0]
