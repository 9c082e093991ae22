import numpy as np
import pytest

from flightlens.llm import queries
from flightlens.llm.language_id import (
    LanguageNetwork,
    identify_languages,
    compute_loss_gradients,
    train_language_network,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    generate_random_text,
    stored,
    table,
    add_conflicting_columns,
)
from tests.support import data_dir

LABELLED_SCHEMA = "text string, lang string"


def generate_language_text(language, seed, num_words):
    """Generate text in one of two synthetic languages that differ only in letter order."""
    syllables = {"open": ["ka", "mi", "to"], "closed": ["ik", "om", "at"]}[language]
    return generate_random_text(seed, num_words, "012").translate(
        dict(enumerate(syllables, ord("0")))
    )


@pytest.fixture(scope="module")
def network(spark):
    rows = [
        (generate_language_text(lang, seed, 40), lang)
        for lang in ("open", "closed")
        for seed in range(20)
    ]
    rows += [(None, "ghost"), ("123 !", "ghost"), ("unlabelled", None)]
    return train_language_network(
        add_conflicting_columns(table(spark, rows, LABELLED_SCHEMA)), steps=100
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    parameters = [rng.normal(size=shape) for shape in ((3, 256, 5), 5, (5, 2), 2)]
    network = LanguageNetwork(("a", "b"), 8, *parameters)
    windows = rng.integers(6, size=(10, 4))
    targets = np.array([0, 1, 1, 0])

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(4), targets]).mean()

    for parameter, gradient in zip(
        parameters, compute_loss_gradients(network, windows, targets)
    ):
        loss_before = compute_loss()
        perturbation = 1e-7 * rng.normal(size=parameter.shape)
        parameter += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_prediction_aggregates_over_full_text(spark, network):
    mixed_text = f"{generate_language_text('open', 90, 300)} {generate_language_text('closed', 91, 900)}"
    docs_df = table(
        spark, [(1, generate_language_text("open", 92, 5).upper()), (2, mixed_text)]
    )
    short_row, mixed_row = identify_languages(docs_df, network).collect()
    assert network.languages == ("closed", "open")
    assert (short_row.lang_pred, mixed_row.lang_pred) == ("open", "closed")
    assert mixed_row.score == pytest.approx(0.75, abs=0.03)


def test_edge_case_rows(spark, network):
    docs_df = add_conflicting_columns(
        table(spark, [*EDGE_CASE_ROWS, (911, "12 + 3 🙂")])
    )
    rows = identify_languages(docs_df, network).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 1
    for row in rows:
        if any(char.isalpha() for char in row.text or ""):
            assert row.lang_pred in network.languages and 0.5 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_empty_tables(spark, network):
    assert identify_languages(table(spark, []), network).collect() == []
    untrained_network = train_language_network(table(spark, [], LABELLED_SCHEMA))
    assert (
        identify_languages(table(spark, [(1, "word")]), untrained_network)
        .first()
        .lang_pred
        == "und"
    )


def test_accuracy_on_held_out_documents(spark):
    expected_langs = {doc["doc_id"]: doc["lang"] for doc in stored("documents")}
    rows = queries.document_languages(spark, data_dir("sf0.01")).collect()
    assert len(rows) == len(expected_langs)
    assert (
        np.mean(
            [
                row.lang_pred == expected_langs[row.doc_id]
                for row in rows
                if row.held_out
            ]
        )
        > 0.98
    )
