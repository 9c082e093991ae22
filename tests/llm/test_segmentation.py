from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, inline

from flightlens.llm import queries
from flightlens.llm.arrays import mix_hash
from flightlens.llm.lattice import PieceVocabulary
from flightlens.llm.segmentation import decode_ids, sample_batch, sample_segmentations
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    generate_random_text,
    stored,
    table,
    add_conflicting_columns,
)
from tests.support import data_dir


@pytest.fixture(scope="module")
def pieces(vocabulary):
    return PieceVocabulary(vocabulary)


@pytest.fixture(scope="module")
def processor(vocabulary):
    return vocabulary.processor()


def draw_segmentation_samples(pieces, texts, num_samples, first_seed=1):
    seeds = mix_hash(np.arange(len(texts)) + first_seed)
    samples, round_trip = sample_batch(
        pieces, pa.array(texts, pa.string()), seeds, num_samples
    )
    assert round_trip.all()
    return samples.to_pylist()


def exact_segmentation_probabilities(pieces, processor, text):
    def enumerate_segmentations(suffix):
        if not suffix:
            yield ()
        for end in range(1, len(suffix) + 1):
            if (piece_id := processor.piece_to_id(suffix[:end])) != processor.unk_id():
                yield from (
                    (piece_id, *tail) for tail in enumerate_segmentations(suffix[end:])
                )

    paths = list(enumerate_segmentations(f" {text}".replace(" ", "▁")))
    weights = np.array(
        [np.exp(pieces.log_probabilities[list(path)].sum()) for path in paths]
    )
    return dict(zip(paths, weights / weights.sum()))


def test_large_sample_size_returns_every_segmentation_once(pieces, processor):
    expected = exact_segmentation_probabilities(pieces, processor, "the in")
    (samples,) = draw_segmentation_samples(pieces, ["the in"], len(expected) + 3)
    assert len(samples) == len(expected)
    actual = {
        tuple(sample["ids"]): np.exp(sample["log_probability"]) for sample in samples
    }
    assert actual == pytest.approx(expected)
    assert {s["log_inclusion"] for s in samples} == {0}


def test_samples_are_drawn_without_replacement_with_unbiased_inclusion(
    pieces, processor
):
    text, num_rows = "ereat thonan", 30_000
    probabilities = exact_segmentation_probabilities(pieces, processor, text)
    samples_by_row = draw_segmentation_samples(pieces, [text] * num_rows, 3)
    pair_counts = Counter(
        (tuple(first["ids"]), tuple(second["ids"]))
        for first, second, _ in samples_by_row
    )
    assert len(pair_counts) > 30
    for (first, second), count in pair_counts.most_common(15):
        expected = (
            num_rows
            * probabilities[first]
            * probabilities[second]
            / (1 - probabilities[first])
        )
        assert abs(count - expected) < 4 * expected**0.5
    estimates = {
        path: np.zeros(num_rows) for path, _ in Counter(probabilities).most_common(5)
    }
    for row_index, samples in enumerate(samples_by_row):
        for ids, log_probability, log_inclusion in map(dict.values, samples):
            if tuple(ids) in estimates:
                estimates[tuple(ids)][row_index] = np.exp(
                    log_probability - log_inclusion
                )
    for path, weights in estimates.items():
        assert (
            abs(weights.mean() - probabilities[path])
            < 3 * weights.std() / num_rows**0.5
        )


text_strategy = st.text(max_size=30) | st.text("the ▁\n\r;", max_size=30)


@settings(deadline=None, database=None, max_examples=50)
@given(st.lists(text_strategy, min_size=1, max_size=4))
def test_samples_are_distinct_and_decode_with_sentencepiece(pieces, processor, texts):
    for text, samples in zip(texts, draw_segmentation_samples(pieces, texts, 4)):
        assert len({tuple(sample["ids"]) for sample in samples}) == len(samples) > 0
        assert {processor.decode(sample["ids"]) for sample in samples} == {text}


def test_samples_are_independent_of_batching(pieces):
    texts = [generate_random_text(seed, 80) for seed in range(5)]
    assert (
        draw_segmentation_samples(pieces, texts, 3)[3]
        == draw_segmentation_samples(pieces, texts[3:4], 3, first_seed=4)[0]
    )
    assert (
        draw_segmentation_samples(pieces, texts, 3)[3]
        != draw_segmentation_samples(pieces, texts[3:4], 3)[0]
    )


def test_edge_case_rows_round_trip(spark, vocabulary):
    encoded = sample_segmentations(
        add_conflicting_columns(table(spark, EDGE_CASE_ROWS)), vocabulary, samples=2
    )
    samples = encoded.withColumn("original", col("text")).select("*", inline("samples"))
    rows = decode_ids(samples.drop("samples"), vocabulary).collect()
    assert all(row.round_trip and row.text == (row.original or "") for row in rows)
    assert len(rows) == sum(2 if text else 1 for _, text in EDGE_CASE_ROWS)
    assert len({tuple(row.ids) for row in rows if row.doc_id == 906}) == 2


def test_decode_handles_null_and_invalid_ids(spark, vocabulary, processor):
    word_id = processor.piece_to_id("▁the")
    lead_byte_id = processor.piece_to_id("<0xC3>")
    rows = [(None,), ([1, word_id, None, -5, 10**6, word_id, 2],), ([lead_byte_id],)]
    decoded = decode_ids(table(spark, rows, "ids array<int>"), vocabulary).collect()
    assert [row.text for row in decoded] == ["", "the the", "\ufffd"]


def test_empty_table(spark, vocabulary):
    assert sample_segmentations(table(spark, []), vocabulary).collect() == []


def test_stored_documents_round_trip(spark, processor):
    texts = {doc["doc_id"]: doc["text"] for doc in stored("documents", "sf0.001")}
    result = queries.sampled_segmentations(spark, data_dir("sf0.001")).collect()
    decoded = {
        row.doc_id: [processor.decode(s.ids) for s in row.samples] for row in result
    }
    assert decoded == {doc_id: [text] * 3 for doc_id, text in texts.items()}
