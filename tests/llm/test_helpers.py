import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from flightlens.llm.arrays import HashIndex, mix_hash, sums
from flightlens.llm.batches import add_batch_columns, decode_strings
from flightlens.llm.components import connected_components
from flightlens.llm.frames import (
    balanced_sample,
    threshold_to_fraction,
    collect_most_frequent,
)
from flightlens.llm.optimize import minimize
from flightlens.llm.words import ascii_lower, split_words
from flightlens.session import overridden
from tests.llm.corpora import table


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAbé \t\n\x00\u00a0🙂", max_size=12), max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = split_words(pa.array(texts, pa.string()), ascii_lower)
    expected = [re.findall(r"[^ \t-\r]+", text.replace("A", "a")) for text in texts]
    assert np.diff(words.bounds).tolist() == [
        len(text_words) for text_words in expected
    ]
    all_words = sum(expected, [])
    assert (
        len(set(zip(all_words, words.hashes)))
        == len(set(all_words))
        == len(set(words.hashes))
    )


@pytest.mark.parametrize("size", [0, 1, 5000])
def test_hash_index_finds_only_indexed_hashes(size):
    hashes = mix_hash(np.arange(size + 100))
    assert HashIndex(hashes[:size]).find(hashes).tolist() == [*range(size), *[-1] * 100]


def test_sums_of_empty_sequences_are_zero():
    assert sums(np.array([1, 2, 3]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        3,
        0,
    ]


def test_minimize_solves_ill_conditioned_quadratic():
    scales = np.logspace(0, 3, 10)
    optimum = np.arange(10.0)
    actual = minimize(
        lambda x: (scales @ (x - optimum) ** 2, 2 * scales * (x - optimum)), 10, 1e-10
    )
    np.testing.assert_allclose(actual, optimum, atol=1e-5)


@pytest.mark.parametrize("threshold", [0, 1.1])
def test_rejects_out_of_range_threshold(threshold):
    with pytest.raises(ValueError, match="threshold"):
        threshold_to_fraction(threshold)


def test_add_batch_columns_preserves_other_columns_and_decodes_invalid_utf8(spark):
    # The text is deliberately not valid UTF-8.
    passthrough_exprs = [
        "now() AS twice",
        "map(1, array(2)) AS twice",
        "NULL AS none",
        "1.5 AS `a.b`",
    ]
    with overridden(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        docs_df = spark.range(1).selectExpr(
            "string(x'61ff') AS text", "0 AS COPY", *passthrough_exprs
        )
        result_df = add_batch_columns(
            docs_df, lambda batch: [decode_strings(batch["text"])], "copy string"
        )
        assert result_df.dtypes == [*docs_df.drop("COPY").dtypes, ("copy", "string")]
        assert result_df.drop("text").first()[1:] == ({1: [2]}, None, 1.5, "a\ufffd")


def test_connected_components_of_shuffled_chain_star_and_self_loop(spark):
    chain = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((299, leaf) for leaf in range(200, 210)),
        (500, 500),
    ]
    roots = dict(connected_components(table(spark, edges, "a long, b long")).collect())
    assert roots == {
        **dict.fromkeys(chain, 0),
        **dict.fromkeys([299, *range(200, 210)], 200),
    }


def test_collect_most_frequent_does_not_split_ties(spark):
    counts_df = table(
        spark, [(1, 9), (2, 5), (3, 5), (4, 100)], "hash long, count long"
    )
    assert collect_most_frequent(counts_df, 3)[0].tolist() == [4, 1]
    assert collect_most_frequent(counts_df, 4)[1].tolist() == [100, 9, 5, 5]
    assert collect_most_frequent(counts_df, 0)[0].tolist() == []


def test_balanced_sample_is_bounded_and_keeps_rare_label(spark):
    rows = [("common" if i >= 10 else "rare", str(i)) for i in range(2000)] + [
        (None, "x")
    ]
    sample_df = balanced_sample(
        table(spark, rows, "label string, text string"), col("text"), 200
    )
    counts = Counter((row.label, row.weight) for row in sample_df.collect())
    assert counts[("rare", 1.0)] == 10
    assert 70 < counts[("common", 19.9)] < 130
