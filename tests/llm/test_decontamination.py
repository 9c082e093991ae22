import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flightlens.llm import queries
from flightlens.llm.arrays import mix_hash
from flightlens.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contamination,
    greedy_string_tiling,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    generate_random_text,
    stored,
    table,
    add_conflicting_columns,
)
from tests.support import data_dir, collect_sorted_tuples

ITEM_SCHEMA = "item_id long, text string"
SENTENCES = [generate_random_text(seed, 6) for seed in range(4)]
ITEM_TEXT = " ".join(SENTENCES)


def reference_greedy_tiling(text, item, min_match):
    text, item, tiles = list(text), list(item), []
    while True:
        best = (0, 0, 0)
        for item_pos in range(len(item)):
            for text_pos in range(len(text)):
                matches = [
                    a is not None and a == b
                    for a, b in zip(text[text_pos:], item[item_pos:])
                ]
                if (length := [*matches, False].index(False)) > best[2]:
                    best = (text_pos, item_pos, length)
        text_pos, item_pos, length = best
        if length < min_match:
            return tiles
        tiles.append(best)
        text[text_pos : text_pos + length] = item[item_pos : item_pos + length] = [
            None
        ] * length


tokens = st.lists(st.integers(1, 3), max_size=25)


@settings(deadline=None, database=None, max_examples=200)
@given(tokens, tokens, st.integers(1, 4))
def test_tiling_matches_reference_implementation(text, item, min_match):
    actual = greedy_string_tiling(
        mix_hash(np.array(text)),
        np.arange(len(text)),
        mix_hash(np.array(item)),
        min_match,
    )
    assert actual == reference_greedy_tiling(text, item, min_match)


def test_tile_does_not_span_gap_in_text():
    item = mix_hash(np.arange(1, 7))
    assert greedy_string_tiling(item, np.array([0, 1, 2, 3, 9, 10]), item, 2) == [
        (0, 0, 4),
        (4, 4, 2),
    ]


@pytest.mark.usefixtures("at_both_sizes")
def test_detects_embedded_reordered_and_reformatted_leaks(spark):
    reordered_text = f" {generate_random_text(9, 5)} ".join(reversed(SENTENCES))
    texts = {
        1: f"Préface 🙂 {ITEM_TEXT}\n{generate_random_text(10, 50)}",
        2: reordered_text,
        3: ITEM_TEXT.upper().replace(" ", ",\n"),
        4: " ".join(SENTENCES[:2]),
        5: " ".join(ITEM_TEXT.split()[:11]),
        6: f"{SENTENCES[0]} and " * 20,
        7: f"{generate_random_text(11, 100_000)} {ITEM_TEXT}",
    }
    items = [
        (8, ITEM_TEXT),
        (8, ITEM_TEXT),
        (3, ITEM_TEXT),
        (1, None),
        (2, ""),
        (4, "x"),
        (None, generate_random_text(908, 60)),
    ]
    docs_df = add_conflicting_columns(table(spark, [*texts.items(), *EDGE_CASE_ROWS]))
    rows = flag_contamination(
        docs_df, add_conflicting_columns(table(spark, items, ITEM_SCHEMA))
    ).collect()
    assert len(rows) == len(texts) + len(EDGE_CASE_ROWS)
    leaks = {row.doc_id: row for row in rows if row.contaminated}
    assert {
        doc_id: (row.item_id, row.coverage, row.leaked_items)
        for doc_id, row in leaks.items()
    } == {
        **dict.fromkeys([1, 2, 3, 7], (3, 1.0, 2)),
        4: (3, 0.5, 2),
        None: (None, 1.0, 1),
    }
    assert [texts[1][tile.start : tile.end] for tile in leaks[1].tiles] == [ITEM_TEXT]
    assert [
        reordered_text[tile.start : tile.end] for tile in leaks[2].tiles
    ] == SENTENCES[::-1]


def test_shared_template_counts_towards_coverage(spark):
    template = generate_random_text(20, 12)
    items = [
        (n, f"{template} {generate_random_text(100 + n, 20)}") for n in range(20)
    ] + [(20, f"{template} x")]
    docs = [(1, template), (2, f"{generate_random_text(107, 4)} and {template}")]
    leaks_df = find_leaks(table(spark, docs), table(spark, items, ITEM_SCHEMA))
    actual = collect_sorted_tuples(leaks_df.select("key.rank", "item_id", "coverage"))
    assert actual == [(1, 20, 12 / 13), (2, 7, 0.5), (2, 20, 12 / 13)]


def test_empty_tables(spark):
    docs_df = table(spark, [(1, ITEM_TEXT)])
    items_df = table(spark, [(1, ITEM_TEXT)], ITEM_SCHEMA)
    assert drop_contaminated(docs_df, items_df.limit(0)).collect() == docs_df.collect()
    assert flag_contamination(docs_df.limit(0), items_df).collect() == []


def test_stored_documents_are_flagged_iff_they_contain_benchmark_item(spark):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [normalize(item["text"]) for item in stored("benchmark")]
    texts = {doc["doc_id"]: normalize(doc["text"]) for doc in stored("documents")}
    expected_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    rows = queries.benchmark_contamination(spark, data_dir("sf0.01")).collect()
    assert (
        expected_ids
        and {row.doc_id for row in rows if row.contaminated} == expected_ids
    )
