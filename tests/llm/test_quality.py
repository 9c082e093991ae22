import math
from collections import Counter

import numpy as np
import pytest

from flightlens.llm import queries
from flightlens.llm.quality import (
    drop_low_quality,
    evaluate_quality,
    add_quality_metrics,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    generate_random_text,
    run_sql,
    stored,
    table,
    add_conflicting_columns,
)
from tests.support import data_dir, collect_sorted_tuples

CYRILLIC = "абвгдежзиклмнопрстуя"


def test_edge_case_metrics_match_reference_sql(spark, vocabulary):
    texts = [text for _, text in EDGE_CASE_ROWS if len(text or "") < 50_000]
    texts += [
        "a a a a",
        "a b c x a b c A b c",
        "one\n\none\r\none\n \n \n<b>#</b>",
        "a b",
        "c a b",
    ]
    docs = table(spark, enumerate(texts))
    actual = collect_sorted_tuples(
        add_quality_metrics(
            add_conflicting_columns(docs), [vocabulary], keep=["doc_id"]
        )
    )
    expected = run_sql(queries.QUALITY_BASE_RULES_SQL, documents=docs)
    assert [row[:6] for row in actual] == [row[:6] for row in expected]
    expected_counts = [(4, 4, 0, 0, 4), (10, 10, 0, 0, 6), (4, 17, 5, 1, 0)]
    assert [row[1:6] for row in actual[-5:-2]] == expected_counts


def test_fertility_matches_full_text_tokenization(spark, vocabulary):
    text = "Привет привет мир the 🜁 end the end Привет"
    processor = vocabulary.processor()
    ids = processor.encode(text)
    entropy = -sum(n / len(ids) * math.log(n / len(ids)) for n in Counter(ids).values())
    row = add_quality_metrics(table(spark, [(1, text)]), [vocabulary]).first()
    assert row.script == "CYRILLIC"
    assert row.chars_per_token == pytest.approx(len(text.replace(" ", "")) / len(ids))
    assert row.fallback_share == pytest.approx(4 / len(ids))
    assert row.token_entropy == pytest.approx(entropy / math.log(len(ids)))


@pytest.mark.usefixtures("at_both_sizes")
def test_thresholds_are_computed_per_language_and_script(spark, vocabulary):
    processor = vocabulary.processor()
    pieces = processor.id_to_piece(list(range(1000, 9000)))
    words = [p[1:] for p in pieces if p[0] == "▁" and p[1:].isascii() and len(p) > 6]
    fluent_texts = [" ".join(words[i * 60 : i * 60 + 60]) for i in range(15)]
    rows = [
        *((None, text, "fluent") for text in fluent_texts),
        *((None, generate_random_text(seed, 80), "choppy") for seed in range(40)),
        (None, generate_random_text(50, 80, CYRILLIC), "fluent"),
        (None, generate_random_text(51, 80), None),
        (None, generate_random_text(52, 80), "rare"),
        ("short_tokens", generate_random_text(53, 80), "fluent"),
        ("long_tokens", fluent_texts[0], "choppy"),
        ("low_entropy", generate_random_text(54, 80).replace(" ", " the "), "choppy"),
        ("byte_fallback", generate_random_text(55, 80).replace(" ", "🜁 "), "choppy"),
        ("too_short", generate_random_text(56, 49), "choppy"),
        ("repetitive", " ".join([generate_random_text(57, 30)] * 2), "choppy"),
    ]
    schema = "doc_id long, text string, lang string"
    docs = table(spark, [(doc_id, *row[1:]) for doc_id, row in enumerate(rows)], schema)
    verdicts = (
        evaluate_quality(docs, queries.load_fertility_vocabularies())
        .orderBy("doc_id")
        .collect()
    )
    assert [(v.rejected_by, v.kept) for v in verdicts] == [
        (r[0], r[0] is None) for r in rows
    ]


def test_handles_edge_case_rows_and_empty_table(spark, vocabulary):
    docs = add_conflicting_columns(table(spark, EDGE_CASE_ROWS))
    filtered_df = drop_low_quality(docs, [vocabulary])
    assert filtered_df.columns == docs.columns
    assert collect_sorted_tuples(filtered_df.select("doc_id")) == [
        (None,),
        (906,),
        (906,),
        (907,),
        (907,),
        (909,),
    ]
    assert drop_low_quality(docs.limit(0), [vocabulary]).collect() == []


def test_stored_document_verdicts_match_labels(spark):
    result = collect_sorted_tuples(queries.quality_verdicts(spark, data_dir("sf0.01")))
    assert [row[:7] for row in result] == run_sql(queries.QUALITY_BASE_RULES_SQL)
    passed_by_id = {row[0]: row[7] for row in result if row[1] >= 50}
    labels = stored("labels")
    high_quality_passed, low_quality_passed = (
        [
            passed_by_id[row["doc_id"]]
            for row in labels
            if row["quality"] == label and row["doc_id"] in passed_by_id
        ]
        for label in (1, 0)
    )
    assert np.mean(high_quality_passed) > 0.99 and np.mean(low_quality_passed) < 0.1
