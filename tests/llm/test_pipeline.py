import pytest

import corpus_pipeline
from flightlens.llm.queries import SCHEMAS
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    generate_random_text,
    table,
    add_conflicting_columns,
)

ITEM = generate_random_text(1, 30)
FOOTER = generate_random_text(2, 10)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Write input tables with a document targeting each stage and return their directory."""
    words = generate_random_text(20, 200).split()
    texts = [
        f"{generate_random_text(10, 80)}\n{FOOTER}",
        f"{generate_random_text(11, 80)}\n{FOOTER}",
        f"{generate_random_text(10, 80)}\n{FOOTER}",
        "again and " * 60,
        " ".join(words),
        "\n".join(" ".join(words[start : start + 20]) for start in range(0, 200, 20)),
        f"{generate_random_text(12, 80)} {ITEM}",
        None,
    ]
    rows = [
        (doc_id, text, "xx", "made up", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    table(spark, rows, SCHEMAS["documents"]).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    table(spark, [(0, ITEM)], SCHEMAS["benchmark"]).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_pipeline_applies_every_stage(spark, tables, vocabulary):
    rows = corpus_pipeline.run(spark, tables).collect()
    processor = vocabulary.processor()
    expected = {
        0: f"{generate_random_text(10, 80)}\n{FOOTER}",
        1: generate_random_text(11, 80),
        4: generate_random_text(20, 200),
    }
    assert {
        row.doc_id: processor.decode(row.samples[-1].ids) for row in rows
    } == expected
    assert all(
        row.round_trip and row.n_chars == len(expected[row.doc_id]) for row in rows
    )


@pytest.mark.parametrize(
    ("stage", "kept"),
    list(zip(dict(corpus_pipeline.STAGES).values(), [6, 9, 12, 13, 13])),
    ids=dict(corpus_pipeline.STAGES),
)
def test_each_stage_handles_edge_case_rows_and_empty_table(spark, tables, stage, kept):
    rows = [(*row, None, None, None) for row in EDGE_CASE_ROWS]
    docs = add_conflicting_columns(table(spark, rows, SCHEMAS["documents"]))
    result = stage(spark, docs, tables)
    assert result.toArrow().num_rows == kept
    assert stage is corpus_pipeline.encode or result.dtypes == docs.dtypes
    assert stage(spark, docs.limit(0), tables).collect() == []
