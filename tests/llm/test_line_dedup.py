import random
import re
from fractions import Fraction

import pytest

from flightlens.llm import queries
from flightlens.llm.line_dedup import remove_duplicate_lines
from flightlens.llm.set_join import find_near_duplicate_sets, summarize_sets
from flightlens.storage.workspace import checkpoint
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    replace_random_words,
    generate_random_text,
    stored,
    table,
    add_conflicting_columns,
)
from tests.support import data_dir


def brute_force_line_dedup(rows, threshold):
    seen_sets, removed = [], {}
    for doc_id, text in sorted(rows):
        removed[doc_id] = []
        for line_number, line in enumerate(text.split("\n")):
            words = set(re.findall(r"[^ \t-\r]+", line.lower()))
            if words and any(
                len(words & other) >= threshold * len(words | other)
                for other in seen_sets
            ):
                removed[doc_id].append(line_number)
            seen_sets.append(words)
    return removed


def make_near_duplicate_corpus():
    """Build a corpus with lines of varied length near the threshold and two large near-duplicate clusters."""
    rng, lines = random.Random(5), []
    for seed, size in enumerate(
        [1, 2, 4, 5, 9, 10, 30, 60, 64, 70, 120, 130, 150, 600]
    ):
        words = generate_random_text(seed, size).split()
        for _ in range(12):
            sampled_words = rng.sample(words, size - rng.randint(0, size // 4))
            extra_words = generate_random_text(
                len(lines) + 99, rng.randint(0, size // 6)
            ).split()
            lines.append(" ".join(sampled_words + extra_words))
    for seed in (50, 51):
        lines += [
            replace_random_words(generate_random_text(seed, 40), i, rng.randint(0, 5))
            for i in range(150)
        ]
    rng.shuffle(lines)
    return [(doc_id, "\n".join(lines[doc_id::60])) for doc_id in range(60)]


@pytest.mark.parametrize(("threshold", "huge"), [("4/5", False), ("3/5", True)])
def test_matches_brute_force(spark, request, threshold, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    rows = make_near_duplicate_corpus()
    threshold = Fraction(threshold)
    result = remove_duplicate_lines(table(spark, rows), float(threshold), 12)
    assert dict(
        result.select("doc_id", "removed_lines").collect()
    ) == brute_force_line_dedup(rows, threshold)


@pytest.mark.parametrize(
    "threshold", [Fraction(4, 5), Fraction(1, 3), Fraction(1)], ids=str
)
def test_finds_pairs_at_threshold_across_size_bands(spark, threshold):
    rows = []
    for size in [
        boundary + offset
        for boundary in (6, 12, 24, 48, 96, 224)
        for offset in (-1, 0, 1)
    ]:
        for excess in (0, 1):
            words = [
                f"w{size}x{excess}x{i}" for i in range(int(size / threshold) + excess)
            ]
            pair = [" ".join(words[:size]), " ".join(reversed(words))]
            rows.append((len(rows), "\n".join(pair if size % 2 else pair[::-1])))
    result = remove_duplicate_lines(table(spark, rows), float(threshold), 12)
    expected = {doc_id: [] if doc_id % 2 else [1] for doc_id, _ in rows}
    assert dict(result.select("doc_id", "removed_lines").collect()) == expected


def test_worked_example_and_edge_case_rows(spark):
    rows = [
        (2, "a b c d\n\nown line\n\nOwn\tLINE \na b c x"),
        (1, "e d c b a\nΩΣ"),
        (3, "a b c d e\nως"),
        (None, "own line\nnameless"),
    ]
    expected = [
        (2, "\nown line\n\na b c x"),
        (1, "e d c b a\nΩΣ"),
        (3, ""),
        (None, "nameless"),
    ]
    docs = add_conflicting_columns(table(spark, rows + EDGE_CASE_ROWS))
    result = remove_duplicate_lines(docs, rarity_bits=6)
    assert result.columns == docs.columns
    actual = result.select("doc_id", "text").collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(
        expected + EDGE_CASE_ROWS, key=repr
    )


def test_empty_table(spark):
    assert remove_duplicate_lines(table(spark, []), rarity_bits=6).collect() == []


def test_splits_words_on_all_ascii_whitespace(spark):
    whitespace = " \t\v\f\r"
    rows = [
        (1, f"a b c d e\n{whitespace}"),
        (2, f"{whitespace}\na\tb\vc\fd\re\r\na\xa0b\xa0c d e"),
    ]
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    result = remove_duplicate_lines(table(spark, rows), rarity_bits=6)
    assert dict(result.select("doc_id", "removed_lines").collect()) == {1: [], 2: [1]}
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == max_partition_bytes


def test_key_collisions_do_not_affect_matches(spark):
    # These hashes differ only in the middle bits, which the key omits, so their keys collide.
    members = [range(1, 6), range(1, 5), range(11, 16)]
    rows = [
        ((rank,), 1, [word << 32 for word in words])
        for rank, words in enumerate(members)
    ]
    sets = spark.createDataFrame(
        rows, "place struct<rank: long>, copies long, words array<long>"
    )
    occurrences = sets.selectExpr("explode(words) AS word")
    threshold = Fraction(4, 5)
    summaries = checkpoint(summarize_sets(sets, occurrences, threshold, 6))
    assert len({key for row in summaries.collect() for key in row.prefix}) == 1
    matches = find_near_duplicate_sets(
        summaries, lambda candidates: candidates.join(sets, "place"), threshold
    )
    assert [row.place.rank for row in matches.collect()] == [1]


def test_stored_documents_match_brute_force(spark):
    rows = [(doc["doc_id"], doc["text"]) for doc in stored("documents", "sf0.001")]
    result = queries.deduplicated_lines(spark, data_dir("sf0.001")).collect()
    assert {row.doc_id: row.removed_lines for row in result} == brute_force_line_dedup(
        rows, 0.8 - 1e-12
    )


def test_rarity_table_is_not_copied_into_rows(spark, capsys):
    sets = spark.range(5).selectExpr("array(id, id + 1) AS words")
    summarize_sets(sets, spark.range(9).toDF("word"), Fraction(4, 5), 6).explain()
    plan = capsys.readouterr().out
    assert "Subquery" in plan and "levels" not in plan and "Python" not in plan
