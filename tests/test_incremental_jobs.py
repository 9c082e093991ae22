"""Test incremental batch jobs that update state persisted by earlier runs."""

from datetime import date, datetime, timezone

import pytest

from flightlens.jobs.flight_table import apply_corrections, create_flight_table
from flightlens.jobs.route_rankings import RouteRankingStore
from flightlens.jobs.saved_counts import merge_airport_counts
from flightlens.sources.flight_files import read_lines
from flightlens.sources.tables import SCHEMAS
from tests.support import make_flights, read_text_lines, collect_sorted_tuples


def test_saved_counts_accumulate_across_runs(spark, tmp_path):
    malformed_lines = ["", "JFK\tn/a", "JFK 3"]
    (tmp_path / "old.txt").write_text(
        "\n".join([*["JFK\t9999999999"] * 2, "OLD\t0", *malformed_lines])
    )
    flights = make_flights(spark, [{}, {"origin": "X\nORD\t500", "dest": ""}])

    def merge_counts(source, run_name):
        lines = read_lines(spark, str(tmp_path / source))
        return merge_airport_counts(lines, flights, f"{tmp_path}/{run_name}")

    merge_counts("old.txt", "first")
    totals = {
        row.airport: row[1:] for row in merge_counts("first/totals", "second").collect()
    }
    assert totals["JFK"] == (19_999_999_999, 1, 20_000_000_000)
    assert totals["ORD"] == (1, 1, 2)
    assert totals["OLD"] == (0, 0, 0)
    assert set(totals) == {"JFK", "ORD", "OLD", "", "X\nORD\t500"}
    assert collect_sorted_tuples(spark.read.json(f"{tmp_path}/first/set_aside")) == [
        ("", 1),
        ("X\nORD\t500", 1),
    ]
    assert sorted(read_text_lines(tmp_path / "first" / "rejected")) == malformed_lines
    assert read_text_lines(tmp_path / "second" / "rejected") == []


def test_ignores_replayed_and_stale_corrections(spark, tmp_path):
    def make_corrections(*corrections):
        rows = [
            (
                correction_id,
                flight_id,
                datetime(2024, 3, day, tzinfo=timezone.utc),
                delay,
                delay,
                delay,
            )
            for correction_id, flight_id, day, delay in corrections
        ]
        return spark.createDataFrame(rows, SCHEMAS["flight_corrections"])

    flights = make_flights(
        spark, [{"flight_id": 1}, {"flight_id": 1}, {"flight_id": 2}]
    )
    table = create_flight_table(flights, str(tmp_path))
    newer = make_corrections((1, 1, 20, None), (2, 9, 20, 5.0))
    older = make_corrections((3, 1, 10, 7.0), (4, 9, 10, 7.0))
    for corrections in (newer, newer, older):
        apply_corrections(table, corrections)
        assert collect_sorted_tuples(
            table.read().select("flight_id", "carrier", "arr_delay", "action")
        ) == [
            (1, "AA", None, "replaced"),
            (2, "AA", 0, "kept"),
            (9, None, 5, "inserted"),
        ]


def test_batches_are_applied_exactly_once_and_in_order(spark, tmp_path):
    january = date(2024, 1, 1)
    april = date(2024, 4, 1)
    first_batch = make_flights(spark, [{"arr_delay": 10}, {"dest": "LAX"}])
    second_batch = make_flights(spark, [{"arr_delay": 20}])
    (tmp_path / ".2024-04-01-leftover").mkdir()

    assert RouteRankingStore(spark, str(tmp_path)).apply(january, first_batch)
    reopened_store = RouteRankingStore(spark, str(tmp_path))
    assert not reopened_store.apply(january, first_batch)
    assert reopened_store.apply(april, second_batch)
    assert collect_sorted_tuples(reopened_store.history()) == [
        (january, "JFK", "LAX", "AA", 1, 0, 1),
        (january, "JFK", "ORD", "AA", 1, 10, 1),
        (april, "JFK", "ORD", "AA", 2, 15, 1),
    ]
    with pytest.raises(ValueError, match="older"):
        reopened_store.apply(date(2023, 10, 1), first_batch)
