"""Tests for streaming jobs, replaying each micro-batch to simulate recovery from a crash."""

from dataclasses import replace
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, date_format

from flightlens.sinks.period_table import PeriodTable
from flightlens.sources.tables import SCHEMAS
from flightlens.storage import folders
from flightlens.streaming.bursts import DelayBursts
from flightlens.streaming.itineraries import Itineraries
from flightlens.streaming.leaderboards import (
    AirportLeaderboard,
    OriginCarrierRankings,
    WeeklyCarrierLeaders,
)
from flightlens.streaming.loading import FlightLoader
from flightlens.streaming.once import DistinctFlights, TripLookups
from flightlens.streaming.totals import HourlyDepartures, RouteCarrierMeans
from tests.support import make_flight_rows, collect_sorted_tuples

MARCH_8 = date(2024, 3, 8)
MARCH_10 = date(2024, 3, 10)


def run_batch_with_replay(job, rows):
    """Run one micro-batch, delete its checkpoint commit, and restart so that Spark replays it."""
    schema = SCHEMAS[job.source]
    input_dir = f"{job.path}/inbox"
    rows = make_flight_rows(rows) if job.source == "flights" else rows
    job.spark.createDataFrame(rows, schema).coalesce(2).write.mode("append").parquet(
        input_dir
    )
    stream_df = job.spark.readStream.schema(schema).parquet(input_dir)
    job.catch_up(stream_df)
    commits_dir = Path(job.path, "progress", "commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for file_name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / file_name).unlink(missing_ok=True)
    job.catch_up(stream_df)
    assert (commits_dir / f"{last_batch_id}").exists()
    return job.result()


@pytest.fixture
def path(tmp_path):
    return str(tmp_path)


def test_leaderboard_removes_airports_outside_top_n(spark, path):
    job = AirportLeaderboard(spark, path, n=1)
    assert collect_sorted_tuples(run_batch_with_replay(job, [{"dest": None}])) == [
        ("JFK", 1, 1)
    ]
    assert collect_sorted_tuples(
        run_batch_with_replay(job, [{"origin": "LAX", "dest": "LAX"}])
    ) == [("LAX", 2, 1)]


def test_carrier_reentering_top_n_keeps_cumulative_count(spark, path):
    job = OriginCarrierRankings(spark, path, n=1)
    run_batch_with_replay(job, [{"carrier": "AA"}, {"origin": "LAX"}])
    unchanged_row = ("LAX", "AA", 1, 1)
    assert collect_sorted_tuples(
        run_batch_with_replay(job, [{"carrier": "UA"}] * 2)
    ) == [("JFK", "UA", 2, 1), unchanged_row]
    assert collect_sorted_tuples(
        run_batch_with_replay(job, [{"carrier": "AA"}] * 2)
    ) == [("JFK", "AA", 3, 1), unchanged_row]


def test_late_flight_updates_all_seven_sliding_windows(spark, path):
    job = WeeklyCarrierLeaders(spark, path)
    run_batch_with_replay(
        job,
        [{"flight_date": MARCH_10}, {"flight_date": date(2025, 1, 1), "carrier": "UA"}],
    )
    windows = collect_sorted_tuples(
        run_batch_with_replay(job, [{"flight_date": MARCH_8}]).filter("carrier = 'AA'")
    )
    assert [count for _, _, count, _ in windows] == [1, 1, 2, 2, 2, 2, 2, 1, 1]
    assert windows[0][0] == date(2024, 3, 2)


def test_route_means_overwrite_existing_values(spark, path):
    job = RouteCarrierMeans(spark, path)
    existing_rows = [("JFK", "ORD", "AA", 500.0), ("OLD", "ORD", "AA", None)]
    job.table.replace(spark.createDataFrame(existing_rows, job.table.schema))
    run_batch_with_replay(job, [{"arr_delay": 10}])
    assert collect_sorted_tuples(
        run_batch_with_replay(job, [{"arr_delay": -2}] * 2)
    ) == [("JFK", "ORD", "AA", 2), existing_rows[1]]


def test_report_lateness_is_independent_of_other_reports(spark, path):
    def make_report(seconds):
        reported_at = datetime(2024, 3, 11, 0, 0, seconds, tzinfo=timezone.utc)
        return {"dep_time": "2400", "reported_at": reported_at}

    job = HourlyDepartures(spark, path)
    run_batch_with_replay(job, [make_report(1)])
    hourly_df = run_batch_with_replay(job, [make_report(0)]).withColumn(
        "hour_start", col("hour_start").cast("string")
    )
    assert collect_sorted_tuples(hourly_df) == [("JFK", "2024-03-09 00:00:00", 1, 1, 1)]


def test_legs_join_in_any_arrival_order_and_keep_best_itinerary(spark, path):
    def make_second_leg(delay, dep_time):
        route = {"origin": "ORD", "dest": "LAX", "flight_date": MARCH_10}
        return {**route, "dep_time": dep_time, "leg_delay": delay}

    job = Itineraries(spark, path)
    trip_key = ("JFK", "ORD", "LAX", MARCH_8)
    assert (
        collect_sorted_tuples(run_batch_with_replay(job, [make_second_leg(5, "1500")]))
        == []
    )
    assert collect_sorted_tuples(
        run_batch_with_replay(job, [{}, make_second_leg(9, "1300")])
    ) == [(*trip_key, "0800", "1500", 5)]
    later_first_leg = {"dep_time": "0900", "leg_delay": -30}
    updated_df = run_batch_with_replay(
        job, [later_first_leg, make_second_leg(1, "2400")]
    )
    assert collect_sorted_tuples(updated_df) == [(*trip_key, "0800", "2400", 1)]


def test_trips_are_written_without_shuffle_after_pairing(
    spark, path, monkeypatch, capsys
):
    job = Itineraries(spark, path)
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, output_path):
        if output_path == job.trips.path:
            writer._df.explain()
        original_write(writer, output_path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    days = [date(1969, 12, 31), MARCH_8, date(2024, 3, 15)]
    second_leg = {"origin": "ORD", "dest": "LAX", "dep_time": "1500"}
    first_legs = [{"flight_date": day} for day in days]
    second_legs = [{**second_leg, "flight_date": day + timedelta(2)} for day in days]
    invalid_rows = [{column: None} for column in job.columns] + [
        {"dep_time": ""},
        {"dep_time": "0760"},
    ]
    trips_df = run_batch_with_replay(
        job, [*first_legs, *first_legs, *second_legs, *invalid_rows]
    )
    assert collect_sorted_tuples(trips_df) == [
        ("JFK", "ORD", "LAX", day, "0800", "1500", 0) for day in days
    ]
    assert len(trips_df.inputFiles()) == len(days)
    downstream_plan, generate_node, _ = capsys.readouterr().out.partition("Generate")
    assert generate_node and "Exchange" not in downstream_plan


def test_recovers_from_crash_between_trip_and_leg_writes(spark, path, monkeypatch):
    job = Itineraries(spark, path)
    original_upsert = PeriodTable.upsert

    def fail_on_legs(table, *args, **kwargs):
        if table is job.legs:
            raise OSError("disk gone")
        original_upsert(table, *args, **kwargs)

    second_leg = {"origin": "ORD", "flight_date": MARCH_10, "dep_time": "1500"}
    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk gone"):
        patch.setattr(PeriodTable, "upsert", fail_on_legs)
        run_batch_with_replay(job, [{}, {**second_leg, "dest": "LAX"}])
    trips_df = run_batch_with_replay(job, [{**second_leg, "dest": "SFO"}])
    assert collect_sorted_tuples(trips_df.select("origin", "dest")) == [
        ("JFK", "LAX"),
        ("JFK", "SFO"),
    ]


def test_late_report_merges_two_bursts(spark, path):
    def run_and_collect_bursts(*dep_times):
        bursts_df = run_batch_with_replay(
            job, [{"dep_time": dep_time, "dep_delay": 10} for dep_time in dep_times]
        )
        start, end = (
            date_format(column, "HHmm") for column in ("burst_start", "burst_end")
        )
        return collect_sorted_tuples(
            bursts_df.select(start, end, "flights", "delay_minutes")
        )

    job = DelayBursts(spark, path)
    separate_bursts = [("0800", "0900", 2, 20), ("1100", "1100", 2, 20)]
    assert (
        run_and_collect_bursts("0800", "0900", "1100", "1100", "1201")
        == separate_bursts
    )
    assert run_and_collect_bursts("1000", "0730") == [("0730", "1100", 6, 60)]


def test_burst_spans_midnight_and_partition_boundary(spark, path):
    job = DelayBursts(spark, path)
    departures = [(6, "2310"), (7, "0100"), (6, "2400")]
    rows = [
        {"flight_date": date(2024, 3, d), "dep_time": t, "dep_delay": 1}
        for d, t in departures
    ]
    assert collect_sorted_tuples(run_batch_with_replay(job, rows[:2])) == []
    assert collect_sorted_tuples(
        run_batch_with_replay(job, rows[2:]).select("flights")
    ) == [(3,)]
    assert len(list(Path(job.table.path).glob("period=*"))) == 2


@pytest.mark.parametrize(
    ("job_type", "name"),
    [(Itineraries, "legs"), (DelayBursts, "table"), (HourlyDepartures, "table")],
)
def test_batch_reads_and_compacts_only_affected_partitions(spark, path, job_type, name):
    def make_reports(days_ago, dep_time):
        days = [MARCH_8 - timedelta(offset) for offset in days_ago]
        return [
            {"flight_date": day, "dep_time": dep_time, "dep_delay": 5} for day in days
        ]

    job = job_type(spark, path)
    setattr(job, name, table := replace(getattr(job, name), compact_after=1))
    run_batch_with_replay(job, make_reports(range(100), "0830"))
    affected_partitions = {"period=2024-03-07", "period=2024-01-25"}
    files = Path(table.path).glob("period=*/*/*.parquet")
    unaffected_files = {
        file: file.read_bytes()
        for file in files
        if file.parts[-3] not in affected_partitions
    }
    assert len(unaffected_files) > 10
    # Temporarily corrupt the other partitions so that the batch fails if it reads any of them.
    for file in unaffected_files:
        file.write_bytes(b"unreadable")
    run_batch_with_replay(job, make_reports([0, 40], "0800"))
    for file, content in unaffected_files.items():
        file.write_bytes(content)
    assert {
        f.parent.name for f in Path(table.path).glob("period=*/*snapshot*")
    } == affected_partitions
    assert table.read().count() == 100


def test_deduplicates_flights_across_batches(spark, path):
    job = DistinctFlights(spark, path)
    run_batch_with_replay(job, [{"flight_id": 1}] * 5)
    flights_df = run_batch_with_replay(job, [{"flight_id": 1}, {"flight_id": 2}])
    assert collect_sorted_tuples(flights_df.select("flight_id")) == [(1,), (2,)]


def test_lookup_requests_are_processed_exactly_once(spark, path, at_both_sizes):
    def make_request(request_id, hub):
        return (request_id, datetime(2024, 3, 1), "JFK", hub, "LAX", MARCH_8)

    trip_key = "JFK/ORD/LAX/2024-03-08"
    trip = (trip_key, "JFK", MARCH_8, "0800", "ORD", MARCH_10, None, "LAX", 3.0)
    job = TripLookups(
        spark, path, spark.createDataFrame([trip], SCHEMAS["itinerary_store"])
    )
    run_batch_with_replay(job, [make_request(1, "ORD"), make_request(2, None)])
    assert collect_sorted_tuples(
        run_batch_with_replay(job, [make_request(1, "ORD"), make_request(3, "ord")])
    ) == [
        (1, trip_key, True, "0800", None, 3),
        (2, None, False, None, None, None),
        (3, "JFK/ord/LAX/2024-03-08", False, None, None, None),
    ]


def test_lines_are_loaded_or_quarantined_exactly_once(spark, path):
    job = FlightLoader(spark, path)
    # Synthetic input lines: complete, malformed, blank and partial.
    run_batch_with_replay(
        job, [(1, "a", "2024-03-08,,AA,,JFK,,ORD,,0800,,0,,0,0"), (2, "a", " junk ")]
    )
    assert collect_sorted_tuples(
        run_batch_with_replay(job, [(3, "b", " "), (4, "a", ",,UA")])
    ) == [("a", 2, 1, 1)]
    assert collect_sorted_tuples(job.flights().select("file_name", "carrier")) == [
        ("a", "AA"),
        ("a", "UA"),
    ]
    assert collect_sorted_tuples(job.quarantine()) == [("a", " junk ")]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{path}/flights").select("carrier")
    ) == [("AA",), ("UA",)]


def test_recovers_from_crash_between_quarantine_and_flight_writes(
    spark, path, monkeypatch
):
    job = FlightLoader(spark, path)
    original_publish = folders.publish

    def fail_on_flights(session, staging_path, target_path):
        if "/flights/" in target_path:
            raise OSError("disk gone")
        original_publish(session, staging_path, target_path)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk gone"):
        patch.setattr(folders, "publish", fail_on_flights)
        run_batch_with_replay(job, [(1, "a", ",,AA"), (2, "a", "junk")])
    assert collect_sorted_tuples(run_batch_with_replay(job, [(3, "a", ",,UA")])) == [
        ("a", 2, 0, 1)
    ]
