"""Test CLI outputs, exit codes, and resuming an interrupted run."""

import pytest

from flightlens import cli
from flightlens.jobs.standard import JOBS, ServingJob, OutputTarget
from flightlens.plans.standard_jobs import run_flight_jobs
from tests.support import data_dir, make_flights, read_text_lines, collect_sorted_tuples


@pytest.fixture
def run(spark, ten_flights_dir):
    def run_cli(output_dir, *options):
        path_args = ["--input", ten_flights_dir, "--output", str(output_dir)]
        return cli.main(["run", *path_args, *options], spark)

    return run_cli


def outputs(spark, output_dir):
    return {
        name: collect_sorted_tuples(job.read(spark, OutputTarget(str(output_dir))))
        for name, job in JOBS.items()
    }


def test_writes_expected_reports(run, tmp_path):
    assert (
        run(tmp_path, "--jobs", "top_airports", "airport_pareto_report", "-n", "3") == 0
    )
    assert read_text_lines(tmp_path / "top_airports") == ["JFK\t3", "LAX\t4", "ORD\t9"]
    assert read_text_lines(tmp_path / "airport_pareto_report") == [
        "Total airports: \t6",
        "Total DEP+ARR count: \t20",
        "sum_top20 count: \t9",
        "sum_bott80 count: \t11",
        "Top 20% airports share: \t0.45",
        "Bottom 80% airports share: \t0.55",
    ]


def test_legacy_reports(run, tmp_path):
    assert (
        run(tmp_path, "--jobs", "top_airports", "airport_pareto_report", "--legacy")
        == 0
    )
    values = [
        line.split("\t")[1]
        for line in read_text_lines(tmp_path / "airport_pareto_report")
    ]
    assert values[:4] == ["5", "19", "10", "9"]
    assert read_text_lines(tmp_path / "top_airports")[:2] == ["SFO\t1", "ATL\t2"]


def test_resumed_run_matches_uninterrupted_run(spark, run, tmp_path, monkeypatch):
    original_run = ServingJob.run

    def interrupt_sixth_job(job, *args):
        if job.name == "serve_route_carriers":
            raise KeyboardInterrupt
        original_run(job, *args)

    resumed_dir = tmp_path / "resumed"
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(ServingJob, "run", interrupt_sixth_job)
        run(resumed_dir)
    committed_paths = set(resumed_dir.glob("origin_*/*"))
    (resumed_dir / "route_carrier_store" / "0000000000-changes--leftover").mkdir(
        parents=True
    )

    assert run(resumed_dir) == run(tmp_path / "unbroken") == 0
    assert set(resumed_dir.glob("origin_*/*")) == committed_paths
    assert outputs(spark, resumed_dir) == outputs(spark, tmp_path / "unbroken")


def test_conflicting_report_fails_without_blocking_other_jobs(run, tmp_path):
    assert run(tmp_path, "--jobs", "top_airports", "-n", "1") == 0
    assert (
        run(tmp_path, "--jobs", "top_airports", "top_ontime_carriers", "-n", "2") == 1
    )
    assert read_text_lines(tmp_path / "top_airports") == ["ORD\t9"]
    assert read_text_lines(tmp_path / "top_ontime_carriers") == ["DL\t1", "AA\t3"]


def test_reports_exit_status_per_job(spark, monkeypatch):
    original_run = ServingJob.run

    def fail_route_carriers_job(job, *args):
        if job.name == "serve_route_carriers":
            raise OSError("disk gone")
        original_run(job, *args)

    monkeypatch.setattr(ServingJob, "run", fail_route_carriers_job)
    status_df = run_flight_jobs(spark, data_dir("sf0.001"))
    assert collect_sorted_tuples(status_df.filter("exit_status <> 0")) == [
        ("serve_route_carriers", None, 1)
    ]
    assert status_df.count() == 7


def test_failures_exit_with_code_one(spark, run, tmp_path):
    assert (
        cli.main(
            ["run", "--input", f"{tmp_path}/none", "--output", str(tmp_path)], spark
        )
        == 1
    )
    assert run(tmp_path, "-n", "0") == 1
    with pytest.raises(SystemExit, match="1"):
        run(tmp_path, "--jobs", "unknown")


def test_import_upsert_export(spark, run, tmp_path):
    existing_rows = [("JFK", "AA", 50), ("OLD", "ZZ", None)]
    schema = "airport string, carier string, fcount long"
    spark.createDataFrame(existing_rows, schema).write.parquet(f"{tmp_path}/old")
    table_args = ["origin_carrier_store", "--served", f"{tmp_path}/served"]

    assert cli.main(["import", *table_args, "--input", f"{tmp_path}/old"], spark) == 0
    assert run(tmp_path / "served", "--jobs", "serve_origin_carriers", "-n", "1") == 0
    assert cli.main(["export", *table_args, "--output", f"{tmp_path}/new"], spark) == 0
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/new")) == [
        ("ATL", "DL", 1),
        ("JFK", "AA", 1),
        ("OLD", "ZZ", None),
        ("ORD", "AA", 3),
    ]


def test_load(spark, ten_flights_dir, tmp_path):
    assert (
        cli.main(
            ["load", "--input", ten_flights_dir, "--output", f"{tmp_path}/out"], spark
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out/flights").count() == 10


def test_incremental_job_commands(spark, odd_dir, tmp_path):
    flights_args = ["--flights", f"{odd_dir}/flights.parquet"]
    (tmp_path / "saved.txt").write_text("OLD\t5\n")
    counts_args = ["--saved", f"{tmp_path}/saved.txt", "--output", f"{tmp_path}/counts"]
    assert cli.main(["merge-counts", *flights_args, *counts_args], spark) == 0
    assert "OLD\t5" in read_text_lines(tmp_path / "counts" / "totals")

    corrections_path = f"{odd_dir}/flight_corrections.parquet"
    correct_args = ["--table", f"{tmp_path}/table", "--corrections", corrections_path]
    assert cli.main(["correct", *correct_args], spark) == 1
    assert (
        cli.main(["correct", *correct_args, *flights_args], spark)
        == cli.main(["correct", *correct_args], spark)
        == 0
    )
    export_args = [
        "export",
        "corrected_flights",
        "--output",
        f"{tmp_path}/plain",
        "--table",
    ]
    assert cli.main([*export_args, f"{tmp_path}/no-table"], spark) == 1
    assert cli.main([*export_args, f"{tmp_path}/table"], spark) == 0
    exported_df = spark.read.parquet(f"{tmp_path}/plain")
    assert exported_df.count() == exported_df.select("flight_id").distinct().count()
    assert collect_sorted_tuples(exported_df.select("action").distinct()) == [
        ("inserted",),
        ("kept",),
        ("replaced",),
    ]

    refresh_args = [
        "refresh-rankings",
        *flights_args,
        "--state",
        f"{tmp_path}/routes",
        "--quarters",
    ]
    assert cli.main([*refresh_args, "2024-02-01"], spark) == 1
    assert cli.main([*refresh_args, "2024-01-01"], spark) == 0
    assert [entry.name for entry in (tmp_path / "routes").iterdir()] == ["2024-01-01"]


def test_list_and_query(spark, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "airport_pareto " in capsys.readouterr().out
    path_args = ["--tables", data_dir("sf0.001"), "--output", f"{tmp_path}/result"]
    assert cli.main(["query", "no_such_query", *path_args], spark) == 1
    assert cli.main(["query", "airport_pareto", *path_args], spark) == 0
    assert spark.read.parquet(f"{tmp_path}/result").count() == 1


def test_stream(spark, ten_flights_dir, tmp_path):
    make_flights(spark, [{"flight_id": 1}] * 2).write.parquet(f"{tmp_path}/inbox")
    parquet_args = [
        "distinct_flights",
        "--inbox",
        f"{tmp_path}/inbox",
        "--output",
        f"{tmp_path}/typed",
    ]
    text_args = [
        "load_flight_files",
        "--inbox",
        ten_flights_dir,
        "--output",
        f"{tmp_path}/text",
    ]
    assert (
        cli.main(["stream", *parquet_args], spark)
        == cli.main(["stream", *text_args], spark)
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/typed/flights").count() == 1
    assert spark.read.parquet(f"{tmp_path}/text/flights").count() == 10
