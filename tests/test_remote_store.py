"""Test publishing to a remote database using mock connections; no database is started."""

import json
import re
import sys
import uuid
from types import SimpleNamespace
from unittest.mock import MagicMock

import pytest

from flightlens import cli
from flightlens.jobs import runner
from flightlens.jobs.runner import run_jobs
from flightlens.jobs.standard import OutputTarget
from flightlens.plans import standard_jobs
from flightlens.sinks.remote import (
    CassandraConnection,
    DryRunConnection,
    RemoteColumn,
    RemoteStore,
)
from flightlens.sinks.serving import ORIGIN_CARRIERS, ROUTE_CARRIERS
from flightlens.sources.tables import SCHEMAS
from tests.support import connect, data_dir


def make_flaky_store(log_dir, faults, columns=None, **options):
    """Create a store whose connections log writes to ``log_dir``.

    Each connection raises after logging its first ``faults`` writes, to simulate lost
    acknowledgements.
    """

    def open_connection(host):
        remaining_faults = list(range(faults))

        def execute_many(statement, rows):
            (log_dir / f"{uuid.uuid4().hex}.json").write_text(
                json.dumps([host, statement, rows])
            )
            if remaining_faults:
                raise ConnectionError(f"timeout {remaining_faults.pop()}")

        return SimpleNamespace(
            execute_many=execute_many, describe=lambda *_: columns, close=lambda: None
        )

    return RemoteStore(
        "db.example", connect=open_connection, first_wait_seconds=0, **options
    )


def read_logged_writes(log_dir):
    calls = [json.loads(file.read_text()) for file in log_dir.glob("*.json")]
    return [
        (host, statement, tuple(row)) for host, statement, rows in calls for row in rows
    ]


@pytest.fixture
def means(spark):
    rows = [("JFK", "ORD", f"C{number}", number / 2) for number in range(20)]
    return spark.createDataFrame(rows, SCHEMAS["route_carrier_store"])


def test_retries_resend_identical_text_writes(means, tmp_path):
    make_flaky_store(tmp_path, faults=2, chunk_rows=2).publish(means, ROUTE_CARRIERS)
    writes = read_logged_writes(tmp_path)
    assert len(writes) > len(set(writes))
    assert {row for _, _, row in writes} == {
        (str(n / 2), "JFK", "ORD", f"C{n}") for n in range(20)
    }
    [(host, statement)] = {write[:2] for write in writes}
    assert host == "db.example"
    assert re.sub(r"\d{16}", "T", statement) == (
        'UPDATE "aviation"."q2_3_new" USING TIMESTAMP T SET "avg" = ? '
        'WHERE "airport" = ? AND "destination" = ? AND "carrier" = ?'
    )


def test_publish_fails_when_retries_are_exhausted(means, tmp_path):
    with pytest.raises(Exception, match="timeout"):
        make_flaky_store(tmp_path, faults=3, attempts=3).publish(means, ROUTE_CARRIERS)


def test_resumed_run_does_not_republish(spark, ten_flights_dir, tmp_path):
    target = OutputTarget(f"{tmp_path}/out", make_flaky_store(tmp_path, faults=0))
    for _ in range(2):
        assert run_jobs(spark, ["serve_itineraries"], [ten_flights_dir], target) == []
    rows = sorted(row for _, _, row in read_logged_writes(tmp_path))
    assert len(rows) == 3
    assert " ".join(rows[0]) == (
        "JFK 2008-03-08 0800 ORD 2008-03-10 1200 LAX -5.0 JFK/ORD/LAX/2008-03-08"
    )


@pytest.mark.parametrize("faults_in_between", [0, 1])
def test_earlier_input_can_be_republished(spark, tmp_path, faults_in_between):
    def publish(mean, faults=0):
        target = OutputTarget(
            f"{tmp_path}/out", make_flaky_store(tmp_path, faults, attempts=1)
        )
        failed_jobs = run_jobs(
            spark, ["serve_route_carriers"], [f"{tmp_path}/{mean}.csv"], target
        )
        assert len(failed_jobs) == faults

    for mean in (10, 99):
        (tmp_path / f"{mean}.csv").write_text(
            f"2024-03-08,,AA,,JFK,,ORD,,0800,,0,,0,{mean}"
        )
    publish(10)
    publish(99, faults_in_between)
    publish(10)
    publish(10)
    writes_by_timestamp = sorted(read_logged_writes(tmp_path))
    assert [row[0] for _, _, row in writes_by_timestamp] == ["10.0", "99.0", "10.0"]


@pytest.mark.parametrize(
    ("columns", "fault"),
    [
        ([], "does not exist"),
        (
            [("text", True), ("text", False), ("text", False)],
            "keyed by (airport), not by",
        ),
        (
            [("text", True), ("text", True), ("int", False)],
            "lacks the text columns fcount",
        ),
    ],
)
def test_invalid_remote_schema_fails_before_reading_input(
    spark, ten_flights_dir, tmp_path, monkeypatch, caplog, columns, fault
):
    names = ["airport", "carier", "fcount"]
    remote_columns = [RemoteColumn(name, *attrs) for name, attrs in zip(names, columns)]
    target = OutputTarget(
        f"{tmp_path}/out", make_flaky_store(tmp_path, 0, remote_columns)
    )
    monkeypatch.delattr(runner, "read_flight_files")
    jobs = ["serve_origin_carriers"]
    assert run_jobs(spark, jobs, [ten_flights_dir], target) == jobs
    assert fault in caplog.text and "CREATE TABLE" in caplog.text


def test_remote_schema_command_prints_ddl(capsys):
    assert cli.main(["remote-schema", "--keyspace", "k"]) == 0
    assert capsys.readouterr().out.replace('"', "").replace(
        " text", ""
    ).splitlines() == [
        "CREATE TABLE k.q2_1 (airport, carier, fcount, PRIMARY KEY (airport, carier));",
        "CREATE TABLE k.q2_2 (airport, destination, fcount, PRIMARY KEY (airport, destination));",
        "CREATE TABLE k.q2_3_new (airport, destination, carrier, avg, "
        "PRIMARY KEY (airport, destination, carrier));",
        "CREATE TABLE k.q3_2 (comp, origin, odate, otime, connectionport, ddate, dtime, "
        "destination, delay, PRIMARY KEY (comp));",
    ]


def test_dry_run_reports_all_new_rows(spark):
    input_dir = data_dir("sf0.01")
    top_10_sql = "SELECT * EXCLUDE (rank) FROM {} WHERE rank <= 10".format
    sql_by_table = {
        "aviation.q2_1": top_10_sql(standard_jobs.FRESH_ORIGIN_CARRIERS_SQL),
        "aviation.q2_2": top_10_sql(standard_jobs.FRESH_ORIGIN_DESTINATIONS_SQL),
        "aviation.q2_3_new": top_10_sql(standard_jobs.FRESH_ROUTE_CARRIERS_SQL),
        "aviation.q3_2": standard_jobs.SERVE_ITINERARIES_SQL,
    }
    connection = connect(input_dir)
    connection.sql(
        f"CREATE OR REPLACE VIEW itinerary_store AS FROM '{input_dir}/itinerary_store.parquet' LIMIT 0"
    )
    published = standard_jobs.publish_to_remote_store(spark, input_dir).collect()
    assert sorted(
        (r.remote_table, *r.row_key, *r.row_values) for r in published
    ) == sorted(
        (table, *map(str, row))
        for table, sql in sql_by_table.items()
        for row in connection.sql(sql).fetchall()
    )


def test_dry_run_rejects_null_key():
    with pytest.raises(ValueError):
        DryRunConnection("host").execute_many(
            "UPDATE t SET v = ? WHERE k = ?", [("1", None)]
        )


@pytest.fixture
def client(monkeypatch):
    client = MagicMock(
        Unavailable=EOFError, Timeout=TimeoutError, OperationTimedOut=EOFError
    )
    client.cluster.NoHostAvailable = EOFError
    for module in ("cassandra", "cassandra.cluster", "cassandra.concurrent"):
        monkeypatch.setitem(sys.modules, module, client)
    return client


def test_compatible_table_passes_schema_check(client):
    execute = client.cluster.Cluster().connect().execute
    column_kinds = {
        "airport": "partition_key",
        "carier": "clustering",
        "fcount": "regular",
    }
    execute.return_value = [(name, "text", kind) for name, kind in column_kinds.items()]
    RemoteStore("db.example").check(ORIGIN_CARRIERS)
    assert execute.call_args.args[1] == ("aviation", "q2_1")


def test_client_reconnects_after_timeout(client):
    client.concurrent.execute_concurrent_with_args.side_effect = [
        TimeoutError(),
        None,
        None,
    ]
    connection = CassandraConnection("one,two")
    with pytest.raises(ConnectionError):
        connection.execute_many("UPDATE", [("1",)])
    connection.execute_many("UPDATE", [("1",)])
    connection.execute_many("UPDATE", [("2",)])
    assert [call.args for call in client.cluster.Cluster.call_args_list] == [
        (["one", "two"],)
    ] * 2
