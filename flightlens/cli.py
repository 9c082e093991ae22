"""Flight analytics on Spark. Every command exits with 0 on success and 1 on failure."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from typing import NoReturn, get_args

from pyspark.sql import SparkSession

from flightlens.jobs.flight_table import (
    apply_corrections,
    create_flight_table,
    open_flight_table,
)
from flightlens.jobs.loading import load_flight_lines
from flightlens.jobs.route_rankings import RouteRankingStore
from flightlens.jobs.runner import run_jobs
from flightlens.jobs.saved_counts import merge_airport_counts
from flightlens.jobs.standard import JOBS, SERVING_JOBS, JobOptions, OutputTarget
from flightlens.operators.malformed import OnMalformed
from flightlens.operators.ranking import TiePolicy
from flightlens.plans.catalog import discover_plans
from flightlens.session import build_session
from flightlens.sinks.remote import (
    DEFAULT_KEYSPACE,
    RemoteStore,
    build_create_table_cql,
)
from flightlens.sinks.serving import ITINERARIES
from flightlens.sources.flight_files import read_lines, stream_lines
from flightlens.sources.tables import read_parquet, stream_parquet
from flightlens.streaming import (
    bursts,
    itineraries,
    leaderboards,
    loading,
    once,
    totals,
)

log = logging.getLogger(__name__)

_SERVING_TABLES = {job.table.name: job.table for job in SERVING_JOBS}
_CORRECTED_FLIGHTS_TABLE = "corrected_flights"
_STREAMING_JOBS = {
    "load_flight_files": loading.FlightLoader,
    "top_airports": leaderboards.AirportLeaderboard,
    "origin_carrier_rankings": leaderboards.OriginCarrierRankings,
    "weekly_carrier_leaders": leaderboards.WeeklyCarrierLeaders,
    "route_carrier_means": totals.RouteCarrierMeans,
    "hourly_departures": totals.HourlyDepartures,
    "itineraries": itineraries.Itineraries,
    "delay_bursts": bursts.DelayBursts,
    "distinct_flights": once.DistinctFlights,
    "trip_lookups": once.TripLookups,
}

_SessionFactory = Callable[[], SparkSession]


def _cmd_run(session: _SessionFactory, args: argparse.Namespace) -> None:
    """Run standard jobs on raw flight files; the same command resumes a stopped run."""
    remote = RemoteStore(args.host, args.keyspace) if args.host else None
    ties = args.ties or ("collapse" if args.legacy else "break")
    options = JobOptions(args.n, ties, args.on_malformed, args.header, args.legacy)
    failed_jobs = run_jobs(
        session(), args.jobs, args.input, OutputTarget(args.output, remote), options
    )
    if failed_jobs:
        raise RuntimeError(f"failed jobs: {', '.join(failed_jobs)}")


def _load(session: _SessionFactory, args: argparse.Namespace) -> None:
    """Load raw flight files into a typed Parquet table."""
    load_flight_lines(read_lines(session(), args.input, args.header), args.output)


def _cmd_merge_counts(session: _SessionFactory, args: argparse.Namespace) -> None:
    """Add new flights to the airport counts that an earlier run saved."""
    flights = read_parquet(session(), args.flights, "flights")
    merge_airport_counts(read_lines(session(), args.saved), flights, args.output)


def _cmd_correct(session: _SessionFactory, args: argparse.Namespace) -> None:
    """Upsert a feed of corrections into a keyed flight table."""
    table = open_flight_table(session(), args.table)
    if table.last_label() is None:
        if not args.flights:
            raise ValueError(
                f"{args.table} holds no table yet; give --flights to create it"
            )
        create_flight_table(
            read_parquet(session(), args.flights, "flights"), args.table
        )
    apply_corrections(
        table, read_parquet(session(), args.corrections, "flight_corrections")
    )


def _cmd_refresh_rankings(session: _SessionFactory, args: argparse.Namespace) -> None:
    """Add closed quarters to the saved route rankings; those applied before are skipped."""
    flights = read_parquet(session(), args.flights, "flights")
    RouteRankingStore(session(), args.state).apply_quarters(flights, args.quarters)


def _cmd_import(session: _SessionFactory, args: argparse.Namespace) -> None:
    """Make a plain Parquet table the content of a serving table."""
    table = _SERVING_TABLES[args.name].open(session(), args.served)
    table.replace(table.spark.read.parquet(args.input))


def _cmd_export(session: _SessionFactory, args: argparse.Namespace) -> None:
    """Write the current rows of a serving table, or of the corrected flights, as plain files."""
    if args.name == _CORRECTED_FLIGHTS_TABLE:
        table = open_flight_table(session(), args.served)
    else:
        table = _SERVING_TABLES[args.name].open(session(), args.served)
    if table.last_label() is None:
        raise ValueError(f"{table.path} holds no table")
    table.read().write.format(args.format).save(args.output)


def _cmd_remote_schema(session: _SessionFactory, args: argparse.Namespace) -> None:
    """Print the CQL that creates the four serving tables in a database."""
    for table in _SERVING_TABLES.values():
        print(f"{build_create_table_cql(table, args.keyspace)};")


def _cmd_list(session: _SessionFactory, args: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, plan in discover_plans().items():
        print(f"{name:<33}{plan.summary}")


def _cmd_query(session: _SessionFactory, args: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of stored tables."""
    plan = discover_plans().get(args.name)
    if plan is None:
        raise ValueError(
            f"there is no query {args.name!r}; the list command names them all"
        )
    result = plan.run(session(), args.tables)
    if args.output:
        result.write.format(args.format).save(args.output)
    else:
        result.show(truncate=False)


def _cmd_stream(session: _SessionFactory, args: argparse.Namespace) -> None:
    """Run a streaming job on the files that arrive in a folder."""
    spark = session()
    job_cls = _STREAMING_JOBS[args.name]
    if job_cls is not once.TripLookups:
        job = job_cls(spark, args.output)
    elif args.served:
        job = job_cls(spark, args.output, ITINERARIES.open(spark, args.served).read())
    else:
        raise ValueError("trip_lookups needs --served")
    if job.source == "flight_lines":
        stream = stream_lines(spark, args.inbox, args.files_per_batch)
    else:
        stream = stream_parquet(spark, args.inbox, job.source, args.files_per_batch)
    job.start(stream, args.interval).awaitTermination()
    if args.export:
        job.result().write.parquet(args.export)


class _ArgumentParser(argparse.ArgumentParser):
    def error(self, message: str) -> NoReturn:
        """Exit with status 1 on usage errors, as for any other failure, instead of argparse's 2."""
        self.print_usage(sys.stderr)
        self.exit(1, f"{self.prog}: error: {message}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = _ArgumentParser(prog="flightlens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        return subparser.add_argument

    input_kwargs = {
        "nargs": "+",
        "required": True,
        "help": "files, folders or glob patterns",
    }
    header_kwargs = {"action": "store_true", "help": "skip the first line of each file"}
    served_kwargs = {"help": "the output folder of the run command"}
    format_kwargs = {"choices": ["parquet", "orc", "json", "csv"], "default": "parquet"}

    add_arg = add_command("run", _cmd_run)
    add_arg("--input", **input_kwargs)
    add_arg("--header", **header_kwargs)
    add_arg("--output", required=True, help="the folder for reports and serving tables")
    add_arg(
        "--jobs", nargs="+", choices=list(JOBS), default=list(JOBS), help="default: all"
    )
    add_arg("-n", type=int, help="the length of the rankings, in place of 1000 and 10")
    add_arg(
        "--ties",
        choices=get_args(TiePolicy),
        help="default: break, or collapse with --legacy",
    )
    add_arg(
        "--legacy", action="store_true", help="reproduce the quirks of earlier reports"
    )
    add_arg(
        "--on-malformed", choices=get_args(OnMalformed), default=JobOptions.on_malformed
    )
    add_arg(
        "--host", help="send the serving tables to this database instead of the folder"
    )
    add_arg("--keyspace", default=DEFAULT_KEYSPACE)

    add_arg = add_command("load", _load)
    add_arg("--input", **input_kwargs)
    add_arg("--header", **header_kwargs)
    add_arg(
        "--output",
        required=True,
        help="a new folder, which gets flights/ and quarantine/",
    )

    add_arg = add_command("merge-counts", _cmd_merge_counts)
    add_arg(
        "--saved",
        required=True,
        help="airport<TAB>movements text, such as an earlier totals/",
    )
    add_arg("--flights", required=True, help="the new flights, as Parquet")
    add_arg(
        "--output", required=True, help="a new folder, which gets totals/ and rejected/"
    )

    add_arg = add_command("correct", _cmd_correct)
    add_arg("--table", required=True, help="the folder of the keyed flight table")
    add_arg("--corrections", required=True, help="the feed, as Parquet")
    add_arg(
        "--flights",
        help="Parquet flights to create the table from, if it does not exist",
    )

    add_arg = add_command("refresh-rankings", _cmd_refresh_rankings)
    add_arg("--flights", required=True, help="the flights, as Parquet")
    add_arg("--state", required=True, help="the folder of saved totals and rankings")
    add_arg(
        "--quarters",
        nargs="+",
        required=True,
        type=date.fromisoformat,
        help="first days",
    )

    add_arg = add_command("import", _cmd_import)
    add_arg("name", choices=list(_SERVING_TABLES))
    add_arg("--input", required=True)
    add_arg("--served", required=True, **served_kwargs)

    add_arg = add_command("export", _cmd_export)
    add_arg("name", choices=[*_SERVING_TABLES, _CORRECTED_FLIGHTS_TABLE])
    add_arg(
        "--served",
        "--table",
        required=True,
        help="the --output of run, or --table of correct",
    )
    add_arg("--output", required=True, help="a new folder")
    add_arg("--format", **format_kwargs)

    add_arg = add_command("remote-schema", _cmd_remote_schema)
    add_arg("--keyspace", default=DEFAULT_KEYSPACE)

    add_command("list", _cmd_list)

    add_arg = add_command("query", _cmd_query)
    add_arg("name")
    add_arg(
        "--tables",
        required=True,
        help="the folder that holds flights.parquet and the rest",
    )
    add_arg(
        "--output",
        help="a new folder for the result; without it, the first rows are shown",
    )
    add_arg("--format", **format_kwargs)

    add_arg = add_command("stream", _cmd_stream)
    add_arg("name", choices=list(_STREAMING_JOBS))
    add_arg(
        "--inbox", required=True, help="receives Parquet files, or text for the loader"
    )
    add_arg(
        "--output", required=True, help="the folder for the job's results and progress"
    )
    add_arg(
        "--interval",
        help='such as "1 minute"; without it, the job catches up and stops',
    )
    add_arg(
        "--files-per-batch",
        type=int,
        default=1000,
        help="bounds the batches of a backlog",
    )
    add_arg(
        "--export", help="a new folder for the result as plain Parquet, once caught up"
    )
    add_arg("--served", **served_kwargs)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit status, reusing the ``spark`` session if provided."""
    args = _build_parser().parse_args(argv)
    try:
        args.action(lambda: spark or build_session(), args)
    except Exception:
        log.exception("the command failed")
        return 1
    return 0
