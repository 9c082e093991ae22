"""The seven standard jobs, which build three text reports and four serving tables from raw flights."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, desc

from flightlens.analytics import delays, itineraries, punctuality, traffic
from flightlens.analytics.quality import REQUIRED_FIELDS
from flightlens.operators.malformed import OnMalformed
from flightlens.operators.ranking import (
    TiePolicy,
    row_number_in_group,
    require_positive,
)
from flightlens.sinks import serving, text
from flightlens.sinks.remote import RemoteStore
from flightlens.sources.key_value import read_report
from flightlens.storage import folders


@dataclass(frozen=True)
class JobOptions:
    """Options shared by all jobs in a run.

    ``n`` overrides the top-N limit of every ranking. By default, malformed lines are counted under
    ``error``. ``header`` skips the first line of each file. ``legacy`` enables the legacy line
    parsing and Pareto report labels; with ``ties="collapse"`` it reproduces the legacy results.
    """

    n: int | None = None
    ties: TiePolicy = "break"
    on_malformed: OnMalformed = "bucket"
    header: bool = False
    legacy: bool = False

    def __post_init__(self) -> None:
        if self.n is not None:
            require_positive(self.n)


@dataclass(frozen=True)
class OutputTarget:
    """Output location. Results go under ``folder``, but serving tables go to ``remote`` if set."""

    folder: str
    remote: RemoteStore | None = None


JobTransform = Callable[[DataFrame, JobOptions], DataFrame]


@dataclass(frozen=True)
class ReportJob:
    """A job that writes a single sorted text file to a new directory named after the job."""

    name: str
    fields: Sequence[str]
    compute: JobTransform

    def check(self, spark: SparkSession, target: OutputTarget) -> None:
        """Fail fast if the report directory already exists."""
        folders.require_path_absent(spark, self._path(target))

    def run(
        self,
        flights: DataFrame,
        target: OutputTarget,
        options: JobOptions,
        label: str = "",
    ) -> None:
        """Write the report, failing if its directory already exists."""
        text.write_report(self.compute(flights, options), self._path(target), label)

    def is_done(self, spark: SparkSession, target: OutputTarget, label: str) -> bool:
        """Return whether the run with this label has completed the job."""
        return text.has_label(spark, self._path(target), label)

    def read(self, spark: SparkSession, target: OutputTarget) -> DataFrame:
        """Read the report as a DataFrame with position, key and value columns."""
        return read_report(spark, self._path(target))

    def _path(self, target: OutputTarget) -> str:
        return f"{target.folder}/{self.name}"


@dataclass(frozen=True)
class ServingJob:
    """A job that upserts into a serving table, leaving rows with other keys unchanged."""

    name: str
    fields: Sequence[str]
    compute: JobTransform
    table: serving.ServingTable

    def check(self, spark: SparkSession, target: OutputTarget) -> None:
        """Fail fast if the remote table cannot accept the results."""
        if target.remote:
            target.remote.check(self.table)

    def run(
        self,
        flights: DataFrame,
        target: OutputTarget,
        options: JobOptions,
        label: str = "",
    ) -> None:
        """Upsert the results. This operation is idempotent."""
        spark = flights.sparkSession
        result_df = self.compute(flights, options)
        if target.remote:
            self._record(spark, target, f"started-{label}")
            target.remote.publish(result_df, self.table)
            self._record(spark, target, f"finished-{label}")
        else:
            self.table.open(spark, target.folder).upsert(result_df, label=label)

    def is_done(self, spark: SparkSession, target: OutputTarget, label: str) -> bool:
        """Return whether the run with this label completed the job and is the latest writer."""
        if target.remote:
            return self._last_event(spark, target)[1] == f"finished-{label}"
        return self.table.open(spark, target.folder).last_label() == label

    def read(self, spark: SparkSession, target: OutputTarget) -> DataFrame:
        """Read the full serving table from the target directory."""
        return self.table.open(spark, target.folder).read()

    def _last_event(self, spark: SparkSession, target: OutputTarget) -> tuple[int, str]:
        """Return the sequence number and name of the latest event in the remote publish log."""
        entries = folders.list_child_names(
            spark, f"{target.folder}/_published/{self.name}"
        )
        seq_num, _, event = max(entries, default="0").partition("-")
        return int(seq_num), event

    def _record(self, spark: SparkSession, target: OutputTarget, event: str) -> None:
        seq_num = self._last_event(spark, target)[0] + 1
        folders.touch(
            spark, f"{target.folder}/_published/{self.name}/{seq_num:010d}-{event}"
        )


def _to_report_rows(ranking: DataFrame, key_col: str, value_col: str) -> DataFrame:
    position = row_number_in_group([], [desc("rank")]).alias("position")
    return ranking.select(
        position, col(key_col).alias("key"), col(value_col).alias("value")
    )


def _build_top_airports(flights: DataFrame, options: JobOptions) -> DataFrame:
    ranking = traffic.top_airports(
        flights, options.n or 1000, options.ties, options.on_malformed
    )
    return _to_report_rows(ranking, "airport", "movements")


def _build_pareto_report(flights: DataFrame, options: JobOptions) -> DataFrame:
    summary = traffic.airport_pareto(
        flights, ties=options.ties, on_malformed=options.on_malformed
    )
    lines = traffic.format_pareto_report(
        summary, swapped_labels=options.legacy, value_type="string"
    )
    return lines.toDF("position", "key", "value")


def _build_top_ontime_carriers(flights: DataFrame, options: JobOptions) -> DataFrame:
    ranking = punctuality.top_ontime_carriers(
        flights, options.n or 10, options.ties, options.on_malformed
    )
    return _to_report_rows(ranking, "carrier", "ontime_flights")


def _build_origin_carriers(flights: DataFrame, options: JobOptions) -> DataFrame:
    ranking = punctuality.top_carriers_by_origin(
        flights, options.n or 10, options.ties, options.on_malformed
    )
    return serving.to_origin_carrier_rows(ranking)


def _build_origin_destinations(flights: DataFrame, options: JobOptions) -> DataFrame:
    ranking = punctuality.top_destinations_by_origin(
        flights, options.n or 10, options.ties, options.on_malformed
    )
    return serving.to_origin_destination_rows(ranking)


def _build_route_carriers(flights: DataFrame, options: JobOptions) -> DataFrame:
    ranking = delays.route_carriers_by_delay(
        flights, options.n or 10, ties=options.ties
    )
    return serving.to_route_carrier_rows(ranking)


def _build_itineraries(flights: DataFrame, options: JobOptions) -> DataFrame:
    """Build one itinerary per key, regardless of ``n``.

    Flights with ``/`` in an airport code are excluded because they would make keys ambiguous.
    """
    valid_flights = flights.filter(
        ~concat("origin", "dest").contains(serving.TRIP_KEY_SEPARATOR)
    )
    return serving.to_itinerary_rows(
        itineraries.best_two_leg_itineraries(valid_flights, ties=options.ties)
    )


TOP_AIRPORTS = ReportJob(
    "top_airports", REQUIRED_FIELDS["traffic"], _build_top_airports
)
PARETO_REPORT = ReportJob(
    "airport_pareto_report", REQUIRED_FIELDS["traffic"], _build_pareto_report
)
TOP_CARRIERS = ReportJob(
    "top_ontime_carriers", REQUIRED_FIELDS["carriers"], _build_top_ontime_carriers
)
SERVE_ORIGIN_CARRIERS = ServingJob(
    "serve_origin_carriers",
    REQUIRED_FIELDS["origin_carriers"],
    _build_origin_carriers,
    serving.ORIGIN_CARRIERS,
)
SERVE_ORIGIN_DESTINATIONS = ServingJob(
    "serve_origin_destinations",
    REQUIRED_FIELDS["origin_destinations"],
    _build_origin_destinations,
    serving.ORIGIN_DESTINATIONS,
)
SERVE_ROUTE_CARRIERS = ServingJob(
    "serve_route_carriers",
    REQUIRED_FIELDS["route_carriers"],
    _build_route_carriers,
    serving.ROUTE_CARRIERS,
)
SERVE_ITINERARIES = ServingJob(
    "serve_itineraries",
    REQUIRED_FIELDS["itineraries"],
    _build_itineraries,
    serving.ITINERARIES,
)

REPORT_JOBS = (TOP_AIRPORTS, PARETO_REPORT, TOP_CARRIERS)
SERVING_JOBS = (
    SERVE_ORIGIN_CARRIERS,
    SERVE_ORIGIN_DESTINATIONS,
    SERVE_ROUTE_CARRIERS,
    SERVE_ITINERARIES,
)
JOBS = {job.name: job for job in (*REPORT_JOBS, *SERVING_JOBS)}
