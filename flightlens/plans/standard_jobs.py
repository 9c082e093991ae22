"""End-to-end plans that run the seven standard jobs on text files and read back their output."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, lit

from flightlens import cli
from flightlens.jobs import standard
from flightlens.jobs.runner import compute_run_label
from flightlens.jobs.standard import JobOptions, ReportJob, ServingJob, OutputTarget
from flightlens.plans.shared_sql import (
    LEGACY_LINES_SQL,
    LEGACY_TRAFFIC_SQL,
    LINE_TRAFFIC_SQL,
    PARSED_LINES_SQL,
)
from flightlens.session import REMOTE_HOST_KEY
from flightlens.sinks.remote import DryRunConnection, RemoteStore
from flightlens.sources.archive import temporary_text_files
from flightlens.sources.flight_files import read_flight_files
from flightlens.sources.tables import read_table
from flightlens.storage.workspace import new_scratch_path, spool

_LEGACY_OPTIONS = JobOptions(ties="collapse", legacy=True)


def _create_seeded_target(
    spark: SparkSession, data_dir: str, jobs: Sequence[ServingJob]
) -> OutputTarget:
    """Create an output target seeded with a copy of each job's existing serving table."""
    target = OutputTarget(new_scratch_path(spark, "outputs"))
    for job in jobs:
        job.table.open(spark, target.folder).replace(
            read_table(spark, data_dir, job.table.name)
        )
    return target


def _run_job(
    spark: SparkSession,
    data_dir: str,
    job: ReportJob | ServingJob,
    options: JobOptions = JobOptions(),
) -> DataFrame:
    target = _create_seeded_target(
        spark, data_dir, [job] if isinstance(job, ServingJob) else []
    )
    with temporary_text_files(spark, data_dir, "flight_lines") as input_path:
        job.run(
            read_flight_files(spark, input_path, job.fields, legacy=options.legacy),
            target,
            options,
        )
    return job.read(spark, target)


def _parse_ranking_report(report: DataFrame, key_col: str, count_col: str) -> DataFrame:
    return report.select(
        col("key").alias(key_col),
        col("value").cast("long").alias(count_col),
        "position",
    )


TOP_AIRPORTS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY movements, airport DESC) AS position
FROM (SELECT * FROM {LINE_TRAFFIC_SQL} ORDER BY movements DESC, airport LIMIT 1000)
"""


def top_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the text report of the 1000 busiest airports, in ascending order of traffic."""
    return _parse_ranking_report(
        _run_job(spark, data_dir, standard.TOP_AIRPORTS), "airport", "movements"
    )


AIRPORT_PARETO_REPORT_SQL = f"""
WITH ranked AS (
    SELECT movements, row_number() OVER (ORDER BY movements DESC) <= count(*) OVER () // 5 AS head
    FROM {LINE_TRAFFIC_SQL}
), summary AS (
    SELECT count(*) AS n, sum(movements) AS total, sum(if(head, movements, 0)) AS top FROM ranked
)
SELECT unnest(range(1, 7)) AS line,
       unnest(['Total airports: ', 'Total DEP+ARR count: ', 'sum_top20 count: ',
               'sum_bott80 count: ', 'Top 20% airports share: ',
               'Bottom 80% airports share: ']) AS label,
       unnest([n, total, top, total - top, top / total, (total - top) / total])::DOUBLE AS value
FROM summary WHERE n > 0
"""


def airport_pareto_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the six-line text report on the traffic share of the busiest 20% of airports."""
    return _run_job(spark, data_dir, standard.PARETO_REPORT).select(
        col("position").alias("line"),
        col("key").alias("label"),
        col("value").cast("double"),
    )


TOP_ONTIME_CARRIERS_SQL = f"""
WITH judged AS (
    SELECT *, carrier IS NULL OR dep_delay IS NULL OR arr_delay IS NULL AS bad
    FROM {PARSED_LINES_SQL}
), best AS (
    SELECT if(bad, 'error', carrier) AS carrier, count(*) AS ontime_flights
    FROM judged WHERE bad OR (dep_delay = 0 AND arr_delay = 0)
    GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
)
SELECT *, row_number() OVER (ORDER BY ontime_flights, carrier DESC) AS position FROM best
"""


def top_ontime_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the text report of the top 10 carriers by fully on-time flights, ascending."""
    return _parse_ranking_report(
        _run_job(spark, data_dir, standard.TOP_CARRIERS), "carrier", "ontime_flights"
    )


LEGACY_TOP_AIRPORTS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY movements) AS position
FROM (SELECT max(airport) AS airport, movements FROM {LEGACY_TRAFFIC_SQL}
      GROUP BY movements ORDER BY movements DESC LIMIT 1000)
"""


def legacy_top_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the top airports report with legacy parsing and tie handling."""
    return _parse_ranking_report(
        _run_job(spark, data_dir, standard.TOP_AIRPORTS, _LEGACY_OPTIONS),
        "airport",
        "movements",
    )


LEGACY_TOP_ONTIME_CARRIERS_SQL = f"""
WITH counts AS (
    SELECT if(dep_delay + arr_delay IS NULL, 'error', carrier) AS code, count(*) AS ontime_flights
    FROM {LEGACY_LINES_SQL}
    WHERE dep_delay + arr_delay IS NULL OR (dep_delay = 0 AND arr_delay = 0) GROUP BY code
)
SELECT *, row_number() OVER (ORDER BY ontime_flights) AS position
FROM (SELECT max(code) AS carrier, ontime_flights FROM counts GROUP BY 2 ORDER BY 2 DESC LIMIT 10)
"""


def legacy_top_ontime_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the top on-time carriers report with legacy parsing and tie handling."""
    report = _run_job(spark, data_dir, standard.TOP_CARRIERS, _LEGACY_OPTIONS)
    return _parse_ranking_report(report, "carrier", "ontime_flights")


FRESH_ORIGIN_CARRIERS_SQL = f"""(
    SELECT *, row_number() OVER (PARTITION BY airport ORDER BY fcount DESC, carier) AS rank
    FROM (SELECT if(bad, 'error', origin) AS airport, if(bad, 'error', carrier) AS carier,
                 count(*) AS fcount
          FROM (SELECT *, origin IS NULL OR carrier IS NULL OR dep_delay IS NULL AS bad
                FROM {PARSED_LINES_SQL})
          WHERE bad OR dep_delay = 0 GROUP BY 1, 2)
)"""

SERVE_ORIGIN_CARRIERS_SQL = f"""
SELECT airport, carier, coalesce(fresh.fcount, stored.fcount) AS fcount
FROM (SELECT * FROM {FRESH_ORIGIN_CARRIERS_SQL} WHERE rank <= 10) fresh
FULL JOIN origin_carrier_store stored USING (airport, carier)
"""


def serve_origin_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each origin's top 10 carriers by on-time departures; return the serving table."""
    return _run_job(spark, data_dir, standard.SERVE_ORIGIN_CARRIERS)


FRESH_ORIGIN_DESTINATIONS_SQL = f"""(
    SELECT *, row_number() OVER (PARTITION BY airport ORDER BY fcount DESC, destination) AS rank
    FROM (SELECT if(bad, 'error', origin) AS airport, if(bad, 'error', dest) AS destination,
                 count(*) AS fcount
          FROM (SELECT *, origin IS NULL OR dest IS NULL OR dep_delay IS NULL AS bad
                FROM {PARSED_LINES_SQL})
          WHERE bad OR dep_delay = 0 GROUP BY 1, 2)
)"""

SERVE_ORIGIN_DESTINATIONS_SQL = f"""
SELECT airport, destination, coalesce(fresh.fcount, stored.fcount) AS fcount
FROM (SELECT * FROM {FRESH_ORIGIN_DESTINATIONS_SQL} WHERE rank <= 10) fresh
FULL JOIN origin_destination_store stored USING (airport, destination)
"""


def serve_origin_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each origin's top 10 destinations by on-time departures; return the serving table."""
    return _run_job(spark, data_dir, standard.SERVE_ORIGIN_DESTINATIONS)


FRESH_ROUTE_CARRIERS_SQL = f"""(
    SELECT origin AS airport, dest AS destination, carrier, avg(arr_delay) AS avg_delay,
           row_number() OVER (PARTITION BY origin, dest ORDER BY avg_delay DESC, carrier) AS rank
    FROM {PARSED_LINES_SQL}
    WHERE origin IS NOT NULL AND dest IS NOT NULL AND carrier IS NOT NULL AND arr_delay IS NOT NULL
    GROUP BY origin, dest, carrier
)"""

SERVE_ROUTE_CARRIERS_SQL = f"""
SELECT airport, destination, carrier, coalesce(fresh.avg_delay, stored.avg_delay) AS avg_delay
FROM (SELECT * FROM {FRESH_ROUTE_CARRIERS_SQL} WHERE rank <= 10) fresh
FULL JOIN route_carrier_store stored USING (airport, destination, carrier)
"""


def serve_route_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each route's 10 most delayed carriers; return the serving table."""
    return _run_job(spark, data_dir, standard.SERVE_ROUTE_CARRIERS)


SERVE_ITINERARIES_SQL = f"""
WITH legs AS (
    SELECT * FROM {PARSED_LINES_SQL}
    WHERE leg_delay IS NOT NULL AND origin NOT LIKE '%/%' AND dest NOT LIKE '%/%'
), fresh AS (
    SELECT concat_ws('/', a.origin, a.dest, b.dest, a.flight_date) AS comp, a.origin,
           a.flight_date AS odate, a.dep_time AS otime, a.dest AS connectionport,
           b.flight_date AS ddate, b.dep_time AS dtime, b.dest AS destination, b.leg_delay AS delay
    FROM legs a JOIN legs b ON b.origin = a.dest AND b.flight_date = a.flight_date + 2
    WHERE a.dep_time < '1200' AND b.dep_time >= '1200'
    QUALIFY row_number() OVER (PARTITION BY comp ORDER BY delay, otime, dtime) = 1
)
SELECT * FROM fresh UNION ALL SELECT * FROM itinerary_store ANTI JOIN fresh USING (comp)
"""


def serve_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the best two-day-stopover trip per route and start date; return the serving table."""
    return _run_job(spark, data_dir, standard.SERVE_ITINERARIES)


RUN_FLIGHT_JOBS_SQL = f"""
SELECT *, 0 AS exit_status FROM (
    SELECT 'top_airports' AS job, least(count(*), 3) AS output_rows FROM ({TOP_AIRPORTS_SQL})
    UNION ALL SELECT 'airport_pareto_report', count(*) FROM ({AIRPORT_PARETO_REPORT_SQL})
    UNION ALL SELECT 'top_ontime_carriers', least(count(*), 3) FROM ({TOP_ONTIME_CARRIERS_SQL})
    UNION ALL SELECT 'serve_origin_carriers', count(*) FROM (
        SELECT airport, carier FROM {FRESH_ORIGIN_CARRIERS_SQL} WHERE rank <= 3
        UNION SELECT airport, carier FROM origin_carrier_store)
    UNION ALL SELECT 'serve_origin_destinations', count(*) FROM (
        SELECT airport, destination FROM {FRESH_ORIGIN_DESTINATIONS_SQL} WHERE rank <= 3
        UNION SELECT airport, destination FROM origin_destination_store)
    UNION ALL SELECT 'serve_route_carriers', count(*) FROM (
        SELECT airport, destination, carrier FROM {FRESH_ROUTE_CARRIERS_SQL} WHERE rank <= 3
        UNION SELECT airport, destination, carrier FROM route_carrier_store)
    UNION ALL SELECT 'serve_itineraries', count(*) FROM ({SERVE_ITINERARIES_SQL})
)
"""


def run_flight_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all seven jobs through the CLI with N=3 and return their output row counts.

    The first invocation runs four jobs, and the second resumes with the remaining three. Any job
    that is still incomplete has ``exit_status`` 1 and a null row count.
    """
    target = _create_seeded_target(spark, data_dir, standard.SERVING_JOBS)
    with temporary_text_files(spark, data_dir, "flight_lines") as input_path:
        cli_args = ["run", "--input", input_path, "--output", target.folder, "-n", "3"]
        cli.main([*cli_args, "--jobs", *list(standard.JOBS)[:4]], spark)
        cli.main(cli_args, spark)
        run_label = compute_run_label(spark, [input_path], target, JobOptions(n=3))

    def get_job_status(job: ReportJob | ServingJob) -> DataFrame:
        if job.is_done(spark, target, run_label):
            return job.read(spark, target).agg(lit(job.name), count("*"), lit(0))
        return spark.range(1).select(lit(job.name), lit(None).cast("long"), lit(1))

    job_statuses = reduce(DataFrame.union, map(get_job_status, standard.JOBS.values()))
    return job_statuses.toDF("job", "output_rows", "exit_status")


def publish_to_remote_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four serving jobs' results to the remote database and return the rows sent.

    The host is read from ``spark.flightlens.remoteHost``. If it is unset, this is a dry run:
    rows are bound and validated in the tasks as usual, but are not sent.
    """
    host = spark.conf.get(REMOTE_HOST_KEY, None)
    store = (
        RemoteStore(host) if host else RemoteStore("dry-run", connect=DryRunConnection)
    )

    def publish(job: ServingJob, flights: DataFrame) -> DataFrame:
        journal_path = new_scratch_path(spark, "published")
        store.publish(job.compute(flights, JobOptions()), job.table, journal_path)
        published_rows = spark.read.parquet(journal_path)
        return published_rows.select(
            lit(f"{store.keyspace}.{job.table.remote_name}").alias("remote_table"),
            array(*job.table.keys).alias("row_key"),
            array(*published_rows.drop(*job.table.keys).columns).alias("row_values"),
            lit(not host).alias("dry_run"),
        )

    with (
        temporary_text_files(spark, data_dir, "flight_lines") as input_path,
        spool(read_flight_files(spark, input_path), "typed-flights") as flights,
    ):
        return reduce(
            DataFrame.union, [publish(job, flights) for job in standard.SERVING_JOBS]
        )
