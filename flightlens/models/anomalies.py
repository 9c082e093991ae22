"""Anomaly detection for daily airport traffic, delays and cancellations.

Each measure is a count. Its baseline is the network-wide rate for that weekday and month, scaled
by the airport's own level and its weekly and monthly seasonality. A day's score is its distance
from the baseline in standard deviations, computed from deviance residuals so that it stays
comparable for the low counts at small airports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    ln,
    median,
    month,
    sequence,
    signum,
    sqrt,
    struct,
    weekday,
    when,
)

from flightlens.functions.numbers import smoothed_ratio
from flightlens.functions.predicates import is_cancelled, all_not_null
from flightlens.storage.workspace import checkpoint

_LATE_THRESHOLD_MINUTES = 15
_PRIOR_EVENTS = 30.0
_SERIES_KEYS = ("airport", "measure")
# Outliers are capped at this many standard deviations so that they do not distort an airport's
# baseline.
_OUTLIER_THRESHOLD = 3.0


def _daily_counts(flights: DataFrame) -> DataFrame:
    """Return the ``observed`` count and its ``exposure`` per airport, date and ``measure``.

    Days with no departures are zero-filled so that closures can be detected.
    """
    daily = (
        flights.filter(all_not_null("origin", "flight_date"))
        .groupBy(col("origin").alias("airport"), col("flight_date").alias("flown_on"))
        .agg(
            count("*").alias("departures"),
            count_if(col("dep_delay") >= _LATE_THRESHOLD_MINUTES).alias(
                "late_departures"
            ),
            count_if(is_cancelled()).alias("cancellations"),
        )
    )
    next_flight_date = lead("flown_on").over(
        Window.partitionBy("airport").orderBy("flown_on")
    )
    date_ranges = daily.withColumn(
        "until", coalesce(date_sub(next_flight_date, 1), "flown_on")
    )
    has_flights = (col("flight_date") == col("flown_on")).cast("int")
    measures = [
        struct(
            lit(name).alias("measure"),
            (has_flights * col(name)).alias("observed"),
            (lit(1) if name == "departures" else has_flights * col("departures")).alias(
                "exposure"
            ),
        )
        for name in ("departures", "late_departures", "cancellations")
    ]
    return (
        checkpoint(date_ranges)
        .withColumn("flight_date", explode(sequence("flown_on", "until")))
        .select("airport", "flight_date", inline(array(*measures)))
        .filter(col("exposure") > 0)
        .withColumns({"weekday": weekday("flight_date"), "month": month("flight_date")})
    )


def _deviance(observed: Column, expected: Column) -> Column:
    log_term = when(observed > 0, observed * ln(observed / expected)).otherwise(0.0)
    return 2 * F.abs(log_term - observed + expected)


def _deviance_residual(observed: Column, expected: Column) -> Column:
    """Return the deviance residual: Poisson for departures, binomial for the other measures."""
    exposure = col("exposure")
    complement_deviance = _deviance(
        exposure - observed, greatest(exposure - expected, 0.01 * exposure)
    )
    binomial_term = when(col("measure") == "departures", 0.0).otherwise(
        complement_deviance
    )
    return signum(observed - expected) * sqrt(
        _deviance(observed, expected) + binomial_term
    )


def _add_network_baseline(counts: DataFrame) -> DataFrame:
    """Add ``expected``, the exposure times the network-wide rate for the weekday and month.

    The rate for each weekday within a month is the median of its daily rates.
    """
    group_keys = ["measure", "weekday", "month"]
    robust_total = median(col("observed") / col("exposure")) * F.sum("exposure")
    totals = (
        counts.groupBy(*group_keys, "flight_date")
        .agg(*(F.sum(name).alias(name) for name in ("observed", "exposure")))
        .groupBy(*group_keys)
        .agg(robust_total.alias("observed"), F.sum("exposure").alias("exposure"))
    )

    def rate(*keys: str) -> Column:
        window = Window.partitionBy("measure", *keys)
        return (F.sum("observed").over(window) + 0.5) / F.sum("exposure").over(window)

    rates = totals.select(
        *group_keys, (rate("weekday") * rate("month") / rate()).alias("rate")
    )
    # Safe to broadcast: at most 3 measures x 7 weekdays x 12 months.
    with_rates = counts.join(broadcast(rates), group_keys)
    return with_rates.withColumn("expected", col("exposure") * col("rate"))


def _rescale_expected(
    counts: DataFrame, observed: Column, *keys: str, prior: float
) -> DataFrame:
    """Scale ``expected`` by the smoothed leave-one-out ratio of ``observed`` to ``expected``.

    The ratio is computed per airport, measure and ``keys``.
    """
    window = Window.partitionBy(*_SERIES_KEYS, *keys)
    expected = col("expected")
    leave_one_out_sums = (
        F.sum(value).over(window) - value for value in (observed, expected)
    )
    return counts.withColumn(
        "expected", expected * smoothed_ratio(*leave_one_out_sums, prior)
    )


def detect_airport_anomalies(
    flights: DataFrame, threshold: float = 4.0, min_difference: float = 5.0
) -> DataFrame:
    """Return each airport, date and measure whose absolute ``score`` is at least ``threshold``.

    The measures are ``departures``, ``late_departures`` (by 15 minutes or more) and
    ``cancellations``. Each row includes the ``observed`` and ``expected`` counts, which must differ
    by at least ``min_difference`` so that a single flight at a low-traffic airport is not flagged.
    """
    observed = col("observed")
    expected = col("expected")
    raw_score = col("raw_score")
    capped_observed = least(
        observed, expected + _OUTLIER_THRESHOLD * sqrt(expected + 1)
    )
    baseline = _rescale_expected(
        _add_network_baseline(_daily_counts(flights)), observed, prior=1.0
    )
    baseline = _rescale_expected(baseline, capped_observed, prior=1.0)
    baseline = _rescale_expected(
        baseline, capped_observed, "weekday", prior=_PRIOR_EVENTS
    )
    baseline = _rescale_expected(
        baseline, capped_observed, "month", prior=_PRIOR_EVENTS
    )

    capped_square = least(raw_score * raw_score, lit(_OUTLIER_THRESHOLD**2))
    variance = greatest(
        avg(capped_square).over(Window.partitionBy(*_SERIES_KEYS)), lit(1.0)
    )
    return (
        baseline.withColumn("raw_score", _deviance_residual(observed, expected))
        .withColumn("score", raw_score / sqrt(variance))
        .filter(
            (F.abs("score") >= threshold)
            & (F.abs(observed - expected) >= min_difference)
        )
        .select("airport", "flight_date", "measure", "observed", "expected", "score")
    )
