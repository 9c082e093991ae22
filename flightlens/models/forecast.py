"""Forecast daily departures per airport.

Most airports have too few flights for a reliable estimate of their own. The forecast therefore
scales the network's recent level and weekly seasonality by each airport's long-run traffic share,
then applies airport-level trend and seasonality factors, shrunk toward 1 when data is sparse.
Last week's residual is carried forward, decayed by the estimated week-to-week autocorrelation.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    date_add,
    datediff,
    explode,
    floor,
    lit,
    posexplode,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from flightlens.functions.numbers import smoothed_ratio
from flightlens.functions.predicates import all_not_null
from flightlens.storage.workspace import checkpoint

# The traffic level changes from week to week, while the weekday pattern changes with the season.
_LEVEL_HALF_LIFE_DAYS = 7
_SEASONALITY_HALF_LIFE_DAYS = 21
_PRIOR_DEPARTURES = 200.0


def _decayed_departures(start: date, half_life_days: int) -> Column:
    """Return daily departures, exponentially decayed by their age in days as of ``start``."""
    age_days = datediff(lit(start), "flight_date")
    return col("departures") * F.pow(0.5, age_days / half_life_days)


def _sum_by_weekday(value: Column) -> Column:
    """Aggregate ``value`` into an array of seven weekday sums, starting with Monday."""
    weekday = F.weekday("flight_date")
    return array(*[F.sum(when(weekday == day, value).otherwise(0)) for day in range(7)])


def _forecast_network_departures(network_stats: Row, start: date) -> list[float]:
    """Return expected network departures per weekday, counting days without flights as zero."""
    ages = np.arange(1, (start - network_stats.first).days + 1)
    weekdays = (start.weekday() - ages) % 7
    weekday_weights = np.bincount(
        weekdays, 0.5 ** (ages / _SEASONALITY_HALF_LIFE_DAYS), minlength=7
    )
    baseline = np.full(7, sum(network_stats.rhythm) / weekday_weights.sum())
    np.divide(
        network_stats.rhythm, weekday_weights, out=baseline, where=weekday_weights > 0
    )
    expected_recent = baseline[weekdays] @ 0.5 ** (ages / _LEVEL_HALF_LIFE_DAYS)
    return (baseline * (network_stats.recent + 1) / (expected_recent + 1)).tolist()


def _compute_weekday_baseline(history: DataFrame, start: date) -> DataFrame:
    """Return baseline departures (``usual``) per origin and ``weekday`` as of ``start``."""
    aggregates = [
        F.sum("departures").alias("total"),
        F.sum(_decayed_departures(start, _LEVEL_HALF_LIFE_DAYS)).alias("recent"),
        _sum_by_weekday(col("departures")).alias("per_weekday"),
    ]
    decayed_sums = _sum_by_weekday(
        _decayed_departures(start, _SEASONALITY_HALF_LIFE_DAYS)
    ).alias("rhythm")
    network_stats = history.agg(
        *aggregates, decayed_sums, F.min("flight_date").alias("first")
    ).first()

    weekday = col("weekday")
    share = col("total") / network_stats.total
    trend = smoothed_ratio(
        col("recent"), share * network_stats.recent, _PRIOR_DEPARTURES
    )
    expected_on_weekday = share * lit(network_stats.per_weekday)[weekday]
    seasonality = smoothed_ratio(
        col("on_weekday"), expected_on_weekday, _PRIOR_DEPARTURES
    )
    baseline = (
        lit(_forecast_network_departures(network_stats, start))[weekday]
        * share
        * trend
        * seasonality
    )
    return (
        history.groupBy("origin")
        .agg(*aggregates)
        .select("*", posexplode("per_weekday").alias("weekday", "on_weekday"))
        .select("origin", "weekday", baseline.alias("usual"))
    )


def _add_recent_residuals(
    baseline: DataFrame, history: DataFrame, start: date
) -> DataFrame:
    """Add the residuals against the baseline at lags of one week (``last``) and two (``before``)."""
    weeks_ago = ceil(datediff(lit(start), "flight_date") / 7)
    lags = {"last": 1, "before": 2}
    actuals = history.groupBy("origin", F.weekday("flight_date").alias("weekday")).agg(
        *[
            F.sum(when(weeks_ago == lag, col("departures"))).alias(name)
            for name, lag in lags.items()
        ]
    )
    residuals = {name: zeroifnull(name) - col("usual") for name in lags}
    return baseline.join(
        actuals.hint("merge"), ["origin", "weekday"], "left"
    ).withColumns(residuals)


def forecast_departures(flights: DataFrame, start: date, days: int = 28) -> DataFrame:
    """Return the ``forecast`` and actual ``departures`` per origin for ``days`` days from ``start``.

    The model is fit only on flights before ``start``; origins with no such flights are omitted.
    """
    daily_counts = checkpoint(
        flights.filter(all_not_null("origin", "flight_date"))
        .groupBy("origin", "flight_date")
        .agg(count("*").alias("departures"))
    )
    is_past = col("flight_date") < start
    history = daily_counts.filter(is_past)
    actuals = daily_counts.filter(~is_past)
    if history.isEmpty():
        return history.withColumn("forecast", lit(0.0))
    baseline = checkpoint(
        _add_recent_residuals(_compute_weekday_baseline(history, start), history, start)
    )

    ar_coefficient = try_divide(
        F.sum(col("last") * col("before")), F.sum(F.pow("before", 2))
    )
    persistence = min(max(baseline.agg(ar_coefficient).first()[0] or 0.0, 0.0), 1.0)
    weeks_ahead = floor(col("day") / 7) + 1
    return (
        baseline.withColumn("day", explode(sequence(lit(0), lit(days - 1))))
        .withColumn("flight_date", date_add(lit(start), "day"))
        .filter(F.weekday("flight_date") == col("weekday"))
        .withColumn(
            "forecast", col("usual") + F.pow(persistence, weeks_ahead) * col("last")
        )
        .join(actuals.hint("merge"), ["origin", "flight_date"], "left")
        .select(
            "origin",
            "flight_date",
            zeroifnull("departures").alias("departures"),
            "forecast",
        )
    )
