"""Simple linear regressions, each computed in a single aggregation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    ln,
    regr_sxx,
    regr_sxy,
    regr_syy,
    try_divide,
    when,
)

from flightlens.analytics.traffic import airport_traffic
from flightlens.functions.predicates import all_not_null
from flightlens.operators.ranking import add_row_numbers


def linear_fit_aggregates(y: Column, x: Column) -> list[Column]:
    """Return aggregate expressions for the least-squares ``slope``, ``intercept`` and ``r_squared``.

    All are null if ``x`` is constant, and ``r_squared`` is null if ``y`` is. Constant columns are
    detected by comparing min and max, since a floating-point variance may not be exactly zero.
    """
    x_varies = F.min(x) < F.max(x)
    y_varies = F.min(y) < F.max(y)
    sxy = when(y_varies, regr_sxy(y, x)).otherwise(0.0)
    slope = when(x_varies, try_divide(sxy, regr_sxx(y, x)))
    return [
        slope.alias("slope"),
        (avg(y) - slope * avg(x)).alias("intercept"),
        when(y_varies, try_divide(slope * sxy, regr_syy(y, x))).alias("r_squared"),
    ]


def fit_traffic_power_law(flights: DataFrame) -> DataFrame:
    """Regress ``ln(movements)`` on ``ln(rank)`` over all airports and return the fit as one row."""
    ranked = add_row_numbers(
        airport_traffic(flights), [desc("movements"), "airport"], "rank"
    )
    return ranked.agg(
        count("*").alias("airports"),
        *linear_fit_aggregates(ln("movements"), ln("rank")),
    )


def carrier_delay_regression(flights: DataFrame) -> DataFrame:
    """Regress arrival delay on departure delay per carrier; the slope is the share that persists."""
    return (
        flights.filter(all_not_null("carrier", "dep_delay", "leg_delay"))
        .groupBy("carrier")
        .agg(
            count("*").alias("flights"),
            *linear_fit_aggregates(col("leg_delay"), col("dep_delay")),
        )
    )
