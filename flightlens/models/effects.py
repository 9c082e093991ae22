"""Estimate the separate effects of carriers and airports on arrival delay.

The model is a ridge regression with one coefficient per carrier, origin and destination. Flights
are aggregated into sparse normal equations, because Spark ML's own solver builds dense ones and
is limited to 4096 coefficients. The system is solved by the conjugate gradient method: on the
driver with NumPy if its measured size is small, and otherwise on the cluster with DataFrames.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, zeroifnull

from flightlens.analytics.delays import ROUTE_CARRIER_KEYS, route_carrier_totals
from flightlens.operators.joins import SizedTable, checkpoint_with_size
from flightlens.operators.ranking import add_row_numbers
from flightlens.storage.workspace import checkpoint

_RESIDUAL_TOLERANCE = 1e-14


def _build_cooccurrence_matrix(
    route_totals: DataFrame, levels: SizedTable
) -> SizedTable:
    """Build the off-diagonal normal equation entries: ``flights`` per pair of factor levels."""
    for factor in ROUTE_CARRIER_KEYS:
        indexes = levels.join_side.filter(col("factor") == factor).select(
            "code", "index"
        )
        route_totals = route_totals.join(
            indexes.toDF(factor, f"{factor}_index"), factor
        )
    entries = [
        struct(col(f"{a}_index").alias("equation"), col(f"{b}_index").alias("index"))
        for a, b in permutations(ROUTE_CARRIER_KEYS, 2)
    ]
    grouped = route_totals.select(inline(array(*entries)), "flights").groupBy(
        "equation", "index"
    )
    return checkpoint_with_size(grouped.agg(F.sum("flights").alias("flights")))


def _solve_locally(equations: DataFrame, matrix: DataFrame) -> DataFrame:
    """Solve for each ``index``'s ``effect`` on the driver by preconditioned conjugate gradient.

    ``equations`` holds the ``diagonal`` and the right-hand side (``target``); ``matrix`` holds the
    off-diagonal entries.
    """
    _, diagonal, residual = (
        c.to_numpy() for c in equations.toArrow().sort_by("index").columns
    )
    row_indices, col_indices, flights = (
        column.to_numpy() for column in matrix.toArrow().columns
    )
    effect = np.zeros(len(diagonal))
    direction = residual / diagonal
    error = initial_error = residual @ direction
    while error > _RESIDUAL_TOLERANCE**2 * initial_error:
        off_diagonal_terms = np.bincount(
            row_indices, flights * direction[col_indices], len(diagonal)
        )
        matvec = diagonal * direction + off_diagonal_terms
        step_size = error / (direction @ matvec)
        effect = effect + step_size * direction
        residual = residual - step_size * matvec
        error, prev_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / prev_error * direction
    solution = pa.table({"index": np.arange(len(effect)), "effect": effect})
    return matrix.sparkSession.createDataFrame(solution)


def _solve_distributed(equations: DataFrame, matrix: DataFrame) -> DataFrame:
    """Solve like :func:`_solve_locally` with vectors as columns, collecting only inner products."""
    diagonal, direction, residual, matvec = map(
        col, ("diagonal", "direction", "residual", "change")
    )
    state = equations.withColumnRenamed("target", "residual").withColumns(
        {"effect": lit(0.0), "direction": residual / diagonal}
    )
    weighted_error = zeroifnull(F.sum(residual * residual / diagonal))
    error = initial_error = state.agg(weighted_error).first()[0]
    while error > _RESIDUAL_TOLERANCE**2 * initial_error:
        off_diagonal_terms = matrix.join(
            state.select("index", "direction"), "index"
        ).select(
            col("equation").alias("index"), (col("flights") * direction).alias("change")
        )
        passthrough_aggs = [
            F.max(name).alias(name) for name in state.drop("index").columns
        ]
        state = checkpoint(
            state.withColumn("change", diagonal * direction)
            .unionByName(off_diagonal_terms, allowMissingColumns=True)
            .groupBy("index")
            .agg(*passthrough_aggs, F.sum(matvec).alias("change"))
        )
        step_size = error / state.agg(F.sum(direction * matvec)).first()[0]
        state = state.withColumns(
            {
                "effect": col("effect") + step_size * direction,
                "residual": residual - step_size * matvec,
            }
        ).drop("change")
        error, prev_error = state.agg(weighted_error).first()[0], error
        state = state.withColumn(
            "direction", residual / diagonal + error / prev_error * direction
        )
    return state.select("index", "effect")


def estimate_delay_effects(flights: DataFrame, penalty: float = 100.0) -> DataFrame:
    """Return the flight count and ``adjusted_delay`` per ``factor`` and ``code``.

    The adjusted delay is the overall mean arrival delay plus the code's effect. ``penalty`` is the
    L2 regularization strength, which shrinks codes with few flights towards the mean.
    """
    if penalty <= 0:
        raise ValueError("the effects are unique only with a positive penalty")
    route_totals = checkpoint(route_carrier_totals(flights))
    level_totals = (
        route_totals.unpivot(
            ["flights", "delay_minutes"], list(ROUTE_CARRIER_KEYS), "factor", "code"
        )
        .groupBy("factor", "code")
        .agg(F.sum("flights").alias("flights"), F.sum("delay_minutes").alias("minutes"))
    )
    indexed = add_row_numbers(level_totals, ["factor", "code"], "index")
    levels = checkpoint_with_size(indexed.withColumn("index", col("index") - 1))
    mean_delay = levels.df.agg(zeroifnull(F.sum("minutes") / F.sum("flights"))).first()[
        0
    ]
    equations = levels.df.select(
        "index",
        (col("flights") + float(penalty)).alias("diagonal"),
        (col("minutes") - mean_delay * col("flights")).alias("target"),
    )
    matrix = _build_cooccurrence_matrix(route_totals, levels)
    solve = _solve_locally if matrix.is_small else _solve_distributed
    return levels.df.join(solve(equations, matrix.df), "index").select(
        "factor",
        "code",
        "flights",
        (mean_delay + col("effect")).alias("adjusted_delay"),
    )
