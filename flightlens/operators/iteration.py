"""Iterative DataFrame algorithms.

Every pass is checkpointed, so losing an executor requires recomputing at most one pass.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from flightlens.operators.joins import SizedTable, measure, checkpoint_with_size
from flightlens.storage.workspace import checkpoint

_STEPS_PER_PASS = 8


def iterate_until_converged(
    state: DataFrame, step: Callable[[DataFrame, SizedTable], DataFrame]
) -> DataFrame:
    """Repeat ``step(state, changed_rows)`` until no row of the state is marked ``changed``.

    The initial state is read more than once, so it should be materialized or cheap to recompute.
    """
    while (changed := measure(state.filter("changed"))).rows:
        state = checkpoint(step(state, changed))
    return state.drop("changed")


def _min_residual_weights(gram: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the weights for the Krylov vectors ``r, Wr, ...`` that minimize the residual.

    Also returns the ratio of the new squared residual norm to the old one. ``gram`` holds the
    inner products of the vectors. Adding a vector to the solution subtracts that vector from the
    residual and adds the next one.
    """
    num_steps = len(gram) - 1
    hessenberg = np.eye(num_steps + 1, num_steps) - np.eye(
        num_steps + 1, num_steps, k=-1
    )
    normal_matrix = hessenberg.T @ gram @ hessenberg
    scale = np.sqrt(np.maximum(np.diag(normal_matrix), np.finfo(float).tiny))
    rhs = hessenberg.T @ gram[:, 0]
    weights = (
        np.linalg.lstsq(
            normal_matrix / np.outer(scale, scale), rhs / scale, rcond=1e-14
        )[0]
        / scale
    )
    return weights, 1 - weights @ rhs / gram[0, 0]


def solve_fixed_point(
    nodes: DataFrame, edges: DataFrame, tolerance: float
) -> DataFrame:
    """Solve ``value = 1 + sum(weight * value of source)`` for every ``node``.

    ``edges`` has ``source``, ``target`` and ``weight``; a node's outgoing weights must be positive
    and sum to less than 1. The relative error of every value is then at most ``tolerance``.

    Plain fixed-point iteration needs over a hundred joins to converge. Here each pass propagates
    the residual along the edges eight times and adds the optimal linear combination of those steps
    (restarted GMRES), which needs about a third as many. Only the steps' inner products are
    collected to the driver.
    """
    self_loops = nodes.select(
        "node", col("node").alias("target"), lit(None).alias("weight")
    )
    edges = checkpoint_with_size(
        self_loops.union(edges.select("source", "target", "weight"))
    ).join_side
    step_cols = [f"step{index}" for index in range(_STEPS_PER_PASS + 1)]
    passthrough_aggs = [
        expr(f"max(if(weight IS NULL, {name}, NULL)) {name}")
        for name in ("value", *step_cols)
    ]
    step_aggs = [
        expr(f"zeroifnull(sum(weight * {a})) {b}")
        for a, b in zip(step_cols, step_cols[1:])
    ]
    inner_products = [f"sum({a} * {b})" for a in step_cols for b in step_cols]

    state = nodes.select("node", lit(0.0).alias("value"), lit(1.0).alias("step0"))
    use_gmres = True
    while not state.filter(F.abs("step0") > tolerance).isEmpty():
        for index, step_agg in enumerate(step_aggs):
            incoming = state.join(edges, "node").groupBy(col("target").alias("node"))
            state = incoming.agg(*passthrough_aggs[: index + 2], step_agg)
        state = checkpoint(state)
        gram = np.reshape(
            state.selectExpr(*inner_products).first(), (len(step_cols), len(step_cols))
        )
        gmres_weights, residual_ratio = _min_residual_weights(gram)
        # If GMRES stalls, fall back to plain iteration (all weights 1), which always converges.
        use_gmres = use_gmres and residual_ratio < 0.5
        weights = gmres_weights.tolist() if use_gmres else [1.0] * _STEPS_PER_PASS
        correction = sum(weight * col(name) for weight, name in zip(weights, step_cols))
        propagated = sum(
            weight * col(name) for weight, name in zip(weights, step_cols[1:])
        )
        state = state.select(
            "node",
            (col("value") + correction).alias("value"),
            (col("step0") - correction + propagated).alias("step0"),
        )
    return state.select("node", "value")
