"""Weighted PageRank, solved as a linear system.

Let A be the trip-weighted transition matrix scaled by `damping`. The scores are the solution
of `y = 1 + A y` normalised to sum to 1, which also handles dangling nodes (stations with no
outgoing trips). Power iteration needs over a hundred shuffles on a disconnected graph. This
implementation uses restarted GMRES, which needs about a quarter as many: each iteration
propagates the residual for a few steps, then takes the best linear combination of those steps.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripmart.functions.sql import aliased_exprs
from tripmart.operators.checkpoints import (
    Measured,
    checkpoint,
    checkpoint_with_metrics,
    ensure_measured,
)
from tripmart.operators.joins import KeyedRows, lookup

_STEPS_PER_ITERATION = 8
_STEP_PAIRS = list(combinations_with_replacement(range(_STEPS_PER_ITERATION), 2))


def station_pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute a PageRank `score` per station in `flow_edges`, with L1 error at most `tolerance`."""
    edges = checkpoint(edges)
    stations = ensure_measured(
        edges.groupBy("src").agg(expr("sum(weight) AS outgoing"))
    )
    transition_expr = f"{damping}D * weight / greatest(outgoing, 1) AS share"
    weighted_edges = checkpoint(
        lookup(edges, stations, "src").selectExpr("src", "dst", transition_expr)
    )
    transitions = KeyedRows(weighted_edges, "src")
    state = stations.df.selectExpr("src", "0D AS score", "1D AS step0")
    total_score = 0.0
    residual = float(stations.rows)
    use_gmres = True
    while 2 * residual > tolerance * (1 - damping) * total_score:
        steps, inner_products = _compute_krylov_steps(transitions, stations, state)
        weights = (
            _solve_step_weights(inner_products)
            if use_gmres
            else np.ones(_STEPS_PER_ITERATION)
        )
        updated, metrics = checkpoint_with_metrics(
            _update_scores(steps.df, weights),
            total="sum(score)",
            residual="sum(abs(step0))",
        )
        # Power iteration guarantees this reduction; fall back to it permanently if GMRES does worse.
        use_gmres = (
            use_gmres
            and metrics["residual"] <= residual * damping**_STEPS_PER_ITERATION
        )
        state = updated.df
        total_score = metrics["total"]
        residual = metrics["residual"]
    return state.selectExpr(
        "src AS station_id", f"try_divide(score, {total_score!r}D) AS score"
    )


def _compute_krylov_steps(
    transitions: KeyedRows, stations: Measured, state: DataFrame
) -> tuple[Measured, dict]:
    """Add `step1` to `stepN`, each A times the previous step, and collect the GMRES inner products."""
    for step in range(_STEPS_PER_ITERATION):
        passthrough_exprs = {
            column: f"max({column}) FILTER (WHERE src = dst)"
            for column in state.columns[1:]
        }
        state = (
            transitions.lookup(stations.bounding(state), "inner")
            .groupBy("dst")
            .agg(
                *aliased_exprs(
                    {**passthrough_exprs, f"step{step + 1}": f"sum(share * step{step})"}
                )
            )
            .withColumnRenamed("dst", "src")
        )
    residual_deltas = [f"(step{i} - step{i + 1})" for i in range(_STEPS_PER_ITERATION)]
    return checkpoint_with_metrics(
        state,
        **{
            f"effect{i}_{j}": f"sum({residual_deltas[i]} * {residual_deltas[j]})"
            for i, j in _STEP_PAIRS
        },
        **{
            f"target{i}": f"sum({residual_deltas[i]} * step0)"
            for i in range(_STEPS_PER_ITERATION)
        },
    )


def _solve_step_weights(inner_products: dict) -> np.ndarray:
    """Solve for the step weights that minimise the squared residual."""
    gram = np.zeros((_STEPS_PER_ITERATION, _STEPS_PER_ITERATION))
    for i, j in _STEP_PAIRS:
        gram[i, j] = gram[j, i] = inner_products[f"effect{i}_{j}"]
    return np.linalg.lstsq(
        gram,
        [inner_products[f"target{i}"] for i in range(_STEPS_PER_ITERATION)],
        rcond=None,
    )[0]


def _update_scores(steps: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add the weighted steps to the scores and store the updated residual in `step0`."""
    score_delta = " + ".join(
        f"{w!r}D * step{i}" for i, w in enumerate(weights.tolist())
    )
    residual_delta = " + ".join(
        f"{w!r}D * (step{i} - step{i + 1})" for i, w in enumerate(weights.tolist())
    )
    return steps.selectExpr(
        "src", f"score + {score_delta} AS score", f"step0 - ({residual_delta}) AS step0"
    )
