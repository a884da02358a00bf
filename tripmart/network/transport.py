"""Solve a small transportation problem with Sinkhorn scaling (Cuturi, 2013) and rounding.

The plan always meets supply and demand exactly. Its total distance is typically within a few
percent of the optimum, and it takes a few hundred matrix products regardless of station layout.
"""

import numpy as np
import pyarrow as pa

# Sinkhorn stopping criteria: relative tolerance on each station's total, and maximum iterations.
_CLOSE_ENOUGH, _MOST_TURNS = 0.01, 30
# Epsilon scaling stops at this fraction of the mean transfer distance, or at one millimetre.
_FINEST_SHARE, _FINEST_M = 0.01, 0.001
# Approximate number of matrix elements that stay in the CPU cache across several operations.
_CELLS_PER_CHUNK = 1 << 16


def pairwise_distances(sources: pa.Table, sinks: pa.Table) -> np.ndarray:
    """Return the Euclidean distances in metres between two tables of `x`, `y`, `z` coordinates."""
    coords = [(sources[axis].to_numpy(), sinks[axis].to_numpy()) for axis in "xyz"]
    squared_distances = np.zeros((len(sources), len(sinks)))
    for rows in _row_chunks(squared_distances):
        for source_coords, sink_coords in coords:
            deltas = np.subtract.outer(source_coords[rows], sink_coords)
            squared_distances[rows] += np.square(deltas, out=deltas)
    return np.sqrt(squared_distances, out=squared_distances)


def compute_sink_prices(
    distances: np.ndarray, supply: np.ndarray, demand: np.ndarray
) -> np.ndarray:
    """Return dual prices in metres, such that sources serve the sinks minimizing distance plus price."""
    return _solve_fractional_plan(
        distances, supply, demand, rough=distances.size > _CELLS_PER_CHUNK
    )[1]


def solve_transport(
    distances: np.ndarray, supply: np.ndarray, demand: np.ndarray
) -> np.ndarray:
    """Return the number of bikes each source (row) sends to each sink (column).

    Total supply must equal total demand. The fractional plan is rounded greedily: its
    highest-confidence pairs get the largest possible transfer, so each transfer exhausts a
    station's supply or demand. The residual problem is then solved again.
    """
    flows = np.zeros(distances.shape, np.int64)
    supply_left = supply.copy()
    demand_left = demand.copy()
    while supply_left.any():
        sources = supply_left.nonzero()[0]
        sinks = demand_left.nonzero()[0]
        plan, _ = _solve_fractional_plan(
            distances[np.ix_(sources, sinks)], supply_left[sources], demand_left[sinks]
        )
        confidence = plan / np.minimum.outer(supply_left[sources], demand_left[sinks])
        rows, columns = (confidence >= confidence.max() / 2).nonzero()
        by_confidence = np.argsort(-confidence[rows, columns], kind="stable")
        for source, sink in zip(
            sources[rows[by_confidence]], sinks[columns[by_confidence]]
        ):
            if bikes := min(supply_left[source], demand_left[sink]):
                flows[source, sink] = bikes
                supply_left[source] -= bikes
                demand_left[sink] -= bikes
    return flows


def _solve_fractional_plan(
    distances: np.ndarray, supply: np.ndarray, demand: np.ndarray, rough: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fractional plan and sink prices, computed with epsilon scaling.

    Start with strong entropic regularization. Squaring the plan halves `epsilon` at each step.
    """
    epsilon = distances.max() + _FINEST_M
    plan = np.exp(distances / -epsilon)
    prices = np.zeros(len(demand))
    while True:
        prices -= epsilon * np.log(_sinkhorn_scale(plan, supply, demand, rough))
        if epsilon <= max(
            _FINEST_SHARE * np.vdot(plan, distances) / supply.sum(), _FINEST_M
        ):
            return plan, prices
        # Clip to keep every entry positive, so that scaling never divides by zero.
        for rows in _row_chunks(plan):
            np.square(plan[rows].clip(1e-50, np.inf), out=plan[rows])
        epsilon /= 2


def _sinkhorn_scale(
    plan: np.ndarray, supply: np.ndarray, demand: np.ndarray, rough: bool
) -> np.ndarray:
    """Scale `plan` in place to match supply and demand; return the column scaling factors."""
    row_scale, col_scale = _compute_scaling_factors(plan, supply, demand, rough)
    for rows in _row_chunks(plan):
        plan[rows] *= row_scale[rows, None]
        plan[rows] *= col_scale
    return col_scale


def _compute_scaling_factors(
    plan: np.ndarray, supply: np.ndarray, demand: np.ndarray, rough: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Sinkhorn row and column scaling factors.

    Large plans are memory-bound, so with `rough` each iteration reads the plan only once, from a
    float32 copy. That is precise enough for prices, but would affect tie-breaking between pairs.
    """
    row_slices = [slice(None)]
    if rough:
        plan, row_slices = plan.clip(
            1e-20, np.inf, out=np.empty(plan.shape, np.float32)
        ), _row_chunks(plan)
    chunks = [(plan[rows], supply[rows].astype(plan.dtype)) for rows in row_slices]
    col_scale = np.ones(len(demand), plan.dtype)
    demand = demand.astype(plan.dtype)
    for _ in range(_MOST_TURNS):
        row_scales, col_sums = [], 0
        for chunk, chunk_supply in chunks:
            row_scales.append(chunk_supply / (chunk @ col_scale))
            col_sums += row_scales[-1] @ chunk
        prev_col_scale = col_scale
        col_scale = demand / col_sums
        if np.abs(col_scale / prev_col_scale - 1).max() < _CLOSE_ENOUGH:
            break
    return np.concatenate(row_scales, dtype=float), col_scale.astype(float)


def _row_chunks(matrix: np.ndarray) -> list[slice]:
    """Return row slices that each fit in the CPU cache."""
    chunk_rows = max(_CELLS_PER_CHUNK // max(matrix.shape[1], 1), 1)
    return [
        slice(start, start + chunk_rows) for start in range(0, len(matrix), chunk_rows)
    ]
