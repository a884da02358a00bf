"""Plan bike transfers that offset each day's net flows while keeping total distance low.

Each day is a transportation problem, partitioned into balanced blocks of nearby stations that each
fit in one task. The transfers are then regrouped using shifted block boundaries and solved again
until the total distance is close enough to a lower bound. The plan is feasible after every pass.
"""

import logging
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tripmart.functions.geo import cartesian, haversine_m, z_order
from tripmart.functions.sql import sum_columns
from tripmart.models.stations import station_locations
from tripmart.models.trips import STATION_KEYS
from tripmart.network.bounds import compute_lower_bounds
from tripmart.network.transport import pairwise_distances, solve_transport
from tripmart.operators.checkpoints import (
    Measured,
    checkpoint,
    checkpoint_with_metrics,
    ensure_measured,
)
from tripmart.operators.joins import lookup
from tripmart.operators.ordered import running_totals
from tripmart.operators.rows import stack, union_all
from tripmart.schemas import DATE, DOUBLE, LONG, TEXT, schema
from tripmart.session import task_count

log = logging.getLogger(__name__)

_BLOCK_KEYS = ("trip_date", "block")
_PLACE_COLUMNS = ("place_id", "place_lat", "place_lng")
_FROM_FIELDS = {"from_station": TEXT, "from_lat": DOUBLE, "from_lng": DOUBLE}
_TO_FIELDS = {"to_station": TEXT, "to_lat": DOUBLE, "to_lng": DOUBLE}
_MOVES_SCHEMA = schema(
    trip_date=DATE, block=LONG, **_FROM_FIELDS, **_TO_FIELDS, bikes=LONG
)
# A plan has converged when its relative improvement over `_IDLE_PASSES` passes is below `_AT_REST`.
_IDLE_PASSES, _AT_REST = 3, 1e-3
# Offset in degrees. Multiples of an irrational number shift cell boundaries at every resolution.
_BORDER_SHIFT = 0.6180339887


def rebalancing_moves(
    fact: DataFrame,
    stations: DataFrame,
    max_cost_ratio: float = 1.5,
    block_size: int = 1024,
) -> DataFrame:
    """Return daily transfers with their `from_station`, `to_station`, `bikes` and `distance_m`.

    Iteration stops once the total cost in bike-metres across all days is provably at most
    `max_cost_ratio` times the optimum. If the plan and lower bound both converge before that, a
    warning logs their values. Each block has at most `block_size` sources and `block_size` sinks.
    """
    surpluses = checkpoint(
        _compute_surpluses(fact, ensure_measured(station_locations(stations)))
    )
    blocks = _build_initial_blocks(surpluses, block_size)
    bounds = []
    costs = []
    can_refine = True
    for iteration in count():
        cost_expr = "coalesce(sum(bikes * distance_m), 0)"
        moves, metrics = checkpoint_with_metrics(
            _solve_blocks(blocks), in_loop=True, length=cost_expr
        )
        costs.append(metrics["length"])
        if can_refine:
            level_bounds, can_refine = compute_lower_bounds(
                surpluses, iteration, 2 * block_size
            )
            bounds.append(level_bounds)
            best_bounds = (
                union_all(bounds)
                .groupBy("trip_date")
                .agg(expr("max(length) AS length"))
            )
            lower_bound = best_bounds.selectExpr(
                "coalesce(sum(greatest(length, 0)), 0)"
            ).first()[0]
        log.info(
            "the plan has %.0f bike-metres, and none has under %.0f",
            costs[-1],
            lower_bound,
        )
        if costs[-1] <= max_cost_ratio * lower_bound:
            break
        earlier_costs = costs[:-_IDLE_PASSES]
        if (
            earlier_costs
            and costs[-1] > (1 - _AT_REST) * earlier_costs[-1]
            and not can_refine
        ):
            log.warning(
                "the plan rests at %.0f bike-metres, its bound at %.0f",
                costs[-1],
                lower_bound,
            )
            break
        blocks = _regroup_moves(
            moves.df, (iteration + 1) * _BORDER_SHIFT % 90, block_size
        )
    return moves.df.groupBy("trip_date", "from_station", "to_station").agg(
        *sum_columns(["bikes"]), expr("max(distance_m) AS distance_m")
    )


def _compute_surpluses(fact: DataFrame, locations: Measured) -> DataFrame:
    """Compute arrivals minus departures per day and station for trips between geolocated stations."""
    station_ids = locations.bounding(locations.df.select("place_id"))
    for key in STATION_KEYS:
        fact = lookup(fact, station_ids.renamed(key), key, "semi")
    surpluses = (
        stack(fact, ["trip_date"], place_id=list(STATION_KEYS), surplus=["-1", "1"])
        .groupBy("trip_date", "place_id")
        .agg(*sum_columns(["surplus"]))
        .filter("surplus != 0")
    )
    z_index = z_order("place_lat", "place_lng")
    return lookup(surpluses, locations, "place_id").withColumn("position", z_index)


def _build_initial_blocks(surpluses: DataFrame, block_size: int) -> DataFrame:
    """Sort supply and demand in Z-order and split both at the same cumulative bike counts.

    A new block starts at every `block_size`-th station on either side.
    """
    supply_demand = surpluses.selectExpr(
        "*", "surplus > 0 AS gives", "abs(surplus) AS bikes", "1 AS docks"
    )
    sort_keys = ["position", "place_id"]
    value_columns = ["bikes", "docks"]
    cumulative = checkpoint(
        running_totals(supply_demand, ["trip_date", "gives"], sort_keys, value_columns)
    )
    boundaries = (
        cumulative.filter(f"docks_before % {block_size} = 0")
        .groupBy("trip_date")
        .agg(
            expr(
                "sort_array(collect_set(bikes_before)) || array(max(bikes_total)) AS cuts"
            )
        )
    )
    # A station's bikes may span several blocks.
    first_block = "size(filter(cuts, cut -> cut <= bikes_before)) - 1L"
    last_block = "size(filter(cuts, cut -> cut < bikes_before + bikes)) - 1L"
    bikes_in_block = "least(bikes_before + bikes, cuts[block + 1]) - greatest(bikes_before, cuts[block])"
    return (
        lookup(cumulative, boundaries, "trip_date")
        .withColumn("block", expr(f"explode(sequence({first_block}, {last_block}))"))
        .withColumn("surplus", expr(f"IF(gives, 1, -1) * ({bikes_in_block})"))
        .select(*_BLOCK_KEYS, *_PLACE_COLUMNS, "surplus")
    )


def _regroup_moves(moves: DataFrame, shift: float, block_size: int) -> DataFrame:
    """Group transfers with nearby midpoints into blocks. Any set of transfers is balanced."""
    midpoint = [f"(from_{axis} + to_{axis}) / 2 + {shift}D" for axis in ("lat", "lng")]
    indexed_moves = moves.withColumns({"position": z_order(*midpoint), "moves": lit(1)})
    sort_keys = ["position", "from_station", "to_station", "block"]
    block = expr(f"moves_before DIV {block_size}")
    assigned_moves = running_totals(
        indexed_moves, ["trip_date"], sort_keys, ["moves"]
    ).withColumn("block", block)
    endpoint_columns = dict(zip(_PLACE_COLUMNS, zip(_FROM_FIELDS, _TO_FIELDS)))
    return stack(
        assigned_moves, _BLOCK_KEYS, **endpoint_columns, surplus=["bikes", "-bikes"]
    )


def _solve_blocks(blocks: DataFrame) -> DataFrame:
    return (
        blocks.repartition(task_count(blocks.sparkSession), *_BLOCK_KEYS)
        .groupBy(*_BLOCK_KEYS, *_PLACE_COLUMNS)
        .agg(*sum_columns(["surplus"]))
        .withColumns(cartesian("place_lat", "place_lng"))
        .groupBy(*_BLOCK_KEYS)
        .applyInArrow(_solve_block, _MOVES_SCHEMA)
        .withColumn(
            "distance_m", haversine_m("from_lat", "from_lng", "to_lat", "to_lng")
        )
    )


def _solve_block(block: pa.Table) -> pa.Table:
    stations = block.sort_by("place_id")
    surplus = stations["surplus"].to_numpy()
    sources = stations.filter(surplus > 0)
    sinks = stations.filter(surplus < 0)
    flows = solve_transport(
        pairwise_distances(sources, sinks), surplus[surplus > 0], -surplus[surplus < 0]
    )
    source_idx, sink_idx = flows.nonzero()
    source_rows = sources.select(_BLOCK_KEYS + _PLACE_COLUMNS).take(source_idx)
    sink_rows = sinks.select(_PLACE_COLUMNS).take(sink_idx)
    return pa.table(
        [*source_rows.columns, *sink_rows.columns, flows[source_idx, sink_idx]],
        _MOVES_SCHEMA.names,
    )
