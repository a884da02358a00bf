"""Lower bounds on the total distance of any bike rebalancing plan.

Assign each location a dual price such that no two prices differ by more than the distance between
their locations. Each bike then travels at least the price drop along its route, so the sum of
price-weighted surpluses bounds every plan from below (Kantorovich and Rubinstein, 1958). Space is
partitioned into cubes with price 0 on their faces, so each cube can be priced independently. Large
cubes capture long moves, and small cubes capture short ones.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tripmart.functions.geo import cartesian
from tripmart.functions.sql import aliased_exprs, sum_columns
from tripmart.network.transport import pairwise_distances, compute_sink_prices
from tripmart.operators.checkpoints import checkpoint, checkpoint_with_metrics
from tripmart.operators.joins import lookup
from tripmart.operators.ordered import running_totals
from tripmart.schemas import DATE, DOUBLE, schema
from tripmart.session import task_count

_CUBE_KEYS = ("trip_date", "cube")
_BATCH_KEYS = (*_CUBE_KEYS, "batch")
_LOWER_BOUND_SCHEMA = schema(trip_date=DATE, length=DOUBLE)
# At the finest level, cubes are under a metre wide even if the initial cube spans the Earth.
_ZOOM, _FINEST_LEVEL = 6, 10


def compute_lower_bounds(
    surpluses: DataFrame, level: int, sites: int
) -> tuple[DataFrame, bool]:
    """Return a lower bound (`length`) per `trip_date`, and whether a finer grid may tighten it.

    At level 0, one padded cube contains all of a day's stations. Each level divides the side length
    by `_ZOOM`. A cube's stations are ordered by `position` and aggregated into at most `sites`
    sites, which are priced in a single task. Each station is then priced at its own coordinates,
    in batches of size `sites`, so the bound holds despite the aggregation.
    """
    cubes = _assign_cubes(surpluses, level).withColumn("stations", lit(1))
    ranked, metrics = checkpoint_with_metrics(
        running_totals(cubes, _CUBE_KEYS, ["position", "place_id"], ["stations"]),
        is_coarse=f"max(stations_total) > {sites}",
    )
    mean_exprs = {name: f"avg({name})" for name in (*"xyz", "margin")}
    total_exprs = {
        "surplus": "sum(surplus)",
        "last_batch": f"(max(stations_total) - 1) DIV {sites}",
    }
    price_template = ranked.df.selectExpr(
        *_CUBE_KEYS, *"xyz", "stations_total last_batch", "x price"
    )
    num_partitions = task_count(surpluses.sparkSession)
    prices = (
        ranked.df.groupBy(
            *_CUBE_KEYS, expr(f"stations_before * {sites} DIV stations_total AS site")
        )
        .agg(*aliased_exprs(mean_exprs | total_exprs))
        .filter("surplus != 0")
        .repartition(num_partitions, *_CUBE_KEYS)
        .groupBy(*_CUBE_KEYS)
        .applyInArrow(_price_cube, price_template.schema)
        .selectExpr(
            *_CUBE_KEYS, "explode(sequence(0L, last_batch)) AS batch", *"xyz", "price"
        )
    )
    stations = ranked.df.selectExpr(
        *_CUBE_KEYS,
        f"stations_before DIV {sites} AS batch",
        *"xyz",
        "margin",
        "surplus",
    )
    station_batches, price_batches = (
        df.repartition(num_partitions, *_BATCH_KEYS).groupBy(*_BATCH_KEYS)
        for df in (stations, prices)
    )
    lower_bounds = (
        station_batches.cogroup(price_batches)
        .applyInArrow(_price_stations, _LOWER_BOUND_SCHEMA)
        .groupBy("trip_date")
        .agg(*sum_columns(["length"]))
    )
    return (
        checkpoint(lower_bounds),
        bool(metrics["is_coarse"]) and level < _FINEST_LEVEL,
    )


def _assign_cubes(surpluses: DataFrame, level: int) -> DataFrame:
    """Add each station's `cube` and `margin`, the distance to the cube's nearest face."""
    points = surpluses.withColumns(cartesian("place_lat", "place_lng"))
    extent = f"greatest({', '.join(f'max({axis}) - min({axis})' for axis in 'xyz')}, 1)"
    grid_origin = {f"{axis}0": f"min({axis}) - 1.3 * {extent}" for axis in "xyz"}
    side_length = {"side": f"3.6 * {extent} / {float(_ZOOM**level)}D"}
    grid_coords = [f"({axis} - {axis}0) / side" for axis in "xyz"]
    face_distances = ", ".join(f"{coord} % 1, 1 - {coord} % 1" for coord in grid_coords)
    daily_grids = points.groupBy("trip_date").agg(
        *aliased_exprs(grid_origin | side_length)
    )
    return lookup(points, daily_grids, "trip_date").selectExpr(
        *points.columns,
        f"concat_ws(' ', {', '.join(f'floor({coord})' for coord in grid_coords)}) AS cube",
        f"side * least({face_distances}) AS margin",
    )


def _price_cube(sites: pa.Table) -> pa.Table:
    """Compute sink prices, treating the cube's faces as an unlimited source and sink with price 0."""
    sites = sites.sort_by("site")
    surplus = sites["surplus"].to_numpy()
    margins = sites["margin"].to_numpy()
    is_source, is_sink = surplus > 0, surplus < 0
    cost_matrix = np.pad(
        pairwise_distances(sites.filter(is_source), sites.filter(is_sink)), (0, 1)
    )
    cost_matrix[:-1, -1], cost_matrix[-1, :-1] = margins[is_source], margins[is_sink]
    supply = surplus[is_source]
    demand = -surplus[is_sink]
    supply, demand = np.append(supply, demand.sum() + 1), np.append(
        demand, supply.sum() + 1
    )
    prices = compute_sink_prices(cost_matrix, supply, demand)
    sinks = sites.filter(is_sink).select([*_CUBE_KEYS, *"xyz", "last_batch"])
    return sinks.append_column("price", pa.array(prices[:-1] - prices[-1]))


def _price_stations(stations: pa.Table, sites: pa.Table) -> pa.Table:
    """Sum a batch's price-weighted surpluses. All prices are 0 if the cube has no priced sites.

    A station's price is the minimum over sites of distance plus site price, clipped to +/- `margin`.
    """
    lower_bound = 0.0
    if len(sites):
        costs = pairwise_distances(stations, sites)
        margins = stations["margin"].to_numpy()
        costs += sites["price"].to_numpy()
        lower_bound = stations["surplus"].to_numpy() @ costs.min(axis=1).clip(
            -margins, margins
        )
    return pa.table(
        [stations["trip_date"][:1], [lower_bound]], _LOWER_BOUND_SCHEMA.names
    )
