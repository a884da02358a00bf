"""Exact nearest-neighbour search on the sphere without comparing all pairs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit, row_number, struct

from tripmart.functions.geo import cartesian, haversine_m
from tripmart.operators.checkpoints import Measured, checkpoint, ensure_measured
from tripmart.operators.joins import distinct_keys, lookup
from tripmart.operators.rows import union_all

# A cell with more places than this is subdivided before it is joined to any points.
_CELL_CAPACITY = 64
_SPLITS_PER_AXIS = 4
# Distances this close may tie, so pruning keeps both. Subdivision also stops at this cell size.
_TIE_TOLERANCE_M = 0.002


def nearest_places(
    points: DataFrame,
    places: DataFrame,
    k: int,
    radius_m: float,
    rank_by: str = "distance_m",
) -> DataFrame:
    """Find the `k` nearest places within the radius for each distinct `lat`, `lng` of `points`.

    `places` has `place_id`, `place_lat` and `place_lng`. The result has `lat`, `lng`,
    `place_id` and `distance_m`. Places are ranked by `rank_by`, which may round the distance
    to a millimetre, and ties go to the lowest id.

    Places are indexed in a 3D grid, and each point is joined only to the cells covering its
    radius. Dense cells are subdivided recursively, and subcells that cannot contain one of a
    point's nearest places are pruned, which avoids quadratic work in dense clusters.
    """
    cell_size = 2.0 * radius_m
    # Among places with identical coordinates, only the k lowest ids can ever be selected.
    places = _top_k(
        k, places, Window.partitionBy("place_lat", "place_lng").orderBy("place_id")
    )
    pending = ensure_measured(
        places.withColumns(cartesian("place_lat", "place_lng")).withColumn(
            "cell", _grid_cell(cell_size)
        )
    )
    probes = _probe_cells(distinct_keys(points, ["lat", "lng"]), cell_size, radius_m)

    candidates = []
    while cell_size > _TIE_TOLERANCE_M:
        dense_cells = ensure_measured(
            pending.df.groupBy("cell").count().filter(f"count > {_CELL_CAPACITY}")
        )
        if not dense_cells.rows:
            break
        candidates.append(
            _join_candidates(
                probes,
                pending.bounding(lookup(pending.df, dense_cells, "cell", "anti")),
            )
        )
        cell_size /= _SPLITS_PER_AXIS
        pending = ensure_measured(
            lookup(pending.df, dense_cells, "cell", "semi").withColumns(
                {"parent": col("cell"), "cell": _grid_cell(cell_size)}
            )
        )
        probes = checkpoint(_refine_dense_cells(probes, pending.df, k))
    candidates.append(_join_candidates(probes, pending))

    within_radius = union_all(candidates).filter(f"distance_m <= {radius_m}")
    by_distance = Window.partitionBy("lat", "lng").orderBy(expr(rank_by), "place_id")
    return _top_k(k, within_radius, by_distance)


def _top_k(k: int, df: DataFrame, window: Window) -> DataFrame:
    """Return the first k rows per window partition. Spark also applies the limit before the shuffle."""
    return (
        df.withColumn("_rank", row_number().over(window))
        .filter(f"_rank <= {k}")
        .drop("_rank")
    )


def _grid_cell(cell_size: float) -> Column:
    return struct(*[expr(f"floor({axis} / {cell_size}D) AS {axis}") for axis in "xyz"])


def _probe_cells(points: DataFrame, cell_size: float, radius_m: float) -> DataFrame:
    """Pair each point with the eight surrounding cells, which together cover its search radius."""
    cell_indices = [
        expr(
            f"floor(({axis} - {radius_m}D) / {cell_size}D) + getbit(corner, {bit}) AS {axis}"
        )
        for bit, axis in enumerate("xyz")
    ]
    return (
        points.withColumns(cartesian("lat", "lng"))
        .withColumn("corner", expr("explode(sequence(0, 7))"))
        .withColumns({"cell": struct(*cell_indices), "reach": lit(float(radius_m))})
        .drop("corner")
    )


def _refine_dense_cells(probes: DataFrame, places: DataFrame, k: int) -> DataFrame:
    """Reassign the probes of dense cells to the subcells that may contain a nearest place."""
    bounding_boxes = places.groupBy("parent", "cell").agg(
        expr("count(*) AS places"),
        *[
            expr(f"{bound}({axis}) AS {bound}_{axis}")
            for axis in "xyz"
            for bound in ("min", "max")
        ],
    )
    min_dist_sq = " + ".join(
        f"pow(greatest(min_{a} - {a}, {a} - max_{a}, 0), 2)" for a in "xyz"
    )
    max_dist_sq = " + ".join(
        f"pow(greatest({a} - min_{a}, max_{a} - {a}), 2)" for a in "xyz"
    )
    # The farthest corner of a box with at least k places bounds the k-th nearest distance.
    kth_distance_bound = F.min(expr(f"IF(places >= {k}, sqrt({max_dist_sq}), NULL)"))
    return (
        lookup(
            probes.withColumnRenamed("cell", "parent"),
            bounding_boxes,
            "parent",
            "inner",
        )
        .withColumn(
            "reach",
            least("reach", kth_distance_bound.over(Window.partitionBy("lat", "lng"))),
        )
        .filter(f"sqrt({min_dist_sq}) <= reach + {_TIE_TOLERANCE_M}")
        .select(*probes.columns)
    )


def _join_candidates(probes: DataFrame, places: Measured) -> DataFrame:
    place_cells = places.bounding(
        places.df.select("cell", "place_id", "place_lat", "place_lng")
    )
    distance = haversine_m("lat", "lng", "place_lat", "place_lng").alias("distance_m")
    return lookup(probes, place_cells, "cell", "inner").select(
        "lat", "lng", "place_id", distance
    )
