"""Approximate aggregations with bounded error, using Spark's mergeable sketches.

Each needs a single scan and fixed memory per group. Sketches are merged in two stages, so that
a hot key does not send a sketch from every task to a single reducer.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import hll_sketch_estimate, hll_union_agg, lit, split

from tripmart.analytics.demand import DURATION_PERCENTILES
from tripmart.functions.dates import first_of_month, year_month
from tripmart.functions.sql import aliased_exprs, sum_columns
from tripmart.models.trips import KNOWN_END, KNOWN_START
from tripmart.operators.rows import require_present

# A KLL sketch of this size has a rank error below 0.2% with 99% confidence.
_KLL_SIZE = 1600
# 2^14 registers estimate a distinct count with a standard error of 0.8%.
_HLL_BITS = 14
_TASKS_PER_MERGE = 1000


def approx_station_positions(observations_df: DataFrame) -> DataFrame:
    """Estimate each station's median position, with an exact count of geolocated observations."""
    # The sketch ignores NaN, so replace it with infinity to keep it ranked as the highest value.
    infinity = "double('inf')"
    axes = {"lat": "latitude", "lng": "longitude"}
    partial_df = _partial_aggregate(
        require_present(observations_df, list(axes)),
        "station_id",
        observation_count="count(*)",
        **{
            a: f"kll_sketch_agg_double(nanvl({a}, {infinity}), {_KLL_SIZE})"
            for a in axes
        },
        **{f"{a}_nans": f"count_if(isnan({a}))" for a in axes},
    )
    medians = {}
    for axis, name in axes.items():
        estimate = f"kll_sketch_get_quantile_double(kll_merge_agg_double({axis}), 0.5D)"
        is_mostly_nan = f"2 * sum({axis}_nans) > sum(observation_count)"
        medians[name] = f"IF({is_mostly_nan}, double('nan'), {estimate})"
    return partial_df.groupBy("station_id").agg(
        *aliased_exprs(medians), *sum_columns(["observation_count"])
    )


def approx_duration_quantiles(fact_df: DataFrame) -> DataFrame:
    """Estimate percentiles of valid trip durations per start station and system-wide."""
    partial_df = _partial_aggregate(
        fact_df.filter("is_valid_duration"),
        "start_station_key",
        trips="count(*)",
        sketch=f"kll_sketch_agg_bigint(duration_seconds, {_KLL_SIZE})",
    )
    percentiles = [
        f"double(kll_sketch_get_quantile_bigint(sketch, {fraction}D)) AS {name}"
        for name, fraction in DURATION_PERCENTILES.items()
    ]
    return (
        partial_df.rollup("start_station_key")
        .agg(*sum_columns(["trips"]), F.expr("kll_merge_agg_bigint(sketch) AS sketch"))
        .selectExpr(
            "IF(start_station_key IS NULL, 'system', 'station') AS scope",
            "coalesce(start_station_key, 'ALL') AS station_key",
            "trips",
            *percentiles,
        )
    )


def monthly_sketches(fact_df: DataFrame) -> DataFrame:
    """Return trip counts and ride and route HLL sketches (a few kB) per month (`first_day`)."""
    has_known_route = f"{KNOWN_START} AND {KNOWN_END}"
    hash_exprs = {
        "rides": "IF(ride_id IS NULL, NULL, xxhash64(ride_id))",
        "routes": f"IF({has_known_route}, xxhash64(start_station_key, end_station_key), NULL)",
    }
    partial_df = _partial_aggregate(
        fact_df,
        first_of_month("trip_date").alias("first_day"),
        trips="count(*)",
        **{
            name: f"hll_sketch_agg({expr}, {_HLL_BITS})"
            for name, expr in hash_exprs.items()
        },
    )
    union_exprs = aliased_exprs({name: f"hll_union_agg({name})" for name in hash_exprs})
    return partial_df.groupBy("first_day").agg(*sum_columns(["trips"]), *union_exprs)


def approx_distinct_counts(sketches_df: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct rides and routes using only `monthly_sketches`."""
    cumulative_window = Window.orderBy("first_day")
    sketch_cols = ("rides", "routes")
    return sketches_df.select(
        year_month("first_day").alias("year_month"),
        "trips",
        *[hll_sketch_estimate(name).alias(name) for name in sketch_cols],
        *[
            hll_sketch_estimate(hll_union_agg(name).over(cumulative_window)).alias(
                f"{name}_to_date"
            )
            for name in sketch_cols
        ],
    )


def approx_frequent_routes(fact_df: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return every route with at least `min_share` of trips, and none with less than half that.

    Route cardinality is too high for partial aggregation to help. To avoid shuffling routes, each
    task builds a frequent-items sketch whose count error is below `min_share / 4` of the trips.
    """
    max_items_tracked = round(16 / min_share)
    top_k = round(2 / min_share)
    # Length-prefix the start key so the composite key can be split unambiguously.
    route_key = (
        "length(start_station_key) || ':' || start_station_key || end_station_key"
    )
    partial_df = _partial_aggregate(
        fact_df.filter(f"{KNOWN_START} AND {KNOWN_END}").selectExpr(
            f"{route_key} AS route"
        ),
        total_trips="count(*)",
        sketch=f"approx_top_k_accumulate(route, {max_items_tracked})",
    )
    # Group by a constant: on empty input, a global aggregate would try to combine zero sketches.
    merged_df = partial_df.groupBy(lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        *sum_columns(["total_trips"]),
    )
    return (
        merged_df.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k}))", "total_trips"
        )
        .filter(f"count >= {0.75 * min_share}D * total_trips")
        .withColumn("parts", split("item", ":", 2))
        .selectExpr(
            "left(parts[1], int(parts[0])) AS start_station_key",
            "substr(parts[1], int(parts[0]) + 1) AS end_station_key",
            "count AS estimated_trips",
            "total_trips",
        )
    )


def _partial_aggregate(
    df: DataFrame, *by: Column | str, **aggregates: str
) -> DataFrame:
    """Compute SQL aggregates per group and per bucket of consecutive input partitions."""
    partition_bucket = F.expr(f"spark_partition_id() DIV {_TASKS_PER_MERGE}")
    return (
        df.withColumn("_run", partition_bucket)
        .groupBy(*by, "_run")
        .agg(*aliased_exprs(aggregates))
    )
