"""Monitoring reports for trends and anomalies that need review but do not fail a check."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, first

from tripmart.functions.geo import haversine_m, is_position
from tripmart.functions.sql import first_match, aliased_exprs
from tripmart.models.daily import daily_counters, daily_ridership
from tripmart.models.staging import DEFECT_FLAGS
from tripmart.operators.checkpoints import checkpoint, ensure_measured
from tripmart.operators.joins import lookup
from tripmart.operators.ordered import exact_quantiles
from tripmart.operators.rows import stack
from tripmart.operators.series import date_gaps


def defect_rates_monthly(staged_df: DataFrame) -> DataFrame:
    """Compute each defect flag's monthly rate and its rate in the previous calendar month."""
    monthly_df = staged_df.groupBy("partition_month").agg(
        expr("count(*) AS trips"),
        *[expr(f"count_if({f}) AS {f}") for f in DEFECT_FLAGS],
    )
    flags = list(DEFECT_FLAGS)
    month_index = expr(
        "int(left(partition_month, 4)) * 12 + int(right(partition_month, 2))"
    )
    prev_month_window = (
        Window.partitionBy("flag").orderBy(month_index).rangeBetween(-1, -1)
    )
    return (
        stack(
            monthly_df,
            ["partition_month", "trips"],
            flag=list(map(repr, flags)),
            flagged=flags,
        )
        .selectExpr(
            "partition_month", "flag", "trips", "flagged", "flagged / trips AS rate"
        )
        .withColumn("previous_rate", first("rate").over(prev_month_window))
    )


def daily_volume_alerts(fact_df: DataFrame, baseline_days: int = 28) -> DataFrame:
    """Flag days whose trip count is under half or over twice the median of the preceding days."""
    # Explode each day into a row for itself and one for each later day whose baseline includes it.
    exploded_df = daily_ridership(fact_df).selectExpr(
        "date_day", "trips", f"explode(sequence(0, {baseline_days})) AS age"
    )
    baseline = (
        f"IF(count(*) > {baseline_days}, median(trips) FILTER (WHERE age > 0), NULL)"
    )
    alert_rules = {
        "low": "trips < baseline / 2",
        "high": "trips > baseline * 2",
        "none": "true",
    }
    return (
        exploded_df.groupBy(expr("date_add(date_day, age) AS date_day"))
        .agg(
            *aliased_exprs(
                {"trips": "max(trips) FILTER (WHERE age = 0)", "baseline": baseline}
            )
        )
        .filter("trips IS NOT NULL")
        .withColumn("alert", first_match(alert_rules))
    )


def station_date_gaps(fact_df: DataFrame) -> DataFrame:
    """Find runs of days with no trips between each station's active dates."""
    return date_gaps(
        daily_counters(fact_df), "trip_date", by=["station_key"]
    ).selectExpr(
        "station_key",
        "trip_date AS last_active_date",
        "next_date AS next_active_date",
        "datediff(next_date, trip_date) - 1L AS idle_days",
    )


def station_name_collisions(observations_df: DataFrame) -> DataFrame:
    """Find station (id, name) pairs where the id has several names or the name has several ids."""
    pairs_df = checkpoint(
        observations_df.filter("station_name IS NOT NULL")
        .groupBy("station_id", "station_name")
        .agg(expr("count(*) AS observations"))
    )
    counts_df = pairs_df
    for key, alias in (
        ("station_id", "names_for_id"),
        ("station_name", "ids_for_name"),
    ):
        counts_df = lookup(
            counts_df, pairs_df.groupBy(key).agg(expr(f"count(*) AS {alias}")), key
        )
    return counts_df.filter("names_for_id > 1 OR ids_for_name > 1")


def station_coordinate_drift(
    observations_df: DataFrame, stations_df: DataFrame, threshold_m: float = 100.0
) -> DataFrame:
    """Summarise the distances between reported positions and each station's median position.

    Nearly all distances are distinct, so ranking them would shuffle every observation. A first
    pass finds narrow bounds on the 95th percentile. Clamping distances to those bounds preserves
    the exact percentile and leaves only a few distinct values to rank.
    """
    centres_df = stations_df.filter("latitude IS NOT NULL").select(
        "station_id", "latitude", "longitude"
    )
    distance_m = haversine_m("latitude", "longitude", "lat", "lng").alias("metres")
    distances_df = (
        lookup(
            observations_df.filter(is_position("lat", "lng")),
            centres_df,
            "station_id",
            "inner",
        )
        .filter(is_position("latitude", "longitude"))
        .select("station_id", distance_m)
    )
    drift_stats = ensure_measured(_compute_drift_stats(distances_df, threshold_m, 0.95))
    clamped_df = lookup(distances_df, drift_stats, "station_id", "inner").withColumn(
        "metres", expr("least(greatest(metres, band_from), band_to)")
    )
    percentiles_df = exact_quantiles(
        clamped_df, ["station_id"], "metres", {"p95_m": 0.95}
    )
    return drift_stats.df.join(percentiles_df, "station_id").select(
        "station_id", "observations", "far_observations", "mean_m", "p95_m", "max_m"
    )


def _compute_drift_stats(
    distances_df: DataFrame, threshold_m: float, quantile: float
) -> DataFrame:
    """Compute per-station distance statistics and bounds guaranteed to contain the quantile."""
    # Log-scale buckets: each is 9% wider than the last, so under 200 cover any distance on Earth.
    buckets_df = distances_df.groupBy(
        "station_id", expr("floor(8 * log2(1 + metres)) AS ring")
    ).agg(
        expr("count(*) AS n"),
        expr(f"count_if(metres > {threshold_m}) AS far"),
        expr("sum(metres) AS total"),
        expr("min(metres) AS nearest"),
        expr("max(metres) AS farthest"),
    )
    station_window = Window.partitionBy("station_id")
    cumulative_count = F.sum("n").over(station_window.orderBy("ring"))
    quantile_rank = quantile * (F.sum("n").over(station_window) - 1)
    return (
        buckets_df.withColumns({"through": cumulative_count, "rank": quantile_rank})
        .groupBy("station_id")
        .agg(
            expr("sum(n) AS observations"),
            expr("sum(far) AS far_observations"),
            expr("sum(total) / sum(n) AS mean_m"),
            expr("max(farthest) AS max_m"),
            expr("min(nearest) FILTER (WHERE through > floor(rank)) AS band_from"),
            expr("min(farthest) FILTER (WHERE through > ceil(rank)) AS band_to"),
        )
    )
