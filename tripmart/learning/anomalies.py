"""Trip anomaly scoring against the distribution of other trips rather than fixed thresholds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, ln, sqrt

from tripmart.functions.geo import haversine_m
from tripmart.functions.sql import first_match
from tripmart.models.staging import COORDINATES
from tripmart.models.trips import add_fact_columns
from tripmart.operators.checkpoints import ensure_measured
from tripmart.operators.joins import lookup
from tripmart.operators.ordered import quantiles_from_counts
from tripmart.operators.rows import stack

_LOG_SECONDS = "sign(duration_seconds) * log1p(abs(duration_seconds))"
_DISTANCE_BUCKET = "int(floor(2 * log2(1 + distance_m / 100)))"
# Factor -> (value expression, peer group expression). Pace compares duration among trips of
# similar distance, catching rides whose duration and distance are only unusual in combination.
_FACTORS = {
    "duration": (_LOG_SECONDS, "int(is_round_trip)"),
    "distance": ("IF(distance_m >= 100, ln(distance_m), NULL)", "int(is_weekend)"),
    "pace": (f"IF(distance_m IS NULL, NULL, {_LOG_SECONDS})", _DISTANCE_BUCKET),
}
# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Weight of the pooled baseline in each peer group's baseline, as a pseudo-count of trips.
_POOLED_WEIGHT = 20
# Lower bound on the spread, so that small deviations do not produce extreme scores.
_MIN_SPREAD = 0.1


def trip_anomaly_scores(staged_df: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Compute robust z-scores for each trip's duration, distance, pace and timing.

    `anomaly_score` is the L2 norm of the four scores, `main_factor` names the largest, and
    `is_anomaly` flags scores above the threshold. A factor's score is null if its value is missing.
    `is_flagged` indicates whether the rule-based checks already flagged the trip's duration.
    """
    trips_df = add_fact_columns(staged_df).withColumn(
        "distance_m", haversine_m(*COORDINATES)
    )
    baselines = ensure_measured(_compute_baselines(trips_df))
    scored_df = lookup(trips_df, _timing_scores(trips_df), ["is_weekend", "start_hour"])
    for factor, (value_sql, peer_group_sql) in _FACTORS.items():
        baseline = baselines.bounding(
            baselines.df.filter(f"factor = '{factor}'").drop("factor")
        )
        scored_df = (
            lookup(
                scored_df.withColumn("peers", expr(peer_group_sql)), baseline, "peers"
            )
            .withColumn(f"{factor}_score", expr(f"abs({value_sql} - centre) / spread"))
            .drop("peers", "centre", "spread")
        )
    score_cols = {factor: f"{factor}_score" for factor in (*_FACTORS, "timing")}
    sum_of_squares = " + ".join(
        f"pow(coalesce({score}, 0), 2)" for score in score_cols.values()
    )
    max_score = f"greatest({', '.join(score_cols.values())})"
    main_factor = first_match(
        {factor: f"{score} = {max_score}" for factor, score in score_cols.items()}
    )
    return scored_df.select(
        "ride_id",
        "started_at",
        "duration_seconds",
        "distance_m",
        *score_cols.values(),
        expr(f"sqrt({sum_of_squares}) AS anomaly_score"),
        main_factor.alias("main_factor"),
        expr(f"sqrt({sum_of_squares}) > {threshold} AS is_anomaly"),
        expr("is_valid_duration IS NOT TRUE AS is_flagged"),
    )


def _compute_baselines(trips_df: DataFrame) -> DataFrame:
    """Compute the median (`centre`) and robust `spread` per factor and peer group.

    Quartiles are computed from finely binned values and shrunk towards the pooled quartiles, with
    more shrinkage for smaller groups. A trip with no peers is therefore still scored, rather
    than being compared only with itself.
    """
    values_df = stack(
        trips_df,
        [],
        factor=[repr(factor) for factor in _FACTORS],
        value=[f"rint({value_sql} * 100) / 100" for value_sql, _ in _FACTORS.values()],
        peers=[peer_group_sql for _, peer_group_sql in _FACTORS.values()],
    )
    quartiles = {"low": 0.25, "centre": 0.5, "high": 0.75}
    spread = f"greatest((high - low) / {_NORMAL_IQR}, {_MIN_SPREAD}) AS spread"
    histogram_df = (
        values_df.filter("value IS NOT NULL")
        .groupingSets([values_df.columns, ["factor", "value"]], *values_df.columns)
        .agg(expr("grouping(peers) = 1 AS is_pooled"), expr("count(*) AS n"))
    )
    shrunk_quartiles = {
        name: expr(
            f"(n * {name} + {_POOLED_WEIGHT} * max(IF(is_pooled, {name}, NULL))"
            f" OVER (PARTITION BY factor)) / (n + {_POOLED_WEIGHT})"
        )
        for name in quartiles
    }
    return (
        quantiles_from_counts(
            histogram_df, ["factor", "peers", "is_pooled"], "value", quartiles
        )
        .withColumns(shrunk_quartiles)
        .filter("NOT is_pooled")
        .selectExpr("factor", "peers", "centre", spread)
    )


def _timing_scores(trips_df: DataFrame) -> DataFrame:
    """Convert hourly trip counts to z-scores, treating the busiest hour as a Gaussian's peak."""
    peak_count = F.max("count").over(Window.partitionBy("is_weekend"))
    score = sqrt(2 * ln(peak_count / col("count"))).alias("timing_score")
    hourly_counts_df = trips_df.groupBy("is_weekend", "start_hour").count()
    return hourly_counts_df.select("is_weekend", "start_hour", score)
