"""Trip-level models for duration, rider type and destination.

Each trains on trips before a cutoff date and predicts the rest, as it would in production. For
the regressions, features are binned and trips with identical features are aggregated into one
weighted row, so the Spark ML training set stays bounded as the number of trips grows.
"""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, greatest, least, lit

from tripmart.functions.geo import haversine_m
from tripmart.functions.sql import aliased_exprs
from tripmart.learning.linear import fit_predictor, null_prediction
from tripmart.models.staging import COORDINATES
from tripmart.models.trips import KNOWN_END, KNOWN_START, STATION_KEYS, add_fact_columns
from tripmart.operators.checkpoints import (
    Measured,
    checkpoint,
    checkpoint_with_metrics,
    ensure_measured,
)
from tripmart.operators.joins import lookup
from tripmart.operators.rows import stack
from tripmart.schemas import MAX_TRIP_SECONDS

# Distances below this range do not reflect the route taken; those above it are GPS errors.
_SAME_PLACE_M, _BAD_FIX_M = 100, 50_000
_LOG_KM = (
    f"IF(distance_m BETWEEN {_SAME_PLACE_M} AND {_BAD_FIX_M}, ln(distance_m / 1000), 0)"
)
_TRIP_FEATURES = {
    "is_loop": f"is_round_trip OR distance_m < {_SAME_PLACE_M}",
    "is_unmeasured": f"distance_m IS NULL OR distance_m > {_BAD_FIX_M}",
    "is_electric": "bike_type = 'electric_bike'",
    "is_weekend": "is_weekend",
}
_DURATION_FEATURES = {
    **_TRIP_FEATURES,
    "log_km": f"rint({_LOG_KM} * 50) / 50",
    "is_round_trip": "is_round_trip",
    "is_casual": "rider_type = 'casual'",
    "is_rush_hour": "NOT is_weekend AND start_hour IN (7, 8, 9, 16, 17, 18)",
}
# Categorical features that are target-encoded using the log odds of a casual rider.
_CONTEXT_FEATURES = {
    "origin": "start_station_key",
    "destination": "end_station_key",
    "hour": "concat_ws(' ', is_weekend, start_hour)",
}
_RIDER_FEATURES = {
    **_TRIP_FEATURES,
    "log_km": f"rint({_LOG_KM} * 4) / 4",
    "log_minutes": "rint(ln(duration_seconds / 60) * 4) / 4",
    "station_odds": "rint((ifnull(origin_odds, 0) + ifnull(destination_odds, 0)) * 2) / 2",
    "hour_odds": "rint(hour_odds * 4) / 4",
}
_TIME_SEGMENTS = {
    "morning": "NOT is_weekend AND start_hour < 12",
    "afternoon": "NOT is_weekend AND start_hour >= 12",
    "weekend": "is_weekend",
}
# Prior strength: at this many trips, a group's own estimate and its prior weigh equally.
_PRIOR_TRIPS = 30


def trip_duration_model(staged: DataFrame, train_before: str) -> DataFrame:
    """Fit a log-linear model; return `predicted_seconds` for later trips between known stations."""
    valid_trips = _trips_with_distance(staged).filter(
        f"is_valid_duration AND {KNOWN_START} AND {KNOWN_END}"
    )
    trips = _with_features(valid_trips, _DURATION_FEATURES)
    is_training = col("trip_date") < train_before
    training_bins = ensure_measured(
        trips.filter(is_training)
        .groupBy(*_DURATION_FEATURES)
        .agg(
            *aliased_exprs({"label": "avg(ln(duration_seconds))", "weight": "count(*)"})
        )
    )
    predicted_seconds = null_prediction()
    if training_bins.rows:
        least_squares = LinearRegression(
            weightCol="weight", solver="normal", regParam=1e-4
        )
        features = [*_DURATION_FEATURES, "log_km * log_km"]
        estimate = exp(fit_predictor(least_squares, training_bins.df, features))
        predicted_seconds = least(greatest(estimate, lit(1)), lit(MAX_TRIP_SECONDS))
    return trips.filter(~is_training).select(
        "ride_id",
        "started_at",
        "duration_seconds",
        predicted_seconds.alias("predicted_seconds"),
    )


def rider_type_model(staged: DataFrame, train_before: str) -> DataFrame:
    """Return `casual_probability` for later trips and trips with a null or invalid rider type."""
    trips = _trips_with_distance(staged).filter("is_valid_duration")
    is_labelled = F.expr("coalesce(rider_type IN ('member', 'casual'), false)")
    is_training = is_labelled & (col("trip_date") < train_before)
    probability = null_prediction()
    if log_odds := _casual_log_odds(trips.filter(is_training)):
        for feature, expr in _CONTEXT_FEATURES.items():
            feature_odds = log_odds.df.filter(f"setting = '{feature}'").select(
                "value", "odds"
            )
            odds_lookup = log_odds.bounding(feature_odds).renamed(
                "value", f"{feature}_odds"
            )
            trips = lookup(
                trips.withColumn("value", F.expr(expr)), odds_lookup, "value"
            )
        trips = _with_features(trips, _RIDER_FEATURES)
        training_bins = checkpoint(
            trips.filter(is_training)
            .groupBy(*_RIDER_FEATURES, F.expr("double(rider_type = 'casual') AS label"))
            .agg(F.expr("count(*) AS weight"))
        )
        logistic = LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-4)
        probability = 1 / (
            1 + exp(-fit_predictor(logistic, training_bins, list(_RIDER_FEATURES)))
        )
    return trips.filter(~is_training).select(
        "ride_id", "started_at", "rider_type", probability.alias("casual_probability")
    )


def destination_model(fact: DataFrame, train_before: str) -> DataFrame:
    """Return `predicted_station` for later trips and trips with no end station.

    Uses the origin's most frequent destination in the same time segment, smoothing sparse counts
    toward its all-week distribution. Unseen origins fall back to the top destination overall.
    """
    trips = fact.filter(KNOWN_START)
    is_training = (col("trip_date") < train_before) & F.expr(KNOWN_END)
    count_exprs = {
        name: f"count_if({cond})"
        for name, cond in {"trips": "true", **_TIME_SEGMENTS}.items()
    }
    routes = checkpoint(
        trips.filter(is_training)
        .groupBy(*STATION_KEYS)
        .agg(*aliased_exprs(count_exprs))
    )
    origins = routes.groupBy("start_station_key").agg(
        F.expr("sum(trips) AS departures")
    )

    def top_destination_sql(score: str) -> str:
        return f"min_by(end_station_key, struct(-({score}), end_station_key))"

    prior = f"{_PRIOR_TRIPS} * trips / departures"
    top_destinations = (
        lookup(routes, origins, "start_station_key")
        .groupBy("start_station_key")
        .agg(
            *aliased_exprs(
                {
                    name: top_destination_sql(f"{name} + {prior}")
                    for name in _TIME_SEGMENTS
                }
            )
        )
    )
    arrivals = routes.groupBy("end_station_key").agg(F.expr("sum(trips) AS trips"))
    (fallback_station,) = arrivals.selectExpr(top_destination_sql("trips")).first()
    segment_predictions = [
        F.expr(f"IF({cond}, {name}, NULL)") for name, cond in _TIME_SEGMENTS.items()
    ]
    prediction = coalesce(*segment_predictions, lit(fallback_station)).alias(
        "predicted_station"
    )
    return lookup(
        trips.filter(~is_training), top_destinations, "start_station_key"
    ).select("ride_id", "started_at", *STATION_KEYS, prediction)


def _trips_with_distance(staged: DataFrame) -> DataFrame:
    return add_fact_columns(staged).withColumn("distance_m", haversine_m(*COORDINATES))


def _with_features(trips: DataFrame, features: Mapping[str, str]) -> DataFrame:
    return trips.withColumns({name: F.expr(sql) for name, sql in features.items()})


def _casual_log_odds(training_df: DataFrame) -> Measured | None:
    """Return the log odds ratio per `setting` and `value`, or None if a rider type is missing."""
    labels = ("casual", "member")
    stack_columns = dict(
        setting=list(map(repr, _CONTEXT_FEATURES)),
        value=list(_CONTEXT_FEATURES.values()),
    )
    counts, totals = checkpoint_with_metrics(
        stack(training_df, ["rider_type"], **stack_columns)
        .groupBy("setting", "value")
        .agg(
            *aliased_exprs(
                {label: f"count_if(rider_type = '{label}')" for label in labels}
            )
        ),
        **{label: f"sum({label})" for label in labels},
    )
    if not all(totals.values()):
        return None
    prior = _PRIOR_TRIPS / sum(totals.values())
    log_casual, log_member = (
        f"ln({label} / {totals[label]} + {prior}D)" for label in labels
    )
    return counts.bounding(
        counts.df.withColumn("odds", F.expr(f"{log_casual} - {log_member}"))
    )
