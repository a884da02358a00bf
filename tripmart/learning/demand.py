"""Predict system-wide and per-station daily demand from weather and calendar features."""

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_sub,
    datediff,
    exp,
    explode,
    expr,
    ifnull,
    lit,
    sequence,
    try_divide,
    when,
)

from tripmart.analytics.weather import city_weather
from tripmart.functions.dates import first_of_month, is_weekend
from tripmart.functions.sql import aliased_exprs
from tripmart.learning.linear import fit_predictor, null_prediction
from tripmart.operators.checkpoints import checkpoint, checkpoint_with_metrics
from tripmart.operators.joins import lookup
from tripmart.operators.series import fill_idle_days
from tripmart.schemas import UNKNOWN

# Readings are clipped so that outliers cannot distort the fit. Temperature is a proxy for
# seasonality, which lets the model generalize to months outside the training data.
_SCALED_TEMPERATURE = "(least(greatest(tmax_c, -15), 40) - 15) / 10"
_DAY_FEATURES = (
    _SCALED_TEMPERATURE,
    f"pow({_SCALED_TEMPERATURE}, 2)",
    "least(greatest(prcp_mm, 0), 60) / 10",
    "least(greatest(snow_mm, 0), 300) / 100",
    "weekday(date_day) >= 5",
)
# Stations open, close and change, so departure weights decay exponentially with age.
_HALF_LIFE_DAYS = 45
# Prior strength: at this many departures, the station and system weekend ratios weigh equally.
_WEEKEND_PRIOR = 20


def weather_demand_model(
    days: DataFrame, holdout_filter: str = "day(date_day) % 5 = 0"
) -> DataFrame:
    """Predict the `daily_weather_demand` rows matching `holdout_filter`, training on the rest."""
    days = checkpoint(days.filter("tmax_c IS NOT NULL AND prcp_mm IS NOT NULL"))
    prediction = expected_trips(days.filter(f"NOT ({holdout_filter})"))
    return days.filter(holdout_filter).select(
        "date_day", "trips", prediction.alias("predicted_trips")
    )


def expected_trips(training_days: DataFrame) -> Column:
    """Fit a Poisson regression of daily `trips` on weather and day type; return its prediction."""
    if training_days.isEmpty():
        return null_prediction()
    poisson = GeneralizedLinearRegression(family="poisson", regParam=1e-3, tol=1e-4)
    labelled = training_days.withColumn("label", expr("double(trips)"))
    return exp(fit_predictor(poisson, labelled, _DAY_FEATURES))


def station_demand_forecast(
    fact: DataFrame, readings: DataFrame, horizon_days: int = 28
) -> DataFrame:
    """Forecast each station's departures for the last `horizon_days` of `fact` from earlier days.

    Per-station counts are too noisy to estimate weather effects, so system-wide trips are
    forecast first and then allocated to stations by their recent share of departures.
    """
    group_keys = aliased_exprs(
        {"station_key": "start_station_key", "date_day": "trip_date"}
    )
    departures, metrics = checkpoint_with_metrics(
        fact.groupBy(*group_keys).agg(expr("count(*) AS trips")),
        last_day="max(date_day)",
    )
    last_day = lit(metrics["last_day"]).cast("date")
    age_days = datediff(last_day, "date_day") - horizon_days
    is_training = age_days >= 0

    days = checkpoint(_days_with_weather(departures.df, readings))
    system_trips = expected_trips(days.filter(is_training)).alias("system_trips")
    system_forecast = days.filter(~is_training).select("date_day", system_trips)
    shares = _recent_shares(
        departures.df.filter(is_training), F.pow(0.5, age_days / _HALF_LIFE_DAYS)
    )
    forecast_dates = explode(sequence(date_sub(last_day, horizon_days - 1), last_day))
    share = when(is_weekend("date_day"), col("weekend_share")).otherwise(
        col("weekday_share")
    )
    station_days = shares.withColumn("date_day", forecast_dates).withColumn(
        "share", share
    )
    return (
        lookup(station_days, system_forecast, "date_day")
        .join(departures.df.filter(~is_training), ["station_key", "date_day"], "left")
        .selectExpr(
            "station_key",
            "date_day",
            "coalesce(trips, 0) AS trips_started",
            "round(share * system_trips, 4) AS predicted_trips",
        )
    )


def _days_with_weather(departures: DataFrame, readings: DataFrame) -> DataFrame:
    """Join gap-filled daily totals to weather, imputing `tmax_c` with the monthly mean or 15 C."""
    totals = departures.groupBy("date_day").agg(expr("sum(trips) AS trips"))
    monthly_mean = avg("tmax_c").over(Window.partitionBy(first_of_month("date_day")))
    return (
        fill_idle_days(totals, "date_day", ["trips"])
        .join(city_weather(readings), "date_day", "left")
        .withColumn("tmax_c", coalesce("tmax_c", monthly_mean, lit(15.0)))
    )


def _recent_shares(history: DataFrame, weight: Column) -> DataFrame:
    """Return each station's weighted share of system-wide weekday and weekend departures."""
    weighted_trips = col("trips") * weight
    stations, system_metrics = checkpoint_with_metrics(
        history.groupBy("station_key").agg(
            F.sum(weighted_trips).alias("any_day"),
            F.sum(weighted_trips * is_weekend("date_day").cast("int")).alias("weekend"),
        ),
        any_day="sum(any_day)",
        weekend_habit="try_divide(sum(weekend), sum(any_day))",
    )
    overall_share = try_divide("any_day", lit(system_metrics["any_day"]))
    prior_ratio = lit(system_metrics["weekend_habit"])
    weekend_ratio = (col("weekend") + _WEEKEND_PRIOR * prior_ratio) / (
        col("any_day") + _WEEKEND_PRIOR
    )

    def scale_share(ratio: Column, baseline: Column) -> Column:
        return ifnull(overall_share, lit(0)) * ifnull(
            try_divide(ratio, baseline), lit(1)
        )

    return stations.df.filter(f"station_key != '{UNKNOWN}'").select(
        "station_key",
        scale_share(weekend_ratio, prior_ratio).alias("weekend_share"),
        scale_share(1 - weekend_ratio, 1 - prior_ratio).alias("weekday_share"),
    )
