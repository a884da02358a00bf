"""Demand reports by time period, station, rider type and bike type."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, desc, expr

from tripmart.functions.dates import first_of_month, year_month
from tripmart.functions.sql import aliased_exprs
from tripmart.models.calendar import dim_date
from tripmart.models.daily import enrich_station, net_flow
from tripmart.models.stations import deduplicate_unknown_key
from tripmart.models.trips import STATION_KEYS
from tripmart.operators.checkpoints import checkpoint
from tripmart.operators.ordered import exact_quantiles, add_row_number
from tripmart.operators.rows import stack
from tripmart.operators.series import fill_idle_days
from tripmart.schemas import UNKNOWN

DURATION_PERCENTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def hourly_demand_profile(fact_df: DataFrame) -> DataFrame:
    """Return departure totals, daily averages and shares by station, weekend flag and hour."""
    group_keys = ["station_key", "is_weekend", "start_hour"]
    hourly_df = checkpoint(
        fact_df.withColumnRenamed("start_station_key", "station_key")
        .groupBy(*group_keys)
        .agg(
            *aliased_exprs(
                {
                    "departures": "count(*)",
                    "span": "array(min(trip_date), max(trip_date))",
                }
            )
        )
    )
    calendar_df = dim_date(hourly_df.selectExpr("explode(span) AS trip_date"))
    day_counts_df = calendar_df.groupBy("is_weekend").agg(expr("count(*) AS days"))
    total_departures = F.sum("departures").over(
        Window.partitionBy("station_key", "is_weekend")
    )
    return hourly_df.join(broadcast(day_counts_df), "is_weekend").select(
        *group_keys,
        "departures",
        expr("departures / days AS departures_per_day"),
        (col("departures") / total_departures).alias("share_of_day"),
    )


def ridership_cube(fact_df: DataFrame, stations_df: DataFrame) -> DataFrame:
    """Build a ridership cube over month, station group, rider type and bike type.

    `rolled_up` is the grouping ID, with one bit set per rolled-up dimension. Trips are
    pre-aggregated by station because the cube expands each input row into 16 grouping sets.
    """
    station_totals_df = fact_df.groupBy(
        first_of_month("trip_date").alias("month"),
        expr("start_station_key AS station_key"),
        "rider_type",
        "bike_type",
    ).agg(
        expr("count(*) AS trips"),
        expr("count_if(is_round_trip) AS round_trips"),
        expr("count_if(is_valid_duration) AS timed_trips"),
        expr("sum(duration_seconds) FILTER (WHERE is_valid_duration) AS seconds"),
    )
    dimensions = ["year_month", "station_group", "rider_type", "bike_type"]
    measures = {
        "trips": "sum(trips)",
        "round_trips": "sum(round_trips)",
        "start_stations": f"count(DISTINCT nullif(station_key, '{UNKNOWN}'))",
        "avg_duration_seconds": "try_divide(sum(seconds), sum(timed_trips))",
    }
    return (
        enrich_station(station_totals_df, deduplicate_unknown_key(stations_df))
        .withColumn("year_month", year_month("month"))
        .cube(*dimensions)
        .agg(expr("int(grouping_id()) AS rolled_up"), *aliased_exprs(measures))
        .select("rolled_up", *dimensions, *measures)
    )


def duration_percentiles(fact_df: DataFrame) -> DataFrame:
    """Compute exact percentiles of valid trip durations by month, rider type and bike type."""
    valid_df = fact_df.filter("is_valid_duration").withColumn(
        "month", first_of_month("trip_date")
    )
    type_cols = ["rider_type", "bike_type"]
    quantiles_df = exact_quantiles(
        valid_df, ["month", *type_cols], "duration_seconds", DURATION_PERCENTILES
    )
    return quantiles_df.select(
        year_month("month").alias("year_month"),
        *type_cols,
        expr("n AS trips"),
        *DURATION_PERCENTILES,
    )


def top_stations_monthly(
    fact_df: DataFrame, stations_df: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return monthly top stations by departures plus arrivals, with prior-month rank and activity."""
    activity_df = (
        stack(fact_df, ["trip_date"], station_key=list(STATION_KEYS))
        .filter(f"station_key != '{UNKNOWN}'")
        .groupBy(first_of_month("trip_date").alias("month"), "station_key")
        .agg(expr("count(*) AS activity"))
    )
    ranked_df = add_row_number(
        activity_df, ["month"], [desc("activity"), "station_key"], "station_rank"
    )
    previous_month_df = ranked_df.selectExpr(
        "add_months(month, 1) AS month",
        "station_key",
        "station_rank AS previous_rank",
        "activity AS previous_activity",
    )
    top_stations_df = ranked_df.filter(f"station_rank <= {top_n}")
    comparison_df = top_stations_df.join(
        previous_month_df, ["month", "station_key"], "left"
    )
    return enrich_station(comparison_df, stations_df).select(
        year_month("month").alias("year_month"),
        "station_rank",
        "station_key",
        "station_name",
        "activity",
        "previous_rank",
        expr("coalesce(previous_activity, 0) AS previous_activity"),
    )


def station_rolling_demand(fact_df: DataFrame) -> DataFrame:
    """Return gap-filled station-days with 7- and 28-day moving averages and cumulative net flow."""
    active_days_df = net_flow(fact_df).filter(f"station_key != '{UNKNOWN}'")
    count_cols = ["trips_started", "net_flow"]
    daily_df = fill_idle_days(
        active_days_df, "trip_date", count_cols, by=["station_key"]
    )
    station_window = Window.partitionBy("station_key").orderBy("date_day")
    return daily_df.withColumnRenamed("trip_date", "date_day").withColumns(
        {
            "avg_started_7d": avg("trips_started").over(
                station_window.rowsBetween(-6, 0)
            ),
            "avg_started_28d": avg("trips_started").over(
                station_window.rowsBetween(-27, 0)
            ),
            "cumulative_net_flow": F.sum("net_flow").over(station_window),
        }
    )
