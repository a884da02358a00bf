"""Named report queries. Each takes a SparkSession and a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.analytics import demand, estimates, fleet, routes, weather
from tripmart.dataset import Dataset
from tripmart.functions.dates import month_key
from tripmart.sources.tables import MonthlyTable


def hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's hourly demand profile for weekdays and weekends."""
    return demand.hourly_demand_profile(Dataset(spark, data_dir).fact)


def ridership_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a ridership cube over month, station group, rider type and bike type."""
    dataset = Dataset(spark, data_dir)
    return demand.ridership_cube(dataset.fact, dataset.station_labels)


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact trip duration percentiles by month, rider type and bike type."""
    return demand.duration_percentiles(Dataset(spark, data_dir).fact)


def top_stations_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's ten busiest stations with their prior-month rank."""
    dataset = Dataset(spark, data_dir)
    return demand.top_stations_monthly(dataset.fact, dataset.station_labels)


def station_rolling_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily series per station with rolling demand and cumulative net flow."""
    return demand.station_rolling_demand(Dataset(spark, data_dir).fact)


def route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the origin-destination matrix: trip count, mean duration, rank and reverse trips."""
    return routes.route_matrix(Dataset(spark, data_dir).fact)


def trip_distance_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the straight-line distance and speed of each trip."""
    return routes.trip_distance_speed(Dataset(spark, data_dir).staged)


def station_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's five nearest neighbours within 500 m."""
    return routes.station_neighbours(Dataset(spark, data_dir).stations)


def station_rebalancing_need(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bikes and free docks required per station and day."""
    return fleet.station_rebalancing_need(Dataset(spark, data_dir).fact)


def concurrent_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly active rides and peak concurrency for fleet sizing."""
    return fleet.concurrent_rides(Dataset(spark, data_dir).fact)


def daily_weather_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily ridership joined with city-wide weather."""
    dataset = Dataset(spark, data_dir)
    return weather.daily_weather_demand(dataset.fact, dataset.table("weather_readings"))


def station_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station-day with rainfall from the nearest reporting weather site."""
    dataset = Dataset(spark, data_dir)
    readings_df = dataset.table("weather_readings")
    sites_df = dataset.table("weather_sites")
    return weather.station_daily_weather(
        dataset.fact, dataset.station_positions, readings_df, sites_df
    )


def approx_station_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median station positions within a small rank error."""
    return estimates.approx_station_positions(Dataset(spark, data_dir).observations)


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail trip durations per start station and system-wide."""
    return estimates.approx_duration_quantiles(Dataset(spark, data_dir).fact)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly sketches, then read them back to estimate distinct rides and routes."""
    dataset = Dataset(spark, data_dir)
    sketches_df = estimates.monthly_sketches(dataset.fact)
    sketch_table = MonthlyTable.like(
        sketches_df, dataset.output("sketches"), month_key("first_day")
    )
    sketch_table.replace(sketches_df)
    return estimates.approx_distinct_counts(sketch_table.read())


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes that account for at least 0.1% of trips, with bounded-error counts."""
    return estimates.approx_frequent_routes(Dataset(spark, data_dir).fact)
