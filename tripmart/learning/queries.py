"""Model entry points. Each takes a Spark session and a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.analytics.weather import daily_weather_demand
from tripmart.dataset import Dataset
from tripmart.learning import anomalies, clusters, demand, trips

CUTOFF = "2024-11-01"


def weather_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ridership for every fifth day of the month from weather and calendar features."""
    data = Dataset(spark, data_dir)
    days = daily_weather_demand(data.fact, data.table("weather_readings"))
    return demand.weather_demand_model(days)


def station_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each station's daily departures for the last four weeks from earlier data."""
    data = Dataset(spark, data_dir)
    return demand.station_demand_forecast(data.fact, data.table("weather_readings"))


def trip_duration_model(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Predict the duration of each trip on or after `cutoff`."""
    return trips.trip_duration_model(Dataset(spark, data_dir).staged, cutoff)


def rider_type_model(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Predict the casual rider probability for unlabelled trips and trips on or after `cutoff`."""
    return trips.rider_type_model(Dataset(spark, data_dir).staged, cutoff)


def destination_model(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Predict the end station for trips missing one and trips on or after `cutoff`."""
    return trips.destination_model(Dataset(spark, data_dir).fact, cutoff)


def station_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into three clusters by hourly usage, e.g. morning, evening and leisure."""
    return clusters.station_usage_clusters(Dataset(spark, data_dir).fact)


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each trip for anomalies in duration, distance, speed and timing."""
    return anomalies.trip_anomaly_scores(Dataset(spark, data_dir).staged)
