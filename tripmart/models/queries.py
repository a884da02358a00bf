"""Named queries for the star schema. Each takes a Spark session and a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.dataset import Dataset
from tripmart.models import calendar, daily, history, star
from tripmart.sources.tables import Warehouse, register_view


def stg_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register all landed trips, cleaned and flagged, as the view `stg_trips`."""
    return register_view(Dataset(spark, data_dir).staged, "stg_trips")


def int_station_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register all station observations as the view `int_station_observations`."""
    return register_view(
        Dataset(spark, data_dir).observations, "int_station_observations"
    )


def dim_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the station dimension: most frequent name, median position and group."""
    dataset = Dataset(spark, data_dir)
    return _write_mart(dataset, "dim_station", dataset.stations)


def fct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the trip fact table: station keys, time attributes and validity flags."""
    dataset = Dataset(spark, data_dir)
    return _write_mart(dataset, "fct_trips", dataset.fact)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the calendar dimension over the date range of the landed trips."""
    dataset = Dataset(spark, data_dir)
    return _write_mart(dataset, "dim_date", calendar.dim_date(dataset.fact))


def agg_daily_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the daily aggregate of bike flows per station."""
    dataset = Dataset(spark, data_dir)
    flows = daily.agg_daily_station(dataset.fact, dataset.station_labels)
    return _write_mart(dataset, "agg_daily_station", flows)


def trip_star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip with its start station, end station and calendar attributes."""
    dataset = Dataset(spark, data_dir)
    return star.trip_star_join(dataset.fact, dataset.station_labels)


def station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the SCD Type 2 history of station names and positions."""
    dataset = Dataset(spark, data_dir)
    return _write_mart(
        dataset, "station_history", history.station_history(dataset.staged)
    )


def trips_with_station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip with the station versions that were valid on its start date."""
    staged = Dataset(spark, data_dir).staged
    return history.trips_with_station_history(staged, history.station_history(staged))


def _write_mart(dataset: Dataset, name: str, df: DataFrame) -> DataFrame:
    return Warehouse(dataset.spark, dataset.output("marts")).replace(name, df)
