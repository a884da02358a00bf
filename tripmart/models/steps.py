"""Named queries that expose each model transformation so its output can be inspected separately.

Each query takes a Spark session and a data directory.
"""

from pyspark.sql import DataFrame, SparkSession

from tripmart.dataset import Dataset
from tripmart.models import calendar, daily, staging, stations, trips
from tripmart.operators import rows, series
from tripmart.operators.joins import distinct_keys
from tripmart.schemas import UNKNOWN

_TRIP_ID_COLUMNS = ("ride_id", "started_at")


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw trips with columns renamed to match the model schema."""
    raw_trips = Dataset(spark, data_dir).landed
    return rows.conform_columns(raw_trips, raw_trips.columns, staging.RENAMES)


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conformed trips with station IDs and names trimmed and blanks set to null."""
    return rows.blank_to_null(conform_columns(spark, data_dir), staging.STATION_TEXT)


def trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's duration in seconds and minutes."""
    fact = Dataset(spark, data_dir).fact
    return fact.select(
        *_TRIP_ID_COLUMNS, "ended_at", "duration_seconds", "duration_minutes"
    )


def defect_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five data quality flags for each trip."""
    return Dataset(spark, data_dir).staged.select(
        *_TRIP_ID_COLUMNS, *staging.DEFECT_FLAGS
    )


def sentinel_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's station keys, using `UNKNOWN` for missing stations."""
    keyed = rows.sentinel_keys(
        Dataset(spark, data_dir).staged, trips.STATION_KEYS, UNKNOWN
    )
    return keyed.select(*_TRIP_ID_COLUMNS, *trips.STATION_KEYS)


def trip_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's start date, start hour, day name and weekend flag."""
    features = trips.trip_time_features(Dataset(spark, data_dir).landed)
    return features.select(
        *_TRIP_ID_COLUMNS, "trip_date", "start_hour", "day_name", "is_weekend"
    )


def round_trip_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag trips that start and end at the same station."""
    return trips.round_trip_flag(Dataset(spark, data_dir).staged).select(
        *_TRIP_ID_COLUMNS, "is_round_trip"
    )


def valid_duration_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag trips whose duration is valid for use in averages."""
    flagged = trips.valid_duration_flag(Dataset(spark, data_dir).staged)
    return flagged.select(*_TRIP_ID_COLUMNS, "duration_seconds", "is_valid_duration")


def stack_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot trips into one row per endpoint, including endpoints with no station."""
    return stations.stack_endpoints(
        Dataset(spark, data_dir).staged, keep=_TRIP_ID_COLUMNS
    )


def require_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations that have both coordinates and so feed the station dimension."""
    return rows.require_present(Dataset(spark, data_dir).observations, ["lat", "lng"])


def station_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's most common name, median position and geolocated observation count."""
    return stations.station_profile(Dataset(spark, data_dir).observations)


def station_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the group of every observed station ID, including those without coordinates."""
    station_ids = distinct_keys(Dataset(spark, data_dir).observations, ["station_id"])
    return stations.station_group(station_ids)


def add_unknown_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and group of each station, including the `UNKNOWN` member."""
    return Dataset(spark, data_dir).station_labels


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest trip dates."""
    return series.date_bounds(Dataset(spark, data_dir).fact, "trip_date")


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per day from the earliest to the latest trip date."""
    return series.date_spine(Dataset(spark, data_dir).fact, "trip_date")


def calendar_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date spine with calendar attributes."""
    return calendar.add_calendar_attributes(date_spine(spark, data_dir))


def daily_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return departure counts, mean duration and rider mix per station and day."""
    return daily.daily_departures(Dataset(spark, data_dir).fact)


def daily_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arrival counts per station and day."""
    return daily.daily_arrivals(Dataset(spark, data_dir).fact)


def net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return departures, arrivals and net bike flow per station and day."""
    return daily.net_flow(Dataset(spark, data_dir).fact)


def enrich_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily net flows enriched with station name and group."""
    dataset = Dataset(spark, data_dir)
    return daily.enrich_station(daily.net_flow(dataset.fact), dataset.station_labels)
