"""Staging: clean names, derive the duration and add data quality flags. No rows are dropped."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripmart.functions.dates import clock_seconds_sql
from tripmart.functions.text import trimmed_or_null_sql
from tripmart.operators.rows import blank_to_null, conform_columns
from tripmart.schemas import MAX_TRIP_SECONDS

STATION_TEXT = (
    "start_station_name",
    "start_station_id",
    "end_station_name",
    "end_station_id",
)
COORDINATES = ("start_lat", "start_lng", "end_lat", "end_lng")
RENAMES = {"rideable_type": "bike_type", "member_casual": "rider_type"}
DEFECT_FLAGS = {
    "is_missing_start_station": "start_station_id IS NULL",
    "is_missing_end_station": "end_station_id IS NULL",
    "is_missing_end_coords": "end_lat IS NULL OR end_lng IS NULL",
    "is_implausible_duration": f"duration_seconds > {MAX_TRIP_SECONDS}",
    "is_nonpositive_duration": "duration_seconds <= 0",
}

_DURATION_SECONDS_SQL = (
    f"{clock_seconds_sql('ended_at')} - {clock_seconds_sql('started_at')}"
)
_SELECTED_COLUMNS = (
    "ride_id",
    *RENAMES,
    "partition_month",
    "started_at",
    "ended_at",
    "duration_seconds",
    *STATION_TEXT,
    *COORDINATES,
)


def trip_duration(trips: DataFrame) -> DataFrame:
    """Add `duration_seconds`: second boundaries crossed, negative if the end precedes the start."""
    return trips.withColumn("duration_seconds", expr(_DURATION_SECONDS_SQL))


def defect_flags(trips: DataFrame) -> DataFrame:
    """Add the five data quality flags. The duration flags are null when the duration is null."""
    return trips.withColumns({flag: expr(rule) for flag, rule in DEFECT_FLAGS.items()})


def stg_trips(landed: DataFrame) -> DataFrame:
    """Clean and flag landed trips, keeping all rows so downstream models reconcile to the source."""
    conformed = conform_columns(trip_duration(landed), _SELECTED_COLUMNS, RENAMES)
    return defect_flags(blank_to_null(conformed, STATION_TEXT))


def stg_trips_sql(landed: str) -> str:
    """Return `stg_trips` as SQL over a named relation, for use as a catalog view."""
    derived = {"duration_seconds": _DURATION_SECONDS_SQL} | {
        c: trimmed_or_null_sql(c) for c in STATION_TEXT
    }
    select_list = ", ".join(
        f"{derived.get(c, c)} AS {RENAMES.get(c, c)}" for c in _SELECTED_COLUMNS
    )
    flags = ", ".join(f"{rule} AS {flag}" for flag, rule in DEFECT_FLAGS.items())
    return f"SELECT *, {flags} FROM (SELECT {select_list} FROM {landed})"
