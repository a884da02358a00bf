"""The trip fact table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripmart.functions.dates import day_name, is_weekend
from tripmart.operators.rows import sentinel_keys
from tripmart.schemas import UNKNOWN

STATION_KEYS = {
    "start_station_key": "start_station_id",
    "end_station_key": "end_station_id",
}
KNOWN_START = f"start_station_key != '{UNKNOWN}'"
KNOWN_END = f"end_station_key != '{UNKNOWN}'"
# Duration in hundredths of a minute. The unrounded value is a multiple of 1/3, so rounding never ties.
CENTIMINUTES = "bigint(rint(duration_seconds * 5 / 3))"

FACT_COLUMNS = (
    "ride_id",
    *STATION_KEYS,
    "trip_date",
    "started_at",
    "ended_at",
    "duration_seconds",
    "duration_minutes",
    "bike_type",
    "rider_type",
    "start_hour",
    "day_name",
    "is_weekend",
    "is_round_trip",
    "is_valid_duration",
    "is_missing_start_station",
    "is_missing_end_station",
    "is_implausible_duration",
)


def trip_time_features(trips: DataFrame) -> DataFrame:
    """Add `trip_date`, `start_hour`, `day_name` and `is_weekend`, derived from `started_at`."""
    return trips.withColumns(
        {
            "trip_date": expr("date(started_at)"),
            "start_hour": expr("bigint(hour(started_at))"),
            "day_name": day_name("started_at"),
            "is_weekend": is_weekend("started_at"),
        }
    )


def round_trip_flag(staged: DataFrame) -> DataFrame:
    """Add `is_round_trip`, which is false if either or both station IDs are null."""
    is_same_station = expr("coalesce(start_station_id = end_station_id, false)")
    return staged.withColumn("is_round_trip", is_same_station)


def valid_duration_flag(staged: DataFrame) -> DataFrame:
    """Add `is_valid_duration`, the single flag consumers use to filter out invalid durations."""
    is_valid = expr("NOT (is_implausible_duration OR is_nonpositive_duration)")
    return staged.withColumn("is_valid_duration", is_valid)


def add_fact_columns(staged: DataFrame) -> DataFrame:
    """Add all fact columns, retaining the staged columns for callers that need coordinates."""
    return (
        sentinel_keys(staged, STATION_KEYS, UNKNOWN)
        .withColumn("duration_minutes", expr(f"{CENTIMINUTES} / 100"))
        .transform(trip_time_features)
        .transform(round_trip_flag)
        .transform(valid_duration_flag)
    )


def fct_trips(staged: DataFrame) -> DataFrame:
    """Build one fact row per staged trip. Missing stations reference the `UNKNOWN` member."""
    return add_fact_columns(staged).selectExpr(*FACT_COLUMNS)
