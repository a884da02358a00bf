"""Explicit schemas and constants for the trip feed.

Schemas are never inferred: inference would read the station id `9104.10` as the number 9104.1.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BYTES = BinaryType()
FLAG = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE, WALL_CLOCK = DateType(), TimestampNTZType()

# Placeholder station key for trips with no recorded station.
UNKNOWN = "UNKNOWN"
# Maximum plausible trip duration: 24 hours.
MAX_TRIP_SECONDS = 86_400

# Accepted values for the categorical columns.
RIDER_TYPES = ("member", "casual")
BIKE_TYPES = ("electric_bike", "classic_bike")
STATION_GROUPS = ("nyc", "jersey_city", "system", "unknown")


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TRIP_TYPES = {
    "ride_id": TEXT,
    "rideable_type": TEXT,
    "started_at": WALL_CLOCK,
    "ended_at": WALL_CLOCK,
    "start_station_name": TEXT,
    "start_station_id": TEXT,
    "end_station_name": TEXT,
    "end_station_id": TEXT,
    "start_lat": DOUBLE,
    "start_lng": DOUBLE,
    "end_lat": DOUBLE,
    "end_lng": DOUBLE,
    "member_casual": TEXT,
}
TRIP_COLUMNS = tuple(TRIP_TYPES)

PUBLISHED_TRIPS_SCHEMA = schema(**TRIP_TYPES, file_month=TEXT)
LANDED_TRIPS_SCHEMA = schema(**TRIP_TYPES, partition_month=TEXT)
# New source columns are stored in a map keyed by column name, so table schemas never change.
EXTRA_COLUMNS = {"extra_columns": MapType(TEXT, TEXT)}
DELIVERED_TRIPS_SCHEMA = schema(**TRIP_TYPES, partition_month=TEXT, **EXTRA_COLUMNS)
ARCHIVES_SCHEMA = schema(archive_name=TEXT, published_at=WALL_CLOCK, content=BYTES)

INPUT_TABLES = {
    "raw_trips": PUBLISHED_TRIPS_SCHEMA,
    "reissued_trips": PUBLISHED_TRIPS_SCHEMA,
    "trip_archives": ARCHIVES_SCHEMA,
    "later_archives": ARCHIVES_SCHEMA,
    "trip_csv_files": schema(file_path=TEXT, file_month=TEXT, content=TEXT),
    "refresh_requests": schema(
        request_id=LONG, requested_at=WALL_CLOCK, origin=TEXT, month_text=TEXT
    ),
    "weather_readings": schema(
        site_id=TEXT, obs_date=DATE, element_code=TEXT, reading=INT, quality_flag=TEXT
    ),
    "weather_sites": schema(
        site_id=TEXT, site_name=TEXT, latitude=DOUBLE, longitude=DOUBLE
    ),
}
