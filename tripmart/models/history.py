"""Type 2 slowly changing dimension (SCD) that tracks station renames and relocations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, isnull, lag, lead, row_number, struct

from tripmart.functions.dates import first_of_month
from tripmart.functions.geo import haversine_m, is_position
from tripmart.models.stations import int_station_observations, station_profile
from tripmart.models.trips import add_fact_columns
from tripmart.operators.checkpoints import ensure_measured
from tripmart.operators.joins import lookup


def station_history(staged: DataFrame, move_threshold_m: float = 50.0) -> DataFrame:
    """Build one row per station version, valid from the first of a month until the next version.

    A new version starts when, compared with the station's previous observed month, its most
    frequent name changes or its median position moves by more than `move_threshold_m` metres.
    """
    observations = (
        int_station_observations(staged, keep=["started_at"])
        .filter(is_position("lat", "lng"))
        .withColumn("valid_from", first_of_month("started_at"))
    )
    station_window = Window.partitionBy("station_id").orderBy("valid_from")
    tracked_columns = ("station_name", "latitude", "longitude")
    is_renamed = expr("station_name IS DISTINCT FROM before.station_name")
    distance = haversine_m(
        "before.latitude", "before.longitude", "latitude", "longitude"
    )
    return (
        station_profile(observations, by=["station_id", "valid_from"])
        .withColumn("before", lag(struct(*tracked_columns)).over(station_window))
        .filter(isnull("before") | is_renamed | (distance > move_threshold_m))
        .select(
            "station_id",
            row_number().over(station_window).cast("bigint").alias("version"),
            *tracked_columns,
            "valid_from",
            lead("valid_from").over(station_window).alias("valid_to"),
        )
    )


def trips_with_station_history(staged: DataFrame, history: DataFrame) -> DataFrame:
    """Join trips to the versions of both stations valid on the start date, one row per trip."""
    versions = ensure_measured(
        history.select(
            "station_id", "version", "station_name", "valid_from", "valid_to"
        )
    )
    valid_on_trip_date = (
        "valid_from <= trip_date AND (valid_to IS NULL OR trip_date < valid_to)"
    )
    trips = add_fact_columns(staged).drop("start_station_name", "end_station_name")
    columns = ["ride_id", "started_at"]
    for endpoint in ("start", "end"):
        join_key = f"{endpoint}_station_id"
        version_columns = [f"{endpoint}_version", f"{endpoint}_station_name"]
        endpoint_versions = versions.renamed(
            join_key, *version_columns, "valid_from", "valid_to"
        )
        trips = lookup(
            trips, endpoint_versions, join_key, where=valid_on_trip_date
        ).drop("valid_from", "valid_to")
        columns += [f"{endpoint}_station_key", *version_columns]
    return trips.select(*columns)
