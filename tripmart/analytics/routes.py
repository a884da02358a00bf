"""Route reports: origin-destination matrix, trip distance and speed, and nearest stations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, greatest, least, lit, row_number

from tripmart.functions.geo import haversine_m, is_position
from tripmart.functions.sql import aliased_exprs
from tripmart.models.staging import COORDINATES
from tripmart.models.stations import station_locations
from tripmart.models.trips import STATION_KEYS, valid_duration_flag
from tripmart.operators.checkpoints import ensure_measured
from tripmart.operators.joins import lookup
from tripmart.operators.nearest import nearest_places
from tripmart.operators.ordered import running_totals


def route_matrix(fact_df: DataFrame) -> DataFrame:
    """Compute each route's trips, mean duration, share and rank by origin, and reverse trips."""
    station_pair_window = Window.partitionBy(
        least(*STATION_KEYS), greatest(*STATION_KEYS)
    )
    outbound_trips = expr("IF(start_station_key = end_station_key, 0, trips)")
    mean_seconds = "avg(duration_seconds) FILTER (WHERE is_valid_duration)"
    routes_df = (
        fact_df.groupBy(*STATION_KEYS)
        .agg(
            *aliased_exprs({"trips": "count(*)", "avg_duration_seconds": mean_seconds})
        )
        .withColumn(
            "reverse_trips", F.sum("trips").over(station_pair_window) - outbound_trips
        )
        .withColumn("routes", lit(1))
    )
    rank_order = [desc("trips"), "end_station_key"]
    origin_totals_df = running_totals(
        routes_df, ["start_station_key"], rank_order, ["trips", "routes"]
    )
    return origin_totals_df.selectExpr(
        *STATION_KEYS,
        "trips",
        "avg_duration_seconds",
        "trips / trips_total AS share_of_origin",
        "routes_before + 1 AS destination_rank",
        "reverse_trips",
    )


def trip_distance_speed(staged_df: DataFrame, max_speed_kmh: float = 50.0) -> DataFrame:
    """Compute each trip's straight-line distance and speed, and flag implausible speeds."""
    return (
        valid_duration_flag(staged_df)
        .withColumn("distance_m", haversine_m(*COORDINATES))
        .selectExpr(
            "ride_id",
            "started_at",
            "distance_m",
            "3.6D * distance_m / IF(is_valid_duration, duration_seconds, NULL) AS speed_kmh",
        )
        .withColumn("is_implausible_speed", col("speed_kmh") > max_speed_kmh)
    )


def station_neighbours(
    stations_df: DataFrame, k: int = 5, radius_m: float = 500.0
) -> DataFrame:
    """Find each station's `k` nearest neighbours within `radius_m` and flag matching names."""
    geolocated = ensure_measured(
        stations_df.filter(is_position("latitude", "longitude"))
    )
    origins_df = geolocated.df.withColumnsRenamed(
        {"latitude": "lat", "longitude": "lng"}
    )
    names_df = geolocated.df.selectExpr(
        "station_id AS place_id", "station_name AS place_name"
    )
    distance_mm = "round(distance_m * 1000)"
    # Request k + 1 candidates because each station also matches itself.
    candidates = nearest_places(
        origins_df, station_locations(geolocated.df), k + 1, radius_m, distance_mm
    )
    distance_window = Window.partitionBy("station_id").orderBy(
        expr(distance_mm), "place_id"
    )
    neighbours_df = (
        lookup(
            origins_df,
            candidates,
            ["lat", "lng"],
            "inner",
            where="place_id != station_id",
        )
        .withColumn("neighbour_rank", row_number().over(distance_window).cast("bigint"))
        .filter(f"neighbour_rank <= {k}")
    )
    return lookup(neighbours_df, geolocated.bounding(names_df), "place_id").selectExpr(
        "station_id",
        "neighbour_rank",
        "place_id AS neighbour_id",
        "distance_m",
        "coalesce(station_name = place_name, false) AS same_name",
    )
