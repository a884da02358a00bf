"""Daily demand joined with daily weather."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripmart.functions.geo import haversine_sql, is_position
from tripmart.functions.sql import aliased_exprs
from tripmart.models.daily import STATION_DAY_KEYS, daily_ridership, net_flow
from tripmart.models.stations import station_locations
from tripmart.operators.joins import lookup
from tripmart.schemas import UNKNOWN

# Sentinel value for a missing reading.
_MISSING_VALUE = -9999
# Output column -> (element code, divisor that converts source units to output units).
_ELEMENTS = {
    "tmax_c": ("TMAX", 10),
    "tmin_c": ("TMIN", 10),
    "prcp_mm": ("PRCP", 10),
    "snow_mm": ("SNOW", 1),
}


def site_weather(readings_df: DataFrame) -> DataFrame:
    """Pivot to one row per site and `date_day`, with each element's maximum valid reading."""
    max_readings = {
        column: f"max(reading) FILTER (WHERE element_code = '{code}') / {divisor}"
        for column, (code, divisor) in _ELEMENTS.items()
    }
    return (
        readings_df.filter(
            f"reading != {_MISSING_VALUE} AND coalesce(trim(quality_flag), '') = ''"
        )
        .groupBy("site_id", expr("obs_date AS date_day"))
        .agg(*aliased_exprs(max_readings))
    )


def city_weather(readings_df: DataFrame) -> DataFrame:
    """Compute daily medians across weather sites. Assumes a small, fixed number of sites."""
    medians = {column: f"median({column})" for column in _ELEMENTS}
    return site_weather(readings_df).groupBy("date_day").agg(*aliased_exprs(medians))


def daily_weather_demand(fact_df: DataFrame, readings_df: DataFrame) -> DataFrame:
    """Join each calendar day's ridership with city-wide weather, leaving missing readings null."""
    return daily_ridership(fact_df).join(city_weather(readings_df), "date_day", "left")


def station_daily_weather(
    fact_df: DataFrame,
    stations_df: DataFrame,
    readings_df: DataFrame,
    sites_df: DataFrame,
) -> DataFrame:
    """Enrich each active station-day with rainfall from the nearest site reporting that day.

    The few site reports per day are collected into an array to avoid join fan-out.
    """
    locations_df = station_locations(stations_df).withColumnRenamed(
        "place_id", "station_key"
    )
    flows_df = net_flow(fact_df).filter(f"station_key != '{UNKNOWN}'")
    station_days_df = lookup(flows_df, locations_df, "station_key")
    rainfall_df = (
        site_weather(readings_df)
        .filter("prcp_mm IS NOT NULL")
        .join(sites_df.filter(is_position("latitude", "longitude")), "site_id")
        .groupBy(expr("date_day AS trip_date"))
        .agg(
            expr(
                "collect_list(struct(site_id, latitude, longitude, prcp_mm)) AS reports"
            )
        )
    )
    distance = haversine_sql(
        "place_lat", "place_lng", "site.latitude", "site.longitude"
    )
    candidate = f"struct({distance} AS distance_m, site.site_id AS site_id, site.prcp_mm AS prcp_mm)"
    return (
        lookup(station_days_df, rainfall_df, "trip_date", where="place_lat IS NOT NULL")
        .withColumn(
            "nearest", expr(f"array_min(transform(reports, site -> {candidate}))")
        )
        .select(
            *STATION_DAY_KEYS,
            "trips_started",
            "trips_ended",
            "nearest.site_id",
            "nearest.distance_m",
            "nearest.prcp_mm",
        )
    )
