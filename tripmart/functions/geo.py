"""Geospatial expressions for coordinates and distances on a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

EARTH_RADIUS_M = 6_371_000


def is_position(lat: str, lng: str) -> Column:
    """Return whether both coordinates are non-null and in range. The result is never null."""
    return expr(f"coalesce(abs({lat}) <= 90 AND abs({lng}) <= 180, false)")


def haversine_m(lat1: str, lng1: str, lat2: str, lng2: str) -> Column:
    """Return the great-circle distance in metres, or null if either point is invalid."""
    has_valid_coords = is_position(lat1, lng1) & is_position(lat2, lng2)
    return when(has_valid_coords, expr(haversine_sql(lat1, lng1, lat2, lng2)))


def haversine_sql(lat1: str, lng1: str, lat2: str, lng2: str) -> str:
    """Build SQL for the great-circle distance in metres. Assumes valid coordinates."""
    lat_term = f"pow(sin(radians({lat2} - {lat1}) / 2), 2)"
    lng_term = f"pow(sin(radians({lng2} - {lng1}) / 2), 2)"
    half_chord = f"sqrt(least({lat_term} + cos(radians({lat1})) * cos(radians({lat2})) * {lng_term}, 1))"
    return f"{2 * EARTH_RADIUS_M} * asin({half_chord})"


def cartesian(lat: str, lng: str) -> dict[str, Column]:
    """Return geocentric `x`, `y` and `z` in metres, continuous at the poles and antimeridian."""
    return {
        "x": expr(f"{EARTH_RADIUS_M} * cos(radians({lat})) * cos(radians({lng}))"),
        "y": expr(f"{EARTH_RADIUS_M} * cos(radians({lat})) * sin(radians({lng}))"),
        "z": expr(f"{EARTH_RADIUS_M} * sin(radians({lat}))"),
    }


def z_order(lat: str, lng: str) -> Column:
    """Return the Z-order (Morton) index on a 1 m grid. Nearby points usually sort together."""

    def spread_bits(degrees: str) -> str:
        # Parsing the binary digits as base 4 interleaves them with zero bits.
        return f"bigint(conv(bin(floor(({degrees} + 180) * 100000)), 4, 10))"

    return expr(f"2 * {spread_bits(lat)} + {spread_bits(lng)}")
