"""The station dimension. There is no station feed, so stations are derived from trip endpoints."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, when

from tripmart.functions.geo import is_position
from tripmart.functions.sql import first_match, aliased_exprs
from tripmart.operators.checkpoints import Measured, checkpoint_with_metrics
from tripmart.operators.joins import lookup
from tripmart.operators.ordered import quantiles_from_counts
from tripmart.operators.rows import require_present, stack, union_all
from tripmart.schemas import UNKNOWN

_ENDPOINTS = ("start", "end")
_ENDPOINT_COLUMNS = ("station_id", "station_name", "lat", "lng")
# Station id prefix for each group; the last entry is the catch-all.
_GROUP_PREFIXES = {"system": "SYS", "jersey_city": "JC", "nyc": ""}
# The unknown dimension member for trips without a station, as SQL expressions.
_UNKNOWN_MEMBER = {
    "station_id": f"'{UNKNOWN}'",
    "station_name": "'Unknown'",
    "latitude": "double(NULL)",
    "longitude": "double(NULL)",
    "observation_count": "0L",
    "station_group": "'unknown'",
}
# Pick the non-null name with the highest count `n`; ties go to the name that sorts first.
_MODAL_NAME_AGG = {
    "station_name": "min_by(station_name, struct(station_name IS NULL, -n, station_name))",
}
_AXES = {"lat": "latitude", "lng": "longitude"}
# A bucket is about 3 m wide. Out-of-range values and NaN fall into the two outermost buckets.
_COORDINATE_BUCKET_SQL = "int(floor(least(greatest({}, -181), 181) * 32768))"


def stack_endpoints(staged: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot each trip into two rows of `trip_end`, `station_id`, `station_name`, `lat`, `lng`."""
    source_columns = {
        column: [f"{endpoint}_{column}" for endpoint in _ENDPOINTS]
        for column in _ENDPOINT_COLUMNS
    }
    return stack(
        staged,
        keep,
        trip_end=[repr(endpoint) for endpoint in _ENDPOINTS],
        **source_columns,
    )


def int_station_observations(staged: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one observation for each trip endpoint that has a station id."""
    return require_present(stack_endpoints(staged, keep), ["station_id"]).drop(
        "trip_end"
    )


def int_station_observations_sql(staged: str) -> str:
    """Return `int_station_observations` as SQL over a named relation, for use as a catalog view."""
    values = ", ".join(
        f"{endpoint}_{column}"
        for endpoint in _ENDPOINTS
        for column in _ENDPOINT_COLUMNS
    )
    endpoints_sql = f"SELECT stack({len(_ENDPOINTS)}, {values}) AS ({', '.join(_ENDPOINT_COLUMNS)}) FROM {staged}"
    return f"SELECT * FROM ({endpoints_sql}) WHERE station_id IS NOT NULL"


def station_profile(
    observations: DataFrame, by: Sequence[str] = ("station_id",)
) -> DataFrame:
    """Compute the most frequent name, exact median position and observation count per group.

    Observations without coordinates are ignored. Trips report the bike's position, not the dock's,
    hence the median. Nearly all positions are distinct, so the first scan only builds a histogram
    and the second ranks the values in the buckets containing the median. Even the busiest station
    is spread across partitions, which avoids skew.
    """
    return _build_profile(observations, by, ["station_name"])


def station_group(stations: DataFrame) -> DataFrame:
    """Add `station_group`, since service docks and Jersey City behave differently from NYC."""
    rules = {
        group: f"startswith(station_id, '{prefix}')"
        for group, prefix in _GROUP_PREFIXES.items()
    }
    return stations.withColumn("station_group", first_match(rules))


def add_unknown_member(stations: DataFrame) -> DataFrame:
    """Append the `UNKNOWN` member to preserve referential integrity for trips without a station."""
    values = [f"{_UNKNOWN_MEMBER[column]} AS {column}" for column in stations.columns]
    return stations.unionByName(
        stations.sparkSession.sql(f"SELECT {', '.join(values)}")
    )


def dim_station(observations: DataFrame) -> DataFrame:
    """Build one row per station observed with coordinates, plus the `UNKNOWN` member."""
    return add_unknown_member(station_group(station_profile(observations)))


def station_labels(observations: DataFrame) -> DataFrame:
    """Return the id, name and group columns of `dim_station` without computing the medians."""
    return labels_from_name_counts(count_station_names(observations))


def count_station_names(observations: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the observations that have coordinates per station and name, as `n`."""
    return _count_attribute_values(
        require_present(observations, _AXES), [*by, "station_id"], "station_name"
    )


def labels_from_name_counts(name_counts: DataFrame) -> DataFrame:
    """Build `station_labels` from one count per station and name."""
    return add_unknown_member(
        station_group(
            name_counts.groupBy("station_id").agg(*aliased_exprs(_MODAL_NAME_AGG))
        )
    )


def station_positions(observations: DataFrame) -> DataFrame:
    """Return the id and position columns of `dim_station` without reading station names."""
    return _build_profile(observations, ["station_id"], [])


def station_locations(stations: DataFrame) -> DataFrame:
    """Return stations with a valid position as `place_id`, `place_lat` and `place_lng`."""
    return stations.filter(is_position("latitude", "longitude")).selectExpr(
        "station_id AS place_id", "latitude AS place_lat", "longitude AS place_lng"
    )


def deduplicate_unknown_key(df: DataFrame, key: str = "station_id") -> DataFrame:
    """Drop any real station whose key is `UNKNOWN`, so that only the sentinel row has that key."""
    return df.filter(f"{key} != '{UNKNOWN}' OR station_group = 'unknown'")


def _build_profile(
    observations: DataFrame, by: Sequence[str], name_columns: list[str]
) -> DataFrame:
    with_coords = require_present(observations, _AXES)
    bands, max_band_size = _find_median_bands(with_coords, by, name_columns)
    bounds = bands.bounding(bands.df.drop(*name_columns, "observation_count"))
    # Clamping values to the band's bounds does not change the median.
    clamped = lookup(with_coords, bounds, by, "inner").withColumns(
        {
            axis: expr(f"least(greatest({axis}, {axis}_from), {axis}_to)")
            for axis in _AXES
        }
    )
    value_counts = _count_attribute_values(clamped, by, *_AXES).selectExpr(
        *by, "IF(lat IS NULL, 'lng', 'lat') AS axis", "coalesce(lat, lng) AS value", "n"
    )
    medians = quantiles_from_counts(
        value_counts, [*by, "axis"], "value", {"median": 0.5}, max_band_size
    )
    aggs = {name: f"max({name})" for name in name_columns}
    aggs |= {
        name: f"max(median) FILTER (WHERE axis = '{axis}')"
        for axis, name in _AXES.items()
    }
    aggs |= {"observation_count": "max(observation_count)"}
    return union_all([bands.df, medians]).groupBy(*by).agg(*aliased_exprs(aggs))


def _find_median_bands(
    observations: DataFrame, by: Sequence[str], name_columns: list[str]
) -> tuple[Measured, int]:
    """Compute each station's name, count and, per axis, a narrow band containing the median.

    Also returns an upper bound on the number of values in any one band.
    """
    buckets = {
        f"{axis}_bucket": expr(_COORDINATE_BUCKET_SQL.format(axis)) for axis in _AXES
    }
    min_max_aggs = {
        f"{func}_{axis}": f"{func}({axis})" for axis in _AXES for func in ("min", "max")
    }
    counts = _count_attribute_values(
        observations.withColumns(buckets), by, *name_columns, *buckets, **min_max_aggs
    )
    station_window = Window.partitionBy(*by)
    median_flags = {}
    aggs = dict(_MODAL_NAME_AGG if name_columns else {})
    for axis in _AXES:
        axis_count = F.sum(when(isnotnull(f"{axis}_bucket"), col("n")))
        running_total = axis_count.over(station_window.orderBy(*buckets))
        half_total = axis_count.over(station_window) / 2
        contains_median = (running_total >= half_total) & (
            running_total - col("n") <= half_total
        )
        median_flags[f"{axis}_middle"] = isnotnull(f"{axis}_bucket") & contains_median
        aggs[f"{axis}_from"] = f"min(min_{axis}) FILTER (WHERE {axis}_middle)"
        aggs[f"{axis}_to"] = f"max(max_{axis}) FILTER (WHERE {axis}_middle)"
    aggs["observation_count"] = "sum(n) FILTER (WHERE lat_bucket IS NOT NULL)"
    aggs["inside"] = "sum(n) FILTER (WHERE lat_middle OR lng_middle)"
    bands = counts.withColumns(median_flags).groupBy(*by).agg(*aliased_exprs(aggs))
    checkpointed, metrics = checkpoint_with_metrics(
        bands, most="coalesce(max(inside), 0)"
    )
    return checkpointed, metrics["most"]


def _count_attribute_values(
    observations: DataFrame, by: Sequence[str], *attributes: str, **extra_aggs: str
) -> DataFrame:
    """Count observations (`n`) per value of each attribute, leaving the other attributes null."""
    grouping_sets = [[*by, attribute] for attribute in attributes]
    return observations.groupingSets(grouping_sets, *by, *attributes).agg(
        *aliased_exprs({"n": "count(*)", **extra_aggs})
    )
