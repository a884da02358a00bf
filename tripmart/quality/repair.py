"""Quarantine, deduplicate and repair landed trips so they pass the data quality checks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull, min_by, struct, when

from tripmart.functions.dates import descending_time_key
from tripmart.functions.geo import is_position
from tripmart.functions.sql import first_match
from tripmart.models.stations import stack_endpoints, station_locations
from tripmart.operators.checkpoints import checkpoint, ensure_measured
from tripmart.operators.joins import lookup, split_duplicate_candidates
from tripmart.operators.nearest import nearest_places
from tripmart.quality.checks import (
    ReconciliationError,
    check_row_reconciliation,
    check_unique,
    not_in_sql,
)
from tripmart.schemas import BIKE_TYPES, RIDER_TYPES, UNKNOWN
from tripmart.sources.tables import Warehouse

_QUARANTINE_REASONS = {
    "null_ride_id": "ride_id IS NULL",
    "repeated_ride_id": "n_records > 1",
    "null_ended_at": "ended_at IS NULL",
    "bad_bike_type": f"bike_type IS NULL OR {not_in_sql('bike_type', BIKE_TYPES)}",
    "bad_rider_type": f"rider_type IS NULL OR {not_in_sql('rider_type', RIDER_TYPES)}",
    "unplaced_station": "start_unplaced OR end_unplaced",
}


def with_quarantine_reason(staged_df: DataFrame) -> DataFrame:
    """Add a `reason` column with the first matching quarantine rule, or null for valid trips.

    The lookups contain only the invalid ride and station ids. These are normally few, so the
    trips themselves are not shuffled.
    """
    stations_without_coords = ensure_measured(
        stack_endpoints(staged_df)
        .filter(f"station_id != '{UNKNOWN}'")
        .groupBy("station_id")
        .agg(expr("every(lat IS NULL OR lng IS NULL) AS unplaced"))
        .filter("unplaced")
    )
    flagged_df = lookup(staged_df, check_unique(staged_df, "ride_id"), "ride_id")
    for endpoint in ("start", "end"):
        join_key = f"{endpoint}_station_id"
        flagged_df = lookup(
            flagged_df,
            stations_without_coords.renamed(join_key, f"{endpoint}_unplaced"),
            join_key,
        )
    return flagged_df.select(
        *staged_df.columns, first_match(_QUARANTINE_REASONS).alias("reason")
    )


def quarantine_trips(staged_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Publish `accepted_trips` and `quarantined_trips` together, and return the latter."""
    accepted = "accepted_trips"
    quarantined = "quarantined_trips"
    target = when(isnull("reason"), accepted).otherwise(quarantined)
    tables = warehouse.stage_split(
        with_quarantine_reason(staged_df), target, [accepted, quarantined]
    )
    written_df = tables[accepted].rows.unionByName(tables[quarantined].rows)
    if mismatch := check_row_reconciliation(staged_df, written_df).first():
        raise ReconciliationError(
            f"the two tables do not add up to the landed trips: {mismatch}"
        )
    warehouse.publish_tables(tables)
    return tables[quarantined].rows


def dedupe_rides(landed_df: DataFrame) -> DataFrame:
    """Keep one intact row per ride id and record the id's original row count in `copies`.

    Rows are ranked by latest start, then latest end, then the remaining columns ascending in
    schema order. Nulls sort last.
    """
    unique_df, candidates_df = split_duplicate_candidates(
        landed_df.filter("ride_id IS NOT NULL"), ["ride_id"]
    )
    time_cols = ["started_at", "ended_at"]
    tiebreakers = [
        column for column in landed_df.columns if column not in ("ride_id", *time_cols)
    ]
    sort_keys = [
        key
        for column in time_cols + tiebreakers
        for key in (
            isnull(column),
            descending_time_key(column) if column in time_cols else column,
        )
    ]
    latest_record = min_by(struct(*landed_df.columns), struct(*sort_keys)).alias(
        "survivor"
    )
    return (
        candidates_df.groupBy("ride_id")
        .agg(latest_record, expr("count(*) AS copies"))
        .select("survivor.*", "copies")
        .unionByName(unique_df.withColumn("copies", expr("1L")))
    )


def snap_missing_stations(
    staged_df: DataFrame, stations_df: DataFrame, radius_m: float = 250.0
) -> DataFrame:
    """Find the nearest station within `radius_m` for endpoints with coordinates but no station."""
    endpoints_df = checkpoint(
        stack_endpoints(staged_df, keep=["ride_id", "started_at"])
        .filter(isnull("station_id") & is_position("lat", "lng"))
        .drop("station_id", "station_name")
    )
    nearest_stations = nearest_places(
        endpoints_df, station_locations(stations_df), 1, radius_m
    )
    return lookup(endpoints_df, nearest_stations, ["lat", "lng"]).selectExpr(
        "ride_id", "started_at", "trip_end", "place_id AS station_id", "distance_m"
    )
