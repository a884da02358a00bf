"""Daily bike flows per station.

Each trip is unpivoted into a departure row and an arrival row, which are aggregated together. This
takes one scan and one shuffle of partial sums, where joining two aggregates would need two of each.
The sums are integers, so they can also be merged across batches without rounding error.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripmart.functions.sql import aliased_exprs, sum_columns
from tripmart.models.trips import CENTIMINUTES, STATION_KEYS
from tripmart.operators.rows import stack
from tripmart.operators.series import fill_idle_days

STATION_DAY_KEYS = ("station_key", "trip_date")
# Fact table columns required to compute the counters.
COUNTER_INPUT_COLUMNS = (
    *STATION_KEYS,
    "trip_date",
    "rider_type",
    "bike_type",
    "duration_seconds",
    "is_valid_duration",
)

# Per-trip increments for each counter, as (start station, end station) SQL expressions.
_COUNTERS = {
    "trips_started": ("1", "0"),
    "trips_ended": ("0", "1"),
    "member_trips": ("int(rider_type <=> 'member')", "0"),
    "casual_trips": ("int(rider_type <=> 'casual')", "0"),
    "electric_trips": ("int(bike_type <=> 'electric_bike')", "0"),
    "timed_trips": ("int(is_valid_duration IS TRUE)", "0"),
    "centiminutes": (f"IF(is_valid_duration, {CENTIMINUTES}, 0)", "0L"),
}
_MEASURES = {
    "trips_started": "trips_started",
    "trips_ended": "trips_ended",
    "net_flow": "trips_ended - trips_started",
    # Integer arithmetic rounds half up exactly, regardless of row order.
    "avg_duration_minutes": "(2 * centiminutes + timed_trips) DIV nullif(2 * timed_trips, 0) / 100",
    "member_trips": "member_trips",
    "casual_trips": "casual_trips",
    "electric_trips": "electric_trips",
}


def daily_counters(fact: DataFrame) -> DataFrame:
    """Aggregate additive counters per station and day. Arrivals count on the trip's start date."""
    endpoints = stack(fact, ["trip_date"], station_key=list(STATION_KEYS), **_COUNTERS)
    return endpoints.groupBy(*STATION_DAY_KEYS).agg(*sum_columns(_COUNTERS))


def flows_from_counters(counters: DataFrame) -> DataFrame:
    """Derive the reporting measures for each station-day from its counters."""
    measures = [f"{sql} AS {name}" for name, sql in _MEASURES.items()]
    return counters.selectExpr(*STATION_DAY_KEYS, *measures)


def net_flow(fact: DataFrame) -> DataFrame:
    """Compute departures, arrivals, net flow, mean duration and rider mix per active station-day."""
    return flows_from_counters(daily_counters(fact))


def daily_departures(fact: DataFrame) -> DataFrame:
    """Return the departure measures of `net_flow` for station-days with at least one departure."""
    return net_flow(fact).filter("trips_started > 0").drop("trips_ended", "net_flow")


def daily_arrivals(fact: DataFrame) -> DataFrame:
    """Return the arrival counts of `net_flow` for station-days with at least one arrival."""
    return (
        net_flow(fact)
        .filter("trips_ended > 0")
        .select(*STATION_DAY_KEYS, "trips_ended")
    )


def daily_ridership(fact: DataFrame) -> DataFrame:
    """Count system-wide total, member and casual trips per day, including days with no trips."""
    counters = {
        "trips": "count(*)",
        "member_trips": "count_if(rider_type = 'member')",
        "casual_trips": "count_if(rider_type = 'casual')",
    }
    active_days = fact.groupBy(expr("trip_date AS date_day")).agg(
        *aliased_exprs(counters)
    )
    return fill_idle_days(active_days, "date_day", list(counters))


def enrich_station(summary: DataFrame, stations: DataFrame) -> DataFrame:
    """Add the name and group of each `station_key`, or nulls if it is missing from the dimension.

    A summary has few rows per station, so the join is not skewed and Spark can pick the strategy.
    """
    labels = stations.selectExpr(
        "station_id AS station_key", "station_name", "station_group"
    )
    joined = summary.join(labels, "station_key", "left")
    return joined.selectExpr(*summary.columns, "station_name", "station_group")


def label_flows(flows: DataFrame, stations: DataFrame) -> DataFrame:
    """Add current station names and groups to daily flows, replacing any existing ones."""
    labelled = enrich_station(flows.drop("station_name", "station_group"), stations)
    return labelled.selectExpr(
        *STATION_DAY_KEYS, "station_name", "station_group", *_MEASURES
    )


def agg_daily_station(fact: DataFrame, stations: DataFrame) -> DataFrame:
    """Build the daily station aggregate that dashboards read instead of the fact table."""
    return label_flows(net_flow(fact), stations)
