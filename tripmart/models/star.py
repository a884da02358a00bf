"""The dependency graph of the six models, and the denormalized star join for reporting."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from tripmart.models.calendar import add_calendar_attributes, dim_date
from tripmart.models.daily import agg_daily_station
from tripmart.models.staging import stg_trips
from tripmart.models.stations import (
    dim_station,
    int_station_observations,
    deduplicate_unknown_key,
)
from tripmart.models.trips import fct_trips
from tripmart.operators.checkpoints import ensure_measured
from tripmart.operators.joins import lookup

SOURCE = "landing"


class Model(NamedTuple):
    """A model's build function, its input tables, and whether it is materialized or a view."""

    function: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    is_mart: bool

    def build(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        return self.function(*[tables[name] for name in self.inputs])


# In build order.
MODELS = {
    "stg_trips": Model(stg_trips, (SOURCE,), is_mart=False),
    "int_station_observations": Model(
        int_station_observations, ("stg_trips",), is_mart=False
    ),
    "dim_station": Model(dim_station, ("int_station_observations",), is_mart=True),
    "fct_trips": Model(fct_trips, ("stg_trips",), is_mart=True),
    "dim_date": Model(dim_date, ("fct_trips",), is_mart=True),
    "agg_daily_station": Model(
        agg_daily_station, ("fct_trips", "dim_station"), is_mart=True
    ),
}
VIEWS = tuple(name for name, model in MODELS.items() if not model.is_mart)
MARTS = tuple(name for name, model in MODELS.items() if model.is_mart)
# Marts in the same layer are independent, so they are built and tested together.
MART_LAYERS = (("dim_station", "fct_trips"), ("dim_date", "agg_daily_station"))


def trip_star_join(fact: DataFrame, stations: DataFrame) -> DataFrame:
    """Return exactly one row per trip with its start station, end station and calendar attributes.

    Calendar attributes depend only on the date, so they are computed rather than joined.
    """
    unique_stations = deduplicate_unknown_key(stations)
    labels = ensure_measured(
        unique_stations.select("station_id", "station_name", "station_group")
    )
    trips = add_calendar_attributes(fact, "trip_date")
    station_columns = []
    for endpoint in ("start", "end"):
        endpoint_columns = [
            f"{endpoint}_station_{suffix}" for suffix in ("key", "name", "group")
        ]
        trips = lookup(trips, labels.renamed(*endpoint_columns), endpoint_columns[0])
        station_columns += endpoint_columns
    trip_columns = ("ride_id", "started_at", "duration_seconds", "rider_type")
    return trips.selectExpr(*trip_columns, *station_columns, "iso_week", "year_month")
