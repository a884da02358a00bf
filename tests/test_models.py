"""Tests for the six data models against hand-calculated expected results."""

from datetime import date

import pytest

from tests.support import build
from tests.support.build import make_station, edge_case_trips, make_trip
from tests.support.compare import rows
from tripmart.dataset import Dataset
from tripmart.models import queries
from tripmart.models.calendar import dim_date
from tripmart.models.daily import agg_daily_station, net_flow
from tripmart.models.history import station_history
from tripmart.models.stations import dim_station, int_station_observations
from tripmart.models.trips import fct_trips
from tripmart.quality.deliveries import ingest_audit


@pytest.fixture(scope="module")
def staged(spark):
    return build.staged(spark, edge_case_trips())


@pytest.fixture(scope="module")
def stations(staged):
    return dim_station(int_station_observations(staged))


def test_month_range_is_start_inclusive_and_end_exclusive(spark):
    audit_df = ingest_audit(build.published(spark, edge_case_trips()))
    assert rows(audit_df) == [("202401", 10, 7, 3, 1, 1, 1)]


def test_fct_trips(staged):
    measures = [
        "duration_seconds",
        "duration_minutes",
        "is_valid_duration",
        "is_round_trip",
    ]
    assert rows(fct_trips(staged), "ride_id", "day_name", *measures) == [
        ("1", "Monday", 600, 10.0, True, False),
        ("2", "Monday", 1, 0.02, True, True),
        ("3", "Monday", 0, 0.0, False, False),
        ("4", "Saturday", 86400, 1440.0, True, False),
        ("5", "Saturday", 86401, 1440.02, False, False),
        ("6", "Sunday", -60, -1.0, False, False),
        ("7", "Wednesday", 300, 5.0, True, False),
    ]


def test_dim_station(staged, stations):
    assert int_station_observations(staged).count() == 11
    assert rows(stations) == [
        ("5329.10", "Alpha", 40.375, -74.0, 4, "nyc"),
        ("6173.08_Pillar", "Pillar", 40.5, -74.0, 1, "nyc"),
        ("JC009", "Bravo", 41.0, -74.0, 3, "jersey_city"),
        ("SYS033", "Depot", 40.75, -74.0, 2, "system"),
        ("UNKNOWN", "Unknown", None, None, 0, "unknown"),
    ]


def test_agg_daily_station(staged, stations):
    daily_df = agg_daily_station(fct_trips(staged), stations).drop("station_group")
    assert [(key, day.day, *rest) for key, day, *rest in rows(daily_df)] == [
        ("5329.10", 1, "Alpha", 3, 1, -2, 5.01, 2, 1, 1),
        ("5329.10", 31, "Alpha", 0, 1, 1, None, 0, 0, 0),
        ("6173.08_Pillar", 6, "Pillar", 0, 1, 1, None, 0, 0, 0),
        ("JC009", 1, "Bravo", 0, 1, 1, None, 0, 0, 0),
        ("JC009", 6, "Bravo", 2, 0, -2, 1440.0, 1, 1, 1),
        ("SYS033", 6, "Depot", 0, 1, 1, None, 0, 0, 0),
        ("SYS033", 31, "Depot", 1, 0, -1, 5.0, 0, 1, 0),
        ("UNKNOWN", 1, "Unknown", 0, 1, 1, None, 0, 0, 0),
        ("UNKNOWN", 7, "Unknown", 1, 1, 0, None, 1, 0, 1),
    ]


def test_avg_duration_rounds_half_up(spark):
    flows_df = net_flow(
        build.fact(spark, [make_trip("1", seconds=60), make_trip("2", seconds=63)])
    )
    assert rows(flows_df, "station_key", "avg_duration_minutes") == [
        ("A", 1.03),
        ("B", None),
    ]


def test_durations_use_wall_clock_time_across_dst_transitions(spark):
    trips = [
        make_trip("spring", "2024-03-10 01:50", 4800),
        make_trip("autumn", "2024-11-03 01:50", -2400),
    ]
    assert rows(build.staged(spark, trips), "duration_seconds") == [(-2400,), (4800,)]


def test_dim_date_fills_date_gaps_and_uses_iso_weeks(spark):
    dates_df = dim_date(
        build.fact(
            spark, [make_trip("1", "2024-12-29"), make_trip("2", "2025-01-01 23:59")]
        )
    )
    assert [row[1:] for row in rows(dates_df)] == [
        (2024, 12, 29, 7, "Sunday", "December", 52, True, "2024-12"),
        (2024, 12, 30, 1, "Monday", "December", 1, False, "2024-12"),
        (2024, 12, 31, 2, "Tuesday", "December", 1, False, "2024-12"),
        (2025, 1, 1, 3, "Wednesday", "January", 1, False, "2025-01"),
    ]


def test_station_history_adds_version_on_rename_or_significant_move(spark):
    attrs_by_month = {
        1: ("Old", 40.0),
        2: ("Old", 40.0003),
        5: ("New", 40.0),
        6: ("Old", 40.0),
    }
    attrs_by_month[7] = ("Old", 40.001)
    trips = [
        make_trip(
            "1",
            f"2024-0{month}-15",
            origin=make_station("A", *attrs),
            destination=build.NULL_STATION,
        )
        for month, attrs in attrs_by_month.items()
    ]
    assert rows(
        station_history(build.staged(spark, trips)).drop("station_id", "longitude")
    ) == [
        (1, "Old", 40.0, date(2024, 1, 1), date(2024, 5, 1)),
        (2, "New", 40.0, date(2024, 5, 1), date(2024, 6, 1)),
        (3, "Old", 40.0, date(2024, 6, 1), date(2024, 7, 1)),
        (4, "Old", 40.001, date(2024, 7, 1), None),
    ]


def test_departures_match_trip_count_and_daily_net_flow_is_zero(spark, messy_dir):
    dataset = Dataset(spark, messy_dir)
    totals = rows(
        net_flow(dataset.fact).groupBy("trip_date").sum("trips_started", "net_flow")
    )
    assert sum(started for _, started, _ in totals) == dataset.landed.count()
    assert {net for _, _, net in totals} == {0}


@pytest.mark.parametrize("query", [queries.stg_trips, queries.int_station_observations])
def test_non_materialized_models_are_registered_as_views(spark, small_dir, query):
    assert query(spark, small_dir).count() == spark.table(query.__name__).count()
