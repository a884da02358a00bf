"""Test reports on a few synthetic trips against hand-calculated results."""

from datetime import date, datetime, timedelta

import pytest

from tests.support import messy
from tests.support.build import NULL_STATION, make_station, make_trip
from tests.support.compare import rows
from tripmart.analytics import queries as analytics
from tripmart.quality import queries as quality


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, raw_trips, **tables):
        return query(
            spark, messy.write_tables(tmp_path, {"raw_trips": raw_trips, **tables})
        )

    return run_query


def test_hourly_demand_average_includes_days_without_trips(run):
    # Friday to Tuesday: three weekdays (Monday has no trips) and one weekend.
    start_times = ["05 08:00", "05 08:59", "05 17:00", "06 11:00", "09 08:30"]
    actual = run(
        analytics.hourly_demand_profile,
        [make_trip("1", f"2024-01-{s}") for s in start_times],
    )
    assert rows(actual) == [
        ("A", False, 8, 3, 1.0, 0.75),
        ("A", False, 17, 1, 1 / 3, 0.25),
        ("A", True, 11, 1, 0.5, 1.0),
    ]


def test_cube_distinguishes_null_values_from_subtotals(run):
    trips = [
        make_trip("1", seconds=100, destination="A"),
        make_trip("2", seconds=300, origin="JC1", member_casual=None),
        make_trip("3", seconds=0, origin=NULL_STATION),
    ]
    assert rows(
        run(analytics.ridership_cube, trips).filter("rolled_up IN (11, 13, 15)")
    ) == [
        (11, None, "jersey_city", None, None, 1, 0, 1, 300.0),
        (11, None, "nyc", None, None, 1, 1, 1, 100.0),
        (11, None, "unknown", None, None, 1, 0, 0, None),
        (13, None, None, None, None, 1, 0, 1, 300.0),
        (13, None, None, "member", None, 2, 1, 1, 100.0),
        (15, None, None, None, None, 3, 1, 2, 200.0),
    ]


def test_top_stations_reports_previous_rank_outside_top_ten(run):
    january_trips = [
        make_trip("1", origin=station, destination=station) for station in "ABCDEFGHIJK"
    ]
    later_trips = [
        make_trip("2", "2024-02-01", 60, "K", "Z"),
        make_trip("3", "2024-04-01", 60, "K", NULL_STATION),
    ]
    actual = rows(run(analytics.top_stations_monthly, january_trips + later_trips))
    assert [row[2] for row in actual[:10]] == list("ABCDEFGHIJ")
    assert actual[10:] == [
        ("2024-02", 1, "K", "Dock K", 1, 11, 2),
        ("2024-02", 2, "Z", "Dock Z", 1, None, 0),
        ("2024-04", 1, "K", "Dock K", 1, None, 0),
    ]


def test_route_matrix_reports_ranks_and_reverse_trip_counts(run):
    rides = [
        ("A", "B", 100),
        ("A", "B", -5),
        ("A", "A", 50),
        ("A", NULL_STATION, 0),
        ("B", "A", 70),
    ]
    trips = [
        make_trip("1", seconds=seconds, origin=a, destination=b)
        for a, b, seconds in rides
    ]
    assert rows(run(analytics.route_matrix, trips)) == [
        ("A", "A", 1, 50.0, 0.25, 2, 1),
        ("A", "B", 2, 100.0, 0.5, 1, 1),
        ("A", "UNKNOWN", 1, None, 0.25, 3, 0),
        ("B", "A", 1, 70.0, 1.0, 1, 2),
    ]


def test_precipitation_uses_nearest_site_with_valid_reading(run):
    sites = [
        {"site_id": name, "latitude": latitude, "longitude": -74.0}
        for name, latitude in (("near", 40.75), ("far", 41.75), ("nowhere", None))
    ]
    observations = [("near", 1, 12), ("near", 1, 30), ("near", 2, -9999), ("far", 2, 5)]
    readings = [
        {
            "site_id": site,
            "obs_date": date(2024, 1, day),
            "element_code": "PRCP",
            "reading": value,
        }
        for site, day, value in [*observations, ("far", 1, 99), ("nowhere", 3, 1)]
    ]
    trips = [
        make_trip("1", f"2024-01-0{day}", destination=NULL_STATION) for day in (1, 2, 3)
    ]
    tables = {"weather_sites": sites, "weather_readings": readings}
    # One degree of latitude is 6,371 km times pi / 180.
    assert [
        row[4:] for row in rows(run(analytics.station_daily_weather, trips, **tables))
    ] == [
        ("near", 0.0, 3.0),
        ("far", pytest.approx(111_194.93), 0.5),
        (None, None, None),
    ]


def test_volume_alerts_require_four_week_baseline_and_over_twofold_change(run):
    volumes = [9] + [4] * 27 + [2, 1, 0, 8, 9]
    days = [
        datetime(2024, 1, 1) + timedelta(i)
        for i, n in enumerate(volumes)
        for _ in range(n)
    ]
    actual = rows(
        run(quality.daily_volume_alerts, [make_trip("1", day) for day in days])
    )
    assert [row[1] for row in actual] == volumes
    assert {row[2:] for row in actual[:28]} == {(None, "none")}
    assert [row[2:] for row in actual[28:]] == [
        (4, a) for a in "none low low none high".split()
    ]


def test_reissue_diff_reports_added_removed_and_changed_rides(run):
    common = [make_trip("same", member_casual=None), make_trip("twice")]
    old = [
        *common,
        make_trip("twice"),
        make_trip("gone"),
        make_trip("padded"),
        make_trip("february", "2024-02-01"),
    ]
    new = [
        *common,
        make_trip(None),
        make_trip("padded", origin="A "),
        make_trip("stray", started_at=None),
    ]
    assert rows(run(quality.reissue_diff, old, reissued_trips=new)) == [
        ("202401", None, "added", 0, 1),
        ("202401", "gone", "removed", 1, 0),
        ("202401", "padded", "changed", 1, 1),
        ("202401", "twice", "changed", 2, 1),
    ]


def test_deduplication_keeps_entire_latest_record_per_ride(run):
    trips = [
        make_trip("moved", origin="early"),
        make_trip("moved", "2024-02-01", origin="late"),
        make_trip("tied", origin="no end", ended_at=None),
        make_trip("tied", origin="no bike", rideable_type=None),
        make_trip("tied", origin="z"),
        make_trip("tied", origin="y"),
        make_trip("TIED"),
        make_trip(None),
    ]
    actual = rows(
        run(quality.dedupe_rides, trips), "ride_id", "start_station_id", "copies"
    )
    assert actual == [("TIED", "A", 1), ("moved", "late", 2), ("tied", "y", 4)]


def test_quarantine_reason_is_first_failed_rule(run):
    trips = [
        make_trip(None, ended_at=None),
        make_trip("twice"),
        make_trip("twice", rideable_type=None),
        make_trip("open", ended_at=None, member_casual=None),
        make_trip("bike", rideable_type="Classic_bike", member_casual=None),
        make_trip("rider", member_casual="member "),
        make_trip("dock", destination=make_station("X", lat=None)),
        make_trip(
            "only flagged",
            seconds=-1,
            origin=NULL_STATION,
            destination=make_station("A", lat=None),
        ),
    ]
    assert rows(run(quality.quarantine_trips, trips), "ride_id", "reason") == [
        (None, "null_ride_id"),
        ("bike", "bad_bike_type"),
        ("dock", "unplaced_station"),
        ("open", "null_ended_at"),
        ("rider", "bad_rider_type"),
        *[("twice", "repeated_ride_id")] * 2,
    ]
