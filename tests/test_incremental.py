"""Tests for incremental mart updates, covering partition rewrites and idempotency."""

import pytest

from tests.support import build
from tests.support.build import make_station, make_trip
from tests.support.compare import rows
from tests.support.faults import stopped_at_publish
from tripmart.models.daily import agg_daily_station
from tripmart.models.stations import (
    dim_station,
    int_station_observations,
    station_labels,
)
from tripmart.plans import incremental
from tripmart.quality.checks import ReconciliationError
from tripmart.sources.tables import Warehouse

JANUARY = make_trip("jan", "2024-01-10")
FEBRUARY = make_trip("feb", "2024-02-10", origin="C", destination="D")
MARCH = make_trip("mar", "2024-03-10", origin="E", destination="E")


def get_rewritten_months(mart, before):
    partitions = mart.current().folders
    return [
        month for month in partitions if partitions[month] != before.folders.get(month)
    ]


def build_observations(spark, trips):
    return int_station_observations(build.staged(spark, trips))


def build_daily_station_agg(spark, trips):
    return agg_daily_station(
        build.fact(spark, trips), station_labels(build_observations(spark, trips))
    )


@pytest.fixture
def fact(spark, tmp_path):
    initial_df = build.fact(spark, [JANUARY, FEBRUARY, MARCH])
    mart = incremental.open_monthly_mart(initial_df, str(tmp_path))
    mart.replace(initial_df)
    return mart


def test_fact_refresh_clears_adds_and_preserves_partitions(spark, fact):
    before = fact.current()
    trips = [JANUARY, MARCH, make_trip("apr", "2024-04-10")]
    for _ in range(2):
        incremental.refresh_fact(
            fact, build.landed(spark, trips), ["2024-02", "2024-04"]
        )
    assert rows(fact.read()) == rows(build.fact(spark, trips))
    assert get_rewritten_months(fact, before) == ["202402", "202404"]


def test_fact_is_not_published_when_reconciliation_fails(spark, fact):
    before = fact.current()
    with pytest.raises(ReconciliationError):
        incremental.refresh_fact(
            fact, build.landed(spark, [JANUARY, FEBRUARY]), ["202401"]
        )
    assert fact.current() == before


def test_upsert_moves_ride_between_partitions_after_interrupted_publish(spark, fact):
    before = fact.current()
    batch = [make_trip("jan", "2024-02-01"), make_trip(None, "2024-02-02")]
    with stopped_at_publish():
        incremental.upsert_fact(fact, build.fact(spark, batch))
    assert fact.current() == before
    for _ in range(2):
        incremental.upsert_fact(fact, build.fact(spark, batch))
    assert rows(fact.read()) == rows(build.fact(spark, [*batch, FEBRUARY, MARCH]))
    assert get_rewritten_months(fact, before) == ["202401", "202402"]


def test_station_merge_reports_changes_and_is_idempotent(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.replace("dim_station", dim_station(build_observations(spark, [JANUARY])))
    source_df = dim_station(
        build_observations(
            spark, [make_trip("1", origin=make_station("B", None), destination="C")]
        )
    )
    assert rows(
        incremental.merge_dim_station(warehouse, source_df), "station_id", "change"
    ) == [
        ("A", "deleted"),
        ("B", "updated"),
        ("C", "inserted"),
        ("UNKNOWN", "unchanged"),
    ]
    after_merge = warehouse.current()
    assert rows(warehouse.read("dim_station")) == rows(source_df)
    incremental.merge_dim_station(warehouse, source_df)
    assert warehouse.current() == after_merge


def test_station_rename_propagates_to_months_not_reaggregated(spark, tmp_path):
    initial_df = build.landed(spark, [JANUARY, FEBRUARY, MARCH])
    mart = incremental.store_daily_station(initial_df, str(tmp_path))
    before = mart.current()
    trips = [
        JANUARY,
        FEBRUARY,
        *[make_trip("mar", "2024-03-11", origin=make_station("A", "Renamed"))] * 2,
    ]
    assert (
        incremental.refresh_daily_station(mart, build.landed(spark, trips), ["202403"])
        == 0
    )
    assert rows(mart.read()) == rows(build_daily_station_agg(spark, trips))
    assert get_rewritten_months(mart, before) == ["202401", "202403"]

    with_late_trip_df = build.landed(spark, [*trips, FEBRUARY])
    assert incremental.refresh_daily_station(mart, with_late_trip_df, ["202403"]) == -1
