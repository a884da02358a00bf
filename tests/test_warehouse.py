"""Test refreshing the published marts, exposing them to external readers and reclaiming storage."""

from datetime import datetime

import pytest

from tests.support import messy
from tests.support.build import (
    make_station,
    edge_case_trips,
    published,
    make_trip,
    write_zip,
)
from tests.support.compare import assert_same_rows, rows, run_sql
from tripmart.functions.dates import month_before
from tripmart.models.star import MARTS
from tripmart.plans import queries
from tripmart.plans.build import incremental_build
from tripmart.plans.catalog import open_warehouse
from tripmart.sources.landing import land_months, open_landing_zone
from tripmart.sources.tables import Warehouse
from tripmart.sql_twins import get_sql, get_sql_with_source


@pytest.fixture
def landing(spark, tmp_path):
    return open_landing_zone(spark, str(tmp_path / "landing"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "marts"))


@pytest.fixture(scope="module")
def marts_after_reissues(small_dir):
    return {
        mart: run_sql(small_dir, get_sql_with_source(mart, "latest_files"))
        for mart in MARTS
    }


def test_incremental_build_matches_full_build(spark, landing, warehouse, tmp_path):
    def ingest_and_build(trips):
        land_months(published(spark, trips), landing)
        return incremental_build(landing, warehouse).published

    assert ingest_and_build([*edge_case_trips(), make_trip("emptied", "2024-04-01")])
    january_files = {
        file for file in warehouse.read("fct_trips").inputFiles() if "=202401" in file
    }
    renamed = [
        make_trip(f"feb {n}", "2024-02-10", origin=make_station("JC009", "New name"))
        for n in range(9)
    ]
    assert not ingest_and_build([*renamed, make_trip("1", "2024-03-01")])
    assert warehouse.read("fct_trips").count() == 8

    corrected = [
        make_trip("mar", "2024-03-01"),
        make_trip("stray", file_month="202404"),
    ]
    assert ingest_and_build(corrected)
    assert {
        f for f in warehouse.read("fct_trips").inputFiles() if "=202401" in f
    } == january_files
    messy.write_tables(
        tmp_path, {"raw_trips": [*edge_case_trips(), *renamed, *corrected]}
    )
    for mart in MARTS:
        assert_same_rows(warehouse.read(mart), run_sql(tmp_path, get_sql(mart)))


def test_three_incremental_builds_on_stored_trips(
    spark, small_dir, marts_after_reissues
):
    runs = queries.incremental_build(spark, small_dir).toPandas()
    assert dict(zip(runs.run, runs.published_run)) == {1: 1, 2: 1, 3: 3}
    last_run = runs[runs.run == 3]
    expected_counts = {n: len(mart) for n, mart in marts_after_reissues.items()}
    assert expected_counts == {
        "fct_trips": last_run.trips.sum(),
        "dim_date": last_run.days.sum(),
        "agg_daily_station": last_run.station_days.sum(),
        "dim_station": last_run.stations.max(),
    }


def test_catalog_views_match_models(spark, messy_dir, landing, warehouse):
    land_months(spark.read.parquet(f"{messy_dir}/raw_trips.parquet"), landing)
    _, *views = open_warehouse(landing, warehouse)
    assert [view.schema_name for view in views] == ["staging", "intermediate"]
    for view in views:
        assert_same_rows(
            spark.table(view.name), run_sql(messy_dir, get_sql(view.table_name))
        )


def test_external_readers_see_each_row_exactly_once(
    spark, small_dir, marts_after_reissues
):
    catalog = queries.open_warehouse(spark, small_dir).toPandas()
    trips = run_sql(small_dir, get_sql("refreshed_trips"))
    assert catalog.table_name.nunique() == 7
    for name, expected in {"trips": trips, **marts_after_reissues}.items():
        table_metadata = catalog[catalog.table_name == name].sort_values("position")
        assert_same_rows(spark.read.parquet(table_metadata.location.iloc[0]), expected)
        assert list(table_metadata.column_name) == expected.column_names
        assert list(table_metadata.null_count) == [
            column.null_count for column in expected.columns
        ]


def test_open_warehouse_handles_empty_tables(spark, empty_dir):
    counts = dict(
        rows(queries.open_warehouse(spark, empty_dir), "table_name", "row_count")
    )
    assert counts.pop("dim_station") == 1 and list(counts.values()) == [0] * 6


def test_reclaim_storage_retains_only_live_rows(spark, small_dir, marts_after_reissues):
    expected = marts_after_reissues | {"landing": marts_after_reissues["fct_trips"]}
    actual = rows(queries.reclaim_storage(spark, small_dir))
    assert [row[:3] for row in actual] == sorted(
        (n, len(t), len(t)) for n, t in expected.items()
    )
    assert all(before > after > 0 for *_, before, after in actual)


def test_month_before_handles_year_boundary():
    assert [month_before(datetime(2025, month, 5)) for month in (1, 12)] == [
        "202412",
        "202511",
    ]


def test_scheduled_refresh_ingests_previous_month_as_of_request_time(spark, tmp_path):
    archive_members = {
        ("202401-a.zip", "2024-02-01"): {"notes.txt": ""},
        ("202402-a.zip", "2024-03-05"): [make_trip("feb", "2024-02-10")],
        ("202402-late.zip", "2024-03-06"): [make_trip("late", "2024-02-11")],
        ("202403-a.zip", "2024-04-01"): [make_trip("stray")],
        ("202405-a.zip.1", "2024-06-01"): [make_trip("feb", "2024-05-10")],
    }
    archives = []
    for (name, day), members in archive_members.items():
        write_zip(tmp_path / name, members)
        content = (tmp_path / name).read_bytes()
        day = datetime.fromisoformat(day)
        archives.append({"archive_name": name, "published_at": day, "content": content})
    requests = [
        {
            "request_id": month,
            "requested_at": datetime(2024, month, 5),
            "origin": origin,
        }
        for month, origin in zip((7, 6, 5, 4, 3, 2), ["manual", *["schedule"] * 5])
    ]
    tables = {"trip_archives": archives[:2], "later_archives": archives[2:]}
    messy.write_tables(tmp_path, tables | {"refresh_requests": requests})
    assert rows(queries.scheduled_refresh(spark, str(tmp_path))) == [
        (2, "202401", 1, "ingest_failed", None, None, None, None, None),
        (3, "202402", 1, "published", 1, 1, 3, 1, 2),
        (4, "202403", 1, "gate_failed", 0, 1, 3, 1, 2),
        (5, "202404", 0, "not_published", None, 1, 3, 1, 2),
        (6, "202405", 1, "tests_failed", 1, 1, 3, 1, 2),
    ]
