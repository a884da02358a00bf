"""Test quality-gated builds, the monthly refresh and the CLI."""

import re
from pathlib import Path

import pytest

from tests.support import messy, plain
from tests.support.build import (
    make_station,
    edge_case_trips,
    landed,
    make_trip,
    write_zip,
)
from tests.support.compare import assert_same_rows, rows, run_sql
from tests.support.faults import stopped_at_publish
from tripmart.__main__ import main
from tripmart.models.star import MARTS
from tripmart.plans import queries
from tripmart.plans.build import gated_build
from tripmart.plans.refresh import monthly_refresh
from tripmart.sources.landing import open_landing_zone
from tripmart.sources.tables import Warehouse
from tripmart.sql_twins import get_sql, get_sql_with_source


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "marts"))


@pytest.fixture(scope="module")
def rows_after_reissues(small_dir):
    counts = run_sql(
        small_dir, get_sql_with_source("model_row_counts", "latest_files")
    ).to_pylist()
    return {row["table_name"]: row["row_count"] for row in counts}


@pytest.mark.parametrize(
    "place, failed, check, skipped",
    [
        (
            make_station("X", lat=None),
            "fct_trips",
            "relationships:end_station_key",
            ["dim_date"],
        ),
        (make_station("UNKNOWN"), "dim_station", "unique:station_id", []),
    ],
)
def test_failed_check_skips_only_downstream_models(
    spark, warehouse, place, failed, check, skipped
):
    report = gated_build(landed(spark, [make_trip("1", destination=place)]), warehouse)
    assert {
        t.table_name: t.failed_checks for t in report.tables if t.status != "passed"
    } == {
        failed: (check,),
        **dict.fromkeys([*skipped, "agg_daily_station"]),
    }
    assert not report.published and not warehouse.current().folders


def test_build_fails_on_original_files_and_passes_on_reissues(
    spark, small_dir, rows_after_reissues
):
    counts = rows_after_reissues | {"landing": rows_after_reissues["stg_trips"]}
    initial_row_count = run_sql(small_dir, get_sql("landed_trips")).num_rows
    expected = [(1, "landing", "failed", 2, initial_row_count, False)]
    expected += [
        (1, name, "skipped", None, None, False) for name in rows_after_reissues
    ]
    expected += [(2, name, "passed", 0, count, True) for name, count in counts.items()]
    assert rows(queries.gated_build(spark, small_dir)) == sorted(expected)


def test_failed_build_preserves_last_published_marts(
    spark, small_dir, rows_after_reissues
):
    actual = rows(queries.failed_build_keeps_marts(spark, small_dir))
    assert actual == sorted((mart, 1, rows_after_reissues[mart]) for mart in MARTS)


def test_no_marts_are_visible_without_a_successful_build(spark, messy_dir):
    actual = rows(queries.failed_build_keeps_marts(spark, messy_dir))
    assert actual == sorted((mart, None, None) for mart in MARTS)


def test_monthly_refresh_matches_reference(spark, small_dir, tmp_path):
    trips = [
        record | {"file_month": month}
        for month, archives in plain.read_archives_by_month(small_dir).items()
        if None not in archives
        for record in plain.filter_by_start_month(month, archives)
    ]
    messy.write_tables(tmp_path, {"raw_trips": trips})
    expected = run_sql(tmp_path, get_sql("agg_daily_station"))
    assert_same_rows(queries.monthly_refresh(spark, small_dir), expected)


def test_restarted_refresh_publishes_latest_passing_month(spark, warehouse, tmp_path):
    source = tmp_path / "in"
    landing = open_landing_zone(spark, str(tmp_path / "landing"))
    write_zip(source / "202401.zip", [make_trip("jan")])
    write_zip(source / "202402.zip", [make_trip("twice", "2024-02-10")] * 2)
    write_zip(source / "202403.zip", [make_trip("stray")])
    write_zip(source / "202404.zip", {"notes.txt": ""})
    with stopped_at_publish("marts"):
        monthly_refresh(str(source), landing, warehouse)
    assert not warehouse.current().folders

    report = monthly_refresh(str(source), landing, warehouse)
    assert [month.status for month in report.ingested] == [
        "landed",
        "landed",
        "landed",
        "failed",
    ]
    assert [result.reason for result in report.gate] == [None, None, "empty partition"]
    assert [(p.month, p.row_count) for p in report.partitions] == [
        ("2024-01", 1),
        ("2024-02", 2),
    ]
    assert {m: b.published for m, b in report.builds.items()} == {
        "202402": False,
        "202401": True,
    }
    assert not report.succeeded
    assert rows(warehouse.read("fct_trips"), "ride_id") == [("jan",)]
    assert landing.read().count() == 3


@pytest.mark.parametrize(
    "month, fault, attempts",
    [
        (1, {"ride_id": "1"}, {"202405": False}),
        (2, {"member_casual": "Member"}, {"202405": False, "202401": True}),
        (
            3,
            {"end_station_id": "unplaced", "end_lat": None},
            {"202405": False, "202402": True},
        ),
    ],
)
def test_invalid_earlier_month_triggers_at_most_one_extra_build(
    spark, warehouse, tmp_path, month, fault, attempts
):
    for month_number in range(1, 6):
        start = f"2024-0{month_number}-10"
        invalid_trips = [make_trip("faulty", start) | fault] * (month_number == month)
        write_zip(
            tmp_path / f"in/20240{month_number}.zip",
            [make_trip(str(month_number), start), *invalid_trips],
        )
    landing = open_landing_zone(spark, str(tmp_path / "landing"))
    report = monthly_refresh(str(tmp_path / "in"), landing, warehouse)
    assert {
        end_month: build.published for end_month, build in report.builds.items()
    } == attempts


def test_cli_end_to_end(spark, tmp_path, capsys):
    write_zip(tmp_path / "archives/202401.zip", edge_case_trips())
    write_zip(tmp_path / "archives/202402.zip", [make_trip("1", "2024-02-10")])
    archives, landing, marts = (
        f"--{n}={tmp_path / n}" for n in ("archives", "landing", "marts")
    )

    assert main(["refresh", archives, landing, marts, "--months", "2024-01"]) == 0
    assert main(["ingest", archives, landing, "--months", "2024-02"]) == 0
    assert main(["ingest", archives, landing, "--months", "2024-03"]) == 1
    assert main(["build", landing, marts]) == 1
    assert main(["test", landing, marts]) == 1
    assert re.search(
        r"fct_trips +row_reconciliation +1 +False", capsys.readouterr().out
    )
    assert main(["build", f"{landing}-mistyped", marts]) == 1
    assert "no month has been landed" in capsys.readouterr().err

    statement = "SELECT max(station_name) FROM fct_trips JOIN dim_station ON station_id = 'JC009'"
    assert main(["sql", landing, marts, "--query", statement]) == 0
    assert "Bravo" in capsys.readouterr().out

    assert main(["schedule", archives, landing, marts, "--at", "2024-02-05 06:00"]) == 1
    assert re.search(r"202401 +1 +tests_failed +7 +7", capsys.readouterr().out)
    assert main(["folders", landing, marts]) == 0
    _, *output_rows = map(str.split, capsys.readouterr().out.strip().splitlines())
    counts = {
        usage: spark.read.parquet(path).count()
        for usage, path in output_rows
        if usage != "unused"
    }
    assert (counts["landing"], counts["fct_trips"], counts["dim_date"]) == (8, 7, 31)
    unused = [
        Path(path.removeprefix("file:"))
        for usage, path in output_rows
        if usage == "unused"
    ]
    assert unused and all(path.is_dir() for path in unused)
    with pytest.raises(SystemExit):
        main(["ingest", archives, landing, "--months", "2024-13"])
