"""Tests for ingesting archives into monthly landing partitions, using synthetic archives."""

import zipfile
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests.support import plain
from tests.support.build import (
    csv_text,
    edge_case_trips,
    make_trip,
    write_corrupt_zip,
    write_zip,
)
from tests.support.compare import sort_rows, rows
from tests.support.faults import stopped_at_publish
from tripmart.plans import ingest, queries
from tripmart.schemas import INPUT_TABLES, LANDED_TRIPS_SCHEMA, TRIP_COLUMNS
from tripmart.session import create_local_df
from tripmart.sources.archives import export_archives
from tripmart.sources.landing import open_landing_zone, with_extra_columns


@pytest.fixture
def source(tmp_path):
    write_zip(tmp_path / "in/202401-a.zip", edge_case_trips())
    write_zip(tmp_path / "in/202402-a.zip", [make_trip("feb", "2024-02-10")])
    return tmp_path / "in"


@pytest.fixture
def landing(spark, tmp_path):
    return open_landing_zone(spark, str(tmp_path / "landing"))


def test_ingest_month_is_idempotent(source, landing):
    for raw_month in ("2024-01", "202401"):
        report = ingest.ingest_month(str(source), landing, raw_month)
        assert report == ("202401", "landed", 1, 10, 7, 3, None)
    assert rows(landing.read(), "ride_id") == [(ride_id,) for ride_id in "1234567"]


def test_invalid_or_unpublished_month_writes_nothing(source, landing, tmp_path):
    with pytest.raises(ValueError, match="not a month"):
        ingest.ingest_month(str(source), landing, "2024-13")
    with pytest.raises(ingest.IngestError, match="no archive"):
        ingest.ingest_month(str(source), landing, "2024-03")
    assert not (tmp_path / "landing").exists()


def test_backfill_preserves_failed_month_and_clears_empty_month(source, landing):
    ingest.backfill_months(str(source), landing)
    write_zip(source / "202401-a.zip", [make_trip("stray", "2023-12-31")])
    write_zip(
        source / "202402-b.zip",
        {"b.csv": csv_text([make_trip("new", "2024-02-11")]) + "short"},
    )
    assert ingest.backfill_months(str(source), landing) == [
        ("202401", "landed", 1, 1, 0, 1, None),
        ("202402", "failed", 2, None, None, None, "bad_fields in 202402-b.zip/b.csv:3"),
    ]
    assert rows(landing.read(), "ride_id") == [("feb",)]


def test_backfill_accepts_nonstandard_names_and_isolates_corrupt_archives_by_month(
    source, landing
):
    write_zip(source / "202401-a.zip.1", [make_trip("again")])
    write_corrupt_zip(source / "202403-a.zip", zipfile.ZIP_BZIP2)
    (source / "202404-a.zip.part").touch()
    reports = ingest.backfill_months(str(source), landing)
    assert [
        (report.archives, report.rows_landed, report.problem) for report in reports
    ] == [
        (2, 8, None),
        (1, 1, None),
        (1, None, "unreadable in 202403-a.zip"),
        (1, None, "unreadable in 202404-a.zip.part"),
    ]


def test_later_archive_row_counts_match_reference(spark, small_dir, landing, tmp_path):
    export_archives(
        spark.read.parquet(f"{small_dir}/later_archives.parquet"), str(tmp_path / "in")
    )
    expected = {
        month: (
            None
            if None in archives
            else len(plain.filter_by_start_month(month, archives))
        )
        for month, archives in plain.read_archives_by_month(
            small_dir, "later_archives"
        ).items()
    }
    reports = ingest.backfill_months(str(tmp_path / "in"), landing)
    assert {report.month: report.rows_landed for report in reports} == expected


def test_new_columns_are_preserved_without_rewriting_other_partitions(source, landing):
    ingest.backfill_months(str(source), landing, ["202402"])
    february_files = landing.read().inputFiles()
    columns = ["Fare", *TRIP_COLUMNS, "fare ", "", "tip"]
    march_trip = make_trip("mar", "2024-03-01") | {
        "Fare": ' 1,"5" ',
        "fare ": "2",
        "": "nameless",
    }
    write_zip(source / "202403.zip", {"a.csv": csv_text([march_trip], columns)})
    ingest.backfill_months(str(source), landing, ["202403"])
    extras = rows(with_extra_columns(landing).read(), "ride_id", "extra_columns")
    assert extras == [("feb", None), ("mar", {"Fare": ' 1,"5" ', "fare ": "2"})]
    assert landing.read(["202402"]).inputFiles() == february_files
    assert landing.read().schema == LANDED_TRIPS_SCHEMA


def test_csv_ingest_with_extra_columns_matches_reference(spark, messy_dir):
    expected = []
    for file in pq.read_table(f"{messy_dir}/trip_csv_files.parquet").to_pylist():
        header, *lines = (
            file["content"].removeprefix("\ufeff").replace("\r\n", "\n").split("\n")
        )
        month, names = file["file_month"], plain.split_fields(header)
        for line in lines:
            for record in plain.filter_by_start_month(
                month, plain.read_csv(f"{header}\n{line}")[:1]
            ):
                values = dict(reversed(list(zip(names, plain.split_fields(line)))))
                extras = [
                    (n, v)
                    for n, v in values.items()
                    if n and v and n not in TRIP_COLUMNS
                ]
                expected += [
                    (*record.values(), month, *e) for e in extras or [(None, None)]
                ]
    assert any(row[-1] for row in expected)
    assert rows(queries.evolve_landing_schema(spark, messy_dir)) == sort_rows(expected)


def test_interrupted_backfill_publishes_nothing_until_rerun(source, landing):
    with stopped_at_publish():
        ingest.backfill_months(str(source), landing)
    assert landing.read().count() == 0
    ingest.backfill_months(str(source), landing)
    assert landing.read().count() == 8


def test_ingest_requests_returns_one_result_per_request(spark, source, landing):
    (source / "202403-a.zip").write_text("no zip file")
    expected = {
        ("schedule", "2024-01-01"): ("202401", "landed", 7),
        ("manual", "202401"): ("202401", "landed", 7),
        ("manual", "2024-01-01"): (None, "invalid_month", None),
        ("manual", None): (None, "invalid_month", None),
        ("manual", "2024-03"): ("202403", "failed", None),
        ("manual", "2024-04"): ("202404", "not_published", None),
    }
    request_rows = [
        (i, datetime(2024, 5, 5), *request) for i, request in enumerate(expected)
    ]
    requests_df = create_local_df(spark, request_rows, INPUT_TABLES["refresh_requests"])
    actual = rows(ingest.ingest_requests(requests_df, str(source), landing))
    assert [row[1:] for row in actual] == list(expected.values())
    assert list(landing.current().folders) == ["202401"]


def test_stored_archive_ingest_matches_reference(spark, small_dir):
    archives_by_month = plain.read_archives_by_month(small_dir)
    january_rows = [
        (*row.values(), "202401")
        for row in plain.filter_by_start_month("202401", archives_by_month["202401"])
    ]
    assert rows(queries.ingest_month(spark, small_dir)) == sort_rows(january_rows)

    reports = {}
    for month, archives in archives_by_month.items():
        reports[month] = ("failed", len(archives), None, None, None)
        if None not in archives:
            n_read = sum(map(len, archives))
            n_landed = len(plain.filter_by_start_month(month, archives))
            reports[month] = (
                "landed",
                len(archives),
                n_read,
                n_landed,
                n_read - n_landed,
            )
    assert {
        row[0]: row[1:] for row in rows(queries.backfill_months(spark, small_dir))
    } == reports

    for _, month, status, n_landed in rows(queries.ingest_requests(spark, small_dir)):
        rejection = ("not_published" if month else "invalid_month", None)
        assert (status, n_landed) == (
            reports[month][::3] if month in reports else rejection
        )


@pytest.mark.parametrize(
    "query",
    [
        queries.ingest_month,
        queries.backfill_months,
        queries.ingest_requests,
        queries.monthly_refresh,
        queries.scheduled_refresh,
        queries.evolve_landing_schema,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert rows(query(spark, empty_dir)) == []
