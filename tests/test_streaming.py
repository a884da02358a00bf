"""Test that streaming results match batch results regardless of order, batching or restarts."""

import random
import zipfile

import pyarrow.parquet as pq
import pytest

from tests.support import messy, plain
from tests.support.build import csv_text, make_trip, write_corrupt_zip, write_zip
from tests.support.compare import assert_same_rows, sort_rows, rows, run_sql
from tests.support.faults import stopped_at_publish
from tripmart.__main__ import main
from tripmart.sources.landing import open_landing_zone
from tripmart.sources.tables import MAX_FOLDERS
from tripmart.sql_twins import get_sql
from tripmart.streaming import archives, queries, trips
from tripmart.streaming.jobs import read_trip_stream

STATEMENTS = {
    trips.stream_fct_trips: "fct_trips",
    trips.stream_daily_station: "net_flow",
    trips.stream_distinct_trips: "distinct_trips",
    trips.stream_station_demand: "sliding_station_demand",
    trips.stream_defect_monitor: "defect_counters",
    trips.stream_station_registry: "station_registry",
}


@pytest.mark.parametrize("define", STATEMENTS)
def test_matches_batch_with_out_of_order_input_and_restart(
    spark, messy_dir, tmp_path, define
):
    table = pq.read_table(f"{messy_dir}/raw_trips.parquet")
    permutation = random.Random(3).sample(range(len(table)), len(table))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_batch_and_build_job(batch_id):
        pq.write_table(
            table.take(permutation[batch_id::3]), input_dir / f"{batch_id}.parquet"
        )
        return define(
            read_trip_stream(spark, str(input_dir), maxFilesPerTrigger=1),
            str(tmp_path / "job"),
        )

    write_batch_and_build_job(0).catch_up()
    job = write_batch_and_build_job(1)
    if define is not trips.stream_fct_trips:
        # The batch is written but not yet in the checkpoint's commit log, so Spark will replay it.
        with stopped_at_publish(after=True):
            job.catch_up()
    job = write_batch_and_build_job(2)
    job.catch_up()
    assert_same_rows(job.read(), run_sql(messy_dir, get_sql(STATEMENTS[define])))


def write_micro_batch(input_dir, batch_id, records):
    (input_dir / str(batch_id)).mkdir(parents=True)
    messy.write_tables(input_dir / str(batch_id), {"raw_trips": records})


@pytest.mark.parametrize(
    "define", [trips.stream_daily_station, trips.stream_station_demand]
)
def test_late_trip_rewrites_only_its_day_partition(spark, tmp_path, define):
    write_micro_batch(
        tmp_path / "in",
        0,
        [make_trip("1", f"2024-01-{day} 08:00") for day in (10, 11, 12)],
    )
    job = define(read_trip_stream(spark, f"{tmp_path}/in/*"), str(tmp_path / "job"))
    job.catch_up()
    files_before = set(job.read().inputFiles())
    write_micro_batch(tmp_path / "in", 1, [make_trip("late", "2024-01-11 08:00")])
    job.catch_up()
    changed_files = files_before ^ set(job.read().inputFiles())
    assert {file.split("/")[-2] for file in changed_files} == {"day=2024-01-11"}


def test_append_stream_stays_within_folder_limit(spark, tmp_path):
    for batch_id in range(MAX_FOLDERS + 2):
        write_micro_batch(
            tmp_path / "in",
            batch_id,
            [make_trip(str(batch_id)), make_trip("redelivered")],
        )
    stream_df = read_trip_stream(spark, f"{tmp_path}/in/*", maxFilesPerTrigger=1)
    job = trips.stream_distinct_trips(stream_df, str(tmp_path / "job"))
    job.catch_up()
    assert (
        len(job.read().inputFiles()) <= MAX_FOLDERS
        and job.read().count() == MAX_FOLDERS + 3
    )


def test_streams_from_partitioned_table(spark, small_dir, tmp_path):
    table = pq.read_table(f"{small_dir}/raw_trips.parquet")
    pq.write_to_dataset(table, tmp_path / "raw_trips.parquet", ["file_month"])
    expected = run_sql(small_dir, get_sql("fct_trips"))
    assert_same_rows(queries.stream_fct_trips(spark, str(tmp_path)), expected)


def test_ingests_valid_archives_exactly_once_and_quarantines_invalid_ones(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    state_dir = str(tmp_path / "job")
    landing = open_landing_zone(spark, str(tmp_path / "landing"))
    write_zip(
        input_dir / "202401 a+b.zip",
        [make_trip("first"), make_trip("stray", "2024-02-01")],
    )
    # Injected faults: a row with too few fields after a valid row, and a file that is not a ZIP.
    write_zip(
        input_dir / "202401-bad.zip",
        {"a.csv": csv_text([make_trip("tainted")]) + "short"},
    )
    (input_dir / "202402-cut.zip").write_text("no zip file")
    with stopped_at_publish("landing", after=True):
        archives.ingest_new_months(str(input_dir), landing, state_dir).catch_up()

    write_zip(input_dir / "202401-late.zip", [make_trip("late")])
    restart_args = [
        "watch",
        f"--archives={input_dir}",
        f"--landing={landing.root}",
        f"--state={state_dir}",
    ]
    assert main(restart_args) == 1
    assert rows(landing.read(), "ride_id") == [("first",), ("late",)]
    assert rows(
        archives.open_quarantine_table(spark, state_dir).read(),
        "archive_name",
        "reason",
    ) == [
        ("202401-bad.zip", "bad_fields in 202401-bad.zip/a.csv:3"),
        ("202402-cut.zip", "unreadable in 202402-cut.zip"),
    ]
    assert rows(archives.open_gate_results_table(spark, state_dir).read()) == [
        ("202401", 2, 0, True, None),
        ("202402", None, None, False, "missing partition"),
    ]


def test_watcher_ingests_or_quarantines_every_file(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    state_dir = str(tmp_path / "job")
    landing = open_landing_zone(spark, str(tmp_path / "landing"))
    watch_args = [
        "watch",
        f"--archives={input_dir}",
        f"--landing={landing.root}",
        f"--state={state_dir}",
    ]
    write_zip(input_dir / "202401 08:15.zip.1", [make_trip("odd name")])
    write_zip(input_dir / "202401/_hidden.zip", [make_trip("hidden")])
    write_corrupt_zip(input_dir / "202401-bz.zip", zipfile.ZIP_BZIP2)
    assert (main(watch_args), main(watch_args)) == (1, 0)

    (input_dir / "202402-empty.zip").touch()
    assert main(watch_args) == 1
    assert rows(landing.read(), "ride_id") == [("odd name",)]
    assert rows(archives.open_quarantine_table(spark, state_dir).read(), "reason") == [
        ("hidden_name in 202401/_hidden.zip",),
        ("unreadable in 202401-bz.zip",),
        ("unreadable in 202402-empty.zip",),
    ]
    gate_results = rows(
        archives.open_gate_results_table(spark, state_dir).read(),
        "partition_month",
        "passed",
    )
    assert gate_results == [("202401", True), ("202402", False)]


def test_watcher_quarantines_hidden_file_when_it_is_the_only_input(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    state_dir = str(tmp_path / "job")
    watch_args = [
        "watch",
        f"--archives={input_dir}",
        f"--landing={tmp_path}/landing",
        f"--state={state_dir}",
    ]
    write_zip(input_dir / "_late/202403.zip", [make_trip("hidden")])
    # The month has no rows, so it fails the gate on every run; the file is quarantined only once.
    assert (main(watch_args), main(watch_args)) == (1, 1)
    reasons = rows(archives.open_quarantine_table(spark, state_dir).read(), "reason")
    assert reasons == [("hidden_name in _late/202403.zip",)]
    gate_results = rows(
        archives.open_gate_results_table(spark, state_dir).read(),
        "partition_month",
        "passed",
    )
    assert gate_results == [("202403", False)]


def test_archive_ingestion_matches_python_reference(spark, small_dir):
    expected = [
        (*record.values(), month)
        for month, records in plain.read_archives_by_month(small_dir).items()
        for record in plain.filter_by_start_month(month, records)
    ]
    assert rows(queries.ingest_new_months(spark, small_dir)) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert rows(queries.ingest_new_months(spark, empty_dir)) == []
