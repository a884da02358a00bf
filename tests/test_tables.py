"""Test atomic publishing of tables and monthly partitions."""

from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.support.build import landed, published, make_trip
from tests.support.compare import rows, run_sql
from tests.support.faults import stopped_at_publish
from tripmart.quality.gate import check_partition
from tripmart.sources import queries
from tripmart.sources.folders import Folder, get_checkpoint_folder, create_work_folder
from tripmart.sources.landing import (
    land_months,
    open_landing_zone,
    read_partition,
    add_partition_month,
)
from tripmart.sources.tables import MAX_FOLDERS, NotPublished, Warehouse
from tripmart.sql_twins import get_sql

JANUARY = make_trip("jan")
FEBRUARY = make_trip("feb", "2024-02-10 08:00")


@pytest.fixture
def landing(spark, tmp_path):
    zone = open_landing_zone(spark, str(tmp_path / "landing + more"))
    land_months(published(spark, [JANUARY, FEBRUARY]), zone)
    return zone


def test_writes_zstd_parquet_partitioned_by_month(landing, tmp_path):
    files = sorted(tmp_path.rglob("*.parquet"))
    assert [file.parent.name for file in files] == ["month=202401", "month=202402"]
    assert pq.read_metadata(files[0]).row_group(0).column(0).compression == "ZSTD"


def test_rerun_overwrites_only_its_partition(spark, landing):
    february_files = read_partition(landing, "2024-02").inputFiles()
    land_months(published(spark, [make_trip("again")]), landing)
    assert rows(landing.read(), "ride_id") == [("again",), ("feb",)]
    assert read_partition(landing, "202402").inputFiles() == february_files
    assert all("month=202402" in file for file in february_files)


def test_rerun_with_only_out_of_month_rows_empties_partition(spark, landing):
    land_months(published(spark, [FEBRUARY | {"file_month": "202401"}]), landing)
    assert rows(landing.read(), "ride_id", "partition_month") == [("feb", "202402")]


def test_uncommitted_write_is_invisible_and_can_be_expired(spark, landing):
    with stopped_at_publish():
        land_months(published(spark, [make_trip("half")]), landing)
    assert rows(landing.read(), "ride_id") == [("feb",), ("jan",)]
    (orphan_folder,) = landing.unused_folders()
    assert rows(spark.read.parquet(orphan_folder), "ride_id") == [("half",)]


def test_reader_has_snapshot_isolation(spark, landing):
    snapshot_df = landing.read()
    land_months(published(spark, [make_trip("again")]), landing)
    assert rows(snapshot_df, "ride_id") == [("feb",), ("jan",)]


def test_compaction_merges_partition_folders_and_preserves_rows_and_metadata(
    spark, landing
):
    landing.append(landed(spark, [make_trip("late")]), notes={"batch": 4})
    before = landing.current()
    landing.compact()
    after = landing.current()
    assert [len(version.folders["202401"]) for version in (before, after)] == [2, 1]
    assert (after.folders["202402"], after.notes) == (
        before.folders["202402"],
        {"batch": 4},
    )
    assert rows(landing.read(), "ride_id") == [("feb",), ("jan",), ("late",)]


def test_compaction_limits_folder_count_and_write_amplification(spark, landing):
    folder_history = []
    for batch_id in range(50):
        landing.append(
            landed(
                spark, [make_trip(f"{batch_id} {row}") for row in range(200)]
            ).coalesce(1)
        )
        landing.compact(MAX_FOLDERS)
        folder_history.append(landing.current().folders["202401"])
    assert (
        max(map(len, folder_history)) == MAX_FOLDERS
        and len({folders[0] for folders in folder_history}) <= 7
    )
    assert landing.read().distinct().count() == landing.read().count() == 2 + 50 * 200
    assert open_landing_zone(spark, landing.root).current() == landing.current()


def test_reclaim_deletes_only_unreferenced_data_from_current_run(
    spark, landing, tmp_path
):
    concurrent_write = open_landing_zone(spark, landing.root).stage(
        landed(spark, [make_trip("under way")])
    )
    land_months(published(spark, [FEBRUARY | {"file_month": "202401"}]), landing)
    with stopped_at_publish():
        land_months(published(spark, [make_trip("half")]), landing)
    assert len(landing.reclaim()) == 3 and landing.reclaim() == []
    remaining_ids = [
        pq.read_table(file)["ride_id"].to_pylist()
        for file in tmp_path.rglob("*.parquet")
    ]
    assert sorted(remaining_ids) == [["feb"], ["under way"]]
    assert landing.current().folders["202401"] == [] and landing.read().count() == 1
    assert landing.unused_folders() == [
        f"{landing.root}/{Path(*concurrent_write['202401']).parent}"
    ]


def test_existing_partitioned_folder_is_imported_in_place(spark, tmp_path):
    landed(spark, [JANUARY]).write.parquet(str(tmp_path / "month=202401"))
    zone = open_landing_zone(spark, str(tmp_path))
    assert rows(zone.read(), "ride_id") == [("jan",)]
    land_months(published(spark, [FEBRUARY]), zone)
    assert rows(zone.read(), "ride_id") == [("feb",), ("jan",)]


def test_quality_gate_distinguishes_valid_empty_mixed_and_missing_partitions(
    spark, landing
):
    unfiltered_trips = [
        JANUARY | {"file_month": "202403"},
        make_trip("x", "2024-03-01", started_at=None),
    ]
    landing.replace(
        add_partition_month(published(spark, unfiltered_trips)), months=["202402"]
    )
    assert rows(check_partition(landing, ["202401", "202402", "202403", "202404"])) == [
        ("202401", 1, 0, True, None),
        ("202402", 0, 0, False, "empty partition"),
        ("202403", 2, 1, False, "rows outside month"),
        ("202404", None, None, False, "missing partition"),
    ]


def test_partition_manifest_matches_stored_files(spark, medium_dir):
    audit = run_sql(medium_dir, get_sql("ingest_audit")).to_pylist()
    expected = {
        row["file_month"]: row["rows_landed"] for row in audit if row["rows_landed"]
    }
    manifest = rows(queries.partition_manifest(spark, medium_dir))
    assert {
        month.replace("-", ""): count for month, _, _, count in manifest
    } == expected
    for month, path, size_mb, _ in manifest:
        folder = Path(path.removeprefix("file:"))
        assert folder.name == f"month={month[:4]}{month[5:]}"
        assert size_mb == round(
            sum(f.stat().st_size for f in folder.glob("part-*")) / 2**20, 1
        )


def test_split_tables_publish_atomically_even_if_one_is_empty(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    tables = warehouse.stage_split(spark.range(2), lit("full"), ["full", "empty"])
    with pytest.raises(NotPublished, match="full has not been published"):
        warehouse.read("full")
    warehouse.publish_tables(tables)
    assert rows(warehouse.read("full")) == [(0,), (1,)]
    assert rows(warehouse.read("empty"), "id") == []


def test_version_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


def test_work_folder_is_created_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in create_work_folder(spark, "job")


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = mock.Mock(
        **{"sparkContext.master": "yarn", "conf.get.return_value": None}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster_session)
