"""Test reading zip archives. Those built here are synthetic, and some are deliberately corrupt."""

import zipfile
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import plain
from tests.support.build import csv_text, make_trip, write_corrupt_zip, write_zip
from tests.support.compare import rows
from tripmart.schemas import LONG, TEXT, TRIP_COLUMNS, schema
from tripmart.session import ARCHIVE_BYTES, create_local_df
from tripmart.sources import archives as zip_files
from tripmart.sources import queries
from tripmart.sources.archives import archive_audit, list_archives, zip_csv_scan
from tripmart.sources.files import Listing


def scan(spark, folder: Path):
    return zip_csv_scan(list_archives(spark, str(folder)))


def run_audit(spark, folder: Path):
    return archive_audit(list_archives(spark, str(folder)))


def test_reads_csv_members_regardless_of_depth_or_extension_case(spark, tmp_path):
    members = {
        "a.csv": csv_text([make_trip("1")]),
        "deep/er/a.csv": "\ufeff"
        + csv_text([make_trip("2")], TRIP_COLUMNS[::-1])
        + "\r\n\n",
        "deep/B.CSV": csv_text([make_trip("3")]).rstrip(),
        "header only.csv": csv_text([]),
    }
    ignored_members = {
        "__MACOSX/._a.csv": b"\0\5\xff",
        "notes.txt": "read me",
        "deep/": "",
    }
    write_zip(tmp_path / "202401 trips.ZIP", members | ignored_members)
    assert rows(scan(spark, tmp_path), "ride_id", "file_month", "problem") == [
        (ride_id, "202401", None) for ride_id in "123"
    ]
    size = sum(len(text.encode()) for text in members.values())
    assert rows(run_audit(spark, tmp_path)) == [
        ("202401 trips.ZIP", "ok", 4, 2, size, 3)
    ]


def test_reports_each_error_type_with_its_location(spark, tmp_path):
    valid_csv = csv_text([make_trip(str(i)) for i in range(50)])
    write_zip(tmp_path / "corrupt.zip", {"a.csv": valid_csv})
    zip_bytes = (tmp_path / "corrupt.zip").read_bytes()
    (tmp_path / "corrupt.zip").write_bytes(
        zip_bytes[:150] + bytes(20) + zip_bytes[170:]
    )
    (tmp_path / "cut.zip").write_bytes(zip_bytes[:-30])
    (tmp_path / "empty.zip").touch()
    write_zip(tmp_path / "header.zip", {"a.csv": ""})
    write_zip(
        tmp_path / "latin.zip",
        {"a.csv": valid_csv.replace("Dock", "Café").encode("latin-1")},
    )
    write_zip(tmp_path / "line.zip", {"a.csv": valid_csv + "\nshort"})
    write_zip(tmp_path / "notes.zip", {"notes.txt": ""})
    errors_df = scan(spark, tmp_path).filter("problem IS NOT NULL")
    assert rows(errors_df, "archive_name", "problem", "place") == [
        ("corrupt.zip", "unreadable", None),
        ("cut.zip", "unreadable", None),
        ("empty.zip", "unreadable", None),
        ("header.zip", "bad_header", "a.csv"),
        ("latin.zip", "bad_encoding", "a.csv"),
        ("line.zip", "bad_fields", "a.csv:53"),
        ("notes.zip", "no_csv", None),
    ]
    _, statuses, record_counts = zip(
        *rows(run_audit(spark, tmp_path), "archive_name", "status", "records")
    )
    assert statuses == (
        "unreadable",
        "unreadable",
        "unreadable",
        "ok",
        "ok",
        "ok",
        "no_csv",
    )
    assert record_counts == (None, None, None, 0, 50, 51, 0)


def test_oversized_member_is_split_across_tasks(spark, configure, tmp_path):
    configure(ARCHIVE_BYTES, 10_000)
    count = 60_000
    text = csv_text([make_trip(str(i)) for i in range(count)])
    write_zip(tmp_path / "202401-large.zip", {"a.csv": text + "short"})
    write_zip(tmp_path / "202401-small.zip", [make_trip("small")])
    actual = rows(scan(spark, tmp_path), "ride_id", "place", spark_partition_id())
    assert [row[0] for row in actual] == [
        None,
        *sorted(map(str, range(count))),
        "small",
    ]
    assert actual[0][1] == f"a.csv:{count + 2}"
    assert len({partition_id for _, _, partition_id in actual[:-1]}) > 1


@pytest.mark.parametrize("method", ["STORED", "DEFLATED", "BZIP2", "LZMA"])
def test_detects_corrupt_member_for_each_compression_method(spark, tmp_path, method):
    write_corrupt_zip(tmp_path / "corrupt.zip", getattr(zipfile, f"ZIP_{method}"))
    write_zip(
        tmp_path / "sound.zip", [make_trip("1")], getattr(zipfile, f"ZIP_{method}")
    )
    actual = rows(run_audit(spark, tmp_path), "archive_name", "status")
    assert actual == [("corrupt.zip", "unreadable"), ("sound.zip", "ok")]


def test_storage_error_is_not_reported_as_corruption():
    file = mock.Mock(
        **{"read.side_effect": OSError, "size.return_value": 99, "tell": lambda: 77}
    )
    with pytest.raises(zip_files.StorageError):
        list(zip_files._read_archive_blocks(zip_files._StorageReader(file), 0, 1))


def test_treats_all_files_as_archives_regardless_of_name(spark, tmp_path):
    names = [".hidden.zip", "202401-a.zip.1", "202402 08:15.zip.part", "_late"]
    for name in names:
        write_zip(tmp_path / "_incoming" / name, [make_trip("1")])
    assert rows(run_audit(spark, tmp_path), "archive_name", "records") == [
        (n, 1) for n in names
    ]


def test_month_filter_prunes_other_month_directories(spark, tmp_path):
    for path in ("202401/a.zip", "202401-b.zip", "more/202401-c.zip", "202402-a.zip"):
        write_zip(tmp_path / path, [])
    # Listing this directory fails because its symlink target exceeds the filename length limit.
    (tmp_path / "202402").mkdir()
    (tmp_path / "202402/trap").symlink_to(tmp_path / "202402" / ("x" * 300))
    files_df = list_archives(spark, str(tmp_path), ["202401"]).files.df
    assert rows(files_df, "archive_name") == [
        ("202401-b.zip",),
        ("202401-c.zip",),
        ("a.zip",),
    ]
    with pytest.raises(Exception, match="trap"):
        list_archives(spark, str(tmp_path))


def test_files_are_partitioned_by_size_in_path_order(spark):
    files_df = create_local_df(
        spark, zip("abcd", [300, 100, 100, 90]), schema(path=TEXT, size=LONG)
    )
    assignments = rows(
        Listing.of(files_df).spread(task_bytes=290), "path", spark_partition_id()
    )
    assert assignments == [("a", 0), ("b", 1), ("c", 1), ("d", 1)]


def test_archive_audit_matches_reference(spark, small_dir):
    expected = []
    for archive in pq.read_table(f"{small_dir}/trip_archives.parquet").to_pylist():
        stats = ("unreadable", None, None, None, None)
        if extracted := plain.csv_members(archive["content"]):
            members, other_file_count = extracted
            lines = [line for member in members for line in member.split(b"\n")[1:]]
            record_count = sum(line not in (b"", b"\r") for line in lines)
            status = "ok" if members else "no_csv"
            stats = (
                status,
                len(members),
                other_file_count,
                sum(map(len, members)),
                record_count,
            )
        expected.append((archive["archive_name"], *stats))
    assert rows(queries.archive_audit(spark, small_dir)) == sorted(expected)


def test_zip_csv_scan_counts_match_reference(spark, small_dir):
    archives = [
        records
        for month in plain.read_archives_by_month(small_dir).values()
        for records in month
    ]
    scanned_df = queries.zip_csv_scan(spark, small_dir)
    valid_count, error_count = scanned_df.selectExpr(
        "count_if(problem IS NULL)", "count(problem)"
    ).first()
    assert (valid_count, error_count) == (
        sum(len(records or []) for records in archives),
        archives.count(None),
    )


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert rows(queries.archive_audit(spark, empty_dir)) == []
    assert rows(queries.zip_csv_scan(spark, empty_dir)) == []
