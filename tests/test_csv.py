"""Tests for reading standalone CSV files. All files are synthetic; many are malformed on purpose."""

import csv
import random

import pytest

from tests.support import plain
from tests.support.build import csv_text, make_station, make_trip
from tests.support.compare import sort_rows, rows
from tripmart.schemas import TEXT, TRIP_COLUMNS, schema
from tripmart.session import create_local_df
from tripmart.sources import csv_files
from tripmart.sources.files import export_files

HEADER, RECORD = csv_text([make_trip("1")]).splitlines()
EDGE_CASE_FIELDS = [
    *[
        '"a,b"',
        '"a""b"',
        '""',
        '"',
        'a"b',
        '"a"b',
        ' "a"',
        "",
        " ",
        "NULL",
        "NA",
        "9104.10",
    ],
    *["\\", '"\\"', "a\rb", '"a\rb"', "\ufeffa", "a\0b", "\u2028", "Plaça \U0001f6b2"],
    *[
        "+1.5",
        "-.5",
        "5.",
        '"7"',
        "1e3",
        "1e999",
        ".",
        "1.5 ",
        "1,5",
        "0x10",
        "1f",
        "NaN",
        "inf",
    ],
    *["2024-02-29 23:59:59.999999", '"2024-03-10 02:30:00.5"', "0001-01-01 00:00:00"],
    *[
        "2023-02-29 00:00:00",
        "1900-02-29 00:00:00",
        "2000-02-29 00:00:00",
        "0000-01-01 00:00:00",
    ],
    *[
        "2024-04-31 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 00:60:00",
        "2024-01-01",
    ],
    *["2024-01-01T00:00:00", "2024-01-01 00:00:00Z", "2024-01-01 00:00:00.1234567"],
]


def assert_matches_reference_parser(spark, input_dir, files):
    expected_records, expected_rejects = [], []
    for name, text in files.items():
        (input_dir / name).write_bytes(text.encode())
        valid, rejected = plain.read_csv(text)
        expected_records += [(name, *record.values()) for record in valid]
        expected_rejects += [(name, *reject) for reject in rejected]
    assert expected_records and expected_rejects
    assert rows(csv_files.read_valid_records(spark, str(input_dir))) == sort_rows(
        expected_records
    )
    assert rows(csv_files.read_rejected_lines(spark, str(input_dir))) == sort_rows(
        expected_rejects
    )


def test_parses_edge_case_fields_in_every_column(spark, tmp_path):
    valid = RECORD.split(",")
    lines = [
        [*valid[:i], field, *valid[i + 1 :]]
        for i in range(13)
        for field in EDGE_CASE_FIELDS
    ]
    lines = ["\ufeff" + RECORD, *map(",".join, lines)]
    assert_matches_reference_parser(
        spark, tmp_path, {"odd.csv": "\n".join([HEADER, *lines])}
    )


def test_line_numbers_are_continuous_across_input_splits(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 20_000)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 64)
    columns = ["note", *reversed(TRIP_COLUMNS)]
    header, record = csv_text(
        [make_trip("1")], columns, quoting=csv.QUOTE_ALL
    ).splitlines()
    lines = random.Random(2).choices(
        [record, "", "short", header], [20, 2, 1, 1], k=700
    )
    files = {"large.CSV": "\ufeff" + "\r\n".join([header, *lines]), "empty.csv": ""}
    assert_matches_reference_parser(spark, tmp_path, files)


def test_every_file_is_read_or_reported_regardless_of_name(spark, tmp_path):
    names = ["_late.csv", ".b.csv", "export 08:15.csv", "a.csv.1", "[1]*%41.csv"]
    files = dict.fromkeys(names, f"{HEADER}\n{RECORD}\nshort") | {
        "notes.txt": "read me"
    }
    assert_matches_reference_parser(spark, tmp_path, files)


def test_handles_split_boundary_at_any_byte_offset(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 700)
    lines = [HEADER, *[RECORD] * 4]
    pad_lengths = range(694 - len("\r\n".join(lines)), 702 - len("\r\n".join(lines)))
    files = {
        f"{n}.csv": "\r\n".join([*lines, "x" * n, RECORD, "short"]) for n in pad_lengths
    }
    assert_matches_reference_parser(spark, tmp_path, files)


def test_station_ids_are_preserved_as_strings(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        csv_text([make_trip("007", origin=make_station("9104.10"))])
    )
    records_df = csv_files.read_valid_records(spark, str(tmp_path), strict=True)
    assert rows(records_df, "ride_id", "start_station_id") == [("007", "9104.10")]


def test_invalid_utf8_line_is_rejected_and_raises_in_strict_mode(spark, tmp_path):
    text = "\n".join([HEADER, RECORD, RECORD.replace("Dock", "Café")])
    (tmp_path / "a.csv").write_bytes(text.encode("latin-1"))
    assert csv_files.read_valid_records(spark, str(tmp_path)).count() == 1
    with pytest.raises(
        csv_files.RejectedLineError, match="bad_encoding in a.csv, line 3"
    ):
        csv_files.read_valid_records(spark, str(tmp_path), strict=True)


def test_detects_header_drift(spark, tmp_path):
    drifted = (
        HEADER.replace("ride_id,rideable_type", '"b,""x""",Ride_ID') + ",rideable_type"
    )
    for name, header in {
        "declared": "\ufeff" + HEADER,
        "drifted": drifted,
        "empty": "",
    }.items():
        (tmp_path / f"{name}.csv").write_bytes(f"{header}\r\n".encode())
    assert rows(
        csv_files.detect_header_drift(csv_files.read_headers(spark, str(tmp_path)))
    ) == [
        ("declared.csv", 13, "", "", False, True),
        ("drifted.csv", 14, "ride_id", 'Ride_ID,b,"x"', True, False),
        ("empty.csv", 0, ",".join(sorted(TRIP_COLUMNS)), "", False, False),
    ]


def test_export_rejects_path_traversal(spark, tmp_path):
    files_df = create_local_df(
        spark, [("../outside.csv", "")], schema(name=TEXT, content=TEXT)
    )
    with pytest.raises(Exception, match="points outside its folder"):
        export_files(files_df, "name", "content", str(tmp_path / "inside"))
    assert not (tmp_path / "outside.csv").exists()
