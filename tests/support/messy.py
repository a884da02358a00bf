"""Build test tables containing synthetic, deliberately corrupted rows."""

import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support.build import (
    NULL_STATION,
    csv_text,
    make_station,
    edge_case_trips,
    make_trip,
)
from tripmart.schemas import INPUT_TABLES, TRIP_COLUMNS

NAN = float("nan")
EDGE_CASE_STATIONS = [
    make_station("UNKNOWN", "A real dock of that name"),
    make_station("ALL"),
    make_station("\u00a0JC1\u2003", "\u3000Twin ", 40.7, -74.05),
    make_station("\tJC1", "Twin", 40.7, -74.05),
    make_station("sys1", None, 40.7001, -74.05),
    make_station("tied", "\uff5e", 40.7, -74.051),
    make_station("tied", "\U0001f6b2", 40.7, -74.051),
    make_station('O\'Hare, "1" \\', "%_"),
    make_station("pole", lat=90.0, lng=10.0),
    make_station("near pole", lat=89.999, lng=-170.0),
    make_station("east", lat=-0.0, lng=179.9995),
    make_station("west", lat=0.0, lng=-180.0),
    make_station("off the globe", lat=95.0),
    make_station("not a number", lat=NAN),
    make_station("never placed", lng=None),
    make_station(None, None, 40.70005, -74.05),
    make_station("", " ", 0.0, 179.9999),
    NULL_STATION,
]
# DST transitions, a leap day, the end of a year and the start of a month.
EDGE_CASE_TIMESTAMPS = [
    "2024-03-10 01:30",
    "2024-11-03 00:30",
    "2024-02-29 23:00",
    "2024-12-31 22:30",
    "2024-06-01 00:00",
]


def make_messy_trips(count=400):
    rng = random.Random(7)
    trips = edge_case_trips()
    for i in range(count):
        offset = timedelta(
            minutes=30 * rng.randrange(5), microseconds=rng.choice([0, 1, 999_999])
        )
        row = make_trip(
            rng.choice([f"odd{i}"] * 5 + [None, "", "same", "SAME", "same "]),
            datetime.fromisoformat(rng.choice(EDGE_CASE_TIMESTAMPS)) + offset,
            rng.choice([-1, 0, 0.5, 1, 60, 63, 1800, 3600, 86400, 86401, 3_000_000]),
            rng.choice(EDGE_CASE_STATIONS),
            rng.choice(EDGE_CASE_STATIONS),
            rideable_type=rng.choice(
                ["electric_bike", "classic_bike", "docked_bike", "", None]
            ),
            member_casual=rng.choice(["member", "casual", "Member", "casual ", None]),
        )
        overrides = [{}] * 10 + [
            {"ended_at": None},
            {"started_at": None},
            {"file_month": "202407"},
        ]
        trips += [row | rng.choice(overrides)] * rng.choice([1, 1, 1, 3])
    return trips + [make_trip("copied", "2024-03-05 09:00")] * count


def make_messy_csv_files():
    valid_csv = csv_text(
        [
            make_trip("1"),
            make_trip("2", origin=make_station("9104.10", 'Comma, "Quote"')),
        ]
    )
    header, record, _ = valid_csv.splitlines()
    lines = [
        record.replace("Dock A", '5" \\ pipe\r'),
        record.replace("Dock A", '"unclosed'),
        record.replace("01-10", "02-30"),
        record.replace("40.75", "NaN"),
        record + ",",
        header,
        "",
        " ",
    ]
    contents = {
        "bom only": "\ufeff",
        "blank first line": "\n" + valid_csv,
        "100% odd + more": "\ufeff" + valid_csv + "\n".join(lines),
        "repeated column": csv_text([make_trip("3")], [*TRIP_COLUMNS, "ride_id"]),
        "reversed é": csv_text(
            [make_trip("4")], ["a,b", *reversed(TRIP_COLUMNS), "a,b"]
        ),
    }
    return [
        {"file_path": f"202401/{name}.csv", "file_month": "202401", "content": content}
        for name, content in contents.items()
    ]


def make_messy_tables(data_dir):
    """Load the tables in `data_dir` as lists of rows and append edge-case rows."""
    tables = {
        t: pq.read_table(f"{data_dir}/{t}.parquet").to_pylist() for t in INPUT_TABLES
    }
    tables["raw_trips"] += make_messy_trips()
    tables["reissued_trips"] += [
        row for row in make_messy_trips(300) if row["file_month"] == "202403"
    ]
    tables["trip_csv_files"] += make_messy_csv_files()
    for site, reading in (("twin 2", 5), ("twin 1", 7)):
        tables["weather_sites"].append(
            {"site_id": site, "latitude": 40.7, "longitude": -74.05}
        )
        observation = {
            "site_id": site,
            "obs_date": date(2024, 6, 1),
            "element_code": "PRCP",
        }
        tables["weather_readings"].append(
            observation | {"reading": reading, "quality_flag": "  "}
        )
    return tables


def write_tables(output_dir, tables):
    for name, rows in tables.items():
        table = pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLES[name]))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
