"""Build synthetic trips as rows, DataFrames, CSV files and zip archives."""

import csv
import io
import zipfile
from datetime import datetime, timedelta
from pathlib import Path

from tripmart.models.staging import stg_trips
from tripmart.models.trips import fct_trips
from tripmart.schemas import PUBLISHED_TRIPS_SCHEMA, TRIP_COLUMNS
from tripmart.session import create_local_df
from tripmart.sources.landing import to_landing_rows

NULL_STATION = (None, None, None, None)


def make_station(station_id, name="", lat=40.75, lng=-74.0):
    """Build a start or end station tuple. The default name is derived from the ID."""
    return (station_id, f"Dock {station_id}" if name == "" else name, lat, lng)


def make_trip(
    ride_id,
    start="2024-01-10 08:00",
    seconds=600,
    origin="A",
    destination="B",
    **overrides,
):
    """Build a valid source trip with its start month as `file_month`, then apply `overrides`."""
    started_at = datetime.fromisoformat(start) if isinstance(start, str) else start
    row = {
        "ride_id": ride_id,
        "rideable_type": "classic_bike",
        "started_at": started_at,
        "ended_at": started_at + timedelta(seconds=seconds),
        "member_casual": "member",
        "file_month": f"{started_at:%Y%m}",
    }
    for prefix, station in (("start", origin), ("end", destination)):
        columns = [
            f"{prefix}_{field}"
            for field in ("station_id", "station_name", "lat", "lng")
        ]
        row.update(
            zip(columns, make_station(station) if isinstance(station, str) else station)
        )
    return row | overrides


def published(spark, trips):
    rows = [
        tuple(row[column] for column in PUBLISHED_TRIPS_SCHEMA.names) for row in trips
    ]
    return create_local_df(spark, rows, PUBLISHED_TRIPS_SCHEMA)


def landed(spark, trips):
    return to_landing_rows(published(spark, trips))


def staged(spark, trips):
    return stg_trips(landed(spark, trips))


def fact(spark, trips):
    return fct_trips(staged(spark, trips))


def csv_text(trips, columns=TRIP_COLUMNS, **dialect):
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, columns, extrasaction="ignore", **dialect)
    writer.writeheader()
    writer.writerows(trips)
    return buffer.getvalue()


def write_zip(path: Path, members, compression=zipfile.ZIP_DEFLATED):
    """Write an archive from a mapping of member names to contents, or from a list of trips."""
    path.parent.mkdir(parents=True, exist_ok=True)
    members = members if isinstance(members, dict) else {"trips.csv": csv_text(members)}
    with zipfile.ZipFile(path, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)


def write_corrupt_zip(path: Path, compression):
    """Write an archive that opens successfully but contains corrupt member data."""
    write_zip(path, [make_trip(str(i)) for i in range(50)], compression)
    zip_bytes = path.read_bytes()
    path.write_bytes(zip_bytes[:60] + bytes(20) + zip_bytes[80:])


def edge_case_trips():
    """Return ten boundary-case rows for the January file. Seven pass the landing filter."""
    alpha = make_station("5329.10", "Alpha", 40.0)
    bravo = make_station("JC009", "Bravo", 41.0)
    depot = make_station("SYS033", "Depot", 40.75)
    pillar = make_station("6173.08_Pillar", "Pillar", 40.5)
    padded_alpha = make_station(" 5329.10 ", " Alpha ", 40.25)
    old_alpha = make_station("5329.10", "Alpha Old", 40.5)
    alpha_no_coords = make_station("5329.10", "Alpha", None, None)
    electric = {"rideable_type": "electric_bike"}
    casual = {"member_casual": "casual"}
    return [
        make_trip("1", "2024-01-01 00:00", 600, alpha, bravo, **electric),
        make_trip(
            "2", "2024-01-01 08:00:00.900", 0.2, padded_alpha, old_alpha, **casual
        ),
        make_trip(
            "3",
            "2024-01-01 09:00:00.100",
            0.8,
            make_station("5329.10", "Alpha", 42.0),
            NULL_STATION,
        ),
        make_trip("4", "2024-01-06 12:00", 86400, bravo, depot, **electric, **casual),
        make_trip(
            "5", "2024-01-06 13:00", 86401, make_station("JC009", "Bravo", 41.5), pillar
        ),
        make_trip(
            "6",
            "2024-01-07 10:00",
            -60,
            ("  ", None, None, None),
            NULL_STATION,
            **electric,
        ),
        make_trip(
            "7", "2024-01-31 23:59:59.999", 300, depot, alpha_no_coords, **casual
        ),
        make_trip(
            "8", "2023-12-31 23:59:59.999", 300, alpha, bravo, file_month="202401"
        ),
        make_trip("9", "2024-02-01 00:00", 300, alpha, bravo, file_month="202401"),
        make_trip("10", "2024-01-15 00:00", 300, alpha, bravo, started_at=None),
    ]
