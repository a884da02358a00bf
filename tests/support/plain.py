"""Row-by-row reference implementations of the pipeline rules in pure Python."""

import io
import math
import re
import zipfile
import zlib
from datetime import datetime

import pyarrow.parquet as pq

from tripmart.schemas import TRIP_COLUMNS


def great_circle_distance_m(lat1, lng1, lat2, lng2):
    """Compute the great-circle distance in metres from the chord between the two points."""
    points = [
        (math.radians(lat1), math.radians(lng1)),
        (math.radians(lat2), math.radians(lng2)),
    ]
    a, b = [
        (math.cos(p) * math.cos(q), math.cos(p) * math.sin(q), math.sin(p))
        for p, q in points
    ]
    return 2 * 6_371_000 * math.asin(min(math.dist(a, b) / 2, 1))


def split_fields(line):
    """Split a CSV line into fields.

    Return None if a quoted field is unterminated or has text after its closing quote.
    """
    fields, state = [""], "start"
    for char in line:
        if char == '"' and state != "plain":
            fields[-1] += char if state == "closed" else ""
            state = "closed" if state == "quoted" else "quoted"
        elif char == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif state == "closed":
            return None
        else:
            fields[-1] += char
            state = "quoted" if state == "quoted" else "plain"
    return None if state == "quoted" else fields


def read_csv(text):
    """Parse CSV text into record dicts and rejected (line_number, reason, line) tuples."""
    header, *lines = [
        line.removesuffix("\r") for line in text.removeprefix("\ufeff").split("\n")
    ]
    column_names = split_fields(header) or []
    if any(column_names.count(column) != 1 for column in TRIP_COLUMNS):
        return [], [(1, "bad_header", header)]
    records, rejects = [], []
    for line_number, line in enumerate(lines, start=2):
        result = _read_record(column_names, line)
        if isinstance(result, dict):
            records.append(result)
        elif line:
            rejects.append((line_number, result, line))
    return records, rejects


def csv_members(content):
    """Return each CSV member's bytes and the count of other files, or None for a corrupt zip."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        files = [entry for entry in archive.infolist() if not entry.is_dir()]
        csv_files = [
            f for f in files if re.search(r"(?i)(^|/)(?!\._)[^/]*\.csv$", f.filename)
        ]
        return [archive.read(entry) for entry in csv_files], len(files) - len(csv_files)
    except (zipfile.BadZipFile, zlib.error, OSError, EOFError):
        return None


def read_archive(content):
    """Return an archive's records, or None if the archive is invalid."""
    members, _ = csv_members(content) or ([], 0)
    try:
        parsed = [read_csv(member.decode()) for member in members]
    except UnicodeDecodeError:
        return None
    is_valid = parsed and not any(rejects for _, rejects in parsed)
    return [record for records, _ in parsed for record in records] if is_valid else None


def read_archives_by_month(data_dir, table="trip_archives"):
    """Map each month to one record list per archive, using None for invalid archives."""
    archives_by_month = {}
    for archive in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist():
        archives_by_month.setdefault(archive["archive_name"][:6], []).append(
            read_archive(archive["content"])
        )
    return archives_by_month


def filter_by_start_month(month, archives):
    """Return the records that start in `month`, skipping invalid archives."""
    records = [record for archive in archives for record in archive or []]
    return [
        r for r in records if r["started_at"] and f"{r['started_at']:%Y%m}" == month
    ]


def _read_record(column_names, line):
    fields = split_fields(line)
    if fields is None or len(fields) != len(column_names):
        return "bad_fields"
    record = {
        column: fields[column_names.index(column)] or None for column in TRIP_COLUMNS
    }
    parsers = (
        (("_at",), _parse_timestamp, "bad_timestamp"),
        (("_lat", "_lng"), _parse_number, "bad_number"),
    )
    for suffixes, parse, reason in parsers:
        try:
            record |= {
                c: parse(record[c])
                for c in record
                if c.endswith(suffixes) and record[c]
            }
        except ValueError:
            return reason
    return record


def _parse_timestamp(text):
    if not re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?", text, re.ASCII):
        raise ValueError(text)
    return datetime.strptime(
        text if "." in text else f"{text}.0", "%Y-%m-%d %H:%M:%S.%f"
    )


def _parse_number(text):
    if not set(text) <= set("0123456789+-.eE"):
        raise ValueError(text)
    return float(text)
