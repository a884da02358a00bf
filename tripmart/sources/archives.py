"""List, read and audit zip archives of trip CSVs.

Archives are distributed across tasks by size, and each member is streamed in small blocks of
complete lines, so no file has to fit in memory. A block is normally decompressed and parsed in
the same task. Only blocks from oversized archives are shuffled between the two steps, because a
deflate stream is not splittable but the much slower parsing can be parallelised.
"""

import io
import posixpath
import zipfile
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from tripmart.functions.sql import first_match, aliased_exprs
from tripmart.schemas import BYTES, EXTRA_COLUMNS, FLAG, LONG, TEXT, TRIP_TYPES, schema
from tripmart.session import ARCHIVE_BYTES, limit, task_count
from tripmart.sources.csv_records import (
    as_batches,
    column_names,
    is_utf8,
    line_blocks,
    parse_block,
    read_header,
    split_lines,
)
from tripmart.sources.files import Listing, export_files, list_files, open_file

# Lower and upper bounds on the target number of compressed bytes per task.
_MIN_TASK_BYTES = 256 << 10
_MAX_TASK_BYTES = 64 << 20
_MONTH_FOLDER_PATTERN = "^[0-9]{6}/"

# One row per block of a CSV member, or a row with a null member if an archive yields none.
_BLOCK_SCHEMA = schema(
    path=TEXT,
    archive_name=TEXT,
    file_month=TEXT,
    damaged=FLAG,
    ignored_members=LONG,
    member=TEXT,
    member_bytes=LONG,
    header=BYTES,
    first_line=LONG,
    text=BYTES,
    records=LONG,
)
_RECORD_SCHEMA = schema(
    **TRIP_TYPES,
    archive_name=TEXT,
    file_month=TEXT,
    problem=TEXT,
    place=TEXT,
    **EXTRA_COLUMNS,
)


class StorageError(Exception):
    """Raised when a read from storage fails. This fails the task, which Spark retries."""


def list_archives(
    spark: SparkSession, folder: str, months: Iterable[str] | None = None
) -> Listing:
    """List the archives under `folder`, with the columns added by `describe_archives`.

    Files are included regardless of extension; readability is only checked on open.
    If `months` is given, filter to those months and prune all other `YYYYMM` folders.
    """
    if months is None:
        return Listing.of(describe_archives(list_files(spark, folder)))
    months = list(months)
    folder_filter = col("path").isin(months) | ~expr("path || '/'").rlike(
        _MONTH_FOLDER_PATTERN
    )
    archives_df = describe_archives(list_files(spark, folder, folder_filter))
    return Listing.of(archives_df.filter(col("file_month").isin(months)))


def describe_archives(files_df: DataFrame) -> DataFrame:
    """Add `archive_name` and `file_month` (the top-level `YYYYMM` folder, else the name prefix)."""
    month_sql = f"left(IF(path RLIKE '{_MONTH_FOLDER_PATTERN}', path, archive_name), 6) AS file_month"
    return files_df.selectExpr(
        "*", "substring_index(path, '/', -1) AS archive_name", month_sql
    )


def export_archives(archives_df: DataFrame, folder: str) -> None:
    """Write rows of `archive_name` and `content` as files, with one subfolder per month."""
    month_sql = (
        f"regexp_extract(left(archive_name, 6) || '/', '{_MONTH_FOLDER_PATTERN}', 0)"
    )
    export_files(archives_df, f"{month_sql} || archive_name", "content", folder)


def zip_csv_scan(archives: Listing) -> DataFrame:
    """Read the archives' CSV records, adding `archive_name`, `file_month` and `extra_columns`.

    Malformed content never raises. An unreadable archive, member or line produces a row with the
    error type in `problem` and its location in `place`; both are null for valid records.
    """
    return _map_blocks(archives, _parse_block, _RECORD_SCHEMA)


def archive_audit(archives: Listing) -> DataFrame:
    """Report each archive's status, CSV and ignored member counts, CSV size and record count."""
    is_first_block = "first_line = 2"
    metrics = {
        "csv_members": f"count_if({is_first_block})",
        "ignored_members": "max(ignored_members)",
        "csv_bytes": f"sum(IF({is_first_block}, member_bytes, 0))",
        "records": "sum(records)",
    }
    status_rules = {
        "unreadable": "any(damaged)",
        "no_csv": "count(member) = 0",
        "ok": "true",
    }
    return (
        _map_blocks(archives, _count_block_records, _BLOCK_SCHEMA)
        .groupBy("path", "archive_name")
        .agg(
            first_match(status_rules).alias("status"),
            *aliased_exprs(
                {
                    name: f"IF(any(damaged), NULL, {sql})"
                    for name, sql in metrics.items()
                }
            ),
        )
        .drop("path")
    )


def _map_blocks(
    archives: Listing,
    map_fn: Callable[[dict], Iterator[dict]],
    output_schema: StructType,
) -> DataFrame:
    """Apply `map_fn` to each block of the archives and return its output as a DataFrame."""
    spark = archives.files.df.sparkSession
    avg_task_bytes = max(archives.total_bytes // task_count(spark), _MIN_TASK_BYTES)
    task_bytes = min(avg_task_bytes, _MAX_TASK_BYTES)
    size_threshold = min(avg_task_bytes, limit(spark, ARCHIVE_BYTES))

    def process_blocks(blocks: Iterable[dict]) -> Iterator[pa.RecordBatch]:
        return as_batches(
            (part for block in blocks for part in map_fn(block)), output_schema
        )

    regular_df = (
        archives.spread(task_bytes)
        .filter(f"size <= {size_threshold}")
        .selectExpr("*", "1 AS readers", "0 AS reader")
        .mapInArrow(
            lambda splits: process_blocks(_decompress_archives(splits)), output_schema
        )
    )
    if archives.largest_bytes <= size_threshold:
        return regular_df
    oversized = Listing.of(archives.files.df.filter(f"size > {size_threshold}"))
    return regular_df.unionByName(
        oversized.files.df.selectExpr("*", f"size DIV {_MAX_TASK_BYTES} + 1 AS readers")
        .selectExpr("*", "explode(sequence(0, readers - 1)) AS reader")
        .repartition(oversized.total_bytes // _MAX_TASK_BYTES + oversized.files.rows)
        .mapInArrow(
            lambda splits: as_batches(_decompress_archives(splits), _BLOCK_SCHEMA),
            _BLOCK_SCHEMA,
        )
        .repartition(
            max(oversized.total_bytes // task_bytes, 2), "path", "member", "first_line"
        )
        .mapInArrow(lambda batches: process_blocks(_rows(batches)), output_schema)
    )


def _parse_block(block: dict) -> Iterator[dict]:
    if block.get("damaged"):
        yield block | {"problem": "unreadable"}
    elif block.get("member") is None:
        yield block | {"problem": "no_csv"}
    elif not (columns := column_names(block["header"])):
        yield block | {"problem": "bad_header", "place": block["member"]}
    elif not is_utf8(block["text"]):
        yield block | {"problem": "bad_encoding", "place": block["member"]}
    else:
        for part in parse_block(block["text"], columns, block["first_line"]):
            if "reason" in part:
                locations = [
                    f"{block['member']}:{line}"
                    for line in part["line_number"].to_pylist()
                ]
                part = {"problem": part["reason"], "place": pa.array(locations)}
            yield block | part


def _count_block_records(block: dict) -> Iterator[dict]:
    yield block | {"text": None, "records": len(split_lines(block.get("text") or b""))}


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_index in range(len(batch)):
            yield from batch.slice(row_index, 1).to_pylist()


def _decompress_archives(splits: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for split in _rows(splits):
        with open_file(split["uri"]) as file:
            blocks = _read_archive_blocks(
                _StorageReader(file), split["reader"], split["readers"]
            )
            yield from (split | block for block in blocks)


class _StorageReader:
    """File wrapper that raises `StorageError` to distinguish I/O failures from corrupt content."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self.seek = file.seek
        self.tell = file.tell
        self.seekable = file.seekable

    def read(self, size: int | None = None) -> bytes:
        remaining_bytes = max(self._file.size() - self.tell(), 0)
        try:
            return self._file.read(
                remaining_bytes if size is None else min(size, remaining_bytes)
            )
        except OSError as error:
            raise StorageError(str(error)) from error


def _read_archive_blocks(
    file: _StorageReader, reader_index: int, num_readers: int
) -> Iterator[dict]:
    """Yield blocks from the CSV members assigned round-robin to this reader."""
    try:
        archive = zipfile.ZipFile(file)
        members = [
            entry for entry in archive.infolist() if _is_trip_csv(entry.filename)
        ]
        ignored_count = sum(not entry.is_dir() for entry in archive.infolist()) - len(
            members
        )
        metadata = {"ignored_members": ignored_count}
        if not members:
            yield metadata
        for entry in members[reader_index::num_readers]:
            metadata |= {"member": entry.filename, "member_bytes": entry.file_size}
            with archive.open(entry) as stream:
                yield from (
                    metadata | block for block in _split_at_line_boundaries(stream)
                )
    except (StorageError, MemoryError):
        raise
    except Exception:
        # Each decompressor raises its own exception types for truncated, corrupt or encrypted data.
        yield {"damaged": True}


def _is_trip_csv(name: str) -> bool:
    """Return whether the member is a CSV file, excluding macOS resource forks (`._*`)."""
    base_name = posixpath.basename(name).lower()
    return base_name.endswith(".csv") and not base_name.startswith("._")


def _split_at_line_boundaries(stream: io.BufferedIOBase) -> Iterator[dict]:
    """Yield at least one block of complete lines, so an empty member's header is still checked."""
    header, first_line = read_header(stream), 2
    for text in line_blocks(stream) if stream.peek(1) else [b""]:
        yield {"header": header, "first_line": first_line, "text": text}
        first_line += text.count(b"\n")
