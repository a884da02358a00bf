"""Read a folder of trip CSV files into a DataFrame and report rejected lines.

Every file is read regardless of its name; files that are not trip CSVs fail header validation.
Files are split into byte ranges so that a very large file can be read by many tasks in parallel.
"""

import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tripmart.operators.checkpoints import checkpoint
from tripmart.schemas import (
    BYTES,
    EXTRA_COLUMNS,
    LONG,
    TEXT,
    TRIP_COLUMNS,
    TRIP_TYPES,
    schema,
)
from tripmart.session import split_bytes, task_count
from tripmart.sources.csv_records import (
    as_batches,
    column_names,
    describe_headers,
    line_blocks,
    parse_block,
    read_header,
)
from tripmart.sources.files import Listing, list_files, open_file

IS_RECORD = "reason IS NULL AND split_lines IS NULL"
# Minimum input size that justifies the overhead of a separate task.
_MIN_TASK_BYTES = 1 << 20

# Scan output: records and rejected lines with split-relative line numbers, plus one summary row
# per split with its line count.
_SCAN_SCHEMA = schema(
    file_path=TEXT,
    **TRIP_TYPES,
    **EXTRA_COLUMNS,
    split=LONG,
    line_number=LONG,
    reason=TEXT,
    raw_line=TEXT,
    split_lines=LONG,
)
_HEADER_SCHEMA = schema(file_path=TEXT, header=BYTES)


class RejectedLineError(ValueError):
    """Raised when a strict scan encounters an invalid header or record."""


def read_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `file_path` and `header` of each file, reading only its first line."""
    headers = list_files(spark, folder).mapInArrow(_read_header_batches, _HEADER_SCHEMA)
    return headers.selectExpr("file_path", "string(header) AS header")


def detect_header_drift(headers: DataFrame) -> DataFrame:
    """Compare each file's header with the expected trip columns and report the differences."""
    return describe_headers(headers).drop("header")


def read_valid_records(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Read the well-formed records of all files, with `file_path` relative to `folder`.

    Rejected lines and files are skipped, or raise `RejectedLineError` if `strict` is set.
    """
    scan_df = scan_files(spark, folder)
    if strict and (
        reject := extract_rejected_lines(scan_df)
        .orderBy("file_path", "line_number")
        .first()
    ):
        raise RejectedLineError(
            f"{reject.reason} in {reject.file_path}, line {reject.line_number}"
        )
    return scan_df.filter(IS_RECORD).select("file_path", *TRIP_COLUMNS)


def read_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines that `read_valid_records` skips.

    The output columns are `file_path`, `line_number`, `reason` and `raw_line`.
    """
    return extract_rejected_lines(scan_files(spark, folder))


def scan_files(spark: SparkSession, folder: str) -> DataFrame:
    """Scan all files in a single pass.

    Filter the result on `IS_RECORD` for valid trips, or use `extract_rejected_lines` for rejects.
    """
    max_split_bytes = split_bytes(spark)
    splits = Listing.of(
        list_files(spark, folder)
        .withColumn(
            "split",
            expr(f"explode(sequence(0, greatest(size - 1, 0), {max_split_bytes}))"),
        )
        .withColumn("size", expr(f"least(size - split, {max_split_bytes})"))
    )
    task_bytes = min(
        max(splits.total_bytes // task_count(spark), _MIN_TASK_BYTES), max_split_bytes
    )
    return splits.spread(task_bytes).mapInArrow(_scan_splits, _SCAN_SCHEMA)


def extract_rejected_lines(scan_df: DataFrame) -> DataFrame:
    """Extract the rejected lines from `scan_files` output, with file-relative line numbers."""
    detail_columns = ["file_path", "split", "line_number", "reason", "raw_line"]
    non_records = checkpoint(
        scan_df.filter(f"NOT ({IS_RECORD})").select(*detail_columns, "split_lines")
    )
    cumulative_lines = F.sum("split_lines").over(
        Window.partitionBy("file_path").orderBy("split")
    )
    line_offsets = non_records.filter("reason IS NULL").select(
        "file_path",
        "split",
        (cumulative_lines - col("split_lines")).alias("lines_before"),
    )
    return (
        non_records.filter("reason IS NOT NULL")
        .join(line_offsets, ["file_path", "split"])
        .selectExpr(
            "file_path",
            "lines_before + line_number AS line_number",
            "reason",
            "raw_line",
        )
    )


def _scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split in (row for batch in batches for row in batch.to_pylist()):
        split_key = {"file_path": split["path"], "split": split["split"]}
        with io.BufferedReader(open_file(split["uri"])) as file:
            chunks = _scan_split(file, split["split"], split["split"] + split["size"])
            yield from as_batches((split_key | chunk for chunk in chunks), _SCAN_SCHEMA)


def _scan_split(file: io.BufferedReader, start: int, end: int) -> Iterator[dict]:
    """Parse the lines that start within the byte range [`start`, `end`)."""
    header = read_header(file)
    line_count = int(start == 0)
    if columns := column_names(header):
        if start:
            file.seek(start - 1)
            file.readline()
        for block in line_blocks(file, end - file.tell()):
            yield from parse_block(block, columns, line_count + 1)
            line_count += block.count(b"\n")
    elif not start:
        raw_line = header.decode(errors="replace")
        yield {"line_number": 1, "reason": "bad_header", "raw_line": raw_line}
    yield {"split_lines": line_count}


def _read_header_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        headers = []
        for uri in batch["uri"].to_pylist():
            with io.BufferedReader(open_file(uri)) as file:
                headers.append(read_header(file))
        yield pa.record_batch(
            [batch["path"], pa.array(headers, pa.binary())], _HEADER_SCHEMA.names
        )
