"""Ingest zip archives or standalone CSV files into monthly landing partitions.

Archives for all requested months are extracted, cast, trimmed and written in a single pass.
The months to publish are chosen afterwards, so a failed month does not block the others.
"""

import logging
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from tripmart.functions.dates import parse_month, try_parse_month
from tripmart.schemas import LONG, TEXT, schema
from tripmart.session import collect_all, create_local_df
from tripmart.sources.archives import list_archives, zip_csv_scan
from tripmart.sources.csv_files import IS_RECORD, extract_rejected_lines, scan_files
from tripmart.sources.files import Listing
from tripmart.sources.landing import add_partition_month, starts_in_month
from tripmart.sources.tables import FoldersByPart, MonthlyTable, distinct_months

log = logging.getLogger(__name__)

FIRST_PROBLEM_SQL = "min(problem || ' in ' || concat_ws('/', archive_name, place))"


class IngestError(RuntimeError):
    """A month could not be ingested; its partition is unchanged."""


class MonthReport(NamedTuple):
    """The ingest result for one month: `landed`, `failed` or `not_published`."""

    month: str
    status: str
    archives: int = 0
    rows_read: int | None = None
    rows_landed: int | None = None
    rows_outside_month: int | None = None
    problem: str | None = None


REPORT_SCHEMA = schema(
    month=TEXT,
    status=TEXT,
    archives=LONG,
    rows_read=LONG,
    rows_landed=LONG,
    rows_outside_month=LONG,
    problem=TEXT,
)


def unpack_archives(
    archives: Listing, landing: MonthlyTable
) -> tuple[FoldersByPart, DataFrame]:
    """Stage the archives' records alongside the landing zone, partitioned by outcome (`fate`).

    Returns the folders of the `landed` rows by month, ready to publish, and all written records.
    These include `stray` (out-of-month) and `rejected` rows, which are retained for debugging.
    """
    return _write_by_outcome(zip_csv_scan(archives), "problem IS NULL", landing)


def land_csv_files(source_dir: str, landing: MonthlyTable) -> DataFrame:
    """Overwrite each month that has files in `source_dir/YYYYMM` and return the rejected lines.

    Unlike archive ingestion, a rejected line or file does not block the rest of its month. Columns
    outside the declared schema are preserved and can be read with `landing.with_extra_columns`.
    """
    month = expr("substring_index(file_path, '/', 1)")
    scanned = scan_files(landing.spark, source_dir).withColumn("file_month", month)
    folders, written = _write_by_outcome(scanned, IS_RECORD, landing)
    rejected = written.filter("fate = 'rejected'")
    landing.publish(
        dict.fromkeys(distinct_months(rejected, "partition_month"), []) | folders
    )
    return extract_rejected_lines(rejected)


def stage_months(
    source_dir: str, landing: MonthlyTable, months: Iterable[str] | None = None
) -> tuple[FoldersByPart, list[MonthReport]]:
    """Extract the archives in `source_dir` for `months` (default: all) without publishing.

    Returns the folders of the months that can be published, and one report per month in
    ascending order.
    """
    requested_months = (
        None if months is None else {parse_month(month) for month in months}
    )
    archives = list_archives(landing.spark, source_dir, requested_months)
    folders, metrics, archive_counts = {}, {}, {}
    if archives.files.rows:
        folders, records = unpack_archives(archives, landing)
        archive_counts_df = archives.files.df.groupBy("file_month").count()
        audits, counts = collect_all(_audit_months(records), archive_counts_df)
        metrics, archive_counts = {month: values for month, *values in audits}, dict(
            counts
        )

    reports = [
        _build_month_report(
            month, archive_counts.get(month, 0), *metrics.get(month, (0, 0, None))
        )
        for month in sorted(requested_months or archive_counts)
    ]
    valid_months = [report.month for report in reports if report.status == "landed"]
    return {month: folders.get(month, []) for month in valid_months}, reports


def backfill_months(
    source_dir: str, landing: MonthlyTable, months: Iterable[str] | None = None
) -> list[MonthReport]:
    """Overwrite each month whose archives are valid. Failed and unlisted months are unchanged."""
    folders, reports = stage_months(source_dir, landing, months)
    if folders:
        landing.publish(folders)
    return reports


def ingest_month(source_dir: str, landing: MonthlyTable, month: str) -> MonthReport:
    """Overwrite one month (`YYYY-MM` or `YYYYMM`), or raise and leave it unchanged."""
    (report,) = backfill_months(source_dir, landing, [month])
    if report.status != "landed":
        raise IngestError(f"month {report.month} was not landed: {report.problem}")
    return report


def parse_requested_months(requests: DataFrame) -> DataFrame:
    """Add each request's `month` (null if invalid). Scheduled requests specify its first day."""
    month_text = expr("IF(origin = 'schedule', left(month_text, 7), month_text)")
    return requests.withColumn("month", try_parse_month(month_text))


def ingest_requests(
    requests: DataFrame, source_dir: str, landing: MonthlyTable
) -> DataFrame:
    """Ingest each valid month in the request log once and return the status of every request."""
    requests = parse_requested_months(requests)
    months = distinct_months(requests.filter("month IS NOT NULL"), "month")
    reports = create_local_df(
        landing.spark, backfill_months(source_dir, landing, months), REPORT_SCHEMA
    )
    return requests.join(reports, "month", "left").selectExpr(
        "request_id",
        "month",
        "coalesce(status, 'invalid_month') AS status",
        "rows_landed",
    )


def _write_by_outcome(
    scanned: DataFrame, valid_condition: str, landing: MonthlyTable
) -> tuple[FoldersByPart, DataFrame]:
    outcome = when(~expr(valid_condition), "rejected").when(starts_in_month(), "landed")
    df = add_partition_month(scanned.withColumn("fate", outcome.otherwise("stray")))
    load_dir = landing.write(
        df.withColumn("month", col("partition_month")), "fate", "month"
    )
    return landing.partitions(f"{load_dir}/fate=landed", "month"), landing.scan(
        [load_dir], df.schema
    )


def _audit_months(records: DataFrame) -> DataFrame:
    """Return the read count, landed count and first problem for each month."""
    # Pre-aggregate valid records to one count per archive before the more expensive string min.
    counts = records.groupBy(
        "partition_month", "fate", "archive_name", "problem", "place"
    ).count()
    return counts.groupBy("partition_month").agg(
        expr("sum(count)"),
        expr("sum(IF(fate = 'landed', count, 0))"),
        expr(FIRST_PROBLEM_SQL),
    )


def _build_month_report(
    month: str,
    archive_count: int,
    rows_read: int,
    rows_landed: int,
    problem: str | None,
) -> MonthReport:
    if not archive_count:
        report = MonthReport(month, "not_published", problem="no archive")
    elif problem:
        report = MonthReport(month, "failed", archive_count, problem=problem)
    else:
        report = MonthReport(
            month,
            "landed",
            archive_count,
            rows_read,
            rows_landed,
            rows_read - rows_landed,
        )
    log.info("%s", report)
    return report
