"""The scheduled monthly job: refresh the previous month and log the run."""

from datetime import datetime
from typing import NamedTuple
from zoneinfo import ZoneInfo

from pyspark.sql import Row
from pyspark.sql.functions import col

from tripmart.functions.dates import month_before
from tripmart.plans.refresh import RefreshReport, monthly_refresh
from tripmart.quality.checks import row_counts
from tripmart.schemas import LONG, TEXT, WALL_CLOCK, schema
from tripmart.session import create_local_df
from tripmart.sources.tables import MAX_FOLDERS, MonthlyTable, Warehouse

CITY_TIMEZONE = "America/New_York"
_MART_COUNT_COLUMNS = {
    "published_trips": "fct_trips",
    "published_stations": "dim_station",
    "published_days": "dim_date",
    "published_station_days": "agg_daily_station",
}
_RUN_LOG_SCHEMA = schema(
    run_at=WALL_CLOCK,
    partition_month=TEXT,
    archives=LONG,
    status=TEXT,
    rows_landed=LONG,
    **dict.fromkeys(_MART_COUNT_COLUMNS, LONG),
)


class ScheduledRun(NamedTuple):
    """A run's `run_log` row and its full refresh report.

    Its `status` is `not_published`, `ingest_failed`, `gate_failed`, `tests_failed` or `published`.
    """

    outcome: Row
    report: RefreshReport


def run_log(warehouse: Warehouse) -> MonthlyTable:
    """Open the log of scheduled runs, with each run's outcome and resulting mart row counts."""
    return MonthlyTable(
        warehouse.spark,
        f"{warehouse.root}/runs",
        _RUN_LOG_SCHEMA,
        col("partition_month"),
    )


def previous_month() -> str:
    """Return the previous calendar month in the city's time zone."""
    return month_before(_city_now())


def scheduled_refresh(
    source_dir: str,
    landing: MonthlyTable,
    warehouse: Warehouse,
    run_at: datetime | None = None,
) -> ScheduledRun:
    """Refresh the month before `run_at` (city local time) and append the outcome to `run_log`.

    Only that month's archives are read, so an invalid older delivery cannot fail later runs.
    """
    run_at = run_at or _city_now()
    report = monthly_refresh(source_dir, landing, warehouse, month_before(run_at))
    (month_report,), status = report.ingested, _get_run_status(report)

    version, mart_counts = warehouse.current(), {}
    if version.folders:
        marts = {
            column: warehouse.read(mart, version)
            for column, mart in _MART_COUNT_COLUMNS.items()
        }
        mart_counts = dict(
            row_counts(marts).select("table_name", "row_count").collect()
        )
    run_values = (
        run_at,
        month_report.month,
        month_report.archives,
        status,
        month_report.rows_landed,
    )
    outcome = Row(*_RUN_LOG_SCHEMA.names)(
        *run_values, *map(mart_counts.get, _MART_COUNT_COLUMNS)
    )
    runs = run_log(warehouse)
    runs.append(create_local_df(warehouse.spark, [outcome], _RUN_LOG_SCHEMA))
    runs.compact(MAX_FOLDERS)
    return ScheduledRun(outcome, report)


def _city_now() -> datetime:
    return datetime.now(ZoneInfo(CITY_TIMEZONE)).replace(tzinfo=None)


def _get_run_status(report: RefreshReport) -> str:
    (month_report,) = report.ingested
    if month_report.status != "landed":
        return "ingest_failed" if month_report.archives else "not_published"
    if not report.builds:
        return "gate_failed"
    return "published" if report.succeeded else "tests_failed"
