"""CLI for the scheduled jobs. Exits with status 1 if a month or a data test fails."""

import argparse
import logging
import sys
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Row, SparkSession

from tripmart.functions.dates import parse_month
from tripmart.plans.build import (
    BuildReport,
    gated_build,
    incremental_build,
    published_models,
)
from tripmart.plans.catalog import open_warehouse
from tripmart.plans.ingest import backfill_months
from tripmart.plans.refresh import RefreshReport, monthly_refresh
from tripmart.plans.schedule import previous_month, scheduled_refresh
from tripmart.quality.suite import run_checks
from tripmart.session import build_session
from tripmart.sources.landing import read_landing_zone, open_landing_zone
from tripmart.sources.tables import NotPublished, Warehouse
from tripmart.streaming.archives import (
    open_gate_results_table,
    ingest_new_months,
    open_quarantine_table,
)


def ingest(
    spark: SparkSession, archives: str, landing: str, months: list[str] | None
) -> bool:
    """Ingest monthly zip archives into the landing zone."""
    reports = backfill_months(archives, open_landing_zone(spark, landing), months)
    _print_table(reports)
    return all(report.status == "landed" for report in reports)


def build(spark: SparkSession, landing: str, marts: str, full: bool) -> bool:
    """Build the star schema from the landing zone and publish it if the data tests pass."""
    landed_df = read_landing_zone(spark, landing)
    warehouse = Warehouse(spark, marts)
    if full:
        report = gated_build(landed_df, warehouse)
    else:
        report = incremental_build(open_landing_zone(spark, landing), warehouse)
    warehouse.reclaim()
    _print_build(report)
    return report.published


def test(spark: SparkSession, landing: str, marts: str) -> bool:
    """Run the data tests on the published marts without changing anything."""
    tables = published_models(
        read_landing_zone(spark, landing), Warehouse(spark, marts)
    )
    results = sorted(run_checks(tables).collect())
    _print_table(results)
    return all(result.passed for result in results)


def refresh(
    spark: SparkSession,
    archives: str,
    landing: str,
    marts: str,
    months: list[str] | None,
) -> bool:
    """Ingest months and run the quality gate, then build, test and publish the marts."""
    zone = open_landing_zone(spark, landing)
    warehouse = Warehouse(spark, marts)
    report = monthly_refresh(archives, zone, warehouse, months)
    warehouse.reclaim()
    _print_refresh(report)
    return report.succeeded


def schedule(
    spark: SparkSession, archives: str, landing: str, marts: str, at: datetime | None
) -> bool:
    """Refresh the previous month and record the outcome."""
    warehouse = Warehouse(spark, marts)
    run = scheduled_refresh(archives, open_landing_zone(spark, landing), warehouse, at)
    warehouse.reclaim()
    _print_refresh(run.report)
    _print_table([run.outcome])
    return run.report.succeeded


def watch(
    spark: SparkSession, archives: str, landing: str, state: str, every: str | None
) -> bool:
    """Ingest archives that have arrived since the last run."""
    job = ingest_new_months(archives, open_landing_zone(spark, landing), state)
    previously_quarantined_df = open_quarantine_table(spark, state).read()
    if every:
        job.start(processingTime=every).awaitTermination()
    else:
        job.catch_up()
    gate_results = sorted(open_gate_results_table(spark, state).read().collect())
    _print_table(gate_results)
    newly_quarantined_df = (
        open_quarantine_table(spark, state).read().subtract(previously_quarantined_df)
    )
    if not newly_quarantined_df.isEmpty():
        newly_quarantined_df.show(truncate=False)
        return False
    return all(result.passed for result in gate_results)


def folders(spark: SparkSession, landing: str, marts: str) -> bool:
    """Print the paths for reading each table directly as Parquet, and any unused folders."""
    zone = open_landing_zone(spark, landing)
    warehouse = Warehouse(spark, marts)
    live_tables = [(zone, "landing", zone.live_folders())]
    live_tables += [
        (warehouse, *table) for table in warehouse.current().folders.items()
    ]
    rows = [
        Row(use=name, path=store.location(dirs))
        for store, name, dirs in live_tables
        if dirs
    ]
    unused_paths = zone.unused_folders() + warehouse.unused_folders()
    _print_table(rows + [Row(use="unused", path=path) for path in unused_paths])
    return True


def sql(spark: SparkSession, landing: str, marts: str, query: str, rows: int) -> bool:
    """Show the first rows of a SQL query over the published models."""
    published_models(read_landing_zone(spark, landing), Warehouse(spark, marts))
    open_warehouse(open_landing_zone(spark, landing), Warehouse(spark, marts))
    spark.sql(query).show(rows, truncate=False)
    return True


def _month(text: str) -> str:
    return previous_month() if text == "previous" else parse_month(text)


_COMMANDS = {
    ingest: ("archives", "landing", "months"),
    build: ("landing", "marts", "full"),
    test: ("landing", "marts"),
    refresh: ("archives", "landing", "marts", "months"),
    schedule: ("archives", "landing", "marts", "at"),
    watch: ("archives", "landing", "state", "every"),
    folders: ("landing", "marts"),
    sql: ("landing", "marts", "query", "rows"),
}
_OPTIONS = {
    "archives": dict(
        required=True, help="folder of zip files whose names start with YYYYMM"
    ),
    "landing": dict(required=True, help="root folder of the landing zone"),
    "marts": dict(required=True, help="root folder of the published marts"),
    "state": dict(
        required=True, help="folder for progress, set-aside archives and gate verdicts"
    ),
    "months": dict(
        nargs="+", type=_month, help="YYYY-MM, YYYYMM or 'previous'; default: all"
    ),
    "full": dict(
        action="store_true", help="also redo the months that have not changed"
    ),
    "at": dict(
        type=datetime.fromisoformat, help="the run's time in New York; default: now"
    ),
    "every": dict(
        help="keep running and look again at this interval, such as '10 minutes'"
    ),
    "query": dict(
        required=True, help="Spark SQL over the models, such as marts.fct_trips"
    ),
    "rows": dict(type=int, default=50, help="how many rows to show"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = argparse.ArgumentParser(prog="tripmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for job, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    args = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    job = args.pop("job")
    try:
        return 0 if job(build_session(), **args) else 1
    except (FileNotFoundError, NotPublished) as error:
        print(error, file=sys.stderr)
        return 1


def _print_refresh(report: RefreshReport) -> None:
    for records in (report.ingested, report.partitions, report.gate):
        _print_table(records)
    for build_report in report.builds.values():
        _print_build(build_report)


def _print_build(report: BuildReport) -> None:
    _print_table(report.tables)
    print(
        "The marts were published."
        if report.published
        else "The marts were not published."
    )


def _print_table(records: Sequence[tuple]) -> None:
    """Print rows or named tuples in aligned columns."""
    if not records:
        return
    header = records[0].asDict() if isinstance(records[0], Row) else records[0]._fields
    lines = [
        ["" if cell in (None, ()) else str(cell) for cell in row]
        for row in (header, *records)
    ]
    widths = [max(map(len, column)) for column in zip(*lines)]
    for line in lines:
        print("  ".join(map(str.ljust, line, widths)).rstrip())
    print()


if __name__ == "__main__":
    sys.exit(main())
