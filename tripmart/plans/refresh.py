"""The end-to-end monthly job: ingest, validate, build, test and publish."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, greatest, lit, when

from tripmart.models.staging import stg_trips
from tripmart.models.stations import int_station_observations
from tripmart.operators.joins import split_duplicate_candidates
from tripmart.operators.rows import union_all
from tripmart.plans.build import BuildReport, incremental_build
from tripmart.plans.ingest import MonthReport, stage_months
from tripmart.quality.gate import check_partition
from tripmart.quality.suite import SUITE, AggregateCheck
from tripmart.schemas import UNKNOWN
from tripmart.session import collect_all
from tripmart.sources.landing import build_partition_manifest
from tripmart.sources.tables import MonthlyTable, Warehouse


class RefreshReport(NamedTuple):
    """Per-month ingest, partition and quality gate results, plus builds keyed by last month."""

    ingested: list[MonthReport]
    partitions: list[Row]
    gate: list[Row]
    builds: dict[str, BuildReport]

    @property
    def succeeded(self) -> bool:
        return (
            all(report.status == "landed" for report in self.ingested)
            and all(result.passed for result in self.gate)
            and all(build.published for build in self.builds.values())
        )


def monthly_refresh(
    source_dir: str,
    landing: MonthlyTable,
    warehouse: Warehouse,
    months: str | Iterable[str] | None = None,
) -> RefreshReport:
    """Refresh the given months, or by default all that have archives in `source_dir`.

    Equivalent to refreshing them one by one in ascending order: a month that fails ingestion or
    the quality gate triggers no build, and the marts come from the last build that passes its
    tests. Only that build matters, so the latest month's is attempted first. If it fails, the
    next attempt stops before the month that introduced the first violation. Each build
    recomputes only the months that have changed.

    Landing partitions are published last, regardless of test results. A run interrupted earlier
    leaves the landing zone unchanged, so a rerun attempts the same builds and yields the same marts.
    """
    requested_months = [months] if isinstance(months, str) else months
    folders, ingest_reports = stage_months(source_dir, landing, requested_months)
    base_version = landing.current()
    staged_args = (landing, folders, base_version.replacing(folders))
    collected = collect_all(
        check_partition(*staged_args), build_partition_manifest(*staged_args)
    )
    gate_results, partitions = map(sorted, collected)

    builds, pending = {}, [result.month for result in gate_results if result.passed]
    while pending:
        last_month = pending.pop()
        added_months = [month for month in folders if month <= last_month]
        candidate_version = base_version.replacing(
            {month: folders[month] for month in added_months}
        )
        builds[last_month] = incremental_build(
            landing, warehouse, last_month, candidate_version
        )
        if builds[last_month].published or not pending:
            break
        replaced_months = [
            month for month in added_months if base_version.folders.get(month)
        ]
        failing_month = _find_first_failing_month(
            landing.read(version=candidate_version),
            added_months,
            max(replaced_months, default=""),
        )
        pending = [
            month for month in pending if failing_month is None or month < failing_month
        ]

    if folders:
        landing.publish(folders)
    return RefreshReport(ingest_reports, partitions, gate_results, builds)


def _find_first_failing_month(
    landed: DataFrame, added_months: list[str], last_replaced: str
) -> str | None:
    """Return the first added month from which all builds fail; '' if the other months alone fail.

    An invalid row, a duplicate ride id or a station id of `UNKNOWN` fails any build containing it.
    So does a station without coordinates, once no month left to replace could supply them.
    """
    month = col("partition_month")
    trips = stg_trips(landed).withColumn(
        "since", when(month.isin(added_months), month).otherwise("")
    )
    rules = [
        f"{check.amount} > 0"
        for check in SUITE["stg_trips"]
        if isinstance(check, AggregateCheck)
    ]
    _, duplicate_candidates = split_duplicate_candidates(
        trips.select("ride_id", "since"), ["ride_id"]
    )
    occurrence_months = (
        "flatten(collect_list(array_repeat(since, int(least(count, 2)))))"
    )
    duplicates = (
        duplicate_candidates.groupBy("ride_id", "since")
        .count()
        .groupBy("ride_id")
        .agg(expr(f"get(sort_array({occurrence_months}), 1) AS since"))
    )
    has_coordinates = expr("lat IS NOT NULL AND lng IS NOT NULL")
    stations = (
        int_station_observations(trips, keep=["since"])
        .groupBy("station_id", "since")
        .agg(bool_or(has_coordinates).alias("placed"))
        .groupBy("station_id")
        .agg(
            when(col("station_id") == UNKNOWN, expr("min(since) FILTER (WHERE placed)"))
            .when(~bool_or("placed"), greatest(F.min("since"), lit(last_replaced)))
            .alias("since")
        )
    )
    violations = [
        df.select("since")
        for df in (trips.filter(" OR ".join(rules)), duplicates, stations)
    ]
    return union_all(violations).selectExpr("min(since)").first()[0]
