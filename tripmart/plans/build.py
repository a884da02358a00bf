"""Build and test the star schema, and publish it only if every test passes."""

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tripmart.functions.dates import month_key
from tripmart.models.daily import label_flows, net_flow
from tripmart.models.staging import stg_trips
from tripmart.models.star import MART_LAYERS, MARTS, MODELS, SOURCE, VIEWS
from tripmart.models.trips import fct_trips
from tripmart.quality.suite import SUITE, Tables, AggregateCheck, count_failures
from tripmart.session import run_concurrently
from tripmart.sources.tables import (
    MonthlyTable,
    StagedTable,
    Version,
    Warehouse,
    register_view,
)

log = logging.getLogger(__name__)

_ROW_COUNT_CHECK = AggregateCheck("row_count", "1")


class TableReport(NamedTuple):
    """The build result for one table: `passed`, `failed` or `skipped`."""

    table_name: str
    status: str
    failed_checks: tuple[str, ...] | None = None
    row_count: int | None = None


class BuildReport(NamedTuple):
    """Per-table results in build order, and whether the build was published."""

    tables: list[TableReport]
    published: bool


class StagedBuild(dict):
    """The tables of one build, keyed by name. Marts are not visible to consumers until `publish`."""

    def __init__(self, landed: DataFrame, warehouse: Warehouse):
        super().__init__(source_and_views(landed))
        self._warehouse = warehouse
        self._marts: dict[str, StagedTable] = {}
        self._sources: dict[str, list[str]] = {}

    def __missing__(self, name: str) -> DataFrame:
        """Compute a skipped mart on demand when another table's test needs it."""
        return MODELS[name].build(self)

    def store(self, layer: Sequence[str]) -> None:
        """Build and stage a layer of independent marts concurrently."""
        for name, mart in zip(
            layer, run_concurrently(self._warehouse.spark, self._stage, layer)
        ):
            self._marts[name], self[name] = mart, mart.rows

    def publish(self, label: str | int | None = None) -> None:
        """Atomically replace the published marts with the staged ones."""
        self._warehouse.publish_tables(self._marts, build=label, sources=self._sources)

    def _stage(self, name: str) -> StagedTable:
        df = MODELS[name].build(self)
        if name == "fct_trips":
            return self._warehouse.stage_by_month(name, df, month_key("trip_date"))
        return self._warehouse.stage(name, df)


class IncrementalStagedBuild(StagedBuild):
    """A build that reuses the published output for unchanged months.

    Landed folders are immutable, so a month is unchanged if its folders match those recorded at
    the last publish. Plain month folders from other writers have no such guarantee and are rebuilt.
    """

    def __init__(self, landing: MonthlyTable, version: Version, warehouse: Warehouse):
        super().__init__(landing.read(version=version), warehouse)
        self._published = warehouse.current()
        self._sources = {
            month: [f"{landing.root}/{folder}" for folder in folders]
            for month, folders in version.folders.items()
            if all(folder.startswith("load-") for folder in folders)
        }
        previous_sources = self._published.notes.get("sources", {})
        self._kept = [
            month
            for month in self._sources
            if previous_sources.get(month) == self._sources[month]
        ]
        changed_months = sorted(set(version.folders) - set(self._kept))
        log.info("months to build: %s", changed_months)
        self._changed_fact = fct_trips(stg_trips(landing.read(changed_months, version)))

    def _stage(self, name: str) -> StagedTable:
        warehouse = self._warehouse
        month = month_key("trip_date")
        if self._kept and name == "fct_trips":
            folders, self._changed_fact = warehouse.stage_by_month(
                name, self._changed_fact, month
            )
            folders += [
                f
                for f in self._published.folders[name]
                if f.split("=")[-1] in self._kept
            ]
            return StagedTable(
                folders, warehouse.scan(folders, self._changed_fact.schema)
            )
        if self._kept and name == "agg_daily_station":
            changed_flows = net_flow(self._changed_fact)
            unchanged_flows = warehouse.read(name, self._published).filter(
                month.isin(self._kept)
            )
            flows = changed_flows.unionByName(
                unchanged_flows.select(*changed_flows.columns)
            )
            return warehouse.stage(name, label_flows(flows, self["dim_station"]))
        return super()._stage(name)


def source_and_views(landed: DataFrame) -> dict[str, DataFrame]:
    """Return the landed trips and the non-materialized models, registering the latter as SQL views."""
    tables = {SOURCE: landed}
    for name in VIEWS:
        tables[name] = register_view(MODELS[name].build(tables), name)
    return tables


def materialize(landed: DataFrame, warehouse: Warehouse) -> StagedBuild:
    """Build every model regardless of data quality, without testing or publishing anything."""
    build = StagedBuild(landed, warehouse)
    for layer in MART_LAYERS:
        build.store(layer)
    return build


def gated_build(
    landed: DataFrame, warehouse: Warehouse, label: str | int | None = None
) -> BuildReport:
    """Build the models layer by layer from the landed trips, testing each mart as it is staged.

    Tables downstream of a failure are skipped. The four marts are published atomically under
    `label`, and only if all tests pass, so consumers keep the last good build until then.
    """
    return _run_build(StagedBuild(landed, warehouse), label)


def incremental_build(
    landing: MonthlyTable,
    warehouse: Warehouse,
    label: str | int | None = None,
    version: Version | None = None,
) -> BuildReport:
    """Build a landing zone like `gated_build`, rebuilding only months changed since the last publish.

    For unchanged months, fact table files are reused as is and daily flows are only relabelled.
    Stations, the calendar and all tests still cover every month.
    """
    return _run_build(
        IncrementalStagedBuild(landing, version or landing.current(), warehouse), label
    )


def published_models(landed: DataFrame, warehouse: Warehouse) -> Tables:
    """Return the source, its views and the published marts, registering the models as SQL views."""
    version = warehouse.current()
    marts = {name: register_view(warehouse.read(name, version), name) for name in MARTS}
    return source_and_views(landed) | marts


def _run_build(build: StagedBuild, label: str | int | None) -> BuildReport:
    reports = {}
    for layer in ((SOURCE, *VIEWS), *MART_LAYERS):
        runnable = [name for name in layer if not _is_blocked(name, reports)]
        build.store([name for name in runnable if name in MARTS])
        audits = _audit_tables(runnable, build) if runnable else {}
        for name in layer:
            is_blocked = _is_blocked(name, reports)
            reports[name] = TableReport(name, "skipped") if is_blocked else audits[name]
            log.info("%s", reports[name])

    passed = all(report.status == "passed" for report in reports.values())
    if passed:
        build.publish(label)
    return BuildReport(list(reports.values()), passed)


def _is_blocked(name: str, reports: Mapping[str, TableReport]) -> bool:
    inputs = MODELS[name].inputs if name in MODELS else ()
    return any(
        reports[parent].status != "passed" for parent in inputs if parent in reports
    )


def _audit_tables(names: Sequence[str], tables: Tables) -> dict[str, TableReport]:
    """Count rows and run the tables' checks in a single action, so scans and shuffles are shared."""
    results = count_failures(
        tables, {name: [*SUITE[name], _ROW_COUNT_CHECK] for name in names}
    ).collect()
    reports = {}
    for name in names:
        counts = {check: n for table, check, n in results if table == name and n}
        row_count = counts.pop(_ROW_COUNT_CHECK.name, 0)
        status = "failed" if counts else "passed"
        reports[name] = TableReport(name, status, tuple(sorted(counts)), row_count)
    return reports
