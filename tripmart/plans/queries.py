"""Named end-to-end jobs. Each takes a session and a data directory and starts from empty storage."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from tripmart.dataset import Dataset
from tripmart.functions.dates import month_before, year_month
from tripmart.functions.sql import aliased_exprs
from tripmart.models.daily import agg_daily_station
from tripmart.models.staging import stg_trips
from tripmart.models.star import MARTS, MODELS
from tripmart.models.stations import (
    dim_station,
    int_station_observations,
    station_labels,
)
from tripmart.models.trips import fct_trips
from tripmart.operators.checkpoints import checkpoint
from tripmart.operators.rows import union_all
from tripmart.plans import build, catalog, incremental, ingest, refresh, schedule
from tripmart.quality.checks import row_counts
from tripmart.schemas import FLAG, INT, LONG, TEXT, schema
from tripmart.session import create_local_df
from tripmart.sources.archives import export_archives
from tripmart.sources.files import export_files
from tripmart.sources.folders import create_work_folder
from tripmart.sources.landing import (
    land_months,
    to_landing_rows,
    open_landing_zone,
    read_partition,
    with_extra_columns,
)
from tripmart.sources.tables import Warehouse, distinct_months
from tripmart.sources.usage import compute_storage_usage

log = logging.getLogger(__name__)


def ingest_month(
    spark: SparkSession, data_dir: str, month: str = "2024-01"
) -> DataFrame:
    """Ingest one month from its zip archives and return the partition, empty on failure."""
    data = Dataset(spark, data_dir)
    landing = open_landing_zone(spark, data.output("landing"))
    try:
        ingest.ingest_month(data.archive_folder, landing, month)
    except ingest.IngestError as error:
        log.warning("%s", error)
    return read_partition(landing, month)


def backfill_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every month that has archives in one run and return an audit row for each."""
    data = Dataset(spark, data_dir)
    landing = open_landing_zone(spark, data.output("landing"))
    reports = ingest.backfill_months(data.archive_folder, landing)
    return create_local_df(spark, reports, ingest.REPORT_SCHEMA).drop("problem")


def ingest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the log of scheduled and manual ingest requests and return each one's status."""
    data = Dataset(spark, data_dir)
    landing = open_landing_zone(spark, data.output("landing"))
    return ingest.ingest_requests(
        data.table("refresh_requests"), data.archive_folder, landing
    )


def evolve_landing_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest standalone CSV files with all columns; return records with extra values exploded."""
    data = Dataset(spark, data_dir)
    source_dir = create_work_folder(spark, "csv")
    export_files(
        data.table("trip_csv_files"),
        "file_month || '/' || file_path",
        "content",
        source_dir,
    )
    landing = open_landing_zone(spark, data.output("landing"))
    quarantine = Warehouse(spark, data.output("quarantine"))
    rejected = quarantine.replace(
        "csv_quarantine", ingest.land_csv_files(source_dir, landing)
    )
    for reason, line_count in rejected.groupBy("reason").count().collect():
        log.warning(
            "%d lines with %s are kept in %s", line_count, reason, quarantine.root
        )
    extras_expr = "explode_outer(extra_columns) AS (extra_column, extra_value)"
    return (
        with_extra_columns(landing)
        .read()
        .selectExpr(*landing.schema.names, extras_expr)
    )


def rerun_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the original files, overwrite the reissued months, and return the landed rows."""
    _, after_reissues = _land_then_reissue(Dataset(spark, data_dir))
    return after_reissues


def materialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize each model as a SQL view or table and return its kind and row count."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, data.output("marts"))
    build.materialize(data.landed, warehouse).publish()
    tables = build.published_models(data.landed, warehouse)
    kind = when(col("table_name").isin(*MARTS), "table").otherwise("view").alias("kind")
    counts = row_counts({name: tables[name] for name in MODELS})
    return counts.select("table_name", kind, "row_count")


def gated_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test the star schema before and after the reissues; return results per table."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, data.output("marts"))
    rows = []
    for attempt, landed in enumerate(_land_then_reissue(data), start=1):
        report = build.gated_build(landed, warehouse, attempt)
        for name, status, failed_checks, row_count in report.tables:
            failure_count = None if failed_checks is None else len(failed_checks)
            rows.append(
                (attempt, name, status, failure_count, row_count, report.published)
            )
    columns = dict(table_name=TEXT, status=TEXT, failed_checks=LONG, row_count=LONG)
    return create_local_df(spark, rows, schema(attempt=INT, **columns, published=FLAG))


def failed_build_keeps_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build from the reissued files, then from the originals, and report the published marts."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, data.output("marts"))
    for attempt, landed in enumerate(reversed(_land_then_reissue(data)), start=1):
        build.gated_build(landed, warehouse, attempt)
    version = warehouse.current()
    if not version.folders:
        result_schema = schema(table_name=TEXT, published_build=INT, row_count=LONG)
        return create_local_df(
            spark, [(mart, None, None) for mart in MARTS], result_schema
        )
    counts = row_counts({mart: warehouse.read(mart, version) for mart in MARTS})
    published_build = lit(version.notes["build"]).alias("published_build")
    return counts.select("table_name", published_build, "row_count")


def monthly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly job for every month with archives; return the published daily aggregate."""
    data = Dataset(spark, data_dir)
    landing = open_landing_zone(spark, data.output("landing"))
    warehouse = Warehouse(spark, data.output("marts"))
    refresh.monthly_refresh(data.archive_folder, landing, warehouse)
    if warehouse.current().number:
        return warehouse.read("agg_daily_station")
    empty_df = stg_trips(landing.read(months=[]))
    return agg_daily_station(
        fct_trips(empty_df), station_labels(int_station_observations(empty_df))
    )


def scheduled_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each scheduled run with the archives available at the time and return its outcome."""
    data = Dataset(spark, data_dir)
    inbox_dir = create_work_folder(spark, "inbox")
    landing = open_landing_zone(spark, data.output("landing"))
    warehouse = Warehouse(spark, data.output("marts"))
    archives = data.table("trip_archives").unionByName(data.table("later_archives"))
    requests = data.table("refresh_requests").filter("origin = 'schedule'")
    rows = []
    for run_at, request_id in sorted(
        requests.select("requested_at", "request_id").collect()
    ):
        predicate = f"archive_name LIKE '{month_before(run_at)}%' AND published_at <= '{run_at}'"
        export_archives(archives.filter(predicate), inbox_dir)
        run = schedule.scheduled_refresh(inbox_dir, landing, warehouse, run_at)
        rows.append((request_id, *run.outcome[1:]))
    result_schema = schema(request_id=LONG, month=TEXT)
    for field in schedule.run_log(warehouse).schema[2:]:
        result_schema.add(field)
    return create_local_df(spark, rows, result_schema)


def incremental_build(
    spark: SparkSession, data_dir: str, cutoff_month: str = "202412"
) -> DataFrame:
    """Update the marts in three runs and return the published monthly totals after each.

    The first run ingests the months before `cutoff_month` that are never reissued, the second
    the remaining months, and the third the reissues.
    """
    data = Dataset(spark, data_dir)
    landing = open_landing_zone(spark, data.output("landing"))
    warehouse = Warehouse(spark, data.output("marts"))
    month = col("file_month")
    in_first_batch = (month < cutoff_month) & ~month.isin(
        distinct_months(data.reissued, month)
    )
    batches = (
        data.published.filter(in_first_batch),
        data.published.filter(~in_first_batch),
        data.reissued,
    )
    metrics = "days trips station_days duration_seconds stations observations".split()
    result_schema = schema(
        run=INT, year_month=TEXT, published_run=INT, **dict.fromkeys(metrics, LONG)
    )
    run_totals = [create_local_df(spark, [], result_schema)]
    for run, batch in enumerate(batches, start=1):
        land_months(batch, landing)
        build.incremental_build(landing, warehouse, run)
        if warehouse.current().folders:
            run_totals.append(_monthly_totals(warehouse).withColumn("run", lit(run)))
    return union_all(run_totals)


def open_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build after the reissues, register all relations in the catalog, and list their columns."""
    data = Dataset(spark, data_dir)
    landing = open_landing_zone(spark, data.output("landing"))
    warehouse = Warehouse(spark, data.output("marts"))
    for batch in (data.published, data.reissued):
        land_months(batch, landing)
    build.incremental_build(landing, warehouse)
    return catalog.describe_relations(spark, catalog.open_warehouse(landing, warehouse))


def reclaim_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, load the reissues twice, vacuum unreferenced files, and report storage usage."""
    data = Dataset(spark, data_dir)
    landing = open_landing_zone(spark, data.output("landing"))
    warehouse = Warehouse(spark, data.output("marts"))
    for batch in (data.published, data.reissued, data.reissued):
        land_months(batch, landing)
        build.incremental_build(landing, warehouse)

    def snapshot_usage() -> DataFrame:
        return checkpoint(
            compute_storage_usage(landing, "landing").union(
                compute_storage_usage(warehouse)
            )
        )

    before = snapshot_usage().selectExpr("table_name", "stored_bytes AS bytes_before")
    for store in (landing, warehouse):
        store.reclaim()
    after = snapshot_usage().withColumnRenamed("stored_bytes", "bytes_after")
    marts = {mart: warehouse.read(mart) for mart in warehouse.current().folders}
    tables = create_local_df(
        spark, [(mart,) for mart in MARTS], schema(table_name=TEXT)
    )
    metrics = ("row_count", "stored_rows", "bytes_before", "bytes_after")
    return (
        union_all(
            [tables, before, after, row_counts({"landing": landing.read(), **marts})]
        )
        .groupBy("table_name")
        .agg(
            *aliased_exprs(
                {metric: f"coalesce(sum({metric}), 0)" for metric in metrics}
            )
        )
    )


def incremental_fct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table, rebuild only its reissued months, and read it back."""
    data = Dataset(spark, data_dir)
    fact = incremental.open_monthly_mart(data.fact, data.output("fct_trips"))
    fact.replace(data.fact)
    incremental.refresh_fact(
        fact, data.refreshed, distinct_months(data.reissued, "file_month")
    )
    return fact.read()


def upsert_fct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table, upsert the reissued rides by `ride_id`, and read it back."""
    data = Dataset(spark, data_dir)
    fact = incremental.open_monthly_mart(data.fact, data.output("fct_trips"))
    fact.replace(data.fact)
    incremental.upsert_fact(fact, fct_trips(stg_trips(to_landing_rows(data.reissued))))
    return fact.read()


def merge_dim_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the station dimension, merge in its post-reissue version, and return the changes."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, data.output("marts"))
    warehouse.replace("dim_station", data.stations)
    updated_stations = dim_station(int_station_observations(stg_trips(data.refreshed)))
    return incremental.merge_dim_station(warehouse, updated_stations)


def incremental_daily_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily aggregate, recompute only its reissued months, and read it back."""
    data = Dataset(spark, data_dir)
    daily = incremental.store_daily_station(
        data.landed, data.output("agg_daily_station")
    )
    months = distinct_months(data.reissued, "file_month")
    incremental.refresh_daily_station(daily, data.refreshed, months)
    return daily.read()


def _monthly_totals(warehouse: Warehouse) -> DataFrame:
    """Return the published marts' row counts and totals for each calendar month."""
    version = warehouse.current()
    marts = {mart: warehouse.read(mart, version) for mart in MARTS}
    month = year_month("trip_date").alias("year_month")
    metric_dfs = [
        marts["dim_date"].selectExpr("year_month", "1 AS days"),
        marts["fct_trips"].select(month, "duration_seconds", expr("1 AS trips")),
        marts["agg_daily_station"].select(month, expr("1 AS station_days")),
    ]
    metrics = ("days", "trips", "station_days", "duration_seconds")
    stations, observations = (
        marts["dim_station"].selectExpr("count(*)", "sum(observation_count)").first()
    )
    overall = {
        "published_run": version.notes["build"],
        "stations": stations,
        "observations": observations,
    }
    return (
        union_all(metric_dfs)
        .groupBy("year_month")
        .agg(*aliased_exprs({name: f"coalesce(sum({name}), 0)" for name in metrics}))
        .withColumns({name: lit(value) for name, value in overall.items()})
    )


def _land_then_reissue(data: Dataset) -> tuple[DataFrame, DataFrame]:
    """Ingest the original files, then the reissues; return a landing zone snapshot after each."""
    landing = open_landing_zone(data.spark, data.output("landing"))
    land_months(data.published, landing)
    before = landing.read()
    land_months(data.reissued, landing)
    return before, landing.read()
