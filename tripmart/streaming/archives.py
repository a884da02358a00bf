"""Ingest zip archives into the landing zone as they are published."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tripmart.functions.dates import is_month_key
from tripmart.operators.checkpoints import ensure_measured
from tripmart.operators.joins import lookup
from tripmart.plans.ingest import FIRST_PROBLEM_SQL, unpack_archives
from tripmart.quality.gate import check_partition
from tripmart.schemas import FLAG, LONG, TEXT, schema
from tripmart.sources.archives import describe_archives
from tripmart.sources.files import Listing, list_files
from tripmart.sources.folders import Folder
from tripmart.sources.landing import with_extra_columns
from tripmart.sources.tables import MAX_FOLDERS, MonthlyTable, distinct_months
from tripmart.streaming.jobs import (
    UNLIMITED_FILE_AGE_OPTIONS,
    MicroBatch,
    StreamJob,
    for_each_batch,
)

log = logging.getLogger(__name__)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def open_quarantine_table(spark: SparkSession, root: str) -> MonthlyTable:
    """Open the table of quarantined archives and rejection reasons for the job under `root`."""
    table_schema = schema(archive_name=TEXT, partition_month=TEXT, reason=TEXT)
    return MonthlyTable(
        spark, f"{root}/set_aside", table_schema, col("partition_month")
    )


def open_gate_results_table(spark: SparkSession, root: str) -> MonthlyTable:
    """Open the table of the latest quality gate result per month for the job under `root`."""
    table_schema = schema(
        partition_month=TEXT,
        row_count=LONG,
        rows_outside_month=LONG,
        passed=FLAG,
        reason=TEXT,
    )
    return MonthlyTable(spark, f"{root}/gate", table_schema, col("partition_month"))


def ingest_new_months(
    source: str, landing: MonthlyTable, root: str, archives_per_batch: int = 100_000
) -> StreamJob:
    """Watch the `source` folder and append each new archive to its partition exactly once.

    Every file is treated as an archive. An invalid archive, including a zero-byte file, is
    quarantined in full while the other archives for its month are loaded. Archives must be placed
    in the folder atomically. They are tracked by name, so use `ingest_month` to reload one that
    is republished under the same name.
    """
    spark = landing.spark
    source_uri = Folder(landing.spark, source).uri
    quarantine = open_quarantine_table(spark, root)
    gate_results = open_gate_results_table(spark, root)
    landing_with_extras = with_extra_columns(landing)
    file_stream = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(
            recursiveFileLookup=True,
            maxFilesPerTrigger=archives_per_batch,
            **UNLIMITED_FILE_AGE_OPTIONS,
        )
        .load(source)
        .selectExpr(
            f"substr(path, {len(source_uri) + 2}) AS path",
            "path AS uri",
            "length AS size",
        )
    )

    def run_quality_gate(affected_months: Iterable[str] = ()) -> None:
        unchecked_months = set(quarantine.current().folders) - set(
            gate_results.current().folders
        )
        months = {*affected_months, *filter(is_month_key, unchecked_months)}
        results_df = check_partition(landing, months)
        gate_results.replace(results_df.withColumnRenamed("month", "partition_month"))
        for failure in gate_results.read(months).filter("NOT passed").collect():
            log.warning(
                "month %s fails the gate: %s", failure.partition_month, failure.reason
            )

    def process_batch(batch: MicroBatch) -> None:
        archives = Listing.of(describe_archives(batch.rows))
        if not batch.is_in(landing):
            skipped_files = _find_skipped_files(source_uri, quarantine)
            _land_valid_archives(
                archives, skipped_files, batch, landing_with_extras, quarantine
            )
        for table in (landing_with_extras, quarantine):
            table.compact(MAX_FOLDERS)
        run_quality_gate(distinct_months(archives.files.df, "file_month"))

    def quarantine_skipped_files() -> None:
        """Quarantine any remaining skipped files, since hidden files never trigger a batch."""
        skipped_files = ensure_measured(_find_skipped_files(source_uri, quarantine))
        if skipped_files.rows:
            quarantine.append(skipped_files.df)
            run_quality_gate()

    return StreamJob(
        for_each_batch(file_stream, process_batch),
        root,
        landing.read,
        quarantine_skipped_files,
    )


def _find_skipped_files(source_uri: str, quarantine: MonthlyTable) -> DataFrame:
    """Return the empty or hidden files that Spark's file source skips, with a rejection reason.

    Files that are already quarantined are excluded.
    """
    return (
        describe_archives(list_files(quarantine.spark, source_uri))
        .filter("size = 0 OR path RLIKE '(^|/)[._]'")
        .selectExpr(
            "archive_name",
            "file_month AS partition_month",
            "IF(size = 0, 'unreadable in ' || archive_name, 'hidden_name in ' || path) AS reason",
        )
        .subtract(quarantine.read())
    )


def _land_valid_archives(
    archives: Listing,
    skipped_files: DataFrame,
    batch: MicroBatch,
    landing: MonthlyTable,
    quarantine: MonthlyTable,
) -> None:
    folders, records = unpack_archives(archives, landing)
    invalid_archives = ensure_measured(_find_invalid_archives(records))
    if not batch.is_in(quarantine):
        quarantine.append(invalid_archives.df.unionByName(skipped_files), batch.receipt)
    if invalid_archives.rows:
        staged_df = records.filter("fate = 'landed'")
        join_keys = ["archive_name", "partition_month"]
        if affected_months := landing.months_of(
            lookup(staged_df, invalid_archives, join_keys, "semi")
        ):
            affected_df = staged_df.filter(col("partition_month").isin(affected_months))
            folders |= landing.stage(
                lookup(affected_df, invalid_archives, join_keys, "anti"),
                affected_months,
            )
    landing.publish(folders, batch.receipt, append=True)


def _find_invalid_archives(records: DataFrame) -> DataFrame:
    by_archive = records.filter("fate = 'rejected'").groupBy(
        "archive_name", "partition_month"
    )
    return by_archive.agg(expr(f"{FIRST_PROBLEM_SQL} AS reason"))
