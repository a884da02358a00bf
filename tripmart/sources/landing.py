"""The landing zone: published trips, filtered to their file's month and partitioned by month."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, ifnull, lit, regexp_replace

from tripmart.functions.dates import (
    month_key_to_number,
    month_label,
    month_number,
    parse_month,
)
from tripmart.functions.sql import aliased_exprs
from tripmart.functions.text import decode_file_uri
from tripmart.schemas import DELIVERED_TRIPS_SCHEMA, LANDED_TRIPS_SCHEMA
from tripmart.sources.tables import MonthlyTable, NotPublished, Version, distinct_months


def open_landing_zone(spark: SparkSession, root: str) -> MonthlyTable:
    """Open the landing zone under `root`, which need not exist yet."""
    return MonthlyTable(spark, root, LANDED_TRIPS_SCHEMA, col("partition_month"))


def with_extra_columns(landing: MonthlyTable) -> MonthlyTable:
    """Reopen the landing zone with a schema that includes the map of publisher-added columns."""
    return MonthlyTable(
        landing.spark, landing.root, DELIVERED_TRIPS_SCHEMA, landing.month
    )


def starts_in_month(month_column: str = "file_month") -> Column:
    """Return a predicate for trips that start in `month_column`; false if `started_at` is null."""
    return ifnull(
        month_number("started_at") == month_key_to_number(month_column), lit(False)
    )


def filter_to_file_month(published: DataFrame) -> DataFrame:
    """Drop rows whose start time is null or outside their file's month.

    Out-of-month rows are not moved to another partition, so each partition depends on a single
    file and can be overwritten independently.
    """
    return published.filter(starts_in_month())


def add_partition_month(published: DataFrame) -> DataFrame:
    """Rename `file_month` to `partition_month`, the landing zone's partition key."""
    return published.withColumnRenamed("file_month", "partition_month")


def to_landing_rows(published: DataFrame) -> DataFrame:
    """Filter published rows to their file's month and set their partition key."""
    return add_partition_month(filter_to_file_month(published))


def apply_reissued_files(original: DataFrame, reissued: DataFrame) -> DataFrame:
    """Return the landing rows after replacing each reissued month with its new file."""
    is_superseded = col("file_month").isin(distinct_months(reissued, "file_month"))
    return to_landing_rows(original.filter(~is_superseded).unionByName(reissued))


def land_months(published: DataFrame, landing: MonthlyTable) -> None:
    """Overwrite the partition of each file in `published`, even if all its rows are dropped."""
    landing.replace(
        to_landing_rows(published), distinct_months(published, "file_month")
    )


def read_landing_zone(spark: SparkSession, root: str) -> DataFrame:
    """Read all monthly partitions under `root`.

    Raises `NotPublished` if there are none. An empty DataFrame passes every data test, so a
    mistyped path would otherwise overwrite valid marts with empty ones.
    """
    landing = open_landing_zone(spark, root)
    version = landing.current()
    if not version.folders:
        raise NotPublished(f"no month has been landed in {landing.root}")
    return landing.read(version=version)


def read_partition(landing: MonthlyTable, month: str) -> DataFrame:
    """Read one monthly partition without scanning the others."""
    return landing.read([parse_month(month)])


def count_rows_per_file(stored_df: DataFrame, *group_by: Column) -> DataFrame:
    """Count rows per data file and `group_by`, with the file's `bytes`, `folder` and `month`."""
    file_columns = aliased_exprs(
        {"file": "_metadata.file_path", "bytes": "_metadata.file_size"}
    )
    return (
        stored_df.groupBy(*file_columns, *group_by)
        .agg(expr("count(*) AS row_count"))
        .withColumn("folder", regexp_replace(decode_file_uri("file"), "/[^/]*$", ""))
        .withColumn("month", expr("substring_index(folder, '/month=', -1)"))
    )


def build_partition_manifest(
    landing: MonthlyTable,
    months: Iterable[str] | None = None,
    version: Version | None = None,
) -> DataFrame:
    """Return the `month`, `path`, `size_mb` and `row_count` of each non-empty partition folder."""
    return (
        count_rows_per_file(landing.read(months, version))
        .groupBy(month_label(col("month")).alias("month"), expr("folder AS path"))
        .agg(
            expr("round(sum(bytes) / 1048576, 1) AS size_mb"),
            expr("sum(row_count) AS row_count"),
        )
    )
