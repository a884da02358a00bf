"""Partition validation that runs between landing and modelling."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tripmart.functions.dates import month_number
from tripmart.functions.sql import first_match, sum_columns
from tripmart.schemas import LONG, TEXT, schema
from tripmart.session import create_local_df
from tripmart.sources.landing import count_rows_per_file
from tripmart.sources.tables import MonthlyTable, Version


def check_partition(
    landing: MonthlyTable, months: Iterable[str], version: Version | None = None
) -> DataFrame:
    """Check that each `YYYYMM` partition exists, is non-empty and has no out-of-month rows.

    Returns one result per month. A row's partition is determined by its storage folder,
    regardless of its partition column value.
    """
    months, version = list(months), version or landing.current()
    requested_df = create_local_df(
        landing.spark,
        [
            (month, 0, 0) if month in version.folders else (month, None, None)
            for month in months
        ],
        schema(month=TEXT, row_count=LONG, rows_outside_month=LONG),
    )
    start_month = month_number("started_at").alias("started_in")
    out_of_month_sql = (
        "IF(lpad(started_in, 6, '0') != month, row_count, 0) AS rows_outside_month"
    )
    file_counts_df = count_rows_per_file(landing.read(months, version), start_month)
    stored_df = file_counts_df.selectExpr("month", "row_count", out_of_month_sql)
    failure_reason = first_match(
        {
            "missing partition": "row_count IS NULL",
            "empty partition": "row_count = 0",
            "rows outside month": "rows_outside_month > 0",
        }
    )
    return (
        requested_df.unionByName(stored_df)
        .groupBy("month")
        .agg(*sum_columns(["row_count", "rows_outside_month"]))
        .withColumns({"passed": failure_reason.isNull(), "reason": failure_reason})
    )
