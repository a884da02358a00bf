"""Operators on time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lead

from tripmart.functions.sql import sum_columns


def date_bounds(df: DataFrame, date_col: str) -> DataFrame:
    """Return one row with `first_date` and `last_date`, both null if there are no dates."""
    return df.selectExpr(
        f"min({date_col}) AS first_date", f"max({date_col}) AS last_date"
    )


def date_spine(df: DataFrame, date_col: str) -> DataFrame:
    """Return one `date_day` row for every day from the first to the last date."""
    return date_bounds(df, date_col).selectExpr(
        "explode(sequence(first_date, last_date)) AS date_day"
    )


def date_gaps(df: DataFrame, date_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Find the dates in each series that are duplicated or followed by a gap.

    A date is returned if its `next_date` is more than one day later or it has `extra_copies`. Rows
    are aggregated by date first, so each window partition has at most one row per day.
    """
    window = Window.partitionBy(*by).orderBy(date_col)
    return (
        df.filter(f"{date_col} IS NOT NULL")
        .groupBy(*by, date_col)
        .agg(expr("count(*) - 1 AS extra_copies"))
        .select(
            *by,
            date_col,
            lead(date_col).over(window).alias("next_date"),
            "extra_copies",
        )
        .filter(f"datediff(next_date, {date_col}) > 1 OR extra_copies > 0")
    )


def fill_idle_days(
    daily: DataFrame, date_col: str, counters: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Fill in missing dates with zeroed `counters`. Expects at most one row per series and day."""
    next_date = lead(date_col).over(Window.partitionBy(*by).orderBy(date_col))
    days_covered = f"coalesce(datediff(_next_date, {date_col}), 1)"
    return (
        daily.withColumn("_next_date", next_date)
        .selectExpr("*", f"explode(sequence(0, {days_covered} - 1)) AS _days_later")
        .selectExpr(
            *by,
            f"date_add({date_col}, _days_later) AS {date_col}",
            *[
                f"IF(_days_later = 0, {counter}, 0) AS {counter}"
                for counter in counters
            ],
        )
    )


def balance_extremes(
    events: DataFrame,
    by: Sequence[str],
    timestamp_col: str,
    delta_col: str,
    counters: Sequence[str],
) -> DataFrame:
    """Return each group's `lowest` and `highest` running sum of `delta_col`, and summed `counters`.

    Events with the same timestamp are applied together. Each 15-minute bucket is first aggregated
    to its net change and extremes, then the buckets are combined, so a large group is never
    sorted in full.
    """
    totals = sum_columns([delta_col, *counters])
    running_frame = (Window.unboundedPreceding, Window.currentRow)
    within_bucket = (
        Window.partitionBy("_quarter", *by)
        .orderBy(timestamp_col)
        .rowsBetween(*running_frame)
    )
    across_buckets = (
        Window.partitionBy(*by).orderBy("_quarter").rowsBetween(*running_frame)
    )
    return (
        events.groupBy(*by, timestamp_col)
        .agg(*totals)
        .withColumn("_quarter", expr(f"unix_timestamp({timestamp_col}) DIV 900"))
        .withColumn("_balance", F.sum(delta_col).over(within_bucket))
        .groupBy(*by, "_quarter")
        .agg(*totals, expr("min(_balance) AS _low"), expr("max(_balance) AS _high"))
        .withColumn("_opening", F.sum(delta_col).over(across_buckets) - col(delta_col))
        .groupBy(*by)
        .agg(
            *sum_columns(counters),
            expr("min(_opening + _low) AS lowest"),
            expr("max(_opening + _high) AS highest"),
        )
    )
