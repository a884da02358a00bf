"""Audit and profile the published monthly source files, independently of the landing zone."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, xxhash64

from tripmart.functions.dates import month_key_to_number, month_key, month_number
from tripmart.functions.sql import first_match, aliased_exprs
from tripmart.functions.text import trim_spaces
from tripmart.operators.checkpoints import checkpoint
from tripmart.operators.joins import distinct_keys, lookup
from tripmart.operators.rows import stack
from tripmart.schemas import DOUBLE, TEXT, TRIP_COLUMNS, TRIP_TYPES, WALL_CLOCK
from tripmart.sources.landing import filter_to_file_month, starts_in_month


def ingest_audit(published: DataFrame) -> DataFrame:
    """Count each file's rows by outcome: landed, before or after the month, or null start time."""
    conditions = {
        "rows_read": "true",
        "rows_landed": "lateness = 0",
        "rows_outside_month": "lateness IS DISTINCT FROM 0",
        "rows_before": "lateness < 0",
        "rows_after": "lateness > 0",
        "rows_null_start": "started_at IS NULL",
    }
    return (
        published.withColumn(
            "lateness", month_number("started_at") - month_key_to_number("file_month")
        )
        .groupBy("file_month")
        .agg(
            *aliased_exprs(
                {
                    metric: f"count_if({condition})"
                    for metric, condition in conditions.items()
                }
            )
        )
    )


def find_lost_out_of_month_rides(published: DataFrame) -> DataFrame:
    """Return out-of-month rides that land in no partition, which downstream reconciliation misses.

    Out-of-month rows are rare, so their ids are the lookup side of the join with landed trips.
    """
    out_of_month = checkpoint(
        published.filter(~starts_in_month()).select(
            "ride_id", "file_month", "started_at"
        )
    )
    out_of_month_ids = distinct_keys(
        out_of_month.filter("ride_id IS NOT NULL"), ["ride_id"]
    )
    landed_ids = lookup(
        filter_to_file_month(published).select("ride_id"),
        out_of_month_ids,
        "ride_id",
        "semi",
    )
    unmatched = lookup(out_of_month, landed_ids.distinct(), "ride_id", "anti")
    return unmatched.withColumn("home_month", month_key("started_at"))


def source_column_profile(published: DataFrame) -> DataFrame:
    """Count null, exact distinct, blank and padded values per file and trip column in one scan."""
    value_types = {"text": TEXT, "number": DOUBLE, "moment": WALL_CLOCK}
    unpivoted = stack(
        published,
        ["file_month"],
        position=[str(position) for position in range(len(TRIP_COLUMNS))],
        **{
            value_col: [
                column if dtype == value_type else "NULL"
                for column, dtype in TRIP_TYPES.items()
            ]
            for value_col, value_type in value_types.items()
        },
    )
    is_null = " AND ".join(f"{value_col} IS NULL" for value_col in value_types)
    text_positions = [
        str(i) for i, dtype in enumerate(TRIP_TYPES.values()) if dtype == TEXT
    ]
    text_filter = f"FILTER (WHERE position IN ({', '.join(text_positions)}))"
    column_name = lit(list(TRIP_COLUMNS))[col("position")].alias("column_name")
    return (
        unpivoted.groupBy(*unpivoted.columns)
        .agg(expr("count(*) AS n"))
        .withColumn("trimmed", trim_spaces("text"))
        .groupBy("file_month", column_name)
        .agg(
            expr("sum(n) AS row_count"),
            expr(f"sum(IF({is_null}, n, 0)) AS null_count"),
            expr(f"count_if(NOT ({is_null})) AS distinct_count"),
            expr(f"sum(IF(trimmed = '', n, 0)) {text_filter} AS blank_count"),
            expr(
                f"sum(IF(trimmed NOT IN ('', text), n, 0)) {text_filter} AS padded_count"
            ),
        )
    )


def reissue_diff(
    original: DataFrame, reissued: DataFrame, months: list[str]
) -> DataFrame:
    """Return rides added, removed or changed by the reissue of `months`, counting duplicates.

    Rows are shuffled as 64-bit hashes. Hashes are only compared within a ride, so the chance of
    missing a changed row is 2^-64 regardless of the number of rides.
    """
    hash_inputs = [part for column in TRIP_COLUMNS for part in (isnull(column), column)]

    def hash_rows(published: DataFrame, is_new: bool) -> DataFrame:
        df = filter_to_file_month(published.filter(col("file_month").isin(months)))
        return df.withColumns(
            {"fingerprint": xxhash64(*hash_inputs), "is_new": lit(is_new)}
        )

    # Sum each ride's hashes in 16-bit chunks to avoid overflow with large row counts.
    checksum_conditions = [
        f"sum(IF(is_new, 1, -1) * (shiftright(fingerprint, {shift}) & 65535)) = 0"
        for shift in range(0, 64, 16)
    ]
    aggregates = {
        "old_rows": "count_if(NOT is_new)",
        "new_rows": "count_if(is_new)",
        "is_balanced": " AND ".join(checksum_conditions),
    }
    change_type = first_match(
        {"added": "old_rows = 0", "removed": "new_rows = 0", "changed": "true"}
    )
    return (
        hash_rows(original, is_new=False)
        .unionByName(hash_rows(reissued, is_new=True))
        .groupBy("file_month", "ride_id")
        .agg(*aliased_exprs(aggregates))
        .filter("old_rows != new_rows OR NOT is_balanced")
        .select(
            "file_month", "ride_id", change_type.alias("change"), "old_rows", "new_rows"
        )
    )
