"""Data quality checks. Each returns its violations, so an empty result means the check passed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tripmart.functions.sql import literal, aliased_exprs
from tripmart.operators.checkpoints import Measured
from tripmart.operators.joins import lookup, missing_keys
from tripmart.operators.rows import stack, union_all
from tripmart.operators.series import date_gaps
from tripmart.schemas import MAX_TRIP_SECONDS

# Maps each failure reason to a flag and the condition it must equal. The conditions are
# duplicated here rather than imported from the models, so that a model change is detected.
_STAGING_FLAG_RULES = {
    "start flag disagrees with station id": (
        "is_missing_start_station",
        "start_station_id IS NULL",
    ),
    "end flag disagrees with station id": (
        "is_missing_end_station",
        "end_station_id IS NULL",
    ),
    "implausible flag disagrees with 24h rule": (
        "is_implausible_duration",
        f"duration_seconds > {MAX_TRIP_SECONDS}",
    ),
    "nonpositive flag disagrees with duration": (
        "is_nonpositive_duration",
        "duration_seconds <= 0",
    ),
}
_FACT_FLAG_RULES = {
    "fct is_valid_duration disagrees with stg flags": (
        "is_valid_duration",
        "NOT is_implausible_duration AND duration_seconds > 0",
    ),
}


class ReconciliationError(RuntimeError):
    """Written rows do not reconcile with their source, so they were not published."""


def find_rule_violations(
    df: DataFrame,
    rules: Mapping[str, str],
    keep: Sequence[str] = (),
    **details: Sequence[str],
) -> DataFrame:
    """Return one row per input row and `rule` whose SQL condition it matches, in a single scan.

    Each entry in `details` lists one SQL expression per rule to report with its violations.
    """
    conditions = list(rules.values())
    invalid_df = df.filter(" OR ".join(f"({condition})" for condition in conditions))
    names = [literal(name) for name in rules]
    return (
        stack(invalid_df, keep, rule=names, _hit=conditions, **details)
        .filter("_hit")
        .drop("_hit")
    )


def not_in_sql(column: str, accepted: Sequence[str | int]) -> str:
    """Build a SQL predicate matching non-null values that are not in `accepted`."""
    return f"{column} NOT IN ({', '.join(map(literal, accepted))})"


def check_not_null(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return the `column_name` and `keep` columns for every null in the required columns."""
    nulls = find_rule_violations(
        df, {column: f"{column} IS NULL" for column in columns}, keep
    )
    return nulls.selectExpr("rule AS column_name", *keep)


def check_not_null_where(
    df: DataFrame, columns: Sequence[str], where: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Run `check_not_null` on the rows that match the SQL condition `where`."""
    return check_not_null(df.filter(where), columns, keep)


def check_accepted_values(
    df: DataFrame, accepted: Mapping[str, Sequence[str | int]]
) -> DataFrame:
    """Return each non-null `bad_value` outside its column's accepted list, with `n_records`."""
    rules = {column: not_in_sql(column, values) for column, values in accepted.items()}
    return (
        find_rule_violations(
            df, rules, bad_value=[f"string({column})" for column in accepted]
        )
        .groupBy(expr("rule AS column_name"), "bad_value")
        .agg(expr("count(*) AS n_records"))
    )


def check_unique_combination(
    df: DataFrame, columns: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Return each duplicate key with `n_records` and any SQL aggregates in `extra_aggs`."""
    aggregates = aliased_exprs({"n_records": "count(*)", **extra_aggs})
    return df.groupBy(*columns).agg(*aggregates).filter("n_records > 1")


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return each duplicate non-null value with `n_records`."""
    return check_unique_combination(df.filter(f"{column} IS NOT NULL"), [column])


def check_relationships(
    child: DataFrame,
    columns: Sequence[str],
    parent_keys: Measured,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the `column_name` and `orphan` value of non-null foreign keys not in the parent."""
    keys = stack(child, keep, column_name=[literal(c) for c in columns], orphan=columns)
    non_null_keys = keys.filter("orphan IS NOT NULL")
    orphans = lookup(non_null_keys, parent_keys.renamed("orphan"), "orphan", "anti")
    return orphans.select("column_name", "orphan", *keep)


def control_total(df: DataFrame, name: str, measure: str | None = None) -> DataFrame:
    """Return one row with the row count or the sum of `measure`; 0 for an empty table."""
    return df.selectExpr(
        f"{f'coalesce(sum({measure}), 0)' if measure else 'count(*)'} AS {name}"
    )


def compare_totals(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Return both control totals and their `difference`, or no rows if they match."""
    names = [*actual.columns, *expected.columns]
    return (
        union_all([actual, expected])
        .selectExpr(*[f"max({name}) AS {name}" for name in names])
        .withColumn("difference", expr(" - ".join(names)))
        .filter("difference != 0")
    )


def check_row_reconciliation(source: DataFrame, fact: DataFrame) -> DataFrame:
    """Compare landing and fact table row counts to detect dropped or duplicated rows."""
    mismatch = compare_totals(
        control_total(fact, "fact_rows"), control_total(source, "source_rows")
    )
    return mismatch.select("source_rows", "fact_rows", "difference")


def check_total_reconciliation(daily: DataFrame, fact: DataFrame) -> DataFrame:
    """Reconcile total departures with the fact row count, even if the daily aggregate is empty."""
    departures = control_total(daily, "agg_trips_started", "trips_started")
    return compare_totals(departures, control_total(fact, "fact_rows"))


def stack_violations(
    results: Mapping[str, DataFrame], label_col: str = "reason"
) -> DataFrame:
    """Union the violations of several checks, labelling each row with its check's key."""
    return union_all(
        df.withColumn(label_col, lit(name)) for name, df in results.items()
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `row_count` of each table by `table_name`."""
    totals = {name: control_total(df, "row_count") for name, df in tables.items()}
    return stack_violations(totals, "table_name")


def check_date_coverage(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return trip dates missing from the calendar, and gaps or duplicates in the date spine."""
    trip_days = fact.selectExpr("trip_date AS offending_date")
    calendar_days = calendar.selectExpr("date_day AS offending_date")
    violation_count = (
        "int(extra_copies) + IF(datediff(next_date, offending_date) > 1, 1, 0)"
    )
    gaps = date_gaps(calendar_days, "offending_date").selectExpr(
        f"explode(array_repeat(offending_date, {violation_count})) AS offending_date"
    )
    missing = missing_keys(trip_days, calendar_days, ["offending_date"])
    return stack_violations({"missing from dim_date": missing, "gap in spine": gaps})


def check_flag_consistency(staged: DataFrame, fact: DataFrame) -> DataFrame:
    """Return, per `reason`, the count `n` of rows whose flag contradicts its defining condition."""
    tables = {"stg_trips": staged, "fct_trips": fact}
    violations = union_all(
        find_rule_violations(df, flag_mismatch_conditions(name))
        for name, df in tables.items()
    )
    return violations.groupBy(expr("rule AS reason")).agg(expr("count(*) AS n"))


def flag_mismatch_conditions(table: str) -> dict[str, str]:
    """Return SQL predicates, keyed by reason, for incorrect flags in `stg_trips` or `fct_trips`."""
    flag_rules = {"stg_trips": _STAGING_FLAG_RULES, "fct_trips": _FACT_FLAG_RULES}[
        table
    ]
    return {
        reason: f"{flag} != ({rule})" for reason, (flag, rule) in flag_rules.items()
    }
