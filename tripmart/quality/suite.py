"""The 39 data quality checks for the star schema, and the job that runs them together."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.sql import literal
from tripmart.operators.rows import stack, union_all
from tripmart.quality import checks
from tripmart.schemas import (
    BIKE_TYPES,
    RIDER_TYPES,
    STATION_GROUPS,
    TEXT,
    UNKNOWN,
    schema,
)
from tripmart.session import create_local_df

Tables = Mapping[str, DataFrame]


class AggregateCheck(NamedTuple):
    """A check that the SQL expression `amount` sums to 0. Checks on a table share one scan.

    The failure count is that sum or, if the SQL grouping expression `value` is set, the number
    of groups with a non-zero sum. It scans the table under test unless `over` names another.
    """

    name: str
    amount: str
    value: str = "NULL"
    over: str | None = None


class QueryCheck(NamedTuple):
    """A check defined by a query that takes the table under test and all tables.

    Each row returned by `violations` counts as `weight` failures. If the query covers several
    checks, `which` is a SQL expression giving the check name for each row.
    """

    names: Sequence[str]
    violations: Callable[[DataFrame, Tables], DataFrame]
    weight: str = "1L"
    which: str | None = None


def not_null(*columns: str, where: str = "true") -> list[AggregateCheck]:
    """Require each column to be non-null in rows matching the SQL predicate `where`."""
    return [
        AggregateCheck(f"not_null:{c}", f"int({c} IS NULL AND {where})")
        for c in columns
    ]


def accepted_values(allowed: Mapping[str, Sequence[str | int]]) -> list[AggregateCheck]:
    """Allow only null and the listed values in each column."""
    return [
        AggregateCheck(
            f"accepted_values:{c}", f"int({checks.not_in_sql(c, allowed[c])})", c
        )
        for c in allowed
    ]


def row_count_matches(source_table: str) -> list[AggregateCheck]:
    """Require the same row count as `source_table`."""
    sides = {"1": None, "-1": source_table}
    return [
        AggregateCheck("row_reconciliation", sign, "'difference'", table)
        for sign, table in sides.items()
    ]


def consistent_flags(*tables: str) -> list[AggregateCheck]:
    """Require each flag in the given tables to match its defining condition."""
    return [
        AggregateCheck(
            "flag_consistency", f"int({mismatch_sql})", literal(reason), table
        )
        for table in tables
        for reason, mismatch_sql in checks.flag_mismatch_conditions(table).items()
    ]


def unique(column: str) -> QueryCheck:
    """Require the column's non-null values to be unique."""
    return QueryCheck(
        [f"unique:{column}"], lambda df, _: checks.check_unique(df, column)
    )


def station_relationships(*columns: str) -> QueryCheck:
    """Require each non-null station key to exist in `dim_station`.

    Keys are aggregated before the anti join, so a busy station is only one row per column.
    """
    names = [f"relationships:{column}" for column in columns]

    def find_orphans(df: DataFrame, tables: Tables) -> DataFrame:
        ordinals = [str(i + 1) for i in range(len(columns))]
        keys_df = stack(df, [], place=ordinals, station_id=columns).filter(
            "station_id IS NOT NULL"
        )
        key_counts_df = keys_df.groupBy("place", "station_id").count()
        return key_counts_df.join(tables["dim_station"], "station_id", "anti")

    return QueryCheck(
        names, find_orphans, "count", f"elt(place, {', '.join(map(literal, names))})"
    )


REQUIRED_IN_STAGING = (
    "ride_id",
    "started_at",
    "ended_at",
    "duration_seconds",
    "rider_type",
    "bike_type",
    "partition_month",
    "is_missing_start_station",
    "is_missing_end_station",
    "is_implausible_duration",
    "is_nonpositive_duration",
)
ACCEPTED_VALUES = {
    "stg_trips": {"rider_type": RIDER_TYPES, "bike_type": BIKE_TYPES},
    "fct_trips": {"rider_type": RIDER_TYPES, "bike_type": BIKE_TYPES},
    "dim_station": {"station_group": STATION_GROUPS},
    "dim_date": {"iso_day_of_week": range(1, 8)},
}

SUITE: dict[str, list[AggregateCheck | QueryCheck]] = {
    "landing": [unique("ride_id"), *not_null("ride_id")],
    "stg_trips": [
        unique("ride_id"),
        *not_null(*REQUIRED_IN_STAGING),
        *accepted_values(ACCEPTED_VALUES["stg_trips"]),
    ],
    "int_station_observations": not_null("station_id"),
    "dim_station": [
        unique("station_id"),
        *not_null("station_id"),
        *not_null("latitude", "longitude", where=f"station_id != '{UNKNOWN}'"),
        *accepted_values(ACCEPTED_VALUES["dim_station"]),
    ],
    "fct_trips": [
        unique("ride_id"),
        *not_null(
            "ride_id", "start_station_key", "end_station_key", "duration_seconds"
        ),
        *accepted_values(ACCEPTED_VALUES["fct_trips"]),
        station_relationships("start_station_key", "end_station_key"),
        *row_count_matches("landing"),
        *consistent_flags("stg_trips", "fct_trips"),
    ],
    "dim_date": [
        unique("date_day"),
        *not_null("date_day"),
        *accepted_values(ACCEPTED_VALUES["dim_date"]),
        QueryCheck(
            ["date_coverage"],
            lambda calendar_df, tables: checks.check_date_coverage(
                tables["fct_trips"], calendar_df
            ),
        ),
    ],
    "agg_daily_station": [
        QueryCheck(
            ["unique_combination"],
            lambda df, _: checks.check_unique_combination(
                df, ["station_key", "trip_date"]
            ),
        ),
        QueryCheck(
            ["total_reconciliation"],
            lambda df, tables: checks.check_total_reconciliation(
                df, tables["fct_trips"]
            ),
        ),
    ],
}


def run_checks(tables: Tables, table_names: Iterable[str] = tuple(SUITE)) -> DataFrame:
    """Return one result per check on `table_names`, without modifying data or failing fast."""
    results_df = count_failures(tables, {table: SUITE[table] for table in table_names})
    return results_df.withColumn("passed", F.expr("failures = 0"))


def count_failures(
    tables: Tables, suite: Mapping[str, Sequence[AggregateCheck | QueryCheck]]
) -> DataFrame:
    """Count the `failures` of each check in a suite, by `table_name` and `check_name`."""
    check_keys = []
    results = []
    scans = defaultdict(list)
    for table, check in ((table, check) for table in suite for check in suite[table]):
        if isinstance(check, AggregateCheck):
            check_keys.append((table, check.name))
            scans[check.over or table].append((table, check))
        else:
            check_keys += [(table, name) for name in check.names]
            results.append(_run_query_check(table, check, tables))
    results += [
        _run_aggregate_checks(tables[source], agg_checks)
        for source, agg_checks in scans.items()
    ]
    checks_df = create_local_df(
        results[0].sparkSession, check_keys, schema(table_name=TEXT, check_name=TEXT)
    )
    return (
        union_all([checks_df, *results])
        .groupBy("table_name", "check_name", "value")
        .agg(F.expr("coalesce(sum(amount), 0) AS amount"))
        .groupBy("table_name", "check_name")
        .agg(F.expr("sum(IF(value IS NULL, amount, int(amount != 0))) AS failures"))
    )


def _run_query_check(table: str, check: QueryCheck, tables: Tables) -> DataFrame:
    return check.violations(tables[table], tables).selectExpr(
        f"{literal(table)} AS table_name",
        f"{check.which or literal(*check.names)} AS check_name",
        "string(NULL) AS value",
        f"{check.weight} AS amount",
    )


def _run_aggregate_checks(
    df: DataFrame, agg_checks: Sequence[tuple[str, AggregateCheck]]
) -> DataFrame:
    """Evaluate all checks in a single aggregation, then unpivot the results into rows."""
    group_exprs = list(dict.fromkeys(check.value for _, check in agg_checks))
    group_keys = [
        F.expr(f"string({expr}) AS value_{i}") for i, expr in enumerate(group_exprs)
    ]
    sums = [
        F.expr(f"sum({check.amount}) AS sum_{i}")
        for i, (_, check) in enumerate(agg_checks)
    ]
    stack_args = ", ".join(
        f"{literal(table)}, {literal(check.name)}, value_{group_exprs.index(check.value)}, sum_{i}"
        for i, (table, check) in enumerate(agg_checks)
    )
    unpivot_sql = f"stack({len(agg_checks)}, {stack_args}) AS (table_name, check_name, value, amount)"
    return df.groupBy(*group_keys).agg(*sums).selectExpr(unpivot_sql)
