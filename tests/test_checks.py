"""Test that each data quality check passes on valid tables and fails on corrupted ones."""

import pytest
from pyspark.sql.functions import col, lit

from tests.support.build import edge_case_trips, landed
from tests.support.compare import rows
from tripmart.plans.build import materialize
from tripmart.quality import checks
from tripmart.quality.suite import run_checks
from tripmart.sources.tables import Warehouse


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("marts")))
    return dict(materialize(landed(spark, edge_case_trips()), warehouse))


def with_bad_rows(df, **invalid_values):
    """Duplicate every row, then append an all-null row and a row with only `invalid_values` set."""
    projections = [
        [lit(values.get(field.name)).cast(field.dataType) for field in df.schema]
        for values in ({}, invalid_values)
    ]
    null_df, invalid_df = (
        df.sparkSession.range(1).select(*columns) for columns in projections
    )
    return df.union(df).union(null_df).union(invalid_df)


def test_all_checks_pass_on_valid_tables(tables):
    assert rows(run_checks(tables), "failures", "passed") == [(0, True)] * 39


def test_all_checks_run_and_fail_on_corrupted_tables(tables):
    invalid_types = {"rider_type": "Member", "bike_type": ""}
    invalid_values = {
        "stg_trips": {**invalid_types, "is_missing_start_station": False},
        "fct_trips": {
            **invalid_types,
            "start_station_key": "lost",
            "end_station_key": "lost",
        },
        "dim_station": {"station_id": "unplaced", "station_group": "boston"},
        "dim_date": {"iso_day_of_week": 0},
    }
    corrupted = {
        name: with_bad_rows(df, **invalid_values.get(name, {}))
        for name, df in tables.items()
    }
    corrupted["landing"] = corrupted["landing"].union(tables["landing"])
    checkpointed = {name: df.coalesce(1).checkpoint() for name, df in corrupted.items()}
    failed_checks = rows(run_checks(checkpointed).filter("NOT passed"))
    failure_counts = {
        (table, check): failures for table, check, failures, _ in failed_checks
    }
    assert len(failure_counts) == 39
    assert failure_counts["landing", "unique:ride_id"] == 7
    assert failure_counts["fct_trips", "not_null:ride_id"] == 2
    assert failure_counts["dim_station", "not_null:latitude"] == 1
    # All 31 January dates are duplicated, and the null trip date has no match in dim_date.
    assert failure_counts["dim_date", "date_coverage"] == 31 + 1


def test_row_reconciliation_detects_missing_fact_row(tables):
    incomplete_df = tables["fct_trips"].filter("ride_id != '1'")
    assert rows(checks.check_row_reconciliation(tables["landing"], incomplete_df)) == [
        (7, 6, -1)
    ]


def test_total_reconciliation_fails_on_empty_aggregate(tables):
    empty_df = tables["agg_daily_station"].filter("trips_started < 0")
    assert rows(checks.check_total_reconciliation(empty_df, tables["fct_trips"])) == [
        (0, 7, -7)
    ]


def test_date_coverage_detects_missing_trip_date(tables):
    dim_date_df = tables["dim_date"].filter("day_of_month != 6")
    actual = rows(checks.check_date_coverage(tables["fct_trips"], dim_date_df))
    assert [(day.day, reason) for day, reason in actual] == [
        (5, "gap in spine"),
        (6, "missing from dim_date"),
    ]


def test_flag_consistency_detects_inverted_flags(tables):
    staging_df, fact_df = (
        df.withColumns(
            {flag: ~col(flag) for flag in df.columns if flag.startswith(prefix)}
        )
        for df, prefix in (
            (tables["stg_trips"], "is_"),
            (tables["fct_trips"], "is_valid"),
        )
    )
    assert rows(checks.check_flag_consistency(staging_df, fact_df)) == [
        ("end flag disagrees with station id", 7),
        ("fct is_valid_duration disagrees with stg flags", 7),
        ("implausible flag disagrees with 24h rule", 7),
        ("nonpositive flag disagrees with duration", 7),
        ("start flag disagrees with station id", 7),
    ]
