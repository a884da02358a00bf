"""Test that every query expressible in SQL matches its DuckDB reference statement."""

import pytest

from tests.support.compare import assert_same_rows, run_sql
from tripmart.analytics import queries as analytics
from tripmart.models import queries as models
from tripmart.models import steps as model_steps
from tripmart.network import queries as network
from tripmart.plans import queries as plans
from tripmart.plans import twins as job_twins
from tripmart.quality import queries as quality
from tripmart.quality import steps as quality_steps
from tripmart.session import BROADCAST_BYTES, GROUP_ROWS
from tripmart.sources import queries as sources
from tripmart.sql_twins import statement_names, get_sql
from tripmart.streaming import queries as streaming

MODULES = (analytics, models, model_steps, network, quality, quality_steps, sources)
STATEMENTS = {
    **{
        query: get_sql(name)
        for module in MODULES
        for name, query in vars(module).items()
        if name in statement_names() and query.__module__ == module.__name__
    },
    sources.partition_tag: get_sql("landed_trips"),
    sources.land_partition: get_sql("landed_reissues"),
    sources.landing_scan: get_sql("landed_trips"),
    model_steps.require_present: get_sql("placed_observations"),
    model_steps.add_unknown_member: get_sql("station_labels"),
    model_steps.calendar_attributes: get_sql("dim_date"),
    quality_steps.distinct_keys: get_sql("trip_dates"),
    quality_steps.missing_keys: get_sql("days_without_trips"),
    plans.rerun_months: get_sql("refreshed_trips"),
    plans.materialize: get_sql("model_row_counts"),
    plans.incremental_fct_trips: job_twins.REFRESHED_FACT_SQL,
    plans.upsert_fct_trips: job_twins.UPSERTED_FACT_SQL,
    plans.merge_dim_station: job_twins.STATION_CHANGES_SQL,
    plans.incremental_daily_station: job_twins.REFRESHED_DAILY_STATION_SQL,
    streaming.stream_fct_trips: get_sql("fct_trips"),
    streaming.stream_daily_station: get_sql("net_flow"),
    streaming.stream_distinct_trips: get_sql("distinct_trips"),
    streaming.stream_station_demand: get_sql("sliding_station_demand"),
    streaming.stream_defect_monitor: get_sql("defect_counters"),
    streaming.stream_station_registry: get_sql("station_registry"),
}
# Queries whose execution plans depend most on measured data sizes.
SIZE_AWARE = (
    models.dim_station,
    models.trips_with_station_history,
    quality.dedupe_rides,
    quality.quarantine_trips,
    analytics.route_matrix,
    plans.upsert_fct_trips,
    sources.csv_quarantine,
)


@pytest.mark.parametrize("query", STATEMENTS)
def test_matches_sql_on_messy_tables(spark, messy_dir, query):
    assert_same_rows(query(spark, messy_dir), run_sql(messy_dir, STATEMENTS[query]))


@pytest.mark.parametrize("query", STATEMENTS)
def test_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_same_rows(query(spark, empty_dir), run_sql(empty_dir, STATEMENTS[query]))


@pytest.mark.parametrize("query", SIZE_AWARE)
def test_matches_sql_with_large_table_plans(spark, configure, messy_dir, query):
    configure(BROADCAST_BYTES, 0)
    configure(GROUP_ROWS, 15)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_same_rows(query(spark, messy_dir), run_sql(messy_dir, STATEMENTS[query]))
