"""Test the physical plan properties that determine performance on large tables."""

import re

import pytest

from tripmart.analytics import queries as analytics
from tripmart.dataset import Dataset
from tripmart.learning import queries as learning
from tripmart.models import queries as models
from tripmart.models.daily import net_flow
from tripmart.operators.checkpoints import checkpoint, ensure_measured
from tripmart.operators.joins import KeyedRows
from tripmart.plans.build import materialize
from tripmart.quality import queries as quality
from tripmart.quality.suite import run_checks
from tripmart.session import BROADCAST_BYTES
from tripmart.sources import queries as sources
from tripmart.sources.tables import Warehouse

# The JVM interprets larger methods instead of JIT-compiling them, which is about ten times slower.
HUGE_METHOD_LIMIT = 8000


@pytest.fixture
def explain(configure, capsys):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.maxMetadataStringLength", 2000)

    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def scanned_columns(plan):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


def test_fact_plan_has_no_shuffle_or_python_udf(spark, small_dir, explain):
    assert not re.search(
        "Exchange|Python|Arrow", explain(Dataset(spark, small_dir).fact)
    )


def test_net_flow_uses_one_pruned_scan_and_one_shuffle(spark, small_dir, explain):
    plan = explain(net_flow(Dataset(spark, small_dir).fact))
    (columns,) = scanned_columns(plan)
    assert plan.count("Exchange") == 1 and "partial_sum" in plan
    assert not any(
        column.endswith(("ride_id", "_name", "_lat", "_lng")) for column in columns
    )


def test_unused_columns_are_pruned_through_unpivot(spark, small_dir, explain):
    assert scanned_columns(explain(quality.station_date_gaps(spark, small_dir))) == [
        {"started_at", "start_station_id", "end_station_id", "file_month"}
    ]


def test_star_join_does_not_shuffle_trips(spark, small_dir, explain):
    plan = explain(models.trip_star_join(spark, small_dir))
    assert plan.count("BroadcastHashJoin") == 2 and "hashpartitioning" not in plan


def test_iterative_lookups_shuffle_large_side_once(spark, configure, explain):
    configure(BROADCAST_BYTES, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", True)
    edges_df = spark.range(9).selectExpr("id % 5 AS node", "id DIV 2 AS to").distinct()
    edges = KeyedRows(checkpoint(edges_df), "node")
    nodes = ensure_measured(spark.range(5).toDF("node"))
    frontier = nodes.df
    for _ in range(3):
        frontier = (
            edges.lookup(nodes.bounding(frontier), "inner")
            .selectExpr("to AS node")
            .distinct()
        )
    assert frontier.collect()
    final_plan, _ = explain(frontier).split("== Initial Plan ==")
    assert len(re.findall(r"Scan ExistingRDD\[node#\w+,to#", final_plan)) == 1


@pytest.mark.parametrize(
    "query",
    [
        models.stg_trips,
        models.int_station_observations,
        models.trip_star_join,
        quality.check_not_null,
        quality.source_column_profile,
        quality.reissue_diff,
        quality.dedupe_rides,
        analytics.concurrent_rides,
        analytics.station_rebalancing_need,
        analytics.ridership_cube,
        analytics.trip_distance_speed,
        learning.trip_duration_model,
        learning.rider_type_model,
        learning.trip_anomaly_scores,
    ],
)
def test_per_trip_queries_fit_jit_limit_and_avoid_cross_joins(
    spark, small_dir, explain, query
):
    code = explain(query(spark, small_dir), "codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < HUGE_METHOD_LIMIT
    )
    assert not re.search("CartesianProduct|NestedLoopJoin", code)


@pytest.mark.parametrize("query", [sources.zip_csv_scan, sources.csv_typed_scan])
def test_csv_scan_has_one_python_pass_and_no_downstream_shuffle(
    spark, small_dir, explain, query
):
    downstream_plan, _ = explain(query(spark, small_dir)).split("MapInArrow")
    assert not re.search("Exchange|Python", downstream_plan)


def test_quality_checks_scan_fact_table_four_times(spark, small_dir, tmp_path, explain):
    tables = materialize(
        Dataset(spark, small_dir).landed, Warehouse(spark, str(tmp_path))
    )
    plan = explain(run_checks(tables, ["fct_trips", "dim_date"]))
    assert (
        sum("-fct_trips" in line for line in plan.splitlines() if "FileScan" in line)
        == 4
    )
