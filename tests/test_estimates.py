"""Tests that approximate aggregates stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.support.compare import rows, run_sql
from tripmart.analytics import estimates, queries
from tripmart.sql_twins import get_sql


@pytest.fixture(scope="module", params=["messy_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def trips(data_dir):
    return run_sql(data_dir, get_sql("fct_trips")).to_pylist()


def known_routes(trips):
    routes = [(trip["start_station_key"], trip["end_station_key"]) for trip in trips]
    return [route for route in routes if "UNKNOWN" not in route]


def is_within_rank_error(estimate, values, quantile, rank_error):
    """Return whether the estimate's relative rank is within `rank_error` of `quantile`."""
    sorted_values = np.sort(values)
    low = sorted_values[max(math.floor((quantile - rank_error) * len(values)), 1) - 1]
    high = sorted_values[
        min(math.ceil((quantile + rank_error) * len(values)), len(values) - 1)
    ]
    return np.array_equal(
        np.sort([low, estimate, high]), [low, estimate, high], equal_nan=True
    )


def test_station_positions_are_within_rank_error(spark, data_dir):
    coords = defaultdict(list)
    for row in run_sql(data_dir, get_sql("placed_observations")).to_pylist():
        coords[row["station_id"]].append((row["lat"], row["lng"]))
    actual = rows(queries.approx_station_positions(spark, data_dir))
    assert {row[0]: row[3] for row in actual} == {
        key: len(obs) for key, obs in coords.items()
    }
    for station, *position, _ in actual:
        for estimate, values in zip(position, zip(*coords[station])):
            assert is_within_rank_error(estimate, values, 0.5, 0.01)


def test_duration_quantiles_are_within_rank_error(spark, data_dir, trips):
    durations = defaultdict(list)
    for trip in trips:
        if trip["is_valid_duration"]:
            durations["system", "ALL"].append(trip["duration_seconds"])
            durations["station", trip["start_station_key"]].append(
                trip["duration_seconds"]
            )
    actual = rows(queries.approx_duration_quantiles(spark, data_dir))
    assert {row[:2]: row[2] for row in actual} == {
        k: len(v) for k, v in durations.items()
    }
    for scope, key, _, *quantile_estimates in actual:
        for estimate, quantile in zip(quantile_estimates, (0.5, 0.9, 0.99)):
            assert is_within_rank_error(
                estimate, durations[scope, key], quantile, 0.005
            )


def test_distinct_counts_are_within_tolerance(spark, data_dir, trips):
    by_month = defaultdict(list)
    for trip in trips:
        by_month[f"{trip['started_at']:%Y-%m}"].append(trip)
    actual = rows(queries.approx_distinct_counts(spark, data_dir))
    cumulative_trips = []
    assert [row[:2] for row in actual] == sorted(
        (m, len(group)) for m, group in by_month.items()
    )
    for month, _, *estimated in actual:
        cumulative_trips += by_month[month]
        exact = []
        for window in (by_month[month], cumulative_trips):
            exact += [
                len({t["ride_id"] for t in window} - {None}),
                len(set(known_routes(window))),
            ]
        assert estimated == pytest.approx(exact, rel=0.05, abs=3)


def test_frequent_routes_are_within_error_bounds(spark, data_dir, trips):
    counts = Counter(known_routes(trips))
    total = counts.total()
    actual = {
        row[:2]: row[2:]
        for row in rows(queries.approx_frequent_routes(spark, data_dir))
    }
    assert {route for route, count in counts.items() if count >= 0.001 * total} <= set(
        actual
    )
    for route, (estimate, reported_total) in actual.items():
        assert counts[route] >= 0.0005 * total >= abs(estimate - counts[route])
        assert reported_total == total


def test_finds_frequent_routes_when_cardinality_exceeds_sketch_capacity(spark):
    destination_expr = "string(IF(id % 997 < 3, id % 997, id))"
    key_exprs = ["'1:A' AS start_station_key", f"{destination_expr} AS end_station_key"]
    actual = rows(
        estimates.approx_frequent_routes(spark.range(598_200).selectExpr(*key_exprs))
    )
    assert [row[:2] for row in actual] == [("1:A", "0"), ("1:A", "1"), ("1:A", "2")]
    assert all(
        abs(estimate - 600) <= 0.0005 * total for _, _, estimate, total in actual
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.approx_station_positions,
        queries.approx_duration_quantiles,
        queries.approx_distinct_counts,
        queries.approx_frequent_routes,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert rows(query(spark, empty_dir)) == []
