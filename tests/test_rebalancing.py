"""Test that rebalancing plans move exactly the surplus bikes with near-minimal total distance."""

import logging
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import build
from tests.support.build import make_station, make_trip
from tests.support.compare import rows, run_sql
from tests.support.plain import great_circle_distance_m
from tripmart.models.stations import int_station_observations, station_positions
from tripmart.network import bounds, queries
from tripmart.network.rebalancing import rebalancing_moves
from tripmart.network.transport import solve_transport, compute_sink_prices
from tripmart.sql_twins import get_sql

POSITIONS = st.tuples(
    st.sampled_from([0, 1, 2, 500, 501, 900, 8_000_000]), st.integers(0, 3)
)


def min_assignment_cost(cost):
    """Return the minimum cost of assigning rows to columns one-to-one (Hungarian algorithm)."""
    size = len(cost)
    row_price = np.zeros(size)
    col_price = np.zeros(size + 1)
    matched_row = np.full(size + 1, -1)
    for row in range(size):
        matched_row[size], column = row, size
        slack = np.full(size, np.inf)
        predecessor = np.zeros(size, int)
        visited = np.zeros(size + 1, bool)
        while matched_row[column] >= 0:
            visited[column] = True
            reduced_costs = (
                cost[matched_row[column]]
                - row_price[matched_row[column]]
                - col_price[:size]
            )
            improved = ~visited[:size] & (reduced_costs < slack)
            slack[improved], predecessor[improved] = reduced_costs[improved], column
            column = np.where(visited[:size], np.inf, slack).argmin()
            row_price[matched_row[visited]] += slack[column]
            col_price[visited] -= slack[column]
            slack -= slack[column]
        while column != size:
            matched_row[column], column = (
                matched_row[predecessor[column]],
                predecessor[column],
            )
    return sum(cost[matched_row[column], column] for column in range(size))


def assert_valid_and_near_optimal(moves, rides, coords, max_ratio):
    """Assert that `moves` rebalance every station within `max_ratio` times the optimal cost.

    `rides` are (day, start, end) tuples between the stations in `coords`. Return the optimal cost.
    """
    surplus = Counter()
    moved = Counter()
    plan_cost = 0
    optimal_cost = 0
    for day, start, end in rides:
        surplus.update({(day, start): -1})
        surplus.update({(day, end): 1})
    assert len({move[:3] for move in moves}) == len(moves)
    for day, source, sink, bikes, distance in moves:
        assert bikes > 0 and surplus[day, source] > 0 > surplus[day, sink]
        assert distance == pytest.approx(
            great_circle_distance_m(*coords[source], *coords[sink]), abs=1e-3
        )
        moved.update({(day, source): bikes, (day, sink): -bikes})
        plan_cost += bikes * distance
    assert moved == surplus
    for day in {ride[0] for ride in rides}:
        sources = [
            coords[station]
            for trip_date, station in (+surplus).elements()
            if trip_date == day
        ]
        sinks = [
            coords[station]
            for trip_date, station in (-surplus).elements()
            if trip_date == day
        ]
        optimal_cost += min_assignment_cost(
            np.array(
                [[great_circle_distance_m(*a, *b) for b in sinks] for a in sources]
            )
        )
    assert optimal_cost - 1e-3 <= plan_cost <= max_ratio * optimal_cost
    return optimal_cost


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(POSITIONS, POSITIONS), min_size=1, max_size=25))
def test_solves_single_block_with_colocated_and_remote_stations(bikes):
    def distances(origins, destinations):
        return np.linalg.norm(
            np.array(list(origins))[:, None] - np.array(list(destinations)), axis=2
        )

    sources, sinks = (Counter(positions) for positions in zip(*bikes))
    supply = np.array(list(sources.values()))
    demand = np.array(list(sinks.values()))
    flow = solve_transport(distances(sources, sinks), supply, demand)
    assert (
        flow.min() >= 0
        and (flow.sum(1) == supply).all()
        and (flow.sum(0) == demand).all()
    )
    assert np.vdot(flow, distances(sources, sinks)) <= 1.25 * min_assignment_cost(
        distances(*zip(*bikes))
    )


def test_sink_prices_give_lower_bound_for_large_block_with_remote_cluster():
    # In one dimension, matching sources to sinks in sorted order is optimal.
    rng = np.random.default_rng(0)
    sources, sinks = np.sort(
        rng.random((2, 700)) * 20_000 + 8e6 * (np.arange(700) < 50)
    )
    cost = np.abs(np.subtract.outer(sources, sinks))
    ones = np.ones(700, np.int64)
    prices = compute_sink_prices(cost, ones, ones)
    assert (
        cost.trace() / 1.5
        <= (cost + prices).min(axis=1).sum() - prices.sum()
        <= cost.trace()
    )


def test_batched_pricing_gives_tight_bound_without_higher_order_functions(
    spark, monkeypatch
):
    # The stations form a line, with a surplus in the north and a deficit in the south.
    surpluses = spark.range(600).selectExpr(
        "DATE '2024-07-01' AS trip_date",
        "string(id) AS place_id",
        "40 + id / 1e4 AS place_lat",
        "-74D AS place_lng",
        "id AS position",
        "IF(id < 300, -1L, 1L) AS surplus",
    )
    monkeypatch.setattr(bounds, "checkpoint", lambda df: df)
    bounds_df, can_refine = bounds.compute_lower_bounds(surpluses, 0, 64)
    ((_, lower_bound),), optimal_cost = rows(bounds_df), 300 * great_circle_distance_m(
        40, -74, 40.03, -74
    )
    assert can_refine and 0.95 * optimal_cost <= lower_bound <= optimal_cost
    assert (
        "lambdafunction"
        not in bounds_df._jdf.queryExecution().executedPlan().toString()
    )


def test_plan_for_stored_trips_is_near_optimal(spark, messy_dir):
    stations = run_sql(messy_dir, get_sql("placed_stations")).to_pylist()
    coords = {
        row["station_id"]: (row["latitude"], row["longitude"]) for row in stations
    }
    fact = run_sql(messy_dir, get_sql("fct_trips")).to_pydict()
    rides = zip(fact["trip_date"], fact["start_station_key"], fact["end_station_key"])
    rides_with_coords = [ride for ride in rides if set(ride[1:]) <= set(coords)]
    assert_valid_and_near_optimal(
        rows(queries.rebalancing_moves(spark, messy_dir)),
        rides_with_coords,
        coords,
        1.05,
    )


def test_multi_block_plan_is_near_optimal(spark, either_plan, caplog):
    caplog.set_level(logging.INFO, "tripmart.network.rebalancing")
    rng = random.Random(5)
    coords = {
        f"s{n}": (40.7 + rng.random() / 10, -74 + rng.random() / 10) for n in range(500)
    }
    docks = [make_station(name, name, *coord) for name, coord in coords.items()]
    trips = [
        make_trip("1", origin=rng.choice(docks), destination=rng.choice(docks))
        for _ in range(700)
    ]
    stations = station_positions(int_station_observations(build.staged(spark, trips)))
    moves = rebalancing_moves(build.fact(spark, trips), stations, block_size=48)
    rides = [
        (t["started_at"].date(), t["start_station_id"], t["end_station_id"])
        for t in trips
    ]
    optimal_cost = assert_valid_and_near_optimal(rows(moves), rides, coords, 1.3)
    assert 0.6 * optimal_cost < caplog.records[-1].args[1] <= optimal_cost


def test_thousands_of_stations_against_known_optimum(spark, caplog):
    # Every trip heads due north, so reversing each trip is an optimal plan.
    caplog.set_level(logging.INFO, "tripmart.network.rebalancing")
    rng, trips, optimal_cost = random.Random(1), [], 0
    for i in range(2500):
        lat = 40.5 + rng.random() / 4
        lng = -74 + rng.random() / 4
        lat_delta = rng.random() / 50
        endpoints = make_station(f"a{i}", "a", lat, lng), make_station(
            f"b{i}", "b", lat + lat_delta, lng
        )
        trips.append(make_trip("1", origin=endpoints[0], destination=endpoints[1]))
        optimal_cost += great_circle_distance_m(lat, lng, lat + lat_delta, lng)
    stations = station_positions(int_station_observations(build.staged(spark, trips)))
    moves = rows(rebalancing_moves(build.fact(spark, trips), stations))
    assert (
        len({station for move in moves for station in move[1:3]})
        == 2 * len(moves)
        == 5000
    )
    plan_cost, lower_bound = caplog.records[-1].args
    assert plan_cost == pytest.approx(
        sum(bikes * distance for *_, bikes, distance in moves)
    )
    assert lower_bound <= optimal_cost <= plan_cost <= 1.5 * lower_bound


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert rows(queries.rebalancing_moves(spark, empty_dir)) == []
