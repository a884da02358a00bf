"""Tests for the graph jobs against reference implementations of standard algorithms."""

import heapq
import random
from collections import Counter, defaultdict
from statistics import median

import numpy as np
import pytest

from tests.support import build
from tests.support.build import make_trip
from tests.support.compare import rows, run_sql
from tripmart.network import communities, components, paths, queries
from tripmart.network.communities import station_communities
from tripmart.network.graph import flow_edges
from tripmart.network.rezoning import optimize_zones
from tripmart.operators.checkpoints import ensure_measured
from tripmart.sql_twins import get_sql


@pytest.fixture(scope="module")
def rides(messy_dir):
    """Return each trip's start and end station keys and its duration (falsy if invalid)."""
    fact = run_sql(messy_dir, get_sql("fct_trips")).to_pydict()
    seconds = [
        valid and s
        for valid, s in zip(fact["is_valid_duration"], fact["duration_seconds"])
    ]
    return list(zip(fact["start_station_key"], fact["end_station_key"], seconds))


def flow_matrix(rides):
    stations = sorted({key for ride in rides for key in ride[:2]} - {"UNKNOWN"})
    counts = Counter(ride[:2] for ride in rides if ride[0] != ride[1])
    return stations, np.array(
        [[counts[a, b] for b in stations] for a in stations], float
    )


def build_fact_from_edges(spark, edges):
    return build.fact(
        spark, [make_trip("1", origin=src, destination=dst) for src, dst in edges]
    )


def modularity_terms(flows):
    """Return each station pair's contribution to modularity when both are in the same zone."""
    weights = (flows + flows.T) / (2 * flows.sum())
    return weights - np.outer(weights.sum(0), weights.sum(0))


def modularity(terms, zones):
    return terms[np.equal.outer(zones, zones)].sum()


def enumerate_zonings(n_stations):
    zonings = [[0]]
    for _ in range(n_stations - 1):
        zonings = [
            [*zones, zone] for zones in zonings for zone in range(max(zones) + 2)
        ]
    return zonings


def greedy_modularity(terms):
    """Return the modularity after merging the highest-gain zone pair until no merge improves it."""
    terms = terms.copy()
    while (gains := np.triu(terms, 1)).max() > 0:
        target, source = np.unravel_index(gains.argmax(), gains.shape)
        for view in (terms, terms.T):
            view[target] += view[source]
            view[source] = 0
    return terms.trace()


def test_pagerank_converges_to_exact_solution(spark, messy_dir, rides, either_plan):
    stations, flows = flow_matrix(rides)
    flows[flows.sum(1) == 0] = 1
    damped_transitions = 0.85 * (flows / flows.sum(1, keepdims=True)).T
    n = len(stations)
    expected = np.linalg.solve(np.eye(n) - damped_transitions, np.full(n, 0.15 / n))
    actual = dict(rows(queries.station_pagerank(spark, messy_dir)))
    assert actual == pytest.approx(dict(zip(stations, expected)), abs=1e-10)


def test_travel_times_match_dijkstra(spark, messy_dir, rides):
    durations = defaultdict(list)
    for start, end, seconds in rides:
        if seconds and start != end and "UNKNOWN" not in (start, end):
            durations[start, end].append(seconds)
    departures = Counter(ride[0] for ride in rides if ride[0] != "UNKNOWN")
    hub = min(departures, key=lambda station: (-departures[station], station))
    shortest_paths, queue = {}, [(0, 0, hub)]
    while queue:
        seconds, legs, node = heapq.heappop(queue)
        if node not in shortest_paths:
            shortest_paths[node] = (node, hub, seconds, legs)
            for start, end in durations:
                if start == node:
                    heapq.heappush(
                        queue, (seconds + median(durations[start, end]), legs + 1, end)
                    )
    assert rows(queries.travel_time_from_hub(spark, messy_dir)) == sorted(
        shortest_paths.values()
    )


def test_shortest_path_minimizes_time_and_breaks_ties_by_fewest_legs(
    spark, either_plan
):
    chain = [
        make_trip("1", seconds=10, origin=a, destination=b)
        for a, b in zip("ABCDEF", "BCDEFG")
    ]
    shortcuts = [
        make_trip("2", seconds=20, destination="C"),
        make_trip("3", seconds=61, destination="G"),
    ]
    fact_df = build.fact(
        spark, [*chain, *shortcuts, make_trip("4", origin="Z", destination="A")]
    )
    actual = rows(
        paths.travel_time_from_hub(fact_df), "station_id", "travel_seconds", "legs"
    )
    assert actual == list(zip("ABCDEFG", range(0, 70, 10), [0, 1, 1, 2, 3, 4, 5]))


def test_long_chain_is_single_connected_component(spark, either_plan):
    chain = [f"s{i:03}" for i in range(200)]
    edges = [
        *zip(chain, chain[1:]),
        ("alone", "alone"),
        ("alone", "UNKNOWN"),
        ("UNKNOWN", "s005"),
    ]
    actual = rows(
        components.station_components(flow_edges(build_fact_from_edges(spark, edges)))
    )
    assert actual == [("alone", "alone", 1)] + [
        (station, "s000", 200) for station in chain
    ]


def test_small_graph_modularity_is_near_optimal(spark):
    edges = [
        tuple(pair) for pair in "AB AB BC CA CD DE EF FD EF FG GH GH HA II".split()
    ]
    stations, flows = flow_matrix(edges)
    terms = modularity_terms(flows)
    actual = rows(station_communities(flow_edges(build_fact_from_edges(spark, edges))))
    optimum = max(
        modularity(terms, zones) for zones in enumerate_zonings(len(stations))
    )
    assert (
        modularity(terms, [stations.index(zone) for _, zone, _ in actual])
        >= 0.9 * optimum
    )
    assert actual[-1] == ("I", "I", 1)


def random_edges(seed):
    rng = random.Random(seed)
    stations = "ABCDEFGH"[: rng.randint(3, 8)]
    return [tuple(rng.sample(stations, 2)) for _ in range(rng.randint(3, 25))]


def best_modularity(terms):
    zonings = np.array(enumerate_zonings(len(terms)))
    return ((zonings[:, None] == zonings[:, :, None]) * terms).sum(axis=(1, 2)).max()


@pytest.mark.parametrize(
    "links", ["AB AB AE BC BF".split(), random_edges(0), random_edges(5)]
)
def test_modularity_is_near_optimal_with_weak_community_structure(
    spark, either_plan, links
):
    stations, flows = flow_matrix([tuple(link) for link in links])
    terms = modularity_terms(flows)
    actual = rows(station_communities(flow_edges(build_fact_from_edges(spark, links))))
    zones = [stations.index(zone) for _, zone, _ in actual]
    assert modularity(terms, zones) >= 0.8 * best_modularity(terms) - 1e-12


def test_optimize_zones_is_near_optimal_from_single_zone_on_random_graphs():
    for seed in range(300):
        _, flows = flow_matrix(random_edges(seed))
        terms = modularity_terms(flows)
        zones = optimize_zones(terms, flows + flows.T, np.zeros(len(terms), int), seed)
        assert modularity(terms, zones) >= 0.8 * best_modularity(terms) - 1e-12


def test_splits_large_zones_and_reassigns_misplaced_stations(spark, monkeypatch):
    star_edges_df = spark.range(3, 6000, numPartitions=1).selectExpr(
        "string(id % 3) AS start_station_key", "string(id) AS end_station_key"
    )

    def make_suboptimal_zones(graph, volume):
        """Assign two of the three star graphs, plus one station of the third, to the same zone."""
        monkeypatch.undo()
        zone_expr = "IF(int(src) % 3 = 2 AND src != '5', '2', '0') AS part"
        return ensure_measured(
            graph.filter("src = dst").selectExpr("src AS node", zone_expr)
        )

    monkeypatch.setattr(communities, "_merged_zones", make_suboptimal_zones)
    actual = rows(station_communities(flow_edges(star_edges_df)))
    star_zones = {(int(station) % 3, zone, size) for station, zone, size in actual}
    assert star_zones == {(0, "0", 2000), (1, "1", 2000), (2, "1001", 2000)}


def test_stored_trip_modularity_is_close_to_greedy_baseline(spark, messy_dir, rides):
    stations, flows = flow_matrix(rides)
    terms = modularity_terms(flows)
    actual = rows(queries.station_communities(spark, messy_dir))
    zones = [zone for _, zone, _ in actual]
    assert actual == [
        (s, stations[zones.index(z)], zones.count(z)) for s, z in zip(stations, zones)
    ]
    assert modularity(
        terms, [stations.index(z) for z in zones]
    ) >= 0.95 * greedy_modularity(terms)
    component_table = run_sql(messy_dir, get_sql("station_components")).to_pydict()
    component_ids = dict(
        zip(component_table["station_id"], component_table["component_id"])
    )
    assert all(
        component_ids[station] == component_ids[zone] for station, zone, _ in actual
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.station_pagerank,
        queries.station_communities,
        queries.travel_time_from_hub,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert rows(query(spark, empty_dir)) == []
