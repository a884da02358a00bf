"""Modularity-based community detection for grouping stations into service zones.

A parallel Louvain method (Blondel et al., 2008) produces the initial zones. Because it only merges,
the zones are then refined on the original graph until they are provably near-optimal. Rezoning
considers only part of a large zone, so moves for all stations are evaluated before the search
stops short of that target.
"""

import logging
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripmart.functions.sql import literal
from tripmart.network.graph import (
    contract_graph,
    apply_merges,
    label_station_clusters,
    to_undirected,
)
from tripmart.network.rezoning import MODULARITY_TOLERANCE, PIECES_PER_ZONE, rezone
from tripmart.operators.checkpoints import (
    Measured,
    checkpoint,
    checkpoint_with_metrics,
    ensure_measured,
)
from tripmart.operators.joins import KeyedRows, lookup
from tripmart.operators.ordered import running_totals

log = logging.getLogger(__name__)

# A Louvain level ends when the potential gain is at most this fraction of its modularity.
_MIN_SWEEP_GAIN = 0.02
# Consecutive sweeps without improvement allowed before accepting the current zoning.
_MAX_STALLED_SWEEPS = 8
# Sweep all stations after this many consecutive rezoning passes, each with new blocks, yield no gain.
_MAX_STALLED_PASSES = 2


class _ZoningState(NamedTuple):
    """A zone assignment with its modularity and candidate moves.

    `nodes` holds each `node` with its `degree`, `zone` and `best_zone`, assuming no other node moves.
    `promise` sums the modularity gains of those moves; `keenest` is the node with the largest gain.
    """

    nodes: Measured
    modularity: float
    promise: float
    keenest: str


def station_communities(edges: DataFrame, target_ratio: float = 0.8) -> DataFrame:
    """Return the `zone_id` and `zone_size` for each station in `flow_edges`.

    The search stops when modularity reaches `target_ratio` times its upper bound. The bound is
    loose for networks with weak community structure, where the search continues until rezoning,
    splitting large zones and moving individual stations all fail to improve modularity.
    All randomness is seeded, so the result is deterministic.
    """
    stations, metrics = checkpoint_with_metrics(
        to_undirected(edges), volume="sum(weight)"
    )
    graph, volume = stations.df, metrics["volume"]
    if not volume:
        return label_station_clusters(graph, [], "zone")
    zones = _merged_zones(graph, volume)
    upper_bound = _modularity_upper_bound(graph, volume)
    modularities = [_modularity(contract_graph(graph, zones), volume)]
    while modularities[-1] < target_ratio * upper_bound:
        is_stalled = (
            len(modularities) > _MAX_STALLED_PASSES
            and modularities[-1]
            <= modularities[-1 - _MAX_STALLED_PASSES] + MODULARITY_TOLERANCE
        )
        if is_stalled:
            zones = _sweep_until_converged(
                graph, _split_large_zones(graph, zones, volume), volume
            )
        else:
            zones = rezone(graph, zones, volume, seed=len(modularities))
        modularities.append(_modularity(contract_graph(graph, zones), volume))
        if is_stalled and modularities[-1] <= modularities[-2] + MODULARITY_TOLERANCE:
            break
    log.info(
        "the zones have modularity %.4f, and none can exceed %.4f",
        modularities[-1],
        upper_bound,
    )
    return label_station_clusters(graph, [zones], "zone")


def _modularity(graph: DataFrame, volume: int) -> float:
    """Compute modularity from a contracted graph with one node per zone."""
    term = f"sum(IF(src = dst, weight, 0)) / {volume} - pow(sum(weight) / {volume}, 2) AS term"
    return graph.groupBy("src").agg(expr(term)).selectExpr("sum(term)").first()[0]


def _modularity_upper_bound(graph: DataFrame, volume: int) -> float:
    """Bound modularity by assuming two nodes share a zone exactly when their term is positive."""
    degree_fractions = ensure_measured(
        graph.groupBy("src").agg(expr(f"sum(weight) / {volume}"))
    )
    for endpoint in ("src", "dst"):
        graph = lookup(
            graph, degree_fractions.renamed(endpoint, f"{endpoint}_share"), endpoint
        )
    term = f"weight / {volume} - src_share * dst_share"
    return graph.selectExpr(f"sum(IF(src = dst, {term}, greatest({term}, 0)))").first()[
        0
    ]


def _merged_zones(stations: DataFrame, volume: int) -> Measured:
    """Run Louvain, alternating local moves and graph contraction until modularity stops improving."""
    graph, merges = stations, []
    while zones := _find_improved_zones(graph, volume):
        merges.append(zones)
        graph = checkpoint(contract_graph(graph, zones), in_loop=True)
    singletons = stations.filter("src = dst").selectExpr("src AS node", "src AS part")
    return ensure_measured(apply_merges(singletons, merges))


def _split_large_zones(graph: DataFrame, zones: Measured, volume: int) -> Measured:
    """Rerun Louvain within each large zone and keep the splits that improve modularity."""
    zone_sizes = zones.df.groupBy("part").count()
    large_zones = ensure_measured(
        lookup(
            zones.df, zone_sizes.filter(f"count > {PIECES_PER_ZONE}"), "part", "semi"
        )
    )
    if not large_zones.rows:
        return zones
    edges = lookup(graph, large_zones.renamed("src", "zone"), "src", "inner")
    # Convert cross-zone edges to self-loops to preserve degrees without allowing cross-zone merges.
    subgraph = checkpoint(
        lookup(edges, large_zones.renamed("dst", "far_zone"), "dst")
        .selectExpr("src", "IF(zone = far_zone, dst, src) AS dst", "weight")
        .groupBy("src", "dst")
        .agg(expr("sum(weight) AS weight")),
        in_loop=True,
    )
    subzones = _merged_zones(subgraph, volume)
    subzone_stats = (
        contract_graph(subgraph, subzones)
        .groupBy(expr("src AS node"))
        .agg(
            expr(f"sum(weight) / {volume} AS share"),
            expr(f"sum(IF(src = dst, 0, weight)) / {volume} AS cut"),
        )
    )
    # Each subzone ID is a station ID from its parent zone, so joining on `node` finds the parent.
    zones_to_split = (
        lookup(subzone_stats, large_zones, "node")
        .groupBy("part")
        .agg(expr("pow(sum(share), 2) - sum(share * share) - sum(cut) AS gain"))
        .filter(f"gain > {MODULARITY_TOLERANCE}")
    )
    joined = lookup(
        lookup(zones.df, zones_to_split, "part"),
        subzones.renamed("node", "new_part"),
        "node",
    )
    part_expr = "IF(gain IS NULL, concat('=', part), concat('/', new_part)) AS part"
    return ensure_measured(joined.selectExpr("node", part_expr))


def _sweep_until_converged(graph: DataFrame, zones: Measured, volume: int) -> Measured:
    """Sweep over all stations until no single-station move improves modularity."""
    degrees, edges = _degrees_and_links(graph)
    nodes = lookup(zones.df, degrees.renamed("node", "degree"), "node")
    best = _evaluate_zoning(
        edges,
        ensure_measured(nodes.selectExpr("node", "degree", "part AS zone")),
        volume,
    )
    stalled_sweeps = 0
    for sweep in count():
        if best.promise <= MODULARITY_TOLERANCE:
            break
        # Fall back to moving only the highest-gain station, which helps if any single move does.
        share = 0.7**stalled_sweeps if stalled_sweeps <= _MAX_STALLED_SWEEPS else 0
        candidate = _evaluate_zoning(edges, _move_nodes(best, sweep, share), volume)
        if candidate.modularity > best.modularity + MODULARITY_TOLERANCE:
            best, stalled_sweeps = candidate, 0
        elif share:
            stalled_sweeps += 1
        else:
            break
    return checkpoint_with_metrics(
        best.nodes.df.selectExpr("node", "zone AS part"), in_loop=True
    )[0]


def _degrees_and_links(graph: DataFrame) -> tuple[Measured, KeyedRows]:
    degrees = ensure_measured(graph.groupBy("src").agg(expr("sum(weight) AS degree")))
    return degrees, KeyedRows(checkpoint(lookup(graph, degrees, "src")), "dst")


def _find_improved_zones(graph: DataFrame, volume: int) -> Measured | None:
    """Return a `node` to `part` mapping that improves on singleton zones, or None if not found."""
    degrees, edges = _degrees_and_links(graph)
    # Each row now contains the node ID twice, so double the size estimate.
    nodes = degrees.df.selectExpr("src AS node", "degree", "src AS zone")
    initial = best = _evaluate_zoning(
        edges, Measured(nodes, degrees.rows, 2 * degrees.size_bytes), volume
    )
    stalled_sweeps = 0
    for sweep in count():
        if stalled_sweeps > _MAX_STALLED_SWEEPS or best.promise <= max(
            _MIN_SWEEP_GAIN * best.modularity, MODULARITY_TOLERANCE
        ):
            break
        candidate = _evaluate_zoning(
            edges, _move_nodes(best, sweep, share=0.7**stalled_sweeps), volume
        )
        if candidate.modularity > best.modularity + MODULARITY_TOLERANCE:
            best, stalled_sweeps = candidate, 0
        else:
            stalled_sweeps += 1
    if best is initial:
        return None
    return best.nodes.bounding(best.nodes.df.selectExpr("node", "zone AS part"))


def _move_nodes(zoning: _ZoningState, seed: int, share: float) -> Measured:
    """Move a sampled fraction (`share`) of the nodes to their best zones.

    Sampled nodes move only to zones with a lower seeded hash, which prevents swaps. The node with
    the largest gain always moves, so a sweep is never a no-op.
    """
    has_lower_hash = f"xxhash64({seed}, best_zone) < xxhash64({seed}, zone)"
    is_sampled = f"pmod(hash({seed}, node), 1000) < {round(share * 1000)}"
    should_move = (
        f"node = {literal(zoning.keenest)} OR ({has_lower_hash} AND {is_sampled})"
    )
    zone_expr = f"IF({should_move}, best_zone, zone) AS zone"
    return zoning.nodes.bounding(
        zoning.nodes.df.selectExpr("node", "degree", zone_expr)
    )


def _evaluate_zoning(edges: KeyedRows, nodes: Measured, volume: int) -> _ZoningState:
    """Compute a zoning's modularity and each node's best move in a single pass."""
    neighbours = running_totals(nodes, ["zone"], ["node"], ["degree"]).selectExpr(
        "node AS dst", "zone", "degree_total AS zone_degree"
    )
    node_zone_weights = (
        edges.lookup(nodes.bounding(neighbours), "inner")
        .groupBy(expr("src AS node"), "degree", "zone", "zone_degree")
        .agg(
            expr("any(src = dst) AS is_home"),
            expr("sum(IF(src = dst, 0, weight)) AS to_others"),
            expr("sum(IF(src = dst, weight, 0)) AS to_itself"),
        )
    )
    # Edge weight between a node and the rest of a zone, minus the null model's expected weight.
    excess_weight = (
        f"to_others - degree / {volume} * (zone_degree - IF(is_home, degree, 0))"
    )
    best_moves = (
        node_zone_weights.withColumn("fit", expr(excess_weight))
        .groupBy("node", "degree")
        .agg(
            expr("max(struct(fit, is_home, zone)) AS best"),
            expr("max(zone) FILTER (WHERE is_home) AS zone"),
            expr("max(fit) FILTER (WHERE is_home) AS fit"),
            expr("sum(to_itself) AS to_itself"),
        )
        .selectExpr(
            "node",
            "degree",
            "zone",
            "best.zone AS best_zone",
            f"(fit + to_itself - degree / {volume} * degree) / {volume} AS modularity",
            f"2 * (best.fit - fit) / {volume} AS promise",
        )
    )
    scored_nodes, metrics = checkpoint_with_metrics(
        best_moves,
        modularity="sum(modularity)",
        promise="sum(promise)",
        keenest="max_by(node, struct(promise, node))",
    )
    return _ZoningState(scored_nodes, **metrics)
