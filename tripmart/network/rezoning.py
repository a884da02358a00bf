"""Re-optimize neighbouring zones jointly, which can split zones as well as merge them.

Modularity is a sum over zones, so any set of whole zones can be optimized independently. Spark
groups neighbouring zones into blocks of bounded size, and a task runs a Kernighan-Lin (1970) local
search on each block: sequences of moves that may temporarily lower modularity, with random restarts.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, least, lit, xxhash64

from tripmart.network.graph import contract_graph, apply_merges
from tripmart.operators.checkpoints import (
    Measured,
    checkpoint,
    checkpoint_with_metrics,
    ensure_measured,
)
from tripmart.operators.joins import lookup
from tripmart.operators.ordered import add_row_number, running_totals
from tripmart.session import task_count

# Modularity differences below this are treated as floating-point error.
MODULARITY_TOLERANCE = 1e-12
# Maximum pieces per zone in one pass. Each station is its own piece; any excess joins the last one.
PIECES_PER_ZONE = 200
_NUM_RESTARTS = 20


def rezone(graph: DataFrame, zones: Measured, volume: int, seed: int) -> Measured:
    """Assign each `node` of an undirected graph a `part`, with modularity no lower than in `zones`."""
    pieces = _split_into_pieces(graph, zones, seed)
    node_to_piece = pieces.bounding(pieces.df.selectExpr("node", "piece AS part"))
    edges = checkpoint(contract_graph(graph, node_to_piece))
    blocks = pieces.df.selectExpr("piece AS src", "part", "block").distinct()
    src_attrs = ensure_measured(
        edges.groupBy("src").agg(expr("sum(weight) AS degree")).join(blocks, "src")
    )
    dst_blocks = src_attrs.bounding(src_attrs.df.selectExpr("src AS dst", "block"))
    piece_to_zone = (
        lookup(lookup(edges, src_attrs, "src"), dst_blocks, ["dst", "block"], "semi")
        .repartition(task_count(graph.sparkSession), "block")
        .groupBy("block")
        .applyInArrow(
            lambda block: _search_block(block, volume, seed), "node string, part string"
        )
    )
    return checkpoint_with_metrics(
        apply_merges(node_to_piece.df, [ensure_measured(piece_to_zone)]), in_loop=True
    )[0]


def optimize_zones(
    modularity_matrix: np.ndarray, adjacency: np.ndarray, zones: np.ndarray, seed: int
) -> np.ndarray:
    """Improve a zone assignment, given each node pair's modularity contribution when in one zone.

    Each restart moves a random node and a random subset of its neighbours into a new zone.
    """
    rng = np.random.default_rng(seed)
    pair_scores = modularity_matrix - np.diag(modularity_matrix.diagonal())
    best_zones, best_score = _refine_kernighan_lin(pair_scores, adjacency, zones)
    for node in rng.integers(len(zones), size=_NUM_RESTARTS):
        move_mask = (adjacency[node] > 0) & (rng.random(len(zones)) < 0.5)
        move_mask[node] = True
        candidate, score = _refine_kernighan_lin(
            pair_scores, adjacency, np.where(move_mask, -1, best_zones)
        )
        if score > best_score + MODULARITY_TOLERANCE:
            best_zones, best_score = candidate, score
    return best_zones


def _split_into_pieces(graph: DataFrame, zones: Measured, seed: int) -> Measured:
    """Assign each `node` a `piece` (nodes that move as a unit) and the `block` of its zone."""
    ranked = add_row_number(
        zones.df, ["part"], [xxhash64(lit(seed), "node"), "node"], "place"
    )
    numbered = checkpoint(
        ranked.withColumn("place", least("place", lit(PIECES_PER_ZONE)))
    )
    # Zones that share their heaviest edge sort together. Weights are randomly perturbed each pass.
    edge_hash = f"xxhash64({seed}, least(src, dst), greatest(src, dst))"
    edge_score = f"struct(IF(src = dst, 0, weight) * (1000 + pmod({edge_hash}, 9000)), {edge_hash})"
    heaviest_edges = (
        contract_graph(graph, zones)
        .groupBy(expr("src AS part"))
        .agg(expr(f"max_by({edge_hash}, {edge_score}) AS pair"))
        .join(numbered.groupBy("part").agg(expr("max(place) AS pieces")), "part")
    )
    zone_offsets = running_totals(heaviest_edges, [], ["pair", "part"], ["pieces"])
    return ensure_measured(
        lookup(
            numbered, zone_offsets.select("part", "pieces_before"), "part"
        ).selectExpr(
            "node",
            "part",
            "string(pieces_before + place) AS piece",
            f"pieces_before DIV {PIECES_PER_ZONE} AS block",
        )
    )


def _search_block(edges: pa.Table, volume: int, seed: int) -> pa.Table:
    nodes = edges.filter(pc.equal(edges["src"], edges["dst"])).sort_by("src")
    node_ids = nodes["src"].combine_chunks()
    degree_shares = nodes["degree"].to_numpy() / volume
    adjacency = np.zeros((len(node_ids), len(node_ids)))
    edge_indices = tuple(
        pc.index_in(edges[endpoint], node_ids).to_numpy() for endpoint in ("src", "dst")
    )
    adjacency[edge_indices] = edges["weight"].to_numpy()
    initial_zones = (
        nodes["part"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    zones = optimize_zones(
        adjacency / volume - np.outer(degree_shares, degree_shares),
        adjacency,
        initial_zones,
        seed,
    )
    return pa.table(
        {"node": node_ids, "part": node_ids.take(np.unique(zones, True)[1][zones])}
    )


def _refine_kernighan_lin(
    pair_scores: np.ndarray, adjacency: np.ndarray, zones: np.ndarray
) -> tuple[np.ndarray, float]:
    """Run Kernighan-Lin passes until modularity stops improving; return the zones and their score.

    Each pass greedily moves every node at most once and keeps the best prefix of those moves. A
    node may only move to a neighbour's zone or an empty one, so no zone grows to span two
    connected components.
    """
    nodes, best_gain = np.arange(len(zones)), np.inf
    while best_gain > MODULARITY_TOLERANCE:
        zones = np.unique(zones, return_inverse=True)[1]
        membership = np.eye(zones.max() + 2)[zones]
        zone_scores = pair_scores @ membership
        zone_weights = adjacency @ membership
        zone_sizes = membership.sum(axis=0)
        candidate = zones.copy()
        unlocked = np.ones((len(nodes), 1), bool)
        total_gain = 0.0
        best_gain = 0.0
        while (
            allowed := unlocked
            & (membership == 0)
            & ((zone_weights > 0) | (zone_sizes == 0))
        ).any():
            gains = np.where(
                allowed, zone_scores - zone_scores[nodes, candidate][:, None], -np.inf
            )
            node, target = np.unravel_index(gains.argmax(), gains.shape)
            for zone, sign in ((candidate[node], -1), (target, 1)):
                zone_scores[:, zone] += sign * pair_scores[node]
                zone_weights[:, zone] += sign * adjacency[node]
                zone_sizes[zone] += sign
            candidate[node], unlocked[node], total_gain = (
                target,
                False,
                total_gain + gains[node, target],
            )
            if total_gain > best_gain + MODULARITY_TOLERANCE:
                zones, best_gain = candidate.copy(), total_gain
    return zones, pair_scores[zones[:, None] == zones].sum()
