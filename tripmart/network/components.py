"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tripmart.network.graph import (
    contract_graph,
    apply_merges,
    label_station_clusters,
    to_undirected,
)
from tripmart.operators.checkpoints import (
    checkpoint,
    checkpoint_with_metrics,
    ensure_measured,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-isolated `node` in the (`src`, `dst`) edges to a component representative (`part`).

    Each iteration merges every node into the lowest-hash node among itself and its neighbours.
    This removes a constant fraction of the nodes regardless of topology, so even a long chain
    takes only O(log n) iterations, each on a smaller graph.
    """
    graph = to_undirected(edges.withColumn("weight", lit(1)))
    merges = []
    while (
        remaining := checkpoint_with_metrics(graph.filter("src != dst"), in_loop=True)[
            0
        ]
    ).rows:
        seed = len(merges)
        src_key, dst_key = (
            f"struct(xxhash64({seed}, {endpoint}) AS draw, {endpoint} AS id)"
            for endpoint in ("src", "dst")
        )
        representative = expr(f"min(least({src_key}, {dst_key})).id AS part")
        merges.append(
            ensure_measured(
                remaining.df.groupBy(expr("src AS node")).agg(representative)
            )
        )
        graph = contract_graph(remaining.df, merges[-1])
    if not merges:
        return remaining.df.selectExpr("src AS node", "dst AS part")
    return apply_merges(merges[0].df, merges[1:])


def station_components(edges: DataFrame) -> DataFrame:
    """Return the `component_id` and `component_size` for each station in `flow_edges`."""
    edges = checkpoint(edges)
    return label_station_clusters(
        edges, [ensure_measured(connected_components(edges))], "component"
    )
