"""Flow graph construction and transformations shared by the network jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripmart.models.trips import STATION_KEYS
from tripmart.operators.checkpoints import Measured, checkpoint
from tripmart.operators.joins import lookup
from tripmart.operators.rows import stack
from tripmart.schemas import UNKNOWN


def flow_edges(fact: DataFrame) -> DataFrame:
    """Build directed edges (`src`, `dst`) between known stations, with trip count as `weight`.

    Every station also gets a zero-weight self-loop. This keeps isolated stations in the graph
    and propagates a station's own state through the same join as its neighbours' state.
    """
    route_counts = fact.groupBy(*STATION_KEYS).count().toDF("a", "b", "trips")
    edges = stack(
        route_counts,
        [],
        src=["a", "a", "b"],
        dst=["b", "a", "b"],
        weight=["trips", "0", "0"],
    )
    return (
        edges.filter(f"src != '{UNKNOWN}' AND dst != '{UNKNOWN}'")
        .groupBy("src", "dst")
        .agg(expr("IF(src = dst, 0, sum(weight)) AS weight"))
    )


def to_undirected(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, with the weights of both directions summed."""
    bidirectional = stack(edges, ["weight"], src=["src", "dst"], dst=["dst", "src"])
    return bidirectional.groupBy("src", "dst").agg(expr("sum(weight) AS weight"))


def contract_graph(edges: DataFrame, assignments: Measured) -> DataFrame:
    """Replace each `node` with its `part` from `assignments` and sum parallel edge weights."""
    for endpoint in ("src", "dst"):
        edges = lookup(
            edges, assignments.renamed(endpoint, f"{endpoint}_part"), endpoint
        )
    grouped = edges.groupBy(expr("src_part AS src"), expr("dst_part AS dst"))
    return grouped.agg(expr("sum(weight) AS weight"))


def apply_merges(assignments: DataFrame, merges: list[Measured]) -> DataFrame:
    """Resolve the final `part` of each `node` by applying the merges in order."""
    for merge in merges:
        assignments = lookup(
            assignments, merge.renamed("part", "merged"), "part"
        ).selectExpr("node", "coalesce(merged, part) AS part")
    return assignments


def label_station_clusters(
    edges: DataFrame, merges: list[Measured], prefix: str
) -> DataFrame:
    """Label each station with its final cluster after applying the merges in order.

    Returns `station_id`, `<prefix>_id` (the cluster's lowest station ID) and `<prefix>_size`.
    """
    singletons = edges.filter("src = dst").selectExpr("src AS node", "src AS part")
    stations = checkpoint(apply_merges(singletons, merges).toDF("station_id", "part"))
    cluster_labels = stations.groupBy("part").agg(
        expr(f"min(station_id) AS {prefix}_id"), expr(f"count(*) AS {prefix}_size")
    )
    return lookup(stations, cluster_labels, "part").drop("part")
