"""Shortest travel times over the observed routes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, lit

from tripmart.models.trips import KNOWN_END, KNOWN_START, STATION_KEYS
from tripmart.operators.checkpoints import (
    checkpoint,
    checkpoint_with_metrics,
    ensure_measured,
)
from tripmart.operators.joins import KeyedRows
from tripmart.operators.ordered import exact_quantiles

_LEGS_PER_CHECKPOINT = 4


def median_duration_edges(fact: DataFrame) -> DataFrame:
    """Build edges (`src`, `dst`) between distinct stations, with median valid duration as `cost`."""
    valid_trips = fact.filter(
        f"is_valid_duration AND NOT is_round_trip AND {KNOWN_START} AND {KNOWN_END}"
    )
    medians = exact_quantiles(
        valid_trips, list(STATION_KEYS), "duration_seconds", {"cost": 0.5}
    )
    return medians.selectExpr(
        "start_station_key AS src", "end_station_key AS dst", "cost"
    )


def shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Find the minimum `travel_seconds` from any `src` in `origins`, breaking ties by fewest `legs`.

    Uses Bellman-Ford, relaxing only the outgoing edges of stations that improved in the previous
    iteration, until no station improves.
    """
    edges = checkpoint(edges)
    stations = ensure_measured(
        edges.selectExpr("dst AS src").unionByName(origins).distinct()
    )
    # Zero-cost self-loops keep each station's current best path among the candidates.
    self_loops = stations.df.selectExpr("src", "src AS dst", "0D AS cost")
    edges_by_src = KeyedRows(edges.unionByName(self_loops), "src")
    distances = origins.selectExpr(
        "src", "0D AS seconds", "0L AS legs", "true AS improved"
    )
    candidate_fields = "seconds + cost AS seconds, legs + int(src != dst) AS legs, src != dst AS improved"
    while True:
        for _ in range(_LEGS_PER_CHECKPOINT):
            distances = (
                edges_by_src.lookup(stations.bounding(distances), "inner")
                .filter("improved OR src = dst")
                .groupBy("dst")
                .agg(expr(f"min(struct({candidate_fields})) AS offer"))
                .selectExpr("dst AS src", "offer.*")
            )
        checkpointed, metrics = checkpoint_with_metrics(
            distances, improved="count_if(improved)"
        )
        distances = checkpointed.df
        if not metrics["improved"]:
            return distances.selectExpr(
                "src AS station_id", "seconds AS travel_seconds", "legs"
            )


def travel_time_from_hub(fact: DataFrame) -> DataFrame:
    """Find the shortest time from the station with the most departures to each reachable station."""
    departures = (
        fact.filter(KNOWN_START).groupBy(expr("start_station_key AS src")).count()
    )
    hub, metrics = checkpoint_with_metrics(
        departures.orderBy(desc("count"), "src").limit(1).drop("count"),
        hub_id="min(src)",
    )
    hub_id = lit(metrics["hub_id"]).cast("string").alias("hub_id")
    return shortest_paths(median_duration_edges(fact), hub.df).select(
        "station_id", hub_id, "travel_seconds", "legs"
    )
