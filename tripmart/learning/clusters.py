"""Cluster stations by their hourly departure profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, expr, lit

from tripmart.models.trips import KNOWN_START
from tripmart.operators.checkpoints import checkpoint, ensure_measured
from tripmart.session import run_concurrently

_STATIONS_PER_TASK = 50_000


def hourly_profiles(fact: DataFrame, min_departures: int) -> DataFrame:
    """Return `departures` and `profile` (24 hourly shares) for stations meeting `min_departures`."""
    shares = ", ".join(
        f"coalesce(by_hour[{hour}], 0) / departures" for hour in range(24)
    )
    return (
        fact.filter(KNOWN_START)
        .groupBy(expr("start_station_key AS station_key"), "start_hour")
        .count()
        .groupBy("station_key")
        .agg(
            expr("sum(count) AS departures"),
            expr(
                "map_from_entries(collect_list(struct(start_hour, count))) AS by_hour"
            ),
        )
        .filter(f"departures >= {min_departures}")
        .selectExpr("station_key", "departures", f"array({shares}) AS profile")
    )


def station_usage_clusters(
    fact: DataFrame, k: int = 3, min_departures: int = 20, num_runs: int = 6
) -> DataFrame:
    """Assign each station a `cluster`, numbered from 0 by each cluster's minimum station key.

    k-means can converge to a poor local optimum, so the best of `num_runs` seeded runs is used.
    """
    profiles = ensure_measured(hourly_profiles(fact, min_departures))
    if not profiles.rows:
        return profiles.df.selectExpr("station_key", "departures", "0 AS cluster")
    # Initialization samples per partition, so reproducibility needs fixed partitioning and order.
    stations = checkpoint(
        profiles.df.repartition(profiles.rows // _STATIONS_PER_TASK + 1, "station_key")
        .sortWithinPartitions("station_key")
        .withColumn("features", array_to_vector("profile"))
    )
    # The default solver fails if there are fewer distinct profiles than clusters.
    estimators = [KMeans(k=k, seed=seed, solver="row") for seed in range(num_runs)]
    models = run_concurrently(
        fact.sparkSession, lambda kmeans: kmeans.fit(stations), estimators
    )
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 9))
    predictions = best_model.transform(stations)
    min_keys = predictions.groupBy("prediction").agg(F.min("station_key")).collect()
    sorted_labels = lit(
        [label for label, _ in sorted(min_keys, key=lambda row: row[1])]
    )
    cluster = (array_position(sorted_labels, col("prediction")) - 1).cast("int")
    return predictions.select("station_key", "departures", cluster.alias("cluster"))
