"""Named network queries. Each takes a Spark session and a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.dataset import Dataset
from tripmart.network import communities, components, pagerank, paths, rebalancing
from tripmart.network.graph import flow_edges


def station_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station PageRank scores, which show where the observed flows tend to take bikes."""
    return pagerank.station_pagerank(flow_edges(Dataset(spark, data_dir).fact))


def station_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into connected components, with no trips between components."""
    return components.station_components(flow_edges(Dataset(spark, data_dir).fact))


def station_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into service zones so that most trips start and end in the same zone."""
    return communities.station_communities(flow_edges(Dataset(spark, data_dir).fact))


def travel_time_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest travel time from the busiest station to each reachable station."""
    return paths.travel_time_from_hub(Dataset(spark, data_dir).fact)


def rebalancing_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bike transfers that offset each day's net flows with near-minimal total distance."""
    dataset = Dataset(spark, data_dir)
    return rebalancing.rebalancing_moves(dataset.fact, dataset.station_positions)
