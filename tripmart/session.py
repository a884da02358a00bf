"""Spark session helpers and the size thresholds read from the session config."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Each threshold selects between two exact query plans and can be overridden in the session config.
BROADCAST_BYTES = "spark.tripmart.broadcastBytes"
GROUP_ROWS = "spark.tripmart.groupRows"
ARCHIVE_BYTES = "spark.tripmart.archiveBytes"
_DEFAULT_LIMITS = {
    BROADCAST_BYTES: 32 << 20,
    GROUP_ROWS: 1_000_000,
    ARCHIVE_BYTES: 512 << 20,
}

_RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A task can write this many monthly partitions without sorting, and rarely needs more.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # These reduce planning time for jobs with many small steps.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No session adds its own artifacts, so all can share one class loader and its compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings. Any other session also works."""
    builder = SparkSession.builder.appName("tripmart")
    return builder.config(
        map={**_RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def limit(spark: SparkSession, config_key: str) -> int:
    """Read one of the size thresholds above from the session config, or use its default."""
    return int(spark.conf.get(config_key, str(_DEFAULT_LIMITS[config_key])))


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for CPU-bound work on small inputs."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def split_bytes(spark: SparkSession) -> int:
    """The most bytes of a file that one task should read: `spark.sql.files.maxPartitionBytes`."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def run_concurrently(spark: SparkSession, job: Callable, items: Iterable) -> list:
    """Return `job(item)` for each item, run concurrently so small jobs do not leave cores idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def collect_all(*dfs: DataFrame) -> list[list[Row]]:
    """Collect several small, independent DataFrames concurrently."""
    return run_concurrently(dfs[0].sparkSession, lambda df: df.collect(), dfs)


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Create a DataFrame of run metadata (e.g. months, check results) without a Python worker."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
