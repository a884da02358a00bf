"""Named streaming queries. Each takes a Spark session and a directory of input tables.

Each job processes all available files, stops, and returns its output table.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import percentile_approx, unix_timestamp

from tripmart.dataset import Dataset
from tripmart.sources.files import export_files
from tripmart.sources.folders import Folder, create_work_folder
from tripmart.sources.landing import open_landing_zone
from tripmart.streaming import archives, trips
from tripmart.streaming.jobs import StreamJob, read_trip_stream

# Limits how much input must be reprocessed after an interruption.
_MAX_BATCH_BYTES = 512 << 30


def ingest_new_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest newly published archives, quarantine invalid ones, and return the landing table.

    The archives reach the inbox in two deliveries, between which the job stops and is restarted.
    """
    dataset = Dataset(spark, data_dir)
    inbox = create_work_folder(spark, "inbox")
    landing = open_landing_zone(spark, dataset.output("landing"))
    job = archives.ingest_new_months(inbox, landing, dataset.output("stream"))
    archives_df = dataset.table("trip_archives")
    published_at = unix_timestamp("published_at")
    (median_time,) = archives_df.agg(percentile_approx(published_at, 0.5)).first()
    for delivery_filter in (published_at <= median_time, published_at > median_time):
        export_files(
            archives_df.filter(delivery_filter), "archive_name", "content", inbox
        )
        job.catch_up()
    return job.read()


def stream_fct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming trips to the trip fact table."""
    return _run_stream_job(spark, data_dir, trips.stream_fct_trips)


def stream_daily_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily station flows as trips arrive."""
    return _run_stream_job(spark, data_dir, trips.stream_daily_station)


def stream_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trips into the landing zone, deduplicating redelivered records."""
    return _run_stream_job(spark, data_dir, trips.stream_distinct_trips)


def stream_station_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures per station over a one-hour sliding window."""
    return _run_stream_job(spark, data_dir, trips.stream_station_demand)


def stream_defect_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep running counts of out-of-month rows, defects and duplicate ride IDs per monthly file."""
    return _run_stream_job(spark, data_dir, trips.stream_defect_monitor)


def stream_station_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a registry of each station's latest name and first and last seen times."""
    return _run_stream_job(spark, data_dir, trips.stream_station_registry)


def _run_stream_job(
    spark: SparkSession, data_dir: str, build_job: Callable[[DataFrame, str], StreamJob]
) -> DataFrame:
    source_path = f"{data_dir}/raw_trips.parquet"
    if not Folder(spark, source_path).exists():
        # Spark can stream a single file only if its path is a glob pattern.
        source_path = f"{data_dir}/{{raw_trips}}.parquet"
    raw_trips = read_trip_stream(
        spark, source_path, maxBytesPerTrigger=_MAX_BATCH_BYTES
    )
    job = build_job(raw_trips, create_work_folder(spark, "stream"))
    job.catch_up()
    return job.read()
