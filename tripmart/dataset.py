"""Access to the input tables and derived models used by the named queries."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tripmart.models import staging, stations, trips
from tripmart.schemas import INPUT_TABLES
from tripmart.sources.archives import export_archives
from tripmart.sources.files import export_files
from tripmart.sources.folders import create_work_folder
from tripmart.sources.landing import to_landing_rows, apply_reissued_files


class Dataset:
    """The tables in `schemas.INPUT_TABLES`, each stored as `<data_dir>/<name>.parquet`."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        """Read an input table with its declared schema."""
        return self.spark.read.schema(INPUT_TABLES[name]).parquet(
            f"{self.data_dir}/{name}.parquet"
        )

    def output(self, name: str) -> str:
        """Return a job output path inside a work folder created for this instance."""
        return f"{self._work_folder}/{name}"

    @cached_property
    def _work_folder(self) -> str:
        return create_work_folder(self.spark, "job")

    @cached_property
    def archive_folder(self) -> str:
        """Path to a folder containing `trip_archives` exported as zip files."""
        folder = create_work_folder(self.spark, "archives")
        export_archives(self.table("trip_archives"), folder)
        return folder

    @cached_property
    def csv_folder(self) -> str:
        """Path to a folder containing `trip_csv_files` exported as CSV files."""
        folder = create_work_folder(self.spark, "csv")
        export_files(self.table("trip_csv_files"), "file_path", "content", folder)
        return folder

    @cached_property
    def published(self) -> DataFrame:
        """Raw trips from the original monthly files, including out-of-month rows."""
        return self.table("raw_trips")

    @cached_property
    def reissued(self) -> DataFrame:
        """Trips from reissued files, each of which supersedes a month."""
        return self.table("reissued_trips")

    @cached_property
    def landed(self) -> DataFrame:
        return to_landing_rows(self.published)

    @cached_property
    def refreshed(self) -> DataFrame:
        """Landed trips with the reissued files applied."""
        return apply_reissued_files(self.published, self.reissued)

    @cached_property
    def staged(self) -> DataFrame:
        return staging.stg_trips(self.landed)

    @cached_property
    def fact(self) -> DataFrame:
        return trips.fct_trips(self.staged)

    @cached_property
    def observations(self) -> DataFrame:
        return stations.int_station_observations(self.staged)

    @cached_property
    def stations(self) -> DataFrame:
        return stations.dim_station(self.observations)

    @cached_property
    def station_labels(self) -> DataFrame:
        return stations.station_labels(self.observations)

    @cached_property
    def station_positions(self) -> DataFrame:
        return stations.station_positions(self.observations)
