"""Named queries on source files and the landing zone. Each takes a session and a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tripmart.dataset import Dataset
from tripmart.functions.text import without_carriage_return
from tripmart.sources import archives, csv_files, landing
from tripmart.sources.tables import MonthlyTable, Warehouse


def csv_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source CSV files into one typed DataFrame, keeping station IDs as strings."""
    return csv_files.read_valid_records(spark, Dataset(spark, data_dir).csv_folder)


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the CSV lines that would fail ingestion, with their location and reason."""
    dataset = Dataset(spark, data_dir)
    rejected = csv_files.read_rejected_lines(spark, dataset.csv_folder)
    return Warehouse(spark, dataset.output("quarantine")).replace(
        "csv_quarantine", rejected
    )


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, extra and reordered columns in the header of each source CSV file."""
    first_line = expr(
        r"regexp_replace(substring_index(content, '\n', 1), '^\uFEFF', '')"
    )
    files = (
        Dataset(spark, data_dir).table("trip_csv_files").withColumn("line", first_line)
    )
    headers = files.select("file_path", without_carriage_return("line").alias("header"))
    return csv_files.detect_header_drift(headers)


def archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each archive is readable, with its CSV member, byte and record counts."""
    files = archives.list_archives(spark, Dataset(spark, data_dir).archive_folder)
    return archives.archive_audit(files)


def zip_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all archive records, including out-of-month ones, plus one row per read error."""
    files = archives.list_archives(spark, Dataset(spark, data_dir).archive_folder)
    return archives.zip_csv_scan(files).drop("extra_columns")


def month_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published trips that start in their file's month."""
    return landing.filter_to_file_month(Dataset(spark, data_dir).published)


def partition_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `month_trim` rows with their `partition_month`."""
    return landing.add_partition_month(month_trim(spark, data_dir))


def land_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each reissued file into its monthly partition and read those partitions back."""
    dataset = Dataset(spark, data_dir)
    landing_zone = landing.open_landing_zone(spark, dataset.output("landing"))
    landing.land_months(dataset.reissued, landing_zone)
    return landing_zone.read()


def landing_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every published month and read the whole landing zone back."""
    return _land_all_months(spark, data_dir).read()


def partition_scan(
    spark: SparkSession, data_dir: str, month: str = "2024-02"
) -> DataFrame:
    """Load every published month and read one partition back without scanning the others."""
    return landing.read_partition(_land_all_months(spark, data_dir), month)


def partition_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every published month and list each partition's path, size and row count."""
    return landing.build_partition_manifest(_land_all_months(spark, data_dir))


def _land_all_months(spark: SparkSession, data_dir: str) -> MonthlyTable:
    dataset = Dataset(spark, data_dir)
    landing_zone = landing.open_landing_zone(spark, dataset.output("landing"))
    landing.land_months(dataset.published, landing_zone)
    return landing_zone
