"""Building blocks of the data quality checks, exposed as named queries for debugging failures.

Each takes a Spark session and a directory of input tables.
"""

from pyspark.sql import DataFrame, SparkSession

from tripmart.dataset import Dataset
from tripmart.operators import joins, series
from tripmart.quality import checks
from tripmart.sources.landing import to_landing_rows


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct trip dates."""
    return joins.distinct_keys(Dataset(spark, data_dir).fact, ["trip_date"])


def missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days in the date spine that have no trips."""
    trips_df = Dataset(spark, data_dir).fact.withColumnRenamed("trip_date", "date_day")
    return joins.missing_keys(
        series.date_spine(trips_df, "date_day"), trips_df, ["date_day"]
    )


def date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trip dates that are followed by a gap or appear on multiple trips."""
    return series.date_gaps(Dataset(spark, data_dir).fact, "trip_date")


def control_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum all trip durations as a control total for validating a copy of the fact table."""
    return checks.control_total(
        Dataset(spark, data_dir).fact, "total_seconds", "duration_seconds"
    )


def compare_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the difference between the landed and published row counts."""
    data = Dataset(spark, data_dir)
    return checks.compare_totals(
        checks.control_total(data.landed, "landed_rows"),
        checks.control_total(data.published, "published_rows"),
    )


def stack_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the duplicate ride ids found in the original files and in the reissues."""
    data = Dataset(spark, data_dir)
    return checks.stack_violations(
        {
            "repeated in the first files": checks.check_unique(data.landed, "ride_id"),
            "repeated in the reissues": checks.check_unique(
                to_landing_rows(data.reissued), "ride_id"
            ),
        }
    )
