"""Named data quality queries. Each takes a Spark session and a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.dataset import Dataset
from tripmart.models.calendar import dim_date
from tripmart.models.daily import agg_daily_station
from tripmart.models.staging import stg_trips
from tripmart.models.trips import STATION_KEYS, fct_trips
from tripmart.operators.checkpoints import ensure_measured
from tripmart.operators.joins import split_duplicate_candidates
from tripmart.operators.rows import union_all
from tripmart.plans.build import materialize
from tripmart.quality import checks, deliveries, monitoring, repair, suite
from tripmart.schemas import UNKNOWN
from tripmart.sources.tables import Warehouse, distinct_months


def run_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all models, even from invalid data, and return the results of the 39 checks."""
    data = Dataset(spark, data_dir)
    return suite.run_checks(
        materialize(data.landed, Warehouse(spark, data.output("marts")))
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ride ids in the landing table."""
    return checks.check_unique(Dataset(spark, data_dir).landed, "ride_id")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each null in a required staging column, along with the affected trip."""
    context_cols = ["ride_id", "partition_month", "started_at"]
    return checks.check_not_null(
        Dataset(spark, data_dir).staged, suite.REQUIRED_IN_STAGING, context_cols
    )


def check_not_null_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null coordinates on trip endpoints that have a known station."""
    staged_df = Dataset(spark, data_dir).staged
    return union_all(
        checks.check_not_null_where(
            staged_df.withColumnRenamed(f"{endpoint}_station_id", "station_id"),
            [f"{endpoint}_lat", f"{endpoint}_lng"],
            where=f"station_id != '{UNKNOWN}'",
            keep=["station_id", "ride_id", "started_at"],
        )
        for endpoint in ("start", "end")
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each value outside the accepted list in the models' categorical columns."""
    data = Dataset(spark, data_dir)
    tables = {
        "stg_trips": data.staged,
        "fct_trips": data.fact,
        "dim_station": data.station_labels,
        "dim_date": dim_date(data.fact),
    }
    results = {
        name: checks.check_accepted_values(df, suite.ACCEPTED_VALUES[name])
        for name, df in tables.items()
    }
    violations_df = checks.stack_violations(results, "table_name")
    return violations_df.select("table_name", "column_name", "bad_value", "n_records")


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose start or end station key is missing from the station dimension."""
    data = Dataset(spark, data_dir)
    station_ids = ensure_measured(data.station_labels.select("station_id"))
    context_cols = ["ride_id", "started_at"]
    orphans_df = checks.check_relationships(
        data.fact, list(STATION_KEYS), station_ids, context_cols
    )
    return orphans_df.withColumnRenamed("orphan", "station_key")


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trips with the same stations and timestamps, regardless of ride id."""
    key_cols = [*STATION_KEYS, "started_at", "ended_at"]
    _, candidates_df = split_duplicate_candidates(
        Dataset(spark, data_dir).fact, key_cols
    )
    id_count_sql = "count(DISTINCT ride_id)"
    return checks.check_unique_combination(
        candidates_df, key_cols, distinct_ride_ids=id_count_sql
    )


def check_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the pre-reissue fact table's row count with the post-reissue landing table's."""
    data = Dataset(spark, data_dir)
    return checks.check_row_reconciliation(data.refreshed, data.fact)


def check_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the pre-reissue daily aggregate's totals with the post-reissue fact table."""
    data = Dataset(spark, data_dir)
    stale_daily_df = agg_daily_station(data.fact, data.station_labels)
    return checks.check_total_reconciliation(
        stale_daily_df, fct_trips(stg_trips(data.refreshed))
    )


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each monthly file's rows that land, start before or after the month, or lack a start."""
    return deliveries.ingest_audit(Dataset(spark, data_dir).published)


def lost_stray_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rides that are permanently dropped by the out-of-month filter."""
    return deliveries.find_lost_out_of_month_rides(Dataset(spark, data_dir).published)


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank, padded and distinct values per monthly file and column."""
    return deliveries.source_column_profile(Dataset(spark, data_dir).published)


def reissue_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rides added, removed or changed in each reissued month."""
    data = Dataset(spark, data_dir)
    months = distinct_months(data.reissued, "file_month")
    return deliveries.reissue_diff(data.published, data.reissued, months)


def defect_rates_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly rate of each defect flag."""
    return monitoring.defect_rates_monthly(Dataset(spark, data_dir).staged)


def daily_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily trip counts with the previous four weeks to detect outages or bad loads."""
    return monitoring.daily_volume_alerts(Dataset(spark, data_dir).fact)


def station_date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each station's activity, which suggest outages or missing data."""
    return monitoring.station_date_gaps(Dataset(spark, data_dir).fact)


def station_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station ids with several names, and names with several ids."""
    return monitoring.station_name_collisions(Dataset(spark, data_dir).observations)


def station_coordinate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the distances between reported bike positions and each station."""
    data = Dataset(spark, data_dir)
    return monitoring.station_coordinate_drift(
        data.observations, data.station_positions
    )


def quarantine_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted and quarantined trips to separate tables and return the quarantined ones."""
    data = Dataset(spark, data_dir)
    quarantined_df = repair.quarantine_trips(
        data.staged, Warehouse(spark, data.output("split"))
    )
    return quarantined_df.select(
        "ride_id", "partition_month", "started_at", "ended_at", "reason"
    )


def dedupe_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the landed trips by ride id."""
    return repair.dedupe_rides(Dataset(spark, data_dir).landed)


def snap_missing_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest station for each trip endpoint that has coordinates but no station id."""
    data = Dataset(spark, data_dir)
    return repair.snap_missing_stations(data.staged, data.station_positions)
