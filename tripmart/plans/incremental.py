"""Incrementally update stored marts without rebuilding their history.

Every job publishes its changes atomically and is safe to rerun after an interruption.
"""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct

from tripmart.functions.dates import month_key, parse_month
from tripmart.functions.sql import first_match, sum_columns
from tripmart.models.daily import agg_daily_station, enrich_station, label_flows
from tripmart.models.staging import stg_trips
from tripmart.models.stations import (
    int_station_observations,
    labels_from_name_counts,
    count_station_names,
    deduplicate_unknown_key,
)
from tripmart.models.trips import fct_trips
from tripmart.operators.checkpoints import (
    checkpoint,
    checkpoint_with_metrics,
    ensure_measured,
)
from tripmart.operators.joins import distinct_keys, lookup
from tripmart.quality.checks import (
    ReconciliationError,
    check_row_reconciliation,
    check_total_reconciliation,
)
from tripmart.sources.tables import MonthlyTable, Warehouse, distinct_months

log = logging.getLogger(__name__)


def open_monthly_mart(template_df: DataFrame, root: str) -> MonthlyTable:
    """Open a table with the schema of `template_df`, partitioned by the month of `trip_date`."""
    return MonthlyTable.like(template_df, root, month_key("trip_date"))


def refresh_fact(fact: MonthlyTable, landed: DataFrame, months: Iterable[str]) -> None:
    """Rebuild the given fact table months; publish only if the table reconciles with `landed`."""
    months = [parse_month(month) for month in months]
    changes = fact.stage(fct_trips(_staged_months(landed, months)), months)
    staged_version = fact.current().replacing(changes)
    if mismatch := check_row_reconciliation(
        landed, fact.read(version=staged_version)
    ).first():
        raise ReconciliationError(
            f"other months than {months} are out of date: {mismatch}"
        )
    fact.publish(changes)


def upsert_fact(fact: MonthlyTable, batch: DataFrame) -> None:
    """Upsert the batch into the fact table using a null-safe match on `ride_id`.

    A correction may move a ride to another month, so ids are looked up across all months. Only
    partitions that gain or lose a row are rewritten.
    """
    batch_ids = ensure_measured(distinct_keys(batch, ["ride_id"]))
    superseded = lookup(
        fact.read().select("ride_id", "trip_date"), batch_ids, "ride_id", "semi"
    )
    months = fact.months_of(
        superseded.unionByName(batch.select("ride_id", "trip_date"))
    )
    unchanged = lookup(fact.read(months), batch_ids, "ride_id", "anti")
    fact.replace(unchanged.unionByName(batch), months)


def merge_dim_station(warehouse: Warehouse, source_df: DataFrame) -> DataFrame:
    """Sync the stored `dim_station` to `source_df` and return each station with its `change`."""
    join_keys = ["station_id", "station_group"]
    attributes = [column for column in source_df.columns if column not in join_keys]
    old = warehouse.read("dim_station").select(
        *join_keys, struct(*attributes).alias("old")
    )
    new = source_df.select(*join_keys, struct(*attributes).alias("new"))
    change_type = first_match(
        {
            "inserted": "old IS NULL",
            "deleted": "new IS NULL",
            "unchanged": "old <=> new",
            "updated": "true",
        }
    )
    changes, metrics = checkpoint_with_metrics(
        old.join(new, join_keys, "full")
        .withColumns({"change": change_type, "latest": coalesce("new", "old")})
        .select("station_id", "latest.*", "station_group", "change"),
        changed="count_if(change != 'unchanged')",
    )
    if metrics["changed"]:
        warehouse.replace(
            "dim_station", changes.df.filter("change != 'deleted'").drop("change")
        )
    return changes.df


def store_daily_station(landed: DataFrame, root: str) -> MonthlyTable:
    """Build the daily aggregate under a new `root`, ready for `refresh_daily_station`."""
    staged = stg_trips(landed)
    flows = agg_daily_station(
        fct_trips(staged), _refresh_station_labels(root, staged, months=[])
    )
    daily = open_monthly_mart(flows, root)
    daily.replace(daily.clustered(flows))
    return daily


def refresh_daily_station(
    daily: MonthlyTable, landed: DataFrame, months: Iterable[str]
) -> int:
    """Recompute the given months of the daily aggregate and refresh all station labels.

    Other months are never recomputed, and are rewritten only if one of their labels changed.
    Returns stored departures minus landed trips, which is 0 when the totals reconcile.
    """
    months = [parse_month(month) for month in months]
    staged = _staged_months(landed, months)
    labels = checkpoint(_refresh_station_labels(daily.root, staged, months))
    other_months = [month for month in daily.current().folders if month not in months]
    stale_months = _find_stale_label_months(daily.read(other_months), labels)
    recomputed = agg_daily_station(fct_trips(staged), labels)
    relabelled = label_flows(
        deduplicate_unknown_key(daily.read(stale_months), "station_key"), labels
    )
    daily.replace(daily.clustered(recomputed.unionByName(relabelled)), months)

    mismatch = check_total_reconciliation(daily.read(), landed).first()
    if mismatch:
        log.warning(
            "the daily aggregate does not add up to the landed trips: %s", mismatch
        )
    return mismatch.difference if mismatch else 0


def _staged_months(landed: DataFrame, months: list[str]) -> DataFrame:
    return stg_trips(landed.filter(col("partition_month").isin(months)))


def _refresh_station_labels(
    root: str, staged: DataFrame, months: list[str]
) -> DataFrame:
    """Overwrite the name counts for the staged months and `months`, and return station labels.

    A station's most frequent name depends on its full history. Monthly name counts are stored
    alongside the aggregate to avoid rescanning the trips of other months.
    """
    month_col = "partition_month"
    name_counts = count_station_names(
        int_station_observations(staged, keep=[month_col]), by=[month_col]
    )
    counts_table = MonthlyTable.like(name_counts, f"{root}/names", col(month_col))
    counts_table.replace(name_counts, months)
    return labels_from_name_counts(
        counts_table.read()
        .groupBy("station_id", "station_name")
        .agg(*sum_columns(["n"]))
    )


def _find_stale_label_months(stored: DataFrame, labels: DataFrame) -> list[str]:
    """Return the months whose stored station labels differ from the expected labels."""
    keys = ["month", "station_key"]
    actual = checkpoint(
        distinct_keys(
            stored.withColumn("month", month_key("trip_date")),
            [*keys, "station_name", "station_group"],
        )
    )
    expected = enrich_station(distinct_keys(actual, keys), labels)
    mismatches = (
        actual.unionByName(expected)
        .groupBy(*actual.columns)
        .count()
        .filter("count = 1")
    )
    return distinct_months(mismatches, "month")
