"""Tables updated incrementally from a stream of published trips.

A trip may arrive months late and must still be counted, so no watermark can safely evict state.
State that grows with history is therefore kept in stored tables, and each micro-batch reads only
the daily or monthly partitions it affects. Spark's state store holds only the station registry.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
    window,
)

from tripmart.functions.dates import descending_time_key, month_key
from tripmart.models.daily import (
    COUNTER_INPUT_COLUMNS,
    STATION_DAY_KEYS,
    daily_counters,
    flows_from_counters,
)
from tripmart.models.staging import stg_trips
from tripmart.models.stations import int_station_observations
from tripmart.models.trips import fct_trips
from tripmart.operators.checkpoints import checkpoint
from tripmart.schemas import LONG, TEXT, schema
from tripmart.sources.landing import (
    to_landing_rows,
    open_landing_zone,
    add_partition_month,
    starts_in_month,
)
from tripmart.sources.tables import (
    MAX_FOLDERS,
    DailyTable,
    MonthlyTable,
    Version,
    Warehouse,
)
from tripmart.streaming.jobs import (
    MicroBatch,
    StreamJob,
    increment_counters,
    for_each_batch,
    store_batch,
)

_MONITORED_FLAGS = (
    "missing_start_station",
    "missing_end_station",
    "implausible_duration",
    "nonpositive_duration",
)


def stream_fct_trips(published: DataFrame, root: str) -> StreamJob:
    """Append incoming trips to the fact table. Spark's file sink guarantees exactly-once writes."""
    fact_df = _build_fact_trips(published)
    path = f"{root}/fct_trips"
    writer = (
        fact_df.withColumn("month", month_key("trip_date"))
        .writeStream.format("parquet")
        .partitionBy("month")
        .options(path=path, compression="zstd")
    )
    reader = published.sparkSession.read.schema(fact_df.schema)
    return StreamJob(writer, root, lambda: reader.parquet(path).drop("month"))


def stream_daily_station(published: DataFrame, root: str) -> StreamJob:
    """Update daily flows per station. A late trip rewrites only its own date partition."""
    trips = _build_fact_trips(published).select(*COUNTER_INPUT_COLUMNS)
    table = DailyTable.like(daily_counters(trips), f"{root}/flows", col("trip_date"))
    writer = for_each_batch(
        trips,
        lambda batch: increment_counters(
            table, STATION_DAY_KEYS, daily_counters(batch.rows), batch
        ),
    )
    return StreamJob(writer, root, lambda: flows_from_counters(table.read()))


def stream_station_demand(published: DataFrame, root: str) -> StreamJob:
    """Count departures per station in one-hour windows that slide every 30 minutes."""
    trips = _build_fact_trips(published).select(
        "start_station_key", "started_at", "bike_type"
    )
    keys = ["station_key", "window_start", "window_end"]
    table = DailyTable.like(
        _aggregate_sliding_demand(trips), f"{root}/demand", expr("date(window_start)")
    )
    writer = for_each_batch(
        trips,
        lambda batch: increment_counters(
            table, keys, _aggregate_sliding_demand(batch.rows), batch
        ),
    )
    return StreamJob(writer, root, table.read)


def stream_distinct_trips(published: DataFrame, root: str) -> StreamJob:
    """Append records to the landing zone, dropping duplicates however late they arrive."""
    landing = open_landing_zone(published.sparkSession, f"{root}/landing")
    writer = for_each_batch(
        to_landing_rows(published),
        lambda batch: store_batch(
            landing, batch.rows.distinct(), batch, _drop_already_stored, append=True
        ),
    )
    return StreamJob(writer, root, landing.read)


def stream_defect_monitor(published: DataFrame, root: str) -> StreamJob:
    """Keep running counts of out-of-month rows, defects and duplicate ride IDs per monthly file."""
    spark = published.sparkSession
    month_col = col("file_month")
    trips = stg_trips(add_partition_month(published)).select(
        expr("partition_month AS file_month"),
        "ride_id",
        starts_in_month("partition_month").alias("is_landed"),
        *[f"is_{flag}" for flag in _MONITORED_FLAGS],
    )
    counter_names = ("rows_read", "rows_landed", *_MONITORED_FLAGS, "repeated_ride_ids")
    counter_schema = schema(file_month=TEXT, **dict.fromkeys(counter_names, LONG))
    counter_table = MonthlyTable(spark, f"{root}/counters", counter_schema, month_col)
    ride_id_table = MonthlyTable.like(
        _count_ride_ids(trips), f"{root}/ride_ids", month_col
    )

    def update_counters(batch: MicroBatch) -> None:
        # The ride ID table is committed last, so a replayed batch never counts its IDs twice.
        if batch.is_in(ride_id_table):
            return
        staged_folders = ride_id_table.stage(_count_ride_ids(batch.rows))
        batch_counts = ride_id_table.read(version=Version(folders=staged_folders))
        duplicates = _count_new_duplicate_ids(
            ride_id_table.read(staged_folders), batch_counts
        )
        increments = (
            _count_defects(batch.rows).join(duplicates, "file_month", "left").fillna(0)
        )
        increment_counters(counter_table, ["file_month"], increments, batch)
        ride_id_table.publish(staged_folders, batch.receipt, append=True)
        ride_id_table.compact(MAX_FOLDERS)

    return StreamJob(for_each_batch(trips, update_counters), root, counter_table.read)


def stream_station_registry(published: DataFrame, root: str) -> StreamJob:
    """Track each station's latest name, first and last seen times, and observation count."""
    warehouse = Warehouse(published.sparkSession, f"{root}/registry")
    table_name = "station_registry"
    sort_key = struct(descending_time_key("started_at"), "station_name")
    latest_name = min_by("station_name", when(isnotnull("station_name"), sort_key))
    registry_df = (
        int_station_observations(
            stg_trips(to_landing_rows(published)), keep=["started_at"]
        )
        .groupBy("station_id")
        .agg(
            latest_name.alias("latest_name"),
            expr("min(started_at) AS first_seen"),
            expr("max(started_at) AS last_seen"),
            expr("count(*) AS sightings"),
        )
    )

    def upsert(batch: MicroBatch) -> None:
        # The rows are running totals rather than increments, so the upsert is idempotent.
        stations = batch.rows
        if warehouse.current().folders:
            updates = checkpoint(stations)
            stations = updates.unionByName(
                warehouse.read(table_name).join(updates, "station_id", "anti")
            )
        warehouse.replace(table_name, stations)

    writer = for_each_batch(registry_df, upsert).outputMode("update")
    return StreamJob(writer, root, lambda: warehouse.read(table_name))


def _build_fact_trips(published: DataFrame) -> DataFrame:
    return fct_trips(stg_trips(to_landing_rows(published)))


def _aggregate_sliding_demand(trips: DataFrame) -> DataFrame:
    return (
        trips.withColumn("window", window("started_at", "60 minutes", "30 minutes"))
        .groupBy(
            expr("start_station_key AS station_key"),
            expr("window.start AS window_start"),
            expr("window.end AS window_end"),
        )
        .agg(
            expr("count(*) AS departures"),
            expr("count_if(bike_type = 'electric_bike') AS electric_departures"),
        )
    )


def _drop_already_stored(arrivals: DataFrame, stored: DataFrame) -> DataFrame:
    """Drop incoming rows that are already stored.

    Duplicates share a start time, so only stored rows in the batch's time range are read.
    """
    bounds = arrivals.selectExpr(
        "string(min(started_at))", "string(max(started_at))"
    ).first()
    earliest, latest = (lit(bound).cast("timestamp_ntz") for bound in bounds)
    return arrivals.exceptAll(
        stored.filter(col("started_at").between(earliest, latest))
    )


def _count_defects(trips: DataFrame) -> DataFrame:
    return trips.groupBy("file_month").agg(
        expr("count(*) AS rows_read"),
        expr("count_if(is_landed) AS rows_landed"),
        *[
            expr(f"count_if(is_landed AND is_{flag}) AS {flag}")
            for flag in _MONITORED_FLAGS
        ],
    )


def _count_ride_ids(trips: DataFrame) -> DataFrame:
    trips_with_id = trips.filter("is_landed AND ride_id IS NOT NULL")
    return trips_with_id.groupBy("file_month", "ride_id").agg(
        expr("count(*) AS copies")
    )


def _count_new_duplicate_ids(
    stored_counts: DataFrame, batch_counts: DataFrame
) -> DataFrame:
    """Count, per month, the ride IDs that first become duplicates in this batch.

    Both tables hold an ID at most once per batch, so neither join has a hot key.
    """
    keys = ["file_month", "ride_id"]
    prior_counts = (
        stored_counts.join(batch_counts, keys, "semi")
        .groupBy(*keys)
        .agg(expr("sum(copies) AS earlier"))
    )
    return (
        batch_counts.join(prior_counts, keys, "left")
        .filter("IF(earlier IS NULL, copies > 1, earlier = 1)")
        .groupBy("file_month")
        .agg(expr("count(*) AS repeated_ride_ids"))
    )
