"""Shared helpers for running streaming jobs and committing micro-batches exactly once."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripmart.functions.sql import sum_columns
from tripmart.schemas import PUBLISHED_TRIPS_SCHEMA
from tripmart.sources.tables import MAX_FOLDERS, MonthlyTable, PublishedFolders

# By default Spark's file source ignores files more than a week older than the newest one seen,
# which would drop late-arriving files that keep their original modification time.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


class StreamJob(NamedTuple):
    """A stream writer, the root folder for its tables and checkpoint, and a reader for its output.

    The optional `settle` callback runs after every `catch_up`, even if no batch was triggered.
    """

    writer: DataStreamWriter
    root: str
    read: Callable[[], DataFrame]
    settle: Callable[[], None] | None = None

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume from the checkpoint, passing `trigger` to `DataStreamWriter.trigger`."""
        return self.writer.trigger(**trigger).start(
            checkpointLocation=f"{self.root}/progress"
        )

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(availableNow=True).awaitTermination()
        if self.settle:
            self.settle()


class MicroBatch(NamedTuple):
    """A micro-batch with its streaming query ID and batch ID.

    Spark may replay a batch after a restart, so tables record its `receipt` for idempotent writes.
    """

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def receipt(self) -> dict[str, int]:
        return {self.stream_id: self.number}

    def is_in(self, table: PublishedFolders) -> bool:
        """Return whether this batch has already been committed to `table`."""
        return table.current().notes.get(self.stream_id, -1) >= self.number


def read_trip_stream(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Stream published trips from the Parquet files that arrive in `folder`.

    `options` are passed to Spark's file source, e.g. `maxBytesPerTrigger`.
    """
    reader = spark.readStream.schema(PUBLISHED_TRIPS_SCHEMA).options(
        **UNLIMITED_FILE_AGE_OPTIONS, **options
    )
    return reader.parquet(folder)


def for_each_batch(
    stream: DataFrame, process_batch: Callable[[MicroBatch], None]
) -> DataStreamWriter:
    """Return a writer that calls `process_batch` on each micro-batch.

    Select the required columns first: column pruning is not pushed down from within a batch.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(MicroBatch(batch_df, stream_id, batch_id))

    return stream.writeStream.foreachBatch(handle_batch)


def store_batch(
    table: MonthlyTable,
    df: DataFrame,
    batch: MicroBatch,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    append: bool = False,
) -> None:
    """Publish a batch's output idempotently, reading only the affected partitions.

    For partitions that already contain data, `merge(incoming_df, existing_df)` is published
    instead of the incoming rows. The result overwrites the partition or, with `append`, is
    appended to it. The table is then compacted to limit the number of folders per partition.
    """
    if batch.is_in(table):
        return
    folders, version = table.stage(table.clustered(df)), table.current()
    if to_merge := [
        partition for partition in folders if version.folders.get(partition)
    ]:
        merged_df = merge(
            table.read(to_merge, version.replacing(folders)),
            table.read(to_merge, version),
        )
        folders |= table.stage(table.clustered(merged_df), to_merge)
    table.publish(folders, batch.receipt, append)
    table.compact(MAX_FOLDERS)


def increment_counters(
    table: MonthlyTable, keys: Sequence[str], increments: DataFrame, batch: MicroBatch
) -> None:
    """Add a batch's `increments`, which must have one row per key, to the stored counters."""
    sum_exprs = sum_columns(
        column for column in table.schema.names if column not in keys
    )

    def merge_counters(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        return incoming_df.unionByName(existing_df).groupBy(*keys).agg(*sum_exprs)

    store_batch(table, increments, batch, merge_counters)
