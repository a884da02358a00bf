"""DataFrame helpers shared by the corpus operators. None of them runs Python on the executors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tripmart.operators.checkpoints import Measured, checkpoint_with_metrics
from tripmart.operators.joins import lookup

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MIN_SLICES = 256
_ROWS_PER_SLICE = 200_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def store(df: DataFrame) -> Measured:
    """Checkpoint `df` as Parquet on the cluster's shared storage and return it with size metrics.

    The write's shuffle files are never reused, so eager shuffle cleanup is enabled for it.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        return checkpoint_with_metrics(df, in_loop=True)[0]
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def text_bytes(text_col: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(text_col).cast("binary"), lit(b""))


def hash_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic pseudo-random number strictly between 0 and 1."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / float(1 << 52)


def held_out(num_folds: int, fold: int) -> Column:
    """Return whether `doc_id` hashes to the given fold. Rows with a null ID are always held out."""
    return expr(f"coalesce(crc32(CAST(doc_id AS STRING)) % {num_folds} = {fold}, true)")


def pack_rows(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest each row in a `doc` struct and add working `columns`, avoiding name collisions."""
    aliased_columns = [column.alias(name) for name, column in columns.items()]
    return docs.select(struct("*").alias("doc"), *aliased_columns)


def unpack_rows(packed: DataFrame, *result_cols: str) -> DataFrame:
    """Restore columns nested by `pack_rows` and append `result_cols`, replacing same-named ones."""
    names = [
        name
        for name in packed.schema["doc"].dataType.names
        if name.lower() not in result_cols
    ]
    return packed.select(
        *[col("doc")[name].alias(name) for name in names], *result_cols
    )


def slice_count(num_rows: int) -> int:
    """Return the number of slices `add_prefix_sum` should use for a group of up to `num_rows`."""
    return max(_MIN_SLICES, num_rows // _ROWS_PER_SLICE)


def add_prefix_sum(
    df: DataFrame,
    group_by: Sequence[str],
    slice_expr: str,
    order_by: Sequence[str],
    weight: str,
) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `weight` within each group.

    Rows are ordered by the SQL expression `slice_expr`, then by `order_by`. Each slice is summed
    independently and only the subtotals are combined, so no task processes a whole group. `df` is
    scanned twice.
    """
    keys = [*group_by, "_slice"]
    sliced = df.withColumns({"_slice": expr(slice_expr), "_weight": expr(weight)})
    subtotals = sliced.groupBy(*keys).agg(expr("sum(_weight) AS _weight"))
    offsets = subtotals.select(
        *keys, _exclusive_running_sum(group_by, ["_slice"]).alias("_offset")
    )
    local_sums = sliced.withColumn("before", _exclusive_running_sum(keys, order_by))
    return lookup(local_sums, offsets, keys).select(
        *df.columns, expr("_offset + before AS before")
    )


def _exclusive_running_sum(
    partition_by: Sequence[str], order_by: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("_weight").over(window) - col("_weight")
