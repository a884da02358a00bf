"""Reliable checkpoints that collect size metrics during the write.

The metrics let downstream steps choose a plan from actual sizes instead of estimates.
"""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tripmart.functions.sql import aliased_exprs
from tripmart.session import BROADCAST_BYTES, limit
from tripmart.sources.folders import get_checkpoint_folder, create_work_folder

_BYTES_PER_FIELD = 8
# Per-row overhead: the row header and its entry in a join's hash table.
_BYTES_PER_ROW = 56


@dataclass(frozen=True)
class Measured:
    """A DataFrame with upper bounds on its row count and in-memory size."""

    df: DataFrame
    rows: int
    size_bytes: int

    @property
    def fits_broadcast(self) -> bool:
        return self.size_bytes <= limit(self.df.sparkSession, BROADCAST_BYTES)

    def renamed(self, *columns: str) -> "Measured":
        """Return the same table with its columns renamed."""
        return Measured(self.df.toDF(*columns), self.rows, self.size_bytes)

    def bounding(self, df: DataFrame) -> "Measured":
        """Derive bounds for `df`, which must have no more rows or string data than this table."""
        fixed_width_bytes = self.rows * len(df.columns) * _BYTES_PER_FIELD
        return Measured(df, self.rows, self.size_bytes + fixed_width_bytes)


def checkpoint(df: DataFrame, in_loop: bool = False) -> DataFrame:
    """Materialize `df` to the cluster's shared storage, so that it survives executor loss.

    A regular checkpoint inherits its plan's size estimate. An iterative self-join squares that
    estimate on every iteration until planning stalls, so `in_loop` writes Parquet instead.
    """
    spark = df.sparkSession
    if in_loop:
        path = f"{create_work_folder(spark, 'pass')}/rows"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    get_checkpoint_folder(spark)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, in_loop: bool = False, **metrics: str
) -> tuple[Measured, dict[str, Any]]:
    """Checkpoint and measure `df`, evaluating the given SQL aggregates in the same pass."""
    metrics = {
        **metrics,
        "_rows": "count(*)",
        "_bytes": f"sum({_row_bytes_sql(df.schema)})",
    }
    observation = Observation()
    checkpointed = checkpoint(df.observe(observation, *aliased_exprs(metrics)), in_loop)
    observed = dict(observation.get)
    return (
        Measured(checkpointed, observed.pop("_rows"), observed.pop("_bytes") or 0),
        observed,
    )


def ensure_measured(table: DataFrame | Measured) -> Measured:
    """Checkpoint and measure a table, unless it is already `Measured`."""
    return table if isinstance(table, Measured) else checkpoint_with_metrics(table)[0]


def _row_bytes_sql(schema: StructType) -> str:
    size_exprs = [f"{_BYTES_PER_ROW + len(schema) * _BYTES_PER_FIELD}L"]
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            size_exprs.append(f"coalesce(octet_length(to_json(`{field.name}`)), 0)")
    return " + ".join(size_exprs)
