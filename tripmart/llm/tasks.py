"""Helpers for applying vectorised functions to the Arrow batches of a DataFrame."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmart.llm.texts import MEGABYTE, batch_slices

Columns = Mapping[str, np.ndarray | pa.Array | list]


def annotate(
    docs: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    text: Column | None = None,
    batch_bytes: int = MEGABYTE,
) -> DataFrame:
    """Add the columns in `schema` by applying `func` to batches of text cast to binary.

    Requires no shuffle, and only the text leaves the JVM. Task memory scales with `batch_bytes`
    or the longest text, whichever is larger.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def annotate_batch(column: pa.Array) -> pa.Array:
        results = (func(column[chunk]) for chunk in batch_slices(column, batch_bytes))
        return pa.concat_arrays(
            [
                _to_record_batch(result, arrow_schema).to_struct_array()
                for result in results
            ]
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it twice when filtering on its result.
    annotate_udf = arrow_udf(annotate_batch, spark_schema).asNondeterministic()
    text = col("text") if text is None else text
    temp_col = "_" * (max(map(len, docs.columns)) + 1)
    return (
        docs.withColumn(temp_col, annotate_udf(text.cast("binary")))
        .withColumns({name: col(temp_col)[name] for name in spark_schema.names})
        .drop(temp_col)
    )


def flat_map(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    batch_bytes: int = MEGABYTE,
) -> DataFrame:
    """Flat-map `func` over batches that hold about `batch_bytes` in their first column."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch_slices(batch.column(0), batch_bytes):
                yield from (
                    _to_record_batch(columns, arrow_schema)
                    for columns in func(batch[chunk])
                )

    return df.mapInArrow(map_batches, schema)


def sum_arrays(
    df: DataFrame, func: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Sum the arrays of length `size` that `func` returns for each batch.

    Spark aggregates the tasks' partial sums element-wise, so the driver collects only one array.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(map(func, batches), np.zeros(size))
        indices = np.flatnonzero(partial_sum)
        yield pa.record_batch({"cell": indices, "value": partial_sum[indices]})

    partial_sums = df.mapInArrow(sum_partition, "cell long, value double")
    sums = partial_sums.groupBy("cell").agg(expr("sum(value) AS value")).toArrow()
    total = np.zeros(size)
    total[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return total


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([columns[name] for name in schema.names], schema.names).cast(
        schema
    )
