"""Compute storage usage from file metadata."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tripmart.functions.sql import literal, sum_columns
from tripmart.sources.files import list_files, open_file
from tripmart.sources.folders import Folder
from tripmart.sources.tables import PublishedFolders

_USAGE_SCHEMA = "table_name string, stored_bytes long, stored_rows long"


def compute_storage_usage(
    store: PublishedFolders, default_table: str = ""
) -> DataFrame:
    """Sum `stored_bytes` and `stored_rows` by `table_name` over all data files, live or not.

    Loads written without a table name are attributed to `default_table`. Only Parquet footers
    are read.
    """
    if not Folder(store.spark, store.root).exists():
        return store.spark.createDataFrame([], _USAGE_SCHEMA)
    table_expr = "nullif(regexp_extract(path, '^load-[0-9a-f]+-([^/]+)/'), '')"
    return (
        list_files(store.spark, store.root)
        .filter("path LIKE 'load-%.parquet' OR path LIKE 'month=%.parquet'")
        .selectExpr(
            f"coalesce({table_expr}, {literal(default_table)}) AS table_name",
            "size",
            "uri",
        )
        .mapInArrow(_count_rows, _USAGE_SCHEMA)
        .groupBy("table_name")
        .agg(*sum_columns(["stored_bytes", "stored_rows"]))
    )


def _count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_counts = pa.array(
            map(_read_row_count, batch["uri"].to_pylist()), pa.int64()
        )
        yield pa.record_batch(
            {
                "table_name": batch["table_name"],
                "stored_bytes": batch["size"],
                "stored_rows": row_counts,
            }
        )


def _read_row_count(uri: str) -> int:
    with open_file(uri) as file:
        try:
            return pq.read_metadata(file).num_rows
        except pa.ArrowInvalid:
            # An interrupted write leaves a file without a footer, so it has no readable rows.
            return 0
