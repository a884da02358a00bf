"""List, open and write files on shared storage from within Spark tasks."""

import posixpath
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull, lit
from pyspark.sql.pandas.types import to_arrow_schema

from tripmart.functions.sql import literal
from tripmart.operators.checkpoints import Measured, checkpoint_with_metrics
from tripmart.operators.ordered import running_totals
from tripmart.schemas import LONG, TEXT, schema
from tripmart.session import task_count
from tripmart.sources.folders import Folder

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# One row per folder entry. `size` is null for subfolders.
_LISTING_SCHEMA = schema(path=TEXT, size=LONG)


class Listing(NamedTuple):
    """A checkpointed file listing with its total and maximum file size."""

    files: Measured
    total_bytes: int
    largest_bytes: int

    @classmethod
    def of(cls, files: DataFrame) -> "Listing":
        """Checkpoint a listing with `path` and `size` columns so later steps see the same files."""
        checkpointed, metrics = checkpoint_with_metrics(
            files, total="sum(size)", largest="max(size)"
        )
        return cls(checkpointed, metrics["total"] or 0, metrics["largest"] or 0)

    def spread(self, task_bytes: int) -> DataFrame:
        """Repartition the listing so that each task reads about `task_bytes`.

        Files with adjacent paths share a month, so they are kept together.
        """
        num_partitions = self.total_bytes // task_bytes
        if num_partitions <= 1:
            return self.files.df.coalesce(1)
        columns = self.files.df.columns
        partition_id = expr(f"int(size_before / (size_total + 1) * {num_partitions})")
        with_totals = running_totals(self.files, [], ["path", *columns], ["size"])
        return with_totals.repartitionById(num_partitions, partition_id).select(
            *columns
        )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random access, so that a task reads only the bytes it needs."""
    filesystem, path = _resolve_uri(uri)
    return filesystem.open_input_file(path)


def list_files(
    spark: SparkSession, folder: str, subfolder_filter: Column | None = None
) -> DataFrame:
    """List every file under `folder` with its relative `path`, `uri` and `size` in bytes.

    Spark's built-in listing skips empty files and names that start with `.` or `_`, which would
    silently drop deliveries. This listing includes all files and scans subfolders in parallel.
    `subfolder_filter` is a predicate on the `path` of each direct subfolder; subfolders that do
    not match are pruned.
    """
    root = Folder(spark, folder)
    if not root.exists():
        raise FileNotFoundError(f"{root.uri} is not a folder")
    root_entry = spark.range(1, numPartitions=1).selectExpr(
        "'' AS path", "bigint(NULL) AS size"
    )
    return (
        root_entry.mapInArrow(
            partial(_expand_folders, uri=root.uri, recursive=False), _LISTING_SCHEMA
        )
        .where(
            isnotnull("size")
            | (lit(True) if subfolder_filter is None else subfolder_filter)
        )
        .repartition(task_count(spark), "path")
        .mapInArrow(
            partial(_expand_folders, uri=root.uri, recursive=True), _LISTING_SCHEMA
        )
        .where("size IS NOT NULL")
        .selectExpr("path", f"{literal(root.uri)} || '/' || path AS uri", "size")
    )


def export_files(df: DataFrame, name_expr: str, content_expr: str, folder: str) -> None:
    """Write each row's `content_expr` to the file `name_expr` under `folder`, on the executors."""
    uri = Folder(df.sparkSession, folder).uri

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _resolve_uri(uri)
        for batch in batches:
            for relative_path, data in zip(batch["name"].to_pylist(), batch["data"]):
                path = posixpath.normpath(posixpath.join(root, relative_path))
                if not path.startswith(f"{root}/"):
                    raise ValueError(
                        f"file name {relative_path!r} points outside its folder"
                    )
                filesystem.create_dir(posixpath.dirname(path))
                with filesystem.open_output_stream(path, compression=None) as file:
                    file.write(data.as_buffer())
            yield batch.select(["name"])

    files = df.selectExpr(f"{name_expr} AS name", f"binary({content_expr}) AS data")
    files.mapInArrow(write_batches, "name string").write.format("noop").mode(
        "append"
    ).save()


def _expand_folders(
    batches: Iterator[pa.RecordBatch], uri: str, recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Pass file rows through and replace each folder row with the folder's entries."""
    (filesystem, root), arrow_schema = _resolve_uri(uri), to_arrow_schema(
        _LISTING_SCHEMA
    )
    for batch in batches:
        yield batch.filter(batch["size"].is_valid()).cast(arrow_schema)
        for folder in batch["path"].filter(batch["size"].is_null()).to_pylist():
            selector = arrow_fs.FileSelector(
                posixpath.join(root, folder), recursive=recursive
            )
            entries = filesystem.get_file_info(selector)
            paths = [posixpath.relpath(entry.path, root) for entry in entries]
            sizes = [entry.size if entry.is_file else None for entry in entries]
            yield pa.record_batch([paths, sizes], arrow_schema)


def _resolve_uri(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a Hadoop URI, whose path is not URL-encoded, to an Arrow file system and path."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), "/" + rest.lstrip("/")
    authority, _, path = rest.removeprefix("//").partition("/")
    base_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    filesystem, base_path = arrow_fs.FileSystem.from_uri(base_uri)
    return filesystem, posixpath.join(base_path, path)
