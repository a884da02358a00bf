"""Write-audit-publish (WAP) tables on plain Parquet.

Data is always staged in a new folder that is invisible to readers. It is committed by adding a
small, numbered version file that lists the live folders:

    root/load-3f9c.../month=202401/part-00000.zstd.parquet
    root/_versions/0000000002.json      {"folders": {"202401": ["load-3f9c.../month=202401"]}}

A job can therefore fail at any point without exposing a partial month or a mix of two builds,
and live files are never moved or deleted. Each root supports only one writer at a time.
"""

import json
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from pathlib import PurePosixPath
from typing import NamedTuple, Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripmart.sources.folders import Folder

FoldersByPart = Mapping[str, list[str]]
# Maximum number of folders per partition before incremental jobs compact it.
MAX_FOLDERS = 8


class NotPublished(LookupError):
    """Raised when the requested data has not been published under a root."""


@dataclass(frozen=True)
class Version:
    """A snapshot of a root: the folders of each partition or table, plus commit metadata."""

    number: int = 0
    folders: FoldersByPart = field(default_factory=dict)
    notes: Mapping[str, object] = field(default_factory=dict)

    def replacing(
        self, folders: FoldersByPart, notes: Mapping | None = None
    ) -> "Version":
        """Build the next version, which can be read and validated before it is published."""
        merged_notes = {**self.notes, **(notes or {})}
        return Version(self.number + 1, {**self.folders, **folders}, merged_notes)


class PublishedFolders:
    """A versioned store of named parts (partitions or tables) with atomic multi-part commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._versions = Folder(spark, f"{root}/_versions")
        self.root = self._versions.uri.removesuffix("/_versions")
        self._last_seen = 0
        self._own_loads: set[str] = set()

    def current(self) -> Version:
        """Return the latest published version.

        Version numbers are contiguous, so an exponential search avoids listing all version files.
        """
        latest, step = self._last_seen, 1
        while step:
            if self._versions.holds(_version_file_name(latest + step)):
                latest, step = latest + step, 2 * step
            else:
                step //= 2
        self._last_seen = latest
        if not latest:
            return Version()
        return Version(
            **json.loads(self._versions.read_text(_version_file_name(latest)))
        )

    def write(self, df: DataFrame, *partition_by: str, table: str = "") -> str:
        """Write zstd Parquet to an unpublished folder and return its path relative to the root."""
        load_folder = f"load-{uuid.uuid4().hex}-{table}".removesuffix("-")
        try:
            df.write.partitionBy(*partition_by).parquet(
                f"{self.root}/{load_folder}", compression="zstd"
            )
        finally:
            self._own_loads.add(load_folder)
        return load_folder

    def partitions(self, load_folder: str, column: str) -> dict[str, list[str]]:
        """Map each value of the partition `column` to its folder in `load_folder`."""
        return {
            unquote(name.removeprefix(f"{column}=")): [f"{load_folder}/{name}"]
            for name in Folder(self.spark, f"{self.root}/{load_folder}").names()
            if name.startswith(f"{column}=")
        }

    def scan(self, folders: Iterable[str], schema: StructType) -> DataFrame:
        """Read the given folders under the root, whether or not they are published."""
        paths = [f"{self.root}/{folder}" for folder in folders]
        return self.spark.read.schema(schema).parquet(*paths)

    def location(self, folders: Sequence[str]) -> str:
        """Return a single glob pattern matching `folders`, for use with a plain Parquet reader."""
        root, *names = (
            re.sub(r"[][{},*?\\]", r"\\\g<0>", path) for path in (self.root, *folders)
        )
        return (
            f"{root}/{names[0]}" if len(names) == 1 else f"{root}/{{{','.join(names)}}}"
        )

    def publish(
        self, folders: FoldersByPart, notes: Mapping | None = None, append: bool = False
    ) -> None:
        """Atomically overwrite or append to the given parts, leaving the others unchanged."""
        previous = self.current()
        if append:
            folders = {
                part: previous.folders.get(part, []) + added
                for part, added in folders.items()
            }
        version = previous.replacing(folders, notes)
        self._versions.create_text(
            _version_file_name(version.number), json.dumps(asdict(version))
        )

    def live_folders(self, version: Version | None = None) -> list[str]:
        """Return the folders referenced by `version` (default: current), relative to the root."""
        return [
            f
            for folders in (version or self.current()).folders.values()
            for f in folders
        ]

    def unused_folders(self) -> list[str]:
        """Return the paths of load or partition folders that are superseded or unpublished."""
        live = set(self.live_folders())
        live_ancestors = {
            str(parent) for folder in live for parent in PurePosixPath(folder).parents
        }

        def find_unused(folder: str) -> Iterator[str]:
            if folder in live_ancestors:
                names = Folder(self.spark, f"{self.root}/{folder}").names()
                yield from (
                    f for n in names if "=" in n for f in find_unused(f"{folder}/{n}")
                )
            elif folder not in live:
                yield f"{self.root}/{folder}"

        load_folders = [
            name
            for name in Folder(self.spark, self.root).names()
            if name.startswith("load-")
        ]
        return [
            folder
            for load_folder in load_folders
            for folder in find_unused(load_folder)
        ]

    def reclaim(self) -> list[str]:
        """Delete the `unused_folders` written by this instance and return their paths.

        Folders from other runs may belong to in-progress writes, so they are left to a retention
        policy. Call this only between jobs: it also deletes staged data and the files of older
        versions that a reader may still be using. No version file changes, so it is safe to
        interrupt.
        """
        root = Folder(self.spark, self.root)
        unused_paths = self.unused_folders()
        folders = [path.removeprefix(f"{self.root}/") for path in unused_paths]
        owned_folders = [
            folder for folder in folders if folder.split("/")[0] in self._own_loads
        ]
        for folder in owned_folders:
            root.remove(folder)
        return [f"{self.root}/{folder}" for folder in owned_folders]


class StagedTable(NamedTuple):
    """A table that is written but not yet published."""

    folders: list[str]
    rows: DataFrame


class Warehouse(PublishedFolders):
    """Tables committed together atomically. Pin a `current()` version for consistent reads."""

    def read(self, name: str, version: Version | None = None) -> DataFrame:
        """Read a published table using the schema it was published with."""
        version = version or self.current()
        if name not in version.folders:
            raise NotPublished(f"{name} has not been published in {self.root}")
        schema = StructType.fromJson(version.notes[f"schema of {name}"])
        return self.scan(version.folders[name], schema)

    def stage(self, name: str, df: DataFrame) -> StagedTable:
        """Write a table without publishing it."""
        folders = [self.write(df, table=name)]
        return StagedTable(folders, self.scan(folders, df.schema))

    def stage_by_month(self, name: str, df: DataFrame, month: Column) -> StagedTable:
        """Stage a table partitioned by month, so later versions can reuse its partitions."""
        load_folder = self.write(df.withColumn("month", month), "month", table=name)
        folders = [
            folder for (folder,) in self.partitions(load_folder, "month").values()
        ]
        return StagedTable(folders, self.scan(folders, df.schema))

    def stage_split(
        self, df: DataFrame, table: Column, names: Iterable[str]
    ) -> dict[str, StagedTable]:
        """Stage several tables in one pass. `table` routes each row to one of `names`."""
        partitions = self.partitions(
            self.write(df.withColumn("part", table), "part"), "part"
        )
        folders = {name: partitions.get(name, []) for name in names}
        return {
            name: StagedTable(paths, self.scan(paths, df.schema))
            for name, paths in folders.items()
        }

    def publish_tables(
        self, tables: Mapping[str, StagedTable], **notes: object
    ) -> None:
        """Publish all the staged tables in one atomic commit."""
        for name, table in tables.items():
            notes[f"schema of {name}"] = table.rows.schema.jsonValue()
        self.publish({name: table.folders for name, table in tables.items()}, notes)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Write and publish one table, and return a DataFrame over the written files."""
        table = self.stage(name, df)
        self.publish_tables({name: table})
        return table.rows


class MonthlyTable(PublishedFolders):
    """A table partitioned as `month=YYYYMM`. A partition with no folders exists but is empty."""

    folder_key = "month"

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType, month: Column
    ):
        super().__init__(spark, root)
        self.schema = schema
        self.month = month

    @classmethod
    def like(cls, df: DataFrame, root: str, month: Column) -> Self:
        """Open a table with the same schema as `df`."""
        return cls(df.sparkSession, root, df.schema, month)

    def current(self) -> Version:
        """Return the latest version, falling back to `month=` folders directly under the root."""
        version = super().current()
        return (
            version
            if version.number
            else Version(folders=self.partitions(".", self.folder_key))
        )

    def read(
        self, months: Iterable[str] | None = None, version: Version | None = None
    ) -> DataFrame:
        """Read all partitions, or only `months` without listing or scanning the others."""
        folders = (version or self.current()).folders
        selected = folders if months is None else dict.fromkeys(months)
        return self.scan(
            [f for month in selected for f in folders.get(month, [])], self.schema
        )

    def months_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in `df`."""
        return distinct_months(df, self.month)

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance shuffled rows by month to avoid writing a small file per task and month.

        Unlike a repartition, a rebalance splits a skewed month across multiple tasks.
        """
        partition_key = self.folder_key
        return (
            df.withColumn(partition_key, self.month)
            .hint("rebalance", partition_key)
            .drop(partition_key)
        )

    def stage(self, df: DataFrame, months: Iterable[str] = ()) -> dict[str, list[str]]:
        """Write `df` without publishing it and return the staged folders by month.

        Any month in `months` that has no rows maps to an empty list.
        """
        output_df = df.selectExpr(*self.schema.names).withColumn(
            self.folder_key, self.month
        )
        load_folder = self.write(output_df, self.folder_key)
        return {month: [] for month in months} | self.partitions(
            load_folder, self.folder_key
        )

    def replace(
        self, df: DataFrame, months: Iterable[str] = (), notes: Mapping | None = None
    ) -> None:
        """Overwrite the partitions present in `df` and truncate any others listed in `months`."""
        self.publish(self.stage(df, months), notes)

    def append(self, df: DataFrame, notes: Mapping | None = None) -> None:
        """Append the rows to their partitions."""
        self.publish(self.stage(df), notes, append=True)

    def compact(self, max_folders: int = 1) -> None:
        """Merge the newest folders of each partition that has more than `max_folders`.

        An older folder is included only if it is at most twice the combined size of the newer
        ones, so compacting after every batch does not rewrite the whole partition each time.
        """
        retained, to_compact = {}, {}
        for month, folders in self.current().folders.items():
            if len(folders) > max_folders:
                sizes = [
                    Folder(self.spark, f"{self.root}/{f}").size_bytes() for f in folders
                ]
                start = max_folders - 1
                while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
                    start -= 1
                retained[month], to_compact[month] = folders[:start], folders[start:]
        if to_compact:
            compacted = self.stage(
                self.clustered(self.read(version=Version(folders=to_compact))),
                to_compact,
            )
            self.publish(
                {month: retained[month] + compacted[month] for month in to_compact}
            )


class DailyTable(MonthlyTable):
    """A table partitioned as `day=YYYY-MM-DD`, for data that is updated a few days at a time."""

    folder_key = "day"


def distinct_months(df: DataFrame, month: Column | str) -> list[str]:
    """Collect the sorted distinct values of a month column, which has low cardinality."""
    return sorted(row[0] for row in df.select(month).distinct().collect())


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Register `df` as the temporary view `name` without materializing it."""
    df.createOrReplaceTempView(name)
    return df


def _version_file_name(version_number: int) -> str:
    return f"{version_number:010d}.json"
