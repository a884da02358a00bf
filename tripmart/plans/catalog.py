"""Expose the landing zone and the models to consumers that do not use this library."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from tripmart.functions.sql import literal
from tripmart.models.staging import stg_trips_sql
from tripmart.models.star import MARTS
from tripmart.models.stations import int_station_observations_sql
from tripmart.quality.checks import ReconciliationError
from tripmart.schemas import INT, LONG, TEXT, schema
from tripmart.session import create_local_df, run_concurrently
from tripmart.sources.folders import create_work_folder
from tripmart.sources.tables import MonthlyTable, PublishedFolders, Warehouse

_LAYERS = ("landing", "staging", "intermediate", "marts")
_COLUMN_REPORT_SCHEMA = schema(
    schema_name=TEXT,
    table_name=TEXT,
    kind=TEXT,
    column_name=TEXT,
    position=INT,
    data_type=TEXT,
    row_count=LONG,
    null_count=LONG,
    location=TEXT,
)


class Relation(NamedTuple):
    """A `source`, `view` or `table`. Stored rows can be read as plain Parquet from `location`."""

    schema_name: str
    table_name: str
    kind: str
    location: str | None = None

    @property
    def name(self) -> str:
        return f"{self.schema_name}.{self.table_name}"


def open_warehouse(landing: MonthlyTable, warehouse: Warehouse) -> list[Relation]:
    """Register the currently published relations in the session catalog, one schema per layer.

    These are `landing.trips`, `staging.stg_trips`, `intermediate.int_station_observations` and,
    once a build has passed, its four `marts`. They stay pinned to that version until this is
    called again. All are catalog views, so dropping one can never delete data.
    """
    spark = landing.spark
    version = warehouse.current()
    trips_location = _resolve_location(landing, landing.live_folders(), landing.schema)
    source = Relation("landing", "trips", "source", trips_location)
    staging = Relation("staging", "stg_trips", "view")
    observations = Relation("intermediate", "int_station_observations", "view")
    statements = {
        source: _parquet_select_sql(trips_location, landing.schema),
        staging: stg_trips_sql(source.name),
        observations: int_station_observations_sql(staging.name),
    }
    for layer in _LAYERS:
        if not spark.catalog.databaseExists(layer):
            spark.sql(
                f"CREATE SCHEMA {layer} LOCATION {literal(create_work_folder(spark, layer))}"
            )
    for mart in MARTS:
        if mart in version.folders:
            table_schema = warehouse.read(mart, version).schema
            location = _resolve_location(warehouse, version.folders[mart], table_schema)
            statements[Relation("marts", mart, "table", location)] = (
                _parquet_select_sql(location, table_schema)
            )
        else:
            spark.sql(f"DROP VIEW IF EXISTS marts.{mart}")
    for relation, statement in statements.items():
        spark.sql(f"CREATE OR REPLACE VIEW {relation.name} AS {statement}")
    return list(statements)


def describe_relations(spark: SparkSession, relations: Iterable[Relation]) -> DataFrame:
    """Report each catalog column's type, row count and null count.

    Row counts are also reconciled against the Parquet files at each relation's location.
    """

    def describe(relation: Relation) -> list[tuple]:
        table = spark.table(relation.name)
        row_count, *non_null_counts = table.select(
            count("*"), *map(count, table.columns)
        ).first()
        if (
            relation.location
            and spark.read.parquet(relation.location).count() != row_count
        ):
            raise ReconciliationError(
                f"{relation.location} differs from {relation.name}"
            )
        return [
            (
                *relation[:3],
                name,
                index + 1,
                dtype,
                row_count,
                row_count - non_null_counts[index],
                relation.location,
            )
            for index, (name, dtype) in enumerate(table.dtypes)
        ]

    reports = run_concurrently(spark, describe, relations)
    return create_local_df(
        spark, [row for report in reports for row in report], _COLUMN_REPORT_SCHEMA
    )


def _resolve_location(
    store: PublishedFolders, folders: Sequence[str], table_schema: StructType
) -> str:
    if folders:
        return store.location(folders)
    # Even for an empty table, a plain Parquet reader needs a file to infer the schema from.
    path = f"{create_work_folder(store.spark, 'empty')}/rows"
    store.scan([], table_schema).write.parquet(path)
    return path


def _parquet_select_sql(location: str, table_schema: StructType) -> str:
    return f"SELECT {', '.join(table_schema.names)} FROM parquet.`{location.replace('`', '``')}`"
