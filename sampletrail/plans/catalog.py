"""Publish the marts and dimensions under stable names in a SQL catalog.

Each table is exposed as a permanent view over the Parquet directories of its current version, so any catalog
client can query it in plain SQL. Updating a view definition is a single catalog operation, and the previous
version's directories are retained. A query therefore sees either the old data or the new data, and after a
failed build the view keeps serving the old data.
"""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession

from sampletrail.functions.text import sql_literal
from sampletrail.operators.profile import profile_columns
from sampletrail.operators.unions import union_with_label
from sampletrail.plans.warehouse import PUBLISHED_TABLES, Warehouse
from sampletrail.sources.files import HadoopDirectory
from sampletrail.sources.table import Table

DEFAULT_SCHEMA = "marts"


def publish(warehouse: Warehouse, schema: str = DEFAULT_SCHEMA) -> None:
    """Publish the existing tables as ``<schema>.<table>`` views. Later builds refresh the views automatically."""
    if not (schema.isascii() and schema.isidentifier()):
        raise ValueError(f"{schema!r} is not a plain schema name")
    registry = _get_registry_dir(warehouse)
    if not registry.exists(f"{schema}.json"):
        registry.create_json(f"{schema}.json", {"schema": schema})
    for table_name in PUBLISHED_TABLES:
        if warehouse.table(table_name).exists():
            _create_or_update_view(warehouse, schema, table_name)


def refresh_views(warehouse: Warehouse, table_name: str) -> None:
    """Point a table's view at its current version in every schema the warehouse was published to."""
    for filename in _get_registry_dir(warehouse).names():
        if filename.endswith(".json"):
            _create_or_update_view(
                warehouse, filename.removesuffix(".json"), table_name
            )


def profile_published_columns(
    spark: SparkSession, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Return the data type, row count and non-null count of each column in the published views."""
    return union_with_label(
        {
            name: profile_columns(spark.table(f"{schema}.{name}"))
            for name in PUBLISHED_TABLES
        },
        "table_name",
    )


def _get_registry_dir(warehouse: Warehouse) -> HadoopDirectory:
    return HadoopDirectory(warehouse.spark, f"{warehouse.root}/catalog")


def _create_or_update_view(warehouse: Warehouse, schema: str, table_name: str) -> None:
    spark = warehouse.spark
    view_name = f"`{schema}`.`{table_name}`"
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS `{schema}` LOCATION {sql_literal(_get_registry_dir(warehouse).qualified(schema))}"
    )
    # CREATE OR REPLACE is not atomic: it drops the view first, leaving it briefly unavailable.
    ddl_command = "ALTER" if spark.catalog.tableExists(view_name) else "CREATE"
    spark.sql(
        f"{ddl_command} VIEW {view_name} AS {_build_view_sql(warehouse.table(table_name))}"
    )


def _build_view_sql(table: Table) -> str:
    """Build the view query with one scan per distinct column set. Columns missing from older partitions are null."""
    version = table.require()
    parts_by_write = defaultdict(list)
    parts_by_columns = defaultdict(list)
    for part in version.parts:
        parts_by_write[part.write].append(part)
    for parts in parts_by_write.values():
        parts_by_columns[
            frozenset(table.spark.read.parquet(table.location(parts[0])).columns)
        ] += parts

    def build_select(available_cols: frozenset[str]) -> str:
        null_casts = {
            field.name: f"CAST(NULL AS {field.dataType.simpleString()}) AS "
            for field in version.schema
        }
        return "SELECT " + ", ".join(
            f"{'' if name in available_cols else null_cast}`{name}`"
            for name, null_cast in null_casts.items()
        )

    scans = [
        f"{build_select(available_cols)} FROM parquet.`{table.location(*parts)}`"
        for available_cols, parts in parts_by_columns.items()
    ]
    return " UNION ALL ".join(scans) or f"{build_select(frozenset())} WHERE false"
