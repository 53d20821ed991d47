"""Schema migrations that cast or drop columns of stored marts.

Incremental builds fail if a stored column is missing from the batch or has a different type there. A migration
rewrites the table from its own rows to restore compatibility, preserving history the sources no longer hold.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from sampletrail.functions.parsing import PARSERS
from sampletrail.models.staging import validate_parseable
from sampletrail.operators.unions import union_with_label
from sampletrail.plans.catalog import refresh_views
from sampletrail.plans.runs import RunLog
from sampletrail.plans.warehouse import PUBLISHED_TABLES, Warehouse

SUPPORTED_TYPES = ("string", *PARSERS)


def migrate_columns(
    warehouse: Warehouse,
    tables: Sequence[str],
    target_types: Mapping[str, str],
    drop_columns: Sequence[str] = (),
) -> DataFrame:
    """Cast columns to one of ``SUPPORTED_TYPES`` and drop others, atomically for each table that has them.

    Values are parsed with the staging parsers. A non-blank value that cannot be parsed aborts the migration
    before any table is modified. Tables that need no changes are not rewritten.

    Returns one row per table and original column, with its old and new types and post-migration statistics.
    """
    if (
        not tables
        or not set(tables) <= set(PUBLISHED_TABLES)
        or not set(target_types.values()) <= set(SUPPORTED_TYPES)
    ):
        raise ValueError(
            f"choose tables from {list(PUBLISHED_TABLES)} and types from {list(SUPPORTED_TYPES)}"
        )
    stored_dfs = {name: warehouse.table(name).read() for name in tables}
    run = RunLog(
        warehouse, "migration", tables=tables, retype=target_types, drop=drop_columns
    )
    with run.step("check_values"):
        migrated_dfs = {
            name: _cast_columns(df.drop(*drop_columns), target_types)
            for name, df in stored_dfs.items()
        }
    for name, df in migrated_dfs.items():
        with run.step(name):
            if df.dtypes != stored_dfs[name].dtypes:
                warehouse.table(name).replace(df)
            refresh_views(warehouse, name)
    summaries = {
        name: _summarize_migration(df.schema, warehouse.table(name).read())
        for name, df in stored_dfs.items()
    }
    return union_with_label(summaries, "table_name")


def _cast_columns(df: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    type_changes = {
        name: target_types[name]
        for name, dtype in df.dtypes
        if target_types.get(name, dtype) != dtype
    }
    string_df = df.withColumns(
        {name: col(name).cast("string") for name in type_changes}
    )
    columns_to_parse = {
        name: dtype for name, dtype in type_changes.items() if dtype in PARSERS
    }
    if columns_to_parse:
        validate_parseable(string_df, columns_to_parse)
    return string_df.withColumns(
        {name: expr(PARSERS[dtype](name)) for name, dtype in columns_to_parse.items()}
    )


def _summarize_migration(old_schema: StructType, migrated_df: DataFrame) -> DataFrame:
    new_types = dict(migrated_df.dtypes)

    def build_stats_expr(name: str) -> str:
        type_expr, count_expr = (
            (f"'{new_types[name]}'", f"count({name})")
            if name in new_types
            else ("NULL", "NULL")
        )
        min_expr, max_expr = (
            (f"min({name})", f"max({name})")
            if new_types.get(name) == "bigint"
            else ("NULL", "NULL")
        )
        return f"""struct('{name}' AS column_name, '{old_schema[name].dataType.simpleString()}' AS type_before,
            string({type_expr}) AS type_after, count(*) AS rows_after, bigint({count_expr}) AS filled_after,
            bigint({min_expr}) AS least_after, bigint({max_expr}) AS greatest_after)"""

    return migrated_df.selectExpr(
        f"array({', '.join(map(build_stats_expr, old_schema.names))}) AS figures"
    ).selectExpr("inline(figures)")
