"""Source connectors for Parquet exports and JDBC databases. Both return every column as a string."""

from __future__ import annotations

import os
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date, timedelta
from itertools import pairwise
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from sampletrail.functions.parsing import read_date
from sampletrail.functions.periods import DayRange
from sampletrail.functions.text import empty_as_null
from sampletrail.schemas import (
    CREDENTIAL_COLUMNS,
    RAW_COLUMNS,
    SHIPMENT_SOURCE_COLUMN_NAMES,
    SHIPMENTS_TABLE,
    SNAPSHOT_DATE_COLUMN,
    SNAPSHOTS_TABLE,
)
from sampletrail.session import apply_tuning_config
from sampletrail.sources.files import HadoopDirectory

# Date ranges with more days than this (e.g. from a mistyped year) are read several days per query.
_MAX_QUERIES_PER_RANGE = 1000

# Partition columns for JDBC reads of the growing tables other than snapshots.
SPLIT_COLUMNS = {SHIPMENTS_TABLE: "ngay_duyet_mau", "product_name_map": "video_id"}
ROWS_PER_QUERY = 1_000_000

ExtraColumns = Mapping[str, Sequence[str]]


class Source(Protocol):
    """Interface that a source system must implement for ingestion."""

    extracts: Mapping[str, ExtractSpec]

    def extract(self, table: str, date_range: DayRange | None = None) -> DataFrame:
        """Return a table's declared columns as strings. Snapshots can be filtered to a date range."""

    def count(self, table: str) -> int:
        """Return a table's row count."""

    def snapshots_per_day(self, date_range: DayRange | None = None) -> dict[date, int]:
        """Return the snapshot count for each parseable date, optionally within a date range."""

    def with_columns(self, extra_columns: ExtraColumns) -> Source:
        """Return a copy of this source that also extracts the given columns."""


@dataclass(frozen=True)
class ExtractSpec:
    """Extraction settings for one table: its source name, the columns to read, and their source names.

    JDBC reads are range-partitioned on ``split_by``, with about ``rows_per_query`` rows per partition.
    """

    table: str
    columns: Sequence[str]
    source_names: Mapping[str, str] = field(default_factory=dict)
    split_by: str | None = None
    rows_per_query: int = ROWS_PER_QUERY

    @property
    def raw_schema(self) -> StructType:
        """The schema of the extracted rows."""
        return StructType([StructField(name, StringType()) for name in self.columns])

    def text_of(self, column: str) -> str:
        """Return a SQL expression that casts the corresponding source column to string."""
        return f"string(`{self.source_names.get(column, column)}`)"

    def apply(self, df: DataFrame, date_range: DayRange | None = None) -> DataFrame:
        """Convert source rows to the raw schema. Values are only cast to string, with empty strings as null."""
        if date_range:
            df = df.filter(date_range.holds_text(self.text_of(SNAPSHOT_DATE_COLUMN)))
        return df.selectExpr(
            *(
                f"{empty_as_null(self.text_of(name))} AS `{name}`"
                for name in self.columns
            )
        )


# Refresh exports of the two mutable tables, stored alongside the initial exports: the latest weeks of
# snapshots and the full shipment log.
REFRESH_EXTRACTS = {
    SNAPSHOTS_TABLE: ExtractSpec("performance_refresh", RAW_COLUMNS[SNAPSHOTS_TABLE]),
    SHIPMENTS_TABLE: ExtractSpec("send_sample_refresh", RAW_COLUMNS[SHIPMENTS_TABLE]),
}
# The date of the refresh export, and the first snapshot date for which it is complete.
REFRESH_DATE = date(2026, 3, 4)
REFRESH_COMPLETE_FROM = date(2026, 2, 2)


class ExportFolder:
    """A directory with one Parquet export, ``<table>.parquet``, per source table and lookup table.

    Keyword arguments override the default ``ExtractSpec`` of the named table.
    """

    def __init__(self, spark: SparkSession, path: str, **extracts: ExtractSpec) -> None:
        self.spark = apply_tuning_config(spark)
        self.path = str(path).rstrip("/")
        self.extracts = {
            name: ExtractSpec(name, columns) for name, columns in RAW_COLUMNS.items()
        } | extracts
        self._schemas: dict[str, StructType] = {}

    def refreshed(self, *tables: str) -> ExportFolder:
        """Return a copy of this source that reads the given tables from their refresh exports."""
        return ExportFolder(
            self.spark,
            self.path,
            **self.extracts | {name: REFRESH_EXTRACTS[name] for name in tables},
        )

    def with_columns(self, extra_columns: ExtraColumns) -> ExportFolder:
        """Return a copy of this source that also extracts the given columns."""
        return ExportFolder(
            self.spark, self.path, **_add_extra_columns(self.extracts, extra_columns)
        )

    def undeclared_columns(self, table: str) -> list[str]:
        """Return the columns in a table's export that its extract spec does not declare."""
        spec = self.extracts[table]
        declared_columns = {spec.source_names.get(name, name) for name in spec.columns}
        return [
            name for name in self._read(table).columns if name not in declared_columns
        ]

    def location(self, table: str) -> str:
        """Return the path of a table's export."""
        return f"{self.path}/{self.extracts[table].table}.parquet"

    def size(self, table: str) -> int:
        """Return the size of a table's export in bytes."""
        return HadoopDirectory(self.spark, self.location(table)).size()

    def extract(self, table: str, date_range: DayRange | None = None) -> DataFrame:
        """Read an export with any column types for ingestion. A missing column raises an error."""
        return self.extracts[table].apply(self._read(table), date_range)

    def raw(self, table: str, date_range: DayRange | None = None) -> DataFrame:
        """Read a string-typed export directly as a raw table, without ingesting it first."""
        spec = self.extracts[table]
        df = self.spark.read.schema(build_export_schema(spec.columns)).parquet(
            self.location(table)
        )
        return spec.apply(df, date_range)

    def count(self, table: str) -> int:
        """Return a table's row count from its Parquet footers."""
        return self._read(table).count()

    def snapshots_per_day(self, date_range: DayRange | None = None) -> dict[date, int]:
        """Return the snapshot count for each parseable date, optionally within a date range."""
        raw_dates_df = self._read(SNAPSHOTS_TABLE).selectExpr(
            f"{self.extracts[SNAPSHOTS_TABLE].text_of(SNAPSHOT_DATE_COLUMN)} AS day"
        )
        return _parse_daily_counts(
            raw_dates_df.filter(date_range.holds_text("day") if date_range else "true")
            .groupBy("day")
            .count(),
            date_range,
        )

    def _read(self, table: str) -> DataFrame:
        """Read an export, caching its schema so that inference does not run a Spark job for every chunk."""
        if table not in self._schemas:
            self._schemas[table] = self.spark.read.parquet(self.location(table)).schema
        return self.spark.read.schema(self._schemas[table]).parquet(
            self.location(table)
        )


class JdbcSource:
    """A database containing some of the source tables. ``properties`` are passed to Spark's JDBC reader."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str],
        **extracts: ExtractSpec,
    ) -> None:
        self.spark = spark
        self.url = url
        self.properties = {"fetchsize": "10000", **properties}
        self.extracts = extracts

    def with_columns(self, extra_columns: ExtraColumns) -> JdbcSource:
        """Return a copy of this source that also extracts the given columns."""
        return JdbcSource(
            self.spark,
            self.url,
            self.properties,
            **_add_extra_columns(self.extracts, extra_columns),
        )

    def extract(self, table: str, date_range: DayRange | None = None) -> DataFrame:
        """Read only the declared columns. Growing tables are partitioned into several queries for parallelism."""
        spec = self.extracts[table]
        predicates = (
            self._snapshot_predicates(date_range)
            if table == SNAPSHOTS_TABLE
            else self._even_predicates(table)
        )
        return spec.apply(self._read(spec.table, predicates), date_range)

    def count(self, table: str) -> int:
        """Return a table's row count, pushing the count down to the database."""
        return int(
            self._read(
                f"(SELECT COUNT(*) AS n FROM {self.extracts[table].table}) counted"
            ).first()[0]
        )

    def snapshots_per_day(self, date_range: DayRange | None = None) -> dict[date, int]:
        """Return the snapshot count for each parseable date, aggregated in the database.

        The date filter is deliberately not pushed down, so these counts can reveal a query that misses rows.
        """
        table = self.extracts[SNAPSHOTS_TABLE].table
        date_column = self._column(SNAPSHOTS_TABLE, SNAPSHOT_DATE_COLUMN)
        counts_df = self._read(
            f"(SELECT {date_column}, COUNT(*) AS n FROM {table} GROUP BY {date_column}) per_day"
        )
        return _parse_daily_counts(counts_df.toDF("day", "count"), date_range)

    def _snapshot_predicates(self, date_range: DayRange | None) -> list[str] | None:
        """Build partition predicates that select each snapshot in the range, or the whole table, exactly once."""
        table = self.extracts[SNAPSHOTS_TABLE].table
        date_column = self._column(SNAPSHOTS_TABLE, SNAPSHOT_DATE_COLUMN)
        if date_range is None or date_range.last == date.max:
            return _build_exhaustive_predicates(
                date_column, sorted(self.snapshots_per_day(date_range))
            )
        chunks = date_range.chunks(
            (date_range.last - date_range.first).days // _MAX_QUERIES_PER_RANGE + 1
        )
        end = date_range.last + timedelta(1)
        predicates = _build_range_predicates(
            date_column, [*(chunk.first for chunk in chunks), end]
        )
        if (
            self._read(f"(SELECT {date_column} FROM {table}) typed").dtypes[0][1]
            != "string"
        ):
            return predicates
        # Date strings with leading spaces sort outside their date's range, in a collation-dependent order.
        (trimmed_predicate,) = _build_range_predicates(
            f"LTRIM({date_column})", [date_range.first, end]
        )
        return [
            *(
                f"{predicate} AND {date_column} NOT LIKE ' %'"
                for predicate in predicates
            ),
            f"{date_column} LIKE ' %' AND {trimmed_predicate}",
        ]

    def _even_predicates(self, table: str) -> list[str] | None:
        """Build predicates that split a table into roughly equal partitions, using the database's sort order."""
        spec = self.extracts[table]
        if (
            spec.split_by is None
            or (num_partitions := -(-self.count(table) // spec.rows_per_query)) < 2
        ):
            return None
        column = self._column(table, spec.split_by)
        ntile_query = f"SELECT {column} AS place, NTILE({num_partitions}) OVER (ORDER BY {column}) AS tile FROM {spec.table}"
        lower_bounds_df = self._read(
            f"(SELECT tile, MIN(place) AS low FROM ({ntile_query}) tiles GROUP BY tile) starts"
        )
        bounds = [
            bound
            for _, bound in sorted(
                lower_bounds_df.selectExpr("tile", "string(low)").collect()
            )[1:]
        ]
        # Skip bounds that would need dialect-specific escaping; the remaining predicates still cover every row.
        safe_bounds = [
            bound
            for bound in dict.fromkeys(bounds)
            if re.fullmatch(r"[\w .:-]+", bound or "")
        ]
        return _build_exhaustive_predicates(column, safe_bounds)

    def _column(self, table: str, column: str) -> str:
        name = self.extracts[table].source_names.get(column, column)
        if name.isascii() and name.isidentifier():
            return name
        quote = "`" if self.url.startswith(("jdbc:mysql", "jdbc:mariadb")) else '"'
        return quote + name.replace(quote, 2 * quote) + quote

    def _read(self, table: str, predicates: list[str] | None = None) -> DataFrame:
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self.properties
        )


class CombinedSource:
    """A composite of several sources. Each table is read from the first source that declares it."""

    def __init__(self, *sources: Source) -> None:
        self._systems = sources
        self._owners = {
            table: source for source in reversed(sources) for table in source.extracts
        }
        self.extracts = {
            table: source.extracts[table] for table, source in self._owners.items()
        }

    def extract(self, table: str, date_range: DayRange | None = None) -> DataFrame:
        """Read a table from the source that owns it."""
        return self._owners[table].extract(table, date_range)

    def count(self, table: str) -> int:
        """Return a table's row count from the source that owns it."""
        return self._owners[table].count(table)

    def snapshots_per_day(self, date_range: DayRange | None = None) -> dict[date, int]:
        """Return the daily snapshot counts from the source that owns the snapshots table."""
        return self._owners[SNAPSHOTS_TABLE].snapshots_per_day(date_range)

    def with_columns(self, extra_columns: ExtraColumns) -> CombinedSource:
        """Return a copy of this source that also extracts the given columns."""
        return CombinedSource(
            *(source.with_columns(extra_columns) for source in self._systems)
        )


def databases(
    spark: SparkSession, db_configs: Sequence[Mapping[str, Any]]
) -> CombinedSource:
    """Build a combined JDBC source from a list of ``{"url", "properties", "tables"}`` configs.

    ``tables`` maps a raw table to ``{"table", "extra_columns", "source_names", "split_by", "rows_per_query"}``,
    all optional. Values in ``properties`` may reference environment variables as ``${NAME}``, which keeps
    passwords out of config files.
    """

    def build_extract_spec(name: str, table_config: Mapping[str, Any]) -> ExtractSpec:
        default_source_names = (
            SHIPMENT_SOURCE_COLUMN_NAMES if name == SHIPMENTS_TABLE else {}
        )
        partition_args = table_config.get(
            "split_by", SPLIT_COLUMNS.get(name)
        ), table_config.get("rows_per_query", ROWS_PER_QUERY)
        return ExtractSpec(
            table_config.get("table", name),
            RAW_COLUMNS[name],
            table_config.get("source_names", default_source_names),
            *partition_args,
        )

    def build_jdbc_source(db_config: Mapping[str, Any]) -> JdbcSource:
        properties = {
            key: os.path.expandvars(value)
            for key, value in db_config.get("properties", {}).items()
        }
        extracts = {
            name: build_extract_spec(name, table_config)
            for name, table_config in db_config["tables"].items()
        }
        extra_columns = {
            name: table_config.get("extra_columns", ())
            for name, table_config in db_config["tables"].items()
        }
        return JdbcSource(spark, db_config["url"], properties, **extracts).with_columns(
            extra_columns
        )

    return CombinedSource(*map(build_jdbc_source, db_configs))


def build_export_schema(columns: Sequence[str]) -> str:
    """Return the DDL schema of a string-typed export. ``rule_no`` is the only non-string column."""
    return ", ".join(
        f"`{name}` {'BIGINT' if name == 'rule_no' else 'STRING'}" for name in columns
    )


def _add_extra_columns(
    extracts: Mapping[str, ExtractSpec], extra_columns: ExtraColumns
) -> dict[str, ExtractSpec]:
    if unknown_tables := [table for table in extra_columns if table not in RAW_COLUMNS]:
        raise ValueError(
            f"unknown tables {unknown_tables}; choose from {list(RAW_COLUMNS)}"
        )
    if credential_columns := [
        name
        for name in extra_columns.get("staff_users", ())
        if name.lower() in CREDENTIAL_COLUMNS
    ]:
        raise ValueError(
            f"the columns {credential_columns} of staff_users must never be landed"
        )
    return {
        table: replace(
            spec,
            columns=tuple(
                dict.fromkeys([*spec.columns, *extra_columns.get(table, ())])
            ),
        )
        for table, spec in extracts.items()
    }


def _build_range_predicates(column: str, bounds: Sequence[object]) -> list[str]:
    return [
        f"{column} >= '{low}' AND {column} < '{high}'" for low, high in pairwise(bounds)
    ]


def _build_exhaustive_predicates(
    column: str, bounds: Sequence[object]
) -> list[str] | None:
    if not bounds:
        return None
    return [
        *_build_range_predicates(column, bounds),
        f"{column} < '{bounds[0]}' OR {column} IS NULL",
        f"{column} >= '{bounds[-1]}'",
    ]


def _parse_daily_counts(
    counts_df: DataFrame, date_range: DayRange | None
) -> dict[date, int]:
    parsed_df = counts_df.selectExpr(
        f"{read_date('string(day)')} AS day", "bigint(count) AS count"
    )
    effective_range = date_range or DayRange(date.min)
    daily_counts = parsed_df.groupBy("day").sum("count").collect()
    return {
        day: row_count
        for day, row_count in daily_counts
        if day is not None and effective_range.first <= day <= effective_range.last
    }
