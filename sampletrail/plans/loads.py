"""Load source tables and manually maintained lookups into the raw layer, where all columns are strings.

Loads follow write-audit-publish: rows are written first and committed only if the row count matches the source.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from sampletrail.functions.periods import DayRange
from sampletrail.operators.incremental import (
    split_at_range_boundaries,
    evolve_schema,
    replace_days,
)
from sampletrail.operators.unions import union_with_label
from sampletrail.plans.warehouse import Warehouse
from sampletrail.schemas import LOOKUP_COLUMNS, SNAPSHOTS_TABLE, SOURCE_COLUMNS
from sampletrail.session import run_with_bounded_concurrency, run_concurrently
from sampletrail.sources.sheets import read_csv
from sampletrail.sources.systems import Source
from sampletrail.sources.table import Partition, Table, TableVersion, get_day_slot_range

log = logging.getLogger(__name__)

# An interrupted load loses at most the in-flight chunks.
MAX_CONCURRENT_CHUNKS = 6


class RowCountMismatch(RuntimeError):
    """Raised when the written row count differs from the source row count."""


@dataclass(frozen=True)
class LoadReport:
    """Summary of the changes a load made to a raw table."""

    table: str
    rows_removed: int
    rows_added: int
    new_columns: list[str]
    days: DayRange | None = None


def resolve_snapshot_window(
    date_from: date | None = None,
    date_to: date | None = None,
    days: int | None = None,
    as_of: date | None = None,
) -> DayRange | None:
    """Resolve load arguments to a date range, or None to load all rows."""
    if days is not None:
        if date_from or date_to:
            raise ValueError("give either a number of days or a range, not both")
        if as_of is None:
            raise ValueError("a number of days needs an as-of date")
        return DayRange.trailing(as_of, days)
    if date_from and date_to:
        return DayRange(date_from, date_to)
    if date_from or date_to:
        raise ValueError("a range needs both ends")
    return None


def load_raw(
    warehouse: Warehouse,
    source: Source,
    tables: Sequence[str] = tuple(SOURCE_COLUMNS),
    window: DayRange | None = None,
    chunk_days: int | None = None,
) -> list[LoadReport]:
    """Load source tables concurrently. ``window`` and ``chunk_days`` apply only to the snapshots table."""
    if unknown_tables := [name for name in tables if name not in SOURCE_COLUMNS]:
        raise ValueError(
            f"unknown source tables {unknown_tables}; choose from {list(SOURCE_COLUMNS)}"
        )
    if chunk_days is not None:
        _validate_chunk_size(chunk_days)

    def load_table(table: str) -> LoadReport:
        if table == SNAPSHOTS_TABLE and chunk_days:
            return load_chunked(warehouse, source, chunk_days, window)
        if table == SNAPSHOTS_TABLE and window:
            return load_days(warehouse, source, window)
        return load_whole(warehouse, source, table)

    return run_concurrently(
        warehouse.spark,
        *(partial(load_table, table) for table in dict.fromkeys(tables)),
    )


def load_lookups(warehouse: Warehouse, source: Source) -> list[LoadReport]:
    """Load the manually maintained lookup tables available in the source."""
    available_tables = [table for table in LOOKUP_COLUMNS if table in source.extracts]
    return run_concurrently(
        warehouse.spark,
        *(partial(load_whole, warehouse, source, table) for table in available_tables),
    )


def load_whole(warehouse: Warehouse, source: Source, table: str) -> LoadReport:
    """Overwrite a raw table with a full extract from the source."""
    return overwrite_raw_table(
        warehouse, table, source.extract(table), partial(source.count, table)
    )


def load_lookup_csv(warehouse: Warehouse, table: str, path: str) -> LoadReport:
    """Load a manually maintained lookup table from CSV."""
    return overwrite_raw_table(
        warehouse, table, read_csv(warehouse.spark, path, LOOKUP_COLUMNS[table])
    )


def overwrite_raw_table(
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    count_source_rows: Callable[[], int] | None = None,
) -> LoadReport:
    """Overwrite a raw table with schema evolution: add new columns and keep missing ones as null.

    ``count_source_rows`` returns the expected row count. If omitted, ``df`` is scanned a second time to count it.
    """
    target = warehouse.table(table)
    base_version = target.current()
    schema = evolve_schema(base_version.schema, df.schema, allow_missing=True)
    written_partitions, expected_count, removed_count = run_concurrently(
        warehouse.spark,
        lambda: target.write(df),
        count_source_rows or df.count,
        lambda: (
            target.scan(base_version.parts, schema).count() if base_version.parts else 0
        ),
    )
    _validate_row_count(target, written_partitions, df, expected_count)
    target.commit(base_version, schema, written_partitions)
    return _build_load_report(table, base_version, df, removed_count, expected_count)


def load_days(warehouse: Warehouse, source: Source, days: DayRange) -> LoadReport:
    """Overwrite the raw snapshots in a date range. Dates missing from the source end up empty."""
    target = warehouse.table(SNAPSHOTS_TABLE)
    base_version = target.require()
    source_df = source.extract(SNAPSHOTS_TABLE, days)
    written_partitions, expected_count, removed_count = run_concurrently(
        warehouse.spark,
        lambda: target.write(source_df, [get_day_slot_range(days)]),
        lambda: sum(source.snapshots_per_day(days).values()),
        warehouse.raw(SNAPSHOTS_TABLE, days).count,
    )
    _validate_row_count(target, written_partitions, source_df, expected_count)
    replace_days(target, days, written_partitions, source_df.schema)
    return _build_load_report(
        SNAPSHOTS_TABLE, base_version, source_df, removed_count, expected_count, days
    )


def load_chunked(
    warehouse: Warehouse, source: Source, chunk_days: int, days: DayRange | None = None
) -> LoadReport:
    """Reload ``days`` (by default the source's full date range) in chunks of ``chunk_days`` days.

    Each chunk is extracted in a separate job, validated by row count and committed, oldest first. Committed
    chunks survive an interruption; rerun the load, or resume from the day after the last logged chunk.

    Existing raw rows with a null or out-of-range date are preserved. Source rows with a null date are never loaded.
    """
    _validate_chunk_size(chunk_days)
    target = warehouse.table(SNAPSHOTS_TABLE)
    base_version = target.current()
    empty_df = target.scan([], source.extracts[SNAPSHOTS_TABLE].raw_schema)
    if base_version.number == 0:
        target.commit(base_version, empty_df.schema, [])

    daily_counts = source.snapshots_per_day(days)
    if days is None and not daily_counts:
        return LoadReport(SNAPSHOTS_TABLE, 0, 0, [])
    days = days or DayRange(min(daily_counts), max(daily_counts))
    chunks = days.chunks(chunk_days)
    chunk_counts = Counter()
    for day, count in daily_counts.items():
        chunk_counts[chunks[(day - days.first).days // chunk_days]] += count

    def write_chunk(chunk: DayRange) -> tuple[DayRange, list[Partition]]:
        chunk_df = source.extract(SNAPSHOTS_TABLE, chunk)
        written_partitions = target.write(chunk_df, [get_day_slot_range(chunk)])
        _validate_row_count(target, written_partitions, chunk_df, chunk_counts[chunk])
        return chunk, written_partitions

    removed_count = (
        warehouse.raw(SNAPSHOTS_TABLE, days).count() if base_version.parts else 0
    )
    chunks_to_load = [
        chunk
        for chunk in chunks
        if chunk_counts[chunk] or _filter_partitions_by_date(base_version.parts, chunk)
    ]
    split_at_range_boundaries(target, chunks_to_load)
    for chunk, written_partitions in run_with_bounded_concurrency(
        warehouse.spark,
        (partial(write_chunk, c) for c in chunks_to_load),
        MAX_CONCURRENT_CHUNKS,
    ):
        replace_days(target, chunk, written_partitions, empty_df.schema)
        log.info(
            "%s: stored %d rows of %s to %s",
            SNAPSHOTS_TABLE,
            chunk_counts[chunk],
            chunk.first,
            chunk.last,
        )
    return _build_load_report(
        SNAPSHOTS_TABLE,
        base_version,
        empty_df,
        removed_count,
        chunk_counts.total(),
        days,
    )


def compare_row_counts(
    warehouse: Warehouse, source: Source, window: DayRange | None = None
) -> DataFrame:
    """Return source and raw-layer row counts per table. ``window`` applies only to the snapshots table."""

    def count_source_and_raw_rows(table: str) -> DataFrame:
        days = window if table == SNAPSHOTS_TABLE else None
        flags_df = source.extract(table, days).selectExpr("false AS landed")
        if warehouse.table(table).exists():
            flags_df = flags_df.union(warehouse.raw(table, days).selectExpr("true"))
        return flags_df.selectExpr(
            "count_if(NOT landed) AS source_rows", "count_if(landed) AS landed_rows"
        )

    available_tables = [table for table in SOURCE_COLUMNS if table in source.extracts]
    return union_with_label(
        {table: count_source_and_raw_rows(table) for table in available_tables},
        "table_name",
    )


def _filter_partitions_by_date(
    partitions: Sequence[Partition], days: DayRange
) -> list[Partition]:
    first_slot, last_slot = get_day_slot_range(days)
    return [
        partition
        for partition in partitions
        if partition.overlaps(first_slot, last_slot)
    ]


def _validate_chunk_size(chunk_days: int) -> None:
    if chunk_days <= 0:
        raise ValueError("the chunk size must be above 0")


def _validate_row_count(
    target: Table,
    written_partitions: Sequence[Partition],
    df: DataFrame,
    expected_count: int,
) -> None:
    actual_count = target.scan(written_partitions, df.schema).count()
    if actual_count != expected_count:
        raise RowCountMismatch(
            f"{target.path}: the source holds {expected_count} rows, but {actual_count} were written"
        )


def _build_load_report(
    table: str,
    base_version: TableVersion,
    df: DataFrame,
    removed_count: int,
    added_count: int,
    days: DayRange | None = None,
) -> LoadReport:
    new_columns = [
        name
        for name in df.columns
        if base_version.number and name not in base_version.schema.names
    ]
    log.info(
        "%s: removed %d rows and added %d; new columns: %s",
        table,
        removed_count,
        added_count,
        new_columns,
    )
    return LoadReport(table, removed_count, added_count, new_columns, days)
