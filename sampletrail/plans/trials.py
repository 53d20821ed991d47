"""Trial runs that execute a warehouse job on an export directory and return its stored output.

Each trial uses a new warehouse in the shared scratch directory, so a job's output can be inspected without
modifying a real warehouse. Incremental trials start from the initial export and then apply the refreshed one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sampletrail.audits.marts import drift_by_day
from sampletrail.functions.aggregates import summarize, total
from sampletrail.functions.parsing import read_date
from sampletrail.functions.periods import DayRange
from sampletrail.models import identity
from sampletrail.models.staging import stage_snapshots
from sampletrail.operators.materialize import materialize
from sampletrail.operators.profile import profile_text_columns
from sampletrail.operators.unions import union_with_label
from sampletrail.plans import catalog, loads
from sampletrail.plans.builds import Scope, build
from sampletrail.plans.graph import Models, StoredModels
from sampletrail.plans.repairs import repair_attribution
from sampletrail.plans.runs import run_daily, run_full_rebuild
from sampletrail.plans.warehouse import PUBLISHED_TABLES, Layout, Warehouse
from sampletrail.schemas import (
    SHIPMENTS_TABLE,
    SNAPSHOT_DATE_COLUMN,
    SNAPSHOTS_TABLE,
    SOURCE_COLUMNS,
)
from sampletrail.session import new_scratch_path, run_concurrently
from sampletrail.sources.systems import REFRESH_DATE, ExportFolder

# Date range whose metrics are restated in the refreshed export.
RESTATED_DAYS = DayRange(date(2026, 2, 16), date(2026, 3, 2))


def create_scratch_warehouse(
    spark: SparkSession, export_dir: str
) -> tuple[Warehouse, ExportFolder]:
    """Create an empty warehouse partitioned for the export size, and return it with the export source."""
    exports = ExportFolder(spark, export_dir)
    layout = Layout.for_size(exports.size(SNAPSHOTS_TABLE))
    return Warehouse(spark, new_scratch_path(spark, "warehouse"), layout), exports


def create_populated_warehouse(
    spark: SparkSession,
    export_dir: str,
    downstream_tables: Sequence[str] = ("mart_data_agg",),
) -> tuple[Warehouse, ExportFolder]:
    """Build the raw layer, name map, wide mart and ``downstream_tables``; return the warehouse and export source."""
    warehouse, exports = create_scratch_warehouse(spark, export_dir)

    def build_wide_mart() -> Models:
        models = Models(
            exports,
            name_map=build(warehouse, "creator_name_map", Models(exports)).read(),
        )
        build(warehouse, "mart_data", models)
        return models

    source_models, *_ = run_concurrently(
        spark,
        build_wide_mart,
        partial(loads.load_raw, warehouse, exports),
        partial(loads.load_lookups, warehouse, exports),
    )
    stored_models = StoredModels(warehouse)
    stored_models.intervals, stored_models.timeline = (
        source_models.intervals,
        source_models.timeline,
    )
    stored_models.placed_wide_mart = source_models.placed_wide_mart
    for name in downstream_tables:
        build(warehouse, name, stored_models)
    return warehouse, exports


def later_export(exports: ExportFolder) -> ExportFolder:
    """Return the refreshed export of the snapshots and shipment log, including any new shipment columns."""
    refreshed = exports.refreshed(SNAPSHOTS_TABLE, SHIPMENTS_TABLE)
    return refreshed.with_columns(
        {SHIPMENTS_TABLE: refreshed.undeclared_columns(SHIPMENTS_TABLE)}
    )


def load_raw_full(spark: SparkSession, export_dir: str) -> DataFrame:
    """Load all source tables and return the row, non-null and character counts of each raw column."""
    warehouse, exports = create_scratch_warehouse(spark, export_dir)
    loads.load_raw(warehouse, exports)
    return union_with_label(
        {name: profile_text_columns(warehouse.raw(name)) for name in SOURCE_COLUMNS},
        "table_name",
    )


def load_raw_range(
    spark: SparkSession, export_dir: str, days: DayRange = RESTATED_DAYS
) -> DataFrame:
    """Reload a snapshot date range and return daily row counts before and after, plus views after the reload."""
    warehouse, exports = create_scratch_warehouse(spark, export_dir)
    loads.load_raw(warehouse, exports, [SNAPSHOTS_TABLE])
    before_df = stage_snapshots(warehouse.raw(SNAPSHOTS_TABLE)).selectExpr(
        SNAPSHOT_DATE_COLUMN, "0L AS vv"
    )
    loads.load_days(warehouse, exports.refreshed(SNAPSHOTS_TABLE), days)
    after_df = stage_snapshots(warehouse.raw(SNAPSHOTS_TABLE)).select(
        SNAPSHOT_DATE_COLUMN, "vv"
    )
    return summarize(
        union_with_label({"before": before_df, "after": after_df}, "state"),
        [SNAPSHOT_DATE_COLUMN],
        rows_before="count_if(state = 'before')",
        rows_after="count_if(state = 'after')",
        views_after=total("vv"),
    ).withColumnRenamed(SNAPSHOT_DATE_COLUMN, "snapshot_date")


def load_raw_days(
    spark: SparkSession, export_dir: str, as_of: date = REFRESH_DATE, days: int = 7
) -> DataFrame:
    """Return the raw snapshots after the daily extract overwrites the lookback window."""
    warehouse, exports = create_scratch_warehouse(spark, export_dir)
    loads.load_raw(warehouse, exports, [SNAPSHOTS_TABLE])
    loads.load_days(
        warehouse,
        exports.refreshed(SNAPSHOTS_TABLE),
        loads.resolve_snapshot_window(days=days, as_of=as_of),
    )
    return warehouse.raw(SNAPSHOTS_TABLE)


def load_raw_chunked(
    spark: SparkSession, export_dir: str, chunk_days: int = 30
) -> DataFrame:
    """Backfill history into a raw table that holds only recent dates, and return the row count per chunk.

    Chunk 0 counts the stored rows that fall outside every chunk.
    """
    warehouse, exports = create_scratch_warehouse(spark, export_dir)
    loads.load_raw(warehouse, exports.refreshed(SNAPSHOTS_TABLE), [SNAPSHOTS_TABLE])
    date_range = loads.load_chunked(warehouse, exports, chunk_days).days

    start, end = (
        (f"DATE'{date_range.first}'", f"DATE'{date_range.last}'")
        if date_range
        else ("date(NULL)", "date(NULL)")
    )
    chunk_ids_df = spark.range(
        1 + len(date_range.chunks(chunk_days)) if date_range else 1
    )
    chunks_df = chunk_ids_df.selectExpr(
        "int(id) AS chunk_no",
        f"if(id = 0, NULL, date_add({start}, int(id - 1) * {chunk_days})) AS date_from",
    ).selectExpr(
        "*",
        f"if(chunk_no = 0, NULL, least(date_add(date_from, {chunk_days - 1}), {end})) AS date_to",
    )
    chunk_no_expr = f"int(if(day BETWEEN {start} AND {end}, datediff(day, {start}) DIV {chunk_days} + 1, 0))"
    daily_counts_df = (
        warehouse.raw(SNAPSHOTS_TABLE)
        .selectExpr(f"{read_date(SNAPSHOT_DATE_COLUMN)} AS day")
        .groupBy("day")
        .count()
    )
    joined_df = chunks_df.join(
        daily_counts_df.selectExpr(f"{chunk_no_expr} AS chunk_no", "count"),
        "chunk_no",
        "left",
    )
    return summarize(joined_df, chunks_df.columns, row_count=total("count"))


def load_raw_new_column(
    spark: SparkSession, export_dir: str, excluded_columns: Sequence[str] = ("sdt",)
) -> DataFrame:
    """Return the raw shipments after a reload that adds a new column and stops extracting ``excluded_columns``."""
    warehouse, exports = create_scratch_warehouse(spark, export_dir)
    loads.load_raw(warehouse, exports, [SHIPMENTS_TABLE])
    full_extract = later_export(exports).extracts[SHIPMENTS_TABLE]
    extract = replace(
        full_extract,
        columns=[name for name in full_extract.columns if name not in excluded_columns],
    )
    loads.load_raw(
        warehouse,
        ExportFolder(spark, export_dir, send_sample=extract),
        [SHIPMENTS_TABLE],
    )
    return warehouse.raw(SHIPMENTS_TABLE)


def creator_name_map(spark: SparkSession, export_dir: str) -> DataFrame:
    """Build the initial name map: each creator's handles with their first and last seen dates."""
    return _run_initial_build(spark, export_dir, "creator_name_map")


def creator_name_map_upsert(
    spark: SparkSession, export_dir: str, as_of: date = REFRESH_DATE, days: int = 7
) -> DataFrame:
    """Return the name map after upserting the handles from the lookback window."""
    warehouse, exports = create_scratch_warehouse(spark, export_dir)
    build(warehouse, "creator_name_map", Models(exports))
    scope = Scope(as_of, days)
    reloaded_models = Models(exports, snapshots=_read_recent_snapshots(exports, scope))
    return build(warehouse, "creator_name_map", reloaded_models, scope).read()


def creator_name_map_guard(
    spark: SparkSession, export_dir: str, as_of: date = REFRESH_DATE
) -> DataFrame:
    """Return the name map after a full refresh from a source with purged history; all handles are retained."""
    warehouse, exports = create_scratch_warehouse(spark, export_dir)
    build(warehouse, "creator_name_map", Models(exports))
    purged_models = Models(exports.refreshed(SNAPSHOTS_TABLE))
    name_map_table = build(
        warehouse, "creator_name_map", purged_models, Scope(as_of, full_refresh=True)
    )
    return identity.with_resolves_flag(name_map_table.read())


def dim_creator(spark: SparkSession, export_dir: str) -> DataFrame:
    """Build the creator dimension: each creator with their latest handle."""
    return _run_initial_build(spark, export_dir, "dim_creator")


def dim_pic(spark: SparkSession, export_dir: str) -> DataFrame:
    """Build the staff dimension, excluding account credentials."""
    return _run_initial_build(spark, export_dir, "dim_pic")


def mart_data(spark: SparkSession, export_dir: str) -> DataFrame:
    """Build the wide mart: every snapshot with its product, attributed sample, age bucket and creator class."""
    return _run_initial_build(spark, export_dir, "mart_data")


def mart_data_incremental(
    spark: SparkSession, export_dir: str, as_of: date = REFRESH_DATE, days: int = 7
) -> DataFrame:
    """Return the wide mart after upserting the lookback window, keyed by video and snapshot date."""
    warehouse, exports = create_scratch_warehouse(spark, export_dir)
    _build_and_update_wide_mart(warehouse, exports, Scope(as_of, days))
    return warehouse.table("mart_data").read()


def incremental_drift(
    spark: SparkSession, export_dir: str, as_of: date = REFRESH_DATE, days: int = 7
) -> DataFrame:
    """Return the snapshot dates on which the incrementally updated wide mart differs from a full refresh."""
    (warehouse, exports), scope = create_scratch_warehouse(spark, export_dir), Scope(
        as_of, days
    )
    before, after = _build_and_update_wide_mart(warehouse, exports, scope)
    history_df = before.snapshots.filter(
        f"{scope.recent_days().holds(SNAPSHOT_DATE_COLUMN)} IS NOT TRUE"
    )
    return drift_by_day(
        warehouse.table("mart_data").read(),
        after.widen(history_df.unionByName(after.snapshots)),
    )


def mart_data_agg(spark: SparkSession, export_dir: str) -> DataFrame:
    """Build the aggregate mart: six measures summed per video, month, ISO week and attribution."""
    return _run_initial_build(spark, export_dir, "mart_data_agg")


def mart_data_agg_recent(
    spark: SparkSession, export_dir: str, as_of: date = REFRESH_DATE, days: int = 7
) -> DataFrame:
    """Return the aggregate mart after recomputing the current and previous month from the updated wide mart."""
    warehouse, exports = create_scratch_warehouse(spark, export_dir)
    scope = Scope(as_of, days)
    before, after = _get_models_before_and_after_load(exports, scope)
    run_concurrently(spark, lambda: before.whole_wide_mart, lambda: after.timeline)

    def update_wide_mart() -> None:
        # The aggregate update reads only these months, so skip writing the others.
        warehouse.table("mart_data").replace(
            before.wide_mart_in(*scope.aggregate_months())
        )
        build(warehouse, "mart_data", after, scope)

    run_concurrently(
        spark, partial(build, warehouse, "mart_data_agg", before), update_wide_mart
    )
    return build(warehouse, "mart_data_agg", StoredModels(warehouse), scope).read()


def mart_data_agg_months(
    spark: SparkSession,
    export_dir: str,
    months: str | Sequence[str] = ("2025-10", "2025-12"),
) -> DataFrame:
    """Return the aggregate mart after backfilling ``months`` from the corrected shipment log."""
    warehouse, exports = create_scratch_warehouse(spark, export_dir)
    before = Models(exports)
    after = before.with_shipment_log(
        exports.refreshed(SHIPMENTS_TABLE).raw(SHIPMENTS_TABLE)
    )
    run_concurrently(
        spark,
        partial(build, warehouse, "mart_data_agg", before),
        lambda: after.timeline,
    )
    return build(warehouse, "mart_data_agg", after, Scope(months=months)).read()


def mart_new_video(spark: SparkSession, export_dir: str) -> DataFrame:
    """Build the video mart: each video posted after a sample, with its attribution and lifetime totals."""
    return _run_initial_build(spark, export_dir, "mart_new_video")


def mart_send_sample(spark: SparkSession, export_dir: str) -> DataFrame:
    """Build the shipment mart: each shipment with its count of resulting videos, excluding PII."""
    return _run_initial_build(spark, export_dir, "mart_send_sample")


def full_rebuild(spark: SparkSession, export_dir: str) -> DataFrame:
    """Run the weekly rebuild and return the row count, video count and revenue of each published table."""
    warehouse, exports = create_scratch_warehouse(spark, export_dir)
    run_full_rebuild(warehouse, exports)
    metrics_by_table = {
        "mart_data": ("count(DISTINCT video_id)", total("video_revenue")),
        "mart_data_agg": ("count(DISTINCT video_id)", total("gmv")),
        "mart_new_video": ("count(DISTINCT video_id)", total("gmv")),
        "mart_send_sample": (total("so_video_ket_qua"), "bigint(NULL)"),
    }

    def summarize_table(name: str) -> DataFrame:
        videos, revenue = metrics_by_table.get(name, ("bigint(NULL)", "bigint(NULL)"))
        return summarize(
            warehouse.table(name).read(),
            [],
            row_count="count(*)",
            videos=videos,
            revenue=revenue,
        )

    return union_with_label(
        {name: summarize_table(name) for name in PUBLISHED_TABLES}, "table_name"
    )


def daily_run(
    spark: SparkSession, export_dir: str, as_of: date = REFRESH_DATE, days: int = 7
) -> DataFrame:
    """Return the video mart after a daily run on the refreshed export."""
    warehouse, exports = create_populated_warehouse(spark, export_dir)
    run_daily(warehouse, later_export(exports), as_of, days)
    return warehouse.table("mart_new_video").read()


def publish_marts(
    spark: SparkSession, export_dir: str, schema: str = catalog.DEFAULT_SCHEMA
) -> DataFrame:
    """Profile the columns of the published tables before and after a daily run.

    This repoints the catalog entries in ``schema`` to the scratch warehouse, so use another schema in a live catalog.
    """
    warehouse, exports = create_populated_warehouse(
        spark, export_dir, PUBLISHED_TABLES[2:]
    )
    catalog.publish(warehouse, schema)
    before_df = materialize(catalog.profile_published_columns(spark, schema))
    run_daily(warehouse, later_export(exports), REFRESH_DATE)
    return union_with_label(
        {
            "first": before_df,
            "updated": catalog.profile_published_columns(spark, schema),
        },
        "edition",
    )


def attribution_repair(spark: SparkSession, export_dir: str) -> DataFrame:
    """Reattribute all history using the refreshed shipment log and return the changes per mart and month."""
    warehouse, exports = create_populated_warehouse(
        spark, export_dir, ("mart_data_agg", "mart_new_video", "mart_send_sample")
    )
    return repair_attribution(warehouse, later_export(exports))


def _run_initial_build(
    spark: SparkSession, export_dir: str, table_name: str
) -> DataFrame:
    warehouse, exports = create_scratch_warehouse(spark, export_dir)
    return build(warehouse, table_name, Models(exports)).read()


def _read_recent_snapshots(exports: ExportFolder, scope: Scope) -> DataFrame:
    """Simulate the daily load: stage the refreshed export's window plus the initial export's future-dated rows."""
    window = DayRange.trailing(scope.as_of, scope.days)
    future_dated_df = exports.raw(SNAPSHOTS_TABLE, DayRange(window.last + timedelta(1)))
    return stage_snapshots(
        exports.refreshed(SNAPSHOTS_TABLE)
        .raw(SNAPSHOTS_TABLE, window)
        .union(future_dated_df)
    )


def _get_models_before_and_after_load(
    exports: ExportFolder, scope: Scope
) -> tuple[Models, Models]:
    """Return the models for the initial export and for the recent snapshots with the refreshed shipment log."""
    before = Models(exports)
    recent_df = _read_recent_snapshots(exports, scope)
    name_map_df, (rules, notes) = run_concurrently(
        exports.spark,
        partial(before.pinned, "name_map"),
        partial(before.together, "rules", "video_notes"),
    )
    merged_df = identity.upsert_names(name_map_df, identity.name_map(recent_df))
    after = Models(
        exports.refreshed(SHIPMENTS_TABLE),
        snapshots=recent_df,
        name_map=merged_df,
        rules=rules,
        video_notes=notes,
    )
    return before, after


def _build_and_update_wide_mart(
    warehouse: Warehouse, exports: ExportFolder, scope: Scope
) -> tuple[Models, Models]:
    before, after = _get_models_before_and_after_load(exports, scope)
    run_concurrently(
        exports.spark,
        partial(build, warehouse, "mart_data", before),
        lambda: after.timeline,
    )
    build(warehouse, "mart_data", after, scope)
    return before, after
