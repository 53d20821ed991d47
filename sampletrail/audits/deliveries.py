"""Audits of the data delivered by the source systems."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sampletrail.functions.aggregates import summarize, total, sum_measures
from sampletrail.functions.parsing import read_date
from sampletrail.functions.periods import DayRange
from sampletrail.models.staging import find_unparseable_cells
from sampletrail.operators.checks import repeated_keys
from sampletrail.operators.compare import count_copies, count_copies_by_digest
from sampletrail.operators.materialize import broadcast_if_small, materialize
from sampletrail.operators.unions import union_with_label
from sampletrail.plans.graph import open_models
from sampletrail.schemas import (
    PII_COLUMNS,
    SHIPMENT_TYPES,
    SHIPMENTS_TABLE,
    SNAPSHOT_DATE_COLUMN,
    SNAPSHOT_KEY,
    SNAPSHOT_TYPES,
    SNAPSHOTS_TABLE,
)
from sampletrail.sources.systems import REFRESH_COMPLETE_FROM, Source

_SUMMED_FIGURES = ("vv", "count_order", "video_revenue")


def unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unparseable dates and numbers that would fail a strict run, with a row count for each."""
    models = open_models(spark, data_dir)
    unparseable_by_table = {
        SNAPSHOTS_TABLE: find_unparseable_cells(
            models.raw(SNAPSHOTS_TABLE), SNAPSHOT_TYPES
        ),
        SHIPMENTS_TABLE: find_unparseable_cells(
            models.raw(SHIPMENTS_TABLE), SHIPMENT_TYPES
        ),
    }
    group_keys = ["table_name", "column_name", "raw_value"]
    return summarize(
        union_with_label(unparseable_by_table, "table_name"),
        group_keys,
        row_count="count(*)",
    )


def repeated_snapshot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate (video, day) keys with their row counts and the views added by exact duplicates.

    Duplicates are detected on the two key columns first, so only the matching rows are compared in full.
    """
    snapshots = open_models(spark, data_dir).snapshots
    duplicate_keys = broadcast_if_small(
        materialize(repeated_keys(snapshots, *SNAPSHOT_KEY))
    )
    distinct_rows = summarize(
        snapshots.join(duplicate_keys, list(SNAPSHOT_KEY)),
        snapshots.columns,
        copies="count(*)",
    )
    return summarize(
        distinct_rows,
        SNAPSHOT_KEY,
        row_count="sum(copies)",
        distinct_rows="count(*)",
        copied_views=total("vv * (copies - 1)"),
    )


def metric_cumulative_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each metric decreases between a video's snapshot days. Cumulative metrics never would.

    Every sum in the marts assumes daily values. Snapshots are aggregated to one row per video and day before
    sorting, so the size of a window partition is bounded by the number of days.
    """
    snapshots = open_models(spark, data_dir).snapshots.dropna(subset=SNAPSHOT_KEY)
    daily = summarize(
        snapshots, SNAPSHOT_KEY, **{name: f"sum({name})" for name in _SUMMED_FIGURES}
    )
    video_window = f"OVER (PARTITION BY video_id ORDER BY {SNAPSHOT_DATE_COLUMN})"
    decrease_flags = daily.selectExpr(
        "video_id",
        *(
            f"{name} < lag({name}) IGNORE NULLS {video_window} AS {name}"
            for name in _SUMMED_FIGURES
        ),
    )
    per_video = summarize(
        decrease_flags,
        ["video_id"],
        **{f"{name}_steps": f"count({name})" for name in _SUMMED_FIGURES},
        **{f"{name}_falls": f"count_if({name})" for name in _SUMMED_FIGURES},
    )
    summary_exprs = [
        f"""struct('{name}' AS metric,
            {total(f"{name}_steps")} AS step_count,
            {total(f"{name}_falls")} AS falling_steps,
            count_if({name}_steps > 0) AS videos,
            count_if({name}_steps > 0 AND {name}_falls = 0) AS never_falling_videos)"""
        for name in _SUMMED_FIGURES
    ]
    return per_video.selectExpr(
        f"array({', '.join(summary_exprs)}) AS verdicts"
    ).selectExpr("inline(verdicts)")


def missing_snapshot_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps between each brand's snapshot dates, as date ranges to backfill."""
    snapshot_days = open_models(spark, data_dir).snapshots.selectExpr(
        "brand", f"{SNAPSHOT_DATE_COLUMN} AS day"
    )
    return (
        snapshot_days.dropna()
        .distinct()
        .selectExpr("*", "lead(day) OVER (PARTITION BY brand ORDER BY day) AS next_day")
        .selectExpr(
            "brand",
            "date_add(day, 1) AS date_from",
            "date_sub(next_day, 1) AS date_to",
            "datediff(next_day, day) - 1 AS missing_days",
        )
        .filter("missing_days > 0")
    )


def reconcile_daily_rows(landed: DataFrame, source: DataFrame) -> DataFrame:
    """Count each side's raw rows and unmatched rows per snapshot date, matching identical rows one to one."""
    return summarize(
        count_copies_by_digest(
            landed,
            source,
            list(SNAPSHOT_TYPES),
            snapshot_date=read_date(SNAPSHOT_DATE_COLUMN),
        ),
        ["snapshot_date"],
        **sum_measures(
            landed_rows="left_copies",
            source_rows="right_copies",
            only_landed="greatest(left_copies - right_copies, 0)",
            only_source="greatest(right_copies - left_copies, 0)",
        ),
        in_sync="every(left_copies = right_copies)",
    )


def load_reconciliation(
    spark: SparkSession,
    data_dir: str,
    source: Source | None = None,
    since: date | None = None,
) -> DataFrame:
    """Reconcile the landed snapshots against the source by date to find the dates that need a reload.

    Compares all dates, or those from ``since`` onward. Without a source, the later export in ``data_dir`` is used,
    for the dates that it covers in full.
    """
    models = open_models(spark, data_dir)
    date_range = DayRange(since or (date.min if source else REFRESH_COMPLETE_FROM))
    return reconcile_daily_rows(
        models.raw(SNAPSHOTS_TABLE, date_range),
        (source or models.later_export()).extract(SNAPSHOTS_TABLE, date_range),
    )


def shipment_log_changes(
    spark: SparkSession, data_dir: str, source: Source | None = None
) -> DataFrame:
    """Return the rows whose counts differ between the landed and source shipment logs, excluding PII columns.

    The log has no primary key or update timestamp, so an update appears as a delete and an insert. Without a
    source, the later export in ``data_dir`` is used.
    """
    models = open_models(spark, data_dir)
    before = models.raw(SHIPMENTS_TABLE)
    after = (source or models.later_export()).extract(SHIPMENTS_TABLE)
    compared_columns = [
        name
        for name in before.columns
        if name in after.columns and name not in PII_COLUMNS
    ]
    changed = count_copies(before, after, compared_columns).filter(
        "left_copies <> right_copies"
    )
    return changed.withColumnsRenamed(
        {"left_copies": "copies_before", "right_copies": "copies_after"}
    )
