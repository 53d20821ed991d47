"""Replay exports through the streaming jobs in several micro-batches and return the results.

A replay verifies that a job matches the batch models before it runs on a live feed. Its tables are
written to the shared scratch directory.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sampletrail.functions.aggregates import summarize, sum_measures
from sampletrail.functions.periods import DayRange
from sampletrail.models.identity import with_resolves_flag
from sampletrail.plans.graph import Models
from sampletrail.plans.warehouse import Layout
from sampletrail.schemas import SHIPMENTS_TABLE, SNAPSHOT_DATE_COLUMN, SNAPSHOTS_TABLE
from sampletrail.session import new_scratch_path, run_concurrently
from sampletrail.sources.systems import REFRESH_COMPLETE_FROM, ExportFolder
from sampletrail.streaming import jobs
from sampletrail.streaming.feeds import Feed

DEFAULT_NUM_BATCHES = 3

_FILES_PER_BATCH = 4


def create_feed_from_export(
    source: ExportFolder, table_name: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> Feed:
    """Create a feed from an export. It is read in place if it has enough files, and split into more otherwise."""
    spark = source.spark
    path = source.location(table_name)
    df = spark.read.parquet(path)
    if len(df.inputFiles()) < num_batches:
        path = new_scratch_path(spark, "feed")
        rows_per_file = df.count() // (num_batches * _FILES_PER_BATCH) + 1
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        df = spark.read.schema(df.schema).parquet(path)
    return Feed(path, math.ceil(len(df.inputFiles()) / num_batches))


def stream_snapshot_ingest(spark: SparkSession, export_dir: str) -> DataFrame:
    """Ingest the snapshot files incrementally and return the typed snapshot table."""
    return _replay(spark, export_dir, jobs.ingest_snapshots)


def stream_day_replacement(spark: SparkSession, export_dir: str) -> DataFrame:
    """Stream the original and refreshed exports, and return each day's retained export number and totals."""
    source = ExportFolder(spark, export_dir)
    original_feed, refreshed_feed = run_concurrently(
        spark,
        lambda: create_feed_from_export(source, SNAPSHOTS_TABLE),
        lambda: create_feed_from_export(
            source.refreshed(SNAPSHOTS_TABLE), SNAPSHOTS_TABLE
        ),
    )
    feeds = {
        1: (original_feed, DayRange(date.min)),
        2: (refreshed_feed, DayRange(REFRESH_COMPLETE_FROM)),
    }
    return summarize(
        jobs.keep_latest_days(spark, feeds, *_new_stream_target(source)),
        [SNAPSHOT_DATE_COLUMN, "export_no"],
        row_count="count(*)",
        **sum_measures(so_view="vv", gmv="video_revenue"),
    )


def stream_name_map(spark: SparkSession, export_dir: str) -> DataFrame:
    """Build the name map from the snapshot stream and flag whether each handle still resolves."""
    return with_resolves_flag(_replay(spark, export_dir, jobs.keep_name_map))


def stream_shipment_intervals(spark: SparkSession, export_dir: str) -> DataFrame:
    """Build validity intervals from the shipment stream."""
    source = ExportFolder(spark, export_dir)
    return jobs.keep_intervals(
        Models(source),
        create_feed_from_export(source, SHIPMENTS_TABLE),
        *_new_stream_target(source),
    )


def stream_attribution(spark: SparkSession, export_dir: str) -> DataFrame:
    """Compute daily totals of sampled videos per staff member and campaign from the snapshot stream."""
    return _replay_with_attribution(spark, export_dir, jobs.keep_attributed_totals)


def stream_video_mart(spark: SparkSession, export_dir: str) -> DataFrame:
    """Build the video mart incrementally from the snapshot stream instead of rebuilding it daily."""
    return _replay_with_attribution(spark, export_dir, jobs.keep_video_mart)


def stream_weekly_totals(spark: SparkSession, export_dir: str) -> DataFrame:
    """Compute weekly totals per brand from the deduplicated snapshot stream."""
    return _replay(spark, export_dir, jobs.keep_weekly_totals)


def _new_stream_target(source: ExportFolder) -> tuple[str, Layout]:
    return new_scratch_path(source.spark, "stream"), Layout.for_size(
        source.size(SNAPSHOTS_TABLE)
    )


def _replay(
    spark: SparkSession, export_dir: str, job: Callable[..., DataFrame]
) -> DataFrame:
    source = ExportFolder(spark, export_dir)
    return job(
        spark,
        create_feed_from_export(source, SNAPSHOTS_TABLE),
        *_new_stream_target(source),
    )


def _replay_with_attribution(
    spark: SparkSession, export_dir: str, job: Callable[..., DataFrame]
) -> DataFrame:
    source = ExportFolder(spark, export_dir)
    models = Models(source)
    feed, _ = run_concurrently(
        spark,
        lambda: create_feed_from_export(source, SNAPSHOTS_TABLE),
        lambda: models.together("timeline", "video_notes"),
    )
    return job(models, feed, *_new_stream_target(source))
