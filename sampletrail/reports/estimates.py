"""Approximate metrics computed from mergeable, bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sampletrail.functions.aggregates import summarize
from sampletrail.functions.periods import explode_periods, month_label, week_label
from sampletrail.plans.graph import open_models
from sampletrail.sources.table import Table

# 2^14 registers give a standard error below 1%.
_REACH_PRECISION = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# This many counters keep the error in a creator's row count below 0.1% of the brand's total.
_HEAVY_COUNTERS = 4096


def daily_reach(snapshots: DataFrame) -> DataFrame:
    """Compute the snapshot count and HyperLogLog sketches of videos and creators per brand and day."""
    return summarize(
        snapshots.filter("date_file_excel IS NOT NULL"),
        ["date_file_excel", "brand"],
        row_count="count(*)",
        videos=f"hll_sketch_agg(video_id, {_REACH_PRECISION})",
        creators=f"hll_sketch_agg(creator_id, {_REACH_PRECISION})",
    )


def estimate_reach(sketches_df: DataFrame, *keys: str) -> DataFrame:
    """Merge any subset of ``daily_reach`` rows by ``keys`` to estimate distinct videos and creators."""
    return summarize(
        sketches_df,
        keys,
        row_count="sum(row_count)",
        videos="hll_sketch_estimate(hll_union_agg(videos))",
        creators="hll_sketch_estimate(hll_union_agg(creators))",
    )


def approx_period_reach(
    spark: SparkSession, data_dir: str, summary_path: str | None = None
) -> DataFrame:
    """Estimate each brand's distinct videos and creators per week, month and all time from stored daily sketches.

    The sketches are written to ``summary_path``, which defaults to a new table in the warehouse's output directory.
    """
    models = open_models(spark, data_dir)
    sketch_table = Table(spark, summary_path or models.output_folder("daily-reach"))
    sketch_table.replace(daily_reach(models.snapshots))
    periods_expr = explode_periods(
        week=week_label("date_file_excel"),
        month=month_label("date_file_excel"),
        all="'all'",
    )
    return estimate_reach(
        sketch_table.read().selectExpr("*", periods_expr), "grain", "period", "brand"
    )


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of lifetime views per video, by brand and post month."""
    snapshots = open_models(spark, data_dir).snapshots.dropna(
        subset=["video_id", "time"]
    )
    with_month_df = snapshots.selectExpr("*", f"{month_label('time')} AS thang")
    video_views_df = summarize(
        with_month_df, ["brand", "thang", "video_id"], views="sum(vv)"
    ).filter("views IS NOT NULL")
    return summarize(
        video_views_df,
        ["brand", "thang"],
        videos="count(*)",
        cuts=f"percentile_approx(views, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})",
    ).selectExpr(
        "* EXCEPT (cuts)", "cuts[0] AS p50", "cuts[1] AS p90", "cuts[2] AS p99"
    )


def approx_heavy_creators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: all creators with at least 1% of a brand's snapshots, and possibly some down to 0.65%.

    A single pass builds a frequent-items sketch per brand, and only the sketches are shuffled.
    """
    min_share = 0.0075
    top_k = int(2 / min_share)
    snapshots = open_models(spark, data_dir).snapshots.dropna(
        subset=["brand", "creator_id"]
    )
    top_k_expr = f"approx_top_k(creator_id, {top_k}, {_HEAVY_COUNTERS})"
    return (
        summarize(snapshots, ["brand"], brand_rows="count(*)", leaders=top_k_expr)
        .selectExpr(
            "brand", "brand_rows", "inline(leaders) AS (creator_id, estimated_rows)"
        )
        .filter(f"estimated_rows >= {min_share} * brand_rows")
        .select("brand", "creator_id", "brand_rows", "estimated_rows")
    )
