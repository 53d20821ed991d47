"""Audits of video-to-sample attribution and how shipment log edits affect it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sampletrail.functions.aggregates import summarize, total, sum_measures
from sampletrail.functions.periods import DayRange
from sampletrail.functions.text import concat_matching_names
from sampletrail.models.attribution import (
    POSTING_KEY,
    ATTRIBUTED_COLUMNS,
    SAMPLE_KEY,
    VALIDITY_COLUMNS,
    attribute_to_samples,
    filter_attributable_shipments,
)
from sampletrail.models.marts import VIDEO_MATCH
from sampletrail.models.shipments import build_validity_intervals
from sampletrail.operators.as_of import AsOfIndex
from sampletrail.operators.intervals import count_overlaps
from sampletrail.operators.joins import join_lookup
from sampletrail.plans.graph import Models, open_models
from sampletrail.schemas import SHIPMENTS_TABLE
from sampletrail.session import run_concurrently
from sampletrail.sources.systems import REFRESH_DATE, Source


def interval_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count overlapping validity intervals per creator and product, both as built and when partitioned by handle.

    The first count must be 0. The second shows the overlaps that handle changes would cause without the name map.
    """
    attributable = filter_attributable_shipments(open_models(spark, data_dir).intervals)
    by_identity = count_overlaps(attributable, SAMPLE_KEY, *VALIDITY_COLUMNS)
    by_name = count_overlaps(
        build_validity_intervals(attributable, ["koc_kol", "prod_contain"]),
        SAMPLE_KEY,
        *VALIDITY_COLUMNS,
    )
    return (
        by_identity.selectExpr(
            *SAMPLE_KEY, "intervals AS shipments", "pairs AS pairs_by_identity"
        )
        .join(
            by_name.selectExpr(*SAMPLE_KEY, "pairs AS pairs_by_name"), list(SAMPLE_KEY)
        )
        .filter("pairs_by_identity > 0 OR pairs_by_name > 0")
    )


def open_interval_double_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the videos that would match additional shipments if validity intervals were open-ended."""
    models = open_models(spark, data_dir)
    videos = models.video_mart.filter("video_id IS NOT NULL").select(
        "video_id", "time", *VIDEO_MATCH
    )
    unbooked = filter_attributable_shipments(models.intervals).filter(
        "koc_booking_content_id IS NULL"
    )
    running_window = (
        f"OVER (PARTITION BY {', '.join(VIDEO_MATCH)} ORDER BY ngay_duyet_mau)"
    )
    running_coverage = (
        unbooked.select(*VIDEO_MATCH, *VALIDITY_COLUMNS)
        .distinct()
        .selectExpr(
            *VIDEO_MATCH,
            "ngay_duyet_mau",
            f"count(*) {running_window} AS open_matches",
            f"max(ngay_ket_thuc) {running_window} AS covered_until",
        )
        .distinct()
    )
    return (
        AsOfIndex(running_coverage, VIDEO_MATCH, "ngay_duyet_mau")
        .join(videos, "time")
        .selectExpr(
            "video_id",
            "open_matches",
            "bigint(time <= covered_until) AS closed_matches",
        )
        .filter("open_matches <> closed_matches")
    )


def attribution_name_vs_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the videos that match a sample only by creator id ('gained') or only by handle ('lost')."""
    models = open_models(spark, data_dir)
    postings = summarize(
        models.wide_mart.filter("video_id IS NOT NULL"),
        ["video_id", "creator_name", "prod_contain"],
        last_aired="max(time)",
        by_id="any(duration_date = 1)",
        gmv=total("video_revenue"),
    )
    shipments = models.intervals.filter("sl > 0").selectExpr(
        "*", "lower(koc_kol) AS handle"
    )
    first_samples = summarize(
        shipments, ["handle", "prod_contain"], first_sample="min(ngay_duyet_mau)"
    )
    postings_with_handle = postings.selectExpr("*", "lower(creator_name) AS handle")
    videos = summarize(
        join_lookup(postings_with_handle, first_samples, ["handle", "prod_contain"]),
        ["video_id"],
        by_id="any(by_id)",
        by_name="any((first_sample <= last_aired) IS TRUE)",
        gmv=total("gmv"),
    )
    mismatches = videos.filter("by_id <> by_name")
    return mismatches.selectExpr(
        "video_id", "if(by_id, 'gained', 'lost') AS outcome", "gmv"
    )


def attribution_miss_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate snapshots, videos and revenue by brand and reason for missing staff attribution."""
    models = open_models(spark, data_dir)
    reason_expr = """CASE
        WHEN creator_id IS NULL THEN 'no_creator'
        WHEN prod_contain IS NULL THEN 'no_product'
        WHEN time IS NULL THEN 'no_air_date'
        WHEN ngay_gui_mau IS NULL THEN 'product_not_sampled'
        WHEN duration_date = -1 THEN 'aired_before_sample'
        WHEN pic IS NULL THEN 'no_quantity'
        WHEN pic_user_id IS NULL THEN 'staff_unknown'
        ELSE 'attributed'
    END"""
    per_video = summarize(
        models.wide_mart.selectExpr("*", f"{reason_expr} AS found"),
        ["brand", "found", "creator_id", "video_id"],
        row_count="count(*)",
        gmv=total("video_revenue"),
    )
    recipients = models.intervals.selectExpr("creator_id", "true AS got_any").distinct()
    with_reason = join_lookup(per_video, recipients, ["creator_id"]).selectExpr(
        "*",
        "if(found = 'product_not_sampled' AND got_any IS NULL, 'creator_not_sampled', found) AS reason",
    )
    return summarize(
        with_reason,
        ["brand", "reason"],
        **sum_measures("row_count"),
        videos="count(DISTINCT video_id)",
        **sum_measures("gmv"),
    )


def campaign_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (handle, item) pairs whose shipments make a video's campaign ambiguous."""
    return summarize(
        open_models(spark, data_dir).shipments,
        ["koc_kol", "ten_san_pham"],
        shipments="count(*)",
        campaigns="count(DISTINCT campaign_id)",
        without_campaign="count_if(campaign_id IS NULL)",
        without_quantity="count_if(campaign_id IS NOT NULL AND (sl > 0) IS NOT TRUE)",
    ).filter(
        "campaigns > 1 OR (campaigns = 1 AND without_campaign + without_quantity > 0)"
    )


def stale_attribution(
    spark: SparkSession,
    data_dir: str,
    source: Source | None = None,
    as_of: date | None = None,
    days: int = 7,
) -> DataFrame:
    """Return postings that the source's shipment log re-attributes, in snapshots outside the daily lookback window.

    The window ends on ``as_of`` (default: today). Without a source, the later export in ``data_dir`` and its date
    are used.
    """
    before, after = _build_before_after_models(spark, data_dir, source)
    as_of = as_of or (date.today() if source else REFRESH_DATE)
    in_lookback = DayRange(DayRange.trailing(as_of, days).first).holds(
        "date_file_excel"
    )
    stale = summarize(
        before.tagged_snapshots.filter(f"{in_lookback} IS NOT TRUE").dropna(
            subset=POSTING_KEY
        ),
        POSTING_KEY,
        stale_rows="count(*)",
        first_stale_date="min(date_file_excel)",
    )
    old_attribution = attribute_to_samples(stale, before.timeline).selectExpr(
        *stale.columns, f"struct({', '.join(ATTRIBUTED_COLUMNS)}) AS old"
    )
    changed_columns_expr = concat_matching_names(
        {
            name: f"old.{name} IS DISTINCT FROM {name}"
            for name in sorted(ATTRIBUTED_COLUMNS)
        }
    )
    return (
        attribute_to_samples(old_attribution, after.timeline)
        .selectExpr(
            *POSTING_KEY,
            f"{changed_columns_expr} AS changed_columns",
            "stale_rows",
            "first_stale_date",
        )
        .filter("changed_columns <> ''")
    )


def video_mart_changes(
    spark: SparkSession, data_dir: str, source: Source | None = None
) -> DataFrame:
    """Return the videos removed, added or reassigned when the video mart is rebuilt with the source's shipment log.

    Without a source, the later export in ``data_dir`` is used.
    """

    def select_video_owners(models: Models, alias: str) -> DataFrame:
        videos = models.video_mart.filter("video_id IS NOT NULL")
        return videos.selectExpr(
            "video_id", f"struct(pic_user_id, campaign_id, gmv) AS {alias}"
        )

    before, after = _build_before_after_models(spark, data_dir, source)
    same_owner = (
        "old.pic_user_id <=> new.pic_user_id AND old.campaign_id <=> new.campaign_id"
    )
    return (
        select_video_owners(before, "old")
        .join(select_video_owners(after, "new"), "video_id", "full")
        .filter(f"old IS NULL OR new IS NULL OR NOT ({same_owner})")
        .selectExpr(
            "video_id",
            "CASE WHEN new IS NULL THEN 'lost' WHEN old IS NULL THEN 'gained' ELSE 'reassigned' END AS outcome",
            "old.pic_user_id AS old_pic_user_id",
            "new.pic_user_id AS new_pic_user_id",
            "old.campaign_id AS old_campaign_id",
            "new.campaign_id AS new_campaign_id",
            "coalesce(old.gmv, new.gmv) AS gmv",
        )
    )


def _build_before_after_models(
    spark: SparkSession, data_dir: str, source: Source | None
) -> tuple[Models, Models]:
    before = open_models(spark, data_dir)
    after = before.with_shipment_log(
        (source or before.later_export()).extract(SHIPMENTS_TABLE)
    )
    run_concurrently(spark, lambda: before.timeline, lambda: after.timeline)
    return before, after
