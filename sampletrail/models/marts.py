"""Published data marts at four grains: snapshot, video and period, video, and shipment."""

from pyspark.sql import DataFrame

from sampletrail.functions.aggregates import (
    max_at_min_rank,
    summarize,
    total,
    sum_measures,
)
from sampletrail.functions.periods import month_label, week_label
from sampletrail.models.attribution import (
    CREDIT_COLUMN_MAP,
    SAMPLE_KEY,
    VALIDITY_COLUMNS,
    attribute_to_samples,
    filter_within_validity,
)
from sampletrail.models.classes import class_group
from sampletrail.models.products import AGENCY_VIDEO
from sampletrail.operators.as_of import AsOfIndex
from sampletrail.operators.buckets import bucketed
from sampletrail.operators.joins import join_lookup
from sampletrail.operators.materialize import materialize

# Inclusive upper bounds of the age buckets in days, and the catch-all bucket for anything older.
AGE_BUCKETS = (7, 14, 30, 60, 90, 180)
OLDEST_BUCKET = 999

# Labels that reports filter on.
SAMPLED = "Có gửi mẫu"
NOT_SAMPLED = "Ko gửi mẫu"
AIRED_AFTER_SAMPLE = "Thỏa mãn ĐK thời gian là sau khi gửi mẫu"
NOT_COUNTED = "Không tính"
NO_PRODUCT = "Thiếu dữ liệu tên SP"
ORGANIC = "Organic"
COUNTED_BY_BOOKING = "booking_id"
COUNTED_BY_MATCH = "khop_dieu_kien"

# video_id is part of the aggregate's grain so that distinct videos can be counted at any coarser level.
AGGREGATE_DIMENSIONS = (
    "ngay_gui_mau",
    "time",
    "brand",
    "creator_id",
    "duration_date",
    "range_date",
    "prod_contain",
    "prod_contain_combo",
    "phan_loai_creator",
    "group_creator",
    "pic_user_id",
    "vi_tri",
    "mau_gui",
    "nguon_yeu_cau",
    "campaign_id",
    "koc_booking_content_id",
    "video_id",
)

# Maps each reported measure to the snapshot column it sums. In reports, "gmv" means direct revenue.
MEASURES = {
    "so_view": "vv",
    "so_click": "click_on_the_product",
    "so_don": "count_order",
    "gmv": "video_revenue",
    "product_impressions": "product_impressions",
    "unit_sales": "unit_sales",
}
HEADLINE_MEASURES = {name: MEASURES[name] for name in ("so_view", "so_don", "gmv")}

# The wide mart columns required by the aggregate and video marts.
ROLLED_UP = ("date_file_excel", *AGGREGATE_DIMENSIONS, *MEASURES.values())

# The columns added by ``wide_mart``, and the tagged snapshot columns they are derived from.
ATTRIBUTION_COLUMNS = (
    "ngay_gui_mau",
    "duration_date",
    "range_date",
    "video_duoctinhpfm",
    "dk_creator_duoc_gui_mau",
    "dk_time_air_video",
    "phan_loai_creator",
    "group_creator",
    *CREDIT_COLUMN_MAP,
)
ATTRIBUTION_INPUT = (*SAMPLE_KEY, "time", "date_file_excel", "loai_video")

VIDEO_ATTRIBUTES = (
    "creator_id",
    "mau_gui",
    "brand",
    "pic_user_id",
    "prod_contain",
    "prod_contain_combo",
    "vi_tri",
    "nguon_yeu_cau",
    "campaign_id",
    "koc_booking_content_id",
)

# Optional bucketing column of the wide mart. Rows in the same aggregate group always have the same value.
PLACE = "_place"
PLACE_OF_ROW = (
    "hash(video_id, creator_id, time, if(video_id IS NULL, product_name, NULL))"
)

# Join key between videos and shipments that have no booking id.
VIDEO_MATCH = (*SAMPLE_KEY, "pic_user_id")

# Published shipment columns. This is an explicit allowlist so that PII cannot leak into the mart.
SHIPMENT_MART_COLUMNS = (
    *VALIDITY_COLUMNS,
    "koc_kol",
    "creator_id",
    "pic",
    "pic_rename",
    "pic_user_id",
    "phan_loai_creator",
    "phan_loai_creator AS phan_loai_creator_fix",
    "nguon_yeu_cau",
    "sheet",
    "vi_tri",
    "ten_san_pham",
    "product_detail",
    "prod_contain",
    "sl",
    "so_video",
    "cost",
    "ma_don_hang",
    "campaign_id",
    "koc_booking_content_id",
    "agency_id",
)


def age_bucket() -> str:
    """Return the SQL expression for ``range_date``, the only attribution column that depends on the snapshot date."""
    branches = " ".join(
        f"WHEN datediff(date_file_excel, time) <= {days} THEN {days}"
        for days in AGE_BUCKETS
    )
    return f"CASE WHEN time IS NULL THEN NULL {branches} ELSE {OLDEST_BUCKET} END"


def wide_mart(tagged: DataFrame, timeline: AsOfIndex) -> DataFrame:
    """Enrich each tagged snapshot with its attributed sample, age bucket and creator class.

    A video counts towards performance if it aired on or after a sample date or was made by an agency.
    """
    is_counted = f"(duration_date = 1 OR loai_video = '{AGENCY_VIDEO}')"
    creator_class = f"""CASE
        WHEN prod_contain IS NULL THEN '{NO_PRODUCT}'
        WHEN {is_counted} AND shipment_class IS NOT NULL THEN shipment_class
        ELSE '{ORGANIC}'
    END"""
    return (
        attribute_to_samples(tagged, timeline)
        .selectExpr("*", f"{creator_class} AS phan_loai_creator")
        .selectExpr(
            *tagged.columns,
            "ngay_gui_mau",
            "duration_date",
            f"{age_bucket()} AS range_date",
            f"int({is_counted}) AS video_duoctinhpfm",
            f"if(duration_date = 1, '{SAMPLED}', '{NOT_SAMPLED}') AS dk_creator_duoc_gui_mau",
            f"if(duration_date = 1, '{AIRED_AFTER_SAMPLE}', '{NOT_COUNTED}') AS dk_time_air_video",
            "phan_loai_creator",
            f"{class_group('phan_loai_creator')} AS group_creator",
            *CREDIT_COLUMN_MAP,
        )
    )


def reporting_rows(wide_df: DataFrame) -> DataFrame:
    """Project wide mart rows that have a video id onto the aggregate mart's columns, without aggregating."""
    return wide_df.filter("video_id IS NOT NULL").selectExpr(
        f"{month_label('date_file_excel')} AS thang",
        f"{week_label('date_file_excel')} AS tuan",
        *AGGREGATE_DIMENSIONS,
        *_place(wide_df),
        *(f"coalesce({source}, 0) AS {name}" for name, source in MEASURES.items()),
    )


def aggregate_mart(wide_df: DataFrame, num_buckets: int = 0) -> DataFrame:
    """Sum the ``MEASURES`` by month, ISO week and ``AGGREGATE_DIMENSIONS``.

    Weekly aggregation barely reduces the daily row count, so a large mart is bucketed into ``num_buckets`` to
    avoid a shuffle. Input with a ``PLACE`` column is already bucketed and is aggregated within those buckets.
    """
    df = reporting_rows(wide_df)
    bucket_cols = _place(wide_df)
    if num_buckets and not bucket_cols:
        df = bucketed(df, ["thang", "video_id"], num_buckets)
    return summarize(
        df,
        ["thang", "tuan", *AGGREGATE_DIMENSIONS, *bucket_cols],
        **sum_measures(*MEASURES),
    ).drop(PLACE)


def build_video_states(wide_df: DataFrame) -> DataFrame:
    """Return one row per video, sampled or not, with its totals and the attributes of its earliest sampled airing.

    A video's snapshots almost always have the same attributes, so they are pre-aggregated with cheap sums and
    the more expensive attribute selection runs on the few remaining rows.
    """
    attribute_cols = ("time", *VIDEO_ATTRIBUTES)
    masked_df = wide_df.selectExpr(
        "video_id",
        *(f"if(duration_date = 1, {name}, NULL) AS {name}" for name in attribute_cols),
        *HEADLINE_MEASURES.values(),
        *_place(wide_df),
    )
    sum_exprs = {name: f"sum({source})" for name, source in HEADLINE_MEASURES.items()}
    return fold_video_states(
        summarize(
            masked_df, ["video_id", *attribute_cols, *_place(wide_df)], **sum_exprs
        )
    )


def fold_video_states(states: DataFrame) -> DataFrame:
    """Merge partial states into one row per video. The merge is associative and commutative."""
    return summarize(
        states,
        ["video_id"],
        time="min(time)",
        **{name: max_at_min_rank("unix_date(time)", name) for name in VIDEO_ATTRIBUTES},
        so_don="sum(so_don)",
        so_view="sum(so_view)",
        gmv=total("gmv"),
    )


def filter_sampled_videos(states: DataFrame) -> DataFrame:
    """Keep the states of videos that aired on or after a sample date."""
    return states.filter("time IS NOT NULL")


def video_mart(wide_df: DataFrame) -> DataFrame:
    """Return one row per sampled video. Totals include all of its snapshots, sampled or not."""
    return filter_sampled_videos(build_video_states(wide_df))


def shipment_mart(
    videos: DataFrame, intervals: DataFrame, timeline: AsOfIndex
) -> DataFrame:
    """Return every shipment with its attributed video count and the counting method used.

    Shipments with a booking id are joined to videos on that id. Otherwise, videos must match on creator,
    product and staff member, and air within the shipment's validity interval. If any of those keys is null,
    the count is null, which distinguishes a shipment that cannot be counted from one with zero videos.
    """
    booking_col = "koc_booking_content_id"
    interval_keys = [*VIDEO_MATCH, *VALIDITY_COLUMNS]
    valid_videos_df = videos.filter("video_id IS NOT NULL")
    per_day_df = materialize(
        summarize(
            valid_videos_df, [booking_col, *VIDEO_MATCH, "time"], videos="count(*)"
        )
    )
    per_booking_df = summarize(per_day_df, [booking_col], videos="sum(videos)")
    per_interval_df = summarize(
        filter_within_validity(per_day_df, timeline),
        interval_keys,
        videos="sum(videos)",
    )

    booked_df = join_lookup(
        intervals.filter(f"{booking_col} IS NOT NULL"), per_booking_df, [booking_col]
    )
    unbooked_df = join_lookup(
        intervals.filter(f"{booking_col} IS NULL"), per_interval_df, interval_keys
    )
    count_method = f"""CASE
        WHEN {booking_col} IS NOT NULL THEN '{COUNTED_BY_BOOKING}'
        WHEN {" AND ".join(f"{name} IS NOT NULL" for name in VIDEO_MATCH)} THEN '{COUNTED_BY_MATCH}'
    END"""
    return booked_df.unionByName(unbooked_df).selectExpr(
        *SHIPMENT_MART_COLUMNS,
        f"if({count_method} IS NULL, NULL, coalesce(videos, 0)) AS so_video_ket_qua",
        f"{count_method} AS cach_tinh_so_video",
    )


def _place(wide_df: DataFrame) -> list[str]:
    return [PLACE] if PLACE in wide_df.columns else []
