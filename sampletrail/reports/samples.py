"""Reports on sample cost and return, plus alternative attribution models."""

from pyspark.sql import DataFrame, SparkSession

from sampletrail.functions.aggregates import summarize, total, sum_measures
from sampletrail.functions.periods import month_label
from sampletrail.models.attribution import (
    POSTING_KEY,
    CREDIT_COLUMN_MAP,
    SAMPLE_KEY,
    VALIDITY_COLUMNS,
    get_distinct_postings,
    filter_attributable_shipments,
    filter_within_validity,
)
from sampletrail.models.classes import class_priority, reportable_class
from sampletrail.models.marts import HEADLINE_MEASURES
from sampletrail.operators.as_of import AsOfIndex
from sampletrail.plans.graph import open_models

WAIT_LIMITS = (7, 14, 30, 90)

_SAMPLE_DAY = (*SAMPLE_KEY, "ngay_duyet_mau")
_SO_FAR = f"OVER (PARTITION BY {', '.join(SAMPLE_KEY)} ORDER BY ngay_duyet_mau)"


def campaign_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's sample cost with its attributed videos, views, orders and revenue."""
    models = open_models(spark, data_dir)
    outcome_aggs = {"videos": "count(*)", **sum_measures(*HEADLINE_MEASURES)}
    outcomes_df = summarize(
        models.video_mart.filter("video_id IS NOT NULL"),
        ["campaign_id"],
        **outcome_aggs,
    )
    costs_df = summarize(
        models.intervals.filter("campaign_id IS NOT NULL"),
        ["campaign_id"],
        shipments="count(*)",
        creators="count(DISTINCT creator_id)",
        cost=total("cost"),
    )
    return (
        costs_df.join(outcomes_df, "campaign_id", "left")
        .fillna(0, list(outcome_aggs))
        .selectExpr("*", "if(cost > 0, gmv / cost, NULL) AS gmv_per_cost")
    )


def shipment_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count promised and delivered videos per month and staff member.

    Delivery metrics are null for shipments that have no video counting method.
    """
    shipments_df = open_models(spark, data_dir).shipment_mart
    is_countable = "cach_tinh_so_video IS NOT NULL"
    return summarize(
        shipments_df.selectExpr("*", f"{month_label('ngay_duyet_mau')} AS thang"),
        ["thang", "pic_user_id", "cach_tinh_so_video"],
        shipments="count(*)",
        promised=total("so_video"),
        delivered="sum(so_video_ket_qua)",
        without_video=f"if({is_countable}, count_if(so_video_ket_qua = 0), NULL)",
        fulfilled=f"if({is_countable}, count_if(so_video > 0 AND so_video_ket_qua >= so_video), NULL)",
    )


def sample_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first date on which cumulative video revenue covers sample cost, per creator and product."""
    models = open_models(spark, data_dir)
    daily_revenue_df = summarize(
        models.wide_mart.filter("duration_date = 1 AND date_file_excel IS NOT NULL"),
        [*SAMPLE_KEY, "date_file_excel"],
        revenue=total("video_revenue"),
    )
    cumulative_revenue_df = daily_revenue_df.selectExpr(
        "*",
        f"sum(revenue) OVER (PARTITION BY {', '.join(SAMPLE_KEY)} ORDER BY date_file_excel) AS earned",
    )
    shipments_df = models.intervals.filter("sl > 0").dropna(subset=SAMPLE_KEY)
    costs_df = summarize(
        shipments_df, SAMPLE_KEY, shipments="count(*)", cost=total("cost")
    )
    return summarize(
        costs_df.join(cumulative_revenue_df, list(SAMPLE_KEY), "left"),
        costs_df.columns,
        gmv=total("revenue"),
        payback_date="min(date_file_excel) FILTER (WHERE earned >= cost)",
    )


def time_to_first_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the days from sample approval to the creator's first video, by product and request source."""
    models = open_models(spark, data_dir)
    interval_key = [*SAMPLE_KEY, *VALIDITY_COLUMNS]
    postings_df = (
        models.video_mart.filter("video_id IS NOT NULL").select(*POSTING_KEY).distinct()
    )
    wait_days_df = summarize(
        filter_within_validity(postings_df, models.timeline),
        interval_key,
        wait="min(datediff(time, ngay_duyet_mau))",
    )
    shipments_df = filter_attributable_shipments(models.intervals).filter(
        "sl > 0 AND ngay_duyet_mau <= ngay_ket_thuc"
    )
    group_keys = ["prod_contain", "nguon_yeu_cau"]
    histogram_df = summarize(
        shipments_df.join(wait_days_df, interval_key, "left"),
        [*group_keys, "wait"],
        n="count(*)",
    )
    return summarize(
        histogram_df,
        group_keys,
        **sum_measures(shipments="n", with_video="if(wait IS NULL, 0, n)"),
        **sum_measures(
            **{f"within_{days}": f"if(wait <= {days}, n, 0)" for days in WAIT_LIMITS}
        ),
        median_days="percentile(wait, 0.5, n)",
    )


def first_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each posting to the creator's earliest sample of the product instead of the one valid that day."""
    tagged_df, intervals_df = open_models(spark, data_dir).together(
        "tagged_snapshots", "intervals"
    )
    daily_shipments_df = summarize(
        filter_attributable_shipments(intervals_df).filter("sl > 0"),
        _SAMPLE_DAY,
        sent="count(*)",
        **{name: f"max({source})" for name, source in CREDIT_COLUMN_MAP.items()},
    )
    history_df = daily_shipments_df.selectExpr(
        *_SAMPLE_DAY,
        f"sum(sent) {_SO_FAR} AS candidates",
        f"first(ngay_duyet_mau) {_SO_FAR} AS ngay_gui_mau",
        *(f"first({name}) {_SO_FAR} AS {name}" for name in CREDIT_COLUMN_MAP),
    )
    return _join_as_of_airings(history_df, tagged_df)


def best_class_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest class among the creator's samples of the product as of each posting date."""
    tagged_df, intervals_df = open_models(spark, data_dir).together(
        "tagged_snapshots", "intervals"
    )
    class_sort_key = f"struct(-{class_priority('phan_loai_creator')} AS merit, phan_loai_creator AS name)"
    daily_best_df = summarize(
        filter_attributable_shipments(intervals_df),
        _SAMPLE_DAY,
        best=f"max({class_sort_key})",
    )
    history_df = daily_best_df.selectExpr(
        *_SAMPLE_DAY, f"max(best) {_SO_FAR} AS best"
    ).selectExpr(
        *_SAMPLE_DAY,
        "-best.merit AS priority",
        "best.name AS picked_class",
        f"{reportable_class('best.name')} AS valid_class",
    )
    return _join_as_of_airings(history_df, tagged_df)


def _join_as_of_airings(history_df: DataFrame, tagged_df: DataFrame) -> DataFrame:
    joined_df = AsOfIndex(history_df, SAMPLE_KEY, "ngay_duyet_mau").join(
        get_distinct_postings(tagged_df), "time"
    )
    return joined_df.filter("ngay_duyet_mau IS NOT NULL").drop("ngay_duyet_mau")
