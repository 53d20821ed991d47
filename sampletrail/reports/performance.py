"""Video performance reports by period, staff member, creator, class, age and product."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sampletrail.functions.aggregates import safe_divide, summarize, sum_measures
from sampletrail.functions.periods import explode_periods, month_label, quarter_label
from sampletrail.models.marts import HEADLINE_MEASURES, MEASURES
from sampletrail.operators.materialize import materialize_to_parquet
from sampletrail.plans.graph import open_models

_VIDEOS = "count(DISTINCT video_id)"
_CREATORS = "count(DISTINCT creator_id)"


def period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each brand's metrics by week, month, quarter and all time, counting a video once at each grain.

    Sums and the distinct video and creator counts are aggregated separately. Weekly rows are repartitioned by ID
    before being exploded into periods, so a task holds each of its IDs once per period, without the measure columns.
    """
    week_keys = ["thang", "tuan", "brand"]
    period_keys = ["grain", "period", "brand"]
    df = open_models(spark, data_dir).reporting_rows
    weekly_df = materialize_to_parquet(
        summarize(df, [*week_keys, "creator_id", "video_id"], **sum_measures(*MEASURES))
    )
    periods_expr = explode_periods(
        week="tuan", month="thang", quarter=quarter_label("thang"), all="'all'"
    )

    def roll_up(input_df: DataFrame, **agg_exprs: str) -> DataFrame:
        return summarize(
            input_df.selectExpr("*", periods_expr).filter("period IS NOT NULL"),
            period_keys,
            **agg_exprs,
        )

    def get_distinct_weekly_ids(id_column: str) -> DataFrame:
        return weekly_df.select(*week_keys, id_column).distinct().repartition(id_column)

    metrics_df = (
        roll_up(
            summarize(weekly_df, week_keys, **sum_measures(*MEASURES)),
            **sum_measures(*MEASURES),
        )
        .unionByName(
            roll_up(get_distinct_weekly_ids("video_id"), videos=_VIDEOS),
            allowMissingColumns=True,
        )
        .unionByName(
            roll_up(get_distinct_weekly_ids("creator_id"), creators=_CREATORS),
            allowMissingColumns=True,
        )
    )
    return summarize(
        metrics_df, period_keys, **sum_measures("videos", "creators", *MEASURES)
    )


def staff_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sample-attributed videos by staff member and month; ``new_videos`` counts those posted that month."""
    models = open_models(spark, data_dir)
    per_video_df = summarize(
        models.reporting_rows.filter("duration_date = 1"),
        ["thang", "pic_user_id", "creator_id", "video_id"],
        is_new=f"any({month_label('time')} = thang)",
        **sum_measures(*HEADLINE_MEASURES),
    )
    agg_exprs = {
        "videos": _VIDEOS,
        "creators": _CREATORS,
        "new_videos": "count(DISTINCT if(is_new, video_id, NULL))",
        **sum_measures(*HEADLINE_MEASURES),
    }
    return (
        summarize(per_video_df, ["thang", "pic_user_id"], **agg_exprs)
        .join(
            models.staff.withColumnRenamed("user_id", "pic_user_id"),
            "pic_user_id",
            "left",
        )
        .select("thang", "pic_user_id", "username", "team_phong_ban", *agg_exprs)
    )


def top_creators(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Return the top creators by revenue per month and brand, with their latest handle.

    Spark limits each window group to ``places`` rows per task before the shuffle.
    """
    models = open_models(spark, data_dir)
    keys = ["thang", "brand", "creator_id"]
    per_creator_df = summarize(
        models.reporting_rows.dropna(subset=keys),
        keys,
        videos=_VIDEOS,
        **sum_measures("so_view", "gmv"),
    )
    window_spec = (
        "PARTITION BY thang, brand ORDER BY gmv DESC, so_view DESC, creator_id"
    )
    return (
        per_creator_df.selectExpr("*", f"row_number() OVER ({window_spec}) AS place")
        .filter(f"place <= {places}")
        .join(models.creators, "creator_id", "left")
        .select(
            "thang",
            "brand",
            "place",
            "creator_id",
            "creator_name",
            "videos",
            "so_view",
            "gmv",
        )
    )


def creator_class_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each brand's monthly revenue by creator group and video type (agency or regular)."""
    df = open_models(spark, data_dir).wide_mart.dropna(
        subset=["video_id", "date_file_excel"]
    )
    return summarize(
        df.selectExpr("*", f"{month_label('date_file_excel')} AS thang"),
        ["thang", "brand", "group_creator", "loai_video"],
        videos=_VIDEOS,
        **sum_measures(
            gmv="video_revenue", counted_gmv="video_revenue * video_duoctinhpfm"
        ),
    ).selectExpr(
        "*",
        f"{safe_divide('gmv', 'sum(gmv) OVER (PARTITION BY thang, brand)')} AS gmv_share",
    )


def video_age_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute views and cumulative revenue by video age bucket and product, for sample-attributed and other videos."""
    window_spec = "PARTITION BY prod_contain, duration_date"
    running_total = f"sum(gmv) OVER ({window_spec} ORDER BY range_date)"
    return summarize(
        open_models(spark, data_dir).reporting_rows.dropna(
            subset=["thang", "range_date"]
        ),
        ["prod_contain", "duration_date", "range_date"],
        videos=_VIDEOS,
        **sum_measures(*HEADLINE_MEASURES),
    ).selectExpr(
        "*",
        f"{running_total} AS cumulative_gmv",
        f"{safe_divide(running_total, f'sum(gmv) OVER ({window_spec})')} AS cumulative_share",
    )


def product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly view-to-order funnel per product or bundle and placement. Rates are ratios of sums."""
    df = open_models(spark, data_dir).reporting_rows
    return summarize(
        df, ["tuan", "prod_contain_combo", "vi_tri"], **sum_measures(*MEASURES)
    ).selectExpr(
        "*",
        f"{safe_divide('so_click', 'product_impressions')} AS click_rate",
        f"{safe_divide('so_don', 'so_click')} AS order_rate",
        f"{safe_divide('1000D * gmv', 'so_view')} AS gmv_per_1000_views",
    )


def qualified_creators(
    spark: SparkSession,
    data_dir: str,
    min_orders: Sequence[int] = (1, 5, 20),
    min_videos: Sequence[int] = (1, 2, 5),
) -> DataFrame:
    """Count creators with ``min_videos`` videos reaching ``min_orders``, per post month, brand and threshold pair."""
    videos_df = open_models(spark, data_dir).video_mart.filter("video_id IS NOT NULL")
    exploded_df = videos_df.selectExpr(
        "*",
        f"{month_label('time')} AS thang",
        f"explode(array({', '.join(map(str, min_orders))})) AS min_orders",
    )
    per_creator_df = summarize(
        exploded_df,
        ["thang", "brand", "min_orders", "creator_id"],
        selling="count_if(so_don >= min_orders)",
        **sum_measures(orders="if(so_don >= min_orders, so_don, 0)"),
    )
    is_qualified = "selling >= min_videos"
    return summarize(
        per_creator_df.selectExpr(
            "*", f"explode(array({', '.join(map(str, min_videos))})) AS min_videos"
        ),
        ["thang", "brand", "min_orders", "min_videos"],
        creators=f"count_if({is_qualified})",
        **sum_measures(
            videos=f"if({is_qualified}, selling, 0)",
            so_don=f"if({is_qualified}, orders, 0)",
        ),
    )
