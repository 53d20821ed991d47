"""DuckDB reference queries that compute the streaming jobs' expected results from the full tables."""

from sampletrail.models.sql import with_model_ctes, staged_snapshots_sql, sum_columns

_TOTALS_SQL = f"count(*) AS row_count, {sum_columns(so_view='vv', so_don='count_order', gmv='video_revenue')}"

LATEST_EXPORT_PER_DAY = f"""
    SELECT date_file_excel, export_no, count(*) AS row_count, {sum_columns(so_view="vv", gmv="video_revenue")}
    FROM (
        SELECT *, 1 AS export_no FROM ({staged_snapshots_sql("performance_list")}) WHERE date_file_excel IS NOT NULL
        UNION ALL
        SELECT *, 2 FROM ({staged_snapshots_sql("performance_refresh")}) WHERE date_file_excel >= '2026-02-02')
    GROUP BY 1, 2 QUALIFY export_no = max(export_no) OVER (PARTITION BY date_file_excel)"""

NAME_MAP_WITH_RESOLUTION = with_model_ctes(
    "SELECT *, count(*) OVER (PARTITION BY creator_name_key) = 1 AS resolves FROM creator_name_map"
)

ATTRIBUTED_DAILY_TOTALS = with_model_ctes(f"""
    SELECT date_file_excel, pic_user_id, campaign_id, {_TOTALS_SQL}
    FROM mart_data WHERE duration_date = 1 GROUP BY 1, 2, 3""")

IDENTIFIED_VIDEOS = with_model_ctes("FROM mart_new_video WHERE video_id IS NOT NULL")

DISTINCT_WEEKLY_TOTALS = with_model_ctes(
    f"""
    SELECT date_trunc('week', date_file_excel)::DATE AS week_start, brand, {_TOTALS_SQL}
    FROM (SELECT DISTINCT * FROM stage_performance) WHERE date_file_excel IS NOT NULL GROUP BY 1, 2"""
)
