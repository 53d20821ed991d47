"""Reference DuckDB SQL for the expected results of the load and incremental build trial runs."""

from sampletrail.models.sql import (
    CREATOR_NAME_MAP,
    MART_DATA,
    MART_DATA_AGG,
    as_bigint,
    as_date,
    landed,
    name_map_sql,
    with_model_ctes,
    staged_snapshots_sql,
    sum_columns,
    with_later_shipments,
    with_ctes,
)

_SNAPSHOT_DATE_EXPR = as_date("date_file_excel")


def reloaded_snapshots_sql(start_date: str, end_date: str) -> str:
    """Return SQL for the raw snapshots after reloading a date range from the refreshed export."""
    return f"""
    {landed("performance_list")} WHERE ({_SNAPSHOT_DATE_EXPR} BETWEEN '{start_date}' AND '{end_date}') IS NOT TRUE
    UNION ALL {landed("performance_refresh")} WHERE {_SNAPSHOT_DATE_EXPR} BETWEEN '{start_date}' AND '{end_date}'"""


def merged_name_map_sql(raw_sql: str, start_date: str) -> str:
    """Return SQL for the name map after upserting the handles in ``raw_sql`` from ``start_date`` onward."""
    return with_ctes(
        """
        SELECT creator_id, creator_name_key, coalesce(b.creator_name, s.creator_name) AS creator_name,
               least(s.first_seen, b.first_seen) AS first_seen, greatest(s.last_seen, b.last_seen) AS last_seen
        FROM stored s FULL JOIN batch b USING (creator_id, creator_name_key)""",
        stored=CREATOR_NAME_MAP,
        recent=f"FROM ({staged_snapshots_sql(f'({raw_sql})')}) WHERE date_file_excel >= '{start_date}'",
        batch=name_map_sql("recent"),
    )


def updated_wide_mart_sql(raw_sql: str, start_date: str) -> str:
    """Return SQL for the wide mart after upserting snapshots from ``start_date`` with the refreshed shipment log."""
    return with_ctes(
        "FROM stored ANTI JOIN batch USING (video_id, date_file_excel) UNION ALL FROM batch",
        merged_names=merged_name_map_sql(raw_sql, start_date),
        stored=MART_DATA,
        recent=f"FROM ({staged_snapshots_sql(f'({raw_sql})')}) WHERE date_file_excel >= '{start_date}'",
        batch=with_later_shipments(
            with_model_ctes(
                "FROM mart_data",
                stage_performance="FROM recent",
                creator_name_map="FROM merged_names",
            )
        ),
    )


def column_profile_sql(query: str) -> str:
    """Return SQL for the data type, row count and non-null count of each column of ``query``."""
    return with_ctes(
        """
        SELECT column_name, figures.*
        FROM (UNPIVOT (
            SELECT {'data_type': replace(replace(lower(typeof(min(COLUMNS(*)))), 'varchar', 'string'),
                                         'integer', 'int'),
                    'row_count': count(*), 'filled_count': count(COLUMNS(*))}
            FROM counted
        ) ON COLUMNS(*) INTO NAME column_name VALUE figures)""",
        counted=query,
    )


def updated_aggregate_mart_sql(wide_mart_sql: str) -> str:
    """Return SQL for the aggregate mart after overwriting the months present in ``wide_mart_sql``."""
    return with_ctes(
        "FROM stored ANTI JOIN batch USING (thang) UNION ALL FROM batch",
        stored=MART_DATA_AGG,
        wide_rows=wide_mart_sql,
        batch=with_model_ctes("FROM mart_data_agg", mart_data="FROM wide_rows"),
    )


LOAD_RAW_FULL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, column_name, figures.*
    FROM (UNPIVOT (
        SELECT {{'row_count': count(*), 'filled_count': count(COLUMNS(*)),
                 'total_chars': coalesce(sum(length(COLUMNS(*))), 0)::BIGINT}}
        FROM ({landed(f"(SELECT {columns} FROM {table})")})
    ) ON COLUMNS(*) INTO NAME column_name VALUE figures)"""
    for table, columns in {
        "performance_list": "*",
        "send_sample": "*",
        "product_name_map": "*",
        "pic_team": "*",
        "staff_users": "id, username, team, status",
    }.items()
)

LOAD_RAW_RANGE = f"""
    SELECT {_SNAPSHOT_DATE_EXPR} AS snapshot_date, count(*) FILTER (NOT reloaded) AS rows_before,
           count(*) FILTER (reloaded) AS rows_after, {sum_columns(views_after=f"if(reloaded, {as_bigint('vv')}, 0)")}
    FROM (SELECT *, false AS reloaded FROM performance_list
          UNION ALL SELECT *, true FROM ({reloaded_snapshots_sql("2026-02-16", "2026-03-02")}))
    GROUP BY 1"""

LOAD_RAW_DAYS = reloaded_snapshots_sql("2026-02-25", "2026-03-04")

LOAD_RAW_CHUNKED = with_ctes(
    """
    SELECT (row_number() OVER (ORDER BY date_from))::INT AS chunk_no, date_from, date_to,
           (SELECT count(*) FROM source WHERE day BETWEEN date_from AND date_to) AS row_count
    FROM (SELECT date_from, least(date_from + 29, high) AS date_to FROM starts)
    UNION ALL
    SELECT 0, NULL, NULL, count(*) FROM earlier
    WHERE (day BETWEEN (SELECT low FROM span) AND (SELECT high FROM span)) IS NOT TRUE""",
    source=f"SELECT {_SNAPSHOT_DATE_EXPR} AS day FROM performance_list",
    earlier=f"SELECT {_SNAPSHOT_DATE_EXPR} AS day FROM performance_refresh",
    span="SELECT min(day) AS low, max(day) AS high FROM source",
    starts="SELECT unnest(generate_series(low, high, INTERVAL 30 DAY))::DATE AS date_from, high FROM span",
)

LOAD_RAW_NEW_COLUMN = (
    f"SELECT * REPLACE (NULL::VARCHAR AS sdt) FROM ({landed('send_sample_refresh')})"
)

CREATOR_NAME_MAP_UPSERT = merged_name_map_sql(LOAD_RAW_DAYS, "2026-02-25")

CREATOR_NAME_MAP_GUARD = f"""
    SELECT *, count(*) OVER (PARTITION BY creator_name_key) = 1 AS resolves
    FROM ({merged_name_map_sql("FROM performance_refresh", "2025-12-04")})"""

MART_DATA_INCREMENTAL = updated_wide_mart_sql(LOAD_RAW_DAYS, "2026-02-25")

INCREMENTAL_DRIFT = with_ctes(
    f"""
    SELECT date_file_excel, count(*) FILTER (side = 0) AS stored_rows, count(*) FILTER (side = 1) AS outdated_rows,
           count(*) FILTER (side = -1) AS missing_rows,
           {sum_columns(outdated_revenue="if(side = 1, video_revenue, 0)", excess_revenue="side * video_revenue")}
    FROM (SELECT 0 AS side, * FROM updated
          UNION ALL SELECT 1, * FROM (FROM updated EXCEPT ALL FROM refreshed)
          UNION ALL SELECT -1, * FROM (FROM refreshed EXCEPT ALL FROM updated))
    GROUP BY 1 HAVING outdated_rows + missing_rows > 0""",
    updated=MART_DATA_INCREMENTAL,
    merged_names=CREATOR_NAME_MAP_UPSERT,
    loaded=staged_snapshots_sql(f"({LOAD_RAW_DAYS})"),
    refreshed=with_later_shipments(
        with_model_ctes(
            "FROM mart_data",
            stage_performance="FROM loaded",
            creator_name_map="FROM merged_names",
        )
    ),
)

MART_DATA_AGG_RECENT = updated_aggregate_mart_sql(
    f"FROM ({MART_DATA_INCREMENTAL}) WHERE date_file_excel >= '2026-02-01'"
)

MART_DATA_AGG_MONTHS = updated_aggregate_mart_sql(
    f"""FROM ({with_later_shipments(MART_DATA)})
    WHERE strftime(date_file_excel, '%Y-%m') IN ('2025-10', '2025-12')"""
)

DAILY_RUN = with_ctes(
    with_model_ctes("FROM mart_new_video", mart_data="FROM updated"),
    updated=MART_DATA_INCREMENTAL,
)

SHIPMENT_MART_AFTER_DAILY_RUN = with_ctes(
    with_later_shipments(
        with_model_ctes(
            "FROM mart_send_sample",
            creator_name_map="FROM merged_names",
            mart_new_video="FROM videos",
        )
    ),
    videos=DAILY_RUN,
    merged_names=CREATOR_NAME_MAP_UPSERT,
)

FULL_REBUILD = with_model_ctes(
    f"""
    SELECT 'mart_data' AS table_name, count(*) AS row_count, count(DISTINCT video_id) AS videos,
           {sum_columns(revenue="video_revenue")} FROM mart_data
    UNION ALL SELECT 'mart_data_agg', count(*), count(DISTINCT video_id), {sum_columns("gmv")} FROM mart_data_agg
    UNION ALL SELECT 'mart_new_video', count(*), count(DISTINCT video_id), {sum_columns("gmv")} FROM mart_new_video
    UNION ALL SELECT 'mart_send_sample', count(*), {sum_columns("so_video_ket_qua")}, NULL FROM mart_send_sample
    UNION ALL SELECT 'creator_name_map', count(*), NULL, NULL FROM creator_name_map
    UNION ALL SELECT 'dim_creator', count(*), NULL, NULL FROM dim_creator
    UNION ALL SELECT 'dim_pic', count(*), NULL, NULL FROM dim_pic""",
    stage_performance=f"FROM ({staged_snapshots_sql('performance_list')}) WHERE date_file_excel IS NOT NULL",
)

# Expected contents of each published table after the daily run.
_SQL_AFTER_DAILY_RUN = {
    "creator_name_map": CREATOR_NAME_MAP_UPSERT,
    "mart_data": MART_DATA_INCREMENTAL,
    "mart_data_agg": MART_DATA_AGG_RECENT,
    "mart_new_video": DAILY_RUN,
    "mart_send_sample": SHIPMENT_MART_AFTER_DAILY_RUN,
    "dim_creator": with_ctes(
        with_model_ctes("FROM dim_creator", creator_name_map="FROM merged_names"),
        merged_names=CREATOR_NAME_MAP_UPSERT,
    ),
    "dim_pic": with_model_ctes("FROM dim_pic"),
}

PUBLISH_MARTS = " UNION ALL ".join(
    f"SELECT '{edition}' AS edition, '{table}' AS table_name, * FROM ({column_profile_sql(query)})"
    for table, updated_sql in _SQL_AFTER_DAILY_RUN.items()
    for edition, query in (
        ("first", with_model_ctes(f"FROM {table}")),
        ("updated", updated_sql),
    )
)

_MONTHLY_CHANGES_TEMPLATE = """
    SELECT '{table}' AS table_name, {month} AS thang,
           count(*) FILTER (side = 'old') AS rows_before, count(*) FILTER (side = 'new') AS rows_after,
           count(*) FILTER (side = 'gone') AS rows_removed, count(*) FILTER (side = 'come') AS rows_added,
           count(pic_user_id) FILTER (side = 'new') AS with_staff,
           count(campaign_id) FILTER (side = 'new') AS with_campaign
    FROM (SELECT 'old' AS side, * FROM stored UNION ALL SELECT 'new', * FROM repaired
          UNION ALL SELECT 'gone', * FROM (FROM stored EXCEPT ALL FROM repaired)
          UNION ALL SELECT 'come', * FROM (FROM repaired EXCEPT ALL FROM stored))
    GROUP BY 2"""

ATTRIBUTION_REPAIR = " UNION ALL ".join(
    "({})".format(
        with_ctes(
            _MONTHLY_CHANGES_TEMPLATE.format(table=table, month=month_expr),
            stored=with_model_ctes(f"FROM {table}"),
            repaired=with_later_shipments(with_model_ctes(f"FROM {table}")),
        )
    )
    for table, month_expr in {
        "mart_data": "strftime(date_file_excel, '%Y-%m')",
        "mart_data_agg": "thang",
        "mart_new_video": "strftime(time, '%Y-%m')",
        "mart_send_sample": "strftime(ngay_duyet_mau, '%Y-%m')",
    }.items()
)
