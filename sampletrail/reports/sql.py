"""Reference DuckDB SQL for the exact (non-approximate) reports. Tests compare the Spark results against it."""

from sampletrail.models.sql import with_model_ctes, sum_columns

_HEADLINE_SUMS = sum_columns("so_view", "so_don", "gmv")
_ALL_SUMS = sum_columns(
    "so_view", "so_click", "so_don", "gmv", "product_impressions", "unit_sales"
)

PERIOD_ROLLUP = with_model_ctes(
    " UNION ALL ".join(
        f"""SELECT '{grain}' AS grain, {period} AS period, brand, count(DISTINCT video_id) AS videos,
                   count(DISTINCT creator_id) AS creators, {_ALL_SUMS}
            FROM mart_data_agg WHERE period IS NOT NULL GROUP BY ALL"""
        for grain, period in (
            ("week", "tuan"),
            ("month", "thang"),
            ("quarter", "thang[:4] || '-Q' || quarter((thang || '-01')::DATE)"),
            ("all", "'all'"),
        )
    )
)

STAFF_SCORECARD = with_model_ctes(f"""
    SELECT thang, pic_user_id, username, team_phong_ban, count(DISTINCT video_id) AS videos,
           count(DISTINCT creator_id) AS creators,
           count(DISTINCT video_id) FILTER (strftime(time, '%Y-%m') = thang) AS new_videos, {_HEADLINE_SUMS}
    FROM mart_data_agg LEFT JOIN dim_pic ON user_id = pic_user_id
    WHERE duration_date = 1 GROUP BY 1, 2, 3, 4""")

TOP_CREATORS = with_model_ctes(f"""
    SELECT thang, brand,
           (row_number() OVER (PARTITION BY thang, brand ORDER BY gmv DESC, so_view DESC, creator_id))::INT
               AS place,
           creator_id, creator_name, videos, so_view, gmv
    FROM (SELECT thang, brand, creator_id, count(DISTINCT video_id) AS videos, {sum_columns("so_view", "gmv")}
          FROM mart_data_agg WHERE COLUMNS(['thang', 'brand', 'creator_id']) IS NOT NULL GROUP BY 1, 2, 3)
    LEFT JOIN dim_creator USING (creator_id)
    QUALIFY place <= 10""")

CREATOR_CLASS_MIX = with_model_ctes(
    f"""
    SELECT *, gmv / nullif(sum(gmv) OVER (PARTITION BY thang, brand), 0) AS gmv_share
    FROM (
        SELECT strftime(date_file_excel, '%Y-%m') AS thang, brand, group_creator, loai_video,
               count(DISTINCT video_id) AS videos,
               {sum_columns(gmv="video_revenue", counted_gmv="if(video_duoctinhpfm = 1, video_revenue, 0)")}
        FROM mart_data WHERE video_id IS NOT NULL AND date_file_excel IS NOT NULL GROUP BY 1, 2, 3, 4)"""
)

VIDEO_AGE_CURVE = with_model_ctes(f"""
    SELECT *, (sum(gmv) OVER (curve ORDER BY range_date))::BIGINT AS cumulative_gmv,
           cumulative_gmv / nullif(sum(gmv) OVER curve, 0) AS cumulative_share
    FROM (SELECT prod_contain, duration_date, range_date, count(DISTINCT video_id) AS videos, {_HEADLINE_SUMS}
          FROM mart_data_agg WHERE thang IS NOT NULL AND range_date IS NOT NULL GROUP BY 1, 2, 3)
    WINDOW curve AS (PARTITION BY prod_contain, duration_date)""")

PRODUCT_FUNNEL = with_model_ctes(
    f"""
    SELECT *, so_click / nullif(product_impressions, 0) AS click_rate,
           so_don / nullif(so_click, 0) AS order_rate,
           1000::DOUBLE * gmv / nullif(so_view, 0) AS gmv_per_1000_views
    FROM (SELECT tuan, prod_contain_combo, vi_tri, {_ALL_SUMS} FROM mart_data_agg GROUP BY 1, 2, 3)"""
)

QUALIFIED_CREATORS = with_model_ctes(f"""
    SELECT thang, brand, min_orders, min_videos, count(*) FILTER (selling >= min_videos) AS creators,
           {sum_columns(videos="if(selling >= min_videos, selling, 0)", so_don="if(selling >= min_videos, sold, 0)")}
    FROM (
        SELECT strftime(time, '%Y-%m') AS thang, brand, min_orders, min_videos, creator_id,
               count(*) FILTER (so_don >= min_orders) AS selling,
               sum(so_don) FILTER (so_don >= min_orders) AS sold
        FROM (SELECT *, unnest([1, 2, 5]) AS min_videos
              FROM (SELECT *, unnest([1, 5, 20]) AS min_orders FROM mart_new_video))
        WHERE video_id IS NOT NULL GROUP BY 1, 2, 3, 4, 5)
    GROUP BY 1, 2, 3, 4""")

CAMPAIGN_RESULTS = with_model_ctes(f"""
    SELECT *, if(cost > 0, gmv / cost, NULL) AS gmv_per_cost
    FROM (
        SELECT c.*, count(video_id) AS videos, {_HEADLINE_SUMS}
        FROM (SELECT campaign_id, count(*) AS shipments, count(DISTINCT creator_id) AS creators, {sum_columns("cost")}
              FROM shipment_intervals WHERE campaign_id IS NOT NULL GROUP BY 1) c
        LEFT JOIN mart_new_video v ON v.campaign_id = c.campaign_id AND v.video_id IS NOT NULL
        GROUP BY 1, 2, 3, 4)""")

SHIPMENT_FULFILMENT = with_model_ctes(f"""
    SELECT strftime(ngay_duyet_mau, '%Y-%m') AS thang, pic_user_id, cach_tinh_so_video, count(*) AS shipments,
           {sum_columns(promised="so_video")}, sum(so_video_ket_qua)::BIGINT AS delivered,
           sum((so_video_ket_qua = 0)::INT)::BIGINT AS without_video,
           if(cach_tinh_so_video IS NULL, NULL, count(*) FILTER (so_video BETWEEN 1 AND so_video_ket_qua))
               AS fulfilled
    FROM mart_send_sample GROUP BY 1, 2, 3""")

SAMPLE_PAYBACK = with_model_ctes(f"""
    SELECT s.*, {sum_columns(gmv="video_revenue")}, min(date_file_excel) FILTER (earned >= cost) AS payback_date
    FROM (SELECT creator_id, prod_contain, count(*) AS shipments, {sum_columns("cost")} FROM shipment_intervals
          WHERE sl > 0 AND creator_id IS NOT NULL AND prod_contain IS NOT NULL GROUP BY 1, 2) s
    LEFT JOIN (
        SELECT creator_id, prod_contain, date_file_excel, video_revenue,
               sum(coalesce(video_revenue, 0))
                   OVER (PARTITION BY creator_id, prod_contain ORDER BY date_file_excel) AS earned
        FROM mart_data WHERE duration_date = 1 AND date_file_excel IS NOT NULL
    ) w ON w.creator_id = s.creator_id AND w.prod_contain = s.prod_contain
    GROUP BY 1, 2, 3, 4""")

TIME_TO_FIRST_VIDEO = with_model_ctes("""
    SELECT prod_contain, nguon_yeu_cau, count(*) AS shipments, count(wait) AS with_video,
           count(*) FILTER (wait <= 7) AS within_7, count(*) FILTER (wait <= 14) AS within_14,
           count(*) FILTER (wait <= 30) AS within_30, count(*) FILTER (wait <= 90) AS within_90,
           median(wait::DOUBLE) AS median_days
    FROM (
        SELECT *, (SELECT min(time) FROM mart_new_video v
                   WHERE video_id IS NOT NULL AND v.creator_id = i.creator_id
                       AND v.prod_contain = i.prod_contain
                       AND time BETWEEN ngay_duyet_mau AND ngay_ket_thuc) - ngay_duyet_mau AS wait
        FROM shipment_intervals i
        WHERE creator_id IS NOT NULL AND prod_contain IS NOT NULL AND sl > 0
            AND ngay_duyet_mau <= ngay_ket_thuc)
    GROUP BY 1, 2""")

FIRST_TOUCH_ATTRIBUTION = with_model_ctes("""
    SELECT creator_id, prod_contain, time, candidates, ngay_duyet_mau AS ngay_gui_mau, max(pic_rename) AS pic,
           max(pic_user_id) AS pic_user_id, max(vi_tri) AS vi_tri, max(product_detail) AS mau_gui,
           max(nguon_yeu_cau) AS nguon_yeu_cau, max(campaign_id) AS campaign_id,
           max(koc_booking_content_id) AS koc_booking_content_id
    FROM (
        SELECT *, count(*) OVER airing AS candidates
        FROM airings JOIN shipment_intervals USING (creator_id, prod_contain)
        WHERE sl > 0 AND ngay_duyet_mau <= time
        WINDOW airing AS (PARTITION BY creator_id, prod_contain, time)
        QUALIFY rank() OVER (airing ORDER BY ngay_duyet_mau) = 1)
    GROUP BY 1, 2, 3, 4, 5""")

BEST_CLASS_TO_DATE = with_model_ctes("""
    SELECT DISTINCT ON (creator_id, prod_contain, time) creator_id, prod_contain, time,
           coalesce(list_position(['S+', 'T', 'S', 'M', 'L2', 'L1', 'L0', 'L1.2', 'L1.1'], i.phan_loai_creator),
                    999)::INT AS priority,
           i.phan_loai_creator AS picked_class, v.phan_loai_creator AS valid_class
    FROM airings JOIN shipment_intervals i USING (creator_id, prod_contain)
    LEFT JOIN valid_classes v ON v.phan_loai_creator = i.phan_loai_creator
    WHERE ngay_duyet_mau <= time ORDER BY priority, picked_class DESC""")
