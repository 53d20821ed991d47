"""Naive DuckDB SQL reference implementations of the audits. Tests compare the Spark results against these."""

from sampletrail.models.sql import (
    MART_DATA,
    MART_NEW_VIDEO,
    SHIPMENT_ATTRIBUTION,
    SHIPMENT_READERS,
    SNAPSHOT_PRODUCTS,
    SNAPSHOT_READERS,
    as_bigint,
    as_date,
    landed,
    with_model_ctes,
    rule_matches,
    sum_columns,
    cast_columns,
    with_later_shipments,
    with_ctes,
)

_UNMAPPED_STAFF_SQL = """
    SELECT pic, count(*) AS so_dong, 'warn' AS severity
    FROM stage_shipments WHERE pic_user_id IS NULL GROUP BY pic"""
UNMAPPED_STAFF = with_model_ctes(_UNMAPPED_STAFF_SQL)

_STAFF_ID_MISMATCH_SQL = f"""
    SELECT pic, user_id_nguon, nullif(m.user_id, '') AS user_id_theo_ten, count(*) AS so_dong,
           'warn' AS severity
    FROM stage_shipments JOIN pic_user_map m ON m.pic_trong_send_sample = pic
    WHERE user_id_nguon IS NOT NULL AND (user_id_nguon = {as_bigint("m.user_id")}) IS NOT TRUE
    GROUP BY 1, 2, 3"""
STAFF_ID_DISAGREEMENT = with_model_ctes(_STAFF_ID_MISMATCH_SQL)

_VIOLATIONS = [
    *(
        (model, column, "not_null", "error", f"FROM {model} WHERE {column} IS NULL")
        for model, column in (
            ("stage_shipments", "koc_kol"),
            ("creator_name_map", "creator_id"),
            ("creator_name_map", "creator_name_key"),
            ("creator_name_resolve", "creator_name_key"),
            ("creator_name_resolve", "creator_id"),
            ("dim_creator", "creator_id"),
            ("dim_pic", "user_id"),
            ("mart_new_video", "video_id"),
        )
    ),
    *(
        (
            model,
            key,
            "unique",
            "error",
            f"SELECT {key} FROM (SELECT {key} FROM {model}) WHERE COLUMNS(*) IS NOT NULL"
            " GROUP BY ALL HAVING count(*) > 1",
        )
        for model, key in (
            ("creator_name_map", "creator_id,creator_name_key"),
            ("creator_name_resolve", "creator_name_key"),
            ("dim_creator", "creator_id"),
            ("dim_pic", "user_id"),
            ("mart_new_video", "video_id"),
        )
    ),
    (
        "product_name_map",
        "video_id",
        "not_null",
        "error",
        "FROM product_name_map WHERE concat(video_id) = ''",
    ),
    ("stage_shipments", "pic", "unmapped_staff", "warn", _UNMAPPED_STAFF_SQL),
    (
        "stage_shipments",
        "user_id_nguon",
        "staff_id_disagreement",
        "warn",
        _STAFF_ID_MISMATCH_SQL,
    ),
]
TEST_OUTCOMES = " UNION ALL ".join(
    f"""SELECT '{model}' AS model, '{column}' AS column_name, '{test}' AS test_name,
               '{severity}' AS severity, count(*) AS failures,
               if(count(*) = 0, 'pass', '{severity}') AS status FROM ({violations_sql})"""
    for model, column, test, severity, violations_sql in _VIOLATIONS
)
MODEL_TESTS = with_model_ctes(TEST_OUTCOMES)

UNREADABLE_VALUES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, t.{name} AS raw_value, count(*) AS row_count
    FROM {table} t WHERE trim(t.{name}, ' ') <> '' AND {parse(f"t.{name}")} IS NULL GROUP BY t.{name}"""
    for table, parsers in (
        ("performance_list", SNAPSHOT_READERS),
        ("send_sample", SHIPMENT_READERS),
    )
    for name, parse in parsers.items()
)

REPEATED_SNAPSHOT_KEYS = with_model_ctes(f"""
    SELECT video_id, date_file_excel, a.n AS row_count, d.n AS distinct_rows, a.vv - d.vv AS copied_views
    FROM (SELECT video_id, date_file_excel, count(*) AS n, {sum_columns("vv")} FROM stage_performance GROUP BY 1, 2) a
    JOIN (SELECT video_id, date_file_excel, count(*) AS n, {sum_columns("vv")}
          FROM (SELECT DISTINCT * FROM stage_performance) GROUP BY 1, 2) d USING (video_id, date_file_excel)
    WHERE a.n > 1""")

METRIC_CUMULATIVE_CHECK = with_model_ctes(
    " UNION ALL ".join(f"""
        SELECT '{metric}' AS metric, count(*) AS step_count, count(*) FILTER (falls) AS falling_steps,
               count(DISTINCT video_id) AS videos,
               count(DISTINCT video_id) - count(DISTINCT video_id) FILTER (falls) AS never_falling_videos
        FROM (
            SELECT video_id,
                   sum({metric}) < lag(sum({metric})) OVER (PARTITION BY video_id ORDER BY date_file_excel) AS falls
            FROM stage_performance WHERE COLUMNS(['video_id', 'date_file_excel', '{metric}']) IS NOT NULL
            GROUP BY video_id, date_file_excel)
        WHERE falls IS NOT NULL""" for metric in ("vv", "count_order", "video_revenue"))
)

MISSING_SNAPSHOT_DAYS = with_model_ctes("""
    WITH days AS (SELECT DISTINCT brand, date_file_excel AS day FROM stage_performance)
    SELECT a.brand, a.day + 1 AS date_from, min(b.day) - 1 AS date_to,
           (min(b.day) - a.day - 1)::INT AS missing_days
    FROM days a JOIN days b ON b.brand = a.brand AND b.day > a.day
    GROUP BY a.brand, a.day HAVING missing_days > 0""")

LOAD_RECONCILIATION = with_ctes(
    f"""
    SELECT {as_date("date_file_excel")} AS snapshot_date,
           count(*) FILTER (side = 1) AS landed_rows, count(*) FILTER (side = 2) AS source_rows,
           count(*) FILTER (side = 3) AS only_landed, count(*) FILTER (side = 4) AS only_source,
           max(side) < 3 AS in_sync
    FROM (SELECT 1 AS side, * FROM ours UNION ALL SELECT 2, * FROM theirs
          UNION ALL SELECT 3, * FROM (FROM ours EXCEPT ALL FROM theirs)
          UNION ALL SELECT 4, * FROM (FROM theirs EXCEPT ALL FROM ours))
    WHERE snapshot_date >= '2026-02-02' GROUP BY 1""",
    ours=landed("performance_list"),
    theirs=landed("performance_refresh"),
)

SHIPMENT_LOG_CHANGES = f"""
    SELECT * EXCLUDE (later, mst_cccd, sdt, kol_booking_content_id),
           count(*) FILTER (NOT later) AS copies_before, count(*) FILTER (later) AS copies_after
    FROM (SELECT *, false AS later FROM ({landed("send_sample")})
          UNION ALL BY NAME SELECT *, true AS later FROM ({landed("send_sample_refresh")}))
    GROUP BY ALL HAVING copies_before <> copies_after"""

LOOKUP_FANOUT = " UNION ALL ".join(
    f"""
    SELECT *, fact_rows * (lookup_rows - 1) AS extra_rows
    FROM (
        SELECT *, (SELECT count(*) FROM {fact_table} f WHERE f.{fact_key} = lookup_key) AS fact_rows
        FROM (
            SELECT '{lookup}' AS table_name, {key} AS lookup_key, count(*) AS lookup_rows,
                   count(DISTINCT l) > 1 AS conflicting
            FROM ({landed(lookup)}) l WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1))"""
    for lookup, key, fact_table, fact_key in (
        ("product_name_map", "video_id", "performance_list", "video_id"),
        ("pic_team", "raw_name", "send_sample", "pic"),
        ("pic_user_map", "pic_trong_send_sample", "send_sample", "pic"),
    )
)

UNCLASSIFIED_TITLES = with_model_ctes(f"""
    SELECT 'snapshot' AS origin, product_name AS title, count(*) AS row_count, {sum_columns(amount="video_revenue")},
           max(date_file_excel) AS last_seen
    FROM snapshot_products WHERE prod_contain IS NULL GROUP BY 2
    UNION ALL
    SELECT 'shipment', ten_san_pham, count(*), {sum_columns("cost")}, max(ngay_duyet_mau)
    FROM shipment_intervals WHERE prod_contain IS NULL GROUP BY 2""")

PRODUCT_RULE_COVERAGE = with_model_ctes(f"""
    WITH texts AS (
        SELECT row_number() OVER () AS id, * FROM (
            SELECT product_name AS title, true AS aired FROM stage_performance
            UNION ALL SELECT ten_san_pham, false FROM stage_shipments)),
    fits AS (
        SELECT rule_no, aired, rule_no = min(rule_no) OVER (PARTITION BY id) AS wins
        FROM texts JOIN product_rules r ON {rule_matches("title")})
    SELECT rule_no, prod_contain,
           count(*) FILTER (aired) AS snapshots_fit, count(*) FILTER (aired AND wins) AS snapshots_won,
           count(*) FILTER (NOT aired) AS shipments_fit, count(*) FILTER (NOT aired AND wins) AS shipments_won
    FROM product_rules LEFT JOIN fits USING (rule_no) GROUP BY 1, 2""")

STAFF_ALIAS_WORKSHEET = with_model_ctes(f"""
    SELECT *,
           (SELECT max(nullif(doi_ten, '')) FROM pic_team WHERE raw_name = s.pic) AS doi_ten_hien_tai,
           (SELECT max(nullif(team, '')) FROM pic_team WHERE raw_name = s.pic) AS team_hien_tai,
           (SELECT max({as_bigint("m.user_id")}) FROM pic_user_map m WHERE pic_trong_send_sample = s.pic)
               AS user_id,
           (SELECT user_id_nguon FROM stage_shipments o WHERE o.pic = s.pic AND user_id_nguon IS NOT NULL
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS usual_user_id
    FROM (SELECT pic, count(*) AS so_dong, min(ngay_duyet_mau) AS lan_dau, max(ngay_duyet_mau) AS lan_cuoi
          FROM stage_shipments GROUP BY pic) s""")

AMBIGUOUS_CREATOR_NAMES = with_model_ctes(f"""
    SELECT n.*, count(koc_kol) AS shipments, {sum_columns("cost")}
    FROM (SELECT creator_name_key, count(*) AS creators,
                 string_agg(creator_id, ',' ORDER BY creator_id) AS creator_ids
          FROM creator_name_map GROUP BY 1 HAVING creators > 1) n
    LEFT JOIN stage_shipments ON lower(koc_kol) = creator_name_key GROUP BY ALL""")

CREATOR_NAME_HISTORY = with_model_ctes("""
    SELECT * EXCLUDE (creator_name), (row_number() OVER renames)::INT AS name_no,
           lag(creator_name_key) OVER renames AS previous_name_key,
           (first_seen - lag(last_seen) OVER renames)::INT AS gap_days
    FROM creator_name_map
    WINDOW renames AS (
        PARTITION BY creator_id ORDER BY first_seen NULLS LAST, last_seen NULLS LAST, creator_name_key)
    QUALIFY count(*) OVER (PARTITION BY creator_id) > 1""")

_CONNECTED_COMPONENTS_SQL = """
    WITH RECURSIVE reached(node, other) AS (
        SELECT a, b FROM links UNION SELECT node, b FROM reached JOIN links ON a = other)
    SELECT node, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY node"""

REUSED_NAME_CLUSTERS = with_model_ctes(
    with_ctes(
        """
        SELECT node AS creator_id, cluster_id, cluster_size,
               (SELECT count(DISTINCT creator_name_key) FROM links JOIN components o ON o.node = a
                WHERE a <> b AND o.cluster_id = c.cluster_id) AS shared_names
        FROM components c WHERE cluster_size > 1""",
        links="""SELECT x.creator_id AS a, y.creator_id AS b, creator_name_key
                 FROM creator_name_map x JOIN creator_name_map y USING (creator_name_key)""",
        components=_CONNECTED_COMPONENTS_SQL,
    )
)

SHARED_CONTACT_CLUSTERS = with_model_ctes(
    with_ctes(
        """
        SELECT node AS name_key, cluster_id, cluster_size,
               (sum(count(*)) OVER (PARTITION BY cluster_id))::BIGINT AS cluster_shipments
        FROM components JOIN sent ON handle = node GROUP BY 1, 2, 3""",
        sent="""
            SELECT lower(koc_kol) AS handle, creator_id,
                   nullif(trim(sdt, ' '), '') AS phone, nullif(trim(mst_cccd, ' '), '') AS tax_number
            FROM stage_shipments LEFT JOIN creator_name_resolve ON creator_name_key = lower(koc_kol)
            WHERE koc_kol <> ''""",
        links=" UNION ".join(
            f"SELECT x.handle AS a, y.handle AS b FROM sent x JOIN sent y ON x.{join_key} = y.{join_key}"
            for join_key in ("handle", "creator_id", "phone", "tax_number")
        ),
        components=_CONNECTED_COMPONENTS_SQL,
    )
)

INTERVAL_OVERLAPS = with_model_ctes("""
    WITH placed AS (
        SELECT row_number() OVER () AS id, creator_id, prod_contain, ngay_duyet_mau AS opens,
               ngay_ket_thuc AS closes,
               coalesce(lead(ngay_duyet_mau) OVER (PARTITION BY koc_kol, prod_contain ORDER BY ngay_duyet_mau)
                        - 1, DATE '2099-12-31') AS closes_by_name
        FROM shipment_intervals WHERE ngay_duyet_mau IS NOT NULL)
    SELECT creator_id, prod_contain, count(DISTINCT a.id) AS shipments,
           count(*) FILTER (a.id < b.id AND greatest(a.opens, b.opens) <= least(a.closes, b.closes))
               AS pairs_by_identity,
           count(*) FILTER (a.id < b.id
               AND greatest(a.opens, b.opens) <= least(a.closes_by_name, b.closes_by_name)) AS pairs_by_name
    FROM placed a JOIN placed b USING (creator_id, prod_contain)
    GROUP BY 1, 2 HAVING pairs_by_identity + pairs_by_name > 0""")

OPEN_INTERVAL_DOUBLE_COUNT = with_model_ctes("""
    SELECT video_id, count(*) AS open_matches, count(*) FILTER (time <= ngay_ket_thuc) AS closed_matches
    FROM mart_new_video
    JOIN (SELECT DISTINCT creator_id, prod_contain, pic_user_id, ngay_duyet_mau, ngay_ket_thuc
          FROM shipment_intervals WHERE koc_booking_content_id IS NULL)
        USING (creator_id, prod_contain, pic_user_id)
    WHERE video_id IS NOT NULL AND ngay_duyet_mau <= time
    GROUP BY 1 HAVING open_matches <> closed_matches""")

ATTRIBUTION_NAME_VS_ID = with_model_ctes(f"""
    SELECT video_id, if(bool_or(duration_date = 1), 'gained', 'lost') AS outcome, {sum_columns(gmv="video_revenue")}
    FROM (
        SELECT *, EXISTS (
            FROM shipment_intervals i
            WHERE sl > 0 AND i.prod_contain = w.prod_contain AND ngay_duyet_mau <= w.time
                AND lower(koc_kol) = lower(w.creator_name)) AS by_name
        FROM mart_data w WHERE video_id IS NOT NULL)
    GROUP BY 1 HAVING bool_or(duration_date = 1) <> bool_or(by_name)""")

ATTRIBUTION_MISS_REASONS = with_model_ctes(f"""
    SELECT brand, reason, count(*) AS row_count, count(DISTINCT video_id) AS videos, {sum_columns(gmv="video_revenue")}
    FROM (
        SELECT *, CASE
            WHEN creator_id IS NULL THEN 'no_creator'
            WHEN prod_contain IS NULL THEN 'no_product'
            WHEN time IS NULL THEN 'no_air_date'
            WHEN NOT EXISTS (FROM shipment_intervals i WHERE i.creator_id = w.creator_id)
                THEN 'creator_not_sampled'
            WHEN ngay_gui_mau IS NULL THEN 'product_not_sampled'
            WHEN duration_date = -1 THEN 'aired_before_sample'
            WHEN pic IS NULL THEN 'no_quantity'
            WHEN pic_user_id IS NULL THEN 'staff_unknown'
            ELSE 'attributed' END AS reason
        FROM mart_data w)
    GROUP BY 1, 2""")

CAMPAIGN_CONFLICTS = with_model_ctes(
    """
    SELECT koc_kol, ten_san_pham, count(*) AS shipments, count(DISTINCT campaign_id) AS campaigns,
           count(*) - count(campaign_id) AS without_campaign,
           count(campaign_id) FILTER (coalesce(sl, 0) <= 0) AS without_quantity
    FROM stage_shipments GROUP BY 1, 2
    HAVING campaigns >= 2 OR campaigns = 1 AND (without_campaign > 0 OR without_quantity > 0)"""
)

_CHANGED_ATTRIBUTION = ", ".join(
    f"if(a.{name} IS DISTINCT FROM b.{name}, '{name}', NULL)"
    for name in """campaign_id koc_booking_content_id mau_gui ngay_gui_mau nguon_yeu_cau pic pic_user_id
                   shipment_class vi_tri""".split()
)
STALE_ATTRIBUTION = f"""
    SELECT creator_id, prod_contain, time, concat_ws(',', {_CHANGED_ATTRIBUTION}) AS changed_columns,
           count(*) AS stale_rows, min(date_file_excel) AS first_stale_date
    FROM ({SHIPMENT_ATTRIBUTION}) a
    JOIN ({with_later_shipments(SHIPMENT_ATTRIBUTION)}) b USING (creator_id, prod_contain, time)
    JOIN ({SNAPSHOT_PRODUCTS}) s USING (creator_id, prod_contain, time)
    WHERE changed_columns <> '' AND (date_file_excel IS NULL OR date_file_excel < '2026-02-25')
    GROUP BY 1, 2, 3, 4"""

VIDEO_MART_CHANGES = f"""
    SELECT video_id,
           CASE WHEN b.time IS NULL THEN 'lost' WHEN a.time IS NULL THEN 'gained'
                WHEN a.pic_user_id IS DISTINCT FROM b.pic_user_id
                    OR a.campaign_id IS DISTINCT FROM b.campaign_id THEN 'reassigned' END AS outcome,
           a.pic_user_id AS old_pic_user_id, b.pic_user_id AS new_pic_user_id,
           a.campaign_id AS old_campaign_id, b.campaign_id AS new_campaign_id, coalesce(a.gmv, b.gmv) AS gmv
    FROM ({MART_NEW_VIDEO}) a FULL JOIN ({with_later_shipments(MART_NEW_VIDEO)}) b USING (video_id)
    WHERE video_id IS NOT NULL AND outcome IS NOT NULL"""

MART_PROFILE = with_model_ctes(
    " UNION ALL ".join(
        [
            """SELECT 'total' AS measure, NULL::VARCHAR AS column_name, NULL::VARCHAR AS column_value,
                      count(*) AS row_count, 1 AS sort_order FROM mart_data""",
            "SELECT 'non_null', 'ngay_gui_mau', NULL, count(ngay_gui_mau), 1 FROM mart_data",
            "SELECT 'non_null', 'pic', NULL, count(pic), 1 FROM mart_data",
            *(
                f"""SELECT 'value_count', '{name}', {name}::VARCHAR, count(*),
                           (row_number() OVER (ORDER BY {order}))::INT FROM mart_data GROUP BY {name}"""
                for name, order in (
                    ("loai_video", "count(*) DESC, loai_video"),
                    ("phan_loai_creator", "count(*) DESC, phan_loai_creator"),
                    ("duration_date", "duration_date"),
                )
            ),
        ]
    )
)

_SNAPSHOT_SUMS = sum_columns(so_view="vv", so_don="count_order", gmv="video_revenue")
MART_RECONCILIATION = with_model_ctes(
    " UNION ALL ".join(
        f"""SELECT '{layer}' AS layer, count(*) AS row_count, count(DISTINCT video_id) AS videos, {measures}
            FROM {relation} WHERE video_id IS NOT NULL"""
        for layer, relation, measures in (
            ("staged", "stage_performance", _SNAPSHOT_SUMS),
            ("wide", "mart_data", _SNAPSHOT_SUMS),
            ("aggregate", "mart_data_agg", sum_columns("so_view", "so_don", "gmv")),
            ("video", "mart_new_video", sum_columns("so_view", "so_don", "gmv")),
            (
                "wide_sampled",
                "mart_data SEMI JOIN mart_new_video USING (video_id)",
                _SNAPSHOT_SUMS,
            ),
        )
    )
)

_CAMPAIGN_VIDEOS = "count(DISTINCT video_id) FILTER (campaign_id IS NOT NULL)"
CAMPAIGN_COVERAGE = with_model_ctes(
    " UNION ALL ".join(
        f"""SELECT '{model}' AS model, count(*) AS row_count, count(campaign_id) AS campaign_rows,
                   count(DISTINCT campaign_id) AS campaigns, {video_count_expr} AS campaign_videos,
                   min({date_column}) FILTER (campaign_id IS NOT NULL) AS first_date FROM {model}"""
        for model, video_count_expr, date_column in (
            ("shipment_intervals", "NULL::BIGINT", "ngay_duyet_mau"),
            ("mart_data", _CAMPAIGN_VIDEOS, "time"),
            ("mart_data_agg", _CAMPAIGN_VIDEOS, "time"),
            ("mart_new_video", _CAMPAIGN_VIDEOS, "time"),
        )
    )
)

_DRIFT_COLUMNS = "brand creator_id mau_gui pic_user_id prod_contain prod_contain_combo time vi_tri".split()
_DRIFTED_COLUMNS_SQL = ", ".join(
    f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)" for name in _DRIFT_COLUMNS
)
VIDEO_ATTRIBUTE_DRIFT = with_model_ctes(f"""
    SELECT video_id, variants, changed_columns, (variants - 1) * vv AS overcounted_views
    FROM (SELECT video_id, count(*) AS variants, concat_ws(',', {_DRIFTED_COLUMNS_SQL}) AS changed_columns
          FROM (SELECT DISTINCT video_id, {", ".join(_DRIFT_COLUMNS)} FROM mart_data WHERE duration_date = 1)
          GROUP BY 1)
    JOIN (SELECT video_id, {sum_columns("vv")} FROM mart_data GROUP BY 1) USING (video_id)
    WHERE variants > 1""")

ORPHAN_DIMENSION_KEYS = with_model_ctes(
    " UNION ALL ".join(
        f"""SELECT '{dimension}' AS dimension, a.{foreign_key}::VARCHAR AS missing_id, count(*) AS row_count,
                   count(DISTINCT video_id) AS videos, {sum_columns("gmv")}
            FROM mart_data_agg a ANTI JOIN {dimension} d ON d.{primary_key} = a.{foreign_key}
            WHERE a.{foreign_key} IS NOT NULL GROUP BY a.{foreign_key}"""
        for dimension, primary_key, foreign_key in (
            ("dim_creator", "creator_id", "creator_id"),
            ("dim_pic", "user_id", "pic_user_id"),
        )
    )
)

SHARED_BOOKING_OVERCOUNT = with_model_ctes(
    """
    SELECT *, (shipments - 1) * videos AS overcounted_videos
    FROM (
        SELECT koc_booking_content_id, count(*) AS shipments, count(DISTINCT pic_user_id) AS staff,
               (SELECT count(video_id) FROM mart_new_video v
                WHERE v.koc_booking_content_id = s.koc_booking_content_id) AS videos
        FROM shipment_intervals s WHERE koc_booking_content_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)"""
)

_EXPORT_PARSERS = {
    **SNAPSHOT_READERS,
    "ngay_gui_mau": as_date,
    **dict.fromkeys(("duration_date", "range_date", "video_duoctinhpfm"), as_bigint),
    **dict.fromkeys(
        ("pic_user_id", "campaign_id", "koc_booking_content_id"), as_bigint
    ),
}


def _unpivot_values_sql(query: str) -> str:
    return f"""
    SELECT video_id, date_file_excel, column_name, list(value ORDER BY value) AS held
    FROM (UNPIVOT (
        SELECT video_id, date_file_excel, coalesce('=' || COLUMNS(* EXCLUDE (video_id, date_file_excel)), 'null')
        FROM ({query})
    ) ON COLUMNS(* EXCLUDE (video_id, date_file_excel)) INTO NAME column_name VALUE value)
    GROUP BY ALL"""


REPORT_EXPORT_RECONCILIATION = with_ctes(
    """
    SELECT column_name, count(*) FILTER (ours IS NOT NULL AND theirs IS NOT NULL) AS shared_keys,
           count(*) FILTER (theirs IS NULL) AS mart_only_keys, count(*) FILTER (ours IS NULL) AS export_only_keys,
           count(*) FILTER (ours <> theirs) AS differing_keys,
           first(video_id ORDER BY video_id NULLS FIRST) FILTER (ours <> theirs) AS first_video_id,
           first(date_file_excel ORDER BY video_id NULLS FIRST, date_file_excel NULLS FIRST)
               FILTER (ours <> theirs) AS first_date_file_excel
    FROM (
        SELECT coalesce(m.column_name, e.column_name) AS column_name, m.video_id, m.date_file_excel,
               m.held AS ours, e.held AS theirs
        FROM in_mart m FULL JOIN in_export e ON m.column_name = e.column_name
            AND m.video_id IS NOT DISTINCT FROM e.video_id AND m.date_file_excel IS NOT DISTINCT FROM e.date_file_excel)
    GROUP BY 1""",
    in_mart=_unpivot_values_sql(MART_DATA),
    in_export=_unpivot_values_sql(cast_columns("report_export", _EXPORT_PARSERS)),
)
