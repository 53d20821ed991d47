"""Reference implementations of the models in DuckDB SQL over the source tables, used to test the Spark code.

They favour readability over performance and share no code with the Spark models.
"""


def with_ctes(query: str, /, **tables: str) -> str:
    """Wrap ``query`` with the given statements as CTEs. Each CTE can reference the preceding ones."""
    for name, statement in reversed(tables.items()):
        query = f"WITH {name} AS ({statement})\nSELECT * FROM ({query})"
    return query


def as_date(text: str) -> str:
    """Return SQL that parses ``text`` as a date, or null if it is invalid."""
    return f"""CASE WHEN regexp_full_match({text}, '(?s) *[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( .*)?')
        AND ltrim({text}, ' ')[:4] <> '0000' THEN try_cast(ltrim({text}, ' ')[:10] AS DATE) END"""


def as_double(text: str) -> str:
    """Return SQL that parses ``text`` as a finite double, or null if it is invalid."""
    return rf"""CASE WHEN regexp_full_match({text}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END"""


def as_bigint(text: str) -> str:
    """Return SQL that parses ``text`` as a bigint, rounding half away from zero, or null if it is invalid."""
    return f"""CASE WHEN {as_double(text)} IS NOT NULL
        THEN try_cast(round(try_cast({text} AS DECIMAL(38, 18))) AS BIGINT) END"""


def landed(table: str) -> str:
    """Return a query that reads a source table with empty strings converted to null."""
    return f"SELECT nullif(COLUMNS(*), '') FROM {table}"


def sum_columns(*columns: str, **aliased: str) -> str:
    """Return select-list expressions that sum each column as a bigint, defaulting to 0."""
    columns_by_alias = dict(zip(columns, columns)) | aliased
    return ", ".join(
        f"coalesce(sum({column}), 0)::BIGINT AS {alias}"
        for alias, column in columns_by_alias.items()
    )


SNAPSHOT_READERS = {
    "time": as_date,
    "date_file_excel": as_date,
    **dict.fromkeys(
        ("view_to_like_ratio", "video_viewing_rate", "co_ratio"), as_double
    ),
    **dict.fromkeys(
        ("vv", "comment", "share", "new_follower", "clicks_from_view_to_like"),
        as_bigint,
    ),
    **dict.fromkeys(
        ("product_impressions", "click_on_the_product", "count_order", "unit_sales"),
        as_bigint,
    ),
    **dict.fromkeys(("video_revenue", "gpm", "gmv", "ctr"), as_bigint),
}
SHIPMENT_READERS = {
    "ngay_duyet_mau": as_date,
    **dict.fromkeys(("sl", "so_video", "cost"), as_bigint),
    **dict.fromkeys(
        ("campaign_id", "user_id", "koc_booking_content_id", "agency_id"), as_bigint
    ),
}


def cast_columns(table: str, parsers: dict) -> str:
    """Return a query that casts the given columns of an all-string table to dates or numbers."""
    columns = ", ".join(
        f"{parse(f'raw.{name}')} AS {name}" for name, parse in parsers.items()
    )
    return f"SELECT * REPLACE ({columns}) FROM ({landed(table)}) raw"


def staged_snapshots_sql(table: str) -> str:
    """Return a query that casts and cleans a table of raw snapshots."""
    return rf"""
    SELECT * REPLACE (replace(creator_name, '\', '') AS creator_name,
                      replace(product_name, '\', '') AS product_name)
    FROM ({cast_columns(table, SNAPSHOT_READERS)})"""


def name_map_sql(snapshots: str) -> str:
    """Return a query that builds the name map from a table of typed snapshots."""
    return f"""
    SELECT creator_id, lower(trim(s.creator_name, ' ')) AS creator_name_key,
           max(s.creator_name) AS creator_name,
           min(date_file_excel) AS first_seen, max(date_file_excel) AS last_seen
    FROM {snapshots} s
    WHERE trim(creator_id, ' ') <> '' AND trim(s.creator_name, ' ') <> ''
    GROUP BY 1, 2"""


def rule_matches(text: str) -> str:
    """Return a SQL predicate that checks whether the product rule aliased as ``r`` matches ``text``."""
    return f"""contains(lower({text}), lower(r.term))
        AND (r.and_term IS NULL OR contains(lower({text}), lower(r.and_term)))"""


def _product_lookup_sql(text: str) -> str:
    return f"(SELECT arg_min(r.prod_contain, r.rule_no) FROM product_rules r WHERE {rule_matches(text)})"


_VIDEO_PICKS = ", ".join(
    f"max({name}) FILTER (duration_date = 1 AND w.time = earliest) AS {name}"
    for name in """creator_id mau_gui brand pic_user_id prod_contain prod_contain_combo vi_tri nguon_yeu_cau
                   campaign_id koc_booking_content_id""".split()
)

# Model definitions in dependency order: each references only source tables and earlier models.
DEFINITIONS = {
    "stage_performance": staged_snapshots_sql("performance_list"),
    "stage_shipments": f"""
        SELECT ngay_duyet_mau, trim(replace(koc_kol, '@', ''), ' ') AS koc_kol, pic,
               trim(coalesce(phan_loai_creator, 'L1'), ' ') AS phan_loai_creator, nguon_yeu_cau, ten_san_pham,
               sl, sheet, so_video, ma_don_hang, vi_tri, cost, campaign_id, agency_id,
               s.user_id AS user_id_nguon, coalesce(s.user_id, {as_bigint("m.user_id")}) AS pic_user_id,
               koc_booking_content_id, mst_cccd, sdt
        FROM ({cast_columns("send_sample", SHIPMENT_READERS)}) s
        LEFT JOIN pic_user_map m ON m.pic_trong_send_sample = s.pic
        WHERE trim(s.koc_kol, ' ') <> '' AND trim(s.pic, ' ') <> ''""",
    "valid_classes": """
        SELECT phan_loai_creator FROM stage_shipments
        WHERE phan_loai_creator <> '' AND NOT regexp_matches(lower(phan_loai_creator), 'quà|nghiệm|house')
        UNION VALUES ('T'), ('L2.1'), ('L2.2')""",
    "creator_name_map": name_map_sql("stage_performance"),
    "creator_name_resolve": """
        SELECT creator_name_key, creator_id FROM creator_name_map
        QUALIFY count(*) OVER (PARTITION BY creator_name_key) = 1""",
    "dim_creator": """
        SELECT DISTINCT ON (creator_id) creator_id, creator_name, last_seen AS ten_thay_lan_cuoi
        FROM creator_name_map ORDER BY last_seen DESC NULLS FIRST, creator_name DESC""",
    "dim_pic": f"""
        SELECT DISTINCT ON (user_id) user_id, nullif(trim(username, ' '), '') AS username,
               nullif(trim(team, ' '), '') AS team_phong_ban, nullif(trim(status, ' '), '') AS status
        FROM (SELECT id, username, team, status, {as_bigint("id")} AS user_id FROM staff_users)
        WHERE user_id IS NOT NULL ORDER BY id DESC""",
    "shipment_intervals": f"""
        SELECT *, coalesce(lead(ngay_duyet_mau) OVER chain - 1, DATE '2099-12-31') AS ngay_ket_thuc
        FROM (
            SELECT *, if(contains(lower(sheet), 'tavolix'), prod_contain, ten_san_pham) AS product_detail
            FROM (
                SELECT s.* EXCLUDE (mst_cccd, sdt), n.creator_id,
                       {_product_lookup_sql("s.ten_san_pham")} AS prod_contain,
                       coalesce(nullif(t.doi_ten, ''), s.pic) AS pic_rename
                FROM stage_shipments s
                LEFT JOIN creator_name_resolve n ON n.creator_name_key = lower(s.koc_kol)
                LEFT JOIN pic_team t ON t.raw_name = s.pic))
        WINDOW chain AS (
            PARTITION BY coalesce(creator_id, koc_kol), prod_contain
            ORDER BY ngay_duyet_mau NULLS LAST, sl NULLS FIRST, agency_id NULLS FIRST, campaign_id NULLS FIRST,
                cost NULLS FIRST, creator_id NULLS FIRST, koc_booking_content_id NULLS FIRST, koc_kol,
                ma_don_hang NULLS FIRST, nguon_yeu_cau NULLS FIRST, phan_loai_creator, pic, pic_rename,
                pic_user_id NULLS FIRST, product_detail NULLS FIRST, sheet NULLS FIRST, so_video NULLS FIRST,
                ten_san_pham NULLS FIRST, user_id_nguon NULLS FIRST, vi_tri NULLS FIRST)""",
    "snapshot_products": f"""
        SELECT * EXCLUDE (bundle),
               if(contains(lower(bundle), 'combo'), bundle, prod_contain) AS prod_contain_combo,
               if(video_id IN (SELECT video_id FROM videos_id_agency), 'Video AI', 'Video thường') AS loai_video
        FROM (
            SELECT s.*, m.product_contain_combo AS bundle,
                   coalesce(nullif(m.product_contain, ''), {_product_lookup_sql("s.product_name")}) AS prod_contain
            FROM stage_performance s LEFT JOIN product_name_map m ON m.video_id = s.video_id)""",
    "first_samples": """
        SELECT creator_id, prod_contain, min(ngay_duyet_mau) AS ngay_gui_mau
        FROM shipment_intervals WHERE sl > 0 GROUP BY ALL""",
    "airings": """
        SELECT DISTINCT creator_id, prod_contain, time FROM snapshot_products
        WHERE COLUMNS(['creator_id', 'prod_contain', 'time']) IS NOT NULL""",
    "shipment_attribution": """
        SELECT a.*, f.ngay_gui_mau, v.phan_loai_creator AS shipment_class,
               if(sl > 0, pic_rename, NULL) AS pic, if(sl > 0, pic_user_id, NULL) AS pic_user_id,
               if(sl > 0, vi_tri, NULL) AS vi_tri, if(sl > 0, product_detail, NULL) AS mau_gui,
               if(sl > 0, nguon_yeu_cau, NULL) AS nguon_yeu_cau, if(sl > 0, campaign_id, NULL) AS campaign_id,
               if(sl > 0, koc_booking_content_id, NULL) AS koc_booking_content_id
        FROM airings a
        LEFT JOIN first_samples f ON f.creator_id = a.creator_id AND f.prod_contain = a.prod_contain
        LEFT JOIN shipment_intervals i ON i.creator_id = a.creator_id AND i.prod_contain = a.prod_contain
            AND a.time BETWEEN i.ngay_duyet_mau AND i.ngay_ket_thuc
        LEFT JOIN valid_classes v ON v.phan_loai_creator = i.phan_loai_creator""",
    "mart_data": """
        SELECT s.*, f.ngay_gui_mau, if(s.time >= f.ngay_gui_mau, 1, -1) AS duration_date,
               CASE WHEN s.time IS NOT NULL THEN coalesce(
                   [days FOR days IN [7, 14, 30, 60, 90, 180] IF days >= s.date_file_excel - s.time][1], 999)
               END AS range_date,
               (duration_date = 1 OR loai_video = 'Video AI')::INT AS video_duoctinhpfm,
               if(duration_date = 1, 'Có gửi mẫu', 'Ko gửi mẫu') AS dk_creator_duoc_gui_mau,
               if(duration_date = 1, 'Thỏa mãn ĐK thời gian là sau khi gửi mẫu', 'Không tính')
                   AS dk_time_air_video,
               if(s.prod_contain IS NULL, 'Thiếu dữ liệu tên SP',
                  coalesce(if(video_duoctinhpfm = 1, a.shipment_class, NULL), 'Organic')) AS phan_loai_creator,
               coalesce([tier FOR tier IN ['L0', 'L1', 'L2'] IF contains(upper(phan_loai_creator), tier)][1],
                        phan_loai_creator) AS group_creator,
               a.* EXCLUDE (creator_id, prod_contain, time, ngay_gui_mau, shipment_class)
        FROM snapshot_products s
        LEFT JOIN first_samples f ON f.creator_id = s.creator_id AND f.prod_contain = s.prod_contain
        LEFT JOIN shipment_attribution a
            ON a.creator_id = s.creator_id AND a.prod_contain = s.prod_contain AND a.time = s.time""",
    "mart_data_agg": f"""
        SELECT strftime(date_file_excel, '%Y-%m') AS thang, strftime(date_file_excel, '%G-%V') AS tuan,
               ngay_gui_mau, time, brand, creator_id, duration_date, range_date, prod_contain,
               prod_contain_combo, phan_loai_creator, group_creator, pic_user_id, vi_tri, mau_gui,
               nguon_yeu_cau, campaign_id, koc_booking_content_id, video_id,
               {sum_columns(so_view="vv", so_click="click_on_the_product", so_don="count_order", gmv="video_revenue")},
               {sum_columns("product_impressions", "unit_sales")}
        FROM mart_data WHERE video_id IS NOT NULL GROUP BY ALL""",
    "mart_new_video": f"""
        SELECT w.video_id, earliest AS time, {_VIDEO_PICKS},
               sum(count_order)::BIGINT AS so_don, sum(vv)::BIGINT AS so_view, {sum_columns(gmv="video_revenue")}
        FROM mart_data w
        JOIN (SELECT video_id, min(time) AS earliest FROM mart_data WHERE duration_date = 1 GROUP BY 1) e
            ON e.video_id IS NOT DISTINCT FROM w.video_id
        GROUP BY 1, 2""",
    "mart_send_sample": """
        SELECT ngay_duyet_mau, ngay_ket_thuc, koc_kol, creator_id, pic, pic_rename, pic_user_id,
               phan_loai_creator, phan_loai_creator AS phan_loai_creator_fix, nguon_yeu_cau, sheet, vi_tri,
               ten_san_pham, product_detail, prod_contain, sl, so_video, cost, ma_don_hang, campaign_id,
               koc_booking_content_id, agency_id,
               CASE cach_tinh_so_video
                   WHEN 'booking_id' THEN (
                       SELECT count(DISTINCT video_id) FROM mart_new_video v
                       WHERE v.koc_booking_content_id = s.koc_booking_content_id)
                   WHEN 'khop_dieu_kien' THEN (
                       SELECT count(DISTINCT video_id) FROM mart_new_video v
                       WHERE v.creator_id = s.creator_id AND v.prod_contain = s.prod_contain
                           AND v.pic_user_id = s.pic_user_id
                           AND v.time BETWEEN s.ngay_duyet_mau AND s.ngay_ket_thuc)
               END AS so_video_ket_qua, cach_tinh_so_video
        FROM (
            SELECT *, CASE WHEN koc_booking_content_id IS NOT NULL THEN 'booking_id'
                           WHEN (creator_id || prod_contain || pic_user_id) IS NOT NULL THEN 'khop_dieu_kien'
                      END AS cach_tinh_so_video
            FROM shipment_intervals) s""",
}


def with_model_ctes(query: str, /, **overrides: str) -> str:
    """Wrap ``query`` with CTEs for the models it depends on. Keyword arguments override model definitions."""
    dependencies, combined_sql = {}, query
    for name, definition in reversed((DEFINITIONS | overrides).items()):
        if name in combined_sql:
            dependencies = {name: definition} | dependencies
            combined_sql += definition
    return with_ctes(query, **dependencies)


def with_later_shipments(statement: str) -> str:
    """Wrap ``statement`` so that it reads the refreshed export of the shipment log."""
    return with_ctes(statement, send_sample="SELECT * FROM send_sample_refresh")


STAGE_PERFORMANCE = with_model_ctes("FROM stage_performance")
STAGE_SHIPMENTS = with_model_ctes("FROM stage_shipments")
VALID_CLASSES = with_model_ctes("FROM valid_classes")
CREATOR_NAME_MAP = with_model_ctes("FROM creator_name_map")
CREATOR_NAME_RESOLVE = with_model_ctes("FROM creator_name_resolve")
DIM_CREATOR = with_model_ctes("FROM dim_creator")
DIM_PIC = with_model_ctes("FROM dim_pic")
SHIPMENT_INTERVALS = with_model_ctes("FROM shipment_intervals")
SNAPSHOT_PRODUCTS = with_model_ctes("FROM snapshot_products")
SHIPMENT_ATTRIBUTION = with_model_ctes("FROM shipment_attribution")
MART_DATA = with_model_ctes("FROM mart_data")
MART_DATA_AGG = with_model_ctes("FROM mart_data_agg")
MART_NEW_VIDEO = with_model_ctes("FROM mart_new_video")
MART_SEND_SAMPLE = with_model_ctes("FROM mart_send_sample")
