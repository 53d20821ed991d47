"""Source table columns and the types they are cast to in staging."""

SNAPSHOTS_TABLE = "performance_list"
SHIPMENTS_TABLE = "send_sample"
SNAPSHOT_DATE_COLUMN = "date_file_excel"
SNAPSHOT_KEY = ("video_id", SNAPSHOT_DATE_COLUMN)

# Performance metrics, one row per video per day.
SNAPSHOT_TYPES = {
    "creator_id": "string",
    "video_id": "string",
    "time": "date",
    "creator_name": "string",
    "product_name": "string",
    "vv": "bigint",
    "comment": "bigint",
    "share": "bigint",
    "new_follower": "bigint",
    "clicks_from_view_to_like": "bigint",
    "product_impressions": "bigint",
    "click_on_the_product": "bigint",
    "customer": "string",
    "count_order": "bigint",
    "unit_sales": "bigint",
    "video_revenue": "bigint",
    "gpm": "bigint",
    "gmv": "bigint",
    "ctr": "bigint",
    "view_to_like_ratio": "double",
    "video_viewing_rate": "double",
    "co_ratio": "double",
    "date_file_excel": "date",
    "brand": "string",
}

# One row per sample sent to a creator, entered manually by staff.
SHIPMENT_TYPES = {
    "ngay_duyet_mau": "date",
    "koc_kol": "string",
    "pic": "string",
    "phan_loai_creator": "string",
    "nguon_yeu_cau": "string",
    "ten_san_pham": "string",
    "sl": "bigint",
    "sheet": "string",
    "so_video": "bigint",
    "mst_cccd": "string",
    "ma_don_hang": "string",
    "vi_tri": "string",
    "cost": "bigint",
    "sdt": "string",
    "campaign_id": "bigint",
    "user_id": "bigint",
    "koc_booking_content_id": "bigint",
    "agency_id": "bigint",
}

# The recipient's tax ID and phone number. These are not propagated downstream of staging.
PII_COLUMNS = ("mst_cccd", "sdt")

# Staff account columns that are never read.
CREDENTIAL_COLUMNS = ("email", "password", "reset_password_token")

# Tables extracted from the source systems.
SOURCE_COLUMNS = {
    SNAPSHOTS_TABLE: tuple(SNAPSHOT_TYPES),
    SHIPMENTS_TABLE: tuple(SHIPMENT_TYPES),
    "product_name_map": ("video_id", "product_contain", "product_contain_combo"),
    "pic_team": ("raw_name", "doi_ten", "team"),
    "staff_users": ("id", "username", "team", "status"),
}

# Manually maintained lookup tables.
LOOKUP_COLUMNS = {
    "product_rules": ("rule_no", "term", "and_term", "prod_contain"),
    "videos_id_agency": ("video_id",),
    "pic_user_map": (
        "pic_trong_send_sample",
        "doi_ten_hien_tai",
        "team_hien_tai",
        "canh_bao",
        "so_dong",
        "lan_dau",
        "lan_cuoi",
        "user_id",
        "ghi_chu",
    ),
}

RAW_COLUMNS = SOURCE_COLUMNS | LOOKUP_COLUMNS

# Aliases that existing reports use for the wide mart's derived columns, in every mart that includes them.
REPORT_COLUMN_NAMES = {
    "loai_video": "Loại video",
    "ngay_gui_mau": "Ngày gửi mẫu",
    "video_duoctinhpfm": "video_duoctinhPFM",
    "dk_creator_duoc_gui_mau": "DK Creator được gửi mẫu",
    "dk_time_air_video": "DK Time air video",
    "phan_loai_creator": "Phân loại Creator",
    "group_creator": "Group creator",
    "pic": "PIC",
    "vi_tri": "Vị trí",
    "mau_gui": "Mẫu gửi",
}
REPORT_COLUMN_NAMES_BY_TABLE = {
    "mart_data": REPORT_COLUMN_NAMES,
    "mart_data_agg": REPORT_COLUMN_NAMES,
    "mart_new_video": REPORT_COLUMN_NAMES | {"so_view": "View"},
}

# Maps raw-layer column names to the shipment system's names, where they differ.
SHIPMENT_SOURCE_COLUMN_NAMES = {
    "ngay_duyet_mau": "Ngày duyệt mẫu",
    "koc_kol": "KOC/KOL",
    "pic": "PIC",
    "phan_loai_creator": "Phân loại Creator",
    "nguon_yeu_cau": "Nguồn yêu cầu",
    "ten_san_pham": "Tên sản phẩm",
    "sl": "SL",
    "so_video": "Số video",
    "mst_cccd": "MST/CCCD",
    "ma_don_hang": "Mã đơn hàng",
    "vi_tri": "Vị trí",
    "sdt": "SDT",
}
