"""Small source tables with a high rate of key collisions, duplicates and malformed values.

All values are synthetic, including the phone numbers, tax IDs, passwords and corrupted cells.
"""

import random
import unicodedata
from datetime import date, timedelta

from sampletrail.schemas import SNAPSHOT_TYPES

PRODUCT_RULES = [
    {"rule_no": 30, "term": "KẼM", "and_term": None, "prod_contain": "kẽm"},
    {
        "rule_no": 10,
        "term": "tavolix",
        "and_term": "Giặt",
        "prod_contain": "Tavolix giặt",
    },
    {
        "rule_no": 20,
        "term": "omega_3 (100%)",
        "and_term": None,
        "prod_contain": "omega '3'",
    },
    {
        "rule_no": 40,
        "term": "viên kẽm",
        "and_term": None,
        "prod_contain": "always hidden",
    },
    {
        "rule_no": 50,
        "term": "${never}\\",
        "and_term": None,
        "prod_contain": "never fits",
    },
]

_TITLES = [
    *["Viên Kẽm 60 ngày", "VIÊN KẼM\n🔥", "Nước giặt TAVOLIX", "Omega_3 (100%) + kẽm"]
    * 4,
    "K\\ẽm hữu cơ",
    unicodedata.normalize("NFD", "viên kẽm"),
    "omega-3 (100 viên)",
    "quà " * 900 + "kẽm",
    "",
    None,
]
_NUMBERS = [
    *"000123",
    "12",
    "250",
    "4000000000",
    "12.0",
    "2.5",
    "-2.5",
    "-7",
    "1.2e+03",
    " 7 ",
    ".5",
    "5.",
]
_BAD_NUMBERS = [None, "", "  ", "--", "5,000", "3%", "NaN", "\t7", "1e30", "-0.0"]
_BAD_DATES = [
    None,
    "",
    " ",
    "0000-00-00",
    "17/03/2025",
    "2026-02-30",
    "2026-02-26T10:00",
    "2026-2-26",
]
_CLASSES = [
    "S+",
    "T",
    "S",
    "M",
    "L2",
    "l1",
    " L1.2 ",
    "L0 mới",
    "QUÀ tết",
    "In-House",
    "Thử nghiệm",
    "",
    "  ",
    None,
]
_STAFF_NAMES = ["An", "An", "An", "an", "Bình", "Bình ", 'Chi, ca "tối"', "Dũng"]

# Handles by creator ID. Creators 6 to 8 are transitively linked through two shared handles.
_HANDLES = {
    "1": ["lan.shop", " Lan.Shop", "lan.mall"],
    "2": ["minh_đẹp", "MINH\\_ĐẸP"],
    "3": ["hoa.vlog", "hoa.vlog2", "hoa.blog"],
    "4": ["tuan\t"],
    "5": ["quiet"],
    "6": ["shared.a", "six"],
    "7": ["shared.a", "shared.b"],
    "8": ["Shared.B"],
    "9": ["\\", "", None],
    " ": ["nobody"],
    None: ["nobody"],
}
_MANUALLY_ENTERED_HANDLES = [
    *["lan.shop", "@Lan.Mall ", "minh_đẹp", "hoa.vlog", "hoa.blog", "six"] * 3,
    *[
        "shared.a",
        "tuan\t",
        "tuan",
        "lan.shpo",
        "hoa.xlog",
        "stranger",
        "1",
        "@",
        " ",
        None,
    ],
]


def generate_edge_case_tables(seed=7):
    """Generate the rows for every export, keyed by table name."""
    rng = random.Random(seed)
    snapshots = _generate_snapshots(rng, videos=90)
    shipments = [_generate_shipment(rng) for _ in range(220)]
    shipments += [
        _generate_shipment(rng) | {"koc_kol": "lan.shop", "ten_san_pham": "kẽm"}
        for _ in range(70)
    ]
    shipments += [
        row | {"vi_tri": rng.choice(["a", "z", None])}
        for row in rng.sample(shipments, 30)
    ]
    shipments += rng.sample(shipments, 20)
    refreshed_shipments = [
        row | ({"campaign_id": "9", "user_id": "3"} if rng.random() < 0.2 else {})
        for row in shipments
        if rng.random() < 0.85 and row["koc_kol"] != "six"
    ] + [
        _generate_shipment(rng) | {"koc_kol": "quiet", "kol_booking_content_id": "5"}
        for _ in range(12)
    ]
    restated = [
        row | {"vv": _random_number_string(rng)} if rng.random() < 0.1 else row
        for row in snapshots
    ]
    renamed = [
        row | {"creator_name": "LAN.SHOP", "date_file_excel": "2026-03-03"}
        for row in snapshots[:30]
    ]

    return {
        "performance_list": snapshots,
        "performance_refresh": [
            row
            for row in restated + renamed
            if rng.random() < 0.9 and row["date_file_excel"] != "2026-02-27"
        ],
        "send_sample": shipments,
        "send_sample_refresh": refreshed_shipments,
        "product_rules": PRODUCT_RULES,
        "product_name_map": [
            {
                "video_id": rng.choice(
                    [None, "", *(f"v{number}" for number in range(25))]
                ),
                "product_contain": rng.choice(
                    ["kẽm", "kẽm", "Tavolix giặt", "Kẽm", " ", "", None]
                ),
                "product_contain_combo": rng.choice(
                    ["COMBO kẽm + giặt", "lẻ", "", None]
                ),
            }
            for _ in range(30)
        ],
        "videos_id_agency": [
            {"video_id": video}
            for video in ["v1", "v1", " v2", "v30", "v31", "v999", "", None]
        ],
        "pic_team": [
            {"raw_name": raw_name, "doi_ten": display_name, "team": team}
            for raw_name, display_name, team in [
                ("An", "Team / An", "A"),
                ("an", "", None),
                ("Bình", "Team / Bình", "B"),
                ("Bình", "Old / Bình", ""),
                (None, "Nobody", "C"),
            ]
        ],
        "pic_user_map": [
            {"pic_trong_send_sample": raw_name, "user_id": user_id, "ghi_chu": note}
            for raw_name, user_id, note in [
                ("An", " 01 ", 'said "yes",\nthen left'),
                ("Bình ", "2", " padded "),
                ("Bình ", "44", "back\\slash\\"),
                ('Chi, ca "tối"', "n/a", ""),
                ("", "3", None),
            ]
        ],
        "report_export": [
            row
            | {
                "prod_contain": "kẽm",
                "duration_date": "1.0",
                "campaign_id": " 5",
                "ngay_gui_mau": "2025-09-20",
            }
            for row in restated[100:] + renamed
        ],
        "staff_users": [
            {"id": user_id, "username": name, "team": team, "status": " active "}
            for user_id, name, team in [
                ("1", " an ", "Live"),
                ("01", "old", None),
                ("2", "  ", ""),
                ("x", "lost", "Live"),
            ]
        ],
    }


def _random_number_string(rng):
    return rng.choice(_BAD_NUMBERS if rng.random() < 0.15 else _NUMBERS)


def _random_date_string(rng, value):
    if rng.random() < 0.06:
        return rng.choice(_BAD_DATES)
    return rng.choice(["{}", "{}", "{}", "{} 23:59:59", "  {} "]).format(value)


def _generate_snapshots(rng, videos):
    rows = []
    for video_index in range(videos):
        creator_id = rng.choice([*_HANDLES, "1", "1", "1", "1", "2", "3"])
        post_date = date(2025, 9, 1) + timedelta(rng.randrange(180))
        title = rng.choice(_TITLES)
        brand = rng.choice(["Kovrella", "Kovrella", "Tavolix", "", None])
        for _ in range(rng.randrange(1, 16)):
            early = post_date + timedelta(rng.randrange(-2, 35))
            recent = date(2026, 3, 6) - timedelta(rng.randrange(22))
            snapshot_date = rng.choice([early, recent])
            row = {name: _random_number_string(rng) for name in SNAPSHOT_TYPES}
            rows.append(
                row
                | {
                    "creator_id": creator_id,
                    "video_id": (
                        f"v{video_index}"
                        if rng.random() < 0.93
                        else rng.choice(["", None])
                    ),
                    "time": _random_date_string(
                        rng, post_date + timedelta(rng.random() < 0.1)
                    ),
                    "creator_name": rng.choice(_HANDLES[creator_id]),
                    "product_name": (
                        title if rng.random() < 0.9 else rng.choice(_TITLES)
                    ),
                    "date_file_excel": _random_date_string(rng, snapshot_date),
                    "brand": brand if rng.random() < 0.95 else "Mirzuna",
                }
            )
    rows += rng.sample(rows, 40)
    rows.append(
        rows[0]
        | {"creator_id": "5", "creator_name": "undated", "date_file_excel": None}
    )
    rng.shuffle(rows)
    return rows


def _generate_shipment(rng):
    approval_date = date(2025, 9, 20) + timedelta(rng.randrange(0, 170, 2))
    return {
        "ngay_duyet_mau": _random_date_string(
            rng,
            approval_date.replace(
                year=rng.choice([approval_date.year] * 60 + [2016, 2205])
            ),
        ),
        "koc_kol": rng.choice(_MANUALLY_ENTERED_HANDLES),
        "pic": rng.choice([*_STAFF_NAMES * 2, " ", None]),
        "phan_loai_creator": rng.choice(_CLASSES),
        "nguon_yeu_cau": rng.choice(["Creator tự xin", "Gửi lại", ""]),
        "ten_san_pham": rng.choice(_TITLES),
        "sl": rng.choice(["1", "1", "1", "1.0", "2", "0.4", "0", "-1", "2 hộp", None]),
        "sheet": rng.choice(["Booking TAVOLIX", "tổng hợp", None]),
        "so_video": rng.choice(["0", "1", "2.0", None]),
        "mst_cccd": rng.choice([f"X{rng.randrange(4000)}", " ", None]),
        "ma_don_hang": rng.choice(["MS1", "MS2", ""]),
        "vi_tri": rng.choice(["Đầu video", "Livestream", None]),
        "cost": _random_number_string(rng),
        "sdt": rng.choice(
            [f" {rng.randrange(4000)}", f"{rng.randrange(4000)}", "", None]
        ),
        "campaign_id": rng.choice(["5", "6.0", " ", None, None]),
        "user_id": rng.choice(["1", "2", "", None, None, None]),
        "koc_booking_content_id": rng.choice(["5000000001", "5000000002", *[None] * 8]),
        "agency_id": rng.choice(["40", None, None]),
    }
