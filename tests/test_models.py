"""Unit tests for individual business rules, using hand-written rows."""

import pytest

from sampletrail.models import marts
from sampletrail.models.classes import get_valid_classes
from sampletrail.models.options import Options
from sampletrail.models.staging import UnparseableValueError
from sampletrail.operators.intervals import OPEN_END_DATE
from sampletrail.plans.graph import Models
from sampletrail.schemas import PII_COLUMNS
from sampletrail.sources.systems import ExportFolder
from tests.support import (
    PRODUCT_RULES,
    collect_multiset,
    day,
    shipment,
    snapshot,
    write_exports,
)


@pytest.fixture
def models_of(spark, tmp_path):
    def build_models(snapshots=(), shipments=(), options=Options(), **extra_tables):
        tables = {
            "performance_list": list(snapshots),
            "send_sample": list(shipments),
            "product_rules": PRODUCT_RULES,
        }
        return Models(
            ExportFolder(spark, write_exports(tmp_path, **tables, **extra_tables)),
            options,
        )

    return build_models


def collect_by_key(df, key, *columns):
    rows = df.select(key, *columns).collect()
    values_by_key = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_key) == len(rows)
    return values_by_key


def test_staging_cleans_shipments_and_drops_rows_without_creator_or_staff(models_of):
    rows = [
        shipment(koc_kol=" @Lann ", phan_loai_creator=""),
        shipment(koc_kol="@", phan_loai_creator="  "),
        shipment(koc_kol="  "),
        shipment(pic=None),
    ]
    staged_df = models_of(
        shipments=rows, options=Options(handle_fixes={"Lann": "lan"})
    ).shipments
    assert collect_by_key(staged_df, "koc_kol", "phan_loai_creator") == {
        "lan": "L1",
        "": "",
    }


def test_shipment_user_id_takes_precedence_over_mapped_user_id(models_of):
    rows = [
        shipment(cost="1", user_id="9"),
        shipment(cost="2"),
        shipment(cost="3", pic="an"),
    ]
    staged_df = models_of(
        shipments=rows,
        pic_user_map=[{"pic_trong_send_sample": "An", "user_id": " 07 "}],
    ).shipments
    assert collect_by_key(staged_df, "cost", "user_id_nguon", "pic_user_id") == {
        1: (9, 9),
        2: (None, 7),
        3: (None, None),
    }


def test_strict_staging_reports_unparseable_value(models_of):
    models = models_of(
        [snapshot(ctr="3%")],
        [shipment(ngay_duyet_mau="17/03/2025")],
        Options(strict=True),
    )
    with pytest.raises(UnparseableValueError, match="ctr holds '3%'"):
        models.snapshots.count()
    with pytest.raises(UnparseableValueError, match="ngay_duyet_mau"):
        models.shipments.count()


def test_strict_staging_accepts_blanks(models_of):
    assert (
        models_of(
            [snapshot(vv="  ", time="")], options=Options(strict=True)
        ).snapshots.count()
        == 1
    )


def test_valid_classes_exclude_free_text_remarks(models_of):
    rows = [
        shipment(phan_loai_creator=value)
        for value in ["S", "S", "s", "QUÀ tặng", "In-House", " "]
    ]
    classes = get_valid_classes(models_of(shipments=rows).shipments).collect()
    assert sorted(name for (name,) in classes) == ["L2.1", "L2.2", "S", "T", "s"]


def test_handle_shared_by_two_creators_is_not_resolved(models_of):
    handles = [("1", "lan"), ("1", "old"), ("2", " OLD ")]
    models = models_of(
        [
            snapshot(creator_id=creator_id, creator_name=handle)
            for creator_id, handle in handles
        ]
    )
    assert collect_by_key(models.resolved_names, "creator_name_key", "creator_id") == {
        "lan": "1"
    }


def test_creator_name_is_latest_handle(models_of):
    handle_history = [
        ("1", "z", "2025-01-01"),
        ("1", "a", "2025-02-01"),
        ("1", "b", "2025-02-01"),
        ("2", "dated", "2025-02-01"),
        ("2", "any", None),
    ]
    models = models_of(
        [
            snapshot(creator_id=c, creator_name=n, date_file_excel=d)
            for c, n, d in handle_history
        ]
    )
    assert collect_by_key(models.creators, "creator_id", "creator_name") == {
        "1": "b",
        "2": "any",
    }


def test_validity_intervals_are_contiguous_across_handle_changes(models_of):
    models = models_of(
        [snapshot(creator_name="old"), snapshot(creator_name="new")],
        [
            shipment(
                koc_kol="old", ngay_duyet_mau="2025-01-01", sheet="Booking MIRZUNA"
            ),
            shipment(koc_kol="NEW", ngay_duyet_mau="2025-02-01"),
            shipment(koc_kol="stranger", ngay_duyet_mau="2025-01-15", pic="Chi"),
        ],
        Options(product_level_sheet="mirzuna"),
        pic_team=[{"raw_name": "An", "doi_ten": "Anh"}],
    )
    assert collect_by_key(
        models.intervals,
        "koc_kol",
        "creator_id",
        "pic_rename",
        "product_detail",
        "ngay_ket_thuc",
    ) == {
        "old": ("1", "Anh", "kẽm", day("2025-01-31")),
        "NEW": ("1", "Anh", "Kẽm mini", OPEN_END_DATE),
        "stranger": (None, "Chi", "Kẽm mini", OPEN_END_DATE),
    }


def test_largest_same_day_shipment_gets_open_ended_interval(models_of):
    rows = [
        shipment(sl="2"),
        shipment(sl="2"),
        shipment(sl="1"),
        shipment(sl="9", ngay_duyet_mau=None),
    ]
    assert collect_multiset(
        models_of(shipments=rows).intervals, "sl", "ngay_ket_thuc"
    ) == {
        (1, day("2025-03-04")): 1,
        (2, day("2025-03-04")): 1,
        (2, OPEN_END_DATE): 1,
        (9, OPEN_END_DATE): 1,
    }


def test_product_map_overrides_rules_and_fans_out_on_duplicate_keys(models_of):
    models = models_of(
        [
            snapshot(video_id=video_id)
            for video_id in ["mapped", "twice", "agency", None]
        ],
        product_name_map=[
            {
                "video_id": "mapped",
                "product_contain": "sắt",
                "product_contain_combo": "COMBO sắt",
            },
            {"video_id": "twice", "product_contain": "", "product_contain_combo": "lẻ"},
            {"video_id": "twice"},
            {"video_id": None, "product_contain": "never"},
        ],
        videos_id_agency=[
            {"video_id": "agency"},
            {"video_id": "agency"},
            {"video_id": None},
        ],
    )
    assert collect_multiset(
        models.tagged_snapshots,
        "video_id",
        "prod_contain",
        "prod_contain_combo",
        "loai_video",
    ) == {
        ("mapped", "sắt", "COMBO sắt", "Video thường"): 1,
        ("twice", "kẽm", "kẽm", "Video thường"): 2,
        ("agency", "kẽm", "kẽm", "Video AI"): 1,
        (None, "kẽm", "kẽm", "Video thường"): 1,
    }


def test_video_is_attributed_to_sample_valid_on_air_date(models_of):
    shipments = [
        shipment(
            ngay_duyet_mau="2025-03-05", campaign_id="5", phan_loai_creator="l1.2"
        ),
        shipment(
            ngay_duyet_mau="2025-03-10", campaign_id="6", phan_loai_creator="S", sl="0"
        ),
        shipment(ngay_duyet_mau="2025-03-20", campaign_id="7", phan_loai_creator="Quà"),
    ]
    expected = {
        None: (-1, None, "Organic", "Organic"),
        day("2025-03-04"): (-1, None, "Organic", "Organic"),
        day("2025-03-05"): (1, 5, "l1.2", "L1"),
        day("2025-03-09"): (1, 5, "l1.2", "L1"),
        day("2025-03-10"): (1, None, "S", "S"),
        OPEN_END_DATE: (1, 7, "Organic", "Organic"),
        day("2100-01-01"): (1, None, "Organic", "Organic"),
    }
    wide_df = models_of(
        [snapshot(time=air_date and str(air_date)) for air_date in expected], shipments
    ).wide_mart
    assert (
        collect_by_key(
            wide_df,
            "time",
            "duration_date",
            "campaign_id",
            "phan_loai_creator",
            "group_creator",
        )
        == expected
    )
    assert set(collect_multiset(wide_df, "ngay_gui_mau")) == {(day("2025-03-05"),)}


def test_agency_videos_count_without_sample_and_untagged_videos_are_flagged(models_of):
    models = models_of(
        [
            snapshot(video_id="agency"),
            snapshot(video_id="own"),
            snapshot(video_id="untagged", product_name="?"),
        ],
        [shipment(sl="0", phan_loai_creator="M")],
        videos_id_agency=[{"video_id": "agency"}],
    )
    assert collect_by_key(
        models.wide_mart,
        "video_id",
        "video_duoctinhpfm",
        "phan_loai_creator",
        "dk_creator_duoc_gui_mau",
    ) == {
        "agency": (1, "M", marts.NOT_SAMPLED),
        "own": (0, marts.ORGANIC, marts.NOT_SAMPLED),
        "untagged": (0, marts.NO_PRODUCT, marts.NOT_SAMPLED),
    }


def test_age_buckets(models_of):
    buckets = {
        "2025-03-01": 7,
        "2025-03-17": 7,
        "2025-03-18": 14,
        "2025-09-06": 180,
        "2025-09-07": 999,
        "?": 999,
    }
    rows = [
        snapshot(video_id=snapshot_date, date_file_excel=snapshot_date)
        for snapshot_date in buckets
    ] + [snapshot(video_id="x", time=None)]
    assert collect_by_key(
        models_of(rows).wide_mart, "video_id", "range_date"
    ) == buckets | {"x": None}


def test_aggregate_mart_sums_by_video_and_week_and_uses_direct_revenue(models_of):
    rows = [
        snapshot(vv="100", video_revenue="500", gmv="9999"),
        snapshot(vv="250", video_revenue="300", date_file_excel="2025-03-13"),
        snapshot(video_id="blank", vv=None),
        snapshot(video_id=None),
    ]
    assert collect_by_key(
        models_of(rows).aggregate_mart, "video_id", "thang", "tuan", "so_view", "gmv"
    ) == {
        "v1": ("2025-03", "2025-11", 350, 800),
        "blank": ("2025-03", "2025-11", 0, 0),
    }


def test_video_mart_takes_attributes_from_earliest_attributed_airing_and_sums_all_rows(
    models_of,
):
    rows = [
        snapshot(time="2025-03-01", brand="too early", vv="1"),
        snapshot(brand="A", vv="10"),
        snapshot(brand="B", vv="100"),
        snapshot(time="2025-03-15", brand="later", vv="1000"),
        snapshot(video_id="unsampled", time="2025-03-01"),
        snapshot(video_id=None, vv=None),
    ]
    assert collect_by_key(
        models_of(rows, [shipment()]).video_mart,
        "video_id",
        "time",
        "brand",
        "so_view",
        "so_don",
        "gmv",
    ) == {
        "v1": (day("2025-03-10"), "B", 1111, None, 0),
        None: (day("2025-03-10"), None, None, None, 0),
    }


def test_shipment_video_count_uses_booking_id_then_attribute_match_else_null(models_of):
    air_dates = ["2025-03-05", "2025-03-09", "2025-03-10"]
    shipments = [
        shipment(ma_don_hang="matched", user_id="1"),
        shipment(
            ma_don_hang="booked",
            ngay_duyet_mau="2025-03-10",
            koc_booking_content_id="8",
        ),
        shipment(
            ma_don_hang="same booking", koc_kol="stranger", koc_booking_content_id="8"
        ),
        shipment(
            ma_don_hang="idle booking", koc_kol="stranger", koc_booking_content_id="9"
        ),
        shipment(ma_don_hang="idle", ngay_duyet_mau="2025-04-01", user_id="1"),
        shipment(ma_don_hang="no staff id", ngay_duyet_mau="2025-05-01"),
    ]
    mart_df = models_of(
        [snapshot(video_id=air_date, time=air_date) for air_date in air_dates],
        shipments,
    ).shipment_mart
    assert collect_by_key(
        mart_df, "ma_don_hang", "so_video_ket_qua", "cach_tinh_so_video"
    ) == {
        "matched": (2, "khop_dieu_kien"),
        "booked": (1, "booking_id"),
        "same booking": (1, "booking_id"),
        "idle booking": (0, "booking_id"),
        "idle": (0, "khop_dieu_kien"),
        "no staff id": (None, None),
    }
    assert not set(PII_COLUMNS) & set(mart_df.columns)
