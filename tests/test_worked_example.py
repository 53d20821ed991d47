"""Test audits and reports on a small synthetic dataset against hand-computed results.

Creator 1 changed handle from "lan" to "lan2" and has zinc samples approved on 1 March and 1 April.
Creators 2 and 3 share a handle.
"""

import pytest

from sampletrail.audits import lookups
from sampletrail.plans.runs import run_full_rebuild
from sampletrail.plans.warehouse import Warehouse
from sampletrail.reports import performance, samples
from sampletrail.sources.systems import ExportFolder
from tests.support import (
    COARSE_LAYOUT,
    PRODUCT_RULES,
    collect_multiset,
    day,
    shipment,
    snapshot,
    write_exports,
)


def make_snapshot(
    video_id,
    creator_id,
    handle,
    air_date,
    snapshot_date,
    views,
    orders,
    revenue,
    **overrides,
):
    dimensions = {
        "video_id": video_id,
        "creator_id": creator_id,
        "creator_name": handle,
        "brand": "B",
    }
    metrics = {
        "vv": str(views),
        "count_order": str(orders),
        "video_revenue": str(revenue),
    }
    return (
        snapshot(
            **dimensions,
            time=f"2025-{air_date}",
            date_file_excel=f"2025-{snapshot_date}",
            **metrics,
        )
        | overrides
    )


def sent(handle, approval_date, staff_name, cost, **overrides):
    return (
        shipment(
            koc_kol=handle,
            ngay_duyet_mau=f"2025-{approval_date}",
            pic=staff_name,
            cost=str(cost),
            so_video="1",
        )
        | overrides
    )


def date_in_2025(month_and_day):
    return day(f"2025-{month_and_day}")


SOURCE_TABLES = {
    "performance_list": [
        make_snapshot(
            "a",
            "1",
            "lan",
            "03-04",
            "03-05",
            100,
            1,
            40,
            product_impressions="50",
            click_on_the_product="10",
        ),
        make_snapshot("a", "1", "lan", "03-04", "03-20", 10, 4, 60),
        make_snapshot("b", "1", "lan2", "04-11", "04-12", 200, 2, 300),
        make_snapshot("c", "2", "twin", "03-04", "03-05", 7, 0, 100, ctr="3%"),
        *[
            make_snapshot(
                "d", "3", "twin", "03-04", "03-05", 1, 0, 0, product_name="Quà"
            )
        ]
        * 2,
    ],
    "send_sample": [
        sent(
            "lan",
            "03-01",
            "An",
            30,
            phan_loai_creator="S",
            campaign_id="5",
            so_video="2",
            sdt="000",
        ),
        sent("lan2", "04-01", "Bình", 50, phan_loai_creator="L2", user_id="8"),
        sent("twin", "03-01", "Chi", 9, campaign_id="5", sdt="000"),
        sent("twin", "03-02", "Chi", 1),
    ],
    "product_rules": [
        *PRODUCT_RULES,
        {"rule_no": 2, "term": "viên", "prod_contain": "hidden"},
    ],
    "pic_user_map": [
        {"pic_trong_send_sample": staff_name, "user_id": "7"}
        for staff_name in ("An", "Bình")
    ],
    "pic_team": [
        {"raw_name": "Dũng", "doi_ten": display_name} for display_name in ("D", "Dz")
    ],
    "staff_users": [{"id": "7", "username": "an", "team": "Live"}],
}


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("example")
    example_warehouse = Warehouse(spark, base_dir / "warehouse", COARSE_LAYOUT)
    run_full_rebuild(
        example_warehouse,
        ExportFolder(spark, write_exports(base_dir / "exports", **SOURCE_TABLES)),
    )
    return example_warehouse.root


def test_period_rollup_counts_distinct_videos_per_period(spark, warehouse):
    assert set(
        collect_multiset(
            performance.period_rollup(spark, warehouse),
            "period",
            "videos",
            "creators",
            "gmv",
        )
    ) == {
        ("2025-10", 3, 3, 140),
        ("2025-12", 1, 1, 60),
        ("2025-15", 1, 1, 300),
        ("2025-03", 3, 3, 200),
        ("2025-04", 1, 1, 300),
        ("2025-Q1", 3, 3, 200),
        ("2025-Q2", 1, 1, 300),
        ("all", 4, 3, 500),
    }


def test_product_funnel_computes_ratios_of_sums(spark, warehouse):
    funnel_df = performance.product_funnel(spark, warehouse).filter(
        "tuan = '2025-10' AND prod_contain_combo = 'kẽm'"
    )
    assert collect_multiset(
        funnel_df, "click_rate", "order_rate", "gmv_per_1000_views"
    ) == {(0.2, 0.1, 140_000 / 107): 1}


def test_first_touch_attributes_later_videos_to_first_sample(spark, warehouse):
    attributed_df = samples.first_touch_attribution(spark, warehouse)
    assert set(collect_multiset(attributed_df, "time", "candidates", "pic")) == {
        (date_in_2025("03-04"), 1, "An"),
        (date_in_2025("04-11"), 2, "An"),
    }


def test_qualified_creators_meet_order_and_video_thresholds(spark, warehouse):
    qualified_df = performance.qualified_creators(
        spark, warehouse, min_orders=[5], min_videos=[1]
    )
    assert set(collect_multiset(qualified_df)) == {
        ("2025-03", "B", 5, 1, 1, 1, 5),
        ("2025-04", "B", 5, 1, 0, 0, 0),
    }
