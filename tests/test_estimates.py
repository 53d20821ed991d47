"""Tests that approximate queries stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from sampletrail.models import sql as model_sql
from sampletrail.reports.estimates import (
    approx_heavy_creators,
    approx_period_reach,
    approx_view_quantiles,
)
from tests.support import get_test_data_dir, run_sql, snapshot, write_exports


@pytest.fixture(scope="module", params=["odd", "sf0.01", "crowded"])
def exports(request, odd_exports, tmp_path_factory):
    if request.param != "crowded":
        return (
            odd_exports if request.param == "odd" else get_test_data_dir(request.param)
        )

    # Use more distinct videos and creators than any of the sketches can represent exactly.
    def get_creator_id(n):
        return (
            "third"
            if n % 3 == 0
            else "barely" if n % 99 == 1 else "not quite" if n % 210 == 2 else str(n)
        )

    rows = [
        snapshot(video_id=f"v{n}", creator_id=get_creator_id(n), vv=str(n * n % 100003))
        for n in range(40000)
    ]
    return write_exports(tmp_path_factory.mktemp("crowded"), performance_list=rows)


@pytest.fixture(scope="module")
def snapshots(exports):
    columns = "brand, creator_id, video_id, time, date_file_excel, vv"
    return run_sql(
        exports, f"SELECT {columns} FROM ({model_sql.STAGE_PERFORMANCE})"
    ).to_pylist()


def test_reach_is_within_five_percent(spark, exports, snapshots):
    rows_by_period = defaultdict(list)
    for row in snapshots:
        if snapshot_date := row["date_file_excel"]:
            for grain, label in (
                ("week", f"{snapshot_date:%G-%V}"),
                ("month", f"{snapshot_date:%Y-%m}"),
                ("all", "all"),
            ):
                rows_by_period[grain, label, row["brand"]].append(row)

    estimates = approx_period_reach(spark, exports).collect()
    assert Counter(tuple(estimate[:3]) for estimate in estimates) == dict.fromkeys(
        rows_by_period, 1
    )
    for estimate in estimates:
        rows = rows_by_period[tuple(estimate[:3])]
        assert estimate.row_count == len(rows)
        for approx_count, column in (
            (estimate.videos, "video_id"),
            (estimate.creators, "creator_id"),
        ):
            exact_count = len({row[column] for row in rows} - {None})
            assert abs(approx_count - exact_count) <= max(3, 0.05 * exact_count)


def test_quantile_rank_error_is_within_half_a_percent(spark, exports, snapshots):
    views_by_group = defaultdict(lambda: defaultdict(int))
    for row in snapshots:
        if None not in (row["video_id"], row["time"], row["vv"]):
            views_by_group[row["brand"], f"{row['time']:%Y-%m}"][
                row["video_id"]
            ] += row["vv"]

    estimates = approx_view_quantiles(spark, exports).collect()
    assert Counter(
        (estimate.brand, estimate.thang) for estimate in estimates
    ) == dict.fromkeys(views_by_group, 1)
    for estimate in estimates:
        views = sorted(views_by_group[estimate.brand, estimate.thang].values())
        assert (
            estimate.videos == len(views)
            and estimate.p50 <= estimate.p90 <= estimate.p99
        )
        for quantile, value in (
            (0.5, estimate.p50),
            (0.9, estimate.p90),
            (0.99, estimate.p99),
        ):
            assert value in views
            assert bisect_left(views, value) <= (quantile + 0.005) * len(views) + 1
            assert bisect_right(views, value) >= (quantile - 0.005) * len(views) - 1


def test_finds_all_heavy_hitters_and_excludes_infrequent_creators(
    spark, exports, snapshots
):
    creator_counts = Counter(
        (row["brand"], row["creator_id"])
        for row in snapshots
        if row["brand"] and row["creator_id"]
    )
    brand_counts = Counter(brand for brand, _ in creator_counts.elements())

    heavy_hitters = {
        (row.brand, row.creator_id): row
        for row in approx_heavy_creators(spark, exports).collect()
    }
    assert {
        key
        for key, count in creator_counts.items()
        if count >= 0.01 * brand_counts[key[0]]
    } <= set(heavy_hitters)
    for key, row in heavy_hitters.items():
        assert row.brand_rows == brand_counts[row.brand]
        assert creator_counts[key] >= 0.005 * row.brand_rows
        assert abs(row.estimated_rows - creator_counts[key]) <= 0.005 * row.brand_rows
