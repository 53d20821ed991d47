"""Tests that large-table code paths match small-table results without shuffling or sorting full rows."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from sampletrail.audits import deliveries
from sampletrail.functions.digests import DIGEST_COLUMNS
from sampletrail.models import marts
from sampletrail.models import sql as model_sql
from sampletrail.operators import incremental
from sampletrail.operators.buckets import bucketed
from sampletrail.plans import graph, trials
from sampletrail.plans import sql as plan_sql
from sampletrail.plans.builds import Scope, build
from sampletrail.plans.graph import Models, StoredModels
from sampletrail.plans.loads import load_lookups, load_raw
from sampletrail.reports import performance
from sampletrail.sources.systems import ExportFolder
from sampletrail.sources.table import Table
from tests.support import (
    COARSE_LAYOUT,
    PRODUCT_RULES,
    assert_matches_sql,
    collect_multiset,
    day,
    get_final_plan,
    create_df,
    shipment,
    snapshot,
    write_exports,
)


@pytest.fixture
def large(configure, nothing_broadcast):
    """Force large-table query plans by lowering the bucket size so the snapshots span several buckets."""
    configure(
        {
            "spark.sampletrail.rowsPerBucket": "100",
            "spark.sql.debug.maxToStringFields": "1000",
        }
    )


@pytest.fixture
def from_buckets(large, monkeypatch):
    """Record the names of tables written from a bucketed scan."""
    table_names, original_write = set(), Table.write

    def spy_write(table, df, *args):
        if "Bucketed: true" in df._jdf.queryExecution().executedPlan().toString():
            table_names.add(Path(table.path).name)
        return original_write(table, df, *args)

    monkeypatch.setattr(Table, "write", spy_write)
    return table_names


@pytest.fixture
def copied_months(large, monkeypatch):
    """Record the earliest month of each wide mart DataFrame that is bucketed for aggregation."""
    months = []

    def spy_bucketed(df, *args):
        months.append(df.selectExpr("min(thang)").first()[0])
        return bucketed(df, *args)

    monkeypatch.setattr(marts, "bucketed", spy_bucketed)
    return months


def get_shuffle_keys(df):
    return set(
        re.findall(
            r"(\w+)#",
            " ".join(re.findall(r"Exchange hashpartitioning.*", get_final_plan(df))),
        )
    )


def make_daily_titles(spark, days, videos=50_000):
    """Generate one row per video per day. Each synthetic title is shared by two videos; distinct titles total 3 MB."""
    return spark.range(0, days * videos, 1, 1).selectExpr(
        f"date_add(DATE'2025-03-01', int(id DIV {videos})) AS seen",
        f"sha2(string(id % {videos} DIV 2), 512) AS title",
    )


def get_stored_bytes(df):
    return sum(
        Path(file.removeprefix("file://")).stat().st_size for file in df.inputFiles()
    )


def collect_stored_codecs(spark, monkeypatch, trial, export_dir):
    """Run a trial and return the compression codecs of the Parquet files it wrote."""
    paths, original_write = set(), Table.write
    monkeypatch.setattr(
        Table,
        "write",
        lambda table, *args: paths.add(table.path) or original_write(table, *args),
    )
    trial(spark, export_dir)
    files = [
        file
        for path in paths
        for file in Path(path.removeprefix("file:")).rglob("*.parquet")
    ]
    return {pq.read_metadata(file).row_group(0).column(0).compression for file in files}


def test_partitioned_write_does_not_sort(spark, tmp_path):
    spark.sql(
        f"CREATE TABLE unsorted (id long, slot long) USING parquet PARTITIONED BY (slot) LOCATION '{tmp_path}'"
    )
    (plan,) = spark.sql(
        "EXPLAIN INSERT INTO unsorted SELECT id, id % 20 FROM range(100)"
    ).first()
    spark.sql("DROP TABLE unsorted")
    assert "WriteFiles" in plan and "Sort [" not in plan


def test_attribution_repair_recomputes_only_stale_rows(spark, tmp_path, monkeypatch):
    unaffected = [
        snapshot(creator_id="2", creator_name="mai", video_id="v2", vv=str(views))
        for views in range(9)
    ]
    stale = [
        snapshot(),
        snapshot(date_file_excel="2025-05-01"),
        snapshot(video_id=None, date_file_excel=None),
    ]
    shipment_tables = {
        "send_sample": [shipment(user_id="7")],
        "send_sample_refresh": [shipment(user_id="9")],
    }
    export_dir = write_exports(
        tmp_path,
        performance_list=unaffected + stale,
        product_rules=PRODUCT_RULES,
        **shipment_tables,
    )
    input_dfs = []
    original_wide_mart = marts.wide_mart
    monkeypatch.setattr(
        marts,
        "wide_mart",
        lambda df, timeline: input_dfs.append(df) or original_wide_mart(df, timeline),
    )

    result_df = trials.attribution_repair(spark, export_dir)
    assert input_dfs[-1].count() == len(stale)
    assert "video_id" not in get_shuffle_keys(result_df)
    assert_matches_sql(result_df, export_dir, plan_sql.ATTRIBUTION_REPAIR)


@pytest.mark.usefixtures("large")
def test_anti_join_with_many_keys_does_not_shuffle_stored_rows(spark):
    df = spark.range(300).selectExpr("nullif(id % 150, 0) AS key", "id")
    unmatched_df = incremental.anti_join_on_keys(
        df, spark.range(149).selectExpr("int(nullif(id, 0)) AS key"), ["key"]
    )
    assert collect_multiset(unmatched_df) == {
        (None, 0): 1,
        (None, 150): 1,
        (149, 149): 1,
        (149, 299): 1,
    }
    assert get_final_plan(unmatched_df).count("Exchange hashpartitioning") == 1


def test_period_rollup_avoids_expand_for_distinct_counts(spark, odd_exports):
    assert "Expand" not in get_final_plan(performance.period_rollup(spark, odd_exports))


def test_daily_load_uses_zstd_compression(spark, odd_exports, monkeypatch):
    assert collect_stored_codecs(
        spark, monkeypatch, trials.load_raw_days, odd_exports
    ) == {"ZSTD"}


def test_large_wide_mart_build_uses_bucketing(spark, odd_exports, from_buckets):
    assert_matches_sql(
        trials.mart_data(spark, odd_exports), odd_exports, model_sql.MART_DATA
    )
    assert from_buckets == {"mart_data"}


def test_large_wide_mart_incremental_update_matches_sql(
    spark, odd_exports, from_buckets
):
    assert_matches_sql(
        trials.mart_data_incremental(spark, odd_exports),
        odd_exports,
        plan_sql.MART_DATA_INCREMENTAL,
    )
    assert from_buckets == {"mart_data"}


def test_large_warehouse_publish_matches_sql(
    spark, odd_exports, from_buckets, copied_months
):
    assert_matches_sql(
        trials.publish_marts(spark, odd_exports, "large"),
        odd_exports,
        plan_sql.PUBLISH_MARTS,
    )
    assert from_buckets == {"mart_data", "mart_data_agg"}
    assert set(copied_months) <= {"2026-02"}


def test_large_warehouse_daily_run_matches_sql(
    spark, odd_exports, from_buckets, copied_months
):
    assert_matches_sql(
        trials.daily_run(spark, odd_exports), odd_exports, plan_sql.DAILY_RUN
    )
    assert from_buckets == {"mart_data", "mart_data_agg"}
    assert set(copied_months) <= {"2026-02"}


def test_large_warehouse_full_rebuild_matches_sql(
    spark, odd_exports, from_buckets, copied_months
):
    assert_matches_sql(
        trials.full_rebuild(spark, odd_exports), odd_exports, plan_sql.FULL_REBUILD
    )
    assert from_buckets == {"mart_data", "mart_data_agg"}
    assert copied_months == []


def test_chunked_load_uses_zstd_compression(spark, odd_exports, monkeypatch):
    assert collect_stored_codecs(
        spark, monkeypatch, trials.load_raw_chunked, odd_exports
    ) == {"ZSTD"}


def test_full_load_uses_zstd_compression(spark, odd_exports, monkeypatch):
    assert collect_stored_codecs(
        spark, monkeypatch, trials.load_raw_full, odd_exports
    ) == {"ZSTD"}


def test_range_reload_uses_zstd_compression(spark, odd_exports, monkeypatch):
    assert collect_stored_codecs(
        spark, monkeypatch, trials.load_raw_range, odd_exports
    ) == {"ZSTD"}


def test_load_reconciliation_does_not_shuffle_on_text_columns(spark, odd_exports):
    assert get_shuffle_keys(
        deliveries.load_reconciliation(spark, odd_exports)
    ).isdisjoint({"video_id", "product_name"})


def test_large_aggregate_mart_update_matches_sql(
    spark, odd_exports, from_buckets, copied_months
):
    assert_matches_sql(
        trials.mart_data_agg_recent(spark, odd_exports),
        odd_exports,
        plan_sql.MART_DATA_AGG_RECENT,
    )
    assert "mart_data_agg" in from_buckets
    assert set(copied_months) <= {"2026-02"}


@pytest.mark.usefixtures("large")
def test_aggregation_of_retitled_videos_reuses_wide_mart_buckets(spark, tmp_path):
    rows = [
        snapshot(video_id=video_id, product_name=title, time=post_date)
        for video_id in (None, *"abcdefgh")
        for title in ("Viên KẼM", "Kẽm mới", "Trà", None)
        for post_date in ("2025-03-10", None)
    ]
    export_dir = write_exports(
        tmp_path,
        performance_list=rows * 2,
        send_sample=[shipment()],
        product_rules=PRODUCT_RULES,
    )
    models = Models(ExportFolder(spark, export_dir))
    assert_matches_sql(models.whole_wide_mart, export_dir, model_sql.MART_DATA)
    assert get_shuffle_keys(models.whole_wide_mart) == set()

    agg_df = marts.aggregate_mart(models.placed_wide_mart)
    videos_df = marts.video_mart(models.placed_wide_mart)
    assert_matches_sql(agg_df, export_dir, model_sql.MART_DATA_AGG)
    assert_matches_sql(videos_df, export_dir, model_sql.MART_NEW_VIDEO)
    assert (get_shuffle_keys(agg_df), get_shuffle_keys(videos_df)) == (
        set(),
        {"video_id"},
    )


def test_large_warehouse_initial_build_does_not_rebucket_snapshots(
    spark, odd_exports, copied_months
):
    warehouse, _ = trials.create_populated_warehouse(spark, odd_exports)
    assert copied_months == []
    assert_matches_sql(
        warehouse.table("mart_data_agg").read(), odd_exports, model_sql.MART_DATA_AGG
    )


def test_reaggregating_large_months_uses_bucketing(spark, tmp_path, copied_months):
    rows = [
        snapshot(video_id=f"v{n % 90}", date_file_excel=f"2025-0{3 + n % 2}-12")
        for n in range(300)
    ]
    export_dir = write_exports(
        tmp_path,
        performance_list=rows,
        send_sample=[shipment()],
        product_rules=PRODUCT_RULES,
    )
    warehouse, source = trials.create_scratch_warehouse(spark, export_dir)
    models = Models(source)
    build(warehouse, "mart_data", models)
    build(warehouse, "mart_data_agg", models)
    agg_table = build(
        warehouse, "mart_data_agg", StoredModels(warehouse), Scope(months="2025-04")
    )
    assert copied_months == ["2025-04"]
    assert_matches_sql(agg_table.read(), export_dir, model_sql.MART_DATA_AGG)


@pytest.mark.usefixtures("large")
def test_bucketed_snapshots_are_stored_without_digests(spark, odd_exports):
    wide_df = Models(ExportFolder(spark, odd_exports)).whole_wide_mart
    schemas = {
        frozenset(pq.read_schema(file.removeprefix("file://")).names)
        for file in wide_df.inputFiles()
    }
    (snapshot_columns,) = [names for names in schemas if "vv" in names]
    assert snapshot_columns.isdisjoint(DIGEST_COLUMNS)


@pytest.mark.usefixtures("large")
def test_aggregation_reads_stored_wide_mart_after_incremental_update(spark, tmp_path):
    rows = [
        snapshot(video_id=None),
        *(snapshot(video_id=f"v{n}", date_file_excel="2025-01-12") for n in range(120)),
    ]
    export_dir = write_exports(
        tmp_path,
        performance_list=rows,
        send_sample=[shipment()],
        product_rules=PRODUCT_RULES,
    )
    warehouse, source = trials.create_scratch_warehouse(spark, export_dir)
    load_raw(warehouse, source)
    load_lookups(warehouse, source)
    models = StoredModels(warehouse)
    build(warehouse, "creator_name_map", models)
    build(warehouse, "mart_data", models)
    assert models.placed_wide_mart is not None

    build(warehouse, "mart_data", models, Scope(day("2025-03-12"), 7))
    assert models.placed_wide_mart is None
    videos_df = build(warehouse, "mart_new_video", models).read()
    assert collect_multiset(videos_df.filter("video_id IS NULL"), "so_view") == {
        (2,): 1
    }


def test_table_compresses_titles_repeated_across_days(spark, tmp_path):
    table = Table(spark, str(tmp_path), COARSE_LAYOUT.by_day("seen"))
    sizes = {}
    for days in (1, 5):
        table.replace(make_daily_titles(spark, days))
        sizes[days] = get_stored_bytes(table.read())
    assert collect_multiset(table.read().groupBy("title").count(), "count") == {
        (10,): 25_000
    }
    assert sizes[5] < 1.5 * sizes[1]


@pytest.mark.parametrize(
    ("count", "creators", "shuffles"), [(600, 10, 1), (60_000, 1000, 1), (60_000, 1, 2)]
)
def test_shipments_are_shuffled_twice_only_for_skewed_keys(
    spark, tmp_path, monkeypatch, count, creators, shuffles
):
    approval_dates = ["2025-03-05", "2025-03-09", None]
    shipments = [
        shipment(koc_kol=f"lan{n % creators}", ngay_duyet_mau=approval_dates[n % 3])
        for n in range(count)
    ]
    export_dir = write_exports(
        tmp_path, send_sample=shipments, product_rules=PRODUCT_RULES
    )
    monkeypatch.setattr(graph, "materialize", lambda df: df)

    intervals_df = Models(ExportFolder(spark, export_dir)).intervals.select(
        "ngay_duyet_mau", "ngay_ket_thuc"
    )
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning.*prod_contain", get_final_plan(intervals_df)
            )
        )
        == shuffles
    )
    assert collect_multiset(intervals_df) == {
        (day("2025-03-05"), day("2025-03-04")): count // 3 - creators,
        (day("2025-03-05"), day("2025-03-08")): creators,
        (day("2025-03-09"), day("2025-03-08")): count // 3 - creators,
        (day("2025-03-09"), day("2099-12-31")): creators,
        (None, day("2099-12-31")): count // 3,
    }


def test_bucket_compresses_titles_repeated_across_days(spark):
    one_day_df, five_days_df = (
        bucketed(make_daily_titles(spark, days), ["title"], 1) for days in (1, 5)
    )
    assert collect_multiset(five_days_df.groupBy("title").count(), "count") == {
        (10,): 25_000
    }
    assert get_stored_bytes(five_days_df) < 1.5 * get_stored_bytes(one_day_df)


@pytest.mark.usefixtures("large")
def test_upsert_buckets_only_rows_from_affected_dates(spark, tmp_path, monkeypatch):
    input_dfs = []
    monkeypatch.setattr(
        incremental,
        "bucketed",
        lambda df, *args: input_dfs.append(df) or bucketed(df, *args),
    )
    schema = "id int, seen date, edition int"
    older = day("2025-03-01")
    latest = day("2025-03-20")
    existing = [
        (video_id, snapshot_date, 1)
        for video_id in (None, *range(150))
        for snapshot_date in (older, latest, None)
    ]
    batch = [
        (video_id, latest, 2) for video_id in (None, *range(150)) if video_id != 70
    ]
    table = Table(spark, str(tmp_path), COARSE_LAYOUT.by_day("seen"))
    table.replace(create_df(spark, schema, existing))

    incremental.upsert_by_keys(table, create_df(spark, schema, batch), ["id", "seen"])
    assert [collect_multiset(df, "seen") for df in input_dfs] == [{(latest,): 150}]
    unchanged = [
        (video_id, snapshot_date, 1)
        for video_id, snapshot_date, _ in existing
        if snapshot_date != latest or video_id in (None, 70)
    ]
    assert collect_multiset(table.read()) == dict.fromkeys(unchanged + batch, 1)


@pytest.mark.usefixtures("large")
def test_recent_month_aggregation_reuses_bucketed_snapshots(
    spark, tmp_path, monkeypatch
):
    input_dfs = []
    monkeypatch.setattr(
        graph, "bucketed", lambda df, *args: input_dfs.append(df) or bucketed(df, *args)
    )
    dates = ("2026-01-31", "2026-02-01", "2026-03-01", None)
    rows = [
        snapshot(video_id=f"v{n}", date_file_excel=snapshot_date)
        for n in range(60)
        for snapshot_date in dates
    ]
    snapshot_tables = {
        "performance_list": rows,
        "performance_refresh": [snapshot(date_file_excel="2026-03-01", vv="5")],
    }
    shipment_tables = {
        "send_sample": [shipment(user_id="7")],
        "send_sample_refresh": [shipment(user_id="9")],
    }
    export_dir = write_exports(
        tmp_path, product_rules=PRODUCT_RULES, **snapshot_tables, **shipment_tables
    )

    assert_matches_sql(
        trials.mart_data_agg_recent(spark, export_dir),
        export_dir,
        plan_sql.MART_DATA_AGG_RECENT,
    )
    assert [df.count() for df in input_dfs if "vv" in df.columns] == [len(rows)]
