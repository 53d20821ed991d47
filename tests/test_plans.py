"""Test the physical plan properties and session settings required to scale to large inputs."""

import re
from types import SimpleNamespace

import pytest
from sampletrail.functions.aggregates import summarize
from sampletrail.functions.periods import DayRange
from sampletrail.operators.as_of import AsOfIndex
from sampletrail.operators.joins import join_lookup
from sampletrail.plans.graph import open_models
from sampletrail.reports.performance import top_creators
from sampletrail.schemas import SNAPSHOTS_TABLE
from sampletrail.session import (
    get_checkpoint_dir,
    new_scratch_path,
    apply_tuning_config,
)
from sampletrail.sources.systems import REFRESH_DATE, ExportFolder
from tests.support import day, get_final_plan, create_df, get_test_data_dir


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})


@pytest.fixture
def hot_rows(spark, configure, nothing_broadcast):
    """Return a DataFrame skewed on one key, with the AQE skew thresholds scaled down to its size."""
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    return spark.range(0, 20000, 1, 8).selectExpr(
        "if(id % 20 = 0, id, 0) AS key", "id", "DATE'2025-01-02' AS seen"
    )


def test_wide_mart_avoids_shuffle_with_small_lookups(spark, odd_exports):
    plan = get_final_plan(open_models(spark, odd_exports).wide_mart)
    assert "Exchange hashpartitioning" not in plan
    assert plan.count("FileScan") == 1


def test_wide_mart_codegen_methods_stay_below_jit_size_limit(spark):
    wide_df = open_models(spark, get_test_data_dir("sf0.001")).wide_mart
    wide_df.collect()
    codegen_output = spark._jvm.PythonSQLUtils.explainString(
        wide_df._jdf.queryExecution(), "codegen"
    )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen_output))) < 7000


@pytest.mark.usefixtures("nothing_broadcast")
def test_large_lookups_use_equi_joins_without_broadcast(spark, odd_exports):
    plan = get_final_plan(open_models(spark, odd_exports).wide_mart)
    assert not re.search("Broadcast|CartesianProduct|Python|Window", plan)
    assert plan.count("FileScan") == 1


def test_video_mart_prunes_unused_columns(spark, odd_exports):
    (schema,) = re.findall(
        r"ReadSchema: struct<(.*?)>",
        get_final_plan(open_models(spark, odd_exports).video_mart),
    )
    expected_columns = {
        "creator_id",
        "video_id",
        "time",
        "product_name",
        "brand",
        "vv",
        "count_order",
        "video_revenue",
    }
    assert set(re.findall(r"(\w+):", schema)) == expected_columns


def test_date_filter_is_pushed_down_to_parquet_scan(spark, odd_exports):
    df = ExportFolder(spark, odd_exports).extract(
        SNAPSHOTS_TABLE, DayRange.trailing(REFRESH_DATE, 7)
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(date_file_excel,2026-02-25\)",
        get_final_plan(df),
    )


def test_windowed_builds_push_date_filters_to_export_scans(spark, odd_exports):
    models = open_models(spark, odd_exports)
    months = [DayRange.month("2025-10"), DayRange.month("2025-12")]
    recent_df = models.widen(models.snapshots_in(DayRange(REFRESH_DATE)))
    for df, expected_scans in [(recent_df, 1), (models.wide_mart_in(*months), 2)]:
        plan = get_final_plan(df)
        assert plan.count("FileScan") == expected_scans
        assert (
            len(
                re.findall(
                    r"PushedFilters: .*GreaterThanOrEqual\(date_file_excel,", plan
                )
            )
            == expected_scans
        )


def test_rankings_apply_window_group_limit_before_shuffle(spark, odd_exports):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_final_plan(top_creators(spark, odd_exports))
    )


def test_skewed_key_is_split_in_join_with_aggregate(hot_rows):
    assert "skew=true" in get_final_plan(
        join_lookup(hot_rows, summarize(hot_rows, ["key"], n="count(*)"), ["key"])
    )


def test_skewed_key_is_split_in_as_of_join(spark, hot_rows):
    states_df = create_df(
        spark, "key bigint, since date", [(key, day("2025-01-01")) for key in range(50)]
    )
    assert "skew=true" in get_final_plan(
        AsOfIndex(states_df, ["key"], "since").join(hot_rows, "seen")
    )


def test_tuning_preserves_explicit_session_config(spark, configure):
    configure({"spark.sql.files.openCostInBytes": "7m"})
    assert (
        apply_tuning_config(spark).conf.get("spark.sql.files.openCostInBytes") == "7m"
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or get_checkpoint_dir(
        spark
    )
    first = new_scratch_path(spark, "x")
    second = new_scratch_path(spark, "x")
    assert first.startswith(checkpoint_dir) and first != second


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
