"""Test the weekly and daily runs through the Python API and the CLI."""

import pytest
from sampletrail.cli import main
from sampletrail.functions.periods import DayRange
from sampletrail.plans import sql as plan_sql
from sampletrail.plans.builds import Scope
from sampletrail.plans.runs import StepFailed, run_daily, run_full_rebuild
from sampletrail.plans.trials import create_populated_warehouse
from sampletrail.plans.views import shipment_intervals
from sampletrail.plans.warehouse import PUBLISHED_TABLES
from sampletrail.schemas import SHIPMENTS_TABLE, SNAPSHOTS_TABLE
from sampletrail.sources.systems import REFRESH_DATE
from sampletrail.sources.table import Table
from tests.support import (
    PRODUCT_RULES,
    assert_matches_sql,
    collect_multiset,
    day,
    read_logged_steps,
    shipment,
    snapshot,
    write_exports,
)


@pytest.mark.parametrize(
    ("scope", "months"),
    [
        (Scope(), []),
        (Scope(day("2026-01-31"), 7), [DayRange(day("2025-12-01"))]),
        (Scope(day("2026-03-04"), 60), [DayRange(day("2026-01-01"))]),
        (Scope(day("2026-03-04"), 7, "2025-10"), [DayRange.month("2025-10")]),
        (
            Scope(months=["2025-10", "2025-12"]),
            [DayRange.month("2025-10"), DayRange.month("2025-12")],
        ),
    ],
)
def test_build_scope_resolves_aggregate_months(scope, months):
    assert scope.aggregate_months() == months


@pytest.mark.parametrize(
    "arguments", [{"days": 0}, {"months": "2025-13"}, {"months": ["October"]}]
)
def test_build_scope_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        Scope(REFRESH_DATE, **arguments)


def test_daily_run_retried_after_failures_matches_uninterrupted_run(
    spark, odd_exports, monkeypatch
):
    warehouse, exports = create_populated_warehouse(spark, odd_exports)
    source = exports.refreshed(SNAPSHOTS_TABLE, SHIPMENTS_TABLE)
    original_commit = Table.commit

    for failing_table, step in [
        (SHIPMENTS_TABLE, "load_raw"),
        ("mart_data", "mart_data"),
        ("mart_data_agg", "mart_data_agg"),
    ]:

        def commit_or_fail(table, *args, failing_table=failing_table):
            if table.path.endswith(f"/{failing_table}"):
                raise OSError("storage is down")
            original_commit(table, *args)

        rows_before = collect_multiset(warehouse.table(failing_table).read())
        with monkeypatch.context() as patch, pytest.raises(StepFailed) as exc_info:
            patch.setattr(Table, "commit", commit_or_fail)
            run_daily(warehouse, source, REFRESH_DATE)
        last_entry = read_logged_steps(warehouse.root)[-1]
        assert (exc_info.value.step, last_entry["step"], last_entry["status"]) == (
            step,
            step,
            "failed",
        )
        assert "storage is down" in last_entry["error"]
        assert collect_multiset(warehouse.table(failing_table).read()) == rows_before
        assert not warehouse.table("mart_new_video").exists()

    run_daily(warehouse, source, REFRESH_DATE)
    steps = read_logged_steps(warehouse.root)
    assert [entry["step"] for entry in steps] == [
        "start",
        "load_raw",
        *PUBLISHED_TABLES,
        "data_tests",
    ]
    assert {entry["status"] for entry in steps} == {"ok"}
    assert (steps[0]["parameters"]["as_of"], steps[0]["parameters"]["days"]) == (
        "2026-03-04",
        7,
    )
    assert_matches_sql(
        warehouse.raw(SNAPSHOTS_TABLE), odd_exports, plan_sql.LOAD_RAW_DAYS
    )
    for table, query in [
        ("creator_name_map", plan_sql.CREATOR_NAME_MAP_UPSERT),
        ("mart_data_agg", plan_sql.MART_DATA_AGG_RECENT),
        ("mart_send_sample", plan_sql.SHIPMENT_MART_AFTER_DAILY_RUN),
    ]:
        assert_matches_sql(warehouse.table(table).read(), odd_exports, query)


def test_derived_models_use_warehouse_build_options(spark, tmp_path):
    root = str(tmp_path / "warehouse")
    exports = write_exports(
        tmp_path / "exports",
        performance_list=[snapshot()],
        send_sample=[shipment(koc_kol="lann")],
    )
    assert (
        main(
            [
                "rebuild",
                "--warehouse",
                root,
                "--exports",
                exports,
                "--handle-fix",
                "lann",
                "lan",
            ]
        )
        == 0
    )
    assert collect_multiset(
        shipment_intervals(spark, root), "koc_kol", "creator_id"
    ) == {("lan", "1"): 1}


def test_cli_end_to_end_from_initial_rebuild_to_report(spark, tmp_path, capsys):
    root = str(tmp_path / "warehouse")
    output_dir = str(tmp_path / "out")
    csv_path = tmp_path / "export.csv"
    tables = {"send_sample": [shipment()], "product_rules": PRODUCT_RULES}
    initial_exports = write_exports(
        tmp_path / "first", performance_list=[snapshot(vv="1")], **tables
    )
    updated_exports = write_exports(
        tmp_path / "later",
        performance_list=[snapshot(vv="5", ctr="3%", brand="A")],
        **tables,
    )
    daily_args = [
        "daily",
        "--warehouse",
        root,
        "--exports",
        updated_exports,
        "--as-of",
        "2025-03-14",
    ]

    assert main(daily_args) == 1
    assert main(["rebuild", "--warehouse", root, "--exports", initial_exports]) == 0
    assert main(["counts", "--warehouse", root, "--exports", initial_exports]) == 0
    assert (
        main(
            [
                "counts",
                "--warehouse",
                root,
                "--exports",
                write_exports(tmp_path / "emptied"),
            ]
        )
        == 1
    )
    assert main([*daily_args, "--days", "0"]) == 2
    assert main([*daily_args, "--strict"]) == 1
    assert (
        main(
            [
                "build",
                "--warehouse",
                root,
                "--as-of",
                "2025-03-14",
                "--tables",
                "mart_data_agg",
                "mart_data",
            ]
        )
        == 0
    )
    assert main(["query", root, "top_creators", "--out", output_dir]) == 0
    assert collect_multiset(
        spark.read.parquet(output_dir), "creator_name", "so_view"
    ) == {("lan", 5): 1}

    assert main(["test", root]) == 0
    assert "warn  unmapped_staff" in capsys.readouterr().out
    csv_path.write_text("video_id,date_file_excel,vv\nv1,2025-03-12,4\n")
    assert (
        main(
            [
                "compare-export",
                root,
                str(csv_path),
                "--columns",
                "video_id",
                "date_file_excel",
                "vv",
            ]
        )
        == 0
    )
    assert "2025-03-12" in capsys.readouterr().out
    assert main(["unused", "--warehouse", root]) == 0
    assert f"{root}/marts/mart_data/data/" in capsys.readouterr().out


def test_constraint_violation_fails_test_command(spark, tmp_path, capsys):
    assert (
        main(["test", write_exports(tmp_path, product_name_map=[{"video_id": ""}])])
        == 1
    )
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == 16
    assert [line for line in lines if not line.startswith("pass")] == [
        "error not_null product_name_map.video_id: 1"
    ]
