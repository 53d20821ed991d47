"""Tests for publishing, repairing, migrating and auditing a built warehouse, mostly through the CLI."""

import shutil
from itertools import count

import pytest
from pyspark.sql.functions import expr, lit

from sampletrail.audits.lookups import staff_alias_worksheet
from sampletrail.cli import main
from sampletrail.operators.incremental import SchemaMismatchError
from sampletrail.plans import catalog
from sampletrail.plans.builds import Scope, build
from sampletrail.plans.graph import Models, StoredModels
from sampletrail.plans.loads import load_raw
from sampletrail.plans.migrations import migrate_columns
from sampletrail.plans.repairs import repair_attribution
from sampletrail.plans.runs import StepFailed, run_build, run_full_rebuild
from sampletrail.plans.warehouse import PUBLISHED_TABLES, Warehouse
from sampletrail.reports.estimates import estimate_reach
from sampletrail.schemas import SHIPMENTS_TABLE
from sampletrail.sources.sheets import read_csv
from sampletrail.sources.systems import ExportFolder
from sampletrail.sources.table import Table
from tests.support import (
    COARSE_LAYOUT,
    PRODUCT_RULES,
    collect_multiset,
    day,
    read_logged_steps,
    shipment,
    snapshot,
    write_exports,
)

SOURCE_TABLES = {
    "performance_list": [
        snapshot(
            creator_id="2",
            creator_name="mai",
            video_id="v2",
            time="2025-02-10",
            date_file_excel="2025-02-28",
        ),
        snapshot(),
    ],
    "send_sample": [
        shipment(user_id="7"),
        shipment(koc_kol="mai", ngay_duyet_mau="2025-02-01", user_id="8"),
    ],
    "product_rules": PRODUCT_RULES,
}
EDITED_SHIPMENTS = [
    shipment(user_id="9", campaign_id="5"),
    SOURCE_TABLES["send_sample"][1],
]
REPAIRED_MODELS_BY_TABLE = {
    "mart_data": "wide_mart",
    "mart_data_agg": "aggregate_mart",
    "mart_new_video": "video_mart",
    "mart_send_sample": "shipment_mart",
}
AS_OF = day("2025-03-14")


@pytest.fixture(scope="module")
def rebuilt(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("rebuilt")
    exports = ExportFolder(spark, write_exports(base_dir / "exports", **SOURCE_TABLES))
    run_full_rebuild(Warehouse(spark, base_dir / "warehouse", COARSE_LAYOUT), exports)
    return base_dir / "warehouse"


@pytest.fixture
def warehouse(spark, rebuilt, tmp_path):
    return Warehouse(
        spark, shutil.copytree(rebuilt, tmp_path / "ware house"), COARSE_LAYOUT
    )


@pytest.fixture
def changed(tmp_path):
    """Return a factory that writes the warehouse's source exports with the given tables overridden."""
    counter = count()
    return lambda **overrides: write_exports(
        tmp_path / f"exports-{next(counter)}", **SOURCE_TABLES | overrides
    )


def command(name, warehouse, *args):
    return main([name, "--warehouse", warehouse.root, "--history-gib", "1", *args])


def get_table_versions(warehouse):
    return {name: warehouse.table(name).current().number for name in PUBLISHED_TABLES}


def inject_commit_failure(patch, table_name):
    original_commit = Table.commit

    def failing_commit(table, *args):
        if table.path.endswith(f"/{table_name}"):
            raise OSError("storage is down")
        original_commit(table, *args)

    patch.setattr(Table, "commit", failing_commit)


def test_published_views_refresh_after_runs_and_survive_failed_build(
    spark, warehouse, changed, monkeypatch
):
    reader_session = spark.newSession()

    def get_total_views():
        columns = {"mart_data": "vv", "mart_new_video": "so_view"}
        return [
            reader_session.sql(f"SELECT sum({column}) FROM reports.{name}").first()[0]
            for name, column in columns.items()
        ]

    for _ in range(2):
        assert command("publish", warehouse, "--schema", "reports") == 0
    assert (
        get_total_views() == [2, 2]
        and reader_session.table("reports.dim_pic").isEmpty()
    )
    assert all(
        reader_session.table(f"reports.{name}").dtypes
        == warehouse.table(name).read().dtypes
        for name in PUBLISHED_TABLES
    )

    daily_args = [
        "--exports",
        changed(performance_list=[snapshot(vv="5")]),
        "--as-of",
        str(AS_OF),
    ]
    with monkeypatch.context() as patch:
        inject_commit_failure(patch, "mart_new_video")
        assert command("daily", warehouse, *daily_args) == 1
    assert get_total_views() == [6, 2]
    assert command("build", warehouse, "--tables", "mart_new_video") == 0
    assert get_total_views() == [6, 6]
    assert command("publish", warehouse, "--schema", "no; good") == 2


def test_published_view_handles_schema_evolution_and_empty_table(spark, warehouse):
    wide_table = warehouse.table("mart_data")
    wide_table.replace(wide_table.read().drop("pic_user_id"))
    catalog.publish(warehouse, "growing")
    build(warehouse, "mart_data", StoredModels(warehouse), Scope(AS_OF, 7))
    assert collect_multiset(
        spark.table("growing.mart_data"), "video_id", "pic_user_id"
    ) == {("v1", 7): 1, ("v2", None): 1}
    wide_table.replace(wide_table.read().limit(0))
    catalog.refresh_views(warehouse, "mart_data")
    assert (
        spark.table("growing.mart_data").isEmpty()
        and spark.table("growing.mart_data").dtypes == wide_table.read().dtypes
    )


def test_daily_run_reloads_requested_tables_and_columns_and_logs_data_tests(
    spark, warehouse, changed
):
    exports_dir = changed(
        product_name_map=[{"video_id": None}],
        send_sample_refresh=[shipment(kol_booking_content_id="4")],
    )
    shutil.copy(
        f"{exports_dir}/send_sample_refresh.parquet",
        f"{exports_dir}/send_sample.parquet",
    )
    daily_args = [
        "--exports",
        exports_dir,
        "--as-of",
        str(AS_OF),
        "--tables",
        SHIPMENTS_TABLE,
        "product_name_map",
    ]
    daily_args += ["--extra-column", SHIPMENTS_TABLE, "kol_booking_content_id"]

    versions_before = get_table_versions(warehouse)
    assert command("daily", warehouse, *daily_args, "--stop-on-test-error") == 1
    assert (
        get_table_versions(warehouse) == versions_before
        and "product_name_map" in read_logged_steps(warehouse.root)[-1]["error"]
    )

    assert command("daily", warehouse, *daily_args) == 0
    test_results = read_logged_steps(warehouse.root)[-1]["tests"]
    assert len(test_results) == 16
    assert {
        (test["model"], test["status"]) for test in test_results if test["failures"]
    } == {
        ("product_name_map", "error"),
        ("stage_shipments", "warn"),
    }
    assert collect_multiset(
        warehouse.raw(SHIPMENTS_TABLE), "kol_booking_content_id"
    ) == {("4",): 1}


def test_data_test_warning_does_not_fail_run(warehouse, changed):
    daily_args = [
        "--exports",
        changed(send_sample=[shipment()]),
        "--as-of",
        str(AS_OF),
        "--stop-on-test-error",
    ]
    assert command("daily", warehouse, *daily_args) == 0
    statuses = [
        test["status"]
        for entry in read_logged_steps(warehouse.root)
        for test in entry.get("tests", [])
    ]
    assert sorted(statuses) == ["pass"] * 15 + ["warn"]


def test_repair_resumes_after_failure_and_rewrites_only_stale_months(
    spark, warehouse, changed, monkeypatch, capsys
):
    def list_february_files():
        tables = [warehouse.table(name) for name in ("mart_data", "mart_data_agg")]
        return [
            table.read(*Scope(months="2025-02").aggregate_months()).inputFiles()
            for table in tables
        ]

    exports_dir = changed(send_sample=EDITED_SHIPMENTS)
    files_before = list_february_files()
    with monkeypatch.context() as patch:
        inject_commit_failure(patch, "mart_data_agg")
        assert command("repair", warehouse, "--exports", exports_dir) == 1
    assert command("repair", warehouse, "--exports", exports_dir) == 0
    assert capsys.readouterr().out.splitlines() == [
        f"{name} 2025-03: 1 rows removed, 1 added"
        for name in list(REPAIRED_MODELS_BY_TABLE)[1:]
    ]
    expected_models = Models(ExportFolder(spark, exports_dir))
    assert all(
        collect_multiset(warehouse.table(name).read())
        == collect_multiset(getattr(expected_models, model))
        for name, model in REPAIRED_MODELS_BY_TABLE.items()
    )
    assert all(files_before) and list_february_files() == files_before

    versions_before = get_table_versions(warehouse)
    repair_attribution(warehouse, ExportFolder(spark, exports_dir))
    assert get_table_versions(warehouse) == versions_before


def test_migration_of_legacy_schema_restores_incremental_builds(warehouse):
    tables = ["mart_data", "mart_data_agg"]
    original_rows = [collect_multiset(warehouse.table(name).read()) for name in tables]
    legacy_columns = {
        "pic_user_id": expr("concat(' ', pic_user_id, '.0')"),
        "campaign_name": lit("old"),
    }
    for name in tables:
        warehouse.table(name).replace(
            warehouse.table(name).read().withColumns(legacy_columns)
        )
    with pytest.raises(SchemaMismatchError):
        build(warehouse, "mart_data", StoredModels(warehouse), Scope(AS_OF, 7))

    migrate_args = [
        "--tables",
        *tables,
        "--retype",
        "pic_user_id",
        "bigint",
        "--drop",
        "campaign_name",
    ]
    assert command("migrate", warehouse, *migrate_args) == 0
    migrated_versions = get_table_versions(warehouse)
    assert (
        command("migrate", warehouse, *migrate_args) == 0
        and get_table_versions(warehouse) == migrated_versions
    )
    run_build(warehouse, Scope(AS_OF, 7), tables)
    assert [
        collect_multiset(warehouse.table(name).read()) for name in tables
    ] == original_rows


def test_invalid_cast_aborts_migration_before_any_write(warehouse):
    versions_before = get_table_versions(warehouse)
    with pytest.raises(StepFailed, match="check_values"):
        migrate_columns(
            warehouse,
            ["mart_data_agg", "mart_data"],
            {"creator_id": "bigint", "pic": "bigint"},
        )
    assert (
        get_table_versions(warehouse) == versions_before
        and "'An'" in read_logged_steps(warehouse.root)[-1]["error"]
    )
    assert (
        command(
            "migrate", warehouse, "--tables", "mart_data", "--retype", "pic", "blob"
        )
        == 2
    )


@pytest.mark.parametrize(
    ("audit", "options", "columns", "expected"),
    [
        (
            "stale_attribution",
            ["--option", "as_of", "2025-04-01"],
            ["changed_columns"],
            [("campaign_id,pic_user_id",)],
        ),
        (
            "stale_attribution",
            ["--option", "as_of", "2025-04-01", "--option", "days", "20"],
            [],
            [],
        ),
        ("video_mart_changes", [], [], [("v1", "reassigned", 7, 9, None, 5, 0)]),
        (
            "shipment_log_changes",
            [],
            ["user_id", "copies_before", "copies_after"],
            [("7", 1, 0), ("9", 0, 1)],
        ),
        (
            "load_reconciliation",
            [],
            ["landed_rows", "source_rows", "in_sync"],
            [(1, 0, False), (1, 1, True)],
        ),
        (
            "load_reconciliation",
            ["--option", "since", "2025-03-01"],
            [],
            [(day("2025-03-12"), 1, 1, 0, 0, True)],
        ),
    ],
)
def test_audits_compare_warehouse_with_source(
    spark, rebuilt, changed, tmp_path, audit, options, columns, expected
):
    exports_dir = changed(send_sample=EDITED_SHIPMENTS, performance_list=[snapshot()])
    output_path = str(tmp_path / "out")
    assert main(["query", str(rebuilt), audit]) == 2
    assert (
        main(
            [
                "query",
                str(rebuilt),
                audit,
                "--exports",
                exports_dir,
                "--out",
                output_path,
                *options,
            ]
        )
        == 0
    )
    assert collect_multiset(spark.read.parquet(output_path), *columns) == dict.fromkeys(
        expected, 1
    )


def test_query_writes_artifacts_to_given_path_or_defaults_to_warehouse(
    spark, warehouse, tmp_path
):
    sheet_path = str(tmp_path / "sheet")
    sketches_path = str(tmp_path / "sketches")
    assert (
        main(
            [
                "query",
                warehouse.root,
                "staff_alias_worksheet",
                "--option",
                "sheet_path",
                sheet_path,
            ]
        )
        == 0
    )
    columns = staff_alias_worksheet(spark, warehouse.root).columns
    expected_row = ("An", "2", "2025-02-01", "2025-03-05", None, None, None, "7")
    for path in (sheet_path, f"{warehouse.root}/outputs/staff-worksheet-*"):
        assert collect_multiset(read_csv(spark, path, columns)) == {expected_row: 1}

    assert (
        main(
            [
                "query",
                warehouse.root,
                "approx_period_reach",
                "--option",
                "summary_path",
                sketches_path,
            ]
        )
        == 0
    )
    assert collect_multiset(estimate_reach(Table(spark, sketches_path).read())) == {
        (2, 2, 2): 1
    }
