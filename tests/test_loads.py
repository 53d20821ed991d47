"""Tests for loading source data into the raw layer."""

from datetime import date, timedelta
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from sampletrail.functions.periods import DayRange
from sampletrail.plans import loads
from sampletrail.plans.warehouse import Warehouse
from sampletrail.schemas import (
    SHIPMENT_SOURCE_COLUMN_NAMES,
    SHIPMENTS_TABLE,
    SNAPSHOTS_TABLE,
)
from sampletrail.sources.sheets import read_csv, write_csv
from sampletrail.sources.systems import ExportFolder, ExtractSpec, databases
from tests.support import (
    COARSE_LAYOUT,
    collect_multiset,
    day,
    create_df,
    shipment,
    snapshot,
    write_exports,
)

TODAY = day("2026-07-16")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse", COARSE_LAYOUT)


@pytest.fixture
def exports(spark, tmp_path):
    initial_dates = [
        "2026-01-01",
        "2026-01-02 08:00:00",
        "2026-01-03",
        "2026-01-25",
        "soon",
        None,
    ]
    refresh_dates = [
        "2025-12-01",
        "2026-01-01",
        "2026-01-03",
        "2026-01-03",
        "2026-01-15",
        None,
    ]
    exports_dir = write_exports(
        tmp_path / "exports",
        performance_list=[
            snapshot(date_file_excel=snapshot_date, brand="first")
            for snapshot_date in initial_dates
        ],
        performance_refresh=[
            snapshot(date_file_excel=snapshot_date, brand="later")
            for snapshot_date in refresh_dates
        ],
        send_sample=[shipment(cost=" 5,000 ", vi_tri="")],
        send_sample_refresh=[shipment(kol_booking_content_id="4")] * 2,
        # These are dummy credentials for the test.
        staff_users=[
            {
                "id": "1",
                "username": "an",
                "email": "an@example.invalid",
                "password": "made-up",
            }
        ],
    )
    return ExportFolder(spark, exports_dir)


def collect_stored_days(warehouse):
    return collect_multiset(warehouse.raw(SNAPSHOTS_TABLE), "date_file_excel", "brand")


@pytest.mark.parametrize(
    ("arguments", "window"),
    [
        ({}, None),
        ({"days": 7}, DayRange(day("2026-07-09"), TODAY)),
        (
            {"date_from": day("2026-07-01"), "date_to": TODAY},
            DayRange(day("2026-07-01"), TODAY),
        ),
        ({"date_from": TODAY, "date_to": TODAY}, DayRange(TODAY, TODAY)),
    ],
)
def test_resolves_snapshot_window(arguments, window):
    assert loads.resolve_snapshot_window(**arguments, as_of=TODAY) == window


@pytest.mark.parametrize(
    "arguments",
    [
        {"days": 0},
        {"days": -1},
        {"days": 7, "date_from": TODAY, "date_to": TODAY},
        {"date_from": TODAY},
        {"date_to": TODAY},
        {"date_from": TODAY, "date_to": day("2026-07-15")},
    ],
)
def test_rejects_invalid_snapshot_window(arguments):
    with pytest.raises(ValueError):
        loads.resolve_snapshot_window(**arguments, as_of=TODAY)


@pytest.mark.parametrize("arguments", [{"tables": ["orders"]}, {"chunk_days": 0}])
def test_invalid_arguments_fail_load_before_any_write(warehouse, exports, arguments):
    with pytest.raises(ValueError):
        loads.load_raw(warehouse, exports, **arguments)
    assert not warehouse.table(SHIPMENTS_TABLE).exists()


def test_full_load_preserves_raw_strings_and_excludes_sensitive_columns(
    warehouse, exports
):
    loads.load_raw(warehouse, exports, [SHIPMENTS_TABLE, "staff_users"])
    assert collect_multiset(warehouse.raw(SHIPMENTS_TABLE), "cost", "vi_tri") == {
        (" 5,000 ", None): 1
    }
    assert warehouse.raw("staff_users").columns == ["id", "username", "team", "status"]
    assert not warehouse.table(SNAPSHOTS_TABLE).exists()


def test_reload_overwrites_rows_with_additive_schema_evolution(warehouse, exports):
    loads.load_raw(warehouse, exports, [SHIPMENTS_TABLE])
    refreshed_source = exports.refreshed(SHIPMENTS_TABLE).with_columns(
        {SHIPMENTS_TABLE: ["kol_booking_content_id"]}
    )
    assert loads.load_raw(warehouse, refreshed_source, [SHIPMENTS_TABLE]) == [
        loads.LoadReport(
            SHIPMENTS_TABLE,
            rows_removed=1,
            rows_added=2,
            new_columns=["kol_booking_content_id"],
        )
    ]
    loads.load_raw(warehouse, exports, [SHIPMENTS_TABLE])
    assert collect_multiset(
        warehouse.raw(SHIPMENTS_TABLE), "kol_booking_content_id"
    ) == {(None,): 1}


@pytest.mark.parametrize("extra", [{"orders": ["note"]}, {"staff_users": ["Password"]}])
def test_with_columns_rejects_unknown_tables_and_sensitive_columns(exports, extra):
    with pytest.raises(ValueError):
        exports.with_columns(extra)


def test_typed_source_columns_are_renamed_and_cast_to_string(
    spark, warehouse, tmp_path
):
    extract_spec = ExtractSpec(
        "log", ("ngay_duyet_mau", "koc_kol", "sl"), SHIPMENT_SOURCE_COLUMN_NAMES
    )
    source = ExportFolder(spark, tmp_path, send_sample=extract_spec)
    typed_df = create_df(
        spark, "SL int, `KOC/KOL` string, `Ngày duyệt mẫu` date", [(-2, "", TODAY)]
    )
    typed_df.write.parquet(source.location(SHIPMENTS_TABLE))
    loads.load_raw(warehouse, source, [SHIPMENTS_TABLE])
    assert collect_multiset(warehouse.raw(SHIPMENTS_TABLE)) == {
        ("2026-07-16", None, "-2"): 1
    }


def test_range_load_requires_existing_table(warehouse, exports):
    with pytest.raises(FileNotFoundError):
        loads.load_days(warehouse, exports, DayRange(TODAY, TODAY))


def test_range_reload_overwrites_only_the_range_and_is_idempotent(warehouse, exports):
    loads.load_raw(warehouse, exports, [SNAPSHOTS_TABLE])
    date_range = DayRange(day("2026-01-02"), day("2026-01-20"))
    for expected_removed in (2, 3):
        report = loads.load_days(
            warehouse, exports.refreshed(SNAPSHOTS_TABLE), date_range
        )
        assert (report.rows_removed, report.rows_added) == (expected_removed, 3)
        assert collect_stored_days(warehouse) == {
            **{
                (snapshot_date, "first"): 1
                for snapshot_date in ["2026-01-01", "2026-01-25", "soon", None]
            },
            ("2026-01-03", "later"): 2,
            ("2026-01-15", "later"): 1,
        }


def test_interrupted_backfill_keeps_committed_chunks_and_completes_on_retry(
    warehouse, exports, monkeypatch
):
    loads.load_raw(warehouse, exports.refreshed(SNAPSHOTS_TABLE), [SNAPSHOTS_TABLE])
    original_extract = exports.extract

    def failing_extract(table, days):
        if days.first > day("2026-01-01"):
            raise ConnectionError
        return original_extract(table, days)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(exports, "extract", failing_extract)
        loads.load_chunked(warehouse, exports, 10)
    common_rows = {
        (snapshot_date, "first"): 1
        for snapshot_date in ["2026-01-01", "2026-01-02 08:00:00", "2026-01-03"]
    }
    common_rows |= {("2025-12-01", "later"): 1, (None, "later"): 1}
    assert collect_stored_days(warehouse) == common_rows | {("2026-01-15", "later"): 1}

    loads.load_chunked(warehouse, exports, 10)
    assert collect_stored_days(warehouse) == common_rows | {("2026-01-25", "first"): 1}


def test_job_failure_in_last_chunk_preserves_earlier_chunks(
    spark, warehouse, tmp_path, monkeypatch
):
    days = [str(day("2025-01-01") + timedelta(30 * i)) for i in range(9)]
    source = ExportFolder(
        spark,
        write_exports(
            tmp_path, performance_list=[snapshot(date_file_excel=d) for d in days]
        ),
    )
    original_extract = source.extract
    failing_expr = f"if(date_file_excel = '{days[-1]}', raise_error('broken on purpose'), brand) AS brand"

    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="broken on purpose"
    ):
        patch.setattr(
            source,
            "extract",
            lambda *args: original_extract(*args).selectExpr(
                "* EXCEPT (brand)", failing_expr
            ),
        )
        loads.load_raw(warehouse, source, [SNAPSHOTS_TABLE], chunk_days=30)
    assert collect_stored_days(warehouse) == {
        (snapshot_date, None): 1 for snapshot_date in days[:-1]
    }

    loads.load_raw(warehouse, source, [SNAPSHOTS_TABLE], chunk_days=30)
    assert collect_stored_days(warehouse) == {
        (snapshot_date, None): 1 for snapshot_date in days
    }


def test_backfill_with_explicit_range_creates_table(warehouse, exports):
    loads.load_raw(
        warehouse,
        exports,
        [SNAPSHOTS_TABLE],
        DayRange(day("2026-01-03"), day("2026-01-24")),
        chunk_days=7,
    )
    assert collect_stored_days(warehouse) == {("2026-01-03", "first"): 1}


@pytest.mark.parametrize(
    ("days", "landed"), [([None], 0), (["0026-01-01", "9026-01-01"], 2)]
)
def test_backfill_handles_null_dates_and_mistyped_years(
    spark, warehouse, tmp_path, days, landed
):
    exports_dir = write_exports(
        tmp_path / "odd",
        performance_list=[
            snapshot(date_file_excel=snapshot_date) for snapshot_date in days
        ],
    )
    assert (
        loads.load_chunked(warehouse, ExportFolder(spark, exports_dir), 30).rows_added
        == landed
    )
    assert warehouse.raw(SNAPSHOTS_TABLE).count() == landed


def test_row_count_mismatch_prevents_commit(warehouse, exports, monkeypatch):
    monkeypatch.setattr(
        exports, "snapshots_per_day", lambda days: {day("2026-01-01"): 2}
    )
    with pytest.raises(loads.RowCountMismatch):
        loads.load_chunked(warehouse, exports, 30)
    with pytest.raises(loads.RowCountMismatch):
        loads.load_days(
            warehouse, exports, DayRange(day("2026-01-01"), day("2026-01-01"))
        )
    assert warehouse.raw(SNAPSHOTS_TABLE).isEmpty()


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    values = [
        "007",
        "8101108292967044850",
        " padded ",
        "  ",
        'a, "b"',
        "two\nlines",
        "cr\r\nlf",
        "\\",
        "#1",
        "Bình",
    ]
    for columns in (["a"], ["a", "b"]):
        rows = [(value,) * len(columns) for value in values]
        path = str(tmp_path / "".join(columns))
        write_csv(
            create_df(spark, ", ".join(f"{name} string" for name in columns), rows),
            path,
        )
        assert collect_multiset(read_csv(spark, path, columns)) == dict.fromkeys(
            rows, 1
        )


def test_large_csv_without_multiline_fields_is_read_in_multiple_partitions(
    spark, configure, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": "4k"})
    (tmp_path / "large.csv").write_text("a,b\n" + '"x, ""y""",7\n' * 2000)
    df = read_csv(spark, str(tmp_path / "large.csv"), ["a", "b"])
    assert collect_multiset(df) == {('x, "y"', "7"): 2000}
    assert df.selectExpr("spark_partition_id()", "a").distinct().count() > 4


def test_lookup_csv_load_strips_byte_order_mark(warehouse, tmp_path):
    path = tmp_path / "rules.csv"
    path.write_bytes(
        'rule_no,term,and_term,prod_contain\r\n01,"kẽm, sắt","",kẽm\r\n'.encode(
            "utf-8-sig"
        )
    )
    loads.load_lookup_csv(warehouse, "product_rules", str(path))
    assert collect_multiset(warehouse.raw("product_rules")) == {
        ("01", "kẽm, sắt", None, "kẽm"): 1
    }


def test_lookup_csv_load_rejects_mismatched_header(warehouse, tmp_path):
    path = tmp_path / "rules.csv"
    path.write_text(
        "term,rule_no,and_term,prod_contain\nkẽm,1,,kẽm\n", encoding="utf-8"
    )
    with pytest.raises(Py4JJavaError):
        loads.load_lookup_csv(warehouse, "product_rules", str(path))
    assert not warehouse.table("product_rules").exists()


def mock_jdbc_sources(spark, db_configs):
    """Return mock JDBC sources backed by Spark views, and a list that records their reads."""
    jdbc_calls = []

    def fake_jdbc(url, table, predicates, properties):
        jdbc_calls.append((url, properties.get("password"), len(predicates or [])))
        return spark.sql(
            " UNION ALL ".join(
                f"SELECT * FROM {table} WHERE {p}" for p in predicates or ["true"]
            )
        )

    return (
        databases(SimpleNamespace(read=SimpleNamespace(jdbc=fake_jdbc)), db_configs),
        jdbc_calls,
    )


@pytest.fixture
def two_databases(spark, exports, monkeypatch):
    monkeypatch.setenv("SHOP_PASSWORD", "made-up")
    snapshots_df = exports.raw(SNAPSHOTS_TABLE).selectExpr(
        "* EXCEPT (date_file_excel)", "try_to_timestamp(date_file_excel) taken"
    )
    snapshots_df.createOrReplaceTempView("shop_snapshots")
    exports.raw("staff_users").createOrReplaceTempView("staff_users")
    snapshots_config = {
        "table": "shop_snapshots",
        "source_names": {"date_file_excel": "taken"},
    }
    db_configs = [
        {
            "url": "jdbc:shop",
            "properties": {"password": "${SHOP_PASSWORD}"},
            "tables": {SNAPSHOTS_TABLE: snapshots_config},
        },
        {"url": "jdbc:staff", "tables": {"staff_users": {}}},
    ]
    return mock_jdbc_sources(spark, db_configs)


def test_jdbc_reads_are_partitioned_by_day_and_return_each_row_once(
    warehouse, two_databases
):
    source, jdbc_calls = two_databases
    assert source.snapshots_per_day() == {
        date(2026, 1, day_of_month): 1 for day_of_month in (1, 2, 3, 25)
    }
    assert [
        report.rows_added
        for report in loads.load_raw(
            warehouse, source, [SNAPSHOTS_TABLE, "staff_users"]
        )
    ] == [6, 1]
    assert (
        loads.load_days(
            warehouse, source, DayRange(day("2026-01-01"), day("2026-01-02"))
        ).rows_added
        == 2
    )
    assert {
        ("jdbc:shop", "made-up", 5),
        ("jdbc:shop", "made-up", 2),
        ("jdbc:staff", None, 0),
    } <= set(jdbc_calls)


def test_jdbc_reload_includes_dates_with_leading_spaces(spark, warehouse, tmp_path):
    days = [
        "2026-03-01",
        " 2026-03-01",
        "  2026-03-02 10:00",
        " 2026-03-03",
        "2026-03-03",
    ]
    exports_dir = write_exports(
        tmp_path,
        performance_list=[
            snapshot(date_file_excel=snapshot_date) for snapshot_date in days
        ],
    )
    ExportFolder(spark, exports_dir).raw(SNAPSHOTS_TABLE).createOrReplaceTempView(
        "typed_days"
    )
    source, _ = mock_jdbc_sources(
        spark,
        [{"url": "jdbc:shop", "tables": {SNAPSHOTS_TABLE: {"table": "typed_days"}}}],
    )
    loads.load_raw(warehouse, source, [SNAPSHOTS_TABLE])
    report = loads.load_days(
        warehouse, source, DayRange(day("2026-03-01"), day("2026-03-02"))
    )
    assert (report.rows_removed, report.rows_added) == (3, 3)
    assert collect_stored_days(warehouse) == {
        (snapshot_date, None): 1 for snapshot_date in days
    }
    assert source.extract(SNAPSHOTS_TABLE, DayRange(day("2026-03-02"))).count() == 3


def test_jdbc_read_is_partitioned_by_rows_per_query(spark, warehouse, tmp_path):
    days = [None, "it's\\late", *(f"2025-03-{i % 9 + 1:02d}" for i in range(38))]
    parquet_source = ExportFolder(
        spark,
        write_exports(tmp_path, send_sample=[shipment(ngay_duyet_mau=d) for d in days]),
    )
    parquet_source.raw(SHIPMENTS_TABLE).withColumnsRenamed(
        SHIPMENT_SOURCE_COLUMN_NAMES
    ).createOrReplaceTempView("shipment_log")
    tables = {SHIPMENTS_TABLE: {"table": "shipment_log", "rows_per_query": 10}}
    source, jdbc_calls = mock_jdbc_sources(
        spark, [{"url": "jdbc:mysql:shop", "tables": tables}]
    )
    loads.load_raw(warehouse, source, [SHIPMENTS_TABLE])
    assert collect_multiset(warehouse.raw(SHIPMENTS_TABLE)) == collect_multiset(
        parquet_source.raw(SHIPMENTS_TABLE)
    )
    assert [
        num_predicates for _, _, num_predicates in jdbc_calls if num_predicates
    ] == [4]
