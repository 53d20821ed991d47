"""Helpers for building test inputs and comparing results."""

import json
import os
from collections import Counter
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sampletrail.models.marts import ATTRIBUTION_COLUMNS
from sampletrail.plans.warehouse import Layout
from sampletrail.schemas import RAW_COLUMNS, SNAPSHOTS_TABLE
from sampletrail.sources.systems import REFRESH_EXTRACTS

EXPORT_COLUMNS = RAW_COLUMNS | {
    extract.table: extract.columns for extract in REFRESH_EXTRACTS.values()
}
EXPORT_COLUMNS["staff_users"] += ("email", "password", "reset_password_token")
EXPORT_COLUMNS["send_sample_refresh"] += ("kol_booking_content_id",)
EXPORT_COLUMNS["report_export"] = (
    *RAW_COLUMNS[SNAPSHOTS_TABLE],
    *("prod_contain", "prod_contain_combo", "loai_video"),
    *ATTRIBUTION_COLUMNS,
)

COARSE_LAYOUT = Layout.for_size(0)
FINE_LAYOUT = Layout(days_per_folder=1, hash_folders=4)

PRODUCT_RULES = [{"rule_no": 1, "term": "kẽm", "prod_contain": "kẽm"}]

day = date.fromisoformat


def snapshot(**changes):
    """Build a raw snapshot row for a video posted after the default ``shipment()``."""
    defaults = {
        "creator_id": "1",
        "creator_name": "lan",
        "video_id": "v1",
        "product_name": "Viên KẼM",
    }
    return (
        defaults
        | {"time": "2025-03-10", "date_file_excel": "2025-03-12", "vv": "1"}
        | changes
    )


def shipment(**changes):
    """Build a raw shipment row for a single sample."""
    defaults = {"koc_kol": "lan", "pic": "An", "ten_san_pham": "Kẽm mini", "sl": "1"}
    return defaults | {"ngay_duyet_mau": "2025-03-05"} | changes


def get_test_data_dir(scale):
    """Return the shared test data directory for a scale factor such as ``sf0.01``."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts. Columns omitted from a dict are null."""
    schema = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_multiset(df, *columns):
    """Collect a DataFrame as a multiset of tuples, optionally selecting only the given columns."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def write_export(path, table, rows):
    """Write dict rows to a single Parquet export. Omitted columns are null."""
    schema = pa.schema(
        [
            (name, pa.int64() if name == "rule_no" else pa.string())
            for name in EXPORT_COLUMNS[table]
        ]
    )
    assert all(set(row) <= set(schema.names) for row in rows)
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_exports(folder, **tables):
    """Write every export table to ``folder`` and return its path. Omitted tables are empty."""
    assert set(tables) <= set(EXPORT_COLUMNS)
    for table in EXPORT_COLUMNS:
        write_export(Path(folder) / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def run_sql(export_dir, statement):
    """Run a DuckDB query against the exports in ``export_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for export in Path(export_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {export.stem} AS FROM '{export}'")
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(df, export_dir, statement):
    """Assert that a DataFrame has the same schema and rows as the SQL result, which must be non-empty."""
    actual, expected = df.toArrow(), run_sql(export_dir, statement)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert expected.num_rows > 0

    def to_multiset(table):
        return Counter(
            tuple(
                float(f"{value:.12g}") if isinstance(value, float) else value
                for value in row.values()
            )
            for row in table.to_pylist()
        )

    actual, expected = to_multiset(actual), to_multiset(expected)
    assert (
        not actual - expected and not expected - actual
    ), f"unexpected: {list(actual - expected)[:3]}, missing: {list(expected - actual)[:3]}"


def read_logged_steps(warehouse_root):
    """Read the entries of the warehouse's latest run log."""
    latest_log_dir = max(
        (Path(warehouse_root.removeprefix("file:")) / "logs").iterdir()
    )
    return [
        json.loads(file.read_text()) for file in sorted(latest_log_dir.glob("*.json"))
    ]


def get_final_plan(df):
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
