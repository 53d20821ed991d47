"""Test that table writes are atomic and rewrite only the affected partitions."""

from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from sampletrail.functions.aggregates import summarize
from sampletrail.functions.periods import DayRange
from sampletrail.operators import incremental
from sampletrail.plans.warehouse import Layout
from sampletrail.sources.table import Table, get_day_slot_range
from tests.support import COARSE_LAYOUT, FINE_LAYOUT, collect_multiset, day, create_df

SCHEMA = "id string, seen date, value int"
JAN = day("2025-01-01")
MAR_1 = day("2025-03-01")
MAR_2 = day("2025-03-02")
MAR_3 = day("2025-03-03")
STORED_ROWS = [
    ("a", JAN, 1),
    ("a", MAR_1, 1),
    ("a", MAR_2, 1),
    ("b", MAR_2, 1),
    (None, MAR_2, 1),
    ("a", None, 1),
]


@pytest.fixture(
    params=[COARSE_LAYOUT, FINE_LAYOUT], ids=["few folders", "many folders"]
)
def table(request, spark, tmp_path):
    seeded_table = Table(spark, str(tmp_path), request.param.by_day("seen"))
    seeded_table.replace(create_df(spark, SCHEMA, STORED_ROWS))
    return seeded_table


def get_input_files(table, start_date, end_date):
    return set(table.read(DayRange(start_date, end_date)).inputFiles())


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_empty_overwrite_preserves_schema(table):
    table.replace(table.read().filter("false"))
    assert table.read().dtypes == [("id", "string"), ("seen", "date"), ("value", "int")]
    assert table.read().isEmpty()


def test_failed_write_preserves_existing_rows(table):
    with pytest.raises(PySparkException, match="broken on purpose"):
        table.replace(
            table.read().selectExpr(
                "id", "seen", "if(id = 'b', raise_error('broken on purpose'), 2) value"
            )
        )
    assert set(collect_multiset(table.read())) == set(STORED_ROWS)


def test_reader_has_snapshot_isolation_when_table_is_overwritten_from_itself(table):
    original_df = table.read()
    table.replace(original_df.selectExpr("id", "seen", "value + 1 AS value"))
    assert (
        set(collect_multiset(original_df, "value")),
        set(collect_multiset(table.read(), "value")),
    ) == ({(1,)}, {(2,)})


def test_commit_from_stale_version_fails(table):
    base_version = table.current()
    table.replace(table.read())
    with pytest.raises(FileExistsError):
        table.commit(base_version, base_version.schema, [])


def test_replace_days_clears_days_missing_from_batch(spark, table):
    days = DayRange(MAR_2, MAR_3)
    batch_df = create_df(spark, SCHEMA, [("c", MAR_3, 2)])
    incremental.replace_days(
        table, days, table.write(batch_df, [get_day_slot_range(days)]), batch_df.schema
    )
    assert set(collect_multiset(table.read())) == {
        ("a", JAN, 1),
        ("a", MAR_1, 1),
        ("a", None, 1),
        ("c", MAR_3, 2),
    }


def test_upsert_preserves_unmatched_keys_null_keys_and_unaffected_partitions(
    spark, table
):
    january_files = get_input_files(table, JAN, JAN)
    batch_df = create_df(
        spark, SCHEMA, [("a", MAR_2, 2), ("a", MAR_2, 2), (None, MAR_2, 2)]
    )
    incremental.upsert_by_keys(table, batch_df, ["id", "seen"])
    assert collect_multiset(
        table.read().filter(f"seen = '{MAR_2}'"), "id", "value"
    ) == {
        ("a", 2): 2,
        ("b", 1): 1,
        (None, 1): 1,
        (None, 2): 1,
    }
    assert table.read().count() == 8
    assert get_input_files(
        table, JAN, JAN
    ) == january_files and january_files.isdisjoint(
        get_input_files(table, MAR_1, MAR_3)
    )


def test_schema_evolution_allows_new_columns_but_rejects_drops_and_type_changes(
    spark, table
):
    incremental.upsert_by_keys(
        table,
        create_df(spark, f"note string, {SCHEMA}", [("new", "a", MAR_1, 2)]),
        ["id", "seen"],
    )
    assert table.read().columns == ["id", "seen", "value", "note"]
    assert collect_multiset(table.read(), "note") == {("new",): 1, (None,): 5}

    version = table.current()
    for schema in (SCHEMA, f"{SCHEMA}, note int"):
        with pytest.raises(incremental.SchemaMismatchError, match="note"):
            incremental.upsert_by_keys(
                table, create_df(spark, schema, []), ["id", "seen"]
            )
    assert table.current() == version


def test_partition_layout_can_change_between_writes(spark, table):
    new_layout = FINE_LAYOUT if table.partitioning.width > 1 else COARSE_LAYOUT
    reopened_table = Table(spark, table.path, new_layout.by_day("seen"))
    incremental.upsert_by_keys(
        reopened_table, create_df(spark, SCHEMA, [("a", MAR_2, 2)]), ["id", "seen"]
    )
    assert collect_multiset(
        table.read().filter("id = 'a'"), "seen", "value"
    ) == dict.fromkeys([(JAN, 1), (MAR_1, 1), (MAR_2, 2), (None, 1)], 1)


def test_merge_rewrites_only_affected_buckets(spark, tmp_path):
    def merge_counts(existing_df, batch_df):
        return summarize(existing_df.union(batch_df), ["id"], n="sum(n)")

    counts_table = Table(spark, str(tmp_path), FINE_LAYOUT.by_hash(["id"]))
    incremental.merge(
        counts_table, spark.range(100).selectExpr("id", "1L AS n"), merge_counts
    )
    parts_before = set(counts_table.current().parts)
    incremental.merge(
        counts_table, spark.range(1).selectExpr("id", "5L AS n"), merge_counts
    )
    assert collect_multiset(counts_table.read(), "n") == {(1,): 99, (6,): 1}
    assert (
        len(parts_before),
        len(parts_before - set(counts_table.current().parts)),
    ) == (4, 1)


def test_date_partitions_do_not_cross_month_boundaries(spark, tmp_path):
    days = [day("2024-02-01") + timedelta(n) for n in range(-3, 33)] + [
        date.min,
        date.max,
    ]
    table = Table(spark, str(tmp_path), Layout(days_per_folder=20).by_day("seen"))
    table.replace(create_df(spark, "seen date", [(seen,) for seen in days]))
    end_dates = [
        "0001-01-20",
        "2024-01-31",
        "2024-02-20",
        "2024-02-29",
        "2024-03-20",
        "9999-12-31",
    ]
    assert sorted(part.last for part in table.current().parts) == [
        get_day_slot_range(DayRange(day(end)))[0] for end in end_dates
    ]
    assert table.read(DayRange.month("2024-02")).count() == 29


def test_partial_aggregates_are_appended_and_compacted_in_tiers(
    spark, tmp_path, monkeypatch
):
    def sum_counts(df):
        return summarize(df, ["id"], n="sum(n)")

    monkeypatch.setattr(incremental, "FOLDED_AT_ONCE", 3)
    counts_table = Table(spark, str(tmp_path))
    history = []
    for _ in range(10):
        incremental.append_partial_aggregates(
            counts_table, spark.range(1).selectExpr("id", "1L AS n"), sum_counts
        )
        history.append(sorted(row.n for row in counts_table.read().collect()))
    assert history == [
        [1],
        [1, 1],
        [3],
        [1, 3],
        [1, 1, 3],
        [3, 3],
        [1, 3, 3],
        [1, 1, 3, 3],
        [9],
        [1, 9],
    ]


def test_unused_folders_contain_exactly_the_unreferenced_files(spark, table):
    incremental.upsert_by_keys(
        table, create_df(spark, SCHEMA, [("a", MAR_2, 2)]), ["id", "seen"]
    )
    unused_files = {
        file
        for folder in table.unused_folders()
        for file in Path(folder).rglob("*.parquet")
    }
    active_files = {
        Path(file.removeprefix("file://")) for file in table.read().inputFiles()
    }
    assert (
        unused_files
        and unused_files == set(Path(table.path).rglob("*.parquet")) - active_files
    )
