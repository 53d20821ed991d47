"""Test the streaming jobs across file arrivals, failures and restarts."""

from datetime import date
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from sampletrail.functions.periods import DayRange
from sampletrail.models.identity import with_resolves_flag
from sampletrail.operators import incremental
from sampletrail.operators.intervals import OPEN_END_DATE
from sampletrail.plans.graph import open_models
from sampletrail.plans.warehouse import Layout
from sampletrail.schemas import SHIPMENTS_TABLE, SNAPSHOTS_TABLE
from sampletrail.sources.table import Table
from sampletrail.streaming import jobs
from sampletrail.streaming.feeds import Feed
from tests.support import (
    FINE_LAYOUT,
    PRODUCT_RULES,
    collect_multiset,
    day,
    shipment,
    snapshot,
    write_export,
    write_exports,
)


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes rows to a new file in a feed's directory and returns the feed."""
    file_numbers = count()

    def write_feed_file(*rows, table=SNAPSHOTS_TABLE, folder="feed"):
        write_export(
            tmp_path / folder / f"{next(file_numbers)}.parquet", table, list(rows)
        )
        return Feed(str(tmp_path / folder), files_per_batch=1)

    return write_feed_file


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "table"), FINE_LAYOUT


@pytest.fixture
def models(spark, tmp_path):
    tables = {
        "performance_list": [snapshot()],
        "send_sample": [shipment(user_id="7")],
        "product_rules": PRODUCT_RULES,
    }
    return open_models(spark, write_exports(tmp_path / "lookups", **tables))


def inject_failure_after_commit(patch, path):
    """Fail the stream after a micro-batch is committed to the table at ``path``, but before Spark checkpoints it."""
    original_commit = Table.commit

    def commit_then_fail(table, *args):
        original_commit(table, *args)
        if table.path == path:
            raise OSError("stopped on purpose")

    patch.setattr(Table, "commit", commit_then_fail)


def test_ingest_processes_each_file_exactly_once_across_restart(
    spark, deliver, target, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_failure_after_commit(patch, target[0])
        jobs.ingest_snapshots(
            spark, deliver(snapshot(vv="1"), snapshot(vv="1")), *target
        )
    result_df = jobs.ingest_snapshots(
        spark, deliver(snapshot(vv="2", date_file_excel=None)), *target
    )
    assert collect_multiset(result_df, "vv") == {(1,): 2, (2,): 1}


def test_compacting_streaming_table_preserves_last_batch_id(spark, deliver, target):
    deliver(snapshot(vv="1"))
    jobs.ingest_snapshots(spark, deliver(snapshot(vv="2")), *target)
    table = Table(spark, target[0], target[1].by_day("date_file_excel"))
    table.replace(table.read())
    assert (len(table.current().parts), table.current().last_batch) == (1, 1)
    assert collect_multiset(
        jobs.ingest_snapshots(spark, deliver(snapshot(vv="3")), *target), "vv"
    ) == {(1,): 1, (2,): 1, (3,): 1}


def test_reexported_day_supersedes_late_rows_from_older_export(spark, deliver, target):
    def process_exports(first_rows, later_rows):
        exports = {
            1: (deliver(*first_rows, folder="first"), DayRange(date.min)),
            2: (deliver(*later_rows, folder="later"), DayRange(day("2025-03-12"))),
        }
        return collect_multiset(
            jobs.keep_latest_days(spark, exports, *target), "export_no", "vv"
        )

    assert process_exports(
        [snapshot(vv="1"), snapshot(vv="2", date_file_excel="2025-03-11")], []
    ) == {(1, 1): 1, (1, 2): 1}
    process_exports(
        [], [snapshot(vv="3"), snapshot(vv="4", date_file_excel="2025-03-11")]
    )
    assert process_exports([snapshot(vv="5")], [snapshot(vv="3")]) == {
        (1, 2): 1,
        (2, 3): 2,
    }


def test_handle_stops_resolving_when_shared_by_second_creator(spark, deliver, target):
    name_map_df = jobs.keep_name_map(spark, deliver(snapshot()), *target)
    assert collect_multiset(with_resolves_flag(name_map_df), "resolves") == {(True,): 1}
    feed = deliver(
        snapshot(creator_id="2"),
        snapshot(creator_name="LAN", date_file_excel="2025-01-01"),
    )
    assert collect_multiset(
        with_resolves_flag(jobs.keep_name_map(spark, feed, *target))
    ) == {
        ("1", "lan", "lan", day("2025-01-01"), day("2025-03-12"), False): 1,
        ("2", "lan", "lan", day("2025-03-12"), day("2025-03-12"), False): 1,
    }


def test_backdated_shipment_shortens_preceding_interval(models, deliver, target):
    rows = [
        shipment(ngay_duyet_mau="2025-01-01"),
        shipment(),
        shipment(ten_san_pham="?", ngay_duyet_mau="2025-01-02"),
    ]
    jobs.keep_intervals(models, deliver(*rows, table=SHIPMENTS_TABLE), *target)
    late_rows = [
        shipment(ngay_duyet_mau="2025-02-01"),
        shipment(ten_san_pham="!", ngay_duyet_mau="2025-02-02"),
    ]
    result_df = jobs.keep_intervals(
        models, deliver(*late_rows, table=SHIPMENTS_TABLE), *target
    )
    assert collect_multiset(result_df, "ngay_duyet_mau", "ngay_ket_thuc") == {
        (day("2025-01-01"), day("2025-01-31")): 1,
        (day("2025-02-01"), day("2025-03-04")): 1,
        (day("2025-03-05"), OPEN_END_DATE): 1,
        (day("2025-01-02"), day("2025-02-01")): 1,
        (day("2025-02-02"), OPEN_END_DATE): 1,
    }


def test_attributed_totals_do_not_double_count_replayed_batch(
    models, deliver, target, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_failure_after_commit(patch, target[0])
        jobs.keep_attributed_totals(models, deliver(snapshot(vv="1")), *target)
    result_df = jobs.keep_attributed_totals(
        models, deliver(snapshot(vv="10"), snapshot(time="2025-01-01")), *target
    )
    assert collect_multiset(result_df, "pic_user_id", "row_count", "so_view") == {
        (7, 2, 11): 1
    }


def test_video_mart_accumulates_totals_and_uses_late_arriving_earlier_air_date(
    models, deliver, target
):
    def process_row(row):
        return collect_multiset(
            jobs.keep_video_mart(models, deliver(row), *target),
            "time",
            "brand",
            "so_view",
        )

    assert process_row(snapshot(time="2025-03-01", vv="1")) == {}
    assert process_row(snapshot(brand="Z", vv="10")) == {
        (day("2025-03-10"), "Z", 11): 1
    }
    assert process_row(snapshot(time="2025-03-06", vv="100")) == {
        (day("2025-03-06"), None, 111): 1
    }


KEYED_STREAM_CASES = {
    "names": (
        lambda models, *args: jobs.keep_name_map(models.spark, *args),
        SNAPSHOTS_TABLE,
        snapshot,
        "creator_id",
    ),
    "videos": (jobs.keep_video_mart, SNAPSHOTS_TABLE, snapshot, "video_id"),
    "intervals": (jobs.keep_intervals, SHIPMENTS_TABLE, shipment, "koc_kol"),
}


@pytest.mark.parametrize(
    ("job", "source", "row", "key"), KEYED_STREAM_CASES.values(), ids=KEYED_STREAM_CASES
)
def test_batch_writes_only_affected_keys_exactly_once_across_restart(
    models, deliver, tmp_path, monkeypatch, job, source, row, key
):
    def run_job(keys):
        feed = deliver(*(row(**{key: f"k{number}"}) for number in keys), table=source)
        return job(models, feed, table.path, Layout(hash_folders=64))

    table = Table(models.spark, str(tmp_path / "table"))
    run_job(range(600))
    parts_before = set(table.current().parts)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_failure_after_commit(patch, table.path)
        run_job(range(550, 650))
    result_df, version = run_job([]), table.current()

    duplicate_count = 50 if source == SHIPMENTS_TABLE else 0
    assert len(parts_before) == 64 and parts_before < set(version.parts)
    assert (
        table.scan(list(set(version.parts) - parts_before), version.schema).count()
        == 100 + duplicate_count
    )
    assert result_df.count() == 650 + duplicate_count
    if "so_view" in result_df.columns:
        assert collect_multiset(result_df, "so_view") == {(1,): 600, (2,): 50}


def test_compaction_keeps_only_latest_interval_version_per_key(
    models, deliver, target, monkeypatch
):
    monkeypatch.setattr(incremental, "FOLDED_AT_ONCE", 2)
    deliver(shipment(), shipment(koc_kol="other"), table=SHIPMENTS_TABLE)
    result_df = jobs.keep_intervals(
        models,
        deliver(shipment(ngay_duyet_mau="2025-04-01"), table=SHIPMENTS_TABLE),
        *target,
    )
    assert collect_multiset(result_df, "ngay_ket_thuc") == {
        (day("2025-03-31"),): 1,
        (OPEN_END_DATE,): 2,
    }
    assert Table(models.spark, target[0]).read().count() == 3


def test_weekly_totals_deduplicate_rows_after_failure_between_commits(
    spark, deliver, target, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_failure_after_commit(patch, target[0])
        jobs.keep_weekly_totals(spark, deliver(snapshot(vv="1", co_ratio="0")), *target)
    feed = deliver(
        snapshot(vv="1.0", co_ratio="-0.0"), snapshot(vv="10"), snapshot(vv="10")
    )
    result_df = jobs.keep_weekly_totals(spark, feed, *target)
    assert collect_multiset(result_df, "week_start", "row_count", "so_view") == {
        (day("2025-03-10"), 2, 11): 1
    }
