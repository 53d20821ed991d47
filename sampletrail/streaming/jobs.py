"""Streaming jobs. Each incrementally updates the table at ``path`` from a feed and returns its rows.

Results do not depend on arrival order or micro-batch boundaries. The first batch creates the table, so a
feed that has never received a file is an error. Keyed tables store partial aggregates, so read them by
calling the job, which does no other work when there are no new files.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from sampletrail.functions.aggregates import summarize, sum_measures
from sampletrail.functions.periods import DayRange
from sampletrail.models import identity, marts
from sampletrail.models.shipments import CHAIN_KEY, build_validity_intervals
from sampletrail.models.staging import stage_snapshots
from sampletrail.operators import incremental
from sampletrail.operators.joins import join_lookup
from sampletrail.operators.materialize import broadcast_if_small, materialize
from sampletrail.operators.unions import union_all
from sampletrail.plans.graph import Models
from sampletrail.plans.warehouse import Layout
from sampletrail.schemas import (
    SHIPMENTS_TABLE,
    SNAPSHOT_DATE_COLUMN,
    SNAPSHOT_TYPES,
    SNAPSHOTS_TABLE,
)
from sampletrail.sources.table import Table
from sampletrail.streaming.feeds import Feed, process_available_batches

# The columns needed for attribution and totals. Select them up front: foreachBatch computes every column of its stream.
_ATTRIBUTION_INPUT_COLUMNS = (
    "creator_id",
    "video_id",
    "time",
    "product_name",
    "brand",
    SNAPSHOT_DATE_COLUMN,
    *marts.HEADLINE_MEASURES.values(),
)


def ingest_snapshots(
    spark: SparkSession, feed: Feed, path: str, layout: Layout = Layout()
) -> DataFrame:
    """Cast incoming snapshots to their column types and append each row exactly once."""
    table = Table(spark, path, layout.by_day(SNAPSHOT_DATE_COLUMN))
    process_available_batches(
        table,
        _read_snapshot_stream(spark, feed),
        lambda batch_df, batch_id: incremental.append(table, batch_df, batch_id),
    )
    return table.read()


def keep_latest_days(
    spark: SparkSession,
    exports: Mapping[int, tuple[Feed, DayRange]],
    path: str,
    layout: Layout = Layout(),
) -> DataFrame:
    """Keep each day's typed snapshots from the highest-numbered export that contains that day.

    ``exports`` maps each export number to its feed and the date range it fully covers. Rows outside that
    range are ignored.
    """
    streams = [
        _read_snapshot_stream(spark, feed)
        .filter(day_range.holds(SNAPSHOT_DATE_COLUMN))
        .selectExpr("*", f"{export_no} AS export_no")
        for export_no, (feed, day_range) in exports.items()
    ]
    table = Table(spark, path, layout.by_day(SNAPSHOT_DATE_COLUMN))
    process_available_batches(
        table,
        union_all(streams),
        lambda batch_df, batch_id: incremental.append_latest_revision(
            table, batch_df, SNAPSHOT_DATE_COLUMN, "export_no", batch_id
        ),
    )
    return table.read()


def keep_name_map(
    spark: SparkSession, feed: Feed, path: str, layout: Layout = Layout()
) -> DataFrame:
    """Merge creator handles from incoming snapshots into the name map."""
    table = Table(spark, path, layout.by_hash(identity.NAME_MAP_KEY))
    handles_df = _read_snapshot_stream(spark, feed).select(
        "creator_id", "creator_name", SNAPSHOT_DATE_COLUMN
    )
    return _aggregate_incrementally(
        table, handles_df, identity.name_map, identity.fold_names
    )


def keep_intervals(
    models: Models, feed: Feed, path: str, layout: Layout = Layout()
) -> DataFrame:
    """Update validity intervals from incoming shipments. A backdated shipment shortens the preceding interval.

    Each batch appends a new version (``edition``) of only the chains it affects. A chain is the sequence of
    shipments that share a ``CHAIN_KEY``.
    """
    table = Table(models.spark, path, layout.by_hash(CHAIN_KEY))
    models.pinned("resolved_names")
    chain_key_expr = f"struct({', '.join(CHAIN_KEY)}) AS _chain"

    def filter_latest_versions(df: DataFrame) -> DataFrame:
        """Return the latest version of each chain. Rows stored without an ``edition`` count as the oldest."""
        if "edition" not in df.columns:
            return df
        keyed_df = df.fillna(-1, ["edition"]).selectExpr("*", chain_key_expr)
        latest_df = summarize(keyed_df, ["_chain"], edition="max(edition)")
        return join_lookup(
            keyed_df, latest_df, ["_chain", "edition"], "left_semi"
        ).select(*df.columns)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        shipments_df = materialize(models.describe(models.stage(batch_df)))
        version = table.current()
        if version.parts:
            candidates_df = table.scan(
                incremental.find_affected_partitions(
                    table, version.parts, shipments_df
                ),
                version.schema,
            )
            affected_keys_df = shipments_df.selectExpr(
                *(f"{key} AS part{i}" for i, key in enumerate(CHAIN_KEY))
            ).distinct()
            affected_keys_df = broadcast_if_small(
                materialize(affected_keys_df)
            ).selectExpr("struct(*) AS _chain")
            existing_df = (
                candidates_df.selectExpr("*", chain_key_expr)
                .join(affected_keys_df, "_chain", "left_semi")
                .drop("_chain")
            )
            shipments_df = shipments_df.unionByName(
                filter_latest_versions(existing_df).select(*shipments_df.columns)
            )
        intervals_df = build_validity_intervals(shipments_df).selectExpr(
            "*", f"{batch_id}L AS edition"
        )
        incremental.append_partial_aggregates(
            table, intervals_df, filter_latest_versions, batch_id
        )

    process_available_batches(
        table, feed.read(models.spark, SHIPMENTS_TABLE), process_batch
    )
    return filter_latest_versions(table.read()).drop("edition")


def keep_attributed_totals(
    models: Models, feed: Feed, path: str, layout: Layout = Layout()
) -> DataFrame:
    """Attribute incoming snapshots and add those of sampled videos to daily totals per staff member and campaign."""
    group_keys = [SNAPSHOT_DATE_COLUMN, "pic_user_id", "campaign_id"]
    return _aggregate_incrementally(
        Table(models.spark, path, layout.by_hash([SNAPSHOT_DATE_COLUMN])),
        _read_snapshot_stream(models.spark, feed).select(*_ATTRIBUTION_INPUT_COLUMNS),
        lambda batch_df: _compute_totals(
            models.widen(batch_df).filter("duration_date = 1"), group_keys
        ),
        lambda partials_df: _merge_partial_totals(partials_df, group_keys),
    )


def keep_video_mart(
    models: Models, feed: Feed, path: str, layout: Layout = Layout()
) -> DataFrame:
    """Merge incoming snapshots into the video mart.

    The table also stores videos that have not qualified yet, because their totals count once they do.
    """
    states_df = _aggregate_incrementally(
        Table(models.spark, path, layout.by_hash(["video_id"])),
        _read_snapshot_stream(models.spark, feed)
        .filter("video_id IS NOT NULL")
        .select(*_ATTRIBUTION_INPUT_COLUMNS),
        lambda batch_df: marts.build_video_states(models.widen(batch_df)),
        marts.fold_video_states,
    )
    return marts.filter_sampled_videos(states_df)


def keep_weekly_totals(
    spark: SparkSession, feed: Feed, path: str, layout: Layout = Layout()
) -> DataFrame:
    """Deduplicate incoming snapshots and add them to weekly totals per brand.

    Digests of counted rows are partitioned by snapshot date, so a batch is only compared against its own dates.
    Totals are committed before digests, so a batch that fails in between finds the same new rows on retry.
    """
    totals_table = Table(spark, path)
    digest_table = Table(spark, f"{path}/seen", layout.by_day(SNAPSHOT_DATE_COLUMN))
    group_keys = ["week_start", "brand"]
    dedup_keys = [SNAPSHOT_DATE_COLUMN, "digest"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = materialize(batch_df.distinct())
        version = digest_table.current()
        if version.parts:
            seen_df = digest_table.scan(
                incremental.find_affected_partitions(
                    digest_table, version.parts, new_df
                ),
                version.schema,
            )
            new_df = materialize(new_df.join(seen_df, dedup_keys, "left_anti"))
        if batch_id > totals_table.current().last_batch:
            with_week_df = new_df.selectExpr(
                "*", f"trunc({SNAPSHOT_DATE_COLUMN}, 'week') AS week_start"
            )
            incremental.merge(
                totals_table,
                _compute_totals(with_week_df, group_keys),
                lambda *dfs: _merge_partial_totals(union_all(dfs), group_keys),
                batch_id,
            )
        incremental.append(digest_table, new_df.select(*dedup_keys), batch_id)

    # Adding 0 normalizes -0.0 to 0.0; the two compare equal but serialize differently.
    fields = [
        f"{name} + 0 AS {name}" if data_type == "double" else name
        for name, data_type in SNAPSHOT_TYPES.items()
    ]
    digest_expr = f"unhex(sha2(to_json(struct({', '.join(fields)})), 256)) AS digest"
    stream_df = _read_snapshot_stream(spark, feed).filter(
        f"{SNAPSHOT_DATE_COLUMN} IS NOT NULL"
    )
    process_available_batches(
        digest_table,
        stream_df.selectExpr(
            SNAPSHOT_DATE_COLUMN,
            digest_expr,
            "brand",
            *marts.HEADLINE_MEASURES.values(),
        ),
        process_batch,
    )
    return totals_table.read()


def _read_snapshot_stream(spark: SparkSession, feed: Feed) -> DataFrame:
    return stage_snapshots(feed.read(spark, SNAPSHOTS_TABLE))


def _compute_totals(df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    return summarize(
        df, group_keys, row_count="count(*)", **sum_measures(**marts.HEADLINE_MEASURES)
    )


def _merge_partial_totals(
    partials_df: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    return summarize(
        partials_df, group_keys, **sum_measures("row_count", *marts.HEADLINE_MEASURES)
    )


def _aggregate_incrementally(
    table: Table,
    stream_df: DataFrame,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    merge_partials: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Append one partial aggregate per key for each batch, and return the partials merged to one row per key."""
    process_available_batches(
        table,
        stream_df,
        lambda batch_df, batch_id: incremental.append_partial_aggregates(
            table, aggregate_batch(batch_df), merge_partials, batch_id
        ),
    )
    return merge_partials(table.read())
