"""Incremental table writes. Each change is one commit and rewrites only the affected partitions."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col
from pyspark.sql.types import StructType

from sampletrail.functions.aggregates import summarize
from sampletrail.functions.digests import DIGEST_COLUMNS, with_digest
from sampletrail.functions.periods import DayRange
from sampletrail.operators.buckets import compute_bucket_count, bucketed
from sampletrail.operators.compare import differing_groups
from sampletrail.operators.materialize import (
    broadcast_if_small,
    is_broadcastable,
    materialize,
)
from sampletrail.sources.table import Partition, Table, TableVersion, get_day_slot_range

log = logging.getLogger(__name__)

# Compaction fan-in: this many appended writes of one level are compacted into one write of the next level.
FOLDED_AT_ONCE = 8


class SchemaMismatchError(ValueError):
    """Raised when a batch would drop a stored column or change its type."""


def evolve_schema(
    stored: StructType, batch: StructType, allow_missing: bool = False
) -> StructType:
    """Append the batch's new columns to the stored schema. Columns are matched by name and must keep their type."""
    missing_cols = [name for name in stored.names if name not in batch.names]
    if missing_cols and not allow_missing:
        raise SchemaMismatchError(f"the batch lacks the stored columns {missing_cols}")
    common_cols = [name for name in stored.names if name in batch.names]
    mismatched_cols = [
        name
        for name in common_cols
        if stored[name].simpleString() != batch[name].simpleString()
    ]
    if mismatched_cols:
        raise SchemaMismatchError(f"the batch changes the type of {mismatched_cols}")
    return StructType(
        [*stored, *(field for field in batch if field.name not in stored.names)]
    )


def anti_join_on_keys(
    df: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in the batch. Keys containing a null never match.

    If the batch keys are too large to broadcast, only the rows within their min/max bounds are shuffled.
    """
    batch_keys = materialize(
        batch.select(*keys)
        .filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
        .distinct()
    )
    if is_broadcastable(batch_keys):
        return df.join(broadcast(batch_keys), list(keys), "left_anti").select(
            *df.columns
        )

    bounds = batch_keys.selectExpr(
        *(f"{agg}({key}) AS _{agg}_{key}" for key in keys for agg in ("min", "max"))
    )
    with_bounds = df.crossJoin(broadcast(materialize(bounds)))
    range_filter = " AND ".join(
        f"{key} >= _min_{key} AND {key} <= _max_{key}" for key in keys
    )
    in_range_df, out_of_range_df = (
        with_bounds.filter(condition).select(*df.columns)
        for condition in (range_filter, f"({range_filter}) IS NOT TRUE")
    )
    if num_buckets := compute_bucket_count(in_range_df):
        cast_keys = batch_keys.select(
            *(col(key).cast(df.schema[key].dataType) for key in keys)
        )
        digests = (
            with_digest(cast_keys, keys).select(*DIGEST_COLUMNS).hint("shuffle_hash")
        )
        unmatched_df = bucketed(
            with_digest(in_range_df, keys), DIGEST_COLUMNS, num_buckets
        ).join(digests, list(DIGEST_COLUMNS), "left_anti")
    else:
        unmatched_df = in_range_df.join(batch_keys, list(keys), "left_anti")
    return out_of_range_df.unionByName(unmatched_df.select(*df.columns))


def append(table: Table, batch: DataFrame, batch_id: int | None = None) -> None:
    """Append rows to a table, creating it if it does not exist."""
    base = table.current()
    schema = evolve_schema(base.schema, batch.schema)
    _commit_partitions(table, base, schema, [], table.write(batch), batch_id)


def append_partial_aggregates(
    table: Table,
    batch: DataFrame,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    batch_id: int | None = None,
) -> None:
    """Append partial aggregates to a table whose logical content is ``aggregate_fn`` of its stored rows.

    ``aggregate_fn`` must give the same result whether or not the latest rows were already aggregated.
    Compaction is tiered: most batches write only their own rows, every 8th also compacts the previous 7,
    every 64th the previous 63, and so on. This keeps both write and read amplification logarithmic.
    """
    base = table.current()
    schema = evolve_schema(base.schema, batch.schema)
    compaction_level = next(
        level for level in count() if (base.number + 1) % FOLDED_AT_ONCE ** (level + 1)
    )
    writes_newest_first = list(
        dict.fromkeys(part.write for part in reversed(base.parts))
    )
    parts_to_compact = [
        part
        for part in base.parts
        if part.write in writes_newest_first[: compaction_level * (FOLDED_AT_ONCE - 1)]
    ]
    output_df = (
        aggregate_fn(table.scan(parts_to_compact, schema).unionByName(batch))
        if parts_to_compact
        else batch
    )
    _commit_partitions(
        table, base, schema, parts_to_compact, table.write(output_df), batch_id
    )


def split_at_range_boundaries(table: Table, ranges: Sequence[DayRange]) -> None:
    """Split the partitions that cross a boundary of any of the ranges. The table's data is unchanged."""
    base, slot_ranges = table.current(), [get_day_slot_range(days) for days in ranges]
    boundaries = {
        boundary for first, last in slot_ranges for boundary in (first, last + 1)
    }
    dated_parts = [part for part in base.parts if part.first is not None]
    parts_to_split = [
        part
        for part in dated_parts
        if not boundaries.isdisjoint(range(part.first + 1, part.last + 1))
    ]
    if parts_to_split:
        slot_ranges += [(part.first, part.last) for part in parts_to_split]
        _commit_partitions(
            table,
            base,
            base.schema,
            parts_to_split,
            table.write(table.scan(parts_to_split, base.schema), slot_ranges),
        )


def replace_days(
    table: Table, days: DayRange, new_parts: Sequence[Partition], schema: StructType
) -> None:
    """Replace all stored rows in ``days`` with ``new_parts``, clearing any days that have no new data."""
    split_at_range_boundaries(table, [days])
    base, (first, last) = table.current(), get_day_slot_range(days)
    replaced_parts = [part for part in base.parts if part.overlaps(first, last)]
    _commit_partitions(
        table,
        base,
        evolve_schema(base.schema, schema, allow_missing=True),
        replaced_parts,
        new_parts,
    )


def replace_partitions(table: Table, batch: DataFrame) -> None:
    """Overwrite every partition present in the batch. The table must have one partition value per directory."""
    base = table.current()
    schema = evolve_schema(base.schema, batch.schema)
    new_parts = table.write(batch)
    _commit_partitions(
        table, base, schema, _find_overlapping_partitions(base, new_parts), new_parts
    )


def replace_parts(table: Table, parts: Sequence[Partition], batch: DataFrame) -> None:
    """Replace the given partitions with the batch."""
    base = table.current()
    _commit_partitions(
        table, base, evolve_schema(base.schema, batch.schema), parts, table.write(batch)
    )


def replace_if_changed(table: Table, df: DataFrame) -> None:
    """Overwrite a table with ``df``, skipping the commit if the data is unchanged."""
    base = table.require()
    schema = evolve_schema(base.schema, df.schema)
    new_parts = table.write(df)
    if not differing_groups(
        table.scan(base.parts, schema), table.scan(new_parts, schema), []
    ).isEmpty():
        table.commit(base, schema, new_parts)


def upsert_by_keys(table: Table, batch: DataFrame, keys: Sequence[str]) -> None:
    """Delete the stored rows whose key is in the batch, then insert the whole batch. Duplicate keys are allowed.

    The keys must determine the table's partitioning.
    """
    base = table.current()
    schema = evolve_schema(base.schema, batch.schema)
    new_parts = table.write(batch)
    affected_parts = _find_overlapping_partitions(base, new_parts)
    if affected_parts:
        new_parts += table.write(
            anti_join_on_keys(
                table.scan(affected_parts, schema), table.scan(new_parts, schema), keys
            )
        )
    _commit_partitions(table, base, schema, affected_parts, new_parts)


def merge(
    table: Table,
    batch: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    batch_id: int | None = None,
) -> None:
    """Rewrite the partitions affected by the batch as ``merge_fn(existing rows, batch)``.

    Rows that ``merge_fn`` must process together need the same partition value. If the table does not exist,
    it is created from the batch.
    """
    base = table.current()
    schema = evolve_schema(base.schema, batch.schema)
    affected_parts = base.parts
    if len(affected_parts) > 1 and table.partitioning:
        batch = materialize(batch)
        affected_parts = find_affected_partitions(table, base.parts, batch)
    merged_df = (
        merge_fn(table.scan(affected_parts, schema), batch) if affected_parts else batch
    )
    _commit_partitions(
        table, base, schema, affected_parts, table.write(merged_df), batch_id
    )


def append_latest_revision(
    table: Table,
    batch: DataFrame,
    day: str,
    revision_col: str,
    batch_id: int | None = None,
) -> None:
    """Append rows to a table partitioned by ``day``, keeping only each day's highest ``revision_col``."""
    base = table.current()
    schema = evolve_schema(base.schema, batch.schema)
    new_parts = table.write(batch)
    candidate_parts = [*_find_overlapping_partitions(base, new_parts), *new_parts]
    revision_aggs = {
        revision_col: f"max({revision_col})",
        "_lowest": f"min({revision_col})",
    }
    latest_revisions = materialize(
        summarize(table.scan(candidate_parts, schema), [day], **revision_aggs)
    )
    parts_to_rewrite = find_affected_partitions(
        table, candidate_parts, latest_revisions.filter(f"_lowest < {revision_col}")
    )
    if parts_to_rewrite:
        latest_df = table.scan(parts_to_rewrite, schema).join(
            broadcast_if_small(latest_revisions), [day, revision_col], "left_semi"
        )
        new_parts += table.write(latest_df)
    _commit_partitions(table, base, schema, parts_to_rewrite, new_parts, batch_id)


def find_affected_partitions(
    table: Table, parts: Sequence[Partition], df: DataFrame
) -> list[Partition]:
    """Return the partitions that cover the partition values (slots) in ``df``.

    Slots are days or hash buckets, so there are few enough to collect to the driver.
    """
    slots = [
        slot for (slot,) in df.selectExpr(table.partitioning.slot).distinct().collect()
    ]
    return [part for part in parts if any(part.overlaps(slot, slot) for slot in slots)]


def _find_overlapping_partitions(
    base: TableVersion, new_parts: Sequence[Partition]
) -> list[Partition]:
    return [
        part
        for part in base.parts
        if any(part.overlaps(new_part.first, new_part.last) for new_part in new_parts)
    ]


def _commit_partitions(
    table: Table,
    base: TableVersion,
    schema: StructType,
    removed: Sequence[Partition],
    added: Sequence[Partition],
    batch_id: int | None = None,
) -> None:
    removed_set = set(removed)
    table.commit(
        base,
        schema,
        [part for part in (*base.parts, *added) if part not in removed_set],
        batch_id,
    )
    if base.number and len(schema) > len(base.schema):
        log.info(
            "%s gained the columns %s", table.path, schema.names[len(base.schema) :]
        )
