"""Build the published tables, either in full or incrementally for recent days."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from sampletrail.functions.periods import DayRange
from sampletrail.models import identity, marts, staging
from sampletrail.operators import incremental
from sampletrail.plans.catalog import refresh_views
from sampletrail.plans.graph import Models
from sampletrail.plans.warehouse import Warehouse
from sampletrail.schemas import SNAPSHOT_KEY
from sampletrail.sources.table import Table


@dataclass(frozen=True)
class Scope:
    """The date range that a build recomputes. Without ``as_of``, it covers the full history.

    ``days`` is the lookback window for the name map and the wide mart. ``months``, one or more ``yyyy-MM``
    values, overrides which months of the aggregate mart are overwritten.
    """

    as_of: date | None = None
    days: int = 90
    months: str | Sequence[str] = ()
    full_refresh: bool = False

    def __post_init__(self) -> None:
        """Validate the window and months up front, so a run does not fail halfway through."""
        self.recent_days()
        self.aggregate_months()

    def recent_days(self) -> DayRange | None:
        """Return an open-ended range from the start of the lookback window, or ``None`` without ``as_of``."""
        return (
            DayRange(DayRange.trailing(self.as_of, self.days).first)
            if self.as_of
            else None
        )

    def aggregate_months(self) -> list[DayRange]:
        """Return the month ranges to recompute in the aggregate mart.

        Unless ``months`` is set, start from the previous month or the lookback window's first month,
        whichever is earlier.
        """
        if self.months:
            month_labels = (
                [self.months] if isinstance(self.months, str) else self.months
            )
            return [DayRange.month(label) for label in month_labels]
        if self.as_of is None:
            return []
        previous_month_end = self.as_of.replace(day=1) - timedelta(1)
        return [
            DayRange(min(previous_month_end, self.recent_days().first).replace(day=1))
        ]


def _write_name_map(table: Table, models: Models, scope: Scope) -> None:
    """Merge into the name map, even on a full refresh: once the source purges history, old handles exist only here."""
    days = scope.recent_days()
    snapshots = (
        models.snapshots_in(days) if days and table.exists() else models.snapshots
    )
    incremental.merge(table, identity.name_map(snapshots), identity.upsert_names)


def _write_wide_mart(table: Table, models: Models, scope: Scope) -> None:
    """Upsert the rows in the lookback window by video and day.

    Older rows and rows deleted at the source keep their attribution. Rows with a null video id never match,
    so every run that covers their day inserts them again. A full refresh clears these stale and duplicate rows.
    """
    days = scope.recent_days()
    if days and table.exists() and not scope.full_refresh:
        models.placed_wide_mart = None
        incremental.upsert_by_keys(
            table, models.widen(models.snapshots_in(days)), SNAPSHOT_KEY
        )
    else:
        table.replace(models.widen_all())


def _write_aggregate_mart(table: Table, models: Models, scope: Scope) -> None:
    months = scope.aggregate_months()
    if months and table.exists() and not scope.full_refresh:
        wide_df = models.wide_mart_in(*months)
        incremental.replace_partitions(
            table, marts.aggregate_mart(wide_df, models.buckets_in(*months))
        )
    else:
        table.replace(models.whole_aggregate())


def _write_video_mart(table: Table, models: Models, _: Scope) -> None:
    """Rebuild the video mart in full, because a video's totals depend on its entire history."""
    table.replace(marts.video_mart(models.wide_mart))


def _write_shipment_mart(table: Table, models: Models, _: Scope) -> None:
    table.replace(
        marts.shipment_mart(models.video_mart, models.intervals, models.timeline)
    )


def _write_creator_dimension(table: Table, models: Models, _: Scope) -> None:
    table.replace(identity.build_creator_dimension(models.name_map))


def _write_staff_dimension(table: Table, models: Models, _: Scope) -> None:
    table.replace(staging.build_staff_dimension(models.raw("staff_users")))


_BUILDERS: dict[str, Callable[[Table, Models, Scope], None]] = {
    "creator_name_map": _write_name_map,
    "mart_data": _write_wide_mart,
    "mart_data_agg": _write_aggregate_mart,
    "mart_new_video": _write_video_mart,
    "mart_send_sample": _write_shipment_mart,
    "dim_creator": _write_creator_dimension,
    "dim_pic": _write_staff_dimension,
}


def build(
    warehouse: Warehouse, name: str, models: Models, scope: Scope = Scope()
) -> Table:
    """Update one published table from its upstream models and return it."""
    table = warehouse.table(name)
    _BUILDERS[name](table, models, scope)
    refresh_views(warehouse, name)
    return table
