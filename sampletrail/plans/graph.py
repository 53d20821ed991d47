"""Model dependency graph. Each model is built lazily on first access and then cached."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime
from functools import cached_property, partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from sampletrail.functions.digests import DIGEST_COLUMNS, with_digest
from sampletrail.functions.periods import DayRange
from sampletrail.models import attribution, identity, marts, products, staging
from sampletrail.models.options import Options
from sampletrail.models.shipments import (
    CHAIN_KEY,
    build_validity_intervals,
    enrich_shipments,
)
from sampletrail.operators.as_of import AsOfIndex
from sampletrail.operators.buckets import compute_bucket_count, bucketed
from sampletrail.operators.classify import KeywordRule
from sampletrail.operators.intervals import HOT_KEY_THRESHOLD, has_hot_key
from sampletrail.operators.materialize import (
    is_broadcastable,
    materialize,
    materialize_to_parquet,
)
from sampletrail.operators.unions import union_all
from sampletrail.plans.warehouse import Warehouse
from sampletrail.schemas import SHIPMENTS_TABLE, SNAPSHOT_DATE_COLUMN, SNAPSHOTS_TABLE
from sampletrail.session import new_scratch_path, run_concurrently
from sampletrail.sources.systems import ExportFolder, Source

# The columns that determine a snapshot's product and sample. They rarely vary across a video's snapshots.
_LISTING = ("video_id", "creator_id", "time", "product_name")


class Models:
    """Lazily build models from raw tables. A keyword argument overrides the model of the same name.

    Lookups are materialized and their size measured on first use. Snapshot-level DataFrames stay lazy, so
    consumers read and cast only the columns they need.

    ``placed_wide_mart`` is None until the full set of snapshots has been bucketed. It then holds the wide mart
    with its ``PLACE`` bucketing column.
    """

    def __init__(
        self,
        tables: ExportFolder | Warehouse,
        options: Options = Options(),
        **overrides: Any,
    ) -> None:
        self.tables = tables
        self.spark = tables.spark
        self.raw = tables.raw
        self.options = options
        self.placed_wide_mart: DataFrame | None = None
        self._supplied = set(overrides)
        for name, model in overrides.items():
            if not isinstance(getattr(type(self), name, None), cached_property):
                raise ValueError(f"there is no model {name!r}")
            setattr(self, name, model)

    def together(self, *names: str) -> list[Any]:
        """Build independent models concurrently."""
        return run_concurrently(
            self.spark, *(partial(getattr, self, name) for name in names)
        )

    def pinned(self, name: str, *columns: str) -> DataFrame:
        """Materialize a model, or a subset of its columns, to avoid recomputing it on repeated reads."""
        if columns:
            return materialize(getattr(self, name).select(*columns))
        setattr(self, name, materialize(getattr(self, name)))
        return getattr(self, name)

    def pin_rolled_up_columns(self) -> None:
        """Replace the wide mart with a materialized copy of only the columns that downstream marts read."""
        self.wide_mart = self.pinned("wide_mart", *marts.ROLLED_UP)

    def with_shipment_log(self, shipment_log: DataFrame) -> Models:
        """Return a model graph for a different raw shipment log, reusing the lookups that do not depend on it."""
        resolved_names_df, (rules, notes_df) = run_concurrently(
            self.spark,
            partial(self.pinned, "resolved_names"),
            partial(self.together, "rules", "video_notes"),
        )
        shared_models = {
            "rules": rules,
            "resolved_names": resolved_names_df,
            "video_notes": notes_df,
        }
        return Models(
            self.tables,
            self.options,
            shipments=self.stage(shipment_log),
            **shared_models,
        )

    def later_export(self) -> Source:
        """Return the current source data, for a directory that holds a later export alongside the initial one."""
        return self.tables.refreshed(SNAPSHOTS_TABLE, SHIPMENTS_TABLE)

    def output_folder(self, label: str) -> str:
        """Return a new path for job output. Exports are read-only, so the path is in the scratch directory."""
        return new_scratch_path(self.spark, label)

    @cached_property
    def snapshots(self) -> DataFrame:
        """Staged snapshots with typed columns."""
        return staging.stage_snapshots(self.raw(SNAPSHOTS_TABLE), self.options)

    def snapshots_in(self, days: DayRange) -> DataFrame:
        """Return staged snapshots for a date range, reading only the matching partitions or row groups."""
        if "snapshots" in self._supplied:
            return self.snapshots.filter(days.holds(SNAPSHOT_DATE_COLUMN))
        return staging.stage_snapshots(self.raw(SNAPSHOTS_TABLE, days), self.options)

    @cached_property
    def shipments(self) -> DataFrame:
        """Staged shipments with typed columns. These still contain PII."""
        return self.stage(self.raw(SHIPMENTS_TABLE))

    def stage(self, shipment_log: DataFrame) -> DataFrame:
        """Stage the given raw shipment log."""
        return staging.stage_shipments(
            shipment_log, self.raw("pic_user_map"), self.options
        )

    @cached_property
    def rules(self) -> list[KeywordRule]:
        """Keyword rules for product classification."""
        return products.product_rules(self.raw("product_rules"))

    @cached_property
    def video_notes(self) -> DataFrame:
        """Manually maintained product and agency annotations for videos."""
        return products.video_notes(
            self.raw("product_name_map"), self.raw("videos_id_agency")
        )

    @cached_property
    def name_map(self) -> DataFrame:
        """Mapping of creators to all their known handles."""
        return identity.name_map(self.snapshots)

    @cached_property
    def resolved_names(self) -> DataFrame:
        """Handles that resolve to a single creator."""
        return identity.resolved_names(self.name_map)

    @cached_property
    def intervals(self) -> DataFrame:
        """Shipments with their creator, product and validity interval."""
        enriched_df = self.describe(self.shipments)
        is_skewed = False
        if self.shipments.count() > HOT_KEY_THRESHOLD:
            enriched_df = materialize_to_parquet(enriched_df)
            is_skewed = has_hot_key(enriched_df, CHAIN_KEY)
        return materialize(build_validity_intervals(enriched_df, hot=is_skewed))

    def describe(self, shipments: DataFrame) -> DataFrame:
        """Enrich staged shipments with creator, product and staff name."""
        return enrich_shipments(
            shipments,
            self.resolved_names,
            self.raw("pic_team"),
            self.rules,
            self.options,
        )

    @cached_property
    def timeline(self) -> AsOfIndex:
        """As-of index of the valid sample per creator, product and date."""
        return attribution.build_sample_timeline(self.intervals)

    @cached_property
    def tagged_snapshots(self) -> DataFrame:
        """Snapshots tagged with their product."""
        return self.tag(self.snapshots)

    def tag(self, snapshots: DataFrame) -> DataFrame:
        """Tag the given staged snapshots with their product."""
        return products.tag_products(snapshots, self.rules, self.video_notes)

    def widen(self, snapshots: DataFrame) -> DataFrame:
        """Transform staged snapshots into wide mart rows.

        Each lookup that is too large to broadcast would shuffle the full rows. In that case, large inputs are
        bucketed once, and only their distinct ``_LISTING`` values are joined to the lookups and then joined back.
        """
        return self._widen(snapshots).drop(marts.PLACE)

    def widen_all(self) -> DataFrame:
        """Apply ``widen`` to all snapshots, retaining any bucketed result for downstream marts."""
        wide_df = self._widen(self.snapshots)
        if marts.PLACE in wide_df.columns and not self._supplied & {
            "wide_mart",
            "tagged_snapshots",
        }:
            self.placed_wide_mart = wide_df
        return wide_df.drop(marts.PLACE)

    def _widen(self, snapshots: DataFrame) -> DataFrame:
        _, notes_df, timeline = self.together("rules", "video_notes", "timeline")
        skip_bucketing = snapshots.isStreaming or (
            timeline.is_broadcast and is_broadcastable(notes_df)
        )
        if skip_bucketing or not (num_buckets := compute_bucket_count(snapshots)):
            return marts.wide_mart(self.tag(snapshots), timeline)

        bucket_col = marts.PLACE
        bucketed_df = bucketed(
            snapshots.withColumn(bucket_col, expr(marts.PLACE_OF_ROW)),
            [bucket_col],
            num_buckets,
        )
        listings_df = (
            bucketed_df.select(bucket_col, *_LISTING)
            .distinct()
            .selectExpr("*", f"date(NULL) AS {SNAPSHOT_DATE_COLUMN}")
        )
        lookup_df = marts.wide_mart(
            self.tag(with_digest(listings_df, _LISTING)), timeline
        ).drop(*_LISTING, SNAPSHOT_DATE_COLUMN)
        key_aliases = {name: f"_found{name}" for name in (bucket_col, *DIGEST_COLUMNS)}
        lookup_df = bucketed(
            lookup_df.withColumnsRenamed(key_aliases),
            [key_aliases[bucket_col]],
            num_buckets,
        ).hint("shuffle_hash")
        # Compare digests with XOR: "=" would make them join keys, and Spark would shuffle both sides on them.
        digest_diff_expr = " | ".join(
            f"({column} ^ {key_aliases[column]})" for column in DIGEST_COLUMNS
        )
        join_condition = expr(
            f"{bucket_col} = {key_aliases[bucket_col]} AND ({digest_diff_expr}) = 0"
        )
        wide_df = with_digest(bucketed_df, _LISTING).join(
            lookup_df, join_condition, "left"
        )
        return wide_df.withColumn("range_date", expr(marts.age_bucket())).drop(
            *DIGEST_COLUMNS, *key_aliases.values()
        )

    @cached_property
    def wide_mart(self) -> DataFrame:
        """All snapshots with their product and attributed sample."""
        return marts.wide_mart(*self.together("tagged_snapshots", "timeline"))

    @cached_property
    def whole_wide_mart(self) -> DataFrame:
        """The same rows as ``wide_mart``, optimized for consumers that read most columns."""
        if self._supplied & {"wide_mart", "tagged_snapshots"}:
            return self.wide_mart
        return self.widen_all()

    @cached_property
    def buckets(self) -> int:
        """Bucket count for a snapshot-level table."""
        return compute_bucket_count(
            self.wide_mart if "wide_mart" in self._supplied else self.snapshots
        )

    def buckets_in(self, *days: DayRange) -> int:
        """Return the bucket count for the wide mart rows in the given date ranges."""
        return compute_bucket_count(
            union_all(self.snapshots_in(window) for window in dict.fromkeys(days))
        )

    def whole_aggregate(self) -> DataFrame:
        """Aggregate the full wide mart, reusing its existing bucketing if available."""
        wide_df = self.placed_wide_mart or self.whole_wide_mart
        # Accessing whole_wide_mart may have set placed_wide_mart as a side effect.
        if self.placed_wide_mart is None:
            return marts.aggregate_mart(wide_df, self.buckets)
        return marts.aggregate_mart(self.placed_wide_mart)

    def wide_mart_in(self, *days: DayRange) -> DataFrame:
        """Return wide mart rows for non-overlapping date ranges, using only the snapshots in those ranges.

        Snapshots that are already bucketed are reused to avoid copying and attributing them again.
        """
        if self.placed_wide_mart is not None:
            return self.placed_wide_mart.filter(_snapshot_date_predicate(days)).drop(
                marts.PLACE
            )
        return self.widen(
            union_all(self.snapshots_in(window) for window in dict.fromkeys(days))
        )

    @cached_property
    def aggregate_mart(self) -> DataFrame:
        """Measures summed by video, month, week and attribution."""
        return marts.aggregate_mart(self.wide_mart)

    @cached_property
    def reporting_rows(self) -> DataFrame:
        """The cheapest available DataFrame that yields the same sums and distinct counts as the aggregate mart."""
        return marts.reporting_rows(self.wide_mart)

    @cached_property
    def video_mart(self) -> DataFrame:
        """Videos attributed to a sample, with their totals."""
        return marts.video_mart(self.wide_mart)

    @cached_property
    def shipment_mart(self) -> DataFrame:
        """Shipments with their video counts."""
        return marts.shipment_mart(self.video_mart, self.intervals, self.timeline)

    @cached_property
    def creators(self) -> DataFrame:
        """The creator dimension."""
        return identity.build_creator_dimension(self.name_map)

    @cached_property
    def staff(self) -> DataFrame:
        """The staff dimension."""
        return staging.build_staff_dimension(self.raw("staff_users"))


def _stored(table: str) -> cached_property:
    return cached_property(lambda models: models.warehouse.table(table).read())


class StoredModels(Models):
    """Warehouse-backed models. Published tables are read from storage; the rest are built from the raw layer."""

    def __init__(self, warehouse: Warehouse, options: Options = Options()) -> None:
        super().__init__(warehouse, options)
        self.warehouse = warehouse

    name_map = _stored("creator_name_map")
    wide_mart = _stored("mart_data")
    whole_wide_mart = _stored("mart_data")
    aggregate_mart = _stored("mart_data_agg")
    reporting_rows = _stored("mart_data_agg")
    video_mart = _stored("mart_new_video")
    shipment_mart = _stored("mart_send_sample")
    creators = _stored("dim_creator")
    staff = _stored("dim_pic")

    @cached_property
    def buckets(self) -> int:
        """Bucket count based on the stored mart, which may hold history missing from the raw layer."""
        return compute_bucket_count(self.wide_mart)

    def buckets_in(self, *days: DayRange) -> int:
        """Return the bucket count for the stored wide mart rows in the given date ranges."""
        return compute_bucket_count(self.wide_mart_in(*days))

    def pinned(self, name: str, *columns: str) -> DataFrame:
        """Materialize a derived model. Stored tables are already materialized and are read directly."""
        if name in vars(StoredModels):
            return getattr(self, name).select(*columns or ["*"])
        return super().pinned(name, *columns)

    def pin_rolled_up_columns(self) -> None:
        """Do nothing: every mart is stored, so none is derived from the wide mart."""

    def later_export(self) -> Source:
        """Raise ``ValueError``: a warehouse holds only loaded data and has no later export."""
        raise ValueError("name the source that the warehouse is to be compared with")

    def output_folder(self, label: str) -> str:
        """Return a new path under ``<warehouse>/outputs`` for job output."""
        return f"{self.warehouse.root}/outputs/{label}-{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"

    def wide_mart_in(self, *days: DayRange | None) -> DataFrame:
        """Read wide mart rows for the given date ranges with partition pruning. None selects null dates."""
        return (
            self.warehouse.table("mart_data")
            .read(*days)
            .filter(_snapshot_date_predicate(days))
        )


def open_models(spark: SparkSession, data_dir: str, strict: bool = False) -> Models:
    """Return the models for a directory that holds either a built warehouse or source exports."""
    warehouse = Warehouse(spark, data_dir)
    if warehouse.exists():
        return StoredModels(warehouse, replace(warehouse.options(), strict=strict))
    return Models(ExportFolder(spark, data_dir), Options(strict))


def _snapshot_date_predicate(days: tuple[DayRange | None, ...]) -> str:
    return " OR ".join(
        (
            window.holds(SNAPSHOT_DATE_COLUMN)
            if window
            else f"{SNAPSHOT_DATE_COLUMN} IS NULL"
        )
        for window in days
    )
