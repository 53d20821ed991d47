"""Storage locations and partitioning of the warehouse tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from sampletrail.functions.parsing import read_date
from sampletrail.functions.periods import DayRange
from sampletrail.models.identity import NAME_MAP_KEY
from sampletrail.models.options import Options
from sampletrail.schemas import (
    RAW_COLUMNS,
    REPORT_COLUMN_NAMES_BY_TABLE,
    SNAPSHOT_DATE_COLUMN,
    SNAPSHOTS_TABLE,
)
from sampletrail.session import apply_tuning_config
from sampletrail.sources.files import HadoopDirectory
from sampletrail.sources.table import Partitioning, Table

# Published tables in dependency order.
PUBLISHED_TABLES = (
    "creator_name_map",
    "mart_data",
    "mart_data_agg",
    "mart_new_video",
    "mart_send_sample",
    "dim_creator",
    "dim_pic",
)

_GIB = 1024**3
_NUM_HASH_BUCKETS = 4096


@dataclass(frozen=True)
class Layout:
    """Partition granularity of the warehouse tables. It may change between runs."""

    days_per_folder: int = 1
    hash_folders: int = 64
    gather: bool = True

    @classmethod
    def for_size(cls, source_bytes: int) -> Layout:
        """Use daily partitions once a day fills a Parquet file; otherwise use monthly ones without a shuffle."""
        if source_bytes < 32 * _GIB:
            return cls(days_per_folder=31, hash_folders=1, gather=False)
        return cls(hash_folders=min(source_bytes // (8 * _GIB), _NUM_HASH_BUCKETS))

    def by_day(self, date_expr: str) -> Partitioning:
        """Partition by a date expression."""
        return Partitioning(
            f"unix_date({date_expr})", self.days_per_folder, self.gather, days=True
        )

    def by_month(self, month_expr: str) -> Partitioning:
        """Partition by a ``yyyy-MM`` expression, always with one partition per month."""
        return Partitioning(f"unix_date(date({month_expr} || '-01'))", 1, self.gather)

    def by_hash(self, keys: Sequence[str]) -> Partitioning:
        """Partition by the hash of key expressions."""
        bucket_expr = f"pmod(xxhash64({', '.join(keys)}), {_NUM_HASH_BUCKETS})"
        return Partitioning(
            bucket_expr, max(_NUM_HASH_BUCKETS // self.hash_folders, 1), self.gather
        )


class Warehouse:
    """The raw layer under ``<root>/raw`` and the published tables under ``<root>/marts``."""

    def __init__(
        self, spark: SparkSession, root: str, layout: Layout = Layout()
    ) -> None:
        self.spark = apply_tuning_config(spark)
        self.root = str(root).rstrip("/")
        self.layout = layout
        self._partitionings = {
            SNAPSHOTS_TABLE: layout.by_day(read_date(SNAPSHOT_DATE_COLUMN)),
            "creator_name_map": layout.by_hash(NAME_MAP_KEY),
            "mart_data": layout.by_day(SNAPSHOT_DATE_COLUMN),
            "mart_data_agg": layout.by_month("thang"),
        }

    def exists(self) -> bool:
        """Return whether the wide mart has ever been built in this warehouse."""
        return HadoopDirectory(self.spark, self.root).exists("marts/mart_data/versions")

    def options(self) -> Options:
        """Return the latest build's options, so models computed on read are consistent with stored tables."""
        options_dir = HadoopDirectory(self.spark, f"{self.root}/options")
        latest_file = options_dir.last_name("*.json")
        return (
            Options(**options_dir.read_json(latest_file)) if latest_file else Options()
        )

    def remember(self, options: Options) -> None:
        """Persist a build's options, except ``strict``, which applies only to the current run."""
        persistent_options = replace(options, strict=False)
        if persistent_options != self.options():
            filename = f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}.json"
            HadoopDirectory(self.spark, f"{self.root}/options").create_json(
                filename, asdict(persistent_options)
            )

    def table(self, name: str) -> Table:
        """Return a raw or published table, which may not exist yet."""
        if name not in RAW_COLUMNS and name not in PUBLISHED_TABLES:
            raise ValueError(f"the warehouse has no table {name!r}")
        layer = "marts" if name in PUBLISHED_TABLES else "raw"
        return Table(
            self.spark, f"{self.root}/{layer}/{name}", self._partitionings.get(name)
        )

    def raw(self, table: str, days: DayRange | None = None) -> DataFrame:
        """Read a raw table. Snapshots can optionally be filtered to a date range."""
        if days is None:
            return self.table(table).read()
        return (
            self.table(table).read(days).filter(days.holds_text(SNAPSHOT_DATE_COLUMN))
        )

    def unused_folders(self) -> list[str]:
        """List the directories not referenced by any current table version. The library never deletes data."""
        return [
            folder
            for name in (*RAW_COLUMNS, *PUBLISHED_TABLES)
            for folder in self.table(name).unused_folders()
        ]

    def register_views(self, report_names: bool = False) -> None:
        """Register each published table's current version as a temp view, optionally with report column names."""
        for name in PUBLISHED_TABLES:
            column_mapping = (
                REPORT_COLUMN_NAMES_BY_TABLE.get(name, {}) if report_names else {}
            )
            self.table(name).read().withColumnsRenamed(
                column_mapping
            ).createOrReplaceTempView(name)
