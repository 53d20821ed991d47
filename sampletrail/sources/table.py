"""Versioned Parquet tables with atomic commits.

Spark's overwrite modes delete before they write and cannot empty a partition, so a failed job would leave
a corrupt table. Here every write goes to new directories under ``data/``, and a numbered manifest under
``versions/`` then lists the directories that make up the table. Until that manifest exists, readers see the
previous version. A table supports one writer at a time.
"""

from __future__ import annotations

import uuid
from calendar import monthrange
from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sampletrail.functions.periods import DayRange
from sampletrail.sources.files import HadoopDirectory

# Dictionary encoding stores a repeated string once per row group, until the column's dictionary is full. The default
# of 1 MiB holds roughly ten thousand titles, so storage per row would grow as a table gains videos.
PARQUET_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.dictionary.page.size": 8 * 1024**2,
}

# A partition of a small table may be a single file. Small row groups still allow parallel reads. They must span
# several days for videos to repeat, and Parquet drops a dictionary that saves no space within the first page.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.row.count.limit": 500_000,
    "parquet.block.size": 32 * 1024**2,
    "parquet.page.row.count.limit": 50_000,
    "parquet.page.size": 2 * 1024**2,
}
_EPOCH = date(1970, 1, 1)


class Partitioning(NamedTuple):
    """Range partitioning on the integer expression ``slot``, with up to ``width`` consecutive slots per partition.

    With ``gather``, rows are rebalanced by partition before writing, so that not every task writes to every
    partition. Spark splits a skewed partition across tasks. With ``days``, slots are days since the epoch and
    each month starts a new partition.
    """

    slot: str
    width: int
    gather: bool = True
    days: bool = False

    def start(self, slot: str) -> str:
        """Return a SQL expression for the first slot of the partition containing ``slot``."""
        offset = f"day(date_from_unix_date({slot})) - 1" if self.days else slot
        return f"{slot} - pmod({offset}, {self.width})"

    def following(self, slot: int) -> int:
        """Return the first slot of the partition after the one containing ``slot``."""
        if not self.days:
            return slot + self.width - slot % self.width
        day = _EPOCH + timedelta(slot)
        return slot + min(
            self.width - (day.day - 1) % self.width,
            monthrange(day.year, day.month)[1] - day.day + 1,
        )


def get_day_slot_range(day_range: DayRange) -> tuple[int, int]:
    """Return the first and last slot of a date range."""
    return (day_range.first - _EPOCH).days, (day_range.last - _EPOCH).days


class Partition(NamedTuple):
    """A data directory and its inclusive slot bounds. The bounds are None if its rows have no slot."""

    folder: str
    first: int | None = None
    last: int | None = None

    @property
    def write(self) -> str:
        """The ID of the write that created this partition."""
        return self.folder.partition("/")[0]

    def overlaps(self, first: int | None, last: int | None) -> bool:
        """Return whether the partition may contain rows in the given slot range."""
        if self.first is None or first is None:
            return self.first == first
        return self.first <= last and first <= self.last


class TableVersion(NamedTuple):
    """Metadata for one version of a table. Version 0 is the state before the first commit."""

    number: int = 0
    schema: StructType = StructType()
    parts: Sequence[Partition] = ()
    last_batch: int = -1


class Table:
    """A Parquet table at ``path``, optionally partitioned."""

    def __init__(
        self, spark: SparkSession, path: str, partitioning: Partitioning | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.partitioning = partitioning
        self._data = HadoopDirectory(spark, f"{path}/data")
        self._versions = HadoopDirectory(spark, f"{path}/versions")

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.current().number > 0

    def current(self) -> TableVersion:
        """Return the latest committed version."""
        manifest_name = self._versions.last_name("*.json")
        if manifest_name is None:
            return TableVersion()
        manifest = self._versions.read_json(manifest_name)
        partitions = [Partition(*entry) for entry in manifest["parts"]]
        return TableVersion(
            manifest["number"],
            StructType.fromJson(manifest["schema"]),
            partitions,
            manifest["last_batch"],
        )

    def require(self) -> TableVersion:
        """Return the latest committed version, or raise FileNotFoundError if there is none."""
        version = self.current()
        if version.number == 0:
            raise FileNotFoundError(
                f"the table {self.path} does not exist yet; build it in full first"
            )
        return version

    def read(self, *day_ranges: DayRange | None) -> DataFrame:
        """Read the table, pruning partitions outside ``day_ranges`` if any are given. None stands for null dates."""
        version = self.require()
        slot_ranges = [
            get_day_slot_range(day_range) if day_range else (None, None)
            for day_range in day_ranges
        ]
        partitions = [
            part
            for part in version.parts
            if not day_ranges or any(part.overlaps(*bounds) for bounds in slot_ranges)
        ]
        return self.scan(partitions, version.schema)

    def scan(self, partitions: Sequence[Partition], schema: StructType) -> DataFrame:
        """Read the given partitions, committed or not. Columns added after a partition was written are null."""
        if not partitions:
            null_columns = [
                f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
                for field in schema
            ]
            return self.spark.range(0).selectExpr(*null_columns)
        return self.spark.read.schema(schema).parquet(
            *(f"{self._data.path}/{part.folder}" for part in partitions)
        )

    def location(self, *partitions: Partition) -> str:
        """Return the absolute path of one partition, or a glob matching several."""
        folders = ",".join(part.folder for part in partitions)
        return f"{self._data.qualified()}/" + (
            f"{{{folders}}}" if len(partitions) > 1 else folders
        )

    def write(
        self, df: DataFrame, slot_ranges: Iterable[tuple[int, int]] = ()
    ) -> list[Partition]:
        """Write ``df`` without committing it. Partitions are split at the boundaries of ``slot_ranges``."""
        write_id = uuid.uuid4().hex
        if self.partitioning is None:
            df.write.options(**PARQUET_COMPRESSION_OPTIONS).parquet(
                f"{self._data.path}/{write_id}"
            )
            return [Partition(write_id)]

        spec = self.partitioning
        boundaries = sorted(
            {
                boundary
                for first, last in slot_ranges
                for boundary in (first, last + 1)
                if spec.width > 1
            }
        )
        start_exprs = [
            spec.start("_slot"),
            *(f"if(_slot >= {boundary}, {boundary}, NULL)" for boundary in boundaries),
        ]
        keyed_df = df.selectExpr("*", f"{spec.slot} AS _slot").selectExpr(
            "* EXCEPT (_slot)", f"greatest({', '.join(start_exprs)}, NULL) AS from_slot"
        )
        if spec.gather:
            writer = keyed_df.hint("rebalance", "from_slot").write
        else:
            writer = keyed_df.write.options(**_SMALL_ROW_GROUP_OPTIONS)
        writer.options(**PARQUET_COMPRESSION_OPTIONS).partitionBy("from_slot").parquet(
            f"{self._data.path}/{write_id}"
        )

        def parse_partition(folder: str) -> Partition:
            value = folder.removeprefix("from_slot=")
            if value == "__HIVE_DEFAULT_PARTITION__":
                return Partition(f"{write_id}/{folder}")
            first = int(value)
            next_start = min(
                [
                    spec.following(first),
                    *(boundary for boundary in boundaries if boundary > first),
                ]
            )
            return Partition(f"{write_id}/{folder}", first, next_start - 1)

        return [
            parse_partition(folder)
            for folder in self._data.names(write_id)
            if folder.startswith("from_slot=")
        ]

    def commit(
        self,
        base_version: TableVersion,
        schema: StructType,
        partitions: Sequence[Partition],
        batch_id: int | None = None,
    ) -> None:
        """Commit a new version made up of ``partitions``. Fails if ``base_version`` is no longer the latest."""
        version_number = base_version.number + 1
        last_batch = base_version.last_batch if batch_id is None else batch_id
        manifest = {
            "number": version_number,
            "schema": schema.jsonValue(),
            "parts": partitions,
            "last_batch": last_batch,
        }
        self._versions.create_json(f"{version_number:010d}.json", manifest)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table's schema and data, creating the table if needed."""
        self.commit(self.current(), df.schema, self.write(df))

    def unused_folders(self) -> list[str]:
        """List directories left by old versions and failed writes, for a retention job to delete between runs."""
        referenced = {part.folder for part in self.current().parts}
        partitioned_writes = {
            folder.split("/")[0] for folder in referenced if "/" in folder
        }
        folders = [
            write_id
            for write_id in self._data.names()
            if write_id not in partitioned_writes
        ]
        for write_id in sorted(partitioned_writes):
            folders += [
                f"{write_id}/{child}"
                for child in self._data.names(write_id)
                if "=" in child
            ]
        return [
            f"{self._data.path}/{folder}"
            for folder in folders
            if folder not in referenced
        ]
