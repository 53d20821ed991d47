"""Streaming file sources and exactly-once processing of their micro-batches."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sampletrail.schemas import RAW_COLUMNS
from sampletrail.sources.systems import build_export_schema
from sampletrail.sources.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Feed:
    """A landing directory for one source table's Parquet files, in which every column is a string."""

    path: str
    files_per_batch: int = 1000

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Read the files as a stream with the source table's declared schema."""
        reader = spark.readStream.schema(build_export_schema(RAW_COLUMNS[table_name]))
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            self.path
        )


def process_available_batches(
    table: Table, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> None:
    """Process all available micro-batches, then stop. The next call resumes from the checkpoint.

    ``process_batch`` must commit to ``table`` as its last step, passing the batch ID, so that a batch Spark
    retries after a restart is detected and skipped. The checkpoint is stored in the table's directory to
    keep the two together.
    """

    def process_if_new(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.current().last_batch:
            process_batch(batch_df, batch_id)
            log.info("%s: applied batch %d", table.path, batch_id)

    writer = stream_df.writeStream.foreachBatch(process_if_new).option(
        "checkpointLocation", f"{table.path}/progress"
    )
    writer.trigger(availableNow=True).start().awaitTermination()
