"""Co-locate large, wide datasets by key using bucketed Parquet instead of a shuffle.

Shuffle files are row-oriented. Parquet is columnar and dictionary-encodes strings, so it uses a fraction of the
disk space, and Spark can join and aggregate the buckets repeatedly without shuffling.
"""

import uuid
from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame

from sampletrail.session import new_scratch_path, apply_tuning_config
from sampletrail.sources.files import HadoopDirectory
from sampletrail.sources.table import PARQUET_COMPRESSION_OPTIONS

BUCKET_ROWS_SETTING = "spark.sampletrail.rowsPerBucket"
DEFAULT_BUCKET_ROWS = 2_000_000

# Each task writes to all buckets concurrently and buffers roughly this many rows across them.
_BUFFERED_ROWS = 2_000_000
_MIN_ROW_GROUP_ROWS = 20_000
_MAX_TASKS_PER_WAVE = 32


def compute_bucket_count(df: DataFrame) -> int:
    """Count ``df`` and return its bucket count, rounded up to full task waves, or 0 if a shuffle is sufficient."""
    spark = df.sparkSession
    min_buckets = ceil(
        df.count() / int(spark.conf.get(BUCKET_ROWS_SETTING, str(DEFAULT_BUCKET_ROWS)))
    )
    tasks_per_wave = min(spark.sparkContext.defaultParallelism, _MAX_TASKS_PER_WAVE)
    return tasks_per_wave * ceil(min_buckets / tasks_per_wave) if min_buckets > 1 else 0


def bucketed(df: DataFrame, keys: Sequence[str], num_buckets: int) -> DataFrame:
    """Eagerly materialize ``df`` in the shared scratch directory, bucketed by ``keys`` into ``num_buckets``.

    Spark only reads bucketing metadata from its catalog, so the files are briefly registered as an external table.
    """
    spark = apply_tuning_config(df.sparkSession)
    table_name = f"sampletrail_buckets_{uuid.uuid4().hex}"
    options = PARQUET_COMPRESSION_OPTIONS | {
        "path": HadoopDirectory(spark, new_scratch_path(spark, "buckets")).qualified(),
        "parquet.block.size": 16 * 1024**2,
        "parquet.block.row.count.limit": max(
            _BUFFERED_ROWS // num_buckets, _MIN_ROW_GROUP_ROWS
        ),
    }
    df.write.format("parquet").options(**options).bucketBy(
        num_buckets, *keys
    ).saveAsTable(table_name)
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
