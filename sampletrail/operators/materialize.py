"""Materialize DataFrames and broadcast them when their measured size allows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from sampletrail.session import get_checkpoint_dir, new_scratch_path
from sampletrail.sources.table import PARQUET_COMPRESSION_OPTIONS

BROADCAST_LIMIT_SETTING = "spark.sampletrail.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 128 * 1024 * 1024

# Broadcast table overhead, excluding variable-length data: a padded slot per field and a hash entry per row.
_FIELD_BYTES = 12
_ROW_BYTES = 48


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared checkpoint directory, so it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared directory, so Spark knows its actual size.

    Use this instead of ``materialize`` in loops. A checkpoint keeps its plan's size estimate, and every join
    multiplies those estimates. After a dozen iterations the planner spends minutes on numbers with millions
    of digits.
    """
    path = new_scratch_path(df.sparkSession, "rows")
    df.write.options(**PARQUET_COMPRESSION_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether ``df`` fits within the broadcast limit. Scans ``df``, so materialize it first.

    Supports scalar columns and numeric arrays.
    """
    limit_bytes = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    size_exprs = [f"{_ROW_BYTES + _FIELD_BYTES * len(df.columns)}L"]
    size_exprs += [
        f"coalesce(octet_length(`{name}`), 0)"
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    size_exprs += [
        f"8L * coalesce(array_size(`{name}`), 0)"
        for name, dtype in df.dtypes
        if dtype.startswith("array")
    ]
    return (
        df.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]
        <= limit_bytes
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``is_broadcastable``; otherwise joins shuffle ``df`` and split skewed partitions."""
    return broadcast(df) if is_broadcastable(df) else df
