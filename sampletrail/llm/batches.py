"""Helpers for running this package's Python code on executors in small Arrow batches."""

import sys
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sampletrail.session import apply_tuning_config

# Words and tokens take several times the batch size in Python memory, so Spark's 64 MB default is too large for text.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"


def configure_session(spark: SparkSession) -> None:
    """Register this package for pickling by value, and limit the Arrow batch size unless it is already set."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    if apply_tuning_config(spark).conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def cache_per_worker[T](spark: SparkSession, instance: T) -> Callable[[], T]:
    """Return a getter that shares one copy of ``instance``, including its caches, across a Python worker's tasks."""
    cache = spark.sparkContext.broadcast({})
    return lambda: cache.value.setdefault("helper", instance)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string such as ``"id long, text string"`` to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing:
        name += "_"
    return name


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def with_arrow_columns(
    df: DataFrame, func: Callable[..., Sequence], inputs: Sequence[Column], schema: str
) -> DataFrame:
    """Add the columns in ``schema``. ``func`` takes one Arrow array per input and returns one sequence per new column.

    Only the input columns are serialised to Python. The UDF is marked non-deterministic solely to stop the
    optimiser from re-evaluating it for every reference to its result.
    """
    configure_session(df.sparkSession)
    fields = list(arrow_schema(schema))

    def compute(*columns: pa.Array) -> pa.Array:
        results = zip(func(*columns), fields, strict=True)
        return pa.StructArray.from_arrays(
            [pa.array(values, field.type) for values, field in results], fields=fields
        )

    struct_col = unique_column_name(df, "computed")
    return (
        df.withColumn(
            struct_col, arrow_udf(compute, schema).asNondeterministic()(*inputs)
        )
        .withColumns({field.name: col(struct_col)[field.name] for field in fields})
        .drop(struct_col)
    )
