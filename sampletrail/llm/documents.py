"""Helpers for reading corpus tables and joining documents whose ids may be null or duplicated."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, row_number, struct, xxhash64

from sampletrail.llm.batches import unique_column_name
from sampletrail.session import apply_tuning_config

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a directory on any file system that Spark supports."""
    return apply_tuning_config(spark).read.parquet(
        f"{str(directory).rstrip('/')}/{name}.parquet"
    )


def document_key(*content_cols: Column | str) -> Column:
    """Build a join key from ``doc_id`` and a hash of ``content_cols``. The key is never null, even if they are."""
    return struct(col("doc_id"), xxhash64(*content_cols).alias("content"))


def join_documents(
    documents: DataFrame, key: Column, decisions: DataFrame, decision_key: str
) -> DataFrame:
    """Join each row of ``decisions`` to one row of ``documents``, adding the non-key columns of ``decisions``.

    Documents are deduplicated by key deterministically. Duplicates are pruned before the shuffle, so a
    heavily duplicated row causes no skew, and the join reuses that shuffle.
    """
    key_col = unique_column_name(documents, "key")
    row_num_col = unique_column_name(documents, "place")
    added_cols = [column for column in decisions.columns if column != decision_key]
    documents = documents.drop(*added_cols)
    tiebreaker = struct(
        *(
            col("`" + column.replace("`", "``") + "`")
            for column in documents.columns
            if column != "text"
        )
    )
    # If the key types differed even in nullability, the join would cast them and shuffle the text a second time.
    key_type = decisions.schema[decision_key].dataType.simpleString()
    key = key.cast(key_type)
    right_key = col(decision_key).cast(key_type)
    window = Window.partitionBy(key_col).orderBy(tiebreaker.cast("string"))
    deduplicated = (
        documents.withColumn(key_col, key)
        .withColumn(row_num_col, row_number().over(window))
        .filter(col(row_num_col) == 1)
    )
    return deduplicated.join(
        decisions.select(right_key.alias(key_col), *added_cols), key_col
    ).drop(key_col, row_num_col)
