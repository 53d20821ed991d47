"""Data quality checks. Each returns its violations, so an empty result means the check passed."""

from pyspark.sql import DataFrame

from sampletrail.functions.aggregates import summarize


def null_rows(rows: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is null."""
    return rows.filter(f"{column} IS NULL")


def repeated_keys(rows: DataFrame, *columns: str) -> DataFrame:
    """Return duplicate keys with their ``row_count``. Keys containing a null are ignored."""
    return summarize(rows.dropna(subset=columns), columns, row_count="count(*)").filter(
        "row_count > 1"
    )
