"""Read and write user-facing CSV files: UTF-8 with a header row and spreadsheet-style quoting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sampletrail.functions.text import empty_as_null

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read CSV columns as strings to preserve long IDs and leading zeros. Empty cells become null.

    The header must match ``columns`` in order and may start with a byte order mark. Files are split across
    tasks unless a cell contains a line break, which is detected as a line with an odd number of quotes.
    """
    unbalanced_lines_df = spark.read.text(path).filter(
        """(length(value) - length(replace(value, '"'))) % 2 = 1"""
    )
    options = _CSV_OPTIONS | {
        "multiLine": not unbalanced_lines_df.isEmpty(),
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    schema = ", ".join(f"`{name}` STRING" for name in columns)
    df = spark.read.csv(path, schema, **options)
    return df.selectExpr(
        *(f"{empty_as_null(f'`{name}`')} AS `{name}`" for name in columns)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame as CSV files to a directory that must not already exist."""
    df.write.csv(path, **_CSV_OPTIONS)
