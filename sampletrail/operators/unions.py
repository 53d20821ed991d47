"""Union any number of DataFrames that have the same columns."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame

from sampletrail.functions.text import sql_literal


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames, adding a leading column ``label_col`` with the name of each row's source."""
    return union_all(
        df.selectExpr(f"{sql_literal(name)} AS {label_col}", "*")
        for name, df in dfs.items()
    )
