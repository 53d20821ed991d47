"""Aggregates shared by the marts and reports. All support map-side partial aggregation, regardless of group size."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def summarize(df: DataFrame, keys: Iterable[str], /, **measures: str) -> DataFrame:
    """Group by ``keys`` and compute one column per named aggregate expression."""
    return df.groupBy(*keys).agg(
        *(F.expr(f"{measure} AS {name}") for name, measure in measures.items())
    )


def total(expr: str) -> str:
    """Sum ``expr``, returning 0 instead of null when there are no non-null values."""
    return f"coalesce(sum({expr}), 0)"


def sum_measures(*columns: str, **aliased_columns: str) -> dict[str, str]:
    """Build ``total`` measures for ``summarize``. Positional columns keep their names; keywords set an alias."""
    return {
        name: total(expr)
        for name, expr in (dict(zip(columns, columns)) | aliased_columns).items()
    }


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning null when the denominator is 0."""
    return f"try_divide(double({numerator}), {denominator})"


def max_at_min_rank(rank: str, value: str) -> str:
    """Return the maximum non-null ``value`` among the rows with the lowest numeric ``rank``.

    Rows with a null rank are ignored. When applied to several columns, each is aggregated independently,
    so the results may come from different tied rows.
    """
    candidate = f"named_struct('lead', -({rank}), 'picked', {value})"
    return f"(max(CASE WHEN {rank} IS NOT NULL THEN {candidate} END)).picked"
