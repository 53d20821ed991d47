"""Single-pass column profiling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sampletrail.functions.aggregates import summarize, total
from sampletrail.operators.materialize import materialize


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Return the row count, non-null count and total character count of each text column."""
    column_stats = [
        f"""named_struct('column_name', '{name}', 'row_count', count(*),
            'filled_count', count(`{name}`), 'total_chars', {total(f"length(`{name}`)")})"""
        for name in df.columns
    ]
    return df.selectExpr(f"array({', '.join(column_stats)}) AS columns").selectExpr(
        "inline(columns)"
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the data type, row count and non-null count of each column."""
    column_stats = [
        f"""named_struct('column_name', '{name}', 'data_type', '{dtype}', 'row_count', count(*),
            'filled_count', count(`{name}`))"""
        for name, dtype in df.dtypes
    ]
    return df.selectExpr(f"array({', '.join(column_stats)}) AS columns").selectExpr(
        "inline(columns)"
    )


def profile_distribution(
    df: DataFrame,
    count_sorted_cols: Sequence[str],
    value_sorted_cols: Sequence[str],
    non_null_cols: Sequence[str],
) -> DataFrame:
    """Return the total row count, value counts of a few categorical columns, and non-null counts of ``non_null_cols``.

    ``sort_order`` ranks the values of ``count_sorted_cols`` by descending frequency, and those of the
    numeric ``value_sorted_cols`` by ascending value.
    """
    group_cols = [*count_sorted_cols, *value_sorted_cols]
    non_null_aggs = {f"_filled_{name}": f"count({name})" for name in non_null_cols}
    group_counts = materialize(
        summarize(df, group_cols, _rows="count(*)", **non_null_aggs)
    )

    measure_exprs = [
        "'total', string(NULL), _rows",
        *(f"'non_null', '{name}', _filled_{name}" for name in non_null_cols),
    ]
    totals = summarize(
        group_counts, [], **{name: total(name) for name in ["_rows", *non_null_aggs]}
    ).selectExpr(
        f"stack({len(measure_exprs)}, {', '.join(measure_exprs)}) AS (measure, column_name, row_count)",
        "1 AS sort_order",
    )

    value_exprs = [
        f"'{name}', string({name}), double({name if name in value_sorted_cols else 'NULL'})"
        for name in group_cols
    ]
    unpivoted = group_counts.selectExpr(
        f"stack({len(value_exprs)}, {', '.join(value_exprs)}) AS (column_name, column_value, number)",
        "_rows",
    )
    rank_window = (
        "PARTITION BY column_name ORDER BY number, row_count DESC, column_value"
    )
    value_counts = summarize(
        unpivoted, ["column_name", "column_value", "number"], row_count="sum(_rows)"
    )
    return value_counts.selectExpr(
        "'value_count' AS measure",
        "column_name",
        "column_value",
        "row_count",
        f"row_number() OVER ({rank_window}) AS sort_order",
    ).unionByName(totals, allowMissingColumns=True)
