"""Build validity intervals from dated events and check them for overlaps."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from sampletrail.functions.aggregates import summarize

OPEN_END_DATE = date(2099, 12, 31)

# Maximum number of events per key that a single task can comfortably process.
HOT_KEY_THRESHOLD = 50_000

_NUM_SLICES = 1024


def has_hot_key(events: DataFrame, keys: Sequence[str]) -> bool:
    """Check whether any key has more than ``HOT_KEY_THRESHOLD`` events. Scans the events, so materialize them first."""
    key_counts = (
        events.selectExpr(f"hash({', '.join(keys)}) AS chain").groupBy("chain").count()
    )
    return not key_counts.filter(f"count > {HOT_KEY_THRESHOLD}").isEmpty()


def add_end_dates(
    events: DataFrame,
    keys: Sequence[str],
    start_col: str,
    tiebreakers: Sequence[str],
    end_col: str,
    skewed: bool = True,
) -> DataFrame:
    """Add ``end_col``: the day before the next event with the same ``keys``, or ``OPEN_END_DATE`` if there is none.

    Same-day events are sorted ascending by ``tiebreakers``, so all but the last get an empty interval.
    Events with a null start date stay open and do not close other intervals.

    A single window over ``keys`` would send all events of a hot key to one task. To avoid that, each day's
    events are first ordered within slices salted by input partition, which also spreads out large runs of
    identical rows. Only the last event per slice and day enters the key's main window. This shuffles all
    events twice; if there are no hot keys, ``skewed=False`` gives the same result with one shuffle.
    """
    partition_by = ", ".join(keys)
    order_by = ", ".join([start_col, *tiebreakers])
    if not skewed:
        next_start = f"if({start_col} IS NULL, NULL, lead({start_col}) OVER (PARTITION BY {partition_by} ORDER BY {order_by}))"
        return events.selectExpr("*", f"{_end_date_expr(next_start)} AS {end_col}")
    slice_window = (
        f"PARTITION BY {partition_by}, {start_col}, _slice ORDER BY {order_by}"
    )
    key_window = f"PARTITION BY {partition_by}, if(_settled, hash({start_col}, _slice), NULL) ORDER BY {order_by}"
    next_start = f"if(_settled, {start_col}, lead({start_col}) OVER ({key_window}))"
    return (
        events.selectExpr("*", f"spark_partition_id() % {_NUM_SLICES} AS _slice")
        .selectExpr(
            "*",
            f"{start_col} IS NULL OR lead({start_col}) OVER ({slice_window}) IS NOT NULL AS _settled",
        )
        .selectExpr("*", f"{_end_date_expr(next_start)} AS {end_col}")
        .drop("_slice", "_settled")
    )


def count_overlaps(
    intervals: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Count each group's ``intervals`` and the ``pairs`` of them that overlap by at least one day.

    Uses a sweep line instead of a self-join. A running total over the group's distinct days tracks the open
    intervals; each new interval overlaps those and any others that start on the same day.
    """
    non_empty_flag = f"bigint({start_col} <= {end_col})"
    endpoints = intervals.selectExpr(
        *keys,
        f"""stack(2, unix_date({start_col}), 1L, {non_empty_flag}, 0L, unix_date({end_col}) + 1, 0L, 0L, {non_empty_flag})
            AS (day, intervals, opened, closed)""",
    )
    daily_counts = summarize(
        endpoints,
        [*keys, "day"],
        intervals="sum(intervals)",
        opened="sum(opened)",
        closed="sum(closed)",
    )
    running_counts = daily_counts.selectExpr(
        "*",
        f"sum(opened - closed) OVER (PARTITION BY {', '.join(keys)} ORDER BY day) - opened AS running",
    )
    pairs_expr = "coalesce(sum(opened * running + opened * (opened - 1) DIV 2), 0)"
    return summarize(running_counts, keys, intervals="sum(intervals)", pairs=pairs_expr)


def _end_date_expr(next_start: str) -> str:
    return f"coalesce(date_sub({next_start}, 1), DATE'{OPEN_END_DATE}')"
