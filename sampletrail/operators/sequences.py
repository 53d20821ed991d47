"""Row numbering for groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sampletrail.functions.aggregates import summarize
from sampletrail.operators.materialize import materialize


def add_row_number_and_lag(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], lag_cols: Sequence[str]
) -> DataFrame:
    """Add ``place``, the 1-based row number within each group, and ``previous``, the prior row's ``lag_cols``.

    Keys must not be null, and ``order_by`` (ascending expressions) must leave no ties. Rows are
    range-partitioned evenly, ignoring group boundaries, and numbered within each partition. For a group that
    spans several partitions, offsets and boundary lag values come from one summary row per partition.
    """
    partition_by = ", ".join(keys)
    lag_struct = f"struct({', '.join(lag_cols)})"
    range_partitioned = df.repartitionByRange(
        *(expr(column) for column in [*keys, *order_by])
    )
    with_partition_id = materialize(
        range_partitioned.selectExpr("*", "spark_partition_id() AS _block")
    )

    partition_summaries = summarize(
        with_partition_id,
        [*keys, "_block"],
        _rows="count(*)",
        _last=f"max_by({lag_struct}, struct({', '.join(order_by)}))",
    )
    summary_window = f"OVER (PARTITION BY {partition_by} ORDER BY _block)"
    partition_offsets = partition_summaries.selectExpr(
        *keys,
        "_block",
        f"sum(_rows) {summary_window} - _rows AS _offset",
        f"lag(_last) {summary_window} AS _before",
    ).filter("_offset > 0")

    local_window = (
        f"OVER (PARTITION BY {partition_by}, _block ORDER BY {', '.join(order_by)})"
    )
    return (
        with_partition_id.selectExpr(
            "*",
            f"row_number() {local_window} AS _place",
            f"lag({lag_struct}) {local_window} AS _previous",
        )
        .join(partition_offsets, [*keys, "_block"], "left")
        .selectExpr(
            *df.columns,
            "coalesce(_offset, 0) + _place AS place",
            "coalesce(_previous, _before) AS previous",
        )
    )
