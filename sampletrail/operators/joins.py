"""Join helpers for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

_MAX_PARTITIONS = 2**31 - 1


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join with a lookup aggregated by ``keys``, allowing a hot key to be spread over many tasks.

    Adaptive query execution splits a skewed partition only if both sides of the join come directly from a
    shuffle. A lookup aggregated by the join key would reuse its partitioning, silently disabling that
    optimization. The ``coalesce`` merges no partitions; it hides the partitioning to force a separate shuffle.
    """
    return df.join(lookup.coalesce(_MAX_PARTITIONS), list(keys), how)
