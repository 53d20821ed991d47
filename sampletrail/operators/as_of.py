"""As-of join: match each row to the state in effect for its key on a given date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from sampletrail.operators.materialize import (
    broadcast_if_small,
    is_broadcastable,
    materialize,
)
from sampletrail.session import run_concurrently

STATES_PER_BIN = 32

# Sentinel day numbers that sort before and after every valid date.
_MIN_DAY_NUMBER = -(10**9)
_MAX_DAY_NUMBER = 10**9


class AsOfIndex:
    """Reusable as-of join index over states, each effective from its date until the next state for its key.

    ``states`` must have at most one row per key and day, so the rows per key are bounded by the date range.
    A null date on either side of the join sorts before all other dates.

    A join scans the probe side once, without sorting it by time, and compares each row with a single bin of
    its key's states. The bin size is ``STATES_PER_BIN`` or the square root of the key's state count, whichever
    is larger. Bins are sized by row count rather than date range, so the index has one row per state. The bin
    is part of the join key, which also spreads a skewed key across many tasks.
    """

    def __init__(self, states: DataFrame, keys: Sequence[str], day: str) -> None:
        self.keys = list(keys)
        self.columns = [name for name in states.columns if name not in keys]

        window = f"PARTITION BY {', '.join(keys)} ORDER BY _from"
        full_window = (
            f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        )
        ranked_df = states.selectExpr("*", f"{_day_number(day)} AS _from").selectExpr(
            "*",
            f"lead(_from, 1, {_MAX_DAY_NUMBER}) OVER ({window}) AS _until",
            f"row_number() OVER ({window}) - 1 AS _place",
            f"greatest({STATES_PER_BIN}, ceil(sqrt(count(*) OVER ({full_window})))) AS _width",
        )
        # Put each bin boundary half a day before the bin's first state so that it never ties with a probe date.
        bounds = f"collect_list(if(_place > 0 AND _place % _width = 0, _from - 0.5D, NULL)) OVER ({full_window})"
        binned_df = materialize(
            ranked_df.selectExpr(
                "* EXCEPT (_place, _width)",
                "_place DIV _width AS _bin",
                f"if(_place = _width, {bounds}, NULL) AS _cuts",
            )
        )
        skewed_keys_df = binned_df.filter("_cuts IS NOT NULL").select(*keys, "_cuts")
        entries_df = binned_df.drop("_cuts")
        self.is_broadcast, self._crowded = run_concurrently(
            states.sparkSession,
            lambda: is_broadcastable(entries_df),
            lambda: (
                None if skewed_keys_df.isEmpty() else broadcast_if_small(skewed_keys_df)
            ),
        )
        self.entries = broadcast(entries_df) if self.is_broadcast else entries_df

    def join(
        self, df: DataFrame, day: str, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Left join the ``columns`` (default: all) of the state in effect on ``day``; null if there is none."""
        columns = self.columns if columns is None else columns
        conditions = [f"{key} = _key_{key}" for key in self.keys] + [
            "_day >= _from",
            "_day < _until",
        ]
        probe_df = df.selectExpr("*", f"{_day_number(day)} AS _day")
        if self._crowded is not None:
            bin_id = "coalesce(array_position(sort_array(concat(_cuts, array(double(_day)))), _day) - 1, 0) AS _passed"
            probe_df = probe_df.join(self._crowded, self.keys, "left").selectExpr(
                "* EXCEPT (_cuts)", bin_id
            )
            conditions.append("_passed = _bin")
        entries_df = self.entries.selectExpr(
            *(f"{key} AS _key_{key}" for key in self.keys),
            "_bin",
            "_from",
            "_until",
            *columns,
        )
        return probe_df.join(
            entries_df, expr(" AND ".join(conditions)), "left"
        ).selectExpr(*df.columns, *columns)


def _day_number(day: str) -> str:
    return f"coalesce(unix_date({day}), {_MIN_DAY_NUMBER})"
