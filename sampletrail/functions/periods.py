"""Reporting period labels and inclusive date ranges."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date, timedelta

from sampletrail.functions.parsing import read_date


def month_label(date_expr: str) -> str:
    """Format a date as a month label, e.g. ``2025-12``."""
    return f"left(string({date_expr}), 7)"


def week_label(date_expr: str) -> str:
    """Format a date as its ISO week-year and week number, e.g. ``2026-01`` for 2025-12-29."""
    year = f"string(extract(YEAROFWEEK FROM {date_expr}))"
    week = f"string(weekofyear({date_expr}))"
    return f"concat(lpad({year}, 4, '0'), '-', lpad({week}, 2, '0'))"


def quarter_label(month_expr: str) -> str:
    """Convert a month label to a quarter label, e.g. ``2025-12`` to ``2025-Q4``."""
    return f"concat(left({month_expr}, 4), '-Q', string((int(right({month_expr}, 2)) + 2) DIV 3))"


def explode_periods(**labels: str) -> str:
    """Build a generator expression that emits one ``(grain, period)`` row per keyword argument."""
    stack_args = ", ".join(f"'{grain}', {label}" for grain, label in labels.items())
    return f"stack({len(labels)}, {stack_args}) AS (grain, period)"


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from ``first`` to ``last``. The range is open-ended if ``last`` is omitted."""

    first: date
    last: date = date.max

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"the range starts on {self.first}, after its end on {self.last}"
            )

    @classmethod
    def trailing(cls, as_of: date, days: int) -> DayRange:
        """Return the range covering ``as_of`` and the given number of days before it."""
        if days <= 0:
            raise ValueError("the number of days must be above 0")
        return cls(as_of - timedelta(days), as_of)

    @classmethod
    def month(cls, label: str) -> DayRange:
        """Return the range covering a month given as ``yyyy-MM``."""
        first = date.fromisoformat(f"{label}-01")
        return cls(
            first, first.replace(day=calendar.monthrange(first.year, first.month)[1])
        )

    def chunks(self, days: int) -> list[DayRange]:
        """Split into consecutive ranges of the given length; the last may be shorter."""
        if days <= 0:
            raise ValueError("the chunk size must be above 0")
        end = self.last.toordinal()
        return [
            DayRange(
                date.fromordinal(start), date.fromordinal(min(start + days - 1, end))
            )
            for start in range(self.first.toordinal(), end + 1, days)
        ]

    def holds(self, date_expr: str) -> str:
        """Build a predicate that checks whether a date is in the range."""
        if self.last == date.max:
            return f"({date_expr} >= DATE'{self.first}')"
        return f"({date_expr} BETWEEN DATE'{self.first}' AND DATE'{self.last}')"

    def holds_text(self, text: str) -> str:
        """Build a predicate that checks whether an unparsed date string is in the range.

        The string comparison is logically redundant, but it can be pushed down to Parquet to skip
        row groups.
        """
        pushdown_filter = f"({text} >= '{self.first}' AND {text} < '{self.last}!') OR startswith({text}, ' ')"
        return f"(({pushdown_filter}) AND {self.holds(read_date(text))})"
