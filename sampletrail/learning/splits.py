"""Time-based train/test splits that prevent data leakage."""

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class TimeSplit:
    """Split by date: 'train' before ``test_from``, 'test' through ``test_until``, then 'open' (outcomes incomplete)."""

    test_from: date = date(2025, 11, 1)
    test_until: date = date(2026, 1, 30)

    def of(self, date_expr: str) -> str:
        """Return a SQL expression that assigns a date to its split."""
        return f"""CASE WHEN {date_expr} < DATE'{self.test_from}' THEN 'train'
            WHEN {date_expr} <= DATE'{self.test_until}' THEN 'test' ELSE 'open' END"""


def log_scale(value: str) -> str:
    """Return a SQL expression for ``ln(1 + value)``, treating null and negative values as 0."""
    return f"log1p(greatest({value}, 0))"
