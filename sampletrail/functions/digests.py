"""128-bit row digests, used in place of wide rows for equality comparisons.

They are not cryptographic: two different rows collide with probability 1 in 2**128, unless crafted to collide.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

DIGEST_COLUMNS = ("_digest_0", "_digest_1")

# Aggregates over rows with ``DIGEST_COLUMNS`` and a ``_sign`` of 1 or -1.
# Each 32-bit word of the digest is summed separately to avoid overflow.
_SIGNED_SUMS = [
    f"sum(_sign * shiftright(shiftleft({column}, {bits}), 32))"
    for column in DIGEST_COLUMNS
    for bits in (0, 32)
]
DIGEST_MISMATCH = (
    "("
    + " OR ".join(f"{sum_expr} <> 0" for sum_expr in ("sum(_sign)", *_SIGNED_SUMS))
    + ")"
)


def with_digest(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``DIGEST_COLUMNS`` computed from ``columns``. Spark's hash skips nulls, so null bitmasks are hashed too."""
    quoted_columns = [f"`{name}`" for name in columns]
    null_masks = [
        " | ".join(
            f"if({name} IS NULL, {1 << bit}L, 0L)"
            for bit, name in enumerate(quoted_columns[start : start + 16])
        )
        for start in range(0, len(quoted_columns), 16)
    ]
    hash_args = ", ".join([*null_masks, *quoted_columns])
    return df.selectExpr(
        "*",
        *(
            f"xxhash64({seed}, {hash_args}) AS {column}"
            for seed, column in enumerate(DIGEST_COLUMNS)
        ),
    )
