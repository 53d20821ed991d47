"""Parse dates and numbers from manually entered text. Blank, malformed or out-of-range values become null.

Spark's built-in casts are too lenient (``2025-3``, ``NaN``, ``1d``, tabs) and truncate fractions, so casts are
guarded by a regex. The most common formats are checked first because this runs on every metric of every snapshot.
"""

from sampletrail.functions.text import has_text

_DATE_PATTERN = r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: |\z)"
_NUMBER_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
_PLAIN_INTEGER_PATTERN = r"\A[0-9]{1,18}+\z"
_PLAIN_FRACTION_PATTERN = r"\A[0-9]\.[0-9]++\z"


def read_date(text: str) -> str:
    """Parse a valid ``yyyy-MM-dd`` date, ignoring anything after a space that follows it."""
    return (
        f"CASE WHEN {text} RLIKE r'{_DATE_PATTERN}' THEN try_cast({text} AS DATE) END"
    )


def read_bigint(text: str) -> str:
    """Parse a number with optional sign, fraction and exponent as a bigint, rounding half away from zero.

    Rounding uses the exact decimal value. Values near zero skip the decimal cast, since rescaling
    ``1e-99999999`` would stall a task for minutes.
    """
    rounded_expr = "if(abs(double(number)) < 0.25D, 0L, try_cast(try_cast(number AS DECIMAL(19, 0)) AS BIGINT))"
    return _parse_number(text, "bigint", _PLAIN_INTEGER_PATTERN, rounded_expr)


def read_double(text: str) -> str:
    """Parse a number with optional sign, fraction and exponent as a finite double."""
    finite_expr = "if(abs(double(number)) < double('inf'), double(number), NULL)"
    return _parse_number(text, "double", _PLAIN_FRACTION_PATTERN, finite_expr)


def _parse_number(
    text: str, data_type: str, fast_path_pattern: str, fallback_expr: str
) -> str:
    """Cast text matching ``fast_path_pattern`` directly, and parse any other ``number`` with ``fallback_expr``.

    The lambda keeps the rare fallback out of whole-stage codegen. Inlining it for every column makes the
    generated method too large for the JVM to compile, which doubles the wide mart's build time.
    """
    return f"""CASE
        WHEN {text} = '0' THEN {data_type}(0)
        WHEN {text} RLIKE r'{fast_path_pattern}' THEN {data_type}({text})
        WHEN {text} <> '' THEN transform(array({text}), number -> if(number RLIKE r'{_NUMBER_PATTERN}', {fallback_expr}, NULL))[0]
    END"""


PARSERS = {"date": read_date, "bigint": read_bigint, "double": read_double}


def is_unparseable(text: str, data_type: str) -> str:
    """Check whether the text is non-blank but cannot be parsed as ``data_type``."""
    return f"({has_text(text)} AND {PARSERS[data_type](text)} IS NULL)"
