"""Tests for parsing, text, period and aggregate expressions."""

from datetime import date

import pytest

from sampletrail.functions.aggregates import (
    max_at_min_rank,
    safe_divide,
    summarize,
    sum_measures,
)
from sampletrail.functions.parsing import (
    is_unparseable,
    read_bigint,
    read_date,
    read_double,
)
from sampletrail.functions.periods import (
    DayRange,
    month_label,
    quarter_label,
    week_label,
)
from sampletrail.functions.text import (
    sql_literal,
    contains_any,
    name_key,
    trimmed_or_null,
)
from tests.support import collect_multiset, day, create_df


def evaluate(spark, build_expr, values, data_type="string"):
    df = create_df(spark, f"x {data_type}", [(value,) for value in values]).repartition(
        1
    )
    return dict(df.selectExpr("x", build_expr("x")).collect())


def test_read_bigint_rounds_half_away_from_zero_without_precision_loss(spark):
    expected = {
        "0": 0,
        "007": 7,
        " 7 ": 7,
        "+7": 7,
        "12.0": 12,
        "2.5": 3,
        "-2.5": -3,
        ".5": 1,
        "5.": 5,
        "5.e1": 50,
        "1.2E+03": 1200,
        "25e-1": 3,
        "0." + "4" + "9" * 60: 0,
        "0" * 50 + "1": 1,
        "9007199254740993.4": 9007199254740993,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808.4": -(2**63),
        "0e500": 0,
        "1e-999999999": 0,
    }
    assert evaluate(spark, read_bigint, expected) == expected


def test_read_double_preserves_fractional_part(spark):
    expected = {"0": 0.0, "0.125": 0.125, " -12.5 ": -12.5, ".5": 0.5, "1e308": 1e308}
    assert evaluate(spark, read_double, expected) == expected


@pytest.mark.parametrize("read", [read_bigint, read_double])
def test_unparseable_numbers_are_null(spark, read):
    values = [
        None,
        "",
        " ",
        ".",
        "-",
        "e3",
        "1e",
        "1d",
        "NaN",
        "Infinity",
        "0x1F",
        "5,000",
        "3%",
        "1 2",
    ]
    values += ["\t7", "7\n", "\xa07", "٧", "1e400", "1e99999999999"]
    assert evaluate(spark, read, values) == dict.fromkeys(values)


def test_read_bigint_returns_null_on_overflow(spark):
    values = [
        "9223372036854775808",
        "9223372036854775807.5",
        "-9223372036854775809",
        "1e19",
    ]
    assert evaluate(spark, read_bigint, values) == dict.fromkeys(values)


def test_read_date_parses_only_valid_iso_dates(spark):
    valid = dict.fromkeys(
        ["2024-02-29", " 2024-02-29 ", "2024-02-29 25:61\nwhatever"], date(2024, 2, 29)
    )
    invalid = [
        "2025-02-29",
        "0000-01-01",
        "2024-2-29",
        "2024-02",
        "2024-02-29T00:00",
        "2024-02-29\n",
        "29/02/2024",
    ]
    expected = (
        valid
        | dict.fromkeys([*invalid, "\t2024-02-29", "", None])
        | {"0001-01-01": date.min}
    )
    assert evaluate(spark, read_date, expected) == expected


def test_blank_values_are_not_flagged_as_unparseable(spark):
    flags = evaluate(
        spark,
        lambda x: f"{is_unparseable(x, 'bigint')} IS TRUE",
        [None, "", "  ", "1", "\t", "n/a"],
    )
    assert {value for value, flagged in flags.items() if flagged} == {"\t", "n/a"}


def test_trimming_removes_spaces_only(spark):
    assert evaluate(spark, trimmed_or_null, [" a ", "\ta", "  "]) == {
        " a ": "a",
        "\ta": "\ta",
        "  ": None,
    }
    assert evaluate(spark, name_key, [" ĐẸP\xa0"]) == {" ĐẸP\xa0": "đẹp\xa0"}


def test_contains_any_ignores_case_but_not_accents(spark):
    matches = evaluate(
        spark,
        lambda x: contains_any(x, "Quà", "50%"),
        ["QUÀ TẾT", "qua", "-50%", "500"],
    )
    assert matches == {"QUÀ TẾT": True, "qua": False, "-50%": True, "500": False}


@pytest.mark.parametrize(
    "text",
    ["", "it's", "a\\", "\\u0041", "${env:HOME}", "%_\n\t\0", "kẽm 🔥", "') OR ('"],
)
def test_sql_literal_round_trips(spark, text):
    assert spark.range(1).selectExpr(sql_literal(text)).first()[0] == text


def test_period_labels_at_year_boundary(spark):
    def concat_labels(x):
        return f"concat_ws(' ', {week_label(x)}, {month_label(x)}, {quarter_label(month_label(x))})"

    expected = {
        day("2025-03-10"): "2025-11 2025-03 2025-Q1",
        day("2025-04-15"): "2025-16 2025-04 2025-Q2",
        day("2025-12-29"): "2026-01 2025-12 2025-Q4",
        day("2027-01-03"): "2026-53 2027-01 2027-Q1",
        None: "",
    }
    assert evaluate(spark, concat_labels, expected, "date") == expected


def test_day_range_bounds_are_inclusive_in_any_supported_format(spark):
    inside = ["2026-02-25", " 2026-02-25", "2026-03-04", "2026-03-04 23:59:59"]
    outside = [
        "2026-02-24 23:59:59",
        "2026-03-05",
        " 2026-03-05",
        "2026-02-30",
        "2026-03-01x",
        None,
    ]
    window = DayRange.trailing(day("2026-03-04"), 7)
    in_range = evaluate(
        spark, lambda x: f"{window.holds_text(x)} IS TRUE", inside + outside
    )
    assert in_range == dict.fromkeys(inside, True) | dict.fromkeys(outside, False)


def test_chunks_cover_range_without_gaps_or_overlap():
    chunks = DayRange.month("2024-02").chunks(14)
    assert [(chunk.first.day, chunk.last.day) for chunk in chunks] == [
        (1, 14),
        (15, 28),
        (29, 29),
    ]


def test_max_at_min_rank_aggregates_each_column_independently(spark):
    df = create_df(
        spark,
        "key int, rank int, a string, b int",
        [
            (1, 5, "x", None),
            (1, 5, "w", 2),
            (1, 6, "z", 9),
            (1, None, "z", 9),
            (2, 1, None, None),
            (2, 2, "y", 1),
        ],
    )
    result_df = summarize(
        df, ["key"], a=max_at_min_rank("rank", "a"), b=max_at_min_rank("rank", "b")
    )
    assert collect_multiset(result_df) == {(1, "x", 2): 1, (2, None, None): 1}


def test_sum_of_nulls_is_zero_and_division_by_zero_is_null(spark):
    sums_df = summarize(
        create_df(spark, "x bigint", [(None,)]), [], **sum_measures("x", y="x")
    )
    assert tuple(sums_df.selectExpr("x", "y", safe_divide("x", "y")).first()) == (
        0,
        0,
        None,
    )
