"""Tests for rounding, comparisons, text cleaning and date filters."""

import math
import sys
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dayzero.functions import text
from dayzero.functions.arithmetic import (
    Mean,
    money_ratio,
    ratio,
    rounded,
    rounded_half_ceiling,
)
from dayzero.functions.dates import NeededDays, Span, utc_day

DIVISION_CASES = list(
    product([Decimal(n) / 40 for n in range(-90, 91)], [-8, -3, 1, 2, 3, 5, 8])
)


def evaluate(spark, sql_expr: str, rows: list[tuple], schema: str) -> list:
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).selectExpr(sql_expr).collect()
    ]


def evaluate_on_strings(spark, build_expr, values) -> list:
    return evaluate(
        spark, build_expr("cell"), [(value,) for value in values], "cell STRING"
    )


@pytest.mark.parametrize("digits", [0, 1, 2])
def test_halves_round_away_from_zero(spark, digits):
    results = evaluate(
        spark, rounded("n", "d", digits), DIVISION_CASES, "n DECIMAL(38,4), d BIGINT"
    )
    for (n, d), result in zip(DIVISION_CASES, results):
        scaled = Fraction(n) / d * 10**digits
        magnitude = math.floor(abs(scaled) + Fraction(1, 2))
        assert result * 10**digits == math.copysign(magnitude, scaled)


def test_halves_round_toward_positive_infinity(spark):
    rows = [(n * 4, d) for n, d in DIVISION_CASES if d > 0]
    results = evaluate(
        spark, rounded_half_ceiling("n", "d"), rows, "n DECIMAL(38,4), d INT"
    )
    assert results == [math.floor(Fraction(n) / d + Fraction(1, 2)) for n, d in rows]


def test_ratio_is_zero_unless_denominator_is_positive(spark):
    rows = [(3, 2), (3, 0), (3, -2), (3, None)]
    assert evaluate(spark, ratio("n", "d"), rows, "n INT, d INT") == [1.5, 0, 0, 0]
    assert evaluate(spark, rounded("n", "d", 0), rows, "n INT, d INT") == [
        2,
        None,
        -2,
        None,
    ]


def test_money_ratio_returns_same_double_for_equal_fractions(spark):
    rows = [(Decimal("10.3448") * k, Decimal("2.07") * k) for k in range(1, 50)]
    schema = "n DECIMAL(38,4), d DECIMAL(38,4)"
    assert len(set(evaluate(spark, money_ratio("n", "d"), rows, schema))) == 1


def test_mean_comparison_is_exact_at_threshold(spark):
    mean, baseline = Mean("n", "3"), Mean("0.7", "7")
    rows = [(Decimal(n),) for n in ("0.2849", "0.285", "0.2851")]
    comparison_expr = (
        f"array({mean.is_below(95, baseline)}, {mean.is_above(95, baseline)})"
    )
    results = evaluate(spark, comparison_expr, rows, "n DECIMAL(18,4)")
    assert results == [[True, False], [False, False], [False, True]]


def test_whitespace_matches_unicode_definition():
    separators = set("\x1c\x1d\x1e\x1f")
    spaces = {chr(code) for code in range(sys.maxunicode) if chr(code).isspace()}
    assert set(text.WHITE_SPACE) == spaces - separators


def test_trims_only_leading_and_trailing_whitespace(spark):
    values = [f"{text.WHITE_SPACE}a\tb{text.WHITE_SPACE}", text.WHITE_SPACE, "à…", None]
    assert evaluate_on_strings(spark, text.non_blank, values) == [
        "a\tb",
        None,
        "à…",
        None,
    ]


def test_parses_currency_strings(spark):
    cases = {
        "$50,000": (50_000, 50_000),
        " $ 1,234.56": (1_234, 1_234.56),
        "9 200 MXN": (9, 9_200),
        "-$500": (-500, -500),
        "+7.": (7, 7),
        "9" * 20: (0, 1e20),
        "tbd": (0, 0),
        "": (0, 0),
        None: (0, 0),
    }
    results = [
        evaluate_on_strings(spark, parser, cases)
        for parser in (text.whole_amount, text.decimal_amount)
    ]
    assert list(zip(*results)) == list(cases.values())


def test_iso_date_rejects_invalid_and_malformed_dates(spark):
    invalid = ["2026-02-29", "2026-3-1", "2026-03-01\n", "2026-03-01T00"]
    invalid += ["+026-03-01", "0000-01-01", ""]
    assert (
        evaluate_on_strings(spark, text.iso_date, ["2024-02-29", *invalid])
        == [date(2024, 2, 29)] + [None] * 7
    )


def test_csv_fields_toggles_quoting_on_every_quote(spark):
    lines = [
        "".join(chars) for size in range(6) for chars in product('a," ', repeat=size)
    ]
    for line, fields in zip(lines, evaluate_on_strings(spark, text.csv_fields, lines)):
        split_indices = [
            i
            for i, char in enumerate(line)
            if char == "," and line[:i].count('"') % 2 == 0
        ]
        raw_fields = [
            line[a + 1 : b]
            for a, b in zip([-1, *split_indices], [*split_indices, len(line)])
        ]
        assert fields == [field.replace('"', "").strip() for field in raw_fields]


def test_utc_day_ignores_session_time_zone(spark):
    micros = [(-1,), (0,), (86_399_999_999,), (86_400_000_000,)]
    days = evaluate(spark, utc_day("timestamp_micros(m)"), micros, "m BIGINT")
    assert [day.day for day in days] == [31, 1, 1, 2]


@settings(max_examples=20, deadline=None, database=None, derandomize=True)
@given(
    offsets=st.sets(st.integers(20, 380), max_size=25),
    first=st.integers(-9, 3),
    length=st.integers(1, 9),
)
def test_scan_filters_match_exactly_the_required_dates(spark, offsets, first, length):
    span = Span(first, first + length - 1)
    needed_days = NeededDays(
        [date(1970, 1, 1) + timedelta(days=n) for n in offsets], span
    )
    expected = {
        offset + step for offset in offsets for step in range(span.first, span.last + 1)
    }
    df = (
        spark.range(400)
        .selectExpr(
            "id",
            "explode(array(id * 86400000000, (id + 1) * 86400000000 - 1)) AS micros",
        )
        .selectExpr(
            "*", "date_from_unix_date(id) AS day", "timestamp_micros(micros) AS instant"
        )
        .selectExpr(
            "*", "TIMESTAMP_NTZ'1970-01-01' + micros * INTERVAL 1 MICROSECOND AS clock"
        )
        .selectExpr(
            "id",
            needed_days.on_date("day"),
            needed_days.on_instant("instant"),
            needed_days.on_wall_clock("clock"),
        )
    )
    for epoch_day, *matches in df.collect():
        assert matches == [epoch_day in expected] * 3
