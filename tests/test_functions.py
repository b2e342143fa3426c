from __future__ import annotations

import math
import random
import re
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, lit, struct

from accountlens.functions.dates import (
    Period,
    elapsed_seconds,
    resolution_days,
    shift_months,
)
from accountlens.functions.money import default_discount, net_revenue, to_amount
from accountlens.functions.parsing import (
    ISO,
    detect_date_format,
    to_datetime,
    to_number,
)
from accountlens.functions.rules import Rules, risk_flag, value_tier
from accountlens.functions.text import name_key, spelling_key, title_case, trim_key
from tests.helpers import make_df


def evaluate(
    spark: SparkSession,
    column_fn: Callable[..., Column],
    inputs: Sequence,
    *dtypes: str,
) -> list:
    dtypes = dtypes or ("string",)
    records = [value if len(dtypes) > 1 else (value,) for value in inputs]
    df = make_df(
        spark,
        ", ".join(f"c{index} {dtype}" for index, dtype in enumerate(dtypes)),
        records,
    )
    return [row[0] for row in df.select(column_fn(*map(col, df.columns))).collect()]


def assert_cases(
    spark: SparkSession, column_fn: Callable[..., Column], cases: dict, *dtypes: str
) -> None:
    assert dict(zip(cases, evaluate(spark, column_fn, list(cases), *dtypes))) == cases


def test_trim_key_strips_leading_and_trailing_unicode_whitespace(spark):
    assert_cases(
        spark,
        trim_key,
        {
            "\t C1 \n": "C1",
            "\u00a0C 1\u3000": "C 1",
            "  ": "",
            "\u200bC1": "\u200bC1",
            None: None,
        },
    )


def test_title_case_capitalizes_after_uncased_characters(spark):
    cases = {
        "o'neil": "O'Neil",
        "MARY-jane": "Mary-Jane",
        "3m 4x4": "3M 4X4",
        "  ACME \t co ": "  Acme \t Co ",
        "ølen工房ÅK зовури": "Ølen工房Åk Зовури",
        "ǆungla ΟΔΟΣ": "ǅungla Οδος",
        "": "",
        None: None,
    }
    assert_cases(spark, title_case, cases)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("abZ éÖñИв工 '-4\n$\\", max_size=12), min_size=30, max_size=60))
def test_title_case_matches_python_str_title(spark, texts):
    assert evaluate(spark, title_case, texts) == [text.title() for text in texts]


def test_spelling_key_and_name_key_normalize_text(spark):
    assert_cases(spark, spelling_key, {" Café \u00a0BARS ": "café bars"})
    assert_cases(
        spark, name_key, {" D'Årro-工房 4x4, Inc.": "dårro工房4x4inc", "???": ""}
    )


def test_parses_only_plain_finite_numbers(spark):
    valid_cases = {" 12\t": 12, "5.": 5, ".5": 0.5, "+1e3": 1000, "-2.5E-1": -0.25}
    invalid_inputs = [
        "1,000",
        "1_000",
        "12d",
        "0x1p3",
        "10%",
        "NaN",
        "inf",
        "1e999",
        "",
        ".",
        "١٢",
        "\u00a012",
        "12\u2028",
        None,
    ]
    assert_cases(spark, to_number, valid_cases | dict.fromkeys(invalid_inputs))
    assert_cases(spark, to_amount, valid_cases | dict.fromkeys(invalid_inputs))


def test_to_number_accepts_numeric_columns(spark):
    assert evaluate(
        spark, to_number, [1e-5, 1e21, float("nan"), float("inf")], "double"
    ) == [1e-5, 1e21, None, None]


def test_to_amount_rounds_to_four_decimals_and_returns_null_on_overflow(spark):
    cases = {
        "0.00005": Decimal("0.0001"),
        "-0.00005": Decimal("-0.0001"),
        "9999999999999999.9999": Decimal("9999999999999999.9999"),
        "1e16": None,
        "1e-999999999": 0,
        "0e50": 0,
    }
    assert_cases(spark, to_amount, cases)


def test_net_revenue_is_exact_and_has_no_range_check(spark):
    cases = {
        ("100", "10"): 90,
        ("0.0001", "33.3333"): Decimal("0.0000666667"),
        ("100", "150"): -50,
        ("100", "waived"): 100,
        ("100", "1e5"): 100,
        ("-100", None): -100,
        (None, "10"): None,
    }
    assert_cases(
        spark,
        lambda amount, discount: net_revenue(
            to_amount(amount), default_discount(discount)
        ),
        cases,
        "string",
        "string",
    )


def test_to_datetime_parses_only_valid_iso_dates_by_default(spark):
    valid_cases = {
        " 2024-02-29 ": datetime(2024, 2, 29),
        "2025-06-09T07:05": datetime(2025, 6, 9, 7, 5),
        "2025-06-09 07:05:03.1234567": datetime(2025, 6, 9, 7, 5, 3, 123456),
    }
    invalid_inputs = [
        "2025-02-30",
        "2025/06/09",
        "2025",
        "2025-6-9",
        "0000-01-01",
        "2025-06-09 24:00",
        "2025-06-09T07:05Z",
        None,
    ]
    assert_cases(spark, to_datetime, valid_cases | dict.fromkeys(invalid_inputs))


def generate_typos(texts: list[str], alphabet: str) -> list[str]:
    """Return distinct variants of the texts with one to three random character substitutions, insertions or deletions."""
    rng = random.Random(9)
    variants = set()
    for text in texts * 4000:
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index]
                + rng.choice([*alphabet, ""])
                + text[index + rng.choice([0, 1, 1]) :]
            )
        variants.add(text)
    return sorted(variants)


def test_number_parsing_matches_reference_on_fuzzed_input(spark):
    texts = generate_typos(
        ["12", "-1.5", "2e1", "0x1p3"],
        "01.+-eExXpdf,_ \t\x00\x1f\x7f\u0663\uff11\u00a0",
    )
    number_pattern = re.compile(
        r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", re.ASCII
    )
    expected = [
        (
            float(text)
            if number_pattern.fullmatch(text) and math.isfinite(float(text))
            else None
        )
        for text in texts
    ]
    assert evaluate(spark, to_number, texts) == expected
    is_valid_amount = [number is not None and abs(number) < 1e16 for number in expected]
    assert (
        evaluate(spark, lambda text: to_amount(text).isNotNull(), texts)
        == is_valid_amount
    )


def test_date_parsing_matches_reference_on_fuzzed_input(spark):
    def parse_iso_datetime(text: str) -> datetime | None:
        match = re.fullmatch(
            r"\s*(\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d(\.\d+)?)?)?)\s*", text, re.ASCII
        )
        try:
            return match and datetime.fromisoformat(match[1])
        except ValueError:
            return None

    dates = [
        "2025-11-12",
        "1000-01-01",
        *["2025-11-12 10:11:12", "2025-11-12T10:11:12"] * 3,
    ]
    texts = generate_typos(dates, "01-:.+TZ /\t\x00\x7f\u0663\uff11")
    assert evaluate(spark, to_datetime, texts) == [
        parse_iso_datetime(text) for text in texts
    ]


def test_fallback_date_formats_are_tried_in_order(spark):
    formats = [ISO, "dd/MM/yyyy", "MM/dd/yyyy", "dd.MM.yyyy HH:mm"]
    cases = {
        "03/04/2025": ("dd/MM/yyyy", datetime(2025, 4, 3)),
        "04/13/2025": ("MM/dd/yyyy", datetime(2025, 4, 13)),
        " 08.09.2024 00:30\n": ("dd.MM.yyyy HH:mm", datetime(2024, 9, 8, 0, 30)),
        "3/4/2025": (None, None),
        "08x09x2024 00:30": (None, None),
    }
    assert_cases(
        spark,
        lambda text: struct(
            detect_date_format(text, formats), to_datetime(text, formats)
        ),
        cases,
    )
    with pytest.raises(ValueError, match="yyyy, MM and dd"):
        to_datetime(lit("x"), ["MM/yyyy"])


def test_resolution_days_are_rounded_down(spark):
    start = datetime(2024, 9, 7, 23)
    hours_to_days = {2: 0, -1: -1, 0: 0, 23.999: 0, 24: 1, -24: -1, -24.001: -2, 49: 2}
    cases = {
        (start, start + timedelta(hours=hours)): days
        for hours, days in hours_to_days.items()
    } | {(start, None): None}
    assert_cases(spark, resolution_days, cases, "timestamp_ntz", "timestamp_ntz")


def test_elapsed_seconds_is_exact_over_full_datetime_range(spark):
    cases = {(datetime.min, datetime.max): Decimal("315537897599.999999")}
    assert_cases(spark, elapsed_seconds, cases, "timestamp_ntz", "timestamp_ntz")


def test_periods_are_whole_months():
    period = Period(date(2024, 1, 1), date(2026, 1, 1))
    assert (period.days, period.months, shift_months(period.end, -13)) == (
        731,
        24,
        date(2024, 12, 1),
    )
    with pytest.raises(ValueError):
        Period(date(2024, 1, 2), date(2026, 1, 1))


def test_tier_thresholds_are_inclusive(spark):
    assert_cases(
        spark,
        value_tier,
        {-5: "Low", 999.99: "Low", 1000: "Medium", 9999.99: "Medium", 10000: "High"},
        "double",
    )
    assert_cases(
        spark,
        lambda revenue: value_tier(revenue, Rules(high_revenue=2000)),
        {2000: "High"},
        "double",
    )


def test_risk_thresholds_are_exclusive(spark):
    cases = {
        (3.0, 7.0, "Y"): False,
        (2.99, None, None): True,
        (None, 7.01, None): True,
        (None, None, None): False,
        **{(5.0, 1.0, flag): True for flag in ("\u00a0No ", "FALSE", "0", "n")},
        **{(5.0, 1.0, flag): False for flag in ("0.0", "dormant", "")},
    }
    assert_cases(spark, risk_flag, cases, "double", "double", "string")
