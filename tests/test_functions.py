import unicodedata
from datetime import date
from decimal import Decimal, localcontext
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from creditloom.functions import credit, dates, numbers
from creditloom.functions.text import folded
from creditloom.plans.portfolio.cash_flow import with_monthly_rate
from tests.hostile import BAD_DATES, EDGE_CASE_TEXTS


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates a Column expression over input columns passed as lists."""

    def evaluate_expression(expression, **columns):
        return (
            spark.createDataFrame(pa.table(columns))
            .select(expression)
            .toArrow()
            .column(0)
            .to_pylist()
        )

    return evaluate_expression


def test_case_and_accent_folding_matches_unicodedata(evaluate):
    code_points = [
        *range(0x20, 0x590),
        *range(0x1E00, 0x2000),
        *range(0x3041, 0x3097),
        *range(0xAC00, 0xAC40),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "ΟΔΌΣ",
        "ﬁn",
        *(f"x{chr(code_point)}y" for code_point in code_points),
    ]

    def fold_with_unicodedata(text):
        base_characters = (
            character
            for character in unicodedata.normalize("NFD", text)
            if unicodedata.category(character)[0] != "M"
        )
        return "".join(base_characters).lower()

    assert evaluate(folded("text"), text=[*texts, None]) == [
        *map(fold_with_unicodedata, texts),
        None,
    ]


def test_date_parsing_accepts_only_well_formed_calendar_dates(evaluate):
    valid_dates = ["0001-01-02", "1582-10-10", "2000-02-29", "9999-12-31"]
    texts = [*valid_dates, *BAD_DATES, None]
    assert evaluate(dates.real_date("d"), d=texts) == [
        *map(date.fromisoformat, valid_dates),
        *[None] * (len(BAD_DATES) + 1),
    ]


def test_null_dates_pass_lenient_validation_and_fail_strict_validation(evaluate):
    texts = ["2020-01-31", None, "0000-00-00"]
    assert evaluate(dates.is_valid_date("d"), d=texts) == [True, False, False]
    assert evaluate(dates.all_dates_valid_or_missing("d"), d=texts) == [
        True,
        True,
        False,
    ]
    assert evaluate(
        dates.all_dates_valid_or_missing("d", "e"), d=texts, e=texts[::-1]
    ) == [False, True, False]
    assert evaluate(dates.date_id(dates.real_date("d")), d=texts) == [
        20200131,
        None,
        None,
    ]


def test_day_boundary_is_midnight_utc(evaluate):
    days = evaluate(
        dates.utc_day(F.timestamp_micros("t")),
        t=[-1, 0, 86_399_999_999, 86_400_000_000],
    )
    assert days == [
        date(1969, 12, 31),
        date(1970, 1, 1),
        date(1970, 1, 1),
        date(1970, 1, 2),
    ]


def test_rounded_ratio_rounds_half_to_even(evaluate):
    rounded = numbers.rounded_ratio(F.col("a"), F.col("b"), 2)
    assert evaluate(rounded, a=[201, 203, -201, 535, 1], b=[200, 200, 200, 200, 0]) == [
        1.0,
        1.02,
        -1.0,
        2.68,
        None,
    ]


def test_bucket_lower_bounds_are_inclusive(evaluate):
    incomes = [
        -1,
        39_999.99,
        40_000,
        60_000,
        80_000,
        120_000,
        149_999.99,
        150_000,
        None,
    ]
    brackets = [
        "<40k",
        "<40k",
        "40-60k",
        "60-80k",
        "80-120k",
        "120-150k",
        "120-150k",
        ">150k",
        None,
    ]
    assert evaluate(credit.income_bracket(F.col("x")), x=incomes) == brackets
    buckets = evaluate(
        credit.dti_bucket(F.col("x")), x=[-1, 0, 4.99, 5, 45, 99.99, 100, None]
    )
    assert buckets == [None, "0-5", "0-5", "5-10", "45-100", "45-100", None, None]


def test_term_codes_must_be_up_to_three_ascii_digits(evaluate):
    months = evaluate(
        credit.term_months(F.col("x")),
        x=["36", "012", "1000", "36 ", "36\n", "３６", "", None],
    )
    assert months == [36, 12, None, None, None, None, None, None]


def test_implied_rates_match_high_precision_bisection(spark):
    def solve_rate_by_bisection(amount, installment, months):
        if installment * months <= amount:
            return None
        with localcontext(prec=60):
            low, high = Decimal("1e-20"), installment / amount
            for _ in range(60):
                mid = (low * high).sqrt()
                present_value = installment * (1 - (1 + mid) ** -months) / mid
                low, high = (mid, high) if present_value > amount else (low, mid)
            return float(low)

    markups = [
        Decimal(text)
        for text in "0.9 1 1.0000001 1.00001 1.001 1.1 1.5 1.8 2 2.2 3 10 400".split()
    ]
    loans = [
        (
            amount,
            (amount * markup / months).quantize(Decimal("0.01"), "ROUND_CEILING"),
            months,
        )
        for amount, months, markup in product(
            [1, 9_000, 2**31 - 1], [1, 2, 36, 999], markups
        )
    ]
    columns = dict(
        zip(
            ("funded_amount", "installment", "term_months"),
            zip(*loans, strict=True),
            strict=True,
        )
    )
    actual = (
        with_monthly_rate(spark.createDataFrame(pa.table(columns)))
        .toArrow()["monthly_rate"]
        .to_pylist()
    )
    expected = [solve_rate_by_bisection(*loan) for loan in loans]
    assert actual == [
        None if rate is None else pytest.approx(rate, rel=1e-9, abs=0)
        for rate in expected
    ]
