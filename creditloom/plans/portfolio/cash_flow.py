"""Annuity arithmetic over the whole book: future payments, and the rate that an installment implies."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.credit import CURRENT, has_status, term_months
from creditloom.functions.evaluation import evaluate_once
from creditloom.functions.numbers import MONEY_TYPE
from creditloom.sources.book import LoanBook

_TERMS = ("out_prncp", "int_rate", "installment")
_AMOUNTS = ("interest", "principal", "closing_balance")
# Twelve months, times a hundred percent, times a hundred hundredths.
_RATE_DIVISOR = 120_000
_NEWTON_STEPS = 4


def build_payment_schedule(book: LoanBook, months: int = 120) -> DataFrame:
    """The interest and principal that current loans will pay in each coming month, per grade.

    Interest is rounded to cents every month, which leaves no closed form. Each task steps its loans
    through the months as integer arrays and hands on totals only: no row per loan and month exists.
    """
    loans = book.loans_with(
        "loan_terms", "payment_status_snapshot", codes=["loan_status", "grade"]
    ).filter(
        has_status(CURRENT)
        & (F.col("out_prncp") > 0)
        & (F.col("int_rate") >= 0)
        & (F.col("installment") > 0)
    )
    in_cents = loans.select("grade_code", *map(_to_hundredths, _TERMS))
    sums = ", ".join(f"{name} decimal(28,0)" for name in _AMOUNTS)
    return (
        in_cents.mapInArrow(
            _make_amortizer(months),
            f"grade_code string, month_no int, loans bigint, {sums}",
        )
        .groupBy("grade_code", "month_no")
        .agg(
            F.sum("loans").alias("loans"),
            *((F.sum(name) / 100).cast(MONEY_TYPE).alias(name) for name in _AMOUNTS),
        )
    )


def compute_implied_rates(book: LoanBook) -> DataFrame:
    """The yearly rate that each loan's amount, term and installment imply, beside the recorded one."""
    loans = book.catalog.attach(
        book.loans_with("loan_terms"), "term", term_months=term_months(F.col("code"))
    )
    solvable = loans.filter(
        (F.col("funded_amount") > 0)
        & (F.col("installment") > 0)
        & (F.col("term_months") > 0)
    )
    yearly_percent = (1200 * F.col("monthly_rate")).alias("implied_rate")
    return with_monthly_rate(solvable).select(
        "loan_id", "term_months", "int_rate", yearly_percent
    )


def with_monthly_rate(loans: DataFrame) -> DataFrame:
    """Add the positive ``monthly_rate`` at which ``term_months`` installments repay ``funded_amount``, or null.

    The installment per dollar, ``i / (1 - (1 + i)^-n)``, is convex in ``i`` with a slope between
    1/2 and 1. Its tangent at zero and its asymptote both give a start to the right of the root, from
    where Newton's method descends to full precision in a few steps. Each step is a projection.
    """
    amount = F.col("funded_amount")
    installment = F.col("installment")
    months = F.col("term_months")
    interest = (installment * months - amount).cast("double")
    starts = {
        "_per_dollar": F.try_divide(installment.cast("double"), amount),
        "_on_tangent": F.try_divide(2 * interest, amount.cast("double") * (months + 1)),
    }
    per_dollar, on_tangent, rate, repaid = map(F.col, (*starts, "_rate", "_repaid"))
    repaid_share = -F.expm1(-months * F.log1p(rate))
    slope = 1 - rate * months * (1 - repaid) / ((1 + rate) * repaid)
    improved = rate - F.try_divide(rate - per_dollar * repaid, slope)

    solving = loans.withColumns(starts).withColumn(
        "_rate", F.when(on_tangent > 0, F.least(on_tangent, per_dollar))
    )
    for _ in range(_NEWTON_STEPS):
        solving = solving.withColumn("_repaid", repaid_share).withColumn(
            "_rate", improved
        )
    # Very close to zero, two terms of the power series are more accurate than the subtraction in a Newton step.
    by_series = on_tangent * (1 - on_tangent * (months - 1) / 6)
    solved = F.when(
        (on_tangent > 0) & (on_tangent * months < 1e-5), by_series
    ).otherwise(rate)
    return solving.select(*loans.columns, evaluate_once(solved).alias("monthly_rate"))


def _to_hundredths(column: str) -> Column:
    return (F.col(column) * 100).cast("bigint").alias(column)


def _make_amortizer(
    months: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The task function. Its helpers are nested so that they travel with it to executors without this package."""
    fields = {"grade_code": pa.string(), "month_no": pa.int32(), "loans": pa.int64()}
    schema = pa.schema(fields | dict.fromkeys(_AMOUNTS, pa.decimal128(28, 0)))

    def interest_on(balance: np.ndarray, rate: np.ndarray) -> np.ndarray:
        """Cents times hundredths of a yearly percent, rounded half-up, without overflowing 64 bits."""
        whole, rest = np.divmod(balance, _RATE_DIVISOR)
        return whole * rate + (rest * rate + _RATE_DIVISOR // 2) // _RATE_DIVISOR

    def exact_sum(cents: np.ndarray) -> int:
        return (int(np.sum(cents >> 32)) << 32) + int(np.sum(cents & 0xFFFFFFFF))

    def monthly_totals(
        balance: np.ndarray, rate: np.ndarray, installment: np.ndarray
    ) -> Iterator[tuple]:
        pays = installment > interest_on(balance, rate)
        for month in range(1, months + 1):
            balance = balance[pays]
            rate = rate[pays]
            installment = installment[pays]
            if not balance.size:
                return
            interest = interest_on(balance, rate)
            principal = np.minimum(balance, installment - interest)
            balance = balance - principal
            yield month, balance.size, exact_sum(interest), exact_sum(
                principal
            ), exact_sum(balance)
            pays = balance > 0

    def amortize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grades = batch["grade_code"].dictionary_encode(null_encoding="encode")
            terms = np.array([batch[name].to_numpy() for name in _TERMS])
            rows = [
                dict(zip(schema.names, (grade, *totals), strict=True))
                for index, grade in enumerate(grades.dictionary.to_pylist())
                for totals in monthly_totals(
                    *terms[:, grades.indices.to_numpy() == index]
                )
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    return amortize
