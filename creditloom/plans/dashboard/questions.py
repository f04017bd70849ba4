"""The five portfolio questions, each implemented as an aggregation over the analytic frame.

Each result includes a ``sort_key`` column that defines its row order on the dashboard.
"""

from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions import credit
from creditloom.functions.numbers import (
    mean,
    zero_if_null,
    rounded_mean,
    rounded_ratio,
    rounded_fraction_where,
    fraction_where,
    total,
)
from creditloom.plans.dashboard.frame import build_loan_frame
from creditloom.sources.book import LoanBook

SORT_KEY = "sort_key"

# Grouping keys of a customer profile, mapped to their source columns in the analytic frame.
_PROFILE_COLUMNS = {
    "income_bracket": "income_bracket",
    "emp_length": "emp_length_label",
    "state": "state_name",
    "grade": "grade_code",
    "home": "home_ownership",
}


def risk_appetite(
    loans: DataFrame, first_year: int = 2010, last_year: int = 2020
) -> DataFrame:
    """Return the average funded amount, average interest rate and share of high-risk grades per application year."""
    return (
        loans.dropna(subset=["funded_amount", "int_rate"])
        .filter(F.col("year").between(first_year, last_year))
        .groupBy("year")
        .agg(
            rounded_mean("funded_amount", 2).alias("avg_funded"),
            rounded_mean("int_rate", 2).alias("avg_rate"),
            rounded_fraction_where(
                F.col("grade_code").isin(*credit.HIGH_RISK_GRADES), 4
            ).alias("high_risk_share"),
        )
        .withColumn(SORT_KEY, F.col("year"))
    )


def best_profiles(
    loans: DataFrame,
    min_repaid: Decimal = Decimal("0.85"),
    min_loans: int = 15,
    top: int = 8,
) -> DataFrame:
    """Return the top customer profiles by average funded amount, among loans with good repayment."""
    has_good_repayment = (
        _has_status(credit.GOOD_STATUSES)
        & (F.col("funded_amount") > 0)
        & (F.col("total_pymnt") >= F.col("funded_amount") * F.lit(min_repaid))
    )
    # Round to 12 decimal places first so order-dependent floating-point error cannot change how an exact tie rounds.
    payment_index = F.bround(F.round(F.avg("performance_score"), 12), 4)
    return (
        loans.filter(has_good_repayment & F.col("annual_inc").isNotNull())
        .dropna(subset=list(_PROFILE_COLUMNS.values()))
        .groupBy(
            *(F.col(column).alias(label) for label, column in _PROFILE_COLUMNS.items())
        )
        .agg(
            rounded_mean("funded_amount", 2).alias("avg_funded"),
            rounded_mean("annual_inc", 2).alias("avg_income"),
            payment_index.alias("perf_index"),
            F.count("*").alias("loans"),
            (-mean("funded_amount")).alias(SORT_KEY),
        )
        .filter(F.col("loans") >= min_loans)
        .withColumn(SORT_KEY, F.struct(SORT_KEY, *_PROFILE_COLUMNS))
        .orderBy(SORT_KEY)
        .limit(top)
    )


def delinquency_by_purpose(
    loans: DataFrame, min_loans: int = 30, top: int = 10
) -> DataFrame:
    """Return delinquency and charge-off rates for the most common loan purposes. Defaulted loans count toward both."""
    return (
        loans.dropna(subset=["purpose"])
        .groupBy("purpose")
        .agg(
            rounded_fraction_where(_has_status(credit.DELINQUENT_STATUSES), 4).alias(
                "delinquency_rate"
            ),
            rounded_fraction_where(_has_status(credit.LOST_STATUSES), 4).alias(
                "chargeoff_rate"
            ),
            F.count("*").alias("loans"),
        )
        .filter(F.col("loans") >= min_loans)
        .withColumn(SORT_KEY, F.struct(-F.col("loans"), "purpose"))
        .orderBy(SORT_KEY)
        .limit(top)
    )


def delinquency_by_dti(loans: DataFrame) -> DataFrame:
    """Return mean open accounts, mean revolving balance (in thousands) and delinquency rate per debt-to-income bucket.

    If any loan has all three numeric inputs, all ten buckets are returned, with null metrics for empty buckets.
    """
    metrics = F.struct(
        rounded_mean("open_acc", 2).alias("avg_open_acc"),
        rounded_ratio(F.sum("revol_bal"), F.count("*") * 1000, 2).alias(
            "avg_revol_bal"
        ),
        rounded_fraction_where(_has_status(credit.RISKY_STATUSES), 4).alias(
            "delinquency_rate"
        ),
    )
    return (
        loans.dropna(subset=["dti", "open_acc", "revol_bal"])
        .groupBy(
            F.coalesce(credit.dti_bucket(F.col("dti")), F.lit("outside")).alias(
                "bucket"
            )
        )
        .agg(metrics.alias("figures"))
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bucket", "figures"))).alias(
                "found"
            )
        )
        .filter(F.size("found") > 0)
        .select(
            F.posexplode(F.lit(list(credit.DTI_LABELS))).alias(SORT_KEY, "bucket"),
            "found",
        )
        .withColumn("figures", F.try_element_at("found", "bucket"))
        .select("bucket", "figures.*", SORT_KEY)
    )


def state_risk(
    loans: DataFrame, min_loans: int = 30, top_volume: int = 10, top_risk: int = 5
) -> DataFrame:
    """Return the top states by funded volume and by default rate. A state in both rankings is labelled high risk."""
    state_metrics = (
        loans.dropna(subset=["state_name"])
        .groupBy(F.col("state_name").alias("state"))
        .agg(
            F.count("*").alias("loans"),
            total("funded_amount").alias("volume"),
            fraction_where(_has_status(credit.RISKY_STATUSES)).alias("risk"),
            rounded_ratio(total("funded_amount"), F.lit(1_000_000), 2).alias(
                "funded_millions"
            ),
            zero_if_null(
                rounded_ratio(total("recoveries"), total("total_rec_prncp"), 4)
            ).alias("recovery_rate"),
            rounded_fraction_where(_has_status(credit.RISKY_STATUSES), 4).alias(
                "default_rate"
            ),
        )
        .filter(F.col("loans") >= min_loans)
    )

    def is_in_top_n(n: int, metric: str) -> Column:
        """Flag the top ``n`` states by ``metric``. The unpartitioned window holds at most one row per catalog state."""
        return F.row_number().over(Window.orderBy(F.desc(metric), "state")) <= n

    is_high_risk = is_in_top_n(top_risk, "risk")
    is_high_volume = is_in_top_n(top_volume, "volume")
    segment = F.when(is_high_risk, "alto_riesgo").when(is_high_volume, "alto_volumen")
    return (
        state_metrics.select(
            "state",
            "funded_millions",
            "recovery_rate",
            "default_rate",
            segment.alias("segment"),
        )
        .dropna(subset=["segment"])
        .withColumn(SORT_KEY, F.col("state"))
    )


def _has_status(statuses: tuple[str, ...]) -> Column:
    return F.col("loan_status").isin(*statuses)


@dataclass(frozen=True)
class Question:
    """A dashboard question: its location in the document, required input columns and aggregation function."""

    section: str
    list_name: str
    columns: tuple[str, ...]
    answer: Callable[[DataFrame], DataFrame]

    def ask(self, book: LoanBook) -> DataFrame:
        """Run only this question and return its result in dashboard order."""
        return (
            self.answer(build_loan_frame(book, self.columns))
            .orderBy(SORT_KEY)
            .drop(SORT_KEY)
        )


RISK_APPETITE = Question(
    "q1", "series", ("year", "funded_amount", "int_rate", "grade_code"), risk_appetite
)
BEST_PROFILES = Question(
    "q2",
    "segments",
    (
        *_PROFILE_COLUMNS.values(),
        "loan_status",
        "funded_amount",
        "total_pymnt",
        "annual_inc",
        "performance_score",
    ),
    best_profiles,
)
PURPOSES = Question(
    "q3", "purposes", ("purpose", "loan_status"), delinquency_by_purpose
)
INDEBTEDNESS = Question(
    "q4", "buckets", ("dti", "open_acc", "revol_bal", "loan_status"), delinquency_by_dti
)
STATES = Question(
    "q5",
    "states",
    ("state_name", "loan_status", "funded_amount", "recoveries", "total_rec_prncp"),
    state_risk,
)
QUESTIONS = (RISK_APPETITE, BEST_PROFILES, PURPOSES, INDEBTEDNESS, STATES)
