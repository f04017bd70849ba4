"""Credit loss reports: vintage curves, recoveries and realized returns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.credit import FULLY_PAID, has_status, is_lost, term_months
from creditloom.functions.dates import calendar_months_between, real_date
from creditloom.functions.numbers import clamp, sum_money, zero_if_null, ratio, total
from creditloom.operators.ordered import with_median
from creditloom.runtime.scratch import materialize
from creditloom.sources.book import LoanBook


def unpaid_principal() -> Column:
    """Return the funded amount minus repaid principal, or null if either is null."""
    return F.col("funded_amount") - F.col("total_rec_prncp")


def net_recovery() -> Column:
    """Return post-charge-off recoveries net of collection fees."""
    return zero_if_null("recoveries") - zero_if_null("collection_recovery_fee")


def compute_vintage_curves(book: LoanBook, months: int = 60) -> DataFrame:
    """Compute cumulative defaults and net loss by decision quarter and month on book.

    A default is attributed to the month of the loan's last payment. Loans are pre-aggregated by age,
    so only the totals are exploded across months.
    """
    loans = book.loans_with(
        "loan_terms", "payment_status_snapshot", codes=["loan_status"]
    )
    loans = loans.withColumns(
        {"decided": real_date("decision_date"), "last_paid": real_date("last_pymnt_d")}
    )
    age_months = zero_if_null(
        clamp(calendar_months_between("decided", "last_paid"), 0, months)
    )
    loss = (
        F.col("funded_amount")
        - zero_if_null("total_rec_prncp")
        - zero_if_null("recoveries")
    )
    has_defaulted = F.col("lost_at") <= F.col("months_on_book")
    return (
        loans.filter(F.col("decided").isNotNull() & (F.col("funded_amount") > 0))
        .groupBy(
            F.trunc("decided", "quarter").alias("vintage"),
            F.when(is_lost(), age_months).alias("lost_at"),
        )
        .agg(
            F.count("*").alias("count"),
            F.sum("funded_amount").alias("amount"),
            F.sum(loss).alias("loss"),
        )
        .withColumn("months_on_book", F.explode(F.sequence(F.lit(0), F.lit(months))))
        .groupBy("vintage", "months_on_book")
        .agg(
            F.sum("count").alias("loans"),
            F.sum("amount").alias("funded"),
            total(F.when(has_defaulted, F.col("count"))).alias("lost_loans"),
            sum_money(F.when(has_defaulted, F.col("loss"))).alias("net_loss"),
        )
        .withColumn("loss_rate", ratio(F.col("net_loss"), F.col("funded")))
    )


def compute_recovery_by_segment(book: LoanBook) -> DataFrame:
    """Compute unpaid principal, net recoveries and exact median recovery rate of defaulted loans by grade and purpose."""
    group_keys = ["grade_code", "purpose_code"]
    tables = ("loan_terms", "payment_status_snapshot", "application")
    recovery_histogram = materialize(
        book.loans_with(*tables, codes=["loan_status", "grade", "purpose"])
        .filter(is_lost() & (unpaid_principal() > 0))
        .groupBy(
            *group_keys, ratio(net_recovery(), unpaid_principal()).alias("recovery")
        )
        .agg(
            F.count("*").alias("loans"),
            F.sum(unpaid_principal()).alias("unpaid"),
            F.sum(net_recovery()).alias("net"),
        ),
        "recoveries",
    )
    totals = recovery_histogram.groupBy(*group_keys).agg(
        F.sum("loans").alias("loans"),
        sum_money("unpaid").alias("unpaid"),
        sum_money("net").alias("net_recovered"),
        ratio(F.sum("unpaid") - F.sum("net"), F.sum("unpaid")).alias(
            "loss_given_default"
        ),
    )
    return with_median(
        materialize(totals, "recoveries"),
        recovery_histogram,
        group_keys,
        "recovery",
        "loans",
    )


def compute_returns_by_grade_and_term(book: LoanBook) -> DataFrame:
    """Compare realized and contractual returns per funded dollar for fully paid and defaulted loans.

    Both are lifetime returns, and the realized return is net of collection fees. The difference is the
    cost of defaults and prepayments.
    """
    loans = book.loans_with(
        "loan_terms", "payment_status_snapshot", codes=["loan_status", "grade"]
    )
    loans = book.catalog.attach(loans, "term", term_months=term_months(F.col("code")))
    has_valid_terms = (
        (F.col("funded_amount") > 0)
        & (F.col("installment") > 0)
        & (F.col("term_months") > 0)
    )
    funded = F.col("funded")
    return (
        loans.filter(
            (is_lost() | has_status(FULLY_PAID))
            & has_valid_terms
            & F.col("total_pymnt").isNotNull()
        )
        .groupBy("grade_code", "term_months")
        .agg(
            F.count("*").alias("loans"),
            F.count_if(is_lost()).alias("lost_loans"),
            F.sum("funded_amount").alias("funded"),
            sum_money(F.col("installment") * F.col("term_months")).alias("promised"),
            sum_money(
                F.col("total_pymnt") - zero_if_null("collection_recovery_fee")
            ).alias("received"),
        )
        .withColumn("promised_return", ratio(F.col("promised") - funded, funded))
        .withColumn("realized_return", ratio(F.col("received") - funded, funded))
    )
