"""Entry points for running portfolio reports against a source directory."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.plans.portfolio import borrowers, cash_flow, losses, relief, statistics
from creditloom.sources.book import LoanBook
from creditloom.sources.store import TableStore


def vintage_loss_curves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return cumulative losses by quarterly vintage and month on book."""
    return losses.compute_vintage_curves(LoanBook.open(spark, source_dir))


def chargeoff_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return recoveries and losses on charged-off loans by grade and purpose."""
    return losses.compute_recovery_by_segment(LoanBook.open(spark, source_dir))


def realized_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare realized and contractual returns on closed loans by grade and term."""
    return losses.compute_returns_by_grade_and_term(LoanBook.open(spark, source_dir))


def hardship_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare charge-off rates of loans with and without a hardship plan in the same grade."""
    return relief.summarize_hardship_outcomes(LoanBook.open(spark, source_dir))


def settlement_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize debt settlements by year and status."""
    return relief.summarize_settlement_outcomes(LoanBook.open(spark, source_dir))


def hardship_active_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count active hardship plans by day and state."""
    return relief.count_active_hardships(LoanBook.open(spark, source_dir))


def borrower_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each borrower's totals and rank by outstanding debt."""
    return borrowers.exposure(LoanBook.open(spark, source_dir))


def borrower_prior_applications(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each application with the borrower's history over a one-year lookback window."""
    return borrowers.prior_applications(LoanBook.open(spark, source_dir))


def capacity_deciles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the share of risky loans by decile of repayment capacity (income net of the installment)."""
    return borrowers.compute_risk_by_capacity_quantile(LoanBook.open(spark, source_dir))


def linked_applications(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each application's connected component, with its size and total funded amount."""
    return borrowers.find_linked_application_groups(LoanBook.open(spark, source_dir))


def scheduled_cash_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Project interest and principal payments on current loans by grade and month."""
    return cash_flow.build_payment_schedule(LoanBook.open(spark, source_dir))


def loan_implied_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the interest rate implied by each loan's installment."""
    return cash_flow.compute_implied_rates(LoanBook.open(spark, source_dir))


def risk_factor_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return pairwise correlations among debt burden, credit history, loan terms and risky status."""
    return statistics.compute_correlations(LoanBook.open(spark, source_dir))


def applicant_mix_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure year-over-year drift in the distributions of grade, purpose, state and home ownership."""
    return statistics.compute_mix_drift(LoanBook.open(spark, source_dir))


def approx_loan_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate quantiles of amount, rate, income and debt burden by grade."""
    return statistics.estimate_quantiles(LoanBook.open(spark, source_dir))


def approx_distinct_borrowers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct borrower counts by state and year from stored sketches."""
    sketches = statistics.borrower_sketches(LoanBook.open(spark, source_dir))
    stored_sketches = TableStore.in_scratch(spark, "sketches").publish(
        "borrower_sketches", sketches
    )
    return statistics.estimate_distinct_borrowers(stored_sketches)


def frequent_emp_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return job titles reported by at least 0.5% of applicants."""
    return statistics.find_frequent_titles(
        LoanBook.open(spark, source_dir)["employment"]
    )
