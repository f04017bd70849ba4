"""Update feed reports that read from a source directory."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.plans.history import monthly, timeline, versions
from creditloom.sources.book import LoanBook
from creditloom.sources.store import TableStore


def latest_loan_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the current version of each loan in the feed as a single consistent row."""
    return versions.get_current_versions(
        LoanBook.open(spark, source_dir)["loan_update"]
    )


def export_change_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report which loans have values changed by the feed, and in which columns."""
    return versions.build_change_report(LoanBook.open(spark, source_dir))


def loan_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish and return the table of each loan's statuses and their validity intervals."""
    history_df = timeline.build_status_history(LoanBook.open(spark, source_dir))
    return TableStore.in_scratch(spark, "history").publish(
        "loan_status_history", history_df
    )


def late_update_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report duplicate, late-arriving and out-of-order updates per day."""
    return timeline.audit_update_delivery(
        LoanBook.open(spark, source_dir)["loan_update"]
    )


def portfolio_month_end(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return month-end portfolio totals by status."""
    return monthly.get_month_end_portfolio(LoanBook.open(spark, source_dir))


def status_roll_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return month-over-month transition rates between loan statuses."""
    return monthly.compute_roll_rates(LoanBook.open(spark, source_dir))


def lifetime_chargeoff_chance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the probability of a charge-off within one, three and five years, per grade and status."""
    return monthly.compute_chargeoff_probabilities(LoanBook.open(spark, source_dir))
