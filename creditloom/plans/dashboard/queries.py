"""Dashboard jobs that read from a source directory."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.plans.dashboard import charts, document, insights, questions
from creditloom.plans.dashboard.frame import build_loan_frame
from creditloom.plans.dashboard.views import register_view
from creditloom.plans.ingest.lenient import read_coerced_book
from creditloom.runtime.scratch import Scratch
from creditloom.sources.book import LoanBook
from creditloom.sources.dump_files import read_dumps


def analytic_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the denormalized table with one labelled row per loan."""
    return build_loan_frame(LoanBook.open(spark, source_dir))


def yearly_risk_appetite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the average funded amount, average interest rate and share of high-risk grades per application year."""
    return questions.RISK_APPETITE.ask(LoanBook.open(spark, source_dir))


def best_paying_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top eight customer profiles by average funded amount, among loans with good repayment."""
    return questions.BEST_PROFILES.ask(LoanBook.open(spark, source_dir))


def purpose_delinquency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return delinquency and charge-off rates for the ten most common loan purposes."""
    return questions.PURPOSES.ask(LoanBook.open(spark, source_dir))


def dti_delinquency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return delinquency and credit usage metrics for ten debt-to-income buckets."""
    return questions.INDEBTEDNESS.ask(LoanBook.open(spark, source_dir))


def state_volume_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top ten states by funded volume and the top five by default rate."""
    return questions.STATES.ask(LoanBook.open(spark, source_dir))


def insight_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the metrics cited in the insights."""
    return insights.facts(document.compute_answers(LoanBook.open(spark, source_dir)))


def insight_sentences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the Spanish insights, one ``sentence`` per ``section``."""
    insights_df = insights.with_insights(
        document.compute_answers(LoanBook.open(spark, source_dir))
    )
    return insights_df.select("insights.*").unpivot([], None, "section", "sentence")


def chart_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the data series for the dashboard charts."""
    return charts.chart_series(
        document.compute_answers(LoanBook.open(spark, source_dir))
    )


def metrics_document(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the dashboard's JSON document, read it back and return it flattened."""
    return _write_and_flatten(LoanBook.open(spark, source_dir), source_dir)


def metrics_from_dumps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the flattened metrics document directly from the SQL dumps, coercing unparseable values to null."""
    book = read_coerced_book(
        read_dumps(spark, source_dir), LoanBook.open(spark, source_dir)["lookup_code"]
    )
    return _write_and_flatten(book, source_dir)


def vw_loan_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register and return ``vw_loan_fact``, the denormalized loan view."""
    return register_view(LoanBook.open(spark, source_dir), "vw_loan_fact")


def vw_borrower_capacity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register and return ``vw_borrower_capacity``, the view of monthly income net of the installment."""
    return register_view(LoanBook.open(spark, source_dir), "vw_borrower_capacity")


def _write_and_flatten(book: LoanBook, source_dir: str) -> DataFrame:
    output_file = f"{Scratch(book.spark, 'dashboard').location}/dashboard.json"
    return document.flatten(document.write_document(book, source_dir, output_file))
