"""Model jobs that read from a source directory. Models are saved in new scratch directories."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.plans.history.monthly import compute_chargeoff_probabilities
from creditloom.plans.history.versions import UpdatedBook
from creditloom.plans.models import default_risk, expected_loss, pricing
from creditloom.plans.models.segments import Segmentation
from creditloom.runtime.scratch import Scratch
from creditloom.sources.book import LoanBook


def default_probability_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each loan's probability of default with a model trained on loans decided before 2017."""
    return default_risk.score_defaults(
        LoanBook.open(spark, source_dir), Scratch(spark, "default-model").location
    )


def indebtedness_logit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the odds ratios of a risky status for four indebtedness features."""
    return default_risk.compute_indebtedness_odds_ratios(
        LoanBook.open(spark, source_dir)
    )


def interest_rate_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each loan's interest rate with the rate predicted for its profile."""
    return pricing.compute_rate_residuals(
        LoanBook.open(spark, source_dir), Scratch(spark, "rate-model").location
    )


def applicant_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster applicants into at most eight segments and return the assignments."""
    snapshots = LoanBook.open(spark, source_dir)["applicant_snapshot"]
    model_path = f"{Scratch(spark, 'segments').location}/segmentation.json"
    Segmentation.fit(snapshots).save(spark, model_path)
    return Segmentation.load(spark, model_path).assign(snapshots)


def expected_loss_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast the five-year expected loss of each loan that is open after all updates are applied."""
    book = UpdatedBook(LoanBook.open(spark, source_dir))
    return expected_loss.forecast_losses(
        book,
        expected_loss.fit_loss_model(book),
        compute_chargeoff_probabilities(book, [12]),
    )
