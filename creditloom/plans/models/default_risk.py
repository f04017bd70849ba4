"""Probability of default model and odds ratios for indebtedness features."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.credit import (
    FULLY_PAID,
    has_status,
    has_valid_dti,
    is_lost,
    is_risky,
)
from creditloom.functions.numbers import ratio, total
from creditloom.plans.models.features import (
    TEST_START_DATE,
    SCORE,
    TEST,
    TRAIN,
    Features,
    build_applicant_features,
    time_split,
)
from creditloom.plans.models.scaling import Scaling
from creditloom.plans.models.scorecard import Scorecard, report_metrics
from creditloom.runtime.scratch import Scratch, materialize
from creditloom.sources.book import LoanBook
from creditloom.sources.constants import create_literal_df

INDEBTEDNESS_FEATURES = ("dti", "open_acc", "revol_bal", "revol_util")

_TABLES = (
    "loan_terms",
    "application",
    "applicant_snapshot",
    "employment",
    "application_address",
)
_LOOKUPS = (
    "grade",
    "term",
    "purpose",
    "application_type",
    "verification_status",
    "emp_length",
    "home_ownership",
    "state",
)
_PROBABILITY_BINS = 100_000


def score_defaults(
    book: LoanBook, model_dir: str, test_start_date: str = TEST_START_DATE
) -> DataFrame:
    """Train on repaid and defaulted loans decided before ``test_start_date``, save the model, and score all loans.

    Scoring reloads the saved model so that the evaluated model is the one used for inference. The L1 penalty
    decreases with training set size, so a small book yields a sparse model with only the strongest predictors.
    """
    spark, features = book.spark, _build_features()
    label = F.when(is_lost(), 1).when(has_status(FULLY_PAID), 0)
    split = F.coalesce(
        F.when(label.isNotNull(), time_split(test_start_date)), F.lit(SCORE)
    )
    loans = book.loans_with(*_TABLES, codes=["loan_status", *_LOOKUPS])
    loans = loans.select(
        "loan_id", split.alias("split"), label.alias("label"), *features.columns()
    )
    loans = materialize(loans, "loans")

    def build_estimator(train_size: int) -> LogisticRegression:
        return LogisticRegression(
            family="binomial",
            regParam=0.7 / math.sqrt(train_size),
            elasticNetParam=1.0,
            tol=1e-5,
        )

    Scorecard.fit(
        loans.filter(F.col("split") == TRAIN), features, build_estimator
    ).save(spark, model_dir)
    predictions = loans.select(
        "loan_id",
        "split",
        "label",
        _predict_probability(Scorecard.load(spark, model_dir)),
    )
    report_metrics(
        spark, model_dir, _compute_metrics(predictions.filter(F.col("split") == TEST))
    )
    return predictions


def predict_default_probabilities(book: LoanBook, model_dir: str) -> DataFrame:
    """Predict the default ``probability`` of each loan in any book, using the model saved by ``score_defaults``."""
    loans = book.loans_with(*_TABLES, codes=_LOOKUPS).select(
        "loan_id", *_build_features().columns()
    )
    return loans.select(
        "loan_id", _predict_probability(Scorecard.load(book.spark, model_dir))
    )


def compute_indebtedness_odds_ratios(
    book: LoanBook, l2_penalty: float = 0.0005
) -> DataFrame:
    """Return the odds ratio of a risky status for an increase of one standard deviation in each feature.

    The fit minimizes the mean log loss plus ``l2_penalty`` times the sum of squared coefficients.
    The result is empty unless both classes are present.
    """
    loans = book.loans_with("applicant_snapshot", codes=["loan_status"]).filter(
        has_valid_dti()
    )
    label = F.coalesce(is_risky(), F.lit(False)).cast("double").alias("label")
    loans = loans.select(
        label, *(F.col(name).cast("double") for name in INDEBTEDNESS_FEATURES)
    ).dropna()
    rows = []
    with Scratch(book.spark, "features") as scratch:
        loans = scratch.keep(loans)
        loan_count, risky_count = loans.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        if 0 < risky_count < loan_count:
            scaled_features = F.array(
                *Scaling.fit(loans, INDEBTEDNESS_FEATURES, F.stddev_samp).standardized()
            )
            estimator = LogisticRegression(
                regParam=2 * l2_penalty, standardization=False, tol=1e-15, maxIter=500
            )
            model = estimator.fit(
                loans.select(
                    "label", array_to_vector(scaled_features).alias("features")
                )
            )
            terms = zip(
                ("intercept", *INDEBTEDNESS_FEATURES),
                (model.intercept, *model.coefficients),
                strict=True,
            )
            rows = [
                (term, math.exp(coefficient), loan_count) for term, coefficient in terms
            ]
    return create_literal_df(
        book.spark, rows, "term string, odds_ratio double, loans bigint"
    )


def _build_features() -> Features:
    return Features(
        {**build_applicant_features(), "int_rate": F.nullif("int_rate", F.lit(0))},
        _LOOKUPS,
    )


def _predict_probability(scorecard: Scorecard) -> Column:
    return (1 / (1 + F.exp(-scorecard.score()))).alias("probability")


def _compute_metrics(predictions: DataFrame) -> dict[str, float | None]:
    """Compute evaluation metrics, binning probabilities so the window's row count does not grow with the book."""
    probability = F.col("probability")
    default_count = F.col("lost")
    loan_count = F.col("loans")
    bins = predictions.groupBy(
        F.floor(probability * _PROBABILITY_BINS).alias("step")
    ).agg(
        F.count("*").alias("loans"),
        F.sum("label").cast("double").alias("lost"),
        F.sum(probability).alias("expected"),
        F.sum(F.pow(probability - F.col("label"), 2)).alias("squared_error"),
    )
    repaid_count = loan_count - default_count
    # For AUC, a defaulted and a repaid loan in the same bin are tied and count as half a concordant pair.
    concordant_pairs = default_count * (
        F.sum(repaid_count).over(Window.orderBy("step")) - repaid_count / 2
    )
    metrics = bins.withColumn("ordered_pairs", concordant_pairs).agg(
        total(loan_count).alias("loans"),
        ratio(F.sum(default_count), F.sum(loan_count)).alias("default_rate"),
        ratio(F.sum("expected"), F.sum(loan_count)).alias("mean_probability"),
        ratio(F.sum("squared_error"), F.sum(loan_count)).alias("brier_score"),
        ratio(F.sum("ordered_pairs"), F.sum(default_count) * F.sum(repaid_count)).alias(
            "area_under_roc"
        ),
    )
    return metrics.first().asDict()
