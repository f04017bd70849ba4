"""Regression model that predicts the interest rate from an applicant's profile."""

import math

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.plans.models.features import (
    TEST_START_DATE,
    TEST,
    TRAIN,
    Features,
    build_applicant_features,
    time_split,
)
from creditloom.plans.models.scorecard import Scorecard, report_metrics
from creditloom.runtime.scratch import materialize
from creditloom.sources.book import LoanBook

_TABLES = ("loan_terms", "application", "applicant_snapshot", "employment")
_LOOKUPS = ("term", "purpose", "emp_length", "home_ownership")


def compute_rate_residuals(
    book: LoanBook, model_dir: str, test_start_date: str = TEST_START_DATE
) -> DataFrame:
    """Return each priced loan's predicted interest rate and residual (actual minus predicted).

    Grade and installment are excluded because they are set together with the rate and would leak the target.
    The model and its test metrics are saved in ``model_dir``.
    """
    spark = book.spark
    features = Features(build_applicant_features(), _LOOKUPS)
    loans = (
        book.loans_with(*_TABLES, codes=_LOOKUPS)
        .withColumn("split", time_split(test_start_date))
        .filter(F.col("split").isNotNull() & (F.col("int_rate") > 0))
    )
    loans = materialize(
        loans.select("loan_id", "split", "int_rate", *features.columns()), "loans"
    )

    def build_estimator(train_size: int) -> LinearRegression:
        return LinearRegression(
            labelCol="int_rate",
            regParam=5 / math.sqrt(train_size),
            elasticNetParam=1.0,
            solver="normal",
        )

    Scorecard.fit(
        loans.filter(F.col("split") == TRAIN), features, build_estimator
    ).save(spark, model_dir)
    predicted_rate = Scorecard.load(spark, model_dir).score()
    predictions = loans.select(
        "loan_id", "split", "int_rate", predicted_rate.alias("predicted_rate")
    )
    residuals = predictions.withColumn(
        "rate_gap", F.col("int_rate") - F.col("predicted_rate")
    )
    metrics = residuals.filter(F.col("split") == TEST).agg(
        F.count("*").alias("loans"),
        F.avg("rate_gap").alias("mean_error"),
        F.sqrt(F.avg(F.pow("rate_gap", 2))).alias("root_mean_squared_error"),
    )
    report_metrics(spark, model_dir, metrics.first().asDict())
    return residuals
