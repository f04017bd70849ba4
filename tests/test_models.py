import json
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from creditloom import LoanBook, UpdatedBook
from creditloom.plans.history.monthly import compute_chargeoff_probabilities
from creditloom.plans.models import default_risk, expected_loss, pricing, queries, sql
from creditloom.plans.models.scorecard import Measure, Scorecard
from creditloom.plans.models.segments import Segmentation
from creditloom.sources.constants import create_literal_df
from tests.compare import assert_matches_sql, assert_same_rows, run_duckdb, to_rows
from tests.sources import STATUS_ID, STATUSES, make_lookup_rows

DATASET_FIXTURES = ["sample_dir", "hostile_dir", "empty_dir"]


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = (labels == 1).sum()
    negatives = (labels == 0).sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize("tables", DATASET_FIXTURES[1:])
def test_every_loan_is_scored_despite_missing_features(spark, request, tables):
    source_dir = request.getfixturevalue(tables)
    scored_df = queries.default_probability_model(spark, source_dir)
    priced_df = queries.interest_rate_model(spark, source_dir)
    assert_matches_sql(scored_df.drop("probability"), source_dir, sql.DEFAULT_LABELS)
    assert_matches_sql(
        priced_df.drop("predicted_rate", "rate_gap"), source_dir, sql.PRICED_LOANS
    )
    assert scored_df.toPandas().probability.between(0, 1).all()
    assert np.isfinite(priced_df.toPandas().predicted_rate).all()


def test_models_score_with_a_single_training_loan(spark, source):
    source_dir = source(
        lookup_code=make_lookup_rows("loan_status", *STATUSES),
        loan=[
            {
                "loan_id": year,
                "decision_date": f"{year}-01-01",
                "loan_status_id": STATUS_ID["Fully Paid"],
            }
            for year in (2016, 2017)
        ],
        loan_terms=[{"loan_id": 2016, "int_rate": 7}, {"loan_id": 2017, "int_rate": 9}],
    )
    assert_same_rows(
        queries.default_probability_model(spark, source_dir),
        [(2016, "train", 0, 0.0), (2017, "test", 0, 0.0)],
    )
    assert_same_rows(
        queries.interest_rate_model(spark, source_dir).select(
            "predicted_rate", "rate_gap"
        ),
        [(7.0, 0.0), (7.0, 2.0)],
    )


def test_default_probabilities_are_calibrated_and_beat_baseline_auc_on_test_split(
    spark, sample_dir, tmp_path
):
    scored = default_risk.score_defaults(
        LoanBook.open(spark, sample_dir), str(tmp_path)
    ).toPandas()
    train = scored[scored.split == "train"]
    test = scored[scored.split == "test"]
    assert train.probability.mean() == pytest.approx(train.label.mean(), abs=0.005)
    metrics = json.loads((tmp_path / "quality.json").read_text())
    assert metrics["area_under_roc"] == pytest.approx(
        area_under_roc(test.probability, test.label), abs=1e-3
    )
    priced = test.merge(run_duckdb(sample_dir, sql.PRICING_INPUTS).to_pandas()).dropna(
        subset="int_rate"
    )
    assert area_under_roc(priced.probability, priced.label) > area_under_roc(
        priced.int_rate, priced.label
    )


def test_saved_scorecard_scores_new_loans(spark, source, tmp_path):
    scorecard = Scorecard(
        -2.0,
        {"x_dti": Measure(fill=10.0, low=0.0, high=20.0, weight=0.1)},
        {"grade_code": {"É": 1.0}},
    )
    scorecard.save(spark, str(tmp_path))
    assert Scorecard.load(spark, str(tmp_path)) == scorecard
    source_dir = source(
        lookup_code=make_lookup_rows("grade", "É", "new"),
        loan=[
            {"loan_id": 1, "grade_id": 1},
            {"loan_id": 2, "application_id": 2, "grade_id": 2},
            {"loan_id": 3},
        ],
        applicant_snapshot=[{"application_id": 2, "dti": 90}],
    )
    probabilities_df = default_risk.predict_default_probabilities(
        LoanBook.open(spark, source_dir), str(tmp_path)
    )
    assert_same_rows(probabilities_df, [(1, 0.5), (2, 0.5), (3, 1 / (1 + math.e))])


def test_rate_model_beats_linear_baseline_without_test_label_leakage(
    spark, sample_dir, tmp_path
):
    book = LoanBook.open(spark, sample_dir)
    priced_df = pricing.compute_rate_residuals(book, str(tmp_path / "first"))
    loans = (
        priced_df.drop("int_rate")
        .toPandas()
        .merge(run_duckdb(sample_dir, sql.PRICING_INPUTS).to_pandas())
    )
    features = loans[["dti", "revol_util", "inq_last_6mths"]]
    is_train = loans.split == "train"
    features = features.fillna(features[is_train].mean()).assign(intercept=1)
    baseline_residuals = (
        loans.int_rate
        - features @ np.linalg.lstsq(features[is_train], loans.int_rate[is_train])[0]
    )
    assert (loans.rate_gap[~is_train] ** 2).mean() < (
        baseline_residuals[~is_train] ** 2
    ).mean()

    terms_df = book["loan_terms"].join(
        priced_df.select("loan_id", "split"), "loan_id", "left"
    )
    perturbed_df = terms_df.withColumn(
        "int_rate", F.when(F.col("split") == "test", 50).otherwise(F.col("int_rate"))
    )
    repriced_df = pricing.compute_rate_residuals(
        book.replace({"loan_terms": perturbed_df}), str(tmp_path / "second")
    )
    assert_same_rows(
        repriced_df.select("loan_id", "predicted_rate"),
        to_rows(priced_df.select("loan_id", "predicted_rate")),
    )


@pytest.mark.parametrize("tables", DATASET_FIXTURES[:2])
def test_odds_ratios_match_newtons_method(spark, request, tables):
    source_dir = request.getfixturevalue(tables)
    loans = run_duckdb(source_dir, sql.INDEBTED_LOANS).to_pandas()
    labels = loans.pop("risky").to_numpy()
    scaled_features = ((loans - loans.mean()) / loans.std()).to_numpy()
    design_matrix = np.c_[np.ones(len(loans)), scaled_features]
    penalty = np.diag([0, *[0.001] * 4])
    weights = np.zeros(5)
    for _ in range(50):
        probabilities = 1 / (1 + np.exp(-design_matrix @ weights))
        hessian = (
            design_matrix.T
            * (probabilities * (1 - probabilities))
            @ design_matrix
            / len(loans)
            + penalty
        )
        weights -= np.linalg.solve(
            hessian,
            design_matrix.T @ (probabilities - labels) / len(loans) + penalty @ weights,
        )
    terms, odds_ratios, sample_sizes = zip(
        *to_rows(queries.indebtedness_logit(spark, source_dir)), strict=True
    )
    assert (terms, set(sample_sizes)) == (("intercept", *loans.columns), {len(loans)})
    assert odds_ratios == pytest.approx(np.exp(weights), rel=1e-6)


def test_odds_ratios_require_both_label_classes(spark, source):
    snapshot = {
        "application_id": 1,
        "dti": 1,
        "open_acc": 1,
        "revol_bal": 1,
        "revol_util": 1,
    }
    assert (
        queries.indebtedness_logit(
            spark, source(loan=[{"loan_id": 1}], applicant_snapshot=[snapshot])
        ).count()
        == 0
    )
    loans = [
        {"loan_id": 1},
        {"loan_id": 2},
        {"loan_id": 3, "loan_status_id": STATUS_ID["Default"]},
    ]
    source_dir = source(
        loan=loans,
        applicant_snapshot=[snapshot],
        lookup_code=make_lookup_rows("loan_status", *STATUSES),
    )
    assert [
        row[1] for row in to_rows(queries.indebtedness_logit(spark, source_dir))
    ] == pytest.approx([0.5, 1, 1, 1, 1])


@pytest.mark.parametrize("tables", DATASET_FIXTURES[:2])
def test_segmentation_converges_and_does_not_exceed_baseline_inertia(
    spark, request, tables
):
    source_dir = request.getfixturevalue(tables)
    raw_features = (
        run_duckdb(source_dir, sql.SEGMENTED_APPLICANTS)
        .to_pandas()
        .set_index("application_id")
        .sort_index()
    )
    points = (raw_features - raw_features.mean()) / raw_features.std(ddof=0)
    assignments = (
        queries.applicant_segments(spark, source_dir)
        .toPandas()
        .set_index("application_id")
        .sort_index()
    )
    assert (
        assignments.index.equals(points.index)
        and assignments.segment.between(0, 7).all()
    )
    assigned_distances = np.linalg.norm(
        points - points.groupby(assignments.segment).transform("mean"), axis=1
    )
    assert assignments.distance.to_numpy() == pytest.approx(
        assigned_distances, abs=1e-9
    )
    centroids = points.groupby(assignments.segment).mean().to_numpy()
    nearest_distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids, axis=2
    ).min(axis=1)
    assert (assigned_distances <= nearest_distances + 1e-9).mean() >= 0.97
    baseline_residuals = points - points.groupby(
        [points[name] > 0 for name in points.columns[:3]]
    ).transform("mean")
    assert (assigned_distances**2).sum() <= (baseline_residuals**2).to_numpy().sum()


def test_saved_segmentation_assigns_new_applicants(spark, source, empty_dir, tmp_path):
    def make_applicants(*incomes):
        shared_features = {"dti": 10.1, "revol_util": 20, "open_acc": 3}
        rows = [
            {"application_id": key, "annual_inc": income, **shared_features}
            for key, income in enumerate(incomes)
        ]
        return LoanBook.open(spark, source(applicant_snapshot=rows))[
            "applicant_snapshot"
        ]

    Segmentation.fit(make_applicants(100, 100, 10_000, 10_000)).save(
        spark, str(tmp_path / "segments.json")
    )
    assignments = sorted(
        to_rows(
            Segmentation.load(spark, str(tmp_path / "segments.json")).assign(
                make_applicants(100, 10, 10_000)
            )
        )
    )
    assert assignments[0][1] == assignments[1][1] != assignments[2][1]
    assert [distance for _, _, distance in assignments] == pytest.approx(
        [0, 1, 0], abs=1e-9
    )
    assert queries.applicant_segments(spark, empty_dir).count() == 0


def write_simulated_book(source, seed: int, sample_observed_months) -> str:
    """Write simulated interest-free 36-month loans, each with a principal of 3,600.

    The monthly default rate is 0.5% for grade A and 3% for grade G, and the recovery rate is 20%.
    """
    rng, loans, payments = random.Random(seed), [], []
    for loan_id in range(6_000):
        grade_id = 1 + loan_id % 2
        observed_months = sample_observed_months(rng)
        months_paid = 0
        while (
            months_paid < observed_months
            and rng.random() >= (0.005, 0.03)[grade_id - 1]
        ):
            months_paid += 1
        status = (
            "Charged Off"
            if months_paid < observed_months
            else "Fully Paid" if months_paid == 36 else "Current"
        )
        balance = 3_600 - 100 * months_paid
        loans.append(
            {
                "loan_id": loan_id,
                "grade_id": grade_id,
                "loan_status_id": STATUS_ID[status],
                "decision_date": "2015-01-01",
            }
        )
        amounts = (
            {"recoveries": balance / 5, "out_prncp": 0}
            if status == "Charged Off"
            else {"out_prncp": balance}
        )
        last_payment_date = f"{2015 + months_paid // 12}-{1 + months_paid % 12:02d}-01"
        payments.append(
            {
                "loan_id": loan_id,
                "last_pymnt_d": last_payment_date,
                "total_rec_prncp": 100 * months_paid,
                **amounts,
            }
        )
    return source(
        lookup_code=make_lookup_rows("loan_status", *STATUSES)
        + make_lookup_rows("grade", "A", "G"),
        loan=loans,
        loan_terms=[
            {
                "loan_id": loan_id,
                "funded_amount": 3_600,
                "installment": 100,
                "int_rate": 0,
            }
            for loan_id in range(6_000)
        ],
        payment_status_snapshot=payments,
    )


def test_expected_losses_match_realized_losses_on_holdout_loans(spark, source):
    training_book = LoanBook.open(
        spark,
        write_simulated_book(source, 1, lambda rng: min(rng.randrange(1, 60), 36)),
    )
    holdout_book = LoanBook.open(spark, write_simulated_book(source, 2, lambda _: 0))
    empty_roll_rates_df = create_literal_df(
        spark, [], "grade_code string, loan_status string, chargeoff_chance double"
    )
    model = expected_loss.fit_loss_model(training_book, recognition_months=0)
    forecast_df = expected_loss.forecast_losses(
        holdout_book, model, empty_roll_rates_df
    )
    realized_loss_query = """
        SELECT ['A', 'G'][grade_id], sum(4 * recoveries)::DOUBLE
        FROM loan NATURAL JOIN payment_status_snapshot GROUP BY 1
    """
    realized_losses = dict(
        to_rows(
            run_duckdb(
                write_simulated_book(source, 2, lambda _: 36), realized_loss_query
            )
        )
    )
    assert dict(
        to_rows(forecast_df.groupBy("segment").sum("expected_loss"))
    ) == pytest.approx(realized_losses, rel=0.15)


@pytest.mark.parametrize("tables", DATASET_FIXTURES)
def test_expected_loss_does_not_exceed_exposure_for_open_loans(spark, request, tables):
    source_dir = request.getfixturevalue(tables)
    forecast_df = queries.expected_loss_forecast(spark, source_dir)
    assert_matches_sql(
        forecast_df.select(*forecast_df.columns[:6]), source_dir, sql.OPEN_LOANS
    )
    loans = forecast_df.toPandas()
    assert loans.default_chance.between(0, 1).all()
    assert (loans.default_chance[loans.loan_status == "Default"] == 1).all()
    assert loans.expected_loss.between(
        0, loans.exposure.astype(float) * loans.default_chance * (1 + 1e-9)
    ).all()


def test_first_payment_defaults_count_at_age_zero_and_hardship_and_settlement_adjust_loss(
    spark, source
):
    """Use 200 hardship loans that never paid and 1,800 one-month-old loans that repay no principal."""
    status_ids = [STATUS_ID["Charged Off"]] * 200 + [STATUS_ID["Current"]] * 1_800
    book = LoanBook.open(
        spark,
        source(
            lookup_code=make_lookup_rows("loan_status", *STATUSES),
            loan=[
                {"loan_id": loan_id, "loan_status_id": status_id}
                for loan_id, status_id in enumerate(status_ids)
            ],
            payment_status_snapshot=[
                {"loan_id": loan_id, "out_prncp": 100} for loan_id in (200, 201, 202)
            ],
            hardship_case=[{"loan_id": loan_id} for loan_id in range(201)],
            settlement_case=[{"loan_id": 202, "settlement_percentage": 40}],
        ),
    )
    model = expected_loss.fit_loss_model(book, recognition_months=0)
    assert model.by_grade.first()["hazards"][0] == pytest.approx(0.1)
    empty_roll_rates_df = create_literal_df(
        spark, [], "grade_code string, loan_status string, chargeoff_chance double"
    )
    forecast_df = expected_loss.forecast_losses(
        book, model, empty_roll_rates_df, months=1
    )
    hardship_prob = 1 - 0.9 ** (250 / 70.1)
    base_prob = 0.1
    assert_same_rows(
        forecast_df.select(
            "loan_id", "default_chance", "expected_loss", "balance_at_horizon"
        ),
        [
            (200, hardship_prob, 100 * hardship_prob, 100),
            (201, base_prob, 100 * base_prob, 100),
            (202, base_prob, 60 * base_prob, 100),
        ],
    )


def test_12_month_forecast_is_within_20_percent_of_observed_defaults(spark, data_dir):
    """Fit life tables and relative risks on the export only, and roll rates on the update feed's first quarter only."""
    book = LoanBook.open(spark, str(data_dir / "sf0.1"))
    first_quarter_book = book.replace(
        {"loan_update": book["loan_update"].where("exported_at < '2021-10-01'")}
    )
    model = expected_loss.fit_loss_model(book)
    roll_rates_df = compute_chargeoff_probabilities(first_quarter_book, [12])
    forecast_df = expected_loss.forecast_losses(book, model, roll_rates_df, months=12)
    _, expected, observed = expected_loss.backtest(
        forecast_df, UpdatedBook(book).changed_loans()
    ).first()
    assert observed > 100 and expected == pytest.approx(observed, rel=0.2)
