"""Expected loss of open loans: probability of default (PD) x exposure at default (EAD) x loss given default (LGD).

Default timing comes from a life table per grade, in which repaid and active loans are right-censored.
The baseline hazard is scaled by empirical relative risks for the applicant's DTI, income, home ownership and
employment length, the vintage and any prior hardship. Delinquent loans are first subject to the charge-off
probability of their status. For a loan under a settlement, LGD is the fraction that the settlement forgives.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.credit import (
    CHARGED_OFF,
    DELINQUENT_STATUSES,
    FULLY_PAID,
    LOST_STATUSES,
    dti_bucket,
    has_status,
    income_bracket,
    is_lost,
)
from creditloom.functions.dates import calendar_months_between, real_date
from creditloom.functions.numbers import clamp, zero_if_null, ratio, total
from creditloom.functions.text import folded
from creditloom.operators.merge import null_safe_join
from creditloom.operators.sizing import broadcast_if_small
from creditloom.plans.portfolio.losses import net_recovery, unpaid_principal
from creditloom.runtime.scratch import materialize
from creditloom.runtime.session import run_concurrently
from creditloom.sources.book import LoanBook, has_row
from creditloom.sources.constants import literal_array
from creditloom.sources.schema import code_column, id_column

BAND_MONTHS = 6
NUM_BANDS = 14
_LAST_BAND_START = (NUM_BANDS - 1) * BAND_MONTHS

# Lookups included in the forecast, mapped to the allocation model's column names.
_LOOKUP_OUTPUT_COLUMNS = {
    "grade": "segment",
    "purpose": "purpose",
    "state": "region",
    "loan_status": "loan_status",
}

# Prior weights for shrinking each grade's estimates towards those of the whole book.
_PRIOR_LOAN_MONTHS = 500
_PRIOR_LOST_LOANS = 20
# Pseudocount added to both observed and expected defaults to shrink relative risks towards 1.
_PRIOR_DEFAULTS = 50

_RISK_FACTOR_TABLES = ("applicant_snapshot", "employment", "hardship_case")
_RISK_FACTOR_LOOKUPS = ("home_ownership", "emp_length")


@dataclass(frozen=True)
class LossModel:
    """Materialized ``life_tables`` by grade, and the relative risk of each risk factor, such as ``hardship=true``."""

    by_grade: DataFrame
    relative_risks: Mapping[str, float]


def fit_loss_model(book: LoanBook, recognition_months: int = 5) -> LossModel:
    """Fit the life tables and relative risks (observed defaults over those expected from grade and age).

    A default is recognized ``recognition_months`` after the last payment: one month until the next is due, plus 120
    days past due. An active loan's latest months cannot show a default yet, so they are excluded from time at risk.
    """
    is_active = ~has_status(FULLY_PAID, *LOST_STATUSES)
    observed_age = F.when(is_active, F.col("age") - recognition_months).otherwise(
        F.col("age")
    )
    loans = _with_age(_get_loans_with_risk_factors(book)).withColumn(
        "age", observed_age
    )
    has_loss = is_lost() & (unpaid_principal() > 0)
    history = loans.select(
        *(
            "grade_code",
            "age",
            F.array_compact(F.array(*_build_risk_factors())).alias("traits"),
            is_lost().alias("is_lost"),
        ),
        F.when(has_loss, unpaid_principal()).alias("unpaid"),
        F.when(has_loss, net_recovery()).alias("recovered"),
    )
    history = materialize(history, "loan-history")
    by_grade = materialize(life_tables(history), "life-tables")
    expected_by_band = F.transform(
        "hazards", lambda hazard, band: hazard * _months_observed(band)
    )
    expected_defaults = F.sum(
        F.col("loans")
        * F.aggregate(expected_by_band, F.lit(0.0), lambda acc, x: acc + x)
    )
    by_risk_factor = (
        history.withColumn("trait", F.explode("traits"))
        .groupBy("grade_code", "age", "trait")
        .agg(F.count("*").alias("loans"), F.count_if("is_lost").alias("lost"))
    )
    relative_risks = (
        null_safe_join(
            by_risk_factor, broadcast_if_small(by_grade), ["grade_code"], "inner"
        )
        .groupBy("trait")
        .agg((F.sum("lost") + _PRIOR_DEFAULTS) / (expected_defaults + _PRIOR_DEFAULTS))
    )
    return LossModel(by_grade, dict(relative_risks.collect()))


def life_tables(history: DataFrame) -> DataFrame:
    """Estimate each grade's monthly default ``hazards`` by loan age band, and its ``loss_given_default``.

    The last band is open-ended. A band with no observations in any grade falls back to the grade's overall hazard.
    """

    def pooled_ratio(numerator: str, denominator: str, partition_column: str) -> Column:
        return ratio(
            *(
                F.sum(name).over(Window.partitionBy(partition_column))
                for name in (numerator, denominator)
            )
        )

    prior_hazard = zero_if_null(
        F.coalesce(
            pooled_ratio("defaults", "months", "band"),
            pooled_ratio("defaults", "months", "grade_code"),
        )
    )
    hazard = (F.col("defaults") + _PRIOR_LOAN_MONTHS * prior_hazard) / (
        F.col("months") + _PRIOR_LOAN_MONTHS
    )
    grade_recovery = zero_if_null(ratio(F.col("recovered"), F.col("unpaid"))) * F.col(
        "losses"
    )
    prior_recovery = (
        zero_if_null(pooled_ratio("recovered", "unpaid", "band")) * _PRIOR_LOST_LOANS
    )
    severity = clamp(
        1 - (grade_recovery + prior_recovery) / (F.col("losses") + _PRIOR_LOST_LOANS),
        0,
        1,
    )
    return (
        _aggregate_loss_experience(history)
        .withColumns({"hazard": hazard, "severity": severity})
        .groupBy("grade_code")
        .agg(
            F.sort_array(F.collect_list(F.struct("band", "hazard")))["hazard"].alias(
                "hazards"
            ),
            F.max("severity").alias("loss_given_default"),
        )
    )


def forecast_losses(
    book: LoanBook,
    loss_model: LossModel,
    chargeoff_probabilities: DataFrame,
    months: int = 60,
) -> DataFrame:
    """Forecast each open loan's ``default_chance`` and ``expected_loss`` over ``months``, with its allocation cell.

    ``chargeoff_probabilities`` has a ``chargeoff_chance`` per ``grade_code`` and ``loan_status``. A loan in default
    counts as an immediate loss. Others amortize on schedule until default; without terms, the balance is constant.
    ``balance_at_horizon`` is the scheduled balance after the last month. It is still at risk, and increasing
    ``months`` brings it into the forecast. A loan's monthly rows are aggregated in the task that generates them.
    """
    by_grade = loss_model.by_grade.select(
        "grade_code",
        "loss_given_default",
        _build_survival_curve(months).alias("survival"),
    )
    by_status = chargeoff_probabilities.select(
        "grade_code", F.col("loan_status").alias("loan_status_code"), "chargeoff_chance"
    )
    write_jobs = {
        "grade": partial(materialize, by_grade, "hazards"),
        "status": partial(materialize, by_status, "rolls"),
    }
    model_tables = {
        name: broadcast_if_small(df)
        for name, df in run_concurrently(book.spark, write_jobs).items()
    }
    loans = null_safe_join(
        _get_open_loans(book), model_tables["grade"], ["grade_code"], "left"
    )
    loans = null_safe_join(
        loans, model_tables["status"], ["grade_code", "loan_status_code"], "left"
    )

    immediate_pd = zero_if_null(
        F.when(is_lost(), 1.0).when(
            has_status(*DELINQUENT_STATUSES), F.col("chargeoff_chance")
        )
    )
    forgiven_fraction = clamp(
        1 - F.col("settlement_percentage").cast("double") / 100, 0, 1
    )
    risk_by_factor = F.map_from_entries(
        literal_array(loss_model.relative_risks.items(), "trait string, risk double")
    )
    relative_risk = math.prod(
        F.coalesce(F.try_element_at(risk_by_factor, factor), F.lit(1.0))
        for factor in _build_risk_factors()
    )
    severity = F.coalesce(forgiven_fraction, "loss_given_default", F.lit(1.0))
    risk_columns = {
        "at_once": immediate_pd,
        "risk": relative_risk,
        "loss_given_default": severity,
    }
    passthrough_columns = [
        "out_prncp",
        "at_once",
        "loss_given_default",
        "balance_at_horizon",
        *map(id_column, _LOOKUP_OUTPUT_COLUMNS),
    ]
    marginal_pd = (1 - F.col("at_once")) * F.col("default_chance")
    forecast = (
        _project_loan_months(loans.withColumns(risk_columns), months)
        .groupBy("loan_id", *passthrough_columns)
        .agg(
            F.sum(marginal_pd).alias("later"),
            F.sum(marginal_pd * F.col("balance")).alias("defaulted_later"),
        )
    )
    expected_default_balance = F.col("at_once") * F.col("out_prncp") + F.col(
        "defaulted_later"
    )
    return book.catalog.with_codes(forecast, *_LOOKUP_OUTPUT_COLUMNS).select(
        "loan_id",
        *(
            F.col(code_column(lookup)).alias(name)
            for lookup, name in _LOOKUP_OUTPUT_COLUMNS.items()
        ),
        F.col("out_prncp").alias("exposure"),
        F.least(F.col("at_once") + F.col("later"), F.lit(1.0)).alias("default_chance"),
        "loss_given_default",
        (expected_default_balance * F.col("loss_given_default")).alias("expected_loss"),
        "balance_at_horizon",
    )


def backtest(forecast: DataFrame, later_book: LoanBook) -> DataFrame:
    """Return one row comparing ``expected_defaults`` to actual ``defaults`` for forecast ``loans`` in ``later_book``."""
    outcomes = later_book.loans_with(codes=["loan_status"]).select(
        "loan_id", is_lost().alias("is_lost")
    )
    return forecast.join(outcomes, "loan_id").agg(
        F.count("*").alias("loans"),
        total("default_chance").alias("expected_defaults"),
        F.count_if("is_lost").alias("defaults"),
    )


def _get_loans_with_risk_factors(book: LoanBook, *tables: str) -> DataFrame:
    tables = ("loan_terms", "payment_status_snapshot", *_RISK_FACTOR_TABLES, *tables)
    return book.loans_with(
        *tables, codes=["loan_status", "grade", *_RISK_FACTOR_LOOKUPS]
    )


def _build_risk_factors() -> list[Column]:
    """Build labels such as ``income=40-60k``, null if unknown. Brackets, years and the catalog bound the cardinality.

    The absence of hardship is not a factor: a closed loan's history is complete, but an open loan may still enter one.
    """
    values = {
        "dti": dti_bucket(F.col("dti")),
        "income": income_bracket(F.col("annual_inc")),
        "hardship": has_row("hardship_case"),
        "vintage": F.year(real_date("decision_date")),
        **{lookup: F.col(code_column(lookup)) for lookup in _RISK_FACTOR_LOOKUPS},
    }
    return [
        F.concat(F.lit(f"{name}="), value.cast("string"))
        for name, value in values.items()
    ]


def _months_observed(band: Column) -> Column:
    months_since_band_start = F.greatest(
        F.col("age") + 1 - band * BAND_MONTHS, F.lit(0)
    )
    return F.when(
        band < NUM_BANDS - 1, F.least(months_since_band_start, F.lit(BAND_MONTHS))
    ).otherwise(months_since_band_start)


def _aggregate_loss_experience(history: DataFrame) -> DataFrame:
    """Aggregate loan ``months`` at risk and ``defaults`` by grade and age band, with each grade's recovery totals."""
    by_age = history.groupBy("grade_code", "age").agg(
        F.count("*").alias("loans"),
        F.count_if("is_lost").alias("lost"),
        F.count("unpaid").alias("losses"),
        *(F.sum(name).alias(name) for name in ("unpaid", "recovered")),
    )
    band, age = F.col("band"), F.col("age")
    return (
        by_age.withColumn("band", F.explode(F.sequence(F.lit(0), F.lit(NUM_BANDS - 1))))
        .groupBy("grade_code", "band")
        .agg(
            F.sum(F.col("loans") * _months_observed(band)).alias("months"),
            zero_if_null(
                F.sum(F.when(_get_age_band(age) == band, F.col("lost")))
            ).alias("defaults"),
            *(F.sum(name).alias(name) for name in ("losses", "unpaid", "recovered")),
        )
    )


def _get_open_loans(book: LoanBook) -> DataFrame:
    is_closed = folded("code").isin(FULLY_PAID.lower(), CHARGED_OFF.lower())
    loans = _get_loans_with_risk_factors(
        book, "application", "application_address", "settlement_case"
    )
    loans = book.catalog.attach(loans, "loan_status", is_closed=is_closed)
    return loans.filter(
        (F.col("out_prncp") > 0) & ~F.coalesce("is_closed", F.lit(False))
    )


def _build_survival_curve(months: int) -> Column:
    """Build an array of a grade's survival probabilities at the start of each month of loan age."""

    def append_next_month(curve: Column, age: Column) -> Column:
        return F.array_append(
            curve, F.get(curve, age) * (1 - F.get("hazards", _get_age_band(age)))
        )

    ages = F.sequence(F.lit(0), F.lit(_LAST_BAND_START + months))
    return F.aggregate(ages, F.lit([1.0]), append_next_month)


def _project_loan_months(loans: DataFrame, months: int) -> DataFrame:
    """Explode each loan into one row per month with a positive ``balance``, adding that month's ``default_chance``."""
    principal, monthly_rate, principal_payment, month = map(
        F.col, ("owed", "rate", "repayment", "month")
    )
    terms = {
        "owed": F.col("out_prncp").cast("double"),
        "rate": F.greatest(F.col("int_rate").cast("double") / 1200, F.lit(0.0)),
        # Age can be capped because the hazard is constant within the last band.
        "age": F.least(zero_if_null("age"), F.lit(_LAST_BAND_START)),
    }
    # Principal payments grow as interest declines, so the first one gives an upper bound on the remaining term.
    last_month = F.least(
        F.try_divide(principal, principal_payment), F.lit(months - 1)
    ).cast("int")

    def balance_after(elapsed_months: Column) -> Column:
        return principal - principal_payment * F.coalesce(
            F.try_divide(F.expm1(elapsed_months * F.col("growth")), monthly_rate),
            elapsed_months,
        )

    def survival_after(elapsed_months: Column) -> Column:
        return F.pow(
            ratio(
                F.get("survival", F.col("age") + elapsed_months),
                F.get("survival", "age"),
            ),
            "risk",
        )

    return (
        _with_age(loans)
        .withColumns(terms)
        .withColumn(
            "repayment",
            F.greatest(F.col("installment") - principal * monthly_rate, F.lit(0.0)),
        )
        .withColumn("growth", F.log1p(monthly_rate))
        .withColumn(
            "balance_at_horizon", F.greatest(balance_after(F.lit(months)), F.lit(0.0))
        )
        .withColumn("month", F.explode(F.sequence(F.lit(0), last_month)))
        .withColumn("balance", balance_after(month))
        .withColumn(
            "default_chance",
            zero_if_null(survival_after(month) - survival_after(month + 1)),
        )
        .filter(F.col("balance") > 0)
    )


def _with_age(loans: DataFrame) -> DataFrame:
    """Add ``age``, the number of months from the decision date to the last payment.

    If the dates are missing or inconsistent, fall back to the amount paid divided by the installment. The age is
    never null, and a loan with no payments has age 0.
    """
    months = calendar_months_between("decided", "last_paid")
    installments_paid = ratio(
        zero_if_null("total_rec_prncp") + zero_if_null("total_rec_int"),
        F.col("installment"),
    )
    age_from_payments = F.round(clamp(installments_paid, 0, _LAST_BAND_START)).cast(
        "int"
    )
    loans_with_dates = loans.withColumns(
        {"decided": real_date("decision_date"), "last_paid": real_date("last_pymnt_d")}
    )
    return loans_with_dates.withColumn(
        "age", F.coalesce(F.when(months >= 0, months), age_from_payments, F.lit(0))
    )


def _get_age_band(age: Column) -> Column:
    return F.least((age / BAND_MONTHS).cast("int"), F.lit(NUM_BANDS - 1))
