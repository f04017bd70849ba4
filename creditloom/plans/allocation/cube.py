"""Allocation model inputs: historical income and losses per cell."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.credit import is_risky
from creditloom.functions.numbers import zero_if_null, ratio
from creditloom.sources.book import LoanBook

CELL_KEYS = ("segment", "purpose", "region")


def aggregate_cells(book: LoanBook, *extra_keys: Column) -> DataFrame:
    """Aggregate additive measures by cell and ``extra_keys`` for funded loans that have an interest rate."""
    loans = book.loans_with(
        "loan_terms",
        "payment_status_snapshot",
        "application",
        "application_address",
        codes=["loan_status", "grade", "purpose", "state"],
    ).withColumnsRenamed(
        {"grade_code": "segment", "purpose_code": "purpose", "state_code": "region"}
    )
    for column in (*CELL_KEYS, "int_rate"):
        loans = loans.filter(F.col(column).isNotNull())
    return (
        loans.filter(F.col("funded_amount") > 0)
        .groupBy(*CELL_KEYS, *extra_keys)
        .agg(
            F.count("*").alias("loans"),
            F.count_if(is_risky()).alias("risky"),
            *(
                F.sum(column).alias(column)
                for column in (
                    "funded_amount",
                    "int_rate",
                    "recoveries",
                    "total_rec_prncp",
                )
            ),
        )
    )


def build_cube(cell_totals: DataFrame) -> DataFrame:
    """Roll up to one row per cell. ``margin`` is expected income minus expected loss, per dollar lent."""
    margin = F.col("avg_rate") / 100 - F.col("risky_share") * (
        1 - F.col("recovery_rate")
    )
    return (
        cell_totals.groupBy(*CELL_KEYS)
        .agg(
            F.sum("loans").alias("loans"),
            F.sum("funded_amount").alias("exposure"),
            ratio(F.sum("int_rate"), F.sum("loans")).alias("avg_rate"),
            ratio(F.sum("risky"), F.sum("loans")).alias("risky_share"),
            zero_if_null(ratio(F.sum("recoveries"), F.sum("total_rec_prncp"))).alias(
                "recovery_rate"
            ),
        )
        .withColumn("margin", margin)
    )


def total_exposure(cube: DataFrame) -> int:
    """Return the total exposure across all cells."""
    return cube.agg(F.sum("exposure")).first()[0] or 0


def exposure_by_region(cube: DataFrame) -> dict[str, int]:
    """Collect the exposure per region. The result size is bounded by the state lookup table."""
    return dict(cube.groupBy("region").sum("exposure").collect())


def with_forecast_losses(cube: DataFrame, forecast: DataFrame) -> DataFrame:
    """Replace each cell's historical risk and loss with the forecast for its open loans.

    Rates are annual, so the forecast should cover twelve months. Cells without open loans keep historical values.
    """
    cell_exposure = F.sum("exposure")
    cell_forecast = forecast.groupBy(*CELL_KEYS).agg(
        ratio(F.sum(F.col("default_chance") * F.col("exposure")), cell_exposure).alias(
            "coming_risk"
        ),
        ratio(F.sum("expected_loss"), cell_exposure).alias("coming_loss"),
    )
    overrides = {
        "risky_share": F.coalesce("coming_risk", "risky_share"),
        "margin": F.coalesce(F.col("avg_rate") / 100 - F.col("coming_loss"), "margin"),
    }
    return (
        cube.join(cell_forecast, list(CELL_KEYS), "left")
        .withColumns(overrides)
        .select(*cube.columns)
    )
