"""Compare an allocation with the current portfolio to recommend where to increase or reduce lending."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.numbers import zero_if_null, ratio
from creditloom.plans.allocation.cube import CELL_KEYS

EXPAND = "expand"
CONTAIN = "contain"
HOLD = "hold"


def compute_capital_shifts(allocation: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Compute the share of current ``exposure`` and allocated ``amount`` for each segment, purpose and region.

    ``advice`` is ``hold`` when the planned share is within the relative ``tolerance`` of the current share.
    """

    def compute_share(column: str) -> Column:
        return zero_if_null(
            ratio(F.col(column), F.sum(column).over(Window.partitionBy("dimension")))
        )

    return (
        allocation.unpivot(
            ["exposure", "amount", "margin"], list(CELL_KEYS), "dimension", "code"
        )
        .groupBy("dimension", "code")
        .agg(
            F.sum("exposure").alias("exposure"),
            F.sum("amount").alias("amount"),
            F.sum(F.col("amount") * F.col("margin")).alias("expected_margin"),
        )
        .withColumns(
            {
                "current_share": compute_share("exposure"),
                "planned_share": compute_share("amount"),
            }
        )
        .withColumn("advice", _advice("current_share", "planned_share", tolerance))
    )


def compare_to_base_scenario(
    allocations: DataFrame, is_base: Column, tolerance: float = 0.01
) -> DataFrame:
    """Add each cell's ``advice``, its amount delta from the base scenario (``moved``), and ``advice_changed``."""

    def get_baseline(column: str) -> Column:
        return F.max(F.when(is_base, F.col(column))).over(
            Window.partitionBy(*CELL_KEYS)
        )

    return allocations.withColumn(
        "advice", _advice("exposure", "amount", tolerance)
    ).withColumns(
        {
            "moved": F.col("amount") - get_baseline("amount"),
            "advice_changed": F.col("advice") != get_baseline("advice"),
        }
    )


def _advice(current_col: str, planned_col: str, tolerance: float) -> Column:
    return (
        F.when(F.col(planned_col) > F.col(current_col) * (1 + tolerance), EXPAND)
        .when(F.col(planned_col) < F.col(current_col) * (1 - tolerance), CONTAIN)
        .otherwise(HOLD)
    )
