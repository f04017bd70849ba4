"""Allocation constraints and validation."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.numbers import ratio
from creditloom.plans.allocation.cube import CELL_KEYS


@dataclass(frozen=True)
class Limits:
    """Caps on total, per-region and per-segment lending, and on the amount-weighted risky share.

    ``region_quotas`` and ``segment_quotas`` override the default quotas. A cell can be allocated up to
    ``growth`` times its exposure.
    """

    capital: float
    regional_quota: float
    risk_ceiling: float
    segment_quota: float = math.inf
    region_quotas: Mapping[str, float] = field(default_factory=dict)
    segment_quotas: Mapping[str, float] = field(default_factory=dict)
    growth: float = 1.0

    def __post_init__(self) -> None:
        overrides = (*self.region_quotas.values(), *self.segment_quotas.values())
        if (
            min(
                self.capital,
                self.regional_quota,
                self.segment_quota,
                self.growth,
                *overrides
            )
            < 0
        ):
            raise ValueError("capital, quotas and growth must not be negative")

    def of_segment(self, segment: str) -> float:
        return self.segment_quotas.get(segment, self.segment_quota)

    def quota_columns(self) -> dict[str, Column]:
        """Return column expressions for each row's ``region_quota`` and ``segment_quota``."""

        def resolve_quota(
            column: str, overrides: Mapping[str, float], default: float
        ) -> Column:
            cases = (
                F.when(F.col(column) == name, float(amount))
                for name, amount in overrides.items()
            )
            return F.coalesce(*cases, F.lit(float(default)))

        return {
            "region_quota": resolve_quota(
                "region", self.region_quotas, self.regional_quota
            ),
            "segment_quota": resolve_quota(
                "segment", self.segment_quotas, self.segment_quota
            ),
        }


def check_allocations(
    plans: DataFrame, cube: DataFrame, limits: Limits, plan_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the ``actual`` value and ``bound`` per plan and rule. The ``objective`` row holds the expected margin.

    ``plans`` has an ``amount`` per cell, and ``plan_keys`` identify each plan. Amounts in cells missing
    from the cube count toward the budget and quota, but contribute no margin or risk.
    """
    amount = F.col("amount")
    cell_metrics = cube.select(*CELL_KEYS, "risky_share", "margin")
    enriched_df = plans.select(*plan_keys, *CELL_KEYS, "amount").join(
        cell_metrics, list(CELL_KEYS), "left"
    )

    def build_rule(name: str, actual: Column, bound: Column | float | None) -> Column:
        fields = actual.cast("double").alias("actual"), F.lit(bound).cast(
            "double"
        ).alias("bound")
        return F.struct(F.lit(name).alias("rule"), *fields)

    region_rules = F.array(
        build_rule("quota", F.sum(amount), limits.quota_columns()["region_quota"])
    )
    plan_rules = F.array(
        build_rule("budget", F.sum(amount), limits.capital),
        build_rule(
            "risk",
            ratio(F.sum(amount * F.col("risky_share")), F.sum(amount)),
            limits.risk_ceiling,
        ),
        build_rule("nonnegative", F.count_if(amount < 0), 0),
        build_rule("objective", F.sum(amount * F.col("margin")), None),
    )
    return (
        enriched_df.groupingSets(
            [[*plan_keys, "region"], list(plan_keys)], *plan_keys, "region"
        )
        .agg(
            F.when(F.grouping("region") == 0, region_rules)
            .otherwise(plan_rules)
            .alias("rules")
        )
        .select(*plan_keys, "region", F.inline("rules"))
        .select(
            *plan_keys,
            "rule",
            "region",
            "actual",
            "bound",
            (F.col("actual") <= F.col("bound")).alias("satisfied")
        )
    )


def check_segments(
    plans: DataFrame, limits: Limits, plan_keys: Sequence[str] = ()
) -> DataFrame:
    """Check the ``actual`` amount against the segment quota (``bound``) for each plan and segment."""
    segment_totals = plans.groupBy(*plan_keys, "segment").agg(
        F.sum("amount").cast("double").alias("actual")
    )
    totals_with_quotas = segment_totals.withColumn(
        "bound", limits.quota_columns()["segment_quota"]
    )
    return totals_with_quotas.withColumn("satisfied", F.col("actual") <= F.col("bound"))
