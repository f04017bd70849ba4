"""Maximize an allocation's expected margin using Dantzig-Wolfe decomposition (1960) by region.

Each regional subproblem is solved greedily with a running sum: fund the best cells first, up to the quota.
The coupling constraints (capital, risk and segment quotas) enter the subproblems through *dual prices*.
Each iteration solves all regions and scenarios in one Spark pass and returns totals per region and segment.
The master problem finds the best feasible blend of the candidates so far and yields the next prices. Each
iteration also gives an upper bound, so the solver stops on the optimality gap, not a fixed iteration count.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from creditloom.functions.numbers import zero_if_null, ratio, total
from creditloom.plans.allocation.blending import solve_blend_weights
from creditloom.plans.allocation.cube import CELL_KEYS
from creditloom.plans.allocation.rules import Limits
from creditloom.sources.constants import literal_array
from creditloom.sources.store import TableStore

log = logging.getLogger(__name__)

DEFAULT_TOLERANCE = 1e-4
_NEGLIGIBLE_SHARE_OF_CAPITAL = 1e-12
_TRIAL_SCHEMA = (
    "scenario int, shift double, ceiling double, growth double, quota double, quotas map<string, double>,"
    " capital_price double, risk_price double, segment_prices map<string, double>, weights map<string, double>"
)


@dataclass(frozen=True)
class Scenario:
    """Allocation limits and an additive shift applied to every cell's margin per dollar."""

    limits: Limits
    margin_shift: float = 0.0


@dataclass(frozen=True)
class RegionAllocation:
    """The margin and coupling-constraint usage of a region's optimal allocation at one iteration's prices."""

    made_in_pass: int
    region: str
    margin: float
    usage: np.ndarray


class Solution:
    """A scenario's candidate allocations (``fills``), with the ``weights`` and ``margin`` of their best blend.

    Price, bound and usage vectors are ordered as: capital, risk above the ceiling, then segments with a quota.
    """

    def __init__(self, scenario: Scenario, segments: Iterable[str]) -> None:
        limits = scenario.limits
        self.scenario = scenario
        self.segments = [
            segment
            for segment in segments
            if limits.of_segment(segment) < limits.capital
        ]
        self.bounds = np.array(
            [limits.capital, 0.0, *map(limits.of_segment, self.segments)]
        )
        self.prices = [np.zeros(len(self.bounds))]
        self.fills: list[RegionAllocation] = []
        self.weights = np.zeros(0)
        self.margin, self.upper_bound = 0.0, math.inf

    def is_within(self, tolerance: float) -> bool:
        """Return whether the optimality gap is within tolerance or rounding error has stalled the prices."""
        max_gap = (
            tolerance * self.margin
            + _NEGLIGIBLE_SHARE_OF_CAPITAL * self.scenario.limits.capital
        )
        is_stalled = any(
            np.allclose(self.prices[-1], prior, rtol=1e-10, atol=1e-14)
            for prior in self.prices[:-1]
        )
        return self.upper_bound - self.margin <= max_gap or is_stalled

    def record(self, totals: Iterable[Row]) -> None:
        """Record totals at the latest prices, tighten the upper bound and re-solve the blend for the next prices."""
        region_totals: dict[str, np.ndarray] = defaultdict(
            lambda: np.zeros(1 + len(self.bounds))
        )
        for row in totals:
            segment_amounts = (
                row.amount * (row.segment == segment) for segment in self.segments
            )
            region_totals[row.region] += [
                row.gain,
                row.amount,
                row.excess,
                *segment_amounts,
            ]
        candidates = [
            RegionAllocation(len(self.prices) - 1, region, sums[0], sums[1:])
            for region, sums in region_totals.items()
        ]
        prices = self.prices[-1]
        bound = prices @ self.bounds + sum(
            candidate.margin - prices @ candidate.usage for candidate in candidates
        )
        self.upper_bound = min(self.upper_bound, float(bound))
        self.fills += candidates
        self._blend()

    def trial(
        self, scenario_id: int, iteration: int, weights: dict[str, float] | None = None
    ) -> tuple:
        """Return an iteration's subproblem parameters as a tuple matching ``_TRIAL_SCHEMA``."""
        limits = self.scenario.limits
        capital_price, risk_price, *segment_prices = self.prices[iteration].tolist()
        quotas = {
            region: min(quota, limits.capital)
            for region, quota in limits.region_quotas.items()
        }
        return (
            *(
                scenario_id,
                self.scenario.margin_shift,
                limits.risk_ceiling,
                limits.growth,
            ),
            *(min(limits.regional_quota, limits.capital), quotas),
            *(
                capital_price,
                risk_price,
                dict(zip(self.segments, segment_prices, strict=True)),
                weights,
            ),
        )

    def _blend(self) -> None:
        """Solve the master problem, capping each region's total weight at 1. Amounts are normalized for accuracy."""
        scale = max(self.scenario.limits.capital, 1.0)
        regions = np.array([candidate.region for candidate in self.fills], dtype=object)
        region_mask = np.array(sorted(set(regions)), dtype=object)[:, None] == regions
        margins = np.array([candidate.margin for candidate in self.fills])
        usage = (
            np.array([candidate.usage for candidate in self.fills])
            .reshape(-1, len(self.bounds))
            .T
        )
        bounds = np.concatenate([self.bounds / scale, np.ones(len(region_mask))])
        self.weights, prices = solve_blend_weights(
            margins / scale, np.vstack([usage / scale, region_mask]), bounds
        )
        self.margin = float(margins @ self.weights)
        self.prices.append(prices[: len(self.bounds)])


def solve(
    cube: DataFrame, scenarios: Sequence[Scenario], tolerance: float = DEFAULT_TOLERANCE
) -> list[Solution]:
    """Solve each scenario to within ``tolerance`` of its optimal margin. ``cube`` should be materialized."""
    segments = cube.agg(F.sort_array(F.collect_set("segment"))).first()[0]
    solutions = [Solution(scenario, segments) for scenario in scenarios]
    sums = [
        F.sum("amount").alias("amount"),
        *(F.sum(F.col("amount") * F.col(x)).alias(x) for x in ("gain", "excess")),
    ]
    while unsolved := {
        i: solution
        for i, solution in enumerate(solutions)
        if not solution.is_within(tolerance)
    }:
        allocated_df = _allocate_greedily(
            cube, [solution.trial(i, -1) for i, solution in unsolved.items()]
        )
        totals = defaultdict(list)
        for row in sorted(
            allocated_df.groupBy("scenario", "region", "segment").agg(*sums).collect()
        ):
            totals[row.scenario].append(row)
        for scenario_id, solution in unsolved.items():
            solution.record(totals[scenario_id])
    return solutions


def build_scenario_allocations(
    cube: DataFrame, solutions: Sequence[Solution]
) -> DataFrame:
    """Return one row per cell and zero-based ``scenario``, with its shifted ``margin`` and allocated ``amount``."""
    trial_weights: dict[tuple[int, int], dict[str, float]] = defaultdict(dict)
    for scenario_id, solution in enumerate(solutions):
        for candidate, weight in zip(
            solution.fills, solution.weights.tolist(), strict=True
        ):
            if weight:
                trial_weights[scenario_id, candidate.made_in_pass][
                    candidate.region
                ] = weight
    amounts = (
        _allocate_greedily(
            cube,
            [
                solutions[i].trial(i, iteration, weights)
                for (i, iteration), weights in trial_weights.items()
            ],
        )
        .groupBy("scenario", *CELL_KEYS)
        .agg(F.sum(F.col("amount") * F.col("weight")).alias("amount"))
    )
    params = [
        (i, solution.scenario.margin_shift, solution.scenario.limits.growth)
        for i, solution in enumerate(solutions)
    ]
    return (
        cube.select(
            "*",
            F.inline(
                literal_array(params, "scenario int, shift double, growth double")
            ),
        )
        .join(amounts, ["scenario", *CELL_KEYS], "left")
        .withColumn("margin", F.col("margin") + F.col("shift"))
        .withColumn(
            "amount",
            F.least(zero_if_null("amount"), F.col("exposure") * F.col("growth")),
        )
        .drop("shift", "growth")
    )


def build_allocation(cube: DataFrame, solution: Solution) -> DataFrame:
    """Return the cube with each cell's allocated ``amount`` for a single solution."""
    return build_scenario_allocations(cube, [solution]).drop("scenario")


def publish_allocation(
    allocation: DataFrame, store: TableStore, scenario_keys: Sequence[str] = ()
) -> DataFrame:
    """Publish an allocation, recording its expected margin and projected risk in the commit metadata.

    With ``scenario_keys``, the input holds several allocations and the metadata lists one entry per scenario.
    """
    staged = store.stage("allocation", allocation)
    amount = F.col("amount")
    metrics_df = (
        store.open(staged)
        .groupBy(*scenario_keys)
        .agg(
            total(amount * F.col("margin")).alias("expected_margin"),
            ratio(F.sum(amount * F.col("risky_share")), F.sum(amount)).alias(
                "projected_risk"
            ),
        )
    )
    metrics = [row.asDict() for row in sorted(metrics_df.collect())]
    store.commit(
        replace={"allocation": staged},
        notes={"outlook": metrics if scenario_keys else metrics[0]},
    )
    log.info("allocation outlook: %s", store.notes["outlook"])
    return store.read("allocation")


def _allocate_greedily(cube: DataFrame, trials: Sequence[tuple]) -> DataFrame:
    """Return the funded cells per trial, allocating each region's quota by descending price-adjusted margin."""
    margin = F.col("margin") + F.col("shift")
    excess_risk = F.col("risky_share") - F.col("ceiling")
    segment_price = zero_if_null(F.try_element_at("segment_prices", "segment"))
    score_window = Window.partitionBy("scenario", "region", "trial").orderBy(
        F.desc("score"), *CELL_KEYS
    )
    used_quota = zero_if_null(
        F.sum("amount").over(score_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    indexed_trials = [(trial_id, *trial) for trial_id, trial in enumerate(trials)]
    return (
        cube.select(
            "*", F.inline(literal_array(indexed_trials, f"trial int, {_TRIAL_SCHEMA}"))
        )
        .select(
            *(
                "scenario",
                "trial",
                *CELL_KEYS,
                margin.alias("gain"),
                excess_risk.alias("excess"),
            ),
            (
                margin
                - F.col("capital_price")
                - F.col("risk_price") * excess_risk
                - segment_price
            ).alias("score"),
            (F.col("exposure") * F.col("growth")).alias("amount"),
            F.coalesce(F.try_element_at("quotas", "region"), "quota").alias("quota"),
            F.when(F.isnull("weights"), 1.0)
            .otherwise(F.try_element_at("weights", "region"))
            .alias("weight"),
        )
        .filter((F.col("score") > 0) & (F.col("weight") > 0))
        .repartition("scenario", "region")
        .withColumn("amount", F.least("amount", F.col("quota") - used_quota))
        .filter(F.col("amount") > 0)
    )
