"""Allocation jobs that read from a source directory and apply the default limits."""

from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.dates import real_date
from creditloom.plans.allocation.cube import (
    CELL_KEYS,
    aggregate_cells,
    build_cube,
    total_exposure,
)
from creditloom.plans.allocation.growth import BASE_RISK_LIMIT_PCT, growth_limits
from creditloom.plans.allocation.optimum import (
    Scenario,
    build_allocation,
    build_scenario_allocations,
    publish_allocation,
    solve,
)
from creditloom.plans.allocation.rules import Limits, check_allocations
from creditloom.plans.allocation.shifts import (
    compute_capital_shifts,
    compare_to_base_scenario,
)
from creditloom.runtime.scratch import materialize
from creditloom.sources.book import LoanBook
from creditloom.sources.constants import literal_array, create_literal_df
from creditloom.sources.store import TableStore

RATE_SHIFTS = (-2, -1, 0, 1, 2)
RISK_LIMITS_PCT = (2, 4, 6, 8, 10)

_INPUTS = (*CELL_KEYS, "exposure", "risky_share", "margin")


def allocation_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute exposure, rate, risk, recovery and margin by segment, purpose and region."""
    return build_cube(aggregate_cells(LoanBook.open(spark, source_dir)))


def allocation_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate each year's actual lending against the limits, using 10% of total exposure as capital."""
    year = F.year(real_date("application_date")).alias("year")
    yearly_totals = materialize(
        aggregate_cells(LoanBook.open(spark, source_dir), year), "cells"
    )
    cube = build_cube(yearly_totals)
    plans = yearly_totals.filter(F.col("year").isNotNull()).withColumnRenamed(
        "funded_amount", "amount"
    )
    return check_allocations(
        plans, cube, _default_limits(total_exposure(cube) / 10, 0.14), ["year"]
    )


def allocation_optimum(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute and publish the optimal allocation of half the exposure under a 4% risk ceiling."""
    cube = materialize(allocation_cube(spark, source_dir), "cube")
    (solution,) = solve(
        cube, [Scenario(_default_limits(total_exposure(cube) / 2, 0.04))]
    )
    allocation = build_allocation(cube, solution).select(*_INPUTS, "amount")
    return publish_allocation(allocation, TableStore.in_scratch(spark, "allocation"))


def allocation_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the optimal allocation with the current portfolio by segment, purpose and region."""
    return compute_capital_shifts(allocation_optimum(spark, source_dir))


def allocation_sensitivity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the optimal margin on half the exposure for each rate shift (percentage points) and risk ceiling."""
    cube = materialize(allocation_cube(spark, source_dir), "cube")
    capital = total_exposure(cube) / 2
    grid = list(product(RATE_SHIFTS, RISK_LIMITS_PCT))
    solutions = solve(
        cube,
        [
            Scenario(_default_limits(capital, limit / 100), shift / 100)
            for shift, limit in grid
        ],
    )
    results = dict(zip(grid, solutions, strict=True))
    # Solutions to tighter scenarios remain feasible, so take the max to stay monotonic despite solver tolerance.
    rows = [
        (
            shift,
            limit,
            max(
                results[params].margin
                for params in grid
                if params[0] <= shift and params[1] <= limit
            ),
        )
        for shift, limit in grid
    ]
    return create_literal_df(
        spark, rows, "rate_shift int, risk_limit_pct int, best_margin double"
    )


def allocation_quota_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute and publish the optimal allocation under per-region and per-segment quotas, letting cells double."""
    cube = materialize(allocation_cube(spark, source_dir), "cube")
    limits = growth_limits(cube)
    (solution,) = solve(cube, [Scenario(limits)])
    quotas = [quota.alias(name) for name, quota in limits.quota_columns().items()]
    allocation = build_allocation(cube, solution).select(*_INPUTS, *quotas, "amount")
    return publish_allocation(allocation, TableStore.in_scratch(spark, "allocation"))


def allocation_scenario_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish how each cell's amount and recommendation in the growth plan vary with rates and the risk ceiling."""
    cube = materialize(allocation_cube(spark, source_dir), "cube")
    limits = growth_limits(cube)
    grid = list(product(RATE_SHIFTS, RISK_LIMITS_PCT))
    solutions = solve(
        cube,
        [
            Scenario(replace(limits, risk_ceiling=limit / 100), shift / 100)
            for shift, limit in grid
        ],
    )
    params = F.get(
        literal_array(grid, "rate_shift int, risk_limit_pct int"), "scenario"
    )
    allocations = (
        build_scenario_allocations(cube, solutions)
        .withColumn("terms", params)
        .select("terms.*", *_INPUTS, "amount")
    )
    deltas = compare_to_base_scenario(
        allocations,
        (F.col("rate_shift") == 0) & (F.col("risk_limit_pct") == BASE_RISK_LIMIT_PCT),
    )
    return publish_allocation(
        deltas,
        TableStore.in_scratch(spark, "scenarios"),
        ["rate_shift", "risk_limit_pct"],
    )


def _default_limits(capital: float, risk_ceiling: float) -> Limits:
    """Build limits that cap each region at 10% of the capital."""
    return Limits(capital, capital / 10, risk_ceiling)
