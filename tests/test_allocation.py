import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditloom.plans.allocation import queries, sql
from creditloom.plans.allocation.cube import CELL_KEYS, with_forecast_losses
from creditloom.plans.allocation.optimum import (
    Scenario,
    build_allocation,
    build_scenario_allocations,
    publish_allocation,
    solve,
)
from creditloom.plans.allocation.rules import Limits, check_allocations
from creditloom.plans.allocation.shifts import compute_capital_shifts
from creditloom.sources.constants import create_literal_df
from tests.compare import assert_same_rows, run_duckdb, to_rows

CUBE_SCHEMA = "segment string, purpose string, region string, exposure bigint, risky_share double, margin double"


def brute_force_optimum(cells: list[tuple], scenario: Scenario) -> float:
    """Return the optimal objective value by enumerating every vertex of the feasible region."""
    segments, _, regions, exposure, risk, margin = map(
        np.array, zip(*cells, strict=True)
    )
    n_cells, limits = len(cells), scenario.limits
    constraints = [(-row, 0) for row in np.eye(n_cells)] + list(
        zip(np.eye(n_cells), limits.growth * exposure, strict=True)
    )
    constraints += [
        (regions == region, limits.region_quotas.get(region, limits.regional_quota))
        for region in set(regions)
    ]
    constraints += [
        (segments == name, limits.of_segment(name))
        for name in set(segments)
        if limits.of_segment(name) < np.inf
    ]
    constraints += [(np.ones(n_cells), limits.capital), (risk - limits.risk_ceiling, 0)]
    lhs, rhs = (np.array(side, dtype=float) for side in zip(*constraints, strict=True))
    active_sets = np.array(list(combinations(range(len(constraints)), n_cells)))
    active_sets = active_sets[np.abs(np.linalg.det(lhs[active_sets])) > 1e-12]
    vertices = np.linalg.solve(lhs[active_sets], rhs[active_sets][..., None])[..., 0]
    return (
        vertices[(vertices @ lhs.T <= rhs + 1e-7).all(axis=1)]
        @ (margin + scenario.margin_shift)
    ).max()


def dual_bound(cube, limits: Limits, margin_shift: float = 0.0) -> float:
    """Return the tightest Lagrangian upper bound, using ternary search on the risk multiplier and greedy allocation."""

    def evaluate_dual(multiplier: float) -> float:
        scores = (
            cube.margin
            + margin_shift
            - multiplier * (cube.risky_share - limits.risk_ceiling)
        ).tolist()
        capital = limits.capital
        quotas = dict.fromkeys(cube.region, limits.regional_quota)
        objective = 0.0
        for score, region, exposure in sorted(
            zip(scores, cube.region, cube.exposure, strict=True), reverse=True
        ):
            amount = min(exposure, quotas[region], capital) if score > 0 else 0
            capital, quotas[region], objective = (
                capital - amount,
                quotas[region] - amount,
                objective + score * amount,
            )
        return objective

    low, high = 0.0, 1_000.0
    for _ in range(50):
        left = (2 * low + high) / 3
        right = (low + 2 * high) / 3
        low, high = (
            (low, right)
            if evaluate_dual(left) <= evaluate_dual(right)
            else (left, high)
        )
    return evaluate_dual(high)


@pytest.mark.parametrize("seed", range(4))
def test_optimum_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    cells = [
        (
            str(n),
            "p",
            rng.choice("NS"),
            rng.randrange(1, 100),
            rng.choice([0, 0.05, 0.3, 1]),
            rng.choice([-0.1, 0.01, 0.2, 0.2]),
        )
        for n in range(6)
    ]
    scenarios = [
        Scenario(Limits(capital, quota, ceiling), shift)
        for capital, quota in [(0, 0), (90, 60), (1_000, 1_000)]
        for ceiling in (0, 0.05, 0.2, 1)
        for shift in (-0.5, 0, 0.15)
    ]
    solutions = solve(create_literal_df(spark, cells, CUBE_SCHEMA), scenarios)
    expected = [brute_force_optimum(cells, scenario) for scenario in scenarios]
    assert [solution.margin for solution in solutions] == pytest.approx(
        expected, rel=1e-4, abs=1e-6
    )


@pytest.mark.parametrize("seed", range(2))
def test_optimum_with_quota_overrides_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    cells = [
        (
            segment,
            "p",
            region,
            rng.randrange(1, 100),
            rng.random() / 4,
            rng.uniform(-0.05, 0.2),
        )
        for segment in "ABa"
        for region in "NS"
    ]
    scenarios = [
        Scenario(
            Limits(
                200,
                150,
                ceiling,
                default_segment_quota,
                {"N": north_quota},
                {"A": 90, "B": 0 if north_quota == 10 else 70},
                growth=2,
            )
        )
        for ceiling in (0.08, 0.15, 1)
        for default_segment_quota in (20, np.inf)
        for north_quota in (10, 120)
    ]
    cube_df = create_literal_df(spark, cells, CUBE_SCHEMA)
    margins_df = (
        build_scenario_allocations(cube_df, solve(cube_df, scenarios))
        .groupBy("scenario")
        .agg(F.expr("sum(amount * margin)"))
    )
    expected = {
        i: brute_force_optimum(cells, scenario) for i, scenario in enumerate(scenarios)
    }
    assert dict(to_rows(margins_df)) == pytest.approx(expected, rel=1e-4, abs=1e-6)


def test_scenarios_satisfy_quotas_and_report_changes_from_baseline(spark, sample_dir):
    plan = (
        queries.allocation_quota_plan(spark, sample_dir)
        .toPandas()
        .set_index(list(CELL_KEYS))
        .sort_index()
    )
    capital = plan.exposure.sum() / 2
    region_quotas = 0.6 * plan.exposure.groupby("region").transform("sum")
    segment_quotas = [
        {"A": 0.4, "B": 0.35, "C": 0.2}.get(cell[0], 0.03) * capital
        for cell in plan.index
    ]
    assert np.allclose(plan.region_quota, region_quotas) and np.allclose(
        plan.segment_quota, segment_quotas
    )

    moves = (
        queries.allocation_scenario_moves(spark, sample_dir)
        .toPandas()
        .set_index(list(CELL_KEYS))
        .sort_index()
    )
    scenarios = dict(list(moves.groupby(["rate_shift", "risk_limit_pct"])))
    tolerance = capital * 1e-9
    baseline = scenarios[0, 8]
    assert len(scenarios) == 25 and (
        baseline.amount @ baseline.margin
    ) == pytest.approx(plan.amount @ plan.margin, rel=2e-4)
    for (shift, limit), cells in scenarios.items():
        amount = cells.amount
        assert np.allclose(cells.margin, plan.margin + shift / 100) and np.allclose(
            cells.moved, amount - baseline.amount
        )
        assert (
            amount.between(0, 2 * plan.exposure).all()
            and amount.sum() <= capital + tolerance
        )
        assert (
            amount.groupby("region").transform("sum") - tolerance <= region_quotas
        ).all()
        assert (
            amount.groupby("segment").transform("sum") - tolerance <= segment_quotas
        ).all()
        assert amount @ (cells.risky_share - limit / 100) <= tolerance
        is_increase = amount > 1.01 * plan.exposure
        is_decrease = amount < 0.99 * plan.exposure
        expected_advice = np.select(
            [is_increase, is_decrease], ["expand", "contain"], "hold"
        )
        assert (cells.advice == expected_advice).all() and (
            cells.advice_changed == (baseline.advice != expected_advice)
        ).all()


def test_forecast_losses_replace_historical_losses_for_cells_with_open_loans(spark):
    history = [(segment, "p", "N", 10.0, 0.5, -0.3) for segment in "AB"]
    key_schema = "segment string, purpose string, region string"
    cube_df = create_literal_df(
        spark,
        history,
        f"{key_schema}, avg_rate double, risky_share double, margin double",
    )
    loans = [
        ("A", "p", "N", 100, 0.1, 5.0),
        ("A", "p", "N", 300, 0.02, 3.0),
        ("C", "p", "N", 1, 1.0, 1.0),
    ]
    forecast_df = create_literal_df(
        spark,
        loans,
        f"{key_schema}, exposure int, default_chance double, expected_loss double",
    )
    assert_same_rows(
        with_forecast_losses(cube_df, forecast_df),
        [("A", "p", "N", 10.0, 0.04, 0.08), history[1]],
    )


def test_funds_safe_cell_with_negative_margin_to_offset_risk(spark, store):
    cube_df = create_literal_df(
        spark,
        [("A", "p", "N", 100, 0.0, -0.01), ("G", "p", "N", 100, 0.5, 0.3)],
        CUBE_SCHEMA,
    )
    (solution,) = solve(cube_df, [Scenario(Limits(100, 100, 0.1))])
    assert_same_rows(
        publish_allocation(build_allocation(cube_df, solution), store).select(
            "segment", "amount"
        ),
        [("A", 80.0), ("G", 20.0)],
    )
    assert store.notes["outlook"] == pytest.approx(
        {"expected_margin": 5.2, "projected_risk": 0.1}
    )


def test_allocation_satisfies_constraints_and_matches_dual_bound(spark, sample_dir):
    plan = queries.allocation_optimum(spark, sample_dir).toPandas()
    capital = plan.exposure.sum() / 2
    tolerance = capital * 1e-9
    assert (
        plan.amount.between(0, plan.exposure).all()
        and plan.amount.sum() <= capital + tolerance
    )
    assert plan.groupby("region").amount.sum().max() <= capital / 10 + tolerance
    assert (plan.amount * (plan.risky_share - 0.04)).sum() <= tolerance
    upper_bound = dual_bound(plan, Limits(capital, capital / 10, 0.04))
    assert (plan.amount * plan.margin).sum() == pytest.approx(upper_bound, rel=2e-4)

    actual_margins = {
        (shift, limit): margin
        for shift, limit, margin in to_rows(
            queries.allocation_sensitivity(spark, sample_dir)
        )
    }
    upper_bounds = {
        (shift, limit): dual_bound(
            plan, Limits(capital, capital / 10, limit / 100), shift / 100
        )
        for shift, limit in actual_margins
    }
    assert len(actual_margins) == 25 and actual_margins == pytest.approx(
        upper_bounds, rel=2e-4
    )


def test_empty_loan_book_has_no_allocations_and_zero_margin(spark, empty_dir):
    assert queries.allocation_optimum(spark, empty_dir).count() == 0
    assert queries.allocation_scenario_moves(spark, empty_dir).count() == 0
    assert [
        row[2] for row in to_rows(queries.allocation_sensitivity(spark, empty_dir))
    ] == [0.0] * 25


def test_check_allocations_reports_constraint_violations(spark):
    cube_df = create_literal_df(
        spark,
        [("A", "p", "N", 10, 0.1, 0.5), ("A", "p", "S", 10, 0.3, 0.2)],
        CUBE_SCHEMA,
    )
    plan_df = create_literal_df(
        spark,
        [("A", "p", "N", 60), ("A", "p", "S", -10)],
        "segment string, purpose string, region string, amount int",
    )
    assert_same_rows(
        check_allocations(
            plan_df, cube_df, Limits(capital=50, regional_quota=40, risk_ceiling=0.05)
        ),
        [
            ("budget", None, 50.0, 50.0, True),
            ("quota", "N", 60.0, 40.0, False),
            ("quota", "S", -10.0, 40.0, True),
            ("risk", None, 0.06, 0.05, False),
            ("nonnegative", None, 1.0, 0.0, False),
            ("objective", None, 28.0, None, None),
        ],
    )


def test_capital_shifts_compare_planned_and_current_shares(spark):
    cells = [
        ("A", "car", "N", 50, 0.1, 30.0),
        ("A", "boat", "S", 25, 0.2, 10.0),
        ("G", "car", "S", 25, -0.1, 0.0),
    ]
    schema = "segment string, purpose string, region string, exposure bigint, margin double, amount double"
    assert_same_rows(
        compute_capital_shifts(create_literal_df(spark, cells, schema)),
        [
            ("segment", "A", 75, 40.0, 5.0, 0.75, 1.0, "expand"),
            ("segment", "G", 25, 0.0, 0.0, 0.25, 0.0, "contain"),
            ("purpose", "car", 75, 30.0, 3.0, 0.75, 0.75, "hold"),
            ("purpose", "boat", 25, 10.0, 2.0, 0.25, 0.25, "hold"),
            ("region", "N", 50, 30.0, 3.0, 0.5, 0.75, "expand"),
            ("region", "S", 50, 10.0, 2.0, 0.5, 0.25, "contain"),
        ],
    )


def test_capital_shifts_reconcile_to_totals_for_each_dimension(spark, sample_dir):
    by_dimension = queries.allocation_shifts(spark, sample_dir).groupBy("dimension")
    ((total_exposure,),) = to_rows(
        run_duckdb(
            sample_dir, f"SELECT sum(exposure)::BIGINT FROM ({sql.ALLOCATION_CUBE})"
        )
    )
    expected = [
        (dimension, total_exposure, 1.0, 1.0)
        for dimension in ("segment", "purpose", "region")
    ]
    assert_same_rows(
        by_dimension.sum("exposure", "current_share", "planned_share"), expected
    )
