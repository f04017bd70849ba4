"""Simplex solver for the small linear program that blends candidate allocations."""

import numpy as np

_LEAST_GAIN, _LEAST_PIVOT = 1e-13, 1e-11


def solve_blend_weights(
    objective: np.ndarray, usage: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Maximize the objective subject to ``usage @ weights <= bounds``; return nonnegative weights and dual prices.

    Bounds must be nonnegative so that zero weights are a feasible starting point. A dual price is the objective
    gain per additional unit of its bound. After a degenerate pivot, Bland's rule prevents cycling.
    """
    num_constraints, num_vars = usage.shape
    tableau = np.block(
        [
            [usage, np.eye(num_constraints), bounds[:, None]],
            [-objective, np.zeros(num_constraints + 1)],
        ]
    )
    basis = np.arange(num_vars, num_vars + num_constraints)
    step = 1.0
    while (improving_cols := np.flatnonzero(tableau[-1, :-1] < -_LEAST_GAIN)).size:
        entering = tableau[-1, :-1].argmin() if step else improving_cols[0]
        eligible_rows = np.flatnonzero(tableau[:-1, entering] > _LEAST_PIVOT)
        ratios = (
            np.maximum(tableau[eligible_rows, -1], 0) / tableau[eligible_rows, entering]
        )
        step = ratios.min()
        leaving = min(eligible_rows[ratios == step], key=basis.__getitem__)
        pivot_row = tableau[leaving] / tableau[leaving, entering]
        affected_rows = np.flatnonzero(tableau[:, entering])
        tableau[affected_rows] -= np.outer(tableau[affected_rows, entering], pivot_row)
        tableau[leaving], basis[leaving] = pivot_row, entering
    weights = np.zeros(num_vars + num_constraints)
    weights[basis] = np.maximum(tableau[:-1, -1], 0)
    return weights[:num_vars], np.maximum(tableau[-1, num_vars:-1], 0)
