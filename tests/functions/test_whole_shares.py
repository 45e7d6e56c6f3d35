"""Tests for the minimum-risk branch-and-bound solver, checked against brute-force search."""

import numpy as np
import pytest

from tallyframe.functions import whole_shares
from tallyframe.functions.whole_shares import solve_min_risk_share_counts
from tests.brute_force import weighted_sum_solutions


@pytest.mark.parametrize("n_stocks", [1, 2, 3, 5])
@pytest.mark.parametrize(
    "n_returns", [0, 1, 9], ids=["riskless", "singular", "definite"]
)
def test_minimum_risk_matches_brute_force(monkeypatch, n_stocks, n_returns):
    monkeypatch.setattr(whole_shares, "MAX_OPEN_RANGES", 500)
    rng = np.random.default_rng(n_stocks)
    returns = rng.normal(0, 0.02, (150, n_stocks, n_returns))
    prices = rng.integers(4, 60, (150, n_stocks))
    returns[::3, 0], prices[::3, 0] = returns[::3, -1], prices[::3, -1]
    inputs = (
        returns @ returns.mT,
        prices,
        rng.integers(0, 130, 150),
        rng.integers(0, 7, 150),
    )
    for matrix, *constraints, solved, counts in zip(
        *inputs, *solve_min_risk_share_counts(*inputs)
    ):
        solutions = weighted_sum_solutions(*constraints, capped=True)
        assert solved == bool(solutions)
        if solutions:
            assert tuple(counts) in solutions
            min_risk = min(
                solution @ matrix @ solution for solution in np.array(solutions)
            )
            assert counts @ matrix @ counts == pytest.approx(
                min_risk, rel=1e-7, abs=1e-11
            )


def test_large_budget_solution_is_close_to_continuous_optimum():
    matrix = np.diag([1.0, 2.0, 3.0, 4.0])
    prices = np.array([2701, 6400, 4103, 5200])
    budget = np.array([10**14])
    [solved], [counts] = solve_min_risk_share_counts(
        matrix[None], prices[None], budget, np.array([100])
    )
    assert solved and abs(counts @ prices - budget) <= 100
    assert counts @ matrix @ counts == pytest.approx(
        1e28 / (prices**2 / np.diag(matrix)).sum()
    )
