"""Branch-and-bound search for minimum-risk whole-share allocations over a batch of budgets.

Let ``x`` be the amounts spent per stock, and ``x*`` the optimum of the continuous relaxation
(fractional shares) at the minimum allowed spend. The risk of ``x`` exceeds that of ``x*`` by three
non-negative terms: one for the additional spend, a penalty for each stock that ``x*`` excludes, and
the risk of ``x - x*``. A triangular factor decomposes this *excess* into one term per stock, which
depends only on that stock and the more expensive ones. The terms of the stocks fixed so far are
therefore a lower bound for every completion of a partial allocation.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

from tallyframe.functions.numerics import solve_min_variance_weights

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Relative tolerance for treating two risks as equal.
PRECISION = 1e-9
# Ridge term that makes a singular matrix positive definite with negligible effect on risk.
RIDGE = 1e-12
MAX_OPEN_RANGES = 100_000


def solve_min_risk_share_counts(
    matrices: np.ndarray, prices: np.ndarray, cash: np.ndarray, tolerances: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a feasibility flag and the minimum-risk share counts for each budget.

    ``matrices`` holds per-share covariances. Amounts must be integers, with ``cash`` below 2^61.
    """
    search = _AllocationSearch(matrices, prices, cash, np.minimum(tolerances, cash))
    stack = [search.roots()]
    while stack:
        nodes = stack.pop()
        if len(nodes) > MAX_OPEN_RANGES:
            stack += np.array_split(nodes, 2)
        elif len(nodes):
            stack.append(search.refined(nodes))
    counts_in_input_order = np.take_along_axis(
        search.best_counts, search.order.argsort(), 1
    )
    return np.isfinite(search.best_excess), counts_in_input_order


class _AllocationSearch:
    """Search state: each budget's stocks in descending price order and its best allocation so far.

    A search node fixes the share counts before ``level`` and restricts the count at that level to
    the range ``low`` to ``high``.
    """

    def __init__(
        self,
        matrices: np.ndarray,
        prices: np.ndarray,
        cash: np.ndarray,
        tolerances: np.ndarray,
    ) -> None:
        rows = np.arange(len(prices))[:, None]
        self.order = np.argsort(-prices, kind="stable")
        self.prices = prices[rows, self.order]
        self.cash = cash
        self.highest = cash + tolerances
        self.band = 2 * tolerances
        self.divisors = np.gcd.accumulate(self.prices[:, ::-1], axis=1)[:, ::-1]
        matrices = matrices[rows[..., None], self.order[..., None], self.order[:, None]]
        self.max_counts = self._limits_for_twins(matrices, tolerances)
        self._relax(
            matrices / self.prices[..., None] / self.prices[:, None], cash - tolerances
        )
        self.best_excess = np.full(len(prices), np.inf)
        self.best_counts = np.zeros_like(prices)

    def roots(self) -> np.ndarray:
        """Create a root node for each budget that passes the divisibility check."""
        fields = [
            (name, np.int64) for name in ("budget", "level", "room", "low", "high")
        ]
        fields += [("excess", float), ("counts", np.int64, (self.prices.shape[1],))]
        nodes = np.zeros(len(self.prices), fields)
        nodes["budget"], nodes["room"] = np.arange(len(nodes)), self.highest
        return self._opened(nodes)

    def refined(self, nodes: np.ndarray) -> np.ndarray:
        """Branch on each node's lowest-bound share count and split the remaining range in two."""
        idx = budget, level = nodes["budget"], nodes["level"]
        deviations = nodes["counts"] * self.prices[budget] - self.ideal[budget]
        offset = np.vecdot(self.factor[idx], deviations)
        slope = self.factor[budget, level, level] * self.prices[idx]
        penalty = self.penalties[idx] * self.prices[idx]
        optimum = np.rint(-(offset + penalty / (2 * slope)) / slope).clip(0, 2.0**62)
        counts = optimum.astype(np.int64).clip(nodes["low"], nodes["high"])
        excess = nodes["excess"] + penalty * counts + (offset + slope * counts) ** 2
        can_improve = (
            excess < self.best_excess[budget] - PRECISION * self.least_risk[budget]
        )
        nodes = nodes[can_improve]
        counts = counts[can_improve]

        lower = nodes.copy()
        upper = nodes.copy()
        children = nodes
        lower["low"] += counts == nodes["low"]
        upper["high"] -= counts == nodes["high"]
        is_interior = (nodes["low"] < counts) & (counts < nodes["high"])
        midpoint = lower["low"] + (upper["high"] - lower["low"]) // 2
        lower["high"] = np.where(is_interior, counts - 1, midpoint)
        upper["low"] = np.where(is_interior, counts, midpoint) + 1

        children["counts"][np.arange(len(children)), children["level"]] = counts
        children["room"] -= counts * self.prices[children["budget"], children["level"]]
        children["excess"], children["level"] = (
            excess[can_improve],
            children["level"] + 1,
        )
        is_complete = children["level"] == self.prices.shape[1]
        self._consider(children[is_complete])
        siblings = [
            branch[branch["low"] <= branch["high"]] for branch in (lower, upper)
        ]
        return np.concatenate([*siblings, self._opened(children[~is_complete])])

    def _opened(self, nodes: np.ndarray) -> np.ndarray:
        """Set the share count bounds at each node's level and prune infeasible nodes."""
        idx = budget, level = nodes["budget"], nodes["level"]
        remaining = nodes["room"]
        price = self.prices[idx]
        band = self.band[budget]
        is_last = level == self.prices.shape[1] - 1
        nodes["low"] = np.where(is_last, -((band - remaining) // price), 0).clip(min=0)
        nodes["high"] = np.minimum(remaining // price, self.max_counts[idx])
        return nodes[
            (remaining % self.divisors[idx] <= band) & (nodes["low"] <= nodes["high"])
        ]

    def _consider(self, candidates: np.ndarray) -> None:
        """Update each budget's best allocation from complete candidates.

        A candidate is rejected if the spend on its last stock (in input order), or on all other
        stocks combined, exceeds the cash.
        """
        budget = candidates["budget"]
        counts = candidates["counts"]
        amounts = counts * self.prices[budget]
        last_cost = amounts[np.arange(len(budget)), self.order.argmax(axis=1)[budget]]
        deviations = amounts - self.ideal[budget]
        excess = np.vecdot(deviations, np.matvec(self.per_cent[budget], deviations))
        excess += np.vecdot(self.penalties[budget], amounts)
        excess += self.marginal[budget] * (self.band[budget] - candidates["room"])
        excess[
            np.maximum(last_cost, amounts.sum(axis=1) - last_cost) > self.cash[budget]
        ] = np.inf
        sorted_idx = np.argsort(excess, kind="stable")
        best = sorted_idx[np.unique(budget[sorted_idx], return_index=True)[1]]
        best = best[excess[best] < self.best_excess[budget[best]]]
        self.best_excess[budget[best]], self.best_counts[budget[best]] = (
            excess[best],
            counts[best],
        )

    def _limits_for_twins(
        self, matrices: np.ndarray, tolerances: np.ndarray
    ) -> np.ndarray:
        """Limit each stock with a later duplicate to the share count the cash cap may require."""
        is_duplicate = (matrices[:, :, None] == matrices[:, None]).all(axis=3)
        is_duplicate &= self.prices[..., None] == self.prices[:, None]
        has_later_duplicate = np.triu(is_duplicate, 1).any(axis=2)
        return np.where(
            has_later_duplicate,
            -(-tolerances[:, None] // self.prices),
            self.highest[:, None],
        )

    def _relax(self, cov_per_cent: np.ndarray, lowest: np.ndarray) -> None:
        """Solve the continuous relaxation for the ``ideal`` amounts and factor the excess risk."""
        identity = np.eye(cov_per_cent.shape[1])
        is_eligible = (self.prices <= self.highest[:, None]) | (
            self.prices == self.prices[:, -1:]
        )
        eligible_pairs = is_eligible[..., None] & is_eligible[:, None]
        scale = (cov_per_cent * eligible_pairs).max(axis=(1, 2), keepdims=True)
        cov_per_cent = cov_per_cent * eligible_pairs / np.where(scale > 0, scale, 1)
        self.per_cent = cov_per_cent + identity * (
            RIDGE * cov_per_cent + RIDGE**2 + ~eligible_pairs
        )
        # Any weights give valid bounds, so a few iterations suffice. More only tighten the bounds.
        weights, _ = solve_min_variance_weights(
            np.where(eligible_pairs, self.per_cent, 2), RIDGE, 4 * len(identity)
        )
        self.ideal = weights * lowest[:, None]

        gradient = 2 * np.matvec(self.per_cent, self.ideal)
        self.least_risk = np.vecdot(gradient, self.ideal) / 2
        self.marginal = np.where(is_eligible, gradient, np.inf).min(axis=1).clip(min=0)
        self.penalties = (gradient - self.marginal[:, None]).clip(min=0)
        # Within the tolerance band, spending an extra ``s`` adds at least ``marginal * s^2 / band``.
        spend_coeffs = np.sqrt(self.marginal / self.band.clip(min=1))
        spend_row = spend_coeffs[:, None, None] * np.ones(len(identity))
        chol = np.linalg.cholesky(self.per_cent[:, ::-1, ::-1], upper=True)
        self.factor = np.linalg.qr(np.concatenate([spend_row, chol], axis=1), "r")[
            :, ::-1, ::-1
        ]
