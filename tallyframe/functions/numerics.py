"""NumPy routines and pandas UDFs for data already aggregated to one series or matrix per row.

Matrices are passed as flattened, row-major arrays. Those of equal size are processed as a batch.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_DESCENT_STEPS = 100_000
PRICES_PER_BLOCK = 256
# Standard deviations and correlation eigenvalues up to this value are treated as rounding error.
EPSILON = 1e-12


def _apply_batched_by_size(
    arrays: pd.Series, sizes: pd.Series, batch_fn: Callable[[np.ndarray, int], dict]
) -> pd.DataFrame:
    """Apply ``batch_fn`` to the stacked arrays of each size and return its output columns.

    Null inputs produce null rows.
    """
    results = [
        pd.DataFrame(batch_fn(np.stack(group.to_numpy()), int(size)), index=group.index)
        for size, group in arrays.groupby(sizes)
    ]
    return (pd.concat(results) if results else pd.DataFrame()).reindex(arrays.index)


def _symmetrize(flat_matrices: np.ndarray) -> np.ndarray:
    """Average each matrix with its transpose, which preserves its quadratic form."""
    matrices = flat_matrices.reshape(
        len(flat_matrices), math.isqrt(flat_matrices.shape[1]), -1
    )
    return matrices / 2 + matrices.mT / 2


def smallest_eigenvalue(matrix: Column) -> Column:
    """Compute the smallest eigenvalue of a flattened matrix's symmetric part, preserving nulls."""

    def compute_batch(batch: np.ndarray, _: int) -> dict:
        return {"lowest": np.linalg.eigvalsh(_symmetrize(batch))[:, 0]}

    def solve(matrices: pd.Series, sizes: pd.Series) -> pd.Series:
        return _apply_batched_by_size(matrices, sizes, compute_batch).reindex(
            columns=["lowest"]
        )["lowest"]

    return F.pandas_udf(solve, "double")(matrix, F.array_size(matrix))


def batch_covariances(prices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute the log return count and sample covariance matrix for each price table in a batch.

    Each table has one row per series and one column per day, with NaN for missing prices. Only
    days with a price for every series are used. Fewer than two returns produce a zero matrix.
    """
    is_complete = ~np.isnan(prices).any(axis=1)
    days = np.where(is_complete, np.arange(is_complete.shape[1]), -1)
    prev_day = np.maximum.accumulate(days, axis=1)[:, None, :-1]
    has_return = is_complete[:, None, 1:] & (prev_day >= 0)
    n_returns = has_return.sum(axis=2, keepdims=True)
    log_prices = np.log(prices)
    returns = np.where(
        has_return, log_prices[..., 1:] - np.take_along_axis(log_prices, prev_day, 2), 0
    )
    returns -= has_return * returns.sum(axis=2, keepdims=True) / n_returns.clip(min=1)
    return n_returns.ravel(), returns @ returns.mT / (n_returns - 1).clip(min=1)


def return_covariance(prices: Column, n_series: Column) -> Column:
    """Return a struct of ``n_returns`` and flattened ``covariance`` from :func:`batch_covariances`.

    ``prices`` is the concatenation of ``n_series`` daily price series of equal length, with null
    for missing prices.
    """

    def estimate_batch(batch: np.ndarray, n: int) -> dict:
        n_returns, matrices = batch_covariances(batch.reshape(len(batch), n, -1))
        return {
            "n_returns": n_returns,
            "covariance": list(matrices.reshape(len(batch), -1)),
        }

    def solve(price_arrays: pd.Series, sizes: pd.Series) -> pd.DataFrame:
        return _apply_batched_by_size(price_arrays, sizes, estimate_batch)

    return F.pandas_udf(solve, "n_returns int, covariance array<double>")(
        prices, n_series
    )


def least_squares(covariances: Column) -> Column:
    """Compute the slopes of a least-squares fit with an intercept; null if the fit is not unique.

    The flattened covariance matrix lists the response first, followed by the predictors.
    """

    def fit_batch(batch: np.ndarray, n_elements: int) -> dict:
        matrices = batch.reshape(len(batch), math.isqrt(n_elements), -1)
        std_devs = np.sqrt(matrices.diagonal(axis1=1, axis2=2)[:, 1:].clip(min=0))
        scales = np.where(std_devs > EPSILON, std_devs, np.inf)
        correlations = matrices[:, 1:, 1:] / scales[:, :, None] / scales[:, None, :]
        is_unique = (np.linalg.eigvalsh(correlations) > EPSILON).all(axis=1)
        correlations[~is_unique] = np.eye(scales.shape[1])
        scaled_slopes = np.linalg.solve(
            correlations, matrices[:, 1:, :1] / scales[:, :, None]
        )
        return {"is_unique": is_unique, "slopes": list(scaled_slopes[:, :, 0] / scales)}

    def solve(matrices: pd.Series, sizes: pd.Series) -> pd.Series:
        fits = _apply_batched_by_size(matrices, sizes, fit_batch).reindex(
            columns=["is_unique", "slopes"]
        )
        return fits["slopes"].astype(object).where(fits["is_unique"].eq(True), None)

    return F.pandas_udf(solve, "array<double>")(covariances, F.array_size(covariances))


def pairwise_return_stats(prices: Column) -> Column:
    """Return a struct of ``n_rising``, ``n_falling`` and ``best_log_return`` for a price array.

    Covers all (earlier, later) pairs without materializing them: each block of prices is located
    in the sorted preceding prices by binary search.
    """
    is_later = np.triu(np.ones((PRICES_PER_BLOCK, PRICES_PER_BLOCK), dtype=bool), 1)

    def count_rising_pairs(values: np.ndarray) -> int:
        total = 0
        for start in range(0, len(values), PRICES_PER_BLOCK):
            block = values[start : start + PRICES_PER_BLOCK]
            is_rising = (block[:, None] < block) & is_later[: len(block), : len(block)]
            total += (
                np.count_nonzero(is_rising)
                + np.sort(values[:start]).searchsorted(block).sum()
            )
        return total

    def compute_stats(values: np.ndarray) -> tuple[int, int, float]:
        log_prices = np.log(values)
        returns = log_prices[1:] - np.minimum.accumulate(log_prices[:-1])
        return (
            count_rising_pairs(values),
            count_rising_pairs(-values),
            returns.max(initial=-np.inf),
        )

    def solve(price_arrays: pd.Series) -> pd.DataFrame:
        columns = ["n_rising", "n_falling", "best_log_return"]
        return pd.DataFrame(map(compute_stats, price_arrays), columns=columns)

    return F.pandas_udf(
        solve, "n_rising bigint, n_falling bigint, best_log_return double"
    )(prices)


def min_variance_mix(matrix: Column, tolerance: float = 1e-9) -> Column:
    """Compute long-only minimum variance portfolio weights that sum to 1.

    Returns a struct of the arrays ``weight`` and ``marginal_risk``. The symmetric part of the
    flattened matrix may be indefinite, in which case the result is a stationary point.
    """

    def solve_batch(batch: np.ndarray, _: int) -> dict:
        symmetric = _symmetrize(batch)
        weights, converged = solve_min_variance_weights(
            symmetric, tolerance, MAX_DESCENT_STEPS
        )
        if not converged:
            raise RuntimeError("the minimum variance weights have not converged")
        return {
            "weight": list(weights),
            "marginal_risk": list(np.matvec(symmetric, weights)),
        }

    def solve(matrices: pd.Series, sizes: pd.Series) -> pd.DataFrame:
        return _apply_batched_by_size(matrices, sizes, solve_batch)

    result_type = "weight array<double>, marginal_risk array<double>"
    return F.pandas_udf(solve, result_type)(matrix, F.array_size(matrix))


def solve_min_variance_weights(
    matrices: np.ndarray, tolerance: float, max_steps: int
) -> tuple[np.ndarray, bool]:
    """Return minimum variance weights for a batch of matrices, and whether all of them converged.

    A portfolio converges when no holding's marginal risk exceeds the minimum by more than
    ``tolerance``. Each iteration shifts weight from the riskiest holding to the stock with the
    lowest marginal risk, which guarantees progress and lets stocks enter the portfolio. A Newton
    step over the holdings then handles near-singular matrices, where pairwise updates are slow.
    """
    weights = np.full(matrices.shape[:2], 1 / matrices.shape[1])
    scale = np.abs(matrices).max(axis=(1, 2)).clip(min=np.finfo(float).tiny)
    matrices = matrices / scale[:, None, None]
    scaled_tolerance = (tolerance / scale.clip(min=1)).clip(min=1e-14)
    identity = np.eye(matrices.shape[1])
    pending = np.arange(len(matrices))
    for _ in range(max_steps):
        marginal = np.matvec(matrices[pending], weights[pending])
        held_marginal = np.where(weights[pending] > 0, marginal, -np.inf)
        unconverged = (
            held_marginal.max(axis=1) - marginal.min(axis=1) > scaled_tolerance[pending]
        )
        direction = (
            identity[marginal.argmin(axis=1)] - identity[held_marginal.argmax(axis=1)]
        )[unconverged]
        pending = pending[unconverged]
        if not len(pending):
            return weights, True
        batch = matrices[pending]
        new_weights = _line_search(batch, weights[pending], direction)
        weights[pending] = _line_search(
            batch, new_weights, _newton_direction(batch, new_weights)
        )
    return weights, False


def _newton_direction(matrices: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute a descent direction that preserves the total weight and keeps zero weights fixed."""
    support = (weights > 0).astype(float)
    projection = support[:, :, None] * (
        np.eye(support.shape[1]) - (support / support.sum(1)[:, None])[:, None, :]
    )
    eigvals, eigvecs = np.linalg.eigh(projection @ matrices @ projection)
    gradient = np.vecmat(np.matvec(projection, np.matvec(matrices, weights)), eigvecs)
    # Zero out rounding error, which near-zero eigenvalues would otherwise amplify.
    gradient[np.abs(gradient) < 1e-15] = 0
    return -np.matvec(
        projection, np.matvec(eigvecs, gradient / np.abs(eigvals).clip(min=1e-10))
    )


def _line_search(
    matrices: np.ndarray, weights: np.ndarray, direction: np.ndarray
) -> np.ndarray:
    """Take the minimum-risk step along ``direction`` that keeps all weights non-negative."""
    grad_delta = np.matvec(matrices, direction)
    slope = np.vecdot(grad_delta, weights)
    curvature = np.vecdot(grad_delta, direction)
    with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
        max_step = np.where(direction < 0, -weights / direction, np.inf)
        step = np.minimum(
            max_step.min(axis=1), np.where(curvature > 0, -slope / curvature, np.inf)
        )
    step = np.where((slope < 0) & np.isfinite(step), step, 0)[:, None]
    new_weights = np.where(max_step <= step, 0, weights + step * direction).clip(min=0)
    return new_weights / new_weights.sum(axis=1, keepdims=True)
