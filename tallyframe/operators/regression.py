"""Per-group ordinary least squares, from moments that are partially aggregated before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.arrays import dot_product, prevent_inlining
from tallyframe.functions.numerics import least_squares


def fit_linear_regressions(
    df: DataFrame, keys: Sequence[str], response: Column, predictors: Sequence[Column]
) -> DataFrame:
    """Fit each group and return its ``n_rows``, ``intercept``, ``slopes`` and ``r_squared``.

    Input values must be finite. Only each group's means and covariances are shuffled, so groups
    can be of any size. Groups without a unique fit are dropped, and ``r_squared`` is null for a
    constant response.
    """
    variables = [response, *predictors]
    indices = range(len(variables))
    # Both triangles of the symmetric matrix use identical aggregates, so Spark computes each once.
    covariances = [
        F.covar_pop(variables[min(i, j)], variables[max(i, j)])
        for i in indices
        for j in indices
    ]
    moments = df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        F.array([F.avg(variable) for variable in variables]).alias("means"),
        F.array(covariances).alias("covariances"),
        (F.min(response) < F.max(response)).alias("varies"),
    )

    def dot_with_slopes(moment_col: str) -> Column:
        return dot_product("slopes", f"slice({moment_col}, 2, {len(predictors)})")

    r_squared = F.try_divide(dot_with_slopes("covariances"), F.col("covariances")[0])
    return (
        moments.withColumn(
            "slopes", prevent_inlining(least_squares(F.col("covariances")))
        )
        .filter("slopes is not null")
        .select(
            *keys,
            "n_rows",
            (F.col("means")[0] - dot_with_slopes("means")).alias("intercept"),
            "slopes",
            F.when(F.col("varies"), r_squared).alias("r_squared"),
        )
    )
