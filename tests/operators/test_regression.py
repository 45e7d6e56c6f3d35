"""Tests for moment-based least squares against hand-calculated results and a NumPy fit of the raw data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyframe.operators.regression import fit_linear_regressions
from tests.support import assert_same_rows, create_df, get_query_plan

pytestmark = pytest.mark.usefixtures("as_at_scale")


def compute_linear_fits(spark, rows):
    df = create_df(
        spark, "name string, y double, a double, b double", rows
    ).repartition(5)
    return fit_linear_regressions(df, ["name"], F.col("y"), [F.col("a"), F.col("b")])


def test_omits_groups_without_unique_solution(spark):
    points = [(float(a), float(b)) for a in range(4) for b in range(3)]
    rows = [("exact", 1 + 2 * a - 3 * b, a, b) for a, b in points]
    rows += [("flat", 0.1, a, b) for a, b in points]
    rows += [("collinear", b, a, 0.3 * a + 0.1) for a, b in points]
    rows += [("constant predictor", b, a, 0.1) for a, b in points]
    rows += [("too few", 1.0, 2.0, 3.0), ("too few", 2.0, 5.0, 4.0)]
    expected = [
        ("exact", 12, 1.0, [2.0, -3.0], 1.0),
        ("flat", 12, 0.1, [0.0, 0.0], None),
    ]
    assert_same_rows(compute_linear_fits(spark, rows).collect(), expected)


def test_fit_is_numerically_stable_with_large_offsets_and_mixed_scales(spark):
    rng = np.random.default_rng(0)
    x = rng.normal([1000, 0], [1, 0.001], (2000, 2))
    y = x @ [0.5, 400] + rng.normal(70, 1, len(x))
    design_matrix = np.column_stack([np.ones(len(x)), x])
    coefficients = np.linalg.lstsq(design_matrix, y)[0]
    r_squared = 1 - np.var(y - design_matrix @ coefficients) / np.var(y)
    [fit] = compute_linear_fits(
        spark, [(None, *row) for row in np.column_stack([y, x]).tolist()]
    ).collect()
    assert [fit.intercept, *fit.slopes, fit.r_squared] == pytest.approx(
        [*coefficients, r_squared], 1e-9
    )


def test_moments_are_partially_aggregated_before_shuffle(spark):
    plan = get_query_plan(
        compute_linear_fits(spark, [("one", 1.0, 2.0, 3.0)]), "simple"
    )
    assert "partial_covar_pop" in plan and "collect_list" not in plan
    assert plan.count("ArrowEvalPython") == 1
