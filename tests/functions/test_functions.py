"""Tests for the column functions, using edge cases and plain Python reference results."""

import itertools
import math
import random
import re
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyframe.functions.arrays import fixed_quadratic_form, quadratic_form
from tallyframe.functions.cyclic import CyclicGroup
from tallyframe.functions.numbers import cents, n_choose
from tallyframe.functions.numerics import (
    least_squares,
    min_variance_mix,
    pairwise_return_stats,
)
from tallyframe.functions.text import (
    extract_cashtags,
    extract_first_cashtag,
    hashtags,
    format_padded_line,
)
from tests.support import create_df


@pytest.fixture(scope="module")
def value(spark):
    """Return the input column populated by :func:`evaluate`."""
    return F.col("value")


def evaluate(spark, value_type, values, *expressions):
    """Evaluate the expressions on each value, returning tuples, or scalars for one expression."""
    rows = (
        create_df(spark, f"value {value_type}", values).select(*expressions).collect()
    )
    return [tuple(row) if len(row) > 1 else row[0] for row in rows]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("$$##aZß_9,  \x0b\xa0😀", max_size=14), min_size=40, max_size=60)
)
def test_tags_match_whole_tokens_of_uppercased_text(spark, value, texts):
    def expected_tags(pattern, text):
        return [
            t for t in re.split("[ \x0b]", text.upper()) if re.fullmatch(pattern, t)
        ]

    actual = evaluate(
        spark,
        "string",
        texts,
        extract_first_cashtag(value),
        extract_cashtags(value),
        hashtags(value),
    )
    for text, (first_cashtag, all_cashtags, all_hashtags) in zip(texts, actual):
        assert all_cashtags == expected_tags(r"\$[A-Z]{1,5}", text)
        assert all_hashtags == expected_tags("#[A-Z0-9_]+", text)
        assert first_cashtag == "".join(all_cashtags[:1])


def test_padding_counts_utf16_code_units_and_never_truncates(spark, value):
    line = format_padded_line([(value, 4), (value, 0)])
    expected = ["   a\ta", "  😀\t😀", "%s too long\t%s too long"]
    assert evaluate(spark, "string", ["a", "😀", "%s too long"], line) == expected


def test_cents_rounds_decimal_representation_half_up(spark, value):
    amounts = [1.005, 2.675, -1.005, 0.004, 0.005, 1e-300, 27.0, 9e13]
    expected = [
        int((Decimal(repr(a)) * 100).to_integral(ROUND_HALF_UP)) for a in amounts
    ]
    invalid = [None, math.nan, math.inf, 1e300]
    assert (
        evaluate(spark, "double", amounts + invalid, cents(value))
        == expected + [None] * 4
    )


def test_n_choose_is_exact_within_bigint_range(spark, value):
    sizes = [0, 4, 5, 100, 16_000]
    assert evaluate(spark, "int", sizes, n_choose(value, 5)) == [
        math.comb(n, 5) for n in sizes
    ]


def test_quadratic_forms_support_asymmetric_matrices(spark, value):
    matrix = [[1.0, -4.0], [0.5, 2.0]]
    vectors = [[0.0, 0.0], [3.0, 2.0], [-1.5, 0.0]]
    per_row = quadratic_form("value", "array(array(1D, -4D), array(0.5D, 2D))")
    forms = per_row, fixed_quadratic_form([value[0], value[1]], matrix)
    assert evaluate(spark, "array<double>", vectors, *forms) == [
        (0, 0),
        (-4, -4),
        (2.25, 2.25),
    ]
    with pytest.raises(ValueError, match="square"):
        fixed_quadratic_form([value[0]], matrix)


def test_cyclic_group_supports_any_identity_element(spark, value):
    group = CyclicGroup(order=4, identity=3)
    expressions = (
        group.inverse(value),
        group.plus(value, F.lit(3)),
        group.plus(value, F.lit(4)),
    )
    expected = [(1, 1, 2), (4, 2, 3), (3, 3, 4), (2, 4, 1)]
    assert evaluate(spark, "int", [1, 2, 3, 4], *expressions) == expected
    inputs = {"a": [2, 3], "b": [1, 1], "c": [1, 2, 4], "d": [None]}
    df = create_df(
        spark, "key string, value int", [(k, v) for k in inputs for v in inputs[k]]
    )
    sums_df = df.groupBy("key").agg(group.sum(value))
    assert dict(sums_df.collect()) == {"a": 2, "b": 3, "c": 1, "d": 3}
    with pytest.raises(ValueError):
        CyclicGroup(order=4, identity=5)


def test_pairwise_return_stats_match_brute_force(spark, value):
    rng = random.Random(8)
    series = [[3.0, 2.0], [5.0] * 3, [float(rng.randint(1, 40)) for _ in range(600)]]
    results = evaluate(spark, "array<double>", series, pairwise_return_stats(value))
    for prices, stats in zip(series, results):
        returns = [math.log(b / a) for a, b in itertools.combinations(prices, 2)]
        assert stats[:2] == (sum(r > 0 for r in returns), sum(r < 0 for r in returns))
        assert stats.best_log_return == pytest.approx(max(returns))


def test_least_squares_returns_null_without_unique_solution(spark, value):
    independent = [22.0, 2.0, -6.0, 2.0, 1.0, 0.0, -6.0, 0.0, 2.0]
    collinear = [9.0, 1.0, 2.0, 1.0, 1.0, 2.0, 2.0, 2.0, 4.0]
    constant = [9.0, 0.0, 0.0, 1e-34]
    matrices = [independent, collinear, constant, None]
    slopes, *others = evaluate(spark, "array<double>", matrices, least_squares(value))
    assert slopes == pytest.approx([2, -3]) and others == [None] * 3


def test_min_variance_mix_converges_on_singular_indefinite_and_badly_scaled_matrices(
    spark, value
):
    rng = np.random.default_rng(1)
    matrices = [np.zeros((3, 3)), np.ones((4, 4)), -np.eye(2), np.array([[2.0]])]
    for size, scale in itertools.product([2, 5, 12, 30], [1e-6, 1, 1e4]):
        factors = rng.normal(size=(size, 2))
        nearly_singular = factors @ factors.T + 1e-9 * np.eye(size)
        matrices += [scale * nearly_singular, scale * rng.normal(size=(size, size))]
    flattened = [matrix.ravel().tolist() for matrix in matrices]
    mixes = evaluate(spark, "array<double>", flattened, min_variance_mix(value))
    for matrix, mix in zip(matrices, mixes):
        assert min(mix.weight) >= 0 and sum(mix.weight) == pytest.approx(1, abs=1e-12)
        marginal_risk = (matrix + matrix.T) / 2 @ mix.weight
        assert marginal_risk.min() >= marginal_risk @ mix.weight - 1e-8
