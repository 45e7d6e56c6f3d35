"""Tests for the weighted-sum search, using known examples and a brute-force reference."""

import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from tallyframe.operators import sum_search
from tallyframe.operators.weighted_sums import (
    find_best_fit_solutions,
    create_problem,
    count_solutions,
    find_solutions,
)
from tallyframe.runtime import MIN_TASK_ROWS_KEY
from tests.brute_force import weighted_sum_solutions
from tests.support import assert_same_rows, create_df

PROBLEM_SCHEMA = "id int, weights array<bigint>, target bigint, tolerance bigint"


def generate_random_problems():
    rng = random.Random(3)
    problems = [
        ([5], 0, 0),
        ([5], 4, 0),
        ([7, 7, 7], 21, 0),
        ([9, 4], 3, 20),
        ([50, 60], 10, 5),
    ]
    for _ in range(60):
        weights = [rng.randint(2, 30) for _ in range(rng.randint(1, 4))]
        problems.append((weights, rng.randint(0, 70), rng.choice([0, 1, 6])))
    return [(problem_id, *problem) for problem_id, problem in enumerate(problems)]


PROBLEMS = generate_random_problems()


def total(counts, weights):
    return sum(count * weight for count, weight in zip(counts, weights))


def collect_sorted_counts(solutions_df):
    return sorted(tuple(row.counts) for row in solutions_df.collect())


@pytest.fixture(params=[10**9, 10, 0], ids=["all small", "mixed", "all large"])
def problems(request, spark, monkeypatch, configure):
    """Return the random problems, with none, some or all treated as too large for one task.

    Branch chains are split into chunks of three to cover both split and unsplit chains.
    """
    configure(MIN_TASK_ROWS_KEY, "3")
    monkeypatch.setattr(sum_search, "MAX_SMALL_SIZE", request.param)
    return create_df(spark, PROBLEM_SCHEMA, PROBLEMS)


def test_four_stock_example_matches_known_results(spark):
    problem_df = create_problem(spark, [27, 64, 41, 52], 1000, 1)
    capped_rows = find_solutions(problem_df, cap_partial_sums=True).collect()
    assert Counter(row.total for row in capped_rows) == {999: 59, 1000: 59, 1001: 51}
    assert list(map(sum, zip(*(row.counts for row in capped_rows)))) == [
        1626,
        625,
        1010,
        840,
    ]
    uncapped_only = set(collect_sorted_counts(find_solutions(problem_df))) - {
        tuple(row.counts) for row in capped_rows
    }
    assert len(uncapped_only) == 8 and (11, 11, 0, 0) in uncapped_only
    assert find_solutions(problem_df, min_count=1, cap_partial_sums=True).count() == 101


def test_fractional_amounts_are_scaled_exactly(spark):
    solutions_df = find_solutions(
        create_problem(spark, [23.3, 27.4, 51.2], 1000, 5), cap_partial_sums=True
    )
    expected = weighted_sum_solutions([233, 274, 512], 10_000, 50, capped=True)
    assert collect_sorted_counts(solutions_df) == sorted(expected)


@pytest.mark.parametrize(
    ("least", "most", "capped"),
    [(0, None, False), (0, None, True), (0, 1, False), (1, 3, True)],
)
def test_solutions_match_brute_force(problems, least, most, capped):
    expected = [
        (problem_id, str(list(counts)), total(counts, weights))
        for problem_id, weights, target, tolerance in PROBLEMS
        for counts in weighted_sum_solutions(weights, target, tolerance, capped)
        if least <= min(counts) and max(counts) <= (math.inf if most is None else most)
    ]
    solutions_df = find_solutions(
        problems, min_count=least, max_count=most, cap_partial_sums=capped
    )
    assert_same_rows(
        solutions_df.selectExpr("id", "string(counts)", "total").collect(), expected
    )


def test_counts_solutions_below_at_and_above_target(problems):
    expected = []
    for problem_id, weights, target, tolerance in PROBLEMS:
        totals = [
            total(c, weights)
            for c in weighted_sum_solutions(weights, target, tolerance)
        ]
        sign_counts = Counter(
            (amount > target) - (amount < target) for amount in totals
        )
        expected += (
            [(problem_id, sign_counts[-1], sign_counts[0], sign_counts[1])]
            if totals
            else []
        )
    assert_same_rows(count_solutions(problems, "id").collect(), expected)


def test_best_fit_minimizes_remainder_and_breaks_ties_by_counts(problems):
    expected = []
    for problem_id, weights, target, tolerance in PROBLEMS:
        solutions = weighted_sum_solutions(weights, target, tolerance)
        candidates = [
            (target - total(counts, weights), list(counts)) for counts in solutions
        ]
        expected += [
            (problem_id, *candidate)
            for candidate in sorted(candidates)
            if candidate[0] >= 0
        ][:1]
    assert_same_rows(find_best_fit_solutions(problems, "id").collect(), expected)


def test_counts_trillions_of_solutions_without_enumeration(spark):
    coins = [1, 2, 5, 10, 20, 50, 100, 200, 500]
    amount = 10_000
    ways = [1] + [0] * amount
    for coin, subtotal in itertools.product(coins, range(amount + 1)):
        ways[subtotal] += ways[subtotal - coin] if subtotal >= coin else 0
    assert ways[amount] > 10**12
    overflow_problem = (2, [1] * 9, 2000, 0)
    counts_df = count_solutions(
        create_df(spark, PROBLEM_SCHEMA, [(1, coins, amount, 0), overflow_problem]),
        "id",
    )
    assert sorted(counts_df.collect()) == [(1, 0, ways[amount], 0), (2, 0, None, 0)]


def test_unit_weight_chain_is_merged_in_chunks(spark, configure):
    configure(MIN_TASK_ROWS_KEY, "100")
    counts_df = count_solutions(
        create_df(spark, PROBLEM_SCHEMA, [(1, [1, 1, 1, 1], 5000, 0)]), "id"
    )
    assert counts_df.collect() == [(1, 0, math.comb(5003, 3), 0)]


def test_wide_subset_sum_is_pruned_by_lower_and_upper_bounds(spark):
    weights = list(range(100, 120))
    problem_df = create_df(spark, PROBLEM_SCHEMA, [(1, weights, sum(weights) - 110, 1)])
    excluded_indices = [
        counts.index(0)
        for counts in collect_sorted_counts(find_solutions(problem_df, max_count=1))
    ]
    assert excluded_indices == [9, 10, 11]


def test_handles_more_weights_than_steps_per_plan(spark):
    problems = [(1, list(range(140, 100, -1)), 241, 0), (2, [3, 2], 7, 0)]
    solutions_df = find_solutions(create_df(spark, PROBLEM_SCHEMA, problems))
    expected = [
        counts
        for _, *problem in problems
        for counts in weighted_sum_solutions(*problem)
    ]
    assert collect_sorted_counts(solutions_df) == sorted(expected)


@pytest.mark.parametrize(
    "largest", [2**60, 2**63 - 1], ids=["in bigints", "in decimals"]
)
def test_large_amounts_do_not_overflow(spark, largest):
    problem = ([largest, largest - 1, largest], largest, largest)
    problems_df = create_df(
        spark, PROBLEM_SCHEMA, [(1, *problem), (2, [5, 5, 5, 5], 1, 0)]
    )
    assert collect_sorted_counts(find_solutions(problems_df, max_count=2)) == sorted(
        weighted_sum_solutions(*problem)
    )


def test_weights_must_be_positive(spark):
    with pytest.raises(ValueError, match="positive"):
        create_problem(spark, [2, 0], 10)
    with pytest.raises(PySparkException, match="positive"):
        find_solutions(create_df(spark, PROBLEM_SCHEMA, [(1, [2, 0], 10, 0)]))


def test_prunes_branches_by_divisibility(spark):
    weights = list(range(1000, 8001, 1000))
    problems = [(1, weights, 2_000_050, 0), (2, [*weights, 1_999_050], 2_000_050, 0)]
    solutions_df = find_solutions(create_df(spark, PROBLEM_SCHEMA, problems))
    assert collect_sorted_counts(solutions_df) == [(1, 0, 0, 0, 0, 0, 0, 0, 1)]


def test_scaling_to_decimal_range_preserves_solutions(problems):
    scale_expr = "if(id % 2 = 0, 1, 100000000000000000000000)"
    scaled_df = problems.filter("id < 30").selectExpr(
        "id",
        f"transform(weights, w -> w * {scale_expr}) as weights",
        *(f"{name} * {scale_expr} as {name}" for name in ("target", "tolerance")),
    )
    expected_by_id = {
        problem_id: weighted_sum_solutions(*problem)
        for problem_id, *problem in PROBLEMS[:30]
    }
    assert collect_sorted_counts(find_solutions(scaled_df)) == sorted(
        sum(expected_by_id.values(), [])
    )
    counts_by_id = {
        row.id: sum(row[1:]) for row in count_solutions(scaled_df, "id").collect()
    }
    assert counts_by_id == {
        problem_id: len(solutions)
        for problem_id, solutions in expected_by_id.items()
        if solutions
    }
