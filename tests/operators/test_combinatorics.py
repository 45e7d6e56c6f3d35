"""Tests for range, combinatorics and Pythagorean triple operators against ``itertools`` and brute force."""

import itertools
import math

import pytest
from pyspark.sql import functions as F

from tallyframe.operators import combinatorics
from tallyframe.operators.combinatorics import (
    combinations,
    explode_range,
    build_sequence_df,
    permutations,
    subsets,
)
from tallyframe.operators.triples import find_pythagorean_triples
from tests.support import assert_same_rows, create_df

LISTS = list(
    enumerate([None, [], ["a"], ["a", None, "a"], list("gfedcba"), ["", *"bcdefghi"]])
)


def padded_subsets(items, k):
    for size in range(1, k + 1):
        for subset in itertools.combinations(items, size):
            yield subset + (None,) * (k - size)


@pytest.mark.parametrize(
    "rows_per_piece", [50_000, 4], ids=["whole lists", "lists in pieces"]
)
@pytest.mark.parametrize("k", [1, 3, 4])
@pytest.mark.parametrize(
    ("operator", "plain"),
    [
        (combinations, itertools.combinations),
        (permutations, itertools.permutations),
        (subsets, padded_subsets),
    ],
)
def test_selects_items_by_position_like_itertools(
    spark, monkeypatch, operator, plain, k, rows_per_piece
):
    monkeypatch.setattr(combinatorics, "ROWS_PER_PIECE", rows_per_piece)
    result_df = operator(
        create_df(spark, "id int, items array<string>", LISTS), "items", k
    )
    expected = [
        (row_id, *selection)
        for row_id, items in LISTS
        for selection in plain(items or [], k)
    ]
    assert result_df.columns == ["id", *(f"k{n}" for n in range(1, k + 1))]
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("operator", [combinations, permutations, subsets])
def test_rejects_k_below_one(spark, operator):
    with pytest.raises(ValueError, match="at least one"):
        operator(build_sequence_df(spark, 5), "items", 0)


@pytest.mark.parametrize(("n", "n_pairs"), [(10, 45), (1, 0), (0, 0), (-2, 0)])
def test_combinations_of_generated_sequence(spark, n, n_pairs):
    assert combinations(build_sequence_df(spark, n), "items", 2).count() == n_pairs


def test_combinations_of_long_array_are_distributed_across_partitions(spark):
    result_df = combinations(build_sequence_df(spark, 60), "items", 5)
    partition_sizes = [
        row["count"]
        for row in result_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == math.comb(60, 5)
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_explode_range_is_inclusive_and_skips_descending_ranges(spark):
    ranges = [
        (3, 2),
        (3, 3),
        (None, 5),
        (-2, 1),
        (0, 3 * combinatorics.RANGE_CHUNK_SIZE),
    ]
    result_df = explode_range(
        create_df(spark, "a int, b int", ranges), F.col("a"), F.col("b"), "n"
    )
    expected = [(a, b, n) for a, b in ranges if a is not None for n in range(a, b + 1)]
    assert_same_rows(result_df.collect(), expected)


def test_pythagorean_triples_match_brute_force(spark):
    large_triple = [400_000_000 * side for side in (3, 4, 5)]
    numbers = [
        None,
        0,
        -3,
        -4,
        5,
        5,
        2**31 - 1,
        *large_triple,
        *range(3, 400, 2),
        *range(4, 300, 8),
    ]
    roots = {n * n: n for n in numbers if n and n > 0}
    expected = [
        (roots[a], roots[b], roots[a + b])
        for a in roots
        for b in roots
        if a + b in roots
    ]
    assert tuple(large_triple) in expected
    result_df = find_pythagorean_triples(create_df(spark, "n int", numbers), "n")
    assert_same_rows(result_df.collect(), expected)
