"""Tests for frequent itemsets and maximum-coverage sets against brute-force search."""

import itertools
import random
from collections import Counter

import pytest

from tallyframe.operators import itemsets, reach
from tallyframe.operators.itemsets import count_distinct_baskets, find_frequent_itemsets
from tests.support import assert_same_rows, create_df

ITEMS = "abcdefghijklm"


def make_random_baskets():
    rng = random.Random(11)
    return [
        rng.choices(ITEMS, range(1, 14), k=rng.choice([0, 1, 2, 5, 9]))
        for _ in range(200)
    ]


BASKETS = {
    "random": make_random_baskets(),
    "one basket dominates": make_random_baskets() + [list("abcdefg")] * 100,
    "all sets tie": [[item] for item in ITEMS],
    "too few items": [["a", "b"]],
}


def build_distinct_baskets(spark, baskets):
    return count_distinct_baskets(
        create_df(spark, "items array<string>", baskets), "items"
    )


@pytest.mark.parametrize("size", [1, 4])
@pytest.mark.parametrize("baskets", BASKETS.values(), ids=BASKETS)
def test_pruning_preserves_top_sets_with_minimal_beam_width(
    spark, monkeypatch, baskets, size
):
    monkeypatch.setattr(reach, "BEAM_WIDTH", 1)
    counts = Counter(item for basket in baskets for item in set(basket))
    top_items = sorted(sorted(counts, key=lambda item: (-counts[item], item))[:11])
    scored_sets = sorted(
        (-sum(not set(itemset).isdisjoint(basket) for basket in baskets), itemset)
        for itemset in itertools.combinations(top_items, size)
    )
    expected = [
        (rank, *itemset, -score)
        for rank, (score, itemset) in enumerate(scored_sets[:6], 1)
    ]
    result_df = reach.find_max_coverage_sets(
        build_distinct_baskets(spark, baskets), n_items=11, size=size, top=6
    )
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("baskets", BASKETS.values(), ids=BASKETS)
@pytest.mark.parametrize("limit", [1, 100], ids=["level by level", "in one scan"])
def test_finds_all_itemsets_meeting_min_support(spark, monkeypatch, baskets, limit):
    monkeypatch.setattr(itemsets, "MAX_SHORT_BASKET", limit)
    counts = Counter(
        "".join(itemset)
        for basket in baskets
        for size in range(1, 5)
        for itemset in itertools.combinations(sorted(set(basket)), size)
    )
    result_rows = find_frequent_itemsets(
        build_distinct_baskets(spark, baskets), min_baskets=6, max_size=4
    ).collect()
    expected = [entry for entry in counts.items() if entry[1] >= 6]
    assert_same_rows(
        [("".join(itemset), support) for itemset, support in result_rows], expected
    )


def test_long_basket_avoids_enumerating_infrequent_itemsets(spark):
    items = [f"item {i}" for i in range(500)]
    baskets = [[*items, "a", "b"], ["a", "b"], *([item] for item in items)]
    assert (
        find_frequent_itemsets(
            build_distinct_baskets(spark, baskets), min_baskets=2, max_size=5
        ).count()
        == 503
    )


def test_basket_with_all_items_is_scored_without_enumerating_subsets(spark):
    items = [f"#{i:03d}" for i in range(100)]
    baskets = [items, *([item] for i, item in enumerate(items) for _ in range(100 - i))]
    top_sets_df = reach.find_max_coverage_sets(
        build_distinct_baskets(spark, baskets), n_items=100, size=5, top=2
    )
    assert sorted(top_sets_df.collect()) == [
        (1, *items[:5], 491),
        (2, *items[:4], items[5], 490),
    ]
