"""Brute-force Python reference implementations for verifying the pruned searches."""

import heapq
import itertools
from collections import Counter

import numpy as np


def weighted_sum_solutions(weights, target, tolerance, capped=False):
    """Return every tuple of counts whose weighted sum is within ``tolerance`` of ``target``."""
    partial_solutions = [((), 0)]
    for weight in weights:
        partial_solutions = [
            ((*counts, count), total + count * weight)
            for counts, total in partial_solutions
            for count in range((target + tolerance - total) // weight + 1)
        ]
    return [
        counts
        for counts, total in partial_solutions
        if total >= target - tolerance
        and not (
            capped
            and max(last_term := counts[-1] * weights[-1], total - last_term) > target
        )
    ]


def max_coverage_sets(baskets, size, top):
    """Return ``(rank, *members, coverage)`` for the ``top`` itemsets covering the most baskets.

    The last two members are evaluated by matrix multiplication. An itemset is pruned only if the
    sum of its members' support counts is below the coverage needed to rank.
    """
    basket_counts = Counter(frozenset(basket) for basket in baskets)
    items = sorted(frozenset().union(*basket_counts))
    incidence = np.array(
        [[item in basket for basket in basket_counts] for item in items]
    )
    weights = np.array(list(basket_counts.values()), dtype=float)
    support, top_sets = incidence @ weights if items else [], []
    for prefix in itertools.combinations(range(len(items) - 2), size - 2):
        start = prefix[-1] + 1 if prefix else 0
        threshold = -top_sets[-1][0] if len(top_sets) == top else 0
        if support[list(prefix)].sum() + 2 * support[start:].max() < threshold:
            continue
        uncovered_weights = weights * ~incidence[list(prefix)].any(axis=0)
        absent = (~incidence[start:]).astype(float)
        coverage = np.triu(weights.sum() - (absent * uncovered_weights) @ absent.T, 1)
        candidates = [
            (-coverage[a, b], *prefix, start + a, start + b)
            for a, b in np.argwhere(coverage > threshold)
        ]
        top_sets = (
            heapq.nsmallest(top, top_sets + candidates) if candidates else top_sets
        )
    return [
        (rank, *(items[index] for index in members), int(-neg_coverage))
        for rank, (neg_coverage, *members) in enumerate(top_sets, 1)
    ]
