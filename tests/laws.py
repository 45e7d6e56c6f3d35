"""Assertions for the sketch error bounds that both batch and streaming results must satisfy."""

from collections import Counter


def assert_count_min_bounds(rows, error=0.01, confidence=0.9):
    """Assert Count-Min error bounds on rows of (estimate, true count, total rows in the sketch)."""
    assert all(true_count <= estimate <= total for estimate, true_count, total in rows)
    n_in_bounds = sum(
        estimate - true_count <= error * total for estimate, true_count, total in rows
    )
    assert n_in_bounds >= confidence * len(rows)


def assert_heavy_hitter_bounds(reported, true_counts):
    """Assert that every heavy hitter is reported once, with an estimate within the error bounds.

    ``reported`` holds (group, key, estimate, group size) rows; ``true_counts`` is keyed by
    (group, key).
    """
    totals = Counter()
    for (group, _), count in true_counts.items():
        totals[group] += count
    keys = [(group, key) for group, key, _, _ in reported]
    assert len(set(keys)) == len(keys)
    assert set(keys) >= {
        key for key, count in true_counts.items() if 100 * count >= totals[key[0]]
    }
    for group, key, estimate, n_rows in reported:
        assert n_rows == totals[group]
        assert 100 * estimate >= n_rows
        assert 0 <= estimate - true_counts[group, key] <= 0.005 * n_rows
