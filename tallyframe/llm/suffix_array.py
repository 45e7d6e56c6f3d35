"""Blockwise suffix sorting with a difference cover, based on Kärkkäinen (2007).

The *sample* contains the positions whose remainder modulo the period is in the cover. For any two
positions, a common shift smaller than the period moves both into the sample. Once the sample
suffixes are ranked, two suffixes that match for one period can be ordered by a rank lookup,
regardless of their common prefix length. Each bucket can therefore be sorted without holding the
others in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tallyframe.llm.batches import sliding_uint64_windows, run_start_mask

# Every remainder modulo the period is the difference of two members of the cover.
PERIOD, COVER = 32, (0, 1, 2, 3, 7, 11, 19)
BUCKET_SUFFIXES = 1 << 15

IS_COVERED = np.isin(np.arange(PERIOD), COVER)
INDEX_IN_COVER = np.cumsum(IS_COVERED) - 1
_COVERED_AFTER = IS_COVERED[np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD]
SHIFT_TO_SAMPLE = (_COVERED_AFTER[:, None] & _COVERED_AFTER).argmax(axis=2)


def iter_sorted_buckets(
    text: np.ndarray, suffixes: np.ndarray, bucket_size: int = BUCKET_SUFFIXES
) -> Iterator[np.ndarray]:
    """Yield the suffix array for the given start positions, one bucket at a time.

    Suffixes with the same first eight bytes are always in the same bucket.
    """
    ranks = SampleRanks(text, bucket_size)
    for bucket, is_run_start in _buckets_by_prefix(text, suffixes, bucket_size):
        indices = np.arange(len(bucket))
        while (is_tied := _is_tied(is_run_start)).any():
            indices = indices[is_tied]
            is_run_start = is_run_start[is_tied]
            tied_suffixes = bucket[indices]
            run_ids = np.cumsum(is_run_start) - 1
            # Apply one quicksort step to all tied runs at once, pivoting on each middle suffix.
            bounds = np.append(np.flatnonzero(is_run_start), len(tied_suffixes))
            pivots = tied_suffixes[(bounds[:-1] + bounds[1:]) // 2][run_ids]
            shifts = SHIFT_TO_SAMPLE[tied_suffixes % PERIOD, pivots % PERIOD]
            keys = 3 * run_ids + np.sign(
                ranks.at(tied_suffixes + shifts) - ranks.at(pivots + shifts)
            )
            order = np.argsort(keys, kind="stable")
            bucket[indices], is_run_start = tied_suffixes[order], run_start_mask(
                keys[order]
            )
        yield bucket


def prefixes(text: np.ndarray, n_bytes: int) -> np.ndarray:
    """Return the first ``n_bytes`` of every suffix as a view of zero-padded, sortable strings."""
    return np.ndarray(
        len(text), f"S{n_bytes}", np.pad(text, (0, n_bytes)), strides=(1,)
    )


class SampleRanks:
    """Ranks of the sample suffixes, computed by prefix doubling until no ties remain."""

    def __init__(self, text: np.ndarray, bucket_size: int):
        self.n_bytes = len(text)
        sample = np.add.outer(np.arange(0, len(text) + 1, PERIOD), COVER).ravel()
        self.ranks = np.zeros(len(sample), np.int32)
        buckets = list(
            _buckets_by_prefix(text, sample[sample < len(text)], bucket_size)
        )
        if not buckets:
            return
        suffixes, is_run_start = map(np.concatenate, zip(*buckets))
        indices = np.arange(len(suffixes))
        prefix_len = PERIOD
        while len(suffixes):
            self.ranks[_sample_index(suffixes)] = np.maximum.accumulate(
                indices * is_run_start
            )
            is_tied = _is_tied(is_run_start)
            suffixes = suffixes[is_tied]
            indices = indices[is_tied]
            keys = (self.at(suffixes) << 33) + self.at(suffixes + prefix_len)
            order = np.argsort(keys)
            suffixes = suffixes[order]
            is_run_start = run_start_mask(keys[order])
            prefix_len = 2 * prefix_len

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the ranks of the given sample positions.

        Positions past the end get decreasing negative ranks, so shorter suffixes sort first.
        """
        stored_ranks = self.ranks.take(_sample_index(positions), mode="clip")
        return np.where(
            positions < self.n_bytes, stored_ranks, self.n_bytes - 1 - positions
        )


def _sample_index(positions: np.ndarray) -> np.ndarray:
    return positions // PERIOD * len(COVER) + INDEX_IN_COVER[positions % PERIOD]


def _is_tied(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask of the elements in runs of length two or more."""
    return ~(is_run_start & np.roll(is_run_start, -1))


def _buckets_by_prefix(
    text: np.ndarray, suffixes: np.ndarray, bucket_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield buckets in order, each sorted by ``PERIOD``-byte prefix, with its run-start mask."""
    prefix_keys = sliding_uint64_windows(text)[suffixes].byteswap()
    step = max(1, bucket_size // 64)
    splitters = np.unique(np.sort(prefix_keys[::step])[:: bucket_size // step])[1:]
    bucket_ids = splitters.searchsorted(prefix_keys, "right").astype(
        np.min_scalar_type(len(splitters))
    )
    all_prefixes = prefixes(text, PERIOD)
    bucketed_suffixes = suffixes[np.argsort(bucket_ids, kind="stable")]
    for bucket in np.split(bucketed_suffixes, np.cumsum(np.bincount(bucket_ids)))[:-1]:
        bucket_prefixes = all_prefixes[bucket]
        order = np.argsort(bucket_prefixes, kind="stable")
        yield bucket[order], run_start_mask(bucket_prefixes[order])
