"""Remove byte spans that already occur in an earlier document, using sharded suffix arrays.

A *window* is ``min_bytes`` bytes of one document. Its *anchor* (minimizer) is the minimum hash of
its substrings of about half that length. Adjacent windows usually share an anchor and are shuffled
together as a *segment*. Identical windows have the same anchor, so they go to the same shard and
are adjacent in its suffix array. Hashes are only used for routing; matching compares the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.batches import (
    sliding_uint64_windows,
    flatten_bytes,
    mixed,
    expand_counts,
    pack_binary_array,
    run_boundaries,
    run_start_mask,
)
from tallyframe.llm.blocks import (
    HASHES_PER_SHARD,
    Block,
    get_shard_responses,
    get_frequency_levels,
    group_into_blocks,
    map_blocks,
    n_parts,
    assign_shards,
    with_shard_responses,
    with_frequency_levels,
)
from tallyframe.llm.columns import text_or_empty
from tallyframe.llm.suffix_array import prefixes, iter_sorted_buckets
from tallyframe.runtime import broadcast_if_small, checkpoint_and_aggregate

MIN_BYTES = 50
# If every anchor were shared, a shard would sort this many suffixes, using about 220 MB.
WINDOWS_PER_SHARD = 1_500_000
# Per-row overhead in a block, excluding the text.
ROW_BYTES = 32
# Anchors are computed in chunks small enough to fit in the CPU cache.
SLAB_BYTES = 1 << 15

# The first and last windows of a segment that occur in an earlier document; first > last if none.
MATCH_RESULT_DTYPE = np.dtype([("first", "u1"), ("last", "u1")])
SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
CLEANED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "n_bytes": pa.int64(),
        "removed": pa.list_(SPAN_TYPE),
        "kept": pa.binary(),
    }
)


def remove_repeated_spans(
    docs: DataFrame, min_bytes: int = MIN_BYTES, hot_level: int | None = None
) -> DataFrame:
    """Remove spans of at least ``min_bytes`` bytes that also occur in a document with a lower id.

    Returns ``doc_id``, the UTF-8 length ``n_bytes``, the maximal ``removed`` spans as ``start`` and
    ``end`` offsets, and the ``kept`` bytes, which may have partial characters at span boundaries.
    Other columns are ignored. Matches are computed on the original input and never cross documents.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other,
    and duplicate input rows produce duplicate output rows. Rows with a null id cannot be ordered,
    so they pass through unchanged and do not affect other rows.

    An anchor in about ``2 ** (hot_level - 1)`` documents, by default enough to fill half a shard,
    is a hot key: its windows are partitioned individually by their own hashes to avoid skew.
    """
    if not 16 <= min_bytes <= 400:
        raise ValueError("min_bytes must be between 16 and 400")
    spark = docs.sparkSession
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    text = text_or_empty()
    key_cols = F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64(text).alias(
        "text_hash"
    )
    n_bytes = F.octet_length(text).cast("bigint").alias("n_bytes")
    doc_counts, stats = checkpoint_and_aggregate(
        docs_with_id.groupBy(*key_cols, n_bytes).count(),
        n_bytes=F.zeroifnull(F.sum(F.col("n_bytes") + ROW_BYTES)),
        n_repeated=F.count_if(F.col("count") > 1),
    )
    total_bytes = stats["n_bytes"]
    n_segments = 4 * total_bytes // min_bytes
    n_suffix_shards = n_parts(spark, total_bytes, WINDOWS_PER_SHARD)
    search = RepeatedSpanSearch(
        min_bytes,
        hot_level or max(2, (n_segments // n_suffix_shards // 2).bit_length()),
        n_parts(spark, n_segments, HASHES_PER_SHARD),
        n_suffix_shards,
    )

    blocks = group_into_blocks(
        docs_with_id, F.struct(*key_cols, text.alias("text")), total_bytes
    )
    blocks = with_frequency_levels(blocks, search.anchors, search.n_anchor_shards)
    blocks = with_shard_responses(
        blocks, "verdicts", search.ask, search.judge, search.question_type
    )
    cleaned = map_blocks(blocks, lambda _, block: search.clean(block), CLEANED_SCHEMA)

    duplicate_counts = broadcast_if_small(
        doc_counts.filter("count > 1").drop("n_bytes"), stats["n_repeated"]
    )
    copy_no = F.explode(F.sequence(F.lit(1), F.coalesce("count", F.lit(1))))
    null_id_docs = docs.filter(F.col("doc_id").isNull())
    return (
        cleaned.join(duplicate_counts, ["doc_id", "text_hash"], "left")
        .withColumn("copy_no", copy_no)
        .select("doc_id", "n_bytes", "removed", "kept")
        .union(null_id_docs.select("doc_id", n_bytes, F.array(), text.cast("binary")))
    )


class WindowSegments(NamedTuple):
    """Runs of consecutive windows in a block, ordered by byte offset."""

    starts: np.ndarray
    n_windows: np.ndarray
    anchors: np.ndarray
    owners: np.ndarray

    def take(self, indexer: np.ndarray) -> WindowSegments:
        """Select segments by boolean mask or index array."""
        return WindowSegments(*(column[indexer] for column in self))


class RepeatedSpanSearch(NamedTuple):
    """The per-block and per-shard stages of the search, with their shared configuration."""

    min_bytes: int
    hot_level: int
    n_anchor_shards: int
    n_suffix_shards: int

    @property
    def anchor_bytes(self) -> int:
        """Half the window size, rounded down to a multiple of 8 bytes."""
        return self.min_bytes // 16 * 8

    @property
    def max_windows(self) -> int:
        """The maximum number of windows that can contain one occurrence of an anchor."""
        return self.min_bytes - self.anchor_bytes + 1

    @property
    def segment_bytes(self) -> int:
        """The maximum segment length in bytes."""
        return self.min_bytes + self.max_windows - 1

    @property
    def question_type(self) -> np.dtype:
        """The request dtype: a zero-padded segment and its first document id within the block."""
        return np.dtype(
            [("n_windows", "u1"), ("text", "u1", self.segment_bytes), ("id", ">i8")]
        )

    def anchors(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Return the document index and anchor of each segment in a block."""
        segments = self._segments(*flatten_bytes(block["members"].field("text")))
        return segments.owners, segments.anchors

    def ask(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Return shard ids and requests for a block's distinct segments with a shared anchor."""
        data, _ = flatten_bytes(block["members"].field("text"))
        segments, request_idx, shards, _ = self._candidates(block)
        segments = segments.take(request_idx)
        width = self.segment_bytes
        in_segment = np.arange(width) < segments.n_windows[:, None] + self.min_bytes - 1
        requests = np.empty(len(request_idx), self.question_type)
        requests["n_windows"] = segments.n_windows
        requests["text"] = sliding_window_view(np.pad(data, (0, width)), width)[
            segments.starts
        ]
        requests["text"] *= in_segment
        requests["id"] = block["members"].field("doc_id").to_numpy()[segments.owners]
        return shards, requests

    def judge(self, requests: np.ndarray) -> np.ndarray:
        """Sort a shard's suffixes and find each request's windows that occur under a lower id."""
        width = self.segment_bytes
        doc_ids = requests["id"].astype(np.int64)
        n_windows = requests["n_windows"].astype(np.int64)
        starts = np.arange(len(requests)) * width
        _, first_idx = self._first_equal(requests["text"].ravel(), starts, n_windows)
        distinct_idx, inverse_idx = np.unique(first_idx, return_inverse=True)
        segment_min_ids = doc_ids[distinct_idx]
        np.minimum.at(segment_min_ids, inverse_idx, doc_ids)

        text = requests["text"][distinct_idx].ravel()
        rows, offsets = expand_counts(n_windows[distinct_idx])
        windows = prefixes(text, self.min_bytes)
        window_min_ids = np.full(
            (len(distinct_idx), self.max_windows), np.iinfo(np.int64).max
        )
        for bucket in iter_sorted_buckets(text, rows * width + offsets):
            bounds, (row, offset) = run_boundaries(windows[bucket]), np.divmod(
                bucket, width
            )
            run_min_ids = np.minimum.reduceat(segment_min_ids[row], bounds[:-1])
            window_min_ids[row, offset] = np.repeat(run_min_ids, np.diff(bounds))

        is_duplicate = window_min_ids[inverse_idx] < doc_ids[:, None]
        responses = np.empty(len(requests), MATCH_RESULT_DTYPE)
        responses["first"] = np.where(
            is_duplicate.any(1), is_duplicate.argmax(1), self.max_windows
        )
        responses["last"] = self.max_windows - 1 - is_duplicate[:, ::-1].argmax(1)
        return responses

    def clean(self, block: Block) -> list:
        """Build a block's output columns. A segment's duplicate windows overlap into one span."""
        members = block["members"]
        data, offsets = flatten_bytes(members.field("text"))
        segments, request_idx, _, first_idx = self._candidates(block)
        responses = np.empty(len(first_idx), MATCH_RESULT_DTYPE)
        responses[request_idx] = get_shard_responses(
            block, "verdicts", MATCH_RESULT_DTYPE
        )
        doc_ids = members.field("doc_id").to_numpy()[segments.owners]
        is_local_duplicate = doc_ids > doc_ids[first_idx]
        first_window = np.where(is_local_duplicate, 0, responses["first"][first_idx])
        last_window = np.where(
            is_local_duplicate, segments.n_windows - 1, responses["last"][first_idx]
        )

        has_match = first_window <= last_window
        starts = (segments.starts + first_window)[has_match]
        doc_idx = segments.owners[has_match]
        ends = (segments.starts + last_window + self.min_bytes)[has_match]
        is_span_start = run_start_mask(doc_idx) | (starts > np.roll(ends, 1))
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]
        doc_idx = doc_idx[is_span_start]

        edges = np.column_stack([starts, ends]).ravel()
        lengths = np.diff(edges, prepend=0, append=len(data))
        kept_bytes = data[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)]
        span_bounds = doc_idx.searchsorted(np.arange(len(offsets)))
        n_removed_before = np.append(0, np.cumsum(ends - starts))[span_bounds]
        spans = [starts - offsets[doc_idx], ends - offsets[doc_idx]]
        return [
            members.field("doc_id"),
            members.field("text_hash"),
            np.diff(offsets),
            pa.ListArray.from_arrays(
                span_bounds, pa.StructArray.from_arrays(spans, fields=SPAN_TYPE)
            ),
            pack_binary_array(kept_bytes, offsets - n_removed_before),
        ]

    def _candidates(
        self, block: Block
    ) -> tuple[WindowSegments, np.ndarray, np.ndarray, np.ndarray]:
        """Return shared-anchor segments, request indexes, their shards, and first occurrences."""
        data, offsets = flatten_bytes(block["members"].field("text"))
        segments = self._segments(data, offsets)
        levels = get_frequency_levels(block, segments.anchors, self.n_anchor_shards)
        is_hot = levels >= self.hot_level
        segment_idx, window_idx = expand_counts(
            np.where(is_hot, segments.n_windows, levels > 1)
        )
        segments = segments.take(segment_idx)
        is_hot = is_hot[segment_idx]
        starts = segments.starts + window_idx
        n_windows = np.where(is_hot, 1, segments.n_windows)

        hashes, first_idx = self._first_equal(data, starts, n_windows)
        shards = assign_shards(
            np.where(is_hot, hashes, segments.anchors), self.n_suffix_shards
        )
        request_idx = np.flatnonzero(first_idx == np.arange(len(first_idx)))
        request_idx = request_idx[np.argsort(shards[request_idx], kind="stable")]
        return (
            segments._replace(starts=starts, n_windows=n_windows),
            request_idx,
            shards[request_idx],
            first_idx,
        )

    def _segments(self, data: np.ndarray, offsets: np.ndarray) -> WindowSegments:
        """Group consecutive windows by anchor, excluding those that cross document boundaries."""
        words = sliding_uint64_windows(data, self.min_bytes)
        start_limits = np.maximum(offsets[1:] - self.min_bytes + 1, offsets[:-1])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[start_limits] = True
        starts = [np.zeros(0, np.int64)]
        anchors = [np.zeros(0, np.uint64)]
        for chunk_start in range(0, len(data), SLAB_BYTES):
            chunk_end = min(chunk_start + SLAB_BYTES, len(data))
            min_hashes = self._least_hashes(
                words[chunk_start : chunk_end + self.min_bytes - 8].copy()
            )
            boundaries = np.flatnonzero(
                run_start_mask(min_hashes) | is_boundary[chunk_start:chunk_end]
            )
            starts.append(chunk_start + boundaries)
            anchors.append(min_hashes[boundaries])
        starts = np.concatenate(starts)
        anchors = np.concatenate(anchors)
        doc_idx = offsets.searchsorted(starts, "right") - 1
        lengths = np.diff(starts, append=len(data)) * (starts < start_limits[doc_idx])
        # Split long runs: periodic text can keep one anchor beyond the maximum segment length.
        run_idx, split_idx = expand_counts(-(lengths // -self.max_windows))
        offset_in_run = split_idx * self.max_windows
        n_windows = np.minimum(lengths[run_idx] - offset_in_run, self.max_windows)
        # Minimum hashes are biased towards small values, so rehash them for a uniform distribution.
        return WindowSegments(
            starts[run_idx] + offset_in_run,
            n_windows,
            mixed(anchors[run_idx], 0),
            doc_idx[run_idx],
        )

    def _least_hashes(self, words: np.ndarray) -> np.ndarray:
        """Compute each window's anchor from the 8-byte word at every position it covers."""
        n_hashes = len(words) - self.anchor_bytes + 8
        hashes = np.uint64(1)
        for offset in range(0, self.anchor_bytes, 8):
            hashes = mixed(hashes, words[offset : offset + n_hashes])
        n_covered = 1
        while step := min(n_covered, self.max_windows - n_covered):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            n_covered = n_covered + step
        return hashes

    def _first_equal(
        self, data: np.ndarray, starts: np.ndarray, n_windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's hash and first-occurrence index (its own on a hash collision)."""
        words = sliding_uint64_windows(data, self.segment_bytes)
        n_bytes = n_windows + self.min_bytes - 1
        masks = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

        def iter_columns() -> Iterator[np.ndarray]:
            yield n_bytes.astype(np.uint64)
            for offset in range(0, self.segment_bytes, 8):
                column = words[offset:][starts]
                is_full_word = offset + 8 <= self.min_bytes
                yield (
                    column
                    if is_full_word
                    else column & masks.take(n_bytes - offset, mode="clip")
                )

        hashes = np.uint64(1)
        for column in iter_columns():
            hashes = mixed(hashes, column)
        _, first_idx, inverse_idx = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        first_idx = first_idx[inverse_idx]
        is_collision = np.zeros(len(starts), bool)
        for column in iter_columns():
            is_collision |= column != column[first_idx]
        return hashes, np.where(is_collision, np.arange(len(starts)), first_idx)
