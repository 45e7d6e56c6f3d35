"""Detect benchmark contamination despite word substitutions, using only built-in Spark functions.

Matching uses spaced seeds. A *mask* such as ``111010111`` selects words from a span of text,
skipping the positions marked zero. The hash of the selected words is a *seed*. A seed shared by a
document and a benchmark item gives a candidate alignment, which is then verified word by word.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.columns import (
    bind_once,
    index_range,
    unique_column_name,
    text_or_empty,
    split_words,
)
from tallyframe.runtime import broadcast_if_small, checkpoint_and_aggregate

# Extract seeds from slices of this many words to bound the row size for long texts.
SLICE_WORDS = 256


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` aligned words with at most ``max_substitutions`` mismatches.

    The masks must be lossless: for any placement of substitutions, some mask must fit in the window
    with a zero at every substituted position. This guarantees that seeding has no false negatives.
    """

    window: int = 13
    max_substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "111010111", "111010000111")

    def __post_init__(self) -> None:
        if set(self.masks[0]) != {"1"}:
            raise ValueError(
                "the first mask, which finds short items, must have no gaps"
            )
        placements = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for substitutions in combinations(range(self.window), self.max_substitutions):
            if not any(placement.isdisjoint(substitutions) for placement in placements):
                raise ValueError(
                    f"the masks miss a window with substitutions at {substitutions}"
                )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Add an ``overlaps`` array of matches with the benchmark ``text``, empty for clean documents.

    Word comparison ignores case and punctuation. Each alignment with at least one window that
    satisfies the rule produces one entry: the document range from ``first_word`` to ``end_word``
    (exclusive) spanning those windows, the ``item_id``, and ``n_equal``, the number of matching
    words in that range. Entries are sorted by these fields, and duplicate items count once.

    Items shorter than the window must match exactly and in full. Items shorter than the first mask,
    including null and empty ones, are insufficient evidence and never match. Null ids are passed
    through, and duplicate documents are preserved.

    Benchmark seeds and alignments are broadcast only if their measured size is small. Copies of a
    document get separate join keys to avoid skew.
    """
    items, stats = checkpoint_and_aggregate(
        benchmark.select(
            F.col("item_id").cast("bigint"), split_words(text_or_empty()).alias("words")
        )
        .distinct()
        .withColumn("item_key", F.xxhash64("item_id", "words")),
        n_words=F.zeroifnull(F.sum(F.size("words") + 1)),
    )
    item_seeds = _extract_seeds(items.select("item_key", "words"), rule).toDF(
        "item_key", "item_at", "seed"
    )
    row_key = F.xxhash64("doc_id", "text")
    doc_seeds = _extract_seeds(docs.select(row_key, split_words(text_or_empty())), rule)
    alignments = (
        doc_seeds.toDF("row_key", "doc_at", "seed")
        .join(
            broadcast_if_small(item_seeds, stats["n_words"] * len(rule.masks)), "seed"
        )
        .select(
            "row_key", "item_key", (F.col("doc_at") - F.col("item_at")).alias("shift")
        )
        .distinct()
        .join(broadcast_if_small(items, stats["n_words"]), "item_key")
        .groupBy("row_key")
        .agg(
            F.collect_list(F.struct("item_id", "shift", "words")).alias("alignments"),
            F.sum(F.size("words")).alias("n_words"),
        )
    )
    alignments, stats = checkpoint_and_aggregate(
        alignments, n=F.zeroifnull(F.sum("n_words"))
    )

    key_col = unique_column_name(docs, "key")
    candidates_col = unique_column_name(docs, "alignments")
    candidates = broadcast_if_small(
        alignments.drop("n_words").toDF(key_col, candidates_col), stats["n"]
    )

    def verify_candidates(words: Column) -> Column:
        overlaps = F.transform(
            candidates_col, lambda alignment: _verify_overlap(words, alignment, rule)
        )
        return F.sort_array(
            F.array_distinct(F.filter(overlaps, lambda x: x.isNotNull()))
        )

    matches = F.when(
        F.col(candidates_col).isNotNull(),
        bind_once(split_words(text_or_empty()), verify_candidates),
    )
    joined = docs.withColumn(key_col, row_key).join(candidates, key_col, "left")
    return joined.withColumn("overlaps", F.coalesce(matches, F.array())).drop(
        key_col, candidates_col
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop rows in which :func:`find_contamination` finds an overlap, leaving the rest unchanged."""
    wrapped = docs.select("doc_id", "text", F.struct("*").alias("row"))
    clean_docs = find_contamination(wrapped, benchmark, rule).filter(
        F.size("overlaps") == 0
    )
    return clean_docs.select(
        *(_get_field_or_text(name).alias(name) for name in docs.columns)
    )


def _get_field_or_text(name: str) -> Column:
    """Return a field of ``row``, using the top-level ``text`` so Spark can prune the nested copy."""
    return F.col("text") if name == "text" else F.col("row")[name]


def _extract_seeds(texts: DataFrame, rule: OverlapRule) -> DataFrame:
    """Explode (key, words) rows into one (key, position, seed) row per mask placement."""
    n_words = SLICE_WORDS + max(map(len, rule.masks)) - 1

    def slice_hashes(hashes: Column) -> Column:
        starts = index_range(F.size(hashes), SLICE_WORDS)
        return F.transform(starts, lambda start: F.slice(hashes, start + 1, n_words))

    def compute_seed(mask_idx: int, mask: str) -> Column:
        hashes, pos = F.col("hashes"), F.col("at")
        selected = (hashes[pos + offset] for offset in _mask_offsets(mask))
        return F.when(
            pos + len(mask) <= F.size(hashes), F.xxhash64(F.lit(mask_idx), *selected)
        )

    hash_slices = bind_once(
        F.transform("words", lambda word: F.xxhash64(word)), slice_hashes
    )
    seeds = F.array(
        *(compute_seed(mask_idx, mask) for mask_idx, mask in enumerate(rule.masks))
    )
    return (
        texts.toDF("key", "words")
        .select("key", F.posexplode(hash_slices).alias("slice_no", "hashes"))
        .withColumn(
            "at", F.explode(index_range(F.least(F.size("hashes"), F.lit(SLICE_WORDS))))
        )
        .select("key", F.col("slice_no") * SLICE_WORDS + F.col("at"), F.explode(seeds))
    )


def _verify_overlap(words: Column, alignment: Column, rule: OverlapRule) -> Column:
    """Return the overlap entry for an alignment, or null if no window satisfies the rule."""
    item_words = alignment["words"]
    shift = alignment["shift"]
    width = F.least(F.size(item_words), F.lit(rule.window))
    min_matches = F.when(
        width == rule.window, width - rule.max_substitutions
    ).otherwise(width)

    def find_overlap(is_equal: Column) -> Column:
        def count_matches(start: Column, length: Column) -> Column:
            return F.size(F.array_remove(F.slice(is_equal, start + 1, length), False))

        def meets_rule(start: Column) -> Column:
            in_bounds = (start + shift).between(0, F.size(words) - width)
            return in_bounds & (count_matches(start, width) >= min_matches)

        def merge_windows(starts: Column) -> Column:
            first = F.array_min(starts)
            end = F.array_max(starts) + width
            fields = {
                "first_word": first + shift,
                "end_word": end + shift,
                "item_id": alignment["item_id"],
                "n_equal": count_matches(first, end - first),
            }
            columns = (value.alias(name) for name, value in fields.items())
            return F.when(F.size(starts) > 0, F.struct(*columns))

        return bind_once(
            F.filter(index_range(F.size(item_words) - width + 1), meets_rule),
            merge_windows,
        )

    match_flags = F.transform(
        item_words, lambda word, pos: word.eqNullSafe(F.get(words, pos + shift))
    )
    return bind_once(match_flags, find_overlap)
