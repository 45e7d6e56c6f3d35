"""Build a word shingle set for each distinct text, pruned for a prefix-filtered similarity join.

A *token* is the 64-bit hash of a shingle. Tokens are sorted by ascending corpus frequency. A set's
*prefix* is its first k + 1 tokens, where k is the most that can go unmatched while still meeting
the similarity threshold. Two similar sets must share a prefix token. The smaller set allows fewer
unmatched tokens, so the shared token also falls within its *short prefix*.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from tallyframe.llm.batches import (
    mixed,
    expand_counts,
    pack_binary_array,
    run_start_mask,
)
from tallyframe.llm.blocks import (
    HASHES_PER_SHARD,
    Block,
    get_frequency_levels,
    group_into_blocks,
    map_blocks,
    n_parts,
    with_frequency_levels,
)
from tallyframe.llm.columns import text_or_empty

# Estimated bytes per word, including the trailing space. Used only for sizing.
WORD_BYTES = 6

SHINGLE_SET_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "n_shingles": pa.int64(),
        "family": pa.int64(),
        "n_prefix": pa.int64(),
        "n_short": pa.int64(),
        "shared": pa.binary(),
    }
)


def build_shingle_sets(
    docs: DataFrame, n_bytes: int, shingle_size: int, min_percent: int
) -> DataFrame:
    """Return one shingle set per distinct text. ``n_bytes`` is the estimated total text size.

    ``shared`` packs the tokens that may also occur in other texts, in order. Its first ``n_prefix``
    and ``n_short`` tokens belong to the prefix and short prefix. A text with too many unshared
    tokens to reach ``min_percent`` similarity gets an empty ``shared`` and a null ``family``.
    Otherwise ``family`` is a grouping key that near-duplicates usually have in common: the smallest
    token at the same frequency level as the last prefix token.
    """
    n_shards = n_parts(docs.sparkSession, n_bytes / WORD_BYTES, HASHES_PER_SHARD)

    def hash_block(block: Block) -> tuple[np.ndarray, np.ndarray]:
        return hash_shingles(block["members"], shingle_size)

    def build_block_sets(_: int, block: Block) -> list:
        texts = block["members"].cast(pa.binary()).to_pylist()
        text_indices, hashes = hash_block(block)
        levels = get_frequency_levels(block, hashes, n_shards)
        tokens, token_indices = np.unique(hashes, return_inverse=True)
        keys = np.sort(
            text_indices << 40 | levels.astype(np.int64) << 32 | token_indices
        )
        keys = keys[run_start_mask(keys)]
        text_indices = keys >> 40
        is_shared = (keys >> 32 & 0xFF) > 1

        sizes = np.bincount(text_indices, minlength=len(texts))
        n_shared = np.bincount(text_indices[is_shared], minlength=len(texts))
        min_overlaps = [
            -(2 * min_percent * sizes // -divisor)
            for divisor in (200, 100 + min_percent)
        ]
        n_prefix, n_short = np.maximum(n_shared - np.maximum(min_overlaps, 1) + 1, 0)
        is_candidate = n_prefix > 0
        keys = keys[is_shared & is_candidate[text_indices]]
        shared_tokens = tokens[keys & 0xFFFFFFFF].view(np.int64)
        offsets = np.append(0, np.cumsum(n_shared * is_candidate))

        families = np.zeros(len(texts), np.int64)
        last_prefix_keys = keys[(offsets[:-1] + n_prefix - 1)[is_candidate]]
        families[is_candidate] = shared_tokens[
            keys.searchsorted(last_prefix_keys >> 32 << 32)
        ]
        digests = [hashlib.sha256(text).digest() for text in texts]
        families = pa.array(families, mask=~is_candidate)
        return [
            digests,
            sizes,
            families,
            n_prefix,
            n_short,
            pack_binary_array(shared_tokens, offsets),
        ]

    blocks = group_into_blocks(docs, text_or_empty(), n_bytes)
    blocks = with_frequency_levels(blocks, hash_block, n_shards)
    return map_blocks(blocks, build_block_sets, SHINGLE_SET_SCHEMA)


def hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every shingle, including duplicates."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = pc.dictionary_encode(word_lists.flatten())
    unique_words = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hash_lookup = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )
    is_word = pc.binary_length(word_lists.flatten()).to_numpy() > 0
    word_hashes = hash_lookup[words.indices.to_numpy()[is_word]]
    parent_indices = pc.list_parent_indices(word_lists).to_numpy()[is_word]

    # Zero-pad each text so that one with fewer than shingle_size words still yields a shingle.
    padded_hashes = np.zeros(
        len(word_hashes) + (len(texts) + 1) * shingle_size, np.uint64
    )
    padded_hashes[np.arange(len(word_hashes)) + parent_indices * shingle_size] = (
        word_hashes
    )
    hashes = np.uint64(1)
    for offset in range(shingle_size):
        hashes = mixed(hashes, padded_hashes[offset : offset - shingle_size])

    n_words = np.bincount(parent_indices, minlength=len(texts))
    text_indices, shingle_offsets = expand_counts(
        np.maximum(n_words - shingle_size + 1, n_words > 0)
    )
    text_starts = np.cumsum(n_words + shingle_size) - n_words - shingle_size
    return text_indices, hashes[text_starts[text_indices] + shingle_offsets]
