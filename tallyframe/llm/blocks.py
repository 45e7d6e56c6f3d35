"""Corpus-wide lookups for blocks of documents, shuffling only a few bytes per item.

The texts are shuffled once, into blocks of a few megabytes. A block then sends each distinct
request to the *shard* that owns it, and receives the responses in request order. Requests therefore
need no document id or position, and even a hot item found in a third of all documents reaches its
shard only once per block. Blocks and shards scale in number rather than size.

Every step depends only on a block's content, so a lost task can simply be recomputed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyframe.llm.batches import (
    flatten_bytes,
    pack_binary_array,
    release_memory,
    run_boundaries,
    run_start_mask,
    set_default_arrow_batch_size,
)
from tallyframe.operators.grouping import collect_sorted_list
from tallyframe.runtime import get_parallelism

BLOCK_BYTES = 2 << 20
HASHES_PER_SHARD = 1_000_000

SHARD_MESSAGE_SCHEMA = pa.schema(
    {"shard": pa.int32(), "block": pa.int32(), "content": pa.binary()}
)
# Within a shard, 32 hash bits are enough to distinguish nearly all items.
OCCURRENCE_DTYPE = np.dtype([("tag", "<u4"), ("level", "u1")])
LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)

# A block within a task: its ``members`` and the response payloads from each previous lookup.
Block = dict[str, pa.Array]


def n_parts(spark: SparkSession, total_size: float, partition_size: float) -> int:
    """Return the partition count for a target size, with the cluster's parallelism as a minimum."""
    return max(get_parallelism(spark), math.ceil(total_size / partition_size))


def group_into_blocks(docs: DataFrame, member: Column, total_bytes: int) -> DataFrame:
    """Hash-partition the distinct values of ``member`` into blocks, each a sorted array.

    ``total_bytes`` is the approximate combined size of the values.
    """
    block_id = F.pmod(
        F.xxhash64("member"),
        F.lit(n_parts(docs.sparkSession, total_bytes, BLOCK_BYTES)),
    )
    by_block = docs.select(member.alias("member")).groupBy(
        block_id.cast("int").alias("block")
    )
    return by_block.agg(F.sort_array(F.collect_set("member")).alias("members"))


def map_blocks(
    blocks: DataFrame, func: Callable[[int, Block], list], schema: pa.Schema
) -> DataFrame:
    """Apply ``func(block_id, block)`` to each block; it must return a list of output columns."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        empty_array = pa.array([], pa.binary())
        for batch in batches:
            for row_index, block_id in enumerate(batch["block"].to_pylist()):
                row = {
                    name: batch[name][row_index]
                    for name in batch.schema.names
                    if name != "block"
                }
                block = {
                    name: x.values if x.is_valid else empty_array
                    for name, x in row.items()
                }
                yield pa.record_batch(func(block_id, block), schema=schema)
        release_memory()

    set_default_arrow_batch_size(blocks.sparkSession)
    return blocks.mapInArrow(process_batches, from_arrow_schema(schema))


def with_shard_responses(
    blocks: DataFrame,
    response_col: str,
    build_requests: Callable[[Block], tuple[np.ndarray, np.ndarray]],
    handle_requests: Callable[[np.ndarray], np.ndarray],
    request_dtype: np.dtype,
) -> DataFrame:
    """Add the responses to each block's requests; read them with :func:`get_shard_responses`.

    ``build_requests`` returns a block's shard ids in ascending order and the matching requests.
    ``handle_requests`` receives one shard's requests from all blocks and returns a value for each.
    """

    def pack_requests(block_id: int, block: Block) -> list:
        shard_ids, requests = build_requests(block)
        bounds = run_boundaries(shard_ids)
        return [
            shard_ids[bounds[:-1]],
            np.full(len(bounds) - 1, block_id),
            pack_binary_array(requests, bounds),
        ]

    def process_shard(messages: pa.Table) -> pa.Table:
        content, offsets = flatten_bytes(messages["content"].combine_chunks())
        responses = pack_binary_array(
            handle_requests(content.view(request_dtype)),
            offsets // request_dtype.itemsize,
        )
        return pa.table(
            [messages["shard"], messages["block"], responses],
            schema=SHARD_MESSAGE_SCHEMA,
        )

    requests_df = map_blocks(blocks, pack_requests, SHARD_MESSAGE_SCHEMA)
    responses_df = requests_df.groupBy("shard").applyInArrow(
        process_shard, requests_df.schema
    )
    sorted_responses = collect_sorted_list(["shard"], "content")["content"].alias(
        response_col
    )
    # A sort-merge join lets every consumer of the blocks reuse the same shuffle of the texts.
    return blocks.join(
        responses_df.groupBy("block").agg(sorted_responses).hint("merge"),
        "block",
        "left",
    )


def get_shard_responses(
    block: Block, response_col: str, response_dtype: np.dtype
) -> np.ndarray:
    """Return the responses added to a block by :func:`with_shard_responses`, in request order."""
    return flatten_bytes(block[response_col])[0].view(response_dtype)


def assign_shards(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard id for each 64-bit hash."""
    return (hashes >> np.uint64(32)) % np.uint64(n_shards)


def with_frequency_levels(
    blocks: DataFrame,
    extract_items: Callable[[Block], tuple[np.ndarray, np.ndarray]],
    n_shards: int,
) -> DataFrame:
    """Add a log-scale estimate of how many members across all blocks contain each item.

    ``extract_items`` returns the member index and 64-bit hash of each item in a block. Read the
    result with :func:`get_frequency_levels`.
    """

    def build_requests(block: Block) -> tuple[np.ndarray, np.ndarray]:
        member_indices, hashes = extract_items(block)
        keys, key_indices = _distinct_keys(hashes, n_shards)
        pairs = np.sort(key_indices << 32 | member_indices)
        occurrences = np.empty(len(keys), OCCURRENCE_DTYPE)
        occurrences["tag"] = keys & LOW_32_BITS_MASK
        occurrences["level"] = _count_to_level(
            np.bincount(pairs[run_start_mask(pairs)] >> 32)
        )
        return keys >> np.uint64(32), occurrences

    def handle_requests(occurrences: np.ndarray) -> np.ndarray:
        _, tag_indices = np.unique(occurrences["tag"], return_inverse=True)
        return _count_to_level(
            np.bincount(tag_indices, np.ldexp(0.5, occurrences["level"]))
        )[tag_indices]

    return with_shard_responses(
        blocks, "levels", build_requests, handle_requests, OCCURRENCE_DTYPE
    )


def get_frequency_levels(block: Block, hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Return each item's frequency level: approximately the bit length of its member count.

    An item has the same level in every block, and level 1 guarantees that no other member contains
    it. Hash collisions can only increase a level.
    """
    return get_shard_responses(block, "levels", np.uint8)[
        _distinct_keys(hashes, n_shards)[1]
    ]


def _distinct_keys(hashes: np.ndarray, n_shards: int) -> tuple[np.ndarray, np.ndarray]:
    keys = assign_shards(hashes, n_shards) << np.uint64(32) | hashes & LOW_32_BITS_MASK
    return np.unique(keys, return_inverse=True)


def _count_to_level(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts)[1].astype(np.uint8)
