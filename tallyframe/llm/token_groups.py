"""Pack and compare groups of similar texts, each stored with the union of its tokens.

The unions are the columns of a token-group matrix. A text's overlap with a group's union is an
upper bound on its overlap with any member, so most groups are pruned without being unpacked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from tallyframe.llm.batches import release_memory, run_start_mask

# Target tokens per group and minimum weight per member, which cap a group at about 500 members.
GROUP_TOKENS, MIN_MEMBER_TOKENS = 1 << 17, 256
TOKENS_PER_PRODUCT = 4096
GROUPS_PER_STEP = 32

# For each token in the sorted ``union``, ``holders`` has a bitmap of the members containing it.
GROUP_TYPE = pa.struct(
    {
        "digests": pa.list_(pa.binary()),
        "sizes": pa.list_(pa.int64()),
        "n_rows": pa.list_(pa.int64()),
        "union": pa.binary(),
        "holders": pa.binary(),
    }
)
TOKENS_TYPE = pa.list_(pa.int64())
PACKED_GROUP_TYPE = pa.struct(
    {"prefixes": TOKENS_TYPE, "short_prefixes": TOKENS_TYPE, "group": GROUP_TYPE}
)
LINKS_SCHEMA = pa.schema(
    {"digest": pa.binary(), "reaches": pa.binary(), "n_links": pa.int64()}
)


def pack_groups(members: DataFrame) -> DataFrame:
    """Pack shingle sets into one ``group`` per ``family`` and ``part``, with its prefix unions."""

    def pack_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for offset in range(0, len(batch), GROUPS_PER_STEP):
                groups = batch.slice(offset, GROUPS_PER_STEP).to_pylist()
                yield pa.array(map(_pack_group, groups), PACKED_GROUP_TYPE)
        release_memory()

    member = F.struct("digest", "n_shingles", "n_rows", "n_prefix", "n_short", "shared")
    grouped_df = members.groupBy("family", "part").agg(
        F.sort_array(F.collect_list(member)).alias("x")
    )
    packed_col = F.arrow_udf(pack_batches, from_arrow_type(PACKED_GROUP_TYPE))(
        "x"
    ).alias("stored")
    return grouped_df.select("family", "part", packed_col).select(
        "family", "part", "stored.*"
    )


def compare_groups(pairs: DataFrame, min_percent: int) -> DataFrame:
    """Match ``queries`` against ``group`` by Jaccard similarity, or self-join if ``group`` is null.

    Individual links are not returned. Each matched text gets one row per group pair, with its
    ``digest``, the smallest digest in its connected component within that pair (``reaches``), and
    the total row count of its direct matches (``n_links``).
    """

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), GROUPS_PER_STEP):
                chunk = batch.slice(offset, GROUPS_PER_STEP).to_pylist()
                rows = [
                    row
                    for pair in chunk
                    for row in _find_links(pair["queries"], pair["group"], min_percent)
                ]
                if rows:
                    yield pa.record_batch(list(zip(*rows)), schema=LINKS_SCHEMA)
        release_memory()

    return pairs.select("queries", "group").mapInArrow(
        compare_batches, from_arrow_schema(LINKS_SCHEMA)
    )


def _pack_group(members: list[dict]) -> dict:
    token_sets = [np.frombuffer(member["shared"], np.int64) for member in members]
    union, rows = np.unique(np.concatenate(token_sets), return_inverse=True)
    bitmaps = np.zeros((len(union), (len(members) + 7) // 8), np.uint8)
    for i, member_rows in enumerate(
        np.split(rows, np.cumsum([len(tokens) for tokens in token_sets[:-1]]))
    ):
        bitmaps[member_rows, i // 8] |= 0x80 >> i % 8

    def union_prefixes(length_key: str) -> np.ndarray:
        tokens = np.sort(
            np.concatenate(
                [x[: member[length_key]] for x, member in zip(token_sets, members)]
            )
        )
        return tokens[run_start_mask(tokens)]

    group = {
        "digests": [member["digest"] for member in members],
        "sizes": [member["n_shingles"] for member in members],
        "n_rows": [member["n_rows"] for member in members],
        "union": union.tobytes(),
        "holders": bitmaps.tobytes(),
    }
    return {
        "prefixes": union_prefixes("n_prefix"),
        "short_prefixes": union_prefixes("n_short"),
        "group": group,
    }


def _find_links(
    queries: dict, candidates: dict | None, min_percent: int
) -> Iterator[tuple]:
    group = candidates or queries
    unions = (np.frombuffer(side["union"], np.int64) for side in (queries, group))
    _, query_indices, group_indices = np.intersect1d(
        *unions, assume_unique=True, return_indices=True
    )
    query_sizes = np.array(queries["sizes"])
    member_sizes = np.array(group["sizes"])

    max_overlaps = np.zeros(len(query_sizes), np.int64)
    for matrix in _iter_incidence_matrices(queries, query_indices):
        max_overlaps += matrix.sum(axis=0, dtype=np.int64)
    min_union_sizes = query_sizes + np.maximum(member_sizes.min() - max_overlaps, 0)
    eligible_queries = np.flatnonzero(
        100 * max_overlaps >= min_percent * min_union_sizes
    )
    if not len(eligible_queries):
        return

    overlaps = np.zeros((len(eligible_queries), len(member_sizes)))
    for query_matrix, matrix in zip(
        _iter_incidence_matrices(queries, query_indices),
        _iter_incidence_matrices(group, group_indices),
    ):
        overlaps += query_matrix[:, eligible_queries].T.astype(
            np.float32
        ) @ matrix.astype(np.float32)
    adjacency = np.zeros((len(query_sizes), len(member_sizes)), bool)
    union_sizes = query_sizes[eligible_queries, None] + member_sizes - overlaps
    adjacency[eligible_queries] = 100 * overlaps >= min_percent * union_sizes

    digests = queries["digests"] + group["digests"]
    n_links = adjacency @ np.array(group["n_rows"])
    if candidates:
        n_links = np.append(n_links, np.array(queries["n_rows"]) @ adjacency)
    else:
        n_links -= adjacency.diagonal() * np.array(group["n_rows"])
        np.fill_diagonal(adjacency, True)
    digest_order = sorted(range(len(digests)), key=digests.__getitem__)
    min_labels = _propagate_min_labels(adjacency, np.argsort(digest_order))
    for node in np.flatnonzero(n_links):
        yield digests[node], digests[digest_order[min_labels[node]]], int(n_links[node])


def _iter_incidence_matrices(
    group: dict, token_indices: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the binary token-by-member incidence matrix for the given union tokens, in chunks."""
    n_members = len(group["sizes"])
    bitmaps = np.frombuffer(group["holders"], np.uint8).reshape(
        -1, (n_members + 7) // 8
    )
    for offset in range(0, len(token_indices), TOKENS_PER_PRODUCT):
        yield np.unpackbits(
            bitmaps[token_indices[offset : offset + TOKENS_PER_PRODUCT]],
            axis=1,
            count=n_members,
        )


def _propagate_min_labels(adjacency: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the minimum label in each node's connected component.

    ``labels`` lists the row nodes of ``adjacency`` first, followed by its column nodes.
    """
    while True:
        row_labels, col_labels = np.split(labels, [len(adjacency)])
        row_labels = np.minimum(
            row_labels, np.where(adjacency, col_labels, len(labels)).min(axis=1)
        )
        col_labels = np.minimum(
            col_labels,
            np.where(adjacency, row_labels[:, None], len(labels)).min(axis=0),
        )
        if np.array_equal(new_labels := np.append(row_labels, col_labels), labels):
            return labels
        labels = new_labels
