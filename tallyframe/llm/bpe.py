"""BPE encoding and decoding. Long texts are encoded in parallel and combined with a tree merge.

The merge is exact because a token sequence is the encoding of its bytes if and only if every
adjacent token pair is the encoding of its own bytes. If re-encoding a window around a segment
boundary leaves the first and last tokens unchanged, every adjacent pair is known to be correct.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from struct import pack
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from tallyframe.llm.batches import TextFunction, flatten_bytes, apply_text_function
from tallyframe.llm.columns import (
    text_digest,
    unique_column_name,
    text_or_empty,
    flatten_struct,
)
from tallyframe.llm.vocabulary import Vocabulary, read_tokenizer_definition, memoize
from tallyframe.operators.grouping import collect_sorted_list
from tallyframe.runtime import repartition_for_fanout

LEAF_CHARS = 32_768
OUTPUT_TYPES = {
    "token_ids": pa.list_(pa.int32()),
    "packed_ids": pa.binary(),
    "decoded": pa.string(),
}

LEAF_KEY_FIELDS = {"digest": pa.binary(), "leaf_no": pa.int32()}
SPLIT_LEAF_SCHEMA = pa.schema(
    {**LEAF_KEY_FIELDS, "pieces": pa.list_(pa.string()), "is_open": pa.bool_()}
)
ENCODED_LEAF_SCHEMA = pa.schema(
    {**LEAF_KEY_FIELDS, "ids": pa.binary(), "n_first": pa.int32(), "n_open": pa.int32()}
)


class TokenSegment(NamedTuple):
    """A segment's token ids, with token counts for its first piece and any incomplete last piece."""

    ids: np.ndarray
    n_first: int
    n_open: int


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    outputs: Sequence[str] = ("token_ids",),
    leaf_chars: int = LEAF_CHARS,
) -> DataFrame:
    """Encode each text, matching the tokenizers library without added special tokens.

    ``outputs`` selects the columns to add: ``token_ids`` (an array), ``packed_ids`` (little-endian
    32-bit integers) and ``decoded`` (the text decoded from the ids). Null and empty texts produce
    no tokens. Duplicate rows are preserved.

    Texts of up to ``leaf_chars`` characters are encoded without a shuffle. Longer texts are
    deduplicated and bisected, mid-word if necessary, into leaves within that limit. The leaves are
    encoded across the cluster and then merged pairwise.
    """
    definition = read_tokenizer_definition(tokenizer_path)
    result_type = pa.struct({name: OUTPUT_TYPES[name] for name in outputs})

    def make_encoder() -> TextFunction:
        vocabulary = Vocabulary(definition)
        encode_pieces = _make_piece_encoder(vocabulary)

        def encode_text(text: str) -> bytes:
            return b"".join(map(encode_pieces, vocabulary.pieces(text)))

        return lambda texts: _build_outputs(
            vocabulary, map(encode_text, texts.to_pylist()), result_type
        )

    is_long = F.length(text_or_empty()) > leaf_chars
    long_docs = docs.where(is_long)
    digest_col = unique_column_name(docs, "digest")
    result_col = unique_column_name(docs, "result")
    leaves = _encode_leaves(
        _split_documents(long_docs, definition, leaf_chars), definition
    )
    merged = _merge_leaves(leaves, definition, result_type).toDF(digest_col, result_col)
    long_rows = (
        long_docs.withColumn(digest_col, text_digest())
        .join(merged, digest_col)
        .drop(digest_col)
    )
    short_rows = apply_text_function(docs.where(~is_long), make_encoder, result_type)
    return short_rows.union(flatten_struct(long_rows, result_col))


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode the ``token_ids`` array into a ``decoded`` column, including special tokens.

    A null array is treated as empty. Null and out-of-vocabulary ids are skipped.
    """
    definition = read_tokenizer_definition(tokenizer_path)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vocabulary, ids in _with_vocabulary(definition, batches):
            yield _decode_ids(vocabulary, ids)

    vocab_size = len(Vocabulary(definition).tokens)
    valid_ids = F.filter(
        F.coalesce("token_ids", F.array()), lambda x: x.between(0, vocab_size - 1)
    )
    return encoded.withColumn(
        "decoded", F.arrow_udf(decode_batches, "string")(valid_ids)
    )


def split_into_leaves(
    vocabulary: Vocabulary, text: str, leaf_chars: int
) -> Iterator[tuple[list[str], bool]]:
    """Yield each leaf's pieces and whether its last piece continues in the next leaf."""
    depth = math.ceil(math.log2(max(1, len(text) / leaf_chars)))
    leaf_size = max(1, math.ceil(len(text) / 2**depth))
    leaf, remaining = [], leaf_size
    for pieces in vocabulary.pieces(text):
        for piece in pieces:
            if remaining <= 0:
                yield leaf, False
                leaf, remaining = [], leaf_size
            start = 0
            while (
                len(piece) - start > remaining and piece not in vocabulary.special_ids
            ):
                yield [*leaf, piece[start : start + remaining]], True
                leaf = []
                start = start + remaining
                remaining = leaf_size
            leaf.append(piece[start:])
            remaining -= len(piece) - start
    yield leaf, False


def merge_segments(
    vocabulary: Vocabulary, segments: Sequence[TokenSegment]
) -> TokenSegment:
    """Recursively merge each half of the segments, then merge the two results."""
    if len(segments) == 1:
        return segments[0]
    left = merge_segments(vocabulary, segments[: len(segments) // 2])
    right = merge_segments(vocabulary, segments[len(segments) // 2 :])
    if not left.n_open:
        return TokenSegment(
            np.concatenate([left.ids, right.ids]), left.n_first, right.n_open
        )
    piece_ids = _merge_split_piece(
        vocabulary, left.ids[-left.n_open :], right.ids[: right.n_first]
    )
    return TokenSegment(
        np.concatenate(
            [left.ids[: -left.n_open], piece_ids, right.ids[right.n_first :]]
        ),
        len(piece_ids) if left.n_open == len(left.ids) else left.n_first,
        len(piece_ids) if right.n_open == len(right.ids) else right.n_open,
    )


def _merge_split_piece(
    vocabulary: Vocabulary, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Re-encode a window around the split, doubling its width until the edge tokens are stable."""
    width = 2
    while True:
        window = [*left[-width:], *right[:width]]
        reencoded = np.array(vocabulary.merge_again(window), left.dtype)
        left_stable = width >= len(left) or reencoded[0] == window[0]
        right_stable = width >= len(right) or reencoded[-1] == window[-1]
        if left_stable and right_stable:
            return np.concatenate([left[:-width], reencoded, right[width:]])
        width *= 2


def _split_documents(docs: DataFrame, definition: str, leaf_chars: int) -> DataFrame:
    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for vocabulary, batch in _with_vocabulary(definition, batches):
            for digest, text in zip(*batch.columns):
                leaves = split_into_leaves(vocabulary, text.as_py(), leaf_chars)
                for leaf_no, (pieces, is_open) in enumerate(leaves):
                    row = [digest.as_py(), leaf_no, pieces, is_open]
                    yield pa.record_batch(
                        [[value] for value in row], schema=SPLIT_LEAF_SCHEMA
                    )

    texts = (
        docs.select("text").distinct().select(text_digest(), F.make_valid_utf8("text"))
    )
    return texts.toDF("digest", "text").mapInArrow(
        split_batches, from_arrow_schema(SPLIT_LEAF_SCHEMA)
    )


def _encode_leaves(leaves: DataFrame, definition: str) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_pieces = None
        for vocabulary, batch in _with_vocabulary(definition, batches):
            encode_pieces = encode_pieces or _make_piece_encoder(vocabulary)
            rows = []
            for leaf, is_open in zip(batch["pieces"], batch["is_open"].to_pylist()):
                *leading_pieces, last_piece = leaf.values.to_numpy(
                    zero_copy_only=False
                ).tolist() or [""]
                last_ids = vocabulary.merge(last_piece, is_open)
                n_first = len(
                    vocabulary.merge(leading_pieces[0]) if leading_pieces else last_ids
                )
                ids = encode_pieces(leading_pieces) + _pack_ids(last_ids)
                rows.append((ids, n_first, len(last_ids) if is_open else 0))
            columns = [batch["digest"], batch["leaf_no"], *zip(*rows)]
            yield pa.record_batch(columns, schema=ENCODED_LEAF_SCHEMA)

    return repartition_for_fanout(leaves, *LEAF_KEY_FIELDS).mapInArrow(
        encode_batches, from_arrow_schema(ENCODED_LEAF_SCHEMA)
    )


def _merge_leaves(
    leaves: DataFrame, definition: str, result_type: pa.StructType
) -> DataFrame:
    def merge_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vocabulary, batch in _with_vocabulary(definition, batches):
            for doc_leaves in batch:
                segments = [
                    TokenSegment(
                        np.frombuffer(leaf["ids"], "<u4"),
                        leaf["n_first"],
                        leaf["n_open"],
                    )
                    for leaf in doc_leaves.as_py()
                ]
                ids = merge_segments(vocabulary, segments).ids
                yield _build_outputs(vocabulary, [ids.tobytes()], result_type)

    sorted_leaves = collect_sorted_list(["leaf_no"], "ids", "n_first", "n_open").alias(
        "leaves"
    )
    merge_udf = F.arrow_udf(merge_batches, from_arrow_type(result_type))
    return (
        leaves.groupBy("digest")
        .agg(sorted_leaves)
        .select("digest", merge_udf("leaves"))
    )


def _with_vocabulary(
    definition: str, batches: Iterable
) -> Iterator[tuple[Vocabulary, pa.Array]]:
    """Yield each batch with the vocabulary, loaded lazily once per task so empty tasks skip it."""
    vocabulary = None
    for batch in batches:
        vocabulary = vocabulary or Vocabulary(definition)
        yield vocabulary, batch


def _pack_ids(ids: Sequence[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


def _make_piece_encoder(vocabulary: Vocabulary) -> Callable[[Iterable[str]], bytes]:
    encode_piece = memoize(lambda piece: _pack_ids(vocabulary.merge(piece)))
    return lambda pieces: b"".join(map(encode_piece, pieces))


def _build_outputs(
    vocabulary: Vocabulary, packed_ids: Iterable[bytes], result_type: pa.StructType
) -> pa.Array:
    columns = {"packed_ids": pa.array(packed_ids, pa.binary())}
    data, offsets = flatten_bytes(columns["packed_ids"])
    columns["token_ids"] = pa.ListArray.from_arrays(offsets // 4, data.view("<i4"))
    if result_type.get_field_index("decoded") >= 0:
        columns["decoded"] = _decode_ids(vocabulary, columns["token_ids"])
    return pa.StructArray.from_arrays(
        [columns[field.name] for field in result_type], fields=result_type
    )


def _decode_ids(vocabulary: Vocabulary, ids: pa.ListArray) -> pa.Array:
    if not vocabulary.decodes_by_joining:
        return pa.array(map(vocabulary.decode, ids.to_pylist()), pa.string())
    tokens = pa.ListArray.from_arrays(
        ids.offsets, vocabulary.token_array.take(ids.values)
    )
    return pc.binary_join(tokens, " ")
