"""Helpers for running Python functions on Arrow batches of text, and shared array utilities."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tallyframe.llm.columns import unique_column_name, text_or_empty, flatten_struct

# An executor holds several off-heap copies of each Arrow batch, 64 MB each by default.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20
# Texts are processed in slices of about this size, regardless of Spark's batch size.
SLICE_BYTES = 1 << 20
# The odd number nearest to 2^64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

TextFunction = Callable[[pa.Array], pa.StructArray]


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Set an Arrow batch size suited to long texts, unless one is already configured."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def release_memory() -> None:
    """Return freed memory to the OS. Python workers are reused and would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def apply_text_function(
    docs: DataFrame,
    func_factory: Callable[[], TextFunction],
    return_type: pa.StructType,
) -> DataFrame:
    """Apply a function to each text and add the resulting struct fields as columns.

    ``func_factory`` creates the function once per task. Only the text column is sent to Python.
    Invalid UTF-8 bytes are converted to replacement characters.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = None
        for texts in batches:
            func = func or func_factory()
            slice_ids = np.cumsum(pc.binary_length(texts)) // SLICE_BYTES
            for start, stop in pairwise(run_boundaries(slice_ids)):
                yield func(texts[start:stop])
        del func
        release_memory()

    set_default_arrow_batch_size(docs.sparkSession)
    # Mark the UDF nondeterministic so Catalyst doesn't re-evaluate it for a filter on its result.
    text_udf = F.arrow_udf(
        process_batches, from_arrow_type(return_type)
    ).asNondeterministic()
    result_col = unique_column_name(docs, "result")
    return flatten_struct(
        docs.withColumn(result_col, text_udf(F.make_valid_utf8(text_or_empty()))),
        result_col,
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of n string or binary values and their n + 1 offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack the raw bytes of ``values`` into one binary element per pair of consecutive bounds."""
    offsets = np.asarray(bounds, np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sliding_uint64_windows(data: np.ndarray, n_extra: int = 0) -> np.ndarray:
    """Return the 8-byte window at each offset as a little-endian uint64.

    The data is zero-padded, and ``n_extra`` additional windows start past its end.
    """
    padded = np.concatenate([data, np.zeros(n_extra + 8, np.uint8)])
    return np.ndarray(len(data) + n_extra, "<u8", padded, strides=(1,))


def mixed(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix each value into the corresponding 64-bit hash and return the new hashes."""
    hashes = (hashes ^ values) * GOLDEN_RATIO_64
    hashes ^= hashes >> np.uint64(32)
    return hashes


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by ``len(values)``."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, and each repeat's zero-based number."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]
