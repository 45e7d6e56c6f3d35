"""FracMinHash text fingerprints, using only built-in Spark functions.

A sketch keeps every shingle hash below a fixed threshold. All texts share the threshold, so a given
shingle is either always or never sampled. As a result, a sketch grows with its text, the sketch of
a union is the union of the sketches, and a paragraph can be compared with a whole book. Fixed-size
sketches have none of these properties.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.columns import bind_once, index_range, text_or_empty, split_words

# Sample one in SCALE shingles. Sketches are only comparable at the same scale and shingle size.
SCALE = 8
SHINGLE_WORDS = 5


def compute_sketch(
    text: Column, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the sorted, distinct shingle hashes in the lowest ``1 / scale`` of the hash range.

    Shingles are lowercase word n-grams without punctuation. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null texts and texts without words produce an
    empty sketch, and short texts may too.
    """

    def hash_shingles(words: Column) -> Column:
        n_shingles = F.greatest(
            F.size(words) - shingle_words + 1, F.least(F.size(words), F.lit(1))
        )

        def hash_at(start: Column) -> Column:
            return F.shiftrightunsigned(
                F.xxhash64(F.slice(words, start + 1, shingle_words)), 1
            )

        return F.transform(index_range(n_shingles), hash_at)

    all_hashes = bind_once(split_words(F.coalesce(text, F.lit(""))), hash_shingles)
    return F.sort_array(F.array_distinct(downsample_sketch(all_hashes, scale)))


def with_sketch(
    docs: DataFrame, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add a ``sketch`` column without a shuffle. Identical texts get identical sketches."""
    return docs.withColumn(
        "sketch", compute_sketch(text_or_empty(), scale, shingle_words)
    )


def downsample_sketch(sketch: Column, scale: int) -> Column:
    """Downsample a sketch to a coarser scale without rereading the text."""
    if scale < 1:
        raise ValueError("the scale must be at least 1")
    return F.filter(sketch, lambda value: value <= (2**63 - 1) // scale)


def sketch_to_hex(sketch: Column) -> Column:
    """Format a sketch as a hex string with 16 digits per hash."""
    return F.lower(
        F.array_join(F.transform(sketch, lambda x: F.lpad(F.hex(x), 16, "0")), "")
    )


def merged(left: Column, right: Column) -> Column:
    """Return the union of two sketches, representing the shingles of both texts."""
    return F.sort_array(F.array_union(left, right))


def resemblance(left: Column, right: Column) -> Column:
    """Estimate Jaccard similarity. Identical sketches score 1, even if both are empty."""

    def compute_jaccard(n_shared: Column) -> Column:
        n_union = F.size(left) + F.size(right) - n_shared
        return F.when(n_union == 0, 1.0).otherwise(n_shared / n_union)

    return bind_once(F.size(F.array_intersect(left, right)), compute_jaccard)


def containment(part: Column, whole: Column) -> Column:
    """Estimate the fraction of shingles in ``part`` also in ``whole``; null if ``part`` is empty."""
    return F.try_divide(F.size(F.array_intersect(part, whole)), F.size(part))


def build_collection_sketch(sketches: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge sketches, globally or per group, into one row per distinct ``hash``.

    The sketch grows with the collection, so it is kept as a distributed DataFrame.
    """
    return sketches.select(*by, F.explode("sketch").alias("hash")).distinct()


def containment_in_collection(sketches: DataFrame, collection: DataFrame) -> DataFrame:
    """Return ``n_hashes``, ``n_shared`` with the collection, and their ratio for each ``doc_id``.

    Rows with the same id, including null, are aggregated together. ``containment`` is null for ids
    with no hashes.
    """
    hashes = sketches.select(
        "doc_id", F.explode_outer("sketch").alias("hash")
    ).distinct()
    shared = hashes.join(collection.select("hash"), "hash", "left_semi")
    combined = hashes.unionByName(
        shared.toDF("shared", "doc_id"), allowMissingColumns=True
    )
    n_hashes = F.count("hash")
    n_shared = F.count("shared")
    return combined.groupBy("doc_id").agg(
        n_hashes.alias("n_hashes"),
        n_shared.alias("n_shared"),
        F.try_divide(n_shared, n_hashes).alias("containment"),
    )
