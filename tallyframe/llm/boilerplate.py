"""Remove boilerplate lines that appear on many sites, using only built-in Spark functions.

Lines are scored by their number of distinct sites. Counting sites rather than documents prevents
lines repeated within a single site, however large, from being classified as boilerplate.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.arrays import prevent_inlining
from tallyframe.llm.columns import (
    bind_once,
    index_range,
    unique_column_name,
    text_or_empty,
    flatten_struct,
)
from tallyframe.runtime import (
    broadcast_if_small,
    checkpoint_and_count,
    checkpoint_and_aggregate,
)

MIN_SITES = 10
# A sketch has at most 2^12 registers, and takes only a few bytes for a line on few sites.
SKETCH_BITS = 12
# An estimate is trusted when it lies more than eight standard errors from the threshold.
SKETCH_ERROR_MARGIN = 8 * 1.04 / math.sqrt(2**SKETCH_BITS)


def line_sketches(docs: DataFrame, site: str = "source") -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the distinct sites for each ``line_hash``.

    With map-side aggregation, even a line found in every document is shuffled only once per task.
    """
    sketch = F.hll_sketch_agg("site", SKETCH_BITS).alias("sketch")
    return _line_hashes_with_site(docs, site).groupBy("line_hash").agg(sketch)


def merge_line_sketches(*sketches: DataFrame) -> DataFrame:
    """Merge the sketches from several crawls. A site present in multiple crawls counts once."""
    merged_sketch = F.hll_union_agg("sketch").alias("sketch")
    return (
        reduce(lambda a, b: a.unionByName(b), sketches)
        .groupBy("line_hash")
        .agg(merged_sketch)
    )


def find_boilerplate_lines(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    site: str = "source",
    sketches: DataFrame | None = None,
) -> DataFrame:
    """Return the ``line_hash`` of each line that appears on at least ``min_sites`` sites.

    Sketch estimates classify lines clearly above or below the threshold; only borderline lines get
    an exact site count. Pass ``sketches`` to reuse precomputed sketches of the same documents.
    """
    if sketches is None:
        sketches = line_sketches(docs, site)
    excess = F.hll_sketch_estimate("sketch") - min_sites
    margin = math.ceil(min_sites * SKETCH_ERROR_MARGIN)
    candidates = sketches.select("line_hash", excess.alias("excess")).filter(
        F.col("excess") >= -margin
    )
    is_borderline = F.col("excess") <= margin
    candidates, metrics = checkpoint_and_aggregate(
        candidates, n_near=F.count_if(is_borderline)
    )
    borderline_df = broadcast_if_small(
        candidates.filter(is_borderline).select("line_hash"), metrics["n_near"]
    )
    site_counts = (
        _line_hashes_with_site(docs, site)
        .distinct()
        .join(borderline_df, "line_hash", "left_semi")
        .groupBy("line_hash")
        .count()
    )
    confirmed_df = site_counts.filter(F.col("count") >= min_sites).select("line_hash")
    return candidates.filter(~is_borderline).select("line_hash").union(confirmed_df)


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    site: str = "source",
    keep_first: bool = False,
) -> DataFrame:
    """Remove boilerplate lines from ``text``, and add ``n_lines`` and ``n_removed``.

    Boilerplate is identified by :func:`find_boilerplate_lines`. Lines are split on line feeds and
    compared after trimming spaces, tabs and carriage returns. Blank lines are always kept. Rows
    with a null site don't contribute to site counts, but are still cleaned. Null or empty text is
    left unchanged and has zero lines. Duplicate rows are preserved.

    With ``keep_first``, each line is kept in the rows with the smallest ``doc_id`` containing it,
    so a widely syndicated article isn't lost entirely. A null id never counts as the first.
    """
    result_col = unique_column_name(docs, "result")
    return flatten_struct(
        _with_cleaned_text(docs, result_col, min_sites, site, keep_first), result_col
    )


def strip_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    site: str = "source",
    keep_first: bool = False,
) -> DataFrame:
    """Clean ``text`` like :func:`remove_boilerplate`, without adding the count columns."""
    result_col = unique_column_name(docs, "result")
    cleaned_df = _with_cleaned_text(docs, result_col, min_sites, site, keep_first)
    return cleaned_df.withColumn("text", F.col(result_col)["text"]).drop(result_col)


def _with_cleaned_text(
    docs: DataFrame, result_col: str, min_sites: int, site: str, keep_first: bool
) -> DataFrame:
    """Add a struct of the cleaned text and line counts. Only line numbers are joined back."""
    boilerplate, n_boilerplate = checkpoint_and_count(
        find_boilerplate_lines(docs, min_sites, site)
    )
    row_key = F.md5(
        F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "text")
    )
    lines = _explode_line_hashes(
        docs.select(F.unhex(row_key).alias("row_key"), "doc_id", "text")
    )
    matches, n_matches = checkpoint_and_count(
        lines.join(
            broadcast_if_small(boilerplate, n_boilerplate), "line_hash", "left_semi"
        )
    )
    if keep_first:
        first_doc_ids, _ = checkpoint_and_count(
            matches.groupBy("line_hash").agg(F.min("doc_id").alias("first_id"))
        )
        matches = matches.join(
            broadcast_if_small(first_doc_ids, n_boilerplate), "line_hash"
        )
        matches = matches.filter(
            F.col("doc_id").isNull() | (F.col("doc_id") > F.col("first_id"))
        )

    join_key = unique_column_name(docs, "key")
    indices_col = unique_column_name(docs, "numbers")
    removals = (
        matches.groupBy("row_key")
        .agg(F.collect_set("line_no"))
        .toDF(join_key, indices_col)
    )
    removed_indices = F.coalesce(indices_col, F.array())

    def clean_lines(lines: Column) -> Column:
        retained_lines = F.transform(
            F.array_except(index_range(F.size(lines)), removed_indices),
            lambda i: lines[i],
        )
        return F.struct(
            F.when(
                F.size(removed_indices) > 0, F.array_join(retained_lines, "\n")
            ).otherwise(F.col("text")),
            F.when(text_or_empty() != "", F.size(lines)).otherwise(0),
            F.size(removed_indices),
        ).cast("struct<text: string, n_lines: bigint, n_removed: bigint>")

    joined_df = docs.withColumn(join_key, F.unhex(row_key)).join(
        broadcast_if_small(removals, n_matches, values_per_row=8), join_key, "left"
    )
    result = prevent_inlining(bind_once(F.split(text_or_empty(), "\n"), clean_lines))
    return joined_df.withColumn(result_col, result).drop(join_key, indices_col)


def _explode_line_hashes(docs: DataFrame) -> DataFrame:
    """Explode ``text`` into a ``line_no`` and 128-bit ``line_hash`` for each non-blank line."""
    lines = docs.select(
        "*", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    trimmed = F.btrim("line", F.lit(" \t\r"))
    hashed_lines = lines.filter(trimmed != "").withColumn(
        "line_hash", F.unhex(F.md5(trimmed))
    )
    return hashed_lines.drop("text", "line")


def _line_hashes_with_site(docs: DataFrame, site: str) -> DataFrame:
    # Prefix every site name, because HyperLogLog sketches ignore empty strings.
    prefixed_df = docs.select(
        F.concat(F.lit("@"), F.col(site).cast("string")).alias("site"), "text"
    )
    return _explode_line_hashes(prefixed_df.filter(F.col("site").isNotNull())).select(
        "line_hash", "site"
    )
