"""Exact Jaccard similarity self-join on word shingles, with clustering by connected components.

Identical texts are deduplicated before the join. Distinct texts are bucketed into *families* of
similar texts, and each family is partitioned into *parts* of bounded size, each packed as one
group. Prefix filtering selects candidate group pairs. Within a pair, a text is compared only if it
overlaps enough with the union of the other group's tokens. Neither filter has false negatives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.columns import text_digest, unique_column_name
from tallyframe.llm.components import connected_components
from tallyframe.llm.shingle_sets import build_shingle_sets
from tallyframe.llm.token_groups import (
    GROUP_TOKENS,
    MIN_MEMBER_TOKENS,
    compare_groups,
    pack_groups,
)
from tallyframe.operators.grouping import with_group_total
from tallyframe.runtime import (
    checkpoint,
    checkpoint_and_count,
    checkpoint_and_aggregate,
)

MIN_PERCENT = 75
SHINGLE_WORDS = 5


def similarity_classes(
    docs: DataFrame,
    min_percent: int = MIN_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
    count_links: bool = True,
    group_tokens: int = GROUP_TOKENS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text's shingle set holds its
    distinct n-grams of ``shingle_words`` words; a shorter text forms a single shingle. Two rows are
    linked if their Jaccard similarity is at least ``min_percent`` percent. ``component_id`` is the
    smallest id in the connected component, and ``n_links`` counts the other directly linked rows.

    Null texts and texts without words have no links. Duplicate rows are treated like any other
    copies of a text. Rows with null ids are linked too; a component with only null ids has a null
    ``component_id``. Other columns are ignored.

    Counting links requires an all-pairs comparison of the groups in a large family. With
    ``count_links=False``, ``n_links`` is omitted and groups already known to be connected are not
    compared, so the cost is linear in the size of a family of near-duplicates.
    """
    classes = _compute_classes(
        docs, min_percent, shingle_words, count_links, group_tokens
    )
    component_id = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(
        F.col("first.doc_id")
    )
    columns = ["doc_id", "n_shingles", component_id.alias("component_id")]
    return classes.select(*columns, *(["n_links"] if count_links else []))


def drop_near_duplicates(
    docs: DataFrame, min_percent: int = MIN_PERCENT, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each of the :func:`similarity_classes`.

    Null ids sort last, and ties are broken by text digest. Rows with the same id and text are
    deduplicated. Otherwise, all texts without words are kept.
    """
    classes = _compute_classes(docs, min_percent, shingle_words, False, GROUP_TOKENS)
    key_col = unique_column_name(docs, "key")

    def build_row_key(digest: Column) -> Column:
        return F.concat(digest, F.concat_ws("", "doc_id").cast("binary"))

    should_keep = (F.col("n_shingles") == 0) | (_dedup_sort_key() == F.col("first"))
    keys_to_keep = classes.filter(should_keep).select(
        build_row_key(F.col("digest")).alias(key_col)
    )
    keyed_docs = docs.withColumn(key_col, build_row_key(text_digest()))
    return (
        keyed_docs.dropDuplicates([key_col])
        .join(keys_to_keep, key_col, "left_semi")
        .drop(key_col)
    )


def _dedup_sort_key() -> Column:
    return F.struct(F.col("doc_id").isNull().alias("is_unnamed"), "doc_id", "digest")


def _compute_classes(
    docs: DataFrame,
    min_percent: int,
    shingle_words: int,
    count_links: bool,
    group_tokens: int,
) -> DataFrame:
    """Return each row's id, digest, shingle and link counts, and class representative ``first``."""
    if not 0 < min_percent <= 100 or shingle_words < 1:
        raise ValueError(
            "min_percent must be from 1 to 100, and a shingle needs a word"
        )
    rows, stats = checkpoint_and_aggregate(
        docs.select(
            "doc_id", text_digest().alias("digest"), F.octet_length("text").alias("n")
        ),
        n_bytes=F.zeroifnull(F.sum("n")),
    )
    shingle_sets = checkpoint(
        build_shingle_sets(docs, stats["n_bytes"], shingle_words, min_percent)
    )
    digest_stats = rows.groupBy("digest").agg(
        F.count("*").alias("n_rows"), F.min(_dedup_sort_key()).alias("first")
    )
    weight = F.greatest(F.length("shared") / 8, F.lit(MIN_MEMBER_TOKENS)) / group_tokens
    texts = checkpoint(
        digest_stats.join(
            shingle_sets.select(
                "digest", "n_shingles", "family", weight.alias("weight")
            ),
            "digest",
        )
    )

    is_linkable = F.col("family").isNotNull()
    tokens = shingle_sets.filter(is_linkable).select(
        "digest", "n_prefix", "n_short", "shared"
    )
    partitioned = _partition_families(
        texts.filter(is_linkable).withColumn("family", F.hex("family")).drop("first")
    )
    links, n_links = checkpoint_and_count(
        _find_links(partitioned, tokens, min_percent, count_links)
    )

    link_counts = links.groupBy("digest").agg(F.sum("n_links").alias("n_links"))
    linked = _with_roots(
        link_counts.join(texts.select("digest", "first"), "digest"), links, n_links
    )
    linked = with_group_total(linked, ["root"], F.min("first").alias("class_first"))
    n_duplicates = F.when(F.col("n_shingles") > 0, F.col("n_rows") - 1).otherwise(0)
    text_classes = texts.join(linked.drop("first"), "digest", "left").select(
        "digest",
        "n_shingles",
        F.coalesce("class_first", "first").alias("first"),
        (n_duplicates + F.zeroifnull("n_links")).alias("n_links"),
    )
    # Force a fresh shuffle on both sides so AQE can split partitions skewed by duplicate texts.
    return rows.join(checkpoint(text_classes), "digest")


def _with_roots(texts: DataFrame, links: DataFrame, n_links: int) -> DataFrame:
    """Add ``root``: the smallest digest in the text's component, or its own digest if unlinked."""
    roots = connected_components(links.select("digest", "reaches"), n_links).toDF(
        "digest", "root"
    )
    joined = texts.join(roots, "digest", "left")
    return checkpoint(joined.withColumn("root", F.coalesce("root", "digest")))


def _partition_families(texts: DataFrame) -> DataFrame:
    """Hash-partition each family into ``n_parts`` parts, each with total weight up to about 1."""
    with_part_counts = with_group_total(
        texts, ["family"], F.ceil(F.sum("weight")).alias("n_parts")
    )
    return with_part_counts.withColumn("part", F.pmod(F.xxhash64("digest"), "n_parts"))


def _find_links(
    partitioned: DataFrame, tokens: DataFrame, min_percent: int, count_links: bool
) -> DataFrame:
    """Return the links found by running :func:`compare_groups` on all candidate group pairs."""
    spanning_links = None
    if not count_links:
        spanning_links, n_spanning = checkpoint_and_count(
            _find_spanning_links(partitioned, tokens, min_percent)
        )
        partitioned = (
            _regroup_by_class(partitioned, spanning_links, n_spanning)
            if n_spanning
            else partitioned
        )
    groups = checkpoint(pack_groups(partitioned.join(tokens, "digest")))
    links = compare_groups(
        _join_group_pairs(groups, _find_candidate_pairs(groups)), min_percent
    )
    return links if spanning_links is None else links.union(spanning_links)


def _find_spanning_links(
    partitioned: DataFrame, tokens: DataFrame, min_percent: int
) -> DataFrame:
    """Find links connecting most of each large family by comparing parts along a binary tree."""
    groups = checkpoint(
        pack_groups(partitioned.filter("n_parts > 1").join(tokens, "digest"))
    )
    parent = F.shiftright(F.col("part") - 1, 1)
    pairs = groups.filter("part > 0").select("family", "part", "family", parent)
    return compare_groups(_join_group_pairs(groups, pairs), min_percent)


def _regroup_by_class(
    partitioned: DataFrame, links: DataFrame, n_links: int
) -> DataFrame:
    """Move each connected class larger than one group into its own family, prefixed with ``=``."""
    with_roots = _with_roots(partitioned, links, n_links)
    with_weights = with_group_total(
        with_roots, ["root"], F.sum("weight").alias("class_weight")
    )
    connected_family = F.when(
        F.col("class_weight") > 1, F.concat(F.lit("="), F.hex("root"))
    )
    reassigned = with_weights.withColumn(
        "family", F.coalesce(connected_family, "family")
    )
    return _partition_families(
        checkpoint(reassigned.drop("root", "class_weight", "n_parts", "part"))
    )


def _find_candidate_pairs(groups: DataFrame) -> DataFrame:
    """Return the (family, part) keys of each distinct group pair that may contain a new link.

    An already connected family (prefixed with ``=``) is treated as one unit, so its groups are
    never paired with each other.
    """
    part_suffix = F.when(~F.col("family").startswith("="), F.col("part"))
    units = groups.withColumn("unit", F.concat_ws("/", "family", part_suffix))

    def build_token_index(tokens_col: str, unit_alias: str) -> DataFrame:
        return (
            units.select("unit", F.explode(tokens_col))
            .distinct()
            .toDF(unit_alias, "token")
        )

    parts = units.select("unit", "family", "part")
    return (
        build_token_index("short_prefixes", "a")
        .join(build_token_index("prefixes", "b"), "token")
        .filter("a != b")
        .select(
            F.least("a", "b").alias("unit"), F.greatest("a", "b").alias("other_unit")
        )
        .distinct()
        .join(parts, "unit")
        .join(parts.toDF("other_unit", "other", "other_part"), "other_unit")
        .select("family", "part", "other", "other_part")
    )


def _join_group_pairs(groups: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return each pair's groups as ``queries`` and ``group``, plus one unpaired row per group."""
    key = ["family", "part"]
    other_key = ["other", "other_part"]
    packed_groups = groups.select(*key, "group")
    queries = packed_groups.toDF(*key, "queries")
    joined = pairs.toDF(*key, *other_key).join(queries, key)
    joined = joined.join(packed_groups.toDF(*other_key, "group"), other_key).select(
        "queries", "group"
    )
    return joined.unionByName(queries.select("queries"), allowMissingColumns=True)
