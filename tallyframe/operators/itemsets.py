"""Itemset counting and frequent itemset mining.

The operators take a DataFrame of distinct baskets: ``items`` is a sorted array of unique strings,
and ``n_baskets`` is the number of times that basket occurs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.arrays import array_literal, prevent_inlining
from tallyframe.operators.combinatorics import combinations, subsets
from tallyframe.runtime import (
    broadcast_if_small,
    checkpoint,
    checkpoint_and_count,
    checkpoint_and_aggregate,
)

# A basket of this size has 255 non-empty subsets.
MAX_SHORT_BASKET = 8


def _item_columns(size: int) -> list[str]:
    return [f"k{i}" for i in range(1, size + 1)]


def _count_by(df: DataFrame, *keys: Column | str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("n_baskets").alias("n_baskets"))


def count_distinct_baskets(df: DataFrame, items: Column | str) -> DataFrame:
    """Deduplicate and count non-empty baskets, so that each is expanded only once downstream."""
    baskets = df.select(
        prevent_inlining(F.sort_array(F.array_distinct(items))).alias("items")
    )
    return (
        baskets.filter(F.size("items") > 0)
        .groupBy("items")
        .agg(F.count("*").alias("n_baskets"))
    )


def restrict_baskets(baskets: DataFrame, items: Sequence[str]) -> DataFrame:
    """Filter each basket to the given items and merge baskets that become identical."""
    items_df = baskets.sparkSession.range(1).select(
        F.explode(array_literal(items, "string"))
    )
    return _restrict_baskets_by_column(baskets, items_df, len(items))


def _restrict_baskets_by_column(
    baskets: DataFrame, items: DataFrame, n_items: int
) -> DataFrame:
    """Filter baskets to the items in a one-column DataFrame of any size, dropping empty baskets."""
    basket_hash = F.unhex(F.sha2(F.to_json("items"), 256)).alias("basket")
    filtered = (
        baskets.select(basket_hash, "n_baskets", "items")
        .select("basket", "n_baskets", F.explode("items").alias("item"))
        .join(broadcast_if_small(items.toDF("item"), n_items), "item", "semi")
        .groupBy("basket", "n_baskets")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
    )
    return _count_by(filtered, "items")


def count_subsets(baskets: DataFrame, size: int) -> DataFrame:
    """Return each itemset of ``size`` items (``k1``, ``k2``, ...) with its support, ``n_baskets``."""
    if size == 1:
        return _count_by(baskets.withColumn("k1", F.explode("items")), "k1")
    return _count_by(combinations(baskets, "items", size), *_item_columns(size))


def most_common_items(baskets: DataFrame, n: int) -> dict[str, int]:
    """Return the top ``n`` items and their basket counts, highest first, breaking ties by item."""
    return dict(count_subsets(baskets, 1).orderBy(F.desc("n_baskets"), "k1").take(n))


def count_all_itemsets(
    baskets: DataFrame, items: Sequence[str], size: int
) -> DataFrame:
    """Like :func:`count_subsets` for the given items, including itemsets with zero support."""
    zero_count_basket = baskets.sparkSession.range(1, numPartitions=1).select(
        array_literal(sorted(items), "string").alias("items"),
        F.lit(0).alias("n_baskets"),
    )
    return count_subsets(
        restrict_baskets(baskets, items).unionByName(zero_count_basket), size
    )


def find_frequent_itemsets(
    baskets: DataFrame, min_baskets: int, max_size: int
) -> DataFrame:
    """Return each sorted ``itemset`` of up to ``max_size`` items with support >= ``min_baskets``.

    Infrequent items are pruned first, which shortens most baskets and makes many identical. If all
    baskets are short, one scan counts every subset. Otherwise itemsets are mined level by level.
    """
    is_frequent = F.col("n_baskets") >= min_baskets
    baskets = checkpoint(baskets)
    items, n_items = checkpoint_and_count(
        count_subsets(baskets, 1).filter(is_frequent).select("k1")
    )
    baskets, metrics = checkpoint_and_aggregate(
        _restrict_baskets_by_column(baskets, items, n_items),
        longest=F.max(F.size("items")),
    )
    if (metrics["longest"] or 0) > MAX_SHORT_BASKET:
        return _mine_levelwise(baskets, is_frequent, max_size)
    item_cols = _item_columns(max_size)
    frequent = _count_by(subsets(baskets, "items", max_size), *item_cols).filter(
        is_frequent
    )
    return frequent.select(
        F.array_compact(F.array(item_cols)).alias("itemset"), "n_baskets"
    )


def _mine_levelwise(
    baskets: DataFrame, is_frequent: Column, max_size: int
) -> DataFrame:
    """Mine itemsets Apriori-style, extending only the frequent ones by one item per scan.

    The cost of a long basket scales with its frequent itemsets rather than with all its subsets.
    """
    candidates = baskets.withColumn("itemset", F.slice("items", 1, 0))
    levels = []
    for size in range(1, max_size + 1):
        candidates = _extend_itemsets(candidates)
        support_counts = _count_by(candidates, "itemset")
        frequent, n_frequent = checkpoint_and_count(support_counts.filter(is_frequent))
        levels.append(frequent)
        # A frequent itemset at the next level requires ``size + 1`` frequent subsets at this one.
        if n_frequent <= size:
            break
        frequent_lookup = broadcast_if_small(
            frequent, n_frequent, values_per_row=size + 1
        )
        candidates = candidates.join(frequent_lookup, "itemset", "semi")
    return reduce(DataFrame.unionByName, levels)


def _extend_itemsets(candidates: DataFrame) -> DataFrame:
    """Extend ``itemset`` with each of ``items`` in turn, keeping later items for the next level."""
    return candidates.selectExpr("*", "posexplode(items) as (index, item)").selectExpr(
        "array_append(itemset, item) as itemset",
        "slice(items, index + 2, size(items)) as items",
        "n_baskets",
    )
