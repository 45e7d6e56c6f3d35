"""Hashtag queries: combinatorics over saved lists and itemset mining over messages."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.arrays import array_sum
from tallyframe.functions.numbers import n_choose
from tallyframe.functions.text import hashtags
from tallyframe.operators import itemsets
from tallyframe.operators.combinatorics import combinations, permutations
from tallyframe.operators.reach import find_max_coverage_sets
from tallyframe.plans.messages import parse_messages_containing
from tallyframe.runtime import checkpoint
from tallyframe.sources.tables import read_table


def _read_hashtag_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hashtag_lists")


def _load_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct hashtag sets in messages, checkpointed so the text is parsed only once."""
    parsed_messages = parse_messages_containing(
        read_table(spark, data_dir, "message_lines"), "#"
    )
    return checkpoint(
        itemsets.count_distinct_baskets(parsed_messages, hashtags("body"))
    )


def hashtag_combinations(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return all combinations of ``k`` hashtags from each saved list, preserving list order."""
    return combinations(_read_hashtag_lists(spark, data_dir), "hashtags", k)


def hashtag_permutations(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return all permutations of ``k`` hashtags from each saved list."""
    return permutations(_read_hashtag_lists(spark, data_dir), "hashtags", k)


def hashtag_neighbour_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences and distinct saved lists for each ordered pair of adjacent hashtags."""
    return (
        _read_hashtag_lists(spark, data_dir)
        .select("*", F.posexplode("hashtags").alias("index", "hashtag"))
        .withColumn("next_hashtag", F.get("hashtags", F.col("index") + 1))
        .dropna(subset=["hashtag", "next_hashtag"])
        .groupBy("hashtag", "next_hashtag")
        .agg(
            F.count("*").alias("n_pairs"), F.count_distinct("list_id").alias("n_lists")
        )
    )


def hashtag_list_profile(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Profile each saved list after normalising its hashtags and removing blanks and duplicates.

    The profile includes length statistics and the number of combinations of ``k`` hashtags.
    """
    items = F.coalesce("hashtags", F.array().cast("array<string>"))
    normalised = F.transform(F.array_compact(items), lambda item: F.upper(F.trim(item)))
    cleaned = _read_hashtag_lists(spark, data_dir).select(
        "list_id",
        F.size(items).alias("n_items"),
        F.array_distinct(F.array_remove(normalised, "")).alias("clean_tags"),
    )
    return cleaned.withColumn("lengths", F.transform("clean_tags", F.length)).select(
        *cleaned.columns,
        array_sum("lengths", "bigint").alias("n_chars"),
        F.array_position("lengths", F.array_max("lengths"))
        .cast("int")
        .alias("longest_no"),
        n_choose(F.size("clean_tags"), k).alias("n_combinations"),
    )


def top_hashtag_triples(
    spark: SparkSession, data_dir: str, n_hashtags: int = 100
) -> DataFrame:
    """For each triple of the most frequent hashtags, count the messages containing all three."""
    baskets = _load_baskets(spark, data_dir)
    top_hashtags = list(itemsets.most_common_items(baskets, n_hashtags))
    triples = itemsets.count_all_itemsets(baskets, top_hashtags, 3)
    return triples.withColumnRenamed("n_baskets", "n_messages")


def best_hashtag_quintets(
    spark: SparkSession, data_dir: str, n_hashtags: int = 100, top: int = 20
) -> DataFrame:
    """Find the sets of five of the most frequent hashtags with the highest message coverage."""
    return find_max_coverage_sets(_load_baskets(spark, data_dir), n_hashtags, 5, top)


def frequent_hashtag_sets(
    spark: SparkSession, data_dir: str, support_divisor: int = 500, max_size: int = 5
) -> DataFrame:
    """Find frequent itemsets of up to ``max_size`` hashtags.

    Minimum support is ``1 / support_divisor`` of the messages with a hashtag, and at least two
    messages.
    """
    baskets = _load_baskets(spark, data_dir)
    n_messages = baskets.agg(F.sum("n_baskets")).first()[0] or 0
    frequent_sets = itemsets.find_frequent_itemsets(
        baskets, max(2, math.ceil(n_messages / support_divisor)), max_size
    )
    return frequent_sets.select(
        F.array_join("itemset", " ").alias("hashtags"),
        F.size("itemset").alias("set_size"),
        F.col("n_baskets").alias("n_messages"),
    )
