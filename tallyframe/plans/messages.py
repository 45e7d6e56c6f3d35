"""Cashtag queries over short messages. A message's *ticker* is its first cashtag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.arrays import prevent_inlining
from tallyframe.functions.dates import parse_date, parse_hour
from tallyframe.functions.text import (
    extract_cashtags,
    extract_first_cashtag,
    strip_tag_prefix,
)
from tallyframe.operators.itemsets import count_distinct_baskets, count_subsets
from tallyframe.operators.ranking import top_k_rows
from tallyframe.plans.quotes import dated, price_direction, next_close_return, standing
from tallyframe.runtime import checkpoint
from tallyframe.sources.records import messages
from tallyframe.sources.tables import read_table


def parse_messages_containing(lines: DataFrame, tag_prefix: str) -> DataFrame:
    """Parse the lines containing ``tag_prefix``. Filtering first avoids parsing all other lines."""
    return messages(lines.filter(F.col("raw_line").contains(tag_prefix)))


def parse_finance_messages(lines: DataFrame) -> DataFrame:
    """Parse raw lines and return the messages that have a ``ticker``."""
    with_ticker = parse_messages_containing(lines, "$").withColumn(
        "ticker", prevent_inlining(extract_first_cashtag("body"))
    )
    return with_ticker.filter("ticker != ''")


def with_message_time(parsed_messages: DataFrame) -> DataFrame:
    """Add ``message_day`` and ``message_hour``, dropping rows with unparseable ``created_at``."""
    created_at = F.col("created_at")
    return parsed_messages.select(
        "*",
        prevent_inlining(parse_date(created_at)).alias("message_day"),
        parse_hour(created_at).alias("message_hour"),
    ).filter("message_day is not null")


def _read_message_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "message_lines")


def all_cashtag_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per cashtag mention, numbered in order of appearance within the message."""
    mentions = parse_messages_containing(
        _read_message_lines(spark, data_dir), "$"
    ).select(
        "id",
        "user_id",
        F.posexplode(extract_cashtags("body")).alias("mention_no", "cashtag"),
    )
    return mentions.withColumn("mention_no", F.col("mention_no") + 1)


def ticker_pair_comentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the message co-occurrence count and Jaccard similarity for each pair of cashtags."""
    parsed_messages = parse_messages_containing(
        _read_message_lines(spark, data_dir), "$"
    )
    baskets = checkpoint(
        count_distinct_baskets(parsed_messages, extract_cashtags("body"))
    )
    cashtag_counts = count_subsets(baskets, 1)
    return (
        count_subsets(baskets, 2)
        .toDF("cashtag_a", "cashtag_b", "n_both")
        .join(cashtag_counts.toDF("cashtag_a", "n_a"), "cashtag_a")
        .join(cashtag_counts.toDF("cashtag_b", "n_b"), "cashtag_b")
        .select("cashtag_a", "cashtag_b", "n_both", "n_a", "n_b")
        .withColumn("overlap", F.expr("n_both / (n_a + n_b - n_both)"))
    )


def top_tickers_per_hour(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the top ``k`` tickers per hourly file, with their share of its finance messages."""
    by_ticker = parse_finance_messages(_read_message_lines(spark, data_dir)).groupBy(
        "file_name", "ticker"
    )
    counts = by_ticker.agg(F.count("*").alias("n_messages"))
    totals = counts.groupBy("file_name").agg(F.sum("n_messages").alias("total"))
    top_tickers = top_k_rows(
        counts, [F.desc("n_messages"), "ticker"], k, "sort_pos", ["file_name"]
    )
    return top_tickers.join(totals, "file_name").selectExpr(
        "file_name", "sort_pos", "ticker", "n_messages", "n_messages / total as share"
    )


def ticker_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's message count, distinct user count and most active user.

    Redelivered messages are deduplicated by ``id``.
    """
    per_user = (
        parse_finance_messages(_read_message_lines(spark, data_dir))
        .groupBy("ticker", "user_id")
        .agg(F.count_distinct("id").alias("n"))
    )
    has_user_id = F.col("user_id") != ""
    activity_sort_key = F.when(has_user_id, F.struct(-F.col("n"), "user_id"))
    return per_user.groupBy("ticker").agg(
        F.sum("n").alias("n_messages"),
        F.count_if(has_user_id).alias("n_users"),
        F.min(activity_sort_key)["user_id"].alias("top_user"),
        F.max(F.when(has_user_id, F.col("n")).otherwise(0)).alias("top_user_messages"),
    )


def ticker_buzz_and_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily message counts per ticker to that day's price direction and next-close return."""
    daily_counts = checkpoint(
        with_message_time(parse_finance_messages(_read_message_lines(spark, data_dir)))
        .groupBy("ticker", "message_day")
        .agg(F.count_distinct("id").alias("n_messages"))
        .withColumn("symbol", strip_tag_prefix("ticker"))
    )
    # Skip quotes before the first message: they are most of the history and can't affect results.
    first_day = daily_counts.agg(F.min("message_day")).first()[0]
    years = (first_day.year if first_day else 2099, 2099)
    quotes = dated(read_table(spark, data_dir, "daily_quotes"), years)
    daily_returns = standing(quotes.filter(F.col("quote_day") >= first_day)).select(
        "symbol",
        F.col("quote_day").alias("message_day"),
        F.get(F.lit(["lost", "unchanged", "gained"]), price_direction() + 1).alias(
            "day_move"
        ),
        next_close_return().alias("next_log_return"),
    )
    return daily_counts.join(daily_returns, ["symbol", "message_day"], "left").select(
        "ticker", "message_day", "n_messages", "day_move", "next_log_return"
    )
