"""Latest quotes and yearly scores, updated incrementally from new, late and corrected quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyframe.plans.quotes import (
    dated,
    standing,
    with_clean_prices,
    compute_yearly_scores,
)
from tallyframe.runtime import checkpoint_and_aggregate
from tallyframe.sources.stored import StoredTable
from tallyframe.streaming.inbox import Inbox


def latest_quotes_table(store: str) -> StoredTable:
    """Return the table of latest quotes per symbol and day, by ``quote_id``, not arrival order."""
    schema = (
        "symbol string, quote_day date, quote_id bigint, open_price double, high_price double, "
        "low_price double, close_price double, volume bigint"
    )
    keys = ["symbol", "quote_day"]
    return StoredTable(
        f"{store}/quotes", schema, keys, "quote_id", section="year(quote_day)"
    )


def scoreboard_table(store: str) -> StoredTable:
    """Return the table maintained by :func:`start_scoreboard`."""
    schema = "symbol string, year int, gained bigint, lost bigint, unchanged bigint, total_return double"
    return StoredTable(f"{store}/scoreboard", schema, ["symbol", "year"])


def _read_quote_stream(spark: SparkSession, inbox: Inbox) -> DataFrame:
    return with_clean_prices(dated(inbox.rows(spark, "daily_quotes")))


def start_quote_upsert(spark: SparkSession, inbox: Inbox, store: str) -> StreamingQuery:
    """Upsert incoming quotes into the latest quotes table, which is the query's only state."""

    def upsert_quotes(batch_df: DataFrame, batch_id: int) -> None:
        latest_quotes_table(store).upsert(standing(batch_df), batch_id)

    writer = _read_quote_stream(spark, inbox).writeStream.foreachBatch(upsert_quotes)
    return inbox.start(spark, writer, store)


def start_scoreboard(spark: SparkSession, inbox: Inbox, store: str) -> StreamingQuery:
    """Maintain the gain and loss day counts and total log return per symbol and year.

    A correction can supersede any earlier quote, so running sums aren't sufficient. Each batch
    upserts the latest quotes and recomputes scores for only the affected symbol-years.
    """
    quotes_table = latest_quotes_table(store)
    scores_table = scoreboard_table(store)

    def update_scores(batch_df: DataFrame, batch_id: int) -> None:
        year = F.year("quote_day")
        updates_df, metrics = checkpoint_and_aggregate(
            standing(batch_df), years=F.collect_set(year)
        )
        quotes_table.upsert(updates_df, batch_id)
        affected_keys_df = updates_df.select("symbol", year.alias("year")).distinct()
        affected_quotes_df = (
            quotes_table.read(batch_df.sparkSession, metrics["years"])
            .withColumn("year", year)
            .join(affected_keys_df, scores_table.keys, "semi")
        )
        scores_table.upsert(compute_yearly_scores(affected_quotes_df), batch_id)

    writer = _read_quote_stream(spark, inbox).writeStream.foreachBatch(update_scores)
    return inbox.start(spark, writer, store)
