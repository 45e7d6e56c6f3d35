"""Streaming queries that route and count finance messages from hourly files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyframe.functions.text import strip_tag_prefix
from tallyframe.jobs.messages import ROUTED_FIELDS
from tallyframe.plans.messages import parse_finance_messages, with_message_time
from tallyframe.runtime import (
    checkpoint,
    checkpoint_and_aggregate,
    repartition_for_fanout,
)
from tallyframe.sources.appended import append_partitioned_lines, read_committed_lines
from tallyframe.sources.sinks import to_tsv_line
from tallyframe.sources.stored import AppendOnlyTable, StoredTotals
from tallyframe.sources.text import parse_tsv
from tallyframe.streaming.inbox import Inbox

SPLITS_PER_WRITER = 16


def start_routing(spark: SparkSession, inbox: Inbox, store: str) -> StreamingQuery:
    """Append each finance message, exactly once, to ``<store>/by_ticker/ticker=<name>``.

    Each ticker gets one file per group of input splits, which limits the file count while still
    spreading a hot ticker across tasks.
    """
    messages_df = parse_finance_messages(inbox.lines(spark)).drop("raw_line")
    lines_df = messages_df.select(
        strip_tag_prefix("ticker").alias("ticker"),
        to_tsv_line(messages_df, messages_df.columns).alias("line"),
        F.floor(F.spark_partition_id() / SPLITS_PER_WRITER).alias("writer"),
    )
    partitioned_df = repartition_for_fanout(lines_df, "ticker", "writer").drop("writer")
    return inbox.start(
        spark,
        append_partitioned_lines(partitioned_df, f"{store}/by_ticker", "ticker"),
        store,
    )


def read_routed_messages(spark: SparkSession, store: str) -> DataFrame:
    """Read the messages committed by :func:`start_routing`, ignoring files from failed batches."""
    lines_df = read_committed_lines(spark, f"{store}/by_ticker", "ticker").drop(
        "ticker"
    )
    return parse_tsv(lines_df, ROUTED_FIELDS, keep_empty_text=True)


def hourly_counts_table(store: str) -> StoredTotals:
    """Return the table maintained by :func:`start_hourly_counts`."""
    schema = "ticker string, message_day date, message_hour int, n_messages bigint, n_users bigint"
    return StoredTotals(
        f"{store}/counts", schema, ["ticker", "message_day", "message_hour"]
    )


def _seen_messages_table(store: str) -> AppendOnlyTable:
    schema = (
        "ticker string, message_day date, message_hour int, field string, value string"
    )
    keys = ["ticker", "message_day", "message_hour", "field", "value"]
    return AppendOnlyTable(
        f"{store}/sightings", schema, keys, section="unix_date(message_day)"
    )


def start_hourly_counts(
    spark: SparkSession, inbox: Inbox, store: str
) -> StreamingQuery:
    """Maintain exact counts of distinct messages and users per ticker and event-time hour.

    Each message ID and user ID in an hour is counted in the first batch that contains it, however
    late. Previously seen IDs are partitioned by day, and a batch reads only the days it affects.
    The stream therefore holds no in-memory state, and redelivered lines have no effect.
    """
    counts_table = hourly_counts_table(store)
    seen_table = _seen_messages_table(store)
    ids_df = (
        with_message_time(parse_finance_messages(inbox.lines(spark)))
        .withColumn("id", F.col("id").cast("string"))
        .unpivot(list(counts_table.keys), ["id", "user_id"], "field", "value")
        .filter("value != ''")
    )

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        days = F.collect_set(F.expr(seen_table.section))
        distinct_df, metrics = checkpoint_and_aggregate(batch_df.distinct(), days=days)
        seen_df = seen_table.read(batch_df.sparkSession, metrics["days"])
        new_df = checkpoint(distinct_df.join(seen_df, list(seen_table.keys), "anti"))
        n_messages = F.count_if(F.col("field") == "id").alias("n_messages")
        n_users = F.count_if(F.col("field") == "user_id").alias("n_users")
        # Commit counts first, so a replay after a failure between upserts finds the same new IDs.
        counts_table.upsert(
            new_df.groupBy(*counts_table.keys).agg(n_messages, n_users), batch_id
        )
        seen_table.upsert(new_df, batch_id)

    return inbox.start(spark, ids_df.writeStream.foreachBatch(update_counts), store)
