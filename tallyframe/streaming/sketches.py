"""Streaming sketches whose state size is independent of key cardinality."""

from __future__ import annotations

import math
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyframe.operators.count_min import Sketches, SketchSpec
from tallyframe.operators.heavy_hitters import heavy_hitters, summarise
from tallyframe.plans.sketches import with_seen_day
from tallyframe.runtime import session_with_partitions
from tallyframe.sources.revisions import RevisionLog
from tallyframe.sources.stored import StoredTable
from tallyframe.streaming.inbox import Inbox

# A stream has one state store per shuffle partition, and this state is far too small to justify
# the thousands of partitions that suit other workloads on a large cluster.
COUNTERS_PER_STORE = 10_000
DAILY_SUMMARY_STORES = 2


def start_sketch(
    spark: SparkSession,
    inbox: Inbox,
    store: str,
    confidence: float = 90,
    error: float = 0.01,
) -> StreamingQuery:
    """Maintain a count-min sketch of all incoming keys in ``<store>/sketch``.

    The counters are the stream's state, and each batch replaces the published snapshot. They are
    only valid for the original parameters, so restarting with different ones fails.
    """
    spec = SketchSpec.sized(confidence, error)
    spark = session_with_partitions(
        spark, math.ceil(spec.depth * spec.width / COUNTERS_PER_STORE)
    )
    sketch = Sketches.build(inbox.rows(spark, "key_arrivals"), "item_key", spec)

    def save_snapshot(cells_df: DataFrame, batch_id: int) -> None:
        with RevisionLog(spark, f"{store}/sketch").writing(
            batch_id, since=0
        ) as revision_dir:
            Sketches(spec, cells_df).save(revision_dir)

    writer = sketch.cells.writeStream.outputMode("complete").foreachBatch(save_snapshot)
    return inbox.start(spark, writer, store, **asdict(spec))


def current_sketch(spark: SparkSession, store: str) -> Sketches:
    """Load the latest sketch saved by :func:`start_sketch`."""
    return Sketches.load(spark, RevisionLog(spark, f"{store}/sketch").current())


def _daily_summaries_table(store: str) -> StoredTable:
    schema = "seen_day date, leaders array<struct<item: bigint, count: bigint>>, n_rows bigint"
    return StoredTable(f"{store}/summaries", schema, ["seen_day"])


def start_daily_heavy_hitters(
    spark: SparkSession,
    inbox: Inbox,
    store: str,
    share: float = 0.01,
    error: float = 0.005,
) -> StreamingQuery:
    """Track keys with at least ``share`` of a UTC day's rows, using one small summary per day."""
    spark = session_with_partitions(spark, DAILY_SUMMARY_STORES)
    arrivals_df = with_seen_day(inbox.rows(spark, "key_arrivals"))
    summaries_df = summarise(arrivals_df, "item_key", share, error, by=["seen_day"])
    writer = summaries_df.writeStream.outputMode("update").foreachBatch(
        _daily_summaries_table(store).upsert
    )
    return inbox.start(spark, writer, store, share=share, error=error)


def read_daily_heavy_hitters(spark: SparkSession, store: str) -> DataFrame:
    """Read each day's current heavy hitters, as tracked by :func:`start_daily_heavy_hitters`."""
    heavy_hitters_df = heavy_hitters(
        _daily_summaries_table(store).read(spark), "item_key"
    )
    return heavy_hitters_df.withColumnRenamed("n_rows", "day_rows")
