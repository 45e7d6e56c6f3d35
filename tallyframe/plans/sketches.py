"""Mergeable summaries of key arrivals: frequency sketches and checksums."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.cyclic import CyclicGroup
from tallyframe.functions.dates import to_utc_date
from tallyframe.operators.count_min import Sketches, SketchSpec
from tallyframe.operators.heavy_hitters import heavy_hitters, summarise
from tallyframe.plans.messages import parse_finance_messages
from tallyframe.runtime import checkpoint, checkpoint_and_aggregate
from tallyframe.sources.tables import read_table

DEFAULT_SPEC = SketchSpec.sized(confidence=90, error=0.01)
JOIN_SIZE_SPEC = SketchSpec.sized(confidence=99, error=0.001)
CHECKSUM_GROUPS = (
    CyclicGroup(order=4, identity=3),
    CyclicGroup(order=1_000_003, identity=1),
)


def count_keys(arrivals: DataFrame, output_col: str = "actual") -> DataFrame:
    """Return the exact arrival count for each non-null key."""
    return (
        arrivals.filter("item_key is not null")
        .groupBy("item_key")
        .agg(F.count("*").alias(output_col))
    )


def with_seen_day(arrivals: DataFrame) -> DataFrame:
    """Drop arrivals with a null key or timestamp and add the UTC date as ``seen_day``."""
    valid_arrivals = arrivals.filter("item_key is not null and seen_at is not null")
    return valid_arrivals.withColumn("seen_day", to_utc_date("seen_at"))


def compare_estimates_to_counts(sketch: Sketches, arrivals: DataFrame) -> DataFrame:
    """Return the ``actual`` count and the sketch's ``estimate`` for each key."""
    return sketch.estimate(count_keys(arrivals), "item_key")


def _read_key_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "key_arrivals")


def sketch_merge_feeds(
    spark: SparkSession, data_dir: str, spec: SketchSpec = DEFAULT_SPEC
) -> DataFrame:
    """Estimate each key's count from merged per-feed sketches and from one global sketch."""
    arrivals = _read_key_arrivals(spark, data_dir)
    counts = count_keys(arrivals)
    merged_sketch = Sketches.build(arrivals, "item_key", spec, by=["feed"]).merged()
    direct_sketch = Sketches.build(counts, "item_key", spec, weight="actual")
    merged_estimates = merged_sketch.estimate(counts, "item_key", "merged_estimate")
    return direct_sketch.estimate(merged_estimates, "item_key", "direct_estimate")


def sketch_probe_keys(
    spark: SparkSession,
    data_dir: str,
    recent_from: date = date(2014, 1, 13),
    spec: SketchSpec = DEFAULT_SPEC,
) -> DataFrame:
    """For each key seen on or after ``recent_from`` (UTC), estimate its count before that date."""
    arrivals = _read_key_arrivals(spark, data_dir)
    is_past = F.col("seen_at") < F.lit(f"{recent_from}T00:00:00Z").cast("timestamp")
    past_sketch = Sketches.build(arrivals.filter(is_past), "item_key", spec)
    recent_counts = count_keys(arrivals.filter(~is_past), "n_recent")
    return past_sketch.estimate(recent_counts, "item_key", "past_estimate")


def sketch_error_audit(
    spark: SparkSession,
    data_dir: str,
    confidences: Sequence[int] = (90, 99),
    inverse_errors: Sequence[int] = (100, 1000, 10_000),
) -> DataFrame:
    """Measure overestimation against exact counts for each sketch confidence and error bound.

    A lower-confidence sketch equals the first rows of a deeper sketch of the same width, so only
    the deepest sketches are built. One pass over the exact counts evaluates all configurations.
    """
    counts, metrics = checkpoint_and_aggregate(
        count_keys(_read_key_arrivals(spark, data_dir)),
        n_rows=F.zeroifnull(F.sum("actual")),
    )
    with_counters, audit_exprs = counts, []
    for inverse_error in inverse_errors:
        deepest_spec = SketchSpec.sized(max(confidences), 1 / inverse_error)
        sketch = Sketches.build(counts, "item_key", deepest_spec, weight="actual")
        with_counters = sketch.counters(
            with_counters, "item_key", f"counters{inverse_error}"
        )
        audit_exprs += [
            _aggregate_audit_metrics(c, inverse_error, metrics["n_rows"])
            for c in confidences
        ]
    return with_counters.agg(F.array(audit_exprs).alias("findings")).select(
        F.inline("findings")
    )


def _aggregate_audit_metrics(
    confidence: int, inverse_error: int, n_rows: int
) -> Column:
    """Build a struct of aggregate error metrics for one sketch configuration."""
    spec = SketchSpec.sized(confidence, 1 / inverse_error)
    counters = ", ".join(f"counters{inverse_error}[{row}]" for row in range(spec.depth))
    excess = f"(least({counters}, null) - actual)"
    fields = [
        f"{confidence} as confidence",
        f"{inverse_error} as inverse_eps",
        f"{spec.depth} as depth",
        f"{spec.width} as width",
        f"{n_rows}L as n_rows",
        "count(*) as n_keys",
        f"count_if({excess} < 0) as n_under",
        f"count_if({excess} > {n_rows // inverse_error}) as n_beyond",
        f"max({excess}) as max_excess",
        f"avg({excess}) as mean_excess",
    ]
    return F.expr(f"struct({', '.join(fields)})")


def sketch_heavy_hitters(
    spark: SparkSession, data_dir: str, share: float = 0.01, error: float = 0.005
) -> DataFrame:
    """Find keys with at least ``share`` of all arrivals, in one scan without shuffling by key."""
    summary = summarise(_read_key_arrivals(spark, data_dir), "item_key", share, error)
    return heavy_hitters(summary, "item_key")


def sketch_rolling_week(
    spark: SparkSession, data_dir: str, spec: SketchSpec = DEFAULT_SPEC
) -> DataFrame:
    """Estimate rolling seven-day counts for each day's active keys from daily sketches."""
    arrivals = with_seen_day(_read_key_arrivals(spark, data_dir))
    daily_sketches = Sketches.build(arrivals, "item_key", spec, by=["seen_day"])
    weekly_sketches = daily_sketches.trailing("seen_day", 7).checkpointed()
    active_keys = arrivals.select("seen_day", "item_key").distinct()
    return weekly_sketches.estimate(
        weekly_sketches.with_totals(active_keys, "week_rows"), "item_key"
    )


def sketch_join_sizes(
    spark: SparkSession, data_dir: str, spec: SketchSpec = JOIN_SIZE_SPEC
) -> DataFrame:
    """Estimate the equi-join cardinality of each pair of feeds using only their sketches."""
    arrivals = _read_key_arrivals(spark, data_dir).filter("feed is not null")
    return (
        Sketches.build(arrivals, "item_key", spec, by=["feed"])
        .checkpointed()
        .inner_products()
    )


def ticker_mention_estimates(
    spark: SparkSession, data_dir: str, spec: SketchSpec = DEFAULT_SPEC
) -> DataFrame:
    """Estimate message counts per ticker and hourly file, using one sketch per file."""
    messages = parse_finance_messages(read_table(spark, data_dir, "message_lines"))
    counts = checkpoint(messages.groupBy("file_name", "ticker").count())
    sketches = Sketches.build(
        counts, "ticker", spec, by=["file_name"], weight="count"
    ).checkpointed()
    return sketches.estimate(
        sketches.with_totals(counts.drop("count"), "file_messages"), "ticker"
    )


def cyclic_checksums(
    spark: SparkSession, data_dir: str, groups: Sequence[CyclicGroup] = CHECKSUM_GROUPS
) -> DataFrame:
    """Compute an order-independent key checksum and its inverse per batch and cyclic group."""
    key = F.col("item_key")
    checksum_exprs = [
        group.sum(group.element(key)).alias(f"sum{i}") for i, group in enumerate(groups)
    ]
    structs = [
        F.struct(
            F.lit(group.order).alias("group_order"),
            "batch_no",
            F.lit(group.identity).alias("group_identity"),
            "n_keys",
            F.col(f"sum{i}").alias("checksum"),
            group.inverse(F.col(f"sum{i}")).alias("inverse"),
        )
        for i, group in enumerate(groups)
    ]
    batches = _read_key_arrivals(spark, data_dir).groupBy("batch_no")
    return batches.agg(F.count(key).alias("n_keys"), *checksum_exprs).select(
        F.inline(F.array(structs))
    )
