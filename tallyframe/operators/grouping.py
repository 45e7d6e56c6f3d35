"""Grouping operations not covered by a single built-in Spark aggregate function."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.runtime import (
    broadcast_if_small,
    checkpoint_and_count,
    checkpoint_and_aggregate,
    get_min_task_rows,
    get_parallelism,
)


def find_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the skewed keys, with the number of splits each needs as ``n_parts``.

    The target split size is half the average rows per task, so there are fewer hot keys than twice
    the task count. It never drops below the minimum rows per task, regardless of parallelism.
    """
    spark = df.sparkSession
    key_counts, metrics = checkpoint_and_aggregate(
        df.groupBy(key).count(), n_rows=F.sum("count")
    )
    split_size = max(
        get_min_task_rows(spark),
        (metrics["n_rows"] or 0) / (2 * get_parallelism(spark)),
    )
    split_counts = key_counts.select(
        key, F.ceil(F.col("count") / split_size).alias("n_parts")
    )
    return split_counts.filter("n_parts > 1")


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return the row with the highest ``version_col`` per key. Ties must be exact duplicates.

    Uses an aggregation rather than a window so rows are deduplicated map-side, before the shuffle.
    """
    latest_values = [
        F.max_by(name, version_col).alias(name)
        for name in df.columns
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*latest_values).select(*df.columns)


def aggregate_with_subtotals(
    df: DataFrame,
    keys: Sequence[str],
    detail_col: str,
    *aggregates: Column,
    label: str = "ALL",
) -> DataFrame:
    """Aggregate by ``keys`` and ``detail_col``, with labelled ``keys`` subtotals, in one shuffle."""
    grouped = df.groupingSets([[*keys, detail_col], list(keys)], *keys, detail_col)
    aggregated = grouped.agg(*aggregates, F.grouping(detail_col).alias("_is_subtotal"))
    detail_label = F.when(F.col("_is_subtotal") == 1, label).otherwise(
        F.col(detail_col).cast("string")
    )
    return aggregated.withColumn(detail_col, detail_label).drop("_is_subtotal")


def with_group_total(df: DataFrame, keys: Sequence[str], agg_expr: Column) -> DataFrame:
    """Add a group-level aggregate to each row. The grouping keys must be non-null.

    A window would move an entire group into one task. Instead, the totals are broadcast-joined if
    small. Otherwise both sides are reshuffled, which lets adaptive query execution split skewed
    groups. ``df`` is read twice, so checkpoint it first if it is expensive to compute.
    """
    totals, n_groups = checkpoint_and_count(df.groupBy(*keys).agg(agg_expr))
    return df.join(broadcast_if_small(totals, n_groups), list(keys))


def collect_sorted_list(
    order_by: Sequence[Column | str], *values: Column | str
) -> Column:
    """Collect a bounded group into an array of structs sorted by the leading ``order_by`` fields.

    Structs keep each row's values together. Separate arrays would drop nulls independently and
    become misaligned.
    """
    return F.sort_array(F.collect_list(F.struct(*order_by, *values)))


def ordered_fold(
    order_col: str,
    value_col: str,
    initial: Column,
    merge: Callable[[Column, Column], Column],
) -> Column:
    """Left-fold the values of a bounded group in ascending ``order_col`` order."""
    return F.aggregate(
        collect_sorted_list([order_col], value_col)[value_col], initial, merge
    )
