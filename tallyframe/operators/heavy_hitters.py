"""Heavy-hitter detection for batch and streaming DataFrames using a fixed-size sketch."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Spark's frequent-items sketch overcounts by at most ERROR_FACTOR * n_rows / max_tracked.
ERROR_FACTOR = 3.5
# With this fan-in, two merge levels reduce a million input splits to one sketch.
SUMMARIES_PER_MERGE = 1000


def summarise(
    df: DataFrame, key: str, share: float, error: float, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's ``n_rows`` and ``leaders``, the keys with at least ``share`` of its rows.

    Uses Spark's mergeable Misra-Gries sketch. Each task shuffles one sketch per group. In batch
    mode, sketches are merged in two levels so that no task receives them all. In streaming mode,
    micro-batches are bounded and one sketch is a group's entire state. Counts are never
    underestimated, and are overestimated by at most ``error`` times the group's row count.
    """
    if not 0 < error < share <= 1:
        raise ValueError("the error must be above zero and below the share")
    k = math.ceil(1 / (share - error))
    # Spark only reports keys whose count is sure to exceed the error, so cap it at half the share.
    max_tracked = max(k, math.ceil(ERROR_FACTOR / min(error, share / 2)))
    non_null_df = df.filter(F.col(key).isNotNull())
    n_rows = F.count("*").alias("n_rows")
    if df.isStreaming:
        top_k = F.expr(f"approx_top_k(`{key}`, {k}, {max_tracked}) as leaders")
        summaries = non_null_df.groupBy(*by).agg(top_k, n_rows)
    else:
        top_k_sql = (
            f"approx_top_k_estimate(approx_top_k_combine(_sketch, {max_tracked}), {k})"
        )
        summaries = (
            non_null_df.withColumn(
                "_splits", F.floor(F.spark_partition_id() / SUMMARIES_PER_MERGE)
            )
            .groupBy(*by, "_splits")
            .agg(
                F.expr(f"approx_top_k_accumulate(`{key}`, {max_tracked}) as _sketch"),
                n_rows,
            )
            # With no grouping key, an empty task emits an empty sketch, which Spark can't serialize.
            .groupBy(*by, F.lit(0).alias("_all"))
            .agg(F.expr(f"{top_k_sql} as leaders"), F.sum("n_rows").alias("n_rows"))
            .drop("_all")
        )
    frequent_items = F.filter(
        "leaders", lambda item: item["count"] / F.col("n_rows") >= share
    )
    return summaries.withColumn("leaders", frequent_items)


def heavy_hitters(summaries: DataFrame, key: str) -> DataFrame:
    """Return one row per heavy hitter, with its count ``estimate`` and the group's ``n_rows``."""
    by = [name for name in summaries.columns if name not in ("leaders", "n_rows")]
    return summaries.select(*by, F.inline("leaders").alias(key, "estimate"), "n_rows")
