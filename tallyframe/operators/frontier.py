"""Per-group Pareto frontier (skyline) over a cost and a benefit column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def pareto_frontier(
    df: DataFrame, keys: Sequence[str], cost: str, benefit: str
) -> DataFrame:
    """Return the non-dominated rows of each group.

    A row is dominated if another is no worse on both cost and benefit and strictly better on one.
    A row dominated within a partition is also dominated globally, so each partition is pruned
    first and only a group's remaining candidates are shuffled to a single task.
    """
    with_partition_id = df.withColumn("_part", F.spark_partition_id())
    local_frontiers = _drop_dominated(
        with_partition_id, [*keys, "_part"], cost, benefit
    ).drop("_part")
    return _drop_dominated(local_frontiers, keys, cost, benefit)


def _drop_dominated(
    df: DataFrame, keys: Sequence[str], cost: str, benefit: str
) -> DataFrame:
    """Keep rows whose (benefit, -cost) is the maximum among rows of equal or lower cost."""
    score = F.struct(F.col(benefit).alias("benefit"), (-F.col(cost)).alias("saving"))
    running_max = F.max(score).over(Window.partitionBy(*keys).orderBy(cost))
    return df.withColumn("_stays", score == running_max).filter("_stays").drop("_stays")
