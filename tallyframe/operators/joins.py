"""Null-safe and band joins, both implemented as equi-joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    null_safe_keys: Sequence[str],
    how: str = "inner",
    plain_keys: Sequence[str] = (),
) -> DataFrame:
    """Inner or left join using ``<=>`` on ``null_safe_keys`` and ``=`` on ``plain_keys``."""
    right_aliases = {key: f"_right_{key}" for key in (*null_safe_keys, *plain_keys)}
    conditions = [
        f"`{a}` {'<=>' if a in null_safe_keys else '='} `{b}`"
        for a, b in right_aliases.items()
    ]
    joined = left.join(
        right.withColumnsRenamed(right_aliases), F.expr(" and ".join(conditions)), how
    )
    return joined.drop(*right_aliases.values())


def band_join(
    left: DataFrame,
    right: DataFrame,
    left_value: Column,
    right_value: Column,
    tolerance: int,
) -> DataFrame:
    """Join rows where ``right_value`` is within ``tolerance`` of ``left_value``.

    Both values must be integers. They are bucketed by the band width, so each left row probes at
    most two buckets. The two DataFrames must not share any column names.
    """
    width = F.lit(2 * tolerance + 1)

    def to_bucket(value: Column) -> Column:
        return value - F.pmod(value, width)

    probe_buckets = F.array_distinct(
        F.array(to_bucket(left_value - tolerance), to_bucket(left_value + tolerance))
    )
    return (
        left.withColumn("_bucket", F.explode(probe_buckets))
        .join(right.withColumn("_bucket", to_bucket(right_value)), "_bucket")
        .filter(F.abs(right_value - left_value) <= tolerance)
        .drop("_bucket")
    )
