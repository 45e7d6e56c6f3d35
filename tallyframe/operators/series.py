"""Operators for tables that hold any number of time series."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.operators.grouping import find_hot_keys, collect_sorted_list


class DaySpan(NamedTuple):
    """An inclusive range of calendar days."""

    first: date
    last: date

    @classmethod
    def of_year(cls, year: int) -> DaySpan:
        """Return the span covering a calendar year."""
        return cls(date(year, 1, 1), date(year, 12, 31))

    @property
    def n_days(self) -> int:
        """The number of days in the span."""
        return (self.last - self.first).days + 1


def with_next_value(
    df: DataFrame,
    entity_col: str,
    order_cols: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the ``value_col`` of the entity's next row, if any.

    Entities and values must be non-null. Each entity normally forms one window partition. To
    handle skew, hot keys are range-partitioned, and only the first and last row of each range go
    into a shared window partition, which fills in the values across range boundaries.
    """

    def lead_within(*partition_cols: Column | str) -> Column:
        return F.lead(value_col).over(
            Window.partitionBy(entity_col, *partition_cols).orderBy(*order_cols)
        )

    hot_keys = [row[entity_col] for row in find_hot_keys(df, entity_col).collect()]
    regular_df = df.filter(~F.col(entity_col).isin(hot_keys)).withColumn(
        output_col, lead_within()
    )
    if not hot_keys:
        return regular_df

    is_first = (
        F.row_number().over(
            Window.partitionBy(entity_col, "_range").orderBy(*order_cols)
        )
        == 1
    )
    interior_range_id = F.when(
        ~F.col("_is_first") & F.col(output_col).isNotNull(), F.col("_range")
    )
    skewed_df = (
        df.filter(F.col(entity_col).isin(hot_keys))
        .repartitionByRange(entity_col, *order_cols)
        .withColumn("_range", F.spark_partition_id())
        .withColumns({output_col: lead_within("_range"), "_is_first": is_first})
        .select(
            *df.columns,
            F.coalesce(output_col, lead_within(interior_range_id)).alias(output_col),
        )
    )
    return regular_df.unionByName(skewed_df)


def to_daily_arrays(
    df: DataFrame, entity_col: str, date_col: str, value_col: str, span: DaySpan
) -> DataFrame:
    """Return a ``calendar`` array per entity, with a value or null for each day of the span.

    The input must be unique by entity and date. The arrays are aligned by position, so comparing
    series needs one joined row per series instead of one per day.
    """
    day_offset = F.datediff(date_col, F.lit(span.first)).alias("slot")
    sparse_df = (
        df.filter(F.col(date_col).between(*span))
        .groupBy(entity_col)
        .agg(
            collect_sorted_list([day_offset], F.col(value_col).alias("value")).alias(
                "days"
            )
        )
    )
    days = F.col("days")
    null_value = F.lit(None).cast(df.schema[value_col].dataType)

    def pad_preceding_gap(entry: Column, index: Column) -> Column:
        gap = entry["slot"] - F.coalesce(F.get(days, index - 1)["slot"], F.lit(-1)) - 1
        return F.array_append(F.array_repeat(null_value, gap), entry["value"])

    trailing_nulls = F.array_repeat(
        null_value, span.n_days - 1 - F.element_at(days, -1)["slot"]
    )
    calendar = F.concat(F.flatten(F.transform(days, pad_preceding_gap)), trailing_nulls)
    return sparse_df.select(entity_col, calendar.alias("calendar"))
