"""Conditional aggregates for computing subtotals and totals in a single aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_where(condition: Column, value_col: str) -> Column:
    """Sum ``value_col`` over the rows matching the condition, or return 0 if none match."""
    return F.sum(F.when(condition, F.col(value_col)).otherwise(0))


def ratio_to_rest(condition: Column, value_col: str) -> Column:
    """Divide the sum of matching rows by that of non-matching rows; null if the divisor is zero."""
    return F.try_divide(
        sum_where(condition, value_col), sum_where(~condition, value_col)
    )


def ratio_to_total(condition: Column, value_col: str) -> Column:
    """Divide the sum of matching rows by that of all rows; null if the divisor is zero."""
    return F.try_divide(sum_where(condition, value_col), F.sum(value_col))
