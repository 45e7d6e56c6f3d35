"""Numeric expressions for finiteness checks, monetary amounts and ratios."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite. Null input returns null.

    A single comparison is enough because Spark orders NaN above infinity.
    """
    return F.abs(value) < math.inf


def is_positive(value: Column) -> Column:
    """Check that a value is finite and greater than zero, so its logarithm is defined."""
    return (value > 0) & is_finite(value)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def cents(amount: Column) -> Column:
    """Convert an amount to integer cents, returning null on bigint overflow.

    Casting to decimal first rounds the amount's decimal representation, so 1.005 becomes 101 cents
    even though the nearest double is slightly below 1.005.
    """
    return (amount.try_cast("decimal(19,2)") * 100).try_cast("bigint")


def exact_cents(amount: Column) -> Column:
    """Convert like :func:`cents`, but to a decimal that only overflows to null at 10^29."""
    return (amount.try_cast("decimal(31,2)") * 100).cast("decimal(38,0)")


def growth_rate(value: Column, base: Column) -> Column:
    """Compute the relative change from ``base`` to ``value``; null if the base is zero or null."""
    return F.try_divide(value - base, base)


def log_return(end_price: Column | str, start_price: Column | str) -> Column:
    """Compute the continuously compounded return between two positive prices."""
    return F.log(end_price) - F.log(start_price)


def n_choose(n: Column, k: int) -> Column:
    """Compute the binomial coefficient ``n`` choose ``k``, exact as long as it fits a bigint."""
    product = F.lit(1).cast("decimal(38,0)")
    for i in range(k):
        product = product * (n - i)
    return F.call_function("div", product, F.lit(math.factorial(k)))
