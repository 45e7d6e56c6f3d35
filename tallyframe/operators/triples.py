"""Find Pythagorean triples in a numeric column without a cross join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.arrays import prevent_inlining
from tallyframe.runtime import (
    broadcast_if_small,
    checkpoint_and_count,
    repartition_for_fanout,
)


def find_pythagorean_triples(df: DataFrame, number_col: str) -> DataFrame:
    """Return all ``x``, ``y`` and ``z`` among a column's positive ints with ``x^2 + y^2 = z^2``.

    Both ``(3, 4, 5)`` and ``(4, 3, 5)`` are returned. Since ``x^2 = (z - y)(z + y)``, each divisor
    of ``x^2`` below ``x`` is a candidate for ``z - y`` and determines both values. Each number
    generates only a few candidates, and two semi joins keep those present in the input.
    """
    positive = df.selectExpr(f"bigint(int(`{number_col}`)) as x").filter("x > 0")
    numbers, n_numbers = checkpoint_and_count(positive.distinct())
    lookup_df = broadcast_if_small(numbers, n_numbers, values_per_row=1)

    small_divisors = F.expr(
        "filter(sequence(1L, floor(sqrt(x))), divisor -> x % divisor = 0)"
    )
    divisors = F.expr("concat(low, transform(low, divisor -> x div divisor))")
    products = "transform(low, a -> transform(divisors, b -> a * b))"
    return (
        repartition_for_fanout(numbers)
        .withColumn("low", prevent_inlining(small_divisors))
        .withColumn("divisors", prevent_inlining(divisors))
        .selectExpr("x", f"explode(array_distinct(flatten({products}))) as gap")
        .selectExpr("x", "gap", "x * x div gap as y_plus_z")
        .filter("gap < x and (y_plus_z - gap) % 2 = 0")
        .selectExpr("x", "(y_plus_z - gap) div 2 as y", "(y_plus_z + gap) div 2 as z")
        .join(lookup_df.toDF("z"), "z", "semi")
        .join(lookup_df.toDF("y"), "y", "semi")
        .select("x", "y", "z")
    )
