"""Integer solutions of ``|dot(counts, weights) - target| <= tolerance`` for a table of problems.

A problem is a row with ``weights``, a non-empty array of positive integers, and the non-negative
integers ``target`` and ``tolerance``. Scale fractional amounts to integers first. Amounts are
bigints or decimals of up to 31 digits, and null represents anything larger: a null weight is never
used, a null tolerance allows any total, and a null target is never met. Counts and totals are
bigints unless any problem requires decimals.

See :mod:`tallyframe.operators.sum_search` for how the search is distributed.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.arrays import prevent_inlining
from tallyframe.operators.sum_search import (
    COUNT_OVERFLOW,
    DECIMAL_TYPE,
    SumSearch,
    increment_counts,
    uses_decimals,
    quotient_sql,
    step_weight_sql,
)

MAX_HEURISTIC_TRIES = 100


def create_problem(
    spark: SparkSession, weights: Sequence[float], target: float, tolerance: float = 0
) -> DataFrame:
    """Create a single-row problem, scaling all amounts to integers by a common power of ten."""
    if not weights or min(weights) <= 0 or min(target, tolerance) < 0:
        raise ValueError(
            "weights must be positive, and target and tolerance not negative"
        )
    amounts = [
        Decimal(str(amount)).normalize() for amount in (target, tolerance, *weights)
    ]
    scale = 10 ** max(0, *(-amount.as_tuple().exponent for amount in amounts))
    if max(amounts) * scale >= 10**31:
        raise ValueError("the amounts have too many digits; round them first")
    target, tolerance, *weights = (
        F.lit(str(int(a * scale))).cast(DECIMAL_TYPE) for a in amounts
    )
    return spark.range(1, numPartitions=1).select(
        F.array(weights).alias("weights"),
        target.alias("target"),
        tolerance.alias("tolerance"),
    )


def find_solutions(
    problems: DataFrame,
    *,
    min_count: int = 0,
    max_count: int | None = None,
    cap_partial_sums: bool = False,
) -> DataFrame:
    """Return one row per solution with the problem's columns, ``counts`` and weighted ``total``.

    A solution is flagged ``beyond_cap`` if its last term, or the sum of its other terms, exceeds
    the target. Set ``cap_partial_sums`` to filter these out.
    """
    if min_count < 0 or (max_count is not None and max_count < min_count):
        raise ValueError(f"no count lies between {min_count} and {max_count}")
    search = SumSearch(
        overshoot="least(_tolerance, _target)" if cap_partial_sums else "_tolerance",
        min_count=min_count,
        max_extra=None if max_count is None else max_count - min_count,
    )
    total = "_highest - _room"
    last_term = "element_at(counts, -1) * _last_weight"
    solutions = search.branches(problems).select(
        *problems.columns,
        "counts",
        F.expr(f"{total} as total"),
        F.expr(f"greatest({last_term}, {total} - {last_term}) > _target as beyond_cap"),
    )
    return solutions.filter("not beyond_cap") if cap_partial_sums else solutions


def count_solutions(problems: DataFrame, key: str) -> DataFrame:
    """Count the solutions below, at and above the target for each ``key`` that has any.

    The counts are ``n_under``, ``n_exact`` and ``n_over``. A count that overflows bigint is null.
    """
    branches = _summarize_branches(problems, overshoot="_tolerance")

    def count_totals_sql(min_slack: str) -> str:
        """Build SQL counting a branch's totals that are at least ``min_slack`` below ``_highest``."""
        max_increment = quotient_sql(
            f"_room - ({min_slack})", step_weight_sql(1), uses_decimals(branches)
        )
        return f"if(_room < {min_slack}, 0, {max_increment} + 1)"

    def count_in_slack_range(start: str, stop: str) -> Column:
        n_totals = f"{count_totals_sql(start)} - {count_totals_sql(stop)}"
        n_totals = (
            f"least({n_totals}, {COUNT_OVERFLOW})"
            if uses_decimals(branches)
            else n_totals
        )
        return F.expr(f"try_sum(_n_ways * ({n_totals}))").try_cast("bigint")

    return branches.groupBy(key).agg(
        count_in_slack_range("_highest - _target + 1", "_band + 1").alias("n_under"),
        count_in_slack_range("_highest - _target", "_highest - _target + 1").alias(
            "n_exact"
        ),
        count_in_slack_range("0", "_highest - _target").alias("n_over"),
    )


def find_best_fit_solutions(problems: DataFrame, key: str) -> DataFrame:
    """Return, per ``key``, the solution at or below the target with the smallest ``shortfall``.

    Ties go to the lexicographically smallest ``counts``. A heuristic first tries a few combinations
    of the two smallest weights, so the full search only needs solutions that are at least as close.
    """
    smallest, second_smallest = (
        f"coalesce(get(ascending, {index}), target + 1)" for index in range(2)
    )
    trial_counts = f"sequence(0, int(least({quotient_sql('target', second_smallest, True)}, {MAX_HEURISTIC_TRIES})))"
    shortfall_bound = f"array_min(transform({trial_counts}, n -> (target - n * {second_smallest}) % {smallest}))"
    bounded_problems = problems.withColumn("ascending", F.array_sort("weights")).select(
        key,
        "weights",
        "target",
        F.expr(f"least(tolerance, {shortfall_bound}) as tolerance"),
    )
    branches = _summarize_branches(bounded_problems, overshoot="0")
    candidate = F.struct(
        F.expr(f"_room % {step_weight_sql(1)} as shortfall"),
        increment_counts(
            1, quotient_sql("_room", step_weight_sql(1), uses_decimals(branches))
        ).alias("counts"),
    )
    return (
        branches.select(key, prevent_inlining(candidate).alias("filled"))
        .groupBy(key)
        .agg(F.min("filled").alias("best"))
        .select(key, "best.*")
    )


def _summarize_branches(problems: DataFrame, overshoot: str) -> DataFrame:
    """Return the branches that step 1 can complete into solutions."""
    branches = SumSearch(overshoot, summarise=True).branches(problems)
    return branches.filter(f"_room % {step_weight_sql(1)} <= _band")
