"""Tree search for :mod:`tallyframe.operators.weighted_sums`, built from chained Spark generators.

A problem has one *step* per weight. Steps are numbered in ascending order of weight and processed
in descending order, which keeps the tree narrow and leaves the longest range for step 1, where
solutions are found by division. Each row is a partial solution, called a *branch*:

=================  ===========================================================================
``counts``         the counts so far, in the order of the weights
``_room``          the slack: ``_highest``, the maximum allowed total, minus the current total
``_band``          the maximum slack allowed in a solution (the tolerance band)
``_steps``         the step number of each weight
``_open_weights``  the weights of the remaining steps, from step 1 up
``_divisors``      for each step, the GCD of its weight and those of all lower steps
``_capacities``    for each step, the maximum that the lower steps can add; null if unbounded
``_n_ways``        the number of branches with equal slack that this row represents
=================  ===========================================================================

After every step, a branch is pruned unless some multiple of the remaining weights' GCD brings its
slack within the band. The cost therefore scales with the number of solutions, and most infeasible
problems terminate immediately. Amounts are bigints, except in the rare problems that would overflow
them, which run through the same steps using decimals.

A branch with a large estimated size is split, one step and one shuffle at a time, until all its
sub-branches are small. Small branches are then expanded in code-generated nested loops.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.arrays import MAX_LENGTH
from tallyframe.operators.combinatorics import explode_range
from tallyframe.runtime import (
    checkpoint,
    checkpoint_and_aggregate,
    get_min_task_rows,
    get_parallelism,
    repartition_for_fanout,
)

DECIMAL_TYPE = "decimal(38,0)"
# Amounts are limited to 31 digits so that Spark can still divide the sum of two exactly.
DECIMAL_SENTINEL = f"cast('1e31' as {DECIMAL_TYPE})"
# Up to this limit, summing a few amounts can't overflow a bigint.
FITS_BIGINT_SQL = f"_highest <= {1 << 61}"
# Solution counts saturate just above the bigint maximum; past that, only the overflow matters.
COUNT_OVERFLOW = f"{1 << 63}BD"
AMOUNT_COLUMNS = (
    "_target",
    "_highest",
    "_room",
    "_band",
    "_last_weight",
    "_unaffordable",
)
AMOUNT_ARRAY_COLUMNS = ("counts", "_open_weights", "_divisors", "_capacities")
# Grouping keys for a chain: the branches that a step would expand to the same slack values.
CHAIN_KEYS = ("_problem", "_last_room")

# Sizes are measured in leaf branches, each of which costs tens of nanoseconds.
MAX_SMALL_SIZE = 1_000_000
SIZE_PER_TASK = 200_000_000
# Once branches are being merged, splitting again is cheaper than full expansion above this size.
MAX_MERGED_SIZE = 1_000

# More steps would push a generated method past the JVM's 8,000-byte JIT compilation limit.
STEPS_PER_PLAN = 20

UPPER_WEIGHTS_SQL = "slice(_open_weights, 2, size(_open_weights))"
# Running GCD of the weights. Euclid's algorithm needs fewer than 1.5 iterations per bit.
DIVISORS_SQL = """aggregate(
    slice(_open_weights, 2, size(_open_weights)), slice(_open_weights, 1, 1),
    (found, weight) -> array_append(found, aggregate(
        sequence(0, int(1.5 * log2(element_at(found, -1)))), array(weight, element_at(found, -1)),
        (pair, _) -> if(pair[1] = 0, pair, array(pair[1], pair[0] % pair[1])), pair -> pair[0])))"""


def step_weight_sql(step: int | str) -> str:
    """Build SQL for a step's weight, or a value above any slack if the branch has no such step."""
    return f"coalesce(get(_open_weights, {step} - 1), _unaffordable)"


def quotient_sql(dividend: str, divisor: str, in_decimals: bool) -> str:
    """Build SQL for integer division. Decimals avoid ``div``, which narrows the result to bigint."""
    if not in_decimals:
        return f"(({dividend}) div {divisor})"
    return (
        f"cast(({dividend} - ({dividend}) % {divisor}) / {divisor} as {DECIMAL_TYPE})"
    )


def uses_decimals(branches: DataFrame) -> bool:
    """Return whether the branches store their amounts and counts as decimals."""
    return dict(branches.dtypes)["_room"] != "bigint"


def increment_counts(step: int | str, extra: str) -> Column:
    """Return ``counts`` with the given step's count increased by ``extra``."""
    return F.expr(
        f"zip_with(counts, _steps, (n, step) -> if(step = {step}, n + {extra}, n))"
    )


@dataclass(frozen=True)
class SumSearch:
    """A weighted-sum search and its constraints.

    Totals may exceed the target by ``overshoot``, a SQL expression over ``_target`` and
    ``_tolerance``. Each count is ``min_count`` plus up to ``max_extra``. With ``summarise``,
    branches of a large problem that have equal slack are merged, and step 1 is left to the caller.
    """

    overshoot: str
    min_count: int = 0
    max_extra: int | None = None
    summarise: bool = False
    in_decimals: bool = True

    def branches(self, problems: DataFrame) -> DataFrame:
        """Return the solution branches or, when summarising, those with only step 1 remaining."""
        roots, stats = self._sized(
            self._roots(repartition_for_fanout(problems)), MAX_SMALL_SIZE
        )
        types = dict.fromkeys(AMOUNT_COLUMNS, "bigint") | dict.fromkeys(
            AMOUNT_ARRAY_COLUMNS, "array<bigint>"
        )
        bigint_casts = {
            name: F.expr(f"cast({name} as {dtype})") for name, dtype in types.items()
        }
        bigint_roots = roots.filter(FITS_BIGINT_SQL).withColumns(bigint_casts)
        result = replace(self, in_decimals=False)._finished(bigint_roots, stats)
        if stats["n_huge"]:
            result = result.unionByName(
                self._finished(roots.filter(f"not {FITS_BIGINT_SQL}"), stats)
            )
        return result

    @property
    def _steps_left_open(self) -> int:
        return int(self.summarise)

    def _finished(self, roots: DataFrame, stats: dict[str, Any]) -> DataFrame:
        branches = self._split_until_small(roots, stats)
        width = max(1, stats["width"])
        steps = range(width, self._steps_left_open, -1)
        for start in range(0, len(steps), STEPS_PER_PLAN):
            branches = checkpoint(branches) if start else branches
            branches = self._run_out(
                branches, steps[start : start + STEPS_PER_PLAN], width
            )
        return branches.withMetadata("counts", {MAX_LENGTH: width})

    def _roots(self, problems: DataFrame) -> DataFrame:
        """Create a root branch per potentially feasible problem, with every count at its minimum."""
        amounts = {
            "_target": f"cast(target as {DECIMAL_TYPE})",
            "_tolerance": f"coalesce(cast(tolerance as {DECIMAL_TYPE}), {DECIMAL_SENTINEL})",
            "_highest": f"_target + {self.overshoot}",
            "_unaffordable": "_highest + 1",
            "_band": "least(_highest - _target + _tolerance, _highest)",
        }
        subtract_minimum = f"""if(weight > 0, greatest(room - {self.min_count} * weight, -1),
            raise_error('weights must be positive'))"""
        preceding_weights = "filter(_weights, (other, j) -> other < weight or (other = weight and j < i))"
        return (
            problems.selectExpr(
                "*", *(f"{value} as {name}" for name, value in amounts.items())
            )
            .selectExpr(
                "*",
                _pushdown_barrier_sql(
                    "transform(weights, w -> least(w, _unaffordable))", "_weights"
                ),
            )
            .selectExpr(
                "*",
                "monotonically_increasing_id() as _problem",
                f"array_repeat(cast({self.min_count} as {DECIMAL_TYPE}), size(weights)) as counts",
                f"aggregate(_weights, _highest, (room, weight) -> {subtract_minimum}) as _room",
                f"transform(_weights, (weight, i) -> 1 + size({preceding_weights})) as _steps",
                "element_at(_weights, -1) as _last_weight",
                "1L as _n_ways",
            )
            .filter("_room >= 0")
            .selectExpr(
                "*", "filter(sort_array(_weights), w -> w <= _room) as _open_weights"
            )
            .selectExpr(
                "*",
                f"{self._capacities()} as _capacities",
                _pushdown_barrier_sql(DIVISORS_SQL, "_divisors"),
            )
            .filter(
                "_room % coalesce(try_element_at(_divisors, -1), _unaffordable) <= _band"
            )
            .drop("_weights", "_tolerance")
        )

    def _capacities(self) -> str:
        zero = f"cast(0 as {DECIMAL_TYPE})"
        if self.max_extra is None:
            return f"array({zero})"
        add_max_term = f"(sum, w) -> least(sum + w * {self._most('_room', 'w')}, _room)"
        lower_capacity = (
            f"aggregate(slice(_open_weights, 1, i), {zero}, {add_max_term})"
        )
        return f"transform(_open_weights, (_, i) -> {lower_capacity})"

    def _quotient(self, dividend: str, divisor: str) -> str:
        return quotient_sql(dividend, divisor, self.in_decimals)

    def _most(self, slack: str, weight: str) -> str:
        """Build SQL for the maximum additional count of a weight that fits in the slack."""
        quotient = self._quotient(slack, weight)
        return (
            quotient
            if self.max_extra is None
            else f"least({quotient}, {self.max_extra})"
        )

    def _rooms_after(self, step: int | str, slack: str) -> tuple[str, str]:
        """Build SQL for the minimum slack after a step and the maximum that can reach the band."""
        weight = step_weight_sql(step)
        min_slack = f"({slack} - {self._most(slack, weight)} * {weight})"
        return min_slack, f"least({slack}, _band + get(_capacities, {step} - 1))"

    def _is_large(self, max_size: int) -> str:
        return f"(_size > {max_size} and size(_open_weights) > {self._steps_left_open})"

    def _sized(
        self, branches: DataFrame, max_size: int
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Checkpoint branches with an estimated ``_size`` and collect summary statistics.

        The estimate uses the smaller of the simplex and box volumes that bound a branch's counts.
        """
        radius = f"aggregate({UPPER_WEIGHTS_SQL}, double(_room), (radius, w) -> radius + w / 2D)"
        side_length = f"(1 + {self._most('_room', 'w')})"
        box_volume = (
            f"aggregate({UPPER_WEIGHTS_SQL}, 1D, (volume, w) -> volume * {side_length})"
        )
        step_1_fanout = (
            "1"
            if self.summarise
            else f"(1 + {self._most('_band', step_weight_sql(1))})"
        )
        sized = branches.selectExpr("*", f"{radius} as _radius").selectExpr(
            "*",
            f"least({_simplex_volume_sql('_radius')}, {box_volume}) * {step_1_fanout} as _size",
        )
        return checkpoint_and_aggregate(
            sized.drop("_radius"),
            n_large=F.expr(f"count_if({self._is_large(max_size)})"),
            n_huge=F.expr(f"count_if(not {FITS_BIGINT_SQL})"),
            small_size=F.expr(
                f"zeroifnull(sum(if({self._is_large(max_size)}, 0, _size)))"
            ),
            width=F.expr("zeroifnull(max(size(counts)))"),
        )

    def _split_until_small(self, sized: DataFrame, stats: dict[str, Any]) -> DataFrame:
        """Split large branches repeatedly, returning small ones that cover the same search space."""
        max_size = MAX_SMALL_SIZE
        parts = []
        total_size = 0
        while True:
            parts.append(sized.filter(f"not {self._is_large(max_size)}"))
            total_size += stats["small_size"]
            if not stats["n_large"]:
                break
            children = self._split(sized.filter(self._is_large(max_size)).drop("_size"))
            max_size = min(max_size, MAX_MERGED_SIZE) if self.summarise else max_size
            sized, stats = self._sized(children, max_size)

        small_branches = reduce(DataFrame.unionByName, parts)
        n_cores = get_parallelism(sized.sparkSession)
        n_tasks = max(n_cores, int(total_size / SIZE_PER_TASK))
        return (
            small_branches.repartition(n_tasks)
            if len(parts) > 1 or n_tasks > n_cores
            else small_branches
        )

    def _split(self, branches: DataFrame) -> DataFrame:
        """Expand each branch's highest remaining step, distributing the children over the cluster."""
        step = "size(_open_weights)"
        weight, (min_slack, max_slack) = step_weight_sql(step), self._rooms_after(
            step, "_room"
        )
        if self.summarise:
            branches = _merge_branches(branches, step)
            min_slack = "_least"
        n_strides = F.expr(
            f"if({min_slack} <= {max_slack}, ({max_slack} - {min_slack}) div {weight}, null)"
        )
        slack = f"({min_slack} + _stride * {weight})"
        child_cols = {
            "counts": increment_counts(
                step, self._quotient(f"_room - {slack}", weight)
            ),
            "_room": F.expr(slack),
            "_open_weights": F.expr(f"slice(_open_weights, 1, {step} - 1)"),
        }
        return (
            explode_range(branches, F.lit(0), n_strides, "_stride")
            .filter(_can_reach_band_sql(step, slack))
            .withColumns(child_cols)
            .drop("_stride", "_least")
        )

    def _run_out(self, branches: DataFrame, steps: range, width: int) -> DataFrame:
        """Expand steps as nested loops over scalar columns, building ``counts`` only at the end."""
        passthrough_cols = [
            f"`{name}`" for name in branches.columns if name not in ("_room", "counts")
        ]
        slack, increments = "_room", []
        for step in steps:
            weight, (min_slack, max_slack) = step_weight_sql(step), self._rooms_after(
                step, slack
            )
            if self.in_decimals:
                strides = f"sequence(0, ({max_slack} - {min_slack}) div {weight})"
                slack_values = f"transform({strides}, n -> {min_slack} + n * {weight})"
                slack_values = f"if({min_slack} <= {max_slack}, {slack_values}, null)"
            elif step > 1 and self.max_extra is None:
                slack_values = f"sequence({slack} % {weight}, {slack}, {weight})"
            else:
                slack_values = f"if({min_slack} <= {max_slack}, sequence({min_slack}, {max_slack}, {weight}), null)"
            branches = branches.selectExpr(
                "*", f"explode({slack_values}) as _room{step}"
            )
            increments.append(self._quotient(f"{slack} - _room{step}", weight))
            slack = f"_room{step}"
            branches = (
                branches.filter(_can_reach_band_sql(step, slack))
                if step > 2
                else branches
            )

        def updated_count_sql(count: str, step: str) -> str:
            return f"{count} + coalesce(get(_extras, {steps[0]} - {step}), 0)"

        if width <= STEPS_PER_PLAN:
            # Unrolled because a higher-order function would disable whole-stage codegen here.
            count_exprs = [
                updated_count_sql(f"get(counts, {i})", f"get(_steps, {i})")
                for i in range(width)
            ]
            counts = f"slice(array({', '.join(count_exprs)}), 1, size(counts))"
        else:
            counts = f"zip_with(counts, _steps, (n, step) -> {updated_count_sql('n', 'step')})"
        # Codegen gives each generator its own method, keeping these out of the innermost loop's method.
        with_increments = branches.selectExpr(
            "*", f"explode(array(array({', '.join(increments)}))) as _extras"
        )
        output_cols = [f"{slack} as _room", f"explode(array({counts})) as counts"]
        return with_increments.selectExpr(*passthrough_cols, *output_cols)


def _pushdown_barrier_sql(value: str, name: str) -> str:
    """Wrap a SQL expression in a generator so that it isn't inlined into downstream filters."""
    return f"explode(array({value})) as {name}"


def _can_reach_band_sql(step: int | str, slack: str) -> str:
    """Build SQL that checks whether lower steps may still bring the slack within the band."""
    return f"{slack} % coalesce(get(_divisors, {step} - 2), 1) <= _band"


def _simplex_volume_sql(radius: str) -> str:
    """Build SQL for the volume of the counts above step 1 with a weighted sum up to ``radius``."""
    sides = f"transform({UPPER_WEIGHTS_SQL}, (w, i) -> {radius} / w / (i + 1))"
    return f"aggregate({sides}, 1D, (volume, side) -> volume * side)"


def _merge_branches(branches: DataFrame, step: str) -> DataFrame:
    """Merge overlapping branches so that a step produces each slack value once per problem.

    Branches whose slacks differ by a multiple of the step's weight form a chain and would expand
    to the same slack values. Each therefore expands only down to ``_least``, just above the next
    branch in the chain, which accumulates its ``_n_ways`` and keeps the smaller ``counts``. A step
    then yields at most one branch per possible total.

    With a small weight, one chain holds most of a problem's branches. To avoid skew, chains are
    split into chunks of bounded size, and only the per-chunk aggregates go to a single task.
    """
    weight = step_weight_sql(step)
    in_decimals = uses_decimals(branches)
    max_increment = quotient_sql("_room", weight, in_decimals)
    chunk_size = str(get_min_task_rows(branches.sparkSession))
    chain_cols = {
        "_last_room": F.expr(f"_room % {weight}"),
        "_piece": F.expr(quotient_sql(max_increment, chunk_size, in_decimals)),
        "_n_ways": F.col("_n_ways").cast(DECIMAL_TYPE),
        # Compare counts at the end of the chain, where all its branches have the same slack.
        "counts": increment_counts(step, max_increment),
    }
    chained = branches.withColumns(chain_cols)
    chunk_window = Window.partitionBy(*CHAIN_KEYS, "_piece").orderBy(F.desc("_room"))
    n_ways = F.sum("_n_ways").over(chunk_window) + F.zeroifnull("_ways_above")
    next_slack = F.coalesce(F.lead("_room").over(chunk_window), "_room_below")
    merged_cols = {
        "_n_ways": F.least(n_ways, F.expr(COUNT_OVERFLOW)),
        "counts": F.least(F.min("counts").over(chunk_window), "_counts_above"),
        "_least": F.coalesce(next_slack + F.expr(weight), "_last_room"),
    }
    merged = chained.join(
        _with_chain_context(chained), [*CHAIN_KEYS, "_piece"]
    ).withColumns(merged_cols)
    restored = merged.withColumn("counts", increment_counts(step, f"-{max_increment}"))
    return restored.select(*(f"`{name}`" for name in branches.columns), "_least")


def _with_chain_context(chained: DataFrame) -> DataFrame:
    """Return one row per chunk with aggregates from the other chunks in its chain.

    These are the total ``_n_ways`` and minimum ``counts`` of all higher chunks, and the maximum
    slack of the next lower chunk.
    """
    chain_window = Window.partitionBy(*CHAIN_KEYS).orderBy(F.desc("_piece"))
    preceding_window = chain_window.rowsBetween(Window.unboundedPreceding, -1)
    chunks = chained.groupBy(*CHAIN_KEYS, "_piece").agg(
        F.sum("_n_ways").alias("ways"),
        F.min("counts").alias("least"),
        F.max("_room").alias("top"),
    )
    return chunks.select(
        *CHAIN_KEYS,
        "_piece",
        F.sum("ways").over(preceding_window).alias("_ways_above"),
        F.min("least").over(preceding_window).alias("_counts_above"),
        F.lead("top").over(chain_window).alias("_room_below"),
    )
