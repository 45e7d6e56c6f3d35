"""Generate ranges, combinations and permutations per row, without joins."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.runtime import repartition_for_fanout

RANGE_CHUNK_SIZE = 4096
ROWS_PER_PIECE = 50_000


def explode_range(df: DataFrame, first: Column, last: Column, name: str) -> DataFrame:
    """Return one row per integer from ``first`` to ``last`` inclusive, or none if ``first > last``.

    Ranges are chunked and repartitioned before being exploded, so a large range is neither
    materialized as a single array nor processed by a single task.
    """
    chunks_df = (
        df.withColumns({"_first": first.cast("bigint"), "_last": last.cast("bigint")})
        .filter("_first <= _last")
        .selectExpr(
            "*", f"explode(sequence(_first, _last, {RANGE_CHUNK_SIZE})) as _start"
        )
    )
    sequence_sql = f"sequence(_start, least(_last, _start + {RANGE_CHUNK_SIZE - 1}))"
    return repartition_for_fanout(chunks_df).select(
        *df.columns, F.expr(f"explode({sequence_sql}) as `{name}`")
    )


def build_sequence_df(spark: SparkSession, n: int, items: str = "items") -> DataFrame:
    """Return a single row with the array 1 to ``n``, as input for the combinatorial operators."""
    numbers = F.slice(F.sequence(F.lit(1), F.lit(max(n, 1))), 1, max(n, 0))
    return spark.range(1, numPartitions=1).select(numbers.alias(items))


def combinations(lists: DataFrame, items: str, k: int) -> DataFrame:
    """Return all ``k``-combinations of each row's array as columns ``k1``, ``k2`` and so on.

    Items are selected by ascending position, so duplicates and nulls are treated like any other
    value. All other columns are preserved.
    """

    def build_candidates_sql(selected: list[str]) -> str:
        prev_position = selected[-1] if selected else "0"
        return f"sequence({prev_position} + 1, size(_items) - {k - len(selected) - 1})"

    return _select_positions(lists, items, k, build_candidates_sql, min_items=k)


def permutations(lists: DataFrame, items: str, k: int) -> DataFrame:
    """Return all ``k``-permutations of each row's array, by position; see :func:`combinations`."""

    def build_candidates_sql(_: list[str]) -> str:
        return "sequence(1, size(_items))"

    return _select_positions(
        lists, items, k, build_candidates_sql, min_items=k, skip_chosen=True
    )


def subsets(lists: DataFrame, items: str, k: int) -> DataFrame:
    """Return the :func:`combinations` of sizes 1 to ``k``, padding shorter ones with nulls."""

    def build_candidates_sql(selected: list[str]) -> str:
        if not selected:
            return "sequence(1, size(_items))"
        pad_position = "size(_items) + 1"
        return f"sequence(least({selected[-1]} + 1, {pad_position}), {pad_position})"

    return _select_positions(lists, items, k, build_candidates_sql, min_items=1)


def _select_positions(
    lists: DataFrame,
    items: str,
    k: int,
    build_candidates_sql: Callable[[list[str]], str],
    *,
    min_items: int,
    skip_chosen: bool = False,
) -> DataFrame:
    """Select ``k`` array positions in turn, expanding only branches that produce a result.

    Uses one shuffle. Short arrays are shuffled as a single row. For long arrays, enough leading
    positions are exploded before the shuffle to split the output into moderately sized chunks.
    """
    if k < 1:
        raise ValueError(f"at least one item must be chosen, not {k}")
    passthrough_cols = [name for name in lists.columns if name != items]
    position_cols = [f"_position{i}" for i in range(1, k + 1)]

    def add_position(df: DataFrame, level: int, generator_sql: str) -> DataFrame:
        *selected, position_col = position_cols[: level + 1]
        df = df.withColumn(position_col, F.expr(generator_sql))
        if skip_chosen and selected:
            df = df.filter(f"({position_col} in ({', '.join(selected)})) is not true")
        return df

    df = lists.withColumnRenamed(items, "_items").filter(f"size(_items) >= {min_items}")
    for level in range(k - 1):
        is_long = f"size(_items) > {int(ROWS_PER_PIECE ** (1 / (k - level))) + level}"
        candidates_sql = build_candidates_sql(position_cols[:level])
        df = add_position(
            df, level, f"explode_outer(if({is_long}, {candidates_sql}, null))"
        )
    df = repartition_for_fanout(df)
    for level, position_col in enumerate(position_cols):
        candidates_sql = build_candidates_sql(position_cols[:level])
        if level < k - 1:
            candidates_sql = (
                f"if({position_col} is null, {candidates_sql}, array({position_col}))"
            )
        df = add_position(df, level, f"explode({candidates_sql})")
    item_cols = [
        F.expr(f"get(_items, {col} - 1) as k{n}")
        for n, col in enumerate(position_cols, 1)
    ]
    return df.select(*passthrough_cols, *item_cols)
