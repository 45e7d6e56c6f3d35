"""Row numbering, ranking and top-k selection without a single-partition sort of the whole table.

Rows are range-partitioned by the sort keys and numbered within each range. Only one boundary and
one summary row per range are collected, to offset its numbers by the row count of earlier ranges.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallyframe.functions.arrays import array_literal
from tallyframe.runtime import (
    checkpoint_and_aggregate,
    get_min_task_rows,
    get_parallelism,
    deterministic_salt,
)

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
ROW_BITS = 33
SAMPLES_PER_RANGE = 100


def sort_ascending(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort ascending with nulls last, salting the keys so that ties can span several partitions."""
    return _range_partition(df, keys).sortWithinPartitions(*_asc_nulls_last(keys))


def with_row_number(sorted_df: DataFrame, output_col: str) -> DataFrame:
    """Add a 1-based row number to a sorted DataFrame, preserving its order.

    The sorted rows are checkpointed first because range boundaries are sampled, so recomputing the
    sort could partition them differently.
    """
    partition_id = F.shiftright(output_col, ROW_BITS).cast("int")
    with_ids = sorted_df.withColumn(output_col, F.monotonically_increasing_id())
    checkpointed, n_ranges = _checkpoint_ranges(with_ids, partition_id)
    sizes = (
        dict(checkpointed.groupBy(partition_id).count().collect())
        if n_ranges > 1
        else {}
    )
    offsets = accumulate((sizes.get(index, 0) for index in range(n_ranges)), initial=1)
    offset = array_literal(offsets, "bigint")[partition_id]
    return checkpointed.withColumn(
        output_col, offset + F.col(output_col) % (1 << ROW_BITS)
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add the ascending SQL ``RANK`` by ``keys``, globally or ``within`` groups, and sort by it.

    Nulls sort last. The rank within a group is derived from the row's global rank minus the global
    rank of the group's first row, so groups can be of any size.
    """
    if not within:
        return _with_global_ranks(df, {output_col: keys})
    ranked = _with_global_ranks(
        df, {output_col: [*within, *keys], "_group_start": within}
    )
    return ranked.withColumn(
        output_col, F.col(output_col) - F.col("_group_start") + 1
    ).drop("_group_start")


def top_k_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    k: int,
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``k`` rows, globally or ``within`` groups, numbered from 1.

    Spark keeps only ``k`` rows per task and group before the shuffle.
    """
    if not within:
        df = df.orderBy(*order_by).limit(k)
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return df.select(row_number.alias(output_col), "*").filter(F.col(output_col) <= k)


def _checkpoint_ranges(df: DataFrame, range_id: Column | str) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and return it with its number of range partitions."""
    checkpointed, metrics = checkpoint_and_aggregate(
        df, last=F.zeroifnull(F.max(range_id))
    )
    return checkpointed, metrics["last"] + 1


def _asc_nulls_last(keys: Sequence[str]) -> list[Column]:
    return [F.asc_nulls_last(key) for key in keys]


def _range_partition(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition by ascending ``keys``, with a salt to split skewed keys across partitions."""
    salted = df.withColumn("_salt", deterministic_salt(df))
    return salted.repartitionByRange(*_asc_nulls_last(keys), "_salt").drop("_salt")


def _range_partition_with_id(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like :func:`_range_partition`, adding a ``_range`` ID that windows can use without a shuffle.

    Each row is assigned to a range by binary search over sampled boundaries.
    """
    spark, n_rows = df.sparkSession, df.count()
    n_ranges = min(get_parallelism(spark), n_rows // get_min_task_rows(spark) + 1)
    if n_ranges == 1:
        return df.withColumn("_range", F.lit(0)).repartition(1)

    fields = [part for key in keys for part in (F.col(key).isNull(), F.col(key))] + [
        deterministic_salt(df)
    ]
    sort_key = F.struct(*(field.alias(f"field{i}") for i, field in enumerate(fields)))
    keyed = df.withColumn("_key", sort_key)
    sample = keyed.select("_key").sample(
        min(1.0, SAMPLES_PER_RANGE * n_ranges / n_rows), seed=0
    )
    sampled_keys = F.sort_array(F.collect_list("_key"))
    stride = F.ceil(F.size(sampled_keys) / n_ranges)
    split_points = F.filter(
        sampled_keys, lambda _, index: (index > 0) & (index % stride == 0)
    )
    bounds_json = F.lit(sample.agg(F.to_json(split_points)).first()[0])
    bounds = F.sort_array(
        F.from_json(bounds_json, ArrayType(keyed.schema["_key"].dataType))
    )

    def advance_search(range_id: Column, step: Column) -> Column:
        reaches_bound = F.get(bounds, range_id + step - 1) <= F.col("_key")
        return F.when(reaches_bound, range_id + step).otherwise(range_id)

    steps = F.lit([1 << power for power in reversed(range(n_ranges.bit_length()))])
    with_range_id = keyed.withColumn(
        "_range", F.aggregate(steps, F.lit(0), advance_search)
    ).drop("_key")
    return with_range_id.repartitionById(n_ranges, "_range")


def _with_global_ranks(df: DataFrame, orderings: dict[str, Sequence[str]]) -> DataFrame:
    """Add a global rank column per ordering. Each ordering must be a prefix of the longest."""
    partitioned = _range_partition_with_id(df, max(orderings.values(), key=len))
    # Apply the longest ordering last so that the output is sorted by it.
    for name, keys in sorted(orderings.items(), key=lambda item: len(item[1])):
        range_window = Window.partitionBy("_range").orderBy(*_asc_nulls_last(keys))
        partitioned = partitioned.withColumn(
            name, F.rank().over(range_window).cast("bigint")
        )
    ranked, n_ranges = _checkpoint_ranges(partitioned, "_range")
    if n_ranges == 1:
        return ranked.select(*df.columns, *orderings)

    summary_exprs = [
        _summarize_range(name, keys).alias(name) for name, keys in orderings.items()
    ]
    summaries = {
        row["_range"]: row
        for row in ranked.groupBy("_range").agg(*summary_exprs).collect()
    }
    global_ranks = []
    for name in orderings:
        lookups = _compute_range_offsets(
            [summaries[n][name] if n in summaries else None for n in range(n_ranges)]
        )
        first_rank, offset = (
            F.get(array_literal(lookup, "bigint"), "_range") for lookup in lookups
        )
        local_rank = F.col(name)
        global_ranks.append(
            F.when(local_rank == 1, first_rank)
            .otherwise(offset + local_rank)
            .alias(name)
        )
    return ranked.select(*df.columns, *global_ranks)


def _summarize_range(rank_col: str, keys: Sequence[str]) -> Column:
    """Aggregate a range into its row count, first and last keys, and the last key's local rank."""
    key = F.struct(*keys)
    return F.struct(
        F.count("*").alias("n_rows"),
        F.min_by(key, rank_col).alias("first_key"),
        F.max_by(key, rank_col).alias("last_key"),
        F.max(rank_col).alias("last_rank"),
    )


def _compute_range_offsets(
    summaries: Sequence[Row | None],
) -> tuple[list[int], list[int]]:
    """Return, for each range, the global rank of its first key and the number of preceding rows.

    Only the first key of a range can tie with rows in earlier ranges.
    """
    first_ranks, offsets = [], []
    offset, last_key, last_rank = 0, None, 0
    for summary in summaries:
        continues_tie = (
            summary is not None
            and last_key is not None
            and _keys_equal(summary.first_key, last_key)
        )
        first_ranks.append(last_rank if continues_tie else offset + 1)
        offsets.append(offset)
        if summary is not None:
            last_rank = (
                first_ranks[-1]
                if summary.last_rank == 1
                else offset + summary.last_rank
            )
            last_key = summary.last_key
            offset = offset + summary.n_rows
    return first_ranks, offsets


def _keys_equal(left: Row, right: Row) -> bool:
    """Return whether two sort keys are equal, treating NaN as equal to NaN as Spark does."""
    return all(a == b or (a != a and b != b) for a, b in zip(left, right))
