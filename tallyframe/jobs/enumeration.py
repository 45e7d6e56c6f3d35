"""Jobs that enumerate combinations, permutations and Pythagorean triples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyframe.functions.arrays import array_literal
from tallyframe.operators.combinatorics import (
    combinations,
    build_sequence_df,
    permutations,
)
from tallyframe.operators.triples import find_pythagorean_triples
from tallyframe.sources.sinks import write_tsv


def list_combinations(
    spark: SparkSession,
    k: int,
    result: str,
    items: Sequence[str] = (),
    n: int | None = None,
) -> None:
    """Write all ``k``-combinations of ``items``, or of the integers 1 to ``n``, as TSV."""
    write_tsv(combinations(_build_items_df(spark, items, n), "items", k), result)


def list_permutations(
    spark: SparkSession,
    k: int,
    result: str,
    items: Sequence[str] = (),
    n: int | None = None,
) -> None:
    """Write all ``k``-permutations of ``items``, or of the integers 1 to ``n``, as TSV."""
    write_tsv(permutations(_build_items_df(spark, items, n), "items", k), result)


def list_triples(spark: SparkSession, result: str, n: int = 100) -> None:
    """Write all Pythagorean triples of the integers 1 to ``n`` as TSV."""
    write_tsv(find_pythagorean_triples(spark.range(1, n + 1), "id"), result)


def _build_items_df(
    spark: SparkSession, items: Sequence[str], n: int | None
) -> DataFrame:
    if bool(items) == (n is not None):
        raise ValueError("give either the items or their number")
    if n is not None:
        return build_sequence_df(spark, n)
    return spark.range(1, numPartitions=1).select(
        array_literal(items, "string").alias("items")
    )
