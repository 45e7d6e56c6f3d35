"""Jobs that build, save and merge count-min sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.arrays import array_literal
from tallyframe.operators.count_min import Sketches, SketchSpec
from tallyframe.plans.sketches import count_keys
from tallyframe.runtime import new_shared_path
from tallyframe.sources.tables import SCHEMAS, table_path


def store_sketch(
    spark: SparkSession,
    arrivals: str,
    output: str,
    confidence: float = 90,
    error: float = 0.01,
    hash_name: str = "xxhash64",
) -> None:
    """Build a sketch of the keys in a Parquet arrivals table, and save it with its parameters."""
    spec = SketchSpec.sized(confidence, error, hash_name=hash_name)
    arrivals_df = spark.read.schema(SCHEMAS["key_arrivals"]).parquet(arrivals)
    if hash_name == "md5":
        # MD5 costs more than a shuffle, so pre-aggregate to hash each distinct key only once.
        Sketches.build(count_keys(arrivals_df), "item_key", spec, weight="actual").save(
            output
        )
    else:
        Sketches.build(arrivals_df, "item_key", spec).save(output)


def merge_sketches(spark: SparkSession, stored: Sequence[str], output: str) -> None:
    """Merge stored sketches and save the result. Sketches with mismatched parameters are rejected."""
    first, *others = (Sketches.load(spark, path) for path in stored)
    first.plus(*others).save(output)


def estimate_keys(spark: SparkSession, sketch: str, keys: Sequence[int]) -> DataFrame:
    """Estimate the frequency of each given key from a stored sketch."""
    keys_df = spark.range(1).select(
        F.explode(array_literal(keys, "bigint")).alias("item_key")
    )
    return Sketches.load(spark, sketch).estimate(keys_df, "item_key")


def sketch_cells(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save a sketch of all keys, queryable by any system with MD5, and read its cells back."""
    output = output or new_shared_path(spark, "sketch")
    store_sketch(spark, table_path(data_dir, "key_arrivals"), output, hash_name="md5")
    return Sketches.load(spark, output).cells
