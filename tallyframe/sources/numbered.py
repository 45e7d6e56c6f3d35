"""Readers that add row numbers to sorted outputs without re-sorting them.

Rows are numbered within each file or file split, then offset by the preceding ones' row counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tallyframe.runtime import broadcast_if_small
from tallyframe.sources.text import read_partitioned_lines


def read_numbered_rows(spark: SparkSession, path: str, output_col: str) -> DataFrame:
    """Read a Parquet table and add a 1-based row number across its files, in write order."""
    table = spark.read.parquet(path)
    df = table.selectExpr(
        "*", "_metadata.file_name as _file", "_metadata.row_index as _index"
    )
    offsets = _compute_row_offsets(
        df, ["_file"], Window.orderBy(*_part_file_sort_keys("_file"))
    )
    with_offsets = df.join(
        broadcast_if_small(offsets, len(table.inputFiles())), "_file"
    )
    return with_offsets.select(
        *table.columns, (F.col("_offset") + F.col("_index") + 1).alias(output_col)
    )


def read_numbered_lines(
    spark: SparkSession, path: str, partition_col: str
) -> DataFrame:
    """Read partitioned text and add a ``line_no`` per partition directory, in write order."""
    split_cols = [partition_col, "file_path", "file_block_start"]
    lines = read_partitioned_lines(spark, path, partition_col).select(
        partition_col, "raw_line", "_metadata.file_path", "_metadata.file_block_start"
    )
    window = Window.partitionBy(partition_col).orderBy(
        *_part_file_sort_keys("file_path"), "file_block_start"
    )
    offsets = _compute_row_offsets(lines, split_cols, window)
    split_row_number = F.row_number().over(
        Window.partitionBy(split_cols).orderBy("read_order")
    )
    return (
        lines.withColumn("read_order", F.monotonically_increasing_id())
        .join(offsets, split_cols)
        .select(
            partition_col,
            (F.col("_offset") + split_row_number).alias("line_no"),
            "raw_line",
        )
    )


def _part_file_sort_keys(file_col: str) -> list[Column]:
    """Build numeric sort keys from the task ID and file counter, which can exceed their padding."""
    patterns = r"part-(\d+)[^/]*$", r"[-.]c(\d+)(\.[a-z][a-z0-9]*)*$"
    sort_keys = [
        F.regexp_extract(file_col, pattern, 1).try_cast("bigint")
        for pattern in patterns
    ]
    return [*sort_keys, F.col(file_col)]


def _compute_row_offsets(
    df: DataFrame, group_cols: list[str], window: WindowSpec
) -> DataFrame:
    """Return one row per file or split, with the number of preceding rows as ``_offset``."""
    counts = df.groupBy(group_cols).count()
    return counts.select(
        *group_cols, (F.sum("count").over(window) - F.col("count")).alias("_offset")
    )
