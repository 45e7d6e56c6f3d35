"""Readers for plain text and TSV files.

TSV files here have no header, quoting or trimming. They are read as lines and then split,
because Spark's CSV reader skips lines whose fields are all empty or blank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tallyframe.filesystem import any_path_matches, get_path_depth
from tallyframe.functions.arrays import prevent_inlining
from tallyframe.sources.tables import FILE_LINES_SCHEMA, LINES_SCHEMA

Paths = str | Sequence[str]


def _to_path_list(paths: Paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def decode_uri_path(uri_path: Column) -> Column:
    """Decode a percent-encoded path reported by Spark, treating ``+`` as a literal, not a space."""
    return F.url_decode(F.replace(uri_path, F.lit("+"), F.lit("%2B")))


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read files, directories or glob patterns into one ``raw_line`` row per line."""
    return spark.read.schema(LINES_SCHEMA).text(
        _to_path_list(paths), recursiveFileLookup=True
    )


def read_lines_with_file_name(
    spark: SparkSession, paths: Paths, root: str
) -> DataFrame:
    """Read lines with a ``file_name`` column holding the source path relative to ``root``.

    Files that are too large for one writer may instead be stored as ``file_name=<name>`` partition
    directories of part files, which is how Spark writes them.
    """
    if any_path_matches(spark, f"{root}/file_name=*"):
        lines_df = (
            spark.read.schema(FILE_LINES_SCHEMA)
            .option("basePath", root)
            .text(_to_path_list(paths))
        )
        return lines_df.select(
            F.coalesce("file_name", F.lit("")).alias("file_name"), "raw_line"
        )
    root_prefix_pattern = (
        rf"^[^/]*(?://[^/]*)?(?:/[^/]+){{{get_path_depth(spark, root)}}}/"
    )
    file_name = decode_uri_path(
        F.regexp_replace("_metadata.file_path", root_prefix_pattern, "")
    )
    return read_lines(spark, paths).select(file_name.alias("file_name"), "raw_line")


def read_partitioned_lines(
    spark: SparkSession, path: str, key: str, only: str | None = None
) -> DataFrame:
    """Read lines and their key from ``<key>=<value>`` partitions. ``only`` selects one value."""
    if not any_path_matches(spark, f"{path}/{key}={only or '*'}"):
        empty_df = spark.read.schema(LINES_SCHEMA).text(path).limit(0)
        return empty_df.withColumn(key, F.lit(None).cast("string"))
    reader = spark.read.schema(f"{LINES_SCHEMA}, {key} string").option("basePath", path)
    return reader.text(path if only is None else f"{path}/{key}={only}")


def parse_tsv(
    lines_df: DataFrame, schema: str, *, keep_empty_text: bool = False
) -> DataFrame:
    """Parse ``raw_line`` into the schema's columns. Missing, empty or malformed fields are null."""
    columns = [f"`{name}`" for name in lines_df.columns if name != "raw_line"]
    for index, field in enumerate(StructType.fromDDL(schema)):
        field_expr = f"get(_fields, {index})"
        if not (keep_empty_text and field.dataType == StringType()):
            field_expr = f"nullif({field_expr}, '')"
        columns.append(
            f"try_cast({field_expr} as {field.dataType.simpleString()}) as `{field.name}`"
        )
    split_df = lines_df.withColumn(
        "_fields", prevent_inlining(F.split("raw_line", "\t"))
    )
    return split_df.selectExpr(*columns)


def read_tsv(
    spark: SparkSession, paths: Paths, schema: str, *, keep_empty_text: bool = False
) -> DataFrame:
    """Read TSV files with the given schema, producing one row per line."""
    return parse_tsv(read_lines(spark, paths), schema, keep_empty_text=keep_empty_text)
