"""Append-only streaming text output, partitioned by key, with exactly-once semantics.

With many keys, small-file overhead dominates. On a local or mounted disk, tasks therefore read and
write the files directly, and each batch commits a Parquet manifest. This avoids directory listings
and excludes files from failed batches. Other file systems, and outputs created by Spark's file
sink, fall back to that sink.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyframe.filesystem import any_path_matches, get_local_path
from tallyframe.runtime import repartition_for_fanout
from tallyframe.sources.revisions import RevisionLog
from tallyframe.sources.sinks import (
    MANIFEST_DIR,
    HIVE_DEFAULT_PARTITION,
    write_batch_with_manifest,
)
from tallyframe.sources.text import read_partitioned_lines, decode_uri_path

BYTES_PER_READ = 1 << 20


def append_partitioned_lines(
    lines: DataFrame, path: str, partition_col: str
) -> DataStreamWriter:
    """Return a writer that appends a (key, text) stream under ``<partition_col>=<value>``."""
    spark = lines.sparkSession
    output_dir = _get_manifest_output_dir(spark, path) or get_local_path(spark, path)
    if output_dir is None or os.path.isdir(f"{output_dir}/_spark_metadata"):
        return (
            lines.writeStream.format("text")
            .option("path", path)
            .partitionBy(partition_col)
        )
    os.makedirs(f"{output_dir}/{MANIFEST_DIR}", exist_ok=True)
    return lines.writeStream.foreachBatch(
        lambda batch_df, batch_id: write_batch_with_manifest(
            batch_df, batch_id, path, partition_col
        )
    )


def read_committed_lines(
    spark: SparkSession, path: str, partition_col: str
) -> DataFrame:
    """Read each committed ``raw_line`` and its key, listing files only if there is no manifest."""
    output_dir = _get_manifest_output_dir(spark, path)
    if output_dir is None:
        return read_partitioned_lines(spark, path, partition_col)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for relative_path, partition_value in zip(
                batch["file"].to_pylist(), batch["value"]
            ):
                with open(f"{output_dir}/{relative_path}", "rb") as file:
                    while lines := (
                        file.read(BYTES_PER_READ) + file.readline()
                    ).splitlines():
                        partition_values = pa.repeat(partition_value, len(lines))
                        yield pa.record_batch(
                            {"line": lines, "value": partition_values}
                        )

    manifest_paths = RevisionLog(spark, f"{path}/{MANIFEST_DIR}").live().values()
    files = repartition_for_fanout(
        spark.read.schema("file string").parquet(*manifest_paths), "file"
    )
    encoded_value = F.nullif(
        F.regexp_extract("file", "=([^=/]*)/", 1), F.lit(HIVE_DEFAULT_PARTITION)
    )
    keyed_files = files.withColumn("value", decode_uri_path(encoded_value))
    lines = keyed_files.mapInArrow(read_files, "line binary, value string")
    return lines.selectExpr("string(line) as raw_line", f"value as `{partition_col}`")


def _get_manifest_output_dir(spark: SparkSession, path: str) -> str | None:
    """Return the local directory of a manifest-based output, or ``None`` for any other output."""
    if not any_path_matches(spark, f"{path}/{MANIFEST_DIR}"):
        return None
    output_dir = get_local_path(spark, path)
    if output_dir is None:
        raise ValueError(
            f"{path} was begun on a local or mounted disk, and must be used from one"
        )
    return output_dir
