"""Writers for TSV files and for text files partitioned by key.

A writer fails if its output directory exists. Outputs that a rerun should overwrite are written as
revisions; see :mod:`tallyframe.sources.revisions`.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.filesystem import get_local_path, write_note
from tallyframe.functions.arrays import prevent_inlining
from tallyframe.operators.grouping import find_hot_keys
from tallyframe.operators.ranking import ROW_BITS
from tallyframe.runtime import (
    broadcast_if_small,
    get_parallelism,
    deterministic_salt,
    repartition_for_fanout,
)
from tallyframe.sources.revisions import RevisionLog

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Characters that Spark's readers expect to be escaped in partition directory names.
PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

MANIFEST_DIR = "_batches"
FILE_NAMES_PER_BATCH = 10_000


def is_tsv_safe(columns: Sequence[str]) -> Column:
    """Check that no value contains a tab or line break, which unquoted TSV can't represent."""
    delimiter_checks = [
        rf"contains(`{name}`, '\{letter}')" for name in columns for letter in "trn"
    ]
    return F.expr(f"({' or '.join(['false', *delimiter_checks])}) is not true")


def to_tsv_line(df: DataFrame, columns: Sequence[str]) -> Column:
    """Format columns as a TSV line, with nulls as empty fields. Fails on tabs or line breaks."""
    line = F.concat_ws(
        "\t", *(F.expr(f"coalesce(string(`{name}`), '')") for name in columns)
    )
    string_cols = [
        name for name, dtype in df.dtypes if name in columns and dtype == "string"
    ]
    error_message = F.concat(F.lit("a value holds a tab or a line break: "), line)
    return F.when(is_tsv_safe(string_cols), line).otherwise(
        F.raise_error(error_message)
    )


def write_lines(lines_df: DataFrame, path: str) -> None:
    """Write a single-column DataFrame as text. Files sorted by name preserve the row order."""
    # Readers strip a file's leading BOM, so a first line that starts with one needs a second.
    is_first_row = f"monotonically_increasing_id() % {1 << ROW_BITS} = 0"
    needs_extra_bom = f"{is_first_row} and startswith(line, '{BYTE_ORDER_MARK}')"
    projected_df = lines_df.select(prevent_inlining(lines_df[0]).alias("line"))
    escaped_df = projected_df.selectExpr(
        f"if({needs_extra_bom}, '{BYTE_ORDER_MARK}' || line, line)"
    )
    escaped_df.write.option("maxRecordsPerFile", 0).text(path)


def write_tsv(df: DataFrame, path: str) -> None:
    """Write a DataFrame as TSV with no header, quoting or trimming."""
    write_lines(df.select(to_tsv_line(df, df.columns)), path)


def write_partitioned_lines(
    lines_df: DataFrame, path: str, key: str, *, many_keys: bool = False
) -> None:
    """Write a key and a text column to ``<key>=<value>`` directories without repartitioning.

    With ``many_keys``, writes to a local or mounted disk use :func:`write_batch_with_manifest`.
    """
    local_dir = get_local_path(lines_df.sparkSession, path) if many_keys else None
    if local_dir is None:
        lines_df.write.partitionBy(key).text(path)
        return
    os.makedirs(local_dir)
    write_batch_with_manifest(lines_df, 0, path, key)
    write_note(lines_df.sparkSession, f"{path}/_SUCCESS")


def write_batch_with_manifest(
    lines_df: DataFrame, batch_id: int, path: str, key: str
) -> None:
    """Write a batch to a local or mounted disk and commit its file manifest, at most once."""
    spark = lines_df.sparkSession
    manifest_log = RevisionLog(spark, f"{path}/{MANIFEST_DIR}")
    if batch_id >= manifest_log.next_number():
        files_df = plan_partitioned_write(lines_df, get_local_path(spark, path), key)
        with manifest_log.writing(batch_id, since=batch_id) as manifest_path:
            files_df.hint("rebalance").write.parquet(manifest_path)


def plan_partitioned_write(lines_df: DataFrame, output_dir: str, key: str) -> DataFrame:
    """Return a DataFrame that writes the lines, partitioned by key, when it is evaluated.

    Its ``file`` column holds the path of each written file relative to ``output_dir``.

    On a local or mounted disk, Hadoop without its native library spawns a ``chmod`` process for
    each directory, file and checksum file, which costs far more than writing a small file. Here the
    tasks write plain files directly. Files are published atomically and a retry overwrites the
    earlier attempt's file, so each attempt must get the same rows, as when partitioned by key.
    """
    run_id = uuid.uuid4()

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
        for batch in batches:
            value_runs = pc.run_end_encode(batch["value"])
            lines_by_value = pa.ListArray.from_arrays(
                [0, *value_runs.run_ends.to_pylist()], batch["line"]
            )
            chunks = pc.binary_join(lines_by_value, pa.scalar(b"", batch["line"].type))
            yield from zip(value_runs.values.to_pylist(), chunks.to_pylist())

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, files = TaskContext.get(), []
        file_name = f"part-{task.partitionId():05d}-{run_id}.c000.txt"
        for value, group in groupby(iter_chunks(batches), itemgetter(0)):
            escaped_value = PARTITION_ESCAPE_PATTERN.sub(
                lambda match: f"%{ord(match[0]):02X}", value
            )
            partition_dir = f"{key}={escaped_value}"
            temp_path = (
                f"{output_dir}/{partition_dir}/.{file_name}.{task.taskAttemptId()}"
            )
            os.makedirs(f"{output_dir}/{partition_dir}", exist_ok=True)
            with open(temp_path, "xb") as file:
                file.writelines(chunk for _, chunk in group)
            os.replace(temp_path, f"{output_dir}/{partition_dir}/{file_name}")
            files.append(f"{partition_dir}/{file_name}")
            if len(files) == FILE_NAMES_PER_BATCH:
                yield pa.record_batch({"file": files})
                files = []
        if files:
            yield pa.record_batch({"file": files})

    renamed_df = lines_df.toDF(
        *("value" if name == key else "line" for name in lines_df.columns)
    )
    encoded_df = renamed_df.select(
        F.expr(
            f"coalesce(nullif(string(value), ''), '{HIVE_DEFAULT_PARTITION}') as value"
        ),
        F.concat_ws("", "line", F.lit("\n")).cast("binary").alias("line"),
    )
    return encoded_df.sortWithinPartitions("value").mapInArrow(
        write_partition, "file string"
    )


def repartition_for_write(df: DataFrame, key: str) -> DataFrame:
    """Repartition by key for writing, salting hot keys to spread them across several tasks.

    A regular key gets one file, and a hot key one per salt bucket. The input is read twice, so
    checkpoint it if it is expensive to compute.
    """
    hot_keys_df = broadcast_if_small(
        find_hot_keys(df, key), 2 * get_parallelism(df.sparkSession)
    )
    joined_df = df.join(hot_keys_df.toDF(key, "_n_parts"), key, "left")
    salted_df = joined_df.select(
        *df.columns, F.pmod(deterministic_salt(df), "_n_parts").alias("_part")
    )
    return repartition_for_fanout(salted_df, key, "_part").drop("_part")
