"""Jobs that load hourly message files and route finance messages by ticker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.text import format_padded_line, strip_tag_prefix
from tallyframe.plans.messages import parse_finance_messages
from tallyframe.runtime import checkpoint, new_shared_path
from tallyframe.sources.appended import read_committed_lines
from tallyframe.sources.records import MESSAGE_LAYOUT, messages
from tallyframe.sources.revisions import RevisionLog
from tallyframe.sources.sinks import (
    repartition_for_write,
    write_partitioned_lines,
    write_tsv,
)
from tallyframe.sources.tables import read_table
from tallyframe.sources.text import (
    Paths,
    read_partitioned_lines,
    read_lines,
    read_lines_with_file_name,
    read_tsv,
)

ROUTED_FIELDS = (
    "id bigint, user_id string, body string, created_at string, ticker string"
)

# (field name, padded width) for each field in the per-ticker output.
PADDED_FIELDS = (("id", 20), ("user_id", 20), ("body", 140), ("created_at", 0))


def load_messages(spark: SparkSession, files: Paths, root: str, output: str) -> None:
    """Load message files into one typed Parquet table, with file paths relative to ``root``."""
    messages(read_lines_with_file_name(spark, files, root)).drop(
        "raw_line"
    ).write.parquet(output)


def route_messages(spark: SparkSession, files: Paths, output: str) -> None:
    """Write finance messages to a ``combined`` output and to an output partitioned by ticker.

    The files are parsed once for both outputs, and a rerun replaces both atomically.
    """
    finance_df = _parse_finance_messages(read_lines(spark, files))
    with RevisionLog(spark, output).replacing() as revision_dir:
        write_tsv(
            finance_df.withColumn("id", F.col("id").cast("bigint")),
            f"{revision_dir}/combined",
        )
        _write_by_ticker(finance_df, revision_dir)


def read_routed(spark: SparkSession, output: str) -> DataFrame:
    """Read the combined output of :func:`route_messages`."""
    combined_path = f"{RevisionLog(spark, output).current()}/combined"
    return read_tsv(spark, combined_path, ROUTED_FIELDS, keep_empty_text=True)


def read_ticker_lines(
    spark: SparkSession, output: str, ticker: str | None = None
) -> DataFrame:
    """Read the padded lines for all tickers, or for a single ticker.

    When ``ticker`` is given, the other partitions are neither listed nor read.
    """
    by_ticker_path = f"{RevisionLog(spark, output).current()}/by_ticker"
    if ticker is None:
        lines = read_committed_lines(spark, by_ticker_path, "ticker")
    else:
        lines = read_partitioned_lines(spark, by_ticker_path, "ticker", only=ticker)
    return lines.select(
        F.col("ticker").alias("folder"), F.col("raw_line").alias("line")
    )


def ticker_file_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the message table as padded lines partitioned by ticker, and read them back.

    A rerun with the same ``output`` replaces the previous export.
    """
    output = output or new_shared_path(spark, "tickers")
    finance_df = _parse_finance_messages(read_table(spark, data_dir, "message_lines"))
    with RevisionLog(spark, output).replacing() as revision_dir:
        _write_by_ticker(finance_df, revision_dir)
    return read_ticker_lines(spark, output)


def _parse_finance_messages(lines: DataFrame) -> DataFrame:
    """Parse finance messages, keeping the id as a string to preserve leading zeros."""
    finance_df = parse_finance_messages(lines).withColumn(
        "id", F.substring_index("raw_line", "\t", 1)
    )
    return checkpoint(finance_df.select(*MESSAGE_LAYOUT.fields, "ticker"))


def _write_by_ticker(finance_df: DataFrame, revision_dir: str) -> None:
    lines = repartition_for_write(finance_df, "ticker").select(
        strip_tag_prefix("ticker").alias("ticker"), format_padded_line(PADDED_FIELDS)
    )
    write_partitioned_lines(
        lines, f"{revision_dir}/by_ticker", "ticker", many_keys=True
    )
