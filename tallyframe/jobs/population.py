"""Census jobs: typed loads and incrementally updated county totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.grouping import with_group_total
from tallyframe.runtime import checkpoint_and_count
from tallyframe.sources.records import (
    CENSUS_LAYOUT,
    parse_census_records,
    parse_county_entries,
)
from tallyframe.sources.sinks import write_lines
from tallyframe.sources.stored import StoredTotals
from tallyframe.sources.text import Paths, read_lines, read_lines_with_file_name


def load_census(
    spark: SparkSession, census: Paths, output: str, *, strict: bool = False
) -> None:
    """Parse census files into ``<output>/records``.

    Unless ``strict`` is set, malformed lines are written to ``<output>/malformed``.
    """
    lines = read_lines(spark, census)
    parse_census_records(lines, skip_malformed=not strict).write.parquet(
        f"{output}/records"
    )
    if not strict:
        write_lines(CENSUS_LAYOUT.malformed(lines), f"{output}/malformed")


def load_lookup(
    spark: SparkSession, lookup: Paths, *, strict: bool = False
) -> DataFrame:
    """Load the county lookup table, adding the number of entries per FIPS code."""
    entries = parse_county_entries(read_lines(spark, lookup), skip_malformed=not strict)
    entries_with_counts = with_group_total(
        entries, ["fips"], F.count("*").alias("n_entries")
    )
    return entries_with_counts.select("state", "county", "fips", "n_entries")


def stored_totals(store: str) -> StoredTotals:
    """Return the county totals table maintained by :func:`merge_totals`."""
    schema = (
        "fips string, year int, population bigint, n_records bigint, n_files bigint"
    )
    return StoredTotals(f"{store}/totals", schema, ["fips", "year"])


def merge_totals(spark: SparkSession, delivery: Paths, root: str, store: str) -> None:
    """Upsert a batch of complete census files into the stored county totals.

    New county-years are inserted and existing ones incremented, so old files need not be reread.
    Each file is identified by its path relative to ``root`` and is merged only once. The merged
    file names are committed together with the totals, so an interrupted run is safe to retry.
    """
    totals = stored_totals(store)
    revisions = totals.revisions(spark)
    revision = revisions.next_number()
    manifest_paths = [f"{revisions.current()}/merged_files"] if revision else []
    merged_files = spark.read.schema("file_name string").parquet(*manifest_paths)

    new_file_totals, n_new_rows = checkpoint_and_count(
        parse_census_records(
            read_lines_with_file_name(spark, delivery, root), skip_malformed=True
        )
        .groupBy("file_name", *totals.keys)
        .agg(F.sum("population").alias("population"), F.count("*").alias("n_records"))
        .join(merged_files, "file_name", "anti")
    )
    if not n_new_rows:
        return
    batch_totals = new_file_totals.groupBy(*totals.keys).agg(
        F.sum("population").alias("population"),
        F.sum("n_records").alias("n_records"),
        F.count("*").alias("n_files"),
    )
    merged_files = merged_files.union(new_file_totals.select("file_name")).distinct()
    totals.upsert(batch_totals, revision, merged_files=merged_files)
