"""Jobs that process the dashboard and employee datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.plans.workplace import (
    deduplicate_dashboards,
    compute_raised_incomes,
    compute_team_sizes,
)
from tallyframe.runtime import new_shared_path
from tallyframe.sources.records import EMPLOYEE_LAYOUT
from tallyframe.sources.sinks import is_tsv_safe, write_tsv
from tallyframe.sources.tables import SCHEMAS, read_table
from tallyframe.sources.text import Paths, read_lines, read_tsv

TEAM_SIZE_FIELDS = "team string, size bigint"
NEW_INCOME_FIELDS = "name string, newincome double"
EXPORT_FIELDS = "owner string, title string"


def count_dashboards(spark: SparkSession, dashboards: Paths, result: str) -> None:
    """Write the dashboard count per team, from tab-separated lines of name and team."""
    write_tsv(
        compute_team_sizes(read_tsv(spark, dashboards, SCHEMAS["dashboards"])), result
    )


def raise_incomes(
    spark: SparkSession, staff: Paths, result: str, *, skip_malformed: bool = False
) -> None:
    """Write the new incomes of young employees, from space-separated lines of name, age and income.

    Names can contain tabs but never spaces, so tabs are encoded as spaces in the output.
    """
    employees = EMPLOYEE_LAYOUT.decode(
        read_lines(spark, staff), skip_malformed=skip_malformed
    )
    write_tsv(
        compute_raised_incomes(employees).withColumn(
            "name", F.translate("name", "\t", " ")
        ),
        result,
    )


def read_incomes(spark: SparkSession, result: str) -> DataFrame:
    """Read the new incomes written by :func:`raise_incomes`."""
    incomes = read_tsv(spark, result, NEW_INCOME_FIELDS)
    return incomes.withColumn("name", F.translate("name", " ", "\t"))


def export_dashboards(dashboards: DataFrame, output: str) -> None:
    """Write the deduplicated dashboards as TSV to ``<output>/dashboards``.

    Rows containing a tab or line break would not round-trip, so they go to ``<output>/rejected``.
    """
    is_exportable = is_tsv_safe(["dashboard_name", "team"])
    write_tsv(
        deduplicate_dashboards(dashboards.filter(is_exportable)), f"{output}/dashboards"
    )
    dashboards.filter(~is_exportable).write.parquet(f"{output}/rejected")


def distinct_dashboard_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the dashboard table's distinct rows as TSV, and read them back."""
    output = output or new_shared_path(spark, "dashboards")
    export_dashboards(read_table(spark, data_dir, "dashboards"), output)
    return read_tsv(spark, f"{output}/dashboards", EXPORT_FIELDS)
