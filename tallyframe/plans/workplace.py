"""Queries for team dashboards and employee incomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.ranking import top_k_rows
from tallyframe.sources.tables import read_table


def _null_if_empty(col_name: str) -> Column:
    """Convert empty strings to null, since text files can't distinguish empty from missing."""
    return F.nullif(F.col(col_name), F.lit(""))


def compute_team_sizes(dashboards: DataFrame) -> DataFrame:
    """Count dashboards per team, including duplicates."""
    return dashboards.groupBy(_null_if_empty("team").alias("team")).agg(
        F.count("*").alias("size")
    )


def deduplicate_dashboards(dashboards: DataFrame) -> DataFrame:
    """Return distinct (team, dashboard name) pairs as ``owner`` and ``title``."""
    owner = _null_if_empty("team")
    title = _null_if_empty("dashboard_name")
    return dashboards.select(owner.alias("owner"), title.alias("title")).distinct()


def compute_raised_incomes(employees: DataFrame) -> DataFrame:
    """Return incomes of employees aged 21 to 26, raised by 10% plus 100 per year of age over 20."""
    age = F.col("age")
    new_income = F.col("income") * 1.1 + (age - 20) * 100
    return employees.filter(age.between(21, 26)).select(
        "name", new_income.alias("newincome")
    )


def top_teams(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the ``k`` teams with the most dashboards."""
    team_sizes = compute_team_sizes(read_table(spark, data_dir, "dashboards"))
    return top_k_rows(
        team_sizes, [F.desc("size"), F.asc_nulls_last("team")], k, "sort_pos"
    )
