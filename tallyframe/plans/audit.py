"""Data quality audit of the raw text inputs, before downstream jobs consume them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.aggregates import sum_where
from tallyframe.sources import records
from tallyframe.sources.layouts import WELL_FORMED_COLUMN, Layout
from tallyframe.sources.tables import read_table

TEXT_INPUTS = {
    "census_lines": records.CENSUS_LAYOUT,
    "county_lines": records.COUNTY_LAYOUT,
    "message_lines": records.MESSAGE_LAYOUT,
    "holding_lines": records.vector_layout(4),
    "employee_lines": records.EMPLOYEE_LAYOUT,
}


def audit_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Return one row with the counts of valid, blank, malformed and duplicate lines in an input.

    Counting duplicates already requires grouping by line, so each distinct line is validated once.
    """
    is_valid = F.col(WELL_FORMED_COLUMN)
    is_blank = F.col("raw_line") == ""
    distinct_lines = layout.inspect(lines.groupBy("raw_line").count())
    return distinct_lines.agg(
        F.sum("count").alias("n_lines"),
        sum_where(is_valid, "count").alias("n_usable"),
        sum_where(is_blank, "count").alias("n_blank"),
        sum_where(~is_valid & ~is_blank, "count").alias("n_malformed"),
        (F.sum("count") - F.count("*")).alias("n_repeats"),
    ).fillna(0)


def raw_input_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line counts for each raw text input, validated against the layouts the jobs use."""
    audits = [
        audit_lines(read_table(spark, data_dir, name), layout).select(
            F.lit(name).alias("input_name"), "*"
        )
        for name, layout in TEXT_INPUTS.items()
    ]
    return reduce(DataFrame.unionByName, audits)
