"""Record layouts and parsers for the raw text inputs."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.sources.days import DayFormat
from tallyframe.sources.layouts import (
    INTEGER,
    NUMBER,
    SERIAL_NUMBER,
    PADDED_NUMBER,
    TEXT,
    DelimitedLayout,
    FixedWidthLayout,
    SpaceSeparatedLayout,
    FixedWidthField,
)
from tallyframe.sources.tables import QUOTE_FIELDS, QUOTES_SCHEMA
from tallyframe.sources.text import Paths, read_lines, parse_tsv, decode_uri_path

# Positions 12 and 13 of a census line identify the reporting office, which is unused here.
CENSUS_LAYOUT = FixedWidthLayout(
    [
        FixedWidthField("year", 1, 4, digits=True),
        FixedWidthField("state", 5, 2),
        FixedWidthField("fips", 7, 5),
        FixedWidthField("race_code", 14, 1, digits=True),
        FixedWidthField("origin_code", 15, 1, digits=True),
        FixedWidthField("sex_code", 16, 1, digits=True),
        FixedWidthField("age_code", 17, 2, digits=True),
        FixedWidthField("population", 19, 8, digits=True),
    ]
)
COUNTY_LAYOUT = DelimitedLayout(
    {"state": TEXT, "county": TEXT, "state_code": TEXT, "county_code": TEXT},
    separator=",",
)
MESSAGE_LAYOUT = DelimitedLayout(
    {"id": SERIAL_NUMBER, "user_id": TEXT, "body": TEXT, "created_at": TEXT}
)
EMPLOYEE_LAYOUT = SpaceSeparatedLayout({"name": TEXT, "age": INTEGER, "income": NUMBER})
QUOTE_DATE_FORMAT = DayFormat(("d-MMM-yy", "dd-MMM-yy"))


def vector_layout(width: int) -> DelimitedLayout:
    """Build a layout of exactly ``width`` tab-separated numbers, named ``k1``, ``k2``, etc."""
    fields = {f"k{position}": PADDED_NUMBER for position in range(1, width + 1)}
    return DelimitedLayout(fields, allow_extra_fields=False)


def filter_census_lines(lines: DataFrame, *years: int) -> DataFrame:
    """Filter census lines by their year prefix, which allows Parquet predicate pushdown."""
    return lines.filter(
        reduce(or_, (F.col("raw_line").startswith(f"{y:04d}") for y in years))
    )


def parse_census_records(
    lines: DataFrame, *, skip_malformed: bool = False
) -> DataFrame:
    """Parse lines into typed census records, preserving other columns such as the file name."""
    return CENSUS_LAYOUT.decode(lines, skip_malformed=skip_malformed).select(
        *(col_name for col_name in lines.columns if col_name != "raw_line"),
        "year",
        "state",
        "fips",
        (F.col("race_code") == 1).alias("is_white"),
        (F.col("race_code") == 2).alias("is_black"),
        (F.col("origin_code") == 1).alias("is_hispanic"),
        (F.col("sex_code") == 1).alias("is_male"),
        (5 * (F.col("age_code") - 1)).alias("age"),
        "population",
    )


def parse_county_entries(
    lines: DataFrame, *, skip_malformed: bool = False
) -> DataFrame:
    """Parse the county lookup table. ``fips`` remains a string to preserve leading zeros."""
    entries = COUNTY_LAYOUT.decode(lines, skip_malformed=skip_malformed)
    return entries.select(
        "state", "county", F.concat("state_code", "county_code").alias("fips")
    )


def messages(lines: DataFrame) -> DataFrame:
    """Parse message lines. Malformed lines are expected in these feeds and are skipped."""
    return MESSAGE_LAYOUT.decode(lines, skip_malformed=True)


def read_quotes(
    spark: SparkSession,
    paths: Paths,
    *,
    file_per_symbol: bool = False,
    year: int | None = None,
) -> DataFrame:
    """Read tab-separated quote files whose lines start with a load sequence number and a symbol.

    With ``file_per_symbol``, lines start with the date, as in a raw price download. The symbol is
    the file name without its extension, and every row gets ``quote_id`` 0, so each file should
    have at most one row per date. If ``year`` is set, lines that can't match it are filtered out
    before parsing.
    """
    lines = read_lines(spark, paths)
    if year is not None:
        lines = lines.filter(F.col("raw_line").contains(f"-{year % 100:02d}"))
    if not file_per_symbol:
        return parse_tsv(lines, QUOTES_SCHEMA, keep_empty_text=True)
    symbol = F.regexp_replace(
        decode_uri_path(F.col("_metadata.file_name")), r"\.[^.]*\z", ""
    )
    with_symbol = lines.select(
        F.expr("0L as quote_id"), symbol.alias("symbol"), "raw_line"
    )
    return parse_tsv(with_symbol, QUOTE_FIELDS, keep_empty_text=True)
