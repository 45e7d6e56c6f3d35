"""The input tables and their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINES_SCHEMA = "raw_line string"
FILE_LINES_SCHEMA = "file_name string, raw_line string"
QUOTE_FIELDS = (
    "quote_date string, open_price double, high_price double, low_price double, "
    "close_price double, volume bigint"
)
QUOTES_SCHEMA = f"quote_id bigint, symbol string, {QUOTE_FIELDS}"

SCHEMAS = {
    "census_lines": FILE_LINES_SCHEMA,
    "county_lines": LINES_SCHEMA,
    "message_lines": FILE_LINES_SCHEMA,
    "holding_lines": LINES_SCHEMA,
    "employee_lines": LINES_SCHEMA,
    "daily_quotes": QUOTES_SCHEMA,
    "index_quotes": QUOTES_SCHEMA,
    "key_arrivals": "item_key bigint, feed string, seen_at timestamp, batch_no int",
    "invest_requests": (
        "request_id bigint, cash double, max_error double, "
        "stocks array<struct<symbol: string, price: double>>"
    ),
    "risk_cells": "request_id bigint, row_no int, col_no int, covariance double",
    "hashtag_lists": "list_id bigint, hashtags array<string>",
    "dashboards": "dashboard_name string, team string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, so no file is opened for schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
