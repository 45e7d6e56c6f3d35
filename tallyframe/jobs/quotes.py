"""Jobs that process tab-separated quote files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.plans.quotes import (
    YEAR,
    dated,
    gain_loss_counts,
    compute_return_series,
    total_returns,
    with_clean_prices,
)
from tallyframe.sources.numbered import read_numbered_rows
from tallyframe.sources.records import QUOTE_DATE_FORMAT, read_quotes
from tallyframe.sources.sinks import write_tsv
from tallyframe.sources.text import Paths

GAIN_LOSS_FIELDS = "symbol string, gained bigint, lost bigint, unchanged bigint"
TOTAL_RETURN_FIELDS = "symbol string, n_returns bigint, total_return double"
RETURN_SERIES_FIELDS = (
    "symbol string, quote_day date, next_day date, log_return double, running_return double, "
    "drawdown double, volatility double"
)


def count_gains_and_losses(
    spark: SparkSession,
    quotes: Paths,
    result: str,
    year: int = YEAR,
    *,
    file_per_symbol: bool = False,
) -> None:
    """Write each symbol's counts of gain, loss and unchanged days for the given year."""
    quotes_df = read_quotes(spark, quotes, file_per_symbol=file_per_symbol, year=year)
    write_tsv(gain_loss_counts(quotes_df, year), result)


def sum_log_returns(
    spark: SparkSession,
    quotes: Paths,
    result: str,
    year: int = YEAR,
    *,
    file_per_symbol: bool = False,
) -> None:
    """Write the count and sum of each symbol's daily log returns for the given year."""
    quotes_df = read_quotes(spark, quotes, file_per_symbol=file_per_symbol, year=year)
    write_tsv(total_returns(quotes_df, year), result)


def export_returns(
    spark: SparkSession, quotes: Paths, result: str, *, file_per_symbol: bool = False
) -> None:
    """Write every symbol's daily returns with their running total, drawdown and volatility."""
    write_tsv(
        compute_return_series(
            read_quotes(spark, quotes, file_per_symbol=file_per_symbol)
        ),
        result,
    )


def load_history(
    spark: SparkSession, quotes: Paths, output: str, *, file_per_symbol: bool = False
) -> None:
    """Write quotes to ``<output>/history`` in date order, and undated quotes to ``undated``.

    Sorting enables Parquet file skipping for queries that filter on a date range.
    """
    quotes_df = read_quotes(spark, quotes, file_per_symbol=file_per_symbol)
    sorted_df = with_clean_prices(dated(quotes_df)).orderBy(
        "quote_day", "quote_id", "symbol"
    )
    sorted_df.write.parquet(f"{output}/history")
    QUOTE_DATE_FORMAT.unreadable(quotes_df, "quote_date").write.parquet(
        f"{output}/undated"
    )


def read_history(spark: SparkSession, output: str) -> DataFrame:
    """Read the quotes written by :func:`load_history`, with the row position as ``sort_pos``."""
    return read_numbered_rows(spark, f"{output}/history", "sort_pos")
