"""Price history queries: daily price movements and returns by symbol.

A symbol can have multiple quotes for one day. The *latest quote* is the row with the highest
``quote_id``, regardless of its prices. Its close is a *valid close* if it is finite and positive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.numbers import (
    cents,
    finite_or_null,
    is_finite,
    is_positive,
    log_return,
)
from tallyframe.functions.numerics import pairwise_return_stats
from tallyframe.operators.grouping import (
    get_latest_records,
    collect_sorted_list,
    aggregate_with_subtotals,
)
from tallyframe.operators.panel import Panel
from tallyframe.operators.series import with_next_value
from tallyframe.sources.records import QUOTE_DATE_FORMAT
from tallyframe.sources.tables import read_table

YEAR = 2013
PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")


def dated(quotes: DataFrame, year_range: tuple[int, int] | None = None) -> DataFrame:
    """Parse ``quote_date`` into ``quote_day``, keeping valid dates in the inclusive year range."""
    return QUOTE_DATE_FORMAT.decode(quotes, "quote_date", "quote_day", year_range)


def with_clean_prices(quotes: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices with null."""
    return quotes.withColumns(
        {name: finite_or_null(F.col(name)) for name in PRICE_COLUMNS}
    )


def standing(dated_quotes: DataFrame) -> DataFrame:
    """Deduplicate to the latest quote per symbol and day.

    The result has at most 100 years of daily rows per symbol.
    """
    return get_latest_records(dated_quotes, ["symbol", "quote_day"], "quote_id")


def get_valid_closes(
    quotes: DataFrame, year_range: tuple[int, int] | None = None
) -> DataFrame:
    """Return the valid close for each symbol and day that has one."""
    closes = standing(dated(quotes, year_range)).select(
        "symbol", "quote_day", "close_price"
    )
    return closes.filter(is_positive(F.col("close_price")))


def get_year_end_prices(
    quotes: DataFrame, year: int, to_cents: Callable[[Column], Column] = cents
) -> DataFrame:
    """Return each symbol's first and last valid close of the year, in cents."""
    return (
        get_valid_closes(quotes, (year, year))
        .groupBy("symbol")
        .agg(
            to_cents(F.min_by("close_price", "quote_day")).alias("first_cents"),
            to_cents(F.max_by("close_price", "quote_day")).alias("last_cents"),
        )
    )


def price_direction() -> Column:
    """Return the sign of close minus open (1, -1 or 0), or null unless both prices are finite."""
    open_price = F.col("open_price")
    close_price = F.col("close_price")
    sign = (
        F.when(close_price > open_price, 1)
        .when(close_price < open_price, -1)
        .otherwise(0)
    )
    return F.when(is_finite(open_price) & is_finite(close_price), sign)


def direction_counts() -> list[Column]:
    """Return aggregates for the ``gained``, ``lost`` and ``unchanged`` quote counts."""
    direction = price_direction()
    signs = {"gained": 1, "lost": -1, "unchanged": 0}
    return [F.count_if(direction == sign).alias(name) for name, sign in signs.items()]


def gain_loss_counts(quotes: DataFrame, year: int) -> DataFrame:
    """Count each symbol's quotes in a year by price direction, without deduplicating by day."""
    valid_quotes = dated(quotes, (year, year)).filter(price_direction().isNotNull())
    return valid_quotes.groupBy("symbol").agg(*direction_counts())


def total_returns(quotes: DataFrame, year: int) -> DataFrame:
    """Sum each symbol's log returns between consecutive quotes in a year.

    The sum telescopes to the log return between the first and last close, so no window is needed.
    """
    # A numeric sort key lets Spark use hash aggregation; a struct would force sort aggregation.
    sort_key = F.expr(f"unix_date(quote_day) * {1 << 64}BD + quote_id")
    total = log_return(
        F.max_by("close_price", sort_key), F.min_by("close_price", sort_key)
    )
    return (
        _filter_priced_quotes(quotes, year)
        .groupBy("symbol")
        .agg((F.count("*") - 1).alias("n_returns"), total.alias("total_return"))
        .filter("n_returns > 0")
    )


def next_close_return() -> Column:
    """Compute the log return from each valid close to the symbol's next valid close.

    Expects input deduplicated to the latest quote per symbol and day.
    """
    close = F.when(is_positive(F.col("close_price")), F.col("close_price"))
    desc_window = Window.partitionBy("symbol").orderBy(F.desc("quote_day"))
    lookahead_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    return log_return(F.last(close, ignorenulls=True).over(lookahead_window), close)


def compute_return_series(quotes: DataFrame, window_size: int = 20) -> DataFrame:
    """Compute each symbol's log returns between consecutive valid closes, with running metrics.

    ``drawdown`` is the later close's relative decline from the running maximum. ``volatility`` is
    the rolling standard deviation of ``window_size`` returns, and is null until the window is full.
    """
    by_day = Window.partitionBy("symbol").orderBy("quote_day")
    expanding, rolling = (
        by_day.rowsBetween(x, 0) for x in (Window.unboundedPreceding, 1 - window_size)
    )
    close = F.col("close_price")
    has_full_window = F.row_number().over(by_day) > window_size
    return (
        get_valid_closes(quotes)
        .withColumn("log_return", log_return(close, F.lag(close).over(by_day)))
        .select(
            "symbol",
            F.lag("quote_day").over(by_day).alias("earlier_day"),
            F.col("quote_day").alias("next_day"),
            "log_return",
            log_return(close, F.first(close).over(expanding)).alias("running_return"),
            (1 - close / F.max(close).over(expanding)).alias("drawdown"),
            F.when(has_full_window, F.stddev_samp("log_return").over(rolling)).alias(
                "volatility"
            ),
        )
        .filter("log_return is not null")
        .withColumnRenamed("earlier_day", "quote_day")
    )


def compute_yearly_scores(latest_quotes: DataFrame) -> DataFrame:
    """Compute day counts by price direction and the total log return per symbol and year."""
    valid_day = F.when(is_positive(F.col("close_price")), F.col("quote_day"))
    total = log_return(
        F.max_by("close_price", valid_day), F.min_by("close_price", valid_day)
    )
    return latest_quotes.groupBy("symbol", F.year("quote_day").alias("year")).agg(
        *direction_counts(), F.when(F.count(valid_day) > 1, total).alias("total_return")
    )


def _filter_priced_quotes(quotes: DataFrame, year: int) -> DataFrame:
    return dated(quotes.filter(is_positive(F.col("close_price"))), (year, year))


def _read_daily_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_quotes")


def daily_log_returns(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Compute log returns between each symbol's consecutive quotes in a year.

    Only quotes with a finite, positive close are used. Each return takes the earlier quote's date.
    """
    quotes = _filter_priced_quotes(_read_daily_quotes(spark, data_dir), year)
    paired = with_next_value(
        quotes, "symbol", ["quote_day", "quote_id"], "close_price", "next_close"
    )
    returns = log_return("next_close", "close_price").alias("log_return")
    return paired.filter("next_close is not null").select(
        "quote_id", "symbol", "quote_day", returns
    )


def symbol_price_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect dates, closes and volumes into chronological arrays per symbol and year."""
    sorted_quotes = collect_sorted_list(
        ["quote_day", "quote_id"], "close_price", "volume"
    )
    return (
        with_clean_prices(dated(_read_daily_quotes(spark, data_dir)))
        .groupBy("symbol", F.year("quote_day").alias("year"))
        .agg(
            F.count("*").alias("n_quotes"),
            sorted_quotes["quote_day"].cast("array<string>").alias("quote_days"),
            sorted_quotes["close_price"].alias("closes"),
            sorted_quotes["volume"].alias("volumes"),
        )
    )


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count symbols by price direction and sum volume per day, with an ``ALL`` total row."""
    valid_quotes = standing(dated(_read_daily_quotes(spark, data_dir))).filter(
        price_direction().isNotNull()
    )
    volume = F.coalesce(F.sum("volume"), F.lit(0)).alias("volume")
    by_period = valid_quotes.withColumnRenamed("quote_day", "period")
    return aggregate_with_subtotals(
        by_period, [], "period", *direction_counts(), volume
    )


def profitable_day_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each symbol's profitable and losing pairs of a buy day and any later sell day."""
    closes = collect_sorted_list(["quote_day"], "close_price")["close_price"].alias(
        "closes"
    )
    return (
        get_valid_closes(_read_daily_quotes(spark, data_dir))
        .groupBy("symbol")
        .agg(F.expr("count(*) * (count(*) - 1) div 2").alias("n_pairs"), closes)
        .filter("n_pairs > 0")
        .withColumn("outcomes", pairwise_return_stats(F.col("closes")))
        .select("symbol", "n_pairs", "outcomes.*")
    )


def steady_gainers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's up-month count and mean non-zero growth from month-end closes."""
    month_end_closes = (
        get_valid_closes(_read_daily_quotes(spark, data_dir))
        .groupBy("symbol", F.trunc("quote_day", "month").alias("month"))
        .agg(F.max_by("close_price", "quote_day").alias("close_price"))
    )
    metrics = Panel(("symbol",), "month", "close_price").steady_growth(month_end_closes)
    return metrics.withColumnsRenamed(
        {"n_periods": "n_months", "up_periods": "up_months"}
    )
