"""Queries that compare symbols with the market indexes and with each other.

See :mod:`tallyframe.plans.quotes` for the definitions of standing quotes and valid closes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.numbers import is_positive, log_return
from tallyframe.operators.combinatorics import subsets
from tallyframe.operators.grouping import collect_sorted_list
from tallyframe.operators.joins import band_join
from tallyframe.operators.peers import find_correlated_peers
from tallyframe.operators.ranking import top_k_rows
from tallyframe.operators.regression import fit_linear_regressions
from tallyframe.operators.series import DaySpan, to_daily_arrays
from tallyframe.plans.quotes import (
    YEAR,
    dated,
    price_direction,
    get_valid_closes,
    next_close_return,
    standing,
    get_year_end_prices,
)
from tallyframe.runtime import (
    broadcast_if_small,
    checkpoint,
    checkpoint_and_count,
    repartition_for_fanout,
)
from tallyframe.sources.tables import read_table

INDEX_YEARS = (2008, 2013)


def _read_daily_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_quotes")


def _load_daily_return_arrays(
    spark: SparkSession, data_dir: str, year: int
) -> DataFrame:
    closes = get_valid_closes(_read_daily_quotes(spark, data_dir), (year, year))
    returns = closes.withColumn("log_return", next_close_return())
    return to_daily_arrays(
        returns, "symbol", "quote_day", "log_return", DaySpan.of_year(year)
    )


def index_comovement(
    spark: SparkSession, data_dir: str, years: tuple[int, int] = INDEX_YEARS
) -> DataFrame:
    """Count the days each symbol gained or lost with each index, and rank indexes by the total."""

    def load_directions(table: str, prefix: str) -> DataFrame:
        quotes = standing(dated(read_table(spark, data_dir, table), years))
        symbol = F.col("symbol").alias(f"{prefix}symbol")
        direction = price_direction().alias(f"{prefix}move")
        return quotes.select(symbol, "quote_day", direction).dropna()

    same_direction_days = F.col("both_gained") + F.col("both_lost")
    return (
        load_directions("daily_quotes", "")
        .join(load_directions("index_quotes", "index_"), "quote_day")
        .groupBy("symbol", "index_symbol")
        .agg(
            F.count("*").alias("shared_days"),
            F.expr("count_if(move = 1 and index_move = 1)").alias("both_gained"),
            F.expr("count_if(move = -1 and index_move = -1)").alias("both_lost"),
        )
        .withColumn(
            "closeness_rank",
            F.rank().over(
                Window.partitionBy("symbol").orderBy(same_direction_days.desc())
            ),
        )
    )


def index_beta_fit(
    spark: SparkSession,
    data_dir: str,
    years: tuple[int, int] = INDEX_YEARS,
    min_days: int = 30,
) -> DataFrame:
    """Fit a multiple linear regression of each symbol's intraday returns on those of all indexes.

    Each least-squares fit uses at most one observation per calendar day.
    """

    def load_intraday_returns(table: str) -> DataFrame:
        quotes = standing(dated(read_table(spark, data_dir, table), years))
        valid_quotes = quotes.filter(
            is_positive(F.col("open_price")) & is_positive(F.col("close_price"))
        )
        intraday_return = log_return("close_price", "open_price").alias("move")
        return valid_quotes.select("symbol", "quote_day", intraday_return)

    index_returns = checkpoint(load_intraday_returns("index_quotes"))
    n_indexes = index_returns.select("symbol").distinct().count()
    complete_days = (
        index_returns.groupBy("quote_day")
        .agg(collect_sorted_list(["symbol"], "move").alias("indexes"))
        .filter(F.size("indexes") == n_indexes)
    )
    index_returns_by_day = complete_days.select(
        "quote_day", F.col("indexes.move").alias("index_moves")
    )
    max_days = 366 * (years[1] - years[0] + 1)
    observations = load_intraday_returns("daily_quotes").join(
        broadcast_if_small(index_returns_by_day, max_days, n_indexes + 1), "quote_day"
    )
    predictors = [F.col("index_moves")[index_no] for index_no in range(n_indexes)]
    fits = (
        fit_linear_regressions(observations, ["symbol"], F.col("move"), predictors)
        .filter(F.col("n_rows") >= min_days)
        .select("*", F.posexplode("slopes").alias("index_no", "beta"))
    )
    index_symbols = complete_days.agg(F.min("indexes.symbol")).scalar()
    return fits.select(
        "symbol",
        F.get(index_symbols, "index_no").alias("index_symbol"),
        F.col("n_rows").alias("n_days"),
        "beta",
        F.col("intercept").alias("alpha"),
        "r_squared",
    )


def price_band_partners(
    spark: SparkSession,
    data_dir: str,
    year: int = YEAR,
    budget_cents: int = 10_000,
    tolerance_cents: int = 100,
) -> DataFrame:
    """Return each symbol's partner count and best partner.

    Two symbols are partners if their prices sum to the budget within the tolerance. To avoid a
    self-join on symbols, the band join runs on distinct price levels, whose number is bounded by
    the budget. Two candidate symbols per level are enough to find the best partner.
    """
    max_price_cents = budget_cents + tolerance_cents
    year_end_prices = get_year_end_prices(_read_daily_quotes(spark, data_dir), year)
    prices = checkpoint(
        year_end_prices.select("symbol", F.col("last_cents").alias("price_cents"))
    )
    affordable = prices.filter(F.col("price_cents") <= max_price_cents)
    price_levels = affordable.groupBy("price_cents").count()
    candidates = (
        top_k_rows(affordable, ["symbol"], 2, "place", within=["price_cents"])
        .join(price_levels, "price_cents")
        .selectExpr(
            "price_cents as offer_cents",
            "symbol",
            "if(place = 1, count, 0) as n_symbols",
        )
    )
    target_price = budget_cents - F.col("price_cents")
    candidate_price = F.col("offer_cents")
    nearest_first = collect_sorted_list(
        [F.abs(candidate_price - target_price).alias("miss"), "symbol"], candidate_price
    )
    matches = (
        band_join(
            price_levels, candidates, target_price, candidate_price, tolerance_cents
        )
        .groupBy("price_cents")
        .agg(
            F.sum("n_symbols").alias("n_matches"),
            F.slice(nearest_first, 1, 2).alias("best"),
        )
    )
    is_self_match = F.abs(target_price - F.col("price_cents")) <= tolerance_cents
    partner = F.expr("get(best, if(best[0].symbol = symbol, 1, 0))")
    return prices.join(
        broadcast_if_small(matches, max_price_cents + 1), "price_cents", "left"
    ).select(
        "symbol",
        "price_cents",
        F.coalesce(F.col("n_matches") - is_self_match.cast("int"), F.lit(0)).alias(
            "n_partners"
        ),
        partner["symbol"].alias("best_partner"),
        (F.col("price_cents") + partner["offer_cents"]).alias("pair_cents"),
    )


def return_covariances(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Compute the covariance of daily returns for each pair of symbols that share a request."""
    return_arrays, n_symbols = checkpoint_and_count(
        _load_daily_return_arrays(spark, data_dir, year)
    )
    return_arrays = broadcast_if_small(
        return_arrays, n_symbols, DaySpan.of_year(year).n_days
    )

    symbols = F.sort_array(F.array_distinct(F.array_compact("stocks.symbol"))).alias(
        "symbols"
    )
    request_symbols = read_table(spark, data_dir, "invest_requests").select(symbols)
    pair_cols = ["symbol_a", "symbol_b"]
    pairs = (
        subsets(request_symbols, "symbols", 2)
        .select("k1", F.coalesce("k2", "k1"))
        .toDF(*pair_cols)
        .distinct()
    )
    return (
        repartition_for_fanout(pairs)
        .join(return_arrays.toDF("symbol_a", "a"), "symbol_a", "left")
        .join(return_arrays.toDF("symbol_b", "b"), "symbol_b", "left")
        .select(*pair_cols, "b", F.posexplode_outer("a").alias("day", "return_a"))
        .withColumn("return_b", F.get("b", "day"))
        # Always keep the first day so pairs with no overlapping days still appear in the result.
        .filter(
            "zeroifnull(day) = 0 or (return_a is not null and return_b is not null)"
        )
        .groupBy(*pair_cols)
        .agg(
            F.regr_count("return_a", "return_b").alias("n_days"),
            F.covar_samp("return_a", "return_b").alias("covariance"),
        )
    )


def symbol_peer_search(
    spark: SparkSession,
    data_dir: str,
    year: int = YEAR,
    n_peers: int = 5,
    min_days: int = 30,
) -> DataFrame:
    """Find each symbol's most and least correlated peers across the market, by daily returns."""
    return find_correlated_peers(
        _load_daily_return_arrays(spark, data_dir, year), "symbol", n_peers, min_days
    )
