"""Queries that allocate a budget to whole shares.

All amounts are computed in integer cents. An *allocation* assigns a share count to each stock in a
request so that the total cost is within the allowed error of the cash, and neither the last stock's
cost nor the combined cost of the others exceeds the cash. Costs that overflow a bigint are null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.arrays import join_with_commas
from tallyframe.functions.numbers import exact_cents
from tallyframe.operators import weighted_sums
from tallyframe.operators.combinatorics import explode_range
from tallyframe.operators.grouping import collect_sorted_list
from tallyframe.plans.quotes import YEAR, get_year_end_prices
from tallyframe.runtime import (
    broadcast_if_small,
    checkpoint_and_count,
    repartition_for_fanout,
)
from tallyframe.sources.tables import read_table

MIN_PRICE = 0.01


def is_valid_request() -> Column:
    """Check that a request has valid amounts and at least one stock, each with a valid price."""
    # Null prices sort first, and Spark treats NaN as greater than infinity.
    lowest_price = "get(sort_array(stocks.price), 0)"
    are_finite = "greatest(cash, max_error, array_max(stocks.price)) < double('inf')"
    is_valid = f"cash >= 0 and max_error >= 0 and {lowest_price} >= {MIN_PRICE}D and {are_finite}"
    return F.expr(f"({is_valid}) is true")


def to_weighted_sum_problems(
    requests: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Convert valid requests to weighted-sum problems in cents, passing through ``extra_cols``."""
    return requests.filter(is_valid_request()).select(
        "request_id",
        F.transform("stocks.price", exact_cents).alias("weights"),
        exact_cents(F.col("cash")).alias("target"),
        exact_cents(F.col("max_error")).alias("tolerance"),
        *extra_cols,
    )


def allocations(problems: DataFrame, min_count: int = 0) -> DataFrame:
    """Return one row per problem and allocation, with its share ``counts`` and ``total`` cost."""
    return weighted_sums.find_solutions(
        problems, min_count=min_count, cap_partial_sums=True
    )


def look_up_stocks(
    requests: DataFrame,
    by_symbol: DataFrame,
    value_col: str,
    numbers_per_value: int = 1,
    *,
    keep_unlisted: bool = False,
) -> DataFrame:
    """Join valid requests to ``by_symbol``, collecting ``value_col`` into an array in stock order.

    Requests with an unmatched symbol are dropped unless ``keep_unlisted`` is set, in which case the
    missing values are null. If the lookup table is small enough to broadcast, its values are never
    shuffled.
    """
    lookup, n_symbols = checkpoint_and_count(by_symbol.select("symbol", value_col))
    lookup = broadcast_if_small(lookup, n_symbols, numbers_per_value + 1)
    request_on_first_row = F.when(F.col("index") == 0, F.struct(*requests.columns))
    return (
        repartition_for_fanout(requests.filter(is_valid_request()), "request_id")
        .select("*", F.posexplode("stocks.symbol").alias("index", "symbol"))
        .select("request_id", "index", "symbol", request_on_first_row.alias("request"))
        .join(lookup, "symbol", "left" if keep_unlisted else "inner")
        .groupBy("request_id")
        .agg(
            F.first("request", ignorenulls=True).alias("request"),
            collect_sorted_list(["index"], value_col)[value_col].alias(value_col),
        )
        .select("request.*", value_col)
        .filter(F.size(value_col) == F.size("stocks"))
    )


def shares_text() -> Column:
    """Format an allocation's ``counts`` as the comma-separated string column ``shares``."""
    return join_with_commas(F.col("counts")).alias("shares")


def cost_cents() -> Column:
    """Cast an allocation's ``total`` to the bigint column ``cost_cents``, or null on overflow."""
    return F.col("total").try_cast("bigint").alias("cost_cents")


def _format_allocations(solutions: DataFrame, *extra_cols: str) -> DataFrame:
    return solutions.select("request_id", shares_text(), cost_cents(), *extra_cols)


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invest_requests")


def share_cost_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every affordable share count and its cost for each stock in each budget."""
    stocks = to_weighted_sum_problems(_read_requests(spark, data_dir)).select(
        "request_id", "target", F.posexplode("weights").alias("index", "price")
    )
    share_limits = stocks.filter("target is not null").selectExpr(
        "request_id",
        "index + 1 as stock_no",
        "try_cast(price as bigint) as price",
        "zeroifnull(target div price) as most",
    )
    cost_expr = "if(n_shares = 0, 0, try_multiply(n_shares, price)) as cost_cents"
    share_counts = explode_range(share_limits, F.lit(0), F.col("most"), "n_shares")
    return share_counts.selectExpr("request_id", "stock_no", "n_shares", cost_expr)


def weighted_sum_solutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all purchases within a budget's tolerance, flagging those that aren't allocations."""
    solutions = weighted_sums.find_solutions(
        to_weighted_sum_problems(_read_requests(spark, data_dir))
    )
    return _format_allocations(solutions, "beyond_cap")


def positive_allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allocations that buy at least one share of every stock."""
    return _format_allocations(
        allocations(
            to_weighted_sum_problems(_read_requests(spark, data_dir)), min_count=1
        )
    )


def subset_sum_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-empty stock subsets where one share of each matches the budget within tolerance."""
    solutions = weighted_sums.find_solutions(
        to_weighted_sum_problems(_read_requests(spark, data_dir)), max_count=1
    )
    stock_nos = F.array_remove(
        F.transform("counts", lambda count, index: count * (index + 1)), 0
    )
    return solutions.filter("total > 0").select(
        "request_id",
        join_with_commas(stock_nos).alias("stock_nos"),
        F.size(stock_nos).alias("n_stocks"),
        cost_cents(),
    )


def fullest_allocation(
    spark: SparkSession, data_dir: str, max_spare_cents: int = 1000
) -> DataFrame:
    """Return the highest-cost purchase that fits within each budget.

    The result columns are null if every purchase leaves more than ``max_spare_cents`` unspent.
    """
    budgets = to_weighted_sum_problems(_read_requests(spark, data_dir))
    problems = budgets.withColumn("tolerance", F.lit(max_spare_cents))
    best_fits = weighted_sums.find_best_fit_solutions(problems, "request_id")
    with_best_fit = budgets.join(best_fits, "request_id", "left")
    spare_cents = F.col("shortfall").cast("bigint").alias("spare_cents")
    return with_best_fit.select("request_id", shares_text(), spare_cents)


def allocation_way_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the purchases within tolerance that cost under, exactly and over each budget's cash."""
    requests = _read_requests(spark, data_dir)
    counts = weighted_sums.count_solutions(
        to_weighted_sum_problems(requests), "request_id"
    )
    zero_if_valid = F.when(F.col("is_valid"), 0)
    return (
        requests.select("request_id", is_valid_request().alias("is_valid"))
        .join(counts, "request_id", "left")
        .withColumns(
            {name: F.coalesce(name, zero_if_valid) for name in counts.columns[1:]}
        )
    )


def market_priced_allocations(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Return each budget's allocations with stocks priced at their last valid close of ``year``."""
    requests = _read_requests(spark, data_dir)
    year_end_prices = get_year_end_prices(
        read_table(spark, data_dir, "daily_quotes"), year, exact_cents
    )
    prices = year_end_prices.withColumnRenamed("last_cents", "prices").filter(
        "prices is distinct from 0"
    )
    problems = to_weighted_sum_problems(
        look_up_stocks(requests, prices, "prices"), "prices"
    )
    return _format_allocations(
        allocations(problems.drop("weights").withColumnRenamed("prices", "weights"))
    )
