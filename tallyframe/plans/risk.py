"""Portfolio risk: risk matrix validation and estimation, and risk-based allocation selection.

The risk of a share count vector ``w`` under a matrix ``C`` is the quadratic form ``w^T C w``.
Matrices are used as provided, even if they are asymmetric or indefinite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.arrays import (
    array_sum,
    reshape_to_rows,
    dot_product,
    prevent_inlining,
    transpose,
    with_quadratic_form,
)
from tallyframe.functions.numbers import cents, is_finite
from tallyframe.functions.numerics import (
    min_variance_mix,
    return_covariance,
    smallest_eigenvalue,
)
from tallyframe.operators.frontier import pareto_frontier
from tallyframe.operators.grouping import get_latest_records
from tallyframe.operators.ranking import top_k_rows, with_rank
from tallyframe.operators.series import DaySpan, to_daily_arrays
from tallyframe.plans.budgets import (
    allocations,
    to_weighted_sum_problems,
    cost_cents,
    is_valid_request,
    look_up_stocks,
    shares_text,
)
from tallyframe.plans.quotes import YEAR, get_valid_closes, get_year_end_prices
from tallyframe.runtime import checkpoint, repartition_for_fanout
from tallyframe.sources.tables import read_table

RISK_DECIMALS = 6


def with_risk_matrices(requests: DataFrame, cells: DataFrame) -> DataFrame:
    """Return valid requests with ``n_stocks``, ``n_missing``, ``n_stray`` and a flat ``matrix``.

    The matrix is null unless every stock pair has a finite value and no cell is out of bounds.
    Cells are deduplicated before the shuffle and collected only within the bounds of the largest
    request's matrix, so duplicate and out-of-bounds cells cannot inflate a group.
    """
    valid_requests = requests.filter(is_valid_request()).withColumn(
        "n_stocks", F.size("stocks.price")
    )
    in_max_bounds = "least(row_no, col_no) >= 1 and greatest(row_no, col_no) <= widest"
    collect_expr = f"collect_list(struct(row_no, col_no, covariance)) filter (where {in_max_bounds})"
    cells_by_request = (
        cells.groupBy("request_id", "row_no", "col_no")
        .agg(F.max("covariance").alias("covariance"))
        .withColumn("widest", valid_requests.agg(F.max("n_stocks")).scalar())
        .groupBy("request_id")
        .agg(
            F.count("*").alias("n_cells"),
            F.expr(f"sort_array({collect_expr}) as cells"),
        )
    )
    in_bounds_values = F.expr(
        "filter(cells, c -> greatest(c.row_no, c.col_no) <= n_stocks).covariance"
    )
    n_finite = F.zeroifnull(F.array_size(F.filter("inside", is_finite)))
    return (
        repartition_for_fanout(valid_requests, "request_id")
        .join(cells_by_request, "request_id", "left")
        .withColumn("inside", prevent_inlining(in_bounds_values))
        .withColumn("n_missing", F.expr("bigint(n_stocks) * n_stocks") - n_finite)
        .withColumn("n_stray", F.expr("zeroifnull(n_cells - array_size(inside))"))
        .withColumn(
            "matrix",
            prevent_inlining(F.expr("if(n_missing + n_stray = 0, inside, null)")),
        )
        .drop("n_cells", "cells", "inside")
    )


def build_risk_problems(
    requests: DataFrame, cells: DataFrame, *extra_cols: str
) -> DataFrame:
    """Build weighted-sum problems from valid requests with a complete matrix, reshaped to rows."""
    complete = with_risk_matrices(requests, cells).filter("matrix is not null")
    return to_weighted_sum_problems(
        complete, reshape_to_rows("matrix", "n_stocks").alias("matrix"), *extra_cols
    )


def score_allocations(
    problems: DataFrame, decimals: int | None = RISK_DECIMALS
) -> DataFrame:
    """Enumerate all allocations and compute their ``risk`` map-side, before any shuffle."""
    scored = with_quadratic_form(allocations(problems), "counts", "matrix", "risk")
    return (
        scored
        if decimals is None
        else scored.withColumn("risk", F.round("risk", decimals))
    )


def select_lowest_risk(scored: DataFrame, *extra_cols: str) -> DataFrame:
    """Select each request's lowest-risk allocation, breaking ties by ascending ``counts``."""
    candidates = scored.withColumn("best", F.struct("risk", "counts", "total"))
    by_request = candidates.groupBy("request_id", *extra_cols)
    lowest_risk = by_request.agg(
        F.min("best").alias("best"), F.count("*").alias("n_allocations")
    )
    return lowest_risk.select("request_id", *extra_cols, "best.*", "n_allocations")


def compute_offers(requests: DataFrame, cells: DataFrame, n_offers: int) -> DataFrame:
    """Return each request's ``n_offers`` lowest-risk allocations under its adviser's matrix."""
    scored = score_allocations(build_risk_problems(requests, cells))
    offers = top_k_rows(
        scored, ["risk", "counts"], n_offers, "offer_no", within=["request_id"]
    )
    return offers.select("request_id", "offer_no", shares_text(), "risk")


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "invest_requests"), read_table(
        spark, data_dir, "risk_cells"
    )


def lowest_risk_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest-risk allocation for each valid request with a complete risk matrix."""
    problems = build_risk_problems(*_inputs(spark, data_dir))
    return select_lowest_risk(score_allocations(problems)).select(
        "request_id", shares_text(), cost_cents(), "risk", "n_allocations"
    )


def ranked_allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all allocations by ascending risk for each request with a complete risk matrix."""
    scored = score_allocations(build_risk_problems(*_inputs(spark, data_dir)))
    formatted = scored.select("request_id", shares_text(), "risk")
    return with_rank(
        checkpoint(formatted), ["risk"], "risk_rank", within=["request_id"]
    )


def with_historical_risk(
    requests: DataFrame, quotes: DataFrame, year: int
) -> DataFrame:
    """Return valid requests with a covariance estimate (``fit``) from the year's returns.

    Requests whose stocks have fewer than two returns on common days are dropped. Covariance is
    estimated once per distinct symbol list, so daily price arrays are looked up once per list and
    only the small matrix is joined back to each request.
    """
    span = DaySpan.of_year(year)
    closes = get_valid_closes(quotes, (year, year))
    price_arrays = to_daily_arrays(closes, "symbol", "quote_day", "close_price", span)
    valid_requests = requests.filter(is_valid_request()).withColumn(
        "symbols", F.col("stocks.symbol")
    )
    deduped_requests = get_latest_records(valid_requests, ["symbols"], "request_id")
    fit = return_covariance(F.flatten("calendar"), F.size("symbols"))
    estimates = (
        look_up_stocks(deduped_requests, price_arrays, "calendar", span.n_days)
        .select("symbols", prevent_inlining(fit).alias("fit"))
        .filter("fit.n_returns >= 2")
    )
    return valid_requests.join(estimates, "symbols").drop("symbols")


def history_risk_allocation(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Return each request's lowest-risk allocation, using return covariance over common days."""
    requests = read_table(spark, data_dir, "invest_requests")
    estimates = with_historical_risk(
        requests, read_table(spark, data_dir, "daily_quotes"), year
    )
    matrix = reshape_to_rows("fit.covariance", F.size("stocks")).alias("matrix")
    scored = score_allocations(
        to_weighted_sum_problems(estimates, "fit.n_returns", matrix), decimals=None
    )
    return select_lowest_risk(scored, "n_returns").select(
        "request_id", "n_returns", shares_text(), "risk"
    )


def allocation_frontier(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Return each request's Pareto-optimal allocations by risk and gain over the year."""
    requests, cells = _inputs(spark, data_dir)
    prices = get_year_end_prices(read_table(spark, data_dir, "daily_quotes"), year)
    gains = prices.withColumn("gains", F.col("last_cents") - F.col("first_cents"))
    problems = build_risk_problems(
        look_up_stocks(requests, gains, "gains"), cells, "gains"
    )
    scored = score_allocations(problems).select(
        "request_id",
        shares_text(),
        "risk",
        dot_product("counts", "gains", "bigint").alias("gain_cents"),
    )
    return pareto_frontier(scored, ["request_id"], cost="risk", benefit="gain_cents")


def allocation_value_at_risk(
    spark: SparkSession, data_dir: str, year: int = YEAR, one_day_in: int = 20
) -> DataFrame:
    """Compute historical VaR and expected shortfall for each request's lowest-risk allocation.

    Losses are measured between successive days in ``year`` on which all held stocks have a valid
    close. The tail is the largest ``1 / one_day_in`` of the losses: ``var_cents`` is its minimum
    and ``shortfall_cents`` its mean. ``worst_day`` is the earliest day with the largest loss. All
    three are null if there are no loss observations.
    """
    requests, cells = _inputs(spark, data_dir)
    lowest_risk = select_lowest_risk(
        score_allocations(build_risk_problems(requests, cells))
    )
    closes = get_valid_closes(read_table(spark, data_dir, "daily_quotes"), (year, year))
    prices = closes.withColumn("cents", cents(F.col("close_price")))
    span = DaySpan.of_year(year)
    price_arrays = to_daily_arrays(prices, "symbol", "quote_day", "cents", span)
    positions = requests.join(lowest_risk.select("request_id", "counts"), "request_id")

    add_position_value = """(values, stock) -> zip_with(values, stock.calendar,
        (value, price) -> try_add(value, try_multiply(try_cast(stock.counts as bigint), price)))"""
    column_exprs = {
        "owned": "filter(arrays_zip(counts, calendar), stock -> stock.counts > 0)",
        "zeros": "transform(get(owned, 0).calendar, price -> price - price)",
        "values": f"aggregate(owned, zeros, {add_position_value})",
        "days": f"filter(sequence(0, {span.n_days - 1}), day -> values[day] is not null)",
        "worst": """sort_array(transform(slice(days, 2, size(days)),
            (day, i) -> struct(values[day] - values[days[i]] as gain, day as day)))""",
        "tail": f"slice(worst.gain, 1, int(ceil(size(worst) / {one_day_in})))",
    }
    simulation = look_up_stocks(
        positions, price_arrays, "calendar", span.n_days, keep_unlisted=True
    )
    for name, expr in column_exprs.items():
        simulation = simulation.withColumn(name, prevent_inlining(F.expr(expr)))
    return simulation.select(
        "request_id",
        shares_text(),
        F.size("worst").alias("n_losses"),
        (-F.array_max("tail")).alias("var_cents"),
        F.try_divide(0 - array_sum("tail"), F.size("tail")).alias("shortfall_cents"),
        F.date_add(F.lit(span.first), F.get("worst", 0)["day"]).alias("worst_day"),
    )


def risk_matrix_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each request's matrix for missing or out-of-bounds cells, symmetry and definiteness."""
    return with_risk_matrices(*_inputs(spark, data_dir)).select(
        "request_id",
        "n_stocks",
        "n_missing",
        "n_stray",
        (F.col("matrix") == transpose("matrix", "n_stocks")).alias("is_symmetric"),
        smallest_eigenvalue(F.col("matrix")).alias("min_eigenvalue"),
    )


def min_variance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute long-only, fractional minimum-variance weights for each request.

    The weights are locally optimal: shifting weight between stocks does not reduce the risk.
    """
    stocks = F.arrays_zip(
        F.sequence(F.lit(1), "n_stocks").alias("stock_no"),
        F.col("stocks.symbol").alias("symbol"),
        "weight",
        "marginal_risk",
    )
    return (
        with_risk_matrices(*_inputs(spark, data_dir))
        .filter("matrix is not null")
        .withColumn("mix", min_variance_mix(F.col("matrix")))
        .select("*", "mix.*")
        .select(
            "request_id",
            stocks.alias("stocks"),
            dot_product("weight", "marginal_risk").alias("risk"),
        )
        .select("request_id", F.inline("stocks"), "risk")
    )
