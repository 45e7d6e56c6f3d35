"""Monthly walk-forward backtest of the minimum-risk allocation for each budget.

Spark collects the price history of each request's stocks. Months must be processed sequentially,
but requests are independent, so each task simulates all months vectorized over a batch of requests.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyframe.functions.numbers import cents
from tallyframe.functions.numerics import batch_covariances
from tallyframe.functions.whole_shares import solve_min_risk_share_counts
from tallyframe.operators.series import DaySpan, to_daily_arrays
from tallyframe.plans.budgets import look_up_stocks, shares_text
from tallyframe.plans.quotes import YEAR, get_valid_closes
from tallyframe.sources.tables import read_table

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_TRADED_CENTS = 1 << 61
MONTHLY_POSITION_SCHEMA = pa.schema(
    {
        "request_id": pa.int64(),
        "month": pa.date32(),
        "counts": pa.list_(pa.int64()),
        "risk": pa.float64(),
        "spare_cents": pa.int64(),
        "start_value_cents": pa.int64(),
        "end_value_cents": pa.int64(),
    }
)


def walk_forward_allocation(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(YEAR, 1, 1),
    n_months: int = 12,
    lookback_days: int = 91,
) -> DataFrame:
    """Rebalance each request's portfolio at the start of every month and track its value.

    Each rebalance uses only earlier quotes: prices are the latest valid closes, regardless of age,
    and risk is based on the covariance of returns over the last ``lookback_days``. The full
    portfolio value is invested in the minimum-risk allocation. The remainder is carried as
    ``spare_cents``, which can be negative by up to the request's tolerance.

    Returns one row per valid request and month. The action is ``held`` if no allocation exists, a
    stock has no price yet, there are fewer than two returns, or the portfolio value is at least
    2^61 cents. Values that overflow a bigint are null.
    """
    if n_months < 1 or lookback_days < 3:
        raise ValueError(
            "a back-test needs at least one month, and three days to look back on"
        )
    month_numbers = (
        first_month.year * 12 + first_month.month - 1 + n for n in range(n_months + 1)
    )
    month_starts = [date(number // 12, number % 12 + 1, 1) for number in month_numbers]
    span = DaySpan(
        month_starts[0] - timedelta(lookback_days + 1), month_starts[-1] - timedelta(1)
    )
    day_offsets = [(start - span.first).days for start in month_starts]

    def simulate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["n_stocks"].to_numpy()
            for size in np.unique(sizes):
                yield from _simulate_months(
                    batch.filter(sizes == size),
                    month_starts,
                    day_offsets,
                    lookback_days,
                )

    requests = read_table(spark, data_dir, "invest_requests")
    quotes = read_table(spark, data_dir, "daily_quotes")
    histories = _load_price_histories(requests, quotes, span, day_offsets)
    return histories.mapInArrow(
        simulate_partition, from_arrow_schema(MONTHLY_POSITION_SCHEMA)
    ).select(
        "request_id",
        "month",
        F.when(F.col("risk").isNull(), "held").otherwise("reinvested").alias("action"),
        shares_text(),
        *MONTHLY_POSITION_SCHEMA.names[3:],
    )


def _load_price_histories(
    requests: DataFrame, quotes: DataFrame, span: DaySpan, day_offsets: list[int]
) -> DataFrame:
    """Return valid requests with daily ``closes`` and monthly ``prices``, flattened across stocks.

    Quotes before the span are collapsed into its first day. A price of zero means the stock has no
    valid close yet.
    """
    closes = (
        get_valid_closes(quotes)
        .groupBy("symbol", F.greatest("quote_day", F.lit(span.first)).alias("day"))
        .agg(F.max_by("close_price", "quote_day").alias("close_price"))
    )

    def get_latest_price(n_days: Column) -> Column:
        close = F.try_element_at(
            F.array_compact(F.slice("calendar", 1, n_days)), F.lit(-1)
        )
        return cents(F.zeroifnull(close))

    def flatten_history(field: str, default: Column) -> Column:
        return F.flatten(
            F.transform("history", lambda stock: F.coalesce(stock[field], default))
        )

    prices = F.transform(F.lit(day_offsets), get_latest_price).alias("prices")
    by_symbol = to_daily_arrays(closes, "symbol", "day", "close_price", span)
    by_symbol = by_symbol.withColumn("history", F.struct("calendar", prices))
    history_size = span.n_days + len(day_offsets)
    return look_up_stocks(
        requests, by_symbol, "history", history_size, keep_unlisted=True
    ).select(
        "request_id",
        F.size("stocks").alias("n_stocks"),
        cents(F.col("cash")).alias("cash"),
        cents(F.col("max_error")).alias("error"),
        flatten_history("calendar", F.array_repeat(F.lit(None), span.n_days)).alias(
            "closes"
        ),
        flatten_history("prices", F.array_repeat(F.lit(0), len(day_offsets))).alias(
            "prices"
        ),
    )


def _simulate_months(
    requests: pa.RecordBatch,
    month_starts: list[date],
    day_offsets: list[int],
    lookback_days: int,
) -> Iterator[pa.RecordBatch]:
    """Yield one batch of positions per month. All requests must have the same number of stocks."""
    shape = len(requests), requests["n_stocks"][0].as_py()
    closes = (
        requests["closes"].flatten().to_numpy(zero_copy_only=False).reshape(*shape, -1)
    )
    prices = _from_bigints(requests["prices"].flatten()).reshape(*shape, -1)
    spare_cash = _from_bigints(requests["cash"])
    tolerances = _from_bigints(requests["error"])
    counts = np.zeros(shape, np.int64)
    for month, (month_start, offset) in enumerate(zip(month_starts[:-1], day_offsets)):
        start_prices = prices[..., month]
        end_prices = prices[..., month + 1]
        start_values = spare_cash + (counts * start_prices).sum(axis=1)
        n_returns, covariances = batch_covariances(
            closes[..., offset - lookback_days : offset]
        )
        can_trade = (n_returns >= 2) & (start_prices > 0).all(axis=1)
        tradable_rows = np.flatnonzero(
            can_trade & (start_values >= 0) & (start_values < MAX_TRADED_CENTS)
        )

        cash = start_values[tradable_rows]
        # Any price above twice the cash is unaffordable, so clipping it doesn't change the result.
        solver_args = (
            np.minimum(start_prices[tradable_rows], 2 * cash[:, None] + 1),
            cash,
        )
        solver_args += (np.minimum(tolerances[tradable_rows], cash),)
        is_solved, best_counts = solve_min_risk_share_counts(
            covariances[tradable_rows], *(x.astype(np.int64) for x in solver_args)
        )
        rebalanced_rows = tradable_rows[is_solved]
        counts[rebalanced_rows] = best_counts[is_solved]
        spare_cash = start_values - (counts * start_prices).sum(axis=1)

        is_held = ~np.isin(np.arange(len(counts)), rebalanced_rows)
        columns = [
            requests["request_id"],
            pa.repeat(month_start, len(counts)),
            pa.ListArray.from_arrays(
                np.arange(len(counts) + 1) * shape[1], counts.flatten()
            ),
            pa.array(np.vecdot(counts, np.matvec(covariances, counts)), mask=is_held),
            *map(
                _to_bigints,
                (
                    spare_cash,
                    start_values,
                    spare_cash + (counts * end_prices).sum(axis=1),
                ),
            ),
        ]
        yield pa.record_batch(columns, schema=MONTHLY_POSITION_SCHEMA)


def _from_bigints(bigints: pa.Array) -> np.ndarray:
    """Convert bigints to arbitrary-precision Python ints to avoid overflow.

    Nulls represent amounts too large for a bigint and are replaced with a sentinel that stays out
    of bigint range in any sum.
    """
    amounts = bigints.fill_null(0).to_numpy().astype(object)
    amounts[bigints.is_null().to_numpy(zero_copy_only=False)] = 1 << 65
    return amounts


def _to_bigints(amounts: np.ndarray) -> pa.Array:
    return pa.array(np.where(amounts < 1 << 63, amounts, None), pa.int64())
