"""Test queries on small synthetic inputs against hand-computed results."""

import math
from datetime import date

import pytest

from tallyframe.jobs.portfolios import portfolio_allocations
from tallyframe.plans import backtest, budgets, hashtags, markets, messages, risk
from tests.support import InputTables, assert_same_rows

LN2 = math.log(2)


@pytest.fixture
def run(spark, tmp_path):
    return (
        lambda query, **rows: InputTables.build(spark, tmp_path, **rows)
        .run(query)
        .collect()
    )


def make_monthly_quotes(month="jun-13", **prices_by_symbol):
    """Build daily quotes starting on the 1st of a month from closes or (open, close) pairs."""
    daily_prices = [
        (s, day, x)
        for s, prices in prices_by_symbol.items()
        for day, x in enumerate(prices, 1)
    ]
    quotes = [
        (s, day, *(x if isinstance(x, tuple) else (1, x))) for s, day, x in daily_prices
    ]
    return [
        (n, s, f"{day}-{month}", open_, None, None, close, 0)
        for n, (s, day, open_, close) in enumerate(quotes)
    ]


def request(request_id, cash, *stocks, error=0):
    return (
        request_id,
        cash,
        error,
        [x if isinstance(x, tuple) else (None, x) for x in stocks],
    )


def test_index_comovement(run):
    up = (1, 2)
    down = (2, 1)
    flat = (1, 1)
    invalid = (math.nan, 1)
    index_quotes = make_monthly_quotes(
        X=[up, down, flat, up], Y=[up, up], Z=[down, down, down], W=[invalid]
    )
    actual = run(
        markets.index_comovement,
        daily_quotes=make_monthly_quotes(A=[up, down, flat, invalid]),
        index_quotes=index_quotes,
    )
    assert sorted(actual) == [
        ("A", "X", 3, 1, 1, 1),
        ("A", "Y", 2, 1, 0, 2),
        ("A", "Z", 3, 0, 1, 2),
    ]


def test_requests_with_same_symbols_use_their_own_prices(run):
    requests = [
        request(1, 10, ("A", 5), ("B", 10)),
        request(2, 10, ("A", 5), ("B", 7)),
        request(3, 10, ("B", 7), ("A", 10)),
        request(4, -1, ("A", 5), ("B", 10)),
        request(5, 10, ("A", 5), ("C", 5)),
        request(6, 10, ("A", 5), (None, 5)),
    ]
    quotes = make_monthly_quotes(A=[1, 2, 1, 2], B=[5, 5, 5, 5], C=[1, 2])
    actual = run(
        risk.history_risk_allocation, invest_requests=requests, daily_quotes=quotes
    )
    variance = 4 / 3 * LN2**2
    expected = [
        (1, 3, "0,1", 0.0),
        (2, 3, "2,0", 4 * variance),
        (3, 3, "0,1", variance),
    ]
    assert_same_rows(actual, expected)


def test_price_band_partners(run):
    quotes = make_monthly_quotes(A=[7, 40], B=[59, -1], C=[61], D=[61.01], E=[50])
    assert sorted(run(markets.price_band_partners, daily_quotes=quotes)) == [
        ("A", 4000, 2, "B", 9900),
        ("B", 5900, 1, "A", 9900),
        ("C", 6100, 1, "A", 10100),
        ("D", 6101, 0, None, None),
        ("E", 5000, 0, None, None),
    ]


def test_return_covariances(run):
    """In units of ln 2, log returns are 1, 2, 0 for A (days 1-3) and 2, -1 for B (days 1, 3)."""
    quotes = make_monthly_quotes(A=[1, 2, 8, 8], B=[1, 0, 4, 2])
    requests = [request(1, None, ("B", 1), ("A", 1), 1), request(2, 1, ("Q", 1))]
    expected = [
        ("A", "A", 3, LN2**2),
        ("A", "B", 2, 1.5 * LN2**2),
        ("B", "B", 2, 4.5 * LN2**2),
    ]
    actual = run(
        markets.return_covariances, daily_quotes=quotes, invest_requests=requests
    )
    assert_same_rows(actual, [*expected, ("Q", "Q", 0, None)])


def test_ticker_audience(run):
    posts = [
        "1\tbo\t$a $B",
        "1\tbo\t$A",
        "2\tbo\t$A",
        "3\tal\t$A",
        "4\tal\t$A",
        "5\t\t$A",
    ]
    lines = [
        ("hour", f"{post}\tsoon") for post in [*posts, "6\t\t$B", "7\tal\tno ticker"]
    ]
    actual = run(messages.ticker_audience, message_lines=lines)
    assert sorted(actual) == [("$A", 5, 2, "al", 2), ("$B", 1, 0, None, 0)]


def test_ticker_buzz_and_returns(run):
    posts = [
        (1, "$A", 1),
        (1, "$A", 1),
        (2, "$a", 1),
        (3, "$A", 2),
        (4, "$A", 3),
        (5, "$Q", 1),
    ]
    lines = [
        ("hour", f"{n}\tal\t{body}\t2014-01-0{day} 23:00:00") for n, body, day in posts
    ]
    quotes = make_monthly_quotes("jan-14", A=[(1, 2), (1, math.nan), (9, 8)])
    expected = [
        ("$A", date(2014, 1, 1), 2, "gained", 2 * LN2),
        ("$A", date(2014, 1, 2), 1, None, None),
        ("$A", date(2014, 1, 3), 1, "lost", None),
        ("$Q", date(2014, 1, 1), 1, None, None),
    ]
    actual = run(
        messages.ticker_buzz_and_returns, message_lines=lines, daily_quotes=quotes
    )
    assert_same_rows(actual, expected)


def test_hashtag_list_profile(run):
    hashtag_lists = [
        (1, None),
        (2, [" a ", None, "A", " ", "ß", "xy"]),
        (3, list("abcdef")),
    ]
    assert sorted(run(hashtags.hashtag_list_profile, hashtag_lists=hashtag_lists)) == [
        (1, 0, [], 0, None, 0),
        (2, 6, ["A", "SS", "XY"], 5, 2, 0),
        (3, 6, list("ABCDEF"), 6, 1, 6),
    ]


def test_results_are_exact_for_mixed_large_infeasible_and_typical_budgets(
    spark, tmp_path
):
    requests = [
        request(1, 2e16, 1e16),
        request(2, 2e16, 5e16),
        request(3, 20000.5, *range(10, 81, 10)),
        request(4, 7, 2, 3),
        request(5, 3e20, 1e20),
        request(6, 7, 1e300, 7),
    ]
    cells = [(1, 1, 1, 0.5), (5, 1, 1, 2.0)]
    tables = InputTables.build(
        spark, tmp_path, invest_requests=requests, risk_cells=cells
    )

    def collect_sorted(query):
        return sorted(tables.run(query).collect())

    expected = [(1, "2", 2 * 10**18), (4, "2,1", 700), (5, "3", None), (6, "0,1", 700)]
    assert collect_sorted(portfolio_allocations) == expected
    assert collect_sorted(budgets.weighted_sum_solutions) == [
        (*row, False) for row in expected
    ]
    assert collect_sorted(budgets.subset_sum_picks) == [(6, "2", 1, 700)]
    assert collect_sorted(risk.lowest_risk_allocation) == [
        (*expected[0], 2.0, 1),
        (*expected[2], 18.0, 1),
    ]
    assert [row.n_exact for row in collect_sorted(budgets.allocation_way_counts)] == [
        1,
        0,
        0,
        1,
        1,
        1,
    ]
    max_spend_rows = [row[1:] for row in collect_sorted(budgets.fullest_allocation)]
    assert max_spend_rows[:3] == [("2", 0), (None, None), ("0,0,0,0,0,0,0,250", 50)]
    assert max_spend_rows[3:] == [("2,1", 0), ("3", 0), ("0,1", 0)]
    share_costs = [
        row for row in collect_sorted(budgets.share_cost_ladder) if row.request_id < 3
    ]
    assert share_costs == [
        (1, 1, 0, 0),
        (1, 1, 1, 10**18),
        (1, 1, 2, 2 * 10**18),
        (2, 1, 0, 0),
    ]


def test_backtest_skips_rebalancing_for_stale_or_unlisted_stocks(run):
    quotes = (
        make_monthly_quotes("dec-12", A=[1, 4, 2])
        + make_monthly_quotes("jan-13", A=[3])
        + make_monthly_quotes("may-09", OLD=[1, 2])
    )
    requests = [
        request(n, 10, (symbol, 1)) for n, symbol in enumerate(["A", "OLD", "Q", None])
    ]
    requests.append(request(4, 1e300, ("A", 1)))
    actual = run(
        backtest.walk_forward_allocation, invest_requests=requests, daily_quotes=quotes
    )
    rows = [(row.action, row.shares, *row[-3:]) for row in sorted(actual)]
    assert rows[:2] == [
        ("reinvested", "5", 0, 1000, 1500),
        ("reinvested", "5", 0, 1500, 1500),
    ]
    assert rows[11] == ("held", "5", 0, 1500, 1500)
    assert rows[12:48] == [("held", "0", 1000, 1000, 1000)] * 36
    assert rows[48:] == [("held", "0", None, None, None)] * 12


def test_value_at_risk_uses_only_held_stocks(run):
    """Two shares of A lose 600 cents on the 3rd and 200 on the 22nd, the worst two of 21 days."""
    quotes = make_monthly_quotes(A=[5, 6, 3, *[4] * 18, 3])
    requests = [request(1, 2, ("A", 1), ("Q", 9)), request(2, 0, ("A", 1))]
    cells = [(1, row, column, 1.0) for row in (1, 2) for column in (1, 2)] + [
        (2, 1, 1, 1.0)
    ]
    inputs = {"invest_requests": requests, "risk_cells": cells, "daily_quotes": quotes}
    assert sorted(run(risk.allocation_value_at_risk, **inputs)) == [
        (1, "2,0", 21, 200, 400.0, date(2013, 6, 3)),
        (2, "0", 0, None, None, None),
    ]
