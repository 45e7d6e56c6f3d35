"""Test queries that SQL cannot express against brute-force results or their invariants."""

import itertools
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from tallyframe.plans import (
    backtest,
    hashtags,
    hashtags_sql,
    markets,
    markets_sql,
    messages_sql,
    population,
    population_sql,
    risk,
    risk_sql,
    sketches,
    sketches_sql,
)
from tallyframe.sources.records_sql import QUOTES_CTES, VALID_REQUESTS_CTE, to_cents_sql
from tests.brute_force import max_coverage_sets, weighted_sum_solutions
from tests.laws import assert_count_min_bounds, assert_heavy_hitter_bounds
from tests.support import assert_same_rows


def test_growth_clusters_converge_and_are_no_worse_than_equal_size_bins(tables):
    rows = tables.run(population.county_growth_clusters).collect()
    assert_same_rows(
        [row[:3] for row in rows], tables.sql(population_sql.COUNTY_GROWTH_POINTS)
    )
    if not rows:
        return
    rows.sort(key=lambda row: (row.early_growth + row.late_growth, row.fips))
    points = np.array([row[1:3] for row in rows])
    centroids = np.array([row[4:] for row in rows])
    labels = np.array([row.cluster for row in rows])
    assert set(labels) == set(range(min(5, len(np.unique(points, axis=0)))))
    means = np.array(
        [points[labels == label].mean(axis=0) for label in sorted(set(labels))]
    )
    assert centroids == pytest.approx(means[labels])
    distances = ((points[:, None] - means) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.99
    baseline_inertia = sum(
        chunk.var(axis=0).sum() * len(chunk)
        for chunk in np.array_split(points, 5)
        if len(chunk)
    )
    assert ((points - centroids) ** 2).sum() <= baseline_inertia + 1e-12


def test_index_betas_solve_the_normal_equations(tables):
    returns = {False: defaultdict(dict), True: defaultdict(dict)}
    for is_index, symbol, day, daily_return in tables.sql(markets_sql.DAILY_MOVES):
        returns[is_index][symbol][day] = daily_return
    index_returns, expected = returns[True], []
    for symbol, stock_returns in returns[False].items():
        days = [
            day
            for day in stock_returns
            if all(day in index for index in index_returns.values())
        ]
        if len(days) >= 30:
            x = np.array(
                [[1, *(index[day] for index in index_returns.values())] for day in days]
            )
            y = np.array([stock_returns[day] for day in days])
            alpha, *betas = coefficients = np.linalg.solve(x.T @ x, x.T @ y)
            r_squared = (
                np.var(x @ coefficients) / np.var(y) if len(set(y)) > 1 else None
            )
            for index, beta in zip(index_returns, betas):
                expected.append((symbol, index, len(days), beta, alpha, r_squared))
    assert_same_rows(tables.run(markets.index_beta_fit).collect(), expected)


def test_best_hashtag_quintets_match_brute_force(tables):
    tags_by_message = defaultdict(set)
    for line_id, tag in tables.sql(hashtags_sql.POPULAR_HASHTAGS_PER_MESSAGE):
        tags_by_message[line_id].add(tag)
    expected = max_coverage_sets(tags_by_message.values(), size=5, top=20)
    assert_same_rows(tables.run(hashtags.best_hashtag_quintets).collect(), expected)


def test_history_risk_allocation_minimizes_risk(tables):
    risks = defaultdict(dict)
    for request_id, n_returns, shares, value in tables.sql(risk_sql.HISTORY_RISKS):
        risks[request_id, n_returns][shares] = value
    rows = tables.run(risk.history_risk_allocation).collect()
    assert sorted(row[:2] for row in rows) == sorted(risks)
    for row in rows:
        assert row.risk == pytest.approx(min(risks[row[:2]].values()), rel=1e-9)
        assert row.risk == pytest.approx(risks[row[:2]][row.shares], rel=1e-9)


def test_matrix_audit_matches_numpy(tables):
    expected = []
    for request_id, n, _, n_missing, n_invalid, flat_matrix in tables.sql(
        risk_sql.MATRIX_SHAPES
    ):
        diagnostics = (None, None)
        if flat_matrix:
            matrix = np.reshape(flat_matrix, (n, n))
            min_eigenvalue = np.linalg.eigvals((matrix + matrix.T) / 2).real.min()
            diagnostics = (bool((matrix == matrix.T).all()), float(min_eigenvalue))
        expected.append((request_id, n, n_missing, n_invalid, *diagnostics))
    assert_same_rows(tables.run(risk.risk_matrix_audit).collect(), expected)


def test_min_variance_weights_satisfy_optimality_conditions(tables):
    portfolios = defaultdict(list)
    for row in sorted(tables.run(risk.min_variance_weights).collect()):
        portfolios[row.request_id].append(row[1:])
    complete_matrices = [
        record for record in tables.sql(risk_sql.MATRIX_SHAPES) if record[-1]
    ]
    assert set(portfolios) == {record[0] for record in complete_matrices}
    for request_id, n, symbols, _, _, flat_matrix in complete_matrices:
        stock_indices, actual_symbols, weights, marginals, risks = zip(
            *portfolios[request_id]
        )
        matrix = (
            np.reshape(flat_matrix, (n, n)) + np.reshape(flat_matrix, (n, n)).T
        ) / 2
        assert list(zip(stock_indices, actual_symbols)) == list(enumerate(symbols, 1))
        assert min(weights) >= 0 and sum(weights) == pytest.approx(1, abs=1e-12)
        assert marginals == pytest.approx(matrix @ weights)
        assert risks == pytest.approx([np.dot(weights, marginals)] * n)
        assert min(marginals) >= risks[0] - 1e-7


def test_backtest_matches_python_reference_for_each_month(tables):
    closes = defaultdict(dict)
    prices = defaultdict(dict)
    statement = f"with {QUOTES_CTES} select *, {to_cents_sql('close_price')} from good order by quote_day"
    for symbol, day, close, price in tables.sql(statement):
        closes[symbol][day], prices[symbol][day] = close, price

    def get_latest_prices_before(symbols, cutoff):
        return [
            [0, *(p for day, p in prices[s].items() if day < cutoff)][-1]
            for s in symbols
        ]

    month_starts = [date(2013 + n // 12, n % 12 + 1, 1) for n in range(13)]
    result = tables.run(backtest.walk_forward_allocation).collect()
    rows = {(row.request_id, row.month): row for row in result}
    assert len(rows) == len(result)
    for request_id, n, symbols, _, cash, tolerance in tables.sql(
        f"with {VALID_REQUESTS_CTE} from valid"
    ):
        holdings, common_days = [0] * n, sorted(
            set.intersection(*(set(closes[s]) for s in symbols))
        )
        for start, end in itertools.pairwise(month_starts):
            row, start_prices = rows.pop((request_id, start)), get_latest_prices_before(
                symbols, start
            )
            start_value = cash + np.dot(holdings, start_prices)
            days = [day for day in common_days if start - timedelta(91) <= day < start]
            tradable = len(days) > 2 and min(start_prices) > 0 and start_value >= 0
            candidates = (
                weighted_sum_solutions(
                    start_prices, start_value, tolerance, capped=True
                )
                if tradable
                else []
            )
            shares = tuple(map(int, row.shares.split(",")))
            if candidates:
                returns = np.diff(
                    np.log([[closes[s][day] for day in days] for s in symbols])
                )
                risks = dict(
                    zip(
                        candidates,
                        np.var(np.array(candidates) @ returns, axis=1, ddof=1),
                    )
                )
                assert [row.risk, risks[shares]] == pytest.approx(
                    [min(risks.values())] * 2
                )
                holdings = shares
                cash = start_value - np.dot(shares, start_prices)
            assert row.action == ("reinvested" if candidates else "held")
            assert (shares, row.spare_cents, row.start_value_cents) == (
                tuple(holdings),
                cash,
                start_value,
            )
            assert row.end_value_cents == cash + np.dot(
                holdings, get_latest_prices_before(symbols, end)
            )
    assert rows == {}


def test_merged_feed_sketches_match_single_sketch_of_all_feeds(tables):
    counts = dict(tables.sql(sketches_sql.KEY_COUNTS))
    rows = tables.run(sketches.sketch_merge_feeds).collect()
    assert sorted(row[:2] for row in rows) == sorted(counts.items())
    assert all(row.merged_estimate == row.direct_estimate for row in rows)
    total = sum(counts.values())
    assert_count_min_bounds([(row.merged_estimate, row.actual, total) for row in rows])


def test_historical_sketch_lookups_include_unseen_keys(tables):
    past_counts = defaultdict(int)
    recent_counts = defaultdict(int)
    for day, key, count in tables.sql(sketches_sql.DAILY_KEY_COUNTS):
        (past_counts if day < date(2014, 1, 13) else recent_counts)[key] += count
    rows = tables.run(sketches.sketch_probe_keys).collect()
    assert sorted(row[:2] for row in rows) == sorted(recent_counts.items())
    total = sum(past_counts.values())
    assert_count_min_bounds(
        [(row.past_estimate, past_counts[row.item_key], total) for row in rows]
    )


def test_error_audit_is_within_bounds_for_each_config(tables):
    counts = dict(tables.sql(sketches_sql.KEY_COUNTS))
    rows = sorted(tables.run(sketches.sketch_error_audit).collect())
    widths = {100: 272, 1000: 2719, 10_000: 27_183}
    expected_configs = [
        (c, e, depth, w) for c, depth in ((90, 3), (99, 5)) for e, w in widths.items()
    ]
    assert [row[:4] for row in rows] == expected_configs
    for row in rows:
        assert (row.n_rows, row.n_keys, row.n_under) == (
            sum(counts.values()),
            len(counts),
            0,
        )
        assert 100 * row.n_beyond <= (100 - row.confidence) * row.n_keys
        if counts:
            assert (
                0
                <= row.mean_excess
                <= min(row.max_excess, row.n_rows / row.inverse_eps)
            )
        else:
            assert (row.max_excess, row.mean_excess) == (None, None)


def test_finds_all_heavy_hitters_within_error_bounds(tables):
    counts = {(None, key): count for key, count in tables.sql(sketches_sql.KEY_COUNTS)}
    rows = tables.run(sketches.sketch_heavy_hitters).collect()
    assert_heavy_hitter_bounds([(None, *row) for row in rows], counts)


def test_rolling_week_estimates_the_last_seven_days(tables):
    exact_counts = {
        row[:3]: row[3] for row in tables.sql(sketches_sql.WEEKLY_KEY_COUNTS)
    }
    rows = tables.run(sketches.sketch_rolling_week).collect()
    assert sorted(row[:3] for row in rows) == sorted(exact_counts)
    assert_count_min_bounds(
        [(row.estimate, exact_counts[row[:3]], row.week_rows) for row in rows]
    )


def test_join_sizes_are_estimated_for_every_pair_of_feeds(tables):
    exact_sizes = {row[:4]: row[4] for row in tables.sql(sketches_sql.FEED_JOIN_SIZES)}
    rows = tables.run(sketches.sketch_join_sizes).collect()
    assert sorted(row[:4] for row in rows) == sorted(exact_sizes)
    sizes = [
        (row.estimate, exact_sizes[row[:4]], row.rows_a * row.rows_b) for row in rows
    ]
    assert_count_min_bounds(sizes, error=0.001)


def test_ticker_mentions_are_estimated_per_file(tables):
    counts = tables.sql(messages_sql.TICKER_COUNTS_PER_FILE)
    exact_counts = {
        (file_name, ticker, total): count for file_name, ticker, count, total in counts
    }
    rows = tables.run(sketches.ticker_mention_estimates).collect()
    assert sorted(row[:3] for row in rows) == sorted(exact_counts)
    assert_count_min_bounds(
        [(row.estimate, exact_counts[row[:3]], row.file_messages) for row in rows]
    )
