"""Tests for panel growth metrics against hand-calculated results."""

import pytest

from tallyframe.operators.panel import Panel
from tests.support import assert_same_rows, create_df

PANEL = Panel(entity=("name",), period="year", value="size")
HISTORIES = {
    "flat year": {1969: 100, 1970: 110, 2001: 110, 2010: 99, 2011: 198},
    "starts late": {1990: 50, 2011: 75},
    "ends early": {1969: 80, 1970: 100},
    "one year": {2011: 40},
    "zero between": {1969: 10, 1970: 0, 2001: 20, 2011: 30},
}


@pytest.fixture
def totals(spark):
    rows = [
        (name, *observation)
        for name, history in HISTORIES.items()
        for observation in history.items()
    ]
    return create_df(spark, "name string, year int, size bigint", rows[::-1])


def test_endpoint_growth_starts_from_first_nonzero_year(totals):
    expected = zip(HISTORIES, [0.98, 0.5, 0.0, None, 2.0])
    assert_same_rows(PANEL.endpoint_growth(totals, 1969, 2011).collect(), expected)


@pytest.mark.parametrize(
    ("base", "with_flat_year"), [(1969, (2, 1 / 3)), (2001, (1, 0.45))]
)
def test_steady_growth_resets_at_base_year_and_after_zero(totals, base, with_flat_year):
    metrics = [with_flat_year, (1, 0.5), (1, 0.25), (0, None), (1, 0.5)]
    expected = [
        (name, len(HISTORIES[name]), *pair) for name, pair in zip(HISTORIES, metrics)
    ]
    assert_same_rows(PANEL.steady_growth(totals, base).collect(), expected)


def test_baseline_carries_first_nonzero_value_forward(spark):
    rows = [("a", year, size) for year, size in enumerate([0, 4, 0, 9])]
    baseline_df = PANEL.with_baseline(
        create_df(spark, "name string, year int, size bigint", rows)
    )
    assert [row[3:] for row in sorted(baseline_df.collect())] == [
        (None, None),
        *[(1, 4)] * 3,
    ]


def test_forecast_ignores_held_out_years(spark):
    rows = [("a", year, 2**year) for year in range(5)] + [("a", 5, 1), ("a", 10, 7)]
    totals_df = create_df(spark, "name string, year int, size bigint", rows)
    fit = PANEL.trend_forecast(totals_df, train_until=4, target=10).first()
    assert (fit.n_periods, fit.forecast, fit.actual) == (5, pytest.approx(1024), 7)
