"""Tests for heavy hitters when key cardinality far exceeds the summary's capacity."""

import pytest

from tallyframe.operators.heavy_hitters import heavy_hitters, summarise
from tests.laws import assert_heavy_hitter_bounds

# Key -1 is evenly distributed at exactly 1%, key -2 occurs in one burst and key -3 is below the threshold.
KEY_EXPR = "case when id % 100 = 0 then -1 when id < 2500 then -2 when id % 250 = 1 then -3 else id end"


def test_finds_uniform_and_bursty_heavy_hitters_among_unique_keys(spark, monkeypatch):
    monkeypatch.setattr("tallyframe.operators.heavy_hitters.SUMMARIES_PER_MERGE", 7)
    df = spark.range(200_000, numPartitions=40).selectExpr(
        f"{KEY_EXPR} as key", "'all' as feed"
    )
    exact_counts = {
        row[:2]: row[2] for row in df.groupBy("feed", "key").count().collect()
    }
    result_rows = heavy_hitters(
        summarise(df, "key", 0.01, 0.005, by=["feed"]), "key"
    ).collect()
    assert {row.key for row in result_rows} == {-1, -2}
    assert_heavy_hitter_bounds(result_rows, exact_counts)


def test_error_must_be_below_share(spark):
    with pytest.raises(ValueError, match="below the share"):
        summarise(spark.range(1), "id", share=0.01, error=0.01)
