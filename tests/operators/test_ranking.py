"""Tests for ranking and row numbering across multiple partitions."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyframe.operators.ranking import top_k_rows, with_row_number, with_rank
from tests.support import create_df

pytestmark = pytest.mark.usefixtures("as_at_scale")


@pytest.fixture
def scores(spark):
    """Return scores where half the rows tie and the rest include null, NaN, infinities and signed zeros."""
    rng = random.Random(5)
    edge_cases = [None, math.nan, math.inf, -math.inf, 0.0, -0.0]
    rows = [("b", 2.5)] * 1200 + [("b", math.nan)] * 500
    rows += [
        (rng.choice(["a", "b", None]), rng.choice([*edge_cases, rng.random()]))
        for _ in range(700)
    ]
    rng.shuffle(rows)
    rows_with_ids = [(row_id, *row) for row_id, row in enumerate(rows)]
    return create_df(spark, "id int, team string, score double", rows_with_ids)


@pytest.mark.parametrize(
    ("keys", "within"),
    [(["score"], []), (["team", "score"], []), (["score"], ["team"])],
)
def test_ranks_match_window_rank(scores, keys, within):
    window = Window.partitionBy(*within).orderBy(*map(F.asc_nulls_last, keys))
    expected_df = scores.select("id", F.rank().over(window))
    ranked_df = with_rank(scores, keys, "rank", within).select("id", "rank")
    assert sorted(ranked_df.collect()) == sorted(expected_df.collect())


def test_ranked_rows_are_sorted_and_large_ties_span_partitions(scores):
    rows = (
        with_rank(scores, ["score"], "rank")
        .select("rank", F.spark_partition_id())
        .collect()
    )
    ranks = [rank for rank, _ in rows]
    assert ranks == sorted(ranks)
    assert (
        max(Counter(partition_id for _, partition_id in rows).values()) < len(rows) / 4
    )


def test_row_numbers_are_consecutive_across_partitions(scores):
    numbered_rows = with_row_number(scores.orderBy(F.desc("id")), "position").collect()
    assert [(row.id, row.position) for row in numbered_rows] == [
        (2400 - n, n) for n in range(1, 2401)
    ]


def test_selects_top_k_rows_globally_or_per_group(scores):
    assert [row[:2] for row in top_k_rows(scores, ["id"], 2, "place").collect()] == [
        (1, 0),
        (2, 1),
    ]
    top_per_team_df = top_k_rows(scores, ["id"], 1, "place", ["team"]).select(
        "team", "id"
    )
    assert set(top_per_team_df.collect()) == set(
        scores.groupBy("team").min("id").collect()
    )
