"""Tests for the join, time series, grouping and Pareto frontier operators against reference results."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyframe.operators.frontier import pareto_frontier
from tallyframe.operators.grouping import (
    get_latest_records,
    ordered_fold,
    aggregate_with_subtotals,
    with_group_total,
)
from tallyframe.operators.joins import band_join
from tallyframe.operators.series import DaySpan, to_daily_arrays, with_next_value
from tests.support import assert_same_rows, create_df

pytestmark = pytest.mark.usefixtures("as_at_scale")

START_DATE = date(2013, 1, 1)


@pytest.mark.parametrize("tolerance", [0, 3])
def test_band_join_finds_each_pair_once(spark, tolerance):
    values = [*range(-12, 12), 5, 5]
    left_df = create_df(spark, "a int", [*values, None])
    right_df = create_df(spark, "b int", values)
    expected = [(a, b) for a in values for b in values if abs(a + b - 4) <= tolerance]
    pairs_df = band_join(left_df, right_df, 4 - F.col("a"), F.col("b"), tolerance)
    assert_same_rows(pairs_df.collect(), expected)


def test_next_value_matches_lead_when_hot_key_spans_partitions(spark):
    rng = random.Random(2)
    names = ["hot"] * 40 + ["warm"] * 10 + [f"rare {i}" for i in range(30)]
    rows = [
        (
            rng.choice(names),
            START_DATE + timedelta(rng.choice([0, 0, 0, 1, 40])),
            serial,
            rng.random(),
        )
        for serial in rng.sample(range(-(2**61), 2**61), 2000)
    ]
    series_df = create_df(
        spark, "name string, day date, serial bigint, value double", rows
    )
    lead_value = F.lead("value").over(
        Window.partitionBy("name").orderBy("day", "serial")
    )
    result_df = with_next_value(series_df, "name", ["day", "serial"], "value", "next")
    result_rows = result_df.withColumn("task", F.spark_partition_id()).collect()
    assert_same_rows(
        [row[:-1] for row in result_rows],
        series_df.withColumn("next", lead_value).collect(),
    )
    assert len({row.task for row in result_rows if row.name == "hot"}) > 3


def test_daily_arrays_fill_missing_days_with_null(spark):
    rows = [("a", 3, 3.0), ("a", -1, 9.0), ("a", 1, 1.0), ("b", 0, 5.0), ("b", 4, 6.0)]
    dated_rows = [
        (name, START_DATE + timedelta(day), value) for name, day, value in rows
    ]
    series_df = create_df(spark, "name string, day date, value double", dated_rows)
    result_df = to_daily_arrays(
        series_df,
        "name",
        "day",
        "value",
        DaySpan(START_DATE, START_DATE + timedelta(4)),
    )
    expected = {"a": [None, 1.0, None, 3.0, None], "b": [5.0, None, None, None, 6.0]}
    assert dict(result_df.collect()) == expected


def test_pareto_frontier_keeps_non_dominated_rows_including_ties(spark):
    rng = random.Random(4)
    rows = [
        (rng.choice("ab"), cost := rng.randrange(20), cost + rng.randrange(6))
        for _ in range(400)
    ]

    def dominates(row, other):
        return (
            row != other
            and row[0] == other[0]
            and row[1] <= other[1]
            and row[2] >= other[2]
        )

    df = create_df(spark, "name string, cost int, benefit int", rows)
    expected = [row for row in rows if not any(dominates(other, row) for other in rows)]
    assert_same_rows(
        pareto_frontier(df, ["name"], "cost", "benefit").collect(), expected
    )


def test_get_latest_records_returns_entire_row_including_nulls(spark):
    df = create_df(
        spark, "key int, version int, value int", [(1, 2, None), (1, 1, 7), (2, 0, 8)]
    )
    assert_same_rows(
        get_latest_records(df, ["key"], "version").collect(), [(1, 2, None), (2, 0, 8)]
    )


def test_subtotal_rows_are_distinct_from_null_groups(spark):
    df = create_df(
        spark, "year int, sex string, n int", [(1, "F", 2), (1, None, 3), (2, "F", 4)]
    )
    expected = [(1, "F", 2), (1, None, 3), (1, "ALL", 5), (2, "F", 4), (2, "ALL", 4)]
    assert_same_rows(
        aggregate_with_subtotals(df, ["year"], "sex", F.sum("n")).collect(), expected
    )


def test_ordered_fold_uses_sort_key_instead_of_input_order(spark):
    df = create_df(spark, "place int, letter string", [(3, "c"), (1, "a"), (2, "b")])
    concat_expr = ordered_fold(
        "place", "letter", F.lit(">"), lambda acc, letter: F.concat(acc, letter)
    )
    assert df.agg(concat_expr).first()[0] == ">abc"


def test_group_total_splits_skewed_group_across_partitions(spark, configure):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = spark.range(60_000).selectExpr(
        "if(id % 10 = 0, id, 1) as key", "xxhash64(id) as filler"
    )
    result_df = with_group_total(df, ["key"], F.count("*").alias("n"))
    result_rows = result_df.withColumn("task", F.spark_partition_id()).collect()
    assert {(row.key == 1, row.n) for row in result_rows} == {
        (True, 54_000),
        (False, 1),
    }
    assert len({row.task for row in result_rows if row.key == 1}) > 3
