"""Tests for query plan properties that matter at scale but go unnoticed on small inputs."""

import re

import pytest

from tallyframe import runtime
from tallyframe.operators.ranking import with_rank
from tallyframe.operators.sum_search import STEPS_PER_PLAN
from tallyframe.operators.weighted_sums import create_problem, find_solutions
from tallyframe.plans import (
    budgets,
    hashtags,
    markets,
    messages,
    population,
    quotes,
    risk,
    sketches,
)
from tallyframe.sources.records import filter_census_lines
from tallyframe.sources.sinks import repartition_for_write
from tallyframe.sources.tables import read_table
from tests.awkward_tables import make_edge_case_rows
from tests.support import InputTables, get_query_plan, get_combined_query_plan

pytestmark = pytest.mark.usefixtures("as_at_scale")


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    return InputTables.build(
        spark, tmp_path_factory.mktemp("plans"), **make_edge_case_rows()
    )


def operators(plan):
    """Return the plan's operator names in bottom-up order, starting from the scans."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, inputs):
    plan = get_query_plan(inputs.run(quotes.daily_log_returns))
    assert "StringEndsWith(quote_date,13)" in plan and "volume" not in plan
    plan = get_query_plan(inputs.run(messages.all_cashtag_mentions))
    assert "StringContains(raw_line,$)" in plan and "file_name" not in plan
    filtered_df = filter_census_lines(
        read_table(spark, inputs.folder, "census_lines"), 2011
    )
    assert "StringStartsWith(raw_line,2011)" in get_query_plan(filtered_df)


def test_message_split_and_regex_are_evaluated_once(inputs):
    plan = get_query_plan(inputs.run(messages.ticker_audience))
    assert (plan.count("split("), plan.count("regexp_extract(")) == (1, 1)


@pytest.mark.parametrize(
    "query",
    [
        population.county_diversity,
        population.state_cohort_trends,
        hashtags.hashtag_combinations,
        hashtags.hashtag_permutations,
        budgets.share_cost_ladder,
        sketches.cyclic_checksums,
    ],
)
def test_query_uses_one_shuffle_and_no_joins(spark, inputs, query):
    operator_names = operators(
        get_combined_query_plan(spark, lambda: inputs.run(query))
    )
    assert re.findall("Exchange|Join|Product|Python", " ".join(operator_names)) == [
        "Exchange"
    ]


def test_small_budget_search_uses_one_shuffle_then_narrow_transformations(
    spark, inputs
):
    requests_df = read_table(spark, inputs.folder, "invest_requests").filter(
        "size(stocks) < 9"
    )
    operator_names = operators(
        get_combined_query_plan(
            spark,
            lambda: budgets.allocations(budgets.to_weighted_sum_problems(requests_df)),
        )
    )
    narrow_operators = {
        "Scan",
        "ColumnarToRow",
        "Filter",
        "Project",
        "Generate",
        "CollectMetrics",
    }
    assert [name for name in operator_names if name not in narrow_operators] == [
        "Exchange",
        "AdaptiveSparkPlan",
    ]


@pytest.mark.parametrize("within", [[], ["team"]])
def test_rank_uses_one_shuffle(spark, within):
    scores_df = spark.range(5000).selectExpr("id % 7 as team", "id % 100 as score")
    plan = get_combined_query_plan(
        spark, lambda: with_rank(scores_df, ["score"], "rank", within)
    )
    assert operators(plan).count("Exchange") == 1


def test_small_symbols_are_not_hot_keys_at_high_partition_counts(inputs, configure):
    configure("spark.sql.shuffle.partitions", "200")
    configure(runtime.MIN_TASK_ROWS_KEY, "100000")
    operator_names = operators(get_query_plan(inputs.run(quotes.daily_log_returns)))
    assert [operator_names.count(name) for name in ("Scan", "Exchange", "Window")] == [
        1,
        1,
        1,
    ]


def test_hot_key_lookup_uses_broadcast_join(spark):
    skewed_df = spark.range(1000).selectExpr("string(least(id, 50)) as key")
    assert "BroadcastHashJoin" in operators(
        get_query_plan(repartition_for_write(skewed_df, "key"))
    )


def test_total_returns_avoids_sort(spark, inputs):
    totals_df = quotes.total_returns(
        read_table(spark, inputs.folder, "daily_quotes"), 2013
    )
    assert "Sort" not in get_query_plan(totals_df)


def test_heavy_hitters_use_two_stage_aggregation(inputs):
    assert (
        operators(get_query_plan(inputs.run(sketches.sketch_heavy_hitters))).count(
            "Exchange"
        )
        == 2
    )


@pytest.mark.parametrize("width", [4, 16])
def test_allocation_scoring_uses_codegen(spark, width):
    problem_df = create_problem(spark, [9] * width, 9).selectExpr(
        "*", f"array_repeat(array_repeat(1D, {width}), {width}) as matrix"
    )
    scored_df = risk.score_allocations(problem_df)
    assert "lambda" not in get_query_plan(scored_df)
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", get_query_plan(scored_df, "codegen")
    )
    assert max(map(int, method_sizes)) <= 8000


@pytest.mark.parametrize("max_count", [None, 1])
def test_widest_search_stays_within_jit_method_size_limit(spark, max_count):
    problem_df = create_problem(spark, [9] * STEPS_PER_PLAN, 5)
    solutions_df = find_solutions(
        problem_df, max_count=max_count, cap_partial_sums=True
    )
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", get_query_plan(solutions_df, "codegen")
    )
    assert max(map(int, method_sizes)) <= 8000


def test_window_group_limit_is_applied_before_shuffle(inputs):
    assert "WindowGroupLimit Exchange" in " ".join(
        operators(get_query_plan(inputs.run(messages.top_tickers_per_hour)))
    )


@pytest.mark.parametrize(
    "query",
    [
        sketches.sketch_probe_keys,
        markets.return_covariances,
        markets.price_band_partners,
    ],
)
def test_falls_back_to_sort_merge_join_above_broadcast_limit(
    inputs, monkeypatch, query
):
    assert "BroadcastHashJoin" in operators(get_query_plan(inputs.run(query)))
    monkeypatch.setattr(runtime, "MAX_BROADCAST_VALUES", 10)
    joins = {
        name for name in operators(get_query_plan(inputs.run(query))) if "Join" in name
    }
    assert joins == {"SortMergeJoin"}
