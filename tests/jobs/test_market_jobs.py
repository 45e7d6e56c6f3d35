"""The quote, message and portfolio jobs. All quotes and messages are made up for the tests."""

import math
import statistics
from datetime import date
from itertools import product

import pytest

from tallyframe.jobs import messages, portfolios, quotes
from tallyframe.runtime import get_parallelism
from tallyframe.sources.text import read_tsv
from tests.support import (
    InputTables,
    assert_same_rows,
    write_parquet,
    write_text,
    read_output_lines,
)

PRICE_DOWNLOAD_LINES = [
    "Date\tOpen\tHigh\tLow\tClose\tVolume",
    "3-jun-13\t125\t151\tNaN\t150\t10",
    "1-May-13\t130\t131\t120\t125\t",
    "30-APR-13\t120\t121\t119\t120\t10",
    "2-jan-13\t100\t111\t99\t110\t10",
    "31-dec-12\t90\t96\t89\t95\t10",
]


def test_computes_gain_loss_counts_and_total_return_from_raw_download(spark, tmp_path):
    input_path = write_text(tmp_path / "A.B.tsv", PRICE_DOWNLOAD_LINES)
    counts_path = tmp_path / "days"
    totals_path = tmp_path / "total"
    quotes.count_gains_and_losses(
        spark, input_path, str(counts_path), 2013, file_per_symbol=True
    )
    assert read_output_lines(counts_path) == ["A.B\t2\t1\t1"]
    quotes.sum_log_returns(
        spark, input_path, str(totals_path), 2013, file_per_symbol=True
    )
    totals = read_tsv(spark, str(totals_path), quotes.TOTAL_RETURN_FIELDS).collect()
    assert_same_rows(totals, [("A.B", 3, math.log(150 / 110))])


@pytest.mark.usefixtures("as_at_scale")
def test_load_history_sorts_quotes_and_quarantines_undated_rows(spark, tmp_path):
    lines = [
        f"{quote_id}\tAB\t{line}" for quote_id, line in enumerate(PRICE_DOWNLOAD_LINES)
    ]
    quotes.load_history(
        spark, write_text(tmp_path / "in.tsv", lines), str(tmp_path / "out")
    )
    history = (
        quotes.read_history(spark, str(tmp_path / "out")).orderBy("sort_pos").collect()
    )
    assert [(row.sort_pos, row.quote_id) for row in history] == list(
        enumerate([5, 4, 3, 2, 1], 1)
    )
    assert history[-1] == (1, "AB", date(2013, 6, 3), 125.0, 151.0, None, 150.0, 10, 5)
    undated = spark.read.parquet(str(tmp_path / "out/undated")).collect()
    assert [row.quote_date for row in undated] == ["Date"]


def test_routes_messages_by_first_cashtag_and_overwrites_both_outputs_on_rerun(
    spark, tmp_path
):
    early = [
        "1\t7\tbuy $abc now\t09:00",
        "2\t7\t$ABC, $de $F\t09:01",
        "3\t8\t$TOOLONG $5\t09:02",
    ]
    late = ["4\t8\t$ABC", "5\t8\t$ABC\t", "00\t\t$abc\t10:04\textra"]
    input_paths = [
        write_text(tmp_path / "09.tsv", early),
        write_text(tmp_path / "10.tsv", late),
    ]
    output = str(tmp_path / "out")

    messages.route_messages(spark, input_paths, output)
    routed_df = messages.read_routed(spark, output).select("id", "ticker")
    assert_same_rows(routed_df.collect(), [(1, "$ABC"), (2, "$DE"), (0, "$ABC")])
    padded_line = f"{2:>20}\t{7:>20}\t{'$ABC, $de $F':>140}\t09:01"
    assert messages.read_ticker_lines(spark, output, "DE").collect() == [
        ("DE", padded_line)
    ]

    messages.route_messages(spark, input_paths[1:], output)
    assert messages.read_routed(spark, output).collect() == [
        (0, "", "$abc", "10:04", "$ABC")
    ]
    assert [
        row.folder for row in messages.read_ticker_lines(spark, output).collect()
    ] == ["ABC"]


def test_ticker_export_is_idempotent_and_reads_prune_partitions(spark, tmp_path):
    lines = [("09.tsv", "1\tu\t$A\tnow"), ("09.tsv", "2\tu\t$B\tnow")]
    tables = InputTables.build(spark, tmp_path, message_lines=lines)
    output = str(tmp_path / "out")
    for _ in range(2):
        assert tables.run(messages.ticker_file_export, output=output).count() == 2
    (input_file,) = messages.read_ticker_lines(spark, output, "B").inputFiles()
    assert "/ticker=B/" in input_file


def test_routing_writes_one_file_per_ticker(spark, tmp_path):
    path = write_text(
        tmp_path / "09.tsv", ["1\tu\t$A\tnow", "2\tu\t$B\tnow", "3\tu\t$A\tnow"]
    )
    messages.route_messages(spark, path, str(tmp_path / "out"))
    files = tmp_path.glob("out/*/by_ticker/ticker=*/*")
    assert sorted(file.parent.name for file in files) == ["ticker=A", "ticker=B"]


def test_reading_many_tickers_keeps_partition_count_within_parallelism(spark, tmp_path):
    tickers = ["".join(letters) for letters in product("ABCDEFGH", repeat=3)]
    lines = [("09.tsv", f"1\tu\t${ticker}\tnow") for ticker in tickers] * 2
    exported_df = InputTables.build(spark, tmp_path, message_lines=lines).run(
        messages.ticker_file_export
    )
    assert exported_df.rdd.getNumPartitions() <= get_parallelism(spark)
    expected = [
        (ticker, f"{1:>20}\t{'u':>20}\t{'$' + ticker:>140}\tnow") for ticker in tickers
    ]
    assert_same_rows(exported_df.collect(), expected * 2)


def test_allocates_budget_and_ranks_allocations_by_risk(spark, tmp_path):
    allocations_path = str(tmp_path / "allocations")
    portfolios.allocate_budget(spark, [27, 64, 41, 52], 1000, 1, allocations_path)
    ranked = portfolios.rank_holdings(spark, allocations_path).collect()
    assert [row.risk_rank for row in ranked] == list(range(1, 170))
    assert [row[:2] for row in (*ranked[:2], ranked[-1])] == [
        ("1\t0\t6\t14", 56.776),
        ("4\t0\t4\t14", 56.824),
        ("37\t0\t0\t0", 613.312),
    ]


def test_holdings_length_must_match_matrix_dimension(spark, tmp_path):
    holdings_path = write_text(
        tmp_path / "holdings.tsv", ["1\t2", "1\t2\t3", "1e200\t0"]
    )
    matrix = [[1, 0], [0, -1]]
    with pytest.raises(Exception, match="malformed line: 1\t2\t3"):
        portfolios.rank_holdings(spark, holdings_path, matrix)
    ranked_df = portfolios.rank_holdings(
        spark, holdings_path, matrix, skip_malformed=True
    )
    assert ranked_df.collect() == [("1\t2", -3.0, 1)]


def test_quarantines_invalid_requests(spark, tmp_path):
    rows = [(1, 7.0, 0.0, [("A", 2.0), ("B", 3.0)])]
    rows += [(2, 7.0, 0.0, [("A", 0.0)]), (3, None, 0.0, [])]
    requests_path = write_parquet(
        tmp_path / "requests.parquet", "invest_requests", rows
    )
    portfolios.write_allocations(spark, requests_path, str(tmp_path / "out"))
    assert read_output_lines(tmp_path / "out/allocations") == ["1\t2\t1"]
    allocations_df = portfolios.read_allocations(
        spark, requests_path, str(tmp_path / "out")
    )
    assert allocations_df.collect() == [(1, "2,1", 700)]
    rejected_df = spark.read.parquet(str(tmp_path / "out/rejected"))
    assert sorted(row.request_id for row in rejected_df.collect()) == [2, 3]


def test_writes_full_ranking_in_order(spark, tmp_path):
    holdings_path = write_text(tmp_path / "holdings.tsv", ["3\t0", "0\t1", "1\t0"])
    portfolios.write_ranking(
        spark, holdings_path, str(tmp_path / "out"), [[1, 0], [0, 4]]
    )
    assert read_output_lines(tmp_path / "out") == [
        "1\t1.0\t1\t0",
        "2\t4.0\t0\t1",
        "3\t9.0\t3\t0",
    ]


def test_return_series_includes_drawdown_and_20_day_rolling_volatility(spark, tmp_path):
    closes = [100, 200, 150, *range(160, 350, 10)]
    lines = [
        f"{day}-mar-13\t1\t1\t1\t{close}\t1"
        for day, close in enumerate([*closes, 0], 1)
    ]
    input_path = write_text(tmp_path / "AB.tsv", lines[::-1])
    output = str(tmp_path / "out")
    quotes.export_returns(spark, input_path, output, file_per_symbol=True)
    rows = sorted(read_tsv(spark, output, quotes.RETURN_SERIES_FIELDS).collect())
    expected = (
        "AB",
        date(2013, 3, 2),
        date(2013, 3, 3),
        math.log(0.75),
        math.log(1.5),
        0.25,
        None,
    )
    assert_same_rows(rows[1:2], [expected])
    returns = [
        math.log(next_close / close) for close, next_close in zip(closes, closes[1:])
    ]
    volatilities = [statistics.stdev(returns[:20]), statistics.stdev(returns[1:])]
    assert [row.volatility for row in rows] == pytest.approx([None] * 19 + volatilities)
