"""Tests for each stream under restarts, late data and batch replay. All input is synthetic."""

import math
from datetime import date, datetime, timezone
from functools import partial
from itertools import count, product

import pytest

from tallyframe.operators.count_min import Sketches, SketchSpec
from tallyframe.runtime import get_parallelism
from tallyframe.streaming import messages, population, portfolios, quotes, sketches
from tallyframe.streaming.inbox import Inbox
from tests.support import (
    assert_same_rows,
    make_census_line,
    create_df,
    write_parquet,
    write_text,
    read_output_lines,
)


class StreamHarness:
    """Feeds input batches to a streaming query, restarting the query for each batch."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir
        self.numbers = count()
        self.inbox = Inbox(str(base_dir / "inbox"))
        self.store = str(base_dir / "store")

    def feed(self, start_query, table_name, *batches):
        """Process each batch, replaying the first to simulate a crash just before its commit."""
        for index, rows in enumerate(batches):
            path = self.folder / "inbox" / f"{next(self.numbers)}"
            (
                write_text(path, rows)
                if table_name is None
                else write_parquet(path, table_name, rows)
            )
            start_query(self.spark, self.inbox, self.store).awaitTermination()
            if index == 0:
                for commit_file in (self.folder / "store/progress/commits").iterdir():
                    commit_file.unlink()


@pytest.fixture
def stream(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def make_quote(quote_id, day, open_price, close_price):
    return quote_id, "AB", day, open_price, None, None, close_price, None


def arrivals(keys, day=6):
    return [
        (key, None, datetime(2014, 1, day, 1, tzinfo=timezone.utc), 0) for key in keys
    ]


def test_streaming_sketch_matches_batch_sketch(spark, stream):
    batches = [[1, 1, 2, None], range(-50, 50), [1]]
    stream.feed(sketches.start_sketch, "key_arrivals", *map(arrivals, batches))
    keys_df = create_df(
        spark, "key bigint", [key for batch in batches for key in batch]
    )
    expected = Sketches.build(keys_df, "key", SketchSpec.sized()).cells.collect()
    assert_same_rows(
        sketches.current_sketch(spark, stream.store).cells.collect(), expected
    )
    with pytest.raises(ValueError, match="began with"):
        sketches.start_sketch(spark, stream.inbox, stream.store, error=0.001)


@pytest.mark.parametrize("confidence", [0, 100])
def test_sketch_stream_rejects_out_of_range_confidence(spark, stream, confidence):
    with pytest.raises(ValueError, match="confidence"):
        sketches.start_sketch(spark, stream.inbox, stream.store, confidence)


def test_late_rows_can_evict_key_from_daily_heavy_hitters(spark, stream):
    batches = arrivals([1, 2]), arrivals([3], day=7), arrivals([2] * 298 + [None])
    stream.feed(sketches.start_daily_heavy_hitters, "key_arrivals", *batches)
    expected = [(date(2014, 1, 6), 2, 299, 300), (date(2014, 1, 7), 3, 1, 1)]
    assert_same_rows(
        sketches.read_daily_heavy_hitters(spark, stream.store).collect(), expected
    )


def test_every_delivered_line_is_routed_exactly_once(spark, stream):
    line = "1\t\t$a $b\tnow"
    stream.feed(
        messages.start_routing, None, [line, "broken"], ["2\tu\tno tag\tnow"], [line]
    )
    routed_df = messages.read_routed_messages(spark, stream.store)
    assert routed_df.collect() == [(1, "", "$a $b", "now", "$A")] * 2
    assert [path.name for path in stream.folder.glob("store/by_ticker/ticker=*")] == [
        "ticker=A"
    ]


def test_routing_writes_one_file_per_ticker_per_batch_and_bounds_read_tasks(
    spark, stream
):
    tickers = ["$" + "".join(letters) for letters in product("ABCDEFG", repeat=3)]
    lines = [
        f"{message_id}\tu\t{ticker}\tnow" for message_id, ticker in enumerate(tickers)
    ]
    stream.feed(messages.start_routing, None, lines, lines)
    partition_dirs = stream.folder.glob("store/by_ticker/ticker=*")
    file_counts = {path.name: len(list(path.iterdir())) for path in partition_dirs}
    assert file_counts == {f"ticker={ticker[1:]}": 2 for ticker in tickers}
    routed_df = messages.read_routed_messages(spark, stream.store)
    assert routed_df.rdd.getNumPartitions() <= get_parallelism(spark)
    expected = [
        (message_id, "u", ticker, "now", ticker)
        for message_id, ticker in enumerate(tickers)
    ]
    assert_same_rows(routed_df.collect(), expected * 2)


def test_files_from_uncommitted_routing_batch_are_ignored(spark, stream, configure):
    stream.feed(messages.start_routing, None, ["1\tu\t$A\tnow"])
    # Simulate a crash between writing the files and committing them.
    for commit_marker in (
        stream.folder / "store/by_ticker/_batches/_committed"
    ).iterdir():
        commit_marker.unlink()
    assert messages.read_routed_messages(spark, stream.store).collect() == []
    configure("spark.sql.shuffle.partitions", get_parallelism(spark) + 1)
    messages.start_routing(spark, stream.inbox, stream.store).awaitTermination()
    assert messages.read_routed_messages(spark, stream.store).collect() == [
        (1, "u", "$A", "now", "$A")
    ]


def test_routing_started_on_viewfs_resumes_on_local_filesystem(spark, stream):
    local_store, stream.store = stream.store, "viewfs://routing/shared/store"
    mount_key = "fs.viewfs.mounttable.routing.link./shared"
    spark._jsc.hadoopConfiguration().set(mount_key, stream.folder.as_uri())
    stream.feed(messages.start_routing, None, ["1\tu\t$A\tnow"])
    assert [
        row.id for row in messages.read_routed_messages(spark, stream.store).collect()
    ] == [1]
    stream.store = local_store
    stream.feed(messages.start_routing, None, ["2\tu\t$A\tnow"])
    output_dir = stream.folder / "store/by_ticker"
    assert sorted(path.name for path in output_dir.glob("_*/[0-9]*")) == ["0", "1"]
    assert sorted(line[0] for line in read_output_lines(output_dir / "ticker=A")) == [
        "1",
        "2",
    ]


def test_routing_preserves_text_in_large_files(spark, stream):
    bodies = [f"$A é\x0b\x0c\x85\u2028 {'x' * 400_000 * i}" for i in range(4)]
    stream.feed(messages.start_routing, None, [f"1\tu\t{body}\tnow" for body in bodies])
    routed_rows = messages.read_routed_messages(spark, stream.store).collect()
    assert sorted(row.body for row in routed_rows) == bodies


def test_hourly_counts_include_late_lines_and_ignore_duplicates(spark, stream):
    first_line = "1\t1\t$A\t2014-01-06 09:10:00"
    next_line = "2\t1\t$A\t2014-01-17 16:00:00"
    late_lines = [
        "3\t\t$A\t2014-01-06 09:59:59",
        "4\tv\t$A\t2014-01-06 09:00:00",
        "5\tw\t$A\tsoon",
    ]
    stream.feed(
        messages.start_hourly_counts,
        None,
        [first_line],
        [next_line],
        [first_line, *late_lines],
    )
    expected = [("$A", date(2014, 1, 6), 9, 3, 2), ("$A", date(2014, 1, 17), 16, 1, 1)]
    assert_same_rows(
        messages.hourly_counts_table(stream.store).read(spark).collect(), expected
    )


def test_late_record_updates_ratios_for_its_year(spark, stream):
    male_line = make_census_line("00001", 1990, 30)
    female_line = make_census_line("00001", 1990, 10, sex=2, race=2)
    other_lines = [
        make_census_line("00001", 1991, 0),
        make_census_line("00002", 1991, 9, age=45),
        "broken",
    ]
    stream.feed(
        population.start_cohort_ratios, None, [male_line], other_lines, [female_line]
    )
    expected = [
        ("00001", 1990, 40, 3.0, 0.75, 0.25),
        ("00001", 1991, 0, None, None, None),
    ]
    assert_same_rows(
        population.cohort_ratios_table(stream.store).read(spark).collect(), expected
    )


def test_upsert_keeps_highest_quote_id_regardless_of_arrival_order(spark, stream):
    batches = (
        [make_quote(5, "3-jun-13", 1.0, 2.0), make_quote(6, "someday", 1.0, 2.0)],
        [make_quote(9, "03-JUN-13", math.nan, 3.0)],
        [make_quote(7, "3-jun-13", 4.0, 4.0)],
    )
    stream.feed(quotes.start_quote_upsert, "daily_quotes", *batches)
    latest_df = quotes.latest_quotes_table(stream.store).read(spark)
    assert latest_df.collect() == [
        ("AB", date(2013, 6, 3), 9, None, None, None, 3.0, None)
    ]


def test_quote_correction_retracts_previous_score(spark, stream):
    batches = (
        [make_quote(1, "1-mar-13", 1.0, 2.0), make_quote(2, "4-mar-13", 2.0, 8.0)],
        [make_quote(3, "2-jan-14", 3.0, 3.0)],
        [make_quote(4, "4-mar-13", 2.0, -1.0), make_quote(5, "2-jan-13", None, 4.0)],
    )
    stream.feed(quotes.start_scoreboard, "daily_quotes", *batches)
    expected = [("AB", 2013, 1, 1, 0, math.log(0.5)), ("AB", 2014, 0, 0, 1, None)]
    assert_same_rows(
        quotes.scoreboard_table(stream.store).read(spark).collect(), expected
    )


def test_offers_are_written_once_per_valid_request(spark, stream):
    cells = [
        (n, i, j, float(i == j)) for n in (1, 2, 3) for i in (1, 2) for j in (1, 2)
    ]
    cells_path = write_parquet(stream.folder / "cells.parquet", "risk_cells", cells)
    stocks = [("A", 1.0), ("B", 1.0)]
    batches = [(1, 4.0, 0.0, stocks)], [(2, -1.0, 0.0, stocks)], [(3, 0.0, 0.0, stocks)]
    start_query = partial(portfolios.start_offers, risk_cells=cells_path)
    stream.feed(start_query, "invest_requests", *batches)
    expected = [
        (1, 1, "2,2", 8.0),
        (1, 2, "1,3", 10.0),
        (1, 3, "3,1", 10.0),
        (3, 1, "0,0", 0.0),
    ]
    assert_same_rows(
        portfolios.offers_table(stream.store).read(spark).collect(), expected
    )


def test_hourly_counts_read_only_affected_date_partitions(spark, stream):
    stream.feed(
        messages.start_hourly_counts, None, ["1\tu\t$A\t2014-01-06 09:10:00"], []
    )
    [part_file] = stream.folder.glob("store/sightings/*/rows/section=*/part-*")
    # Corrupt the file so that any read of this day's partition fails.
    part_file.write_bytes(b"not Parquet")
    stream.feed(messages.start_hourly_counts, None, ["1\tu\t$A\t2014-01-07 09:10:00"])
    assert messages.hourly_counts_table(stream.store).read(spark).count() == 2


def test_infeasible_request_does_not_block_other_requests(spark, stream):
    stocks = [(None, 10.0 * n) for n in range(1, 9)]
    cells = [(1, row, column, 1.0) for row in range(1, 9) for column in range(1, 9)]
    cells += [(2, 1, 1, 1.0), (3, 1, 1, 2.0)]
    cells_path = write_parquet(stream.folder / "cells.parquet", "risk_cells", cells)
    batches = [(1, 20000.5, 0.0, stocks), (2, 20.0, 0.0, stocks[:1])], [
        (3, 30.0, 0.0, stocks[:1])
    ]
    stream.feed(
        partial(portfolios.start_offers, risk_cells=cells_path),
        "invest_requests",
        *batches,
    )
    offers_df = portfolios.offers_table(stream.store).read(spark)
    assert sorted(offers_df.collect()) == [(2, 1, "2", 4.0), (3, 1, "3", 18.0)]
