import duckdb
import pytest
from pyspark.sql import functions as F

from tallyframe import runtime
from tallyframe.llm import boilerplate
from tallyframe.llm.queries import boilerplate_removal
from tallyframe.llm.queries_sql import BOILERPLATE_REMOVAL
from tests.llm.corpora import to_multiset, collect_column_by_id
from tests.support import create_df


def make_pages(spark, rows):
    return create_df(spark, "doc_id bigint, source string, text string", rows)


@pytest.mark.parametrize("max_broadcast", [runtime.MAX_BROADCAST_VALUES, 0])
def test_threshold_counts_distinct_sites_not_docs(
    spark, as_at_scale, monkeypatch, max_broadcast
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_VALUES", max_broadcast)
    cases = [
        ((1, "a", "menu\nours\n\nmenu"), ("ours\n", 4, 2)),
        ((2, "b", " menu\r\nours\n"), ("ours\n", 3, 1)),
        ((3, "", "menu"), ("", 1, 1)),
        ((3, "", "Menu\n\n"), ("Menu\n\n", 3, 0)),
        ((None, None, "ours\nmenu"), ("ours", 2, 1)),
        ((4, "c", None), (None, 0, 0)),
        ((5, "c", ""), ("", 0, 0)),
        ((6, "a", "menu\nx\n" * 50_000), ("x\n" * 50_000, 100_001, 50_000)),
        *[((7, "a", "ours"), ("ours", 1, 0))] * 9,
    ]
    result_df = boilerplate.remove_boilerplate(
        make_pages(spark, [row for row, _ in cases]), min_sites=3
    )
    assert to_multiset(result_df.collect()) == to_multiset(
        (*row[:2], *expected) for row, expected in cases
    )


def test_keep_first_preserves_boilerplate_in_first_document(spark):
    rows = [(9, "a", "news\nnine"), (2, "b", "news"), (5, "c", "news")]
    result_df = boilerplate.strip_boilerplate(
        make_pages(spark, rows), min_sites=3, keep_first=True
    )
    assert collect_column_by_id(result_df, "text") == ["news", "", "nine"]


def test_threshold_uses_exact_counts_when_hll_estimates_are_inaccurate(spark):
    site_counts = [100, *range(2990, 3011), 9000]
    rows = [
        (site, f"site{n}-{site}", f"on {n} sites")
        for n in site_counts
        for site in range(n)
    ]
    docs = make_pages(spark, rows)
    estimates = (
        boilerplate.line_sketches(docs)
        .select(F.hll_sketch_estimate("sketch"))
        .collect()
    )
    assert sorted(row[0] for row in estimates) != site_counts
    actual = (
        boilerplate.strip_boilerplate(docs, min_sites=3000)
        .select("text")
        .distinct()
        .collect()
    )
    assert {row.text for row in actual} == {
        "",
        *(f"on {n} sites" for n in site_counts if n < 3000),
    }


def test_merges_line_sketches_from_two_crawls(spark):
    old_df, new_df = (
        make_pages(spark, [(n, f"site{n}", "menu") for n in range(x, x + 8)])
        for x in (0, 4)
    )
    merged_df = boilerplate.merge_line_sketches(
        *map(boilerplate.line_sketches, (old_df, new_df))
    )
    assert merged_df.select(F.hll_sketch_estimate("sketch")).collect() == [(12,)]
    docs = old_df.union(new_df)
    counts = [
        boilerplate.find_boilerplate_lines(docs, n, sketches=merged_df).count()
        for n in (12, 13)
    ]
    assert counts == [1, 0]


def test_sample_report_matches_reference_sql(spark, sample_dir):
    conn = duckdb.connect()
    conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = conn.sql(BOILERPLATE_REMOVAL)
    report_df = boilerplate_removal(spark, sample_dir)
    assert report_df.columns == expected.columns
    assert to_multiset(report_df.collect()) == to_multiset(expected.fetchall())
