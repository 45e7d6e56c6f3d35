import random

import duckdb
import pytest

from tallyframe.llm import jaccard_join
from tallyframe.llm.components import connected_components
from tallyframe.llm.jaccard_join import drop_near_duplicates, similarity_classes
from tallyframe.llm.queries import near_duplicate_classes
from tallyframe.llm.queries_sql import NEAR_DUPLICATE_CLASSES
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_docs,
    random_text,
    replace_words,
)
from tests.support import create_df


def brute_force_components(rows, percent=75, width=5):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        n_shingles = max(len(words) - width + 1, bool(words))
        return {tuple(words[i : i + width]) for i in range(n_shingles)}

    def is_near_duplicate(a, b):
        return a is not b and a and 100 * len(a & b) >= percent * len(a | b)

    shingle_sets = [get_shingles(text) for _, text in rows]
    neighbors = [
        {n for n, b in enumerate(shingle_sets) if is_near_duplicate(a, b)}
        for a in shingle_sets
    ]
    for n, (doc_id, _) in enumerate(rows):
        visited, frontier = set(), {n}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbors[m] for m in frontier)) - visited
        ids = [rows[m][0] for m in visited if rows[m][0] is not None]
        yield doc_id, len(shingle_sets[n]), min(ids, default=None), len(neighbors[n])


def make_near_duplicate_rows():
    """Build (id, text) rows for the near-duplicate tests.

    Includes exact duplicates, a large cluster near the similarity threshold, a long chain,
    shared passages and edge cases.
    """
    rng = random.Random(1)
    chain_words = random_text(1, 400).split()
    passage = random_text(2, 50)
    texts = [random_text(3, 30)] * 40 + [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X",
        "a b c",
        "A\tb \x0b c",
        "a b c d",
    ]
    texts += [
        replace_words(random_text(4, 90), rng.sample(range(90), n % 4))
        for n in range(90)
    ]
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 340, 7)]
    texts += [f"{random_text(100 + n, n)} {passage}" for n in range(30)] + [
        "la " * 9,
        "la " * 5000,
    ]
    texts += [
        random_text(5, 40_000),
        random_text(5, 31_000),
        random_text(5, 20_000),
        "É b c d e",
        "é b c d e",
    ]
    rows = list(zip(rng.sample(range(-900, 900), len(texts)), texts))
    return [
        *rows,
        rows[60],
        (None, random_text(3, 30)),
        (None, random_text(6, 9)),
        (rows[0][0], random_text(7, 9)),
    ]


def test_75_percent_jaccard_threshold_is_inclusive(spark):
    rows = [
        random_text(0, 104),
        random_text(0, 79),
        random_text(1, 104),
        random_text(1, 78),
    ]
    actual = sorted(similarity_classes(make_docs(spark, rows)).collect())
    assert actual == [(0, 100, 0, 1), (1, 75, 0, 1), (2, 100, 2, 0), (3, 74, 3, 0)]


@pytest.mark.parametrize(("percent", "width"), [(75, 5), (40, 2)])
def test_link_counts_and_components_match_brute_force(
    spark, as_at_scale, percent, width
):
    rows = make_near_duplicate_rows()
    result_df = similarity_classes(
        make_docs(spark, rows), percent, width, group_tokens=2000
    )
    assert to_multiset(result_df.collect()) == to_multiset(
        brute_force_components(rows, percent, width)
    )


def test_components_without_link_counts_match_brute_force(spark):
    rows = make_near_duplicate_rows()
    result_df = similarity_classes(
        make_docs(spark, rows), count_links=False, group_tokens=2000
    )
    assert to_multiset(result_df.collect()) == to_multiset(
        row[:3] for row in brute_force_components(rows)
    )


@pytest.fixture
def n_pairs(monkeypatch):
    """Record the number of group pairs passed to each ``compare_groups`` call."""
    original_compare = jaccard_join.compare_groups
    counts = []

    def compare_spy(pairs, percent):
        counts.append(pairs.count())
        return original_compare(pairs, percent)

    monkeypatch.setattr(jaccard_join, "compare_groups", compare_spy)
    return counts


def test_texts_sharing_only_a_long_template_are_not_paired(spark, n_pairs):
    docs = make_docs(
        spark, [f"{random_text(0, 84)} {random_text(n, 20)}" for n in range(1, 321)]
    )
    actual = similarity_classes(docs, group_tokens=16 * 256).collect()
    assert {row.n_links for row in actual} == {0} and sum(n_pairs) <= 320 / 16


def test_large_cluster_comparisons_scale_linearly_without_link_counts(spark, n_pairs):
    docs = make_docs(spark, [f"{random_text(0, 100)} edition{n}" for n in range(800)])
    actual = similarity_classes(
        docs, count_links=False, group_tokens=16 * 256
    ).collect()
    assert {row.component_id for row in actual} == {0}
    assert sum(n_pairs) <= 3 * 800 / 16


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    first = random_text(0, 80)
    second = random_text(1, 80)
    rows = [
        (5, first),
        (5, first),
        (7, first + " more"),
        (None, first),
        (6, random_text(2, 80)),
    ]
    rows += [(None, second), (None, second), (8, ""), (9, None)]
    actual = drop_near_duplicates(make_docs(spark, rows)).collect()
    assert to_multiset(actual) == to_multiset(
        [(5, first), (6, random_text(2, 80)), (None, second), (8, ""), (9, None)]
    )


def test_connected_components_of_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((999, n) for n in range(500, 600)), (700, 700)]
    actual = dict(
        connected_components(
            create_df(spark, "a int, b int", edges), len(edges)
        ).collect()
    )
    assert actual == dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [*range(501, 600), 999], 500
    )


def test_sample_report_matches_reference_sql(spark, sample_dir):
    conn = duckdb.connect()
    conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = conn.sql(NEAR_DUPLICATE_CLASSES)
    report_df = near_duplicate_classes(spark, sample_dir)
    assert report_df.columns == expected.columns
    assert to_multiset(report_df.collect()) == to_multiset(expected.fetchall())
