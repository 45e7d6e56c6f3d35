import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyframe.llm.queries import repeated_span_removal
from tallyframe.llm.repeated_spans import remove_repeated_spans
from tallyframe.llm.suffix_array import COVER, PERIOD, iter_sorted_buckets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_docs,
    random_text,
    read_sample_texts,
)
from tests.support import get_query_plan


def brute_force_remove_spans(rows, min_bytes):
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for offset in range(len(data) - min_bytes + 1):
            first_doc_ids.setdefault(data[offset : offset + min_bytes], doc_id)
    for doc_id, data in rows:
        mask = bytearray(len(data))
        for offset in range(len(data) - min_bytes + 1 if doc_id is not None else 0):
            if first_doc_ids[data[offset : offset + min_bytes]] < doc_id:
                mask[offset : offset + min_bytes] = b"\1" * min_bytes
        spans = tuple(match.span() for match in re.finditer(b"\1+", mask))
        yield doc_id, len(data), spans, bytes(
            x for x, is_repeated in zip(data, mask) if not is_repeated
        )


def removed(spark, rows, **options):
    result_rows = remove_repeated_spans(make_docs(spark, rows), **options).collect()
    return to_multiset(
        (doc_id, size, tuple(map(tuple, spans)), bytes(deduped))
        for doc_id, size, spans, deduped in result_rows
    )


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([b"\0", b"a", b"ab", b"\xff", b"aab"]), st.integers(0, 90)
        )
    ),
    st.sampled_from([1, 7, 1000]),
    st.integers(1, 3),
)
def test_sorted_buckets_form_suffix_array_for_repetitive_text(runs, bucket_size, step):
    text = b"".join(unit * n for unit, n in runs)
    suffixes = np.arange(0, len(text), step)
    buckets = iter_sorted_buckets(np.frombuffer(text, np.uint8), suffixes, bucket_size)
    assert [offset for bucket in buckets for offset in bucket] == sorted(
        suffixes, key=lambda i: text[i:]
    )


def test_span_removal_respects_min_length_and_document_boundaries(spark):
    shared = random_text(0, 30)[:50]
    rows = [(1, f"<{shared}>"), (2, f"({shared})"), (3, f"[{shared[:49]}]")]
    rows += [(4, shared[:25]), (5, shared[25:]), (0, random_text(1, 12) * 3)]
    spans = {row[0]: row[2] for row in removed(spark, rows)}
    assert spans == {0: (), 1: (), 2: ((1, 51),), 3: (), 4: (), 5: ()}


@pytest.mark.parametrize(("min_bytes", "hot_level"), [(50, None), (50, 3), (17, 4)])
def test_matches_brute_force_on_edge_cases_and_skewed_data(
    spark, as_at_scale, min_bytes, hot_level
):
    rng = random.Random(min_bytes)
    source = random_text(0, 150) + "é☃" * 40

    def sample_excerpt():
        start = rng.randrange(len(source))
        return source[start : start + rng.randrange(140)]

    texts = ["".join(sample_excerpt() for _ in range(4)) for _ in range(120)] + [
        random_text(1, 40)
    ] * 70
    texts += [*EDGE_CASE_TEXTS, "a" * 3000, "a" * 50, "ab" * 700, "\0" * 51, "\0" * 99]
    texts += [
        random_text(2, 30_000),
        random_text(3, 9000) + random_text(2, 30_000)[100_000:],
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [
        rows[5],
        rows[5],
        (None, source),
        (None, None),
        (rows[0][0], source),
        (2**62, source),
    ]
    actual = removed(spark, rows, min_bytes=min_bytes, hot_level=hot_level)
    assert actual == to_multiset(brute_force_remove_spans(rows, min_bytes))


def test_sample_report_matches_brute_force_and_shuffles_text_once(spark, sample_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in brute_force_remove_spans(
            read_sample_texts(sample_dir).items(), 50
        )
    ]
    report_df = repeated_span_removal(spark, sample_dir)
    assert to_multiset(report_df.collect()) == to_multiset(expected)
    final_plan = get_query_plan(report_df, "simple").split("Initial Plan")[0]
    assert (
        len(set(re.findall(r"plan_id=(\d+)\]\n.*partial_collect_set", final_plan))) == 1
    )
