import random
import re

import pyarrow.parquet as pq
import pytest

from tallyframe import runtime
from tallyframe.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_contamination,
)
from tallyframe.llm.queries import benchmark_overlaps
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    make_docs,
    random_text,
    read_sample_texts,
    replace_words,
)
from tests.support import create_df


def make_benchmark(spark, items):
    return create_df(spark, "item_id bigint, text string", items)


def brute_force_overlaps(text, items):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    overlaps = set()
    for item_id, item in items:
        item = re.findall(r"[^\W_]+", (item or "").lower())
        width = min(13, len(item))
        for shift in range(-len(item), len(words)) if width >= 7 else ():
            indices = range(max(0, -shift), min(len(item), len(words) - shift))
            is_equal = [item[i] == words[i + shift] for i in indices]
            starts = [
                start
                for start in range(len(indices) - width + 1)
                if sum(is_equal[start : start + width])
                >= (11 if width == 13 else width)
            ]
            if starts:
                first = starts[0]
                end = starts[-1] + width
                offset = indices[0] + shift
                overlaps.add(
                    (first + offset, end + offset, item_id, sum(is_equal[first:end]))
                )
    return sorted(overlaps)


def test_window_matches_with_any_two_substitutions_but_not_three(spark):
    item = random_text(0, 13)
    edits = [{a, b} for a in range(13) for b in range(a)] + [{0, 1, 2}, {3, 6, 9}]
    docs = make_docs(
        spark, [f"so {replace_words(item, indices)} it ends" for indices in edits]
    )
    actual = collect_column_by_id(
        find_contamination(docs, make_benchmark(spark, [(4, item)])), "overlaps"
    )
    assert actual == [[(1, 14, 4, 11)]] * 78 + [[], []]


@pytest.mark.parametrize("max_broadcast", [runtime.MAX_BROADCAST_VALUES, 0])
def test_overlaps_match_brute_force(spark, as_at_scale, monkeypatch, max_broadcast):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_VALUES", max_broadcast)
    rng = random.Random(0)
    items = [
        (0, random_text(0, 40)),
        (1, random_text(1, 9)),
        (2, random_text(2, 6)),
        (3, "la " * 15),
        (4, None),
    ]
    items += [items[0], (5, random_text(0, 20)), (5, random_text(5, 300)), (6, "")]
    texts = [
        *EDGE_CASE_TEXTS,
        "la " * 20,
        random_text(0, 40).upper().replace(" ", ",\n"),
        random_text(0, 12),
    ]
    texts += [f"{random_text(9, n)} {random_text(0, 13)}" for n in range(243, 258, 2)]
    for n in range(40):
        words = rng.choice([text for _, text in items if text]).split()[
            -rng.randrange(5, 50) :
        ]
        edited_text = replace_words(" ".join(words), rng.sample(range(40), n % 9))
        texts.append(
            f"{random_text(n + 10, n % 3)} {edited_text} {random_text(n + 60, n % 2)}"
        )
    result_df = find_contamination(
        make_docs(spark, texts), make_benchmark(spark, items)
    )
    assert collect_column_by_id(result_df, "overlaps") == [
        brute_force_overlaps(text, items) for text in texts
    ]


def test_drops_only_contaminated_rows(spark):
    contaminated = f"{random_text(1, 100_000)} {random_text(0, 20)}"
    rows = [
        (1, contaminated),
        (1, "same id, clean text"),
        (None, contaminated),
        (2, None),
        (2, None),
    ]
    docs = make_docs(spark, rows)
    benchmark_df = make_benchmark(spark, [(None, random_text(0, 20))])
    assert collect_column_by_id(drop_contaminated(docs, benchmark_df), "text") == [
        rows[1][1],
        None,
        None,
    ]
    assert drop_contaminated(docs, make_benchmark(spark, [])).count() == len(rows)


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        OverlapRule(max_substitutions=3)


def test_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    items = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    expected = [
        any(item in text for item in items)
        for text in read_sample_texts(sample_dir).values()
    ]
    assert any(expected)
    assert (
        collect_column_by_id(benchmark_overlaps(spark, sample_dir), "contaminated")
        == expected
    )
