import pytest
from pyspark.sql import functions as F

from tallyframe.llm import fingerprints as fp
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    make_docs,
    random_text,
)
from tests.support import create_df, get_query_plan


def evaluate_sketch_pairs(spark, pairs, func, scale=fp.SCALE):
    sketches = (fp.compute_sketch(F.col(name), scale) for name in "ab")
    df = create_df(spark, "a string, b string", pairs)
    return [row[0] for row in df.select(func(*sketches)).collect()]


def test_sketch_contains_all_hashes_below_threshold(spark):
    docs = make_docs(
        spark,
        [
            random_text(0, 100_000),
            "la " * 50,
            "One, two!",
            "one two",
            *EDGE_CASE_TEXTS[:3],
        ],
    )
    unscaled = collect_column_by_id(fp.with_sketch(docs, scale=1), "sketch")
    assert (
        list(map(len, unscaled)) == [99_996, 1, 1, 1, 0, 0, 0]
        and unscaled[2] == unscaled[3]
    )
    scaled_df = fp.with_sketch(docs)
    assert collect_column_by_id(scaled_df, "sketch") == [
        [x for x in row if x < 2**60] for row in unscaled
    ]
    assert "Python" not in get_query_plan(
        scaled_df
    ) and "Exchange" not in get_query_plan(scaled_df)


def test_unscaled_resemblance_and_containment_are_exact(spark):
    pairs = [
        (random_text(0, 24), random_text(0, 84)),
        (random_text(0, 9), random_text(1, 9)),
        (None, ""),
        ("", "word"),
    ]
    assert evaluate_sketch_pairs(spark, pairs, fp.resemblance, 1) == [0.25, 0, 1, 0]
    assert evaluate_sketch_pairs(spark, pairs, fp.containment, 1) == [1, 0, None, None]


def test_containment_detects_excerpt_despite_low_resemblance(spark):
    texts = (
        random_text(0, 600),
        f"{random_text(0, 900)} {random_text(1, 900)}",
        random_text(1, 600),
    )
    pairs = [(text, random_text(0, 60_000)) for text in texts]
    assert evaluate_sketch_pairs(spark, pairs, fp.containment) == [
        1,
        pytest.approx(0.5, abs=0.1),
        0,
    ]
    assert max(evaluate_sketch_pairs(spark, pairs, fp.resemblance)) < 0.02


def test_merged_and_downsampled_sketches_match_recomputed_sketches(spark):
    words = random_text(0, 2000).split()
    halves = (" ".join(words[:1004]), " ".join(words[1000:]))
    whole = (" ".join(words), None)
    from_halves, from_whole = evaluate_sketch_pairs(spark, [halves, whole], fp.merged)
    assert from_halves == from_whole
    downsampled = evaluate_sketch_pairs(
        spark, [whole], lambda sketch, _: fp.downsample_sketch(sketch, 50)
    )
    assert downsampled == evaluate_sketch_pairs(spark, [whole], fp.merged, 50)


def test_containment_in_collection(spark):
    existing_df = fp.with_sketch(
        make_docs(spark, [random_text(0, 44), random_text(1, 44)] * 2), 1
    )
    collection_sketch = fp.build_collection_sketch(existing_df)
    new_df = fp.with_sketch(
        make_docs(
            spark, [random_text(0, 84), random_text(1, 24), random_text(2, 24), None]
        ),
        1,
    )
    actual = sorted(
        fp.containment_in_collection(new_df.union(new_df), collection_sketch).collect()
    )
    assert actual == [(0, 80, 40, 0.5), (1, 20, 20, 1), (2, 20, 0, 0), (3, 0, 0, None)]
