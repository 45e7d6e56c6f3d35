"""Tests for sizing, merging, saving and querying count-min sketches."""

import hashlib
from collections import Counter
from dataclasses import replace

import pytest

from tallyframe import runtime
from tallyframe.operators.count_min import Sketches, SketchSpec
from tests.laws import assert_count_min_bounds
from tests.support import assert_same_rows, create_df

# Key k occurs 100 - k times, for 5,050 rows in total.
KEYS = [key for key in range(100) for _ in range(100 - key)]
SPEC = SketchSpec.sized()


@pytest.fixture
def arrivals(spark):
    rows = [(key, ["a", "b", None][i % 3]) for i, key in enumerate([*KEYS, None])]
    return create_df(spark, "key bigint, feed string", rows)


def test_dimensions_are_derived_from_confidence_and_error():
    assert SPEC == SketchSpec(depth=3, width=272, seed=1)
    assert SketchSpec.sized(99, 0.001) == SketchSpec(depth=5, width=2719, seed=1)


@pytest.mark.parametrize(
    "arguments", [(0, 0.01), (100, 0.01), (90, 0), (90, 0.01, 1, "crc")]
)
def test_rejects_invalid_parameters(arguments):
    with pytest.raises(ValueError):
        SketchSpec.sized(*arguments)


def test_md5_cells_are_reproducible_without_spark(arrivals):
    def hash_to_bucket(row, key):
        return int(hashlib.md5(f"1:{row}:{key}".encode()).hexdigest()[:8], 16) % 272

    cells = Counter((row, hash_to_bucket(row, key)) for key in KEYS for row in range(3))
    sketch = Sketches.build(arrivals, "key", replace(SPEC, hash_name="md5"))
    assert_same_rows(
        sketch.cells.collect(), [(*cell, count) for cell, count in cells.items()]
    )


@pytest.mark.parametrize("hash_name", ["xxhash64", "md5"])
def test_estimates_stay_within_bounds_for_narrower_integer_keys(
    spark, arrivals, hash_name
):
    sketch = Sketches.build(arrivals, "key", replace(SPEC, hash_name=hash_name))
    estimates = dict(
        sketch.estimate(create_df(spark, "key int", range(150)), "key").collect()
    )
    assert estimates[34] == 66
    assert_count_min_bounds(
        [(estimates[key], max(100 - key, 0), 5050) for key in range(150)]
    )


def test_with_totals_adds_row_count_per_sketch(spark, arrivals):
    probes_df = create_df(spark, "feed string", ["a", None])
    for group_cols, expected in [
        ([], {"a": 5050, None: 5050}),
        (["feed"], {"a": 1684, None: 1683}),
    ]:
        sketches = Sketches.build(arrivals, "key", SPEC, group_cols)
        assert dict(sketches.with_totals(probes_df, "n_rows").collect()) == expected


def test_merged_partial_sketches_match_full_sketch(arrivals):
    expected = Sketches.build(arrivals, "key", SPEC).cells.collect()
    by_feed = Sketches.build(arrivals, "key", SPEC, by=["feed"])
    low, high = (
        Sketches.build(arrivals.filter(predicate), "key", SPEC)
        for predicate in ("key<9", "key>8")
    )
    assert_same_rows(by_feed.merged().cells.collect(), expected)
    assert_same_rows(high.plus(low).cells.collect(), expected)


@pytest.mark.parametrize(
    "change", [{"depth": 4}, {"width": 9}, {"seed": 2}, {"hash_name": "md5"}]
)
def test_merge_rejects_incompatible_specs(arrivals, change):
    other = Sketches.build(arrivals, "key", replace(SPEC, **change))
    with pytest.raises(ValueError, match="can't merge"):
        Sketches.build(arrivals, "key", SPEC).plus(other)


def test_save_load_round_trip_preserves_cells_and_parameters(spark, arrivals, tmp_path):
    sketches = Sketches.build(arrivals, "key", SketchSpec(2, 50, seed=-4), by=["feed"])
    sketches.save(str(tmp_path / "sketch"))
    loaded = Sketches.load(spark, str(tmp_path / "sketch"))
    assert (loaded.spec, loaded.by) == (sketches.spec, ("feed",))
    assert_same_rows(loaded.cells.collect(), sketches.cells.collect())


@pytest.mark.usefixtures("as_at_scale")
def test_estimates_match_with_and_without_broadcast(arrivals, monkeypatch):
    sketches = Sketches.build(arrivals, "key", SPEC, by=["feed"]).checkpointed()
    probes_df = arrivals.dropna(subset="key").groupBy("feed", "key").count()
    broadcast_estimates = sketches.estimate(probes_df, "key").collect()
    assert all(row.estimate >= row["count"] for row in broadcast_estimates)
    monkeypatch.setattr(runtime, "MAX_BROADCAST_VALUES", 0)
    assert_same_rows(sketches.estimate(probes_df, "key").collect(), broadcast_estimates)
