"""Tests for text file readers and writers."""

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from tallyframe.sources.appended import read_committed_lines
from tallyframe.sources.numbered import read_numbered_lines, read_numbered_rows
from tallyframe.sources.sinks import (
    BYTE_ORDER_MARK,
    repartition_for_write,
    plan_partitioned_write,
    write_partitioned_lines,
    write_tsv,
)
from tallyframe.sources.text import (
    read_partitioned_lines,
    read_lines_with_file_name,
    read_tsv,
)
from tests.support import (
    assert_same_rows,
    create_df,
    write_parquet,
    write_text,
    read_output_lines,
)

SCHEMA = "a string, b string, n bigint, x double"
TEXT_STRATEGY = st.none() | st.text(
    st.characters(codec="utf-8", exclude_characters="\t\r\n"), min_size=1
)
NUMBER_STRATEGIES = st.none() | st.integers(
    -(2**63), 2**63 - 1
), st.none() | st.floats(allow_nan=False)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    rows=st.lists(
        st.tuples(TEXT_STRATEGY, TEXT_STRATEGY, *NUMBER_STRATEGIES),
        min_size=20,
        max_size=30,
    )
)
@example(rows=[(f"{BYTE_ORDER_MARK}a", " ", 1, 0.1)] * 20)
@example(
    rows=[
        (None,) * 4,
        (" ", " ", None, None),
        ('"a', "\\N", 0, 1e-7),
        ("#", "null", 0, 1e23),
    ]
)
def test_tsv_round_trip_is_lossless(spark, tmp_path_factory, rows):
    path = str(tmp_path_factory.mktemp("tsv") / "rows")
    write_tsv(create_df(spark, SCHEMA, rows), path)
    actual = read_tsv(spark, path, SCHEMA).collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(rows, key=repr)


@pytest.mark.parametrize("value", ["a\tb", "a\n", "\r"])
def test_write_tsv_rejects_tabs_and_line_breaks(spark, tmp_path, value):
    with pytest.raises(Exception, match="tab or a line break"):
        write_tsv(create_df(spark, "a string", [value]), str(tmp_path / "rows"))


def test_lines_include_file_path_relative_to_root(spark, tmp_path):
    names = ["2014-01-13/09.tsv", "2014-01-14/09.tsv", "late 100%+é.tsv"]
    files = [write_text(tmp_path / "in box" / name, [name, ""]) for name in names]
    lines_df = read_lines_with_file_name(spark, files, str(tmp_path / "in box"))
    assert_same_rows(
        lines_df.collect(), [(name, line) for name in names for line in (name, "")]
    )


@pytest.mark.usefixtures("as_at_scale")
def test_only_hot_keys_are_split_across_files(spark, tmp_path):
    lines_df = spark.range(3000).selectExpr(
        "if(id % 2 = 0, 'hot', string(id % 20)) as key", "'same'"
    )
    write_partitioned_lines(
        repartition_for_write(lines_df, "key"), str(tmp_path / "out"), "key"
    )
    file_counts = {
        path.name: len(list(path.glob("part-*"))) for path in tmp_path.glob("out/key=*")
    }
    assert file_counts.pop("key=hot") > 1
    assert list(file_counts.values()) == [1] * 10
    assert read_output_lines(tmp_path / "out/key=hot") == ["same"] * 1500
    assert (
        read_partitioned_lines(spark, str(tmp_path / "out"), "key", only="7").count()
        == 150
    )
    assert (
        read_partitioned_lines(
            spark, str(tmp_path / "out"), "key", only="absent"
        ).count()
        == 0
    )


def test_many_keys_writer_matches_default_writer(spark, tmp_path, configure):
    keys = [None, "", "A", "../b", "a b+c", "\t\"#%'*:=?\\\x7f{}[]^"]
    rows = [(key, line) for line in ("é", None, "", "x", "x") for key in keys]
    lines_df = create_df(spark, "key string, text string", rows).repartition(2, "key")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    default_dir = tmp_path / "few"
    many_keys_dir = tmp_path / "many keys"
    write_partitioned_lines(lines_df, str(default_dir), "key")
    write_partitioned_lines(lines_df, str(many_keys_dir), "key", many_keys=True)
    expected = {
        path.name: sorted(read_output_lines(path)) for path in default_dir.glob("key=*")
    }
    assert {
        path.name: sorted(read_output_lines(path))
        for path in many_keys_dir.glob("key=*")
    } == expected
    assert len(list(many_keys_dir.glob("key=*/*"))) == len(expected) == 5
    with pytest.raises(FileExistsError):
        write_partitioned_lines(lines_df, str(many_keys_dir), "key", many_keys=True)


def test_reading_committed_files_matches_partition_discovery(spark, tmp_path):
    keys = [None, "", "NULL", "007", "../b", "a b+c", "%41", "x=y"]
    rows = [
        (key, line)
        for line in ("é\x0b\x85", None, "a\rb", "c\r\nd", "e\r")
        for key in keys
    ]
    lines_df = create_df(spark, "key string, text string", rows).repartition(2, "key")
    output_dir = str(tmp_path / "out")
    write_partitioned_lines(lines_df, output_dir, "key", many_keys=True)
    expected = read_partitioned_lines(spark, output_dir, "key").collect()
    assert len(expected) == 7 * len(keys)
    assert_same_rows(read_committed_lines(spark, output_dir, "key").collect(), expected)


def test_task_retry_after_write_does_not_duplicate_lines(spark, tmp_path):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")

    lines_df = spark.range(4, numPartitions=1).selectExpr("id % 2 as key", "string(id)")
    files = (
        plan_partitioned_write(lines_df, str(tmp_path), "key")
        .mapInArrow(fail_once, "file string")
        .collect()
    )
    assert {tmp_path / row.file for row in files} == set(tmp_path.glob("key=*/*"))
    assert sorted(read_output_lines(tmp_path / "key=1")) == ["1", "3"]


def test_line_numbers_are_consecutive_across_files_and_splits(
    spark, tmp_path, configure
):
    write_text(tmp_path / "key=a/part-0", range(1, 11))
    write_text(tmp_path / "key=a/part-1", range(11, 2001))
    write_text(tmp_path / "key=b/part-1", range(1, 4))
    configure("spark.sql.files.maxPartitionBytes", "1000")
    lines = read_numbered_lines(spark, str(tmp_path), "key").collect()
    assert len(lines) == 2003
    assert all(str(line.line_no) == line.raw_line for line in lines)


def test_part_files_sort_numerically_beyond_zero_padding(spark, tmp_path):
    part_ids = [
        ("10001", "000"),
        ("99999", "999"),
        ("99999", "1000"),
        ("100000", "000"),
    ]
    for position, (task_id, file_id) in enumerate(part_ids, 1):
        prefix = f"part-{task_id}-0a1b-c777-4e5f"
        write_parquet(
            tmp_path / f"rows/{prefix}-c{file_id}.lz4.parquet",
            "county_lines",
            [str(position)],
        )
        write_text(tmp_path / f"lines/key=a/{prefix}.c{file_id}.txt", [position])
    rows_df = read_numbered_rows(spark, str(tmp_path / "rows"), "sort_pos")
    lines_df = read_numbered_lines(spark, str(tmp_path / "lines"), "key").select(
        "raw_line", "line_no"
    )
    expected = [("1", 1), ("2", 2), ("3", 3), ("4", 4)]
    assert sorted(rows_df.collect()) == sorted(lines_df.collect()) == expected
