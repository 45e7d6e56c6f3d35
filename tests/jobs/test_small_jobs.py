"""The staff, dashboard, enumeration and sketch jobs. The people are made up for the tests."""

import pytest

from tallyframe.jobs import enumeration, sketches, text_tables, workplace
from tallyframe.sources.tables import SCHEMAS
from tests.support import create_df, write_parquet, write_text, read_output_lines

EMPLOYEE_LINES = ["ann 20 1000", "bo   21 1000", "cy 26 2000.5", "di 27 3000"]
EMPLOYEE_COLUMNS = {"name": "string", "age": "int", "income": "double"}


def test_raise_incomes_applies_raises_and_fails_on_malformed_lines_unless_skipped(
    spark, tmp_path
):
    input_path = write_text(
        tmp_path / "staff.txt", ["name age income", *EMPLOYEE_LINES]
    )
    with pytest.raises(Exception, match="malformed line: name age income"):
        workplace.raise_incomes(spark, input_path, str(tmp_path / "strict"))
    workplace.raise_incomes(
        spark, input_path, str(tmp_path / "out"), skip_malformed=True
    )
    assert read_output_lines(tmp_path / "out") == ["bo\t1200.0", "cy\t2800.55"]


def test_reshape_table_filters_rows_and_adds_and_drops_columns(spark, tmp_path):
    text_tables.reshape_table(
        spark,
        write_text(tmp_path / "staff.txt", EMPLOYEE_LINES[::-1]),
        str(tmp_path / "out"),
        EMPLOYEE_COLUMNS,
        rename={"income": "pay"},
        add={"bonus": "(age - 20) * 100", "new_pay": "pay * 1.1 + bonus"},
        where="age > 20",
        order_by=["age"],
        limit=2,
        remove=["age", "pay", "bonus"],
    )
    assert read_output_lines(tmp_path / "out") == ["bo\t1200.0", "cy\t2800.55"]
    with pytest.raises(ValueError, match="unknown column types"):
        text_tables.reshape_table(spark, "unread", "unwritten", {"name": "varchar"})


def test_dashboard_counts_include_duplicates_and_blank_teams(spark, tmp_path):
    input_path = write_text(
        tmp_path / "in.tsv", ["a\tads", "a\tads", "b\tsearch", "c\t", "\t"]
    )
    workplace.count_dashboards(spark, input_path, str(tmp_path / "out"))
    assert sorted(read_output_lines(tmp_path / "out")) == ["\t2", "ads\t2", "search\t1"]


def test_export_rejects_values_that_cannot_round_trip(spark, tmp_path):
    invalid_rows = [("a\tb", "ads"), ("c", "two\nlines")]
    df = create_df(
        spark, SCHEMAS["dashboards"], [*invalid_rows, (' "a" ', None), (' "a" ', "")]
    )
    workplace.export_dashboards(df, str(tmp_path / "out"))
    assert read_output_lines(tmp_path / "out/dashboards") == ['\t "a" ']
    assert (
        sorted(spark.read.parquet(str(tmp_path / "out/rejected")).collect())
        == invalid_rows
    )


def test_lists_combinations_and_permutations_from_items_or_count(spark, tmp_path):
    enumeration.list_combinations(
        spark, 2, str(tmp_path / "chosen"), items=["#b", "#a", '"']
    )
    assert sorted(read_output_lines(tmp_path / "chosen")) == [
        '#a\t"',
        '#b\t"',
        "#b\t#a",
    ]
    enumeration.list_permutations(spark, 2, str(tmp_path / "arranged"), n=10)
    assert len(set(read_output_lines(tmp_path / "arranged"))) == 90
    with pytest.raises(ValueError, match="either"):
        enumeration.list_combinations(spark, 2, "unwritten")


def test_lists_104_pythagorean_triples_up_to_100(spark, tmp_path):
    enumeration.list_triples(spark, str(tmp_path / "out"))
    triples = read_output_lines(tmp_path / "out")
    assert len(triples) == 104
    assert {"3\t4\t5", "4\t3\t5", "96\t28\t100"} < set(triples)


def test_merges_stored_sketches_only_if_compatible(spark, tmp_path):
    input_path = write_parquet(
        tmp_path / "in.parquet", "key_arrivals", [(5, None, None, 0)] * 3
    )
    sketch_paths = [str(tmp_path / name) for name in ("one", "two", "wider")]
    for path, error in zip(sketch_paths, [0.01, 0.01, 0.001]):
        sketches.store_sketch(spark, input_path, path, error=error)
    sketches.merge_sketches(spark, sketch_paths[:2], str(tmp_path / "merged"))
    estimates_df = sketches.estimate_keys(spark, str(tmp_path / "merged"), [5, 6])
    assert sorted(estimates_df.collect()) == [(5, 6), (6, 0)]
    with pytest.raises(ValueError, match="can't merge"):
        sketches.merge_sketches(spark, sketch_paths, str(tmp_path / "refused"))
