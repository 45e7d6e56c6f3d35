"""The census jobs, from files to written results. The broken lines are made up for the tests."""

from pathlib import Path

import pytest

from tallyframe.jobs import population, reports
from tallyframe.sources import revisions
from tallyframe.sources.revisions import RevisionLog
from tests.support import (
    assert_same_rows,
    make_census_line,
    write_text,
    read_output_lines,
)

CENSUS_LINES = [
    make_census_line("00001", 1969, 40),
    make_census_line("00001", 2001, 50),
    make_census_line("00001", 2011, 30),
    make_census_line("00001", 2011, 20, sex=2, age=40),
    make_census_line("00001", 2011, 30, sex=2, race=2, age=25),
    make_census_line("00001", 2011, 20, race=3, age=45),
    make_census_line("00002", 2011, 7),
    make_census_line("00003", 1969, 8, sex=2),
    make_census_line("00003", 2011, 4, sex=2, race=2),
]
COUNTY_LINES = ["ZZ,Ash,00,001", "ZZ,Birch,00,002", "ZZ,Cedar,00,003"]
GROWTH_SINCE_1969 = ["ZZ Cedar 0 -0.5", "ZZ Birch 0 ", "ZZ Ash 2 0.625"]
GROWTH_SINCE_2001 = ["ZZ Cedar 0 -0.5", "ZZ Birch 0 ", "ZZ Ash 1 1.0"]
EXPECTED_REPORTS = {
    "pop_stats": [
        *[
            "1969 ALL 48",
            "1969 Female 8",
            "1969 Male 40",
            "2001 ALL 50",
            "2001 Male 50",
        ],
        *["2011 ALL 111", "2011 Female 54", "2011 Male 57"],
    ],
    "absgrowth": ["ZZ Cedar -0.5", "ZZ Ash 1.5", "ZZ Birch "],
    "steadygrowth1969": GROWTH_SINCE_1969,
    "steadygrowth2001": GROWTH_SINCE_2001,
    "averagegrowth1969": [GROWTH_SINCE_1969[index] for index in (0, 2, 1)],
    "averagegrowth2001": [GROWTH_SINCE_2001[index] for index in (0, 2, 1)],
    "sexratio2011": ["0.0 ZZ Cedar", "0.6 ZZ Ash", " ZZ Birch"],
    "white2011": ["0.625 80 ZZ Ash", "1.0 7 ZZ Birch"],
    "black2011": ["0.375 80 ZZ Ash", "1.0 4 ZZ Cedar"],
}


def read_reports(spark, output):
    """Return each report's lines by report name, with tabs replaced by spaces."""
    report_dirs = Path(RevisionLog(spark, output).current()).glob("report=*")
    lines = {
        path.name.removeprefix("report="): read_output_lines(path)
        for path in report_dirs
    }
    return {name: [line.replace("\t", " ") for line in lines[name]] for name in lines}


@pytest.mark.usefixtures("as_at_scale")
def test_reports_are_sorted_and_replaced_only_on_successful_rerun(spark, tmp_path):
    lookup_path = write_text(tmp_path / "lookup.csv", COUNTY_LINES)
    output = str(tmp_path / "out")
    reports.write_reports(
        spark, write_text(tmp_path / "all.txt", CENSUS_LINES), lookup_path, output
    )
    assert read_reports(spark, output) == EXPECTED_REPORTS

    malformed_path = write_text(
        tmp_path / "damaged.txt", [make_census_line("99999", 1980, 5), "1980ZZ"]
    )
    with pytest.raises(Exception, match="malformed line: 1980ZZ"):
        reports.write_reports(spark, malformed_path, lookup_path, output)
    assert read_reports(spark, output) == EXPECTED_REPORTS

    reports.write_reports(
        spark, malformed_path, lookup_path, output, skip_malformed=True
    )
    assert read_reports(spark, output) == {"pop_stats": ["1980 ALL 5", "1980 Male 5"]}


def test_load_census_quarantines_malformed_lines_or_fails_in_strict_mode(
    spark, tmp_path
):
    malformed_lines = ["", "YEAR", f" {CENSUS_LINES[0]}"]
    census_path = write_text(tmp_path / "census.txt", CENSUS_LINES + malformed_lines)
    population.load_census(spark, census_path, str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out/records")).count() == len(
        CENSUS_LINES
    )
    assert read_output_lines(tmp_path / "out/malformed") == malformed_lines
    with pytest.raises(Exception, match="malformed line"):
        population.load_census(
            spark, census_path, str(tmp_path / "strict"), strict=True
        )


def test_load_lookup_skips_short_lines_or_fails_in_strict_mode(spark, tmp_path):
    lookup_path = write_text(
        tmp_path / "lookup.csv", [COUNTY_LINES[0], "ZZ,Twin,000,01", "ZZ,Short,00,"]
    )
    expected = [("ZZ", "Ash", "00001", 2), ("ZZ", "Twin", "00001", 2)]
    assert_same_rows(population.load_lookup(spark, lookup_path).collect(), expected)
    with pytest.raises(Exception, match="malformed line: ZZ,Short"):
        population.load_lookup(spark, lookup_path, strict=True).collect()


def test_merges_each_file_exactly_once_across_failures_and_retries(
    spark, tmp_path, monkeypatch
):
    root = tmp_path / "in"
    store = str(tmp_path / "store")
    first_file = write_text(root / "a.txt", [make_census_line("00001", 1969, 5)] * 2)
    late_lines = [
        make_census_line("00001", 1969, 1),
        make_census_line("00002", 1970, 3),
    ]
    late_file = write_text(root / "b.txt", late_lines)

    def merge_and_read_totals(*input_paths):
        population.merge_totals(spark, input_paths, str(root), store)
        return sorted(population.stored_totals(store).read(spark).collect())

    def fail_before_commit(*_):
        raise InterruptedError

    assert merge_and_read_totals(first_file) == [("00001", 1969, 10, 2, 1)]
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(revisions, "write_note", fail_before_commit)
        merge_and_read_totals(late_file)
    expected = [("00001", 1969, 11, 3, 2), ("00002", 1970, 3, 1, 1)]
    assert merge_and_read_totals(first_file, late_file) == expected
    assert merge_and_read_totals(late_file) == expected


def test_merge_deduplicates_input_files_within_batch(spark, tmp_path):
    root = tmp_path / "in"
    store = str(tmp_path / "store")
    file = write_text(root / "a.txt", [make_census_line("00001", 1969, 5)])
    population.merge_totals(spark, [file, file, str(root)], str(root), store)
    assert population.stored_totals(store).read(spark).collect() == [
        ("00001", 1969, 5, 1, 1)
    ]
