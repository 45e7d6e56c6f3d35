"""Reading typed fields from lines. All lines are made up for the tests, the broken ones too."""

from datetime import date

import pytest
from pyspark.errors import PySparkException

from tallyframe.sources import records
from tallyframe.sources.days import DayFormat
from tallyframe.sources.layouts import (
    TEXT,
    DelimitedLayout,
    FixedWidthLayout,
    FixedWidthField,
)
from tests.support import assert_same_rows, create_df

CENSUS_RECORD = "2011CA06037991010500001234"

# For each layout, map input lines to their expected fields, or to None if malformed.
LAYOUT_CASES = {
    "census": (
        records.CENSUS_LAYOUT,
        {
            CENSUS_RECORD: (2011, "CA", "06037", 1, 0, 1, 5, 1234),
            f"{CENSUS_RECORD} später": (2011, "CA", "06037", 1, 0, 1, 5, 1234),
            "0001é😀 6037ßß2990000000000"[:26]: (1, "é😀", " 6037", 2, 9, 9, 0, 0),
            CENSUS_RECORD[:25]: None,
            CENSUS_RECORD[:25] + " ": None,
            CENSUS_RECORD[:18] + "-0001234": None,
            "٢" + CENSUS_RECORD[1:]: None,
            "": None,
        },
    ),
    "message": (
        records.MESSAGE_LAYOUT,
        {
            "0\tu\t a \tnow\textra": (0, "u", " a ", "now"),
            "007\t\t\tnow\t\t": (7, "", "", "now"),
            "1\tu\tbody\t\t\tlate": (1, "u", "body", ""),
            "1\tu\tbody\t\t\t": None,
            "1\tu\tbody": None,
            "9223372036854775808\tu\tbody\tnow": None,
            "1.0\tu\tbody\tnow": None,
        },
    ),
    "vector": (
        records.vector_layout(2),
        {
            " 1. \t-.5e1\t\t": (1.0, -5.0),
            "1\t2\t\t3": None,
            "1\t2\t ": None,
            "1\t": None,
            "1\tNaN": None,
            "1\t1e999": None,
            "1\t2d": None,
        },
    ),
    "employee": (
        records.EMPLOYEE_LAYOUT,
        {
            "  bo   +21 \t 1e3\x01 note": ("bo", 21, 1000.0),
            "a\tb 21 5": ("a\tb", 21, 5.0),
            "bo\t21\t5": None,
            "bo 21.0 5": None,
            "bo 2147483648 5": None,
        },
    ),
}


def create_raw_lines_df(spark, lines):
    return create_df(spark, "raw_line string", lines)


@pytest.mark.parametrize(("layout", "cases"), LAYOUT_CASES.values(), ids=LAYOUT_CASES)
def test_each_line_is_decoded_or_reported_as_malformed(spark, layout, cases):
    lines_df = create_raw_lines_df(spark, cases)
    decoded = {
        row[0]: row[1:]
        for row in layout.decode(lines_df, skip_malformed=True).collect()
    }
    assert decoded == {line: fields for line, fields in cases.items() if fields}
    assert {line for (line,) in layout.malformed(lines_df).collect()} == set(
        cases
    ) - set(decoded)
    with pytest.raises(PySparkException, match="malformed line"):
        layout.decode(lines_df).count()


def test_parses_census_codes_into_flags_and_ages(spark):
    parsed_df = records.parse_census_records(
        create_raw_lines_df(spark, [CENSUS_RECORD, "1969CA06037992190000000007"])
    )
    assert parsed_df.collect() == [
        (2011, "CA", "06037", True, False, False, True, 20, 1234),
        (1969, "CA", "06037", False, True, True, False, -5, 7),
    ]


def test_county_codes_preserve_leading_zeros(spark):
    entries_df = records.parse_county_entries(
        create_raw_lines_df(spark, ['CA,"Los Angeles" ,06,037,,'])
    )
    assert entries_df.collect() == [("CA", '"Los Angeles" ', "06037")]


def test_rejects_invalid_layouts():
    with pytest.raises(ValueError, match="overlaps"):
        FixedWidthLayout([FixedWidthField("a", 1, 3), FixedWidthField("b", 3, 1)])
    with pytest.raises(ValueError, match="separator"):
        DelimitedLayout({"a": TEXT}, separator="d")


def test_parses_only_valid_dates_in_exact_format(spark):
    valid_dates = {"3-jun-13": date(2013, 6, 3), "03-JUN-13": date(2013, 6, 3)}
    valid_dates |= {"29-Feb-00": date(2000, 2, 29), "31-dec-99": date(2099, 12, 31)}
    invalid_dates = [None, "", "29-feb-13", "0-jan-13", "003-jun-13", " 3-jun-13"]
    invalid_dates += ["3-june-13", "3-jun-2013"]
    input_df = create_df(
        spark, "text string", [*valid_dates, *invalid_dates]
    ).selectExpr("text as given", "text")
    assert (
        dict(records.QUOTE_DATE_FORMAT.decode(input_df, "text", "day").collect())
        == valid_dates
    )
    invalid_df = records.QUOTE_DATE_FORMAT.unreadable(input_df, "text")
    assert_same_rows(invalid_df.collect(), zip(invalid_dates, invalid_dates))


@pytest.mark.parametrize(
    ("years", "n_days"), [(None, 2), ((1999, 1999), 1), ((1899, 1899), 0)]
)
def test_supports_custom_date_formats_and_pivot_year(spark, years, n_days):
    date_format = DayFormat(["yyyy-MM-dd", "d/M/yy"], first_year=1950)
    input_df = create_df(spark, "text string", ["2013-06-03", "31/12/99", "3-jun-13"])
    assert date_format.decode(input_df, "text", "day", years).count() == n_days
