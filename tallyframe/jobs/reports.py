"""Jobs that build the population reports from census files and write them as sorted text."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyframe.operators.ranking import sort_ascending
from tallyframe.plans import population
from tallyframe.runtime import checkpoint
from tallyframe.sources.numbered import read_numbered_lines
from tallyframe.sources.records import parse_census_records, parse_county_entries
from tallyframe.sources.revisions import RevisionLog
from tallyframe.sources.sinks import to_tsv_line, write_partitioned_lines
from tallyframe.sources.text import Paths, read_lines

REPORT_COLUMNS = (
    "year int, sex string, state string, county string, population bigint, upyears int, "
    "measure double"
)


@dataclass(frozen=True)
class ReportSpec:
    """Output fields and sort keys for a report."""

    fields: tuple[str, ...]
    order: tuple[str, ...] = ("measure",)


# Keyed by report type. A report's name is its type, followed by its year if it has one.
REPORT_SPECS = {
    "pop_stats": ReportSpec(("year", "sex", "population"), ("year", "sex")),
    "absgrowth": ReportSpec(("state", "county", "measure")),
    "steadygrowth": ReportSpec(
        ("state", "county", "upyears", "measure"), ("upyears", "measure")
    ),
    "averagegrowth": ReportSpec(("state", "county", "upyears", "measure")),
    "sexratio": ReportSpec(("measure", "state", "county")),
    "white": ReportSpec(("measure", "population", "state", "county")),
    "black": ReportSpec(("measure", "population", "state", "county")),
}


def write_reports(
    spark: SparkSession,
    census: Paths,
    lookup: Paths,
    output: str,
    *,
    skip_malformed: bool = False,
    first_year: int = population.FIRST_YEAR,
    base_years: Sequence[int] = population.BASE_YEARS,
    year: int = population.REPORT_YEAR,
    ages: tuple[int, int] = population.COHORT_AGES,
) -> None:
    """Write the sorted population reports as TSV, in ``report=<name>`` partitions.

    All reports share one census scan, one sort and one write. A rerun replaces the previous
    reports atomically. Names in the lookup table can contain tabs but never commas, so tabs are
    encoded as commas in the output.
    """
    records = parse_census_records(
        read_lines(spark, census), skip_malformed=skip_malformed
    )
    counties = parse_county_entries(
        read_lines(spark, lookup), skip_malformed=skip_malformed
    )
    counties = checkpoint(_translate_names(counties, "\t", ","))
    summary = checkpoint(_pre_aggregate(records, year, ages))
    cohort = summary.filter("in_cohort")

    growth = population.endpoint_growth_report(summary, counties, first_year, year)
    steady_growth = checkpoint(
        population.steady_growth_report(summary, counties, base_years)
    )
    sex_ratios = population.sex_ratio_report(cohort, counties)
    race_shares = population.race_share_report(cohort, counties)
    reports = [
        _format_report_lines("pop_stats", population.subtotal_report(summary)),
        _format_report_lines("absgrowth", growth, "growth"),
        _format_report_lines(
            "steadygrowth", steady_growth, "avg_rate", F.col("base_year")
        ),
        _format_report_lines(
            "averagegrowth", steady_growth, "avg_rate", F.col("base_year")
        ),
        _format_report_lines("sexratio", sex_ratios, "sexratio", year),
        _format_report_lines(
            "white", race_shares.filter("race = 'white'"), "raceratio", year
        ),
        _format_report_lines(
            "black", race_shares.filter("race = 'black'"), "raceratio", year
        ),
    ]
    lines = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), reports)
    sorted_lines = sort_ascending(
        lines, ["report", "year", "sex", "upyears", "measure"]
    )
    with RevisionLog(spark, output).replacing() as revision_dir:
        write_partitioned_lines(
            sorted_lines.select("report", "line"), revision_dir, "report"
        )


def _translate_names(df: DataFrame, old: str, new: str) -> DataFrame:
    return df.withColumns(
        {name: F.translate(name, old, new) for name in ("state", "county")}
    )


def _pre_aggregate(records: DataFrame, year: int, ages: tuple[int, int]) -> DataFrame:
    """Aggregate to the coarsest grain that supports every report.

    The breakdown by race is only needed within the cohort.
    """
    in_cohort = population.in_cohort(year, ages)
    race_flags = [
        (in_cohort & F.col(f"is_{race}")).alias(f"is_{race}")
        for race in population.RACES
    ]
    grouped = records.groupBy(
        "fips", "year", "is_male", in_cohort.alias("in_cohort"), *race_flags
    )
    return grouped.agg(F.sum("population").alias("population"))


def _format_report_lines(
    report_type: str,
    df: DataFrame,
    measure_col: str = "measure",
    year: Column | int | None = None,
) -> DataFrame:
    """Format each row as a TSV ``line``, alongside its ``report`` name and sort keys."""
    spec = REPORT_SPECS[report_type]
    report_name = F.concat_ws("", F.lit(report_type), F.lit(year))
    df = df.withColumnRenamed(measure_col, "measure")
    line = to_tsv_line(df, spec.fields)
    return df.select(report_name.alias("report"), line.alias("line"), *spec.order)


def read_reports(spark: SparkSession, output: str) -> DataFrame:
    """Read all reports into one typed DataFrame, with per-report line numbers."""
    report_type = F.regexp_replace("report", "[0-9]+", "")
    fields = F.split("raw_line", "\t")
    columns = []
    for column in StructType.fromDDL(REPORT_COLUMNS):
        field_indices = [
            F.when(F.col("kind") == name, spec.fields.index(column.name))
            for name, spec in REPORT_SPECS.items()
            if column.name in spec.fields
        ]
        value = F.get("fields", F.coalesce(*field_indices))
        columns.append(value.try_cast(column.dataType).alias(column.name))
    lines = read_numbered_lines(spark, RevisionLog(spark, output).current(), "report")
    split_lines = lines.withColumns({"kind": report_type, "fields": fields})
    return _translate_names(
        split_lines.select("report", "line_no", *columns), ",", "\t"
    )
