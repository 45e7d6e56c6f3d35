"""Population reports: totals, growth and cohort demographics by county, state and year.

The first half defines source-independent transformations over census records and the county
lookup. The second half defines the queries, which read the tables and apply those transformations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.aggregates import ratio_to_rest, ratio_to_total, sum_where
from tallyframe.operators.clustering import kmeans
from tallyframe.operators.grouping import (
    ordered_fold,
    collect_sorted_list,
    aggregate_with_subtotals,
    with_group_total,
)
from tallyframe.operators.panel import Panel
from tallyframe.operators.ranking import with_row_number, with_rank
from tallyframe.operators.triples import find_pythagorean_triples
from tallyframe.runtime import checkpoint
from tallyframe.sources.records import (
    filter_census_lines,
    parse_census_records,
    parse_county_entries,
)
from tallyframe.sources.tables import read_table

# Default years, age range and races for the reports.
FIRST_YEAR = 1969
REPORT_YEAR = 2011
BASE_YEARS = (1969, 2001)
COHORT_AGES = (20, 40)
RACES = ("white", "black")

COUNTY_PANEL = Panel(entity=("fips",), period="year", value="population")


def in_cohort(year: int, age_range: tuple[int, int]) -> Column:
    """Return a predicate matching records in the given year and inclusive age range."""
    return (F.col("year") == year) & F.col("age").between(*age_range)


def demographic_aggregates(*groups: str) -> list[Column]:
    """Return aggregates for total population, male-to-female ratio and each group's share."""
    return [
        F.sum("population").alias("population"),
        ratio_to_rest(F.col("is_male"), "population").alias("sexratio"),
        *(
            ratio_to_total(F.col(f"is_{g}"), "population").alias(f"{g}_share")
            for g in groups
        ),
    ]


def county_totals(records: DataFrame) -> DataFrame:
    """Sum population by county and year, omitting years in which a county has no records."""
    return records.groupBy("fips", "year").agg(F.sum("population").alias("population"))


def subtotal_report(records: DataFrame) -> DataFrame:
    """Sum population by year and sex, with an ``ALL`` subtotal per year and no grand total."""
    labelled = records.withColumn(
        "sex", F.when(F.col("is_male"), "Male").otherwise("Female")
    )
    return aggregate_with_subtotals(
        labelled, ["year"], "sex", F.sum("population").alias("population")
    )


def endpoint_growth_report(
    records: DataFrame, lookup: DataFrame, start_year: int, end_year: int
) -> DataFrame:
    """Compute relative growth between two years for each county in the lookup."""
    growth = COUNTY_PANEL.endpoint_growth(county_totals(records), start_year, end_year)
    return growth.join(lookup, "fips").select("state", "county", "growth")


def steady_growth_report(
    records: DataFrame, lookup: DataFrame, base_years: Sequence[int]
) -> DataFrame:
    """Compute each county's number of growth years and mean growth rate since each base year.

    Only counties in the lookup are included.
    """
    totals = county_totals(records).withColumn(
        "base_year", F.explode(F.lit(list(base_years)))
    )
    panel = Panel(entity=("base_year", "fips"), period="year", value="population")
    return (
        panel.steady_growth(totals, F.col("base_year"))
        .join(lookup, "fips")
        .select(
            "base_year",
            "state",
            "county",
            F.col("up_periods").alias("upyears"),
            "avg_rate",
        )
    )


def sex_ratio_report(cohort: DataFrame, lookup: DataFrame) -> DataFrame:
    """Compute a cohort's male-to-female ratio per county in the lookup (null if no females)."""
    ratios = cohort.groupBy("fips").agg(*demographic_aggregates())
    return ratios.join(lookup, "fips").select("sexratio", "state", "county")


def race_share_report(cohort: DataFrame, lookup: DataFrame) -> DataFrame:
    """Compute each race's share of a cohort per county in the lookup.

    Races with no records in a county are omitted for that county.
    """
    totals = cohort.groupBy("fips").agg(
        F.sum("population").alias("population"),
        *(
            F.sum(F.when(F.col(f"is_{race}"), F.col("population"))).alias(race)
            for race in RACES
        ),
    )
    return (
        totals.unpivot(["fips", "population"], list(RACES), "race", "head_count")
        .dropna(subset="head_count")
        .withColumn("raceratio", F.try_divide("head_count", "population"))
        .join(lookup, "fips")
        .select("race", "raceratio", "population", "state", "county")
    )


def _read_census_records(spark: SparkSession, data_dir: str, *years: int) -> DataFrame:
    """Read census records for the given years, or for all years if none are given."""
    lines = read_table(spark, data_dir, "census_lines")
    return parse_census_records(
        filter_census_lines(lines, *years) if years else lines, skip_malformed=True
    )


def _read_county_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_county_entries(
        read_table(spark, data_dir, "county_lines"), skip_malformed=True
    )


def population_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return population by year and sex with yearly subtotals, numbered in report order."""
    report = subtotal_report(_read_census_records(spark, data_dir))
    return with_row_number(report.orderBy("year", "sex"), "sort_pos")


def county_endpoint_growth(
    spark: SparkSession,
    data_dir: str,
    start_year: int = FIRST_YEAR,
    end_year: int = REPORT_YEAR,
) -> DataFrame:
    """Rank counties by relative growth between two years, in ascending order."""
    report = endpoint_growth_report(
        _read_census_records(spark, data_dir),
        _read_county_lookup(spark, data_dir),
        start_year,
        end_year,
    )
    return with_rank(report, ["growth"], "sort_rank")


def county_steady_growth(
    spark: SparkSession, data_dir: str, base_years: Sequence[int] = BASE_YEARS
) -> DataFrame:
    """Rank counties by number of growth years and by mean growth rate since each base year."""
    report = steady_growth_report(
        _read_census_records(spark, data_dir),
        _read_county_lookup(spark, data_dir),
        base_years,
    )
    report = with_rank(
        report, ["upyears", "avg_rate"], "steady_rank", within=["base_year"]
    )
    return with_rank(report, ["avg_rate"], "average_rank", within=["base_year"])


def county_sex_ratio(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    age_range: tuple[int, int] = COHORT_AGES,
) -> DataFrame:
    """Rank counties by male-to-female ratio for the given year and age range."""
    cohort = _read_census_records(spark, data_dir, year).filter(
        in_cohort(year, age_range)
    )
    return with_rank(
        sex_ratio_report(cohort, _read_county_lookup(spark, data_dir)),
        ["sexratio"],
        "sort_rank",
    )


def county_race_share(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    age_range: tuple[int, int] = COHORT_AGES,
) -> DataFrame:
    """Rank counties by white and by Black population share for the given year and age range."""
    cohort = _read_census_records(spark, data_dir, year).filter(
        in_cohort(year, age_range)
    )
    report = race_share_report(cohort, _read_county_lookup(spark, data_dir))
    return with_rank(report, ["raceratio"], "sort_rank", within=["race"])


def county_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute racial composition and the Gini-Simpson diversity index by county and year.

    The index is the probability that two randomly drawn residents belong to different groups.
    """
    is_white = F.col("is_white")
    is_black = F.col("is_black")
    groups = {"white": is_white, "black": is_black, "other": ~is_white & ~is_black}
    group_totals = [
        sum_where(cond, "population").alias(name) for name, cond in groups.items()
    ]
    total = sum(F.col(name) for name in groups)
    simpson_index = sum(F.try_divide(name, total) ** 2 for name in groups)
    return (
        _read_census_records(spark, data_dir)
        .groupBy("fips", "year")
        .agg(*group_totals)
        .withColumn("white_black_ratio", F.try_divide("white", "black"))
        .withColumn("diversity", 1 - simpson_index)
    )


def county_yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each county's growth relative to its previous reported year."""
    return COUNTY_PANEL.with_growth(
        county_totals(_read_census_records(spark, data_dir))
    )


def county_baseline_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each county's population as a multiple of its first non-zero total."""
    indexed = COUNTY_PANEL.with_baseline(
        county_totals(_read_census_records(spark, data_dir))
    )
    return indexed.withColumn("relative_size", F.try_divide("population", "baseline"))


def county_rates_since_reset(
    spark: SparkSession, data_dir: str, base_year: int = 2001
) -> DataFrame:
    """Collect each county's yearly growth rates since its latest reset year, newest first."""
    totals = county_totals(_read_census_records(spark, data_dir))
    return (
        COUNTY_PANEL.with_rate_since_reset(totals, base_year)
        .groupBy("fips", "reset_year")
        .agg(
            F.max_by("population", "year").alias("last_population"),
            F.reverse(
                F.array_compact(collect_sorted_list(["year"], "rate")["rate"])
            ).alias("rates"),
        )
    )


def county_growth_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each county's current and longest growth streaks over its reported years."""

    def build_state(current: Column, longest: Column) -> Column:
        return F.struct(
            current.alias("current_streak"), longest.alias("longest_streak")
        )

    def update_state(acc: Column, growth: Column) -> Column:
        current = F.when(growth > 0, acc["current_streak"] + 1).otherwise(0)
        return build_state(current, F.greatest(current, acc["longest_streak"]))

    streaks = ordered_fold(
        "year", "growth", build_state(F.lit(0), F.lit(0)), update_state
    )
    by_county = county_yearly_growth(spark, data_dir).groupBy("fips")
    return by_county.agg(streaks.alias("streaks")).select("fips", "streaks.*")


def county_share_of_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each county's share of its state's population by year."""
    by_county = _read_census_records(spark, data_dir).groupBy("year", "state", "fips")
    totals = checkpoint(by_county.agg(F.sum("population").alias("population")))
    state_total = F.sum("population").alias("state_population")
    return with_group_total(totals, ["year", "state"], state_total).withColumn(
        "share", F.try_divide("population", "state_population")
    )


def state_cohort_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sex ratio and white, Black and Hispanic shares by state, year and age band."""
    by_cohort = _read_census_records(spark, data_dir).groupBy("state", "year", "age")
    return by_cohort.agg(*demographic_aggregates("white", "black", "hispanic"))


def county_lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the county lookup for missing or duplicate join keys that drop or duplicate rows."""
    record_counts = (
        _read_census_records(spark, data_dir)
        .groupBy("fips")
        .agg(F.count("*").alias("n_records"), F.sum("population").alias("population"))
    )
    lookup_counts = (
        _read_county_lookup(spark, data_dir)
        .groupBy("fips")
        .agg(F.count("*").alias("n_entries"))
    )
    status = (
        F.when(F.col("n_records") == 0, "unused")
        .when(F.col("n_entries") == 0, "unlisted")
        .when(F.col("n_entries") == 1, "matched")
        .otherwise("doubled")
    )
    coverage = record_counts.join(lookup_counts, "fips", "full").fillna(0)
    return coverage.select(
        "fips", "n_records", "n_entries", "population", status.alias("status")
    )


def county_trend_forecast(
    spark: SparkSession,
    data_dir: str,
    train_until: int = 2001,
    target_year: int = REPORT_YEAR,
) -> DataFrame:
    """Return each county's trend-based population forecast alongside the actual value.

    Counties with fewer than three years of training data are excluded.
    """
    totals = county_totals(_read_census_records(spark, data_dir))
    forecasts = COUNTY_PANEL.trend_forecast(totals, train_until, target_year)
    return forecasts.withColumnRenamed("n_periods", "n_years").filter("n_years >= 3")


def county_growth_clusters(
    spark: SparkSession,
    data_dir: str,
    years: tuple[int, int, int] = (FIRST_YEAR, 1990, REPORT_YEAR),
    k: int = 5,
) -> DataFrame:
    """Cluster counties with k-means on log growth before and after the middle of three years."""
    labels = ("start", "middle", "end")
    totals = [
        sum_where(F.col("year") == y, "population").alias(s)
        for s, y in zip(labels, years)
    ]
    start, middle, end = map(F.col, labels)
    features = (
        _read_census_records(spark, data_dir, *years)
        .groupBy("fips")
        .agg(*totals)
        .filter(F.least(*labels) > 0)
        .select(
            "fips",
            F.log(F.try_divide(middle, start)).alias("early_growth"),
            F.log(F.try_divide(end, middle)).alias("late_growth"),
        )
    )
    total_growth = F.col("early_growth") + F.col("late_growth")
    clustered = kmeans(
        features, ["early_growth", "late_growth"], k, [total_growth, "fips"]
    )
    centroid = F.col("centre")
    return clustered.withColumns(
        {"centre_early": centroid[0], "centre_late": centroid[1]}
    ).drop(centroid)


def head_count_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Pythagorean triples among the distinct population values in the census records."""
    return find_pythagorean_triples(_read_census_records(spark, data_dir), "population")
