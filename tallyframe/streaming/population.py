"""Cohort ratios updated incrementally as census files arrive."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyframe.plans.population import COHORT_AGES, RACES, demographic_aggregates
from tallyframe.sources.records import parse_census_records
from tallyframe.sources.stored import StoredTable
from tallyframe.streaming.inbox import Inbox


def cohort_ratios_table(store: str) -> StoredTable:
    """Return the table maintained by :func:`start_cohort_ratios`."""
    schema = (
        "fips string, year int, population bigint, sexratio double, white_share double, "
        "black_share double"
    )
    return StoredTable(f"{store}/ratios", schema, ["fips", "year"])


def start_cohort_ratios(
    spark: SparkSession, inbox: Inbox, store: str, ages: tuple[int, int] = COHORT_AGES
) -> StreamingQuery:
    """Maintain the sex ratio and race shares for an age range, per county and year.

    The state is a few sums per county and year, and each batch upserts only the changed rows.
    """
    records_df = parse_census_records(inbox.lines(spark), skip_malformed=True)
    cohort_df = records_df.filter(F.col("age").between(*ages))
    ratios_df = cohort_df.groupBy("fips", "year").agg(*demographic_aggregates(*RACES))
    writer = ratios_df.writeStream.outputMode("update").foreachBatch(
        cohort_ratios_table(store).upsert
    )
    return inbox.start(spark, writer, store, ages=ages)
