"""Date parsing through a join against a lookup table of formatted dates."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.runtime import broadcast_if_small


@dataclass(frozen=True)
class DayFormat:
    """The accepted Spark datetime patterns for dates in a 100-year range.

    A string is valid only if it matches a formatted date, ignoring case. A century has 36,525
    days, so the lookup table is small enough to broadcast. A lookup is several times as fast as
    parsing, and invalid strings cost no more than valid ones.
    """

    patterns: Sequence[str]
    first_year: int = 2000

    def decode(
        self,
        df: DataFrame,
        text_col: str,
        date_col: str,
        years: tuple[int, int] | None = None,
    ) -> DataFrame:
        """Replace ``text_col`` with ``date_col``, keeping valid dates in ``years`` (inclusive)."""
        if (
            years
            and years[0] == years[1]
            and all(p.endswith("yy") for p in self.patterns)
        ):
            # This predicate can be pushed down to the Parquet scan to skip other years' row groups.
            df = df.filter(F.col(text_col).endswith(f"{years[0] % 100:02d}"))
        matched_df = self._look_up(df, text_col, years, "inner")
        return matched_df.select(
            [F.col("_day").alias(date_col) if c == text_col else c for c in df.columns]
        )

    def unreadable(self, df: DataFrame, text_col: str) -> DataFrame:
        """Return the rows whose ``text_col`` is null or not a valid date, unchanged."""
        return self._look_up(df, text_col, None, "anti")

    def _look_up(
        self, df: DataFrame, text_col: str, years: tuple[int, int] | None, how: str
    ) -> DataFrame:
        calendar = self._calendar(
            df.sparkSession, *(years or (date.min.year, date.max.year))
        )
        return df.join(calendar, F.lower(text_col) == F.col("_spelling"), how)

    def _calendar(
        self, spark: SparkSession, first_year: int, last_year: int
    ) -> DataFrame:
        start_date = date(max(first_year, self.first_year), 1, 1)
        end_date = date(min(last_year, self.first_year + 99), 12, 31)
        n_days = max((end_date - start_date).days + 1, 0)
        date_strings = F.array(
            [F.lower(F.date_format("_day", pattern)) for pattern in self.patterns]
        )
        calendar = (
            spark.range(n_days, numPartitions=1)
            .selectExpr(f"date_add(date '{start_date}', int(id)) as _day")
            .withColumn("_spelling", F.explode(F.array_distinct(date_strings)))
        )
        return broadcast_if_small(calendar, n_days * len(self.patterns))
