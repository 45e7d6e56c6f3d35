"""Growth metrics for panel data, which has one value per entity and period."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyframe.functions.numbers import growth_rate


@dataclass(frozen=True)
class Panel:
    """Holds the column names of a panel dataset and computes its growth metrics.

    Inputs must be pre-aggregated to one row per entity and period. An entity's window is therefore
    bounded by the number of periods, regardless of how many raw rows the entity had.
    """

    entity: tuple[str, ...]
    period: str
    value: str

    @property
    def _history(self) -> WindowSpec:
        return Window.partitionBy(*self.entity).orderBy(self.period)

    def with_growth(self, totals: DataFrame) -> DataFrame:
        """Add ``prev_<period>`` and the ``growth`` since then. Gaps aren't filled or annualised."""
        prev_value = F.lag(self.value).over(self._history)
        return totals.select(
            "*",
            F.lag(self.period).over(self._history).alias(f"prev_{self.period}"),
            growth_rate(F.col(self.value), prev_value).alias("growth"),
        )

    def with_baseline(self, totals: DataFrame) -> DataFrame:
        """Add the first non-zero value to date as ``baseline``, and its ``baseline_<period>``."""
        running_window = self._history.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )

        def get_at_baseline(col_name: str) -> Column:
            return F.first(F.when(F.col(self.value) != 0, F.col(col_name)), True).over(
                running_window
            )

        return totals.select(
            "*",
            get_at_baseline(self.period).alias(f"baseline_{self.period}"),
            get_at_baseline(self.value).alias("baseline"),
        )

    def with_rate_since_reset(
        self, totals: DataFrame, base_period: Column | int | None
    ) -> DataFrame:
        """Add the latest reset as ``reset_<period>`` and each later period's growth as ``rate``.

        A series resets at its first period, after a zero value, and at ``base_period`` if present.
        Rows up to and including the latest reset are kept with a null rate.
        """
        period = F.col(self.period)
        reset_col = f"reset_{self.period}"
        is_reset = F.col("growth").isNull() | (period == base_period)
        full_window = self._history.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return (
            self.with_growth(totals)
            .withColumn(reset_col, F.max(F.when(is_reset, period)).over(full_window))
            .withColumn("rate", F.when(period > F.col(reset_col), F.col("growth")))
            .select(*totals.columns, reset_col, "rate")
        )

    def steady_growth(
        self, totals: DataFrame, base_period: Column | int | None = None
    ) -> DataFrame:
        """Return each entity's period count, plus its increases and mean non-zero rate since reset."""
        rate = F.col("rate")
        return (
            self.with_rate_since_reset(totals, base_period)
            .groupBy(*self.entity)
            .agg(
                F.count("*").cast("int").alias("n_periods"),
                F.count_if(rate > 0).cast("int").alias("up_periods"),
                F.avg(F.when(rate != 0, rate)).alias("avg_rate"),
            )
        )

    def endpoint_growth(self, totals: DataFrame, start: int, end: int) -> DataFrame:
        """Return each entity's ``growth`` from its first non-zero value since ``start`` to ``end``.

        Growth is 0 if the entity has no value at ``end``. Otherwise, a missing base yields null.
        """
        period = F.col(self.period)
        value = F.col(self.value)
        base_value = F.min_by(value, F.when((value != 0) & (period < end), period))
        end_value = F.max(F.when(period == end, value))
        growth = F.when(end_value.isNull(), 0.0).otherwise(
            growth_rate(end_value, base_value)
        )
        in_range = totals.filter(period.between(start, end))
        return in_range.groupBy(*self.entity).agg(growth.alias("growth"))

    def trend_forecast(
        self, totals: DataFrame, train_until: int, target: int
    ) -> DataFrame:
        """Fit a log-linear trend to each entity's positive values and forecast period ``target``.

        Periods are measured relative to the target, so the intercept is the log of the forecast.
        """
        period = F.col(self.period)
        value = F.col(self.value)
        log_value = F.when((period <= train_until) & (value > 0), F.log(value))
        offset = period - target
        return totals.groupBy(*self.entity).agg(
            F.count(log_value).cast("int").alias("n_periods"),
            F.regr_slope(log_value, offset).alias("slope"),
            F.exp(F.regr_intercept(log_value, offset)).alias("forecast"),
            F.max(F.when(period == target, value)).alias("actual"),
        )
