"""Jobs that enumerate allocations and rank proposed holdings by risk."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.arrays import prevent_inlining, fixed_quadratic_form
from tallyframe.functions.numbers import cents, exact_cents, is_finite
from tallyframe.operators.ranking import with_rank
from tallyframe.operators.weighted_sums import create_problem
from tallyframe.plans.budgets import (
    allocations,
    to_weighted_sum_problems,
    is_valid_request,
)
from tallyframe.plans.risk import RISK_DECIMALS
from tallyframe.runtime import new_shared_path
from tallyframe.sources.records import vector_layout
from tallyframe.sources.sinks import write_lines
from tallyframe.sources.tables import SCHEMAS, table_path
from tallyframe.sources.text import Paths, read_lines

# Default risk matrix, for holdings of four stocks.
DEFAULT_MATRIX = (
    (0.448, 0.177, 0.0, 0.017),
    (0.177, 0.393, 0.177, 0.237),
    (0.0, 0.177, 0.237, 0.06),
    (0.017, 0.237, 0.06, 0.19),
)


def write_allocations(spark: SparkSession, requests: str, output: str) -> None:
    """Write the allocations for a Parquet table of requests to ``<output>/allocations``.

    Each tab-separated line contains the request id and one share count per stock. Requests that
    are invalid, or whose cash overflows a decimal, are written unchanged to ``<output>/rejected``.
    """
    requests_df = _read_requests(spark, requests)
    line = F.concat_ws("\t", "request_id", F.col("counts").cast("array<string>"))
    allocations(to_weighted_sum_problems(requests_df)).select(line).write.text(
        f"{output}/allocations"
    )
    is_rejected = ~is_valid_request() | exact_cents(F.col("cash")).isNull()
    requests_df.filter(is_rejected).write.parquet(f"{output}/rejected")


def read_allocations(spark: SparkSession, requests: str, output: str) -> DataFrame:
    """Read the output of :func:`write_allocations` and compute costs from the request prices."""
    fields = F.split("raw_line", "\t", 2)
    allocations_df = read_lines(spark, f"{output}/allocations").select(
        fields[0].cast("bigint").alias("request_id"),
        F.translate(fields[1], "\t", ",").alias("shares"),
    )
    prices = _read_requests(spark, requests).select(
        "request_id", F.transform("stocks.price", cents).alias("prices")
    )
    amount_sql = (
        "(n, price) -> if(n = '0', 0, try_multiply(try_cast(n as bigint), price))"
    )
    amounts_sql = f"zip_with(split(shares, ','), prices, {amount_sql})"
    cost_sql = f"aggregate({amounts_sql}, 0L, (total, term) -> try_add(total, term)) as cost_cents"
    return allocations_df.join(prices, "request_id").selectExpr(
        "request_id", "shares", cost_sql
    )


def _read_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["invest_requests"]).parquet(path)


def portfolio_allocations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all allocations for each budget in the request table, and read them back."""
    output = output or new_shared_path(spark, "allocations")
    requests_path = table_path(data_dir, "invest_requests")
    write_allocations(spark, requests_path, output)
    return read_allocations(spark, requests_path, output)


def allocate_budget(
    spark: SparkSession,
    prices: Sequence[float],
    cash: float,
    max_error: float,
    result: str,
    *,
    positive: bool = False,
) -> None:
    """Write one budget's allocations as TSV share counts, readable by ``rank_holdings``."""
    allocations_df = allocations(
        create_problem(spark, prices, cash, max_error), min_count=int(positive)
    )
    allocations_df.select(
        F.concat_ws("\t", F.col("counts").cast("array<string>"))
    ).write.text(result)


def rank_holdings(
    spark: SparkSession,
    holdings: Paths,
    matrix: Sequence[Sequence[float]] = DEFAULT_MATRIX,
    *,
    skip_malformed: bool = False,
) -> DataFrame:
    """Compute ``risk`` and ``risk_rank`` for each line of share counts, ranking lowest risk first.

    A line is malformed if its field count differs from the matrix dimension. Lines whose risk
    overflows are dropped.
    """
    layout = vector_layout(len(matrix))
    risk = fixed_quadratic_form([F.col(name) for name in layout.fields], matrix)
    scored_df = (
        layout.decode(read_lines(spark, holdings), skip_malformed=skip_malformed)
        .select(
            "raw_line", prevent_inlining(F.round(risk, RISK_DECIMALS)).alias("risk")
        )
        .filter(is_finite("risk"))
    )
    return with_rank(scored_df, ["risk"], "risk_rank")


def write_ranking(
    spark: SparkSession,
    holdings: Paths,
    result: str,
    matrix: Sequence[Sequence[float]] = DEFAULT_MATRIX,
    *,
    skip_malformed: bool = False,
) -> None:
    """Write the full ``rank_holdings`` result as tab-separated rank, risk and share counts."""
    ranked_df = rank_holdings(spark, holdings, matrix, skip_malformed=skip_malformed)
    write_lines(
        ranked_df.select(F.concat_ws("\t", "risk_rank", "risk", "raw_line")), result
    )
