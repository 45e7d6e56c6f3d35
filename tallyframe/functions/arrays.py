"""Expressions for array columns, including vectors and matrices."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Optional column metadata key for the maximum length of an array column.
MAX_LENGTH = "max_length"
# Maximum matrix width to unroll, and the number of matrix elements per generated method.
MAX_SPELLED_WIDTH, CELLS_PER_METHOD = 16, 24


def prevent_inlining(value: Column) -> Column:
    """Wrap an expression in a generator to prevent inlining, leaving its value unchanged.

    Catalyst inlines a column's expression into every filter and lambda that references it, which
    would repeat expensive work such as a split, a regex match or an array traversal.
    """
    return F.explode(F.array(value))


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array of numbers, strings or nested arrays from one JSON literal of any length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def array_sum(array_col: str, result_type: str = "double") -> Column:
    """Sum an array's elements from left to right."""
    return F.expr(_sum_sql(array_col, result_type))


def dot_product(left: str, right: str, result_type: str = "double") -> Column:
    """Compute the dot product of two vectors of equal length."""
    return F.expr(_dot_product_sql(left, right, result_type))


def reshape_to_rows(matrix: str, width: Column | str) -> Column:
    """Reshape a flattened square matrix into an array of rows. Null input returns null."""
    width = F.col(width) if isinstance(width, str) else width
    row_starts = F.sequence(F.lit(1), F.array_size(matrix), width)
    return F.transform(row_starts, lambda start: F.slice(matrix, start, width))


def transpose(matrix: str, width: str) -> Column:
    """Transpose a flattened square matrix."""
    return F.expr(
        f"transform({matrix}, (_, i) -> {matrix}[i % {width} * {width} + i div {width}])"
    )


def quadratic_form(vector: str, matrix: str) -> Column:
    """Compute ``v^T M v`` with a per-row matrix, skipping zero entries of ``v``."""
    term = f"(entry, matrix_row) -> if(entry = 0, 0D, entry * {_dot_product_sql('matrix_row', vector)})"
    return F.expr(_sum_sql(f"zip_with({vector}, {matrix}, {term})"))


def with_quadratic_form(
    df: DataFrame, vector: str, matrix: str, output_col: str
) -> DataFrame:
    """Add a :func:`quadratic_form` column, unrolled for codegen if vectors are known to be short.

    Spark interprets lambdas row by row, so higher-order functions are only used as a fallback
    when the ``MAX_LENGTH`` metadata is missing or too large.
    """
    width = df.schema[vector].metadata.get(MAX_LENGTH)
    if width is None or width > MAX_SPELLED_WIDTH:
        return df.withColumn(output_col, quadratic_form(vector, matrix))

    entry_cols = [f"_entry{i}" for i in range(width)]

    def build_term(row: int) -> str:
        cells = (
            f"coalesce(get({matrix}[{row}], {i}), 0D) * {x}"
            for i, x in enumerate(entry_cols)
        )
        return (
            f"if({entry_cols[row]} = 0, 0D, {entry_cols[row]} * ({' + '.join(cells)}))"
        )

    fields = (
        f"coalesce(double(get({vector}, {i})), 0D) as {x}"
        for i, x in enumerate(entry_cols)
    )
    df = df.selectExpr("*", f"inline(array(struct({', '.join(fields)})))")
    total, n_rows = "0D", CELLS_PER_METHOD // width
    for start in range(0, width, n_rows):
        sum_expr = " + ".join(
            [total, *map(build_term, range(start, min(start + n_rows, width)))]
        )
        df = df.withColumn(output_col, prevent_inlining(F.expr(sum_expr)))
        total = output_col
    return df.drop(*entry_cols)


def fixed_quadratic_form(
    vector: Sequence[Column], matrix: Sequence[Sequence[float]]
) -> Column:
    """Compute ``v^T M v`` for a constant matrix, using plain arithmetic that supports codegen."""
    if (
        not vector
        or len(matrix) != len(vector)
        or any(len(row) != len(vector) for row in matrix)
    ):
        raise ValueError("the matrix must be square and as wide as the vector")
    terms = (
        left * float(coefficient) * right
        for left, row in zip(vector, matrix)
        for right, coefficient in zip(vector, row)
    )
    return reduce(add, terms)


def join_with_commas(values: Column) -> Column:
    """Format a numeric array as a comma-separated string, such as ``0,3,12``."""
    return F.array_join(values.cast("array<string>"), ",")


def _sum_sql(array_expr: str, result_type: str = "double") -> str:
    zero, term = (f"cast({value} as {result_type})" for value in ("0", "term"))
    return f"aggregate({array_expr}, {zero}, (total, term) -> total + {term})"


def _dot_product_sql(left: str, right: str, result_type: str = "double") -> str:
    return _sum_sql(f"zip_with({left}, {right}, (a, b) -> a * b)", result_type)
