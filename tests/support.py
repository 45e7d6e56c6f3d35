"""Test helpers for building input tables and comparing results."""

import math
import re
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyframe.sources.tables import SCHEMAS, table_path


def _build_arrow_table(schema_ddl, rows):
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [
        dict(zip(schema.names, row if isinstance(row, tuple) else (row,)))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_df(spark, schema_ddl, rows):
    """Create a DataFrame from tuples, or from bare values for a single-column schema."""
    return spark.createDataFrame(_build_arrow_table(schema_ddl, rows))


def write_parquet(path, table_name, rows):
    """Write rows (see :func:`create_df`) to Parquet using the named input table's schema."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_build_arrow_table(SCHEMAS[table_name], rows), path)
    return str(path)


def write_text(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_output_lines(output_dir):
    """Read all lines from a Spark output directory's part files, in file name order."""
    part_files = sorted(Path(str(output_dir).removeprefix("file:")).glob("part-*"))
    return "".join(path.read_text(encoding="utf-8") for path in part_files).split("\n")[
        :-1
    ]


def get_query_plan(frame, mode="formatted"):
    """Return ``explain`` output without printing it, as tests call this from multiple threads."""
    explain = frame.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(frame._jdf.queryExecution(), mode)


def assert_scalable_plan(frame):
    """Assert the plan has no Cartesian product, nested loop join or row-at-a-time Python UDF."""
    plan = get_query_plan(frame, "simple")
    assert re.findall("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan) == []


@contextmanager
def checking_checkpoints(spark, check=assert_scalable_plan):
    """Call ``check`` on each DataFrame before it is checkpointed within this context."""
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def check_and_checkpoint(frame, *args):
        check(frame)
        return original_checkpoint(frame, *args)

    with patch.object(df_class, "checkpoint", check_and_checkpoint):
        yield


def get_combined_query_plan(spark, build_df):
    """Concatenate the plans of all DataFrames that ``build_df`` checkpoints and of its result."""
    plans = []
    with checking_checkpoints(spark, lambda frame: plans.append(get_query_plan(frame))):
        result_df = build_df()
    return "\n".join([*plans, get_query_plan(result_df)])


def make_census_line(
    fips, year, population, sex=1, race=1, age=20, state="ZZ", origin=0
):
    return f"{year:04d}{state}{fips:>5}99{race}{origin}{sex}{age // 5 + 1:02d}{population:08d}"


class InputTables:
    """A directory of input tables that can be queried with both Spark and DuckDB."""

    def __init__(self, spark, data_dir):
        self.spark, self.folder = spark, str(data_dir)
        self.duckdb = duckdb.connect()
        for name in SCHEMAS:
            path = table_path(self.folder, name)
            file_pattern = f"{path}/*.parquet" if Path(path).is_dir() else path
            self.duckdb.read_parquet(file_pattern).create_view(name)

    @classmethod
    def build(cls, spark, data_dir, **rows):
        """Create input tables from rows keyed by table name. Omitted tables are empty."""
        for name in SCHEMAS:
            write_parquet(table_path(str(data_dir), name), name, rows.get(name, []))
        return cls(spark, data_dir)

    def run(self, query, **kwargs):
        result_df = query(self.spark, self.folder, **kwargs)
        assert_scalable_plan(result_df)
        return result_df

    def sql(self, statement):
        return self.duckdb.sql(statement).fetchall()

    def assert_matches(self, frame, statement):
        """Assert the DataFrame's columns and rows match the SQL result, ignoring row order."""
        expected = self.duckdb.sql(statement)
        assert frame.columns == expected.columns
        assert_same_rows(frame.collect(), expected.fetchall())


def assert_same_rows(actual, expected):
    """Assert the rows are equal as multisets, within floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    mismatches = [
        (a, e) for a, e in zip(actual, expected) if a != e and not _approx_equal(a, e)
    ]
    assert mismatches[:3] == []
    assert len(actual) == len(expected)


def _sort_key(row):
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    ]


def _approx_equal(actual, expected):
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            map(_approx_equal, actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-13)
    return actual == expected
