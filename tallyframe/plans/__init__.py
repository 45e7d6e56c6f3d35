"""Named queries, with one module per subject area.

Each query takes a SparkSession and the input data directory and returns a DataFrame. Each module
has a companion ``*_sql`` module with equivalent DuckDB SQL, which the tests use as a reference.
"""
