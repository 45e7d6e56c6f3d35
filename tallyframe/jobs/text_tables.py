"""Generic job that parses a space-separated table with a given schema, transforms and saves it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tallyframe.sources.layouts import INTEGER, NUMBER, TEXT, SpaceSeparatedLayout
from tallyframe.sources.sinks import write_tsv
from tallyframe.sources.text import Paths, read_lines

FIELD_TYPES = {"string": TEXT, "int": INTEGER, "double": NUMBER}


def reshape_table(
    spark: SparkSession,
    table: Paths,
    result: str,
    columns: Mapping[str, str],
    *,
    rename: Mapping[str, str] | None = None,
    add: Mapping[str, str] | None = None,
    where: str = "true",
    order_by: Sequence[str] = (),
    limit: int | None = None,
    remove: Sequence[str] = (),
    skip_malformed: bool = False,
) -> None:
    """Filter and transform a space-separated table, and write it as TSV.

    ``columns`` maps the name of each leading field to its type: ``string``, ``int`` or ``double``.
    Transformations are applied in signature order. ``add`` and ``where`` take Spark SQL
    expressions, which may reference previously added columns.
    """
    if unknown_types := set(columns.values()) - set(FIELD_TYPES):
        raise ValueError(
            f"unknown column types {sorted(unknown_types)}; use {list(FIELD_TYPES)}"
        )
    layout = SpaceSeparatedLayout(
        {name: FIELD_TYPES[type_name] for name, type_name in columns.items()}
    )
    df = layout.decode(read_lines(spark, table), skip_malformed=skip_malformed).drop(
        "raw_line"
    )
    df = df.withColumnsRenamed(dict(rename or {}))
    for name, expression in (add or {}).items():
        df = df.withColumn(name, F.expr(expression))
    df = df.filter(where)
    if order_by:
        df = df.orderBy(*order_by)
    if limit is not None:
        df = df.limit(limit)
    write_tsv(df.drop(*remove), result)
