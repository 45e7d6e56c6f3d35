"""Count-min sketches (Cormode and Muthukrishnan, 2005) stored as DataFrames of counters.

This representation lets any number of sketches be built in one aggregation, merged in another and
queried with joins. During a build, each task shuffles at most one row per counter.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyframe.filesystem import read_text_file, write_note
from tallyframe.operators.joins import null_safe_join
from tallyframe.runtime import broadcast_if_small, checkpoint_and_count

HASH_NAMES = ("xxhash64", "md5")


@dataclass(frozen=True)
class SketchSpec:
    """Sketch dimensions and hash settings. ``md5`` is slower but reproducible outside Spark."""

    depth: int
    width: int
    seed: int = 1
    hash_name: str = "xxhash64"

    def __post_init__(self) -> None:
        if self.depth < 1 or self.width < 1 or self.hash_name not in HASH_NAMES:
            raise ValueError(f"not a usable sketch: {self}")

    @classmethod
    def sized(
        cls,
        confidence: float = 90,
        error: float = 0.01,
        seed: int = 1,
        hash_name: str = "xxhash64",
    ) -> SketchSpec:
        """Size a sketch to overcount by at most ``error`` * row count, ``confidence`` % of the time."""
        if not 0 < confidence < 100:
            raise ValueError(
                f"confidence must lie strictly between 0 and 100, not {confidence}"
            )
        if not 0 < error < 1:
            raise ValueError(f"error must lie strictly between 0 and 1, not {error}")
        depth = math.ceil(math.log(100 / (100 - confidence)))
        return cls(depth, math.ceil(math.e / error), seed, hash_name)

    def buckets(self, df: DataFrame, key: str) -> list[str]:
        """Return a SQL bucket expression per sketch row. All integer types hash identically."""
        is_integral = isinstance(df.schema[key].dataType, IntegralType)
        key_expr = f"bigint(`{key}`)" if is_integral else f"`{key}`"
        if self.hash_name == "md5":
            digests = [
                f"md5('{self.seed}:{row}:' || string({key_expr}))"
                for row in range(self.depth)
            ]
            hashes = [
                f"bigint(conv(substr({digest}, 1, 8), 16, 10))" for digest in digests
            ]
        else:
            hashes = [
                f"xxhash64({self.seed}L, {row}, {key_expr})"
                for row in range(self.depth)
            ]
        return [f"int(pmod({hash_expr}, {self.width}))" for hash_expr in hashes]


@dataclass(frozen=True)
class Sketches:
    """One sketch per ``by`` group, or a single global sketch if ``by`` is empty.

    ``cells`` stores the positive counters as ``sketch_row``, ``bucket`` and ``cell_count``.
    ``n_cells`` is the row count of ``cells``, if known.
    """

    spec: SketchSpec
    cells: DataFrame
    by: tuple[str, ...] = ()
    n_cells: int | None = None

    @classmethod
    def build(
        cls,
        df: DataFrame,
        key: str,
        spec: SketchSpec,
        by: Sequence[str] = (),
        weight: str | None = None,
    ) -> Sketches:
        """Build sketches of the non-null keys in a batch or streaming input, optionally weighted."""
        buckets = F.array([F.expr(bucket) for bucket in spec.buckets(df, key)])
        increments = df.filter(F.col(key).isNotNull()).select(
            *by,
            F.posexplode(buckets).alias("sketch_row", "bucket"),
            (F.col(weight) if weight else F.lit(1)).alias("cell_count"),
        )
        return cls(spec, increments, tuple(by)).merged(by)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Sketches:
        """Load sketches written by :meth:`save`."""
        parameters = json.loads(read_text_file(spark, f"{path}/parameters.json"))
        by = parameters.pop("by")
        schema_ddl = parameters.pop("columns")
        cells = spark.read.schema(schema_ddl).parquet(f"{path}/cells")
        return cls(SketchSpec(**parameters), cells, tuple(by))

    def save(self, path: str) -> None:
        """Write the counters as Parquet and the sketch parameters as a JSON sidecar file."""
        self.cells.write.parquet(f"{path}/cells")
        parameters = {
            **asdict(self.spec),
            "by": self.by,
            "columns": self.cells.schema.toDDL(),
        }
        write_note(
            self.cells.sparkSession, f"{path}/parameters.json", json.dumps(parameters)
        )

    def checkpointed(self) -> Sketches:
        """Return a copy with ``cells`` checkpointed for reuse and ``n_cells`` populated."""
        cells, n_cells = checkpoint_and_count(self.cells)
        return replace(self, cells=cells, n_cells=n_cells)

    def merged(self, by: Sequence[str] = ()) -> Sketches:
        """Merge the sketches in each ``by`` group by summing their counters."""
        grouped = self.cells.groupBy(*by, "sketch_row", "bucket")
        return Sketches(
            self.spec, grouped.agg(F.sum("cell_count").alias("cell_count")), tuple(by)
        )

    def plus(self, *others: Sketches) -> Sketches:
        """Merge with other sketches, which must have the same spec and grouping columns."""
        for other in others:
            if (other.spec, other.by) != (self.spec, self.by):
                raise ValueError(
                    f"can't merge {self.spec} by {self.by} with {other.spec} by {other.by}"
                )
        cells = reduce(
            DataFrame.unionByName, (other.cells for other in others), self.cells
        )
        return replace(self, cells=cells).merged(self.by)

    def trailing(self, date_col: str, n_days: int) -> Sketches:
        """Merge daily sketches into trailing windows of ``n_days``, one ending on each day."""
        day_offset = F.explode(F.sequence(F.lit(0), F.lit(n_days - 1)))
        cells = self.cells.withColumn("_later", day_offset).withColumn(
            date_col, F.date_add(date_col, "_later")
        )
        return replace(self, cells=cells).merged(self.by)

    def totals(self, output_col: str) -> DataFrame:
        """Return each sketch's exact input row count, which is the sum of any one sketch row."""
        first_row_count = F.when(F.col("sketch_row") == 0, F.col("cell_count"))
        return self.cells.groupBy(*self.by).agg(
            F.sum(first_row_count).alias(output_col)
        )

    def with_totals(self, probes: DataFrame, output_col: str) -> DataFrame:
        """Add the input row count of the sketch matching each probe's ``by`` columns."""
        if not self.by:
            return probes.withColumn(output_col, self.totals(output_col).scalar())
        return null_safe_join(
            probes, self._as_lookup(self.totals(output_col)), self.by, "left"
        )

    def counters(self, probes: DataFrame, key: str, output_col: str) -> DataFrame:
        """Add an array of each key's counters from the sketch matching the probe's ``by`` columns.

        Uses one lookup join per sketch row to avoid exploding and re-aggregating the probe
        rows.
        """
        depth, width = self.spec.depth, self.spec.width
        cell_index = F.expr(f"sketch_row * {width}L + bucket as _cell")
        cells = self._as_lookup(self.cells.select(*self.by, cell_index, "cell_count"))
        joined = probes
        for row, bucket in enumerate(self.spec.buckets(probes, key)):
            indexed = joined.selectExpr("*", f"{row * width}L + {bucket} as _cell")
            counts = cells.withColumnRenamed("cell_count", f"_count{row}")
            joined = null_safe_join(indexed, counts, self.by, "left", ["_cell"]).drop(
                "_cell"
            )
        counters_sql = ", ".join(f"zeroifnull(_count{row})" for row in range(depth))
        return joined.select(
            *probes.columns, F.expr(f"array({counters_sql}) as `{output_col}`")
        )

    def estimate(
        self, probes: DataFrame, key: str, output_col: str = "estimate"
    ) -> DataFrame:
        """Add each key's estimated count, which is the minimum of its :meth:`counters`."""
        return self.counters(probes, key, output_col).withColumn(
            output_col, F.array_min(output_col)
        )

    def inner_products(self) -> DataFrame:
        """Return the row counts and an equi-join size ``estimate`` for each pair of sketches.

        The sketches must be grouped by one non-null column, which is returned with the suffixes
        ``_a`` and ``_b``, lower value first. Self-pairs are included. The estimate is a decimal
        because the product of two large counts can overflow a bigint.
        """
        (group_col,) = self.by
        # Add the totals as a sentinel cell so the join retains pairs with no other cell in common.
        totals = self.totals("cell_count").selectExpr(
            "*", "-1 as sketch_row", "0 as bucket"
        )
        cells = self.cells.unionByName(totals)
        left, right = (
            cells.withColumnsRenamed(
                {group_col: f"{group_col}_{side}", "cell_count": side}
            )
            for side in "ab"
        )
        product = "cast(a as decimal(19, 0)) * cast(b as decimal(18, 0))"
        row_products = [
            f"sum(if(sketch_row = {row}, {product}, 0))"
            for row in range(self.spec.depth)
        ]
        return (
            left.join(right, ["sketch_row", "bucket"])
            .filter(f"`{group_col}_a` <= `{group_col}_b`")
            .groupBy(f"{group_col}_a", f"{group_col}_b")
            .agg(
                F.max("a").alias("rows_a"),
                F.max("b").alias("rows_b"),
                F.expr(f"array_min(array({', '.join(row_products)})) as estimate"),
            )
        )

    def _as_lookup(self, df: DataFrame) -> DataFrame:
        """Broadcast ``df`` (at most one row per cell) if the cell count is known to be small."""
        max_cells = self.n_cells if self.by else self.spec.depth * self.spec.width
        return df if max_cells is None else broadcast_if_small(df, max_cells)
