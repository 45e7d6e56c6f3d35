"""Connected components for graphs of any size and shape, using iterative contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyframe.runtime import broadcast_if_small, new_shared_path

ROWS_PER_FILE = 500_000


def connected_components(edges: DataFrame, max_edges: int) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Roots have no output row of their own. Each iteration points every node at its smallest
    neighbour and contracts the resulting trees into their roots. The node count drops by a constant
    factor, so even long chains converge in a few iterations. No task holds a node's adjacency list.
    ``max_edges`` is only used to size the first iteration's partitions.
    """
    edges, n_edges = _materialize_and_count(
        _canonicalize_edges(edges.toDF("node", "root")), max_edges
    )
    labels, n_labels = edges.limit(0), 0
    while n_edges:
        roots, n_roots = _roots(
            edges.groupBy("node").agg(F.min("root").alias("root")), n_edges
        )
        if n_labels:
            merged = _relabel_nodes(labels, "root", roots, n_roots).unionByName(roots)
            labels, n_labels = _materialize_and_count(merged, n_labels + n_roots)
        else:
            labels, n_labels = roots, n_roots
        for endpoint in ("node", "root"):
            edges = _relabel_nodes(edges, endpoint, roots, n_roots)
        edges, n_edges = _materialize_and_count(_canonicalize_edges(edges), n_edges)
    return labels


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest("node", "root").alias("node"), F.least("node", "root").alias(
        "root"
    )
    return edges.filter(F.col("node") != F.col("root")).select(*endpoints).distinct()


def _relabel_nodes(
    df: DataFrame, column: str, pointers: DataFrame, n_pointers: int
) -> DataFrame:
    """Replace each node in ``column`` with its pointer target, leaving unmatched nodes unchanged."""
    mapping = pointers.select(
        F.col("node").alias(column), F.col("root").alias("target")
    )
    joined = df.join(
        broadcast_if_small(mapping, n_pointers, values_per_row=16), column, "left"
    )
    return joined.withColumn(column, F.coalesce("target", column)).select(*df.columns)


def _roots(pointers: DataFrame, max_pointers: int) -> tuple[DataFrame, int]:
    """Resolve each node to its root by pointer jumping, which halves every path per iteration."""
    pointers, n_pointers = _materialize_and_count(pointers, max_pointers)
    while True:
        updated = _relabel_nodes(
            pointers.withColumn("old", F.col("root")), "root", pointers, n_pointers
        )
        updated, n_changed = _materialize_and_count(
            updated, n_pointers, counting="root != old"
        )
        pointers = updated.drop("old")
        if not n_changed:
            return pointers, n_pointers


def _materialize_and_count(
    df: DataFrame, max_rows: int, counting: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize ``df`` to shared storage, counting rows that match ``counting`` in the same pass.

    A checkpoint would retain Spark's size estimate, which is squared by every self-join until
    planning takes longer than execution. Reading back from Parquet gives Spark the actual size.
    """
    spark = df.sparkSession
    observation = Observation()
    path = new_shared_path(spark, "components")
    n_files = max_rows // ROWS_PER_FILE + 1
    observed = df.coalesce(n_files).observe(
        observation, F.expr(f"count_if({counting}) as n")
    )
    observed.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), observation.get["n"]
