"""Deterministic k-means whose result is reproducible and no worse than its initial assignment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.ranking import with_row_number

Centroids = dict[int, tuple[float, ...]]


def kmeans(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    init_order: Sequence[Column | str],
    *,
    tolerance: float = 0.005,
    max_iterations: int = 300,
) -> DataFrame:
    """Add a 0-based ``cluster`` ID and ``centre``, the cluster's centroid as an array.

    Points are sorted by ``init_order`` and split into ``k`` evenly sized clusters. Lloyd's
    algorithm then runs until the fraction of points closer to another centroid is at most
    ``tolerance``. Empty clusters are reseeded as long as distinct points are available. Each
    iteration is one scan that collects ``k`` rows.
    """
    ranked_df = with_row_number(df.orderBy(*init_order), "_position")
    n_points = ranked_df.count()
    initial_centroids, _ = _update_centroids(
        ranked_df, features, _initial_cluster(F.col("_position") - 1, n_points, k)
    )
    cluster = _nearest_centroid(features, initial_centroids)["cluster"]
    centroids, _ = _update_centroids(ranked_df, features, cluster)

    for _ in range(max_iterations):
        seeds = _reseed_empty_clusters(ranked_df, features, centroids, k)
        new_cluster = _nearest_centroid(features, seeds)["cluster"]
        new_centroids, n_reassigned = _update_centroids(
            ranked_df, features, new_cluster, cluster
        )
        if len(seeds) == len(centroids) and n_reassigned <= tolerance * n_points:
            break
        cluster, centroids = new_cluster, new_centroids
    else:
        raise RuntimeError(f"k-means has not settled after {max_iterations} iterations")

    labels = sorted(centroids)
    cluster_id = (
        F.array_position(F.lit(labels).cast("array<int>"), cluster).cast("int") - 1
    )
    centroid_lookup = F.lit([list(centroids[label]) for label in labels]).cast(
        "array<array<double>>"
    )
    clustered_df = ranked_df.select(*df.columns, cluster_id.alias("cluster"))
    return clustered_df.withColumn("centre", F.get(centroid_lookup, "cluster"))


def _initial_cluster(index: Column, n_points: int, k: int) -> Column:
    """Assign a 0-based row index to one of ``k`` buckets, larger ones first as in ``ntile``."""
    size, n_larger = divmod(n_points, k)
    larger_bucket_id = F.when(
        index < n_larger * (size + 1), F.floor(index / (size + 1))
    )
    return larger_bucket_id.otherwise(F.floor((index - n_larger) / max(size, 1))).cast(
        "int"
    )


def _nearest_centroid(features: Sequence[str], centroids: Centroids) -> Column:
    """Return a struct of the nearest centroid's squared ``distance`` and ``cluster`` label."""
    candidates = ["named_struct('distance', double('inf'), 'cluster', -1)"]
    for label, centroid in centroids.items():
        deltas = [
            f"(`{name}` - ({value!r}D))" for name, value in zip(features, centroid)
        ]
        distance = " + ".join(f"{delta} * {delta}" for delta in deltas)
        candidates.append(f"named_struct('distance', {distance}, 'cluster', {label})")
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def _update_centroids(
    df: DataFrame,
    features: Sequence[str],
    cluster: Column,
    prev_cluster: Column | None = None,
) -> tuple[Centroids, int]:
    """Return the centroids and the number of points reassigned from ``prev_cluster``."""
    is_reassigned = F.lit(False) if prev_cluster is None else cluster != prev_cluster
    # If all values are equal, use that value directly to avoid floating-point error in avg().
    means = [
        F.expr(f"if(min(`{f}`) = max(`{f}`), min(`{f}`), avg(`{f}`))") for f in features
    ]
    rows = df.groupBy(cluster).agg(F.count_if(is_reassigned), *means).collect()
    return {row[0]: tuple(row[2:]) for row in rows}, sum(row[1] for row in rows)


def _reseed_empty_clusters(
    df: DataFrame, features: Sequence[str], centroids: Centroids, k: int
) -> Centroids:
    """Seed each empty cluster with the point farthest from its nearest centroid."""
    seeds = dict(centroids)
    for label in sorted(set(range(k)) - set(centroids)):
        distances_df = df.select(
            _nearest_centroid(features, seeds)["distance"].alias("_gap"), *features
        )
        farthest = (
            distances_df.filter("_gap > 0").orderBy(F.desc("_gap"), *features).first()
        )
        if farthest is None:
            break
        seeds[label] = tuple(farthest[1:])
    return seeds
