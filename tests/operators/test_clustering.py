"""Tests for k-means on data where initializing from equal-sized buckets gives poor centroids."""

import pytest

from tallyframe.operators.clustering import kmeans
from tests.support import create_df


@pytest.mark.parametrize("n_outliers", [0, 2, 4])
def test_empty_clusters_are_reseeded_while_distinct_points_remain(spark, n_outliers):
    points = [(0.1, 0.1)] * 60 + [
        (float(n), -float(n)) for n in range(1, n_outliers + 1)
    ]
    points_df = create_df(spark, "x double, y double", points)
    clustered = kmeans(points_df, ["x", "y"], 5, ["x"]).collect()
    assert {row.cluster for row in clustered} == set(range(n_outliers + 1))
    assert all(row.centre == [row.x, row.y] for row in clustered)


def test_recovers_clusters_of_unequal_size(spark):
    sizes = {0: 50, 100: 20, 300: 30}
    points = [centre + n / size for centre, size in sizes.items() for n in range(size)]
    clustered = kmeans(create_df(spark, "x double", points), ["x"], 3, ["x"]).collect()
    assert len({(int(row.x), row.cluster) for row in clustered}) == 3
    assert all(abs(row.x - row.centre[0]) < 1 for row in clustered)
