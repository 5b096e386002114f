"""Compare k-means with an in-memory, full-batch implementation of Lloyd's algorithm."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from cityloom.models import kmeans, seeding
from cityloom.runtime import materialize

FEATURE_COLUMNS = ["x", "y"]


def create_points_df(spark, points: np.ndarray):
    return materialize(
        spark.createDataFrame(
            pa.table(dict(zip(FEATURE_COLUMNS, points.T)))
        ).repartition(4)
    )


def reference_inertia(points: np.ndarray, centroids: np.ndarray) -> float:
    while True:
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        means = np.array(
            [
                points[squared_distances.argmin(axis=1) == i].mean(axis=0)
                for i in range(len(centroids))
            ]
        )
        if np.array_equal(means, centroids):
            return squared_distances.min(axis=1).sum()
        centroids = means


def test_every_restart_matches_full_batch_lloyd_despite_pruning(spark, monkeypatch):
    points = np.random.default_rng(0).normal(size=(20_000, 2)) * (1, 1.6)
    initial_centroids = [points[offset : offset + 3] for offset in range(0, 30, 3)]
    monkeypatch.setattr(kmeans, "seed_centres", lambda *_: {3: initial_centroids})
    boundary_counts = []
    original_near_borders = kmeans._near_borders

    def spy_near_borders(*args):
        boundary_df = original_near_borders(*args)
        boundary_counts.append(boundary_df.count())
        return boundary_df

    monkeypatch.setattr(kmeans, "_near_borders", spy_near_borders)
    fitted = kmeans.fit_kmeans(
        create_points_df(spark, points), list(map(col, FEATURE_COLUMNS)), [3]
    )[3]
    assert fitted.inertias == pytest.approx(
        [reference_inertia(points, centroids) for centroids in initial_centroids],
        rel=1e-9,
    )
    assert reference_inertia(points, fitted.centres) == pytest.approx(
        min(fitted.inertias), rel=1e-8
    )
    assert min(boundary_counts) < len(points) / 10


def test_seeding_finds_small_distant_clusters_in_skewed_data_regardless_of_row_order(
    spark,
):
    centroids = np.array([[-900.0, 0], [0, 0], [5, 5], [0, 2000], [800, 800]])
    rng = np.random.default_rng(1)
    sizes = [3, 20_000, 10_000, 1, 20]
    stds = [1, 1, 0, 1, 1]
    points = np.vstack(
        [
            centroid + std * rng.normal(size=(size, 2))
            for centroid, size, std in zip(centroids, sizes, stds)
        ]
    )
    forward_seeds, reversed_seeds = (
        seeding.seed_centres(create_points_df(spark, ordered_points), [5], 10)[5]
        for ordered_points in (points, points[::-1])
    )
    np.testing.assert_allclose(forward_seeds, reversed_seeds, atol=1e-9)
    assert (
        sum(
            seeding.squared_distances(centroids, seeds).min(axis=1).max() < 9
            for seeds in forward_seeds
        )
        >= 9
    )
