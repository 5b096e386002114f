"""Test k-means, silhouette scores and PCA against brute-force NumPy reference implementations."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from cityloom.models import silhouette
from cityloom.models.tracking import model_history
from cityloom.plans import segments
from tests.support import (
    RESALE_MEASURES,
    assert_same_rows,
    read_complete_resales,
    read_rows,
    write_tables,
)


def standardized(values: np.ndarray) -> np.ndarray:
    return (values - values.mean(axis=0)) / values.std(axis=0)


def to_feature_matrix(resales: list[dict]) -> np.ndarray:
    return np.array([[row[name] for name in RESALE_MEASURES] for row in resales])


def squared_distances_to_centroids(
    points: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    return np.column_stack(
        [
            ((points - points[labels == label].mean(axis=0)) ** 2).sum(axis=1)
            for label in np.unique(labels)
        ]
    )


def best_inertia(points: np.ndarray, k: int) -> float:
    rng, inertias = np.random.default_rng(0), []
    for _ in range(10):
        labels = (
            ((points[:, None] - rng.choice(points, k, replace=False)) ** 2)
            .sum(axis=2)
            .argmin(axis=1)
        )
        while not np.array_equal(
            labels,
            new_labels := squared_distances_to_centroids(points, labels).argmin(axis=1),
        ):
            labels = new_labels
        inertias.append(
            squared_distances_to_centroids(points, labels).min(axis=1).sum()
        )
    return min(inertias)


def exact_silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    membership = np.eye(labels.max() + 1)[labels]
    squared_norms = (points**2).sum(axis=1)
    blocks = np.array_split(points, len(points) // 200 + 1)
    distance_sums = np.vstack(
        [
            np.sqrt(
                np.abs((b**2).sum(axis=1)[:, None] + squared_norms - 2 * b @ points.T)
            )
            @ membership
            for b in blocks
        ]
    )
    sizes = membership.sum(axis=0)
    intra_dist = (distance_sums * membership).sum(axis=1) / np.maximum(
        sizes[labels] - 1, 1
    )
    inter_dist = np.where(membership, np.inf, distance_sums / sizes).min(axis=1)
    return np.where(
        sizes[labels] > 1,
        (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist),
        0,
    )


def exact_group_silhouette(group: int, points: np.ndarray, labels: np.ndarray) -> float:
    sizes, scores = np.bincount(labels), []
    for point in points[labels == group]:
        distance_sums = np.bincount(labels, np.linalg.norm(points - point, axis=1))
        intra_dist = distance_sums[group] / (sizes[group] - 1)
        inter_dist = np.delete(distance_sums / sizes, group).min()
        scores.append((inter_dist - intra_dist) / max(intra_dist, inter_dist))
    return np.mean(scores)


def random_resales(row_count: int, group_column: str, group_count: int) -> list[dict]:
    values = np.random.default_rng(1).gamma(4, (20, 500, 1e5), (row_count, 3))
    return [
        dict(zip(RESALE_MEASURES, (area, int(year), price)), resale_id=i)
        | {group_column: str(i % group_count)}
        for i, (area, year, price) in enumerate(values.tolist())
    ]


def test_resale_kmeans_converges_to_near_optimal_inertia(spark, warehouse, data_dir):
    features = to_feature_matrix(read_complete_resales(data_dir))
    result_pdf = (
        segments.resale_kmeans(spark, data_dir, warehouse)
        .toPandas()
        .sort_values("resale_id")
    )
    points = standardized(features)
    labels = result_pdf.cluster.to_numpy()
    cluster_stats = np.array(
        [[(labels == i).sum(), *features[labels == i].mean(axis=0)] for i in range(4)]
    )
    np.testing.assert_allclose(result_pdf.iloc[:, 2:], cluster_stats[labels])
    assert (np.diff(cluster_stats[:, -1]) > 0).all()
    squared_distances = squared_distances_to_centroids(points, labels)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.998
    assert squared_distances[
        np.arange(len(labels)), labels
    ].sum() <= 1.01 * best_inertia(points, 4)
    assert model_history(warehouse).first().metric_value == pytest.approx(
        exact_silhouettes(points, labels).mean(), abs=0.01
    )
    assert all(
        len(row.examples) == 5 for row in warehouse.read("resale_clusters").collect()
    )


@pytest.mark.parametrize(
    ("rows", "copies", "clusters"), [(3, 1, 0), (4, 1, 3), (1, 6, 1)]
)
def test_kmeans_returns_fewer_clusters_for_small_inputs(
    spark, sample_dir, tmp_path, rows, copies, clusters
):
    resales = [
        row | {"resale_id": i}
        for i, row in enumerate(read_complete_resales(sample_dir)[:rows] * copies)
    ]
    result_df = segments.resale_kmeans(
        spark, write_tables(tmp_path, resale_flats=resales)
    )
    assert {row.cluster for row in result_df.collect()} == set(range(clusters))


def test_town_clusters_for_each_k(spark, data_dir):
    resales_pdf = pd.DataFrame(read_rows(data_dir, "resale_flats")).replace(
        [np.inf, -np.inf], np.nan
    )
    profiles_pdf = (
        resales_pdf.groupby("town")
        .agg({"resale_price": ["mean", "count"], "floor_area_sqm": "mean"})
        .dropna()
    )
    points = standardized(profiles_pdf.to_numpy())
    result_pdf = segments.town_clusters_choose_k(spark, data_dir).toPandas()
    assert len(result_pdf) == 9 * len(profiles_pdf)
    for k, clusters_pdf in result_pdf.groupby("k"):
        labels = clusters_pdf.set_index("town").cluster[profiles_pdf.index].to_numpy()
        squared_distances = squared_distances_to_centroids(points, labels)
        assert np.array_equal(squared_distances.argmin(axis=1), labels)
        np.testing.assert_allclose(
            clusters_pdf.inertia, squared_distances.min(axis=1).sum()
        )
        assert clusters_pdf.inertia.max() <= 1.25 * best_inertia(points, k)
        expected_silhouette = (
            exact_silhouettes(points, labels).mean() if 2 <= k <= 7 else np.nan
        )
        np.testing.assert_allclose(
            clusters_pdf.silhouette, expected_silhouette, atol=1e-7
        )


@pytest.mark.parametrize("outlier", [None, 10**9])
def test_flat_type_silhouettes_match_reference_with_and_without_outlier(
    spark, sample_dir, tmp_path, outlier
):
    resales = [
        row for row in read_complete_resales(sample_dir) if row["flat_type"] is not None
    ][:15_000]
    if outlier:
        resales[0] |= dict.fromkeys(RESALE_MEASURES, outlier) | {"flat_type": "PALACE"}
    flat_types, labels = np.unique(
        [row["flat_type"] for row in resales], return_inverse=True
    )
    points = standardized(to_feature_matrix(resales))
    scores = exact_silhouettes(points - np.median(points, axis=0), labels)
    expected = [
        (str(name), int((labels == i).sum()), scores[labels == i].mean())
        for i, name in enumerate(flat_types)
    ]
    result_df = segments.flat_type_silhouette(
        spark, write_tables(tmp_path, resale_flats=resales)
    )
    assert_same_rows(result_df, expected, tolerance=0.01)


def test_silhouette_is_null_for_single_group_and_zero_for_identical_points(
    spark, sample_dir, tmp_path
):
    def compute_scores(*flat_types):
        base_row = read_complete_resales(sample_dir)[0]
        resales = [
            base_row | {"resale_id": i, "flat_type": name}
            for i, name in enumerate(flat_types)
        ]
        return segments.flat_type_silhouette(
            spark, write_tables(tmp_path / "".join(flat_types), resale_flats=resales)
        )

    assert_same_rows(compute_scores("a", "a"), [("a", 2, None)])
    assert_same_rows(compute_scores("a", "a", "b"), [("a", 2, 0.0), ("b", 1, 0.0)])


def test_silhouettes_are_accurate_with_thousands_of_groups(spark, tmp_path):
    resales = random_resales(24_000, "flat_type", 3000)
    labels = np.arange(len(resales)) % 3000
    points = standardized(to_feature_matrix(resales))
    expected_scores = [
        exact_group_silhouette(group, points, labels) for group in range(100)
    ]
    input_dir = write_tables(tmp_path, resale_flats=resales)
    actual_scores = dict(
        segments.flat_type_silhouette(spark, input_dir).drop("row_count").collect()
    )
    assert len(actual_scores) == 3000
    np.testing.assert_allclose(
        [actual_scores[str(group)] for group in range(100)], expected_scores, atol=0.005
    )


def test_cluster_assignments_and_silhouette_are_exact_for_ten_thousand_towns(
    spark, tmp_path
):
    resales = random_resales(10_500, "town", 10_500)
    points = standardized(to_feature_matrix(resales)[:, ::2])
    result_pdf = segments.town_clusters_choose_k(
        spark, write_tables(tmp_path, resale_flats=resales), max_k=3
    ).toPandas()
    clusters_pdf = result_pdf[result_pdf.k == 3].sort_values(
        "town", key=lambda towns: towns.astype(int)
    )
    labels = clusters_pdf.cluster.to_numpy()
    assert np.array_equal(
        squared_distances_to_centroids(points, labels).argmin(axis=1), labels
    )
    np.testing.assert_allclose(
        clusters_pdf.silhouette, exact_silhouettes(points, labels).mean(), atol=1e-7
    )


def test_pca_matches_numpy_svd(spark, data_dir):
    resales = read_complete_resales(data_dir)
    points = standardized(to_feature_matrix(resales))
    _, singular_values, components = np.linalg.svd(points, full_matrices=False)
    signed_components = np.array(
        [row * np.sign(row[np.abs(row).argmax()]) for row in components[:2]]
    )
    variance_ratios = singular_values[:2] ** 2 / (singular_values**2).sum()
    expected = [
        (row["resale_id"], *projection, *variance_ratios)
        for row, projection in zip(resales, points @ signed_components.T)
    ]
    assert_same_rows(segments.resale_pca(spark, data_dir), expected)


@pytest.mark.parametrize(("groups", "size"), [(3000, 4), (12, 500)])
def test_prunes_distant_group_pairs_without_changing_scores(
    spark, monkeypatch, groups, size
):
    monkeypatch.setattr(silhouette, "_CELLS_PER_BLOCK", 70)
    tile_fractions = []
    original_needed_tiles = silhouette._needed_tiles

    def needed_tiles_spy(block_bounds_df, *args):
        tiles_df = original_needed_tiles(block_bounds_df, *args)
        tile_fractions.append(tiles_df.count() / (block_bounds_df.count() ** 2 / 2))
        return tiles_df

    monkeypatch.setattr(silhouette, "_needed_tiles", needed_tiles_spy)
    rng = np.random.default_rng(2)
    labels = np.arange(groups * size) % groups
    points = rng.uniform(-1, 1, (groups, 2))[labels] + rng.normal(
        0, 0.1 / groups**0.5, (len(labels), 2)
    )
    df = spark.createDataFrame(
        pa.table({"label": labels, "x": points[:, 0], "y": points[:, 1]})
    )
    result_pdf = (
        silhouette.exact_silhouettes(df, [df.x, df.y], df.label, lit(0))
        .orderBy("group")
        .toPandas()
    )
    expected = [
        exact_group_silhouette(group, points, labels) for group in range(groups)
    ]
    np.testing.assert_allclose(result_pdf.silhouette, expected, atol=1e-9)
    assert tile_fractions[0] < (0.12 if size == 4 else 0.5)
