import math

import numpy as np
import pytest

from cityloom.llm.embedding_dedup import SignTables, with_embedding_groups
from cityloom.llm.queries import embedding_near_dedup
from cityloom.runtime import create_local_df
from tests.llm.corpus import collect_sorted_by_id, reference_connected_components
from tests.support import assert_same_rows, read_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_dedup(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    components = reference_connected_components(
        len(unit_vectors), np.argwhere(adjacency)
    )
    return [
        (i, adjacency[i].sum(), components[i], components[i] == i)
        for i in range(len(unit_vectors))
    ]


def collect_dedup_results(df) -> list[tuple]:
    return [
        tuple(row.values())
        for row in collect_sorted_by_id(
            df.select("vec_id", "n_links", "component_id", "kept"), "vec_id"
        )
    ]


def test_clusters_chains_and_duplicates_match_brute_force_with_split_buckets(spark):
    rng = np.random.default_rng(3)
    cluster = rng.standard_normal(24) + 0.22 * rng.standard_normal((150, 24))
    dense_clusters = [
        cluster[0] + 0.07 * rng.standard_normal((80, 24)),
        cluster[1] + 0.02 * rng.standard_normal((60, 24)),
    ]
    angles = rng.permutation(12) * 0.25
    chain = np.pad(np.column_stack((np.cos(angles), np.sin(angles))), ((0, 0), (0, 22)))
    vectors = np.vstack(
        (
            rng.standard_normal((200, 24)),
            cluster,
            *dense_clusters,
            chain,
            cluster[:5],
            cluster[:3] * 3,
        )
    )
    df = create_local_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    assert collect_dedup_results(
        with_embedding_groups(df, block_size=16, miss_rate=1e-7)
    ) == brute_force_dedup(vectors)


def test_sample_embeddings_match_brute_force(spark, sample_dir):
    rows = sorted(read_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"])
    assert collect_dedup_results(
        embedding_near_dedup(spark, sample_dir)
    ) == brute_force_dedup(np.array([row["embedding"] for row in rows]))


def test_isolates_invalid_vectors_and_handles_null_and_duplicate_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (None, [1e300, 1e298]),
        (20, [0.0, 1.0]),
        (21, [1.0, 0.0, 0.0]),
    ]
    conflicting_df = create_local_df(
        spark, [*enumerate(invalid_vectors), *rows], VECTORS_SCHEMA
    ).selectExpr("*", "'x' AS kept", "1 AS key")
    expected_singletons = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid_vectors)), 20, 21]
    ]
    expected_linked = [(20, 2, 20, True), (20, 2, 20, True), (None, 2, 20, False)]
    assert_same_rows(
        collect_dedup_results(with_embedding_groups(conflicting_df)),
        expected_singletons + expected_linked,
    )


def test_empty_input(spark):
    assert (
        collect_dedup_results(
            with_embedding_groups(create_local_df(spark, [], VECTORS_SCHEMA))
        )
        == []
    )


@pytest.mark.parametrize("rows", [0, 10**5, 10**10])
def test_recall_at_threshold_is_independent_of_row_count(rows):
    tables = SignTables.sized_for(rows, 0.95, 1e-4, 0)
    assert rows / 2**tables.bits <= 128
    assert (1 - (1 - math.acos(0.95) / math.pi) ** tables.bits) ** tables.count <= 1e-4


def test_cosine_threshold_is_inclusive(spark):
    vectors = [[1.0, 0, 0, 0, 0], [19.0, 6, 1, 1, 1], [19.0, -6, -1, -1, -1.000001]]
    result_df = with_embedding_groups(
        create_local_df(spark, enumerate(vectors), VECTORS_SCHEMA)
    )
    assert collect_dedup_results(result_df) == [
        (0, 1, 0, True),
        (1, 1, 0, False),
        (2, 0, 2, True),
    ]


def test_short_sketch_preserves_links_between_correlated_vectors(spark, monkeypatch):
    monkeypatch.setattr("cityloom.llm.embedding_dedup.SHORT_SKETCH_BYTES", 12)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(2500, 96)) + np.sqrt(3)
    vectors[:300] = vectors[300:600] + rng.normal(0, 0.6, (300, 96))
    df = create_local_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    expected = brute_force_dedup(vectors)
    assert (
        collect_dedup_results(with_embedding_groups(df)) == expected
        and sum(row[1] for row in expected) > 300
    )


def test_lsh_sizing_bounds_candidate_rate_for_a_billion_correlated_vectors():
    tables = SignTables.sized_for(10**9, 0.95, 1e-4, 0, cosines=[0.75])
    assert tables.count * (1 - math.acos(0.75) / math.pi) ** tables.bits < 0.02
