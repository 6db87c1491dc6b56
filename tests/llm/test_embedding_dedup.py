"""Test embedding deduplication against a brute-force pairwise comparison."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from coverledger.llm import embedding_dedup
from coverledger.llm.cells import CoarseQuantizer, spherical_kmeans
from coverledger.llm.embedding_dedup import deal_tiles, group_embeddings
from tests.llm.corpus import (
    conflicting_columns_preserved,
    add_conflicting_columns,
    compute_component_ids,
    to_row_multiset,
    table,
)

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def reference_embedding_dedup(rows: list[tuple]) -> Counter:
    def normalize(vector: list | None) -> np.ndarray | None:
        if (
            not vector
            or None in vector
            or not np.isfinite(vector).all()
            or not any(vector)
        ):
            return None
        return np.array(vector) / math.hypot(*vector)

    ids = [row[0] for row in rows]
    unit_vectors = [normalize(row[1]) for row in rows]
    labels = [row[2] for row in rows]

    def has_edge(a: int, b: int) -> bool:
        comparable = (
            labels[a] is not None
            and labels[a] == labels[b]
            and unit_vectors[a] is not None
            and unit_vectors[b] is not None
        )
        return bool(
            a != b
            and comparable
            and len(unit_vectors[a]) == len(unit_vectors[b])
            and unit_vectors[a] @ unit_vectors[b] >= 0.93
        )

    degrees = [sum(has_edge(a, b) for b in range(len(rows))) for a in range(len(rows))]
    return Counter(
        (vec_id, degree, component_id, vec_id == component_id)
        for vec_id, degree, component_id in zip(
            ids, degrees, compute_component_ids(ids, has_edge)
        )
    )


@pytest.mark.parametrize(
    ("tile_size", "probes"), [(4, None), (16, None), (2048, None), (2048, 6)]
)
def test_edges_across_cell_boundaries_are_counted_exactly_once(
    spark, like_a_cluster, tile_size, probes
):
    rng = np.random.default_rng(0)
    random_vectors = rng.normal(size=(360, 6)) * rng.uniform(0.1, 9, (360, 1))
    dense_cluster = 1 + rng.normal(scale=0.15, size=(120, 6))
    vectors = [
        *random_vectors.tolist(),
        *dense_cluster.tolist(),
        *[random_vectors[0].tolist()] * 60,
    ]
    rows = [
        (int(vec_id), vector, int(vec_id % 5 == 0))
        for vec_id, vector in zip(rng.permutation(540), vectors)
    ]
    ones = [1.0] * 5
    edge_cases = [
        None,
        [],
        [0.0] * 6,
        [None, *ones],
        [math.nan, *ones],
        [math.inf, *ones],
        ones,
        [1e300] * 6,
        [1e-300] * 6,
    ]
    rows += [(1000 + i, vector, 0) for i, vector in enumerate(edge_cases * 2)]
    rows += [
        (2000, [1.0, *ones], None),
        (2001, [1.0, *ones], None),
        (None, [1.0, *ones], 0),
        rows[7],
    ]

    df = add_conflicting_columns(table(spark, VECTOR_SCHEMA, rows), "kept", "n_links")
    actual = group_embeddings(
        df, within=["label"], tile_size=tile_size, probes=probes
    ).collect()
    assert to_row_multiset(
        actual, "vec_id n_links component_id kept"
    ) == reference_embedding_dedup(rows)
    assert conflicting_columns_preserved(actual)


def make_near_threshold_pairs(num_pairs: int) -> tuple[np.ndarray, np.ndarray]:
    """Return random unit vectors in consecutive pairs, and each pair's cosine similarity (just above or below 0.93)."""
    rng = np.random.default_rng(num_pairs)
    base, orthogonal = np.linalg.qr(rng.normal(size=(num_pairs, 64, 2)))[0].transpose(
        2, 0, 1
    )
    base *= rng.choice([-1, 1], (num_pairs, 1))
    cosines = rng.choice([0.9299, 0.9301, 0.9301, 0.935], (num_pairs, 1))
    return (
        np.stack(
            [base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal], axis=1
        ).reshape(-1, 64),
        cosines[:, 0],
    )


@pytest.mark.parametrize(
    ("pairs", "max_centres", "most_copies"),
    [(1000, 1024, 7), (8000, 1024, 7), (8000, 32, 10)],
)
def test_probing_has_high_recall_and_bounded_replication_across_input_sizes(
    spark, monkeypatch, pairs, max_centres, most_copies
):
    def assign_tiles_and_check_replication(nodes, tile_size):
        assert (
            tiles_df := deal_tiles(nodes, tile_size)
        ).count() <= most_copies * 2 * pairs
        return tiles_df

    monkeypatch.setattr(
        embedding_dedup, "deal_tiles", assign_tiles_and_check_replication
    )
    vectors, cosines = make_near_threshold_pairs(pairs)
    grouped_df = group_embeddings(
        table(spark, VECTOR_SCHEMA, enumerate(vectors)),
        tile_size=256,
        max_centres=max_centres,
    )
    matched_rows = (
        grouped_df.filter("n_links > 0")
        .select("vec_id", "n_links", "component_id")
        .collect()
    )
    assert all(
        row[1:] == (1, row.vec_id // 2 * 2) and cosines[row.vec_id // 2] > 0.93
        for row in matched_rows
    )
    assert len(matched_rows) / 2 >= 0.9 * (cosines > 0.93).sum()


def test_nearest_cells_match_exhaustive_search_over_subspace_centroid_pairs():
    points, _ = make_near_threshold_pairs(200)
    quantizer = CoarseQuantizer.fit(points, 49, 10)
    centroids = np.array(
        [
            [*left, *right]
            for left in quantizer.centres[0]
            for right in quantizer.centres[1]
        ]
    )
    assert (
        len(centroids) == 49
        and (
            quantizer.nearest(points, 5) == np.argsort(-points @ centroids.T)[:, :5]
        ).all()
    )


def test_transitively_similar_vectors_form_one_component(spark):
    rows = [
        (9 - step, [math.cos(step * 0.3), math.sin(step * 0.3)], step)
        for step in range(10)
    ]
    actual = group_embeddings(table(spark, VECTOR_SCHEMA, rows)).collect()
    assert to_row_multiset(actual, "n_links component_id kept") == {
        (1, 0, True): 1,
        (1, 0, False): 1,
        (2, 0, False): 8,
    }


@pytest.mark.parametrize(("vectors", "most_copies"), [(100, 1), (10_000, 32)])
def test_replication_scales_with_probes_and_small_scopes_are_not_replicated(
    spark, vectors, most_copies
):
    nodes_df = spark.range(vectors).selectExpr(
        "id AS node",
        "1L AS copies",
        "struct(1 AS width) AS scope",
        "array(1D) AS vector",
        "int(id % 200) AS home",
        "transform(sequence(0, 19), step -> int((id + step) % 200)) AS cells",
    )
    task_sizes = [
        row["count"]
        for row in deal_tiles(nodes_df, 100)
        .groupBy("bucket", "low", "high")
        .count()
        .collect()
    ]
    assert vectors <= sum(task_sizes) <= most_copies * vectors and max(task_sizes) < 250


def test_handles_empty_input(spark):
    assert (
        group_embeddings(table(spark, VECTOR_SCHEMA, []), within=["label"]).collect()
        == []
    )


def test_spherical_kmeans_converges_to_cluster_directions():
    points = np.tile(np.eye(3), (50, 1)) + np.random.default_rng(1).normal(
        scale=0.1, size=(150, 3)
    )
    centroids = spherical_kmeans(
        points / np.linalg.norm(points, axis=1, keepdims=True), 3
    )
    assert np.allclose(centroids, np.eye(3), atol=0.05) and np.allclose(
        np.linalg.norm(centroids, axis=1), 1
    )
