"""Tests for exact top-k inner product search against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coverledger.llm.kd_tree import KdTree, TopKMatches
from coverledger.llm.vector_search import search_vectors
from tests.llm.corpus import add_conflicting_columns, table
from tests.llm.test_vector_codes import INVALID_VECTORS, VECTOR_SCHEMA


def reference_matches(
    rows: list[tuple], queries: list[tuple], k: int, exclude_self: bool = True
) -> list[tuple]:
    matches = []
    for query_id, query in queries:
        candidates = [row for row in rows if not (exclude_self and row[0] == query_id)]
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        matches += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return matches


@settings(max_examples=150, deadline=None)
@given(
    st.integers(1, 6),
    st.sampled_from([1, 50, 1 << 29]),
    st.integers(1, 9),
    st.integers(1, 70),
    st.integers(0, 999),
)
def test_sequential_search_of_two_trees_matches_brute_force(
    dim, bound, leaf_size, k, seed
):
    rng = np.random.default_rng(seed)
    ids = rng.permutation(60) - 20
    points = rng.integers(-bound, bound + 1, (60, dim))
    top_k = TopKMatches(12, k)
    for shard in (slice(0, 37), slice(37, 60)):
        KdTree(ids[shard], points[shard], leaf_size).search(
            points[:12], top_k, ids[:12]
        )
    rows = list(zip(ids.tolist(), points.tolist()))
    actual = [
        (ids[query_index], vec_id, score)
        for query_index, vec_id, score in zip(*top_k.matches())
    ]
    assert actual == [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in reference_matches(rows, rows[:12], k)
    ]


def test_bounding_boxes_are_tight_and_splits_are_balanced():
    points = np.random.default_rng(0).integers(-99, 99, (1000, 3))
    tree = KdTree(np.arange(1000), points, 16)
    assert {len(rows) for rows in tree.leaves.values()} == {15, 16}
    for node, rows in tree.leaves.items():
        assert (tree.low[node] == points[rows].min(axis=0)).all()
        assert (tree.high[node] == points[rows].max(axis=0)).all()


def test_bounds_prune_most_pairs_and_are_reused_across_trees():
    ids = np.arange(20_000)
    points = np.random.default_rng(0).normal(0, 500, (20_000, 3)).astype(np.int64)
    top_k = TopKMatches(2000, 5)
    assert KdTree(ids, points, 32).search(points[:2000], top_k) < 0.1 * 2000 * 20_000
    assert KdTree(ids + 20_000, points // 4, 32).search(points[:2000], top_k) == 0


def test_duplicate_vectors_are_pruned_by_id_tie_break():
    ids = np.random.default_rng(0).permutation(20_000)
    points = np.ones((20_000, 4), np.int64)
    top_k = TopKMatches(1, 3)
    assert KdTree(ids, points, 32).search(points[:1], top_k) <= 3 * 32
    assert top_k.ids.tolist() == [[0, 1, 2]]


@pytest.mark.parametrize(
    "sizes",
    [{}, {"leaf_size": 3, "shard_values": 100, "block_values": 150, "skip_own": False}],
)
def test_handles_edge_case_rows_in_single_or_multiple_blocks(spark, sizes):
    vectors = [
        [],
        [-0.01],
        [0.0] * 5,
        *np.random.default_rng(2).normal(0, 1, (200, 5)).tolist(),
        *[[2.0] * 5] * 90,
    ]
    corpus_rows = [*enumerate(vectors), (203, [2.0] * 5), (-7, [1.0] * 8)]
    query_rows = corpus_rows[:20] + corpus_rows[203:205]
    invalid_rows = [*zip(range(1000, 1004), INVALID_VECTORS), (None, [9.0] * 5)]
    dfs = (
        add_conflicting_columns(
            table(spark, VECTOR_SCHEMA, rows + invalid_rows), "id", "rank", "score"
        )
        for rows in (corpus_rows, query_rows * 2)
    )
    actual = search_vectors(*dfs, k=4, scale=8, **sizes).collect()
    quantized = (
        [(vec_id, [math.floor(8 * x) for x in vector]) for vec_id, vector in rows]
        for rows in (corpus_rows, query_rows)
    )
    assert sorted(actual) == sorted(
        reference_matches(*quantized, 4, sizes.get("skip_own", True))
    )


def test_handles_empty_tables_and_fewer_than_k_vectors(spark):
    vectors_df = table(spark, VECTOR_SCHEMA, [(1, [1.0]), (2, [-1.0])])
    empty_df = table(spark, VECTOR_SCHEMA, [])
    assert sorted(search_vectors(vectors_df, vectors_df, scale=1).collect()) == [
        (1, 1, 2, -1),
        (2, 1, 1, -1),
    ]
    assert (
        search_vectors(vectors_df, empty_df).collect()
        == search_vectors(empty_df, vectors_df).collect()
        == []
    )
