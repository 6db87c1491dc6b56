"""Tests for product quantization against a pure-Python implementation of Lloyd's algorithm."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coverledger.llm.hadamard import nearest_entries, walsh_transform
from coverledger.llm.vector_codes import (
    decode_vectors,
    encode_vectors,
    fit_codebooks,
    read_codebooks,
    write_codebooks,
)
from tests.llm.corpus import (
    conflicting_columns_preserved,
    add_conflicting_columns,
    get_physical_plan,
    table,
)

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"
INVALID_VECTORS = [None, [1.0, None], [math.nan], [0.0, -math.inf]]


def reference_nearest_centroid(
    subvector: list[int], codebook: list[list[int]]
) -> tuple[int, int]:
    """Return the squared distance and index of the nearest centroid, breaking ties by lowest index."""
    return min(
        (sum((a - b) ** 2 for a, b in zip(subvector, centroid)), i)
        for i, centroid in enumerate(codebook)
    )


def reference_codebook(
    subvectors: list[list[int]], num_centroids: int, num_iterations: int
) -> list[list[int]]:
    codebook = subvectors[:num_centroids]
    for _ in range(num_iterations):
        labels = [
            reference_nearest_centroid(subvector, codebook)[1]
            for subvector in subvectors
        ]
        clusters = [
            [subvector for subvector, label in zip(subvectors, labels) if label == i]
            for i in range(len(codebook))
        ]
        codebook = [
            [sum(xs) // len(xs) for xs in zip(*cluster)] or centroid
            for cluster, centroid in zip(clusters, codebook)
        ]
    return codebook


@pytest.mark.parametrize("length", [1, 2, 8, 32])
def test_walsh_basis_is_orthogonal_and_in_sequency_order(length):
    basis = walsh_transform(np.eye(length, dtype=np.int64))
    assert (basis @ basis.T == length * np.eye(length)).all()
    assert (np.diff(basis, axis=1) != 0).sum(axis=1).tolist() == list(range(length))


@settings(max_examples=200, deadline=None)
@given(st.integers(1, 11), st.sampled_from([1, 3, 1 << 26]), st.integers(0, 1000))
def test_pruning_preserves_nearest_centroid_and_tie_breaking(dim, bound, seed):
    subvectors, centroids = np.split(
        np.random.default_rng(seed).integers(-bound, bound + 1, (40, dim)), [30]
    )
    indices, distances = nearest_entries(subvectors, centroids)
    assert list(zip(distances, indices)) == [
        reference_nearest_centroid(subvector, centroids.tolist())
        for subvector in subvectors.tolist()
    ]


def test_distances_exceeding_64_bits_raise_overflow_error():
    with pytest.raises(OverflowError):
        nearest_entries(np.array([[1 << 32]]), np.array([[0]]))


def test_codes_match_lloyd_reference_on_edge_case_rows(spark):
    rng = np.random.default_rng(1)
    vectors = [
        [0.5] * 9,
        [0.5] * 9,
        [],
        [-0.3],
        *rng.normal(0, 0.3, (150, 10)).tolist(),
        *[[0.1] * 10] * 60,
    ]
    rows = [
        *enumerate(vectors),
        (len(vectors) - 1, vectors[-1]),
        (None, [9.0]),
        *zip(range(-4, 0), INVALID_VECTORS),
    ]
    quantized = [
        [math.floor(16 * x) for x in vector] + [0] * (12 - len(vector))
        for _, vector in rows[:-4]
    ]
    expected_codebooks = [
        reference_codebook([row[i : i + 3] for row in quantized], 7, 3)
        for i in range(0, 12, 3)
    ]

    df = add_conflicting_columns(
        table(spark, VECTOR_SCHEMA, rows), "code", "error", "decoded", "id", "vector"
    )
    codebooks = fit_codebooks(df, parts=4, entries=7, rounds=3, scale=16)
    assert codebooks.entries.tolist() == expected_codebooks
    decoded_df = decode_vectors(encode_vectors(df, codebooks), codebooks)
    assert get_physical_plan(decoded_df).count("ArrowEvalPython") == 1
    assert conflicting_columns_preserved(actual := decoded_df.collect()) and len(
        actual
    ) == len(rows)

    expected = dict.fromkeys(range(-4, 0), (None, None, None))
    for (vec_id, _), row in zip(rows, quantized):
        errors, code = zip(
            *(
                reference_nearest_centroid(row[3 * i :], codebook)
                for i, codebook in enumerate(expected_codebooks)
            )
        )
        expected[vec_id] = (
            bytes(code),
            sum(errors),
            [
                x / 16
                for codebook, i in zip(expected_codebooks, code)
                for x in codebook[i]
            ],
        )
    assert {
        row.vec_id: (row.code, row.error, row.decoded) for row in actual
    } == expected


def test_handles_tables_with_few_or_no_valid_vectors(spark):
    def fit_and_encode(rows: list) -> list:
        df = table(spark, VECTOR_SCHEMA, rows)
        return [
            row[2:]
            for row in sorted(
                encode_vectors(df, fit_codebooks(df, parts=2, rounds=1)).collect()
            )
        ]

    assert fit_and_encode([]) == []
    assert fit_and_encode([(1, None)]) == [(None, None)]
    assert fit_and_encode([(1, [])]) == [(b"\0\0", 0)]
    assert fit_and_encode([(1, [1.0, 2.0]), (2, [1.0, 3.0])]) == [
        (b"\0\0", 0),
        (b"\0\1", 0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, [0.5, -2.0, 3.0]), (2, [1.0]), (3, None)]])
def test_codebooks_round_trip_through_storage(spark, tmp_path, rows):
    fitted = fit_codebooks(
        table(spark, VECTOR_SCHEMA, rows), parts=2, rounds=1, scale=10
    )
    write_codebooks(spark, fitted, f"{tmp_path}/codebooks")
    stored = read_codebooks(spark, f"{tmp_path}/codebooks")
    assert (stored.scale, stored.entries.shape, stored.digest()) == (
        10,
        fitted.entries.shape,
        fitted.digest(),
    )
