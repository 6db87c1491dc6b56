"""Compress vectors to one byte per subvector with product quantization (Jégou, Douze and Schmid, 2011).

Each vector is scaled to integers and split into equal-length subvectors, which are replaced by the index of the
nearest centroid in their subspace's codebook. All arithmetic after scaling is on integers, so codebooks and codes are
deterministic regardless of partitioning and task retries. Vectors are never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverledger.llm.frames import with_struct_fields
from coverledger.llm.hadamard import nearest_entries
from coverledger.llm.whole_vectors import (
    is_finite,
    magnitude,
    check_int64_overflow,
    quantize_vectors,
)
from coverledger.session import add_package_to_worker_path

_MAX_CODEBOOK_ENTRIES = 256
_ROWS_PER_BATCH = 2048


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids indexed by (subspace, centroid, dimension). Values are components multiplied by ``scale``."""

    entries: np.ndarray
    scale: int

    def digest(self) -> str:
        """Return the SHA-256 of the comma-separated decimal values, to identify which codebooks produced a code."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def assign(
        self, vectors: pa.ListArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield subvectors, nearest centroid indices (both by subspace) and errors for each batch of finite vectors."""
        n_subspaces, _, subvector_dim = self.entries.shape
        if (
            vectors.value_lengths().to_numpy().max(initial=0)
            > n_subspaces * subvector_dim
        ):
            raise ValueError(
                f"these codebooks take vectors of up to {n_subspaces * subvector_dim} components"
            )
        for start in range(0, len(vectors), _ROWS_PER_BATCH):
            quantized = quantize_vectors(
                vectors[start : start + _ROWS_PER_BATCH],
                self.scale,
                n_subspaces * subvector_dim,
            )
            subvectors = quantized.reshape(
                len(quantized), n_subspaces, subvector_dim
            ).swapaxes(0, 1)
            assignments, distances = zip(
                *map(nearest_entries, subvectors, self.entries)
            )
            check_int64_overflow(sum(map(magnitude, distances)))
            yield subvectors, np.stack(assignments), sum(distances)


def fit_codebooks(
    vectors: DataFrame,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> Codebooks:
    """Fit one codebook per subspace on all vectors using k-means (Lloyd's algorithm), with one scan per iteration.

    Centroids are initialized from the vectors with the smallest ids, nulls last, with ties broken by vector value.
    Codebooks are smaller if there are fewer vectors than ``entries``, and empty for empty input. Each iteration sets a
    centroid to the floored mean of its assigned subvectors; centroids of empty clusters are left unchanged.

    Null vectors and vectors with a null or non-finite component are ignored. Rows are not deduplicated. All vectors,
    including empty ones, are zero-padded to the maximum length, rounded up to a multiple of ``parts``.
    """
    if parts < 1 or not 1 <= entries <= _MAX_CODEBOOK_ENTRIES:
        raise ValueError(
            f"there must be at least one part, and from 1 to {_MAX_CODEBOOK_ENTRIES} entries"
        )
    add_package_to_worker_path(vectors.sparkSession)
    valid_df = vectors.filter(is_finite(vector_column)).select(
        F.col(id_column).alias("id"), F.col(vector_column).alias("vector")
    )
    subvector_dim = -(-(valid_df.agg(F.max(F.size("vector"))).first()[0] or 0) // parts)
    seed_vectors = (
        valid_df.orderBy(F.asc_nulls_last("id"), "vector")
        .limit(entries)
        .toArrow()["vector"]
        .combine_chunks()
    )
    initial_centroids = quantize_vectors(
        seed_vectors, scale, parts * subvector_dim
    ).reshape(len(seed_vectors), parts, subvector_dim)
    codebooks = Codebooks(initial_centroids.swapaxes(0, 1).copy(), scale)
    for _ in range(rounds if initial_centroids.size else 0):
        codebooks = _update_centroids(codebooks, valid_df.select("vector"))
    return codebooks


def write_codebooks(spark: SparkSession, codebooks: Codebooks, path: str) -> None:
    """Write the codebooks to a new single-row Parquet table so later jobs can encode and decode with them."""
    arrays = {"shape": codebooks.entries.shape, "numbers": codebooks.entries.ravel()}
    columns = {
        name: pa.array([values], pa.list_(pa.int64()))
        for name, values in arrays.items()
    }
    spark.createDataFrame(
        pa.table({"scale": [codebooks.scale], **columns})
    ).write.parquet(path)


def read_codebooks(spark: SparkSession, path: str) -> Codebooks:
    """Read codebooks written by :func:`write_codebooks`."""
    (row,) = spark.read.parquet(path).take(2)
    return Codebooks(np.array(row.numbers, np.int64).reshape(row.shape), row.scale)


def encode_vectors(
    vectors: DataFrame, codebooks: Codebooks, vector_column: str = "embedding"
) -> DataFrame:
    """Add ``code`` (one byte per subvector) and ``error`` (the squared reconstruction error of the scaled vector).

    Ties go to the lower centroid index. Both columns are null if the vector is null or has a null or non-finite
    component, or if the codebooks are empty. Rows are encoded independently, empty input stays empty, and existing
    output columns are overwritten. The job fails if a vector is too long for the codebooks or its error exceeds int64.
    """
    add_package_to_worker_path(vectors.sparkSession)
    codebooks_bc = vectors.sparkSession.sparkContext.broadcast(codebooks)

    @F.arrow_udf("struct<code: binary, error: bigint>")
    def encode(batch: pa.Array) -> pa.Array:
        codes = np.zeros((len(batch), len(codebooks_bc.value.entries)), np.uint8)
        errors = np.zeros(len(batch), np.int64)
        remaining_indices = np.flatnonzero(batch.is_valid())
        for _, assignments, chunk_errors in codebooks_bc.value.assign(
            batch.drop_null()
        ):
            row_indices, remaining_indices = np.split(
                remaining_indices, [len(chunk_errors)]
            )
            codes[row_indices], errors[row_indices] = assignments.T, chunk_errors
        packed = pa.Array.from_buffers(
            pa.binary(codes.shape[1]), len(codes), [None, pa.py_buffer(codes)]
        )
        return pa.StructArray.from_arrays(
            [packed.cast(pa.binary()), errors], ["code", "error"], mask=batch.is_null()
        )

    has_centroids = F.lit(codebooks.entries.shape[1] > 0)
    return with_struct_fields(
        vectors,
        encode(F.when(is_finite(vector_column) & has_centroids, F.col(vector_column))),
    )


def decode_vectors(
    encoded_df: DataFrame, codebooks: Codebooks, code_column: str = "code"
) -> DataFrame:
    """Add ``decoded``, the padded vector reconstructed from each code, or null for a null code. Uses no Python UDF."""
    lookup_table = F.from_json(
        F.lit(str(codebooks.entries.tolist())), "array<array<array<bigint>>>"
    )

    def get_centroid(codebook: Column, subspace: Column) -> Column:
        return codebook[
            F.conv(
                F.hex(F.substring(code_column, subspace + 1, F.lit(1))), 16, 10
            ).cast("int")
        ]

    scaled_vector = F.flatten(F.transform(lookup_table, get_centroid))
    return encoded_df.withColumn(
        "decoded", F.transform(scaled_vector, lambda value: value / codebooks.scale)
    )


def _update_centroids(codebooks: Codebooks, vectors: DataFrame) -> Codebooks:
    """Run one k-means iteration. Each task emits, and the driver collects, at most one sum per centroid component."""
    codebooks_bc = vectors.sparkSession.sparkContext.broadcast(codebooks)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(codebooks_bc.value.entries)
        counts = np.zeros_like(codebooks_bc.value.entries)
        for subvectors, assignments, _ in (
            chunk
            for batch in batches
            for chunk in codebooks_bc.value.assign(batch["vector"])
        ):
            check_int64_overflow(
                magnitude(sums) + _ROWS_PER_BATCH * magnitude(subvectors)
            )
            for subspace, (points, centroid_ids) in enumerate(
                zip(subvectors, assignments)
            ):
                np.add.at(sums[subspace], centroid_ids, points)
                counts[subspace] += np.bincount(
                    centroid_ids, minlength=counts.shape[1]
                )[:, None]
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "place": flat_indices,
                "total": sums.take(flat_indices),
                "members": counts.take(flat_indices),
            }
        )

    partial_sums_df = vectors.mapInArrow(
        aggregate_partition, "place bigint, total bigint, members bigint"
    )
    totals_df = partial_sums_df.groupBy("place").agg(
        F.sum(F.col("total").cast("decimal(38,0)")), F.sum("members")
    )
    new_centroids = codebooks.entries.copy()
    for flat_index, total, cluster_size in totals_df.collect():
        new_centroids.flat[flat_index] = int(total) // cluster_size
    codebooks_bc.destroy()
    return replace(codebooks, entries=new_centroids)
