"""Exact maximum inner product search using one k-d tree per shard.

Candidate vectors are searched in place, and queries are broadcast in fixed-size blocks. Each task splits its vectors
into shards and carries every query's k-th best score across trees, so it emits at most k matches per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverledger.llm.kd_tree import KdTree, TopKMatches
from coverledger.llm.whole_vectors import is_finite, quantize_vectors
from coverledger.session import add_package_to_worker_path
from coverledger.sources.storage import (
    materialize,
    new_temp_dir,
    repartition_if_few_files,
)

MATCHES_SCHEMA = "query_id bigint, rank int, vec_id bigint, score bigint"


def search_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scale: int = 1024,
    skip_own: bool = True,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    leaf_size: int = 256,
    shard_values: int = 1 << 22,
    block_values: int = 1 << 22,
) -> DataFrame:
    """Return each query's top ``k`` matches in ``vectors``: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    The score is the inner product after quantizing each component ``x`` to ``floor(scale * x)``, and ties go to the
    smaller id. ``skip_own`` excludes rows with the same id as the query. A query has fewer than ``k`` matches only if
    there are too few candidates, so the result is empty if either input is empty.

    Rows with a null id, a null vector, or a null or non-finite component are ignored. Shorter and empty vectors are
    zero-padded. Queries are deduplicated, but duplicate candidates are ranked separately. No other columns are read.
    The job fails if a score could overflow int64.

    Each task holds one shard of ``shard_values`` values and one query block of about ``block_values`` values, and the
    vectors are scanned once per block. These sizes and ``leaf_size`` never affect the result.
    """
    if k < 1 or leaf_size < 1:
        raise ValueError("k and leaf_size must be at least 1")
    spark = vectors.sparkSession
    add_package_to_worker_path(spark)

    def select_valid_vectors(df: DataFrame) -> DataFrame:
        projected_df = df.select(
            F.col(id_column).cast("bigint").alias("id"),
            F.col(vector_column).alias("vector"),
        )
        return projected_df.filter(F.isnotnull("id") & is_finite("vector"))

    unique_queries_df = materialize(select_valid_vectors(queries).distinct())
    n_queries, dim = unique_queries_df.agg(
        F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(1))
    ).first()
    if not n_queries:
        return spark.createDataFrame([], MATCHES_SCHEMA)
    n_blocks = -(-n_queries // max(block_values // (dim + 2 * k), 1))
    candidates_df = repartition_if_few_files(select_valid_vectors(vectors), "id")
    matches_dir = new_temp_dir(spark, "matches")
    for block_index in range(n_blocks):
        block = unique_queries_df.filter(
            F.pmod(F.xxhash64("id", "vector"), F.lit(n_blocks)) == block_index
        ).toArrow()
        if len(block):
            ids = block["id"].to_numpy()
            points = quantize_vectors(block["vector"].combine_chunks(), scale, dim)
            queries_bc = spark.sparkContext.broadcast((ids, points))
            matches_df = _search_shards(
                candidates_df,
                queries_bc,
                k,
                scale,
                skip_own,
                leaf_size,
                max(shard_values // dim, 1),
            )
            _top_k_per_query(matches_df, k).write.parquet(
                f"{matches_dir}/{block_index}"
            )
            queries_bc.destroy()
    return (
        spark.read.schema(MATCHES_SCHEMA)
        .option("recursiveFileLookup", True)
        .parquet(matches_dir)
    )


def _search_shards(
    candidates_df: DataFrame,
    queries_bc: Broadcast,
    k: int,
    scale: int,
    skip_own: bool,
    leaf_size: int,
    shard_rows: int,
) -> DataFrame:
    """Return each partition's top ``k`` matches for every query in the broadcast block."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries = queries_bc.value
        top_k = TopKMatches(len(queries), k)
        for shard in _iter_shards(batches, shard_rows):
            points = quantize_vectors(
                shard["vector"].combine_chunks(), scale, queries.shape[1]
            )
            KdTree(shard["id"].to_numpy(), points, leaf_size).search(
                queries, top_k, query_ids if skip_own else None
            )
        query_indices, vec_ids, scores = top_k.matches()
        yield pa.record_batch(
            {
                "query": query_indices,
                "query_id": query_ids[query_indices],
                "vec_id": vec_ids,
                "score": scores,
            }
        )

    return candidates_df.mapInArrow(
        search_partition, "query bigint, query_id bigint, vec_id bigint, score bigint"
    )


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_rows: int
) -> Iterator[pa.Table]:
    """Regroup record batches into tables of ``shard_rows`` rows. The last table may be smaller."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        remaining = pa.Table.from_batches([*buffered, batch])
        while len(remaining) >= shard_rows:
            yield remaining[:shard_rows]
            remaining = remaining[shard_rows:]
        buffered = remaining.to_batches() if len(remaining) else []
    if buffered:
        yield pa.Table.from_batches(buffered)


def _top_k_per_query(matches_df: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
