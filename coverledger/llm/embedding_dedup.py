"""Deduplicate embeddings using spherical k-means cells and blocked cosine similarity, keeping one row per group.

Comparing only within a cell, as in Abbas et al., "SemDeDup" (2023), misses pairs that straddle a cell boundary. Each
vector therefore also *probes* its next few nearest cells and is compared with the vectors assigned to them. The number
of cells scales with the data, so shuffle volume and comparisons per vector stay constant.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverledger.functions.columns import all_of, fingerprint, null_to_zero
from coverledger.llm.arrays import union_sets, lengths_to_offsets
from coverledger.llm.cells import CoarseQuantizer
from coverledger.llm.frames import with_struct_fields, with_lookup
from coverledger.llm.groups import assign_components
from coverledger.llm.sampling import uniform
from coverledger.operators.joins import skew_join
from coverledger.session import add_package_to_worker_path
from coverledger.sources.storage import materialize

_MIN_CELLS = 16
_BLOCK_ROWS = 256
_SAMPLE_PER_CELL = 256
_RECALL_TRIALS = 2000
# Cell sizes vary, so the average cell targets only this fraction of a tile.
_TILE_FILL_FACTOR = 0.8

log = logging.getLogger(__name__)


def group_embeddings(
    df: DataFrame,
    threshold: float = 0.93,
    within: Sequence[str] = (),
    id_column: str = "vec_id",
    vector: str = "embedding",
    tile_size: int = 8192,
    probes: int | None = 6,
    min_recall: float = 0.93,
    max_centres: int = 1024,
    fit_values: int = 1 << 22,
) -> DataFrame:
    """Link vectors with cosine similarity of at least ``threshold`` and add ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other directly linked rows, ``component_id`` is the smallest id in the connected component,
    and ``kept`` flags the row with that id. Vectors are compared only if they have the same dimension and equal,
    non-null ``within`` columns. Vectors that are null, empty or zero, or contain a null or non-finite value, are never
    linked. Duplicate rows link to each other and get the same result. ``component_id`` is null only if all ids in the
    component are. Empty input gives empty output, and input columns with an output column's name are overwritten.

    Each vector is compared within its ``probes`` nearest cells, which are fitted on a sample of about ``fit_values``
    scalar values. Recall is estimated on held-out vectors with synthetic neighbours exactly at the threshold, and
    ``probes`` is increased until it reaches ``min_recall``; closer pairs have higher recall. Pairs below the threshold
    are never linked. ``probes=None`` guarantees full recall, but takes quadratic time for vectors spread over many
    dimensions. Each task compares at most two tiles of about ``tile_size`` vectors.
    """
    add_package_to_worker_path(df.sparkSession)
    scope_fields = (F.col(name).alias(f"part{i}") for i, name in enumerate(within))
    key_cols = F.struct(*scope_fields, F.size(vector).alias("width")).alias(
        "scope"
    ), F.col(vector).alias("vector")
    is_valid = _is_finite_nonzero(F.col(vector)) & all_of(map(F.isnotnull, within))
    valid_df = df.filter(is_valid).select(*key_cols, F.col(id_column).alias("id"))
    quantizer, probes = _fit_quantizer(
        valid_df, threshold, tile_size, probes, min_recall, max_centres, fit_values
    )

    distinct_df = valid_df.groupBy("scope", "vector").agg(
        F.min("id").alias("least_id"), F.count("*").alias("copies")
    )
    keyed_df = distinct_df.withColumns(
        {"node": F.monotonically_increasing_id(), "key": _key("scope", "vector")}
    )
    nodes = materialize(_place(keyed_df, quantizer, threshold, probes))
    matches = materialize(_compare_cells(deal_tiles(nodes, tile_size), threshold))

    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    components = assign_components(
        nodes, matches.selectExpr("node AS a", "root AS b")
    ).join(link_counts, "node", "left")
    lookup_df = components.withColumn(
        "n_links", null_to_zero("links") + F.col("copies") - 1
    )
    component_id = F.coalesce("component_id", id_column)
    return with_lookup(
        df, F.when(is_valid, _key(*key_cols)), lookup_df, ["n_links", "component_id"]
    ).withColumns(
        {
            "n_links": null_to_zero("n_links"),
            "component_id": component_id,
            "kept": component_id.eqNullSafe(F.col(id_column)),
        }
    )


def deal_tiles(nodes: DataFrame, tile_size: int) -> DataFrame:
    """Replicate each cell-assigned vector to every tile pair (``bucket``, ``low``, ``high``) that needs it.

    A bucket is one cell of the largest scope, or enough cells of a smaller scope to fill a tile. A whole scope uses a
    single bucket if that takes less replication than one copy per probed cell. Vectors whose home cell is in the bucket
    fill its first tiles, and probe-only vectors fill the rest. Probe-only vectors need not be compared with each other,
    so they are paired only with tiles that contain home vectors.
    """
    total_probes = F.sum(F.size("cells"))
    use_single_bucket = F.ceil(F.count("*") / tile_size) <= total_probes / F.count("*")
    n_buckets = F.when(use_single_bucket, 1).otherwise(
        F.ceil(total_probes / (_TILE_FILL_FACTOR * tile_size))
    )
    buckets_per_scope = materialize(
        nodes.groupBy("scope").agg(n_buckets.alias("buckets"))
    )
    bucket_ids = F.array_distinct(
        F.transform("cells", lambda cell: cell % F.col("buckets"))
    )
    exploded_df = skew_join(nodes, buckets_per_scope, "scope").withColumn(
        "number", F.explode(bucket_ids)
    )
    members = exploded_df.select(
        F.struct("scope", "number").alias("bucket"),
        F.expr("number = home % buckets AS resides"),
        *("node", "copies", "vector", "home", "cells"),
    )

    bucket_sizes = members.groupBy("bucket").agg(
        F.count_if("resides").alias("residents"), F.count("*").alias("members")
    )
    n_home = F.col("residents")
    n_members = F.col("members")
    node_hash = F.xxhash64("node")
    sized_df = skew_join(
        members, materialize(bucket_sizes.filter(n_home > 0)), "bucket"
    )
    slot = F.when(sized_df.resides, F.pmod(node_hash, n_home)).otherwise(
        n_home + F.pmod(node_hash, n_members - n_home)
    )
    last_paired_slot = F.when(sized_df.resides, n_members).otherwise(n_home) - 1
    tiled_df = sized_df.select(
        *members.columns,
        F.floor(slot / tile_size).alias("tile"),
        F.explode(F.sequence(F.lit(0), F.floor(last_paired_slot / tile_size))).alias(
            "other"
        ),
    )
    return tiled_df.withColumns(
        {"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}
    ).drop("other")


def _key(scope: Column | str, vector: Column | str) -> Column:
    """Build a fingerprint join key to avoid shuffling the full vector when only its identity is needed."""
    return F.struct(*fingerprint(scope, vector))


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda value: F.isnotnull(value) & (F.abs(value) < math.inf)
    )
    return is_finite & F.exists(vector, lambda value: value != 0)


def _normalize_vectors(vectors: pa.ListArray, width: int = 0) -> np.ndarray:
    """L2-normalize the vectors in double precision, zero-padding them to a common dimension of at least ``width``."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    # Scaling by a power of two is exact, and keeps the squares from overflowing.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _fit_quantizer(
    valid_df: DataFrame,
    threshold: float,
    tile_size: int,
    probes: int | None,
    min_recall: float,
    max_centres: int,
    fit_values: int,
) -> tuple[CoarseQuantizer, int | None]:
    """Fit the coarse quantizer and return it with the number of probes needed to reach ``min_recall``.

    The cell count is chosen so that a cell of the largest scope, plus the vectors that probe it, fits in one tile.
    """
    hashed_df = valid_df.select(
        "scope", "vector", uniform("scope", "vector").alias("draw")
    )
    scope_counts = hashed_df.groupBy("scope").agg(
        F.approx_count_distinct("draw").alias("count")
    )
    n_vectors, max_scope_size, width = scope_counts.agg(
        F.sum("count"), F.max("count"), F.max("scope.width")
    ).first()
    if not n_vectors:
        return CoarseQuantizer((np.ones((1, 1)),)), probes
    n_cells = max(
        math.ceil(max_scope_size * (probes or 2) / (_TILE_FILL_FACTOR * tile_size)),
        _MIN_CELLS,
    )
    sample_size = max(min(fit_values // width, _SAMPLE_PER_CELL * n_cells), 1)
    sampled_df = hashed_df.filter(
        F.col("draw") < (2 * sample_size + 40) / n_vectors
    ).distinct()
    sample = _normalize_vectors(
        sampled_df.orderBy("draw")
        .limit(sample_size)
        .select("vector")
        .toArrow()["vector"]
        .combine_chunks()
    )
    if not probes:
        return CoarseQuantizer.fit(sample, min(n_cells, max_centres), max_centres), None
    n_holdout = min(_RECALL_TRIALS, len(sample) // 2)
    quantizer = CoarseQuantizer.fit(sample[n_holdout:], n_cells, max_centres)
    while (
        recall := quantizer.recall(sample[: n_holdout or 1], threshold, probes)
    ) < min(min_recall, 1):
        probes += 1
    log.info(
        "%d probes among about %d cells find %.3f of the pairs at the threshold",
        probes,
        n_cells,
        recall,
    )
    return quantizer, probes


def _place(
    nodes: DataFrame, cells: CoarseQuantizer, threshold: float, probes: int | None
) -> DataFrame:
    """Add each vector's nearest cell as ``home`` and all the cells it probes, including that one, as ``cells``."""
    quantizer_bc = nodes.sparkSession.sparkContext.broadcast(cells)

    def assign_in_blocks(vectors: pa.ListArray) -> Iterator[pa.StructArray]:
        width = quantizer_bc.value.width
        for start in range(0, len(vectors), _BLOCK_ROWS):
            points = _normalize_vectors(vectors[start : start + _BLOCK_ROWS], width)[
                :, :width
            ]
            if probes:
                nearest = quantizer_bc.value.nearest(points, probes)
                home_cells = nearest[:, 0]
                counts = [nearest.shape[1]] * len(points)
                cell_ids = nearest.ravel()
            else:
                home_cells, probe_mask = quantizer_bc.value.within_reach(
                    points, threshold
                )
                counts = probe_mask.sum(axis=1)
                cell_ids = np.nonzero(probe_mask)[1]
            probed_cells = pa.ListArray.from_arrays(
                lengths_to_offsets(counts), cell_ids
            )
            yield pa.StructArray.from_arrays(
                [home_cells, probed_cells], ["home", "cells"]
            )

    @F.arrow_udf("struct<home: bigint, cells: array<bigint>>")
    def nearest_cells(vectors: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(assign_in_blocks(vectors)))

    return with_struct_fields(nodes, nearest_cells("vector"))


def _compare_cells(tiled_df: DataFrame, threshold: float) -> DataFrame:
    """Return one row per tile pair and linked ``node``, with its ``links`` count and component ``root`` in that pair."""

    def compare(tiles: pa.Table) -> pa.Table:
        node_ids = tiles["node"].to_numpy()
        copies = tiles["copies"].to_numpy()
        link_counts = np.zeros(len(node_ids), np.int64)
        roots = np.arange(len(node_ids))
        # Aggregate links block by block so that individual pairs are never shuffled.
        for left, right in _find_similar_pairs(tiles, threshold):
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            roots = union_sets(roots, left, right)
        min_ids = node_ids.copy()
        np.minimum.at(min_ids, roots, node_ids)
        is_linked = link_counts > 0
        return pa.table(
            {
                "node": node_ids[is_linked],
                "links": link_counts[is_linked],
                "root": min_ids[roots[is_linked]],
            }
        )

    return tiled_df.groupBy("bucket", "low", "high").applyInArrow(
        compare, "node bigint, links bigint, root bigint"
    )


def _find_similar_pairs(
    tiles: pa.Table, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of similar pairs within one tile or between two.

    The vectors assigned to each cell are compared with all vectors that probe it.
    """
    node_ids, home_cells, tile_ids, in_home_bucket = (
        tiles[name].to_numpy() for name in ("node", "home", "tile", "resides")
    )
    low = tiles["low"][0].as_py()
    high = tiles["high"][0].as_py()
    unit_vectors = _normalize_vectors(tiles["vector"].combine_chunks())
    cells = tiles["cells"].combine_chunks()
    cell_ids, cell_indices = np.unique(cells.flatten().to_numpy(), return_inverse=True)
    # Encode each (cell, row) probe as one integer key, so sorting makes each cell's probes contiguous.
    probe_keys = np.sort(
        cell_indices * len(node_ids) + cells.value_parent_indices().to_numpy()
    )
    home_cells = cell_ids.searchsorted(home_cells)

    for query_tile, target_tile in {(low, high), (high, low)}:
        is_target = in_home_bucket & (tile_ids == target_tile)
        for cell in np.unique(home_cells[is_target]):
            target_rows = np.flatnonzero(is_target & (home_cells == cell))
            probing_rows = probe_keys[
                slice(
                    *probe_keys.searchsorted(
                        [cell * len(node_ids), (cell + 1) * len(node_ids)]
                    )
                )
            ] % len(node_ids)
            query_rows = probing_rows[tile_ids[probing_rows] == query_tile]
            target_matrix = unit_vectors[target_rows].T
            for start in range(0, len(query_rows), _BLOCK_ROWS):
                block = query_rows[start : start + _BLOCK_ROWS]
                left, right = np.divmod(
                    np.flatnonzero(unit_vectors[block] @ target_matrix >= threshold),
                    len(target_rows),
                )
                left, right = block[left], target_rows[right]
                # Deduplicate pairs: same-cell pairs appear in both orders, and mutual probes appear in both cells.
                keep_mask = (home_cells[left] != cell) | (
                    node_ids[left] < node_ids[right]
                )
                from_earlier_cell = np.flatnonzero(home_cells[left] < cell)
                reverse_keys = (
                    home_cells[left[from_earlier_cell]] * len(node_ids)
                    + right[from_earlier_cell]
                )
                keep_mask[from_earlier_cell] = (
                    probe_keys.take(probe_keys.searchsorted(reverse_keys), mode="clip")
                    != reverse_keys
                )
                yield left[keep_mask], right[keep_mask]
