"""Near-duplicate detection with SimHash (Charikar, 2002), using exact fingerprint comparison between pairs of tiles.

Fingerprints within a small Hamming distance have similar population counts (popcounts). They are therefore tiled by
popcount, and tile pairs whose popcounts differ by more than the radius are pruned. The same bound holds when a
fingerprint is split into halves, thirds and so on, summing the differences over the parts. Using more parts as the
corpus grows keeps tiles small and prunes nearly all tile pairs without changing the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from coverledger.functions.columns import unique_column_name
from coverledger.llm.arrays import union_sets
from coverledger.llm.frames import document_key, make_text_udf
from coverledger.llm.groups import assign_components
from coverledger.operators.joins import skew_join
from coverledger.session import add_package_to_worker_path, get_shuffle_partitions
from coverledger.sources.storage import materialize

BITS = 64
SEED = 42

_SHINGLES_PER_BATCH = 1 << 15
_PAIRS_PER_BATCH = 1 << 16


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_size: int = 4096,
) -> DataFrame:
    """Return the id, ``fingerprint`` (a signed bigint) and ``component_id`` of each input row.

    Fingerprints within Hamming distance ``radius`` are linked, and ``component_id`` is the minimum id in the connected
    component. Null texts and texts without words have fingerprint zero and are linked like any other. Duplicate rows
    get the same result. ``component_id`` is null only if every id in the component is null. Long texts are not
    truncated, empty input gives empty output, and no other column is read.
    """
    grouped = _group_by_fingerprint(
        docs, shingle_words, radius, id_column, text_column, tile_size
    )
    return grouped.select(
        F.col("key.id").alias(id_column),
        F.col("node").alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_size: int = 4096,
) -> DataFrame:
    """Keep exactly one row per :func:`group_near_duplicates` group, choosing the minimum id and breaking ties by hash.

    All columns are preserved regardless of name. Null texts, long texts and empty input are handled as in that function.
    """
    grouped = _group_by_fingerprint(
        docs, shingle_words, radius, id_column, text_column, tile_size
    )
    key_column = unique_column_name("_key", docs)
    rank_column = unique_column_name("_place", docs)
    # Casting to string gives the key the same type on both sides, so the window and the join share one shuffle.
    min_key = F.min("key").cast("string").alias(key_column)
    canonical_keys = materialize(
        grouped.filter("key.id <=> component_id").groupBy("group").agg(min_key)
    )
    tiebreaker = F.xxhash64(F.to_json(F.struct("*").dropFields(text_column)))
    keyed = docs.select(
        "*",
        document_key(id_column, text_column).cast("string").alias(key_column),
        tiebreaker.alias(rank_column),
    )
    ranked = keyed.withColumn(
        rank_column,
        F.row_number().over(Window.partitionBy(key_column).orderBy(rank_column)),
    )
    return (
        ranked.filter(F.col(rank_column) == 1)
        .join(canonical_keys, key_column, "left_semi")
        .drop(key_column, rank_column)
    )


def fingerprints(texts: Iterable[bytes], shingle_words: int) -> Iterator[int]:
    """Yield each text's SimHash as a signed integer: the bits set in over half of its word shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words`` words is one shingle.
    """
    for text in texts:
        words = text.lower().split()
        width = min(shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
        )
        hashes = map(xxh64_intdigest, shingles, repeat(SEED))
        bit_counts = np.zeros(BITS, np.int64)
        while len(
            hash_batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")
        ):
            bit_counts += (
                np.unpackbits(hash_batch.view(np.uint8))
                .reshape(-1, BITS)
                .sum(axis=0, dtype=np.uint16)
            )
        yield int(np.packbits(2 * bit_counts > len(words) - width + 1).view("<i8")[0])


def link_fingerprints(nodes: DataFrame, radius: int, tile_size: int) -> DataFrame:
    """Return edges ``(a, b)`` connecting the distinct fingerprints in ``node`` within Hamming distance ``radius``."""
    spark = nodes.sparkSession
    add_package_to_worker_path(spark)
    num_parts = _choose_num_parts(nodes.count(), tile_size)
    tiled_nodes = _assign_tiles(
        nodes.select(
            "node", _population_counts(F.col("node"), num_parts).alias("bucket")
        ),
        tile_size,
    )
    tiles = materialize(
        tiled_nodes.groupBy("bucket", "tile").agg(F.collect_list("node").alias("nodes"))
    )

    tile_key = F.struct("bucket", "tile")
    deltas = F.lit(
        [
            list(delta)
            for delta in _popcount_deltas(num_parts, radius)
            if delta >= (0,) * num_parts
        ]
    )
    candidates = tiles.select(tile_key.alias("left"), F.explode(deltas).alias("step"))
    candidates = candidates.select(
        "left",
        F.zip_with("left.bucket", "step", lambda count, delta: count + delta).alias(
            "bucket"
        ),
    )
    pairs = skew_join(
        candidates, tiles.select("bucket", tile_key.alias("right")), "bucket"
    )
    pairs = pairs.filter(F.col("left") <= F.col("right"))
    for side in ("left", "right"):
        # Pairs are only a few bytes until joined to their tiles, so the partition count must not depend on their size.
        repartitioned = pairs.repartition(get_shuffle_partitions(spark), side)
        pairs = repartitioned.join(
            tiles.select(tile_key.alias(side), F.col("nodes").alias(f"{side}_nodes")),
            side,
        )

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tile_pairs = (
                (left.values.to_numpy(), right.values.to_numpy())
                for left, right in zip(*batch.columns)
            )
            edges = np.concatenate(
                [_compare_tiles(left, right, radius) for left, right in tile_pairs],
                axis=1,
            )
            yield pa.record_batch(list(edges), ["a", "b"])

    return pairs.select("left_nodes", "right_nodes").mapInArrow(
        compare_batches, "a bigint, b bigint"
    )


def _group_by_fingerprint(
    docs: DataFrame,
    shingle_words: int,
    radius: int,
    id_column: str,
    text_column: str,
    tile_size: int,
) -> DataFrame:
    """Return each row's ``key``, fingerprint (``node``), ``group`` and ``component_id``, comparing only distinct fingerprints."""
    if shingle_words < 1 or radius < 0:
        raise ValueError(
            "shingles need at least one word, and the radius cannot be negative"
        )
    simhash_udf = make_text_udf(
        docs.sparkSession, partial(fingerprints, shingle_words=shingle_words), "bigint"
    )
    fingerprinted = materialize(
        docs.select(
            document_key(id_column, text_column).alias("key"),
            simhash_udf(text_column).alias("node"),
        )
    )
    nodes = materialize(
        fingerprinted.groupBy("node").agg(F.min("key.id").alias("least_id"))
    )
    return skew_join(
        fingerprinted,
        assign_components(nodes, link_fingerprints(nodes, radius, tile_size)),
        "node",
    )


def _choose_num_parts(num_nodes: int, tile_size: int) -> int:
    """Return the fewest parts for which a random fingerprint's expected bucket size is at most ``tile_size``."""
    for num_parts in range(1, BITS):
        width = BITS // num_parts
        if (
            num_nodes * (math.comb(2 * width, width) / 4**width) ** num_parts
            <= tile_size
        ):
            return num_parts
    return BITS


def _assign_tiles(bucketed_nodes: DataFrame, tile_size: int) -> DataFrame:
    """Hash-partition each ``bucket`` by ``node`` into tiles of about ``tile_size`` rows, adding ``tiles`` (count) and ``tile`` (index)."""
    tile_counts = bucketed_nodes.groupBy("bucket").agg(
        F.ceil(F.count("*") / tile_size).cast("int").alias("tiles")
    )
    return skew_join(bucketed_nodes, tile_counts, "bucket").withColumn(
        "tile", F.pmod(F.xxhash64("node"), "tiles").cast("int")
    )


def _population_counts(fingerprint: Column, num_parts: int) -> Column:
    bounds = [BITS * i // num_parts for i in range(num_parts + 1)]
    parts = (
        F.shiftleft(F.shiftrightunsigned(fingerprint, low), BITS - high + low)
        for low, high in zip(bounds, bounds[1:])
    )
    return F.array(*map(F.bit_count, parts))


def _popcount_deltas(num_parts: int, radius: int) -> Iterator[tuple[int, ...]]:
    """Yield every change to the per-part popcounts that flipping up to ``radius`` bits can cause."""
    if num_parts == 0:
        yield ()
        return
    for delta in range(-radius, radius + 1):
        yield from (
            (delta, *rest)
            for rest in _popcount_deltas(num_parts - 1, radius - abs(delta))
        )


def _compare_tiles(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Union all pairs within ``radius`` and return a 2 x N edge array linking each non-root fingerprint to its root."""
    rows_per_batch = max(_PAIRS_PER_BATCH // len(right), 1)
    matches = []
    for start in range(0, len(left), rows_per_batch):
        distances = np.bitwise_count(
            (left[start : start + rows_per_batch, None] ^ right).view(np.uint64)
        )
        matches.append(start * len(right) + np.flatnonzero(distances <= radius))
    left_indices, right_indices = np.divmod(np.concatenate(matches), len(right))
    nodes, node_indices = np.unique(
        np.concatenate([left[left_indices], right[right_indices]]), return_inverse=True
    )
    roots = nodes[union_sets(np.arange(len(nodes)), *np.split(node_indices, 2))]
    return np.stack([roots, nodes])[:, roots != nodes]
