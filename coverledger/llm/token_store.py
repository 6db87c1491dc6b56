"""Write a corpus as packed token ids and read it back.

A token store is a directory of binary ``shards`` (see :mod:`coverledger.llm.shards`) and a Parquet ``manifest`` that
records their order. Each task attempt writes unique file names, and only files from successful attempts are listed in
the manifest, so executor loss cannot drop or duplicate documents. The manifest is written last and is valid only once
committed. A store without a committed manifest is incomplete, and the write can safely be retried.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverledger.llm.arrays import lengths_to_offsets
from coverledger.llm.shards import DocumentBatch, ShardReader, write_shard
from coverledger.llm.tokenizing import TextEncoder
from coverledger.operators.running import bucket_by_range, with_preceding_sum
from coverledger.session import add_package_to_worker_path, get_shuffle_partitions
from coverledger.sources.storage import (
    commit_folder,
    list_committed_dirs,
    get_qualified_uri,
    list_paths,
    materialize,
)

MANIFEST_SCHEMA = "shard string, start bigint, n_docs bigint, n_tokens bigint"

_WRITE_RESULT_SCHEMA = "origin string, task bigint, number bigint, shard string, n_docs bigint, n_tokens bigint"
_SHARD_ORDER_COLUMNS = ("origin", "task", "number")
_ENCODE_BATCH_BYTES = 8 << 20


def write_tokens(
    docs: DataFrame,
    path: str,
    encoder: TextEncoder,
    order: Sequence[str] | None = ("doc_id",),
    id_column: str = "doc_id",
    text: str = "text",
    shard_tokens: int = 1 << 27,
    version: str | None = None,
) -> DataFrame:
    """Tokenize documents without truncation, write them to a new store at ``path``, and return its manifest.

    Documents are sorted ascending by the ``order`` columns, nulls last, with ties broken by a hash of the text. Without
    ``order``, they keep their source order (file name, then offset) and are not shuffled. Null text is treated as empty
    and yields only the end-of-document token. Null ids and duplicate rows are preserved. Shards roll over soon after
    ``shard_tokens`` tokens, but never mid-document. Empty input produces an empty store. No other columns are read.

    ``path`` may contain output from a failed attempt. Any other content raises ``FileExistsError``, as does a committed
    store, unless it has the same ``version`` (an alphanumeric identifier for the input). Then the write is skipped.
    """
    spark = docs.sparkSession
    if version and list_committed_dirs(spark, f"{path}/manifest/{version}-*"):
        return read_manifest(spark, path)
    entries = {entry.rpartition("/")[2] for entry in list_paths(spark, f"{path}/*")}
    if entries - {"shards", "manifest"} or list_committed_dirs(
        spark, f"{path}/manifest/*"
    ):
        raise FileExistsError(path)
    add_package_to_worker_path(spark)
    shards_uri = f"{get_qualified_uri(spark, path)}/shards"
    encoder_bc = spark.sparkContext.broadcast(encoder)
    if order:
        ordered_df = docs.orderBy(*map(F.asc_nulls_last, order), F.xxhash64(text))
        origin = F.lit("")
    else:
        ordered_df = docs
        origin = F.format_string(
            "%s %020d", F.input_file_name(), F.input_file_block_start()
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(shards_uri)
        file_system.create_dir(root)
        partition_id = TaskContext.get().partitionId()
        for (source, shard_index), group in groupby(
            _encode_batches(batches, encoder_bc.value, shard_tokens), itemgetter(0)
        ):
            file_name = f"{partition_id:06d}-{shard_index:04d}-{uuid.uuid4().hex}.s8b"
            with file_system.open_output_stream(f"{root}/{file_name}") as stream:
                n_docs, n_tokens = write_shard(stream, map(itemgetter(1), group))
            sort_key = {"origin": source, "task": partition_id, "number": shard_index}
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        **sort_key,
                        "shard": file_name,
                        "n_docs": n_docs,
                        "n_tokens": n_tokens,
                    }
                ]
            )
        # Python workers are reused across jobs, so release memory that Arrow's pool would otherwise retain.
        pa.default_memory_pool().release_unused()

    texts_df = ordered_df.select(
        origin, F.col(id_column).cast("bigint"), F.make_valid_utf8(text)
    )
    shards_df = materialize(
        texts_df.toDF("origin", "id", "text").mapInArrow(
            write_partition, _WRITE_RESULT_SCHEMA
        )
    )
    manifest_df = with_preceding_sum(
        bucket_by_range(shards_df, _SHARD_ORDER_COLUMNS),
        "start",
        "n_tokens",
        _SHARD_ORDER_COLUMNS,
    )
    manifest_path = f"{path}/manifest/{version or 'unnamed'}-{uuid.uuid4().hex}"
    manifest_df.select("shard", "start", "n_docs", "n_tokens").write.parquet(
        manifest_path
    )
    commit_folder(spark, manifest_path)
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per shard with its file name, starting token offset, document count and token count."""
    if not (committed_dirs := list_committed_dirs(spark, f"{path}/manifest/*")):
        raise FileNotFoundError(f"there is no complete token store at {path}")
    return spark.read.schema(MANIFEST_SCHEMA).parquet(min(committed_dirs))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start``, ``n_tokens``, and ``ids`` as little-endian 32-bit integers.

    ``start`` is the document's token offset within the whole store.
    """
    add_package_to_worker_path(spark)
    shards_uri = f"{get_qualified_uri(spark, path)}/shards"

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(shards_uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with file_system.open_input_file(f"{root}/{entry['shard']}") as file:
                start = entry["start"]
                for doc_ids, lengths, token_ids in ShardReader(file):
                    offsets = lengths_to_offsets(lengths)
                    buffers = [None, pa.py_buffer(4 * offsets), pa.py_buffer(token_ids)]
                    packed = pa.Array.from_buffers(
                        pa.large_binary(), len(lengths), buffers
                    ).cast(pa.binary())
                    columns = {
                        "doc_id": doc_ids,
                        "start": start + offsets[:-1],
                        "n_tokens": lengths,
                        "ids": packed,
                    }
                    yield pa.record_batch(columns)
                    start += len(token_ids)

    manifest_df = read_manifest(spark, path).repartitionByRange(
        get_shuffle_partitions(spark), "start"
    )
    return manifest_df.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, shard_tokens: int
) -> Iterator[tuple[tuple[str, int], DocumentBatch]]:
    """Yield batches of tokenized documents, keyed by the origin and index of their target shard."""
    shard_index = tokens_in_shard = 0
    for origins, doc_ids, texts in (batch.columns for batch in batches if len(batch)):
        chunk_ids = (
            np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
            // _ENCODE_BATCH_BYTES
        )
        splits = (
            np.flatnonzero(
                np.diff(chunk_ids)
                | np.diff(origins.dictionary_encode().indices.to_numpy())
            )
            + 1
        )
        for start, end in zip([0, *splits], [*splits, len(texts)]):
            if tokens_in_shard >= shard_tokens:
                shard_index, tokens_in_shard = shard_index + 1, 0
            lengths, token_ids = encoder.encode(texts[start:end])
            tokens_in_shard += len(token_ids)
            yield (origins[start].as_py(), shard_index), DocumentBatch(
                doc_ids[start:end], lengths, token_ids
            )
