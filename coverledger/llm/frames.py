"""Helpers for adding result columns to a document DataFrame while preserving its existing columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from typing import AnyStr

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from coverledger.functions.columns import ColumnOrName, as_column, unique_column_name
from coverledger.operators.joins import skew_join
from coverledger.session import add_package_to_worker_path
from coverledger.sources.storage import materialize

# Vectorized code uses tens of bytes of memory per character, so texts are processed in small batches.
_MAX_BATCH_BYTES = 1 << 19
_MAX_BATCH_TEXTS = 256


def make_text_udf(
    spark: SparkSession, batch_fn: Callable[[list[bytes]], Iterable], return_type: str
) -> Callable[[ColumnOrName], Column]:
    """Build an Arrow UDF that applies ``batch_fn`` to batches of complete UTF-8 texts, treating null as empty.

    ``batch_fn`` must return one value of the DDL type ``return_type`` per text. It is broadcast along with any model
    it references, so the caller must bound the model's size.
    """
    add_package_to_worker_path(spark)
    broadcast_fn = spark.sparkContext.broadcast(batch_fn)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def process_texts(texts: pa.Array) -> pa.Array:
        text_bytes = (text.as_py() or b"" for text in texts)
        results = [
            pa.array(list(broadcast_fn.value(batch)), arrow_type)
            for batch in batch_texts(text_bytes)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return lambda text: process_texts(as_column(text).cast("binary"))


def batch_texts(texts: Iterable[AnyStr]) -> Iterator[list[AnyStr]]:
    """Group consecutive texts into batches bounded by size and count. An oversized text is never split."""
    batch: list[AnyStr] = []
    total_length = 0
    for text in texts:
        if batch and (
            total_length + len(text) > _MAX_BATCH_BYTES
            or len(batch) == _MAX_BATCH_TEXTS
        ):
            yield batch
            batch, total_length = [], 0
        batch.append(text)
        total_length += len(text)
    if batch:
        yield batch


def document_key(id_column: str, text_column: str) -> Column:
    """Build a document key that sorts by id, nulls last. Rows with the same id and text share a key."""
    text_hash = F.xxhash64(text_column).alias("digest")
    return F.struct(
        F.isnull(id_column).alias("unnamed"), F.col(id_column).alias("id"), text_hash
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column."""
    struct_column = unique_column_name("_fields", df)
    return _flatten_struct(df.withColumn(struct_column, struct), struct_column)


def with_lookup(
    df: DataFrame, key: Column, lookup_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Left join to ``lookup_df`` on its ``key`` column and add ``columns``. Unmatched rows get nulls."""
    key_column = unique_column_name("_key", df)
    struct_column = unique_column_name("_found", df)
    packed_df = lookup_df.select(
        F.col("key").alias(key_column), F.struct(*columns).alias(struct_column)
    )
    return _flatten_struct(
        skew_join(df.withColumn(key_column, key), packed_df, key_column, "left").drop(
            key_column
        ),
        struct_column,
    )


def with_sparse_lookup(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    columns: Sequence[str],
    filter_words: int = 1 << 19,
) -> DataFrame:
    """Equivalent of :func:`with_lookup` optimized for wide rows with a low match rate.

    A Bloom filter keeps unmatched rows out of the shuffle. It has at most ``filter_words`` 64-bit words, and each key
    sets three bits in one word. It costs a second scan, so it is skipped if there are too many keys to be selective.
    """
    materialized_df = materialize(lookup_df)
    if materialized_df.count() > 32 * filter_words:
        return with_lookup(df, key, materialized_df, columns)

    def get_index_and_mask(key_expr: Column) -> tuple[Column, Column]:
        key_hash = F.xxhash64(key_expr)
        bits = (
            F.call_function(
                "shiftleft",
                F.lit(1).cast("bigint"),
                _extract_six_bits(key_hash, offset),
            )
            for offset in (40, 46, 52)
        )
        return F.pmod(key_hash, F.lit(filter_words)), reduce(
            lambda acc, bit: acc.bitwiseOR(bit), bits
        )

    index_column = unique_column_name("_number", df)
    word_column = unique_column_name("_word", df)
    word_index, mask = get_index_and_mask(F.col("key"))
    bloom_df = F.broadcast(
        materialized_df.groupBy(word_index.alias(index_column)).agg(
            F.bit_or(mask).alias(word_column)
        )
    )
    word_index, mask = get_index_and_mask(key)
    probed_df = df.join(bloom_df, word_index == F.col(index_column), "left")
    may_match = F.col(word_column).bitwiseAND(mask).eqNullSafe(mask)
    # Use a sort-merge join: the lookup table grows with the input, so it must not be broadcast.
    joined_df = with_lookup(
        probed_df.where(may_match).drop(index_column, word_column),
        key,
        materialized_df.hint("merge"),
        columns,
    )
    null_columns = {
        name: F.lit(None).cast(materialized_df.schema[name].dataType)
        for name in columns
    }
    return joined_df.union(
        probed_df.where(~may_match)
        .drop(index_column, word_column)
        .withColumns(null_columns)
    )


def _extract_six_bits(value: Column, offset: int) -> Column:
    return F.shiftrightunsigned(value, offset).bitwiseAND(63).cast("int")


def _flatten_struct(df: DataFrame, struct_column: str) -> DataFrame:
    fields = df.schema[struct_column].dataType.names
    return df.withColumns(
        {field: F.col(struct_column)[field] for field in fields}
    ).drop(struct_column)
