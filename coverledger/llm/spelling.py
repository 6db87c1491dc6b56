"""Group the spelling variants in a corpus under their canonical forms.

Two words at edit distance 1 share either the first or the second half of the shorter word. The vocabulary is therefore
partitioned into small sorted blocks, with a length and a half as the blocking key, which tasks scan as described in
:mod:`coverledger.llm.sorted_words`. Oversized blocks are split again by halving the remainder (the core) of their words.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverledger.functions.columns import null_to_zero
from coverledger.llm.sorted_words import SortedWordIndex
from coverledger.operators.ancestry import find_roots
from coverledger.operators.joins import skew_join
from coverledger.session import add_package_to_worker_path, get_shuffle_partitions
from coverledger.sources.storage import materialize

LATIN_LETTER = r"[A-Za-zÀ-ÿ]"

# Words in a block have length ``span`` or ``span + 1`` and share their first ``head`` and last ``tail`` characters.
_BLOCKING_KEY_SQL = (
    "concat_ws(':', span, head, tail, left(word, head) || right(word, tail))"
)
_CORE_SQL = "substr(word, head + 1, length(word) - head - tail)"
_CORE_SPAN_SQL = "(span - head - tail)"
_NEIGHBOURS_SCHEMA = "word string, n_near bigint, rival string, rival_n bigint"


def split_words(
    docs: DataFrame,
    min_length: int = 1,
    letter: str = LATIN_LETTER,
    text_column: str = "text",
) -> DataFrame:
    """Explode each text into one row per ``word``: a maximal run of at least ``min_length`` letters, ASCII-lowercased.

    Null texts and texts with no match produce no rows. Other columns are preserved, but an existing ``word`` is overwritten.
    """
    tokens = F.regexp_extract_all(
        text_column, F.lit(f"{letter}{{{max(min_length, 1)},}}+"), 0
    )
    word = F.col("word")
    is_ascii = F.octet_length(word) == F.length(word)
    lowercased = F.when(is_ascii, F.lower(word)).otherwise(
        F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    )
    return (
        docs.withColumn("word", F.explode(tokens))
        .withColumn("word", lowercased)
        .drop(*{text_column} - {"word"})
    )


def group_spellings(
    occurrences: DataFrame,
    min_length: int = 7,
    min_count: int = 2,
    dominance: int = 10,
    word_column: str = "word",
    list_size: int = 50_000,
) -> DataFrame:
    """Return one row per ``word`` with at least ``min_length`` code points and a count ``n`` of at least ``min_count``.

    ``n_near`` counts the other such words at edit distance 1 (one inserted, deleted or substituted code point). The most
    frequent, with ties broken by code-point order, becomes ``form`` and its count ``form_n`` if it is at least
    ``dominance`` times as frequent as the word; otherwise both are null. ``root`` follows ``form`` transitively to the end.

    Null and empty words are ignored, duplicate rows all count, and long words are not truncated. Empty input gives
    empty output, and no other column is read. ``list_size`` bounds per-task memory and never affects the result.
    """
    if dominance <= 1:
        raise ValueError(
            "dominance must be above 1, or two words could be each other's form"
        )
    add_package_to_worker_path(occurrences.sparkSession)
    effective_min_length = max(min_length, 1)
    word_counts = (
        occurrences.select(F.col(word_column).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    vocabulary = materialize(
        word_counts.filter(
            F.when(F.col("n") >= min_count, F.length("word") >= effective_min_length)
        )
    )

    blocks = _build_candidate_blocks(
        vocabulary, effective_min_length, list_size
    ).repartition(get_shuffle_partitions(vocabulary.sparkSession), "list")
    flag_exprs = "length(word) = span AS is_short", "tail > 0 AS has_tail"
    cores = blocks.selectExpr("list", f"{_CORE_SQL} AS core", *flag_exprs, "word", "n")
    block_neighbours = cores.sortWithinPartitions("list", "core").mapInArrow(
        _scan_blocks, _NEIGHBOURS_SCHEMA
    )
    top_neighbour = F.min(
        F.struct((-F.col("rival_n")).alias("minus_n"), "rival")
    ).alias("best")
    neighbours = block_neighbours.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), top_neighbour
    )

    form_n = F.when(
        -F.col("best.minus_n") >= dominance * F.col("n"), -F.col("best.minus_n")
    )
    form_columns = {
        "form": F.when(F.isnotnull(form_n), F.col("best.rival")),
        "form_n": form_n,
        "n_near": null_to_zero("n_near"),
    }
    with_forms = materialize(
        vocabulary.join(neighbours, "word", "left")
        .withColumns(form_columns)
        .drop("best"),
        vocabulary,
    )
    with_roots = with_forms.join(_resolve_roots(with_forms), "word", "left").withColumn(
        "root", F.coalesce("root", "word")
    )
    return with_roots.select("word", "form", "root", "n", "n_near", "form_n")


def _build_candidate_blocks(
    vocabulary: DataFrame, min_length: int, list_size: int
) -> DataFrame:
    """Replicate each word into every block (``list``) that may hold a neighbour. Only oversized blocks add further copies."""
    with_spans = vocabulary.selectExpr(
        "*",
        "explode(array(length(word), length(word) - 1)) AS span",
        "0 head",
        "0 tail",
    )
    blocks = _split_blocks(with_spans.filter(F.col("span") >= min_length))
    final_blocks = []
    while True:
        block_sizes = blocks.filter(f"{_CORE_SPAN_SQL} > 1").groupBy("list").count()
        oversized = materialize(block_sizes.filter(F.col("count") > list_size))
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, final_blocks, blocks)
        final_blocks.append(skew_join(blocks, oversized, "list", "left_anti"))
        blocks = materialize(
            _split_blocks(skew_join(blocks, oversized, "list", "left_semi"))
        )


def _split_blocks(blocks: DataFrame) -> DataFrame:
    """Assign each word to two sub-blocks: one keyed on the first half of its core and one on the second half."""
    half_length_sql = f"int({_CORE_SPAN_SQL} div 2)"
    halves_sql = f"struct(head + {half_length_sql} AS head, tail), struct(head, span - head - {half_length_sql} AS tail)"
    sub_blocks_sql = f"inline(if({half_length_sql} > 0, array({halves_sql}), array(struct(head, tail))))"
    return blocks.selectExpr("word", "n", "span", sub_blocks_sql).withColumn(
        "list", F.expr(_BLOCKING_KEY_SQL)
    )


def _scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan the complete blocks after each batch, buffering the last block because it may continue in the next batch."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_block_start = pc.index(batch["list"], batch["list"][-1]).as_py()
        if last_block_start or (
            buffered and buffered[-1]["list"][-1] != batch["list"][0]
        ):
            yield _find_neighbours(
                pa.concat_batches([*buffered, batch[:last_block_start]])
            )
            buffered = []
        buffered.append(batch[last_block_start:])
    if buffered:
        yield _find_neighbours(pa.concat_batches(buffered))


def _find_neighbours(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return each word's neighbour count and most frequent neighbour per complete block. Pairs are aggregated within the task."""
    block_keys = batch["list"].dictionary_encode()
    word_index = SortedWordIndex(
        batch["core"].to_pylist(),
        np.diff(block_keys.indices.to_numpy(), prepend=-1) != 0,
    )
    is_short, has_tail = (
        batch[name].to_numpy(zero_copy_only=False) for name in ("is_short", "has_tail")
    )
    sorted_indices = pc.sort_indices(
        batch, [("n", "descending"), ("word", "ascending")]
    ).to_numpy()
    rank = sorted_indices.argsort()

    neighbour_counts = np.zeros(len(batch), np.int64)
    best_rank = np.full(len(batch), len(batch))
    for query, neighbour, is_appended in word_index.near(np.flatnonzero(is_short)):
        # Deduplicate pairs: equal-length words match both ways, and an insertion just before the suffix counts in the block that varies there.
        should_count = np.where(
            is_short[neighbour], query < neighbour, ~(is_appended & has_tail[query])
        )
        for source, target in (
            (query[should_count], neighbour[should_count]),
            (neighbour[should_count], query[should_count]),
        ):
            np.add.at(neighbour_counts, source, 1)
            np.minimum.at(best_rank, source, rank[target])
    matched_indices = np.flatnonzero(neighbour_counts)
    top_neighbours = batch.take(sorted_indices[best_rank[matched_indices]])
    columns = [
        batch["word"].take(matched_indices),
        neighbour_counts[matched_indices],
        top_neighbours["word"],
        top_neighbours["n"],
    ]
    return pa.record_batch(columns, ["word", "n_near", "rival", "rival_n"])


def _resolve_roots(with_forms: DataFrame) -> DataFrame:
    """Return the ``root`` of each ``word`` that has a ``form`` or is another word's ``form``."""
    edges = with_forms.filter("form IS NOT NULL").selectExpr(
        "stack(2, word, form, form, NULL) AS (node, parent)"
    )
    return find_roots(
        edges.groupBy("node").agg(F.max("parent").alias("parent"))
    ).selectExpr("node AS word", "root")
