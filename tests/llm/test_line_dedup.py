"""Test line deduplication against a sequential scan of the corpus."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from coverledger.llm.frames import with_sparse_lookup
from coverledger.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    add_conflicting_columns,
    documents,
    to_row_multiset,
)


def reference_line_dedup(rows: list[tuple]) -> Counter:
    seen, result = set(), Counter()
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.split("\n") if text else [], set()
        non_blank_lines = [
            (i, line.strip(" \t\r"))
            for i, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        for window in zip(non_blank_lines, non_blank_lines[1:], non_blank_lines[2:]):
            line_indices, content = zip(*window)
            if content in seen:
                removed_indices.update(range(line_indices[0], line_indices[-1] + 1))
            seen.add(content)
        deduped_text = text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        result[doc_id, deduped_text, len(lines), len(removed_indices)] += 1
    return result


def test_matches_reference_on_random_and_very_long_documents(spark, like_a_cluster):
    rng = random.Random(0)
    lines = ["a", "b", "ab", " a\r", "é", "c", "d", "A", "", " "]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 12))) for _ in range(150)]
    texts += [
        *EDGE_CASE_TEXTS,
        "\n".join(str(rng.randrange(40)) for _ in range(60_000)),
        *["x\ny\nz"] * 80,
    ]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    actual = remove_repeated_lines(
        add_conflicting_columns(documents(spark, rows), "removed", "lines", "start")
    ).collect()
    assert to_row_multiset(
        actual, "doc_id text n_lines n_removed"
    ) == reference_line_dedup(rows)
    assert conflicting_columns_preserved(actual)


def test_merges_overlapping_windows_and_keeps_first_occurrence(spark):
    first_doc = (1, "a\nb\nc\nd")
    rows = [
        first_doc,
        first_doc,
        (2, "own\na\nb\n\nc\nd\nmine\nb\nc\nd"),
        (3, "a\nb\nnot c"),
        (None, "a\nb\nc\nend"),
    ]
    actual = remove_repeated_lines(documents(spark, rows)).collect()
    assert to_row_multiset(actual, "doc_id text") == {
        first_doc: 2,
        (2, "own\nmine"): 1,
        rows[3]: 1,
        (None, "end"): 1,
    }
    assert {row.doc_id: row.removed for row in actual} == {
        1: [],
        2: [(1, 6), (7, 10)],
        3: [],
        None: [(0, 3)],
    }


@pytest.mark.parametrize("filter_words", [1, 4, 1 << 19])
def test_sparse_lookup_has_no_false_negatives_at_any_filter_size(spark, filter_words):
    lookup_df = spark.range(100).selectExpr("7 * id AS key", "string(id) AS seventh")
    df = add_conflicting_columns(
        spark.range(1000).selectExpr("nullif(id, 14) AS id"), "seventh", "_word"
    )
    actual = with_sparse_lookup(
        df, F.col("id"), lookup_df, ["seventh"], filter_words
    ).collect()
    expected = {
        (i, str(i // 7) if i in range(0, 700, 7) else None): 1
        for i in range(1000)
        if i != 14
    }
    assert to_row_multiset(actual, "id seventh") == {
        **expected,
        (None, None): 1,
    } and conflicting_columns_preserved(actual)


def test_handles_empty_input(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
