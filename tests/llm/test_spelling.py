"""Tests for spelling variant grouping against a brute-force reference. All words are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coverledger.llm import spelling
from coverledger.llm.sorted_words import SortedWordIndex
from coverledger.llm.spelling import group_spellings, split_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    add_conflicting_columns,
    documents,
    to_row_multiset,
    table,
)


def one_edit_apart(left: str, right: str) -> bool:
    if left == right or abs(len(left) - len(right)) > 1:
        return False
    prefix_length = len(commonprefix([left, right]))
    return (
        left[prefix_length + (len(left) >= len(right)) :]
        == right[prefix_length + (len(right) >= len(left)) :]
    )


def reference_spellings(
    words: list[str], min_length: int, min_count: int, dominance: int
) -> list[tuple]:
    counts = {
        word: n
        for word, n in Counter(words).items()
        if len(word) >= min_length and n >= min_count
    }
    neighbors = {
        word: [other for other in counts if one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbor = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
        if others
    }
    corrections = {
        word: form
        for word, form in top_neighbor.items()
        if counts[form] >= dominance * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    rows = [
        (word, corrections.get(word), find_root(word), n, len(neighbors[word]))
        for word, n in counts.items()
    ]
    return sorted((*row, counts.get(row[1])) for row in rows)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sets(st.text("a bé😀", min_size=1, max_size=5), min_size=1, max_size=40),
        min_size=1,
        max_size=3,
    )
)
def test_index_finds_exactly_the_one_edit_neighbors_in_each_block(blocks):
    block_ids, words = zip(
        *(
            (block_id, word)
            for block_id, block in enumerate(blocks)
            for word in sorted(block)
        )
    )
    word_index = SortedWordIndex(words, np.diff(block_ids, prepend=-1) != 0)
    positions = range(len(words))
    assert word_index.shared[1:].tolist() == [
        len(commonprefix(words[i - 1 : i + 1])) * (block_ids[i - 1] == block_ids[i])
        for i in positions[1:]
    ]
    assert sorted(
        pair for pairs in word_index.near(np.array(positions)) for pair in zip(*pairs)
    ) == [
        (a, b, words[b][:-1] == words[a])
        for a in positions
        for b in positions
        if block_ids[a] == block_ids[b] and one_edit_apart(words[a], words[b])
    ]


@pytest.mark.parametrize(("min_length", "list_size"), [(1, 3), (4, 50_000)])
def test_groups_match_brute_force_regardless_of_block_size(
    spark, configure, min_length, list_size
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(min_length)
    vocabulary = [
        "".join(rng.choices("aaab:ÿ", k=rng.randint(1, 9))) for _ in range(700)
    ]
    words = [
        word for word in vocabulary for _ in range(rng.choice([1, 2, 2, 2, 4, 8, 16]))
    ]
    df = add_conflicting_columns(
        table(spark, "word string", zip([*words, None, None, "", ""])),
        "n",
        "form",
        "root",
    )
    actual = group_spellings(df, min_length, 2, 2, list_size=list_size).collect()
    assert sorted(actual) == reference_spellings(words, min_length, 2, 2)
    assert any(row.form not in (None, row.root) for row in actual)


def test_common_prefix_does_not_skew_block_sizes(spark):
    rng = random.Random(0)
    words = {"samebeginning" + "".join(rng.choices("abcdef", k=7)) for _ in range(3000)}
    blocks_df = spelling._build_candidate_blocks(
        table(spark, "word string, n bigint", zip(words)), 7, 300
    )
    sizes = [row["count"] for row in blocks_df.groupBy("list").count().collect()]
    assert max(sizes) <= 300 and sum(sizes) <= 8 * len(words)


def test_handles_edge_case_texts_long_words_and_empty_input(spark):
    long_word = "ab" * 5000
    texts = [
        *EDGE_CASE_TEXTS,
        "ÉCLAIRAGE;Éclairage×2 éclair_age",
        f"{long_word} " * 20,
        f"{long_word[:77] + long_word[78:]}-" * 2,
    ]
    words_df = split_words(
        add_conflicting_columns(documents(spark, enumerate(texts)), "word"), 7
    )
    assert conflicting_columns_preserved(
        short_word_rows := words_df.filter("length(word) < 99").collect()
    )
    assert to_row_multiset(short_word_rows, "word") == {
        ("Éclairage",): 1,
        ("Éclairage×",): 1,
    }
    assert sorted(
        row[1:] for row in group_spellings(words_df).collect() if row.form
    ) == [(long_word, long_word, 2, 1, 20)]
    assert group_spellings(words_df.limit(0)).collect() == []
