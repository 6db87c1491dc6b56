"""Test benchmark decontamination against a brute-force n-gram search."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from coverledger.llm.arrays import SliceHashes
from coverledger.llm.decontamination import (
    WindowIndex,
    decontaminate,
    find_contamination,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    add_conflicting_columns,
    documents,
    get_physical_plan,
    prose,
    table,
)

ITEM_SCHEMA = "item_id bigint, text string"


def tokenize(text: str | None) -> tuple[str, ...]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def reference_contamination(text: str | None, items: list[tuple]) -> tuple:
    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item)) for item_id, item in items if tokenize(item)
    ):
        ngram_size = min(len(item_words), 13)
        ngrams = {
            item_words[i : i + ngram_size]
            for i in range(len(item_words) - ngram_size + 1)
        }
        for start in (
            i for i in range(len(words)) if words[i : i + ngram_size] in ngrams
        ):
            matched_positions.update(range(start, start + ngram_size))
            matched_ids.update([] if item_id is None else [str(item_id)])
    return (
        len(words),
        len(matched_positions),
        sorted(matched_ids),
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 700])
def test_contamination_matches_reference_regardless_of_broadcast_size(
    spark, broadcast_bytes
):
    rng = random.Random(0)
    long_items = [prose(rng, rng.randint(13, 30), "bb") for _ in range(9)]
    items = [
        *enumerate([*long_items, "Two, WORDS", long_items[0], "é", None, "", "?!"]),
        (None, "no id"),
        (2, long_items[2]),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "É two",
        "words two_words",
        "no id",
        "é" + " x" * 19,
        "é" + " x" * 20,
    ]
    for _ in range(60):
        excerpts = [
            " ".join(rng.choice(long_items).split()[rng.randint(0, 6) :])
            for _ in range(rng.randint(0, 3))
        ]
        texts.append(
            rng.choice([" ", " - x - ", "\n"]).join(
                [prose(rng, rng.randint(0, 700)), *excerpts]
            )
        )
    rows = [*enumerate(texts), (None, long_items[1]), (None, long_items[1])]

    docs = add_conflicting_columns(documents(spark, rows), "spans", "n_hit")
    benchmark = add_conflicting_columns(table(spark, ITEM_SCHEMA, items))
    actual = find_contamination(
        docs, benchmark, broadcast_bytes=broadcast_bytes
    ).collect()
    assert len(actual) == len(rows) and conflicting_columns_preserved(actual)
    for row in actual:
        assert (
            row.n_words,
            row.n_hit,
            row.item_ids,
            row.contaminated,
        ) == reference_contamination(row.text, items)
        assert (
            sum(len(tokenize(row.text[start:end])) for start, end in row.spans)
            == row.n_hit
        )
        assert all(
            tokenize(row.text[span.end : next_span.start])
            for span, next_span in zip(row.spans, row.spans[1:])
        )


def test_drops_contaminated_documents_and_optionally_removes_spans_from_the_rest(spark):
    benchmark = table(spark, ITEM_SCHEMA, [(1, "the answer")])
    docs = add_conflicting_columns(
        documents(
            spark, [(1, "The answer!"), (2, "çà " * 40 + "THE, answer. End"), (3, None)]
        ),
        "spans",
    )
    filtered_df = decontaminate(docs, benchmark)
    stripped_df = decontaminate(docs, benchmark, cut_spans=True)
    assert (
        filtered_df.columns == stripped_df.columns == docs.columns
        and get_physical_plan(filtered_df).count("over_texts") == 1
    )
    assert sorted(filtered_df.collect()) == sorted(docs.filter("doc_id > 1").collect())
    assert {row.doc_id: row.text for row in stripped_df.collect()} == {
        2: "çà " * 40 + "End",
        3: None,
    }


def test_hash_collision_is_not_a_match(monkeypatch):
    monkeypatch.setattr(
        SliceHashes,
        "__call__",
        lambda self, starts, ends: np.zeros(len(starts), np.uint64),
    )
    scan_results = WindowIndex([("1", b"a b"), ("2", b"c d")], 13).scan(
        [b"x y c", b"d c d"]
    )
    assert list(scan_results) == [(3, [], [], []), (3, [(1, 3)], [(2, 5)], ["2"])]


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_contamination(
            documents(spark, []), table(spark, ITEM_SCHEMA, [(1, "a")])
        ).collect()
        == []
    )
    (row,) = find_contamination(
        documents(spark, [(1, "a b")]), table(spark, ITEM_SCHEMA, [])
    ).collect()
    assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (2, 0, [], False)
