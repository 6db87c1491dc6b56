"""Tests for normalizing words to their canonical spellings. All texts and typos are synthetic."""

from __future__ import annotations

from collections import Counter

from coverledger.llm.respelling import normalize_spelling
from coverledger.llm.spelling import group_spellings, split_words
from tests.llm.corpus import table

DOCUMENT_SCHEMA = "doc_id bigint, text string, word int, key int, root int, _fixes int"
EXTRA_COLUMN_VALUES = (1, 2, 3, None)


def test_replaces_variants_with_root_and_preserves_other_data(spark, like_a_cluster):
    roots = [
        ("polcy", "policy"),
        ("policy", "policy"),
        ("cafè", "café"),
        (None, "x"),
        ("lost", None),
    ]
    spellings_df = table(spark, "word string, root string", roots)
    cases = [
        (
            1,
            "Polcy,  POLCY\n polcy7 polcyholder 字polcy",
            "Policy,  POLICY\n policy7 polcyholder 字policy",
        ),
        (1, "a Cafè", "a Café"),
        *[(None, "polcy", "policy")] * 2,
        (2, "poLicy lost", "poLicy lost"),
        (3, None, None),
        (4, "", ""),
        (5, "the polcy " * 30_000, "the policy " * 30_000),
    ]
    docs_df = table(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, before, *EXTRA_COLUMN_VALUES) for doc_id, before, _ in cases],
    )
    expected = Counter(
        (doc_id, after, *EXTRA_COLUMN_VALUES) for doc_id, _, after in cases
    )
    assert (
        Counter(map(tuple, normalize_spelling(docs_df, spellings_df).collect()))
        == expected
    )
    assert (
        normalize_spelling(table(spark, DOCUMENT_SCHEMA, []), spellings_df).collect()
        == []
    )


def test_normalizes_corpus_using_its_own_spelling_groups(spark):
    docs_df = table(
        spark,
        "doc_id bigint, text string",
        [(1, "insurance " * 4), (2, "insurence Insurence insurense.")],
    )
    spellings_df = group_spellings(split_words(docs_df), min_count=1, dominance=2)
    assert sorted(normalize_spelling(docs_df, spellings_df).collect()) == [
        (1, "insurance " * 4),
        (2, "insurance Insurance insurance."),
    ]
