"""Tests for SimHash grouping against a reference that hashes bit by bit and compares all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from coverledger.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    add_conflicting_columns,
    documents,
    compute_component_ids,
    prose,
    table,
)

MASK = (1 << 64) - 1


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = Counter(
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    )
    hashes = [
        (xxh64_intdigest(shingle.encode(), 42), count)
        for shingle, count in shingles.items()
    ]
    bit_counts = [
        sum(count for value, count in hashes if value >> bit & 1) for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > shingles.total())


def reference_groups(rows: list[tuple]) -> list[tuple]:
    ids = [row[0] for row in rows]
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    return list(
        zip(
            ids,
            fingerprints,
            compute_component_ids(
                ids, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
            ),
        )
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, "Two words", "two\vWORDS\f", "É a b", "é a b"]
    for _ in range(8):
        words = prose(rng, 600).split()
        for _ in range(12):
            words[rng.randrange(600)] = prose(rng, 1)
            texts.append(" ".join(words))
    texts += [texts[-1].upper()] * 50
    return list(zip(rng.sample(range(-50, 500), len(texts)), texts))


def test_groups_match_brute_force(spark, like_a_cluster, rows):
    input_rows = [*rows, rows[20], (None, rows[30][1]), (None, "without an id")]
    actual = group_near_duplicates(
        add_conflicting_columns(documents(spark, input_rows), "fingerprint"),
        tile_size=2,
    ).collect()
    expected = reference_groups(input_rows)
    assert Counter(
        (row.doc_id, row.fingerprint & MASK, row.component_id) for row in actual
    ) == Counter(expected)
    assert (
        len({component_id for _, _, component_id in expected})
        < len({value for _, value, _ in expected}) - 20
    )


@pytest.mark.parametrize(("radius", "tile_size"), [(2, 4096), (2, 1), (3, 8), (0, 8)])
def test_tile_pruning_preserves_connected_components(spark, radius, tile_size):
    rng, fingerprints = random.Random(1), set()
    for fingerprint in (0, MASK, *(rng.getrandbits(64) for _ in range(20))):
        for _ in range(15):
            fingerprints.add(fingerprint)
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 4))
            )
    nodes = [fingerprint - (fingerprint >> 63 << 64) for fingerprint in fingerprints]
    edges = set(
        link_fingerprints(
            table(spark, "node bigint", zip(nodes)), radius, tile_size
        ).collect()
    )
    actual = compute_component_ids(
        nodes,
        lambda a, b: (nodes[a], nodes[b]) in edges or (nodes[b], nodes[a]) in edges,
    )
    assert actual == compute_component_ids(
        nodes, lambda a, b: ((nodes[a] ^ nodes[b]) & MASK).bit_count() <= radius
    )


def test_deduplication_keeps_one_row_per_group(spark, rows):
    ambiguous_id_rows = [
        (None, "no id here"),
        (None, "NO ID here"),
        (None, "nor any there"),
        (900, "one id"),
        (900, "two texts"),
    ]
    df = add_conflicting_columns(
        documents(spark, [*rows, *rows[:30], *ambiguous_id_rows])
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns and conflicting_columns_preserved(
        actual := deduplicated_df.collect()
    )
    component_ids = {component_id for _, _, component_id in reference_groups(rows)}
    assert Counter(row.doc_id for row in actual) == Counter(
        [*component_ids, None, None, 900, 900]
    )


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
