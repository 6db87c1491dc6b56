"""Test source mixing: target proportions, Poisson sampling and deterministic shuffling."""

from __future__ import annotations

import math
from collections import Counter
from itertools import accumulate, count, product

import pytest
import xxhash
from pyspark.sql import functions as F

from coverledger.llm.mixing import mix_sources, poisson_quantile
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    add_conflicting_columns,
    documents,
    to_row_multiset,
    get_physical_plan,
    table,
)


@pytest.fixture(scope="module")
def docs(spark):
    """Return documents from three sources with 90,000, 40,000 and 10,000 characters."""
    source_expr = "CASE WHEN id < 9000 THEN 'web' WHEN id < 11000 THEN 'books' END"
    text_expr = "repeat('x', if(id BETWEEN 9000 AND 10999, 20, 10))"
    return spark.range(12_000).selectExpr(
        "id AS doc_id", f"{text_expr} AS text", f"{source_expr} AS source"
    )


def sizes(rows: list) -> Counter:
    chars_by_source: Counter = Counter()
    for row in rows:
        chars_by_source[row.source] += len(row.text)
    return chars_by_source


def plain(probability: float, mean: float) -> int:
    pmf = (
        (math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count())
        if mean
        else [1]
    )
    return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)


def chained_hash(*values: bytes) -> bytes:
    """Hash the values in order with XXH64, using each digest as the seed for the next."""
    state = 42
    for value in values:
        state = xxhash.xxh64_intdigest(value, state)
    return state.to_bytes(8, "little")


def reference_mix(
    rows: list[tuple], weights: dict[str, float], seed: int
) -> list[tuple[int, int]]:
    """Return (doc_id, copy index) for each sampled copy, in shuffled order."""
    total_chars = sum(len(text) for _, text, *_ in rows)
    samples = []
    for doc_id, text, _, source in rows:
        source_chars = sum(len(row[1]) for row in rows if row[3] == source)
        doc_hash = chained_hash(
            seed.to_bytes(4, "little"), doc_id.to_bytes(8, "little"), text.encode()
        )
        uniform_draw = (int.from_bytes(chained_hash(doc_hash), "little") >> 11) / 2**53
        for copy_index in range(
            plain(
                uniform_draw,
                weights[source] / sum(weights.values()) * total_chars / source_chars,
            )
        ):
            sort_key = int.from_bytes(
                chained_hash(doc_hash, copy_index.to_bytes(4, "little")),
                "little",
                signed=True,
            )
            samples.append((sort_key, doc_id, copy_index))
    return [sample[1:] for sample in sorted(samples)]


def test_counts_and_order_match_reference_even_for_tiny_source(spark):
    rows = [
        (doc_id, "é" * (doc_id % 90), None, "web" if doc_id % 3 else "books")
        for doc_id in range(400)
    ]
    rows += [(400, "a", None, "tiny"), (401, "b", None, "tiny")]
    weights = {"web": 2, "books": 5, "tiny": 3}
    actual = mix_sources(
        add_conflicting_columns(documents(spark, rows), "_first"), weights, seed=9
    ).collect()
    assert [(row.doc_id, row.copy) for row in actual] == reference_mix(rows, weights, 9)
    assert to_row_multiset(actual, "doc_id")[
        400,
    ] > 2000 and conflicting_columns_preserved(actual)


def test_poisson_quantile_inverts_cdf_for_small_and_large_means(spark):
    means = [0.0, 1e-4, 0.5, 1.0, 7.3, 999.0, 1001.0, 2000.0, 2e5]
    cases = list(product([1e-9, 0.1, 0.367, 0.368, 0.5, 0.99, 0.999999], means))
    df = table(spark, "chance double, mean double", cases)
    actual = df.select("*", poisson_quantile(F.col("chance"), F.col("mean"))).collect()
    assert sorted(actual) == [(*case, plain(*case)) for case in cases]


def test_explicit_weights_yield_target_proportions_with_poisson_counts(
    docs, like_a_cluster
):
    rows = mix_sources(docs, {"web": 3, None: 1, "absent": 5}, epochs=1.2).collect()
    assert sizes(rows) == pytest.approx({"web": 126_000, None: 42_000}, rel=0.04)
    assert {(row.target_weight, round(row.rate, 9)) for row in rows} == {
        (0.75, 1.4),
        (0.25, 4.2),
    }
    copy_counts = Counter(row.doc_id for row in rows if row.source == "web")
    for k in range(4):
        frequency = sum(copy_counts[doc_id] == k for doc_id in range(9000)) / 9000
        assert frequency == pytest.approx(
            math.exp(-1.4) * 1.4**k / math.factorial(k), abs=0.015
        )
    assert max(to_row_multiset(rows, "doc_id copy").values()) == 1


def test_default_mix_smooths_source_sizes_and_shuffles_deterministically_without_udfs(
    docs,
):
    mixed_df = mix_sources(docs)
    assert not [
        operator
        for operator in ("Python", "Arrow", "Pandas", "ExistingRDD")
        if operator in get_physical_plan(mixed_df)
    ]
    rows = mixed_df.collect()
    assert sizes(rows) == pytest.approx(
        {"web": 70_000, "books": 46_667, None: 23_333}, rel=0.06
    )
    expected_quarter_sizes = {source: size / 4 for source, size in sizes(rows).items()}
    assert sizes(rows[: len(rows) // 4]) == pytest.approx(
        expected_quarter_sizes, rel=0.15
    )
    assert sum(a.doc_id == b.doc_id for a, b in zip(rows, rows[1:])) < 10
    assert (
        rows
        == mix_sources(docs.repartition(5)).collect()
        != mix_sources(docs, seed=1).collect()
    )


def test_handles_edge_case_rows(spark):
    rows = [
        *((None, text, None, "odd") for text in EDGE_CASE_TEXTS),
        (1, "", None, "void"),
        *[(2, "twice", None, "odd")] * 2,
    ]
    actual = mix_sources(
        add_conflicting_columns(documents(spark, rows), "copy", "rate", "size"),
        epochs=12,
    ).collect()
    assert conflicting_columns_preserved(actual) and {row.text for row in actual} == {
        *EDGE_CASE_TEXTS,
        "twice",
    }
    assert {row.source for row in actual} == {"odd"}
    assert set(
        to_row_multiset((row for row in actual if row.doc_id == 2), "copy").values()
    ) == {2}


def test_handles_empty_mix_and_rejects_negative_weights(spark, docs):
    assert (
        mix_sources(documents(spark, [])).collect()
        == mix_sources(docs, {"absent": 1}).collect()
        == []
    )
    with pytest.raises(ValueError, match="negative"):
        mix_sources(docs, {"web": -1})
