"""Tests for the LLM data queries on the sample tables."""

from __future__ import annotations

import hashlib
import html
import re
import zlib
from itertools import accumulate

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coverledger.expected_sql import load_expected_sql
from coverledger.llm import queries
from tests.builders import read_rows
from tests.comparison import assert_same_rows
from tests.llm.corpus import table
from tests.llm.test_personal_data import reference_spans
from tests.llm.test_simhash import reference_groups

VECTOR_QUERIES = ["embedding_groups", "compressed_vectors", "best_matches"]


@pytest.fixture(scope="module")
def docs(sample_dir) -> dict[int, dict]:
    return {row["doc_id"]: row for row in read_rows(sample_dir, "documents")}


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.mark.parametrize(
    "name", [*VECTOR_QUERIES, "deduplicated_lines", "benchmark_overlap"]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for table_name in ("documents", "embeddings", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = connection.sql(load_expected_sql(name)).fetchall()
    assert_same_rows(getattr(queries, name)(spark, sample_dir).collect(), expected)


@pytest.mark.parametrize("name", VECTOR_QUERIES)
def test_query_matches_reference_sql_on_duplicate_and_invalid_vectors(
    spark, sample_dir, tmp_path, name
):
    rng = np.random.default_rng(3)
    sample_rows = read_rows(sample_dir, "embeddings")
    rows = [(row["embedding"], row["label"] or None) for row in sample_rows]
    perturbed = [
        ((vector + rng.normal(0, 0.02, len(vector))).tolist(), label)
        for vector, label in rows[:150] * 2
    ]
    invalid = [
        (vector, 1)
        for vector in (
            None,
            [None] * 64,
            [float("nan")] * 64,
            [float("inf")] * 64,
            [0.0] * 64,
        )
    ]
    input_rows = [
        (vec_id, *row)
        for vec_id, row in enumerate(invalid + rows + perturbed + rows[7:8] * 120)
    ]
    vectors_df = table(
        spark, "vec_id bigint, embedding array<float>, label int", input_rows
    )
    vectors_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    with duckdb.connect() as connection:
        connection.read_parquet(f"{tmp_path}/embeddings.parquet/*.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(load_expected_sql(name)).fetchall()
    assert_same_rows(
        actual := getattr(queries, name)(spark, str(tmp_path)).collect(), expected
    )
    assert name != "embedding_groups" or sum(not row.kept for row in actual) > 250


def test_simhash_groups(spark, sample_dir, docs):
    expected = reference_groups([(doc_id, row["text"]) for doc_id, row in docs.items()])
    actual = queries.simhash_groups(spark, sample_dir).collect()
    assert sorted(actual) == sorted(
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in expected
    )


def test_quality_accuracy_on_held_out_documents(spark, sample_dir, docs):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")}
    actual = queries.quality_scores(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in actual} == {
        doc_id: is_held_out(doc_id) for doc_id in docs
    }
    for label in (0, 1):
        held_out_rows = [
            row for row in actual if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.85


def test_language_accuracy_on_held_out_documents(spark, sample_dir, docs):
    actual = queries.document_languages(spark, sample_dir).collect()
    assert len(actual) == len(docs)
    assert (
        np.mean(
            [
                row.lang_pred == docs[row.doc_id]["lang"]
                for row in actual
                if row.held_out
            ]
        )
        > 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    held_out = "crc32(string(doc_id)) % 4 = 2"
    docs_df, labels_df = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    relabelled_df = docs_df.selectExpr(
        "doc_id", "text", f"if({held_out}, 'xx', lang) AS lang"
    )
    relabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    labels_df.selectExpr(
        "doc_id", f"if({held_out}, 0, quality) AS quality"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    for query in (queries.quality_scores, queries.document_languages):
        assert sorted(query(spark, str(tmp_path)).collect()) == sorted(
            query(spark, sample_dir).collect()
        )


def test_personal_data_spans(spark, sample_dir, docs):
    actual = queries.personal_data_spans(spark, sample_dir).collect()
    for row in actual:
        spans = reference_spans(docs[row.doc_id]["text"])
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row.spans.split(","))
    without_digits = [
        row for row in actual if not re.search(r"\d", docs[row.doc_id]["text"])
    ]
    assert (
        len(actual) == len(docs)
        and np.mean([row.spans != "" for row in without_digits]) < 0.005
    )


@pytest.mark.parametrize("semantic_markup", [True, False])
def test_page_texts(spark, sample_dir, tmp_path, semantic_markup):
    def extract_article_text(page: str) -> str:
        parts = re.split(
            "</?p>|</?h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", part)).split())
                    for part in parts
                ),
            )
        )

    plain_html = F.regexp_replace(
        F.regexp_replace("html", "(</?)(article|nav|footer)>", "$1div>"),
        ' class="[^"]*"',
        "",
    )
    queries.read_table(spark, sample_dir, "pages").withColumn(
        "html", plain_html
    ).write.parquet(f"{tmp_path}/pages.parquet")
    texts_df = queries.page_texts(
        spark, sample_dir if semantic_markup else str(tmp_path)
    )
    actual = {row.page_id: row.text for row in texts_df.collect()}
    assert actual == {
        row["page_id"]: extract_article_text(row["html"])
        for row in read_rows(sample_dir, "pages")
    }


def test_stored_tokens(spark, sample_dir, docs):
    tokenizer = Tokenizer.from_str(queries.standard_encoder().definition)
    token_ids = [
        [*tokenizer.encode(docs[doc_id]["text"], add_special_tokens=False).ids, 1]
        for doc_id in sorted(docs)
    ]
    checksums = [
        zlib.crc32(np.array(sequence, "<u4").tobytes()) for sequence in token_ids
    ]
    expected = zip(
        sorted(docs),
        [0, *accumulate(map(len, token_ids))],
        map(len, token_ids),
        checksums,
    )
    assert sorted(queries.stored_tokens(spark, sample_dir).collect()) == list(expected)


def test_mixed_sources(spark, sample_dir, docs):
    actual = queries.mixed_sources(spark, sample_dir).collect()
    assert all(row.text == docs[row.doc_id]["text"] for row in actual)
    assert sum(
        {row.source: row.target_weight for row in actual}.values()
    ) == pytest.approx(1)
    total_chars = sum(len(row["text"]) for row in docs.values())
    assert sum(len(row.text) for row in actual) == pytest.approx(total_chars, rel=0.15)
