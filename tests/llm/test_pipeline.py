"""Test the pipeline end to end on a corpus containing every type of document it should filter out."""

from __future__ import annotations

import random
from functools import partial

import pytest

import corpus_pipeline
from coverledger.llm import token_store
from coverledger.llm.token_store import read_tokens
from coverledger.sources.storage import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    add_conflicting_columns,
    documents,
    prose,
    table,
)

RNG = random.Random(0)
QUESTION = prose(RNG, 40)
CLEAN = [
    (doc_id, prose(RNG, 150, lang), lang, "web" if doc_id % 4 else None)
    for doc_id, lang in enumerate(["aa", "bb"] * 60)
]
UNKNOWN_LANGUAGE = [
    (200, None, "aa", "web"),
    (201, "1 2 3", "aa", "web"),
    (202, "совсем другой язык", None, "web"),
]
UNKNOWN_LANGUAGE += [(203, prose(RNG, 150, "cc"), None, "web")]
DUPLICATES = [
    CLEAN[0],
    (210, *CLEAN[1][1:]),
    (211, CLEAN[2][1].upper().replace(" ", "\n"), "aa", "web"),
]
CONTAMINATED = [(220, f"{prose(RNG, 150)} {QUESTION}", "aa", "web")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    documents(
        spark, CLEAN + UNKNOWN_LANGUAGE + DUPLICATES + CONTAMINATED
    ).write.parquet(f"{path}/documents.parquet")
    table(spark, "item_id bigint, text string", [(1, QUESTION)]).write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_stages_produce_expected_rows_and_token_store_preserves_shuffled_order(
    spark, folder, tmp_path
):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs, folder)
        assert result_df.dtypes == docs.dtypes
        stage_outputs.append([row[:4] for row in result_df.collect()])
        docs = materialize(result_df)
    language_filtered, deduplicated, decontaminated, mixed = stage_outputs
    assert sorted(language_filtered) == sorted(CLEAN + DUPLICATES + CONTAMINATED)
    assert sorted(deduplicated) == CLEAN + CONTAMINATED
    assert sorted(decontaminated) == CLEAN
    assert set(mixed) < set(CLEAN) and len(set(mixed)) < len(mixed)

    summary_df = corpus_pipeline.run(spark, folder, f"{tmp_path}/tokens")
    assert [row.doc_id for row in summary_df.orderBy("start").collect()] == [
        row[0] for row in mixed
    ]
    assert read_tokens(spark, f"{tmp_path}/tokens").count() == len(mixed)


def test_rerun_resumes_from_failed_stage_unless_input_changed(
    spark, tmp_path, monkeypatch
):
    documents(spark, CLEAN[:6]).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, "item_id bigint, text string", []).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    started_stages = []

    def run_pipeline(**stage_filters: str) -> list[int]:
        def apply_filter(name, spark, docs, sf_dir):
            started_stages.append(name)
            return docs.filter(stage_filters[name])

        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [(name, partial(apply_filter, name)) for name in stage_filters],
        )
        result_df = corpus_pipeline.run(
            spark, str(tmp_path), work_dir=f"{tmp_path}/work"
        )
        return sorted(row.doc_id for row in result_df.collect())

    with pytest.raises(Exception, match="stopped for the test"):
        run_pipeline(
            first="doc_id > 0",
            second="doc_id < 5 OR raise_error('stopped for the test') IS NULL",
        )
    assert run_pipeline(first="doc_id > 0", second="doc_id <> 2") == [1, 3, 4, 5]
    assert started_stages == ["first", "second", "second"]

    documents(spark, CLEAN[6:7]).write.mode("append").parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert run_pipeline(first="doc_id > 0", second="doc_id <> 2") == [1, 3, 4, 5, 6]


def test_rerun_with_same_arguments_recovers_from_token_stage_failure(
    spark, folder, tmp_path, monkeypatch
):
    def inject_failure(*args):
        raise OSError("stopped for the test")

    store_path = tmp_path / "tokens"
    run_pipeline = partial(
        corpus_pipeline.run, spark, folder, str(store_path), f"{tmp_path}/work"
    )
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="stopped for the test"
    ):
        patch.setattr(token_store, "commit_folder", inject_failure)
        run_pipeline()
    with pytest.raises(FileNotFoundError, match="no complete token store"):
        read_tokens(spark, str(store_path))
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="stopped for the test"
    ):
        patch.setattr(corpus_pipeline, "token_checksums", inject_failure)
        run_pipeline()

    shards = set(store_path.glob("shards/*"))
    mixed = (
        spark.read.parquet(f"{tmp_path}/work/*/source_mixing/*")
        .select("doc_id")
        .collect()
    )
    assert sorted(run_pipeline().select("doc_id").collect()) == sorted(mixed) != []
    assert set(store_path.glob("shards/*")) == shards


def test_handles_unique_language_label_per_document(spark, folder, tmp_path):
    rows = [
        (doc_id, prose(RNG, 40), f"label {doc_id}", "web") for doc_id in range(1000)
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == pytest.approx(
        1000, rel=0.1
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, stage):
    rows = [
        *enumerate(EDGE_CASE_TEXTS, 300),
        *CLEAN[:9],
        CLEAN[0],
        (None, CLEAN[9][1]),
        (None,),
    ]
    docs = add_conflicting_columns(
        documents(spark, rows),
        "score",
        "copy",
        "rate",
        "spans",
        "component_id",
        "contaminated",
    )
    result_df = stage(spark, docs, folder)
    if name == "token_output":
        assert result_df.count() == len(rows)
    else:
        assert result_df.columns == docs.columns
        assert (
            (actual := result_df.collect())
            and set(actual) <= set(docs.collect())
            and conflicting_columns_preserved(actual)
        )
    assert stage(spark, documents(spark, []), folder).collect() == []
