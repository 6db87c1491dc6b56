"""Tests for the quality and language classifiers on held-out texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
import zstandard

from coverledger.llm import language, quality
from coverledger.llm.language import (
    Landmarks,
    fit_language_model,
    identify_language,
    filter_by_language,
)
from coverledger.llm.letter_grams import iter_text_windows
from coverledger.llm.quality import fit_quality_model, score_quality
from coverledger.llm.sampling import (
    allocate_quotas,
    collect_sample,
    select_sample_candidates,
    count_top_classes,
    uniform,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    conflicting_columns_preserved,
    add_conflicting_columns,
    documents,
    get_physical_plan,
    prose,
    table,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_quality_model_learns_calibrated_scores_from_noisy_labels(spark):
    rng = random.Random(0)
    texts = [prose(rng, rng.randint(60, 200)) for _ in range(900)]
    # Turn every third text into synthetic spam and flip about 10% of the labels.
    rows = [
        (i, text if i % 3 else text.upper().replace(" ", "!!! "))
        for i, text in enumerate(texts)
    ]
    labels = [(i, int(bool(i % 3) != (rng.random() < 0.1))) for i in range(700)]
    labels += [labels[0], (None, 1), (701, None), (702, 7), (5000, 0)]
    docs_df = add_conflicting_columns(
        documents(
            spark, [*rows, rows[1], *enumerate(EDGE_CASE_TEXTS, 1000), (None, texts[0])]
        ),
        "score",
    )

    scored_df = score_quality(
        docs_df,
        fit_quality_model(
            docs_df, add_conflicting_columns(table(spark, LABEL_SCHEMA, labels), "text")
        ),
    )
    assert get_physical_plan(scored_df).count("over_texts") == 1
    results = scored_df.collect()
    assert len(results) == 902 + len(EDGE_CASE_TEXTS) and conflicting_columns_preserved(
        results
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in results
    )
    held_out = [row for row in results if row.doc_id in range(700, 900)]
    assert all(row.predicted == bool(row.doc_id % 3) for row in held_out)
    assert np.mean([row.score for row in held_out if row.predicted]) == pytest.approx(
        0.9, abs=0.04
    )
    assert len({row.score for row in results if not row.text}) == 1


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_quality_score_falls_back_to_prior_when_a_class_is_missing(
    spark, labels, score
):
    docs_df = documents(spark, enumerate(["some text", "more text", None]))
    model = fit_quality_model(docs_df, table(spark, LABEL_SCHEMA, labels))
    assert [
        row.score for row in score_quality(docs_df, model).collect()
    ] == pytest.approx([score] * 3)
    assert score_quality(docs_df.limit(0), model).collect() == []


def test_small_training_set_uses_raw_texts_as_compression_dictionaries(spark):
    texts = ["the cat sat on the mat today", "the cat sat on the mat again"]
    texts += ["BUY NOW $$$ WIN BIG 1", "BUY NOW $$$ WIN BIG"]
    model = fit_quality_model(
        documents(spark, enumerate(texts)),
        table(spark, LABEL_SCHEMA, enumerate([1, 1, 0, 0])),
    )
    good_score, bad_score = model.scores(
        [b"so the cat sat on the mat today", b"YOU BUY NOW $$$ WIN BIG 1"]
    )
    assert good_score > 0.5 > bad_score


def test_quality_scores_match_sigmoid_of_per_chunk_compression_savings():
    rng = random.Random(4)
    dictionaries = tuple(prose(rng, 400, lang).encode() for lang in ("aa", "bb"))

    def compressed_size(chunk: bytes, dictionary: bytes) -> int:
        return len(
            zstandard.ZstdCompressor(
                1, zstandard.ZstdCompressionDict(dictionary)
            ).compress(chunk)
        )

    texts = [
        [prose(rng, 200, lang).encode()[:512] for lang in langs]
        for langs in (["aa"], ["bb", "bb", "cc"])
    ]
    savings = [
        np.mean(
            [
                compressed_size(chunk, dictionaries[0])
                - compressed_size(chunk, dictionaries[1])
                for chunk in text
            ]
        )
        / 512
        for text in texts
    ]
    scores = quality.QualityModel(dictionaries, 9, -1).scores(
        [b"".join(text) for text in texts]
    )
    assert savings[0] < 0 < savings[1] and scores == pytest.approx(
        1 / (1 + np.exp(1 - 9 * np.array(savings)))
    )


def test_calibration_matches_grid_search_optimum():
    rng = np.random.default_rng(0)
    bad_savings = rng.normal(-0.3, 0.4, 30)
    good_savings = rng.normal(0.4, 0.4, 20)
    slopes, intercepts = np.meshgrid(np.arange(0, 8, 0.02), np.arange(-3, 3, 0.02))

    def log_loss(savings: np.ndarray, target: float) -> np.ndarray:
        probabilities = 1 / (
            1 + np.exp(-np.multiply.outer(savings, slopes) - intercepts)
        )
        return -np.mean(
            target * np.log(probabilities) + (1 - target) * np.log(1 - probabilities),
            axis=0,
        )

    best_index = (
        0.25 * log_loss(bad_savings, 1 / 32) + 0.75 * log_loss(good_savings, 21 / 22)
    ).argmin()
    fitted_params = quality._calibrate(
        {0: bad_savings, 1: good_savings}, {0: 100, 1: 300}
    )
    assert fitted_params == pytest.approx(
        (slopes.flat[best_index], intercepts.flat[best_index]), abs=0.02
    )


def reference_kernel(texts: list[str], other_texts: list[str]) -> np.ndarray:
    def extract_ngrams(text: str) -> set[str]:
        padded = f" {text}   "
        return {
            ngram
            for n in (1, 2, 3)
            for i in range(len(padded) - n + 1)
            if (ngram := padded[i : i + n]).strip()
        }

    row_ngrams = list(map(extract_ngrams, texts))
    column_ngrams = list(map(extract_ngrams, other_texts))
    return np.array(
        [
            [len(a & b) / (len(a) * len(b)) ** 0.5 for b in column_ngrams]
            for a in row_ngrams
        ]
    )


def test_kernel_counts_shared_ngrams():
    texts = ["banana", "bandana band", "é中"]
    kernel = Landmarks([text.encode() for text in texts], 3).kernel(
        [text.upper().encode() for text in texts]
    )
    assert np.allclose(kernel, reference_kernel(texts, texts))


@pytest.mark.parametrize("per_language", [3, 8])
def test_outputs_match_dense_kernel_ridge_regression(monkeypatch, per_language):
    monkeypatch.setattr(language, "_BUCKET_BITS", 22)
    rng = random.Random(2)
    sample = {
        lang: [prose(rng, 12, lang).encode() for _ in range(4)] for lang in SYLLABLES
    }
    train_texts = [
        text.decode()
        for texts in sample.values()
        for text in language.augment_with_excerpts(texts)
    ]
    targets = np.eye(3).repeat(8, axis=0)
    test_texts = [prose(rng, 9, lang) for lang in SYLLABLES]
    landmarks = [text for i, text in enumerate(train_texts) if i % 8 < per_language]
    kernel = reference_kernel(train_texts, landmarks)
    landmark_kernel = reference_kernel(landmarks, landmarks)
    if landmarks == train_texts:
        weights = np.linalg.solve(kernel + 0.3 * np.eye(24), targets)
    else:
        weights = np.linalg.solve(
            kernel.T @ kernel + 0.3 * landmark_kernel, kernel.T @ targets
        )
    model = language.fit_from_sample(sample, landmarks=3 * per_language, ridge=0.3)
    assert np.allclose(
        model.outputs([text.encode() for text in test_texts]),
        reference_kernel(test_texts, landmarks) @ weights,
    )


def test_prediction_ties_are_broken_alphabetically():
    model = language.fit_from_sample(
        {
            lang: [b"the very same text", b"and more of it"]
            for lang in ("zz", "bb", "mm")
        }
    )
    assert [
        predicted_lang
        for predicted_lang, _ in model.predict([b"the same", b"more text"])
    ] == ["bb", "bb"]


def test_windows_cover_full_text_without_splitting_characters():
    for text in ("中文" * 5000, prose(random.Random(0), 3000, "bb"), "x"):
        windows = [window.decode() for window in iter_text_windows(text.encode())]
        assert "".join(windows) == text and max(map(len, windows)) < 2200


def test_filter_drops_unseen_languages_regardless_of_text_length(spark):
    rng = random.Random(3)
    rows = [
        (i, prose(rng, rng.choice([15, 60, 400]), lang), lang)
        for i, lang in enumerate([*SYLLABLES] * 100)
    ]
    long_text = prose(rng, 200_000) + prose(rng, 500, "cc") + prose(rng, 500, "bb")
    italian_text = "Il governo ha approvato ieri sera una nuova legge che riguarda la scuola e il lavoro"
    docs_df = documents(
        spark,
        [
            *rows,
            (300, long_text),
            (301, prose(rng, 99) + prose(rng, 80, "bb")),
            (302, italian_text),
        ],
    )
    model = fit_language_model(docs_df.filter("doc_id < 150 AND lang <> 'cc'"))
    retained_ids = {
        row.doc_id
        for row in filter_by_language(docs_df, model).select("doc_id").collect()
    }
    assert retained_ids == {*(i for i, _, lang in rows if lang != "cc"), 300, 301}
    assert next(model.predict([long_text.encode()])) == (
        "aa",
        pytest.approx(1, abs=0.05),
    )


@pytest.mark.parametrize("sample_rows", [400, 4000])
def test_language_model_is_robust_to_many_spurious_labels(spark, sample_rows):
    rng = random.Random(5)
    langs = [*SYLLABLES] * 1000
    rows = [
        (i, prose(rng, 30, lang), lang if i >= 1000 else f"x{i}")
        for i, lang in enumerate(langs)
    ]
    docs_df = documents(spark, rows)
    model = fit_language_model(docs_df, landmarks=64, sample_rows=sample_rows)
    assert (
        len(model.weights) == 64
        and min(sample_rows // 2, 1003) <= len(model.languages) <= sample_rows
    )
    assert all(
        row.lang_pred == langs[row.doc_id]
        for row in identify_language(docs_df, model).collect()
    )
    assert filter_by_language(docs_df, model).count() == len(rows)


def test_identifies_known_languages_and_rejects_unknown_texts(spark):
    rng = random.Random(1)
    langs = rng.choices(list(SYLLABLES), [6, 3, 1], k=500)
    rows = [
        (i, prose(rng, rng.choice([3, 20, 300]), lang), lang)
        for i, lang in enumerate(langs)
    ]
    edge_case_rows = [
        (i, text, "aa") for i, text in enumerate(EDGE_CASE_TEXTS, 1000)
    ] + [(2000, "привет мир"), (None, rows[0][1])]
    docs_df = add_conflicting_columns(
        documents(spark, [*rows, rows[0], *edge_case_rows]), "score", "label"
    )
    model = fit_language_model(
        docs_df.filter("doc_id NOT BETWEEN 300 AND 499"), sample_rows=150, landmarks=60
    )

    predictions_df = identify_language(docs_df, model)
    assert get_physical_plan(predictions_df).count(
        "over_texts"
    ) == 1 and conflicting_columns_preserved(results := predictions_df.collect())
    assert all(
        row.lang_pred == row.lang and 0.4 < row.score <= 1
        for row in results
        if row.doc_id in range(500)
    )
    assert {row.text for row in results if row.lang_pred == "und"} == {
        None,
        "",
        " \n\t\r\n ",
        "12 345 !!",
    }
    retained_ids = {row.doc_id for row in filter_by_language(docs_df, model).collect()}
    assert retained_ids >= {*range(500), None} and not retained_ids & {
        1000,
        1001,
        1002,
        1004,
        2000,
    }
    filtered_df = filter_by_language(docs_df, model, languages=["cc"])
    assert filtered_df.columns == docs_df.columns
    assert filtered_df.filter("doc_id < 500").select("lang").distinct().collect() == [
        ("cc",)
    ]


def test_language_is_undetermined_without_usable_labels(spark):
    docs_df = documents(spark, [(1, "words"), (2, "123", "aa"), (3, None, "aa")])
    model = fit_language_model(docs_df)
    assert identify_language(docs_df, model).select(
        "lang_pred", "score"
    ).distinct().collect() == [("und", 0)]
    assert [row.doc_id for row in filter_by_language(docs_df, model).collect()] == [1]
    assert (
        identify_language(
            docs_df.limit(0), fit_language_model(docs_df.limit(0))
        ).collect()
        == []
    )


def test_sampling_respects_limits_and_is_independent_of_partitioning(spark):
    labeled_df = spark.range(3000).selectExpr(
        "if(id < 5, 'rare', 'common') AS label", "repeat(string(id), 3) AS text"
    )
    labeled_df = labeled_df.withColumn("draw", uniform("text"))
    class_counts = count_top_classes(labeled_df, 2)
    quotas = allocate_quotas(class_counts, 200)
    assert quotas == {"common": 195, "rare": 5} and count_top_classes(
        labeled_df, 1
    ) == {"common": 2995}

    def draw_sample(df, max_bytes: int) -> dict:
        return collect_sample(
            select_sample_candidates(df, class_counts, quotas),
            quotas,
            dict.fromkeys(class_counts, max_bytes),
        )

    assert {
        label: len(texts) for label, texts in draw_sample(labeled_df, 1 << 20).items()
    } == quotas
    assert draw_sample(labeled_df, 1 << 20) == draw_sample(
        labeled_df.repartition(5), 1 << 20
    )
    assert 88 < sum(map(len, draw_sample(labeled_df, 100)["common"])) <= 100
