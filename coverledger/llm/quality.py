"""Compression-based quality scoring: text compresses best with a dictionary trained on similar text."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverledger.llm.frames import make_text_udf
from coverledger.llm.sampling import (
    collect_sample,
    select_sample_candidates,
    count_top_classes,
    uniform,
)

BAD, GOOD = 0, 1

_COMPRESSION_LEVEL = 1
_NUM_FOLDS = 4
# Compress in independent chunks, since back-references within a long text would soon outweigh the dictionary.
_CHUNK_BYTES = 512
_SLOPE_PENALTY = 1e-5


@dataclass(frozen=True)
class QualityModel:
    """Zstandard dictionaries for bad and good text, with a logistic mapping from compression gain to probability."""

    dictionaries: tuple[bytes, bytes]
    slope: float
    intercept: float

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability that each text is good."""
        return _logistic(
            self.slope * compute_compression_gain(self.dictionaries, texts)
            + self.intercept
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    id_column: str = "doc_id",
    text: str = "text",
    rows_per_class: int = 3000,
    bytes_per_class: int = 16 << 20,
    dictionary_bytes: int = 4096,
) -> QualityModel:
    """Fit a model on the documents labelled 0 (bad) or 1 (good) in ``labels``, ignoring other labels and null ids.

    Samples up to ``rows_per_class`` documents and ``bytes_per_class`` of text per class. Labels and texts are
    deduplicated, and a document with both labels counts for both classes. Calibration uses out-of-fold compression
    gains, weighted by the class proportions of all labels. If either class has fewer than two texts, the model
    predicts a constant: the smoothed fraction of good labels.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    doc_labels = labels.select(
        F.col(id_column).alias("id"), F.col(label).try_cast("int").alias("label")
    )
    doc_labels = (
        doc_labels.filter(F.col("label").isin(BAD, GOOD))
        .distinct()
        .join(texts, "id", "left_semi")
    )
    class_counts = count_top_classes(doc_labels, 2)
    sample: dict[int, list[bytes]] = {}
    if class_counts:
        max_rows = dict.fromkeys(class_counts, rows_per_class)
        max_bytes = dict.fromkeys(class_counts, bytes_per_class)
        candidates = select_sample_candidates(
            doc_labels.withColumn("draw", uniform("id")), class_counts, max_rows
        )
        # The limit puts a hard bound on the broadcast. At twice the expected row count, it is almost never reached.
        capped_candidates = F.broadcast(candidates.limit(8 * rows_per_class + 160))
        sample = collect_sample(
            texts.join(capped_candidates, "id"), max_rows, max_bytes
        )
    if min(len(sample.get(cls, ())) for cls in (BAD, GOOD)) < 2:
        return QualityModel(
            (b"", b""),
            0.0,
            float(
                np.log((class_counts.get(GOOD, 0) + 1) / (class_counts.get(BAD, 0) + 1))
            ),
        )

    holdout_gains: dict[int, list[float]] = {BAD: [], GOOD: []}
    for fold in range(_NUM_FOLDS):
        train_sample = {
            cls: [doc for i, doc in enumerate(sample[cls]) if i % _NUM_FOLDS != fold]
            for cls in sample
        }
        dictionaries = _train_dictionaries(train_sample, dictionary_bytes)
        for cls in sample:
            holdout_gains[cls].extend(
                compute_compression_gain(dictionaries, sample[cls][fold::_NUM_FOLDS])
            )
    return QualityModel(
        _train_dictionaries(sample, dictionary_bytes),
        *_calibrate(holdout_gains, class_counts),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7, text: str = "text"
) -> DataFrame:
    """Add ``score`` (the probability that the text is good) and ``predicted`` (1 if ``score >= threshold``, else 0).

    Null or empty text is scored with a compression gain of zero. Rows are scored independently, and long texts are
    not truncated. Empty input gives empty output, and existing columns with the output names are overwritten.
    """
    scored = docs.withColumn(
        "score", make_text_udf(docs.sparkSession, model.scores, "double")(text)
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def compute_compression_gain(
    dictionaries: tuple[bytes, bytes], texts: Sequence[bytes]
) -> np.ndarray:
    """Return the bytes saved per input byte when compressing each text with the good dictionary versus the bad one."""
    compress_bad, compress_good = (
        zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(content),
            write_dict_id=False,
        ).compress
        for content in dictionaries
    )
    gains = [
        sum(
            len(compress_bad(chunk)) - len(compress_good(chunk))
            for chunk in _pieces(text)
        )
        / (len(text) or 1)
        for text in texts
    ]
    return np.array(gains, float)


def _pieces(text: bytes) -> list[bytes]:
    n_chunks = -(-len(text) // _CHUNK_BYTES)
    return [
        text[len(text) * i // n_chunks : len(text) * (i + 1) // n_chunks]
        for i in range(n_chunks)
    ]


def _train_dictionaries(
    sample: Mapping[int, Sequence[bytes]], size: int
) -> tuple[bytes, bytes]:
    bad, good = (
        [chunk for text in sample[cls] for chunk in _pieces(text)]
        for cls in (BAD, GOOD)
    )
    try:
        trained = [
            zstandard.train_dictionary(
                size, chunks, k=64, d=6, level=_COMPRESSION_LEVEL
            )
            for chunks in (bad, good)
        ]
    except zstandard.ZstdError:
        # Too little data to train on, so fall back to raw-content dictionaries.
        return b"\n".join(bad)[:size], b"\n".join(good)[:size]
    return trained[BAD].as_bytes(), trained[GOOD].as_bytes()


def _calibrate(
    gains: Mapping[int, Sequence[float]], class_counts: Mapping[int, int]
) -> tuple[float, float]:
    """Fit slope and intercept by Platt scaling (1999). Its smoothed targets prevent overfitting on separable data."""
    sample_counts = np.array([len(gains[BAD]), len(gains[GOOD])])
    priors = np.array([class_counts[BAD], class_counts[GOOD]]) / sum(
        class_counts.values()
    )
    features = np.column_stack(
        [[*gains[BAD], *gains[GOOD]], np.ones(sample_counts.sum())]
    )
    targets = np.repeat(
        [1 / (sample_counts[BAD] + 2), 1 - 1 / (sample_counts[GOOD] + 2)], sample_counts
    )
    weights = np.repeat(priors * sample_counts.sum() / sample_counts, sample_counts)
    penalty = np.array([_SLOPE_PENALTY, 1e-12])

    def loss(coefs: np.ndarray) -> float:
        logits = features @ coefs
        return (
            weights @ (np.logaddexp(0, logits) - targets * logits)
            + penalty @ coefs**2 / 2
        )

    coefs = np.zeros(2)
    while True:
        probs = _logistic(features @ coefs)
        hessian = (features.T * weights * probs * (1 - probs)) @ features + np.diag(
            penalty
        )
        step = np.linalg.solve(
            hessian, features.T @ (weights * (probs - targets)) + penalty * coefs
        )
        while loss(coefs - step) > loss(coefs):
            step /= 2
        if loss(coefs) - loss(coefs - step) < 1e-9:
            return float(coefs[0]), float(coefs[1])
        coefs -= step


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
