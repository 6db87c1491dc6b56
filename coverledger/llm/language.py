"""Language identification with string kernels (Ionescu, Popescu and Cahill, 2014).

The kernel of two texts is the number of distinct character n-grams they share, up to a maximum length, normalized by
the geometric mean of their n-gram counts. A text's features are its kernel values against a few landmark texts (the
Nyström method), and languages are classified by one-vs-rest ridge regression. A long text contains nearly every
n-gram, so its features are averaged over its windows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverledger.llm.frames import batch_texts, make_text_udf, with_struct_fields
from coverledger.llm.letter_grams import (
    CommonNgrams,
    hash_ngrams,
    has_letter,
    letters,
    iter_text_windows,
)
from coverledger.llm.sampling import (
    allocate_quotas,
    collect_sample,
    select_sample_candidates,
    count_top_classes,
    uniform,
)

UNDETERMINED = "und"

_BUCKET_BITS = 16
# Regression outputs sum to about 1 for text in a trained language. Outputs below this threshold are noise.
_NOISE = 0.2


class Landmarks:
    """Reference texts for computing kernel features. N-grams are hashed into a fixed number of buckets."""

    def __init__(self, texts: Sequence[bytes], max_ngram_length: int) -> None:
        self._longest_gram = max_ngram_length
        presence = np.concatenate(
            [_spectra(batch, max_ngram_length) for batch in batch_texts(texts)]
        )
        self._buckets = np.flatnonzero(presence.any(axis=0))
        self._spectra = presence[:, self._buckets].T.astype(np.float32)
        self._norms = _norms(presence)

    def kernel(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the text-by-landmark kernel matrix. Shared n-gram counts are exact regardless of batching."""
        presence = _spectra(texts, self._longest_gram)
        shared_counts = (
            presence.take(self._buckets, axis=1).astype(np.float32) @ self._spectra
        )
        return shared_counts / np.outer(_norms(presence), self._norms)

    def describe(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return a feature vector for each text of any length: the mean :meth:`kernel` over its windows."""
        windows_per_text = [list(iter_text_windows(text)) for text in texts]
        window_counts = np.array([len(windows) for windows in windows_per_text])
        sums = np.zeros((len(texts), len(self._norms)))
        remaining_indices = np.arange(len(texts)).repeat(window_counts)
        for batch in batch_texts(
            window for windows in windows_per_text for window in windows
        ):
            text_indices, remaining_indices = np.split(remaining_indices, [len(batch)])
            for text_index, row in zip(text_indices, self.kernel(batch)):
                sums[text_index] += row
        return sums / np.maximum(window_counts, 1)[:, None]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier: its languages, landmarks, per-language weights and common n-grams."""

    languages: tuple[str, ...] = ()
    landmarks: Landmarks | None = None
    weights: np.ndarray | None = None
    common: CommonNgrams | None = None

    def outputs(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return regression outputs per text and language, rounded so that floating-point noise cannot break ties."""
        return np.einsum(
            "tm,ml->tl", self.landmarks.describe(texts), self.weights
        ).round(9)

    def predict(self, texts: Sequence[bytes]) -> Iterator[tuple[str, float]]:
        """Yield each text's predicted language and that language's regression output, clipped to [0, 1]."""
        if not self.languages:
            yield from [(UNDETERMINED, 0.0)] * len(texts)
            return
        outputs = self.outputs(texts)
        for text, best_index, score in zip(
            texts, outputs.argmax(axis=1), outputs.max(axis=1).clip(0, 1)
        ):
            yield (
                (self.languages[best_index], score)
                if has_letter(text)
                else (UNDETERMINED, 0.0)
            )

    def recognise(self, texts: Sequence[bytes]) -> Iterator[tuple[str, float]]:
        """Yield each text's language and a familiarity score in [0, 1] covering it and any secondary language."""
        for text, outputs in zip(texts, self.outputs(texts)):
            best_index, *runner_up = np.argsort(-outputs, kind="stable")[:2]
            if outputs.sum() < _NOISE:
                yield UNDETERMINED, 0.0
            else:
                secondary_indices = [i for i in runner_up if outputs[i] >= _NOISE]
                yield self.languages[best_index], self.common.familiarity(
                    text, [best_index, *secondary_indices]
                )


def fit_language_model(
    docs_df: DataFrame,
    label: str = "lang",
    text: str = "text",
    max_ngram_length: int = 3,
    landmarks: int = 256,
    ridge: float = 0.1,
    sample_rows: int = 4000,
    sample_bytes: int = 32 << 20,
) -> LanguageModel:
    """Fit a model on labelled documents that contain at least one letter. Duplicate texts count once.

    Any number of labels is supported. The ``sample_rows``, ``sample_bytes`` and ``landmarks`` budgets are split across
    labels by :func:`coverledger.llm.sampling.allocate_quotas`, so memory does not grow with label cardinality. With
    very many labels, the rarest may not be sampled. If no document qualifies, the model has no languages.
    """
    labelled_df = docs_df.select(
        F.col(label).cast("string").alias("label"), F.col(text).alias("text")
    )
    labelled_df = labelled_df.filter("label IS NOT NULL").withColumn(
        "draw", uniform("text")
    )
    if not (class_counts := count_top_classes(labelled_df, sample_rows)):
        return LanguageModel()
    row_quotas = allocate_quotas(class_counts, sample_rows)
    byte_quotas = {
        language: sample_bytes * quota // row_quotas.total()
        for language, quota in row_quotas.items()
    }
    sample = collect_sample(
        select_sample_candidates(labelled_df, class_counts, row_quotas),
        row_quotas,
        byte_quotas,
    )
    return fit_from_sample(sample, max_ngram_length, landmarks, ridge)


def fit_from_sample(
    texts_by_language: Mapping[str, Sequence[bytes]],
    max_ngram_length: int = 3,
    landmarks: int = 256,
    ridge: float = 0.1,
) -> LanguageModel:
    """Fit the ridge regressions on a bounded sample of UTF-8 texts. Each language's first texts serve as landmarks."""
    sample = {
        language: valid_texts
        for language in sorted(texts_by_language)
        if (valid_texts := list(filter(has_letter, texts_by_language[language])))
    }
    if not sample:
        return LanguageModel()
    examples = {
        language: list(augment_with_excerpts(texts))
        for language, texts in sample.items()
    }
    # A label with a single text is probably noise. Allocate its landmarks last to avoid overfitting to that text.
    landmark_quotas: Counter[str] = Counter()
    for is_singleton in (False, True):
        example_counts = {
            language: len(texts)
            for language, texts in examples.items()
            if (len(sample[language]) == 1) == is_singleton
        }
        landmark_quotas += allocate_quotas(
            example_counts, landmarks - landmark_quotas.total()
        )
    landmark_texts = [
        next(iter_text_windows(example))
        for language, texts in examples.items()
        for example in texts[: landmark_quotas[language]]
    ]
    featurizer = Landmarks(landmark_texts, max_ngram_length)
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.concatenate(
            [featurizer.kernel(batch) for batch in batch_texts(landmark_texts)]
        )
    )
    above_tolerance = eigenvalues > 1e-9 * eigenvalues.max()
    whitening = eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])

    language_kernels = [
        np.concatenate([featurizer.describe(batch) for batch in batch_texts(texts)])
        for texts in examples.values()
    ]
    features = np.concatenate(language_kernels) @ whitening
    gram_matrix = features.T @ features + ridge * np.eye(whitening.shape[1])
    feature_sums = whitening.T @ np.column_stack(
        [kernel.sum(axis=0) for kernel in language_kernels]
    )
    return LanguageModel(
        tuple(sample),
        featurizer,
        whitening @ np.linalg.solve(gram_matrix, feature_sums),
        CommonNgrams([*sample.values()]),
    )


def identify_language(
    docs_df: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely trained language for the full text, and its ``score`` in [0, 1].

    Ties are broken alphabetically. Texts that are null or contain no letters get ``und`` and 0, as do all texts if the
    model has no languages. Scripts unseen in training score near 0. All parts of a long text are weighted equally, and
    rows are scored independently. An empty DataFrame stays empty, and existing columns with the output names are
    overwritten.
    """
    predict_udf = make_text_udf(
        docs_df.sparkSession, model.predict, "struct<lang_pred: string, score: double>"
    )
    return with_struct_fields(docs_df, predict_udf(text))


def filter_by_language(
    docs_df: DataFrame,
    model: LanguageModel,
    min_familiarity: float = 0.5,
    languages: Collection[str] | None = None,
    text: str = "text",
) -> DataFrame:
    """Keep documents written in one of ``languages`` (default: any trained language). Columns are unchanged.

    A text's predicted language is accepted if its proportion of that language's common n-grams is at least
    ``min_familiarity`` times that of held-out texts. The check is independent of length, but very short texts are kept
    when it is inconclusive. Texts that are null or contain no letters are always dropped. A model with no languages
    drops only those.
    """
    if not model.languages:
        return docs_df.filter(F.col(text).rlike(r"\p{L}"))
    prediction = make_text_udf(
        docs_df.sparkSession,
        model.recognise,
        "struct<language: string, familiarity: double>",
    )(text)
    is_allowed = (
        F.lit(True)
        if languages is None
        else prediction["language"].isin(sorted(languages))
    )
    return docs_df.filter(
        is_allowed
        & (prediction["language"] != UNDETERMINED)
        & (prediction["familiarity"] >= min_familiarity)
    )


def augment_with_excerpts(texts: Sequence[bytes]) -> Iterator[bytes]:
    """Yield each text and then a short excerpt from its middle, since short texts share few n-grams with long ones."""
    for i, text in enumerate(texts):
        words = text.split()
        excerpt = b" ".join(words[len(words) // 2 :][: 1 << i % 6])
        yield from filter(has_letter, (text, excerpt))


def _spectra(texts: Sequence[bytes], max_ngram_length: int) -> np.ndarray:
    """Return a text-by-bucket presence matrix of hashed n-grams over lowercase letters and word boundaries."""

    def hash_to_buckets(text: bytes) -> np.ndarray:
        return (
            np.concatenate(
                list(hash_ngrams(letters(text, max_ngram_length), max_ngram_length))
            )
            >> 32 - _BUCKET_BITS
        )

    presence = np.zeros((len(texts), 1 << _BUCKET_BITS), bool)
    for row, text in zip(presence, texts):
        row.put(hash_to_buckets(text), True)
    # N-grams made only of word boundaries carry no language signal.
    presence[:, hash_to_buckets(b"")] = False
    return presence


def _norms(presence: np.ndarray) -> np.ndarray:
    return np.sqrt([max(np.count_nonzero(row), 1) for row in presence])
