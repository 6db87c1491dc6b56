"""PII detection using regexes for structured identifiers and a conditional random field (CRF) for the rest."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverledger.llm.crf import Crf, fit_crf
from coverledger.llm.frames import make_text_udf, with_struct_fields
from coverledger.llm.sampling import uniform
from coverledger.llm.spans import replace_spans
from coverledger.llm.word_shapes import FEATURE_TEMPLATES, FeatureIndexer, Tokens

PATTERN_KINDS = ("email", "ip", "card", "phone")
LABELLED_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"

_EMAIL_LOCAL_CHARS = "[A-Za-z0-9._%+-]"
_EMAIL_RE = re.compile(_EMAIL_LOCAL_CHARS + r"++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A match that fails at the start of a run also fails inside it. The lookbehind avoids quadratic time on long runs.
_NEXT_EMAIL_RE = re.compile(f"(?<!{_EMAIL_LOCAL_CHARS}){_EMAIL_RE.pattern}")
_IP_RE = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_RE = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Scores are quantized to this step so that sums are exact and merged paths can be detected by score equality.
_SCORE_STEP = 2.0**-10


class Span(NamedTuple):
    """A PII span with zero-based code point offsets and an exclusive end."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class Tagger:
    """A trained CRF tagger with BIO labels. Label 0 is outside any span; the others begin or continue a span."""

    numbers: FeatureIndexer
    crf: Crf
    labels: tuple[tuple[str, bool], ...]

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the CRF's predicted spans for each text. Each line is one sequence, regardless of length."""
        tokens = Tokens(texts)
        label_ids = self.crf.decode(partial(self.numbers.of, tokens), tokens.lengths)
        spans: list[list[Span]] = [[] for _ in texts]
        tagged = np.flatnonzero(label_ids)
        text_ids = tokens.origins.searchsorted(tokens.starts[tagged], "right") - 1
        starts, ends = (
            (bounds[tagged] - tokens.origins[text_ids]).tolist()
            for bounds in (tokens.starts, tokens.ends)
        )
        for token, text_id, start, end in zip(tagged.tolist(), text_ids, starts, ends):
            kind, is_inside = self.labels[label_ids[token]]
            if is_inside:
                start = spans[text_id].pop().start
            spans[text_id].append(Span(kind, start, end))
        return spans

    def find(self, texts: Sequence[bytes]) -> Iterator[tuple[list[Span], list[Span]]]:
        """Yield the regex spans and the combined spans per text. CRF spans that overlap a regex span are dropped."""
        decoded = [text.decode(errors="replace") for text in texts]
        for text, crf_spans in zip(decoded, self.tag(decoded)):
            regex_spans = pattern_spans(text)
            covered = np.zeros(len(text), bool)
            for _, start, end in regex_spans:
                covered[start:end] = True
            non_overlapping = [
                span for span in crf_spans if not covered[span.start : span.end].any()
            ]
            yield regex_spans, sorted(
                regex_spans + non_overlapping, key=lambda span: span.start
            )


def fit_tagger(
    labelled: DataFrame,
    max_characters: int = 1 << 20,
    min_count: int = 3,
    penalty: float = 0.05,
    odds_ratio: float = 8,
) -> Tagger:
    """Train a tagger on a small table of ``text`` and ``spans`` (``kind``, plus ``start`` and ``end`` in code points).

    Distinct rows are sampled up to a total of ``max_characters``. Null texts and spans with a null or empty field are
    ignored. Where spans overlap, the later one takes precedence. A tagger trained without spans predicts none. PII is
    overrepresented in labelled data, so the odds of beginning a span are divided by ``odds_ratio``.
    """
    rows = (
        labelled.filter("text <> ''")
        .select("text", "spans", uniform("text", "spans").alias("draw"))
        .distinct()
    )
    total_chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    if total_chars > max_characters:
        candidates = rows.filter(F.col("draw") < 2 * max_characters / total_chars)
        running_total = F.sum(F.length("text")).over(Window.orderBy("draw"))
        rows = candidates.withColumn("so_far", running_total).filter(
            F.col("so_far") <= max_characters
        )
    examples = sorted(rows.collect(), key=lambda row: row.draw)

    tokens = Tokens([example.text for example in examples])
    labels = {("", False): 0}
    targets = np.zeros(len(tokens.starts), np.intp)
    for example, offset in zip(examples, tokens.origins):
        for span in example.spans or ():
            if span is None or None in tuple(span) or not span.kind:
                continue
            first_token = tokens.ends.searchsorted(offset + max(span.start, 0), "right")
            for token in range(
                first_token,
                tokens.starts.searchsorted(offset + min(span.end, len(example.text))),
            ):
                targets[token] = labels.setdefault(
                    (span.kind, bool(token > first_token)), len(labels)
                )
    indexer = FeatureIndexer.learned_from(tokens, min_count)
    crf = fit_crf(
        indexer.of(tokens),
        tokens.lengths,
        targets,
        (indexer.count, len(labels)),
        penalty,
    )
    begin_penalties = [
        np.log(odds_ratio) if kind and not is_inside else 0
        for kind, is_inside in labels
    ]
    weights = crf.weights - np.array(begin_penalties, np.float32) / len(
        FEATURE_TEMPLATES
    )
    # An inside label must follow a label of the same kind, so that no span can bypass the begin penalty.
    invalid_transitions = [
        [is_inside and kind != prev_kind for kind, is_inside in labels]
        for prev_kind, _ in labels
    ]
    scores = weights, np.where(invalid_transitions, -np.inf, crf.transitions)
    return Tagger(
        indexer,
        Crf(*(np.round(matrix / _SCORE_STEP) * _SCORE_STEP for matrix in scores)),
        tuple(labels),
    )


def save_tagger(spark: SparkSession, tagger: Tagger, path: str) -> None:
    """Save a trained tagger as JSON in the new directory ``path``, so that later runs can skip training."""
    payload = {
        "known": {
            name: values.tolist() for name, values in tagger.numbers.known.items()
        },
        "scores": [tagger.crf.weights.tolist(), tagger.crf.transitions.tolist()],
        "labels": tagger.labels,
    }
    spark.range(1, numPartitions=1).select(F.lit(json.dumps(payload))).write.text(path)


def load_tagger(spark: SparkSession, path: str) -> Tagger:
    """Load a tagger saved by :func:`save_tagger`."""
    payload = json.loads(spark.read.text(path).first()[0])
    crf = Crf(*(np.array(matrix, np.float32) for matrix in payload["scores"]))
    return Tagger(
        FeatureIndexer(payload["known"]), crf, tuple(map(tuple, payload["labels"]))
    )


def find_personal_data(
    docs: DataFrame, tagger: Tagger, text: str = "text"
) -> DataFrame:
    """Add ``pattern_spans`` (regex), ``spans`` (regex and CRF) and ``redacted`` (text with ``<kind>`` for each span).

    Spans are sorted by start offset, with ties in :data:`PATTERN_KINDS` order. Null text has no spans and a null
    ``redacted``. Rows are processed independently, and long texts and lines are not truncated. Empty input gives
    empty output, and existing columns with the output names are overwritten.
    """
    schema = f"struct<pattern_spans: {LABELLED_SPANS_SCHEMA}, spans: {LABELLED_SPANS_SCHEMA}>"
    tagged = with_struct_fields(
        docs, make_text_udf(docs.sparkSession, tagger.find, schema)(text)
    )
    redacted = replace_spans(
        F.col(text), F.col("spans"), lambda span: F.format_string("<%s>", span["kind"])
    )
    return tagged.withColumn("redacted", redacted)


def pattern_spans(text: str) -> list[Span]:
    """Find email addresses, IPv4 addresses, card numbers and international phone numbers, sorted by start offset.

    Each kind is matched left to right without overlap. A match that fails validation is dropped without retrying a
    shorter one.
    """
    spans = (
        [Span("email", *match.span()) for match in _find_emails(text)]
        if "@" in text
        else []
    )
    if any(digit in text for digit in "0123456789"):
        for kind, pattern, is_valid in (
            ("ip", _IP_RE, _is_ip),
            ("card", _CARD_RE, _is_card),
            ("phone", _PHONE_RE, _is_phone),
        ):
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return sorted(spans, key=lambda span: span.start)


def _find_emails(text: str) -> Iterator[re.Match]:
    offset = 0
    while match := _EMAIL_RE.match(text, offset) or _NEXT_EMAIL_RE.search(text, offset):
        yield match
        offset = match.end()


def _is_ip(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    digits = [int(character) for character in reversed(found) if character.isdigit()]
    luhn_doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 14 <= len(digits) <= 19 and (sum(digits[::2]) + luhn_doubled_sum) % 10 == 0


def _is_phone(found: str) -> bool:
    return 10 <= sum(map(str.isdigit, found)) <= 15
