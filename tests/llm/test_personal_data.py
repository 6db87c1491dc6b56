"""Test PII detection. All names, addresses, numbers and credentials in this file are synthetic."""

from __future__ import annotations

import re
import time
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coverledger.llm import crf, personal_data, word_shapes
from coverledger.llm.crf import Crf, negative_log_likelihood
from coverledger.llm.personal_data import (
    LABELLED_SPANS_SCHEMA,
    Span,
    find_personal_data,
    fit_tagger,
    pattern_spans,
)
from coverledger.llm.starter_labels import (
    generate_synthetic_lines,
    generate_seed_labels,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    add_conflicting_columns,
    documents,
    get_physical_plan,
    table,
)

LABELLED_SCHEMA = f"text string, spans {LABELLED_SPANS_SCHEMA}"
TEXT_FRAGMENTS = [
    *"a@.-+ ()é_0",
    "1.2",
    ".255",
    ".256",
    "b@c.d",
    "+84 90",
    "1234567",
    "4111 1111 1111 1111",
    "000000000",
]


def reference_spans(text: str) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(char) for char in value if char.isdigit()]

    def is_luhn_valid(value: str) -> bool:
        return (
            sum(
                extract_digits(
                    "".join(
                        str(digit * (1 + i % 2))
                        for i, digit in enumerate(extract_digits(value)[::-1])
                    )
                )
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 14 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def score_label_paths(
    weights: np.ndarray, transitions: np.ndarray, features: np.ndarray
) -> dict[tuple, float]:
    """Return the score of every possible label path for one sequence."""
    paths = product(range(len(transitions)), repeat=features.shape[1])
    return {
        path: weights[features, path].sum()
        + sum(transitions[step] for step in zip(path, path[1:]))
        for path in paths
    }


def reference_viterbi(
    weights: np.ndarray, transitions: np.ndarray, features: np.ndarray
) -> list[int]:
    """Return the highest-scoring label path by decoding the full sequence token by token."""
    first_emission, *remaining_emissions = weights[features].sum(axis=0).astype(float)
    scores = first_emission + np.where(np.isneginf(transitions[0]), -np.inf, 0)
    backpointers = []
    for emission in remaining_emissions:
        backpointers.append((scores[:, None] + transitions).argmax(axis=0))
        scores = (scores[:, None] + transitions).max(axis=0) + emission
    path = [scores.argmax()]
    for backpointer in reversed(backpointers):
        path.append(backpointer[path[-1]])
    return path[::-1]


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(generate_seed_labels(spark))


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_pattern_spans_match_reference(text):
    assert pattern_spans(text) == reference_spans(text)


def test_pattern_matching_takes_linear_time_on_repeated_characters():
    start_time = time.process_time()
    assert pattern_spans(f"{'1' * 300_000}.1.1.1 {'a' * 300_000} @") == []
    assert time.process_time() - start_time < 10


def test_viterbi_and_likelihood_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 1, 5, 2, 5])
    features = rng.integers(6, size=(2, 16))
    labels = rng.integers(3, size=16)
    parameters = rng.normal(size=(9, 3))
    weights = parameters[:6]
    transitions = parameters[6:]
    split_indices = np.cumsum(lengths)[:-1]
    scores = [
        score_label_paths(weights, transitions, sequence)
        for sequence in np.split(features, split_indices, axis=1)
    ]
    best_labels = [
        label
        for path_scores in scores
        for label in max(path_scores, key=path_scores.get)
    ]
    assert (
        Crf(weights, transitions)
        .decode(lambda indices: features[:, indices], lengths)
        .tolist()
        == best_labels
    )

    objective = negative_log_likelihood(features, lengths, labels, (6, 3), penalty=0)
    loss, gradient = objective(parameters)
    scores_and_labels = zip(scores, np.split(labels, split_indices))
    assert loss == pytest.approx(
        sum(
            np.logaddexp.reduce([*path_scores.values()]) - path_scores[tuple(true_path)]
            for path_scores, true_path in scores_and_labels
        )
    )
    perturbation = 1e-6 * rng.normal(size=(9, 3))
    assert objective(parameters + perturbation)[0] - loss == pytest.approx(
        np.vdot(gradient, perturbation), rel=1e-3
    )


def test_precision_and_recall_on_held_out_lines(tagger):
    lines = generate_synthetic_lines(1000, seed=99)
    expected = {
        (i, Span(**span)) for i, line in enumerate(lines) for span in line["spans"]
    }
    predicted = {
        (i, span)
        for i, spans in enumerate(tagger.tag([line["text"] for line in lines]))
        for span in spans
    }
    assert len(predicted & expected) > 0.95 * len(predicted) and len(
        predicted & expected
    ) > 0.9 * len(expected)


def test_recall_exceeds_half_with_no_false_positives_on_handwritten_examples(tagger):
    # All people and numbers here are fictitious. Braces mark the PII spans.
    annotated_lines = [
        "The claim was filed by Mr {Peter O'Neill} last spring.",
        "Our thanks go to Prof. {Ingrid Larsen-Holm} for the data.",
        "Kind regards, {Samuel Okafor}",
        "Bitte rufen Sie Frau {Becker} morgen an.",
        "The parcel was left at {48 Orchard Lane} by mistake.",
        "They rented a flat at {17A Harbour Road} for a year.",
        "Refunds go to {FR14 2004 1010 0505 0001 32} within a week.",
        "The insured, born on {03/11/1974}, has no other cover.",
        "You can reach the office on {(312) 555-0187} until noon.",
        "See note (4) and the tables on pages 12 14 16 for more.",
        "The treaty was signed on 1957-03-25 in a small town.",
        "Smith and Jones (1998) report a mean of 41.7 in trial 3.",
        "The Road Safety Act names no such duty.",
    ]
    expected = {
        (i, *match.span())
        for i, line in enumerate(annotated_lines)
        for match in re.finditer("{.*}", line)
    }
    spans_by_line = tagger.tag([re.sub("[{}]", "", line) for line in annotated_lines])
    predicted = {
        (i, start, end + len("{}"))
        for i, spans in enumerate(spans_by_line)
        for _, start, end in spans
    }
    assert 2 * len(predicted & expected) > len(expected)
    for i, start, end in predicted:
        assert any(
            i == line_index and true_start <= start and end <= true_end
            for line_index, true_start, true_end in expected
        )


def test_crf_supplements_pattern_matches_and_leaves_clean_text_unchanged(spark, tagger):
    cases = {
        "😀 é mail a.b@example.org\nfrom 10.0.0.1.": "😀 é mail <email>\nfrom <ip>.",
        "Ask Dr. Maria Lopez or call 415-555-0132 today.": "Ask Dr. <name> or call <phone> today.",
        "a mistyped card 4111 1111 1111 1112 here": "a mistyped card <card> here",
        **{
            text: text
            for text in (
                *EDGE_CASE_TEXTS,
                "The Daily Paper Wrote About Version 4.1.2 On 2024-03-01.",
            )
        },
    }
    rows = [*enumerate(cases), *[(None, next(iter(cases)))] * 2]
    result_df = find_personal_data(
        add_conflicting_columns(documents(spark, rows), "spans"), tagger
    )
    assert get_physical_plan(result_df).count("over_texts") == 1
    assert len(actual := result_df.collect()) == len(
        rows
    ) and conflicting_columns_preserved(actual)
    assert {row.text: row.redacted for row in actual} == cases
    assert all(
        set(row.spans) >= set(row.pattern_spans) == set(reference_spans(row.text or ""))
        for row in actual
    )
    assert find_personal_data(documents(spark, []), tagger).collect() == []


def test_tags_very_long_line_without_truncation(tagger):
    sentence = "if anything is unclear please ask Dr. Maria Lopez about the matter and "
    (spans,) = tagger.tag([sentence * 20_000])
    assert spans == [
        ("name", start + 38, start + 49)
        for start in range(0, len(sentence) * 20_000, len(sentence))
    ]


@pytest.mark.parametrize("stickiness", [0, 4, 1000])
def test_chunked_decoding_matches_full_sequence_viterbi(monkeypatch, stickiness):
    monkeypatch.setattr(crf, "_WINDOW_TOKENS", 50)
    monkeypatch.setattr(crf, "_LANE_TOKENS", 7)
    rng = np.random.default_rng(stickiness)
    lengths = np.array([50, 1, 333, 2, 14, 99, 1])
    weights = rng.integers(-3, 4, (9, 4)) * 1.0
    transitions = rng.integers(-2, 3, (4, 4)) + stickiness * np.eye(4)
    transitions[0, 3] = -np.inf
    features = rng.integers(9, size=(2, lengths.sum()))
    sequences = np.split(features, np.cumsum(lengths)[:-1], axis=1)
    expected = [
        label
        for sequence in sequences
        for label in reference_viterbi(weights, transitions, sequence)
    ]
    assert (
        Crf(weights, transitions)
        .decode(lambda indices: features[:, indices], lengths)
        .tolist()
        == expected
    )


@pytest.mark.parametrize("filler", ["and so on ", "AND SO ON ", "a-b,c."])
@pytest.mark.parametrize(
    "item",
    ["my name is Susan Clark", f'token = "{"Zx81LmQ0vB" * 4}"', "SSN 123-45-6789"],
)
def test_detects_pii_across_chunk_boundaries(tagger, monkeypatch, item, filler):
    lines = [
        f"{(filler * 30)[:offset]} {item} {filler * 9}" for offset in range(20, 130)
    ]
    expected = tagger.tag(lines)
    assert all(expected)
    monkeypatch.setattr(word_shapes, "_CHARACTERS_AT_ONCE", 32)
    monkeypatch.setattr(crf, "_WINDOW_TOKENS", 16)
    monkeypatch.setattr(crf, "_LANE_TOKENS", 5)
    assert [tagger.tag([line])[0] for line in lines] == expected == tagger.tag(lines)


def test_save_and_load_preserves_tagger_predictions(spark, tagger, tmp_path):
    personal_data.save_tagger(spark, tagger, f"{tmp_path}/tagger")
    texts = [line["text"] for line in generate_synthetic_lines(300, seed=5)]
    assert personal_data.load_tagger(spark, f"{tmp_path}/tagger").tag(
        texts
    ) == tagger.tag(texts)


def test_learns_custom_entity_types_within_character_limit(spark):
    texts = [
        f"{'see ' * (number % 3)}policy HD/{number}{' or 2026' * (number % 2)}"
        for number in range(1000, 1400)
    ]
    rows = [
        (text, [("policy", text.index("HD"), text.index("HD") + 7)]) for text in texts
    ]
    rows += [
        (None, None),
        ("no spans", None),
        ("odd spans", [None, (None, 0, 2), ("policy", 5, 2)]),
    ]
    custom_tagger = fit_tagger(table(spark, LABELLED_SCHEMA, rows), max_characters=5000)
    assert custom_tagger.tag(["see policy HD/7777 or 7777"]) == [[("policy", 11, 18)]]
    for rows_without_valid_spans in ([], rows[-3:]):
        assert fit_tagger(table(spark, LABELLED_SCHEMA, rows_without_valid_spans)).tag(
            ["policy HD/7777", ""]
        ) == [[], []]
