"""Vectorized tokenization and word shape feature extraction for batches of text."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coverledger.llm.arrays import (
    SliceHashes,
    all_characters,
    code_points,
    lengths_to_offsets,
)

_SPACE, _MARK, _JOINER, _WORD = range(4)
# Punctuation that is part of a word when it appears between two alphanumeric characters.
_JOINER_CHARS = "'+-./:@_"
_CONTEXT_RADIUS = 3
_CHARACTERS_AT_ONCE = 600_000
# Each template is a pair of (attribute, offset from the current token).
FEATURE_TEMPLATES = (
    *(("shape", offset) for offset in (-1, 0, 1)),
    *(("outline", offset) for offset in (-2, -1, 0, 1, 2)),
    *(("word", offset) for offset in (-3, -2, -1, 0, 1, 2)),
    ("size", 0),
)


class Tokens:
    """Tokens for a batch of texts. A token is a word with its internal punctuation, or a run of other punctuation.

    ``starts`` and ``ends`` are code point offsets into the concatenated texts, which begin at ``origins``. ``lengths``
    holds the token count of each non-blank line. For ``Ann-42``, the attributes encode the shape ``Aaa-99``, outline
    (short shape) ``Aa-9``, word ``ann-42``, and size (bucketed shape and outline lengths plus a has-digit flag).
    """

    def __init__(self, texts: Sequence[str]) -> None:
        self.origins = lengths_to_offsets([len(text) + 1 for text in texts])
        chunks = list(_pieces("".join(f"{text}\n" for text in texts) or "\n"))
        token_arrays = {
            name: np.concatenate([chunk.pop(name) for chunk in chunks])
            for name in list(chunks[0])
        }
        self.starts = token_arrays.pop("starts")
        self.ends = token_arrays.pop("ends")
        tokens_per_line = np.diff(
            self.starts.searchsorted(token_arrays.pop("line_ends")), prepend=0
        )
        self.lengths = tokens_per_line[tokens_per_line > 0]
        self.line_bounds = lengths_to_offsets(self.lengths)
        self.attributes = token_arrays


class FeatureIndexer:
    """Maps each attribute's ``known`` values to feature indices. Out-of-vocabulary values share one index."""

    def __init__(self, known: Mapping[str, Sequence[int]]) -> None:
        self.known = {
            name: np.array(values, np.uint64) for name, values in known.items()
        }
        self._bases = lengths_to_offsets(
            [len(self.known[name]) + 2 for name, _ in FEATURE_TEMPLATES]
        ).tolist()
        self.count = self._bases[-1]

    @classmethod
    def learned_from(cls, tokens: Tokens, min_count: int) -> FeatureIndexer:
        """Build an indexer from the attribute values that occur at least ``min_count`` times."""
        value_counts = {
            name: np.unique(values, return_counts=True)
            for name, values in tokens.attributes.items()
        }
        return cls(
            {
                name: distinct[counts >= min_count]
                for name, (distinct, counts) in value_counts.items()
            }
        )

    def of(self, tokens: Tokens, token_slice: slice = slice(None)) -> np.ndarray:
        """Return a row of feature indices per template. Context extends past ``token_slice``, but not across lines."""
        start, stop, _ = token_slice.indices(len(tokens.starts))
        context_start = max(start - _CONTEXT_RADIUS, 0)
        context_stop = min(stop + _CONTEXT_RADIUS, len(tokens.starts))
        line_ids = tokens.line_bounds.searchsorted(
            np.arange(context_start, context_stop), "right"
        )
        positions = np.arange(len(line_ids)) + _CONTEXT_RADIUS * (
            line_ids - line_ids[:1]
        )
        padded = {}
        for name, vocab in self.known.items():
            vocab_indices = pc.index_in(
                tokens.attributes[name][context_start:context_stop], pa.array(vocab)
            )
            padded[name] = np.full(
                positions.max(initial=0) + 2 * _CONTEXT_RADIUS + 1,
                len(vocab) + 1,
                np.int32,
            )
            padded[name][positions + _CONTEXT_RADIUS] = vocab_indices.fill_null(
                len(vocab)
            )
        selected = positions[start - context_start : stop - context_start]
        templates = zip(FEATURE_TEMPLATES, self._bases)
        return np.stack(
            [
                padded[name][_CONTEXT_RADIUS + offset :].take(selected) + base
                for (name, offset), base in templates
            ]
        )


def _pieces(text: str) -> Iterator[dict[str, np.ndarray]]:
    """Tokenize text in bounded chunks. A chunk's last two tokens may be incomplete, so they start the next chunk."""
    start, chunk_size = 0, _CHARACTERS_AT_ONCE
    while start + chunk_size < len(text):
        token_arrays = _tokenise(text[start : start + chunk_size], start)
        if len(token_arrays["starts"]) < 3:
            chunk_size *= 2
            continue
        start = int(token_arrays["starts"][-2])
        chunk_size = _CHARACTERS_AT_ONCE
        line_ends = token_arrays.pop("line_ends")
        yield {name: values[:-2] for name, values in token_arrays.items()} | {
            "line_ends": line_ends[line_ends < start]
        }
    yield _tokenise(text[start:], start)


def _tokenise(text: str, origin: int) -> dict[str, np.ndarray]:
    codes = code_points(f"{text} ")
    shapes = _shape_table().take(codes)
    kinds = _kind_table().take(shapes)
    in_word = kinds == _WORD
    in_word[1:-1] |= (kinds[1:-1] == _JOINER) & in_word[:-2] & in_word[2:]
    run_types = in_word.view(np.uint8) + (kinds != _SPACE)
    boundaries = np.flatnonzero(np.diff(run_types, prepend=np.uint8(0)) != 0)
    token_runs = np.flatnonzero(run_types[boundaries] > 0)
    starts = boundaries[token_runs]
    ends = boundaries[token_runs + 1]

    shape_changed = np.diff(shapes, prepend=np.uint8(0)) != 0
    outline_positions = np.cumsum(shape_changed)
    outline_starts = outline_positions[starts] - 1
    outline_ends = outline_positions[ends] - 1
    log_lengths = (np.log2(ends - starts) * 2, np.log2(outline_ends - outline_starts))
    has_digit = np.zeros(len(starts), np.uint64)
    has_digit[ends.searchsorted(np.flatnonzero(shapes == ord("9")), "right")] = 1
    lower_case = codes | (shapes == ord("A")).view(np.uint8) << 5
    return {
        "starts": origin + starts,
        "ends": origin + ends,
        "line_ends": origin + np.flatnonzero(codes == ord("\n")),
        "shape": SliceHashes(shapes)(starts, ends),
        "outline": SliceHashes(shapes.compress(shape_changed))(
            outline_starts, outline_ends
        ),
        "word": SliceHashes(lower_case)(starts, ends),
        "size": log_lengths[0].astype(np.uint64) << 16
        | log_lengths[1].astype(np.uint64) << 8
        | has_digit,
    }


@cache
def _shape_table() -> np.ndarray:
    """Map each code point to its shape: ``A``, ``a``, ``9``, a space, itself for ASCII symbols, or ``~`` otherwise."""
    characters = all_characters()
    table = np.clip(characters.view("<u4"), 1, ord("~")).astype(np.uint8)
    predicates = {
        "a": np.strings.isalpha,
        "A": np.strings.isupper,
        "9": np.strings.isdecimal,
        " ": np.strings.isspace,
    }
    for shape, predicate in predicates.items():
        table[predicate(characters)] = ord(shape)
    return table


@cache
def _kind_table() -> np.ndarray:
    table = np.full(128, _MARK, np.uint8)
    for shapes, kind in ((" ", _SPACE), (_JOINER_CHARS, _JOINER), ("Aa9", _WORD)):
        table[list(shapes.encode())] = kind
    return table
