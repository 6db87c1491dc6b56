"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from coverledger.llm.arrays import lengths_to_offsets

_REMEMBERED_BYTES = 24 << 20
_WORDS_PER_BATCH = 2000
_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())
# Covers whitespace and punctuation edge cases, to check whether pre-splitting changes a tokenizer's output.
_PROBE_TEXT = " It's  one\ttest,\nof 12 words.\r\n\nSee e.g. www.example.com, a,b..."


@dataclass
class TextEncoder:
    """Encodes text with a serialized tokenizer and appends the ``end_id`` token to every document.

    ``wordwise`` tokenizes each distinct word once and caches the result, producing the same ids several times faster.
    It requires a tokenizer that discards whitespace, splits on whitespace and between letters and punctuation, and
    leaves the letters a-z unchanged.
    """

    definition: str = field(repr=False)
    end_id: int
    wordwise: bool = False
    _words: pa.Array | None = field(default=None, init=False, repr=False)
    _word_ids: pa.Array | None = field(default=None, init=False, repr=False)

    @classmethod
    def from_file(
        cls, path: str | Path, end_id: int, wordwise: bool = False
    ) -> TextEncoder:
        """Load a tokenizer from a file on the driver. Executors do not need a copy of the file."""
        definition = Path(path).read_text(encoding="utf-8")
        if wordwise:
            encoder = cls(definition, end_id)
            added_token_texts = [
                f"a{token.content}z"
                for token in encoder._tokenizer.get_added_tokens_decoder().values()
            ]
            probe_texts = pa.array([_PROBE_TEXT, *added_token_texts], pa.large_string())
            if not np.array_equal(
                encoder._by_words(probe_texts)[0], encoder._by_texts(probe_texts)[0]
            ):
                raise ValueError(
                    f"{path} gives other ids if it is applied word by word"
                )
        return cls(definition, end_id, wordwise)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text token counts and flattened token ids, both including ``end_id``. Nulls count as empty."""
        non_null_texts = texts.fill_null("").cast(pa.large_string())
        token_ids, offsets = (
            self._by_words(non_null_texts)
            if self.wordwise
            else self._by_texts(non_null_texts)
        )
        return np.diff(offsets) + 1, np.insert(token_ids, offsets[1:], self.end_id)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _by_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            np.array(
                self._tokenizer.encode(text.as_py(), add_special_tokens=False).ids, "u4"
            )
            for text in texts
        ]
        return np.concatenate(encoded), lengths_to_offsets(
            [len(token_ids) for token_ids in encoded]
        )

    def _by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._words is None:
            self._words, self._word_ids = pa.array([], pa.large_string()), pa.array(
                [], _TOKEN_IDS_TYPE
            )
        words_per_text = pc.ascii_split_whitespace(_separate_punctuation(texts))
        # Put cached words first so they keep their dictionary indices and new words are appended.
        dict_array = pa.concat_arrays(
            [self._words, words_per_text.flatten()]
        ).dictionary_encode()
        new_words = dict_array.dictionary[len(self._words) :]
        new_ids = [
            self._look_up(new_words[start : start + _WORDS_PER_BATCH])
            for start in range(0, len(new_words), _WORDS_PER_BATCH)
        ]
        word_ids = pa.concat_arrays([self._word_ids, *new_ids])
        encoded = word_ids.take(dict_array.indices[len(self._words) :])

        # Frequent words tend to appear early, so evict the newest entries when the cache is full.
        keep_ratio = _REMEMBERED_BYTES / max(
            dict_array.dictionary.nbytes + word_ids.nbytes, _REMEMBERED_BYTES
        )
        self._words, self._word_ids = (
            cached[: int(keep_ratio * len(cached))]
            for cached in (dict_array.dictionary, word_ids)
        )
        return (
            encoded.flatten().to_numpy(),
            encoded.offsets.to_numpy()[words_per_text.offsets.to_numpy()],
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids. Words containing only a-z can skip normalization and pre-tokenization."""
        is_simple = pc.match_substring_regex(words, "^[a-z]+$")
        simple_words = words.filter(is_simple).to_pylist()
        other_words = words.filter(pc.invert(is_simple)).to_pylist()
        encoding = self._tokenizer.encode(
            other_words, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(other_words)
        )
        other_ids = pa.LargeListArray.from_arrays(
            lengths_to_offsets(counts), np.array(encoding.ids, np.uint32)
        )
        simple_ids = pa.array(
            [
                [token.id for token in tokens]
                for tokens in map(self._tokenizer.model.tokenize, simple_words)
            ],
            _TOKEN_IDS_TYPE,
        )
        return pa.concat_arrays([other_ids, simple_ids]).take(
            pc.sort_indices(pc.sort_indices(is_simple))
        )


def _separate_punctuation(texts: pa.LargeStringArray) -> pa.LargeStringArray:
    """Insert a space between an ASCII letter and a period or comma, to avoid caching three variants of a word."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[texts.offset :][: len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
    before_punct = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    splits = before_punct[np.strings.isalpha(data[before_punct].view("S1"))] + 1
    new_offsets = offsets - offsets[0] + splits.searchsorted(offsets - offsets[0])
    return pa.LargeStringArray.from_buffers(
        len(texts), *map(pa.py_buffer, (new_offsets, np.insert(data, splits, ord(" "))))
    )
