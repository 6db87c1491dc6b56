"""Character n-gram extraction and per-language lookup of common n-grams.

A classifier only picks the closest known language. The fraction of a text's n-grams that are common in that language
indicates whether it is actually written in it. Unlike a distinct n-gram count, this coverage is independent of length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import cache

import numpy as np

from coverledger.llm.arrays import all_characters, code_points

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_WINDOW_BYTES = 2048
_MAX_WORD_LENGTH = 64
_TABLE_BITS = 25
# An n-gram is common if its document frequency in a language exceeds this. Foreign-language quotations stay below it.
_COMMON_NGRAM_THRESHOLD = 0.01
# Longer n-grams are more discriminative, but rarely recur when the script is large or the sample is small.
_NGRAM_LENGTHS = (5, 4, 3, 2, 1)
_MIN_EXPECTED_COVERAGE = 0.5


class CommonNgrams:
    """Fixed-size bitset holding the common n-grams of any number of languages.

    Each language is calibrated on its own sample by leave-one-out validation. It uses the longest n-gram length whose
    median coverage reaches ``_MIN_EXPECTED_COVERAGE``, and that expected coverage is stored in ``usual``.
    """

    def __init__(self, samples: Sequence[Sequence[bytes]]) -> None:
        self._table = np.zeros(1 << _TABLE_BITS - 3, np.uint8)
        self._lengths = [1] * len(samples)
        self.usual = [0.0] * len(samples)
        for language, texts in enumerate(samples):
            for length in _NGRAM_LENGTHS:
                common_ngrams, expected_coverage = _find_common_ngrams(texts, length)
                if expected_coverage >= _MIN_EXPECTED_COVERAGE:
                    np.bitwise_or.at(
                        self._table, *_bit_positions(common_ngrams, language)
                    )
                    self._lengths[language], self.usual[language] = (
                        length,
                        expected_coverage,
                    )
                    break

    def familiarity(self, text: bytes, languages: Sequence[int]) -> float:
        """Return the fraction of n-grams common in any of ``languages``, relative to the first's expected coverage.

        A margin of two standard errors is added so that short texts are not penalized. Returns 1.0 if the first
        language's sample was too small to calibrate.
        """
        if not self.usual[languages[0]]:
            return 1.0
        n_hits = n_ngrams = 0
        for hashes in _iter_ngrams(text):
            positions = (
                _bit_positions(hashes[self._lengths[language] - 1], language)
                for language in languages
            )
            n_hits += np.count_nonzero(
                np.bitwise_or.reduce(
                    [self._table.take(byte) & bit for byte, bit in positions]
                )
            )
            n_ngrams += len(hashes[0])
        # Adjacent n-grams overlap, so only about one in four counts as an independent observation.
        return min(
            n_hits / max(n_ngrams, 1) / self.usual[languages[0]]
            + (4 / max(n_ngrams, 1)) ** 0.5,
            1.0,
        )


def has_letter(text: bytes) -> bool:
    """Return whether the UTF-8 text contains a letter in any script."""
    return any(map(str.isalpha, text.decode(errors="replace")))


def iter_text_windows(text: bytes) -> Iterator[bytes]:
    """Yield bounded windows of similar size, splitting at spaces where possible and skipping those without letters."""
    n_windows = -(-len(text) // _WINDOW_BYTES)
    start = 0
    for i in range(1, n_windows + 1):
        end = len(text) * i // n_windows
        end = max(text.find(b" ", end, end + _MAX_WORD_LENGTH), end)
        while end < len(text) and text[end] & 0xC0 == 0x80:
            end += 1
        if has_letter(window := text[start:end]):
            yield window
        start = end


def letters(text: bytes, padding: int) -> np.ndarray:
    """Return lowercased code points with non-letters as spaces, adding one leading and ``padding`` trailing spaces."""
    return _letter_table().take(
        code_points(f" {text.decode(errors='replace').lower()}{' ' * padding}")
    )


def hash_ngrams(codes: np.ndarray, max_length: int) -> Iterator[np.ndarray]:
    """Yield the n-gram hashes for each length from 1 to ``max_length``. Only the high bits are well mixed."""
    hashes = np.zeros(len(codes) + 1, np.uint32)
    for offset in range(max_length):
        hashes = (hashes[:-1] + codes[offset:]) * _HASH_MULTIPLIER
        yield hashes


def _iter_ngrams(text: bytes) -> Iterator[list[np.ndarray]]:
    """Yield each window's n-gram hashes by length, starting at each letter and before each word. Digits are skipped."""
    for window in iter_text_windows(text):
        codes = letters(window, 1)
        codes = codes[:-1][(codes[:-1] != _SPACE) | (codes[1:] != _SPACE)]
        padded = np.append(codes, np.full(max(_NGRAM_LENGTHS), _SPACE, codes.dtype))
        yield [
            hashes[: len(codes)] for hashes in hash_ngrams(padded, max(_NGRAM_LENGTHS))
        ]


def _find_common_ngrams(
    texts: Iterable[bytes], length: int
) -> tuple[np.ndarray, float]:
    """Return the hashes of the common n-grams and the median leave-one-out coverage of the texts."""
    ngrams = (
        np.concatenate([hashes[length - 1] for hashes in _iter_ngrams(text)])
        for text in texts
    )
    term_freqs = [np.unique(hashes, return_counts=True) for hashes in ngrams]
    vocab, doc_freq = np.unique(
        np.concatenate([terms for terms, _ in term_freqs]), return_counts=True
    )
    cutoff = _COMMON_NGRAM_THRESHOLD * len(term_freqs)
    coverages = [
        np.average(doc_freq[vocab.searchsorted(terms)] - 1 > cutoff, weights=tf)
        for terms, tf in term_freqs
    ]
    return vocab[doc_freq > cutoff], float(np.median(coverages))


def _bit_positions(hashes: np.ndarray, language: int) -> tuple[np.ndarray, np.ndarray]:
    """Map a language's n-gram hashes to byte offsets and bit masks in the bitset."""
    bit_indices = (
        (hashes ^ hashes >> 15) + np.uint32(language)
    ) * _HASH_MULTIPLIER >> 32 - _TABLE_BITS
    return bit_indices >> 3, np.uint8(1) << (bit_indices & 7).astype(np.uint8)


@cache
def _letter_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to themselves and everything else to a space."""
    characters = all_characters()
    return np.where(
        np.strings.isalpha(characters), characters.view("<u4"), np.uint32(_SPACE)
    )
