"""Simple-8b word-aligned coding of unsigned integers (Anh and Moffat, "Index compression using 64-bit words", 2010).

The top 4 bits of a word select how many values are packed into its 60-bit payload, first value in the lowest bits.
Selector 0 marks an escape word, which holds only the overflow bits of a preceding value wider than 60 bits.
Words never cross block boundaries, so blocks are encoded in parallel and can be decoded independently.
"""

from __future__ import annotations

import numpy as np

from coverledger.llm.arrays import lengths_to_offsets

BLOCK_VALUES = 1024

_PAYLOAD_BITS = 60
_ESCAPE_SELECTOR = 0
# Values per word, indexed by selector. The payload is divided equally, so a word of 120 values can hold only zeros.
_VALUES_PER_SELECTOR = np.array(
    [0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 120], np.uint8
)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode 32- or 64-bit ``values``, returning the words and the word count per block of :data:`BLOCK_VALUES` values."""
    best_selectors = _densest_selectors(values)
    starts = _word_starts(best_selectors)
    selectors = best_selectors[starts]
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        count = int(_VALUES_PER_SELECTOR[selector])
        value_starts = starts[word_indices]
        packed = words[word_indices]
        packed |= _low_bits(values[value_starts], _PAYLOAD_BITS)
        for field in range(1, count):
            packed |= values[field:][value_starts].astype(np.uint64) << (
                _PAYLOAD_BITS // count * field
            )
        words[word_indices] = packed

    overflow_bits = values[starts].astype(np.uint64) >> _PAYLOAD_BITS
    overflow_indices = np.flatnonzero(overflow_bits)
    block_sizes = np.bincount(
        np.concatenate([starts, starts[overflow_indices]]) // BLOCK_VALUES
    )
    return (
        np.insert(words, overflow_indices + 1, overflow_bits[overflow_indices]),
        block_sizes,
    )


def decode(words: np.ndarray) -> np.ndarray:
    """Decode one or more complete blocks into 64-bit values."""
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    offsets = lengths_to_offsets(_VALUES_PER_SELECTOR.take(selectors))
    values = np.empty(offsets[-1], np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        count = int(_VALUES_PER_SELECTOR[selector])
        value_starts = offsets[word_indices]
        packed = words[word_indices]
        for field in range(count):
            values[field:][value_starts] = _low_bits(
                packed >> (_PAYLOAD_BITS // count * field), _PAYLOAD_BITS // count
            )
    escape_indices = np.flatnonzero(selectors == _ESCAPE_SELECTOR)
    values[offsets[escape_indices] - 1] |= words[escape_indices] << _PAYLOAD_BITS
    return values


def _low_bits(values: np.ndarray, num_bits: int) -> np.ndarray:
    return values & np.uint64((1 << num_bits) - 1)


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most values starting at each position, without crossing a block boundary."""
    num_blocks = -(-len(values) // BLOCK_VALUES)
    window_max = np.full(
        num_blocks * BLOCK_VALUES, np.iinfo(values.dtype).max, values.dtype
    )
    window_max[: len(values)] = values
    window_max = window_max.reshape(num_blocks, BLOCK_VALUES)
    best_selectors = np.ones(window_max.shape, np.uint8)
    # If a run of values fits in a word, so does any prefix. Counts at most double, so two windows cover the next size.
    for prev_count, count in zip(
        _VALUES_PER_SELECTOR[1:].tolist(), _VALUES_PER_SELECTOR[2:].tolist()
    ):
        window_max = np.maximum(
            window_max[:, : prev_count - count], window_max[:, count - prev_count :]
        )
        fits = window_max < 1 << (_PAYLOAD_BITS // count)
        if not fits.any():
            break
        best_selectors[:, : fits.shape[1]] += fits.view(np.uint8)
    return best_selectors.ravel()[: len(values)]


def _word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return the index of each word's first value under greedy packing. The scan is vectorised across blocks."""
    is_start = np.zeros(len(selectors), bool)
    positions = np.arange(0, len(selectors), BLOCK_VALUES)
    while len(positions):
        is_start[positions] = True
        positions = positions + _VALUES_PER_SELECTOR[selectors[positions]]
        positions = positions[
            (positions % BLOCK_VALUES > 0) & (positions < len(selectors))
        ]
    return np.flatnonzero(is_start)
