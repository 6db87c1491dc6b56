"""Search a sorted word list for words at edit distance 1 from a query, using dynamic programming.

Row ``d`` of the edit distance matrix for a query and a word depends only on the word's first ``d`` characters. One row
therefore covers the whole range of words sharing that prefix, and the range is pruned if no cell in the row is below
2. Only the three cells around the diagonal can be below 2, so only that band is stored. Queries are scanned in
batches, so each character position is one vectorised step over all active ranges.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from coverledger.llm.arrays import code_points, lengths_to_offsets

_QUERIES_PER_BATCH = 1024
# Sentinel padding between words that matches no character. Three cover the furthest a band reads past its query.
_GAP, _GAP_LENGTH = 0xFFFFFFFF, 3


class NeighbourPairs(NamedTuple):
    """Indices of queries and their matching words, and whether each word is its query with one character appended."""

    query: np.ndarray
    word: np.ndarray
    is_appended: np.ndarray


class SortedWordIndex:
    """Index over lists of distinct, non-empty words, each sorted by code point. ``is_list_start`` flags their first words.

    ``shared`` holds the length of each word's longest common prefix with the previous word in its list.
    """

    def __init__(self, words: Sequence[str], is_list_start: np.ndarray) -> None:
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        self._starts = lengths_to_offsets(self.lengths + _GAP_LENGTH)[:-1]
        self._letters = code_points(
            "".join(word + " " * _GAP_LENGTH for word in words)
        ).copy()
        self._letters[
            (self._starts + self.lengths)[:, None] + np.arange(_GAP_LENGTH)
        ] = _GAP
        self._list_bounds = np.append(np.flatnonzero(is_list_start), len(words))
        self.shared = np.where(is_list_start, 0, self._common_prefixes())

    def near(self, queries: np.ndarray) -> Iterator[NeighbourPairs]:
        """For each word index in ``queries``, find the words in the same list at an edit distance of exactly 1."""
        bound_indices = self._list_bounds.searchsorted(queries, "right")
        low = self._list_bounds[bound_indices - 1]
        high = self._list_bounds[bound_indices]
        non_singleton_indices = np.flatnonzero(high - low > 1)
        for start in range(0, len(non_singleton_indices), _QUERIES_PER_BATCH):
            batch_indices = non_singleton_indices[start : start + _QUERIES_PER_BATCH]
            yield from self._scan(
                queries[batch_indices], low[batch_indices], high[batch_indices]
            )

    def _scan(
        self, query: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> Iterator[NeighbourPairs]:
        """Scan each query's candidate range ``[low, high)``. Words in a range share a prefix of length ``depth``."""
        band = np.array([[2], [0], [1]], np.int8).repeat(len(query), axis=1)
        depth = 0
        while len(query):
            parent_indices, low, high = self._split(low, high, depth)
            query, (left, middle, right) = query.take(parent_indices), band.take(
                parent_indices, axis=1
            )
            char = self._letters.take(self._starts.take(low) + depth)
            diagonal = self._starts.take(query) + depth
            prefix_matches = middle == 0
            left = np.minimum(
                left + (self._letters.take(diagonal - 1) != char), middle + 1
            )
            middle = np.minimum(
                middle + (self._letters.take(diagonal) != char),
                np.minimum(left, right) + 1,
            )
            right = np.minimum(
                right + (self._letters.take(diagonal + 1) != char), middle + 1
            )
            band = np.stack([left, middle, right])
            query, low, high, band, prefix_matches = _filter_arrays(
                band.min(axis=0) <= 1, query, low, high, band, prefix_matches
            )
            depth += 1

            # A word ending at this depth sorts first in its range. Its distance is in the cell for the query's last character.
            is_word_end = self.lengths.take(low) == depth
            band_index = self.lengths.take(query) - depth + 1
            is_neighbour = (
                is_word_end
                & (0 <= band_index)
                & (band_index <= 2)
                & (band_index.choose(band, mode="clip") == 1)
            )
            if is_neighbour.any():
                yield NeighbourPairs(
                    *_filter_arrays(
                        is_neighbour, query, low, prefix_matches & (band_index == 0)
                    )
                )
            query, low, high, band = _filter_arrays(
                low + is_word_end < high, query, low + is_word_end, high, band
            )

    def _split(
        self, low: np.ndarray, high: np.ndarray, depth: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split ranges where adjacent words share at most ``depth`` leading characters; return parent indices and new bounds."""
        start, end = low.min(), high.max()
        split_points = np.append(
            start + np.flatnonzero(self.shared[start:end] <= depth), end
        )
        first_splits = split_points.searchsorted(low)
        subrange_counts = split_points.searchsorted(high) - first_splits
        parent_indices = np.arange(len(low)).repeat(subrange_counts)
        split_indices = np.arange(len(parent_indices)) + (
            first_splits - lengths_to_offsets(subrange_counts)[:-1]
        ).take(parent_indices)
        return (
            parent_indices,
            split_points.take(split_indices),
            split_points.take(split_indices + 1),
        )

    def _common_prefixes(self) -> np.ndarray:
        strides = np.diff(self._starts, prepend=0).repeat(self.lengths + _GAP_LENGTH)
        prev_word_chars = self._letters.take(np.arange(len(self._letters)) - strides)
        mismatches = np.flatnonzero(
            (self._letters != prev_word_chars) | (prev_word_chars == _GAP)
        )
        return mismatches[mismatches.searchsorted(self._starts)] - self._starts


def _filter_arrays(mask: np.ndarray, *arrays: np.ndarray) -> Iterator[np.ndarray]:
    indices = np.flatnonzero(mask)
    return (array.take(indices, axis=-1) for array in arrays)
