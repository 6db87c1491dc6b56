"""NumPy building blocks for code that runs inside tasks."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from functools import lru_cache

import numpy as np

# Any odd number has an inverse modulo 2**64; this one, the golden ratio's, also mixes bits well.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of consecutive pieces begins, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def code_points(text: str) -> np.ndarray:
    """One number per character."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def all_characters() -> np.ndarray:
    """Every character at the index of its code point, for building lookup tables."""
    return np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")


def find_run_boundaries(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and the exclusive ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


class SliceHashes:
    """Polynomial 64-bit hashes of any slices of a sequence, in constant time each.

    Equal slices hash alike wherever they stand. The high bits are the well mixed ones.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        powers, self._inverses = _power_tables(max(20, len(symbols).bit_length()))
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.multiply(symbols, powers[: len(symbols)], out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Join the sets of the linked positions. ``roots`` gives each position the least one of its set."""
    roots = roots.copy()
    while True:
        left, right = roots[left], roots[right]
        apart = left != right
        if not apart.any():
            return roots
        left, right = left[apart], right[apart]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(jumped := roots[roots], roots):
            roots = jumped


@lru_cache(maxsize=1)
def _power_tables(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The multiplier's powers from the first, and its inverse's from the zeroth."""
    powers, inverses = (
        np.full(1 << bits, base, np.uint64)
        for base in (_HASH_MULTIPLIER, pow(_HASH_MULTIPLIER, -1, 1 << 64))
    )
    inverses[0] = 1
    return np.cumprod(powers, out=powers), np.cumprod(inverses, out=inverses)
