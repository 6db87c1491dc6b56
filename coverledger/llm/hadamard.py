"""Nearest-neighbour codebook search in the Walsh-Hadamard domain (Lu, Pan and Sun, 2000).

The transform uses only addition and subtraction, and scales squared distances by the transform length. The leading
coefficients in sequency order hold most of a smooth vector's energy, so partial distances prune candidates early.
"""

from __future__ import annotations

import numpy as np

from coverledger.llm.whole_vectors import magnitude, check_int64_overflow


def walsh_transform(vectors: np.ndarray) -> np.ndarray:
    """Return one column of coefficients per integer row vector, zero-padding its length to a power of two.

    Coefficients are in sequency order: coefficient ``k`` belongs to the Walsh function with ``k`` sign changes.
    """
    num_vectors, dim = vectors.shape
    padded_dim = 1 << max(dim - 1, 0).bit_length()
    blocks = np.zeros((padded_dim, 1, num_vectors), np.int64)
    blocks[:dim, 0] = vectors.T
    while len(blocks) > 1:
        # Butterfly step: sequency k of two halves yields 2k and 2k + 1. For odd k, the sum also changes sign midway.
        left, right = blocks[::2], blocks[1::2]
        right[:, 1::2] *= -1
        blocks = np.stack([left + right, left - right], axis=2).reshape(
            len(left), padded_dim // len(left), num_vectors
        )
    return blocks[0]


def nearest_entries(
    parts: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and squared distance of the nearest row of ``entries`` for each row of ``parts``.

    Ties go to the lower index.
    """
    part_coeffs = walsh_transform(parts)
    entry_coeffs = walsh_transform(entries)
    padded_dim = len(part_coeffs)
    check_int64_overflow((padded_dim * (magnitude(parts) + magnitude(entries))) ** 2)

    # The full distance to the entry that is nearest in the first coefficient is the upper bound for pruning.
    first_coeff_dists = np.square(part_coeffs[0][:, None] - entry_coeffs[0])
    best_dists = np.square(
        part_coeffs - entry_coeffs[:, first_coeff_dists.argmin(axis=1)]
    ).sum(axis=0)
    part_idx, entry_idx = np.nonzero(first_coeff_dists <= best_dists[:, None])
    partial_dists = first_coeff_dists[part_idx, entry_idx]
    for part_coeff, entry_coeff in zip(part_coeffs[1:], entry_coeffs[1:]):
        partial_dists += np.square(
            part_coeff.take(part_idx) - entry_coeff.take(entry_idx)
        )
        candidates = np.flatnonzero(partial_dists <= best_dists.take(part_idx))
        part_idx = part_idx.take(candidates)
        entry_idx = entry_idx.take(candidates)
        partial_dists = partial_dists.take(candidates)

    np.minimum.at(best_dists, part_idx, partial_dists)
    nearest_idx = np.full(len(parts), len(entries))
    is_nearest = partial_dists == best_dists.take(part_idx)
    np.minimum.at(nearest_idx, part_idx[is_nearest], entry_idx[is_nearest])
    return nearest_idx, best_dists // padded_dim
