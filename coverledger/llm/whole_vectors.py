"""Quantize vectors to integers so that sums and products are exact and order-independent."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from coverledger.functions.columns import ColumnOrName


def is_finite(vector: ColumnOrName) -> Column:
    """Return a boolean column that is false if the vector is null or has a null, infinite or NaN component."""
    return F.forall(
        vector, lambda value: F.isnotnull(value) & (F.abs(value) < math.inf)
    ).eqNullSafe(True)


def quantize_vectors(vectors: pa.ListArray, scale: int, dim: int) -> np.ndarray:
    """Convert finite vectors to a matrix of ``floor(scale * x)``, with rows truncated or zero-padded to ``dim``."""
    lengths = vectors.value_lengths().to_numpy()
    values = np.floor(vectors.flatten().to_numpy().astype(np.float64) * scale)
    if lengths.max(initial=0) > dim:
        values = values[
            np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            < dim
        ]
    check_int64_overflow(np.abs(values).max(initial=0))
    quantized = np.zeros((len(vectors), dim), np.int64)
    quantized[np.arange(dim) < lengths[:, None]] = values
    return quantized


def magnitude(values: np.ndarray) -> int:
    """Return the maximum absolute value, or 0 for an empty array."""
    return int(np.abs(values).max(initial=0))


def check_int64_overflow(upper_bound: float) -> None:
    """Raise ``OverflowError`` if ``upper_bound`` exceeds the int64 range, to prevent silently incorrect results."""
    if upper_bound >= 1 << 63:
        raise OverflowError(
            "the vectors are too large for exact 64-bit arithmetic; use a smaller scale"
        )
