"""Exact integer arithmetic on vectors with floating-point matrix products.

Products of float64 matrices run on BLAS but are exact only below 2^53.  Integers
are therefore cut into limbs so short that every product of limb matrices stays
below that bound; the products are put together again as 64-bit integers.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def integer_matrix(vectors: pa.Array | pa.ChunkedArray, scale: int, length: int | None = None) -> np.ndarray:
    """``floor(scale * x)`` of each component, one row per vector.

    Vectors shorter than ``length`` (by default the longest one) are filled up
    with zeros.  Components too large for exact 64-bit products raise an error.
    """
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = np.asarray(pc.list_value_length(vectors), dtype=np.int64)
    length = int(sizes.max(initial=0)) if length is None else length
    flat = np.floor(scale * np.asarray(vectors.flatten(), dtype=np.float64))
    if len(flat) and np.abs(flat).max() > math.isqrt(2**61 // max(1, length)):
        raise ValueError(f"a vector component is too large for exact 64-bit products at scale {scale}")
    out = np.zeros((len(sizes), length), np.int64)
    out[np.arange(length) < sizes[:, None]] = flat
    return out


def _limbs(x: np.ndarray, bits: int) -> list[np.ndarray]:
    """Float matrices ``l`` with ``x = sum(l[i] << (i * bits))``, all below ``2^bits`` in size."""
    out = []
    while x.size and (x.min() < -(1 << bits) or x.max() >= 1 << bits):
        out.append((x & ((1 << bits) - 1)).astype(np.float64))
        x = x >> bits
    return [*out, x.astype(np.float64)]


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of ``a`` with the rows of ``b`` (64-bit integers)."""
    bits = (52 - a.shape[1].bit_length()) // 2
    out = np.zeros((len(a), len(b)), np.int64)
    right = _limbs(b, bits)
    for i, left in enumerate(_limbs(a, bits)):
        for j, limb in enumerate(right):
            if (i + j) * bits < 64:
                out += (left @ limb.T).astype(np.int64) << np.int64((i + j) * bits)
    return out
