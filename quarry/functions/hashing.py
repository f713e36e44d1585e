"""Seeded, partition-independent pseudo-random numbers.

``rand(seed)`` depends on how rows fall into partitions, so a rerun on another
cluster size would draw differently.  Hashing the seed, a field name and the
row key gives the same draw for the same row everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: int, field: str, *keys: Column | str) -> Column:
    """64-bit hash of (seed, field, keys); uniform and deterministic."""
    return F.xxhash64(F.lit(int(seed)), F.lit(field), *keys)


def uniform_int(seed: int, field: str, lo: int, hi: int, *keys: Column | str) -> Column:
    """An integer drawn uniformly from ``lo`` to ``hi`` inclusive for each row."""
    span = hi - lo + 1
    return (F.lit(lo) + F.pmod(seeded_hash(seed, field, *keys), F.lit(span))).cast("long")


def pick(seed: int, field: str, values: list, *keys: Column | str) -> Column:
    """One element of a literal list, chosen uniformly per row.

    The list is one array literal (not an array built from one literal per
    element), which keeps generated code small when many lists are used.
    """
    idx = uniform_int(seed, field, 1, len(values), *keys).cast("int")
    return F.element_at(F.lit(list(values)), idx)


def top_bits(h: Column, bits: int) -> Column:
    """The ``bits`` highest bits of a 64-bit hash, as a non-negative bucket number."""
    return F.shiftrightunsigned(h, 64 - bits).cast("int")
