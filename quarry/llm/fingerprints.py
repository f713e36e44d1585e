"""Document fingerprints that compare texts of very different length.

A text's shingles are its runs of eight characters.  The fingerprint keeps every
shingle hash below a fixed fraction of the hash range, so long texts keep more
than short ones, and the same shingle is kept in all texts or in none.  Texts
with too few such hashes keep their smallest ones, so that short texts compare
well too.  The fingerprints of two texts merge into that of both together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import distinct_in_rows, inside_rows, mix, text_slices, windows

SHINGLE = 8
# One in so many hashes is below the limit.
SCALE = 32
LIMIT = 2**63 // SCALE
# Every fingerprint has so many hashes, unless the text has fewer shingles.
LEAST = 64
# Bytes of text whose shingles are held at once.
SLICE_BYTES = 500_000


def _shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """``(row, hash)`` of each shingle; a text shorter than a shingle is filled up with zeros."""
    points = [np.frombuffer(t.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
              for t in texts]
    points = [np.pad(p, (0, SHINGLE - len(p))) if 0 < len(p) < SHINGLE else p for p in points]
    first = np.concatenate(([0], np.cumsum([len(p) for p in points]))).astype(np.int64)
    hashes = windows(mix(np.concatenate([*points, np.zeros(0, np.uint64)])), SHINGLE) >> np.uint64(1)
    inside = inside_rows(first, SHINGLE)
    rows = np.repeat(np.arange(len(texts)), np.diff(first))[:len(hashes)]
    return rows[inside], hashes[inside].astype(np.int64)


def fingerprints(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, first)``: sorted distinct hashes kept of text ``i`` at ``first[i]`` to ``first[i + 1]``."""
    rows, hashes = _shingles(texts)
    low = hashes < LIMIT
    low_rows, low_hashes = distinct_in_rows(rows[low], hashes[low])
    short = np.bincount(low_rows, minlength=len(texts)) < LEAST
    few_rows, few_hashes = distinct_in_rows(rows[short[rows]], hashes[short[rows]])
    place = np.arange(len(few_rows)) - np.searchsorted(few_rows, few_rows)
    kept = ~short[low_rows]
    all_rows = np.concatenate([low_rows[kept], few_rows[place < LEAST]])
    order = np.argsort(all_rows, kind="stable")
    all_hashes = np.concatenate([low_hashes[kept], few_hashes[place < LEAST]])[order]
    return all_hashes, np.searchsorted(all_rows[order], np.arange(len(texts) + 1))


def with_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace text columns by fingerprints (sorted arrays of hashes): ``columns`` maps text to fingerprint names.

    Null and empty texts have an empty fingerprint.  All other columns stay.
    """
    names = [c for c in docs.columns if c not in columns]

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for text in columns:
                column = batch.column(text)
                parts = [fingerprints([t or "" for t in column[a:b].to_pylist()]) for a, b in text_slices(column, SLICE_BYTES)]
                parts = parts or [fingerprints([])]
                sizes = np.concatenate([np.diff(first) for _, first in parts])
                offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
                made.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([h for h, _ in parts]))))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in names], *made], [*names, *columns.values()])

    schema = ", ".join([f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in names]
                       + [f"`{c}` array<bigint>" for c in columns.values()])
    return docs.select(*names, *columns).mapInArrow(sketch, schema)


def _reach(print_: Column) -> Column:
    """Up to which hash a fingerprint holds all of its text's."""
    return F.when(F.size(print_) < LEAST, F.lit(2**63 - 1)).otherwise(F.greatest(F.lit(LIMIT - 1), F.element_at(print_, -1)))


def _comparable(a: Column, b: Column) -> tuple[Column, Column]:
    reach = F.least(_reach(a), _reach(b))
    return F.filter(a, lambda h: h <= reach), F.filter(b, lambda h: h <= reach)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles among those of either text (0 to 1); 1 for equal fingerprints."""
    x, y = _comparable(a, b)
    both = F.size(F.array_intersect(x, y))
    return F.when(a == b, F.lit(1.0)).otherwise(both / (F.size(x) + F.size(y) - both))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text's shingles that the second has too; null for an empty first text."""
    x, y = _comparable(a, b)
    return F.when(F.size(x) > 0, F.size(F.array_intersect(x, y)) / F.size(x))


def merged(a: Column, b: Column) -> Column:
    """The fingerprint of two texts' shingles together."""
    hashes = F.array_sort(F.array_union(*_comparable(a, b)))
    low = F.filter(hashes, lambda h: h < LIMIT)
    return F.when(F.size(low) < LEAST, F.slice(hashes, 1, LEAST)).otherwise(low)


def as_text(print_: Column) -> Column:
    """A fingerprint as one string of 16 hex digits per hash."""
    return F.array_join(F.transform(print_, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")
