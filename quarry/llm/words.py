"""Words of whole Arrow batches as 64-bit hashes.

A word is a run of characters other than the blank and the ASCII controls tab
to carriage return.  These are single bytes in UTF-8, so words are found and
hashed on the text's bytes for all documents of a batch at once, without a
Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_GAP = r"[\x20\x09-\x0D]+"
# Bytes of text hashed at once; working arrays take about 40 times as much.
SLICE_BYTES = 1_000_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


def trimmed(text: Column) -> Column:
    """The text without leading and trailing word gaps; null becomes empty."""
    return F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\x0c\r"))


def word_array(text: Column) -> Column:
    """The words of a text column; null and blank texts have none."""
    inner = trimmed(text)
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, WORD_GAP))


def n_words(text: Column) -> Column:
    """Number of words; null and blank texts have none."""
    return F.size(word_array(text)).cast("long")


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * _MIX
    return h ^ (h >> np.uint64(29))


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a text column holding about ``most`` bytes each (one row at least)."""
    lengths = np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64)
    start, total = 0, 0
    for i, n in enumerate(lengths):
        if i > start and total + n > most:
            yield start, i
            start, total = i, 0
        total += n
    if len(lengths) > start:
        yield start, len(lengths)


def gap_table(kept: str | None = None) -> np.ndarray:
    """Which of the 256 bytes part words: the blank and tab to carriage return, or all
    ASCII but the characters of ``kept``."""
    table = np.zeros(256, bool)
    if kept is None:
        table[[32, *range(9, 14)]] = True
    else:
        table[:128] = True
        table[[ord(c) for c in kept]] = False
    return table


GAPS = gap_table()


def word_spans(texts: pa.Array, gaps: np.ndarray = GAPS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(data, starts, ends, first)`` of a text column.

    ``data`` holds the bytes of all texts, each followed by a blank; word ``k``
    is ``data[starts[k]:ends[k]]`` and row ``i`` has the words ``first[i]`` to
    ``first[i + 1]``.  Null texts have no words.
    """
    parts = [b"" if t is None else t.encode() for t in texts.to_pylist()]
    data = np.frombuffer(b" ".join([*parts, b""]), dtype=np.uint8)
    gap = gaps[data]
    edge = np.flatnonzero(np.diff(np.concatenate(([True], gap, [True]))))
    starts, ends = edge[0::2], edge[1::2]
    text_ends = np.cumsum([len(p) + 1 for p in parts]) if parts else np.zeros(0, np.int64)
    first = np.concatenate(([0], np.searchsorted(starts, text_ends)))
    return data, starts, ends, first


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, the same wherever and whenever it is computed."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    inside = np.repeat(starts - np.concatenate(([0], np.cumsum(lengths)[:-1])), lengths) + np.arange(lengths.sum())
    offset = inside - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _ODD))
    sums = np.add.reduceat(_BYTE_VALUES[data[inside]] * powers[offset], np.cumsum(lengths) - lengths)
    return mix(sums + lengths.astype(np.uint64))


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, first)``: word hashes of all rows, those of row ``i`` at ``first[i]`` to ``first[i + 1]``."""
    data, starts, ends, first = word_spans(texts)
    return hash_words(data, starts, ends), first


def doubled(h: np.ndarray, length: int) -> np.ndarray:
    """Hashes of windows of ``2 * length`` words from those of ``length`` words.

    Window ``i`` joins windows ``i`` and ``i + length``; the result is shorter by ``length``.
    """
    return mix(h[:-length] * _ODD + h[length:]) if len(h) > length else h[:0]


def windows(h: np.ndarray, length: int) -> np.ndarray:
    """Hash of each window of ``length`` consecutive words (over row borders too)."""
    if len(h) < length:
        return h[:0]
    n = len(h) - length + 1
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out = out * _ODD + h[k:k + n]
    return mix(out)


def inside_rows(first: np.ndarray, length: int) -> np.ndarray:
    """For each window start of :func:`windows`, whether the window lies in one row."""
    total = int(first[-1])
    n = max(0, total - length + 1)
    row_end = np.repeat(first[1:], np.diff(first))[:n]
    return np.arange(n) + length <= row_end


def distinct_in_rows(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of row and value in order, each once."""
    order = np.lexsort((values, rows))
    rows, values = rows[order], values[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (values[1:] != values[:-1])
    return rows[new], values[new]
