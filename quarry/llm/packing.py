"""Packing token sequences by harmonic classes.

A piece of between ``C / (k + 1)`` and ``C / k`` tokens belongs to class ``k``,
and ``k`` pieces of the class fill a sequence of ``C`` tokens.  Every task fills
its own sequences while it reads, so nothing is shuffled or sorted.  Long
remainders are cut to exact fractions of ``C``, which leaves only small pieces
with any padding.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import text_slices
from quarry.sources.tables import read_table

CAPACITY = 2048
END_ID = 1
# Remainders up to this fraction of the capacity stay whole.
WHOLE_FROM_CLASS = 8
CACHED_WORDS = 1_000_000
# Parts encoded at once: encodings take far more memory than the ids kept of them.
ENCODED = 10_000
# Bytes of text encoded at once; a word that its texts share is looked up once.
TEXT_BYTES = 4_000_000
# Latin or Cyrillic letters, then ASCII punctuation.
PLAIN_WORD = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-įı-ɏЀ-ҁҊ-ԯ]*)(?P<marks>[!-/:-@\[-`{-~]*)$"
# Matches no word.
NO_WORD = r"^(?P<letters> )(?P<marks> )$"

PIECES = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, "
          "offset bigint")


class WordTokens:
    """Token ids of texts, remembered part by part.

    The tokenizer drops white space, so a text's ids are those of its words in
    order.  Where it also parts letters from the punctuation after them and
    ignores their case, most words are put together from the ids of these two
    parts; any other word is a part of its own.  Every part is encoded once per
    task; the memory is emptied when it would hold more than ``CACHED_WORDS``
    parts and goes with its task, since the worker then serves other jobs.
    """

    def __init__(self, path: str):
        self.tokenizer = loaded_tokenizer(path)
        self.plain = plain_tokenizer(path)
        self.forget()

    def forget(self) -> None:
        # A part's number; its ids lie between the edges of that number and the next.
        self.known: dict[str, int] = {}
        self.tokens, self.edges = array("I"), array("q", [0])

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        # Split at ASCII white space only; the tokenizer sees any other inside its word.
        split = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        words = split.flatten().dictionary_encode()
        ids, lengths = self.word_ids(words.dictionary)
        starts = np.cumsum(lengths) - lengths
        at, edges = words.indices.to_numpy(), split.offsets.to_numpy().tolist()
        return [ranges(ids, starts[own], lengths[own]) for own in (at[a:b] for a, b in zip(edges, edges[1:]))]

    def word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of different words, one after another, and how many each has."""
        both = pc.extract_regex(words, PLAIN_WORD if self.plain else NO_WORD)
        whole = set(words.filter(both.is_null()).to_pylist())
        letters, marks = (pc.struct_field(both, i) for i in range(2))
        parts = pa.concat_arrays([pc.coalesce(pc.utf8_lower(letters), words), pc.fill_null(marks, "")])
        parts = parts.dictionary_encode()
        numbers = self.numbers(parts.dictionary.to_numpy(zero_copy_only=False).tolist(), whole)
        at = numbers[parts.indices.to_numpy()].reshape(2, -1).T.ravel()
        edges = np.frombuffer(self.edges, np.int64)
        lengths = edges[at + 1] - edges[at]
        return ranges(np.frombuffer(self.tokens, np.uint32), edges[at], lengths), lengths.reshape(-1, 2).sum(axis=1)

    def numbers(self, parts: list[str], whole: set[str]) -> np.ndarray:
        """Numbers of different parts, after encoding the new ones; ``whole`` are words that cannot be parted."""
        new = [p for p in parts if p not in self.known]
        if len(self.known) + len(new) > CACHED_WORDS:
            self.forget()
            new = parts
        self.learn([p for p in new if p and p not in whole], [p for p in new if not p or p in whole])
        return np.fromiter(map(self.known.__getitem__, parts), np.int64, len(parts))

    def learn(self, plain: list[str], whole: list[str]) -> None:
        for i in range(0, len(plain), ENCODED):
            some = plain[i:i + ENCODED]
            # Long texts of many parts cost less than a text for each.
            encoded = self.plain.tokenizer.encode_batch_fast(
                [" ".join(some[j:j + 100]) for j in range(0, len(some), 100)], add_special_tokens=False)
            ids = np.concatenate([np.array(e.ids, np.uint32) for e in encoded])
            self.remember(some, ids, np.flatnonzero(self.plain.last[ids]) + 1)
        for i in range(0, len(whole), ENCODED):
            some = whole[i:i + ENCODED]
            ids = [e.ids for e in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)]
            self.remember(some, np.array([x for own in ids for x in own], np.uint32), np.cumsum([*map(len, ids)]))

    def remember(self, parts: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        first = len(self.edges) - 1
        self.known.update(zip(parts, range(first, first + len(parts)), strict=True))
        self.edges.frombytes((ends + len(self.tokens)).astype(np.int64).tobytes())
        self.tokens.frombytes(ids.tobytes())


def ranges(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The values of several ranges, one range after another."""
    ends = np.cumsum(lengths)
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(lengths.sum())]


@cache
def loaded_tokenizer(path: str):
    """The worker's tokenizer for a vocabulary file, loaded once."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_file(path)


class PlainTokenizer(NamedTuple):
    """A tokenizer of blank-separated parts, and which ids end a part."""

    tokenizer: object
    last: np.ndarray


@cache
def plain_tokenizer(path: str) -> PlainTokenizer | None:
    """The vocabulary without the steps that leave lower-case letters and ASCII punctuation as they are.

    None if the tokenizer does more with these, tells capitals from small
    letters or does not mark the ends of words.
    """
    from tokenizers import Tokenizer, pre_tokenizers

    full, plain = loaded_tokenizer(path), Tokenizer.from_file(path)
    suffix = getattr(plain.model, "end_of_word_suffix", None)
    if not suffix:
        return None
    plain.normalizer = None
    plain.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(" ", "removed"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    vocabulary = plain.get_vocab()
    last = np.zeros(max(vocabulary.values()) + 1, bool)
    last[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
    # Every sign that such a word may hold, doubled.
    signs = pa.array([2 * chr(i) for i in range(0x21, 0x530)])
    signs = signs.filter(pc.match_substring_regex(signs, PLAIN_WORD))
    ids, expected = (t.encode(" ".join(x.to_pylist()), add_special_tokens=False).ids
                     for t, x in ((plain, pc.utf8_lower(signs)), (full, signs)))
    return PlainTokenizer(plain, last) if ids == expected and last[ids].sum() == len(signs) else None


def word_tokens(path: str) -> WordTokens:
    """An empty memory of words, for one task."""
    return WordTokens(path)


def cuts(n: int, capacity: int = CAPACITY) -> list[int]:
    """Lengths of the pieces of a document of ``n`` tokens.

    Full sequences first; a remainder above an eighth of the capacity gives off
    the largest exact fraction of the capacity that it holds.
    """
    out = [capacity] * (n // capacity)
    rest = n % capacity
    while rest > capacity // WHOLE_FROM_CLASS:
        part = capacity // (capacity // rest + 1)
        out.append(min(rest, part))
        rest -= out[-1]
    return out + [rest] if rest else out


class Packer:
    """Fills sequences class by class; ``rows`` are ``(document piece, sequence, offset)`` of finished ones."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence, self.waiting, self.rows = capacity, first_sequence, {}, []

    def add(self, piece: tuple) -> None:
        k = self.capacity // len(piece[2])
        group = self.waiting.setdefault(k, [])
        group.append(piece)
        if len(group) == k:
            self.close(self.waiting.pop(k))

    def close(self, group: list[tuple]) -> None:
        offset = 0
        for piece in group:
            self.rows.append((*piece, self.sequence, offset))
            offset += len(piece[2])
        self.sequence += 1

    def finish(self) -> None:
        """Pack the pieces still waiting, at most ``k - 1`` of each class, one after another by falling length."""
        group, room = [], self.capacity
        rest = [p for k in sorted(self.waiting) for p in sorted(self.waiting[k], key=lambda p: -len(p[2]))]
        for piece in rest:
            while piece is not None:
                ids = piece[2]
                if len(ids) <= room:
                    group.append(piece)
                    room -= len(ids)
                    piece = None
                else:
                    if room:
                        group.append((piece[0], piece[1], ids[:room], piece[3]))
                        piece = (piece[0], piece[1] + room, ids[room:], piece[3])
                    self.close(group)
                    group, room = [], self.capacity
        if group:
            self.close(group)
        self.waiting = {}


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Pieces of all documents with their token ids and place.

    Columns: doc_id, start (the document's tokens before the piece), length,
    ids (little-endian unsigned 32-bit), doc_tokens, sequence_id, offset.  Null
    and empty texts are the end id alone.  ``tokenizer`` is a vocabulary file
    that every executor can open.  Sequence ids are unique and depend on how
    Spark splits the input; a repeated task gives the same ones.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(tokenizer)
        packer = Packer(capacity, TaskContext.get().partitionId() << 36)
        for batch in batches:
            texts = batch.column("text")
            for a, b in text_slices(texts, TEXT_BYTES):
                names = batch.column("doc_id").slice(a, b - a).to_pylist()
                for name, ids in zip(names, tokens.ids([t or "" for t in texts.slice(a, b - a).to_pylist()])):
                    ids, start = np.append(ids, np.uint32(end_id)), 0
                    for n in cuts(len(ids), capacity):
                        packer.add((name, start, ids[start:start + n], len(ids)))
                        start += n
                yield table(packer)
        packer.finish()
        yield table(packer)

    def table(packer: Packer) -> pa.RecordBatch:
        rows, packer.rows = packer.rows, []
        names, starts, ids, totals, sequences, offsets = zip(*rows) if rows else [()] * 6
        whole = [pa.array(x, pa.int64()) for x in (names, starts, [len(i) for i in ids], totals, sequences, offsets)]
        return pa.RecordBatch.from_arrays(
            [*whole[:3], pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary()), *whole[3:]],
            ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return docs.select("doc_id", "text").mapInArrow(packed, PIECES)


def packed_digest(pieces: DataFrame) -> DataFrame:
    """The pieces with a checksum in place of their ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def vocabulary(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Path of a tokenizer file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return packed_digest(pack(read_table(spark, tables, "documents"), vocabulary()))
