"""Substring deduplication by level-wise doubling.

A window can only repeat if a shorter window inside it does.  Each level looks
at windows of one length, drops those found once in the corpus, and only what
is left is extended to twice the length, up to the length that counts.

At the shorter lengths one window stands for many: every long window names the
inner window with the smallest hash, so equal long windows name equal ones and
only a fraction of all positions has to be compared.

A passage may stand in every document.  Windows common in a sample are dealt to
many tasks, each of which keeps its earliest place; the rest is as for any other
window.  The sample only decides who compares, never what is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.llm.language import hash_limit
from quarry.llm.words import doubled, hashed_words, inside_rows, mix, text_slices, windows, word_array, word_spans
from quarry.session import run_folder
from quarry.sources.tables import read_table

WINDOW = 20
FIRST_LENGTH = 10

# A window in so many of the sampled documents is common; the list of common ones is broadcast.
SAMPLED_DOCS = 5_000
COMMON_IN = 10
MOST_COMMON = 100_000
PARTS = 64

FOUND = "hash bigint, doc_id bigint, tag int, start int, repeated boolean, starts array<int>"


def inner_windows(h: np.ndarray, first: np.ndarray, length: int, window: int) -> tuple[np.ndarray, ...]:
    """``(starts, hashes, places)``: every window of ``window`` words in one row, and hash and start of the
    window of ``length`` words that it names (the first with the smallest hash)."""
    ok = inside_rows(first, window)
    size = length
    while size > FIRST_LENGTH and size % 2 == 0:
        size //= 2
    g = windows(h, size)
    while size < length:
        g, size = doubled(g, size), 2 * size
    starts = np.flatnonzero(ok)
    if not len(starts):
        return starts, h[:0], starts
    inner, offset = g[:len(ok)].copy(), np.zeros(len(ok), np.int64)
    for k in range(1, window - length + 1):
        other = g[k:k + len(ok)]
        less = other < inner
        inner[less], offset[less] = other[less], k
    return starts, inner[starts], starts + offset[starts]


def _member_keys(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return mix(hashes + mix(rows.astype(np.uint64)))


def find_windows(length: int, window: int, narrowed: bool):
    """Arrow function from documents to the windows of ``length`` words to compare.

    ``narrowed`` documents carry ``survivors``, the hashes that repeated at half
    the length; long windows that name none of them are left out.  ``repeated``
    tells what is known to repeat before anything is shuffled: at the shorter
    lengths hashes at two places of one document, at the full length all places
    but the first in the slice, which are listed per document in ``starts``.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch.column("text")):
                part = batch.slice(a, b - a)
                ids, tags = np.asarray(part.column("doc_id")), np.asarray(part.column("tag"))
                h, first = hashed_words(part.column("text"))
                rows = np.repeat(np.arange(b - a), np.diff(first))
                starts, hashes, places = inner_windows(h, first, length, window)
                if narrowed:
                    lists = part.column("survivors")
                    owners = np.repeat(np.arange(b - a), np.asarray(pc.fill_null(
                        pc.list_value_length(lists), 0)))
                    known = _member_keys(owners, np.asarray(lists.flatten()).astype(np.int64).view(np.uint64))
                    half = inner_windows(h, first, length // 2, window)[1]
                    left = np.isin(_member_keys(rows[starts], half), known)
                    starts, hashes, places = starts[left], hashes[left], places[left]
                if length == window:
                    yield last_level(ids, tags, rows, first, starts, hashes)
                else:
                    yield inner_level(ids[rows[starts]], hashes, places)

    def inner_level(docs, hashes, places) -> pa.RecordBatch:
        # Neighbouring windows name the same place; a document is reported once for each hash.
        order = np.lexsort((places, docs, hashes))
        docs, hashes, places = docs[order], hashes[order], places[order]
        lead = np.ones(len(order), bool)
        lead[1:] = (hashes[1:] != hashes[:-1]) | (docs[1:] != docs[:-1])
        again = np.zeros(len(order), bool)
        again[1:] = ~lead[1:] & (places[1:] != places[:-1])
        repeated = np.bincount(np.cumsum(lead) - 1, again, int(lead.sum())) > 0 if len(order) else again
        return _found(hashes[lead].view(np.int64), docs[lead], repeated=repeated)

    def last_level(ids, tags, rows, first, starts, hashes) -> pa.RecordBatch:
        place = (starts - first[rows[starts]]).astype(np.int64)
        owner, tag = ids[rows[starts]], tags[rows[starts]]
        order = np.lexsort((tag, place, owner, hashes))
        lead = np.ones(len(order), bool)
        lead[1:] = hashes[order][1:] != hashes[order][:-1]
        # Repeated rows hold a window at the same place, which makes neither the later one.
        earliest = order[lead][np.cumsum(lead) - 1] if len(order) else order
        same = (owner[order] == owner[earliest]) & (place[order] == place[earliest]) & (tag[order] == tag[earliest])
        later = order[~same]
        later = later[np.lexsort((place[later], rows[starts[later]]))]
        row, at = np.unique(rows[starts[later]], return_index=True)
        lists = np.split(place[later].astype(np.int32), at[1:]) if len(row) else []
        lead = order[lead]
        return _found(hashes[lead].view(np.int64), owner[lead], tag[lead], place[lead], ids[row], tags[row], lists)

    return find


def _found(hashes, docs, tags=None, place=None, late_docs=(), late_tags=(), late_starts=(), repeated=None) -> pa.RecordBatch:
    n, m = len(hashes), len(late_docs)
    none = np.zeros(n, np.int32)
    # Rows of known repeats get scattered hashes: they need no company.
    scattered = mix(np.asarray(late_docs, np.int64).view(np.uint64) + np.uint64(m)).view(np.int64)
    return pa.RecordBatch.from_pydict({
        "hash": pa.array(np.concatenate([hashes, scattered]), pa.int64()),
        "doc_id": pa.array(np.concatenate([docs, np.asarray(late_docs, np.int64)]), pa.int64()),
        "tag": pa.array(np.concatenate([none if tags is None else tags, np.asarray(late_tags, np.int32)]), pa.int32()),
        "start": pa.array(np.concatenate([none if place is None else place, np.full(m, -1)]).astype(np.int32)),
        "repeated": pa.array(np.concatenate([none.astype(bool) if repeated is None else repeated, np.ones(m, bool)])),
        "starts": pa.array([None] * n + list(late_starts), pa.list_(pa.int32()))})


def dealt(found: DataFrame, sample: DataFrame) -> DataFrame:
    """``found`` with ``common``, whether many documents of the sample hold the window, and ``part``.

    Rows of one hash and part meet in one task; common windows have many parts.
    """
    often = sample.where("not repeated or start >= 0").groupBy("hash").agg(F.count_distinct("doc_id").alias("docs")).where(
        F.col("docs") >= COMMON_IN)
    # Beyond the limit windows are merely compared by one task each.
    listed = often.orderBy(F.desc("docs"), "hash").limit(MOST_COMMON).select("hash", F.lit(True).alias("listed"))
    common = F.coalesce("listed", F.lit(False))
    return found.join(F.broadcast(listed), "hash", "left").withColumn("common", common).withColumn(
        "part", F.when(common, F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(PARTS))).otherwise(0)).drop("listed")


def repeated_starts(docs: DataFrame, window: int = WINDOW, first_length: int = FIRST_LENGTH) -> DataFrame:
    """``(doc_id, tag, starts)``: where windows of ``window`` words start that also start earlier.

    Earlier means in a document with a smaller doc_id or further up in the same
    one.  ``tag`` is the hash of the text.  Rows with the same id and text are one
    document, so neither repeats the other; different texts under one id are
    ordered by start, then by tag.  Documents without such a window, null texts
    and rows without an id have no row.  ``window`` is ``first_length`` times a
    power of two.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "repeats")
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", "text", F.hash("text").alias("tag"))
    drawn = F.xxhash64(F.lit("sample"), "doc_id") <= hash_limit(SAMPLED_DOCS, texts.count())
    current, length = texts, first_length

    def level() -> DataFrame:
        find = find_windows(length, window, length > first_length)
        return dealt(current.mapInArrow(find, FOUND), current.where(drawn).mapInArrow(find, FOUND))

    while length < window:
        order = Window.partitionBy("hash", "part").orderBy("doc_id")
        alike = F.lag("doc_id").over(order).isNotNull() | F.lead("doc_id").over(order).isNotNull()
        found = level().select("hash", "part", "doc_id", "repeated", "common").withColumn("alike", alike)
        (found.where("alike or repeated or common").groupBy("doc_id").agg(F.collect_set("hash").alias("survivors"))
         .write.parquet(f"{folder}/{length}"))
        current = texts.join(spark.read.parquet(f"{folder}/{length}"), "doc_id")
        length *= 2

    # The earliest place has rank 1 in its part; those of a common window's parts are then ranked together.
    place = ("doc_id", "start", "tag")
    ranked = level().withColumn("rank", F.rank().over(Window.partitionBy("hash", "part").orderBy(*place)))
    (ranked.where("rank > 1 or repeated or common").withColumn("late", F.expr("rank > 1 or repeated"))
     .select("hash", *place, "starts", "late").write.parquet(f"{folder}/places"))
    places = spark.read.parquet(f"{folder}/places")
    leads = places.where("not late").withColumn("rank", F.rank().over(Window.partitionBy("hash").orderBy(*place)))
    late = places.where("late").unionByName(leads.where("rank > 1").drop("rank"))
    (late.groupBy("doc_id", "tag").agg(F.flatten(F.collect_list(F.coalesce("starts", F.array("start")))).alias("starts"))
     .write.parquet(f"{folder}/{window}"))
    return spark.read.parquet(f"{folder}/{window}")


def remove_repeats(docs: DataFrame, window: int = WINDOW, carry: tuple[str, ...] = ()) -> DataFrame:
    """Each document without the words of windows that start earlier in the corpus.

    Columns: doc_id, those named in ``carry``, n_words, n_removed, kept_text.
    Every window is judged on the input.  White space between words that stay
    together is kept; a gap left by removed words becomes one blank.  Null
    texts have no words and become empty.  Repeated rows (same id and text) lose
    the same words, and none to each other; rows without an id stay whole.
    """
    base = docs.select("doc_id", *carry, "text", F.hash("text").alias("tag"))
    marked = base.join(repeated_starts(docs, window), ["doc_id", "tag"], "left")
    kept = ("doc_id", *carry)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch.column("text")):
                part = batch.slice(a, b - a)
                texts, lists = part.column("text").to_pylist(), part.column("starts")
                data, begins, ends, first = word_spans(part.column("text"))
                rows = np.repeat(np.arange(b - a), np.asarray(pc.fill_null(pc.list_value_length(lists), 0)))
                at = np.asarray(lists.flatten()).astype(np.int64) + first[rows]
                change = np.bincount(at, minlength=len(begins) + window + 1) - np.bincount(
                    at + window, minlength=len(begins) + window + 1)
                gone = np.cumsum(change)[:len(begins)] > 0
                removed = np.add.reduceat(np.append(gone, False).astype(np.int64), first[:-1]) * (np.diff(first) > 0)
                for i in np.flatnonzero(removed):
                    stay = ~gone[first[i]:first[i + 1]]
                    edge = np.flatnonzero(np.diff(np.concatenate(([False], stay, [False]))))
                    runs = zip(begins[first[i] + edge[0::2]], ends[first[i] + edge[1::2] - 1])
                    texts[i] = b" ".join(data[x:y].tobytes() for x, y in runs).decode()
                yield pa.RecordBatch.from_arrays(
                    [*[part.column(c) for c in kept], pa.array(np.diff(first), pa.int64()),
                     pa.array(removed, pa.int64()), pa.array([t or "" for t in texts], pa.string())],
                    [*kept, "n_words", "n_removed", "kept_text"])

    schema = StructType([base.schema[c] for c in kept]).add("n_words", "long").add("n_removed", "long").add(
        "kept_text", "string")
    return marked.mapInArrow(clean, schema)


def without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Remove repeated passages of 20 words and more from all documents."""
    words = F.concat_ws(" ", word_array(F.col("kept_text")))
    return remove_repeats(read_table(spark, tables, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
