"""N-gram Jaccard join: documents whose five-word shingle sets are at least 0.8 alike.

MinHash bands find candidates, and every candidate pair is verified on the
full shingle sets.  Documents with equal sets are one class throughout, so
copies are never compared with each other.  Groups of candidates are compared
whole where most of their members share bands; groups that hang together by
chains of weak candidates are compared band by band.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.links import in_cells, roots
from quarry.llm.words import distinct_in_rows, hashed_words, inside_rows, mix, text_slices, windows
from quarry.operators.components import components
from quarry.session import run_folder
from quarry.sources.tables import read_table

SHINGLE = 5
THRESHOLD = 0.8
ROWS = 8
TARGET_RECALL = 0.995
# A cell compares two blocks of about so many shingles at most (one document at least).
BLOCK_SHINGLES = 400_000
BLOCK_DOCS = 1_000
# A group is compared band by band if that leaves less than this share of its pairs: each band needs the sets again.
SHARE_BY_BANDS = 0.25

SIGNATURES = "doc_id bigint, content bigint, shingles binary, n bigint, bands array<bigint>"
PLACES = "array<struct<band:bigint,blocks:int>>"


def bands_for(threshold: float, rows: int = ROWS, recall: float = TARGET_RECALL) -> int:
    """Bands of ``rows`` values needed to find pairs at the threshold with the target recall."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - threshold**rows)))


def shingle_sets(texts: pa.Array, n: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """``(shingles, first)``: each row's distinct shingle hashes in order.

    A text of fewer than ``n`` words has one shingle, all of its words.
    """
    h, first = hashed_words(texts)
    count = np.diff(first)
    rows = np.repeat(np.arange(len(texts)), count)
    g = windows(h, n)
    ok = inside_rows(first, n)
    found, owners = [g[ok]], [rows[:len(g)][ok]]
    for k in range(1, n):
        short = np.flatnonzero(count == k)
        if len(short):
            whole = np.full(len(short), k, np.uint64)
            for j in range(k):
                whole = mix(whole * np.uint64(0x100000001B3) + h[first[short] + j])
            found.append(whole)
            owners.append(short)
    owners, shingles = distinct_in_rows(np.concatenate(owners), np.concatenate(found))
    return shingles, np.searchsorted(owners, np.arange(len(texts) + 1))


def band_hashes(shingles: np.ndarray, first: np.ndarray, bands: int, rows: int = ROWS) -> np.ndarray:
    """One hash per document and band of ``rows`` minima each; documents without shingles get 0."""
    values = np.random.default_rng(23).integers(1, 2**32, (2, bands * rows), dtype=np.uint32)
    full = np.diff(first) > 0
    out = np.zeros((len(first) - 1, bands), np.uint64)
    if not full.any():
        return out
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    for b in range(bands):
        h = np.full(int(full.sum()), b, np.uint64)
        for k in range(b * rows, (b + 1) * rows):
            least = np.minimum.reduceat((low ^ values[0, k]) * (values[1, k] | np.uint32(1)), first[:-1][full])
            h = mix(h * np.uint64(0x100000001B3) + least)
        out[full, b] = h
    return out


def signatures(docs: DataFrame, threshold: float) -> DataFrame:
    """Each document's hash of its text, digest of its shingle set (null without words), shingles and band hashes."""
    bands = bands_for(threshold)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch.column("text")):
                shingles, first = shingle_sets(batch.column("text").slice(a, b - a))
                digests = [hashlib.blake2b(shingles[i:j], digest_size=16).digest() if j > i else None
                           for i, j in zip(first[:-1], first[1:])]
                hashes = band_hashes(shingles, first, bands).view(np.int64)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(a, b - a), "content": batch.column("content").slice(a, b - a),
                    "shingles": pa.array(digests, pa.binary()),
                    "n": pa.array(np.diff(first), pa.int64()),
                    "bands": pa.ListArray.from_arrays(pa.array(np.arange(b - a + 1) * bands, pa.int32()),
                                                      pa.array(hashes.ravel(), pa.int64()))})

    return with_content(docs).mapInArrow(sign, SIGNATURES)


def with_content(docs: DataFrame) -> DataFrame:
    """doc_id, text and content, which tells apart different texts under one id."""
    return docs.select("doc_id", "text", F.xxhash64("text").alias("content"))


def blocks_of(n: Column, docs: Column) -> Column:
    """Blocks for ``docs`` documents with ``n`` shingles in all."""
    return F.greatest(F.ceil(n / BLOCK_SHINGLES), F.ceil(docs / BLOCK_DOCS)).cast("int")


def meeting_places(nodes: DataFrame, buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """Where each candidate document is compared: doc_id, content, copies, component, bands, places.

    A place is the whole component (band null) or one of the document's bands,
    with the number of blocks that its members are cut into.
    """
    members = nodes.join(groups, "doc_id")
    shared = buckets.join(groups.withColumnRenamed("doc_id", "lead"), "lead").groupBy("component").agg(
        F.sum(F.col("docs").cast("double") * F.col("docs")).alias("by_bands"))
    docs = F.count("*").cast("double")
    sizes = members.groupBy("component").agg(
        blocks_of(F.sum("n"), F.count("*")).alias("blocks"), (docs * docs).alias("pairs")).join(shared, "component").select(
        "component", "blocks", F.expr(f"blocks > 1 and by_bands < {SHARE_BY_BANDS} * pairs").alias("loose"))
    about = ["doc_id", "content", "copies", "component", "bands"]
    # Joining on a hash beside the component makes Spark deal both sides anew and split the rows of a large one.
    own = sizes.withColumnRenamed("component", "sized")
    sized = members.join(own, F.expr("component = sized and xxhash64(component) = xxhash64(sized)"))
    whole = sized.where("not loose").withColumn("bands", F.lit(None).cast("array<bigint>")).select(
        *about, F.array(F.struct(F.lit(None).cast("bigint").alias("band"), "blocks")).cast(PLACES).alias("places"))
    by_band = sized.where("loose").select(*about, F.explode("bands").alias("band")).join(
        buckets.select("band", blocks_of(F.col("n"), F.col("docs")).alias("blocks")), "band")
    return whole.unionByName(by_band.groupBy(about).agg(F.collect_list(F.struct("band", "blocks")).cast(PLACES)
                                                        .alias("places")))


def similar_pairs(sets: list[np.ndarray], threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs ``p < q`` of the sorted sets whose Jaccard similarity reaches the threshold."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    if n == 2:
        common = len(np.intersect1d(*sets, assume_unique=True))
        hit = common >= threshold * (sizes.sum() - common)
        return np.zeros(int(hit), int), np.ones(int(hit), int)
    values, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(n), sizes)
    shared = count > 1
    column = np.cumsum(shared) - 1
    keep = shared[place]
    owner, column = owner[keep], column[place[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((n, n), np.float32)
    # Shared shingles a few thousand at a time, as a 0/1 table of documents by shingles.
    for start in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        table = np.zeros((n, 4096), np.float32)
        table[owner[a:b], column[a:b] - start] = 1
        common += table @ table.T
    p, q = np.nonzero(np.triu(common >= threshold * (sizes[:, None] + sizes[None, :] - common), 1))
    return p, q


def join_similar(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: doc_id, class_id, n_links, copy_of.

    ``n_links`` counts the other documents at least ``threshold`` alike, copies
    included; ``class_id`` is the smallest doc_id that links lead to, and
    ``copy_of`` the smallest doc_id with the same shingle set.  Null and blank
    texts have no shingles and link with nothing.  Repeated rows count as
    copies.  Different texts under one doc_id are compared each by itself; the
    links found by any of them count for all.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "jaccard")
    signatures(docs, threshold).write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")
    first = F.min(F.struct("doc_id", "content"))
    (signed.where("shingles is not null").groupBy("shingles").agg(first.alias("first"), F.count("*").alias("copies"))
     .select("shingles", F.col("first.doc_id").alias("copy_of"), F.col("first.content").alias("content"), "copies")
     .write.parquet(f"{folder}/sets"))
    sets = spark.read.parquet(f"{folder}/sets")

    # Candidates: different sets with an equal band, tied to the smallest of the band.
    nodes = signed.join(sets.select(F.col("copy_of").alias("doc_id"), "content", "copies"),
                        ["doc_id", "content"]).dropDuplicates(["doc_id", "content"])
    keys = nodes.select("doc_id", "n", F.explode("bands").alias("band"))
    keys.groupBy("band").agg(F.min("doc_id").alias("lead"), F.count("*").alias("docs"), F.sum("n").alias("n")).where(
        "docs > 1").write.parquet(f"{folder}/buckets")
    buckets = spark.read.parquet(f"{folder}/buckets")
    ties = keys.select("doc_id", "band").join(buckets.select("band", "lead"), "band").where("doc_id <> lead").select(
        F.col("doc_id").alias("a"), F.col("lead").alias("b")).distinct()
    components(ties).withColumnRenamed("node", "doc_id").write.parquet(f"{folder}/groups")

    # Documents meet in cells, where they are compared on their full sets.
    places = meeting_places(nodes, buckets, spark.read.parquet(f"{folder}/groups"))
    texts = with_content(docs).join(places, ["doc_id", "content"])
    kept = ("doc_id", "copies", "component", "bands", "places")

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch.column("text")):
                part = batch.slice(a, b - a)
                shingles, first = shingle_sets(part.column("text"))
                yield pa.RecordBatch.from_pydict({
                    **{c: part.column(c) for c in kept},
                    "values": pa.array([shingles[i:j].tobytes() for i, j in zip(first[:-1], first[1:])], pa.binary())})

    full = texts.mapInArrow(sets_of, "doc_id bigint, copies bigint, component bigint, bands array<bigint>, "
                                     f"places {PLACES}, values binary")
    placed = full.select("*", F.inline("places")).drop("places")

    def compare(cell: pa.Table) -> pa.Table:
        # Repeated rows meet once.
        rows = {(i, v): k for k, (i, v) in enumerate(zip(cell["doc_id"].to_pylist(), cell["values"].to_pylist()))}
        cell = cell.take(pa.array([rows[r] for r in sorted(rows)], pa.int64()))
        ids, copies, block = (np.asarray(cell[c]) for c in ("doc_id", "copies", "block"))
        p, q = similar_pairs([np.frombuffer(v, np.uint64) for _, v in sorted(rows)], threshold)
        counts = ids[p] != ids[q]
        if cell["left"][0] != cell["right"][0]:
            counts &= block[p] != block[q]
        p, q = p[counts], q[counts]
        if cell["band"][0].is_valid:
            # A pair that shares several bands counts in the first of them.
            bands = np.array(cell["bands"].to_pylist())
            shared = (bands[p] == bands[q]).argmax(axis=1)
            counts = bands[p, shared] == cell["band"][0].as_py()
            p, q = p[counts], q[counts]
        n = np.bincount(p, copies[q], len(ids)) + np.bincount(q, copies[p], len(ids))
        root = roots(len(ids), p, q)
        hit = n > 0
        return pa.table({"doc_id": ids[hit], "root": ids[root[hit]], "links": n[hit].astype(np.int64)})

    (in_cells(placed, "doc_id", "blocks").groupBy("component", "band", "left", "right")
     .applyInArrow(compare, "doc_id bigint, root bigint, links bigint").write.parquet(f"{folder}/links"))
    found = spark.read.parquet(f"{folder}/links")
    classes = components(found.select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("doc_id").agg(F.sum("links").alias("links"))
    about = sets.join(links.withColumnRenamed("doc_id", "copy_of"), "copy_of", "left").join(
        classes.withColumnRenamed("node", "copy_of"), "copy_of", "left").select(
        "shingles", "copy_of", "copies", "links", "component")
    return signed.select("doc_id", "shingles").join(about, "shingles", "left").select(
        "doc_id", F.coalesce("component", "copy_of", "doc_id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        F.coalesce("copy_of", "doc_id").alias("copy_of"))


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Join all documents with each other at a similarity of 0.8."""
    return join_similar(read_table(spark, tables, "documents"))
