"""Vector compression: each part of a vector becomes the number of the nearest codebook entry.

Vectors are taken as integers and cut into equal parts.  Every part position has
a codebook, trained in rounds: parts go to their nearest entry, and entries move
to the mean of their parts.  All distances are exact (see
:mod:`quarry.llm.exact`), so codes do not depend on how rows are spread or summed.
Tasks send back sums per entry only, and codebooks are of fixed size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.exact import integer_matrix, products, usable
from quarry.session import run_folder
from quarry.sources.tables import read_table

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
# A label's rows are joined with its total in this many groups, so that a frequent one is spread.
LABEL_GROUPS = 32


def nearest_entries(vectors: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(codes, errors)`` of integer vectors, one column per part.

    ``codebooks[p]`` holds the entries of part ``p``.  Ties go to the first entry.
    """
    parts, _, length = codebooks.shape
    codes = np.zeros((len(vectors), parts), np.int64)
    errors = np.zeros((len(vectors), parts), np.int64)
    for p, entries in enumerate(codebooks):
        own = vectors[:, p * length:(p + 1) * length]
        distance = (entries * entries).sum(axis=1) - 2 * products(own, entries)
        codes[:, p] = distance.argmin(axis=1)
        errors[:, p] = distance[np.arange(len(own)), codes[:, p]] + (own * own).sum(axis=1)
    return codes, errors


def first_codebooks(rows: DataFrame, length: int, parts: int, entries: int, scale: int) -> np.ndarray:
    """The parts of the vectors with the smallest ids, one per id (the smallest vector of a repeated id)."""
    ids = rows.where("vec_id is not null").select("vec_id").distinct().orderBy("vec_id").limit(entries)
    chosen = rows.join(F.broadcast(ids), "vec_id").groupBy("vec_id").agg(F.min("embedding").alias("v"))
    first = [r["v"] for r in chosen.orderBy("vec_id").collect()]
    vectors = integer_matrix(pa.array(first, pa.list_(pa.float64())), scale, length * parts)
    return vectors.reshape(len(first), parts, length).transpose(1, 0, 2)


def moved_codebooks(rows: DataFrame, codebooks: np.ndarray, scale: int) -> np.ndarray:
    """Each entry moved to the rounded-down mean of the parts nearest to it; unused entries stay."""
    parts, entries, length = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(codebooks.shape, np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            vectors = integer_matrix(batch.column("embedding"), scale, parts * length)
            codes, _ = nearest_entries(vectors, codebooks)
            for p in range(parts):
                np.add.at(sums[p], codes[:, p], vectors[:, p * length:(p + 1) * length])
                counts[p] += np.bincount(codes[:, p], minlength=entries)
        p, e, k = np.nonzero(np.broadcast_to(counts[:, :, None] > 0, codebooks.shape))
        yield pa.RecordBatch.from_pydict({"part": p, "entry": e, "place": k, "total": sums[p, e, k], "n": counts[p, e]})

    added = rows.select("embedding").mapInArrow(add_up, "part bigint, entry bigint, place bigint, total bigint, n bigint")
    moved = codebooks.copy()
    # At most one row per component of the codebooks.
    for r in added.groupBy("part", "entry", "place").agg(
            F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).collect():
        moved[r["part"], r["entry"], r["place"]] = int(r["total"]) // r["n"]
    return moved


def encode(rows: DataFrame, codebooks: np.ndarray, scale: int) -> DataFrame:
    """vec_id, label, codes (array) and error (the squared distance to the entries) of each vector."""
    parts, _, length = codebooks.shape

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = nearest_entries(integer_matrix(batch.column("embedding"), scale, parts * length), codebooks)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(codes) + 1) * parts, pa.int32()),
                                             pa.array(codes.ravel().astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), lists,
                                              pa.array(errors.sum(axis=1))], ["vec_id", "label", "codes", "error"])

    label = rows.schema["label"].dataType.simpleString()
    return rows.select("vec_id", "label", "embedding").mapInArrow(
        nearest, f"vec_id bigint, label {label}, codes array<int>, error bigint")


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
             scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """``(rows, codebooks)``: each vector's codes and error, and the trained codebooks.

    ``vectors`` has vec_id, label and embedding; other columns play no part.
    Vectors that are null or hold null or non-finite components are left out.
    Repeated rows each count and are each returned.  Vectors shorter than the
    longest, and lengths that the parts do not divide, are filled up with zeros.
    Without any usable vector the result is empty.
    """
    rows = vectors.where(usable(F.col("embedding"))).select("vec_id", "label", "embedding")
    longest = rows.agg(F.max(F.size("embedding"))).first()[0]
    codebooks = np.zeros((parts, 1, 0), np.int64)
    if longest is not None:
        codebooks = first_codebooks(rows, -(-longest // parts), parts, entries, scale)
        for _ in range(rounds):
            codebooks = moved_codebooks(rows, codebooks, scale)
    return encode(rows, codebooks, scale), codebooks


def with_label_error(coded: DataFrame) -> DataFrame:
    """Add label_error, the error summed over all rows of the same label (nulls together)."""
    group = F.pmod(F.xxhash64("vec_id", "error"), F.lit(LABEL_GROUPS)).cast("int")
    totals = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")).withColumn(
        "of_group", F.explode(F.sequence(F.lit(0), F.lit(LABEL_GROUPS - 1))))
    same = F.col("label").eqNullSafe(F.col("of_label")) & (F.col("label_group") == F.col("of_group"))
    return coded.withColumn("label_group", group).join(totals, same).drop("of_label", "of_group", "label_group")


def vector_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding as 16 codebook numbers in hex, with its error, its label's error and the codebooks' digest."""
    coded, codebooks = compress(read_table(spark, tables, "embeddings"))
    folder = run_folder(spark, "codes")
    coded.write.parquet(folder)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    hexed = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    return with_label_error(spark.read.parquet(folder)).select(
        "vec_id", hexed.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
