"""Hard negatives: for each anchor and close match, the unlike vectors nearly as close as the match.

Anchors meet all vectors in cells of bounded size.  A cell returns only the best
few of each anchor, so what is shuffled stays far below the number of pairs.
These pairs are then sorted by anchor, descending score and id, and read as a
stream: a match opens a window, and the negatives after it fall in the open
windows until each is full or out of reach.  Nothing of an anchor is held but
its open windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.exact import integer_matrix, products, usable
from quarry.session import run_folder

POSITIVES = 5
NEGATIVES = 5
# A negative scores at least this share (in percent) of its positive.
LEAST_PERCENT = 80
SCALE = 256
CELL_VECTORS = 4_096
CELL_ANCHORS = 4_096
ANCHORS_AT_ONCE = 256


def best_first(scores: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` greatest scores in descending order, ties by place."""
    places = np.arange(len(scores))
    if len(scores) > most:
        places = np.flatnonzero(scores >= np.partition(scores, -most)[-most])
    return places[np.argsort(-scores[places], kind="stable")][:most]


def least_score(positive: int, percent: int) -> int:
    """The smallest score that is ``percent`` of a positive's or more."""
    return -(-percent * positive // 100)


def in_windows(scores: np.ndarray, positives: list[int], most: int, percent: int) -> np.ndarray:
    """Places of the first ``most`` scores in the window below each positive score, united."""
    found = [np.zeros(0, np.int64)]
    for positive in set(positives):
        inside = np.flatnonzero((scores <= positive) & (scores >= least_score(positive, percent)))
        found.append(inside[best_first(scores[inside], most)])
    return np.unique(np.concatenate(found))


def _pairs(rows: pa.Table, anchors: pa.Table, scale: int, chosen: Callable) -> pa.Table:
    """Scored pairs of one cell: each anchor with the rows at the places ``chosen(place, scores, ids, labels)``."""
    rows = rows.sort_by("vec_id")
    ids, labels, names = np.asarray(rows["vec_id"]), np.asarray(rows["label"]), np.asarray(anchors["vec_id"])
    left, right = integer_matrix(anchors["embedding"], scale), integer_matrix(rows["embedding"], scale)
    # The longer vectors' last components meet zeros.
    shared = min(left.shape[1], right.shape[1])
    left, right = left[:, :shared], right[:, :shared]
    out = [(names[:0], names[:0], names[:0])]
    for start in range(0, len(names), ANCHORS_AT_ONCE):
        for i, scores in enumerate(products(left[start:start + ANCHORS_AT_ONCE], right), start):
            places = chosen(i, scores, ids, labels)
            out.append((np.full(len(places), names[i]), scores[places], ids[places]))
    anchor, score, other = (np.concatenate(column) for column in zip(*out))
    return pa.table({"anchor_id": anchor, "score": score, "vec_id": other})


def in_shared_cells(rows: DataFrame, anchors: DataFrame, find: Callable) -> DataFrame:
    """``find(rows, anchors)`` applied to cells in which every anchor meets every row exactly once."""
    slices = -(-rows.count() // CELL_VECTORS) or 1
    blocks = -(-anchors.count() // CELL_ANCHORS) or 1
    slice_of = F.pmod(F.xxhash64("vec_id"), F.lit(slices)).cast("int")
    block_of = F.pmod(F.xxhash64(F.lit("anchor"), "vec_id"), F.lit(blocks)).cast("int")
    each_slice = F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))
    each_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    cells = [df.groupBy("slice", "block") for df in (rows.withColumn("slice", slice_of).withColumn("block", each_block),
                                                     anchors.withColumn("block", block_of).withColumn("slice", each_slice))]
    return cells[0].cogroup(cells[1]).applyInArrow(find, "anchor_id bigint, score bigint, vec_id bigint")


def nearest_alike(rows: DataFrame, anchors: DataFrame, most: int, scale: int) -> DataFrame:
    """The ``most`` best scored other rows of each anchor's label, ties by smaller id."""

    def best(cell: pa.Table, asked: pa.Table) -> pa.Table:
        own, names = np.asarray(asked["label"]), np.asarray(asked["vec_id"])

        def alike(i: int, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> np.ndarray:
            places = np.flatnonzero((labels == own[i]) & (ids != names[i]))
            return places[best_first(scores[places], most)]
        return _pairs(cell, asked, scale, alike)

    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    return in_shared_cells(rows, anchors, best).withColumn("place", F.row_number().over(order)).where(
        F.col("place") <= most).drop("place")


def unlike_in_windows(rows: DataFrame, anchors: DataFrame, most: int, percent: int, scale: int) -> DataFrame:
    """Rows of other labels that may be among the first ``most`` below a positive; ``anchors`` has their scores."""

    def near(cell: pa.Table, asked: pa.Table) -> pa.Table:
        own, positives = np.asarray(asked["label"]), asked["scores"].to_pylist()

        def unlike(i: int, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> np.ndarray:
            places = np.flatnonzero((labels != own[i]) & (scores <= max(positives[i])) &
                                    (scores >= min(least_score(p, percent) for p in positives[i])))
            return places[in_windows(scores[places], positives[i], most, percent)]
        return _pairs(cell, asked, scale, unlike)

    return in_shared_cells(rows, anchors, near)


def emit_negatives(batches: Iterator[pa.RecordBatch], most: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Negatives of each positive, from pairs sorted by anchor, descending score, positives first, then id."""
    anchor, windows = None, []
    for batch in batches:
        out = []
        for pair in batch.to_pylist():
            if pair["anchor_id"] != anchor:
                anchor, windows = pair["anchor_id"], []
            score = pair["score"]
            if not pair["negative"]:
                windows.append({"positive_id": pair["vec_id"], "positive_score": score, "rank": 0})
                continue
            windows = [w for w in windows if w["rank"] < most and least_score(w["positive_score"], percent) <= score]
            for w in windows:
                w["rank"] += 1
                out.append({"anchor_id": anchor, **w, "negative_id": pair["vec_id"], "negative_score": score})
        yield pa.RecordBatch.from_pylist(out, pa.schema([
            ("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("rank", pa.int32()), ("negative_id", pa.int64()),
            ("positive_score", pa.int64()), ("negative_score", pa.int64())]))


def hard_negatives(vectors: DataFrame, anchors: str, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   percent: int = LEAST_PERCENT, scale: int = SCALE) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``vectors`` has vec_id, label and embedding; ``anchors`` is a condition on
    vec_id that picks the anchors.  Scores are inner products of the vectors
    taken as integers (``floor(scale * x)``).  An anchor's positives are its
    ``positives`` best scored other rows of the same label.  Each gets the first
    ``negatives`` rows of other labels that score no more than it does and at
    least ``percent`` of it; a positive without any has no row.  Ties go to the
    smaller id.  Rows with a null id, label or vector and those with a null or
    non-finite component take no part.  Rows repeated under one id count once,
    with the smallest label, then the smallest vector.  Where vectors differ in
    length, missing components count as zero.  Other columns play no part.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "negatives")
    (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("embedding")))
     .groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")
     .write.parquet(f"{folder}/vectors"))
    rows = spark.read.parquet(f"{folder}/vectors")
    # Read apart from the rows, which they meet.
    asked = spark.read.parquet(f"{folder}/vectors").where(anchors)
    nearest_alike(rows, asked, positives, scale).write.parquet(f"{folder}/positives")
    alike = spark.read.parquet(f"{folder}/positives")
    scores = alike.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("score").alias("scores"))
    unlike = unlike_in_windows(rows, asked.join(scores, "vec_id"), negatives, percent, scale)
    pairs = alike.withColumn("negative", F.lit(False)).unionByName(unlike.withColumn("negative", F.lit(True)))
    in_order = pairs.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "negative", "vec_id")
    return in_order.mapInArrow(
        lambda batches: emit_negatives(batches, negatives, percent),
        "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint")
