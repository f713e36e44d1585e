"""Toxicity scores from a classifier that is steadied against identity terms.

Where a labelled text names a group, a twin text names another group instead,
and the fit penalises any change of score between the two.  A neutral mention
of a group that happens to be frequent in toxic training texts then counts for
little, while insults keep their weight.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.language import bounded_sample, held_out
from quarry.llm.words import distinct_in_rows, gap_table, hash_words, text_slices, word_spans
from quarry.session import run_folder
from quarry.sources.tables import read_table

# Terms of one line stand for groups of the same kind and replace each other.
IDENTITY_TERMS = [
    ["women", "men"], ["woman", "man"], ["girls", "boys"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"],
    ["black", "white", "asian", "latino"], ["gay", "straight", "lesbian", "bisexual"],
    ["immigrants", "natives", "refugees"], ["disabled", "elderly", "young"],
]
SWAPS = {term: group[(i + 1) % len(group)] for group in IDENTITY_TERMS for i, term in enumerate(group)}
_TERM = re.compile(r"\b(" + "|".join(sorted(SWAPS)) + r")\b")

# The classifier is fitted on about so many labelled documents and keeps so many features.
MAX_TRAINING_DOCS = 12_000
MAX_FEATURES = 4_096
# A feature counts if its share of toxic texts is so many standard deviations off.
MIN_DEVIATION = 5.0
THRESHOLD = 0.3
PREFIX_BYTES = (4, 5, 6)
_GAPS = gap_table(string.ascii_letters + string.digits)


@dataclass
class ToxicityModel:
    """Sorted feature hashes with their weights, and the score of a text without any."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(rows, features)``: hashes of each text's lower-case words and word beginnings, as often as they occur."""
    data, starts, ends, first = word_spans(pc.utf8_lower(texts), _GAPS)
    rows = np.repeat(np.arange(len(texts)), np.diff(first))
    found, owners = [hash_words(data, starts, ends)], [rows]
    for n in PREFIX_BYTES:
        longer = ends - starts > n
        found.append(hash_words(data, starts[longer], starts[longer] + n) ^ np.uint64(n))
        owners.append(rows[longer])
    return np.concatenate(owners), np.concatenate(found).view(np.int64)


def swap_identities(text: str) -> str:
    """The lower-case text with every identity term replaced by another of its kind."""
    return _TERM.sub(lambda m: SWAPS[m[1]], text.lower())


def _lists(rows: np.ndarray, features: np.ndarray, n: int) -> pa.Array:
    offsets = np.searchsorted(rows, np.arange(n + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(features, pa.int64()))


def training_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features of each labelled text and of its twin with swapped identity terms."""
    for batch in batches:
        for a, b in text_slices(batch.column("text")):
            texts = batch.column("text").slice(a, b - a)
            twins = pa.array([swap_identities(t) for t in texts.to_pylist()], pa.string())
            yield pa.RecordBatch.from_pydict({
                "toxic": batch.column("toxic").slice(a, b - a),
                "features": _lists(*distinct_in_rows(*text_features(texts)), b - a),
                "twin": _lists(*distinct_in_rows(*text_features(twins)), b - a)})


def fit_weights(rows: np.ndarray, columns: np.ndarray, labels: np.ndarray, pairs: tuple, n_features: int,
                l2: float = 1e-3, fairness: float = 1.0, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression by Adam on sparse rows.

    ``pairs`` is ``(rows, columns, values, count)`` of the differences between
    texts and their twins; the mean square of their score change, times
    ``fairness``, is added to the loss.
    """
    w, n = np.zeros(n_features + 1), len(labels)
    share = min(max(labels.mean(), 1e-3), 1 - 1e-3)
    w[-1] = np.log(share / (1 - share))
    m, v = np.zeros_like(w), np.zeros_like(w)
    pair_rows, pair_columns, pair_values, n_pairs = pairs
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-(np.bincount(rows, w[columns], n) + w[-1])))
        error = (p - labels) / n
        g = np.append(np.bincount(columns, error[rows], n_features), error.sum())
        g[:-1] += l2 * w[:-1] / 10
        if n_pairs:
            change = np.bincount(pair_rows, pair_values * w[pair_columns], n_pairs)
            g[:-1] += 2 * fairness / n_pairs * np.bincount(pair_columns, pair_values * change[pair_rows], n_features)
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def fit(labelled: DataFrame, most: int = MAX_TRAINING_DOCS, fairness: float = 1.0) -> ToxicityModel:
    """Fit on rows of doc_id, text, toxic (0 or 1); rows with a null text or label are left out.

    Without any usable row every text gets score 0.
    """
    spark = labelled.sparkSession
    sample = bounded_sample(labelled.where("text is not null and toxic is not null"), most)
    folder = run_folder(spark, "toxicity-training")
    (sample.select("text", F.col("toxic").cast("int").alias("toxic"))
     .mapInArrow(training_features, "toxic int, features array<bigint>, twin array<bigint>").write.parquet(folder))
    seen = spark.read.schema("toxic int, features array<bigint>, twin array<bigint>").parquet(folder)
    total = seen.agg(F.count("*").alias("n"), F.avg("toxic").alias("share")).first()
    if not total["n"]:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), float("-inf"))
    spread = max(total["share"] * (1 - total["share"]), 1e-6) ** 0.5
    telling = F.abs(F.col("share") - F.lit(total["share"])) * F.sqrt("n") / F.lit(spread)
    chosen = (seen.select("toxic", F.explode("features").alias("feature")).groupBy("feature")
              .agg(F.avg("toxic").alias("share"), F.count("*").alias("n"))
              .where(telling >= MIN_DEVIATION).orderBy(telling.desc(), "feature").limit(MAX_FEATURES).select("feature"))
    features = np.sort(np.array([r[0] for r in chosen.collect()], np.int64))

    def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {"toxic": batch.column("toxic")}
            for name in ("features", "twin"):
                lists = batch.column(name)
                rows = np.repeat(np.arange(len(lists)), np.asarray(pc.list_value_length(lists)))
                rows, places = lookup(features, rows, np.asarray(lists.flatten()))
                out[name] = _lists(rows, places, len(lists))
            yield pa.RecordBatch.from_pydict(out)

    rows = seen.mapInArrow(reduced, "toxic int, features array<bigint>, twin array<bigint>").toPandas()
    own, twin = [np.concatenate([*rows[c], np.zeros(0, np.int64)]).astype(np.int64) for c in ("features", "twin")]
    own_rows, twin_rows = [np.repeat(np.arange(len(rows)), [len(x) for x in rows[c]]) for c in ("features", "twin")]
    keys, place = np.unique(np.concatenate([own_rows, twin_rows]) * (len(features) + 1)
                            + np.concatenate([own, twin]), return_inverse=True)
    values = np.bincount(place, np.concatenate([np.ones(len(own)), -np.ones(len(twin))]), len(keys))
    keys, values = keys[values != 0], values[values != 0]
    changed, pair_rows = np.unique(keys // (len(features) + 1), return_inverse=True)
    weights, bias = fit_weights(own_rows, own, rows["toxic"].to_numpy(float),
                                (pair_rows, keys % (len(features) + 1), values, len(changed)), len(features),
                                fairness=fairness)
    return ToxicityModel(features, weights, bias)


def lookup(features: np.ndarray, rows: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of ``found`` those in the sorted ``features``: their rows and places."""
    if not len(features):
        return rows[:0], rows[:0]
    place = np.minimum(np.searchsorted(features, found), len(features) - 1)
    known = features[place] == found
    return rows[known], place[known]


def _scores(texts: pa.Array, m: ToxicityModel) -> np.ndarray:
    rows, places = distinct_in_rows(*lookup(m.features, *text_features(texts)))
    sums = np.bincount(rows, m.weights[places], len(texts)) + m.bias
    return np.where(sums > -700, 1 / (1 + np.exp(-np.maximum(sums, -700))), 0.0)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from 0.3 on) of every whole text; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch.column("text")):
                p = _scores(batch.column("text").slice(a, b - a), shared.value)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(a, b - a), "score": pa.array(p, pa.float64()),
                    "predicted": pa.array((p >= THRESHOLD).astype(np.int32))})

    return docs.select("doc_id", "text").mapInArrow(scored, "doc_id bigint, score double, predicted int")


def accepted(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents that are not predicted toxic, unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch.column(place)):
                part = batch.slice(a, b - a)
                yield part.filter(pa.array(_scores(part.column(place), shared.value) < THRESHOLD))

    return docs.mapInArrow(keep, docs.schema)


def fitted_on(spark: SparkSession, tables: str, docs: DataFrame) -> ToxicityModel:
    """A model fitted on the labelled three quarters of ``docs``."""
    labels = read_table(spark, tables, "labels").select("doc_id", "toxic").where(~held_out(F.col("doc_id")))
    return fit(docs.select("doc_id", "text").join(labels, "doc_id"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document with a model fitted on three quarters of the labelled ones."""
    docs = read_table(spark, tables, "documents")
    return score(docs, fitted_on(spark, tables, docs)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
