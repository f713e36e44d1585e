"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import mix, text_slices
from quarry.sources.tables import read_table

BUCKETS = 1 << 15
ORDERS = (1, 2, 3)
# The model is fitted on about so many labelled documents, drawn by a hash of their id.
MAX_TRAINING_DOCS = 20_000
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """``weights[b, k]``: log probability of n-gram bucket b in language k; ``priors[k]``: log share of documents."""

    languages: list[str]
    weights: np.ndarray
    priors: np.ndarray


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter of all, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def hash_limit(most: int, n: int) -> int:
    """The 64-bit hash below which about ``most`` of ``n`` rows lie; above the least hash at any ``n``."""
    return min(2**63 - 1, 2**64 * most // max(1, n) - 2**63 + 1)


def bounded_sample(docs: DataFrame, most: int, key: str = "doc_id") -> DataFrame:
    """About ``most`` rows at most, drawn by a hash of the key; reruns draw the same."""
    n = docs.count()
    return docs if n <= most else docs.where(F.xxhash64(F.lit("sample"), key) < hash_limit(most, n))


def ngram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(buckets, rows, letters)``: every character n-gram's bucket and row, and each row's number of letters."""
    # One blank on each side of a text and between texts, so that word borders count.
    parts = [" " + t.lower() + " " for t in texts]
    chars = np.frombuffer("".join(parts).encode("utf-32-le", "replace"), dtype=np.uint32).astype(np.uint64)
    rows = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    points, inverse = np.unique(chars, return_inverse=True)
    alphabetic = np.array([chr(int(c)).isalpha() for c in points], bool)
    letter = alphabetic[inverse] if len(points) else np.zeros(0, bool)
    letters = np.bincount(rows[letter], minlength=len(parts))
    # Runs of other characters say nothing about the language.
    chars = np.where(letter, chars, np.uint64(32))
    buckets, owners = [], []
    for n in ORDERS:
        m = len(chars) - n + 1
        if m <= 0:
            continue
        h, useful = np.full(m, n, np.uint64), np.zeros(m, bool)
        for k in range(n):
            h = h * np.uint64(0x100000001B3) + chars[k:k + m]
            useful |= letter[k:k + m]
        useful &= rows[:m] == rows[n - 1:]
        buckets.append((mix(h[useful]) % np.uint64(BUCKETS)).astype(np.int64))
        owners.append(rows[:m][useful])
    empty = np.zeros(0, np.int64)
    return (np.concatenate(buckets) if buckets else empty), (np.concatenate(owners) if owners else empty), letters


def fit(docs: DataFrame, most: int = MAX_TRAINING_DOCS) -> LanguageModel:
    """Fit on documents with text and lang (rows with a null in either are left out).

    Without any usable row the model knows no language and every document is undetermined.
    """
    usable = docs.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    shares = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    # Every language has an equal part of the sample, so that rare ones are learned too.
    limits = {lang: hash_limit(-(-most // len(shares)), n) for lang, n in shares.items()}
    drawn = F.xxhash64(F.lit("sample"), "doc_id") <= F.create_map(*[F.lit(x) for pair in limits.items() for x in pair])[
        F.col("lang")] if limits else F.lit(False)
    labelled = usable.where(drawn)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, langs = batch.column("text"), batch.column("lang").to_pylist()
            for a, b in text_slices(texts):
                names = sorted(set(langs[a:b]))
                codes = np.array([names.index(x) for x in langs[a:b]])
                buckets, rows, _ = ngram_buckets(texts.slice(a, b - a).to_pylist())
                keys, n = np.unique(codes[rows] * BUCKETS + buckets, return_counts=True)
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([names[k] for k in keys // BUCKETS], pa.string()),
                    "bucket": pa.array(keys % BUCKETS, pa.int32()), "n": pa.array(n, pa.int64())})

    counted = (labelled.select("text", "lang").mapInArrow(count, "lang string, bucket int, n bigint")
               .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(set(counted["lang"]))
    counts = np.zeros((BUCKETS, len(languages)))
    for k, lang in enumerate(languages):
        own = counted[counted["lang"] == lang]
        counts[own["bucket"].to_numpy(), k] = own["n"].to_numpy()
    weights = np.log((counts + 0.5) / (counts + 0.5).sum(axis=0)) if languages else counts
    priors = np.log(np.array([shares[x] for x in languages], float) / max(1, sum(shares.values())))
    return LanguageModel(languages, weights.astype(np.float32), priors)


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (the language's posterior probability) of every whole text.

    A null text, or one without a letter, is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        names = np.array([*m.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            texts = batch.column("text")
            for a, b in text_slices(texts):
                buckets, rows, letters = ngram_buckets([t or "" for t in texts.slice(a, b - a).to_pylist()])
                total = np.stack([np.bincount(rows, m.weights[buckets, k], b - a) + m.priors[k]
                                  for k in range(len(m.languages))], axis=1) if m.languages else np.zeros((b - a, 0))
                best = np.full(b - a, len(m.languages))
                share = np.zeros(b - a)
                known = (letters > 0) & bool(m.languages)
                if known.any():
                    best[known] = total[known].argmax(axis=1)
                    share[known] = 1 / np.exp(total[known] - total[known].max(axis=1, keepdims=True)).sum(axis=1)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(a, b - a),
                    "lang_pred": pa.array(names[best], pa.string()), "score": pa.array(share, pa.float64())})

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id bigint, lang_pred string, score double")


def predicted_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the language of every document with a model fitted on three quarters of them."""
    docs = read_table(spark, tables, "documents")
    model = fit(docs.where(~held_out(F.col("doc_id"))))
    return predict(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
