"""Fingerprints against plain shingle sets."""

from pyspark.sql import functions as F

from quarry.llm import fingerprints as fp
from tests.llm.samples import documents, texts


def shingles(text):
    text = text or ""
    return {text[i:i + fp.SHINGLE] for i in range(max(1, len(text) - fp.SHINGLE + 1))} if text else set()


def test_fingerprints_of_all_kinds_of_texts(spark):
    rows = texts(n=40) + ["ab", "🎈 far from here 🎈" * 3]
    made = fp.with_fingerprints(documents(spark, rows), {"text": "print"})
    assert set(made.columns) == {"doc_id", "lang", "source", "n_chars", "hash", "size", "block", "print"}
    by_text = {}
    for r in made.collect():
        text = rows[r.doc_id]
        assert r.print == sorted(set(r.print))
        few, low = len(shingles(text)), [h for h in r.print if h < fp.LIMIT]
        assert len(r.print) >= min(few, fp.LEAST) and (len(r.print) == len(low) or len(r.print) <= fp.LEAST)
        assert by_text.setdefault(text or "", r.print) == r.print
    assert by_text[""] == [] and len(by_text["ab"]) == 1


def test_estimates_and_merging(spark):
    # Made-up texts: a long one, its first part, and one that shares nothing with them.
    long = " ".join(f"word{i * i % 9973}" for i in range(6_000))
    pairs = [(long, long[:12_000]), (long[:500], long), (long, long), ("", "abc"), (None, ""), (long[:900], long[600:1_500]),
             (long, "quite another text " + "!?" * 40)]
    df = spark.createDataFrame([(i, a, b, (a or "") + "\0" * 8 + (b or "")) for i, (a, b) in enumerate(pairs)],
                               "i int, a string, b string, both string")
    made = fp.with_fingerprints(df, {"a": "x", "b": "y"}).select(
        "i", fp.likeness(F.col("x"), F.col("y")).alias("like"), fp.likeness(F.col("y"), F.col("x")).alias("back"),
        fp.containment(F.col("x"), F.col("y")).alias("within"), fp.merged(F.col("x"), F.col("y")).alias("merged"))
    for r in made.collect():
        a, b = map(shingles, pairs[r.i])
        true = len(a & b) / len(a | b) if a | b else 1.0
        assert abs(r.like - true) < 0.15 and r.like == r.back
        assert r.within is None if not a else abs(r.within - len(a & b) / len(a)) < 0.15
        # Shingle hashes are sorted, so a union of all of them can be cut the same way.
        every = sorted({h for s in a | b for h in fp._shingles([s])[1].tolist()})
        low = [h for h in every if h < fp.LIMIT]
        assert r.merged == (low if len(low) >= fp.LEAST else every[:fp.LEAST])


def test_empty_table(spark):
    assert fp.with_fingerprints(documents(spark, []), {"text": "print"}).count() == 0
