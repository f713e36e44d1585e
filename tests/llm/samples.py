"""Small made-up documents with nulls, empty texts, copies, near copies and shared passages."""

import random

from pyspark.sql import DataFrame, SparkSession

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, hash string, size string, block int"


def texts(seed: int = 1, n: int = 60) -> list[str | None]:
    rnd = random.Random(seed)
    vocabulary = [f"w{i}é" for i in range(400)]

    def prose(k):
        return " ".join(rnd.choice(vocabulary) for _ in range(k))

    passage, long = prose(60), prose(5_000)
    out: list[str | None] = [None, "", " \t\n", "one", "one", "one  two", "same " * 45, long]
    for i in range(n):
        kind = i % 6
        if kind == 0:
            out.append(prose(rnd.randint(1, 200)))
        elif kind == 1:
            out.append(out[-1])
        elif kind == 2:
            words = (out[-1] or "").split()
            words[len(words) // 2] = "changed"
            out.append("\n".join(words))
        elif kind == 3:
            out.append(prose(30) + "\n" + passage + "\t" + prose(rnd.randint(1, 40)))
        elif kind == 4:
            out.append(long[: rnd.randint(100, 3_000)] + " end")
        else:
            out.append(prose(12) + "\n" + prose(12))
    return out


def documents(spark: SparkSession, rows: list[str | None]) -> DataFrame:
    """Rows with the documents' columns and others whose names the operators use themselves."""
    return spark.createDataFrame(
        [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", len(t or ""), "x", "y", 1) for i, t in enumerate(rows)], DOCS)


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()
