"""Quality rules: repetition and length counts, and divergence from language references.

A document is compared with each language's reference histograms of character
classes and common words by Jensen-Shannon distance; a text far from every
reference is no running prose.  The common words of each language are learned
from the corpus itself.  Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.words import trimmed, word_array
from quarry.session import run_folder
from quarry.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Texts with fewer words than this have too few common words for a histogram.
MIN_HISTOGRAM_WORDS = 100
MAX_CLASS_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.75

POSITION_BITS = 28
POSITION_MASK = (1 << POSITION_BITS) - 1

# Common words learned for each language.
COMMON_WORDS = 10

HISTOGRAM = "array<struct<word: string, n: bigint>>"


def repeated_words(words: Column) -> Column:
    """Number of words inside three-word windows that occur twice or more in ``words``.

    Windows are compared by 64-bit hash.  Each window's position is packed into
    the low bits of its hash, so that one sort of numbers brings windows that may
    be equal together and still tells where they are.  Should different windows
    stand among equal ones there, those found are sorted again by whole hashes.
    """
    count = F.size(words)
    none = F.array().cast("array<bigint>")

    def joined(h: Column, other: Column) -> Column:
        return F.zip_with(h, other, lambda a, b: F.xxhash64(a, b))

    def hashes(h: Column) -> Column:
        three = joined(joined(h, F.slice(h, F.lit(2), count)), F.slice(h, F.lit(3), count))
        return F.slice(three, F.lit(1), count - 2)

    def positions(h: Column, ordered: Column) -> Column:
        def place(packed: Column) -> Column:
            return packed.bitwiseAND(POSITION_MASK).cast("int")

        def alike(a: Column, b: Column) -> Column:
            return F.when(F.shiftrightunsigned(a.bitwiseXOR(b), POSITION_BITS) == 0, F.array(place(a), place(b)))

        def same(a: Column, b: Column) -> Column:
            return F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"]))

        def beside(values: Column, test) -> Column:
            return F.filter(F.zip_with(values, F.slice(values, F.lit(2), count), test), lambda x: x.isNotNull())

        def starts(pairs: Column) -> Column:
            return F.sort_array(F.array_distinct(F.flatten(pairs)))

        def exact(pairs: Column) -> Column:
            whole = F.transform(starts(pairs), lambda at: F.struct(F.get(h, at).alias("hash"), at.alias("at")))
            return _with(F.sort_array(whole), lambda x: starts(beside(x, same)))

        def mixed(pairs: Column) -> Column:
            return F.exists(pairs, lambda x: F.get(h, F.get(x, F.lit(0))) != F.get(h, F.get(x, F.lit(1))))

        return _with(beside(ordered, alike), lambda pairs: F.when(mixed(pairs), exact(pairs)).otherwise(starts(pairs)))

    def covered(h: Column) -> Column:
        packed = F.transform(h, lambda x, i: x.bitwiseAND(~POSITION_MASK).bitwiseOR(i.cast("long")))
        starts = _with(F.sort_array(packed), lambda ordered: positions(h, ordered))
        return _with(starts, lambda s: F.aggregate(
            F.zip_with(s, F.slice(s, F.lit(2), count), lambda x, y: F.least(F.lit(3), F.coalesce(y - x, F.lit(3)))),
            F.lit(0).cast("long"), lambda total, n: total + n))

    windows = F.when(count >= 3, _with(F.transform(words, lambda w: F.xxhash64(w)), hashes)).otherwise(none)
    return _with(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long"))
                 .otherwise(covered(h)))


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` evaluated once per row."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_lines(text: Column) -> Column:
    """Number of lines that hold a word and equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: trimmed(line) != "")
    return _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def common_words(docs: DataFrame, most: int = COMMON_WORDS) -> list[str]:
    """The ``most`` most frequent lower-case words of each language, together in order.

    All texts with a language are counted; ties go to the first word in code point order.
    """
    words = docs.where("lang is not null").select("lang", F.explode(word_array(F.lower("text"))).alias("word"))
    counts = words.where(F.col("word").rlike(r"^\p{L}")).groupBy("lang", "word").count()
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    top = counts.withColumn("place", place).where(F.col("place") <= most)
    return sorted({r["word"] for r in top.select("word").collect()})


def word_histogram(words: Column, listed: list[str]) -> Column:
    """``(word, n)`` for each of the listed lower-case words in ``words``, capitalised ones included."""
    if not listed:
        return F.array().cast(HISTOGRAM)
    found = F.filter(words, lambda w: w.isin([*listed, *[w.capitalize() for w in listed]]))
    lowered = F.transform(found, lambda w: F.lower(w))

    def counted(own: Column) -> Column:
        line = F.concat(F.lit(" "), F.concat_ws("  ", own), F.lit(" "))

        def occurrences(word: Column, text: Column) -> Column:
            gone = F.length(text) - F.length(F.replace(text, F.concat(F.lit(" "), word, F.lit(" ")), F.lit("")))
            return (gone / (F.length(word) + 2)).cast("long")

        return _with(line, lambda text: F.transform(
            F.array_distinct(own), lambda word: F.struct(word.alias("word"), occurrences(word, text).alias("n"))))

    return _with(lowered, counted)


def measured(docs: DataFrame, listed: list[str]) -> DataFrame:
    """Counts and histograms of every whole text.

    Columns: doc_id, lang, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, classes (lower-case and other letters, upper-case letters,
    digits, white space, the rest) and common (counts of the listed words found).
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    base = docs.select("doc_id", "lang", text.alias("text"), word_array(F.col("text")).alias("words"))
    # What is left of the text without everything else; long runs go at once.
    others = {"n_symbols": "[^#*$%&|<>]+", "upper": r"[^\p{Lu}]+", "digits": r"[^\p{N}]+", "marks": r"[\p{L}\p{N}\s]+"}
    counted = base.select(
        "doc_id", "lang", F.size("words").cast("long").alias("n_words"),
        F.length(F.concat_ws("", "words")).cast("long").alias("word_chars"),
        F.length("text").cast("long").alias("chars"),
        repeated_lines(F.col("text")).alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        word_histogram(F.col("words"), listed).alias("common"),
        *[F.length(F.regexp_replace("text", p, "")).cast("long").alias(n) for n, p in others.items()])
    return counted.select(
        "doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.expr("array(greatest(word_chars - upper - digits - marks, 0), upper, digits, chars - word_chars, marks)")
        .alias("classes"), "common")


def class_references(measures: DataFrame) -> dict[str, list[int]]:
    """Each language's summed character classes over all its documents (one small row per language)."""
    sums = F.array(*[F.sum(F.get("classes", F.lit(i))) for i in range(5)]).alias("classes")
    rows = measures.where("lang is not null").groupBy("lang").agg(sums).orderBy("lang").collect()
    return {r["lang"]: r["classes"] for r in rows if sum(r["classes"])}


def word_references(measures: DataFrame) -> dict[str, dict[str, float]]:
    """Each language's shares of the common words over all its documents (a small row per language and word)."""
    each = measures.where("lang is not null").select("lang", F.inline("common"))
    out: dict[str, dict[str, float]] = {}
    for r in each.groupBy("lang", "word").agg(F.sum("n").alias("n")).orderBy("lang", "word").collect():
        out.setdefault(r["lang"], {})[r["word"]] = r["n"]
    return {lang: {w: n / sum(counts.values()) for w, n in counts.items()} for lang, counts in out.items()}


def distance(counts: Column, reference: list[int]) -> Column:
    """Jensen-Shannon distance (0 to 1) of a histogram column from a reference histogram."""
    whole = float(sum(reference))
    q = F.array(*[F.lit(x / whole) for x in reference])

    def term(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    shares = F.transform(F.array(_sum(counts)), lambda total: F.zip_with(
        counts, q, lambda n, y: term(n / total, y) + term(y, n / total)))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(F.get(shares, F.lit(0)), F.lit(0.0), lambda a, b: a + b) / 2))


def word_distance(common: Column, reference: dict[str, float]) -> Column:
    """Jensen-Shannon distance (0 to 1) of the words found from a language's shares.

    Words that were not found add their share each, so only those found are
    looked at: the sum starts at 1 and their own shares are taken back.
    """
    shares = F.create_map(*[F.lit(x) for pair in reference.items() for x in pair])

    def term(p: Column, q: Column) -> Column:
        own = p * F.log2(2 * p / (p + q))
        return own + F.when(q > 0, q * F.log2(2 * q / (p + q)) - q).otherwise(0.0)

    def summed(total: Column) -> Column:
        return F.aggregate(common, F.lit(1.0), lambda a, x: a + term(
            x["n"] / total, F.coalesce(F.element_at(shares, x["word"]), F.lit(0.0))))

    return F.sqrt(F.greatest(F.lit(0.0), _with(_sum(F.transform(common, lambda x: x["n"])), summed) / 2))


def _sum(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0).cast("long"), lambda a, b: a + b)


def judge(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """One row per document with its counts, distances and verdict.

    ``base_failed``: fewer than 50 words, or more than half of the words lie in
    repeated three-word windows.  ``kept``: not failed, and near the character
    classes and common words of some language.  A histogram is judged only for
    texts of 100 words or more (the minimum-length guard); a text of that
    length without any common word has the word distance 1.  Null and empty
    texts have zero counts and fail.  Without any labelled language there is no
    reference and only the base rules decide.  Repeated rows are judged each.

    The measures are written once to ``folder`` (by default a new one under the
    shared work folder), since the references need all of them first.
    """
    spark = docs.sparkSession
    path = folder or run_folder(spark, "quality")
    measured(docs, common_words(docs)).write.parquet(path)
    measures = spark.read.parquet(path)

    def nearest(distances: list[Column], seen: Column) -> Column:
        if not distances:
            return F.lit(None).cast("double")
        least = F.least(*distances) if len(distances) > 1 else distances[0]
        return F.when(F.col("n_words") >= MIN_HISTOGRAM_WORDS, F.when(seen, least).otherwise(1.0))

    classes = nearest([distance(F.col("classes"), r) for r in class_references(measures).values()],
                      _sum(F.col("classes")) > 0)
    common = nearest([word_distance(F.col("common"), r) for r in word_references(measures).values()],
                     F.size("common") > 0)

    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    out = measures.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          failed.alias("base_failed"), classes.alias("class_distance"),
                          common.alias("word_distance"))
    near = (F.coalesce("class_distance", F.lit(0.0)) <= MAX_CLASS_DISTANCE) & (
        F.coalesce("word_distance", F.lit(0.0)) <= MAX_WORD_DISTANCE)
    return out.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                      (~F.col("base_failed") & near).alias("kept"), "class_distance", "word_distance")


def quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Judge every document of the corpus."""
    return judge(read_table(spark, tables, "documents"))
