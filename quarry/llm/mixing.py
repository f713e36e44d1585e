"""Mixing sources to target weights by a low-discrepancy schedule.

Slots of equal length are dealt to the sources by the golden ratio sequence:
the fractional part of ``k`` times the ratio, mapped through the cumulative
weights, names slot ``k``'s source, so any stretch of the schedule holds the
sources in nearly their target shares.  The r-th slot of a source takes the
r-th block of its documents in shuffled order, starting over at the end.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.words import n_words
from quarry.operators.rank import ordered_rank
from quarry.session import run_folder
from quarry.sources.tables import read_table

GOLDEN = (math.sqrt(5) - 1) / 2
BLOCK_WORDS = 512
MAX_REPEATS = 3
WEIGHTS = (1, 2, 3)
# Documents of a source are ordered in so many parts, slots and sources in runs of so many.
PARTS = 1024
RUN = 1 << 16


def _before(df: DataFrame, value: str) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the sources ahead of each, summed in runs of sources."""
    runs = df.withColumn("run", F.expr(f"src div {RUN}"))
    totals = runs.groupBy("run").agg(F.sum(value).alias("total"))
    offsets = totals.select("run", (F.sum("total").over(Window.partitionBy(F.lit(0)).orderBy("run"))
                                    - F.col("total")).alias("offset"))
    inside = F.sum(value).over(Window.partitionBy("run").orderBy("src")) - F.col(value)
    return runs.withColumn("inside", inside).join(offsets, "run").withColumn(
        "before", F.col("inside") + F.col("offset")).drop("run", "inside", "offset")


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MAX_REPEATS) -> DataFrame:
    """What each source of ``sizes(source, source_size)`` should give, in words.

    Sources in code point order, null last, have the weights in turn and share
    all words; a source gives at most ``most`` times its own words and the
    excess is shared again by weight.  Adds src (the source's place in the
    order), target, quota (the target in whole words) and before (the quotas of
    the sources ahead).  Sources stay a table, however many there are.
    """
    spark = sizes.sparkSession
    folder = run_folder(spark, "mixing-sources")
    order = F.struct(F.col("source").isNull(), "source")
    ranked = ordered_rank(sizes.withColumn("every", F.lit(0)).withColumn("order", order), "every", "order", "place")
    turn = F.array(*map(F.lit, weights))[F.pmod(F.col("place") - 1, F.lit(len(weights))).cast("int")]
    ranked.select("source", "source_size", (F.col("place") - 1).alias("src"), turn.cast("long").alias("weight"),
                  (F.col("source_size") * most).alias("full")).write.parquet(f"{folder}/ranked")
    ranked = spark.read.parquet(f"{folder}/ranked")
    # The share of one unit of weight grows as sources fill up, until no other source is full.
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    unit, last = 0.0, None
    while True:
        is_full = F.lit(unit) * F.col("weight") > F.col("full")
        n, given, weight = ranked.agg(F.count_if(is_full), F.sum(F.when(is_full, F.col("full")).otherwise(0)),
                                      F.sum(F.when(is_full, 0).otherwise(F.col("weight")))).first()
        if n == last or not weight:
            break
        unit, last = (total - given) / weight, n
    target = F.least(F.lit(unit) * F.col("weight"), F.col("full").cast("double"))
    goals = ranked.withColumn("target", target).withColumn("quota", F.least(F.rint("target").cast("long"), "full"))
    _before(goals.select("source", "source_size", "src", "target", "quota"), "quota").write.parquet(f"{folder}/targets")
    return spark.read.parquet(f"{folder}/targets")


def document_ranges(sized: DataFrame, seed: int) -> DataFrame:
    """Each document's place ``[lo, lo + size)`` among its source's words in shuffled order.

    Running sums go over small parts of a source and then over the parts'
    totals, so no source is ordered by one task.
    """
    order = F.xxhash64(F.lit(seed), "doc_id")
    parts = sized.withColumn("order", order).withColumn("part", F.pmod("order", F.lit(PARTS)))
    offsets = parts.groupBy("src", "part").agg(F.sum("size").alias("total")).select(
        "src", "part", (F.sum("total").over(Window.partitionBy("src").orderBy("part")) - F.col("total")).alias("offset"))
    inside = Window.partitionBy("src", "part").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    return (parts.withColumn("before", F.sum("size").over(inside) - F.col("size")).join(offsets, ["src", "part"])
            .select("doc_id", "src", "size", (F.col("offset") + F.col("before")).alias("lo")))


def schedule(sources: DataFrame, block: int) -> DataFrame:
    """Slots: position, src and rank among the source's slots, for the quotas of :func:`targets`.

    Points and sources meet in as many equal stretches of the unit interval as
    there are sources.  A source short of slots at the end of the sequence,
    which happens by a few at most, gets the rest in closing slots, so every
    quota is met exactly.
    """
    spark = sources.sparkSession
    needed = F.ceil(F.col("quota") / block)
    n, whole, stretches = (x or 0 for x in sources.agg(F.sum(needed), F.sum("quota"), F.count("*")).first())
    start, stop = F.col("before") / F.lit(max(1, whole)), (F.col("before") + F.col("quota")) / F.lit(max(1, whole))
    shares = sources.where("quota > 0").select("src", start.alias("start"), stop.alias("stop")).withColumn(
        "stretch", F.explode(F.sequence(F.floor(F.col("start") * stretches), F.floor(F.col("stop") * stretches))))
    point = (F.col("id") + 0.5) * GOLDEN
    points = spark.range(n).select("id", (point - F.floor(point)).alias("u")).withColumn(
        "stretch", F.floor(F.col("u") * stretches))
    dealt = points.join(shares, "stretch").where("start <= u and u < stop").select(
        "id", "src", F.expr(f"id div {RUN}").alias("run"))
    counts = dealt.groupBy("src", "run").count()
    offsets = counts.select("src", "run", (F.sum("count").over(Window.partitionBy("src").orderBy("run"))
                                           - F.col("count")).alias("offset"))
    row = F.row_number().over(Window.partitionBy("src", "run").orderBy("id")) - 1
    ranked = dealt.withColumn("row", row).join(offsets, ["src", "run"]).select(
        F.col("id").alias("position"), "src", (F.col("offset") + F.col("row")).alias("rank"))
    want = sources.select("src", needed.alias("needed"))
    got = counts.groupBy("src").agg(F.sum("count").alias("got"))
    closing = want.join(got, "src", "left").withColumn("got", F.coalesce("got", F.lit(0))).where("got < needed").select(
        F.lit(n).cast("long").alias("position"), "src", F.explode(F.expr("sequence(got, needed - 1)")).alias("rank"))
    return ranked.unionByName(closing)


def _by_block(df: DataFrame, block: int, outer: bool = False) -> DataFrame:
    """Ranges ``[lo, hi)`` cut at multiples of ``block``; with ``outer`` empty ranges stay, without a block."""
    first, last = F.expr(f"lo div {block}"), F.expr(f"(hi - 1) div {block}")
    blocks = F.when(F.col("hi") > F.col("lo"), F.sequence(first, last))
    return df.withColumn("block", (F.explode_outer if outer else F.explode)(blocks))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MAX_REPEATS, block: int = BLOCK_WORDS,
        seed: int = 11) -> DataFrame:
    """What the mix takes of each document: one row per document and pass over its source.

    Columns: doc_id, size, source_size, target, pass (null where nothing is
    taken), first_word and end_word of the words taken in that pass, and position,
    the first slot that takes them: the order of the mix.  Only the document at
    which a source's quota ends is taken in part.  Null and empty
    texts have size 0 and are never taken; rows with the same doc_id are told
    apart only by their words.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "mixing-sizes")
    docs.select("doc_id", "source", n_words(F.col("text")).alias("size")).write.parquet(folder)
    counted = spark.read.parquet(folder)
    sources = targets(counted.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    names = sources.select(F.col("source").alias("name"), "src")
    sized = counted.join(names, F.col("source").eqNullSafe(F.col("name"))).select("doc_id", "src", "size")
    places = _by_block(document_ranges(sized, seed).withColumn("hi", F.col("lo") + F.col("size")), block, outer=True)
    # A slot's words, cut where the source starts over.
    words = schedule(sources, block).join(sources, "src").select(
        "src", "source_size", "position", (F.col("rank") * block).alias("begin"),
        F.least((F.col("rank") + 1) * block, F.col("quota")).alias("end")).where("begin < end")
    passes = words.withColumn("pass", F.explode(F.expr("sequence(begin div source_size, (end - 1) div source_size)")))
    taken = _by_block(passes.select(
        "src", "pass", "position", F.greatest(F.col("begin") - F.col("pass") * F.col("source_size"), F.lit(0)).alias("lo"),
        F.least(F.col("end") - F.col("pass") * F.col("source_size"), F.col("source_size")).alias("hi")), block)
    edge = taken.select(F.col("src").alias("s"), F.col("block").alias("b"), "pass", "position",
                        F.col("lo").alias("from"), F.col("hi").alias("to"))
    inside = (F.col("src") == F.col("s")) & (F.col("block") == F.col("b")) & (
        F.greatest("lo", "from", F.col("block") * block) < F.least("hi", "to", (F.col("block") + 1) * block))
    spans = places.join(edge, inside, "left").groupBy("doc_id", "src", "size", "lo", "pass").agg(
        F.min(F.greatest("lo", "from") - F.col("lo")).alias("first_word"),
        F.max(F.least("hi", "to") - F.col("lo")).alias("end_word"), F.min("position").alias("position"))
    return spans.join(sources.select("src", "source_size", "target"), "src").select(
        "doc_id", "size", "source_size", "target", "lo", "pass", "first_word", "end_word", "position")


def taken_words(spans: DataFrame) -> DataFrame:
    """doc_id, size, source_size, target and taken (all passes together) from :func:`mix`."""
    took = F.when(F.col("pass").isNotNull(), F.col("end_word") - F.col("first_word")).otherwise(0)
    return spans.groupBy("doc_id", "size", "source_size", "target", "lo").agg(F.sum(took).alias("taken")).drop("lo")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Mix all documents with source weights 1, 2, 3 in turn."""
    return taken_words(mix(read_table(spark, tables, "documents")))
