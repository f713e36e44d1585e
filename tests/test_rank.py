import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.functions.hashing import seeded_hash
from quarry.operators.rank import assign_identity, shuffled_rank


@pytest.mark.parametrize("bits,parts", [(1, 1), (4, 3), (12, 8)])
def test_bucketed_rank_equals_plain_row_number(spark, bits, parts):
    # A skewed grouping: group "a" holds most rows.
    df = spark.range(5000).select(F.when(F.col("id") % 10 < 7, "a").when(F.col("id") % 10 < 9, "b")
                                  .otherwise("c").alias("g"), F.col("id").alias("k")).repartition(parts)
    got = shuffled_rank(df, "g", "k", 7, "s", bucket_bits=bits, max_groups=3)
    h = seeded_hash(7, "s", F.col("k"))
    plain = df.withColumn("_h", h).withColumn("_b", F.shiftrightunsigned("_h", 64 - bits)).withColumn(
        "want", F.row_number().over(Window.partitionBy("g").orderBy("_b", "_h", "k")))
    joined = got.join(plain.select("k", "want"), "k")
    assert joined.where(F.col("rank_no") != F.col("want")).count() == 0
    assert joined.count() == 5000


def test_rank_does_not_depend_on_bucket_width(spark):
    df = spark.range(3000).select((F.col("id") % 2).alias("g"), F.col("id").alias("k"))
    a = {r.k: r.rank_no for r in shuffled_rank(df, "g", "k", 1, "x", bucket_bits=3).collect()}
    b = {r.k: r.rank_no for r in shuffled_rank(df.repartition(7), "g", "k", 1, "x", bucket_bits=3).collect()}
    assert a == b


def test_assign_identity(spark):
    df = spark.createDataFrame([("x",), ("y",), ("x",), (None,)], "v string")
    ids = sorted(r.id for r in assign_identity(df, start=10).collect())
    assert ids == [10, 11, 12, 13]


@pytest.mark.parametrize("parts", [1, 5, 16])
def test_ordered_rank_equals_row_number(spark, parts):
    from quarry.operators.rank import ordered_rank
    df = spark.range(4000).select(F.when(F.col("id") % 7 < 5, "a").otherwise("b").alias("g"),
                                  ((F.col("id") * 7919) % 100003).alias("k")).repartition(3)
    got = ordered_rank(df, "g", "k", partitions=parts)
    want = df.withColumn("want", F.row_number().over(Window.partitionBy("g").orderBy("k")))
    joined = got.join(want, ["g", "k"])
    assert joined.count() == 4000 and joined.where(F.col("rank_no") != F.col("want")).count() == 0


def test_ordered_rank_without_exchange_reuse(spark):
    from quarry.operators.rank import ordered_rank
    df = spark.range(50_000).select(F.lit("a").alias("g"), F.xxhash64("id").alias("k"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ranks = ordered_rank(df, "g", "k", partitions=7).select("k", "rank_no").collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert [r.rank_no for r in sorted(ranks)] == list(range(1, 50_001))
