"""Writes after a stopped run, single rounding, identifier rules at their edges, and values many rows share."""

import os

import pytest
from pyspark.sql import functions as F

from quarry.functions.ratios import pct, round_div
from quarry.functions.tin import valid_ein_prefix
from quarry.operators.reduce import with_repeats
from quarry.plans import entities
from quarry.sources.files import write_version


def test_finished_tasks_of_a_stopped_run_are_not_published(spark, tmp_path):
    # A made-up leftover: a task of an earlier run that committed, in a job that did not.
    spark.range(100, 103).coalesce(1).write.parquet(str(tmp_path / "old"))
    part = next(f for f in os.listdir(tmp_path / "old") if f.startswith("part-"))
    left = tmp_path / "new" / "_temporary" / "0" / "task_202601010000001234567890123456789_0000_m_000000"
    left.mkdir(parents=True)
    (left / part).write_bytes((tmp_path / "old" / part).read_bytes())
    write_version(spark.range(5), str(tmp_path / "new"))
    assert sorted(r.id for r in spark.read.parquet(str(tmp_path / "new")).collect()) == [0, 1, 2, 3, 4]


def test_ratios_round_once(spark):
    df = spark.sql("SELECT 1000000000L AS a, 20000000000001L AS b, -1L AS c, 8L AS d, 0L AS z")
    row = df.select(pct(F.col("a"), F.col("b")).alias("low"), round_div(F.col("c"), F.col("d")).alias("negative"),
                    round_div(F.col("c"), F.col("z")).alias("none")).first()
    assert (str(row.low), str(row.negative), row.none) == ("0.00", "-0.13", None)


def test_ein_with_a_line_break_is_malformed(spark):
    df = spark.createDataFrame([("123456789",), ("123456789\n",), ("12-3456789",)], "tin string")
    assert [r[0] for r in df.select(valid_ein_prefix(F.col("tin"))).collect()] == [True, None, True]


def test_identifiers_do_not_start_over(spark):
    rows = spark.createDataFrame([(entities.ITIN_SPACE,), (entities.ITIN_SPACE + 1,)], "rank long")
    index = entities._permuted(F.col("rank"), entities.ITIN_SPACE, 1, 2)
    assert rows.limit(1).select(index).first()[0] is not None
    with pytest.raises(Exception, match="more rows of one type"):
        rows.select(index).collect()


def test_rows_that_share_a_value_are_spread(spark):
    alone = F.when(F.col("id") > 5, F.col("id").cast("string"))
    df = spark.range(2_000).withColumn("v", F.when(F.col("id") % 2 == 0, F.lit("x")).otherwise(alone))
    got = with_repeats(df, "v", "id", "n")
    assert {(r.n, r["count"]) for r in got.groupBy("n").count().collect()} == {(1000, 1000), (None, 1000)}
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = with_repeats(df, "v", "id", "n", "inner").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(tasks) >= 4
