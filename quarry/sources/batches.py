"""Appending to a table in batches that commit on their own.

One task writes one batch as one file, and the file appears in the table the
moment its task commits.  A load that stops therefore leaves whole batches and
nothing of the unfinished ones.  Each row carries its batch and the run that
committed it: the table itself is the record of finished batches, so data and
record cannot disagree.  Running the load again adds what is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.rank import ordered_rank
from quarry.session import visible_files


def read_batches(spark: SparkSession, table: str) -> DataFrame | None:
    """All committed rows with batch_no and run; None when there are none."""
    return spark.read.parquet(table) if visible_files(spark, table) else None


def committed_batches(spark: SparkSession, table: str) -> DataFrame | None:
    """One row per committed batch: batch_no, run, rows."""
    rows = read_batches(spark, table)
    return None if rows is None else rows.groupBy("batch_no", "run").agg(F.count(F.lit(1)).alias("rows"))


def in_batches(rows: DataFrame, key: str, batch_rows: int, after: int = 0) -> DataFrame:
    """Rows in ``key`` order (unique, not null), ``batch_rows`` to a batch and one batch to a partition.

    Adds batch_no, counting on from ``after``.  The last batch may be smaller.
    The number of batches is the number of tasks: use larger batches for
    larger tables.
    """
    ranked = ordered_rank(rows.withColumn("_all", F.lit(0)), "_all", key, rank_col="_rank")
    last = ranked.agg(F.max("_rank")).first()[0] or 0
    dealt = ranked.withColumn("_batch", F.expr(f"int((_rank - 1) div {int(batch_rows)})"))
    return dealt.repartitionById(max(1, -(-last // batch_rows)), "_batch").select(
        *rows.columns, (F.col("_batch") + F.lit(after + 1)).cast("bigint").alias("batch_no"))


def commit_each(batches: DataFrame, table: str, run: int) -> None:
    """Write each partition as one file that is published when its task commits."""
    (batches.withColumn("run", F.lit(run)).write.mode("append")
     .option("mapreduce.fileoutputcommitter.algorithm.version", "2").option("maxRecordsPerFile", 0).parquet(table))


def append_in_batches(rows: DataFrame, table: str, key: str, batch_rows: int = 1000) -> DataFrame:
    """Append the rows whose ``key`` the table does not hold yet; returns all rows that it then holds."""
    spark = rows.sparkSession
    done, run, last = read_batches(spark, table), 0, 0
    if done is not None:
        rows = rows.join(done.select(key), key, "left_anti").select(*rows.columns)
        run, last = done.agg(F.max("run"), F.max("batch_no")).first()
    batches = in_batches(rows, key, batch_rows, last or 0)
    commit_each(batches, table, (run or 0) + 1)
    return spark.read.parquet(table)
