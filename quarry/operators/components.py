"""Connected components of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import run_folder


def _with_least(edges: DataFrame, end: str) -> DataFrame:
    """Edges with ``least``, the smallest node that the node at ``end`` points to (null if it points to none).

    The smallest node is aggregated before the shuffle.  Joining on a hash
    beside the node makes Spark deal both sides anew, so that adaptive
    execution can split the edges of a node that has very many.
    """
    least = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    same = (F.col(end) == F.col("node")) & (F.xxhash64(end) == F.xxhash64("node"))
    return edges.join(least, same, "left").select("a", "b", "least")


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; a component is its smallest node.

    Nodes are numbers or texts.  Edges point from the larger to the smaller
    node.  Each round turns them to the smallest node that their smaller end
    points to, then joins all that a node points to with the smallest of these,
    which halves distances.  No step gathers a node's neighbours.  Rounds are
    written to the shared folder and end when nothing changes.
    """
    spark = edges.sparkSession
    root = run_folder(spark, "components")
    current = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    schema = current.schema
    current.write.parquet(f"{root}/0")
    last, step = None, 0
    while True:
        current = spark.read.schema(schema).parquet(f"{root}/{step}")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == last:
            break
        last, step = state, step + 1
        turned = _with_least(current, "b").select("a", F.coalesce("least", "b").alias("b")).distinct()
        joined = _with_least(turned, "a")
        ends = F.explode(F.array("a", "b")).alias("a")
        joined.select(ends, F.col("least").alias("b")).where("a <> b").distinct().write.parquet(f"{root}/{step}")
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
