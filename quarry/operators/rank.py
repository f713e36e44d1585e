"""Seeded shuffled ranking within groups, without a one-task window per group.

``row_number()`` over ``Window.partitionBy(group)`` puts every row of a group
in one task, so a type holding a third of a 100 TB table would be ranked by a
single core.  Instead each row gets a seeded 64-bit hash; its top bits pick one
of many buckets; rows are numbered within (group, bucket) and each bucket's
running offset (from a small table of bucket counts) is added.  The result is
a dense rank 1..n per group in (bucket, hash, key) order, the same for any
partitioning, computed by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.hashing import seeded_hash, top_bits
from quarry.session import run_folder

BUCKET_BITS = 12


BROADCAST_ROWS = 1_000_000


def shuffled_rank(df: DataFrame, group: str, key: str, seed: int, salt: str,
                  rank_col: str = "rank_no", bucket_bits: int = BUCKET_BITS,
                  max_groups: int | None = None) -> DataFrame:
    """Add ``rank_col``: a seeded random permutation 1..n of the rows of each group.

    ``key`` must be unique within a group; ``salt`` separates independent
    orders drawn with the same seed (for example slots and pool values).
    When the caller bounds the number of groups, the offset table (at most
    ``max_groups * 2^bucket_bits`` rows) is broadcast; otherwise adaptive
    execution decides from its measured size.
    """
    h = seeded_hash(seed, salt, F.col(key))
    hashed = df.withColumn("_h", h).withColumn("_b", top_bits(F.col("_h"), bucket_bits))
    counts = hashed.groupBy(group, "_b").agg(F.count(F.lit(1)).alias("_n"))
    # At most 2^bucket_bits rows per group: the running sum is a small window.
    run = Window.partitionBy(group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(group, "_b", F.coalesce(F.sum("_n").over(run), F.lit(0)).alias("_off"))
    if max_groups is not None and max_groups * (1 << bucket_bits) <= BROADCAST_ROWS:
        offsets = F.broadcast(offsets)
    within = Window.partitionBy(group, "_b").orderBy("_h", key)
    return (hashed.join(offsets, [group, "_b"])
                  .withColumn(rank_col, (F.col("_off") + F.row_number().over(within)).cast("bigint"))
                  .drop("_h", "_b", "_off"))


def assign_identity(df: DataFrame, col: str = "id", start: int = 1, seed: int = 0) -> DataFrame:
    """Add ``col`` numbering the rows ``start, start + 1, ...`` like an identity column.

    The numbering is the bucketed rank over the whole table (one group), keyed
    by the row's own values, so it is computed by many tasks and a rerun
    numbers equal rows the same way (identical rows may swap numbers, which
    leaves the result unchanged).
    """
    keyed = df.withColumn("_all", F.lit(0)).withColumn("_key", F.struct(*[F.col(c) for c in df.columns]))
    ranked = shuffled_rank(keyed, "_all", "_key", seed, "identity", rank_col="_rank", max_groups=1)
    return ranked.select((F.col("_rank") + F.lit(start - 1)).alias(col), *df.columns)


def ordered_rank(df: DataFrame, group: str, order: str, rank_col: str = "rank_no",
                 partitions: int | None = None) -> DataFrame:
    """Add ``rank_col``: 1..n within each group in ascending ``order`` (unique per group).

    Rows are range-partitioned on (group, order) from a sample, so many tasks
    each sort one contiguous slice; a row's rank is its position in its slice
    plus the row counts of the earlier slices of its group (a small table of
    one row per slice and group).  The row position comes from
    ``monotonically_increasing_id``, which numbers rows in partition order
    after the sort.  The slices are written once to the shared folder, because
    counting and ranking must see the same ones and a sample may differ when
    it is drawn again.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    sliced = (df.repartitionByRange(n, F.col(group), F.col(order))
                .sortWithinPartitions(group, order)
                .withColumn("_mid", F.monotonically_increasing_id()))
    folder = run_folder(df.sparkSession, "slices")
    sliced.withColumn("_slice", F.shiftright("_mid", 33)).write.parquet(folder)
    sliced = df.sparkSession.read.parquet(folder)
    counts = sliced.groupBy(group, "_slice").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(group, "_slice", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (sliced.join(offsets, [group, "_slice"])
                  .withColumn(rank_col, (F.col("_off") + F.col("_mid") - F.col("_first") + 1).cast("bigint"))
                  .drop("_mid", "_slice", "_first", "_off"))
