"""Identifier allocation: fill open slots from each type's pool, one to one.

A slot is a ``tin_slots`` row ``(seqno, tino)``; its type comes from
``tin_slot_types``.  Per type T:

* used(T): non-null values of slots of type T;
* free(T): distinct non-null pool values of type T that are not in used(T);
* open(T): slots of type T whose value is null.

``min(|open(T)|, |free(T)|)`` open slots each receive a distinct free value;
nothing else changes.  The pairing is a join on a seeded random rank drawn
independently for slots and for values, so it is fixed by the seed and not by
partitioning, and no step holds a whole type in one task.  The filled table is
written as a new version; a rerun on that version assigns nothing, which
makes a stopped run resumable from the written table alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.hashing import seeded_hash
from quarry.operators.rank import ordered_rank, shuffled_rank
from quarry.session import run_folder
from quarry.sources.files import write_version
from quarry.sources.tables import read_table

TYPES = ("B", "C")
SEED = 42
SLOTS_PER_ROUND = 100_000
VALUES_PER_ROUND = 150_000


def typed_slots(slots: DataFrame, types: DataFrame) -> DataFrame:
    """Every slot with its type (null when it has no type row)."""
    return slots.select("seqno", "tino").join(types.select("seqno", "entity_type"), "seqno", "left")


def used_values(typed: DataFrame, entity_types: Sequence[str] = TYPES) -> DataFrame:
    """Distinct (type, value) pairs already held by slots of the given types."""
    return (typed.where(F.col("entity_type").isin(*entity_types) & F.col("tino").isNotNull())
                 .select("entity_type", "tino").distinct())


def free_candidates(pool: DataFrame, used: DataFrame, entity_types: Sequence[str] = TYPES) -> DataFrame:
    """Distinct non-null pool values per type that no slot of that type holds (exact anti join)."""
    values = (pool.where(F.col("entity_type").isin(*entity_types) & F.col("tino").isNotNull())
                  .select("entity_type", "tino").distinct())
    return values.join(used, ["entity_type", "tino"], "left_anti")


def open_slots(typed: DataFrame, entity_types: Sequence[str] = TYPES) -> DataFrame:
    """Slots of the given types still waiting for a value."""
    return (typed.where(F.col("entity_type").isin(*entity_types) & F.col("tino").isNull())
                 .select("seqno", "entity_type"))


def pair_values(open_: DataFrame, free: DataFrame, seed: int = SEED, max_types: int | None = None) -> DataFrame:
    """Pair the i-th open slot with the i-th free value of its type, both in seeded random order.

    The join key ``(entity_type, rank_no)`` is unique on both sides, so the
    join has no hot key and yields exactly min(open, free) pairs per type.
    """
    slots = shuffled_rank(open_, "entity_type", "seqno", seed, "slot", max_groups=max_types)
    values = shuffled_rank(free, "entity_type", "tino", seed, "value", max_groups=max_types)
    return (slots.join(values, ["entity_type", "rank_no"])
                 .select("seqno", F.col("tino").alias("_new")))


def apply_pairs(typed: DataFrame, pairs: DataFrame) -> DataFrame:
    """Fill each paired slot whose value is still null; every other slot is unchanged."""
    out = typed.join(pairs, "seqno", "left")
    assigned = F.col("tino").isNull() & F.col("_new").isNotNull()
    return out.select("seqno", "entity_type", F.coalesce(F.col("tino"), F.col("_new")).alias("tino"),
                      assigned.alias("assigned"))


def _staged(df: DataFrame, path: str | None) -> DataFrame:
    """``df`` written once as parquet at ``path`` and read back, or ``df`` itself without a path."""
    if path is None:
        return df
    write_version(df, path)
    return df.sparkSession.read.parquet(path)


def allocate(slots: DataFrame, types: DataFrame, pool: DataFrame, seed: int = SEED,
             entity_types: Sequence[str] = TYPES, staging: str | None = None,
             limit: int | None = None) -> DataFrame:
    """One row per slot: seqno, type, value after filling, and whether it was filled now.

    Types are independent (uniqueness is per type), so B and C are filled by
    one plan; the result equals filling B and then C.  The typed slot table
    feeds four steps and the free values two (each seeded rank counts its
    buckets, then numbers its rows); with a ``staging`` folder both are
    written once there and scanned afterwards, instead of repeating their
    joins and shuffles.  With ``limit``, only the ``limit`` open slots of
    each type with the lowest seqno are filled in this run.
    """
    typed = _staged(typed_slots(slots, types), staging and f"{staging}/typed")
    used = used_values(typed, entity_types)
    free = _staged(free_candidates(pool, used, entity_types), staging and f"{staging}/free")
    open_ = open_slots(typed, entity_types)
    if limit is not None:
        open_ = _staged(ordered_rank(open_, "entity_type", "seqno", "_by_seqno")
                        .where(F.col("_by_seqno") <= F.lit(int(limit))).drop("_by_seqno"),
                        staging and f"{staging}/open")
    return apply_pairs(typed, pair_values(open_, free, seed, len(entity_types)))


def read_allocation_tables(spark: SparkSession, root: str):
    """The slot, slot type and pool tables of a folder."""
    return (read_table(spark, root, "tin_slots"), read_table(spark, root, "tin_slot_types"),
            read_table(spark, root, "tin_pool"))


def allocate_to_version(spark: SparkSession, slots: DataFrame, types: DataFrame, pool: DataFrame,
                        path: str, seed: int = SEED) -> DataFrame:
    """Write the filled slot table as a new version at ``path`` and read it back.

    Intermediate tables are staged next to it, under ``<path>.staging``.
    """
    write_version(allocate(slots, types, pool, seed, staging=f"{path}.staging"), path)
    return spark.read.parquet(path)


def tin_allocation(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Fill open slots of types B and C from their pools (seed 42 by default), written as a new table version."""
    slots, types, pool = read_allocation_tables(spark, root)
    return allocate_to_version(spark, slots, types, pool, run_folder(spark, "tin_allocation") + "/v1", seed)


def tin_allocation_resume(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Allocate, then rerun on the written table alone; the rerun assigns nothing new."""
    slots, types, pool = read_allocation_tables(spark, root)
    base = run_folder(spark, "tin_allocation_resume")
    first = allocate_to_version(spark, slots, types, pool, base + "/v1", seed)
    return allocate_to_version(spark, first.select("seqno", "tino"), types, pool, base + "/v2", seed)


def allocate_in_rounds(spark: SparkSession, slots: DataFrame, types: DataFrame, pool: DataFrame,
                       folder: str, seed: int = SEED, entity_types: Sequence[str] = TYPES,
                       slots_per_round: int = SLOTS_PER_ROUND,
                       values_per_round: int = VALUES_PER_ROUND) -> DataFrame:
    """Bounded rounds: per type, the next open slots by seqno are paired with the next free values.

    The open slots are ranked by seqno and the free values put in seeded
    random order once.  A round takes as many slots as it has values for, so
    none is passed over: ``min(slots_per_round, values_per_round)``.  A slot's
    round follows from its rank; within the round the slots are put in seeded
    random order, and one join pairs all rounds.  The pairs are written under
    ``folder`` sorted by round.  The number of jobs does not depend on the
    number of rounds.
    """
    size = min(int(slots_per_round), int(values_per_round))
    typed = _staged(typed_slots(slots, types), f"{folder}/typed")
    free = _staged(free_candidates(pool, used_values(typed, entity_types), entity_types), f"{folder}/free")
    ranked = ordered_rank(open_slots(typed, entity_types), "entity_type", "seqno", "slot_rank").withColumn(
        "round", F.floor((F.col("slot_rank") - 1) / size).cast("long"))
    order = Window.partitionBy("entity_type", "round").orderBy(
        seeded_hash(seed, "round-slot", F.col("seqno")), "seqno")
    dealt = ranked.withColumn("value_rank", F.col("round") * size + F.row_number().over(order))
    values = shuffled_rank(free, "entity_type", "tino", seed, "value", "value_rank", max_groups=len(entity_types))
    pairs = dealt.join(values, ["entity_type", "value_rank"]).select("round", "entity_type", "seqno", "tino")
    done = _staged(pairs.repartitionByRange("round", "entity_type", "seqno")
                   .sortWithinPartitions("round", "entity_type", "seqno"), f"{folder}/pairs")
    return apply_pairs(typed, done.select("seqno", F.col("tino").alias("_new")))


def tin_allocation_rounds(spark: SparkSession, root: str, seed: int = SEED, slots_per_round: int = SLOTS_PER_ROUND,
                          values_per_round: int = VALUES_PER_ROUND) -> DataFrame:
    """The allocation in bounded rounds (100,000 slots, 150,000 values per type and round by default)."""
    slots, types, pool = read_allocation_tables(spark, root)
    return allocate_in_rounds(spark, slots, types, pool, run_folder(spark, "tin_allocation_rounds"), seed,
                              slots_per_round=slots_per_round, values_per_round=values_per_round)


def used_tins(spark: SparkSession, root: str) -> DataFrame:
    """Values already held by slots of types B and C."""
    slots, types, _ = read_allocation_tables(spark, root)
    return used_values(typed_slots(slots, types))


def free_tins(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-null pool values of types B and C not held by a slot of the same type."""
    slots, types, pool = read_allocation_tables(spark, root)
    return free_candidates(pool, used_values(typed_slots(slots, types)))


def open_tin_slots(spark: SparkSession, root: str) -> DataFrame:
    """Slots of types B and C still waiting for a value."""
    slots, types, _ = read_allocation_tables(spark, root)
    return open_slots(typed_slots(slots, types))


def shuffled_slot_rank(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Open slots with a seeded random rank 1..n within each type."""
    slots, types, _ = read_allocation_tables(spark, root)
    return shuffled_rank(open_slots(typed_slots(slots, types)), "entity_type", "seqno", seed, "slot",
                         max_groups=len(TYPES)).select("seqno", "entity_type", "rank_no")


def audit(slots: DataFrame, types: DataFrame, pool: DataFrame,
          entity_types: Sequence[str] = TYPES, after: DataFrame | None = None) -> DataFrame:
    """Per type: open slots, pool rows, null and repeated pool values, values
    skipped as already used, candidates, values assigned and slots still open.

    Without ``after`` the values assigned are what a complete allocation
    assigns, min(open slots, candidates); with an allocation result
    ``after`` (rows with ``entity_type`` and ``assigned``) they are counted
    from it.
    """
    spark = slots.sparkSession
    typed = typed_slots(slots, types)
    used = used_values(typed, entity_types).withColumn("_used", F.lit(1))
    open_n = open_slots(typed, entity_types).groupBy("entity_type").agg(F.count(F.lit(1)).alias("open_slots"))
    typed_pool = pool.where(F.col("entity_type").isin(*entity_types))
    raw = typed_pool.groupBy("entity_type").agg(F.count(F.lit(1)).alias("pool_rows"),
                                                F.count_if(F.col("tino").isNull()).alias("null_values"))
    distinct = (typed_pool.where(F.col("tino").isNotNull()).select("entity_type", "tino").distinct()
                .join(used, ["entity_type", "tino"], "left")
                .groupBy("entity_type").agg(F.count(F.lit(1)).alias("_distinct"),
                                            F.count("_used").alias("skipped_used")))
    names = spark.createDataFrame([(t,) for t in entity_types], "entity_type string")
    z = F.lit(0).cast("bigint")
    out = (names.join(open_n, "entity_type", "left").join(raw, "entity_type", "left")
                .join(distinct, "entity_type", "left")
                .select("entity_type",
                        F.coalesce("open_slots", z).alias("open_slots"),
                        F.coalesce("pool_rows", z).alias("pool_rows"),
                        F.coalesce("null_values", z).alias("null_values"),
                        F.coalesce("_distinct", z).alias("_distinct"),
                        F.coalesce("skipped_used", z).alias("skipped_used")))
    candidates = F.col("_distinct") - F.col("skipped_used")
    assigned = F.least(F.col("open_slots"), candidates)
    if after is not None:
        done = (after.where(F.col("assigned") & F.col("entity_type").isin(*entity_types))
                     .groupBy("entity_type").agg(F.count(F.lit(1)).alias("_assigned")))
        out = out.join(done, "entity_type", "left")
        assigned = F.coalesce(F.col("_assigned"), z)
    return out.select("entity_type", "open_slots", "pool_rows", "null_values",
                      (F.col("pool_rows") - F.col("null_values") - F.col("_distinct")).alias("skipped_duplicate"),
                      "skipped_used", candidates.alias("candidates"), assigned.alias("assigned"),
                      (F.col("open_slots") - assigned).alias("still_open"))


def allocation_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per type B and C: open slots, pool rows, skipped values, candidates, assigned and still open."""
    return audit(*read_allocation_tables(spark, root))


def fill_nulls(target: DataFrame, updates: DataFrame, key: str, col: str) -> DataFrame:
    """Set ``col`` from ``updates`` by key only where it is still null.

    A left join keeps exactly the target's rows; keys without a target row
    are ignored and a target row without an update keeps its value.
    """
    upd = updates.select(key, F.col(col).alias("_upd"))
    return target.join(upd, key, "left").select(
        *[F.coalesce(F.col(c), F.col("_upd")).alias(c) if c == col else F.col(c) for c in target.columns])


def cross_type_repeats(slots: DataFrame, types: DataFrame) -> DataFrame:
    """Values held by slots of at least two distinct types, with type and slot counts.

    Grouping (value, type) first makes the second grouping see at most one
    row per type for each value, so a value held by millions of slots of one
    type is already reduced before it meets the per-value count.
    """
    typed = slots.join(types.select("seqno", "entity_type"), "seqno").where(F.col("tino").isNotNull())
    per_type = typed.groupBy("tino", "entity_type").agg(F.count(F.lit(1)).alias("_slots"))
    return (per_type.groupBy("tino").agg(F.count(F.lit(1)).alias("types"), F.sum("_slots").alias("slots"))
                    .where(F.col("types") >= 2))


def cross_type_tin_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Values held by slots of two or more types, with type and slot counts."""
    slots, types, _ = read_allocation_tables(spark, root)
    return cross_type_repeats(slots, types)


def filtered_slot_read(spark: SparkSession, root: str, entity_type: str = "B") -> DataFrame:
    """Slot type rows of one type; the filter is pushed into the scan."""
    return read_table(spark, root, "tin_slot_types").where(F.col("entity_type") == F.lit(entity_type))


# Reference SQL (DuckDB) for the set-valued steps.

_TYPED_SQL = ("SELECT s.seqno, s.tino, t.entity_type FROM tin_slots s "
              "LEFT JOIN tin_slot_types t ON t.seqno = s.seqno")
_TYPES_SQL = ", ".join(f"'{t}'" for t in TYPES)

USED_TINS_SQL = f"""
SELECT DISTINCT entity_type, tino FROM ({_TYPED_SQL}) WHERE entity_type IN ({_TYPES_SQL}) AND tino IS NOT NULL
"""

FREE_TINS_SQL = f"""
SELECT DISTINCT p.entity_type, p.tino FROM tin_pool p
WHERE p.entity_type IN ({_TYPES_SQL}) AND p.tino IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ({USED_TINS_SQL}) u WHERE u.entity_type = p.entity_type AND u.tino = p.tino)
"""

OPEN_TIN_SLOTS_SQL = f"""
SELECT seqno, entity_type FROM ({_TYPED_SQL}) WHERE entity_type IN ({_TYPES_SQL}) AND tino IS NULL
"""

ALLOCATION_AUDIT_SQL = f"""
WITH t(entity_type) AS (VALUES {", ".join(f"('{x}')" for x in TYPES)}),
o AS (SELECT entity_type, COUNT(*) AS n FROM ({OPEN_TIN_SLOTS_SQL}) GROUP BY 1),
p AS (SELECT entity_type, COUNT(*) AS pool_rows, COUNT(*) - COUNT(tino) AS null_values,
             COUNT(tino) - COUNT(DISTINCT tino) AS skipped_duplicate FROM tin_pool GROUP BY 1),
su AS (SELECT entity_type, COUNT(*) AS n FROM (SELECT DISTINCT p.entity_type, p.tino FROM tin_pool p
       JOIN ({USED_TINS_SQL}) u ON u.entity_type = p.entity_type AND u.tino = p.tino) GROUP BY 1),
f AS (SELECT entity_type, COUNT(*) AS n FROM ({FREE_TINS_SQL}) GROUP BY 1)
SELECT t.entity_type, coalesce(o.n, 0) AS open_slots, coalesce(p.pool_rows, 0) AS pool_rows,
       coalesce(p.null_values, 0) AS null_values, coalesce(p.skipped_duplicate, 0) AS skipped_duplicate,
       coalesce(su.n, 0) AS skipped_used, coalesce(f.n, 0) AS candidates,
       least(coalesce(o.n, 0), coalesce(f.n, 0)) AS assigned,
       coalesce(o.n, 0) - least(coalesce(o.n, 0), coalesce(f.n, 0)) AS still_open
FROM t LEFT JOIN o USING (entity_type) LEFT JOIN p USING (entity_type) LEFT JOIN su USING (entity_type)
LEFT JOIN f USING (entity_type)
"""

CROSS_TYPE_TIN_REPEATS_SQL = """
SELECT s.tino, COUNT(DISTINCT t.entity_type) AS types, COUNT(*) AS slots
FROM tin_slots s JOIN tin_slot_types t ON t.seqno = s.seqno
WHERE s.tino IS NOT NULL GROUP BY s.tino HAVING COUNT(DISTINCT t.entity_type) >= 2
"""

FILTERED_SLOT_READ_SQL = "SELECT seqno, entity_type FROM tin_slot_types WHERE entity_type = 'B'"
