"""Monthly feeds of entities loaded into one entity table.

A taxpayer identifier may come in several feeds.  The first feed in which a
row with it is clean, and the only one of that feed, loads it; later rows with
it are quarantined.  A quarantined row holds no identifier, so it blocks
nobody.  Which feed wins is one aggregate per identifier over all feeds, so
they are judged together, however many there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.reduce import join_in_parts
from quarry.plans.entities import (AS_OF, ENTITY_COLUMNS, ENTITY_CONSTRAINT_VIOLATIONS_SQL, ENTITY_DEFAULTS_SQL,
                                   apply_defaults, rule_names)
from quarry.session import run_folder, work_root
from quarry.sources.tables import read_table
from quarry.sources.versions import next_version, read_versions


def feed_of(created: Column | str) -> Column:
    """The feed of a row: the first day of the month in which it was created."""
    return F.trunc(created, "month")


def holders(history: DataFrame) -> DataFrame:
    """For each feed and identifier found more than once: rows_in_feed, stored and held_from.

    ``history`` has tin, feed, clean (may be loaded now) and stored (is loaded
    already).  ``held_from`` is the feed that loads the identifier, ``stored``
    whether the table holds it already.
    """
    per_feed = history.where(F.col("tin").isNotNull()).groupBy("tin", "feed").agg(
        F.count(F.lit(1)).alias("rows_in_feed"), F.max("clean").alias("clean"), F.max("stored").alias("stored"))
    # At most one row per feed for an identifier.
    all_feeds = Window.partitionBy("tin")
    alone = F.col("clean") & (F.col("rows_in_feed") == 1)
    stored_from = F.min(F.when(F.col("stored"), F.col("feed"))).over(all_feeds)
    return (per_feed.withColumn("rows", F.sum("rows_in_feed").over(all_feeds))
            .withColumn("held_from", F.coalesce(stored_from, F.min(F.when(alone, F.col("feed"))).over(all_feeds)))
            .withColumn("stored", F.max("stored").over(all_feeds))
            .where("rows > 1").select("tin", "feed", "rows_in_feed", "stored", "held_from"))


def load_feeds(staged: DataFrame, table: str, quarantine: str, as_of: str = AS_OF) -> DataFrame:
    """Load all feeds of ``staged`` into the entity table in time order and quarantine the rest.

    A row is loaded if it breaks no rule, no other row of its feed has its tin,
    and no row loaded from an earlier feed has it.  Others are quarantined with
    the reasons.  Ids that were loaded or quarantined before are skipped, so
    loading a feed again adds nothing; a row that comes late for its feed never
    takes a tin that the table holds.  Both tables are folders of finished
    versions.  Returns id, feed, loaded and tin_held (a row loaded from an
    earlier feed has the same tin) for each row that is new.
    """
    spark = staged.sparkSession
    rows = apply_defaults(staged, as_of)
    rows = rows.withColumn("feed", feed_of("create_ts")).withColumn("problems", rule_names(rows))
    seen = []
    for path, stored in ((table, True), (quarantine, False)):
        known = read_versions(spark, path)
        if known is not None:
            rows = rows.join(known.select("id"), "id", "left_anti")
            seen.append(known.select("tin", feed_of("create_ts").alias("feed"), F.lit(False).alias("clean"),
                                     F.lit(stored).alias("stored")))
    history = rows.select("tin", "feed", (F.size("problems") == 0).alias("clean"), F.lit(False).alias("stored"))
    for known in seen:
        history = history.unionByName(known)
    judged = join_in_parts(rows, holders(history), ["tin", "feed"], "id")
    held = F.coalesce(F.col("held_from") < F.col("feed"), F.lit(False))
    reasons = F.array_compact(F.array(
        F.when(F.col("rows_in_feed") > 1, F.lit("duplicate_tin")), F.when(held | F.col("stored"), F.lit("loaded_tin"))))
    work_root(spark)
    judged = judged.select(*ENTITY_COLUMNS, "feed", held.alias("tin_held"),
                           F.concat("problems", reasons).alias("problems")).checkpoint()
    good = F.size("problems") == 0
    # Quarantine first: a run stopped here is completed by the next one.
    judged.where(~good).select(*ENTITY_COLUMNS, "problems").write.parquet(next_version(spark, quarantine))
    judged.where(good).select(*ENTITY_COLUMNS).write.parquet(next_version(spark, table))
    return judged.select("id", "feed", good.alias("loaded"), "tin_held")


def entity_successive_loads(spark: SparkSession, root: str) -> DataFrame:
    """Staged entities loaded month by month into a fresh entity table: which were loaded, and which came too late."""
    base = run_folder(spark, "entity_successive_loads")
    return load_feeds(read_table(spark, root, "demo_entities"), base + "/entities", base + "/quarantine")


# Reference SQL (DuckDB).

ENTITY_SUCCESSIVE_LOADS_SQL = f"""
WITH staged AS (SELECT id, tin, CAST(date_trunc('month', create_ts) AS DATE) AS feed FROM ({ENTITY_DEFAULTS_SQL})),
alone AS (SELECT s.* FROM staged s
          WHERE s.id NOT IN (SELECT id FROM ({ENTITY_CONSTRAINT_VIOLATIONS_SQL}))
            AND NOT EXISTS (SELECT 1 FROM staged o WHERE o.tin = s.tin AND o.feed = s.feed AND o.id <> s.id)),
loaded AS (SELECT a.* FROM alone a WHERE NOT EXISTS (SELECT 1 FROM alone e WHERE e.tin = a.tin AND e.feed < a.feed))
SELECT id, feed, id IN (SELECT id FROM loaded) AS loaded,
       EXISTS (SELECT 1 FROM loaded l WHERE l.tin = s.tin AND l.feed < s.feed) AS tin_held
FROM staged s
"""
