"""Table snapshots: tagged full copies, change sets, restores and retention.

A full copy writes a table under ``<root>/<tag>/<table>`` and one row of
the manifest ``(table_name, tag, kind, created_at, row_count)``.  A change
set compares a base copy with the current table by key (one full outer join)
and records each inserted, updated or deleted row with a sequence number.
Restoring takes, per key, the latest change up to a position over the base
copy (one keyed aggregate, reduced before the shuffle) and drops deletions.
The retention report marks copies past an age or a generation count and
deletes nothing.  A ranged copy also records a digest per key range: damage is
then found without the original table, and change sets read only the ranges
that differ.
"""

from __future__ import annotations

import fnmatch
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import list_dirs, new_write, run_folder
from quarry.sources.ranged import key_bounds, range_width
from quarry.sources.tables import read_table
from quarry.sources.versions import finished_versions, next_version

MANIFEST_SCHEMA = "table_name string, tag string, kind string, created_at timestamp_ntz, row_count bigint"


def list_tables(spark: SparkSession, root: str) -> list[str]:
    """Names of the parquet tables in a folder (``<name>.parquet`` files or folders)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [st.getPath().getName() for st in fs.listStatus(path)]
    return sorted(n[: -len(".parquet")] for n in names if n.endswith(".parquet"))


def snapshot(spark: SparkSession, tables: dict[str, DataFrame], patterns: Sequence[str], root: str, tag: str,
             created_at: str) -> DataFrame:
    """Full tagged copy of every table whose name matches a pattern; returns its manifest rows.

    Each copy is a finished version (see :mod:`quarry.sources.versions`); its
    row count is observed while it is written.  A stopped snapshot is completed
    by a rerun under its tag, which keeps the copies already finished.  A tag
    whose manifest is written is complete and not taken again.
    """
    if finished_versions(spark, f"{root}/_manifest/{tag}"):
        raise FileExistsError(f"snapshot {tag} in {root} is complete; choose another tag")
    chosen = [n for n in sorted(tables) if any(fnmatch.fnmatchcase(n, p) for p in patterns)]
    rows = []
    for name in chosen:
        copy = read_copy(spark, root, tag, name)
        if copy is None:
            seen = Observation(f"copy_{name}_{uuid.uuid4().hex[:12]}")
            tables[name].observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(
                next_version(spark, f"{root}/{tag}/{name}"))
            rows.append((name, tag, "full", created_at, seen.get["rows"]))
        else:
            rows.append((name, tag, "full", created_at, copy.count()))
    manifest = spark.createDataFrame(
        rows, "table_name string, tag string, kind string, created_at string, row_count bigint",
    ).withColumn("created_at", F.col("created_at").cast("timestamp_ntz"))
    path = next_version(spark, f"{root}/_manifest/{tag}")
    manifest.write.parquet(path)
    return spark.read.parquet(path)


def read_copy(spark: SparkSession, root: str, tag: str, name: str) -> DataFrame | None:
    """The copy of a table under a tag; None when there is no finished one."""
    done = finished_versions(spark, f"{root}/{tag}/{name}")
    return spark.read.parquet(done[0]) if done else None


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Manifest rows of all complete snapshots under ``root``."""
    done = [p for tag in list_dirs(spark, f"{root}/_manifest")
            for p in finished_versions(spark, f"{root}/_manifest/{tag}")[:1]]
    return spark.read.parquet(*done) if done else spark.createDataFrame([], MANIFEST_SCHEMA)


def table_snapshot(spark: SparkSession, root: str, out: str | None = None, patterns: Sequence[str] = ("export_*",),
                   tag: str = "T1", created_at: str = "2026-12-31 00:00:00") -> DataFrame:
    """Snapshot the tables of a folder matching ``patterns`` under a fresh shared folder."""
    names = [n for n in list_tables(spark, root) if any(fnmatch.fnmatchcase(n, p) for p in patterns)]
    tables = {n: read_table(spark, root, n) for n in names}
    return snapshot(spark, tables, patterns, out or run_folder(spark, "table_snapshot"), tag, created_at)


def changes_since(base: DataFrame, current: DataFrame, key: str, seq: int = 1) -> DataFrame:
    """Rows inserted, updated or deleted from ``base`` to ``current``, by key.

    Rows compare as whole structs with nulls equal to nulls.  Inserts and
    updates carry the current values, deletes the base values.
    """
    cols = base.columns
    b = base.select(F.col(key).alias("_k"), F.struct(*cols).alias("_b"))
    c = current.select(F.col(key).alias("_k"), F.struct(*cols).alias("_c"))
    j = b.join(c, "_k", "full_outer")
    op = (F.when(F.col("_b").isNull(), F.lit("insert")).when(F.col("_c").isNull(), F.lit("delete"))
           .when(~F.col("_b").eqNullSafe(F.col("_c")), F.lit("update")))
    row = F.when(F.col("_c").isNull(), F.col("_b")).otherwise(F.col("_c"))
    return (j.select(row.alias("_r"), op.alias("op")).where(F.col("op").isNotNull())
             .select(*[F.col("_r")[c].alias(c) for c in cols], F.lit(seq).cast("bigint").alias("seq"), "op"))


def restore(base: DataFrame, changes: DataFrame, key: str, upto: int | None = None) -> DataFrame:
    """The table at the latest change up to ``upto`` (all when None).

    Per key, the change with the greatest ``seq`` wins over the base row;
    a winning delete removes the key.
    """
    cols = base.columns
    chg = changes if upto is None else changes.where(F.col("seq") <= F.lit(upto))
    rows = (base.select(*cols, F.lit(0).cast("bigint").alias("seq"), F.lit("base").alias("op"))
                .unionByName(chg.select(*cols, "seq", "op")))
    latest = rows.groupBy(key).agg(F.max_by(F.struct(*cols, "op"), F.col("seq")).alias("_r"))
    return latest.where(F.col("_r.op") != "delete").select(*[F.col("_r")[c].alias(c) for c in cols])


def range_digests(ranged: DataFrame) -> DataFrame:
    """Per range_no the number of rows and two sums of row hashes, which do not depend on the rows' order.

    Nulls are hashed as such, so a value that becomes null or moves to another
    column changes the sums.
    """
    cols = sorted(c for c in ranged.columns if c != "range_no")
    hashes = [F.xxhash64(F.lit(seed), *cols, *[F.col(c).isNull() for c in cols]).cast("decimal(20,0)") for seed in (1, 2)]
    return ranged.groupBy("range_no").agg(F.count(F.lit(1)).alias("rows"),
                                          F.array(*[F.sum(h) for h in hashes]).alias("digest"))


def ranged_copy(table: DataFrame, key: str, path: str, n: int = 100, ranges: tuple[int, int] | None = None) -> None:
    """Copy a table in ranges of an integer key (never null) and record each range's rows and digest beside it.

    The copy has one folder per range, so that readers can take single ranges.
    The span of the keys is split in ``n``; ``ranges`` (see :func:`ranges_of`)
    takes over those of an earlier copy, so that both can be compared.
    """
    lo, hi = key_bounds(table, key)
    lo, width = ranges or (lo or 0, range_width(lo or 0, hi or 0, n))
    offset = F.col(key) - F.lit(lo)
    ranged = table.withColumn("range_no", F.call_function("div", offset - F.pmod(offset, F.lit(width)), F.lit(width))
                              .cast("bigint"))
    new_write(ranged.repartitionByRange("range_no", key), f"{path}/rows").partitionBy("range_no").parquet(f"{path}/rows")
    record = range_digests(ranged).withColumn("lo", F.lit(lo).cast("bigint")).withColumn("width", F.lit(width).cast("bigint"))
    new_write(record, f"{path}/ranges").parquet(f"{path}/ranges")


def read_ranged_copy(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """``(rows, record)`` of a copy made by :func:`ranged_copy`; the rows bear their range_no."""
    rows = spark.read.parquet(f"{path}/rows")
    return rows.withColumn("range_no", F.col("range_no").cast("bigint")), spark.read.parquet(f"{path}/ranges")


def ranges_of(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """Start and width of a copy's ranges; None for an empty one."""
    row = spark.read.parquet(f"{path}/ranges").select("lo", "width").first()
    return row and (row["lo"], row["width"])


def verify_copy(rows: DataFrame, record: DataFrame) -> DataFrame:
    """Check a copy against its record: range_no, rows_recorded, rows_found and intact.

    One row per range that held rows when the copy was made.  The original
    table is not needed, and every row of the copy is read once.
    """
    found = range_digests(rows).select("range_no", F.col("rows").alias("rows_found"), F.col("digest").alias("found"))
    return record.join(found, "range_no", "left").select(
        "range_no", F.col("rows").alias("rows_recorded"), F.coalesce("rows_found", F.lit(0)).cast("bigint").alias("rows_found"),
        (F.col("rows").eqNullSafe(F.col("rows_found")) & F.col("digest").eqNullSafe(F.col("found"))).alias("intact"))


def changes_between(spark: SparkSession, base: str, current: str, key: str, seq: int = 1) -> DataFrame:
    """The change rows of :func:`changes_since` from one ranged copy to another, reading changed ranges only.

    The records tell which ranges differ.  Both copies must have the same ranges.
    """
    if None not in (ranges := {ranges_of(spark, base), ranges_of(spark, current)}) and len(ranges) > 1:
        raise ValueError("the copies have different ranges; make the later one with those of the earlier")
    (old, old_record), (new, new_record) = read_ranged_copy(spark, base), read_ranged_copy(spark, current)
    new_record = new_record.select("range_no", F.col("digest").alias("new_digest"))
    # At most one small row per range.
    differ = [r["range_no"] for r in old_record.join(new_record, "range_no", "full_outer").where(
        ~F.col("digest").eqNullSafe(F.col("new_digest"))).select("range_no").collect()]
    return changes_since(*[rows.where(F.col("range_no").isin(differ)).drop("range_no") for rows in (old, new)], key, seq)


def retention_report(manifest: DataFrame, as_of: str, max_age: int = 90, keep: int = 10) -> DataFrame:
    """Each copy with its generation (1 = newest of its table) and whether it is
    too old or expired; nothing is deleted.

    The window is per table over its manifest rows, one row per copy.
    """
    w = Window.partitionBy("table_name").orderBy(F.col("created_at").desc(), F.col("tag").desc())
    age = F.datediff(F.lit(as_of).cast("date"), F.to_date("created_at"))
    return (manifest.select("table_name", "tag", "created_at",
                            F.row_number().over(w).cast("int").alias("generation"),
                            (age > F.lit(max_age)).alias("too_old"))
                    .withColumn("expired", F.col("too_old") | (F.col("generation") > F.lit(keep))))


# Reference SQL (DuckDB) for the manifest of the export tables' snapshot.

TABLE_SNAPSHOT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, 'T1' AS tag, 'full' AS kind, TIMESTAMP '2026-12-31 00:00:00' AS created_at, "
    f"COUNT(*) AS row_count FROM {t}" for t in ("export_users", "export_orders", "export_addresses"))
