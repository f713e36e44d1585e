"""Keyed upsert of a streaming aggregate into a change-logged parquet table.

The stream is aggregated by Spark's stateful streaming aggregation with no
watermark, so rows arriving late or out of order are never dropped; each
micro-batch emits only the keys whose totals changed (update mode).  A
``foreachBatch`` sink writes those rows, and only those, into the table's
change log under the folder ``batch_id=<id>``.  A batch replayed after a
failure is skipped when a version of its folder is finished and otherwise
written as a new version; what a stopped attempt left is never read.  Together
with the query checkpoint every row counts exactly once across restarts;
nothing written is ever removed.  Every ``compact_every`` batches the current state is written as a
base snapshot ``base/upto=<id>``; the current table is the latest base plus,
per key, the newest change after it.  Work per batch is proportional to the
changed keys, not to the table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import list_dirs
from quarry.sources.tables import table_path
from quarry.sources.versions import finished_versions, next_version

COMPACT_EVERY = 50


def _finished(spark: SparkSession, folder: str, prefix: str, after: int = -1) -> dict[int, str]:
    """Finished version of each folder ``<prefix><id>`` with an id above ``after``."""
    ids = sorted(int(d[len(prefix):]) for d in list_dirs(spark, folder) if d.startswith(prefix))
    found = {i: finished_versions(spark, f"{folder}/{prefix}{i}") for i in ids if i > after}
    return {i: paths[0] for i, paths in found.items() if paths}


def change_batches(spark: SparkSession, table: str, after: int = -1) -> dict[int, str]:
    """Folders of the batches committed to the change log, by ascending id."""
    return _finished(spark, f"{table}/changes", "batch_id=", after)


def read_current(spark: SparkSession, table: str, keys: Sequence[str]) -> DataFrame | None:
    """The table now: per key, the newest row of the latest base and the later changes.

    One keyed aggregate (partial before the shuffle); None before the first batch.
    """
    bases = _finished(spark, f"{table}/base", "upto=")
    base_id = max(bases, default=-1)
    paths = [*([bases[base_id]] if bases else []), *change_batches(spark, table, base_id).values()]
    if not paths:
        return None
    changes = spark.read.parquet(*paths)
    cols = [c for c in changes.columns if c != "batch_id"]
    others = [c for c in cols if c not in keys]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col("batch_id")).alias("_r"))
    return latest.select(*[F.col(c) if c in keys else F.col("_r")[c].alias(c) for c in cols])


def _write_once(spark: SparkSession, df: DataFrame, folder: str, batch_id: int) -> None:
    """Write ``df`` with its batch id below ``folder`` unless a finished version is already there."""
    if not finished_versions(spark, folder):
        df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.parquet(next_version(spark, folder))


def upsert_batch(spark: SparkSession, table: str, keys: Sequence[str], updated: DataFrame, batch_id: int,
                 compact_every: int = COMPACT_EVERY) -> None:
    """Write the batch's changed rows as the change-log folder ``batch_id=<id>`` (once)."""
    _write_once(spark, updated, f"{table}/changes/batch_id={int(batch_id)}", batch_id)
    if compact_every and batch_id > 0 and batch_id % compact_every == 0:
        _write_once(spark, read_current(spark, table, keys), f"{table}/base/upto={batch_id}", batch_id)


def run_upsert_stream(spark: SparkSession, aggregated: DataFrame, keys: Sequence[str], table: str,
                      checkpoint: str, finish: Callable[[DataFrame], DataFrame] | None = None,
                      until_done: bool = True, compact_every: int = COMPACT_EVERY):
    """Start (or resume from ``checkpoint``) the stream that keeps ``table`` current.

    ``aggregated`` is a streaming aggregate; ``finish`` derives the stored
    columns from its updated rows.  With ``until_done`` the query processes
    what is available and stops (``availableNow``); otherwise it runs until
    stopped and the caller gets the running query.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = finish(batch) if finish else batch
        upsert_batch(spark, table, keys, rows, batch_id, compact_every)

    writer = (aggregated.writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    if until_done:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def stream_table(spark: SparkSession, folder: str, name: str, schema=None,
                 max_files: int | None = None) -> DataFrame:
    """A parquet table read as a stream, including files that arrive later.

    Where ``<name>.parquet`` is a folder of part files in ``folder``, these are
    the table; otherwise it is every file named ``<name>.parquet`` at any depth
    under ``folder``.
    """
    path = table_path(folder, name)
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    if f"{name}.parquet" in list_dirs(spark, folder):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").option("recursiveFileLookup", "true").parquet(folder)
