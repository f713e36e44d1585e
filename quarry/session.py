"""Session helpers and the shared working folder for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Adaptive execution re-plans joins from measured sizes, coalesces small
    # shuffle partitions and splits skewed ones.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Scan splits of 256 MB keep task counts manageable on very large tables.
    "spark.sql.files.maxPartitionBytes": "256m",
    # Streaming aggregation state kept in RocksDB rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def get_session(app: str = "quarry", master: str | None = None,
                shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs rely on.

    Timestamps in the tables carry no zone; the session zone is pinned to UTC so
    that nothing that formats or buckets a timestamp depends on the host.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Written tables, table versions and streaming checkpoints go under it, so
    every executor of a cluster sees them; ``DataFrame.checkpoint()`` writes
    there too.  Only a local session without the setting gets a fresh folder
    of its own.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="quarry-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run of one job."""
    return f"{work_root(spark)}/quarry/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can open a local path."""
    return path[5:] if path.startswith("file:") else path


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked through the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of a folder (empty when the folder is absent)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def visible_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder that readers see (not starting with ``_`` or ``.``)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(hpath)]
    return [n for n in names if not n.startswith(("_", "."))]


def save_mode(spark: SparkSession, path: str) -> str:
    """The save mode that writes ``path`` without ever removing existing output.

    A new path is created.  A folder left by a stopped run holds no visible
    files (Spark publishes files only when a job commits), so the write
    completes it.  A folder that already holds output is an error: output is
    never replaced in place, a new path is written instead.
    """
    if not exists(spark, path):
        return "errorifexists"
    if visible_files(spark, path):
        raise FileExistsError(f"{path} already holds output; write to a new path")
    return "append"


def new_write(df: DataFrame, path: str) -> DataFrameWriter:
    """A writer for ``path`` in the mode of :func:`save_mode`.

    Every write has an attempt number of its own, so that task output which a
    stopped run left in the folder is never published with the new rows.
    """
    attempt = uuid.uuid4().int % 2_000_000_000 + 1
    return df.write.mode(save_mode(df.sparkSession, path)).option("mapreduce.job.application.attempt.id", attempt)


__all__ = ["get_session", "work_root", "run_folder", "local_path", "exists", "list_dirs", "visible_files",
           "save_mode", "new_write"]
