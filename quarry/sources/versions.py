"""Folders that hold finished versions of one output.

Spark marks a write that completed with ``_SUCCESS``.  Every write goes to a
version folder of its own and readers take finished versions only, so a run
stopped at any point leaves nothing that is read, and a rerun needs nothing
removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import exists, list_dirs


def _numbers(spark: SparkSession, folder: str) -> list[int]:
    return sorted(int(d[1:]) for d in list_dirs(spark, folder) if d[:1] == "v" and d[1:].isdigit())


def next_version(spark: SparkSession, folder: str) -> str:
    """Path of an unused version folder, numbered after all earlier ones, finished or not."""
    return f"{folder}/v{max(_numbers(spark, folder), default=0) + 1:06d}"


def finished_versions(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the versions whose write completed, oldest first."""
    paths = [f"{folder}/v{n:06d}" for n in _numbers(spark, folder)]
    return [p for p in paths if exists(spark, f"{p}/_SUCCESS")]


def read_versions(spark: SparkSession, folder: str) -> DataFrame | None:
    """Rows of all finished parquet versions together; None when there is none."""
    done = finished_versions(spark, folder)
    return spark.read.parquet(*done) if done else None
