"""JDBC sources and sinks for tables kept in a relational database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_filtered(spark: SparkSession, url: str, table: str, where: str,
                  fetchsize: int = 20000, properties: dict | None = None) -> DataFrame:
    """Read ``table`` filtered by ``where``, fetching ``fetchsize`` rows per round trip.

    The filter is part of the pushed-down query, so only matching rows leave
    the database.
    """
    props = dict(properties or {})
    props["fetchsize"] = str(int(fetchsize))
    return spark.read.jdbc(url, f"(SELECT * FROM {table} WHERE {where}) t", properties=props)


def write_table(df: DataFrame, url: str, table: str, batchsize: int = 1000,
                properties: dict | None = None) -> None:
    """Append rows to ``table`` in JDBC batches of ``batchsize``.

    Each task writes its partition inside one transaction, committed at the
    end and rolled back on failure, so a failed task leaves none of its rows.
    """
    props = dict(properties or {})
    props["batchsize"] = str(int(batchsize))
    props.setdefault("isolationLevel", "READ_COMMITTED")
    df.write.mode("append").jdbc(url, table, properties=props)
