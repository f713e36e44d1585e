"""Parquet tables of a folder, one file or folder per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import new_write


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def write_partitioned(df: DataFrame, root: str, name: str, by: list[str],
                      max_records_per_file: int | None = None) -> None:
    """Write a table as ``<root>/<name>.parquet`` partitioned by ``by`` (a new folder).

    Jobs read it like any other table; filters on the partition columns (the
    year of summarized accounting, the day of statistics records) then skip
    whole folders at planning time instead of reading them.  Rows are not
    reshuffled by the partition columns (that would send a whole year to one
    task): each task writes the partitions its own rows fall in.
    """
    path = table_path(root, name)
    writer = new_write(df, path).partitionBy(*by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    writer.parquet(path)
