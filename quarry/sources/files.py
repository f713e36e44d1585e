"""File sinks and sources: CSV exports, line files and parquet table versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.functions.text import csv_line
from quarry.session import new_write

# Writer options that make Spark's CSV text match the export format: blanks are
# kept, inner quotes are doubled (not backslash-escaped), null and empty both
# print as nothing, dates print yyyy-MM-dd and only fields holding a comma,
# quote or line break are quoted.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quoteAll": "false",
    "escapeQuotes": "true",
    "lineSep": "\n",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as CSV to a new folder ``path``, one header line per file.

    Spark writes through its commit protocol: files appear only when the job
    commits, so a stopped run leaves no partial output and a rerun completes
    the folder (see :func:`quarry.session.save_mode`); a folder that already
    holds output is never replaced.  ``single_file`` funnels every row
    through one task; use it only when a consumer needs exactly one file.
    """
    out = df.coalesce(1) if single_file else df
    new_write(out, path).options(**CSV_WRITE_OPTIONS).csv(path)


def write_csv_text(df: DataFrame, path: str, columns: list[str] | None = None) -> None:
    """Write ``df`` to a new folder as one CSV text with a single header line.

    The header is a one-row DataFrame placed ahead of the data lines in a
    union, so it is the only line of the first part file and the part files
    read in name order form one CSV; the rows are never funnelled through
    one task.  Lines follow :func:`quarry.functions.text.csv_line`.
    """
    cols = columns or df.columns
    spark = df.sparkSession
    header = spark.createDataFrame([(",".join(cols),)], "value string").coalesce(1)
    lines = df.select(csv_line(*[df[c] for c in cols]).alias("value"))
    new_write(header.unionAll(lines), path).option("lineSep", "\n").text(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` back with a fixed schema."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def write_lines(df: DataFrame, column: str, path: str, rows_per_file: int | None = None) -> None:
    """Write one value of ``column`` per line to a new folder ``path``.

    ``rows_per_file`` caps the lines of each file (Spark rolls to a new file
    when a task reaches it); without it every task writes one file.
    """
    writer = new_write(df.select(df[column].cast("string").alias("value")), path)
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", int(rows_per_file))
    writer.text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text folder as a single ``value`` column."""
    return spark.read.text(path)


def write_version(df: DataFrame, path: str, max_records_per_file: int | None = None) -> None:
    """Write a new, never-overwritten parquet table version at ``path``."""
    writer = new_write(df, path)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    writer.parquet(path)
