"""Key-ranged reads: split a table into disjoint key ranges between its bounds.

The bounds are one aggregate (two scalars); the ranges themselves are plain
column arithmetic, so a JDBC source reads them as parallel range queries and a
parquet source simply labels each row with its range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def key_bounds(df: DataFrame, key: str) -> tuple[int | None, int | None]:
    """Least and greatest key, ``(None, None)`` for an empty table."""
    row = df.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
    return row["lo"], row["hi"]


def range_width(lo: int, hi: int, n: int) -> int:
    """Width of each range: ``max(1, floor((hi - lo) / n))``; there may be n + 1 ranges."""
    return max(1, (int(hi) - int(lo)) // int(n))


def assign_ranges(df: DataFrame, key: str, n: int) -> DataFrame:
    """Every row once, with ``range_no = floor((key - lo) / w)``.

    Ranges holding no key give no rows; an empty table gives no rows.
    """
    lo, hi = key_bounds(df, key)
    if lo is None:
        return df.withColumn("range_no", F.lit(None).cast("bigint")).limit(0)
    w = range_width(lo, hi, n)
    return df.withColumn("range_no", F.call_function("div", F.col(key) - F.lit(int(lo)), F.lit(w)).cast("bigint"))


def read_ranged(spark: SparkSession, url: str, table: str, key: str, n: int,
                properties: dict | None = None) -> DataFrame:
    """Read a JDBC table as parallel key ranges between its least and greatest key.

    One bounds query, then ``n`` (or n + 1) range queries run as Spark tasks.
    """
    props = dict(properties or {})
    bounds = spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b",
                             properties=props).first()
    # Databases differ in the case of returned column names: read by position.
    if bounds is None or bounds[0] is None:
        return spark.read.jdbc(url, table, properties=props).limit(0)
    lo, hi = int(bounds[0]), int(bounds[1])
    parts = (hi - lo) // range_width(lo, hi, n) + 1
    return spark.read.jdbc(url, table, column=key, lowerBound=lo, upperBound=hi + 1,
                           numPartitions=max(1, parts), properties=props)
