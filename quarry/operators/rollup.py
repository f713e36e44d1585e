"""Keyed counter roll-ups: a row count and many sums per key and time bucket.

Every report over the monitoring tables is one ``groupBy().agg()``: Spark
aggregates each input partition before the shuffle, so only one partial row
per key, bucket and map task crosses the network, however hot a subsystem is.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

DATABASE_TIME = re.compile(r"^(\d{4}-\d\d-\d\d)-(\d\d)\.(\d\d)\.(\d\d)")


def ntz(text: str) -> Column:
    """A zone-less timestamp literal: ``yyyy-MM-dd HH:mm:ss[.ffffff]``, or ``yyyy-MM-dd-HH.mm.ss[.ffffff]`` as
    databases print it."""
    return F.lit(DATABASE_TIME.sub(r"\1 \2:\3:\4", text.strip())).cast("timestamp_ntz")


def total(df: DataFrame, name: str, alias: str | None = None) -> Column:
    """Sum of one counter, nulls skipped and null if all are null.

    Integer counters stay BIGINT; decimal counters widen to DECIMAL(38,s).
    """
    dtype = df.schema[name].dataType
    out = F.sum(F.col(name))
    if isinstance(dtype, DecimalType):
        out = out.cast(DecimalType(38, dtype.scale))
    return out.alias(alias or name)


def rollup(df: DataFrame, keys: Sequence[Column], sums: Sequence[tuple[str, str]],
           extra: Sequence[Column] = (), count_name: str = "record_count") -> DataFrame:
    """``count(*)`` plus one total per ``(counter, output name)`` for each key."""
    aggs = [F.count(F.lit(1)).alias(count_name)]
    aggs += [total(df, c, out) for c, out in sums]
    aggs += list(extra)
    return df.groupBy(*keys).agg(*aggs)


def sum_both(a: str, b: str, alias: str) -> Column:
    """``SUM(a + b)``: rows where either is null add nothing."""
    return F.sum(F.col(a) + F.col(b)).alias(alias)
