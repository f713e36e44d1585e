"""Keyed reductions and lookups: keep one child per key, semi and left joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FIXED = (T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
          T.DateType, T.TimestampType, T.TimestampNTZType)


def _fixed_width(dtype: T.DataType) -> bool:
    return isinstance(dtype, _FIXED) or (isinstance(dtype, T.DecimalType) and dtype.precision <= 18)


def latest_per_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """The whole row with the greatest ``order_by`` per non-null ``key``
    (``order_by`` unique within a key; rows with a null ``order_by`` never win).

    A keyed aggregate with partial (map-side) reduction: a key that owns a
    large share of the rows is cut down to one row per map partition before
    the shuffle, so a hot key never lands whole in one task.  When every
    column is fixed-width, each column is a separate ``max_by`` and Spark runs
    a hash aggregate; otherwise the row travels as one struct (a sort-based
    aggregate).  The grouping key stays the output key, so a join on it that
    follows reuses the aggregate's partitioning instead of shuffling again.
    """
    cols = df.columns
    others = [c for c in cols if c != key]
    rows = df.where(F.col(key).isNotNull())
    if all(_fixed_width(df.schema[c].dataType) for c in others):
        aggs = [(F.max(c) if c == order_by else F.max_by(c, order_by)).alias(c) for c in others]
        return rows.groupBy(key).agg(*aggs).select(*cols)
    picked = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(order_by)).alias("_row")
    return (rows.groupBy(key).agg(picked)
                .select(*[F.col(key) if c == key else F.col("_row")[c].alias(c) for c in cols]))


def children_of(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose key matches some parent row; each child once, columns as in the child (semi join)."""
    return child.join(parent.select(key), on=key, how="left_semi").select(*child.columns)


def attach(parent: DataFrame, children: Sequence[DataFrame], key: str) -> DataFrame:
    """Left outer lookup of each (already one-per-key) child table by key.

    Children are reduced to one row per key first, so the joins never fan out
    and the result has exactly one row per parent row.
    """
    out = parent
    for child in children:
        out = out.join(child, on=key, how="left")
    return out


def join_in_parts(df: DataFrame, lookup: DataFrame, on: Sequence[str], spread_by: str, how: str = "left",
                  parts: int = 32) -> DataFrame:
    """Join a lookup with one row per key to rows of which very many may share a key.

    The lookup is joined in ``parts`` copies and rows go to a copy by the hash
    of ``spread_by``, so that the rows of one key are dealt to many tasks.
    """
    copies = lookup.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    dealt = df.withColumn("_part", F.pmod(F.xxhash64(spread_by), F.lit(parts)).cast("int"))
    return dealt.join(copies, [*on, "_part"], how).drop("_part")


def with_repeats(df: DataFrame, key: str, spread_by: str, name: str, how: str = "left", parts: int = 32) -> DataFrame:
    """Rows with the number of rows that share their ``key``, where that is above one.

    Only repeated values are joined back (see :func:`join_in_parts`).  Rows
    with an unrepeated or null key have null (``how="left"``) or are left out
    (``"inner"``).
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) > 1)
    return join_in_parts(df, counts, [key], spread_by, how, parts)
