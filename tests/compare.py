"""Result comparison between Spark and DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

import duckdb


def duck_rows(sf_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with every parquet table of ``sf_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(sf_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None or isinstance(v, bool):
        return v
    if isinstance(v, (int, float, Decimal)):
        return Decimal(str(v))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key_part(v):
    if v is None:
        return (0, "")
    if isinstance(v, Decimal):
        return (1, f"{float(v):.9e}")
    return (1, str(v))


def _sort_key(row):
    return tuple(_key_part(v) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, Decimal) and isinstance(b, Decimal):
        return abs(a - b) <= Decimal("1e-6") * max(Decimal(1), abs(a))
    return a == b


def assert_same_rows(spark_df, sf_dir: str, sql: str) -> int:
    """Spark rows equal the SQL's rows as multisets, columns matched by name."""
    cols, expected = duck_rows(sf_dir, sql)
    got = spark_df.select(*cols).collect()
    got = sorted((tuple(_norm(v) for v in r) for r in got), key=_sort_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        assert all(_close(a, b) for a, b in zip(g, e)), f"\nspark:  {g}\nduckdb: {e}\ncolumns: {cols}"
    return len(got)
