"""Pieces of DuckDB reference SQL shared by the reference queries of the jobs.

Reference SQL states what a job returns in a second, independent form; tests
run it in DuckDB over the same parquet tables and compare.  Percentages are
rounded in integer arithmetic here, so they do not depend on how either
engine divides decimals.
"""

from __future__ import annotations


def q(name: str) -> str:
    """A quoted column name (several counters are SQL keywords)."""
    return f'"{name}"'


def pct_sql(num: str, den: str, guard: str | None = None, scale: int = 2) -> str:
    """``100 * num / den`` rounded half away from zero to ``scale`` places."""
    g = guard or den
    n = f"CAST(({num}) * 1000000 AS HUGEINT)"
    d = f"CAST(({den}) * 1000000 AS HUGEINT)"
    qv = f"({n} * {100 * 10 ** scale})"
    rounded = f"(sign({qv}) * sign({d}) * ((abs({qv}) * 2 + abs({d})) // (2 * abs({d}))))"
    return (f"(CASE WHEN ({num}) IS NOT NULL AND ({g}) > 0 AND ({den}) <> 0 "
            f"THEN CAST({rounded} AS DOUBLE) / {10 ** scale} END)")


def round_div_sql(num: str, den: str, scale: int = 2) -> str:
    """``num / den`` rounded half away from zero; null on a zero denominator."""
    n = f"CAST(({num}) * 1000000 AS HUGEINT)"
    d = f"CAST(({den}) * 1000000 AS HUGEINT)"
    qv = f"({n} * {10 ** scale})"
    rounded = f"(sign({qv}) * sign({d}) * ((abs({qv}) * 2 + abs({d})) // (2 * abs({d}))))"
    return f"(CASE WHEN ({den}) <> 0 THEN CAST({rounded} AS DOUBLE) / {10 ** scale} END)"


def trunc_pct_sql(cur: str, base: str) -> str:
    """``100 * (cur - base) / base`` truncated toward zero to 2 places; null on a 0 or null base."""
    c = f"CAST(({cur}) * 1000000 AS HUGEINT)"
    b = f"CAST(({base}) * 1000000 AS HUGEINT)"
    num = f"(({c} - {b}) * 10000)"
    hundredths = f"(sign({num}) * sign({b}) * (abs({num}) // abs({b})))"
    return f"(CASE WHEN ({base}) <> 0 THEN CAST({hundredths} AS DOUBLE) / 100 END)"
