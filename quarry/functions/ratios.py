"""Ratios and percent changes with the rounding rules of the reports."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _exact(c: Column) -> Column:
    # Counters are BIGINT and times DECIMAL(18,6).  DECIMAL(24,6) holds any
    # realistic daily total and leaves room for the factors of a rounded quotient.
    return c.cast("decimal(24,6)")


def _rounded(num: Column, den: Column, factor: int, scale: int) -> Column:
    """``factor * num / den`` rounded half up once, from the exact remainder; null for a zero ``den``."""
    a = F.abs(_exact(num)) * F.lit(Decimal(2 * factor * 10**scale))
    b = F.nullif(F.abs(_exact(den)), F.lit(0).cast("decimal(24,6)"))
    steps = trunc_div(a + b, b * F.lit(Decimal(2)))
    signed = F.when((num < 0) != (den < 0), -steps).otherwise(steps)
    return (signed * F.lit(Decimal(1).scaleb(-scale))).cast(f"decimal(38,{scale})")


def pct(num: Column, den: Column, guard: Column | None = None, scale: int = 2) -> Column:
    """``100 * num / den`` rounded half up to ``scale`` places.

    Null when ``num`` is null, or when the guard (``den`` unless given) is null
    or not above zero.  A zero ``den`` behind a positive guard also gives null.
    """
    g = den if guard is None else guard
    return F.when(num.isNotNull() & g.isNotNull() & (g > 0), _rounded(num, den, 100, scale))


def round_div(num: Column, den: Column, scale: int = 2) -> Column:
    """``num / den`` rounded half up; null on a null or zero denominator."""
    return _rounded(num, den, 1, scale)


def trunc_div(a: Column, b: Column) -> Column:
    """Integral quotient truncated toward zero, exact for integers and decimals.

    ``a % b`` keeps the sign of ``a``, so ``a - a % b`` is an exact multiple of
    ``b`` and the division that follows cannot round.
    """
    return ((a - (a % b)) / b).cast("decimal(38,0)")


def trunc_pct_change(cur: Column, base: Column) -> Column:
    """``100 * (cur - base) / base`` truncated toward zero to 2 places, DECIMAL(18,2).

    200 over 300 gives 66.66 (not 66.67).  Null when the base is null or zero.
    """
    num = (cur.cast("decimal(38,6)") - base.cast("decimal(38,6)")) * F.lit(10000)
    den = base.cast("decimal(38,6)")
    hundredths = F.when(base.isNotNull() & (base != 0), trunc_div(num.cast("decimal(38,6)"), den))
    return (hundredths / F.lit(100)).cast("decimal(18,2)")


def sum_of(*cols: Column) -> Column:
    """Sum of already aggregated totals: null when any of them is null."""
    out = cols[0]
    for c in cols[1:]:
        out = out + c
    return out
