"""Text helpers: blanks, trimming and CSV field quoting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_to_null(c: Column) -> Column:
    """Trimmed text, or null when the text is null or only blanks."""
    t = F.trim(c)
    return F.when(t != "", t)


def csv_field(c: Column) -> Column:
    """One CSV field: null and empty print as nothing; a field holding a comma,
    double quote, carriage return or line feed is quoted with inner quotes
    doubled; any other text is printed as is, blanks kept."""
    s = F.coalesce(c.cast("string"), F.lit(""))
    needs_quotes = s.rlike('[,"\\r\\n]')
    return F.when(needs_quotes, F.concat(F.lit('"'), F.replace(s, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(s)


def csv_line(*cols: Column) -> Column:
    """Comma-joined CSV fields, no trailing comma."""
    return F.concat_ws(",", *[csv_field(c) for c in cols])
