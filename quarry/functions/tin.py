"""Taxpayer identifier rules as Column expressions (no Python on executors).

An SSN or ITIN is area-group-serial (3-2-4 digits), written with or without
the two dashes of ddd-dd-dddd; an EIN is prefix-serial (2-7), with or without
a dash after the prefix.  Values are not trimmed: surrounding blanks make a
value malformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ITIN groups: 70-88, 90-92 and 94-99 (28 groups).
ITIN_GROUPS = list(range(70, 89)) + [90, 91, 92] + list(range(94, 100))
# The 17 EIN prefixes never issued; every other two-digit prefix is valid.
INVALID_EIN_PREFIXES = ["00", "07", "08", "09", "17", "18", "19", "28", "29", "49",
                        "69", "70", "78", "79", "89", "96", "97"]
VALID_EIN_PREFIXES = [f"{p:02d}" for p in range(100) if f"{p:02d}" not in INVALID_EIN_PREFIXES]



def ssn_digits(c: Column) -> Column:
    """The nine digits of a 3-2-4 value given as ddddddddd or ddd-dd-dddd; null otherwise.

    Substring checks and one pattern test on nine characters: cheap enough to
    run on every row.
    """
    dashed = (F.length(c) == 11) & (F.substring(c, 4, 1) == "-") & (F.substring(c, 7, 1) == "-")
    d = (F.when(F.length(c) == 9, c)
          .when(dashed, F.concat(F.substring(c, 1, 3), F.substring(c, 5, 2), F.substring(c, 8, 4))))
    return F.when(d.rlike(r"^[0-9]{9}$"), d)


def ssn_parts(c: Column) -> tuple[Column, Column, Column, Column]:
    """(well formed, area, group, serial) of a 3-2-4 value; parts are null when malformed."""
    d = ssn_digits(c)
    return (d.isNotNull(), F.substring(d, 1, 3).cast("int"), F.substring(d, 4, 2).cast("int"),
            F.substring(d, 6, 4).cast("int"))


def with_ssn_reason(df: DataFrame, col: str = "tin", out: str = "reason") -> DataFrame:
    """Add ``out``, the first rule that applies to ``col`` (see :func:`ssn_reason`).

    The digits are computed once in their own projection and the rules read
    integer columns, so the text is parsed once per row rather than once per
    rule branch.
    """
    d = df.withColumn("_ssn_d", ssn_digits(F.col(col)))
    parts = d.withColumn("_ssn_a", F.substring("_ssn_d", 1, 3).cast("int")) \
             .withColumn("_ssn_g", F.substring("_ssn_d", 4, 2).cast("int")) \
             .withColumn("_ssn_s", F.substring("_ssn_d", 6, 4).cast("int"))
    reason = _reason(F.col(col), F.col("_ssn_d").isNotNull(), F.col("_ssn_a"), F.col("_ssn_g"), F.col("_ssn_s"))
    return parts.withColumn(out, reason).drop("_ssn_d", "_ssn_a", "_ssn_g", "_ssn_s")


def is_itin_group(group: Column) -> Column:
    return group.between(70, 88) | group.between(90, 92) | group.between(94, 99)


def itin_flag(c: Column) -> Column:
    """True for an ITIN (area 900-999 with an ITIN group, any serial), false
    for another well-formed value, null when null or malformed."""
    ok, area, group, _ = ssn_parts(c)
    return F.when(ok, area.between(900, 999) & is_itin_group(group))


def ssn_reason(c: Column) -> Column:
    """The first rule that applies: itin, area, group, serial, valid, malformed or null."""
    return _reason(c, *ssn_parts(c))


def _reason(c: Column, ok: Column, area: Column, group: Column, serial: Column) -> Column:
    return (F.when(c.isNull(), F.lit("null"))
             .when(~ok, F.lit("malformed"))
             .when(area.between(900, 999) & is_itin_group(group), F.lit("itin"))
             .when(area.isin(0, 666) | area.between(900, 999), F.lit("area"))
             .when(group == 0, F.lit("group"))
             .when(serial == 0, F.lit("serial"))
             .otherwise(F.lit("valid")))


def invalid_ssn_flag(reason: Column) -> Column:
    """Invalid SSN from its reason: true for area, group or serial; null when null or malformed."""
    return (F.when(reason.isin("area", "group", "serial"), F.lit(True))
             .when(reason.isin("itin", "valid"), F.lit(False)))


def valid_ein_prefix(c: Column) -> Column:
    """True when a well-formed EIN has a valid prefix; null when null or malformed."""
    ok = c.rlike(r"\A[0-9]{2}-?[0-9]{7}\z")
    return F.when(ok, ~F.substring(c, 1, 2).isin(*INVALID_EIN_PREFIXES))


def kind_from_reason(r: Column) -> Column:
    """itin, ssn (valid), invalid, malformed or null, from a reason column."""
    return (F.when(r == "itin", F.lit("itin")).when(r == "valid", F.lit("ssn"))
             .when(r.isin("area", "group", "serial"), F.lit("invalid")).otherwise(r))


def tin_kind(c: Column) -> Column:
    """itin, ssn (valid), invalid, malformed or null."""
    return kind_from_reason(ssn_reason(c))


def zero_pad(c: Column, width: int) -> Column:
    """A non-negative integer as text, left-padded with zeros (cheaper than format_string)."""
    return F.lpad(c.cast("string"), width, "0")


def format_ssn(area: Column, group: Column, serial: Column, dashes: bool = True) -> Column:
    sep = F.lit("-" if dashes else "")
    return F.concat(zero_pad(area, 3), sep, zero_pad(group, 2), sep, zero_pad(serial, 4))
