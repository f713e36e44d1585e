"""Taxpayer identifiers: validity flags and profiles, random draws, and full listings.

Flags and profiles run the rules of :mod:`quarry.functions.tin` over every
entity row.  Random identifiers are seeded per row id (the same draw on any
cluster).  The listings enumerate every invalid SSN of the 10^9 nine-digit
numbers and every EIN with an invalid prefix from ``spark.range`` with column
arithmetic only: no cross join, no sort, and an exact, analytically known
position for every value, so a corpus can be cut at any target without a
global limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.hashing import uniform_int
from quarry.functions.tin import (INVALID_EIN_PREFIXES, ITIN_GROUPS, VALID_EIN_PREFIXES, format_ssn,
                                  invalid_ssn_flag, is_itin_group, kind_from_reason, valid_ein_prefix,
                                  with_ssn_reason, zero_pad)
from quarry.operators.reduce import with_repeats
from quarry.sources.files import write_lines
from quarry.sources.tables import read_table

SEED = 42


# Flags, profile and audit over the staged entities.

def flag_itin(df: DataFrame, col: str = "tin", out: str = "is_itin") -> DataFrame:
    """Add ``out``: true for an ITIN, false for another well-formed value, null otherwise."""
    r = F.col("_reason")
    return (with_ssn_reason(df, col, "_reason")
            .withColumn(out, F.when(~r.isin("null", "malformed"), r == "itin")).drop("_reason"))


def flag_invalid_ssn(df: DataFrame, col: str = "tin", out: str = "is_invalid",
                     reason: str = "reason") -> DataFrame:
    """Add ``out`` (invalid SSN or not; null when null or malformed) and the first rule that applies."""
    return with_ssn_reason(df, col, reason).withColumn(out, invalid_ssn_flag(F.col(reason)))


def flag_ein(df: DataFrame, col: str = "tin", out: str = "valid_ein_prefix") -> DataFrame:
    """Add ``out``: whether a well-formed EIN has a valid prefix (null when null or malformed)."""
    return df.withColumn(out, valid_ein_prefix(F.col(col)))


def itin_flags(spark: SparkSession, root: str) -> DataFrame:
    """Each entity's identifier flagged as an ITIN or not (null when null or malformed)."""
    return flag_itin(read_table(spark, root, "demo_entities").select("id", "tin"))


def ssn_validity(spark: SparkSession, root: str) -> DataFrame:
    """Each entity's identifier flagged as an invalid SSN, with the first rule that applies."""
    return flag_invalid_ssn(read_table(spark, root, "demo_entities").select("id", "tin")) \
        .select("id", "tin", "is_invalid", "reason")


def ein_prefix_flags(spark: SparkSession, root: str) -> DataFrame:
    """Each entity's identifier flagged for a valid EIN prefix (null when null or malformed)."""
    return flag_ein(read_table(spark, root, "demo_entities").select("id", "tin"))


def tin_profile_of(entities: DataFrame) -> DataFrame:
    """Checked and invalid counts per entity type (as stored) and reason."""
    return (with_ssn_reason(entities.select("entity_type", "tin"))
                    .groupBy("entity_type", "reason")
                    .agg(F.count(F.lit(1)).alias("checked"),
                         F.count_if(invalid_ssn_flag(F.col("reason"))).alias("invalid")))


def tin_profile(spark: SparkSession, root: str) -> DataFrame:
    """Checked and invalid identifier counts per entity type and reason."""
    return tin_profile_of(read_table(spark, root, "demo_entities"))


def tin_audit(entities: DataFrame) -> DataFrame:
    """Kind of each identifier, whether it fits the entity type, and whether it repeats.

    A repeat is the same value with dashes removed in another row.  The
    counts come from one aggregate joined back in parts, so a value that many
    rows share is spread over tasks.
    """
    norm = F.replace(F.col("tin"), F.lit("-"), F.lit(""))
    rows = with_ssn_reason(entities.select("id", "entity_type", "tin", norm.alias("_norm")))
    kind = kind_from_reason(F.col("reason"))
    type_ok = (F.when(F.col("entity_type") == "B", kind == "itin")
                .when(F.col("entity_type") == "I", kind == "ssn"))
    return (with_repeats(rows, "_norm", "id", "_n")
                .select("id", "entity_type", kind.alias("kind"), type_ok.alias("type_ok"),
                        F.col("_n").isNotNull().alias("duplicate")))


def entity_tin_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each entity's identifier kind, whether it fits the entity type, and whether it repeats."""
    return tin_audit(read_table(spark, root, "demo_entities"))


# Random identifiers, one per row id.

def random_ssn(seed: int, key: Column, dashes: bool = True) -> Column:
    """A valid SSN: area 1-899 with 666 moved to 667, group 1-99, serial 1-9999."""
    area = uniform_int(seed, "ssn-area", 1, 899, key)
    area = F.when(area == 666, F.lit(667)).otherwise(area)
    return format_ssn(area, uniform_int(seed, "ssn-group", 1, 99, key),
                      uniform_int(seed, "ssn-serial", 1, 9999, key), dashes)


def random_itin(seed: int, key: Column, dashes: bool = True) -> Column:
    """An ITIN: area 900-999, one of the 28 ITIN groups, serial 0-9999."""
    groups = F.lit(ITIN_GROUPS)
    group = F.element_at(groups, uniform_int(seed, "itin-group", 1, len(ITIN_GROUPS), key).cast("int"))
    return format_ssn(uniform_int(seed, "itin-area", 900, 999, key), group,
                      uniform_int(seed, "itin-serial", 0, 9999, key), dashes)


def random_ein(seed: int, key: Column) -> Column:
    """An EIN pp-sssssss with a valid prefix and any 7-digit serial."""
    prefixes = F.lit(VALID_EIN_PREFIXES)
    prefix = F.element_at(prefixes, uniform_int(seed, "ein-prefix", 1, len(VALID_EIN_PREFIXES), key).cast("int"))
    return F.concat(prefix, F.lit("-"), zero_pad(uniform_int(seed, "ein-serial", 0, 9_999_999, key), 7))


NON_ITIN_GROUPS = [g for g in range(100) if g not in ITIN_GROUPS]


def random_invalid_ssn(seed: int, key: Column) -> Column:
    """An invalid SSN of any kind: area 000 or 666 with any group and serial;
    area 900-999 with a non-ITIN group; any other area with group 00 (half)
    or serial 0000 (half)."""
    area = uniform_int(seed, "bad-area", 0, 999, key)
    any_group = uniform_int(seed, "bad-group", 0, 99, key)
    any_serial = uniform_int(seed, "bad-serial", 0, 9999, key)
    non_itin = F.element_at(F.lit(NON_ITIN_GROUPS),
                            uniform_int(seed, "bad-non-itin", 1, len(NON_ITIN_GROUPS), key).cast("int"))
    zero_group = uniform_int(seed, "bad-half", 0, 1, key) == 0
    group = (F.when(area.isin(0, 666), any_group).when(area >= 900, non_itin)
              .when(zero_group, F.lit(0)).otherwise(F.greatest(any_group, F.lit(1))))
    serial = (F.when(area.isin(0, 666) | (area >= 900), any_serial)
               .when(zero_group, any_serial).otherwise(F.lit(0)))
    return format_ssn(area, group, serial)


def random_phone(seed: int, key: Column, formatted: bool = True) -> Column:
    """A US phone: area 200-999 but never 555, exchange 200-999, line 0000-9999."""
    a = uniform_int(seed, "phone-area", 200, 998, key)
    a = F.when(a >= 555, a + 1).otherwise(a)
    e = uniform_int(seed, "phone-exchange", 200, 999, key)
    n = uniform_int(seed, "phone-line", 0, 9999, key)
    if formatted:
        return F.concat(F.lit("("), zero_pad(a, 3), F.lit(") "), zero_pad(e, 3), F.lit("-"), zero_pad(n, 4))
    return F.concat(zero_pad(a, 3), zero_pad(e, 3), zero_pad(n, 4))


def _per_entity(spark: SparkSession, root: str, name: str, value: Column) -> DataFrame:
    return read_table(spark, root, "demo_entities").select("id", value.alias(name))


def gen_ssns(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """A seeded random valid SSN for each entity id."""
    return _per_entity(spark, root, "tin", random_ssn(seed, F.col("id")))


def gen_itins(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """A seeded random ITIN for each entity id."""
    return _per_entity(spark, root, "tin", random_itin(seed, F.col("id")))


def gen_eins(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """A seeded random EIN with a valid prefix for each entity id."""
    return _per_entity(spark, root, "tin", random_ein(seed, F.col("id")))


def gen_invalid_ssns(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """A seeded random invalid SSN of any kind for each entity id."""
    return _per_entity(spark, root, "tin", random_invalid_ssn(seed, F.col("id")))


def gen_phone_numbers(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """A seeded random US phone number for each entity id."""
    return _per_entity(spark, root, "phone", random_phone(seed, F.col("id")))


def gen_tins(spark: SparkSession, n: int, kind: str, seed: int = SEED) -> DataFrame:
    """``n`` random identifiers of one kind: SSN, ITIN, EIN or INVALID_SSN."""
    makers = {"SSN": random_ssn, "ITIN": random_itin, "EIN": random_ein, "INVALID_SSN": random_invalid_ssn}
    if kind not in makers:
        raise ValueError(f"unknown identifier kind: {kind}")
    return spark.range(n).select("id", makers[kind](seed, F.col("id")).alias("tin"))


# Full listings of invalid identifiers.

# Invalid SSNs per area: all 10^6 of 000 and 666; 72 non-ITIN groups x 10^4
# serials of 900-999; group 00 (10^4) plus serial 0000 of groups 01-99 (99)
# elsewhere.
PER_AREA_ALL = 1_000_000
PER_AREA_HIGH = len(NON_ITIN_GROUPS) * 10_000
PER_AREA_OTHER = 10_000 + 99
TOTAL_INVALID_SSNS = 2 * PER_AREA_ALL + 100 * PER_AREA_HIGH + 898 * PER_AREA_OTHER


def _per_area(area: Column) -> Column:
    return (F.when(area.isin(0, 666), F.lit(PER_AREA_ALL)).when(area >= 900, F.lit(PER_AREA_HIGH))
             .otherwise(F.lit(PER_AREA_OTHER)))


def _before_area(area: Column) -> Column:
    """How many invalid SSNs lie in areas below ``area`` (closed form)."""
    a = area.cast("long")
    others = F.greatest(F.least(a, F.lit(900)) - F.lit(1) - F.when(a > 666, 1).otherwise(0), F.lit(0))
    return (F.when(a > 0, PER_AREA_ALL).otherwise(0) + F.when(a > 666, PER_AREA_ALL).otherwise(0)
            + others * PER_AREA_OTHER + F.greatest(a - 900, F.lit(0)) * PER_AREA_HIGH)


def _non_itin_rank(group: Column) -> Column:
    """Position of a non-ITIN group among the 72 (0-69 -> 0-69, 89 -> 70, 93 -> 71)."""
    return F.when(group < 70, group).when(group == 89, F.lit(70)).otherwise(F.lit(71))


def invalid_ssns_between(spark: SparkSession, lo: int, hi: int, partitions: int | None = None) -> DataFrame:
    """Every invalid SSN among the nine-digit numbers in [lo, hi), with its position.

    Scans the numbers of the range and keeps the invalid ones; for the whole
    space :func:`invalid_ssns` generates only the invalid values instead.
    ``position`` is the value's 0-based rank among all invalid SSNs in
    ascending order, computed in closed form.
    """
    n = spark.range(lo, hi, numPartitions=partitions) if partitions else spark.range(lo, hi)
    area = (F.col("id") / 1_000_000).cast("long")
    group = ((F.col("id") / 10_000).cast("long") % 100)
    serial = F.col("id") % 10_000
    itin = (area >= 900) & is_itin_group(group)
    invalid = ~itin & (area.isin(0, 666) | (area >= 900) | (group == 0) | (serial == 0))
    within = (F.when(area.isin(0, 666), group * 10_000 + serial)
               .when(area >= 900, _non_itin_rank(group) * 10_000 + serial)
               .when(group == 0, serial).otherwise(F.lit(10_000) + group - 1))
    return n.where(invalid).select(zero_pad(F.col("id"), 9).alias("tin"),
                                   (_before_area(area) + within).alias("position"))


# Where each run of areas starts in the ascending listing of invalid SSNs.
_LOW_START = PER_AREA_ALL                       # areas 1-665
_666_START = _LOW_START + 665 * PER_AREA_OTHER  # area 666
_MID_START = _666_START + PER_AREA_ALL          # areas 667-899
_HIGH_START = _MID_START + 233 * PER_AREA_OTHER  # areas 900-999


def invalid_ssns(spark: SparkSession, partitions: int | None = None, first: int | None = None) -> DataFrame:
    """All 83,068,902 invalid SSNs in ascending order (or the ``first`` n), one row per position.

    Each position 0..N-1 is decoded straight into its value (area run, then
    group and serial within the area), so only the invalid values are ever
    generated; ``position`` equals the value's rank.
    """
    end = TOTAL_INVALID_SSNS if first is None else max(0, min(int(first), TOTAL_INVALID_SSNS))
    n = spark.range(0, end, numPartitions=partitions) if partitions else spark.range(0, end)
    p = F.col("id")
    area = (F.when(p < _LOW_START, F.lit(0))
             .when(p < _666_START, F.lit(1) + ((p - _LOW_START) / PER_AREA_OTHER).cast("long"))
             .when(p < _MID_START, F.lit(666))
             .when(p < _HIGH_START, F.lit(667) + ((p - _MID_START) / PER_AREA_OTHER).cast("long"))
             .otherwise(F.lit(900) + ((p - _HIGH_START) / PER_AREA_HIGH).cast("long")))
    within = (F.when(p < _LOW_START, p)
               .when(p < _666_START, (p - _LOW_START) % PER_AREA_OTHER)
               .when(p < _MID_START, p - _666_START)
               .when(p < _HIGH_START, (p - _MID_START) % PER_AREA_OTHER)
               .otherwise((p - _HIGH_START) % PER_AREA_HIGH))
    non_itin = F.lit(NON_ITIN_GROUPS)
    whole = (area == 0) | (area == 666)
    high = area >= 900
    group = (F.when(whole, (within / 10_000).cast("long"))
              .when(high, F.element_at(non_itin, (within / 10_000).cast("int") + 1))
              .when(within < 10_000, F.lit(0)).otherwise(within - 10_000 + 1))
    serial = F.when(whole | high | (within < 10_000), within % 10_000).otherwise(F.lit(0))
    return n.select(format_ssn(area, group, serial, dashes=False).alias("tin"), p.alias("position"))


def invalid_eins(spark: SparkSession, partitions: int | None = None) -> DataFrame:
    """All 10^7 serials of each of the 17 invalid EIN prefixes, in prefix then serial order.

    The prefix is looked up from the row number, so no cross join is needed.
    """
    total = len(INVALID_EIN_PREFIXES) * 10_000_000
    n = spark.range(0, total, numPartitions=partitions) if partitions else spark.range(0, total)
    prefixes = F.lit(INVALID_EIN_PREFIXES)
    prefix = F.element_at(prefixes, ((F.col("id") / 10_000_000).cast("int") + 1))
    return n.select(F.concat(prefix, F.lit("-"), zero_pad(F.col("id") % 10_000_000, 7)).alias("tin"),
                    F.col("id").alias("position"))


def all_invalid_tins(spark: SparkSession) -> DataFrame:
    """All invalid SSNs (83,068,902) followed by all invalid-prefix EINs (170,000,000).

    A union keeps the SSN partitions (in ascending order) ahead of the EIN
    partitions, so the rows come out in listing order partition by partition.
    """
    return invalid_ssns(spark).select("tin").unionByName(invalid_eins(spark).select("tin"))


def write_invalid_tin_file(spark: SparkSession, path: str, rows_per_file: int | None = None) -> None:
    """All invalid SSNs, then all invalid-prefix EINs, one per line; part files
    read in name order give the whole listing in order."""
    write_lines(all_invalid_tins(spark), "tin", path, rows_per_file)


def invalid_ssn_corpus(spark: SparkSession, target: int, seed: int = SEED) -> DataFrame:
    """``target`` lines: the first invalid SSNs in order, padded when there are
    too few with random 9-character values whose first character is A-Z."""
    ssns = invalid_ssns(spark, first=target).select("tin")
    shortfall = max(0, target - TOTAL_INVALID_SSNS)
    if not shortfall:
        return ssns
    key = F.col("id")
    letter = F.expr(f"char(65 + pmod(xxhash64({int(seed)}, 'pad-letter', id), 26))")
    pad = spark.range(shortfall).select(
        F.concat(letter, zero_pad(uniform_int(seed, "pad-digits", 0, 99_999_999, key), 8)).alias("tin"))
    return ssns.unionByName(pad)


def write_invalid_ssn_corpus(spark: SparkSession, target: int, path: str,
                             rows_per_file: int = 10_000_000, seed: int = SEED) -> None:
    """Write the corpus as line files of at most ``rows_per_file`` lines each."""
    write_lines(invalid_ssn_corpus(spark, target, seed), "tin", path, rows_per_file)


# Reference SQL (DuckDB) for the flags, profile and audit.

_PARTS = ("CASE WHEN regexp_matches(tin, '^[0-9]{9}$') OR regexp_matches(tin, '^[0-9]{3}-[0-9]{2}-[0-9]{4}$') "
          "THEN replace(tin, '-', '') END")
_REASON_SQL = f"""CASE WHEN tin IS NULL THEN 'null' WHEN d IS NULL THEN 'malformed'
  WHEN CAST(substr(d, 1, 3) AS INT) >= 900 AND (CAST(substr(d, 4, 2) AS INT) BETWEEN 70 AND 88
       OR CAST(substr(d, 4, 2) AS INT) BETWEEN 90 AND 92 OR CAST(substr(d, 4, 2) AS INT) BETWEEN 94 AND 99)
       THEN 'itin'
  WHEN substr(d, 1, 3) IN ('000', '666') OR CAST(substr(d, 1, 3) AS INT) >= 900 THEN 'area'
  WHEN substr(d, 4, 2) = '00' THEN 'group' WHEN substr(d, 6, 4) = '0000' THEN 'serial' ELSE 'valid' END"""
_REASONS = f"SELECT *, {_REASON_SQL} AS reason FROM (SELECT *, {_PARTS} AS d FROM demo_entities)"

ITIN_FLAGS_SQL = f"""
SELECT id, tin, CASE WHEN reason IN ('null', 'malformed') THEN NULL ELSE reason = 'itin' END AS is_itin
FROM ({_REASONS})
"""

SSN_VALIDITY_SQL = f"""
SELECT id, tin, CASE WHEN reason IN ('null', 'malformed') THEN NULL ELSE reason IN ('area', 'group', 'serial') END
       AS is_invalid, reason FROM ({_REASONS})
"""

EIN_PREFIX_FLAGS_SQL = f"""
SELECT id, tin, CASE WHEN regexp_matches(tin, '^[0-9]{{9}}$') OR regexp_matches(tin, '^[0-9]{{2}}-[0-9]{{7}}$')
  THEN substr(tin, 1, 2) NOT IN ({", ".join(f"'{p}'" for p in INVALID_EIN_PREFIXES)}) END AS valid_ein_prefix
FROM demo_entities
"""

TIN_PROFILE_SQL = f"""
SELECT entity_type, reason, COUNT(*) AS checked, COUNT(*) FILTER (WHERE reason IN ('area', 'group', 'serial'))
       AS invalid FROM ({_REASONS}) GROUP BY 1, 2
"""

ENTITY_TIN_AUDIT_SQL = f"""
WITH r AS (SELECT *, replace(tin, '-', '') AS n FROM ({_REASONS})),
c AS (SELECT n, COUNT(*) AS k FROM r WHERE n IS NOT NULL GROUP BY n)
SELECT id, entity_type,
       CASE reason WHEN 'itin' THEN 'itin' WHEN 'valid' THEN 'ssn' WHEN 'null' THEN 'null'
            WHEN 'malformed' THEN 'malformed' ELSE 'invalid' END AS kind,
       CASE entity_type WHEN 'B' THEN reason = 'itin' WHEN 'I' THEN reason = 'valid' END AS type_ok,
       coalesce(c.k > 1, false) AS duplicate
FROM r LEFT JOIN c USING (n)
"""
