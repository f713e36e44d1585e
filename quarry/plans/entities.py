"""The entity table: synthetic entities, defaults, constraint checks and loads.

The entity table holds one row per person (type I) or business (type B) with
a unique 9-digit taxpayer identifier.  Staged rows get the table's defaults,
then every broken rule (not null, maximum and exact length, allowed type) and
every repeated key is listed; clean rows are loaded and the rest are
quarantined with their broken rules.  Synthetic entities that satisfy every
rule can be generated for each staged row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.hashing import pick, uniform_int
from quarry.functions.tin import ITIN_GROUPS, format_ssn, zero_pad
from quarry.operators.rank import assign_identity, shuffled_rank
from quarry.operators.reduce import with_repeats
from quarry.plans.identifiers import random_phone
from quarry.session import run_folder, work_root
from quarry.sources.batches import append_in_batches
from quarry.sources.tables import read_table
from quarry.sources.versions import next_version, read_versions

SEED = 42
AS_OF = "2026-12-31 00:00:00"
ENTITY_TYPES = ("I", "B")
DEFAULT_TYPE = "I"
DEFAULT_COUNTRY = "United States"
ENTITY_COLUMNS = ["id", "tin", "entity_type", "legal_name", "first_name", "middle_name", "last_name", "email",
                  "phone", "birthdate", "street_address", "city", "state", "zip_code", "country", "create_ts"]

ENTITY_TYPES_OF = {"id": "bigint", "birthdate": "date", "create_ts": "timestamp_ntz",
                   **{c: "string" for c in ENTITY_COLUMNS if c not in ("id", "birthdate", "create_ts")}}

# The entity table's rules: required columns, maximum lengths in characters,
# exact lengths, and the allowed entity types.
NOT_NULL = ["tin", "entity_type", "legal_name", "email", "phone", "birthdate", "street_address", "city", "state",
            "zip_code", "country"]
MAX_LENGTH = {"legal_name": 150, "first_name": 50, "middle_name": 50, "last_name": 50, "email": 100,
              "street_address": 200, "city": 50, "zip_code": 10, "country": 20}
EXACT_LENGTH = {"tin": 9, "phone": 10, "state": 2, "entity_type": 1}


def apply_defaults(df: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Null type becomes I, null country United States, null creation time ``as_of``.

    Absent columns are added with their default (null where there is none);
    without an ``id`` column, rows are numbered from 1 like an identity.
    """
    for c in ENTITY_COLUMNS:
        if c != "id" and c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast(ENTITY_TYPES_OF[c]))
    if "id" not in df.columns:
        df = assign_identity(df, "id")
    fills = {"entity_type": F.coalesce(F.col("entity_type"), F.lit(DEFAULT_TYPE)),
             "country": F.coalesce(F.col("country"), F.lit(DEFAULT_COUNTRY)),
             "create_ts": F.coalesce(F.col("create_ts"), F.lit(as_of).cast("timestamp_ntz"))}
    return df.select(*[fills.get(c, F.col(c)).alias(c) for c in ENTITY_COLUMNS])


def broken_rules(df: DataFrame) -> Column:
    """An array of (column, rule) structs, one per rule the row breaks."""
    def br(column: str, rule: str, cond: Column) -> Column:
        return F.when(cond, F.struct(F.lit(column).alias("column"), F.lit(rule).alias("rule")))
    checks = [br(c, "not_null", F.col(c).isNull()) for c in NOT_NULL]
    checks += [br(c, "max_length", F.length(F.col(c)) > n) for c, n in MAX_LENGTH.items()]
    checks += [br(c, "exact_length", F.length(F.col(c)) != n) for c, n in EXACT_LENGTH.items()]
    checks += [br("entity_type", "type_check", ~F.col("entity_type").isin(*ENTITY_TYPES))]
    return F.array_compact(F.array(*checks))


def rule_names(df: DataFrame) -> Column:
    """The broken rules of a row as an array of texts ``column:rule``."""
    return F.transform(broken_rules(df), lambda r: F.concat(r["column"], F.lit(":"), r["rule"]))


def constraint_violations_of(df: DataFrame) -> DataFrame:
    """One row per entity row and broken rule (after defaults)."""
    return (df.select("id", F.explode(broken_rules(df)).alias("v"))
              .select("id", F.col("v.column").alias("column"), F.col("v.rule").alias("rule")))


def duplicate_keys_of(df: DataFrame) -> DataFrame:
    """Rows whose id, or whose non-null tin (exactly as stored), occurs more than once.

    Each key is counted by one aggregate and joined back in parts, so a value
    that many rows share is spread over tasks.
    """
    out = None
    for key in ("id", "tin"):
        part = with_repeats(df.select("id", key), key, "id", "occurrences", "inner").select(
            "id", F.lit(key).alias("key"), F.col(key).cast("string").alias("value"), "occurrences")
        out = part if out is None else out.unionByName(part)
    return out


def entity_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Staged entities with the entity table's defaults filled in."""
    return apply_defaults(read_table(spark, root, "demo_entities"))


def entity_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Each staged entity's broken rules (after defaults): column and rule."""
    return constraint_violations_of(entity_defaults(spark, root))


def entity_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Staged entities whose id or identifier occurs more than once."""
    return duplicate_keys_of(read_table(spark, root, "demo_entities"))


def with_problems(rows: DataFrame) -> DataFrame:
    """Add ``problems``: the broken rules of each row, and the keys (id, tin) that it shares with another."""
    dups = duplicate_keys_of(rows).groupBy("id").agg(
        F.collect_set(F.concat(F.lit("duplicate_"), F.col("key"))).alias("_keys"))
    return (rows.withColumn("_rules", rule_names(rows)).join(dups, "id", "left")
                .withColumn("problems", F.concat("_rules", F.coalesce(F.col("_keys"), F.array().cast("array<string>"))))
                .drop("_rules", "_keys"))


def load_entities(staged: DataFrame, table: str, quarantine: str, as_of: str = AS_OF) -> DataFrame:
    """Load clean staged rows into the entity table and quarantine the rest.

    A row is clean when it breaks no rule and no key (every row sharing a
    repeated id or tin is quarantined, and so is a row whose tin an earlier
    load has stored).  Quarantined rows are written with their broken rules
    and keys.  Ids already loaded or quarantined are skipped, so a rerun loads
    nothing twice.  Both tables are folders of finished versions, one for each
    load (see :func:`quarry.sources.versions.read_versions`).  The flagged rows
    are checkpointed to the shared folder so both writes read one computed
    result.  Returns the rows loaded by this run.
    """
    spark = staged.sparkSession
    flagged = with_problems(apply_defaults(staged, as_of))
    loaded = read_versions(spark, table)
    for done in (loaded, read_versions(spark, quarantine)):
        if done is not None:
            flagged = flagged.join(done.select("id"), "id", "left_anti")
    work_root(spark)
    flagged = flagged.select(*ENTITY_COLUMNS, "problems").checkpoint()
    clean, bad = flagged.where(F.size("problems") == 0), flagged.where(F.size("problems") > 0)
    if loaded is not None:
        # No tin repeats among the clean rows, so none is a hot key here.
        taken = clean.join(loaded.select("tin"), "tin", "left_semi").withColumn("problems", F.array(F.lit("loaded_tin")))
        clean = clean.join(loaded.select("tin"), "tin", "left_anti")
        bad = bad.unionByName(taken)
    # Quarantine first: what it takes is judged against the table before this load.
    bad.write.parquet(next_version(spark, quarantine))
    target = next_version(spark, table)
    clean.select(*ENTITY_COLUMNS).write.parquet(target)
    return spark.read.parquet(target)


def entity_table_load(spark: SparkSession, root: str) -> DataFrame:
    """Clean staged entities loaded into a fresh entity table; the rest quarantined."""
    base = run_folder(spark, "entity_table_load")
    return load_entities(read_table(spark, root, "demo_entities"), base + "/entities", base + "/quarantine")


# Synthetic entities.  Word lists are our own; combinations give variety.
FIRST_NAMES = ["James", "Mary", "Robert", "Patricia", "John", "Jennifer", "Michael", "Linda", "David", "Elizabeth",
               "William", "Barbara", "Richard", "Susan", "Joseph", "Jessica", "Thomas", "Sarah", "Carlos", "Karen",
               "Daniel", "Lisa", "Matthew", "Nancy", "Anthony", "Betty", "Mark", "Sandra", "Wei", "Ashley",
               "Steven", "Kimberly", "Andrew", "Emily", "Kenji", "Donna", "Omar", "Michelle", "Ivan", "Amara"]
LAST_NAMES = ["Smith", "Johnson", "Williams", "Brown", "Jones", "Garcia", "Miller", "Davis", "Rodriguez", "Martinez",
              "Hernandez", "Lopez", "Gonzalez", "Wilson", "Anderson", "Thomas", "Taylor", "Moore", "Jackson", "Martin",
              "Lee", "Perez", "Thompson", "White", "Harris", "Sanchez", "Clark", "Ramirez", "Lewis", "Robinson",
              "Walker", "Young", "Allen", "King", "Wright", "Scott", "Torres", "Nguyen", "Hill", "Flores"]
COMPANY_WORDS = ["Summit", "Harbor", "Pioneer", "Granite", "Evergreen", "Beacon", "Cedar", "Liberty", "Atlas",
                 "Horizon", "Keystone", "Riverbend", "Silverline", "Northwind", "Bluewater", "Ironwood", "Prairie",
                 "Lakeside", "Redwood", "Oakmont"]
COMPANY_KINDS = ["Logistics", "Holdings", "Foods", "Analytics", "Manufacturing", "Consulting", "Builders",
                 "Health", "Energy", "Media", "Partners", "Supply", "Systems", "Labs", "Outfitters"]
COMPANY_SUFFIXES = ["Inc", "LLC", "Corp", "Co", "Group", "Ltd"]
STREET_NAMES = ["Main", "Oak", "Maple", "Cedar", "Elm", "Washington", "Lake", "Hill", "Park", "Pine", "Sunset",
                "Lincoln", "Jackson", "River", "Church", "Highland", "Forest", "Meadow", "Spring", "Walnut"]
STREET_KINDS = ["St", "Ave", "Rd", "Blvd", "Ln", "Dr", "Ct", "Way", "Pl", "Ter"]
# City, state and the first three digits of its zip codes.
CITIES = [("Springfield", "IL", "627"), ("Austin", "TX", "787"), ("Denver", "CO", "802"), ("Portland", "OR", "972"),
          ("Columbus", "OH", "432"), ("Raleigh", "NC", "276"), ("Madison", "WI", "537"), ("Tucson", "AZ", "857"),
          ("Albany", "NY", "122"), ("Boise", "ID", "837"), ("Richmond", "VA", "232"), ("Omaha", "NE", "681"),
          ("Nashville", "TN", "372"), ("Tampa", "FL", "336"), ("Sacramento", "CA", "958"), ("Salem", "MA", "019"),
          ("Trenton", "NJ", "086"), ("Reno", "NV", "895"), ("Spokane", "WA", "992"), ("Savannah", "GA", "314"),
          ("Lansing", "MI", "489"), ("Dover", "DE", "199"), ("Helena", "MT", "596"), ("Topeka", "KS", "666")]
EMAIL_DOMAINS = ["example.com", "example.org", "example.net", "mail.example.com"]

SSN_SPACE = 898 * 99 * 9999
ITIN_SPACE = 100 * len(ITIN_GROUPS) * 10_000


def _coprime(n: int, start: int) -> int:
    a = start % n or 1
    while math.gcd(a, n) != 1:
        a += 1
    return a


def _permuted(rank: Column, space: int, seed: int, salt: int) -> Column:
    """Index ``rank - 1`` sent through an affine bijection of 0..space-1 (seeded)."""
    a = _coprime(space, 2_654_435_761 + seed * 97 + salt)
    b = (seed * 1_000_003 + salt) % space
    rank = F.when(rank <= space, rank).otherwise(F.raise_error(F.lit(
        f"more rows of one type than its {space} identifiers")).cast("long"))
    return F.pmod((rank - 1) * F.lit(a) + F.lit(b), F.lit(space))


def _ssn_from_index(p: Column) -> Column:
    area_idx = (p / (99 * 9999)).cast("long")
    area = F.when(area_idx + 1 >= 666, area_idx + 2).otherwise(area_idx + 1)
    rem = p % (99 * 9999)
    return format_ssn(area, (rem / 9999).cast("long") + 1, rem % 9999 + 1, dashes=False)


def _itin_from_index(p: Column) -> Column:
    per_area = len(ITIN_GROUPS) * 10_000
    groups = F.lit(ITIN_GROUPS)
    rem = p % per_area
    return format_ssn((p / per_area).cast("long") + 900, F.element_at(groups, (rem / 10_000).cast("int") + 1),
                      rem % 10_000, dashes=False)


def generate_entities(ids: DataFrame, seed: int = SEED, as_of: str = AS_OF,
                      entity_type: str | None = None) -> DataFrame:
    """One synthetic entity per id, fitting every rule of the entity table.

    Identifiers are drawn without replacement: each type's rows get a dense
    seeded rank (computed across many tasks) sent through an affine
    permutation of that type's identifier space, so SSNs of persons and ITINs
    of businesses never repeat (up to 888,931,098 persons and 28,000,000
    businesses; more rows than that raise an error).  ``entity_type`` forces one type for every row: B makes
    businesses, any other value persons.
    """
    key = F.col("id")
    drawn = F.when(uniform_int(seed, "type", 0, 1, key) == 0, F.lit("I")).otherwise(F.lit("B"))
    forced = None if entity_type is None else F.lit("B" if entity_type == "B" else "I")
    typed = ids.select("id").withColumn("entity_type", drawn if forced is None else forced)
    city_idx = uniform_int(seed, "city", 1, len(CITIES), key).cast("int")
    city = F.struct(F.element_at(F.lit([c for c, _, _ in CITIES]), city_idx).alias("c"),
                    F.element_at(F.lit([s for _, s, _ in CITIES]), city_idx).alias("s"),
                    F.element_at(F.lit([z for _, _, z in CITIES]), city_idx).alias("z"))
    as_of_date = F.to_date(F.lit(as_of).cast("timestamp_ntz"))
    # Every random draw is computed once in this projection; the final one
    # only combines columns, so no draw is repeated inside a branch.  The
    # draws are taken before the seeded rank, whose shuffle separates them
    # from the final projection: two moderate generated methods instead of
    # one too large for the JIT compiler.
    draws = typed.select(
        "id", "entity_type",
        pick(seed, "first", FIRST_NAMES, key).alias("_first"),
        pick(seed, "last", LAST_NAMES, key).alias("_last"),
        F.when(uniform_int(seed, "has-middle", 1, 10, key) <= 7, pick(seed, "middle", FIRST_NAMES, key))
         .otherwise(F.lit("")).alias("_middle"),
        F.concat_ws(" ", pick(seed, "co-word", COMPANY_WORDS, key), pick(seed, "co-kind", COMPANY_KINDS, key),
                    pick(seed, "co-suffix", COMPANY_SUFFIXES, key)).alias("_company"),
        city.alias("_city"),
        pick(seed, "domain", EMAIL_DOMAINS, key).alias("_domain"),
        zero_pad(uniform_int(seed, "email-n", 0, 9999, key), 4).alias("_suffix"),
        F.date_sub(as_of_date, uniform_int(seed, "birth", 18 * 365, 90 * 365, key).cast("int")).alias("_birth"),
        F.date_sub(as_of_date, uniform_int(seed, "founded", 0, 50 * 365, key).cast("int")).alias("_founded"),
        (F.lit(as_of).cast("timestamp_ntz") - F.make_dt_interval(
            F.lit(0), F.lit(0), F.lit(0),
            uniform_int(seed, "created", 1, 365 * 86_400, key).cast("decimal(18,6)"))).alias("create_ts"),
        random_phone(seed, key, formatted=False).alias("phone"),
        F.concat_ws(" ", uniform_int(seed, "house", 1, 9999, key).cast("string"),
                    pick(seed, "street", STREET_NAMES, key), pick(seed, "street-kind", STREET_KINDS, key))
         .alias("street_address"),
        zero_pad(uniform_int(seed, "zip", 1, 99, key), 2).alias("_zip"))
    draws = shuffled_rank(draws, "entity_type", "id", seed, "entity-tin", max_groups=len(ENTITY_TYPES))
    is_b = F.col("entity_type") == "B"
    first, last, company = F.col("_first"), F.col("_last"), F.col("_company")
    tin = F.when(is_b, _itin_from_index(_permuted(F.col("rank_no"), ITIN_SPACE, seed, 2))) \
        .otherwise(_ssn_from_index(_permuted(F.col("rank_no"), SSN_SPACE, seed, 1)))
    local = F.when(is_b, F.lower(F.regexp_replace(company, r"[^A-Za-z0-9]+", ""))) \
        .otherwise(F.lower(F.concat_ws(".", first, last)))
    return draws.select(
        "id", tin.alias("tin"), "entity_type",
        F.when(is_b, company).otherwise(F.concat_ws(" ", first, last)).alias("legal_name"),
        F.when(~is_b, first).alias("first_name"), F.when(~is_b, F.col("_middle")).alias("middle_name"),
        F.when(~is_b, last).alias("last_name"),
        F.concat(local, F.col("_suffix"), F.lit("@"), F.col("_domain")).alias("email"),
        "phone", F.when(is_b, F.col("_founded")).otherwise(F.col("_birth")).alias("birthdate"),
        "street_address", F.col("_city")["c"].alias("city"), F.col("_city")["s"].alias("state"),
        F.concat(F.col("_city")["z"], F.col("_zip")).alias("zip_code"),
        F.lit(DEFAULT_COUNTRY).alias("country"), "create_ts")


def gen_entities(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """A synthetic person or business fitting the entity table for each entity id."""
    return generate_entities(read_table(spark, root, "demo_entities"), seed)


def bulk_load(df: DataFrame, table: str, batch_rows: int = 1000) -> DataFrame:
    """Append ``df`` to a parquet entity table in batches of ``batch_rows`` rows, each committed on its own.

    A batch that fails leaves none of its rows; running the load again adds the
    missing ones (see :mod:`quarry.sources.batches`).  For a JDBC table, use
    :func:`quarry.sources.jdbc.write_table` with ``batchsize=batch_rows``.
    """
    return append_in_batches(df, table, "id", batch_rows).select(*df.columns)


def entity_bulk_load(spark: SparkSession, root: str) -> DataFrame:
    """Synthetic entities appended to a fresh entity table in committed batches of 1,000; the rows written."""
    return bulk_load(gen_entities(spark, root), run_folder(spark, "entity_bulk_load") + "/entities")


# Reference SQL (DuckDB).

ENTITY_DEFAULTS_SQL = f"""
SELECT id, tin, coalesce(entity_type, '{DEFAULT_TYPE}') AS entity_type, legal_name, first_name, middle_name,
       last_name, email, phone, birthdate, street_address, city, state, zip_code,
       coalesce(country, '{DEFAULT_COUNTRY}') AS country, coalesce(create_ts, TIMESTAMP '{AS_OF}') AS create_ts
FROM demo_entities
"""

ENTITY_CONSTRAINT_VIOLATIONS_SQL = " UNION ALL ".join(
    [f"SELECT id, '{c}' AS \"column\", 'not_null' AS rule FROM ({ENTITY_DEFAULTS_SQL}) WHERE {c} IS NULL"
     for c in NOT_NULL]
    + [f"SELECT id, '{c}', 'max_length' FROM ({ENTITY_DEFAULTS_SQL}) WHERE length({c}) > {n}"
       for c, n in MAX_LENGTH.items()]
    + [f"SELECT id, '{c}', 'exact_length' FROM ({ENTITY_DEFAULTS_SQL}) WHERE length({c}) <> {n}"
       for c, n in EXACT_LENGTH.items()]
    + [f"SELECT id, 'entity_type', 'type_check' FROM ({ENTITY_DEFAULTS_SQL}) WHERE entity_type NOT IN ('I', 'B')"])

ENTITY_DUPLICATE_KEYS_SQL = """
SELECT id, 'id' AS key, CAST(id AS VARCHAR) AS value, n AS occurrences
FROM demo_entities JOIN (SELECT id, COUNT(*) AS n FROM demo_entities GROUP BY id HAVING COUNT(*) > 1) USING (id)
UNION ALL
SELECT id, 'tin', tin, n FROM demo_entities
JOIN (SELECT tin, COUNT(*) AS n FROM demo_entities WHERE tin IS NOT NULL GROUP BY tin HAVING COUNT(*) > 1)
USING (tin)
"""

ENTITY_TABLE_LOAD_SQL = f"""
SELECT * FROM ({ENTITY_DEFAULTS_SQL}) d
WHERE id NOT IN (SELECT id FROM ({ENTITY_CONSTRAINT_VIOLATIONS_SQL}))
  AND id NOT IN (SELECT id FROM ({ENTITY_DUPLICATE_KEYS_SQL}))
"""
