import re

import pytest
from pyspark.sql import functions as F

from quarry.plans import entities as en
from quarry.sources.versions import read_versions
from tests.compare import assert_same_rows

CASES = [("entity_defaults", "ENTITY_DEFAULTS_SQL"),
         ("entity_constraint_violations", "ENTITY_CONSTRAINT_VIOLATIONS_SQL"),
         ("entity_duplicate_keys", "ENTITY_DUPLICATE_KEYS_SQL")]


@pytest.mark.parametrize("fn,sql", CASES)
def test_entity_checks_match_sql(spark, sf001, odd, fn, sql):
    for root in (sf001, odd):
        assert assert_same_rows(getattr(en, fn)(spark, root), root, getattr(en, sql)) > 0


def test_table_load_and_rerun(spark, sf001, tmp_path):
    staged = spark.read.parquet(sf001 + "/demo_entities.parquet")
    table, quarantine = str(tmp_path / "t"), str(tmp_path / "q")
    loaded = en.load_entities(staged, table, quarantine)
    assert_same_rows(loaded, sf001, en.ENTITY_TABLE_LOAD_SQL)
    n_table = read_versions(spark, table).count()
    n_quarantine = read_versions(spark, quarantine).count()
    assert n_table + n_quarantine == staged.count()
    assert read_versions(spark, quarantine).where(F.size("problems") == 0).count() == 0
    again = en.load_entities(staged, table, quarantine)
    assert again.count() == 0
    assert read_versions(spark, table).count() == n_table


def test_identifier_of_an_earlier_load_is_quarantined(spark, sf001, tmp_path):
    staged = spark.read.parquet(sf001 + "/demo_entities.parquet")
    table, quarantine = str(tmp_path / "t"), str(tmp_path / "q")
    first = en.load_entities(staged, table, quarantine)
    n = first.count()
    # Made-up second feed: loaded identifiers under new ids, and one row with a new identifier.
    later = first.withColumn("id", F.col("id") + 10_000_000)
    new = later.limit(1).withColumn("id", F.lit(99_000_000).cast("long")).withColumn("tin", F.lit("999999999"))
    loaded = en.load_entities(later.unionByName(new), table, quarantine)
    assert [r.id for r in loaded.collect()] == [99_000_000]
    refused = read_versions(spark, quarantine).where("id > 10000000")
    assert refused.count() == n and refused.where("problems[0] <> 'loaded_tin'").count() == 0


def test_sample_row_breaks_length(spark):
    # A made-up staged row for the test, with a dashed identifier.
    row = (1, "999-99-9999", "I", "Jane Doe", "Jane", None, "Doe", "jane@example.com", "5555550100", None,
           "1 Main St", "Springfield", "IL", "62701", None, None)
    schema = ("id bigint, tin string, entity_type string, legal_name string, first_name string, "
              "middle_name string, last_name string, email string, phone string, birthdate date, "
              "street_address string, city string, state string, zip_code string, country string, "
              "create_ts timestamp_ntz")
    got = {(r.column, r.rule) for r in
           en.constraint_violations_of(en.apply_defaults(spark.createDataFrame([row], schema))).collect()}
    assert got == {("tin", "exact_length"), ("birthdate", "not_null")}


def test_generated_entities_fit_the_table(spark, sf001):
    gen = en.gen_entities(spark, sf001)
    assert en.constraint_violations_of(gen).count() == 0
    rows = gen.collect()
    assert len(rows) == spark.read.parquet(sf001 + "/demo_entities.parquet").count()
    assert len({r.tin for r in rows}) == len(rows)
    types = {r.entity_type for r in rows}
    assert types == {"I", "B"}
    for r in rows:
        a, g, s = int(r.tin[:3]), int(r.tin[3:5]), int(r.tin[5:])
        if r.entity_type == "B":
            assert a >= 900 and g in en.ITIN_GROUPS and r.first_name is None and r.last_name is None
        else:
            assert 1 <= a <= 899 and a != 666 and g >= 1 and s >= 1 and r.middle_name is not None
        assert re.fullmatch(r"\d{10}", r.phone) and r.phone[:3] != "555" and int(r.phone[3:6]) >= 200
        assert str(r.create_ts) < "2026-12-31" and str(r.create_ts) >= "2025-12-31"
        assert r.country == "United States" and len(r.state) == 2
    again = {r.id: r.tin for r in en.gen_entities(spark, sf001).collect()}
    assert again == {r.id: r.tin for r in rows}


def test_bulk_load(spark, sf001, tmp_path):
    table = str(tmp_path / "bulk")
    gen = en.gen_entities(spark, sf001)
    en.bulk_load(gen, table, batch_rows=100)
    back = spark.read.parquet(table)
    assert back.count() == gen.count()
    per_file = back.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
    assert per_file <= 100


def test_defaults_add_identity_and_absent_columns(spark):
    # Made-up staged rows for the test, without ids, types or countries.
    df = spark.createDataFrame([("123456789", "A Co"), ("123456789", "A Co"), ("987654321", "B Co")],
                               "tin string, legal_name string")
    out = en.apply_defaults(df).collect()
    assert sorted(r.id for r in out) == [1, 2, 3]
    assert {r.entity_type for r in out} == {"I"} and {r.country for r in out} == {"United States"}
    assert all(r.create_ts is not None for r in out)


def test_forced_entity_type(spark):
    ids = spark.range(50)
    assert {r.entity_type for r in en.generate_entities(ids, entity_type="B").collect()} == {"B"}
    assert {r.entity_type for r in en.generate_entities(ids, entity_type="X").collect()} == {"I"}
