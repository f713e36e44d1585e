import re

import pytest
from pyspark.sql import functions as F

from quarry.functions.tin import ITIN_GROUPS, INVALID_EIN_PREFIXES, ssn_reason
from quarry.plans import identifiers as idf
from tests.compare import assert_same_rows

CASES = [("itin_flags", "ITIN_FLAGS_SQL"), ("ssn_validity", "SSN_VALIDITY_SQL"),
         ("ein_prefix_flags", "EIN_PREFIX_FLAGS_SQL"), ("tin_profile", "TIN_PROFILE_SQL"),
         ("entity_tin_audit", "ENTITY_TIN_AUDIT_SQL")]


@pytest.mark.parametrize("fn,sql", CASES)
def test_flags_match_sql(spark, sf001, odd, fn, sql):
    for root in (sf001, odd):
        assert assert_same_rows(getattr(idf, fn)(spark, root), root, getattr(idf, sql)) > 0


def test_known_examples(spark):
    cases = {"000-12-3456": "area", "666-12-3456": "area", "910-50-1234": "area", "910-75-1234": "itin",
             "123-00-3456": "group", "123-45-0000": "serial", "123-45-6789": "valid", "910-89-1234": "area",
             "910-75-0000": "itin", "123456789": "valid", "12-3456789": "malformed", " 123456789": "malformed",
             "1234-56789": "malformed", None: "null"}
    df = spark.createDataFrame([(k,) for k in cases], "tin string")
    got = dict(df.select("tin", ssn_reason(F.col("tin")).alias("r")).collect())
    assert got == cases


def _py_reason(t):
    a, g, s = int(t[0:3]), int(t[4:6]), int(t[7:11])
    if a >= 900 and g in ITIN_GROUPS:
        return "itin"
    if a in (0, 666) or a >= 900:
        return "area"
    return "group" if g == 0 else "serial" if s == 0 else "valid"


def test_generators_follow_rules(spark, sf001):
    n = spark.read.parquet(sf001 + "/demo_entities.parquet").count()
    ssns = idf.gen_ssns(spark, sf001).collect()
    assert len(ssns) == n and all(_py_reason(r.tin) == "valid" for r in ssns)
    itins = idf.gen_itins(spark, sf001).collect()
    assert all(_py_reason(r.tin) == "itin" for r in itins)
    eins = idf.gen_eins(spark, sf001).collect()
    assert all(re.fullmatch(r"\d{2}-\d{7}", r.tin) and r.tin[:2] not in INVALID_EIN_PREFIXES for r in eins)
    bad = idf.gen_invalid_ssns(spark, sf001).collect()
    kinds = {_py_reason(r.tin) for r in bad}
    assert kinds == {"area", "group", "serial"}
    phones = idf.gen_phone_numbers(spark, sf001).collect()
    for r in phones:
        m = re.fullmatch(r"\((\d{3})\) (\d{3})-(\d{4})", r.phone)
        assert m and 200 <= int(m[1]) <= 999 and int(m[1]) != 555 and 200 <= int(m[2]) <= 999
    again = idf.gen_ssns(spark, sf001).collect()
    assert {r.id: r.tin for r in again} == {r.id: r.tin for r in ssns}
    with pytest.raises(ValueError):
        idf.gen_tins(spark, 3, "NOPE")


def _brute(lo, hi):
    out = []
    for v in range(lo, hi):
        t = f"{v:09d}"
        if _py_reason(f"{t[:3]}-{t[3:5]}-{t[5:]}") in ("area", "group", "serial"):
            out.append(t)
    return out


@pytest.mark.parametrize("lo,hi", [(0, 30_000), (665_990_000, 666_010_000), (122_000_000, 122_030_000),
                                   (899_990_000, 900_800_000)])
def test_invalid_ssn_listing_ranges(spark, lo, hi):
    rows = idf.invalid_ssns_between(spark, lo, hi).orderBy("position").collect()
    assert [r.tin for r in rows] == _brute(lo, hi)
    pos = [r.position for r in rows]
    # Positions are consecutive wherever the range covers whole areas from the start.
    assert all(b > a for a, b in zip(pos, pos[1:]))


def test_invalid_ssn_positions_are_exact(spark):
    rows = idf.invalid_ssns_between(spark, 0, 3_000_000).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(len(rows)))
    assert len(rows) == 1_000_000 + 2 * 10_099


def test_invalid_eins(spark):
    df = idf.invalid_eins(spark)
    assert df.count() == 170_000_000
    first = df.where(F.col("position").isin(0, 9_999_999, 10_000_000, 169_999_999)).orderBy("position").collect()
    assert [r.tin for r in first] == ["00-0000000", "00-9999999", "07-0000000", "97-9999999"]


def test_corpus_cut_and_pad(spark):
    cut = idf.invalid_ssn_corpus(spark, 1_000_500)
    assert cut.count() == 1_000_500
    assert cut.where(~F.col("tin").startswith("000")).count() == 500
    assert idf.TOTAL_INVALID_SSNS == 83_068_902


@pytest.mark.parametrize("lo,hi", [(0, 3_000_000), (665_000_000, 668_000_000), (899_000_000, 901_000_000),
                                   (999_000_000, 1_000_000_000)])
def test_decoded_listing_matches_scan(spark, lo, hi):
    scanned = idf.invalid_ssns_between(spark, lo, hi)
    first, last = scanned.agg(F.min("position"), F.max("position")).first()
    decoded = idf.invalid_ssns(spark).where(F.col("position").between(first, last))
    assert decoded.count() == scanned.count() == last - first + 1
    assert decoded.exceptAll(scanned).count() == 0


def test_decoded_listing_total(spark):
    df = idf.invalid_ssns(spark)
    assert df.count() == 83_068_902
    assert df.agg(F.max("position")).first()[0] == 83_068_901


@pytest.mark.parametrize("kind,check", [("SSN", "valid"), ("ITIN", "itin"), ("INVALID_SSN", "invalid"),
                                        ("EIN", "ein")])
def test_generators_agree_with_rules(spark, kind, check):
    from quarry.functions.tin import valid_ein_prefix
    df = idf.gen_tins(spark, 20_000, kind)
    if check == "ein":
        assert df.where(~valid_ein_prefix(F.col("tin")) | valid_ein_prefix(F.col("tin")).isNull()).count() == 0
        return
    reasons = {r[0] for r in df.select(ssn_reason(F.col("tin"))).distinct().collect()}
    if check == "invalid":
        assert reasons == {"area", "group", "serial"}
    else:
        assert reasons == {check}
