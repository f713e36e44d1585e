import pytest
from pyspark.sql import functions as F

from quarry.plans import allocation as al
from tests.compare import assert_same_rows, duck_rows

CASES = [("used_tins", "USED_TINS_SQL"), ("free_tins", "FREE_TINS_SQL"), ("open_tin_slots", "OPEN_TIN_SLOTS_SQL"),
         ("allocation_audit", "ALLOCATION_AUDIT_SQL"), ("cross_type_tin_repeats", "CROSS_TYPE_TIN_REPEATS_SQL"),
         ("filtered_slot_read", "FILTERED_SLOT_READ_SQL")]


@pytest.mark.parametrize("fn,sql", CASES)
def test_allocation_steps_match_sql(spark, sf001, odd, fn, sql):
    for root in (sf001, odd):
        assert assert_same_rows(getattr(al, fn)(spark, root), root, getattr(al, sql)) > 0


def check_laws(spark, root, result, before=None):
    """The allocation laws, checked against the input tables with DuckDB."""
    rows = result.collect()
    _, slots = duck_rows(root, "SELECT seqno, tino FROM tin_slots")
    _, typed = duck_rows(root, al._TYPED_SQL)
    _, free = duck_rows(root, al.FREE_TINS_SQL)
    _, used = duck_rows(root, al.USED_TINS_SQL)
    original = dict(slots) if before is None else before
    type_of = {s: t for s, _, t in typed}
    assert len(rows) == len(slots) and {r.seqno for r in rows} == set(original)
    free_set, used_set = set(free), set(used)
    new_by_type = {}
    for r in rows:
        assert r.entity_type == type_of[r.seqno]
        if original[r.seqno] is not None:
            assert r.tino == original[r.seqno] and not r.assigned
        elif r.assigned:
            assert r.entity_type in al.TYPES and r.tino is not None
            assert (r.entity_type, r.tino) in free_set and (r.entity_type, r.tino) not in used_set
            new_by_type.setdefault(r.entity_type, []).append(r.tino)
        else:
            assert r.tino is None
    for t in al.TYPES:
        vals = new_by_type.get(t, [])
        assert len(vals) == len(set(vals))
        n_open = sum(1 for s, v, ty in typed if ty == t and v is None)
        n_free = sum(1 for ty, _ in free if ty == t)
        assert len(vals) == min(n_open, n_free), (t, len(vals), n_open, n_free)
    return rows


def test_allocation_laws(spark, sf001, odd):
    for root in (sf001, odd):
        rows = check_laws(spark, root, al.tin_allocation(spark, root))
        again = {r.seqno: (r.tino, r.assigned) for r in al.tin_allocation(spark, root).collect()}
        assert again == {r.seqno: (r.tino, r.assigned) for r in rows}


def test_allocation_independent_of_partitioning(spark, sf001):
    slots, types, pool = al.read_allocation_tables(spark, sf001)
    a = {r.seqno: r.tino for r in al.allocate(slots.repartition(1), types, pool.repartition(16)).collect()}
    b = {r.seqno: r.tino for r in al.allocate(slots.repartition(16), types.repartition(3), pool).collect()}
    assert a == b


def test_resume_assigns_nothing(spark, sf001):
    out = al.tin_allocation_resume(spark, sf001)
    assert out.where("assigned").count() == 0
    first = {r.seqno: r.tino for r in al.tin_allocation(spark, sf001).collect()}
    assert {r.seqno: r.tino for r in out.collect()} == first


def test_resume_after_stop(spark, sf001, tmp_path):
    slots, types, pool = al.read_allocation_tables(spark, sf001)
    _, orig = duck_rows(sf001, "SELECT seqno, tino FROM tin_slots")
    part = al.allocate(slots, types, pool, limit=50)
    assert part.where("assigned").count() > 0
    done = al.allocate_to_version(spark, part.select("seqno", "tino"), types, pool, str(tmp_path / "done"))
    final = done.select("seqno", "entity_type", "tino").join(
        spark.createDataFrame(orig, "seqno bigint, _o string"), "seqno") \
        .select("seqno", "entity_type", "tino", (F.col("_o").isNull() & F.col("tino").isNotNull()).alias("assigned"))
    check_laws(spark, sf001, final)


def test_rounds_with_fewer_values_than_slots(spark, sf001, tmp_path):
    slots, types, pool = al.read_allocation_tables(spark, sf001)
    out = al.allocate_in_rounds(spark, slots, types, pool, str(tmp_path / "r"), slots_per_round=500,
                                values_per_round=200)
    check_laws(spark, sf001, out)


def test_rounds(spark, sf001, tmp_path):
    slots, types, pool = al.read_allocation_tables(spark, sf001)
    out = al.allocate_in_rounds(spark, slots, types, pool, str(tmp_path / "r"), slots_per_round=100,
                                values_per_round=150)
    check_laws(spark, sf001, out)
    check_laws(spark, sf001, al.tin_allocation_rounds(spark, sf001))


def test_small_fixture(spark):
    slots = spark.createDataFrame([(1, "x"), (2, None), (3, None), (4, None), (5, None)], "seqno bigint, tino string")
    types = spark.createDataFrame([(1, "B"), (2, "B"), (3, "B"), (4, "C")], "seqno bigint, entity_type string")
    pool = spark.createDataFrame([("B", "x"), ("B", "y"), ("B", "y"), ("B", None), ("C", "x")],
                                 "entity_type string, tino string")
    got = {r.seqno: (r.tino, r.assigned) for r in al.allocate(slots, types, pool).collect()}
    assert got[1] == ("x", False) and got[4] == ("x", True) and got[5] == (None, False)
    assert sorted([got[2], got[3]], key=str) == sorted([("y", True), (None, False)], key=str)
    audit = {r.entity_type: r for r in al.audit(slots, types, pool).collect()}
    b = audit["B"]
    assert (b.open_slots, b.pool_rows, b.null_values, b.skipped_duplicate, b.skipped_used, b.candidates,
            b.assigned, b.still_open) == (2, 4, 1, 1, 1, 1, 1, 1)


def test_shuffled_rank(spark, sf001):
    rows = al.shuffled_slot_rank(spark, sf001).collect()
    by_type = {}
    for r in rows:
        by_type.setdefault(r.entity_type, []).append(r.rank_no)
    _, open_ = duck_rows(sf001, al.OPEN_TIN_SLOTS_SQL)
    assert len(rows) == len(open_)
    for t, ranks in by_type.items():
        assert sorted(ranks) == list(range(1, len(ranks) + 1))
    seqs = [r.seqno for r in sorted(rows, key=lambda r: (r.entity_type, r.rank_no))]
    assert seqs != sorted(seqs)


def test_fill_nulls(spark):
    target = spark.createDataFrame([(1, "a"), (2, None), (3, None)], "seqno bigint, tino string")
    updates = spark.createDataFrame([(1, "x"), (2, "y"), (9, "z")], "seqno bigint, tino string")
    got = {r.seqno: r.tino for r in al.fill_nulls(target, updates, "seqno", "tino").collect()}
    assert got == {1: "a", 2: "y", 3: None}


def test_audit_from_result(spark, sf001, tmp_path):
    slots, types, pool = al.read_allocation_tables(spark, sf001)
    result = al.allocate(slots, types, pool)
    planned = {r.entity_type: (r.assigned, r.still_open) for r in al.audit(slots, types, pool).collect()}
    counted = {r.entity_type: (r.assigned, r.still_open) for r in
               al.audit(slots, types, pool, after=result).collect()}
    assert planned == counted


def test_allocate_with_limit(spark, sf001):
    slots, types, pool = al.read_allocation_tables(spark, sf001)
    out = al.allocate(slots, types, pool, limit=40).where("assigned").collect()
    by_type = {}
    for r in out:
        by_type.setdefault(r.entity_type, []).append(r.seqno)
    open_ = al.open_slots(al.typed_slots(slots, types)).collect()
    for t, seqnos in by_type.items():
        assert len(seqnos) == 40
        lowest = sorted(r.seqno for r in open_ if r.entity_type == t)[:40]
        assert sorted(seqnos) == lowest
