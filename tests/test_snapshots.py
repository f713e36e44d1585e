import datetime as dt
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.plans import snapshots as sn

S = "k bigint, v string"


def test_changes_and_restore(spark):
    base = spark.createDataFrame([(1, "a"), (2, "b"), (4, None)], S)
    cur = spark.createDataFrame([(2, "c"), (3, "d"), (4, None)], S)
    ch = {(r.k, r.op, r.v) for r in sn.changes_since(base, cur, "k").collect()}
    assert ch == {(1, "delete", "a"), (2, "update", "c"), (3, "insert", "d")}
    back = {(r.k, r.v) for r in sn.restore(base, sn.changes_since(base, cur, "k"), "k").collect()}
    assert back == {(2, "c"), (3, "d"), (4, None)}


def test_restore_up_to_position(spark):
    v0 = spark.createDataFrame([(1, "a")], S)
    v1 = spark.createDataFrame([(1, "b"), (2, "x")], S)
    v2 = spark.createDataFrame([(2, "y")], S)
    changes = sn.changes_since(v0, v1, "k", seq=1).unionByName(sn.changes_since(v1, v2, "k", seq=2))
    at1 = {(r.k, r.v) for r in sn.restore(v0, changes, "k", upto=1).collect()}
    at2 = {(r.k, r.v) for r in sn.restore(v0, changes, "k").collect()}
    assert at1 == {(1, "b"), (2, "x")} and at2 == {(2, "y")}


def test_snapshot_and_manifest(spark, sf001, tmp_path):
    out = str(tmp_path / "snap")
    m = sn.table_snapshot(spark, sf001, out=out)
    rows = {r.table_name: r for r in m.collect()}
    assert set(rows) == {"export_users", "export_orders", "export_addresses"}
    for name, r in rows.items():
        assert r.row_count == spark.read.parquet(f"{sf001}/{name}.parquet").count()
        assert sn.read_copy(spark, out, "T1", name).exceptAll(spark.read.parquet(f"{sf001}/{name}.parquet")) \
            .count() == 0
        assert (r.tag, r.kind, r.created_at) == ("T1", "full", dt.datetime(2026, 12, 31))


def test_retention(spark):
    rows = [("t", f"D{d:02d}", dt.datetime(2026, 1, d)) for d in range(1, 16)]
    m = spark.createDataFrame(rows, "table_name string, tag string, created_at timestamp_ntz")
    out = {r.tag: r for r in sn.retention_report(m, "2026-04-05", max_age=90, keep=10).collect()}
    assert out["D15"].generation == 1 and not out["D15"].expired
    assert out["D05"].generation == 11 and out["D05"].expired and not out["D05"].too_old
    assert out["D04"].too_old is True and out["D05"].too_old is False  # 91 and 90 days

table = st.dictionaries(st.integers(0, 30), st.one_of(st.none(), st.sampled_from(["a", "b", "c"])), max_size=25)


@settings(max_examples=8, deadline=None)
@given(table, table)
def test_restore_undoes_changes(spark, base, current):
    b = spark.createDataFrame(list(base.items()), S)
    c = spark.createDataFrame(list(current.items()), S)
    changes = sn.changes_since(b, c, "k")
    ops = {r.k: r.op for r in changes.collect()}
    assert {k for k, op in ops.items() if op == "insert"} == set(current) - set(base)
    assert {k for k, op in ops.items() if op == "delete"} == set(base) - set(current)
    assert {k for k, op in ops.items() if op == "update"} == {k for k in set(base) & set(current)
                                                              if base[k] != current[k]}
    back = {r.k: r.v for r in sn.restore(b, changes, "k").collect()}
    assert back == current


def test_a_ranged_copy_shows_damage(spark, tmp_path):
    table = spark.createDataFrame([(i, None if i % 9 == 0 else f"v{i % 5}", None) for i in range(-40, 60)],
                                  "k bigint, v string, w string")
    sn.ranged_copy(table, "k", str(tmp_path), n=10)
    copy, record = sn.read_ranged_copy(spark, str(tmp_path))
    assert [r.intact for r in sn.verify_copy(copy.repartition(3), record).collect()] == [True] * 12
    # A lost row, a value moved to another column, a row twice in the place of another.
    for damage in (copy.where("k <> 13"),
                   copy.withColumn("w", F.when(F.col("k") == 13, F.col("v"))).withColumn(
                       "v", F.when(F.col("k") != 13, F.col("v"))),
                   copy.where("k <> 13").unionByName(copy.where("k = 12"))):
        bad = sn.verify_copy(damage, record).where("not intact").collect()
        assert [(r.range_no, r.rows_recorded) for r in bad] == [((13 + 40) // 9, 9)]
    assert sn.verify_copy(copy.where("k > 0"), record).where("rows_found = 0").count() == 4


def test_changes_between_copies_read_changed_ranges_only(spark, sf001, tmp_path):
    orders = spark.read.parquet(sf001 + "/export_orders.parquet")
    low, high = orders.agg(F.percentile_approx("order_id", [0.1, 0.15])).first()[0]
    inside = F.col("order_id").between(low, high)
    later = orders.where(~inside | (F.col("order_id") % 3 > 0)).withColumn(
        "amount", F.when(inside & (F.col("order_id") % 2 == 0), F.lit(None)).otherwise(F.col("amount")))
    later = later.unionByName(orders.limit(1).withColumn("order_id", F.lit(-5).cast("bigint")))
    base, current = str(tmp_path / "a"), str(tmp_path / "b")
    sn.ranged_copy(orders, "order_id", base)
    sn.ranged_copy(later, "order_id", current, ranges=sn.ranges_of(spark, base))
    found, expected = sn.changes_between(spark, base, current, "order_id"), sn.changes_since(orders, later, "order_id")
    assert found.count() == expected.count() > 10 and found.exceptAll(expected.select(found.columns)).count() == 0
    # Both scans skip the folders of the ranges that did not change.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"PartitionFilters: \[[^\]]*range_no", plan)) == 2
    sn.ranged_copy(later, "order_id", str(tmp_path / "c"), n=7)
    with pytest.raises(ValueError):
        sn.changes_between(spark, base, str(tmp_path / "c"), "order_id")
