"""Outputs after a run that stopped while it published its files."""

import os

from quarry.plans import export, snapshots
from quarry.sources.versions import finished_versions, next_version, read_versions
from quarry.streaming.upsert import change_batches, read_current, upsert_batch


def half_published(spark, folder, rows):
    """A made-up version whose write was stopped: parts are visible, the success mark is missing."""
    path = next_version(spark, str(folder))
    rows.write.parquet(path)
    for name in os.listdir(path):
        if "_SUCCESS" in name:
            os.remove(os.path.join(path, name))
    return path


def test_unfinished_versions_are_not_read(spark, tmp_path):
    folder = str(tmp_path / "t")
    assert read_versions(spark, folder) is None
    half_published(spark, folder, spark.range(100, 103))
    assert read_versions(spark, folder) is None
    spark.range(5).write.parquet(next_version(spark, folder))
    assert [p[-7:] for p in finished_versions(spark, folder)] == ["v000002"]
    assert read_versions(spark, folder).count() == 5


def test_stream_batch_after_a_stopped_publication(spark, tmp_path):
    table = str(tmp_path / "t")
    rows = spark.createDataFrame([(1, 10), (2, 20)], "k int, v int")
    half_published(spark, f"{table}/changes/batch_id=0", rows)
    assert read_current(spark, table, ["k"]) is None
    upsert_batch(spark, table, ["k"], rows, 0)
    half_published(spark, f"{table}/changes/batch_id=1", rows.selectExpr("k", "v + 5 AS v"))
    half_published(spark, f"{table}/base/upto=1", rows.selectExpr("k", "v + 9 AS v"))
    upsert_batch(spark, table, ["k"], rows.where("k = 2").selectExpr("k", "v + 1 AS v"), 1, compact_every=1)
    assert list(change_batches(spark, table)) == [0, 1]
    assert sorted(tuple(r) for r in read_current(spark, table, ["k"]).collect()) == [(1, 10), (2, 21)]


def test_snapshot_is_completed_under_its_tag(spark, tmp_path):
    root, tables = str(tmp_path / "s"), {"a": spark.range(3), "b": spark.range(4)}
    half_published(spark, f"{root}/T1/b", spark.range(9))
    spark.range(3).write.parquet(next_version(spark, f"{root}/T1/a"))
    rows = snapshots.snapshot(spark, tables, ["*"], root, "T1", "2026-01-01 00:00:00").collect()
    assert sorted((r.table_name, r.row_count) for r in rows) == [("a", 3), ("b", 4)]
    assert snapshots.read_copy(spark, root, "T1", "b").count() == 4
    assert snapshots.read_manifest(spark, root).count() == 2


def test_export_takes_the_place_of_the_earlier_one(spark, sf0001, tmp_path):
    out = str(tmp_path / "out")
    assert export.current_export(spark, out) is None
    n = export.user_export(spark, sf0001, out).count()
    first = export.current_export(spark, out)
    half_published(spark, out, spark.range(2))
    assert export.current_export(spark, out) == first
    export.user_export(spark, sf0001, out)
    assert export.current_export(spark, out) != first
    # One header line in all.
    assert spark.read.options(multiLine=True, escape='"').csv(first).count() == n + 1
