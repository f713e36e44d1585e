import os

import pyarrow.parquet as pq
import pytest

from quarry.plans import export, reports
from quarry.streaming import jobs
from quarry.streaming.upsert import change_batches
from tests.compare import assert_same_rows


def _split(root, name, dest, parts):
    """Write a table's rows as ``parts`` files in shuffled order (late and out-of-order arrival)."""
    t = pq.read_table(os.path.join(root, f"{name}.parquet"))
    order = sorted(range(t.num_rows), key=lambda i: (i * 7919) % 104729)
    t = t.take(order)
    size = -(-t.num_rows // parts)
    paths = []
    for i in range(parts):
        folder = os.path.join(dest, f"part-{i:03d}")
        os.makedirs(folder, exist_ok=True)
        paths.append((folder, t.slice(i * size, size)))
    return paths


def _arrive(paths, name, k):
    for folder, chunk in paths[:k]:
        target = os.path.join(folder, f"{name}.parquet")
        if not os.path.exists(target):
            pq.write_table(chunk, target)


STREAMS = [
    ("stat_general", jobs.keep_counter_rollup, jobs.counter_rollup_view, reports.DAILY_COUNTER_ROLLUP_SQL),
    ("acct_general", jobs.keep_user_usage, jobs.user_usage_view, reports.USER_DAILY_USAGE_SQL),
    ("sum_general", jobs.keep_hourly_activity, jobs.hourly_view, reports.HOURLY_ACTIVITY_SQL),
]


@pytest.mark.parametrize("compact_every", [None, 1])
@pytest.mark.parametrize("name,keep,view,sql", STREAMS)
def test_stream_restarts_match_batch(spark, sf001, tmp_path, name, keep, view, sql, compact_every):
    schema = spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).schema
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    paths = _split(sf001, name, src, 4)
    for k in (2, 4, 4):
        _arrive(paths, name, k)
        table = keep(spark, src, work, schema=schema, compact_every=compact_every)
    assert assert_same_rows(view(spark, table), sf001, sql) > 0
    assert len(change_batches(spark, table)) >= 2


def test_export_stream_matches_batch(spark, sf001, tmp_path):
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    names = ["export_users", "export_orders", "export_addresses"]
    schemas = {n: spark.read.parquet(os.path.join(sf001, f"{n}.parquet")).schema for n in names}
    splits = {n: _split(sf001, n, os.path.join(src, n), 3) for n in names}
    # Children first, users last, then a restart with nothing new.
    _arrive(splits["export_orders"], "export_orders", 3)
    _arrive(splits["export_addresses"], "export_addresses", 2)
    jobs.keep_user_export(spark, src, work, schemas)
    _arrive(splits["export_users"], "export_users", 3)
    _arrive(splits["export_addresses"], "export_addresses", 3)
    jobs.keep_user_export(spark, src, work, schemas, compact_every=1)
    table = jobs.keep_user_export(spark, src, work, schemas)
    assert_same_rows(jobs.export_view(spark, table), sf001, export.USER_EXPORT_SQL)


def test_replayed_batch_replaces_itself(spark, tmp_path):
    from quarry.streaming.upsert import read_current, upsert_batch
    table = str(tmp_path / "t")
    rows = spark.createDataFrame([(1, 10), (2, 20)], "k int, v int")
    upsert_batch(spark, table, ["k"], rows, 0)
    upsert_batch(spark, table, ["k"], spark.createDataFrame([(2, 21)], "k int, v int"), 1)
    upsert_batch(spark, table, ["k"], spark.createDataFrame([(2, 21)], "k int, v int"), 1)
    assert sorted(tuple(r) for r in read_current(spark, table, ["k"]).collect()) == [(1, 10), (2, 21)]


@pytest.mark.parametrize("fn,sql", [(jobs.counter_stream_daily_rollup, reports.DAILY_COUNTER_ROLLUP_SQL),
                                    (jobs.accounting_stream_user_usage, reports.USER_DAILY_USAGE_SQL),
                                    (jobs.hourly_activity_stream, reports.HOURLY_ACTIVITY_SQL),
                                    (jobs.user_export_stream_upsert, export.USER_EXPORT_SQL)])
def test_registered_streams(spark, odd, fn, sql):
    assert assert_same_rows(fn(spark, odd), odd, sql) > 0


FOLDER_STREAMS = [
    (["acct_general"], jobs.keep_user_usage, jobs.user_usage_view, reports.USER_DAILY_USAGE_SQL),
    (["stat_general"], jobs.keep_counter_rollup, jobs.counter_rollup_view, reports.DAILY_COUNTER_ROLLUP_SQL),
    (["sum_general"], jobs.keep_hourly_activity, jobs.hourly_view, reports.HOURLY_ACTIVITY_SQL),
    (["export_users", "export_orders", "export_addresses"], jobs.keep_user_export, jobs.export_view,
     export.USER_EXPORT_SQL),
]


@pytest.mark.parametrize("names,keep,view,sql", FOLDER_STREAMS)
def test_tables_that_are_folders_of_parts(spark, sf001, tmp_path, names, keep, view, sql):
    """Part files are read whatever their names, and so are those that are added later."""
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    for k in range(2):
        for name in names:
            rows = pq.read_table(os.path.join(sf001, f"{name}.parquet"))
            half = rows.num_rows // 2
            os.makedirs(os.path.join(src, f"{name}.parquet"), exist_ok=True)
            pq.write_table(rows.slice(k * half, None if k else half),
                           os.path.join(src, f"{name}.parquet", f"part-{k:05d}.parquet"))
        table = keep(spark, src, work)
    assert assert_same_rows(view(spark, table), sf001, sql) > 0


def test_many_batches_with_compaction(spark, sf001, tmp_path):
    name = "stat_general"
    schema = spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).schema
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    paths = _split(sf001, name, src, 8)
    _arrive(paths, name, 8)
    table = jobs.keep_counter_rollup(spark, src, work, schema=schema, compact_every=3, max_files=1)
    assert len(change_batches(spark, table)) == 8
    assert sorted(os.listdir(os.path.join(table, "base"))) == ["upto=3", "upto=6"]
    assert_same_rows(jobs.counter_rollup_view(spark, table), sf001, reports.DAILY_COUNTER_ROLLUP_SQL)
