import datetime as dt

from quarry.plans import health


def test_grades(spark):
    d = dt.date(2026, 11, 1)
    rows = [("A", d, "ziip_spillover_pct", 0.5), ("A", d, "ziip_spillover_pct", 3.0),
            ("B", d, "ziip_spillover_pct", 7.0), ("A", d, "dbd_pool_full", 0.0), ("B", d, "dbd_pool_full", 2.0),
            ("A", d, "edm_not_found", 1.0), ("A", d, "stmt_cache_hit_ratio", 96.0),
            ("B", d, "stmt_cache_hit_ratio", None), ("A", d, "xi_read_hit_ratio", 50.0),
            ("A", d, "xi_reads_per_sec", 5.0), ("B", d, "xi_read_hit_ratio", 80.0),
            ("B", d, "xi_reads_per_sec", 50.0), ("A", d, "sql_cpu_by_connection_type", 3.0)]
    m = spark.createDataFrame(rows, "subsystem_id string, report_date date, metric string, value double")
    got = sorted((r.subsystem_id, r.metric, r.value, r.status) for r in
                 health.grade(m, health.checklist(spark)).collect())
    assert ("A", "ziip_spillover_pct", 0.5, "ok") in got and ("A", "ziip_spillover_pct", 3.0, "warn") in got
    assert ("B", "ziip_spillover_pct", 7.0, "fail") in got and ("B", "dbd_pool_full", 2.0, "fail") in got
    assert ("A", "edm_not_found", 1.0, "warn") in got and ("A", "stmt_cache_hit_ratio", 96.0, "ok") in got
    assert ("B", "stmt_cache_hit_ratio", None, "n/a") in got and ("A", "xi_read_hit_ratio", 50.0, "n/a") in got
    assert ("B", "xi_read_hit_ratio", 80.0, "warn") in got
    assert ("A", "sql_cpu_by_connection_type", 3.0, "info") in got


def test_scorecard_covers_every_day(spark, sf001):
    out = health.health_scorecard(spark, sf001)
    days = spark.read.parquet(sf001 + "/stat_general.parquet").selectExpr(
        "subsystem_id", "to_date(begin_rec_tstamp) d").distinct().count()
    assert out.count() == days * 6
    assert {r.status for r in out.select("status").distinct().collect()} <= {"ok", "warn", "fail", "n/a"}


def test_scorecard_matches_sql(spark, sf001, odd):
    from tests.compare import assert_same_rows
    for root in (sf001, odd):
        assert assert_same_rows(health.health_scorecard(spark, root), root, health.HEALTH_SCORECARD_SQL) > 0


def test_accounting_health_matches_sql(spark, sf001, odd):
    from tests.compare import assert_same_rows
    for root in (sf001, odd):
        assert assert_same_rows(health.accounting_health(spark, root), root, health.ACCOUNTING_HEALTH_SQL) > 0
