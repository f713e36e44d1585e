"""Health scorecard: grade daily metrics against a performance checklist.

The checklist is a small rule table ``(metric, check, ok, warn, min_rate)``:

* ``zero``: ok at 0, otherwise the rule's failing status;
* ``at_least``: ok from ``ok`` upward, else warn;
* ``below``: ok below ``ok``; with ``warn`` set, warn up to ``warn`` and fail above;
* ``info``: reported, never graded.

``min_rate`` names a companion activity metric; when it is below the rule's
rate the grade is ``n/a`` (too little activity to judge).  Metrics arrive as a
long table ``(subsystem_id, report_date, metric, value)``; the rules are a
fixed, small table broadcast into the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.ratios import pct, sum_of
from quarry.plans.reports import daily_counter_totals
from quarry.plans.sqltext import pct_sql
from quarry.sources.tables import read_table

RULE_SCHEMA = ("metric string, check string, ok double, warn double, fail_status string, "
               "rate_metric string, min_rate double, target string")

# The checklist's thresholds.  Rows whose metric the statistics table cannot
# supply grade metrics the caller passes in.
CHECKLIST = [
    ("read_io_per_sec_per_pool", "below", 1000.0, None, "fail", None, None, "below 1000; better 100, best 10"),
    ("page_requests_per_sec", "info", None, None, None, "paging_per_sec", None, "above 1000 with paging below 1/s"),
    ("prefetch_disabled_no_buffer", "zero", None, None, "fail", None, None, "0"),
    ("prefetch_disabled_no_read_engine", "zero", None, None, "fail", None, None, "0"),
    ("async_minus_sync_writes", "at_least", 0.0, None, None, "writes_per_sec", 10.0,
     "asynchronous above synchronous; n/a below 10 writes/s"),
    ("dm_threshold_reached", "zero", None, None, "fail", None, None, "0"),
    ("xi_read_hit_ratio", "at_least", 90.0, None, None, "xi_reads_per_sec", 10.0,
     "from 90 (ideal 95); n/a unless XI reads exceed 10/s"),
    ("failed_writes", "zero", None, None, "fail", None, None, "0"),
    ("dbd_pool_full", "zero", None, None, "fail", None, None, "0"),
    ("skeleton_pool_full", "zero", None, None, "fail", None, None, "0"),
    ("edm_not_found", "zero", None, None, "warn", None, None, "about 0"),
    ("closes_at_dsmax", "zero", None, None, "warn", None, None, "very low"),
    ("stmt_cache_hit_ratio", "at_least", 95.0, None, None, None, None, "from 95 (ideal above 99)"),
    ("sql_cpu_by_connection_type", "info", None, None, None, None, None, "rank to find the largest consumer"),
    ("unaccounted_class2_pct", "below", 10.0, None, "fail", None, None, "below 10% for high-priority work"),
    ("ziip_offload_pct", "at_least", 55.0, None, None, None, None, "55-60% very good"),
    ("ziip_spillover_pct", "below", 1.0, 5.0, "fail", None, None, "below 1%; above 5% fails"),
    ("sync_read_ms", "below", 1.0, None, "warn", None, None, "warn above 1 ms"),
    ("thread_reuse_pct", "at_least", 99.0, None, None, None, None, "from 99%"),
]


def checklist(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(CHECKLIST, RULE_SCHEMA)


def grade(metrics: DataFrame, rules: DataFrame) -> DataFrame:
    """Each metric row with its rule's target and a status: ok, warn, fail, info or n/a.

    The rule table is a fixed checklist of a few rows, so it is read once and
    applied as column expressions: grading needs no join and no shuffle
    beyond a window over each subsystem-day's handful of metrics for the
    companion rates.  Metrics without a rule are left out.
    """
    checklist_rows = rules.collect()

    def rule_value(field: str, dtype: str):
        out = F.lit(None).cast(dtype)
        for r in checklist_rows:
            if r[field] is not None:
                out = F.when(F.col("metric") == r["metric"], F.lit(r[field]).cast(dtype)).otherwise(out)
        return out

    # A companion rate is another metric of the same subsystem and day.
    day = Window.partitionBy("subsystem_id", "report_date")
    rate = F.lit(None).cast("double")
    for r in checklist_rows:
        if r["rate_metric"] is not None:
            rate = F.when(F.col("metric") == r["metric"],
                          F.max(F.when(F.col("metric") == r["rate_metric"], F.col("value"))).over(day)).otherwise(rate)
    r = (metrics.withColumn("check", rule_value("check", "string"))
                .withColumn("ok", rule_value("ok", "double")).withColumn("warn", rule_value("warn", "double"))
                .withColumn("fail_status", rule_value("fail_status", "string"))
                .withColumn("min_rate", rule_value("min_rate", "double"))
                .withColumn("target", rule_value("target", "string"))
                .withColumn("_rate", rate)
                .where(F.col("metric").isin(*[x["metric"] for x in checklist_rows])))
    v, ok, warn = F.col("value"), F.col("ok"), F.col("warn")
    low_rate = F.col("min_rate").isNotNull() & (F.coalesce(F.col("_rate"), F.lit(0.0)) < F.col("min_rate"))
    graded = (F.when(F.col("check") == "info", F.lit("info"))
               .when(v.isNull() | low_rate, F.lit("n/a"))
               .when(F.col("check") == "zero", F.when(v == 0, F.lit("ok")).otherwise(F.col("fail_status")))
               .when(F.col("check") == "at_least", F.when(v >= ok, F.lit("ok")).otherwise(F.lit("warn")))
               .when(F.col("check") == "below",
                     F.when(v < ok, F.lit("ok"))
                      .when(warn.isNotNull() & (v <= warn), F.lit("warn"))
                      .otherwise(F.coalesce(F.col("fail_status"), F.lit("fail")))))
    return r.select("subsystem_id", "report_date", "metric", "value", "target", graded.alias("status"))


def stat_metrics(stats: DataFrame) -> DataFrame:
    """Daily checklist metrics derivable from the statistics counters, long form.

    The statement cache hit ratio here is the share of requests served from
    the cache (requests minus inserts over requests).
    """
    d = daily_counter_totals(stats)
    c = F.col
    metrics = {
        "stmt_cache_hit_ratio": pct(c("stmt_cache_requests") - c("stmt_cache_inserts"), c("stmt_cache_requests")),
        "ziip_offload_pct": pct(c("lr_ziip_total"), sum_of(c("lr_ziip_total"), c("lr_cpu_total"))),
        "ziip_spillover_pct": pct(c("lr_ziip_elig_total") - c("lr_ziip_total"), c("lr_ziip_elig_total")),
        "dbd_pool_full": c("edm_dataspace_full"),
        "edm_not_found": sum_of(c("pkg_search_nf_loc"), c("pkg_search_nf_del")),
        "thread_reuse_pct": pct(c("dbats_term_reuse"), sum_of(c("dbats_term_reuse"), c("dbats_created"))),
    }
    wide = d.select("subsystem_id", "report_date", *[e.cast("double").alias(n) for n, e in metrics.items()])
    return wide.unpivot(["subsystem_id", "report_date"], list(metrics), "metric", "value")


def accounting_metrics(acct: DataFrame) -> DataFrame:
    """Daily checklist metrics from thread accounting, long form.

    ``unaccounted_class2_pct`` is the share of class 2 elapsed time that is
    neither class 2 CPU nor class 3 wait: 100 * (S class2_elapsed -
    S class2_cpu_total - S class3_elapsed) / S class2_elapsed per subsystem
    and day (one aggregate, partial before the shuffle).
    """
    day = acct.groupBy("subsystem_id", F.to_date("begin_rec_tstamp").alias("report_date")).agg(
        F.sum("class2_elapsed").alias("el"), F.sum("class2_cpu_total").alias("cpu"),
        F.sum("class3_elapsed").alias("wait"))
    value = pct(F.col("el") - F.col("cpu") - F.col("wait"), F.col("el")).cast("double")
    return day.select("subsystem_id", "report_date", F.lit("unaccounted_class2_pct").alias("metric"),
                      value.alias("value"))


def accounting_health(spark: SparkSession, root: str) -> DataFrame:
    """Every subsystem and day graded on unaccounted class 2 time from thread accounting."""
    return grade(accounting_metrics(read_table(spark, root, "acct_general")), checklist(spark))


def health_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Every subsystem, day and checklist metric available from the statistics table, graded."""
    return grade(stat_metrics(read_table(spark, root, "stat_general")), checklist(spark))


# Reference SQL (DuckDB) for the scorecard over the statistics table.

HEALTH_SCORECARD_SQL = f"""
WITH d AS (
  SELECT subsystem_id, CAST(begin_rec_tstamp AS DATE) AS report_date,
         SUM(stmt_cache_requests) AS req, SUM(stmt_cache_inserts) AS ins, SUM(lr_ziip_total) AS zt,
         SUM(lr_cpu_total) AS cpu, SUM(lr_ziip_elig_total) AS ze, SUM(edm_dataspace_full) AS full_,
         SUM(pkg_search_nf_loc) AS nfl, SUM(pkg_search_nf_del) AS nfd, SUM(dbats_term_reuse) AS reuse,
         SUM(dbats_created) AS created
  FROM stat_general GROUP BY 1, 2),
m AS (
  SELECT subsystem_id, report_date, 'stmt_cache_hit_ratio' AS metric, {pct_sql("req - ins", "req")} AS value FROM d
  UNION ALL SELECT subsystem_id, report_date, 'ziip_offload_pct', {pct_sql("zt", "zt + cpu")} FROM d
  UNION ALL SELECT subsystem_id, report_date, 'ziip_spillover_pct', {pct_sql("ze - zt", "ze")} FROM d
  UNION ALL SELECT subsystem_id, report_date, 'dbd_pool_full', CAST(full_ AS DOUBLE) FROM d
  UNION ALL SELECT subsystem_id, report_date, 'edm_not_found', CAST(nfl + nfd AS DOUBLE) FROM d
  UNION ALL SELECT subsystem_id, report_date, 'thread_reuse_pct', {pct_sql("reuse", "reuse + created")} FROM d),
r(metric, chk, ok, warn, fail_status, target) AS (VALUES
  {", ".join(f"('{m}', '{c}', {'NULL' if ok is None else ok}, {'NULL' if w is None else w}, "
             f"{'NULL' if f is None else repr(f)}, {repr(t)})"
             for m, c, ok, w, f, _, _, t in CHECKLIST)})
SELECT m.subsystem_id, m.report_date, m.metric, m.value, r.target,
  CASE WHEN r.chk = 'info' THEN 'info' WHEN m.value IS NULL THEN 'n/a'
       WHEN r.chk = 'zero' THEN CASE WHEN m.value = 0 THEN 'ok' ELSE r.fail_status END
       WHEN r.chk = 'at_least' THEN CASE WHEN m.value >= r.ok THEN 'ok' ELSE 'warn' END
       WHEN r.chk = 'below' THEN CASE WHEN m.value < r.ok THEN 'ok'
            WHEN r.warn IS NOT NULL AND m.value <= r.warn THEN 'warn' ELSE coalesce(r.fail_status, 'fail') END
  END AS status
FROM m JOIN r USING (metric)
"""

ACCOUNTING_HEALTH_SQL = f"""
WITH d AS (SELECT subsystem_id, CAST(begin_rec_tstamp AS DATE) AS report_date, SUM(class2_elapsed) AS el,
                  SUM(class2_cpu_total) AS cpu, SUM(class3_elapsed) AS wait
           FROM acct_general GROUP BY 1, 2),
m AS (SELECT subsystem_id, report_date, {pct_sql("el - cpu - wait", "el")} AS value FROM d)
SELECT subsystem_id, report_date, 'unaccounted_class2_pct' AS metric, value,
       'below 10% for high-priority work' AS target,
       CASE WHEN value IS NULL THEN 'n/a' WHEN value < 10 THEN 'ok' ELSE 'fail' END AS status
FROM m
"""
