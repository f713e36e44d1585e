"""Daily, hourly and top-k reports over database monitoring tables.

Nine daily statistics reports share one shape: the rows of one subsystem in an
inclusive time range, grouped by subsystem and calendar date, with a row count,
plain counter totals and ratios computed from those totals.  Each is declared
as a spec (totals, helper sums and derived columns) and run through one
aggregate, so the filter reaches the parquet scan and the grouping is a single
partial-then-final aggregation.

Some labels are kept exactly as the monitoring reports have them even where
they look odd: the statement cache "hit ratio" is inserts over requests, the
"max" and "current" work file columns are sums, and DDL equals DCL in the
hourly report.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.ratios import pct, round_div, sum_of
from quarry.operators.rollup import ntz, rollup, sum_both, total
from quarry.plans.sqltext import pct_sql, q, round_div_sql
from quarry.sources.tables import read_table

SUBSYSTEM = "PDBC"
PERIOD_START = "2026-11-01 00:00:00"
PERIOD_END = "2026-11-16 23:59:59"


@dataclass(frozen=True)
class DailySpec:
    """A daily statistics report: totals, helper sums and derived columns."""
    sums: list[tuple[str, str]]
    helpers: list[tuple[str, str, str]] = field(default_factory=list)
    derived: list[tuple[str, object]] = field(default_factory=list)
    means: list[tuple[str, str]] = field(default_factory=list)


def _c(name: str) -> Column:
    return F.col(name)


# Counter -> output column of each daily report, in output order.
LOCK_TREND = DailySpec(
    sums=[("lock_req", "total_lock_requests"), ("lock_esc_exclusive", "exclusive_escalations"),
          ("lock_esc_shared", "shared_escalations"), ("suspension_lock", "lock_suspensions"),
          ("suspension_other", "other_suspensions"), ("susp_irlm_latch", "irlm_latch_suspensions"),
          ("irlm_srb_time", "irlm_srb_cpu_time"), ("irlm_tcb_time", "irlm_tcb_cpu_time")],
    means=[("suspension_lock", "avg_lock_susp"), ("lock_esc_exclusive", "avg_excl_esc"),
           ("lock_esc_shared", "avg_shared_esc")],
)

POOL_EFFICIENCY = DailySpec(
    sums=[("pages_in_stmt_pool", "stmt_pool_pages"), ("pages_in_rds_pool", "rds_pool_pages"),
          ("pages_in_skel_pool", "skel_pool_pages"), ("edm_pages_datspace", "edm_dataspace_pages"),
          ("edm_dataspace_full", "edm_full_events"), ("edm_free_pgs_datsp", "edm_free_pages"),
          ("log_read_act_log", "log_read_active"), ("log_read_arch_log", "log_read_archive"),
          ("log_write_io_req", "log_write_io_req"), ("log_write_suspend", "log_write_suspends"),
          ("log_recs_created", "log_recs_created"), ("log_ci_written", "log_ci_written")],
    derived=[("stmt_pool_efficiency",
              lambda: pct(_c("stmt_pool_pages") - _c("edm_full_events"), _c("stmt_pool_pages"))),
             ("log_write_susp_ratio", lambda: pct(_c("log_write_suspends"), _c("log_write_io_req")))],
)

TRANSACTION_VOLUME = DailySpec(
    sums=[("commit", "total_commits"), ("rollback", "total_rollbacks"), ("insert", "total_inserts"),
          ("update", "total_updates"), ("delete", "total_deletes"), ("fetch", "total_fetches")],
    helpers=[("commit", "rollback", "_commit_rollback")],
    derived=[("commit_ratio", lambda: pct(_c("total_commits"),
                                          sum_of(_c("total_commits"), _c("total_rollbacks")),
                                          guard=_c("_commit_rollback"))),
             ("rollback_ratio", lambda: pct(_c("total_rollbacks"),
                                            sum_of(_c("total_commits"), _c("total_rollbacks")),
                                            guard=_c("_commit_rollback"))),
             ("avg_transactions_per_interval",
              lambda: round_div(sum_of(_c("total_commits"), _c("total_rollbacks")), _c("record_count"))),
             ("dml_to_fetch_ratio",
              lambda: pct(sum_of(_c("total_inserts"), _c("total_updates"), _c("total_deletes")),
                          _c("total_fetches")))],
)

CACHE_EFFICIENCY = DailySpec(
    sums=[("packs_rebound", "total_rebinds"), ("packs_freed", "total_freed_packages"),
          ("pack_cachowrt_entry", "cache_writes"), ("pack_cachowrt_autid", "cache_writes_autid"),
          ("pkg_search_nf_loc", "search_not_found_loc"), ("pkg_search_nf_del", "search_not_found_del"),
          ("pkg_aut_unsuc_cach", "unsuccessful_caches"), ("pkg_aut_wo_catalg", "autonomous_no_catalog"),
          ("stmt_cache_inserts", "stmt_cache_inserts"), ("stmt_cache_requests", "stmt_cache_requests"),
          ("stmt_in_glob_cache", "stmt_in_global_cache")],
    helpers=[("packs_rebound", "packs_freed", "_rebound_freed")],
    derived=[("stmt_cache_miss", lambda: _c("stmt_cache_requests") - _c("stmt_cache_inserts")),
             ("stmt_cache_hit_ratio", lambda: pct(_c("stmt_cache_inserts"), _c("stmt_cache_requests"))),
             ("package_reuse_ratio", lambda: pct(_c("total_rebinds"),
                                                 sum_of(_c("total_rebinds"), _c("total_freed_packages")),
                                                 guard=_c("_rebound_freed")))],
)

PARALLELISM_WORKFILES = DailySpec(
    sums=[("par_max_degree", "max_parallel_degree"), ("par_max_degree_est", "est_parallel_degree"),
          ("par_groups_exec", "parallel_groups_exec"), ("par_member_skipped", "member_skipped"),
          ("par_sys_planned", "parallel_sys_planned"), ("par_seq_auton_proc", "par_seq_auton_proc"),
          ("workfile_agent_use", "agent_workfiles_used"), ("workfile_max_stor", "max_workfile_storage"),
          ("workfile_cur_stor", "cur_workfile_storage"), ("workfile_totl_conf", "total_workfile_conf"),
          ("workfile_unav_4k", "unavailable_4k"), ("workfile_stor_4k", "used_4k_workfiles"),
          ("workfile_stor_32k", "used_32k_workfiles"), ("work_cur_act_sort", "cur_sort_active"),
          ("work_max_act_sort", "max_sort_active"), ("work_nsort_overfl", "sort_overflows"),
          ("sort_feedback", "sort_feedbacks")],
    derived=[("sort_overflow_ratio", lambda: pct(_c("sort_overflows"), _c("cur_workfile_storage"))),
             ("parallelism_efficiency", lambda: pct(_c("parallel_groups_exec"), _c("max_parallel_degree")))],
)

LOGGING_EFFICIENCY = DailySpec(
    sums=[("log_write_io_req", "log_write_io_req"), ("log_write_suspend", "log_write_suspend"),
          ("log_write_asyn_req", "log_write_async_req"), ("log_ci_written", "log_ci_written"),
          ("log_recs_created", "log_recs_created"), ("log_recs_performed", "log_recs_performed"),
          ("log_recs_returned", "log_recs_returned"), ("log_read_act_log", "log_read_active"),
          ("log_read_arch_log", "log_read_archive"), ("arch_ci_created", "archive_ci_created"),
          ("arch_ci_offloaded", "archive_ci_offloaded"), ("arch_read_alloc", "archive_read_alloc"),
          ("log_susp_asy_dup", "async_duplicate_susp"), ("log_susp_t_asy_dup", "total_async_susp")],
    helpers=[("log_read_act_log", "log_read_arch_log", "_act_arch")],
    derived=[("true_write_blocks", lambda: _c("log_write_suspend") - _c("async_duplicate_susp")),
             ("log_suspend_ratio", lambda: pct(_c("log_write_suspend"), _c("log_write_io_req"))),
             ("log_write_success_ratio", lambda: pct(_c("log_recs_performed"), _c("log_recs_created"))),
             ("archive_read_ratio", lambda: pct(_c("log_read_archive"), _c("_act_arch")))],
)

CONTENTION_SUMMARY = DailySpec(
    sums=[("lock_req", "total_lock_requests"), ("lock_esc_exclusive", "lock_escal_excl"),
          ("lock_esc_shared", "lock_escal_shared"), ("lock_table", "lock_tables"),
          ("deadlock", "total_deadlocks"), ("timeout", "total_timeouts"),
          ("deadlock_exits", "deadlock_exits"), ("timeout_exits", "timeout_exits"),
          ("irlm_purge_timeout", "irlm_purged_timeouts"), ("suspension_lock", "lock_suspends"),
          ("suspension_other", "other_suspends"), ("res_ltch_cont", "resource_latch_contention"),
          ("sec_cnt_m_ltch_hld", "secondary_latch_hold"), ("cur_lk_timeout_app", "current_lock_timeouts")],
    helpers=[("suspension_lock", "suspension_other", "_susp_both"),
             ("res_ltch_cont", "sec_cnt_m_ltch_hld", "_latch_both")],
    derived=[("deadlock_ratio", lambda: pct(_c("total_deadlocks"), _c("total_lock_requests"), scale=4)),
             ("timeout_ratio", lambda: pct(_c("total_timeouts"), _c("total_lock_requests"), scale=4)),
             ("lock_suspend_ratio", lambda: pct(_c("lock_suspends"), _c("_susp_both"))),
             ("latch_contention_ratio", lambda: pct(_c("resource_latch_contention"), _c("_latch_both")))],
)

THREAD_ACTIVITY = DailySpec(
    sums=[("active_dbats", "active_dbats_total"), ("inactive_dbats", "inactive_dbats_total"),
          ("inact_dbats_t2", "inact_dbats_type2"), ("dbats_created", "dbats_created_total"),
          ("dbats_not_used", "dbats_not_used"), ("dbats_bd_keepd", "dbats_bound_kept"),
          ("dbats_bd_deall", "dbats_bound_dealloc"), ("dbats_term_poolinac", "dbats_term_inactive"),
          ("dbats_term_reuse", "dbats_term_reused"), ("dbat_queued", "dbats_queued"),
          ("dbat_sus_pr_ex", "dbats_susp_preempt"), ("client_conn_queued", "client_conn_queued"),
          ("client_conn_waited", "client_conn_waited"), ("crt_thread_queued", "create_thread_queued"),
          ("terminate_thread", "thread_terminated"), ("cancel_thread", "thread_cancelled"),
          ("connect_term_t1", "connect_term_type1"), ("convert_rw_to_ro", "thread_converted")],
    helpers=[("active_dbats", "inactive_dbats", "_dbats_both"),
             ("dbat_queued", "client_conn_queued", "_queued_both")],
    derived=[("active_dbat_ratio", lambda: pct(_c("active_dbats_total"), _c("_dbats_both"))),
             ("inactive_dbat_termination_ratio",
              lambda: pct(_c("dbats_term_inactive"), _c("dbats_created_total"))),
             ("connection_wait_ratio", lambda: pct(_c("client_conn_waited"), _c("_queued_both")))],
)

CPU_OFFLOAD = DailySpec(
    sums=[("cp_util_db2", "db2_cpu_utilization"), ("cp_util_db2_dbm1", "dbm1_cpu_utilization"),
          ("cp_util_db2_mstr", "mstr_cpu_utilization"), ("cp_util_lpar", "lpar_cpu_utilization"),
          ("cps_lpar", "lpar_cpu_shares"), ("irlm_tcb_time", "irlm_tcb_time"),
          ("ssas_tcb_time", "ssas_tcb_time"), ("dsas_tcb_time", "dsas_tcb_time"),
          ("ddf_tcb_time", "ddf_tcb_time"), ("irlm_srb_time", "irlm_srb_time"),
          ("ddf_srb_time", "ddf_srb_time"), ("dsas_srb_time", "dsas_srb_time"),
          ("lr_ziip_elig_total", "ziip_eligible_total"), ("lr_ziip_total", "ziip_used_total"),
          ("lr_cpu_total", "general_cpu_total")],
    helpers=[("lr_ziip_total", "lr_cpu_total", "_ziip_cpu")],
    derived=[("ziip_offload_ratio", lambda: pct(_c("ziip_used_total"), _c("ziip_eligible_total"))),
             ("total_offload_ratio", lambda: pct(_c("ziip_used_total"), _c("_ziip_cpu"),
                                                 guard=_c("general_cpu_total"))),
             ("db2_cpu_share_ratio", lambda: pct(_c("db2_cpu_utilization"), _c("lpar_cpu_utilization")))],
)

DAILY_REPORTS = {
    "lock_trend": LOCK_TREND,
    "pool_efficiency": POOL_EFFICIENCY,
    "transaction_volume": TRANSACTION_VOLUME,
    "cache_efficiency": CACHE_EFFICIENCY,
    "parallelism_workfiles": PARALLELISM_WORKFILES,
    "logging_efficiency": LOGGING_EFFICIENCY,
    "contention_summary": CONTENTION_SUMMARY,
    "thread_activity": THREAD_ACTIVITY,
    "cpu_offload": CPU_OFFLOAD,
}


def in_period(stats: DataFrame, subsystem: str, start: str, end: str) -> DataFrame:
    """Rows of one subsystem with an inclusive timestamp range (pushed to the scan)."""
    ts = F.col("begin_rec_tstamp")
    return stats.where((F.col("subsystem_id") == F.lit(subsystem)) & (ts >= ntz(start)) & (ts <= ntz(end)))


def daily_report(stats: DataFrame, spec: DailySpec, subsystem: str = SUBSYSTEM,
                 start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """One row per subsystem and calendar date, newest date first."""
    rows = in_period(stats, subsystem, start, end)
    extra = [sum_both(a, b, alias) for a, b, alias in spec.helpers]
    extra += [F.avg(F.col(c).cast("double")).alias(n) for c, n in spec.means]
    keys = [F.col("subsystem_id"), F.to_date("begin_rec_tstamp").alias("report_date")]
    agg = rollup(rows, keys, spec.sums, extra)
    out = ["subsystem_id", "report_date", "record_count"] + [o for _, o in spec.sums]
    agg = agg.select(*[F.col(c) for c in agg.columns], *[f().alias(n) for n, f in spec.derived])
    out += [n for _, n in spec.means] + [n for n, _ in spec.derived]
    return agg.select(*out).orderBy(F.col("report_date").desc(), "subsystem_id")


def _daily(name: str):
    def run(spark: SparkSession, root: str, subsystem: str = SUBSYSTEM, start: str = PERIOD_START,
            end: str = PERIOD_END) -> DataFrame:
        return daily_report(read_table(spark, root, "stat_general"), DAILY_REPORTS[name], subsystem, start, end)
    run.__name__ = name
    run.__doc__ = (f"The {name.replace('_', ' ')} report for one subsystem and period "
                   f"(by default {SUBSYSTEM}, {PERIOD_START} to {PERIOD_END}).")
    return run


lock_trend = _daily("lock_trend")
pool_efficiency = _daily("pool_efficiency")
transaction_volume = _daily("transaction_volume")
cache_efficiency = _daily("cache_efficiency")
parallelism_workfiles = _daily("parallelism_workfiles")
logging_efficiency = _daily("logging_efficiency")
contention_summary = _daily("contention_summary")
thread_activity = _daily("thread_activity")
cpu_offload = _daily("cpu_offload")

STAT_KEYS = ("subsystem_id", "begin_rec_tstamp")


def counter_columns(stats: DataFrame) -> list[str]:
    """Every statistics counter: all columns but the subsystem and timestamp."""
    return [c for c in stats.columns if c not in STAT_KEYS]


def daily_counter_totals(stats: DataFrame) -> DataFrame:
    """Wide daily totals: one row per subsystem and day, one column per counter.

    All counters are summed in one aggregate (one shuffle of partial rows),
    each widened to DECIMAL(38,6) so that integer and decimal counters share
    a type.
    """
    counters = counter_columns(stats)
    keys = [F.col("subsystem_id"), F.to_date("begin_rec_tstamp").alias("report_date")]
    return stats.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("record_count"),
        *[F.sum(F.col(c)).cast("decimal(38,6)").alias(c) for c in counters])


def unpivot_counters(wide: DataFrame, counters: list[str]) -> DataFrame:
    """Long form of daily totals: one row per subsystem, day and counter.

    Runs after the aggregate, on one row per subsystem and day; an array of
    (name, total) structs expanded with ``inline`` plans and runs faster
    here than ``unpivot`` over a hundred columns.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("counter"), F.col(c).alias("total")) for c in counters])
    return (wide.select("subsystem_id", "report_date", "record_count", F.inline(pairs))
                .select("subsystem_id", "report_date", "counter", "record_count", "total"))


def daily_counter_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Every statistics counter rolled up per subsystem and day over the whole table."""
    stats = read_table(spark, root, "stat_general")
    return unpivot_counters(daily_counter_totals(stats), counter_columns(stats))


def counter_scores(daily: DataFrame, days: int = 28) -> DataFrame:
    """Daily counter totals with a score against the ``days`` calendar days before.

    The score is the distance from the baseline's mean in sample standard
    deviations; null without a total, with fewer than two baseline totals or
    with equal ones.  One window per subsystem and counter.
    """
    before = (Window.partitionBy("subsystem_id", "counter").orderBy(F.unix_date("report_date"))
              .rangeBetween(-days, -1))
    value = F.col("total").cast("double")
    spread = F.when(F.min("total").over(before) < F.max("total").over(before), F.stddev_samp(value).over(before))
    mean = F.avg(value).over(before)
    return daily.select("subsystem_id", "report_date", "counter", "total",
                        F.count("total").over(before).alias("baseline_days"), mean.alias("baseline_mean"),
                        ((value - mean) / spread).alias("score"))


def counter_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Every counter's daily total scored against the subsystem's four weeks before."""
    return counter_scores(daily_counter_rollup(spark, root))


def connection_type_cpu(spark: SparkSession, root: str) -> DataFrame:
    """Connection types ranked by SQL CPU (class 2) per subsystem and day; equal totals share a rank."""
    day = F.col("begin_rec_tstamp").cast("date").alias("report_date")
    totals = read_table(spark, root, "acct_general").groupBy("subsystem_id", day, "connect_type").agg(
        F.count(F.lit(1)).alias("threads"), F.sum("class2_cpu_total").cast("decimal(38,6)").alias("sql_cpu"))
    order = Window.partitionBy("subsystem_id", "report_date").orderBy(F.col("sql_cpu").desc_nulls_last())
    return totals.withColumn("rank_no", F.when(F.col("sql_cpu").isNotNull(), F.rank().over(order)))


def repeated_intervals(stats: DataFrame) -> DataFrame:
    """Statistics intervals recorded more than once per subsystem, with their count.

    The daily reports count every recorded row, so reloaded intervals raise
    their totals; this lists them.  One aggregate on (subsystem, interval).
    """
    return (stats.groupBy("subsystem_id", "begin_rec_tstamp").agg(F.count(F.lit(1)).alias("copies"))
                 .where(F.col("copies") > 1))


def repeated_stat_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Statistics intervals loaded more than once, per subsystem."""
    return repeated_intervals(read_table(spark, root, "stat_general"))


# Package accounting: top consumers of class 7 CPU.

def top_packages(spark: SparkSession, root: str, subsystem: str = SUBSYSTEM, k: int = 10) -> DataFrame:
    """The ``k`` packages with the most class 7 CPU in one subsystem, all times.

    Trailing blanks of collection and package ids are removed before grouping;
    a null total ranks first; ties go to collection then package, nulls last.
    The sort is a top-k (``TakeOrderedAndProject``), so only ``k`` rows per
    task reach the final merge, and ranks are numbered over those ``k``.
    """
    prog = read_table(spark, root, "acct_program").where(F.col("subsystem_id") == F.lit(subsystem))
    keys = [F.col("subsystem_id"), F.rtrim("pck_collection_id").alias("pck_collection_id"),
            F.rtrim("pck_id").alias("pck_id")]
    agg = prog.groupBy(*keys).agg(total(prog, "sql_stmts_issued"),
                                  total(prog, "class7_cpu_total", "pkg_cpu_time"),
                                  total(prog, "class7_elapsed", "pkg_elapsed_time"))
    order = [F.col("pkg_cpu_time").desc_nulls_first(), F.col("pck_collection_id").asc_nulls_last(),
             F.col("pck_id").asc_nulls_last()]
    top = agg.orderBy(*order).limit(k)
    return top.withColumn("rank_no", F.row_number().over(Window.orderBy(*order)).cast("int"))


# Thread accounting: daily usage per user for chosen job codes.

USAGE_START = "2026-10-01"
USAGE_END = "2026-11-30"
JOB_CODES = ("DSMEME00", "BDV20")
USAGE_SUMS = [("prepare", "dbprep"), ("commit", "dbaccomm")]
USAGE_TIME_SUMS = [("class1_elapsed", "dbc1toel"), ("class1_cpu_total", "dbc1tocp"),
                   ("class1_iip_cpu", "dbc1tozp"), ("class2_elapsed", "dbc2toel"),
                   ("class2_cpu_total", "dbc2tocp"), ("class2_iip_cpu", "dbc2tozp"),
                   ("class3_elapsed", "dbc3toel"), ("class3_cpu_total", "dbc3toev"),
                   ("class3_tcb_time", "dbc3toit"), ("class3_iip_cpu", "dbc3toic")]
USAGE_COLUMNS = ["subsystem_id", "dt", "user_id", "db_ocur", "dbprep", "dbaccomm", "dbdmlcnt", "dbbagcet"] \
    + [o for _, o in USAGE_TIME_SUMS]


def usage_rows(acct: DataFrame, subsystem: str = SUBSYSTEM, start: str = USAGE_START,
               end: str = USAGE_END, codes=JOB_CODES) -> DataFrame:
    """Accounting rows of one subsystem, date range and job codes, keyed by day and user.

    The date range is written on the timestamp itself so parquet can skip row
    groups; the job code is characters 3-10 of the correlation name without
    trailing blanks.
    """
    ts = F.col("begin_rec_tstamp")
    code = F.rtrim(F.substring("corrname", 3, 8))
    return (acct.where((F.col("subsystem_id") == F.lit(subsystem))
                       & (ts >= ntz(f"{start} 00:00:00"))
                       & (ts < F.date_add(F.lit(end).cast("date"), 1).cast("timestamp_ntz"))
                       & code.isin(*codes))
            .withColumn("dt", F.to_date(ts))
            .withColumn("user_id", F.rtrim(F.substring("corrname", 1, 10))))


def usage_aggregates(rows: DataFrame) -> list[Column]:
    return ([F.count(F.lit(1)).alias("db_ocur")]
            + [total(rows, c, o) for c, o in USAGE_SUMS]
            + [F.sum(F.col("insert") + F.col("update") + F.col("delete")).alias("dbdmlcnt"),
               total(rows, "getpages", "dbbagcet")]
            + [total(rows, c, o) for c, o in USAGE_TIME_SUMS])


def user_daily_usage(spark: SparkSession, root: str, sort: bool = False, subsystem: str = SUBSYSTEM,
                     start: str = USAGE_START, end: str = USAGE_END) -> DataFrame:
    """Daily thread count, statements and class 1-3 times per user and job code.

    The output has a row per user and day, so it is left unsorted unless
    ``sort`` (a global sort is one more full shuffle of the result).
    """
    rows = usage_rows(read_table(spark, root, "acct_general"), subsystem, start, end)
    agg = rows.groupBy("subsystem_id", "dt", "user_id").agg(*usage_aggregates(rows)).select(*USAGE_COLUMNS)
    return agg.orderBy("subsystem_id", "dt", "user_id") if sort else agg


# Summarized accounting: SQL activity per hour since yesterday's midnight.

AS_OF = "2026-12-31"
HOURLY_LABEL = "DB2P"
HOURLY_COUNTERS = ["commit", "grant", "revoke", "lock_req", "select", "insert", "update", "delete",
                   "open", "close", "fetch", "prepare", "describe"]
HOURLY_COLUMNS = ["db2_subsys", "end_date", "hour", "thread_req", "commits", "ddl", "dml", "open_curs",
                  "close_curs", "fetchs", "prep_desc", "dcl"]


def hourly_partials(rows: DataFrame) -> DataFrame:
    """Row count and per-counter sums by date and two-digit hour of the end time."""
    ts = F.col("class1_time_end")
    keys = [F.to_date(ts).alias("end_date"), F.lpad(F.hour(ts).cast("string"), 2, "0").alias("hour")]
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("thread_req"),
                                   *[F.sum(F.col(c)).alias(f"s_{c}") for c in HOURLY_COUNTERS])


def hourly_finish(parts: DataFrame, label: str = HOURLY_LABEL) -> DataFrame:
    """Derived hourly columns from the per-counter sums; a sum of totals is null
    when any total is null.  DDL and DCL are the same sum, as in the source."""
    def d(*counters: str) -> Column:
        return sum_of(*[F.col(f"s_{c}") for c in counters]).cast("decimal(19,0)")

    return parts.select(F.lit(label).alias("db2_subsys"), "end_date", "hour", "thread_req",
                        d("commit").alias("commits"), d("grant", "revoke", "lock_req").alias("ddl"),
                        d("select", "insert", "update", "delete").alias("dml"),
                        d("open").alias("open_curs"), d("close").alias("close_curs"),
                        d("fetch").alias("fetchs"), d("prepare", "describe").alias("prep_desc"),
                        d("grant", "revoke", "lock_req").alias("dcl"))


def since_yesterday(rows: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Rows ending at or after midnight of the day before ``as_of``; no upper bound."""
    start = F.date_sub(F.lit(as_of).cast("date"), 1).cast("timestamp_ntz")
    return rows.where(F.col("class1_time_end") >= start)


def hourly_activity(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Hourly thread count, commits, DML, cursor, prepare and DDL/DCL activity."""
    rows = since_yesterday(read_table(spark, root, "sum_general"), as_of)
    return hourly_finish(hourly_partials(rows)).orderBy("end_date", "hour")


# Reference SQL (DuckDB), the tables being views under their names.

def _daily_sql(spec: DailySpec, helpers_sql: dict[str, str], derived_sql: list[tuple[str, str]]) -> str:
    inner = ", ".join([f"SUM({q(c)}) AS {o}" for c, o in spec.sums]
                      + [f"AVG(CAST({q(c)} AS DOUBLE)) AS {o}" for c, o in spec.means]
                      + [f"{expr} AS {name}" for name, expr in helpers_sql.items()])
    outer = ", ".join(["subsystem_id", "report_date", "record_count"] + [o for _, o in spec.sums]
                      + [o for _, o in spec.means] + [f"{e} AS {n}" for n, e in derived_sql])
    return (f"SELECT {outer} FROM (SELECT subsystem_id, CAST(begin_rec_tstamp AS DATE) AS report_date, "
            f"COUNT(*) AS record_count, {inner} FROM stat_general "
            f"WHERE subsystem_id = '{SUBSYSTEM}' AND begin_rec_tstamp BETWEEN TIMESTAMP '{PERIOD_START}' "
            f"AND TIMESTAMP '{PERIOD_END}' GROUP BY 1, 2) t")


LOCK_TREND_SQL = _daily_sql(LOCK_TREND, {}, [])
POOL_EFFICIENCY_SQL = _daily_sql(POOL_EFFICIENCY, {}, [
    ("stmt_pool_efficiency", pct_sql("stmt_pool_pages - edm_full_events", "stmt_pool_pages")),
    ("log_write_susp_ratio", pct_sql("log_write_suspends", "log_write_io_req"))])
TRANSACTION_VOLUME_SQL = _daily_sql(TRANSACTION_VOLUME, {"cr": 'SUM("commit" + "rollback")'}, [
    ("commit_ratio", pct_sql("total_commits", "total_commits + total_rollbacks", "cr")),
    ("rollback_ratio", pct_sql("total_rollbacks", "total_commits + total_rollbacks", "cr")),
    ("avg_transactions_per_interval", round_div_sql("total_commits + total_rollbacks", "record_count")),
    ("dml_to_fetch_ratio", pct_sql("total_inserts + total_updates + total_deletes", "total_fetches"))])
CACHE_EFFICIENCY_SQL = _daily_sql(CACHE_EFFICIENCY, {"rf": "SUM(packs_rebound + packs_freed)"}, [
    ("stmt_cache_miss", "stmt_cache_requests - stmt_cache_inserts"),
    ("stmt_cache_hit_ratio", pct_sql("stmt_cache_inserts", "stmt_cache_requests")),
    ("package_reuse_ratio", pct_sql("total_rebinds", "total_rebinds + total_freed_packages", "rf"))])
PARALLELISM_WORKFILES_SQL = _daily_sql(PARALLELISM_WORKFILES, {}, [
    ("sort_overflow_ratio", pct_sql("sort_overflows", "cur_workfile_storage")),
    ("parallelism_efficiency", pct_sql("parallel_groups_exec", "max_parallel_degree"))])
LOGGING_EFFICIENCY_SQL = _daily_sql(LOGGING_EFFICIENCY, {"aa": "SUM(log_read_act_log + log_read_arch_log)"}, [
    ("true_write_blocks", "log_write_suspend - async_duplicate_susp"),
    ("log_suspend_ratio", pct_sql("log_write_suspend", "log_write_io_req")),
    ("log_write_success_ratio", pct_sql("log_recs_performed", "log_recs_created")),
    ("archive_read_ratio", pct_sql("log_read_archive", "aa"))])
CONTENTION_SUMMARY_SQL = _daily_sql(CONTENTION_SUMMARY, {
    "sb": "SUM(suspension_lock + suspension_other)", "lb": "SUM(res_ltch_cont + sec_cnt_m_ltch_hld)"}, [
    ("deadlock_ratio", pct_sql("total_deadlocks", "total_lock_requests", scale=4)),
    ("timeout_ratio", pct_sql("total_timeouts", "total_lock_requests", scale=4)),
    ("lock_suspend_ratio", pct_sql("lock_suspends", "sb")),
    ("latch_contention_ratio", pct_sql("resource_latch_contention", "lb"))])
THREAD_ACTIVITY_SQL = _daily_sql(THREAD_ACTIVITY, {
    "ab": "SUM(active_dbats + inactive_dbats)", "qb": "SUM(dbat_queued + client_conn_queued)"}, [
    ("active_dbat_ratio", pct_sql("active_dbats_total", "ab")),
    ("inactive_dbat_termination_ratio", pct_sql("dbats_term_inactive", "dbats_created_total")),
    ("connection_wait_ratio", pct_sql("client_conn_waited", "qb"))])
CPU_OFFLOAD_SQL = _daily_sql(CPU_OFFLOAD, {"zc": "SUM(lr_ziip_total + lr_cpu_total)"}, [
    ("ziip_offload_ratio", pct_sql("ziip_used_total", "ziip_eligible_total")),
    ("total_offload_ratio", pct_sql("ziip_used_total", "zc", "general_cpu_total")),
    ("db2_cpu_share_ratio", pct_sql("db2_cpu_utilization", "lpar_cpu_utilization"))])

DAILY_COUNTER_ROLLUP_SQL = """
WITH daily AS (
  SELECT subsystem_id, CAST(begin_rec_tstamp AS DATE) AS report_date, COUNT(*) AS record_count,
         SUM(COLUMNS(* EXCLUDE (subsystem_id, begin_rec_tstamp)))::DECIMAL(38,6)
  FROM stat_general GROUP BY 1, 2)
SELECT subsystem_id, report_date, counter, record_count, total
FROM daily UNPIVOT INCLUDE NULLS (total FOR counter IN (COLUMNS(* EXCLUDE (subsystem_id, report_date, record_count))))
"""

COUNTER_ANOMALIES_SQL = f"""
SELECT subsystem_id, report_date, counter, total, count(total) OVER w AS baseline_days,
       avg(total::DOUBLE) OVER w AS baseline_mean,
       CASE WHEN min(total) OVER w < max(total) OVER w
            THEN (total::DOUBLE - avg(total::DOUBLE) OVER w) / stddev_samp(total::DOUBLE) OVER w END AS score
FROM ({DAILY_COUNTER_ROLLUP_SQL})
WINDOW w AS (PARTITION BY subsystem_id, counter ORDER BY report_date
             RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
"""

CONNECTION_TYPE_CPU_SQL = """
SELECT *, CASE WHEN sql_cpu IS NOT NULL THEN
       rank() OVER (PARTITION BY subsystem_id, report_date ORDER BY sql_cpu DESC NULLS LAST) END::INTEGER AS rank_no
FROM (SELECT subsystem_id, begin_rec_tstamp::DATE AS report_date, connect_type, count(*) AS threads,
             sum(class2_cpu_total)::DECIMAL(38,6) AS sql_cpu FROM acct_general GROUP BY ALL)
"""

TOP_PACKAGES_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY pkg_cpu_time DESC NULLS FIRST, pck_collection_id ASC NULLS LAST,
                                  pck_id ASC NULLS LAST) AS INTEGER) AS rank_no
FROM (SELECT subsystem_id, rtrim(pck_collection_id, ' ') AS pck_collection_id, rtrim(pck_id, ' ') AS pck_id,
             SUM(sql_stmts_issued) AS sql_stmts_issued, SUM(class7_cpu_total) AS pkg_cpu_time,
             SUM(class7_elapsed) AS pkg_elapsed_time
      FROM acct_program WHERE subsystem_id = '{SUBSYSTEM}' GROUP BY 1, 2, 3) g
ORDER BY pkg_cpu_time DESC NULLS FIRST, pck_collection_id ASC NULLS LAST, pck_id ASC NULLS LAST
LIMIT 10
"""

USER_DAILY_USAGE_SQL = f"""
SELECT subsystem_id, CAST(begin_rec_tstamp AS DATE) AS dt, rtrim(substr(corrname, 1, 10), ' ') AS user_id,
       COUNT(*) AS db_ocur, SUM(prepare) AS dbprep, SUM("commit") AS dbaccomm,
       SUM("insert" + "update" + "delete") AS dbdmlcnt, SUM(getpages) AS dbbagcet,
       {", ".join(f"SUM({c}) AS {o}" for c, o in USAGE_TIME_SUMS)}
FROM acct_general
WHERE subsystem_id = '{SUBSYSTEM}'
  AND CAST(begin_rec_tstamp AS DATE) BETWEEN DATE '{USAGE_START}' AND DATE '{USAGE_END}'
  AND rtrim(substr(corrname, 3, 8), ' ') IN ({", ".join(f"'{c}'" for c in JOB_CODES)})
GROUP BY 1, 2, 3
"""

HOURLY_ACTIVITY_SQL = f"""
SELECT '{HOURLY_LABEL}' AS db2_subsys, end_date, hour, thread_req, c AS commits, g + r + l AS ddl,
       s + i + u + d AS dml, o AS open_curs, cl AS close_curs, f AS fetchs, p + de AS prep_desc,
       g + r + l AS dcl
FROM (SELECT CAST(class1_time_end AS DATE) AS end_date, lpad(CAST(hour(class1_time_end) AS VARCHAR), 2, '0') AS hour,
             COUNT(*) AS thread_req, SUM("commit") AS c, SUM("grant") AS g, SUM("revoke") AS r,
             SUM(lock_req) AS l, SUM("select") AS s, SUM("insert") AS i, SUM("update") AS u,
             SUM("delete") AS d, SUM("open") AS o, SUM("close") AS cl, SUM("fetch") AS f,
             SUM(prepare) AS p, SUM("describe") AS de
      FROM sum_general WHERE class1_time_end >= TIMESTAMP '2026-12-30 00:00:00' GROUP BY 1, 2) t
"""

REPEATED_STAT_INTERVALS_SQL = """
SELECT subsystem_id, begin_rec_tstamp, COUNT(*) AS copies FROM stat_general GROUP BY 1, 2 HAVING COUNT(*) > 1
"""
