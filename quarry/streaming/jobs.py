"""Streaming versions of the export and the daily and hourly reports.

Each job reads its source table as a stream, aggregates with the same
expressions as the batch job, and keeps a change-logged table current through
:mod:`quarry.streaming.upsert`.  The final table equals the batch job over
all rows read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans import export, reports
from quarry.session import run_folder
from quarry.streaming.upsert import read_current, run_upsert_stream, stream_table


COUNTER_KEYS = ["subsystem_id", "report_date"]
USAGE_KEYS = ["subsystem_id", "dt", "user_id"]
HOURLY_KEYS = ["end_date", "hour"]
EXPORT_KEYS = ["ret_unique_id"]


def _run(spark: SparkSession, aggregated: DataFrame, keys, work: str, finish=None, compact_every=None) -> str:
    table, checkpoint = f"{work}/table", f"{work}/checkpoint"
    extra = {} if compact_every is None else {"compact_every": compact_every}
    run_upsert_stream(spark, aggregated, keys, table, checkpoint, finish, **extra)
    return table


# Daily counter totals.

def counter_rollup_stream(stats: DataFrame) -> DataFrame:
    """Streaming daily totals of every counter (wide: one column per counter)."""
    return reports.daily_counter_totals(stats)


def keep_counter_rollup(spark: SparkSession, source: str, work: str, schema=None, compact_every=None,
                        max_files: int | None = None) -> str:
    """Keep daily counter totals under ``work`` current from ``stat_general`` files arriving under ``source``."""
    stats = stream_table(spark, source, "stat_general", schema, max_files)
    return _run(spark, counter_rollup_stream(stats), COUNTER_KEYS, work, compact_every=compact_every)


def counter_rollup_view(spark: SparkSession, table: str) -> DataFrame:
    wide = read_current(spark, table, COUNTER_KEYS)
    counters = [c for c in wide.columns if c not in ("subsystem_id", "report_date", "record_count")]
    return reports.unpivot_counters(wide, counters)


def counter_stream_daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Daily per-counter totals kept current from the statistics table read as a stream."""
    work = run_folder(spark, "counter_stream_daily_rollup")
    return counter_rollup_view(spark, keep_counter_rollup(spark, root, work))


# Daily accounting usage per user.

def keep_user_usage(spark: SparkSession, source: str, work: str, schema=None, compact_every=None,
                    max_files: int | None = None) -> str:
    """Keep daily per-user usage under ``work`` current from ``acct_general`` files arriving under ``source``."""
    rows = reports.usage_rows(stream_table(spark, source, "acct_general", schema, max_files))
    agg = rows.groupBy(*USAGE_KEYS).agg(*reports.usage_aggregates(rows))
    return _run(spark, agg, USAGE_KEYS, work, finish=lambda b: b.select(*reports.USAGE_COLUMNS),
                compact_every=compact_every)


def user_usage_view(spark: SparkSession, table: str) -> DataFrame:
    return read_current(spark, table, USAGE_KEYS).select(*reports.USAGE_COLUMNS)


def accounting_stream_user_usage(spark: SparkSession, root: str) -> DataFrame:
    """Daily per-user accounting usage kept current from the accounting table read as a stream."""
    work = run_folder(spark, "accounting_stream_user_usage")
    return user_usage_view(spark, keep_user_usage(spark, root, work))


# Hourly SQL activity.

def keep_hourly_activity(spark: SparkSession, source: str, work: str, as_of: str = reports.AS_OF,
                         schema=None, compact_every=None, max_files: int | None = None) -> str:
    """Keep hourly activity under ``work`` current from ``sum_general`` files arriving under ``source``."""
    rows = reports.since_yesterday(stream_table(spark, source, "sum_general", schema, max_files), as_of)
    return _run(spark, reports.hourly_partials(rows), HOURLY_KEYS, work, finish=reports.hourly_finish,
                compact_every=compact_every)


def hourly_view(spark: SparkSession, table: str) -> DataFrame:
    return read_current(spark, table, HOURLY_KEYS).select(*reports.HOURLY_COLUMNS)


def hourly_activity_stream(spark: SparkSession, root: str) -> DataFrame:
    """Hourly SQL activity kept current from the summarized accounting read as a stream."""
    work = run_folder(spark, "hourly_activity_stream")
    return hourly_view(spark, keep_hourly_activity(spark, root, work))


# The per-user export, kept current as users, orders and addresses arrive.

def none(type_name: str):
    return F.lit(None).cast(type_name)


def export_stream(users: DataFrame, orders: DataFrame, addresses: DataFrame) -> DataFrame:
    """One streaming aggregate per user key over the union of the three streams.

    Each source row becomes a tagged struct; per key the user row is kept and
    the order and address with the greatest id win.  A child arriving before
    its user waits in the aggregation state until the user arrives; a later
    child replaces the chosen one only when its id is greater.
    """
    u = F.struct("username", "email")
    o = F.struct("order_id", "order_date", "amount")
    a = F.struct("address_id", "city", "street")
    us = users.select("ret_unique_id", u.alias("u"), none("struct<order_id:bigint,order_date:date,amount:"
                                                          "decimal(18,2)>").alias("o"),
                      none("struct<address_id:bigint,city:string,street:string>").alias("a"))
    os_ = orders.where(F.col("ret_unique_id").isNotNull()).select(
        "ret_unique_id", none("struct<username:string,email:string>").alias("u"), o.alias("o"),
        none("struct<address_id:bigint,city:string,street:string>").alias("a"))
    as_ = addresses.where(F.col("ret_unique_id").isNotNull()).select(
        "ret_unique_id", none("struct<username:string,email:string>").alias("u"),
        none("struct<order_id:bigint,order_date:date,amount:decimal(18,2)>").alias("o"), a.alias("a"))
    rows = us.unionByName(os_).unionByName(as_)
    return rows.groupBy("ret_unique_id").agg(
        F.max_by("u", F.when(F.col("u").isNotNull(), F.lit(1))).alias("u"),
        F.max_by("o", F.col("o.order_id")).alias("o"),
        F.max_by("a", F.col("a.address_id")).alias("a"))


def export_finish(batch: DataFrame) -> DataFrame:
    """Only keys whose user has arrived become export rows."""
    return batch.where(F.col("u").isNotNull()).select(
        "ret_unique_id", "u.username", "u.email", "o.order_id", "o.order_date", "o.amount",
        "a.address_id", "a.city", "a.street")


def keep_user_export(spark: SparkSession, source: str, work: str, schemas: dict | None = None,
                     compact_every=None) -> str:
    schemas = schemas or {}
    users = export.conform(stream_table(spark, source, "export_users", schemas.get("export_users")),
                           export.USER_COLUMNS)
    orders = export.conform(stream_table(spark, source, "export_orders", schemas.get("export_orders")),
                            export.ORDER_COLUMNS)
    addresses = export.conform(stream_table(spark, source, "export_addresses", schemas.get("export_addresses")),
                               export.ADDRESS_COLUMNS)
    return _run(spark, export_stream(users, orders, addresses), EXPORT_KEYS, work, finish=export_finish,
                compact_every=compact_every)


def export_view(spark: SparkSession, table: str) -> DataFrame:
    return read_current(spark, table, EXPORT_KEYS).select(*export.EXPORT_COLUMNS)


def user_export_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The per-user export kept current from users, orders and addresses read as streams."""
    work = run_folder(spark, "user_export_stream_upsert")
    return export_view(spark, keep_user_export(spark, root, work))
