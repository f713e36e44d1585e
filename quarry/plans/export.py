"""User export: one flat record per user with its latest order and address.

The source keeps users, orders and addresses in separate tables.  Each child
table is reduced to the row with the greatest id per user (map-side partial
aggregation, so a service account owning a tenth of all orders is no hot
spot), then both are left-joined to the users on the one key.  Orders and
addresses of unknown users, or with a null user key, drop out.  The result is
written as a CSV file whose fields are quoted only where needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import csv_line
from quarry.operators.reduce import attach, children_of, latest_per_key
from quarry.session import run_folder
from quarry.sources.files import write_csv_text
from quarry.sources.ranged import assign_ranges, read_ranged
from quarry.sources.tables import read_table
from quarry.sources.versions import finished_versions, next_version

USER_COLUMNS = {"ret_unique_id": "bigint", "username": "string", "email": "string"}
ORDER_COLUMNS = {"order_id": "bigint", "ret_unique_id": "bigint", "order_date": "date",
                 "amount": "decimal(18,2)"}
ADDRESS_COLUMNS = {"address_id": "bigint", "ret_unique_id": "bigint", "city": "string",
                   "street": "string"}
EXPORT_COLUMNS = ["ret_unique_id", "username", "email", "order_id", "order_date", "amount",
                  "address_id", "city", "street"]


def conform(df: DataFrame, schema: dict[str, str]) -> DataFrame:
    """Pick columns by name and give them their declared types; nulls stay null."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in schema.items()])


def export_users(users: DataFrame, orders: DataFrame, addresses: DataFrame) -> DataFrame:
    """Exactly one row per user row, nine columns, the six child columns nullable."""
    users = conform(users, USER_COLUMNS)
    last_order = latest_per_key(conform(orders, ORDER_COLUMNS), "ret_unique_id", "order_id")
    last_address = latest_per_key(conform(addresses, ADDRESS_COLUMNS), "ret_unique_id", "address_id")
    return attach(users, [last_order, last_address], "ret_unique_id").select(*EXPORT_COLUMNS)


def export_lines(exported: DataFrame) -> DataFrame:
    """The CSV text line of each exported record, keyed by user."""
    return exported.select("ret_unique_id", csv_line(*[F.col(c) for c in EXPORT_COLUMNS]).alias("line"))


def write_export(exported: DataFrame, path: str) -> None:
    """Write the export to a new folder as one CSV text: one header line, then the rows
    (part files in name order)."""
    write_csv_text(exported, path, EXPORT_COLUMNS)


def read_export_tables(spark: SparkSession, root: str):
    """The users, orders and addresses tables of a folder."""
    return (read_table(spark, root, "export_users"), read_table(spark, root, "export_orders"),
            read_table(spark, root, "export_addresses"))


def user_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the export as CSV (under the shared work folder unless ``out`` is
    given) and return the exported rows.

    Each run writes a new version below ``out``, which takes the place of the
    earlier one once it is complete (see :func:`current_export`).  The tables
    are joined once; the CSV and the result come from the written rows.
    """
    work = run_folder(spark, "user_export")
    export_users(*read_export_tables(spark, root)).write.parquet(f"{work}/rows")
    exported = spark.read.parquet(f"{work}/rows")
    write_export(exported, next_version(spark, out or f"{work}/csv"))
    return exported


def current_export(spark: SparkSession, out: str) -> str | None:
    """Folder of the newest complete CSV below ``out``; None before the first export."""
    return (finished_versions(spark, out) or [None])[-1]


def export_from_jdbc(spark: SparkSession, url: str, out: str, partitions: int = 4,
                     properties: dict | None = None,
                     tables: tuple[str, str, str] = ("users", "orders", "addresses")) -> DataFrame:
    """Export straight from a relational database: each table is read as
    disjoint ranges of ``ret_unique_id`` in parallel (one bounds query, then
    one range query per task), children are reduced and joined in Spark, and
    the CSV is written to the new folder ``out``.  Returns the exported rows."""
    users, orders, addresses = (read_ranged(spark, url, t, "ret_unique_id", partitions, properties) for t in tables)
    exported = export_users(users, orders, addresses)
    write_export(exported, out)
    return exported


def user_export_csv_lines(spark: SparkSession, root: str) -> DataFrame:
    """The exact CSV text line of each exported user record, keyed by user."""
    return export_lines(export_users(*read_export_tables(spark, root)))


def latest_order_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Per user key (null keys dropped), the whole order row with the greatest order id."""
    orders = conform(read_table(spark, root, "export_orders"), ORDER_COLUMNS)
    return latest_per_key(orders, "ret_unique_id", "order_id")


def latest_address_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Per user key (null keys dropped), the whole address row with the greatest address id."""
    addresses = conform(read_table(spark, root, "export_addresses"), ADDRESS_COLUMNS)
    return latest_per_key(addresses, "ret_unique_id", "address_id")


def orders_of_known_users(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose user key matches a user row, each once (semi join)."""
    orders = conform(read_table(spark, root, "export_orders"), ORDER_COLUMNS)
    return children_of(orders, read_table(spark, root, "export_users"), "ret_unique_id")


def ranged_user_read(spark: SparkSession, root: str, n: int = 4) -> DataFrame:
    """Users split into disjoint key ranges between the least and greatest key."""
    users = conform(read_table(spark, root, "export_users"), USER_COLUMNS)
    return assign_ranges(users, "ret_unique_id", n)


def orphans(users: DataFrame, orders: DataFrame, addresses: DataFrame) -> DataFrame:
    """Orders and addresses whose user key is null or names no user: the rows the
    export leaves out, as ``(kind, child_id, ret_unique_id)`` (anti joins on the key)."""
    known = users.select("ret_unique_id")
    o = orders.join(known, "ret_unique_id", "left_anti").select(
        F.lit("order").alias("kind"), F.col("order_id").alias("child_id"), "ret_unique_id")
    a = addresses.join(known, "ret_unique_id", "left_anti").select(
        F.lit("address").alias("kind"), F.col("address_id").alias("child_id"), "ret_unique_id")
    return o.unionByName(a)


def orphan_children(spark: SparkSession, root: str) -> DataFrame:
    """Orders and addresses the export leaves out because their user is missing."""
    return orphans(*read_export_tables(spark, root))


# Reference SQL (DuckDB) for the export family; the tables are views under their names.

LATEST_ORDER_PER_USER_SQL = """
SELECT order_id, ret_unique_id, order_date, amount FROM (
  SELECT *, row_number() OVER (PARTITION BY ret_unique_id ORDER BY order_id DESC) AS rn
  FROM export_orders WHERE ret_unique_id IS NOT NULL) WHERE rn = 1
"""

LATEST_ADDRESS_PER_USER_SQL = """
SELECT address_id, ret_unique_id, city, street FROM (
  SELECT *, row_number() OVER (PARTITION BY ret_unique_id ORDER BY address_id DESC) AS rn
  FROM export_addresses WHERE ret_unique_id IS NOT NULL) WHERE rn = 1
"""

USER_EXPORT_SQL = f"""
WITH o AS ({LATEST_ORDER_PER_USER_SQL}), a AS ({LATEST_ADDRESS_PER_USER_SQL})
SELECT u.ret_unique_id, u.username, u.email, o.order_id, o.order_date, o.amount,
       a.address_id, a.city, a.street
FROM export_users u
LEFT JOIN o ON o.ret_unique_id = u.ret_unique_id
LEFT JOIN a ON a.ret_unique_id = u.ret_unique_id
"""


def _csv_field_sql(expr: str) -> str:
    s = f"coalesce(CAST({expr} AS VARCHAR), '')"
    return (f"CASE WHEN regexp_matches({s}, '[,\"\\r\\n]') "
            f"THEN '\"' || replace({s}, '\"', '\"\"') || '\"' ELSE {s} END")


USER_EXPORT_CSV_LINES_SQL = (
    "SELECT ret_unique_id, "
    + " || ',' || ".join(_csv_field_sql(c) for c in EXPORT_COLUMNS)
    + f" AS line FROM ({USER_EXPORT_SQL})"
)

ORDERS_OF_KNOWN_USERS_SQL = """
SELECT o.order_id, o.ret_unique_id, o.order_date, o.amount FROM export_orders o
WHERE o.ret_unique_id IN (SELECT ret_unique_id FROM export_users)
"""

RANGED_USER_READ_SQL = """
WITH b AS (SELECT min(ret_unique_id) AS lo, max(ret_unique_id) AS hi FROM export_users),
w AS (SELECT lo, greatest(1, (hi - lo) // 4) AS w FROM b)
SELECT u.ret_unique_id, u.username, u.email, (u.ret_unique_id - w.lo) // w.w AS range_no
FROM export_users u, w
"""

ORPHAN_CHILDREN_SQL = """
SELECT 'order' AS kind, order_id AS child_id, ret_unique_id FROM export_orders o
WHERE NOT EXISTS (SELECT 1 FROM export_users u WHERE u.ret_unique_id = o.ret_unique_id)
UNION ALL
SELECT 'address', address_id, ret_unique_id FROM export_addresses a
WHERE NOT EXISTS (SELECT 1 FROM export_users u WHERE u.ret_unique_id = a.ret_unique_id)
"""
