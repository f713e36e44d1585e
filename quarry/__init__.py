"""quarry: batch and streaming data jobs written as plain Spark DataFrame plans.

The package flattens parent/child tables into one-row-per-entity exports, rolls
database monitoring counters up into daily, hourly, monthly and yearly reports,
checks and generates taxpayer-style identifiers, allocates unique identifiers
from a pool, reshapes two-header-row sheets into long tables, and diffs and
restores table snapshots.

Layout:
  sources/    readers and writers (parquet tables, CSV, line files, JDBC, workbooks)
  functions/  Column-level helpers (ratios, seeded hashing, identifier rules, CSV text)
  operators/  reusable DataFrame -> DataFrame operators (reduce, rank, roll up, align)
  plans/      the jobs, one module per family, each a function of (spark, tables_root)
  streaming/  Structured Streaming versions of the jobs that keep a table current
"""

__version__ = "0.1.0"
