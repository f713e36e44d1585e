"""Sheets with two header rows reshaped into a long table.

Row 0 of a sheet holds a year in the first column of each year group (blank
to its right), row 1 holds metric names, column 0 holds the month of each data
row.  Everything works on a cell table ``(sheet_id, row_idx, col_idx, text)``
so any number of sheets are reshaped by one plan: the year is carried
rightwards by a window over each sheet's header columns (one row per column,
however many data rows the sheet has), and data cells are joined to their
column header and to their row's month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import blank_to_null
from quarry.sources.tables import read_table

NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def clean_cells(cells: DataFrame) -> DataFrame:
    """Cells with trimmed text; blank (null or only spaces) text becomes null.

    The cell table holds at most one row per position, so no deduplication
    (and no shuffle) is needed.
    """
    return cells.select("sheet_id", "row_idx", "col_idx", blank_to_null(F.col("text")).alias("text"))


def fill_forward(df: DataFrame, part: str, order: str, col: str, out: str) -> DataFrame:
    """Carry the last non-null ``col`` forward along ``order`` within ``part``."""
    w = Window.partitionBy(part).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.last(F.col(col), ignorenulls=True).over(w))


def header_years(cells: DataFrame) -> DataFrame:
    """``(sheet_id, col_idx, year_text)`` for every column occurring in a sheet."""
    cols = cells.select("sheet_id", "col_idx").distinct()
    row0 = cells.where((F.col("row_idx") == 0) & F.col("text").isNotNull()) \
        .select("sheet_id", "col_idx", F.col("text").alias("_y"))
    return fill_forward(cols.join(row0, ["sheet_id", "col_idx"], "left"), "sheet_id", "col_idx", "_y",
                        "year_text").select("sheet_id", "col_idx", "year_text")


def resolve_headers(cells: DataFrame) -> DataFrame:
    """Column names: ``Month`` for column 0, else ``metric_year`` (null if either is missing)."""
    years = header_years(cells)
    metrics = cells.where((F.col("row_idx") == 1) & F.col("text").isNotNull()) \
        .select("sheet_id", "col_idx", F.col("text").alias("metric"))
    h = years.join(metrics, ["sheet_id", "col_idx"], "left")
    first = F.col("col_idx") == 0
    return h.select("sheet_id", "col_idx",
                    F.when(~first, F.col("year_text")).alias("year"),
                    F.when(~first, F.col("metric")).alias("metric"),
                    F.when(first, F.lit("Month")).otherwise(F.concat(F.col("metric"), F.lit("_"),
                                                                     F.col("year_text"))).alias("name"))


def data_rows(cells: DataFrame) -> DataFrame:
    """Rows below the two header rows with at least one non-blank cell, and their cell count."""
    return (cells.where((F.col("row_idx") >= 2) & F.col("text").isNotNull())
                 .groupBy("sheet_id", "row_idx").agg(F.count(F.lit(1)).alias("cells")))


def _data_cells(cells: DataFrame) -> DataFrame:
    # A non-blank cell below the headers makes its row a data row.
    return cells.where((F.col("row_idx") >= 2) & (F.col("col_idx") >= 1) & F.col("text").isNotNull())


def unpivot_metrics(cells: DataFrame) -> DataFrame:
    """Each non-blank data cell as attribute (column name) and value text; the
    attribute splits at its last ``_`` into metric and year."""
    heads = resolve_headers(cells).select("sheet_id", "col_idx", F.col("name").alias("attribute"))
    cut = F.length("attribute") - F.locate("_", F.reverse("attribute"))
    return (_data_cells(cells).join(heads, ["sheet_id", "col_idx"], "left")
            .select("sheet_id", "row_idx", "col_idx", "attribute",
                    F.substring("attribute", F.lit(1), cut).alias("metric"),
                    F.substring("attribute", cut + 2, F.lit(1 << 30)).alias("year"),
                    F.col("text").alias("value")))


def tidy(cells: DataFrame) -> DataFrame:
    """``(sheet_id, row_idx, month, year, metric, value)`` for every non-blank data cell.

    The year is an integer when all digits, the value a number when it is
    digits with an optional sign and fraction; anything else is null.
    """
    heads = resolve_headers(cells).select("sheet_id", "col_idx", "year", "metric")
    # The month is the column-0 cell of the same sheet row: a window over the
    # row's cells (one shuffle by sheet and row) instead of a self join.
    row = Window.partitionBy("sheet_id", "row_idx")
    below = cells.where(F.col("row_idx") >= 2).withColumn(
        "month", F.max(F.when(F.col("col_idx") == 0, F.col("text"))).over(row))
    return (_data_cells(below).join(heads, ["sheet_id", "col_idx"], "left")
            .select("sheet_id", "row_idx", "month",
                    F.when(F.col("year").rlike(r"^[0-9]+$"), F.col("year").try_cast("bigint")).alias("year"),
                    "metric",
                    F.when(F.col("text").rlike(NUMBER), F.col("text").try_cast("double")).alias("value")))


def metric_totals(cells: DataFrame) -> DataFrame:
    """One total per year, month and metric over all sheets, whatever their case.

    ``unreadable`` counts the cells that are not plain numbers; a total without
    any number is null.
    """
    return tidy(cells).groupBy("year", F.lower("month").alias("month"), F.lower("metric").alias("metric")).agg(
        F.count(F.lit(1)).alias("cells"), F.count(F.when(F.col("value").isNull(), F.lit(1))).alias("unreadable"),
        F.sum("value").alias("total"))


def _cells(spark: SparkSession, root: str) -> DataFrame:
    return clean_cells(read_table(spark, root, "sheet_cells"))


def header_fill_forward(spark: SparkSession, root: str) -> DataFrame:
    """Each sheet column's year header, carried rightwards across blank header cells."""
    return header_years(_cells(spark, root))


def sheet_headers(spark: SparkSession, root: str) -> DataFrame:
    """Each sheet column's name from its year and metric headers (Month for column 0)."""
    return resolve_headers(_cells(spark, root))


def sheet_data_rows(spark: SparkSession, root: str) -> DataFrame:
    """Each sheet's data rows with their count of non-blank cells."""
    return data_rows(_cells(spark, root))


def sheet_unpivot(spark: SparkSession, root: str) -> DataFrame:
    """Each non-blank data cell as column name, metric, year and value text."""
    return unpivot_metrics(_cells(spark, root))


def tidy_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Every sheet's data cells as month, year, metric and numeric value."""
    return tidy(_cells(spark, root))


def sheet_metric_totals(spark: SparkSession, root: str) -> DataFrame:
    """All sheets consolidated into one total per year, month and metric, with the unreadable cells counted."""
    return metric_totals(_cells(spark, root))


# Reference SQL (DuckDB).  The carried year is found with a correlated
# "latest non-blank header at or left of the column" lookup instead of a window.

_CLEAN = """(SELECT DISTINCT sheet_id, row_idx, col_idx,
             CASE WHEN trim(text) <> '' THEN trim(text) END AS text FROM sheet_cells)"""

HEADER_FILL_FORWARD_SQL = f"""
WITH c AS {_CLEAN}, cols AS (SELECT DISTINCT sheet_id, col_idx FROM c)
SELECT k.sheet_id, k.col_idx,
       (SELECT h.text FROM c h WHERE h.sheet_id = k.sheet_id AND h.row_idx = 0 AND h.text IS NOT NULL
          AND h.col_idx <= k.col_idx ORDER BY h.col_idx DESC LIMIT 1) AS year_text
FROM cols k
"""

SHEET_HEADERS_SQL = f"""
WITH c AS {_CLEAN}, y AS ({HEADER_FILL_FORWARD_SQL})
SELECT y.sheet_id, y.col_idx, CASE WHEN y.col_idx > 0 THEN y.year_text END AS year,
       CASE WHEN y.col_idx > 0 THEN m.text END AS metric,
       CASE WHEN y.col_idx = 0 THEN 'Month' ELSE m.text || '_' || y.year_text END AS name
FROM y LEFT JOIN c m ON m.sheet_id = y.sheet_id AND m.col_idx = y.col_idx AND m.row_idx = 1
"""

SHEET_DATA_ROWS_SQL = f"""
SELECT sheet_id, row_idx, COUNT(*) AS cells FROM {_CLEAN} c
WHERE row_idx >= 2 AND text IS NOT NULL GROUP BY 1, 2
"""

SHEET_UNPIVOT_SQL = f"""
WITH c AS {_CLEAN}, h AS ({SHEET_HEADERS_SQL})
SELECT c.sheet_id, c.row_idx, c.col_idx, h.name AS attribute,
       CASE WHEN h.name IS NOT NULL THEN
         CASE WHEN strpos(h.name, '_') > 0 THEN left(h.name, length(h.name) - strpos(reverse(h.name), '_'))
              ELSE '' END END AS metric,
       CASE WHEN h.name IS NOT NULL THEN
         CASE WHEN strpos(h.name, '_') > 0 THEN right(h.name, strpos(reverse(h.name), '_') - 1)
              ELSE h.name END END AS year,
       c.text AS value
FROM c LEFT JOIN h ON h.sheet_id = c.sheet_id AND h.col_idx = c.col_idx
WHERE c.row_idx >= 2 AND c.col_idx >= 1 AND c.text IS NOT NULL
"""

TIDY_SHEETS_SQL = f"""
WITH c AS {_CLEAN}, h AS ({SHEET_HEADERS_SQL})
SELECT c.sheet_id, c.row_idx, mo.text AS month,
       CASE WHEN regexp_matches(h.year, '^[0-9]+$') THEN CAST(h.year AS BIGINT) END AS year, h.metric,
       CASE WHEN regexp_matches(c.text, '{NUMBER}') THEN CAST(c.text AS DOUBLE) END AS value
FROM c LEFT JOIN h ON h.sheet_id = c.sheet_id AND h.col_idx = c.col_idx
LEFT JOIN c mo ON mo.sheet_id = c.sheet_id AND mo.row_idx = c.row_idx AND mo.col_idx = 0
WHERE c.row_idx >= 2 AND c.col_idx >= 1 AND c.text IS NOT NULL
"""

SHEET_METRIC_TOTALS_SQL = f"""
SELECT year, lower(month) AS month, lower(metric) AS metric, COUNT(*) AS cells,
       COUNT(*) - COUNT(value) AS unreadable, SUM(value) AS total
FROM ({TIDY_SHEETS_SQL}) GROUP BY ALL
"""
