import pytest

from quarry.plans import sheets as sh
from tests.compare import assert_same_rows

CASES = [("header_fill_forward", "HEADER_FILL_FORWARD_SQL"), ("sheet_headers", "SHEET_HEADERS_SQL"),
         ("sheet_data_rows", "SHEET_DATA_ROWS_SQL"), ("sheet_unpivot", "SHEET_UNPIVOT_SQL"),
         ("tidy_sheets", "TIDY_SHEETS_SQL")]


@pytest.mark.parametrize("fn,sql", CASES)
def test_sheets_match_sql(spark, sf001, odd, fn, sql):
    for root in (sf001, odd):
        assert assert_same_rows(getattr(sh, fn)(spark, root), root, getattr(sh, sql)) > 0


def test_small_sheet(spark):
    cells = [("s", 0, 1, "2024"), ("s", 0, 3, " 2025 "), ("s", 1, 1, "Sales"), ("s", 1, 2, "Cost"),
             ("s", 1, 3, "Sales"), ("s", 1, 4, "Net_Rev"), ("s", 2, 0, "Jan"), ("s", 2, 1, "10"), ("s", 2, 2, "4"),
             ("s", 2, 3, "12"), ("s", 2, 4, "n/a"), ("s", 3, 0, "  "), ("s", 3, 1, None)]
    df = sh.clean_cells(spark.createDataFrame(cells, "sheet_id string, row_idx int, col_idx int, text string"))
    got = sorted((r.month, r.year, r.metric, r.value) for r in sh.tidy(df).collect())
    assert got == [("Jan", 2024, "Cost", 4.0), ("Jan", 2024, "Sales", 10.0), ("Jan", 2025, "Net_Rev", None),
                   ("Jan", 2025, "Sales", 12.0)]
    assert sh.data_rows(df).count() == 1
    parts = {r.col_idx: (r.metric, r.year) for r in sh.unpivot_metrics(df).collect()}
    assert parts[4] == ("Net_Rev", "2025")
