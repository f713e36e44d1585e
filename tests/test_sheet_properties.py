"""Sheet reshaping against a plain Python reading of the same rules, on generated grids."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.plans import sheets as sh

texts = st.sampled_from([None, "", "  ", "2024", " 2025 ", "Sales", "Net_Rev", "cost ", "Jan", "12", "-3.5",
                         "1,234", "n/a", "-", "+7", "x_y"])
cell = st.tuples(st.integers(0, 1), st.integers(0, 5), st.integers(0, 4), texts)


def _clean(t):
    if t is None or t.strip() == "":
        return None
    return t.strip()


def _python_tidy(cells):
    grid = {}
    for s, r, c, t in cells:
        grid[(s, r, c)] = _clean(t)
    out = []
    for s in {k[0] for k in grid}:
        cols = sorted({c for (ss, _, c) in grid if ss == s})
        year, years = None, {}
        for c in cols:
            y = grid.get((s, 0, c))
            year = y if y is not None else year
            years[c] = year
        for (ss, r, c), t in grid.items():
            if ss != s or r < 2 or c < 1 or t is None:
                continue
            y = years[c]
            out.append((s, r, grid.get((s, r, 0)),
                        int(y) if y is not None and re.fullmatch(r"[0-9]+", y) else None,
                        grid.get((s, 1, c)),
                        float(t) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t) else None))
    return sorted(out, key=repr)


@settings(max_examples=10, deadline=None)
@given(st.lists(cell, min_size=1, max_size=60, unique_by=lambda x: x[:3]))
def test_tidy_matches_python(spark, cells):
    rows = [(f"s{s}", r, c, t) for s, r, c, t in cells]
    df = sh.clean_cells(spark.createDataFrame(rows, "sheet_id string, row_idx int, col_idx int, text string"))
    got = sorted((tuple(r) for r in sh.tidy(df).collect()), key=repr)
    assert got == _python_tidy(rows)
