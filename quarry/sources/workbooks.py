"""Workbook files (.xlsx) read into a cell table ``(sheet_id, row_idx, col_idx, text)``.

Spark lists and reads the files (``binaryFile`` with a name filter); each file
is parsed inside a task with the standard library (an .xlsx file is a zip of
XML parts), one output row per non-empty cell.  Each workbook is independent,
so files spread across tasks and no workbook passes through Spark's driver.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Cells handed back to Spark at once.
CELLS_AT_ONCE = 50_000
CELL_SCHEMA = "sheet_id string, row_idx int, col_idx int, text string"
_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def column_index(letters: str) -> int:
    """0-based column number of a column name (A -> 0, Z -> 25, AA -> 26)."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{_NS['m']}}}t"))


def workbook_cells(data: bytes, name: str) -> Iterator[tuple[str, int, int, str]]:
    """Cells of every sheet of one workbook; the sheet id is ``name#sheet``."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            root = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in root.findall("m:si", _NS)]
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.findall("rel:Relationship", _NS)}
        book = ET.fromstring(z.read("xl/workbook.xml"))
        for sheet in book.findall("m:sheets/m:sheet", _NS):
            target = targets[sheet.get(f"{{{_NS['r']}}}id")]
            part = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
            root = ET.fromstring(z.read(part))
            for c in root.iter(f"{{{_NS['m']}}}c"):
                m = _REF.match(c.get("r", ""))
                if not m:
                    continue
                kind = c.get("t")
                v = c.find("m:v", _NS)
                if kind == "inlineStr":
                    text = _text(c.find("m:is", _NS))
                elif v is None or v.text is None:
                    continue
                elif kind == "s":
                    text = shared[int(v.text)]
                else:
                    text = v.text
                yield f"{name}#{sheet.get('name')}", int(m[2]) - 1, column_index(m[1]), text


def _relative(path: str, root: str) -> str:
    """``path`` below ``root`` (both may carry a scheme such as file:)."""
    bare = root.split(":", 1)[1] if re.match(r"^[a-z][a-z0-9+.-]*:", root) else root
    bare = "/" + bare.strip("/") + "/"
    i = path.find(bare)
    return path[i + len(bare):] if i >= 0 else posixpath.basename(path)


def read_workbooks(spark: SparkSession, path: str, name_glob: str = "*.xlsx", sheet: str | None = None) -> DataFrame:
    """Cell table of every workbook under ``path`` whose file name matches ``name_glob``
    (only the sheet named ``sheet`` of each, when given).

    The sheet id is the workbook's path below ``path``, ``#`` and the sheet name.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", name_glob)
             .option("recursiveFileLookup", "true").load(path).select("path", "content"))

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for p, content in zip(batch["path"], batch["content"]):
                cells = workbook_cells(bytes(content), _relative(p, path))
                while rows := list(islice(cells, CELLS_AT_ONCE)):
                    yield pd.DataFrame(rows, columns=["sheet_id", "row_idx", "col_idx", "text"])

    cells = files.mapInPandas(parse, CELL_SCHEMA)
    if sheet is not None:
        cells = cells.where(F.substring_index("sheet_id", "#", -1) == F.lit(sheet))
    return cells
