"""Stock-count workbooks (xlsx) read into a table.

Each workbook is one binary file read by the ``binaryFile`` source; one task
opens it (an xlsx file is a zip of XML parts) and emits the rows of its active
sheet, using the cached cell values.  The first row is the header; a newline in
a header becomes a space.  Rows keep their sheet row number as ``src_row``.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, MapType, StringType, StructField, StructType

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
ROW_SCHEMA = StructType([StructField("file", StringType()), StructField("src_row", LongType()),
                         StructField("cells", MapType(StringType(), StringType()))])


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _active_sheet_path(z: zipfile.ZipFile) -> str:
    book = ET.fromstring(z.read("xl/workbook.xml"))
    view = book.find("m:bookViews/m:workbookView", NS)
    active = int(view.get("activeTab", "0")) if view is not None else 0
    sheet = book.findall("m:sheets/m:sheet", NS)[active]
    rid = sheet.get(f"{{{NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.findall("rel:Relationship", NS) if r.get("Id") == rid)
    return target.lstrip("/") if target.startswith("/") else "xl/" + target


def _sheet_rows(content: bytes) -> list[tuple[int, dict[int, str]]]:
    z = zipfile.ZipFile(io.BytesIO(content))
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        for si in ET.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", NS):
            shared.append("".join(t.text or "" for t in si.iter(f"{{{NS['m']}}}t")))
    sheet = ET.fromstring(z.read(_active_sheet_path(z)))
    rows = []
    for row in sheet.findall("m:sheetData/m:row", NS):
        cells = {}
        for c in row.findall("m:c", NS):
            kind = c.get("t")
            if kind == "inlineStr":
                value = "".join(t.text or "" for t in c.iter(f"{{{NS['m']}}}t"))
            else:
                v = c.find("m:v", NS)
                if v is None:
                    continue
                value = shared[int(v.text)] if kind == "s" else (v.text or "")
            cells[_column_index(c.get("r"))] = value
        rows.append((int(row.get("r")), cells))
    return rows


def _files_to_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            rows = _sheet_rows(bytes(content))
            if not rows:
                continue
            header = {i: (h or "").replace("\r\n", " ").replace("\n", " ") for i, h in rows[0][1].items()}
            for n, cells in rows[1:]:
                out.append((path, n, {header[i]: v for i, v in cells.items() if i in header}))
        yield pd.DataFrame(out, columns=ROW_SCHEMA.fieldNames())


def read_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the active sheet of every ``.xlsx`` file under ``path``: file, sheet row, header -> value."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path).select("path", "content")
    return files.mapInPandas(_files_to_rows, ROW_SCHEMA)


# Header keyword rules for the count-sheet columns: all words must appear in the
# lower-cased header; when several headers match, the last one wins.
SHEET_HEADERS = {
    "brand": [["brand"]], "description": [["description"]], "upc": [["upc"]],
    "cases_on_hand": [["cases", "hand"]], "items_per_case": [["items", "case"], ["items", "unit"]],
    "size": [["size"]], "our_cost": [["our", "cost"]],
    "expiry_date": [["expiry", "date"], ["expiry"], ["exp", "date"]],
    "amount_taken": [["amount", "taken"]], "date_taken": [["date", "taken"]],
}


def conform_workbook_rows(rows: DataFrame) -> DataFrame:
    """Workbook rows as count-sheet text columns, found by header keywords."""
    keys = F.map_keys("cells")

    def pick(rules: list[list[str]]) -> F.Column:
        def hit(k):
            low = F.lower(k)
            cond = F.lit(False)
            for words in rules:
                part = F.lit(True)
                for w in words:
                    part = part & low.contains(w)
                cond = cond | part
            return cond
        name = F.element_at(F.filter(keys, hit), -1)
        return F.when(F.size(F.filter(keys, hit)) > 0, F.element_at("cells", name))

    return rows.select(F.col("file").alias("sheet_file"), "src_row",
                       *[pick(r).alias(c) for c, r in SHEET_HEADERS.items()])
