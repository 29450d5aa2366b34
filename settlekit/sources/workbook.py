"""Spreadsheet deliveries read into grids on the executors.

Spark has no Excel source. An XLSX workbook is a ZIP of XML parts, so each file is read as
``binaryFile`` and expanded by ``mapInPandas`` into grid rows (``file_name, sheet_name,
sheet_index, row_no, cells``) with the standard library only: shared and inline strings,
sparse cells, sheet order from the workbook part. Numbers are written in their shortest
form (``19.989999999999998`` becomes ``19.99``, ``12.0`` becomes ``12``); date cells stay
serial numbers, which the mixed-date reader understands. Legacy XLS and XLSB files go through
``pandas.read_excel`` when an engine for them is installed and fail with a clear message
otherwise. Rows missing from a sheet's XML (blank rows) are emitted with no cells so that row
numbers stay positional.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from typing import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

GRID_SCHEMA = "file_name string, sheet_name string, sheet_index int, row_no bigint, cells array<string>"
_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_REF = re.compile(r"([A-Z]+)([0-9]+)")


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _number_text(v: str) -> str:
    try:
        f = float(v)
    except ValueError:
        return v
    if f.is_integer() and abs(f) < 1e15:
        return str(int(f))
    return repr(f)


def _text_of(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{_NS['m']}}}t"))


def xlsx_sheets(data: bytes) -> Iterator[tuple[int, str, list[list[str | None]]]]:
    """Yield ``(sheet_index, sheet_name, rows)`` of an XLSX workbook, rows as cell lists."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        names = set(z.namelist())
        shared: list[str] = []
        if "xl/sharedStrings.xml" in names:
            root = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text_of(si) for si in root.findall("m:si", _NS)]
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        rels = {}
        if "xl/_rels/workbook.xml.rels" in names:
            for rel in ET.fromstring(z.read("xl/_rels/workbook.xml.rels")).findall("rel:Relationship", _NS):
                target = rel.get("Target")
                target = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
                rels[rel.get("Id")] = target
        for idx, sheet in enumerate(wb.findall("m:sheets/m:sheet", _NS)):
            rid = sheet.get(f"{{{_NS['r']}}}id")
            part = rels.get(rid, f"xl/worksheets/sheet{idx + 1}.xml")
            root = ET.fromstring(z.read(part))
            rows: dict[int, list[str | None]] = {}
            for row in root.iter(f"{{{_NS['m']}}}row"):
                r_no = int(row.get("r")) - 1
                cells: list[str | None] = []
                for pos, c in enumerate(row.findall("m:c", _NS)):
                    ref = c.get("r")
                    col = _col_index(_REF.match(ref).group(1)) if ref else pos
                    kind = c.get("t")
                    v = c.find("m:v", _NS)
                    if kind == "s" and v is not None:
                        value = shared[int(v.text)]
                    elif kind == "inlineStr":
                        is_el = c.find("m:is", _NS)
                        value = _text_of(is_el) if is_el is not None else None
                    elif v is None or v.text is None:
                        value = None
                    elif kind in ("str", "b", "e"):
                        value = v.text
                    else:
                        value = _number_text(v.text)
                    if value == "":
                        value = None
                    while len(cells) < col:
                        cells.append(None)
                    cells.append(value)
                rows[r_no] = cells
            last = max(rows) if rows else -1
            yield idx, sheet.get("name"), [rows.get(i, []) for i in range(last + 1)]


def _legacy_sheets(data: bytes):
    try:
        book = pd.read_excel(io.BytesIO(data), sheet_name=None, header=None, dtype=str)
    except ImportError as exc:
        raise RuntimeError("reading XLS/XLSB workbooks needs an Excel engine (xlrd or pyxlsb)") from exc
    for idx, (name, frame) in enumerate(book.items()):
        rows = [[None if pd.isna(v) else str(v) for v in rec] for rec in frame.itertuples(index=False)]
        yield idx, name, rows


def _to_grid(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for name, content in zip(batch["file_name"], batch["content"]):
            data = bytes(content)
            sheets = xlsx_sheets(data) if zipfile.is_zipfile(io.BytesIO(data)) else _legacy_sheets(data)
            for idx, sheet_name, rows in sheets:
                for r, cells in enumerate(rows):
                    out.append((name, sheet_name, idx, r, cells))
        yield pd.DataFrame(out, columns=["file_name", "sheet_name", "sheet_index", "row_no", "cells"])


def read_workbooks(spark: SparkSession, path: str | list[str], glob: str | None = None) -> DataFrame:
    """Grid rows of every workbook under ``path`` (optionally filtered by a base-name glob)."""
    from settlekit.functions.text import base_name

    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(path).select(base_name("path").alias("file_name"), "content")
    return files.mapInPandas(_to_grid, GRID_SCHEMA)


def grid_from_binary(files: DataFrame) -> DataFrame:
    """Grid rows of workbook bytes already in a frame with ``file_name, content``."""
    return files.select("file_name", "content").mapInPandas(_to_grid, GRID_SCHEMA)
