"""Round trips: files written here, read back by the readers, compared with what was written."""

import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from settlekit.plans import epay
from settlekit.sources.archives import expand_archive, read_zip_members
from settlekit.sources.workbook import read_workbooks
from settlekit.streaming.ingest import ingested, start_ingest

from result_rows import rows


def _write(folder, name, text, charset="utf-8"):
    with open(os.path.join(folder, name), "wb") as fh:
        fh.write(text.encode(charset))


def _xlsx(sheets):
    """A minimal XLSX workbook: {sheet name: rows of cell values}, strings inline."""
    def col(i):
        s = ""
        i += 1
        while i:
            i, r = divmod(i - 1, 26)
            s = chr(65 + r) + s
        return s

    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("[Content_Types].xml", '<?xml version="1.0"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>')
        names = list(sheets)
        z.writestr("xl/workbook.xml", '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                   'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
                   + "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(names))
                   + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   + "".join(f'<Relationship Id="rId{i + 1}" Target="worksheets/sheet{i + 1}.xml"/>' for i in range(len(names)))
                   + "</Relationships>")
        for i, n in enumerate(names):
            body = []
            for r, cells in sheets[n]:
                cs = []
                for j, v in enumerate(cells):
                    if v is None:
                        continue
                    ref = f"{col(j)}{r + 1}"
                    if isinstance(v, (int, float)):
                        cs.append(f'<c r="{ref}"><v>{v}</v></c>')
                    else:
                        cs.append(f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>')
                body.append(f'<row r="{r + 1}">{"".join(cs)}</row>')
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml",
                       '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
                       + "".join(body) + "</sheetData></worksheet>")
    return buf.getvalue()


def test_workbook_grid_round_trip(spark, tmp_dir):
    data = _xlsx({"COD Detail": [(0, ["Tracking no.", "COD Amount"]), (2, ["T1", 19.989999999999998]), (3, [None, 12.0])],
                  "Other": [(0, ["x"])]})
    with open(os.path.join(tmp_dir, "flash_20250301.xlsx"), "wb") as fh:
        fh.write(data)
    grid = read_workbooks(spark, tmp_dir)
    assert rows(grid, "sheet_name", "sheet_index", "row_no", "cells") == [
        ("COD Detail", 0, 0, ["Tracking no.", "COD Amount"]), ("COD Detail", 0, 1, []),
        ("COD Detail", 0, 2, ["T1", "19.99"]), ("COD Detail", 0, 3, [None, "12"]), ("Other", 1, 0, ["x"])]


def test_zip_members_and_bad_archives(spark, tmp_dir):
    good = io.BytesIO()
    with zipfile.ZipFile(good, "w") as z:
        z.writestr("inner/stm_20250301.CSV", "a,b\n1,2\n")
        z.writestr("notes.md", "not data")
    empty = io.BytesIO()
    with zipfile.ZipFile(empty, "w") as z:
        z.writestr("readme.txt.bak", "x")
    for name, data in (("good.zip", good.getvalue()), ("empty.zip", empty.getvalue()), ("bad.zip", b"PK\x03\x04oops")):
        with open(os.path.join(tmp_dir, name), "wb") as fh:
            fh.write(data)
    got = {r.archive: (r.member, r.error) for r in read_zip_members(spark, tmp_dir).collect()}
    assert got["good.zip"] == ("stm_20250301.CSV", None)
    assert got["empty.zip"][1] == "no data members" and got["bad.zip"][1] == "corrupt archive"


def test_stream_restart_adds_nothing(spark, sf, tmp_dir):
    from settlekit.sources.tables import read_table

    landings = read_table(spark, sf, "landed_files")
    payments = read_table(spark, sf, "gateway_payments")
    land, out, ckpt = (os.path.join(tmp_dir, p) for p in ("land", "out", "ckpt"))
    cut = landings.selectExpr("percentile_approx(landed_at, 0.5)").first()[0]
    landings.where(F.col("landed_at") < cut).write.parquet(f"{land}/p=0")
    start_ingest(spark, f"{land}/*", payments, epay.normalize_gateway_payments, out, ckpt).awaitTermination()
    first = ingested(spark, out).count()
    landings.where(F.col("landed_at") >= cut).write.parquet(f"{land}/p=1")
    start_ingest(spark, f"{land}/*", payments, epay.normalize_gateway_payments, out, ckpt).awaitTermination()
    start_ingest(spark, f"{land}/*", payments, epay.normalize_gateway_payments, out, ckpt).awaitTermination()
    got = ingested(spark, out)
    want = epay.normalize_gateway_payments(payments)
    assert first <= got.count()
    assert got.count() == got.select("file_name", "line_no").distinct().count()
    assert rows(got, "file_name", "line_no", "rccpkey") == rows(want, "file_name", "line_no", "rccpkey")


def _file(folder, name, content: bytes):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_bytes(content)


def test_a_damaged_member_leaves_the_others(tmp_path):
    raw = io.BytesIO()
    with zipfile.ZipFile(raw, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("bad.csv", "a,b\n" * 500)
        z.writestr("good.csv", "c\n1\n")
    data = bytearray(raw.getvalue())
    data[40:48] = b"\xff" * 8  # damaged on purpose: inside the first member's compressed bytes
    found = {member: error for _, member, _, _, error in expand_archive("x.zip", bytes(data))}
    assert found["good.csv"] is None and found["bad.csv"].startswith("corrupt member")
