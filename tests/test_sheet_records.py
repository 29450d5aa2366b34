"""Partner workbooks and headerless files: the right sheet, frame and columns, and what to say where they are absent."""

import datetime as dt
import logging
from decimal import Decimal

import pytest
from settlekit.plans import  epay

GRID = "file_name string, sheet_name string, sheet_index int, row_no long, cells array<string>"
DAY = dt.date(2025, 3, 1)


def workbook(spark, *sheets, name="report_20250301.xlsx"):
    """Sheets are (name, rows); an absent row is passed over, as in a grid."""
    return spark.createDataFrame(
        [(name, title, i, n, cells) for i, (title, rows) in enumerate(sheets) for n, cells in enumerate(rows) if cells is not None], GRID)


def values(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_wechat_and_alipay_files_have_no_header(spark, tmp_path):
    # Two payments made up for this test; each line holds the 14 fields of a delivery.
    (tmp_path / "WeChat_AliPay_20250301.csv").write_text(
        'M1,Shop,T1,01/03/2025,10:00,Alipay+,X1,1,A1,QR,"1,000.55",1,0.07,1%\nM1,Shop,T1,2025-03-01,10:01,WeChat Pay,X2,2,A2,QR,,1,0.07,1%\n')
    records = epay.normalize_wechat_alipay(epay.read_wechat_alipay(spark, str(tmp_path)))
    assert values(records, "line_no", "rccpkey", "rccamount", "source_date") == [
        (1, "X1|alipay-scb2", Decimal("1000.55"), DAY), (2, "X2|wechat-scb2", Decimal("0.00"), DAY)]
