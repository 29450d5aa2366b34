"""Parcel, drop-off and courier-invoice feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.functions.amounts import clean_amount, zero_amount
from settlekit.functions.dates import parse_mixed_date
from settlekit.functions.filenames import batch_date, source_type_name
from settlekit.functions.sql_text import amount_sql, date_sql, strip_sql, kept_sql
from settlekit.functions.text import quote, strip
from settlekit.operators.classify import FLASH_PRODUCTS, first_word_label, membership_label
from settlekit.operators.grid import (
    SHEET_KEY, cell, choose_sheet, distinct_grid, files_starting, preamble_cell,
)
from settlekit.operators.sheet_records import SheetLayout
from settlekit.plans.canonical import DEFAULT_RUN_DATE, Selection, accepted, all_null, mark
from settlekit.sources.tables import distinct_lines, read_table

RECORD = ["rccservice", "rccpkey", "rccamount", "rccfee", "source_date", "batch_date"]
INVOICE_PREFIX = "Invoice_"
# Courier invoice columns, by position, after the two-row header.
INVOICE_COLUMNS = [
    "No.", "Invoice Number", "Consignment", "Tax Type", "Charge Type", "Charge Amount (VAT exclusive)",
    "Discount Amount (VAT exclusive)", "Net Amount (VAT exclusive)", "Pickup Date", "Delivery Date",
    "Recipience Name", "Status", "WEIGHT Act.", "Dim.", "Chg.", "Pkgs.", "Ser. Type", "Origin Province",
    "Origin ZipCode", "Origin Network Code", "Destination Province", "Destination ZipCode",
    "Destination Network Code",
]
INVOICE_FIRST_ROW = 13
INVOICE_ACCOUNT_CELL = (7, 2)
WIDTH_MISMATCH = "width_mismatch"


def flash_like(c: F.Column) -> F.Column:
    return F.coalesce(c.isin(*FLASH_PRODUCTS), F.lit(False))


def annotate_parcel_txns(txns: DataFrame, run_date: dt.date | str, repeats: bool = False) -> DataFrame:
    c = F.col
    d = (txns if repeats else distinct_lines(txns)).withColumns({
        "rccservice": membership_label("sub_product_name", FLASH_PRODUCTS, "FLASH-Parcel", "POSTSABUY-Parcel"),
        "rccpkey": c("tracking_code"),
        "rccamount": clean_amount("cost_price"),
        "rccfee": zero_amount(),
        "batch_date": batch_date("file_name", "last8", run_date),
    })
    return mark(d, c("trns_date"), parse_mixed_date("trns_date"), all_null(c("tracking_code")))


def normalize_parcel_txns(txns: DataFrame, run_date: dt.date | str, select: Selection = accepted) -> DataFrame:
    cols = ["file_name", "line_no", "tracking_code", "sub_product_name", "cost_price", "trns_date"] + RECORD
    return select(annotate_parcel_txns(txns, run_date), cols)


def normalize_dropoff_internal(export: DataFrame, run_date: dt.date | str, select: Selection = accepted) -> DataFrame:
    """Internal drop-off export (``tracking_code, trns_date``): zero-amount records."""
    c = F.col
    d = distinct_lines(export).withColumns({
        "rccservice": F.lit("KEX-DO"), "rccpkey": c("tracking_code"), "rccamount": zero_amount(), "rccfee": zero_amount(),
        "batch_date": batch_date("file_name", "last8", run_date),
    })
    d = mark(d, c("trns_date"), parse_mixed_date("trns_date"), all_null(c("tracking_code")))
    return select(d, ["file_name", "line_no", "tracking_code", "trns_date"] + RECORD)


KERRY_DROPOFF_SHEET = SheetLayout(("consignment_no", "Drop_Date"), sheet_index=1)


def normalize_dropoff_kerry(sheet: DataFrame, run_date: dt.date | str, select: Selection = accepted) -> DataFrame:
    """Records of a workbook's ``KERRY_DROPOFF_SHEET``: key is the trimmed consignment."""
    c = F.col
    d = distinct_lines(sheet).withColumns({
        "rccservice": F.lit("KEX-DO"), "rccpkey": strip("consignment_no"), "rccamount": zero_amount(), "rccfee": zero_amount(),
        "batch_date": F.lit(str(run_date)).cast("date"),
    })
    d = mark(d, c("Drop_Date"), parse_mixed_date("Drop_Date"), all_null(c("consignment_no")))
    return select(d, ["file_name", "line_no", "consignment_no", "Drop_Date"] + RECORD)


def normalize_invoice_charges(freight: DataFrame, fuel: DataFrame, run_date: dt.date | str, select: Selection = accepted) -> DataFrame:
    """Internal freight and fuel-surcharge exports: one record set per charge."""
    c = F.col
    out = []
    for charge, export, amount_col, service in (
        ("freight", freight, "freight_charge", "KEX-INV-FREIGHT"),
        ("fuel", fuel, "fuel_surcharge", "KEX-INV-FUEL"),
    ):
        d = distinct_lines(export).withColumns({
            "charge": F.lit(charge), "rccservice": F.lit(service), "rccpkey": c("tracking_code"),
            "rccamount": clean_amount(amount_col), "rccfee": zero_amount(),
            "batch_date": batch_date("file_name", "last8", run_date),
        })
        d = mark(d, c("trns_date"), parse_mixed_date("trns_date"), all_null(c("tracking_code")))
        out.append(select(d, ["file_name", "line_no", "charge", "tracking_code"] + RECORD))
    return out[0].unionByName(out[1])


def annotate_flash_parcel_report(body: DataFrame, period_lines: DataFrame, run_date: dt.date | str) -> DataFrame:
    """A courier's framed parcel-cost report, already read into its header's columns.

    ``body`` holds ``file_name``, ``line_no`` and the text columns ``Tracking Number``, ``Pickup Total Cost``
    and ``Pickup Date``; ``period_lines`` holds each file's second line as ``file_name, line``.
    """
    c = F.col
    period = period_lines.select(
        "file_name",
        F.when(c("line").startswith("Period:"), strip(F.regexp_replace("line", "^Period:", ""))).alias("period"),
    )
    d = body.select(
        "file_name", "line_no",
        c(quote("Tracking Number")).alias("tracking_number"),
        c(quote("Pickup Total Cost")).alias("pickup_total_cost"),
        c(quote("Pickup Date")).alias("pickup_date"),
    ).withColumns({
        "rccservice": F.lit("FLASH-Parcel"), "rccpkey": c("tracking_number"),
        "rccamount": clean_amount("pickup_total_cost"), "rccfee": zero_amount(),
        "batch_date": batch_date("file_name", "last8", run_date),
        "source_type_name": source_type_name("file_name"),
    }).join(period, "file_name", "left")
    return mark(d, c("pickup_date"), parse_mixed_date("pickup_date"), all_null(c("tracking_number")))


def normalize_flash_parcel_report(body: DataFrame, period_lines: DataFrame, run_date: dt.date | str, select: Selection = accepted) -> DataFrame:
    cols = ["file_name", "tracking_number", "pickup_total_cost", "pickup_date"] + RECORD + ["period", "source_type_name"]
    return select(annotate_flash_parcel_report(body, period_lines, run_date), cols)


def invoice_grid(grid: DataFrame) -> DataFrame:
    return choose_sheet(files_starting(distinct_grid(grid), INVOICE_PREFIX), sheet_index=0)


def invoice_widths(grid: DataFrame) -> DataFrame:
    """``file_name, sheet_index, width``: largest cell count among the body rows of each sheet."""
    g = invoice_grid(grid).where(F.col("row_no") >= INVOICE_FIRST_ROW)
    return g.groupBy(*SHEET_KEY).agg(F.max(F.size("cells")).cast("int").alias("width"))


def annotate_courier_invoices(grid: DataFrame, run_date: dt.date | str) -> DataFrame:
    """Courier invoice sheets: positional columns, charge-type service, account from cell C8."""
    c = F.col
    g = invoice_grid(grid)
    r, col_idx = INVOICE_ACCOUNT_CELL
    account = preamble_cell(g, r, col_idx, "kex_account")
    body = (
        g.where(c("row_no") >= INVOICE_FIRST_ROW)
        .join(invoice_widths(grid), SHEET_KEY)
        .join(account, SHEET_KEY, "left")
    )
    pos = {name: i for i, name in enumerate(INVOICE_COLUMNS)}
    d = body.select(
        "file_name", "row_no", "kex_account", "width",
        cell(pos["Consignment"]).alias("consignment"),
        cell(pos["Charge Type"]).alias("charge_type"),
        cell(pos["Charge Amount (VAT exclusive)"]).alias("charge_amount"),
        cell(pos["Pickup Date"]).alias("pickup_date"),
    ).withColumns({
        "batch_date": batch_date("file_name", "short_token", run_date),
        "rccservice": first_word_label("charge_type", "KEX-INV-"),
        "rccpkey": strip("consignment"),
        "rccamount": clean_amount("charge_amount"),
        "rccfee": zero_amount(),
    })
    parsed = F.when(c("pickup_date").isNull(), c("batch_date")).otherwise(parse_mixed_date("pickup_date"))
    return mark(d, F.coalesce(c("pickup_date"), F.date_format("batch_date", "yyyy-MM-dd")), parsed,
                all_null(c("consignment")), extra={WIDTH_MISMATCH: c("width") != len(INVOICE_COLUMNS)})


def normalize_courier_invoices(grid: DataFrame, run_date: dt.date | str, select: Selection = accepted) -> DataFrame:
    cols = ["file_name", "row_no", "consignment", "charge_type", "charge_amount", "pickup_date", "kex_account"] + RECORD
    return select(annotate_courier_invoices(grid, run_date), cols)


def parcel_internal_job(spark: SparkSession, data_dir: str, run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    return normalize_parcel_txns(read_table(spark, data_dir, "parcel_txns"), run_date)


def invoice_kerry_job(spark: SparkSession, data_dir: str, run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    return normalize_courier_invoices(read_table(spark, data_dir, "sheet_cells"), run_date)


# Reference SQL (DuckDB) stating what the internal parcel job returns (run date 2025-05-01).
PARCEL_INTERNAL_NORMALIZE_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM parcel_txns),
l AS (SELECT *, list_last(regexp_extract_all(regexp_replace(file_name, '\\.[^./]*$', ''), '[0-9]{{8}}')) AS d8 FROM d)
SELECT file_name, line_no, tracking_code, sub_product_name, cost_price, trns_date,
  CASE WHEN sub_product_name IN ('FLSESP', 'FLE', 'FLEB', 'FLEF', 'FLES', 'FLASH', 'FLASHBULKY')
       THEN 'FLASH-Parcel' ELSE 'POSTSABUY-Parcel' END AS rccservice,
  tracking_code AS rccpkey, {amount_sql('cost_price')} AS rccamount, CAST(0 AS DECIMAL(18,2)) AS rccfee,
  {date_sql('trns_date')} AS source_date,
  coalesce(CAST(try_strptime(d8, '%Y%m%d') AS DATE), DATE '{DEFAULT_RUN_DATE}') AS batch_date
FROM l WHERE {date_sql('trns_date')} IS NOT NULL
"""

# Reference SQL (DuckDB) stating what the courier invoice job returns (run date 2025-05-01):
# first sheets of 'Invoice_' workbooks, positional cells of rows from 13 on, account in C8.
def invoice_kerry_sql(accepted: bool = True) -> str:
    """Rows of the job that pass its filters: accepted ones, or with ``accepted=False`` the rejected."""
    return f"""
WITH g AS (SELECT DISTINCT * FROM sheet_cells WHERE starts_with(file_name, '{INVOICE_PREFIX}') AND sheet_index = 0),
w AS (SELECT file_name, max(len(cells)) AS width FROM g WHERE row_no >= {INVOICE_FIRST_ROW} GROUP BY ALL),
a AS (SELECT file_name, cells[{INVOICE_ACCOUNT_CELL[1] + 1}] AS kex_account FROM g WHERE row_no = {INVOICE_ACCOUNT_CELL[0]}),
b AS (SELECT g.file_name, g.row_no, a.kex_account, w.width,
        g.cells[{INVOICE_COLUMNS.index('Consignment') + 1}] AS consignment,
        g.cells[{INVOICE_COLUMNS.index('Charge Type') + 1}] AS charge_type,
        g.cells[{INVOICE_COLUMNS.index('Charge Amount (VAT exclusive)') + 1}] AS charge_amount,
        g.cells[{INVOICE_COLUMNS.index('Pickup Date') + 1}] AS pickup_date,
        string_split(g.file_name, '_') AS parts
      FROM g JOIN w USING (file_name) LEFT JOIN a USING (file_name) WHERE g.row_no >= {INVOICE_FIRST_ROW}),
k AS (SELECT *, CASE WHEN len(parts) >= 4 THEN parts[len(parts) - 1] WHEN len(parts) = 3 THEN parts[3] END AS item
      FROM b),
d AS (SELECT *, coalesce(CASE WHEN regexp_full_match(item, '[0-9]{{6}}')
                              THEN CAST(try_strptime('20' || item, '%Y%m%d') AS DATE) END,
                         DATE '{DEFAULT_RUN_DATE}') AS batch_date FROM k)
SELECT file_name, CAST(row_no AS BIGINT) AS row_no, consignment, charge_type, charge_amount, pickup_date, kex_account,
  'KEX-INV-' || upper(coalesce(regexp_extract({strip_sql('charge_type')}, '^(\\S+)', 1), '')) AS rccservice,
  {strip_sql('consignment')} AS rccpkey, {amount_sql('charge_amount')} AS rccamount,
  CAST(0 AS DECIMAL(18,2)) AS rccfee,
  CASE WHEN pickup_date IS NULL THEN batch_date ELSE {date_sql('pickup_date')} END AS source_date, batch_date
FROM d
WHERE {kept_sql(f"width = {len(INVOICE_COLUMNS)} AND (CASE WHEN pickup_date IS NULL THEN batch_date ELSE {date_sql('pickup_date')} END) IS NOT NULL", accepted)}
"""


INVOICE_KERRY_NORMALIZE_SQL = invoice_kerry_sql()
