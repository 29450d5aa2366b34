"""Cash-on-delivery feeds: the internal COD order export and the courier remittances."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.functions.amounts import clean_amount
from settlekit.functions.dates import parse_mixed_date
from settlekit.functions.filenames import batch_date, bill_cycle, bill_cycle_no
from settlekit.functions.sql_text import amount_sql, date_sql, kept_sql
from settlekit.functions.text import join_key, quote
from settlekit.operators.classify import COURIER_ALIASES, RECONCILED_COURIERS, recode_aliases
from settlekit.operators.grid import (
    all_cells_null, body_with_header, choose_sheet, distinct_grid, files_starting, frame, header_row_cells, named, cell,
)
from settlekit.operators.sheet_records import SheetLayout
from settlekit.plans.canonical import Selection, accepted, all_null, mark
from settlekit.sources.tables import distinct_lines, read_table

CANONICAL = ["rccservice", "rccpkey", "rccamount", "source_date"]
COD_COLUMNS = ["file_name", "line_no", "sale_date", "courier", "tracking_code", "cod_amount"]
POSTAL_PREFIX = "thaipost_cod_"
# Postal remittance body columns, exactly as written in the header (note the trailing space).
POSTAL_EMS, POSTAL_AMOUNT, POSTAL_DATE = "หมายเลข EMS ", "จำนวนเงิน", "วันที่"


def annotate_cod_orders(orders: DataFrame, repeats: bool = False) -> DataFrame:
    """Fold courier aliases and keep the reconciled couriers (null courier dropped)."""
    c = F.col
    d = (orders if repeats else distinct_lines(orders)).withColumn("rccservice", recode_aliases("courier", COURIER_ALIASES))
    d = d.where(c("rccservice").isin(*RECONCILED_COURIERS))
    d = d.withColumns({"rccpkey": c("tracking_code"), "rccamount": clean_amount("cod_amount")})
    return mark(d, c("sale_date"), parse_mixed_date("sale_date"), all_null(c("tracking_code")))


def normalize_cod_orders(orders: DataFrame, select: Selection = accepted) -> DataFrame:
    return select(annotate_cod_orders(orders), COD_COLUMNS + CANONICAL)


def postal_titles(grid: DataFrame) -> DataFrame:
    """``file_name, bill_cycle, bill_cycle_no`` from the title cell (A1) of each postal workbook."""
    g = choose_sheet(files_starting(grid, POSTAL_PREFIX), sheet_index=0)
    files = g.select("file_name").distinct()
    title = g.where(F.col("row_no") == 0).select("file_name", cell(0).alias("title")).dropDuplicates(["file_name"])
    return files.join(title, "file_name", "left").select(
        "file_name", bill_cycle("title").alias("bill_cycle"), bill_cycle_no("title").alias("bill_cycle_no"),
    )


def annotate_postal_remittance(grid: DataFrame, skip_header: int = 2, skip_footer: int = 4) -> DataFrame:
    """Postal COD remittance sheets: framed body with the bill cycle of the file on every row."""
    c = F.col
    g = choose_sheet(files_starting(distinct_grid(grid), POSTAL_PREFIX), sheet_index=0)
    framed = frame(g, skip_header, skip_footer)
    body = body_with_header(framed, header_row_cells(framed, trim=False)).where(~all_cells_null())
    d = body.select(
        "file_name", "row_no",
        named(POSTAL_EMS).alias("ems_no"), named(POSTAL_AMOUNT).alias("amount"), named(POSTAL_DATE).alias("txn_date"),
    )
    d = d.withColumns({
        "rccservice": F.lit("POSTSABUY"),
        "rccpkey": join_key("ems_no"),
        "rccamount": clean_amount("amount"),
    }).join(postal_titles(grid), "file_name", "left")
    return mark(d, c("txn_date"), parse_mixed_date("txn_date"), all_null(c("ems_no")))


def normalize_postal_remittance(grid: DataFrame, select: Selection = accepted) -> DataFrame:
    cols = ["file_name", "row_no", "ems_no", "amount", "txn_date"] + CANONICAL + ["bill_cycle", "bill_cycle_no"]
    return select(annotate_postal_remittance(grid), cols)


def annotate_courier_sheet(rows: DataFrame, key_col: str, amount_col: str, date_col: str, service: str,
                           names: tuple[str, str, str], batch: F.Column, with_fee: bool = False) -> DataFrame:
    """A courier COD sheet already read into named columns: one record per sheet row."""
    c = F.col
    k, a, dcol = names
    d = distinct_lines(rows).select(
        "file_name", "line_no",
        c(quote(key_col)).alias(k), c(quote(amount_col)).alias(a), c(quote(date_col)).alias(dcol),
    )
    d = d.withColumns({
        "rccservice": F.lit(service),
        "rccpkey": c(k),
        "rccamount": clean_amount(a),
        "batch_date": batch,
    })
    if with_fee:
        d = d.withColumn("rccfee", F.lit(0).cast("decimal(18,2)"))
    return mark(d, c(dcol), parse_mixed_date(dcol), all_null(c(k)))


FLASH_COD_SHEET = SheetLayout(("Tracking no.", "COD Amount", "Picked up DATE"), sheet_name="COD Detail")
KERRY_COD_SHEET = SheetLayout(("Waybill No.", "COD Amount", "Pick-Up Date"), sheet_index=1)


def normalize_flash_cod_sheet(rows: DataFrame, run_date: dt.date | str, select: Selection = accepted) -> DataFrame:
    """Records of a workbook's ``FLASH_COD_SHEET``, as ``sheet_records`` reads them."""
    d = annotate_courier_sheet(rows, "Tracking no.", "COD Amount", "Picked up DATE", "FLASH",
                               ("tracking_no", "cod_amount", "picked_up_date"), batch_date("file_name", "last8", run_date))
    cols = ["file_name", "line_no", "tracking_no", "cod_amount", "picked_up_date"] + CANONICAL + ["batch_date"]
    return select(d, cols)


def normalize_kerry_cod_sheet(rows: DataFrame, run_date: dt.date | str, select: Selection = accepted) -> DataFrame:
    """Records of a workbook's ``KERRY_COD_SHEET``: zero fee, run-date batch."""
    d = annotate_courier_sheet(rows, "Waybill No.", "COD Amount", "Pick-Up Date", "KEX",
                               ("waybill_no", "cod_amount", "pick_up_date"), F.lit(str(run_date)).cast("date"),
                               with_fee=True)
    cols = ["file_name", "line_no", "waybill_no", "cod_amount", "pick_up_date", "rccservice", "rccpkey",
            "rccamount", "rccfee", "source_date", "batch_date"]
    return select(d, cols)


def cod_internal_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_cod_orders(read_table(spark, data_dir, "cod_orders"))


def cod_postal_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_postal_remittance(read_table(spark, data_dir, "sheet_cells"))


def extract_bill_cycle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return postal_titles(read_table(spark, data_dir, "sheet_cells"))



# Reference SQL (DuckDB) stating what the internal COD job returns.
# Courier code with aliases folded into their service.
COURIER_SERVICE_SQL = """CASE WHEN courier IN ('FLSESP', 'FLEB') THEN 'FLASH'
  WHEN courier IN ('KEXEASY', 'KEXFRUIT', 'KERRY', 'KEXF') THEN 'KEX'
  ELSE courier END"""

COD_INTERNAL_NORMALIZE_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM cod_orders),
l AS (SELECT *, {COURIER_SERVICE_SQL} AS rccservice FROM d)
SELECT file_name, line_no, sale_date, courier, tracking_code, cod_amount, rccservice, tracking_code AS rccpkey,
  {amount_sql('cod_amount')} AS rccamount, {date_sql('sale_date')} AS source_date
FROM l WHERE rccservice IN ('POSTSABUY', 'FLASH', 'KEX') AND {date_sql('sale_date')} IS NOT NULL
"""


def _bill_cycle_sql() -> str:
    from settlekit.functions.dates import THAI_MONTHS_FULL
    from settlekit.functions.filenames import CYCLE_MARK

    months = "[" + ", ".join(f"'{m}'" for m in THAI_MONTHS_FULL) + "]"
    period = f"split_part(title, '{CYCLE_MARK}', 2)"
    any_month = "|".join(THAI_MONTHS_FULL)
    form = f"regexp_replace(regexp_replace(regexp_replace({period}, '{any_month}', 'M', 'g'), '[0-9]+', '1', 'g'), '\\s+', '', 'g')"

    def day(i: int) -> str:
        return f"lpad(CAST(CAST(regexp_extract_all({period}, '[0-9]+')[{i}] AS INTEGER) AS VARCHAR), 2, '0')"

    def month(i: int) -> str:
        return f"lpad(CAST(list_position({months}, regexp_extract_all({period}, '{any_month}')[{i}]) AS VARCHAR), 2, '0')"

    year = f"CAST(CAST(regexp_extract_all({period}, '[0-9]+')[3][1:4] AS INTEGER) - 543 AS VARCHAR)"
    return (f"CASE WHEN starts_with({form}, '1M-1M1') "
            f"THEN {day(1)} || '/' || {month(1)} || '-' || {day(2)} || '/' || {month(2)} || '/' || {year} "
            f"WHEN starts_with({form}, '1-1M1') THEN {day(1)} || '-' || {day(2)} || '/' || {month(1)} || '/' || {year} END")


EXTRACT_BILL_CYCLE_SQL = f"""
WITH f AS (SELECT DISTINCT file_name FROM sheet_cells WHERE starts_with(file_name, 'thaipost_cod_') AND sheet_index = 0),
t AS (SELECT file_name, cells[1] AS title FROM sheet_cells
      WHERE starts_with(file_name, 'thaipost_cod_') AND sheet_index = 0 AND row_no = 0)
SELECT f.file_name, {_bill_cycle_sql()} AS bill_cycle,
  nullif(regexp_extract(title, 'ครั้งที่\\s*([0-9]+)', 1), '') AS bill_cycle_no
FROM f LEFT JOIN t USING (file_name)
"""

def cod_postal_sql(accepted: bool = True) -> str:
    """Rows of the job that pass its filters: accepted ones, or with ``accepted=False`` the rejected."""
    return f"""
WITH g AS (SELECT * FROM sheet_cells WHERE starts_with(file_name, 'thaipost_cod_') AND sheet_index = 0),
last AS (SELECT file_name, max(row_no) AS last_row FROM g GROUP BY ALL),
f AS (SELECT g.* FROM g JOIN last USING (file_name) WHERE g.row_no >= 2 AND g.row_no <= last.last_row - 4),
h AS (SELECT file_name, row_no AS header_row, cells AS header FROM f
      WHERE row_no = (SELECT min(row_no) FROM f AS f2 WHERE f2.file_name = f.file_name)),
b AS (SELECT f.file_name, f.row_no, f.cells[list_position(h.header, 'หมายเลข EMS ')] AS ems_no,
        f.cells[list_position(h.header, 'จำนวนเงิน')] AS amount, f.cells[list_position(h.header, 'วันที่')] AS txn_date
      FROM f JOIN h USING (file_name)
      WHERE f.row_no > h.header_row AND len(list_filter(f.cells, lambda x: x IS NOT NULL)) > 0)
SELECT b.file_name, row_no, ems_no, amount, txn_date, 'POSTSABUY' AS rccservice, coalesce(ems_no, 'nan') AS rccpkey,
  {amount_sql('amount')} AS rccamount, {date_sql('txn_date')} AS source_date, c.bill_cycle, c.bill_cycle_no
FROM b LEFT JOIN ({EXTRACT_BILL_CYCLE_SQL}) AS c USING (file_name)
WHERE {kept_sql(f"{date_sql('txn_date')} IS NOT NULL", accepted)}
"""


COD_POSTAL_NORMALIZE_SQL = cod_postal_sql()
