"""Agent-banking feeds: internal deposit orders and the banks' statements.

Statement fees come in two shapes: the row right after a withdrawal (SCB, KTB, BBL), paired
by an equi-join on ``(file, position + 1)``, and fee rows carrying the withdrawal's references
(BAY), paired by a null-safe left join. Neither needs a window over a whole file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.functions.amounts import clean_amount, zero_amount
from settlekit.functions.dates import day_key, parse_buddhist_yymmdd, parse_mixed_date, parse_month_first_timestamp
from settlekit.functions.filenames import batch_date
from settlekit.functions.sql_text import amount_sql, date_sql, strip_sql, kept_sql
from settlekit.functions.text import strip
from settlekit.operators.fees import join_fee_rows, next_row_value
from settlekit.operators.filters import ColumnRule, apply_rule_chain
from settlekit.operators.grid import (
    SHEET_KEY, body_with_header, choose_sheet, distinct_grid, files_starting, header_row_cells, named, right_of,
)
from settlekit.operators.sheet_records import SheetLayout
from settlekit.plans.canonical import DEFAULT_RUN_DATE, KEY_MISSING, Selection, accepted, all_null, mark
from settlekit.sources.tables import distinct_lines, read_table

RECORD = ["rccservice", "rccpkey", "rccamount", "rccfee", "source_date", "batch_date"]
KEY_DATE_UNREADABLE = "key_date_unreadable"

# Internal order services that are not reconciled.
SKIPPED_SERVICES = ("GSBDEPOSITONLINE",)
# Flat fee per internal order service; BBLDEPOSIT takes the order's own fee text.
FEE_SCHEDULE = {
    "KBANKDEPOSIT": "10.00",
    "KTBDEPOSIT": "10.00",
    "BAYDEPOSIT": "10.00",
    "SCBDEPOSIT": "10.00",
    "SCBDEPOSITPOS": "15.00",
    "BAACDEPOSIT": "5.00",
    "BAACDEPOSITPOS": "5.00",
    "CIMBDEPOSIT": "0.00",
}
# Services keyed by the business day of batchdate, by the minute of order_created, or by a column.
DAY_KEYED = ("BAACDEPOSIT", "BAACDEPOSITPOS", "SCBDEPOSIT", "SCBDEPOSITPOS", "BBLDEPOSIT")
MINUTE_KEYED = ("BAYDEPOSIT",)
COLUMN_KEYED = {"KBANKDEPOSIT": "order_ref", "CIMBDEPOSIT": "order_gwref", "KTBDEPOSIT": "order_ref7"}


def annotate_agent_orders(orders: DataFrame, run_date: dt.date | str = DEFAULT_RUN_DATE, repeats: bool = False) -> DataFrame:
    c = F.col
    svc = c("order_service")
    d = (orders if repeats else distinct_lines(orders)).where(svc.isNull() | ~svc.isin(*SKIPPED_SERVICES))
    day = parse_month_first_timestamp("batchdate")
    minute = parse_month_first_timestamp("order_created")
    key = F.when(svc.isin(*DAY_KEYED), F.date_format(day, "yyyyMMdd")).when(
        svc.isin(*MINUTE_KEYED), F.date_format(minute, "yyyyMMddHHmm"))
    for service, column in COLUMN_KEYED.items():
        key = key.when(svc == service, c(column))
    key = key.otherwise(c("order_ref"))
    fee = F.when(svc == "BBLDEPOSIT", c("order_fee"))
    for service, value in FEE_SCHEDULE.items():
        fee = fee.when(svc == service, F.lit(value))
    fee = fee.otherwise(F.lit("0.00"))
    key_unreadable = (svc.isin(*DAY_KEYED) & day.isNull()) | (svc.isin(*MINUTE_KEYED) & minute.isNull())
    d = d.withColumns({
        "rccservice": F.when(svc == "BAACDEPOSITPOS", F.lit("BAACDEPOSIT")).otherwise(svc),
        "rccpkey": key,
        "rccamount": clean_amount("order_amount"),
        "rccfee": fee,
        "batch_date": batch_date("file_name", "first8", run_date),
    })
    return mark(d, c("batchdate"), parse_mixed_date("batchdate"), c("rccpkey").isNull(),
                extra={KEY_DATE_UNREADABLE: key_unreadable})


def normalize_agent_orders(orders: DataFrame, run_date: dt.date | str = DEFAULT_RUN_DATE, select: Selection = accepted) -> DataFrame:
    cols = ["file_name", "line_no", "order_service", "order_ref"] + RECORD
    return select(annotate_agent_orders(orders, run_date), cols)


def statement_lines_with_next_fee(lines: DataFrame, fee_code: str = "FE") -> DataFrame:
    """Distinct statement lines with ``_next_fee``: the next line's cleaned amount when its
    trimmed code is ``fee_code``, judged before any filtering."""
    d = distinct_lines(lines)
    return next_row_value(d, ["file_name"], "line_no", strip("transaction_code") == fee_code,
                          clean_amount("debit_amount"), "_next_fee")


def annotate_scb_statement(lines: DataFrame, pos_account: int = 5556667778,
                           run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    c = F.col
    code = strip("transaction_code")
    d = statement_lines_with_next_fee(lines)
    deposit = (code == "XW") & F.lower(c("description")).contains("deposit")
    d = d.where((code == "CW") | deposit)
    is_pos = F.coalesce(strip("account_number").try_cast("bigint") == F.lit(pos_account), F.lit(False))
    svc = F.when(is_pos, F.lit("SCBDEPOSITPOS")).otherwise(F.lit("SCBDEPOSIT"))
    fee = F.when(code == "CW", F.coalesce(c("_next_fee"), zero_amount())).otherwise(
        F.when(is_pos, F.lit(15)).otherwise(F.lit(10)).cast("decimal(18,2)"))
    d = d.withColumns({
        "rccservice": svc, "rccamount": clean_amount("debit_amount"),
        "rccfee": fee, "batch_date": batch_date("file_name", "stamp14", run_date),
    })
    # The match key is the business day, so a date that cannot be read leaves the key missing too.
    marked = mark(d, c("txn_date"), parse_mixed_date("txn_date"))
    undated = F.when(c("source_date").isNull(), F.lit(KEY_MISSING))
    return marked.withColumns({
        "_reasons": F.array_sort(F.array_compact(F.array_append("_reasons", undated))), "rccpkey": day_key("source_date")})


def normalize_scb_statement(lines: DataFrame, pos_account: int = 5556667778,
                            run_date: dt.date | str = DEFAULT_RUN_DATE, select: Selection = accepted) -> DataFrame:
    cols = ["file_name", "line_no", "account_number", "transaction_code"] + RECORD
    return select(annotate_scb_statement(lines, pos_account, run_date), cols)


def next_row_fees(lines: DataFrame, txn_code: str = "CW", fee_code: str = "FE") -> DataFrame:
    """Each transaction line with the amount of the immediately following fee line, else 0.00."""
    d = statement_lines_with_next_fee(lines, fee_code).where(strip("transaction_code") == txn_code)
    return d.select("file_name", "line_no", clean_amount("debit_amount").alias("amount"),
                    F.coalesce(F.col("_next_fee"), zero_amount()).alias("fee"))


def group_amounts(lines: DataFrame, codes: tuple[str, ...] = ("CW", "FE")) -> DataFrame:
    """Sum of cleaned amounts per file, raw date text and trimmed code (null keys dropped)."""
    d = distinct_lines(lines).withColumn("transaction_code", strip("transaction_code"))
    d = d.where(F.col("transaction_code").isin(*codes)).dropna(subset=["file_name", "txn_date", "transaction_code"])
    return d.groupBy("file_name", "txn_date", "transaction_code").agg(
        F.sum(clean_amount("debit_amount")).cast("decimal(18,2)").alias("amount"),
        F.count(F.lit(1)).alias("rows"),
    )


def statement_grid(grid: DataFrame, prefix: str, header_row: int) -> DataFrame:
    """Body rows of the first sheet of matching workbooks, with trimmed header names."""
    g = choose_sheet(files_starting(distinct_grid(grid), prefix), sheet_index=0)
    return body_with_header(g, header_row_cells(g, header_row, trim=True))


def _next_body_value(body: DataFrame, label_col: str, label: str, value_col: str, out: str) -> DataFrame:
    return next_row_value(body, SHEET_KEY, "row_no", strip(named(label_col)) == label,
                          clean_amount(named(value_col)), out)


def annotate_ktb_statement(grid: DataFrame, run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    c = F.col
    body = statement_grid(grid, "ktb_stm_", 10)
    body = _next_body_value(body, "Transaction Code", "BADFE", "Amount", "_next_fee")
    desc = right_of("Transaction Code")
    d = body.where((strip(named("Transaction Code")) == "BADWT") & desc.contains("/"))
    d = d.select(
        "file_name", "row_no",
        F.get(F.split(desc, "/"), 1).alias("rccpkey"),
        clean_amount(named("Amount")).alias("rccamount"),
        F.coalesce(c("_next_fee"), zero_amount()).alias("rccfee"),
        named("Date").alias("_date"),
    ).withColumns({
        "rccservice": F.lit("KTBDEPOSIT"),
        "batch_date": batch_date("file_name", "stamp14", run_date),
    })
    return mark(d, c("_date"), parse_mixed_date("_date"))


def normalize_ktb_statement(grid: DataFrame, run_date: dt.date | str = DEFAULT_RUN_DATE, select: Selection = accepted) -> DataFrame:
    return select(annotate_ktb_statement(grid, run_date), ["file_name", "row_no"] + RECORD)


def annotate_bay_statement(grid: DataFrame, run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    c = F.col
    body = statement_grid(grid, "bay_stm_", 0).select(
        "file_name", "row_no",
        strip(named("TXNCODE")).alias("_code"),
        named("TXN_REF").alias("_ref"), named("BANKREFNO").alias("_bank_ref"),
        named("POSTINGDATE").alias("_posting"), named("TIME").alias("_time"), named("DEBIT").alias("_debit"),
    )
    txns = body.where(c("_code") == "TW")
    fees = body.where(c("_code") == "CM")
    d = join_fee_rows(txns, fees, ["file_name", "_ref", "_bank_ref"],
                      {"fee_row_no": c("row_no"), "DEBIT_fee": c("_debit")})
    minute = F.try_to_timestamp(F.concat_ws(" ", c("_posting"), c("_time")), F.lit("d/M/yyyy H:m:s"))
    d = d.withColumns({
        "rccservice": F.lit("BAYDEPOSIT"),
        "rccpkey": F.date_format(minute, "yyyyMMddHHmm"),
        "rccamount": clean_amount("_debit"),
        "rccfee": clean_amount("DEBIT_fee"),
        "batch_date": batch_date("file_name", "stamp14", run_date),
    })
    return mark(d, c("_posting"), parse_mixed_date("_posting"))


def normalize_bay_statement(grid: DataFrame, run_date: dt.date | str = DEFAULT_RUN_DATE, select: Selection = accepted) -> DataFrame:
    cols = ["file_name", "row_no", "fee_row_no", "DEBIT_fee"] + RECORD
    return select(annotate_bay_statement(grid, run_date), cols)


def annotate_bbl_statement(grid: DataFrame, run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    c = F.col
    body = statement_grid(grid, "bbl_stm_", 5)
    body = _next_body_value(body, "Description", "CASH SERVICE FEE", "Debit", "_next_fee")
    d = body.where(strip(named("Description")) == "MISCELLANEOUS PAYMENT").select(
        "file_name", "row_no",
        clean_amount(named("Debit")).alias("rccamount"),
        F.coalesce(c("_next_fee"), zero_amount()).alias("rccfee"),
        named("Value Date").alias("_date"),
    )
    d = d.withColumns({
        "rccservice": F.lit("BBLDEPOSIT"),
        "batch_date": batch_date("file_name", "stamp14", run_date),
    })
    return mark(d, c("_date"), parse_mixed_date("_date")).withColumn("rccpkey", day_key("source_date"))


def normalize_bbl_statement(grid: DataFrame, run_date: dt.date | str = DEFAULT_RUN_DATE, select: Selection = accepted) -> DataFrame:
    return select(annotate_bbl_statement(grid, run_date), ["file_name", "row_no"] + RECORD)


def annotate_kbank_statement(body: DataFrame, run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    """A bank's framed deposit statement, read into ``Merchant Transaction ID, Amount, Fee, Date Time``."""
    c = F.col
    d = body.withColumns({
        "rccservice": F.lit("KBANKDEPOSIT"),
        "rccpkey": c("`Merchant Transaction ID`"),
        "rccamount": clean_amount("Amount"),
        "rccfee": clean_amount("Fee"),
        "batch_date": batch_date("file_name", "first8", run_date),
    })
    return mark(d, c("`Date Time`"), parse_mixed_date("Date Time"), all_null(c("`Merchant Transaction ID`")))


def normalize_kbank_statement(body: DataFrame, run_date: dt.date | str = DEFAULT_RUN_DATE, select: Selection = accepted) -> DataFrame:
    cols = ["file_name", "line_no", "rccservice", "rccpkey", "rccamount", "rccfee", "source_date", "batch_date"]
    return select(annotate_kbank_statement(body, run_date), cols)


# Withdrawal codes kept from the Buddhist-era pipe statement.
BAAC_CODES = ("AGCWTR", "SPCD10")


def annotate_baac_statement(rows: DataFrame, run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    """Headerless pipe statement rows (20 named fields): withdrawals keyed by the file date."""
    c = F.col
    d = rows.where(strip("trans_code").isin(*BAAC_CODES))
    bd = batch_date("file_name", "stamp14", run_date)
    d = d.withColumns({
        "rccservice": F.lit("BAACDEPOSIT"),
        "batch_date": bd,
        "rccpkey": F.date_format(bd, "yyyyMMdd"),
        "rccamount": clean_amount("deposit_amount"),
    })
    return mark(d, c("date"), parse_buddhist_yymmdd("date"))


def normalize_baac_statement(rows: DataFrame, run_date: dt.date | str = DEFAULT_RUN_DATE, select: Selection = accepted) -> DataFrame:
    cols = ["file_name", "line_no", "rccservice", "rccpkey", "rccamount", "source_date", "batch_date"]
    return select(annotate_baac_statement(rows, run_date), cols)


def buddhist_dates(rows: DataFrame, text_col: str = "thai_text") -> DataFrame:
    """Six-digit Buddhist-era yyMMdd texts read as dates, with status ok or rejected."""
    parsed = parse_buddhist_yymmdd(text_col)
    return distinct_lines(rows).select(
        "file_name", "line_no", F.col(text_col).alias("thai_text"), parsed.alias("parsed_date"),
        F.when(parsed.isNotNull(), F.lit("ok")).otherwise(F.lit("rejected")).alias("status"))


NO_DATA_SENTINEL = "NO DATA IN REPORT"
CIMB_SHEET = SheetLayout(("Status", "Client Transaction No", "ValueDateTime", "Amount"))


def annotate_cimb_statement(sheet_rows: DataFrame, run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    """Records of the ``CIMB_SHEET`` of zipped statement workbooks: files whose first data cell announces no data are skipped before the status filter."""
    c = F.col
    first_cells = sheet_rows.groupBy("file_name").agg(F.min_by("Status", "line_no").alias("first_cell"))
    no_data = first_cells.where(c("first_cell").contains(NO_DATA_SENTINEL))
    d = sheet_rows.join(no_data, "file_name", "left_anti").where(strip("Status") == "Completed")
    d = d.withColumns({
        "rccservice": F.lit("CIMBDEPOSIT"),
        "rccpkey": c("`Client Transaction No`"),
        "rccamount": clean_amount("Amount"),
        "batch_date": batch_date("file_name", "first8", run_date),
    })
    return mark(d, c("ValueDateTime"), parse_mixed_date("ValueDateTime"), all_null(c("`Client Transaction No`")))


def normalize_cimb_statement(sheet_rows: DataFrame, run_date: dt.date | str = DEFAULT_RUN_DATE, select: Selection = accepted) -> DataFrame:
    cols = ["file_name", "line_no", "rccservice", "rccpkey", "rccamount", "source_date", "batch_date"]
    return select(annotate_cimb_statement(sheet_rows, run_date), cols)


# Jobs over a data folder.

def bank_internal_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_agent_orders(read_table(spark, data_dir, "agent_orders"))


def bank_scb_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_scb_statement(read_table(spark, data_dir, "scb_statement_lines"))


def bank_ktb_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_ktb_statement(read_table(spark, data_dir, "sheet_cells"))


def bank_bay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_bay_statement(read_table(spark, data_dir, "sheet_cells"))


def bank_bbl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_bbl_statement(read_table(spark, data_dir, "sheet_cells"))


def window_next_row_fee_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return next_row_fees(read_table(spark, data_dir, "scb_statement_lines"))


def agg_group_amount_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_amounts(read_table(spark, data_dir, "scb_statement_lines"))


def filter_rule_chain_job(spark: SparkSession, data_dir: str,
                          rules: list[ColumnRule] | None = None) -> DataFrame:
    rules = rules or [ColumnRule("transaction_code", "CW,FE", "isin")]
    d = read_table(spark, data_dir, "scb_statement_lines")
    return apply_rule_chain(d, rules).select(
        "file_name", "line_no", "account_number", "txn_date", "transaction_code", "description", "debit_amount")


# Reference SQL (DuckDB) stating what the statement-line jobs return.
_SCB_LINES_SQL = f"""
d AS (SELECT DISTINCT * FROM scb_statement_lines),
n AS (SELECT d.*, CASE WHEN {strip_sql('nx.transaction_code')} = 'FE' THEN {amount_sql('nx.debit_amount')} END AS next_fee
      FROM d LEFT JOIN d AS nx ON nx.file_name = d.file_name AND nx.line_no = d.line_no + 1)"""

BANK_SCB_NORMALIZE_SQL = f"""
WITH {_SCB_LINES_SQL},
k AS (SELECT *, {strip_sql('transaction_code')} AS code,
        coalesce(try_cast({strip_sql('account_number')} AS BIGINT) = 5556667778, false) AS is_pos,
        {date_sql('txn_date')} AS sd FROM n)
SELECT file_name, line_no, account_number, transaction_code,
  CASE WHEN is_pos THEN 'SCBDEPOSITPOS' ELSE 'SCBDEPOSIT' END AS rccservice,
  strftime(sd, '%Y%m%d') AS rccpkey, {amount_sql('debit_amount')} AS rccamount,
  CASE WHEN code = 'CW' THEN coalesce(next_fee, 0) WHEN is_pos THEN 15 ELSE 10 END::DECIMAL(18,2) AS rccfee,
  sd AS source_date,
  coalesce(CAST(try_strptime(substr(regexp_extract(file_name, '_([0-9]{{14}})[._]', 1), 1, 8), '%Y%m%d') AS DATE),
           DATE '{DEFAULT_RUN_DATE}') AS batch_date
FROM k WHERE (code = 'CW' OR (code = 'XW' AND contains(lower(description), 'deposit'))) AND sd IS NOT NULL
"""

WINDOW_NEXT_ROW_FEE_SQL = f"""
WITH {_SCB_LINES_SQL}
SELECT file_name, line_no, {amount_sql('debit_amount')} AS amount, coalesce(next_fee, 0)::DECIMAL(18,2) AS fee
FROM n WHERE {strip_sql('transaction_code')} = 'CW'
"""

AGG_GROUP_AMOUNT_SQL = f"""
SELECT file_name, txn_date, code AS transaction_code, sum({amount_sql('debit_amount')})::DECIMAL(18,2) AS amount,
  count(*) AS rows
FROM (SELECT DISTINCT * FROM scb_statement_lines), LATERAL (SELECT {strip_sql('transaction_code')} AS code)
WHERE code IN ('CW', 'FE') AND file_name IS NOT NULL AND txn_date IS NOT NULL
GROUP BY file_name, txn_date, code
"""

FILTER_RULE_CHAIN_SQL = f"""
SELECT file_name, line_no, account_number, txn_date, {strip_sql('transaction_code')} AS transaction_code, description,
  debit_amount
FROM scb_statement_lines WHERE {strip_sql('transaction_code')} IN ('CW', 'FE')
"""


def _statement_sql(prefix: str, header_row: int) -> str:
    """Body rows of the first sheet of matching workbooks with their trimmed header (1-based lists)."""
    return f"""g AS (SELECT * FROM sheet_cells WHERE starts_with(file_name, '{prefix}') AND sheet_index = 0),
h AS (SELECT file_name, list_transform(cells, lambda x: {strip_sql('x')}) AS header FROM g WHERE row_no = {header_row}),
b AS (SELECT g.file_name, g.row_no, g.cells, h.header FROM g JOIN h USING (file_name) WHERE g.row_no > {header_row})"""


def _cell_sql(name: str, offset: int = 0, t: str = "") -> str:
    p = f"{t}header" if t else "header"
    c = f"{t}cells" if t else "cells"
    return f"{c}[list_position({p}, '{name}') + {offset}]"


def bank_ktb_sql(accepted: bool = True) -> str:
    """Rows of the job that pass its filters: accepted ones, or with ``accepted=False`` the rejected."""
    return f"""
WITH {_statement_sql('ktb_stm_', 10)},
n AS (SELECT b.*, CASE WHEN {strip_sql(_cell_sql('Transaction Code', t='nx.'))} = 'BADFE'
                       THEN {amount_sql(_cell_sql('Amount', t='nx.'))} END AS next_fee
      FROM b LEFT JOIN b AS nx ON nx.file_name = b.file_name AND nx.row_no = b.row_no + 1)
SELECT file_name, row_no, 'KTBDEPOSIT' AS rccservice, split_part({_cell_sql('Transaction Code', 1)}, '/', 2) AS rccpkey,
  {amount_sql(_cell_sql('Amount'))} AS rccamount, coalesce(next_fee, 0)::DECIMAL(18,2) AS rccfee,
  {date_sql(_cell_sql('Date'))} AS source_date,
  coalesce(CAST(try_strptime(substr(regexp_extract(file_name, '_([0-9]{{14}})[._]', 1), 1, 8), '%Y%m%d') AS DATE),
           DATE '{DEFAULT_RUN_DATE}') AS batch_date
FROM n
WHERE {strip_sql(_cell_sql('Transaction Code'))} = 'BADWT' AND contains({_cell_sql('Transaction Code', 1)}, '/')
  AND {kept_sql(f"{date_sql(_cell_sql('Date'))} IS NOT NULL", accepted)}
"""


BANK_KTB_NORMALIZE_SQL = bank_ktb_sql()

def bank_bbl_sql(accepted: bool = True) -> str:
    """Rows of the job that pass its filters: accepted ones, or with ``accepted=False`` the rejected."""
    return f"""
WITH {_statement_sql('bbl_stm_', 5)},
n AS (SELECT b.*, CASE WHEN {strip_sql(_cell_sql('Description', t='nx.'))} = 'CASH SERVICE FEE'
                       THEN {amount_sql(_cell_sql('Debit', t='nx.'))} END AS next_fee
      FROM b LEFT JOIN b AS nx ON nx.file_name = b.file_name AND nx.row_no = b.row_no + 1)
SELECT file_name, row_no, 'BBLDEPOSIT' AS rccservice, strftime({date_sql(_cell_sql('Value Date'))}, '%Y%m%d') AS rccpkey,
  {amount_sql(_cell_sql('Debit'))} AS rccamount, coalesce(next_fee, 0)::DECIMAL(18,2) AS rccfee,
  {date_sql(_cell_sql('Value Date'))} AS source_date,
  coalesce(CAST(try_strptime(substr(regexp_extract(file_name, '_([0-9]{{14}})[._]', 1), 1, 8), '%Y%m%d') AS DATE),
           DATE '{DEFAULT_RUN_DATE}') AS batch_date
FROM n
WHERE {strip_sql(_cell_sql('Description'))} = 'MISCELLANEOUS PAYMENT' AND {kept_sql(f"{date_sql(_cell_sql('Value Date'))} IS NOT NULL", accepted)}
"""


BANK_BBL_NORMALIZE_SQL = bank_bbl_sql()

MONTH_FIRST_FORMATS_SQL = ("['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d', '%Y/%m/%d', "
                    "'%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M', '%m/%d/%Y', '%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', "
                    "'%d/%m/%Y', '%d %b %Y', '%Y%m%d', '%Y%m%d%H%M']")

# Match key of an agent order, given its business day ``kd`` and creation minute ``km``.
AGENT_KEY_SQL = """CASE WHEN order_service IN ('BAACDEPOSIT', 'BAACDEPOSITPOS', 'SCBDEPOSIT', 'SCBDEPOSITPOS', 'BBLDEPOSIT')
         THEN strftime(kd, '%Y%m%d')
       WHEN order_service = 'BAYDEPOSIT' THEN strftime(km, '%Y%m%d%H%M')
       WHEN order_service = 'KBANKDEPOSIT' THEN order_ref
       WHEN order_service = 'CIMBDEPOSIT' THEN order_gwref
       WHEN order_service = 'KTBDEPOSIT' THEN order_ref7
       ELSE order_ref END"""
BANK_INTERNAL_NORMALIZE_SQL = f"""
WITH d AS (SELECT *, try_strptime(trim(batchdate), {MONTH_FIRST_FORMATS_SQL}) AS kd,
                  try_strptime(trim(order_created), {MONTH_FIRST_FORMATS_SQL}) AS km
           FROM (SELECT DISTINCT * FROM agent_orders)
           WHERE order_service IS NULL OR order_service <> 'GSBDEPOSITONLINE')
SELECT file_name, line_no, order_service, order_ref,
  CASE WHEN order_service = 'BAACDEPOSITPOS' THEN 'BAACDEPOSIT' ELSE order_service END AS rccservice,
  {AGENT_KEY_SQL} AS rccpkey,
  {amount_sql('order_amount')} AS rccamount,
  CASE WHEN order_service = 'BBLDEPOSIT' THEN order_fee
       WHEN order_service IN ('KBANKDEPOSIT', 'KTBDEPOSIT', 'BAYDEPOSIT', 'SCBDEPOSIT') THEN '10.00'
       WHEN order_service = 'SCBDEPOSITPOS' THEN '15.00'
       WHEN order_service IN ('BAACDEPOSIT', 'BAACDEPOSITPOS') THEN '5.00'
       ELSE '0.00' END AS rccfee,
  {date_sql('batchdate')} AS source_date,
  coalesce(CAST(try_strptime(regexp_extract(file_name, '[0-9]{{8}}', 0), '%Y%m%d') AS DATE), DATE '{DEFAULT_RUN_DATE}')
    AS batch_date
FROM d
WHERE {date_sql('batchdate')} IS NOT NULL
  AND NOT (order_service IN ('BAACDEPOSIT', 'BAACDEPOSITPOS', 'SCBDEPOSIT', 'SCBDEPOSITPOS', 'BBLDEPOSIT') AND kd IS NULL)
  AND NOT (order_service = 'BAYDEPOSIT' AND km IS NULL)
"""

KEY_MULTIPLICITY_REPORT_SQL = f"""
WITH k AS (SELECT rccservice, rccpkey, count(*) AS n FROM ({BANK_INTERNAL_NORMALIZE_SQL}) GROUP BY ALL)
SELECT rccservice, sum(n) AS records, count(*) FILTER (WHERE rccpkey IS NOT NULL) AS distinct_keys,
  max(n) FILTER (WHERE rccpkey IS NOT NULL) AS max_per_key,
  coalesce(sum(n) FILTER (WHERE rccpkey IS NOT NULL AND n > 1), 0) AS shared_records
FROM k GROUP BY rccservice
"""

def bank_bay_sql(accepted: bool = True) -> str:
    """Rows of the job that pass its filters: accepted ones, or with ``accepted=False`` the rejected."""
    return f"""
WITH {_statement_sql('bay_stm_', 0)},
r AS (SELECT file_name, row_no, {strip_sql(_cell_sql('TXNCODE'))} AS code, {_cell_sql('TXN_REF')} AS ref,
        {_cell_sql('BANKREFNO')} AS bank_ref, {_cell_sql('POSTINGDATE')} AS posting, {_cell_sql('TIME')} AS tm,
        {_cell_sql('DEBIT')} AS debit FROM b)
SELECT t.file_name, t.row_no, f.row_no AS fee_row_no, f.debit AS DEBIT_fee, 'BAYDEPOSIT' AS rccservice,
  strftime(try_strptime(t.posting || ' ' || t.tm, '%d/%m/%Y %H:%M:%S'), '%Y%m%d%H%M') AS rccpkey,
  {amount_sql('t.debit')} AS rccamount, {amount_sql('f.debit')} AS rccfee, {date_sql('t.posting')} AS source_date,
  coalesce(CAST(try_strptime(substr(regexp_extract(t.file_name, '_([0-9]{{14}})[._]', 1), 1, 8), '%Y%m%d') AS DATE),
           DATE '{DEFAULT_RUN_DATE}') AS batch_date
FROM r AS t LEFT JOIN r AS f ON f.code = 'CM' AND f.file_name = t.file_name
  AND f.ref IS NOT DISTINCT FROM t.ref AND f.bank_ref IS NOT DISTINCT FROM t.bank_ref
WHERE t.code = 'TW' AND {kept_sql(f"{date_sql('t.posting')} IS NOT NULL", accepted)}
"""


BANK_BAY_NORMALIZE_SQL = bank_bay_sql()
