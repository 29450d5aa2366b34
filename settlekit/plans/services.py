"""Whole services: every source of a service normalized and unioned into one record set.

A service is a list of ``Source`` specs. A source names its feed transform, its side
(internal or external) and the landed table it reads. Unknown services or feed types fail
before anything is read; a source whose table has no landed files contributes nothing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.functions.amounts import clean_amount, zero_amount
from settlekit.functions.sql_text import amount_sql, date_sql, key_sql, strip_sql
from settlekit.plans import bank, cod, epay, parcel
from settlekit.plans.canonical import DATE_UNREADABLE, DEFAULT_RUN_DATE, KEY_MISSING
from settlekit.sources.tables import read_table

STATEMENT_PREFIX = {"ktb_statement": "ktb_stm_", "bay_statement": "bay_stm_", "bbl_statement": "bbl_stm_",
                    "thaipost_cod": "thaipost_cod_", "kerry_invoice": "Invoice_"}


@dataclass(frozen=True)
class Source:
    name: str
    side: str
    table: str
    feed_type: str
    row_col: str = "line_no"


# Feed transforms by feed type: each maps (raw table, run date) to an annotated frame.
FEED_TYPES: dict[str, Callable[[DataFrame, str], DataFrame]] = {
    "epay_local": lambda df, rd: epay.annotate_gateway_payments(df),
    "tmnwallet": lambda df, rd: epay.annotate_wallet_settlements(df),
    "kbank_qr": lambda df, rd: epay.annotate_qr_settlements(df),
    "cod_local": lambda df, rd: cod.annotate_cod_orders(df),
    "thaipost_cod": lambda df, rd: cod.annotate_postal_remittance(df),
    "parcel_local": lambda df, rd: parcel.annotate_parcel_txns(df, rd),
    "kerry_invoice": lambda df, rd: parcel.annotate_courier_invoices(df, rd),
    "bank_agent_txn": lambda df, rd: bank.annotate_agent_orders(df, rd),
    "scb_statement": lambda df, rd: bank.annotate_scb_statement(df, run_date=rd),
    "ktb_statement": lambda df, rd: bank.annotate_ktb_statement(df, rd),
    "bay_statement": lambda df, rd: bank.annotate_bay_statement(df, rd),
    "bbl_statement": lambda df, rd: bank.annotate_bbl_statement(df, rd),
}

# The same for feeds that judge each line by itself, with a line that was delivered twice given twice.
REPEATING_FEED_TYPES: dict[str, Callable[[DataFrame, str], DataFrame]] = {
    "epay_local": lambda df, rd: epay.annotate_gateway_payments(df, repeats=True),
    "tmnwallet": lambda df, rd: epay.annotate_wallet_settlements(df, repeats=True),
    "kbank_qr": lambda df, rd: epay.annotate_qr_settlements(df, repeats=True),
    "cod_local": lambda df, rd: cod.annotate_cod_orders(df, repeats=True),
    "parcel_local": lambda df, rd: parcel.annotate_parcel_txns(df, rd, repeats=True),
    "bank_agent_txn": lambda df, rd: bank.annotate_agent_orders(df, rd, repeats=True),
}

SERVICES: dict[str, list[Source]] = {
    "merchant_epay": [
        Source("epay_local", "internal", "gateway_payments", "epay_local"),
        Source("tmnwallet", "external", "wallet_settlements", "tmnwallet"),
        Source("kbank_qr", "external", "qr_settlements", "kbank_qr"),
    ],
    "cod": [
        Source("cod_local", "internal", "cod_orders", "cod_local"),
        Source("thaipost_cod", "external", "sheet_cells", "thaipost_cod", "row_no"),
    ],
    "parcel": [
        Source("parcel_local", "internal", "parcel_txns", "parcel_local"),
        Source("kerry_invoice", "external", "sheet_cells", "kerry_invoice", "row_no"),
    ],
    "agent_banking": [
        Source("bank_agent_txn", "internal", "agent_orders", "bank_agent_txn"),
        Source("scb_statement", "external", "scb_statement_lines", "scb_statement"),
        Source("ktb_statement", "external", "sheet_cells", "ktb_statement", "row_no"),
        Source("bay_statement", "external", "sheet_cells", "bay_statement", "row_no"),
        Source("bbl_statement", "external", "sheet_cells", "bbl_statement", "row_no"),
    ],
}


def check_services(names: list[str]) -> list[Source]:
    """Resolve service names to sources, failing on unknown services or feed types."""
    unknown = [n for n in names if n not in SERVICES]
    if unknown:
        raise ValueError(f"unknown service(s) {unknown}; known: {sorted(SERVICES)}")
    sources = [s for n in names for s in SERVICES[n]]
    bad = [s.feed_type for s in sources if s.feed_type not in FEED_TYPES]
    if bad:
        raise ValueError(f"unknown feed type(s) {bad}")
    return sources


def source_input(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    """The landed rows a source reads (workbook sources see only their own files)."""
    df = read_table(spark, data_dir, source.table)
    prefix = STATEMENT_PREFIX.get(source.name)
    if prefix:
        df = df.where(F.col("file_name").startswith(prefix))
    return df


def annotated(spark: SparkSession, data_dir: str, source: Source, run_date: str = DEFAULT_RUN_DATE, repeats: bool = False) -> DataFrame:
    feed_types = FEED_TYPES | REPEATING_FEED_TYPES if repeats else FEED_TYPES
    return feed_types[source.feed_type](source_input(spark, data_dir, source), run_date)


def _canonical(df: DataFrame, source: Source, extra: dict[str, Column]) -> DataFrame:
    c = F.col
    if "rccfee" not in df.columns:
        fee = zero_amount()
    elif dict(df.dtypes)["rccfee"] == "string":
        fee = clean_amount(c("rccfee"))
    else:
        fee = c("rccfee")
    cols = {
        "source": F.lit(source.name), "side": F.lit(source.side), "file_name": c("file_name"),
        "row_id": c(source.row_col).cast("bigint"),
        "rccservice": c("rccservice"), "rccpkey": c("rccpkey"), "rccamount": c("rccamount"),
        "rccfee": fee.cast("decimal(18,2)"), "source_date": c("source_date"),
    }
    cols.update(extra)
    return df.where(~c("_rejected")).select(*[e.alias(n) for n, e in cols.items()])


def run_service(spark: SparkSession, data_dir: str, service: str, run_date: str = DEFAULT_RUN_DATE,
                extra: Callable[[DataFrame, Source], dict[str, Column]] | None = None, repeats: bool = False) -> DataFrame:
    """Accepted canonical rows of every source of ``service``.

    With ``repeats``, lines that were delivered twice may come twice. That saves a shuffle of whole lines where
    the caller keeps one of equal rows anyway.
    """
    parts = []
    for source in check_services([service]):
        df = annotated(spark, data_dir, source, run_date, repeats)
        parts.append(_canonical(df, source, extra(df, source) if extra else {}))
    return reduce(lambda a, b: a.unionByName(b), parts)


def _opt(df: DataFrame, name: str, dtype: str) -> Column:
    return F.col(name).cast(dtype) if name in df.columns else F.lit(None).cast(dtype)


def epay_service_run(spark: SparkSession, data_dir: str, repeats: bool = False) -> DataFrame:
    d = run_service(spark, data_dir, "merchant_epay", repeats=repeats)
    return d.withColumnRenamed("row_id", "line_no")


def cod_service_run(spark: SparkSession, data_dir: str, repeats: bool = False) -> DataFrame:
    return run_service(spark, data_dir, "cod", repeats=repeats, extra=lambda df, s: {
        "bill_cycle": _opt(df, "bill_cycle", "string"), "bill_cycle_no": _opt(df, "bill_cycle_no", "string")})


def parcel_service_run(spark: SparkSession, data_dir: str, repeats: bool = False) -> DataFrame:
    return run_service(spark, data_dir, "parcel", repeats=repeats, extra=lambda df, s: {"kex_account": _opt(df, "kex_account", "string")})


def bank_service_run(spark: SparkSession, data_dir: str, repeats: bool = False) -> DataFrame:
    return run_service(spark, data_dir, "agent_banking", repeats=repeats, extra=lambda df, s: {
        "fee_row_no": _opt(df, "fee_row_no", "bigint"), "batch_date": F.col("batch_date")})


SERVICE_RUNS = {
    "merchant_epay": epay_service_run,
    "cod": cod_service_run,
    "parcel": parcel_service_run,
    "agent_banking": bank_service_run,
}


def all_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical rows of every service: source, side, rccservice, rccpkey, amounts and date."""
    cols = ["source", "side", "file_name", "rccservice", "rccpkey", "rccamount", "rccfee", "source_date"]
    parts = [run(spark, data_dir).select(*cols) for run in SERVICE_RUNS.values()]
    return reduce(DataFrame.unionByName, parts)


def run_all_services(spark: SparkSession, data_dir: str, services: list[str] | None = None,
                     run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Per service and source: files read, rows written and rows rejected."""
    services = services or list(SERVICES)
    check_services(services)
    parts = []
    for service in services:
        for source in SERVICES[service]:
            # Files come from the landed rows, counts from the annotated rows: one aggregate
            # over both, each side leaving the other's column null.
            files = source_input(spark, data_dir, source).select(
                "file_name", F.lit(None).cast("boolean").alias("_rejected"))
            rows = annotated(spark, data_dir, source, run_date).select(
                F.lit(None).cast("string").alias("file_name"), "_rejected")
            counts = files.unionByName(rows).agg(
                F.count_distinct("file_name").alias("files"),
                F.count_if(F.col("_rejected") == F.lit(False)).alias("written"),
                F.count_if(F.col("_rejected")).alias("rejected"),
            )
            parts.append(counts.select(
                F.lit(service).alias("service"), F.lit(source.name).alias("source"),
                F.col("files").cast("bigint"), F.col("written").cast("bigint"), F.col("rejected").cast("bigint")))
    return reduce(DataFrame.unionByName, parts)


# Normalize jobs whose rejects are quarantined, by the raw table they read.
QUARANTINED = [
    ("gateway_payments", "epay_local"),
    ("wallet_settlements", "tmnwallet"),
    ("qr_settlements", "kbank_qr"),
    ("cod_orders", "cod_local"),
    ("parcel_txns", "parcel_local"),
    ("agent_orders", "bank_agent_txn"),
    ("scb_statement_lines", "scb_statement"),
]
REPORTED_REASONS = (DATE_UNREADABLE, KEY_MISSING, epay.REFERENCE_MISSING)


def quarantine_rejects(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Rows a normalize job rejects, with sorted reason codes and the date text judged."""
    parts = []
    for table, feed in QUARANTINED:
        ann = FEED_TYPES[feed](read_table(spark, data_dir, table), run_date)
        parts.append(ann.where(F.col("_rejected")).select(
            F.lit(table).alias("source_table"), "file_name", F.col("line_no").cast("bigint"),
            F.array_sort(F.array_intersect(F.col("_reasons"), F.array(*[F.lit(r) for r in REPORTED_REASONS])))
            .alias("reasons"),
            F.col("_date_text").alias("raw")))
    return reduce(DataFrame.unionByName, parts)


def split_accepted_rejected(annotated_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted rows and rejects of one annotated feed frame."""
    c = F.col
    return annotated_df.where(~c("_rejected")), annotated_df.where(c("_rejected"))


def run_date_or_default(run_date: dt.date | str | None) -> str:
    return str(run_date) if run_date else DEFAULT_RUN_DATE


# Reference SQL (DuckDB) stating what the whole-service runs return: the union of the feed
# jobs' own reference SQL, in the canonical shape.
COD_SERVICE_RUN_SQL = f"""
SELECT 'cod_local' AS source, 'internal' AS side, file_name, CAST(line_no AS BIGINT) AS row_id, rccservice, rccpkey,
  rccamount, CAST(0 AS DECIMAL(18,2)) AS rccfee, source_date, CAST(NULL AS VARCHAR) AS bill_cycle,
  CAST(NULL AS VARCHAR) AS bill_cycle_no
FROM ({cod.COD_INTERNAL_NORMALIZE_SQL})
UNION ALL
SELECT 'thaipost_cod', 'external', file_name, CAST(row_no AS BIGINT), rccservice, rccpkey, rccamount,
  CAST(0 AS DECIMAL(18,2)), source_date, bill_cycle, bill_cycle_no
FROM ({cod.COD_POSTAL_NORMALIZE_SQL})
"""

BANK_SERVICE_RUN_SQL = f"""
SELECT 'bank_agent_txn' AS source, 'internal' AS side, file_name, CAST(line_no AS BIGINT) AS row_id,
  CAST(NULL AS BIGINT) AS fee_row_no, rccservice, rccpkey, rccamount, {amount_sql('rccfee')} AS rccfee, source_date,
  batch_date
FROM ({bank.BANK_INTERNAL_NORMALIZE_SQL})
UNION ALL
SELECT 'scb_statement', 'external', file_name, CAST(line_no AS BIGINT), CAST(NULL AS BIGINT), rccservice, rccpkey,
  rccamount, CAST(rccfee AS DECIMAL(18,2)), source_date, batch_date
FROM ({bank.BANK_SCB_NORMALIZE_SQL})
UNION ALL
SELECT 'ktb_statement', 'external', file_name, CAST(row_no AS BIGINT), CAST(NULL AS BIGINT), rccservice, rccpkey,
  rccamount, CAST(rccfee AS DECIMAL(18,2)), source_date, batch_date
FROM ({bank.BANK_KTB_NORMALIZE_SQL})
UNION ALL
SELECT 'bay_statement', 'external', file_name, CAST(row_no AS BIGINT), CAST(fee_row_no AS BIGINT), rccservice,
  rccpkey, rccamount, CAST(rccfee AS DECIMAL(18,2)), source_date, batch_date
FROM ({bank.BANK_BAY_NORMALIZE_SQL})
UNION ALL
SELECT 'bbl_statement', 'external', file_name, CAST(row_no AS BIGINT), CAST(NULL AS BIGINT), rccservice, rccpkey,
  rccamount, CAST(rccfee AS DECIMAL(18,2)), source_date, batch_date
FROM ({bank.BANK_BBL_NORMALIZE_SQL})
"""

PARCEL_SERVICE_RUN_SQL = f"""
SELECT 'parcel_local' AS source, 'internal' AS side, file_name, CAST(line_no AS BIGINT) AS row_id, rccservice, rccpkey,
  rccamount, CAST(rccfee AS DECIMAL(18,2)) AS rccfee, source_date, CAST(NULL AS VARCHAR) AS kex_account
FROM ({parcel.PARCEL_INTERNAL_NORMALIZE_SQL})
UNION ALL
SELECT 'kerry_invoice', 'external', file_name, CAST(row_no AS BIGINT), rccservice, rccpkey, rccamount,
  CAST(rccfee AS DECIMAL(18,2)), source_date, kex_account
FROM ({parcel.INVOICE_KERRY_NORMALIZE_SQL})
"""

# Every service run's records in the shape the cross-service reports read.
ALL_RECORDS_SQL = " UNION ALL ".join(
    f"SELECT side, rccservice, rccpkey, rccamount, rccfee, source_date FROM ({sql})"
    for sql in (epay.EPAY_SERVICE_RUN_SQL, COD_SERVICE_RUN_SQL, PARCEL_SERVICE_RUN_SQL, BANK_SERVICE_RUN_SQL))


def _reject_sql(table: str, date_col: str, rows: str, key_missing: str, extra_reject: str = "FALSE",
                reference_missing: str = "FALSE") -> str:
    """Rejected lines of one feed: ``rows`` is the SQL of the lines that pass its filters."""
    bad_date = f"({date_col} IS NULL OR {date_sql(date_col)} IS NULL)"
    return f"""
SELECT '{table}' AS source_table, file_name, CAST(line_no AS BIGINT) AS line_no,
  list_sort(list_filter([CASE WHEN {bad_date} THEN '{DATE_UNREADABLE}' END,
                         CASE WHEN coalesce({key_missing}, FALSE) THEN '{KEY_MISSING}' END,
                         CASE WHEN {reference_missing} THEN '{epay.REFERENCE_MISSING}' END], lambda x: x IS NOT NULL)) AS reasons,
  {date_col} AS raw
FROM ({rows}) AS r
WHERE {bad_date} OR coalesce({extra_reject}, FALSE) OR {reference_missing}"""


QUARANTINE_REJECTS_SQL = " UNION ALL ".join([
    _reject_sql(
        "gateway_payments", "payment_gw_when",
        f"SELECT *, {epay.GATEWAY_LABEL_SQL} AS rccservice FROM (SELECT *, {epay.ORIGIN_LABEL_SQL} AS base "
        "FROM (SELECT DISTINCT * FROM gateway_payments)) WHERE "
        f"{epay.GATEWAY_LABEL_SQL} <> 'unknown'",
        "false",
        reference_missing="payment_origin IS NULL"),
    _reject_sql(
        "wallet_settlements", "settlement_time",
        f"SELECT *, {epay.WALLET_LABEL_SQL} AS rccservice FROM (SELECT DISTINCT * FROM wallet_settlements) "
        f"WHERE {epay.WALLET_LABEL_SQL} <> 'unknown'",
        "false"),
    _reject_sql(
        "qr_settlements", "original_transaction_date",
        f"SELECT *, {epay.prefix_case_sql('ref2', epay.RULE_SET_C)} AS rccservice "
        f"FROM (SELECT DISTINCT * FROM qr_settlements) "
        f"WHERE {epay.prefix_case_sql('ref2', epay.RULE_SET_C)} <> 'unknown'",
        "false",
        reference_missing="ref2 IS NULL"),
    _reject_sql(
        "cod_orders", "sale_date",
        f"SELECT * FROM (SELECT DISTINCT * FROM cod_orders) "
        f"WHERE {cod.COURIER_SERVICE_SQL} IN ('POSTSABUY', 'FLASH', 'KEX')",
        "tracking_code IS NULL"),
    _reject_sql("parcel_txns", "trns_date", "SELECT DISTINCT * FROM parcel_txns", "tracking_code IS NULL"),
    _reject_sql(
        "agent_orders", "batchdate",
        f"SELECT *, {bank.AGENT_KEY_SQL} AS rccpkey FROM ("
        f"SELECT *, try_strptime(trim(batchdate), {bank.MONTH_FIRST_FORMATS_SQL}) AS kd, "
        f"try_strptime(trim(order_created), {bank.MONTH_FIRST_FORMATS_SQL}) AS km "
        "FROM (SELECT DISTINCT * FROM agent_orders) "
        "WHERE order_service IS NULL OR order_service <> 'GSBDEPOSITONLINE')",
        "rccpkey IS NULL",
        "(order_service IN ('BAACDEPOSIT', 'BAACDEPOSITPOS', 'SCBDEPOSIT', 'SCBDEPOSITPOS', 'BBLDEPOSIT') AND kd IS NULL)"
        " OR (order_service = 'BAYDEPOSIT' AND km IS NULL)"),
    _reject_sql(
        "scb_statement_lines", "txn_date",
        f"SELECT * FROM (SELECT DISTINCT * FROM scb_statement_lines) "
        f"WHERE {strip_sql('transaction_code')} = 'CW' "
        f"OR ({strip_sql('transaction_code')} = 'XW' AND contains(lower(description), 'deposit'))",
        f"{date_sql('txn_date')} IS NULL"),
])


# Rejected rows of the workbook sources, by source name.
_WORKBOOK_REJECTS_SQL = {
    "thaipost_cod": cod.cod_postal_sql(accepted=False),
    "kerry_invoice": parcel.invoice_kerry_sql(accepted=False),
    "ktb_statement": bank.bank_ktb_sql(accepted=False),
    "bay_statement": bank.bank_bay_sql(accepted=False),
    "bbl_statement": bank.bank_bbl_sql(accepted=False),
}
_SERVICE_RUN_SQL = {"merchant_epay": epay.EPAY_SERVICE_RUN_SQL, "cod": COD_SERVICE_RUN_SQL,
                    "parcel": PARCEL_SERVICE_RUN_SQL, "agent_banking": BANK_SERVICE_RUN_SQL}


def _source_counts_sql(service: str, source: Source) -> str:
    prefix = STATEMENT_PREFIX.get(source.name)
    scope = f" WHERE starts_with(file_name, '{prefix}')" if prefix else ""
    if source.name in _WORKBOOK_REJECTS_SQL:
        rejected = f"(SELECT count(*) FROM ({_WORKBOOK_REJECTS_SQL[source.name]}))"
    else:
        rejected = f"(SELECT count(*) FROM ({QUARANTINE_REJECTS_SQL}) WHERE source_table = '{source.table}')"
    return f"""
SELECT '{service}' AS service, '{source.name}' AS source,
  (SELECT count(DISTINCT file_name) FROM {source.table}{scope}) AS files,
  (SELECT count(*) FROM ({_SERVICE_RUN_SQL[service]}) WHERE source = '{source.name}') AS written,
  {rejected} AS rejected"""


RUN_ALL_SERVICES_SQL = " UNION ALL ".join(
    _source_counts_sql(service, source) for service, sources in SERVICES.items() for source in sources)
