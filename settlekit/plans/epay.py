"""Merchant e-payment feeds: the internal gateway export and the partner settlements.

Each feed is a pure DataFrame transform (``annotate_*`` keeps rows that pass the feed's
filters with reject marks; ``normalize_*`` returns the accepted records). ``*_job`` functions
read the landed tables from a data folder and run the transform over all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.functions.amounts import clean_amount
from settlekit.functions.dates import parse_mixed_date
from settlekit.functions.sql_text import amount_sql, date_sql, key_sql
from settlekit.functions.text import join_key, quote, strip
from settlekit.operators.classify import (
    UNKNOWN, GatewayRules, WalletRules, RULE_SET_A, RULE_SET_B, RULE_SET_C, prefix_label,
)
from settlekit.operators.grid import SHEET_KEY, cell, distinct_grid, header_found_by_marker, named, numeric_text
from settlekit.operators.sheet_records import SheetLayout
from settlekit.plans.canonical import Selection, accepted, mark
from settlekit.sources.delimited import read_delimited
from settlekit.sources.tables import distinct_lines, read_table

REFERENCE_MISSING = "reference_missing"

GATEWAY_COLUMNS = [
    "file_name", "line_no", "payment_gw_when", "payment_origin", "payment_sof", "payment_terminal_id",
    "payment_ref", "payment_gw_ref", "payment_ref1", "payment_ref2", "payment_amount",
]
CANONICAL = ["rccservice", "rccpkey", "rccamount", "source_date"]


def _chain(branches, default):
    out = None
    for cond, value in branches:
        out = F.when(cond, value) if out is None else out.when(cond, value)
    return default if out is None else out.otherwise(default)


def annotate_gateway_payments(payments: DataFrame, rules: GatewayRules = GatewayRules(), repeats: bool = False) -> DataFrame:
    """Label, key, amount and date for every gateway payment line not labelled unknown.

    Rows with a null origin or an unreadable date are marked rejected.
    """
    c = F.col
    d = payments if repeats else distinct_lines(payments)
    d = d.withColumn("rccservice", rules.label(c("payment_origin"), c("payment_sof"), c("payment_terminal_id")))
    d = d.where(c("rccservice") != UNKNOWN)
    svc = c("rccservice")
    branches, default = rules.key_parts(svc, c("payment_sof"), c("payment_ref"), c("payment_gw_ref"),
                                        c("payment_ref1"), c("payment_ref2"))
    key = _chain([(cond, join_key(*parts, svc)) for cond, parts in branches], join_key(*default, svc))
    d = d.withColumns({"rccpkey": key, "rccamount": clean_amount("payment_amount")})
    return mark(d, c("payment_gw_when"), parse_mixed_date("payment_gw_when"),
                extra={REFERENCE_MISSING: c("payment_origin").isNull()})


def normalize_gateway_payments(payments: DataFrame, rules: GatewayRules = GatewayRules(), select: Selection = accepted) -> DataFrame:
    return select(annotate_gateway_payments(payments, rules), GATEWAY_COLUMNS + CANONICAL)


# Output-name prefixes of the internal exports of successful and unsuccessful payments.
SUCCESS_PREFIX = "local_merchant_epay"
UNSUCCESS_PREFIX = "local_unsuccess_merchant_epay"


def normalize_unsuccessful_payments(export: DataFrame, select: Selection = accepted) -> DataFrame:
    """The unsuccessful-payment export under the internal gateway rules (same labels and keys)."""
    return select(annotate_gateway_payments(export), ["file_name", "line_no", *CANONICAL])


# Columns of the partner's settlement files, which have no header line, in the order delivered.
WECHAT_ALIPAY_COLUMNS = ["Merchant_ID", "Store_name", "TID", "TXN_Date", "TXN_Time", "Product", "Transaction_ID",
                         "Transaction_number", "Approve_code", "Payment", "Amount", "MDR", "VAT", "MDR%"]


def read_wechat_alipay(spark: SparkSession, path: str | list[str], null_text: str = "") -> DataFrame:
    """Partner settlement rows of the files under ``path``, which are already unpacked (``null_text``: see read_delimited)."""
    return read_delimited(spark, path, header=False, names=WECHAT_ALIPAY_COLUMNS, null_text=null_text,
                          usecols=["Transaction_ID", "Product", "Amount", "TXN_Date"])


def annotate_wechat_alipay(partner_rows: DataFrame) -> DataFrame:
    """Partner settlement rows (``Transaction_ID, Product, Amount, TXN_Date``) labelled by product."""
    c = F.col
    d = distinct_lines(partner_rows)
    svc = F.when(c("Product") == "Alipay+", F.lit("alipay-scb2")).otherwise(F.lit("wechat-scb2"))
    d = d.withColumn("rccservice", svc).withColumns({
        "rccpkey": join_key("Transaction_ID", c("rccservice")),
        "rccamount": clean_amount("Amount"),
    })
    return mark(d, c("TXN_Date"), parse_mixed_date("TXN_Date"))


def normalize_wechat_alipay(partner_rows: DataFrame, select: Selection = accepted) -> DataFrame:
    cols = ["file_name", "line_no", "Transaction_ID", "Product", "Amount", "TXN_Date"] + CANONICAL
    return select(annotate_wechat_alipay(partner_rows), cols)


WALLET_COLUMNS = [
    "file_name", "line_no", "settlement_time", "merchant_id", "shop_id", "partner_shop_id",
    "partner_transaction_id", "transaction_id", "amount",
]


def annotate_wallet_settlements(lines: DataFrame, rules: WalletRules = WalletRules(), repeats: bool = False) -> DataFrame:
    c = F.col
    d = lines if repeats else distinct_lines(lines)
    d = d.withColumn("rccservice", rules.label(c("merchant_id"), c("shop_id"), c("partner_shop_id")))
    d = d.where(c("rccservice") != UNKNOWN)
    pos = c("rccservice") == "pos"
    d = d.withColumns({
        "rccpkey": F.when(pos, join_key("partner_transaction_id", "transaction_id", c("rccservice")))
        .otherwise(join_key("partner_transaction_id", c("rccservice"))),
        "rccamount": clean_amount("amount"),
    })
    return mark(d, c("settlement_time"), parse_mixed_date("settlement_time"))


def normalize_wallet_settlements(lines: DataFrame, rules: WalletRules = WalletRules(), select: Selection = accepted) -> DataFrame:
    return select(annotate_wallet_settlements(lines, rules), WALLET_COLUMNS + CANONICAL)


QR_COLUMNS = ["file_name", "line_no", "ref1", "ref2", "original_transaction_date", "amount"]


def annotate_qr_settlements(lines: DataFrame, repeats: bool = False) -> DataFrame:
    """Rule set C on the untrimmed reference; a null reference is rejected."""
    c = F.col
    d = lines if repeats else distinct_lines(lines)
    d = d.withColumn("rccservice", prefix_label("ref2", RULE_SET_C)).where(c("rccservice") != UNKNOWN)
    pos = c("rccservice") == "pos"
    d = d.withColumns({
        "rccpkey": F.when(pos, join_key("ref1", c("rccservice"))).otherwise(join_key("ref1", "ref2", c("rccservice"))),
        "rccamount": clean_amount("amount"),
        "rccfee": F.lit(0).cast("decimal(18,2)"),
    })
    return mark(d, c("original_transaction_date"), parse_mixed_date("original_transaction_date"),
                extra={REFERENCE_MISSING: c("ref2").isNull()})


def normalize_qr_settlements(lines: DataFrame, select: Selection = accepted) -> DataFrame:
    cols = QR_COLUMNS + ["rccservice", "rccpkey", "rccamount", "rccfee", "source_date"]
    return select(annotate_qr_settlements(lines), cols)


def scb_qr_sheet(sheet_name: str) -> SheetLayout:
    """Layout of the named QR sheet; sheets named BBL... carry 6 rows above their header and 14 below the records."""
    above, below = (6, 14) if sheet_name.startswith("BBL") else (0, 0)
    return SheetLayout(("Ref. 1", "Ref. 2", "Amount", "Date"), sheet_name, skip_header=above, skip_footer=below)


def annotate_scb_qr_sheet(rows: DataFrame) -> DataFrame:
    """Records of a workbook's ``scb_qr_sheet``: rule set B on the trimmed reference."""
    c = F.col
    d = distinct_lines(rows).withColumn("ref2", strip(c(quote("Ref. 2"))))
    d = d.withColumn("rccservice", prefix_label("ref2", RULE_SET_B)).where(c("rccservice") != UNKNOWN)
    pos = c("rccservice") == "pos"
    d = d.withColumns({
        "ref1": c(quote("Ref. 1")),
        "amount": c("Amount"),
        "txn_date": c("Date"),
    })
    d = d.withColumns({
        "rccpkey": F.when(pos, join_key("ref1", c("rccservice"))).otherwise(join_key("ref1", "ref2", c("rccservice"))),
        "rccamount": clean_amount("amount"),
    })
    return mark(d, c("txn_date"), parse_mixed_date("txn_date"))


def normalize_scb_qr_sheet(rows: DataFrame, select: Selection = accepted) -> DataFrame:
    cols = ["file_name", "line_no", "ref1", "ref2", "amount", "txn_date"] + CANONICAL
    return select(annotate_scb_qr_sheet(rows), cols)


BBL_QR_HEADER = ["No.", "CUSTOMER NO.", "REFERENCE NO.", "PAY.DATE", "AMOUNT"]


def annotate_bbl_qr_grid(grid: DataFrame) -> DataFrame:
    """QR report sheets whose header row is found by search for a first cell ``No.``.

    Sheets without such a row yield nothing; only rows numbered in ``No.`` are kept.
    """
    c = F.col
    g = distinct_grid(grid)
    head_pos = header_found_by_marker(g)
    head = (
        g.join(head_pos, SHEET_KEY)
        .where(c("row_no") == c("header_row"))
        .select(*SHEET_KEY, c("row_no").alias("_header_row"), c("cells").alias("header"))
    )
    body = g.join(head, SHEET_KEY).where((c("row_no") > c("_header_row")) & numeric_text(cell(0)))
    d = body.select(
        "file_name", "row_no",
        named("No.").alias("seq_no"),
        named("CUSTOMER NO.").alias("customer_no"),
        strip(named("REFERENCE NO.")).alias("reference_no"),
        named("PAY.DATE").alias("pay_date"),
        named("AMOUNT").alias("amount"),
    )
    d = d.withColumn("rccservice", prefix_label("reference_no", RULE_SET_A)).where(c("rccservice") != UNKNOWN)
    d = d.withColumns({
        "rccpkey": join_key("customer_no", "reference_no", c("rccservice")),
        "rccamount": clean_amount("amount"),
    })
    return mark(d, c("pay_date"), parse_mixed_date("pay_date"))


def normalize_bbl_qr_grid(grid: DataFrame, select: Selection = accepted) -> DataFrame:
    cols = ["file_name", "seq_no", "customer_no", "reference_no", "pay_date", "amount"] + CANONICAL
    return select(annotate_bbl_qr_grid(grid), cols)


def classify_references(lines: DataFrame) -> DataFrame:
    """Per distinct non-null reference text, the label of each QR prefix rule set."""
    refs = lines.where(F.col("ref2").isNotNull()).select(F.col("ref2").alias("ref_text")).distinct()
    return refs.select(
        "ref_text",
        prefix_label("ref_text", RULE_SET_A).alias("label_a"),
        prefix_label("ref_text", RULE_SET_B).alias("label_b"),
        prefix_label("ref_text", RULE_SET_C).alias("label_c"),
    )


# Jobs over a data folder.

def epay_internal_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Internal gateway export to reconciliation records."""
    return normalize_gateway_payments(read_table(spark, data_dir, "gateway_payments"))


def epay_wallet_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_wallet_settlements(read_table(spark, data_dir, "wallet_settlements"))


def epay_kbank_qr_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_qr_settlements(read_table(spark, data_dir, "qr_settlements"))


def classify_epay_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify_references(read_table(spark, data_dir, "qr_settlements"))



# Reference SQL (DuckDB, tables registered as views under their names) stating what the
# e-payment jobs return, independently of the Spark code above.

ORIGIN_LABEL_SQL = """CASE
  WHEN starts_with(payment_origin, 'device-POS') THEN 'pos'
  WHEN starts_with(payment_origin, 'site-bpos') THEN 'bpos'
  WHEN starts_with(payment_origin, 'site-mall-north') OR starts_with(payment_origin, 'site-mall-east')
    OR starts_with(payment_origin, 'site-mall-river') OR starts_with(payment_origin, 'site-mall-park') THEN 'thaivan'
  WHEN starts_with(payment_origin, 'site-easy') THEN 'easy'
  WHEN starts_with(payment_origin, 'site-game-one') OR starts_with(payment_origin, 'site-game-two') THEN 'gameonline'
  WHEN starts_with(payment_origin, 'site-vending') THEN 'jsk_vending'
  ELSE 'unknown' END"""

# Service label of a gateway line from its origin's base label (column ``base``).
GATEWAY_LABEL_SQL = """CASE
  WHEN payment_sof IN ('alipay-scb2', 'wechat-scb2') AND (base <> 'unknown' OR payment_origin = 'site-foodcourt')
    THEN payment_sof
  WHEN starts_with(payment_terminal_id, 'POS') THEN 'pos'
  ELSE base END"""

EPAY_INTERNAL_NORMALIZE_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM gateway_payments),
b AS (SELECT *, {ORIGIN_LABEL_SQL} AS base FROM d),
l AS (SELECT *, {GATEWAY_LABEL_SQL} AS rccservice FROM b)
SELECT file_name, line_no, payment_gw_when, payment_origin, payment_sof, payment_terminal_id, payment_ref,
  payment_gw_ref, payment_ref1, payment_ref2, payment_amount, rccservice,
  CASE WHEN rccservice IN ('alipay-scb2', 'wechat-scb2') THEN {key_sql('payment_ref', 'rccservice')}
       WHEN rccservice = 'jsk_vending' AND payment_sof = 'tmnwallet' THEN {key_sql('payment_ref', 'rccservice')}
       WHEN rccservice IN ('pos', 'easy') AND payment_sof = 'tmnwallet-truemoney'
         THEN {key_sql('payment_ref', 'payment_gw_ref', 'rccservice')}
       WHEN rccservice = 'pos' THEN {key_sql('payment_ref1', 'rccservice')}
       ELSE {key_sql('payment_ref1', 'payment_ref2', 'rccservice')} END AS rccpkey,
  {amount_sql('payment_amount')} AS rccamount,
  {date_sql('payment_gw_when')} AS source_date
FROM l
WHERE rccservice <> 'unknown' AND payment_origin IS NOT NULL AND {date_sql('payment_gw_when')} IS NOT NULL
"""

# Service label of a wallet settlement line.
WALLET_LABEL_SQL = """CASE
  WHEN merchant_id = '010000000000000001001' AND shop_id = 'S00007' THEN 'easy'
  WHEN (merchant_id = '010000000000000001002' AND shop_id = 'S00105')
    OR (merchant_id = '010000000000000002001' AND shop_id = 'S00312') THEN 'pos'
  WHEN starts_with(partner_shop_id, 'M') THEN 'jsk_vending'
  ELSE 'unknown' END"""

EPAY_WALLET_NORMALIZE_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM wallet_settlements),
l AS (SELECT *, {WALLET_LABEL_SQL} AS rccservice FROM d)
SELECT file_name, line_no, settlement_time, merchant_id, shop_id, partner_shop_id, partner_transaction_id,
  transaction_id, amount, rccservice,
  CASE WHEN rccservice = 'pos' THEN {key_sql('partner_transaction_id', 'transaction_id', 'rccservice')}
       ELSE {key_sql('partner_transaction_id', 'rccservice')} END AS rccpkey,
  {amount_sql('amount')} AS rccamount, {date_sql('settlement_time')} AS source_date
FROM l WHERE rccservice <> 'unknown' AND {date_sql('settlement_time')} IS NOT NULL
"""


def prefix_case_sql(col: str, rules) -> str:
    whens = []
    for rule in rules:
        hit = " OR ".join(f"starts_with({col}, '{p}')" for p in rule.prefixes)
        cond = f"({col} IS NULL OR NOT ({hit}))" if rule.negate else f"({hit})"
        whens.append(f"WHEN {cond} THEN '{rule.label}'")
    return "CASE " + " ".join(whens) + " ELSE 'unknown' END"


EPAY_KBANK_QR_NORMALIZE_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM qr_settlements),
l AS (SELECT *, {prefix_case_sql('ref2', RULE_SET_C)} AS rccservice FROM d)
SELECT file_name, line_no, ref1, ref2, original_transaction_date, amount, rccservice,
  CASE WHEN rccservice = 'pos' THEN {key_sql('ref1', 'rccservice')}
       ELSE {key_sql('ref1', 'ref2', 'rccservice')} END AS rccpkey,
  {amount_sql('amount')} AS rccamount, CAST(0 AS DECIMAL(18,2)) AS rccfee,
  {date_sql('original_transaction_date')} AS source_date
FROM l WHERE rccservice <> 'unknown' AND ref2 IS NOT NULL AND {date_sql('original_transaction_date')} IS NOT NULL
"""

CLASSIFY_EPAY_RULES_SQL = f"""
SELECT ref_text, {prefix_case_sql('ref_text', RULE_SET_A)} AS label_a, {prefix_case_sql('ref_text', RULE_SET_B)} AS label_b,
  {prefix_case_sql('ref_text', RULE_SET_C)} AS label_c
FROM (SELECT DISTINCT ref2 AS ref_text FROM qr_settlements WHERE ref2 IS NOT NULL)
"""

EPAY_SERVICE_RUN_SQL = f"""
SELECT 'epay_local' AS source, 'internal' AS side, file_name, line_no, rccservice, rccpkey, rccamount,
  CAST(0 AS DECIMAL(18,2)) AS rccfee, source_date FROM ({EPAY_INTERNAL_NORMALIZE_SQL})
UNION ALL
SELECT 'tmnwallet', 'external', file_name, line_no, rccservice, rccpkey, rccamount, CAST(0 AS DECIMAL(18,2)),
  source_date FROM ({EPAY_WALLET_NORMALIZE_SQL})
UNION ALL
SELECT 'kbank_qr', 'external', file_name, line_no, rccservice, rccpkey, rccamount, rccfee, source_date
FROM ({EPAY_KBANK_QR_NORMALIZE_SQL})
"""

RECON_MATCH_BY_KEY_SQL = f"""
WITH a AS (
  SELECT rccservice, rccpkey,
    sum(rccamount) FILTER (WHERE side = 'internal')::DECIMAL(18,2) AS internal_amount,
    sum(rccamount) FILTER (WHERE side = 'external')::DECIMAL(18,2) AS external_amount,
    count(*) FILTER (WHERE side = 'internal') AS n_internal,
    count(*) FILTER (WHERE side = 'external') AS n_external
  FROM ({EPAY_SERVICE_RUN_SQL}) WHERE rccpkey IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN n_internal > 0 AND n_external > 0 AND internal_amount = external_amount THEN 'matched'
               WHEN n_internal > 0 AND n_external > 0 THEN 'amount_diff'
               WHEN n_internal > 0 THEN 'internal_only' ELSE 'external_only' END AS status
FROM a
"""
